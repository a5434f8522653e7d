"""Tests for how much lookup data is collected for broadcast joins."""

import pytest

from cubewright import plans, streaming
from cubewright.jobs.staging import run_load
from cubewright.jobs.workspace import Workspace
from cubewright.operators import joins
from cubewright.plain_sql import load_plain_sql
from cubewright.schemas import APP_ITEMS, FACTS, SCHEMAS
from cubewright.windows import BACKFILL_WINDOW, DAILY_WINDOW
from tests.support import (
    assert_same_rows,
    make_fact_row,
    get_physical_plan,
    create_test_warehouse,
    run_duckdb_query,
    values,
    written_plans,
)


@pytest.fixture(autouse=True)
def no_lookup_is_tiny(monkeypatch):
    monkeypatch.setattr(joins, "SENT_WHOLE_SHARE", 0, raising=False)


@pytest.fixture
def sent(monkeypatch):
    """Capture the lookup keys passed to each join, grouped by the lookup's last column name."""
    keys_by_lookup = {}
    original_join_on = joins.join_on

    def capture_keys_and_join(df, lookup_df, *args, **kwargs):
        keys_by_lookup.setdefault(lookup_df.columns[-1], []).append(
            values(lookup_df, lookup_df.columns[0])
        )
        return original_join_on(df, lookup_df, *args, **kwargs)

    monkeypatch.setattr(joins, "join_on", capture_keys_and_join)
    return keys_by_lookup


def test_broadcasts_only_lookup_rows_for_items_in_run(spark, sent):
    warehouse = create_test_warehouse(
        spark,
        [
            make_fact_row(1, product_key=1, sku="1"),
            make_fact_row(2, "2020-01-01", product_key=2, sku="2"),
        ],
        product=[(key,) for key in range(9)],
        retail_app_order_items=[(key, 5) for key in range(9)],
        comm_sub_old=[(key,) for key in range(9)] * 2,
        comm_sub=[(str(key), "2023-01-01", "2023-01-31") for key in range(9)] * 2,
    )
    assert plans.sales_cube(spark, warehouse).count() == 2
    assert sent == {
        "client_key": [[(1,)]],
        "sales_item_key": [[(1,), (1,)]],
        "sub_end_date": [[("1",), ("1",)]],
        "commercial_material": [[(1,)]],
    }


def test_cube_with_pruned_lookups_matches_reference_sql(spark, awkward_folder):
    expected = run_duckdb_query(load_plain_sql("sales_cube"), awkward_folder)
    assert_same_rows(plans.sales_cube(spark, awkward_folder), expected)


@pytest.mark.parametrize(
    ("key", "partner"),
    [("1L", "1"), ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE")],
)
def test_key_filter_keeps_equal_keys_with_different_binary_representations(
    spark, key, partner
):
    df, lookup_df = (spark.sql(f"SELECT {value} AS key") for value in (key, partner))
    assert joins.LookupKeyFilter(df, ["key"]).trim(lookup_df, "key").count() == 1


def test_broadcasts_only_terms_that_can_cause_join_fanout(spark, sent):
    day_ranges_by_sku = {
        "alone": [(1, 20)],
        "adjacent": [(1, 9), (10, 20)],
        "inverted": [(1, 20), (15, 5)],
        "nested": [(1, 20), (2, 3), (9, 11), (25, 26)],
        "touching": [(1, 10), (10, 20)],
    }
    warehouse = create_test_warehouse(
        spark,
        [
            make_fact_row(key, sku=sku, item_created_at_dt="2023-01-10")
            for key, sku in enumerate(day_ranges_by_sku)
        ],
        comm_sub_old=[(0,), (1,), (1,), (2,)],
        comm_sub=[
            (sku, f"2023-01-{start_day:02d}", f"2023-01-{end_day:02d}")
            for sku, day_ranges in day_ranges_by_sku.items()
            for start_day, end_day in day_ranges
        ],
    )
    row_counts_df = plans.sales_cube(spark, warehouse).groupBy("sales_item_key").count()
    assert values(row_counts_df) == [(0, 1), (1, 2), (2, 1), (3, 2), (4, 2)]
    assert sent["sales_item_key"] == [[(1,), (1,)]]
    assert sent["sub_end_date"] == [[("nested",)] * 3 + [("touching",)] * 2]


def test_facts_are_not_rescanned_when_terms_join_can_reuse_shuffle(spark, sent):
    warehouse = create_test_warehouse(
        spark,
        [make_fact_row(key) for key in (None, 1, 2, 2, 3)],
        comm_sub_old=[(key,) for key in (None, None, 1, 2, 2, 9, 9)],
    )
    # A DataFrame built from a list has no size statistics, so it is treated as too large to broadcast.
    app_items_df = spark.createDataFrame(
        [(3, 5), (3, None), (None, 5)], SCHEMAS[APP_ITEMS]
    )
    cube_df = plans.sales_cube(spark, warehouse.with_tables({APP_ITEMS: app_items_df}))
    assert "LeftSemi" not in get_physical_plan(cube_df)
    assert (1,) not in sent["sales_item_key"][0]
    assert values(cube_df.groupBy("sales_item_key").count()) == [
        (None, 1),
        (1, 1),
        (2, 4),
        (3, 2),
    ]


def test_each_staging_load_broadcasts_only_products_in_its_window(spark, sent):
    facts = [
        make_fact_row(1, product_key=1),
        make_fact_row(2, "2023-07-04", product_key=2),
    ]
    warehouse = create_test_warehouse(spark, facts, product=[(1,), (2,), (3,)])
    workspace = Workspace(spark)
    for window in (DAILY_WINDOW, BACKFILL_WINDOW):
        run_load(warehouse, window, workspace.stage(), workspace.cube())
    assert sent["commercial_material"] == [[(2,)], [(1,), (2,)]]
    assert values(workspace.stage().read(), "sales_item_key") == [(1,), (2,)]


def has_sort_before_broadcast(plan, column):
    """Return whether any broadcast input is sorted by `column` after its last shuffle."""
    broadcast_stages = (
        subplan.split("Exchange")[0] for subplan in plan.split("BroadcastExchange")[1:]
    )
    return any(f"Sort [{column}#" in stage for stage in broadcast_stages)


def test_load_sorts_lookups_by_value_before_broadcast(spark):
    warehouse = create_test_warehouse(
        spark,
        [make_fact_row(key, product_key=key) for key in (1, 2, 3, 4)],
        product=[(1, "Beds"), (2, None), (3, "Beds"), (3, "beds"), (1, "Beds")],
        retail_app_order_items=[(1, 5), (2, None), (3, 5)],
    )
    workspace = Workspace(spark)
    with written_plans() as physical_plans:
        run_load(warehouse, BACKFILL_WINDOW, workspace.stage(), workspace.cube())
    (plan,) = physical_plans
    assert has_sort_before_broadcast(plan, "commercial_cat")
    assert has_sort_before_broadcast(plan, "client_key")
    staged_rows = values(workspace.stage().read(), "sales_item_key", "commercial_cat")
    assert staged_rows == [
        (1, "Beds"),
        (1, "Beds"),
        (2, None),
        (3, "Beds"),
        (3, "beds"),
        (4, None),
    ]


def test_each_micro_batch_broadcasts_only_referenced_products(spark, sent, tmp_path):
    warehouse = create_test_warehouse(
        spark, product=[(1, "Beds"), (2, "Tables"), (3, "Seating")]
    )
    feed_path = str(tmp_path / "feed")
    for key in (1, 2):
        new_facts_df = create_test_warehouse(
            spark, [make_fact_row(key, product_key=key)]
        ).facts
        new_facts_df.write.mode("append").parquet(feed_path)
        stream_df = streaming.read_feed(spark, feed_path, FACTS)
        job = streaming.CubeStream(
            stream_df, warehouse, BACKFILL_WINDOW, str(tmp_path / "job")
        )
        job.start().awaitTermination()
    assert sent["commercial_material"] == [[(1,)], [(2,)]]
    assert values(job.read(), "sales_item_key", "commercial_cat") == [
        (1, "Beds"),
        (2, "Tables"),
    ]


def test_micro_batch_sorts_products_by_value_before_broadcast(spark, tmp_path):
    warehouse = create_test_warehouse(
        spark, [make_fact_row(1, product_key=1)], product=[(1, "Beds"), (2, "Beds")]
    )
    warehouse.facts.write.parquet(str(tmp_path / "feed"))
    stream_df = streaming.read_feed(spark, str(tmp_path / "feed"), FACTS)
    job = streaming.CubeStream(
        stream_df, warehouse, BACKFILL_WINDOW, str(tmp_path / "job")
    )
    with written_plans() as physical_plans:
        job.start().awaitTermination()
    assert [
        has_sort_before_broadcast(plan, "commercial_cat") for plan in physical_plans
    ] == [True]
    assert values(job.read(), "sales_item_key", "commercial_cat") == [(1, "Beds")]
