"""Tests for the sales cube's business rules, joins and physical plan."""

import re
from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cubewright import MarketPolicy, plans, scratch
from cubewright.operators import joins
from cubewright.operators.items import get_latest_items
from cubewright.plans.durations import DURATION_COLUMNS
from cubewright.plans.layout import DERIVED_COLUMN_TYPES, COPIED_COLUMNS, CUBE_SCHEMA
from cubewright.schemas import FACTS
from cubewright.session import session_settings
from cubewright.sources.warehouse import open_warehouse
from cubewright.windows import BACKFILL_WINDOW
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    data_folder,
    make_fact_row,
    get_physical_plan,
    create_test_warehouse,
    values,
)

DELIVERED = date(2023, 2, 1)
REJECTED = date(2023, 2, 2)


def compute_cube_values(spark, cases, *columns, policy=MarketPolicy(), **lookups):
    """Build the cube from one fact row per case and return `columns` in case order."""
    facts = [make_fact_row(key, **case) for key, case in enumerate(cases)]
    cube = plans.sales_cube(
        spark, create_test_warehouse(spark, facts, policy, **lookups)
    )
    return [row[1:] for row in values(cube, "sales_item_key", *columns)]


def test_cube_matches_declared_schema(spark):
    cube = plans.sales_cube(spark, data_folder("sf0.001"))
    assert cube.dtypes == [
        (field.name, field.dataType.simpleString()) for field in CUBE_SCHEMA
    ]
    assert (
        len(COPIED_COLUMNS),
        len(DERIVED_COLUMN_TYPES),
        len(DURATION_COLUMNS),
        len(cube.columns),
    ) == (103, 10, 53, 166)
    assert cube.dtypes[33] == ("NIS_Value", "int")
    assert cube.dtypes[132] == ("rts_to_today_wk", "double")


def test_renamed_columns_map_to_correct_source_columns(spark):
    # (fact column, cube column, value unique to that fact column)
    renames = [
        ("item_created_at_dt", "creation_date", date(2023, 1, 1)),
        ("item_created_at_dt", "creation_date_dt", date(2023, 1, 1)),
        ("item_created_at_ts", "creation_time", datetime(2023, 1, 1, 1)),
        ("sla_max_days", "customer_sla", 9),
        ("seller_key", "seller_id", 77),
        ("seller_name_eg", "seller_name", "Oak & Co"),
        ("first_del_status_dt", "first_deliver_date", date(2023, 1, 2)),
        ("first_del_status_time", "first_deliver_time", datetime(2023, 1, 2, 2)),
        ("first_del_status_agent", "first_deliver_agent", "first courier"),
        ("last_del_status_dt", "last_deliver_date", date(2023, 1, 3)),
        ("last_del_status_time", "last_deliver_time", datetime(2023, 1, 3, 3)),
        ("last_del_status_agent", "last_deliver_agent", "last courier"),
        ("last_rej_status_dt", "last_reject_date", date(2023, 1, 4)),
        ("last_rej_status_time", "last_reject_time", datetime(2023, 1, 4, 4)),
        ("last_rej_status_agent", "last_reject_agent", "rejecter"),
        ("last_can_status_dt", "last_cancel_date", date(2023, 1, 5)),
        ("last_can_status_time", "last_cancel_time", datetime(2023, 1, 5, 5)),
        ("last_can_status_agent", "last_cancel_agent", "canceller"),
    ]
    source_columns, cube_columns, expected = zip(*renames)
    case = {"product_key": 1, **dict(zip(source_columns, expected))}
    category_columns = "commercial_subcat", "commercial_sub_subcat"
    actual = compute_cube_values(
        spark,
        [case],
        *cube_columns,
        *category_columns,
        product=[(1, "Beds", "Cots", "Folding")],
    )
    assert actual == [(*expected, "Cots", "Folding")]


def test_update_date_filter_applies_only_lower_bound(spark):
    update_times = [
        "2022-12-31 23:59:59",
        "2023-01-01 00:00:00",
        "2023-06-02 00:00:00",
        None,
    ]
    actual = compute_cube_values(
        spark, [{"updated": time} for time in update_times], "item_updated_at_dt"
    )
    assert actual == [(date(2023, 1, 1),), (date(2023, 6, 2),)]


def test_status_determines_operating_date_and_net_sale(spark):
    expected = {
        "delivered": (DELIVERED, 1),
        "Complete": (DELIVERED, 1),
        "returned": (DELIVERED, 0),
        "CLOSED": (DELIVERED, 0),
        "Rejected": (REJECTED, 0),
        "canceled": (None, 0),
        " delivered": (None, 0),
        None: (None, 0),
    }
    dates = {"last_del_status_dt": DELIVERED, "last_rej_status_dt": REJECTED}
    cases = [{"status": status, **dates} for status in expected]
    assert compute_cube_values(spark, cases, "operating_dt", "NIS_Value") == list(
        expected.values()
    )


def test_derives_channel_and_platform(spark):
    named_store = 1
    unnamed_store = 2
    unknown_store = 3
    # (mobile flag, store of the ordering account): (channel, platform)
    expected = {
        (1, None): ("App", "App"),
        (0, None): ("Website", "Website"),
        (1, named_store): ("App_North", "App"),
        (0, named_store): ("Website_North", "Website"),
        (1, unnamed_store): (None, "App"),
        (1, unknown_store): ("App", "App"),
        (2, named_store): (None, "Website"),
        (None, None): (None, "Website"),
    }
    actual = compute_cube_values(
        spark,
        [{"mobile_order": flag} for flag, _ in expected],
        "order_channel",
        "mobile_order",
        retail_app_order_items=[
            (key, store) for key, (_, store) in enumerate(expected)
        ],
        retail_app_employees=[
            (store, store) for store in (named_store, unnamed_store, unknown_store)
        ],
        retail_app_stores=[(named_store, "North"), (unnamed_store, None)],
    )
    assert actual == list(expected.values())


def test_seller_sla_is_not_clamped_to_zero(spark):
    cases = [{"sla_max_days": days} for days in (10, 3, 1, 0, -1, None)]
    assert compute_cube_values(spark, cases, "seller_sla") == [
        (7,),
        (0,),
        (-2,),
        (0,),
        (-1,),
        (None,),
    ]


def test_private_label_takes_precedence_over_shipper(spark):
    expected = {
        (2622, "Seller"): "PL",
        (2626, None): "PL",
        (2627, "Platform"): "MDS",
        (None, "Seller"): "FDS",
        (2621, "OCF"): "OCF",
        (2627, "seller"): None,
    }
    cases = [
        {"seller_key": seller, "shipping_by": shipper} for seller, shipper in expected
    ]
    assert compute_cube_values(spark, cases, "shipping_by_module") == [
        (m,) for m in expected.values()
    ]


def test_applies_custom_market_policy(spark):
    policy = MarketPolicy(
        weekend=(6,), private_label_sellers=(), own_shipper="Us", delivery_days=1
    )
    thursday_to_sunday = {
        "item_created_at_dt": "2023-01-05",
        "last_del_status_dt": "2023-01-08",
    }
    case = {
        "seller_key": 2622,
        "shipping_by": "Us",
        "sla_max_days": 5,
        **thursday_to_sunday,
    }
    columns = "shipping_by_module", "seller_sla", "creation_to_delivered_wk"
    assert compute_cube_values(spark, [case], *columns, policy=policy) == [
        ("MDS", 4, 2)
    ]


def test_only_price_and_shipping_fees_default_to_zero(spark):
    columns = (
        "price",
        "shipping_fees",
        "original_shipping_fees",
        "discount_amount",
        "cod_fees",
    )
    assert compute_cube_values(spark, [{}], *columns) == [(0, 0, 0, None, None)]


def test_weekend_adjusted_return_duration_ends_at_rejection_date(spark):
    case = {
        "last_being_returned_dt": "2023-01-01",
        "last_rej_status_dt": "2023-01-02",
        "last_return_status_dt": "2023-01-04",
    }
    columns = "beingreturn_to_returned_wk", "beingreturned_to_returned"
    assert compute_cube_values(spark, [case], *columns) == [(1, 3)]


def test_refresh_time_is_wall_clock_truncated_to_seconds(spark):
    window = replace(BACKFILL_WINDOW, clock=datetime(2023, 4, 28, 0, 30, 1, 999_999))
    cube = plans.sales_cube(
        spark, create_test_warehouse(spark, [make_fact_row(1)]), window
    )
    assert values(cube, "last_refresh_time") == [(datetime(2023, 4, 28, 0, 30, 1),)]


def test_terms_joins_produce_one_row_per_match(spark, at_any_size):
    # Creation date: expected row count for an item that also matches two legacy terms.
    expected = {
        "2023-01-09": 2,
        "2023-01-10": 4,
        "2023-01-20": 4,
        "2023-01-21": 2,
        None: 2,
    }
    actual = compute_cube_values(
        spark,
        [{"sku": "A", "item_created_at_dt": day} for day in expected],
        "creation_date",
        comm_sub_old=[(key,) for key in range(len(expected))] * 2,
        comm_sub=[
            ("A", "2023-01-10", "2023-01-20"),
            ("A", "2023-01-01", "2023-01-31"),
            ("A", "2023-01-01", None),
            ("A", "2023-01-31", "2023-01-01"),
            ("A ", "2023-01-01", "2023-01-31"),
        ],
    )
    assert [day and str(day) for (day,) in actual] == [
        day for day, row_count in expected.items() for _ in range(row_count)
    ]


def test_small_lookups_are_broadcast_and_date_filter_is_pushed_down(spark):
    plan = get_physical_plan(plans.sales_cube(spark, data_folder("sf0.001")))
    assert "GreaterThanOrEqual(item_updated_at_dt,2023-01-01)" in plan
    assert plan.count("BroadcastHashJoin") == 6
    assert "hashpartitioning" not in plan


def test_large_lookups_return_same_rows_with_one_hot_key_scan_and_no_scratch(
    spark, monkeypatch
):
    folder = data_folder("sf0.001")
    calls = []
    original_hot_keys = joins._hot_keys
    expected = plans.sales_cube(spark, folder).toArrow()
    monkeypatch.setattr(scratch, "TemporaryFolder", None)
    monkeypatch.setattr(
        joins,
        "_hot_keys",
        lambda sides: calls.append(sides) or original_hot_keys(sides),
    )
    with session_settings(spark, LARGE_DATA_SETTINGS):
        cube = plans.sales_cube(spark, folder)
        plan = get_physical_plan(cube)
        assert_same_rows(cube, expected)
    assert len(calls) == 1
    assert (
        plan[: plan.index("FileScan")].count("Exchange hashpartitioning(sales_item_key")
        == 1
    )


def test_skewed_sku_and_product_are_spread_across_partitions(spark, as_if_large):
    warehouse = open_warehouse(spark, data_folder("sf0.001"))
    skewed_df = warehouse.facts.withColumns(
        {"sku": F.lit("A"), "product_key": F.lit(1)}
    )
    facts = scratch.materialise(skewed_df, "facts").repartition(16)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        cube = plans.sales_cube(spark, warehouse.with_tables({FACTS: facts}))
        partitions_df = cube.select(F.spark_partition_id(), "commercial_cat")
        assert re.search(
            r"hashpartitioning\(_other_sku#\w+, _other__salt",
            get_physical_plan(partitions_df),
        )
        partition_sizes = Counter(
            partition_id for partition_id, _ in values(partitions_df)
        )
    assert max(partition_sizes.values()) < 0.3 * partition_sizes.total()


def test_unused_columns_are_pruned(spark):
    cube = plans.sales_cube(spark, data_folder("sf0.001")).select(
        "price", "creation_to_deliver"
    )
    assert (
        "_agent"
        not in re.search(r"FileScan parquet \[(.*?)\]", get_physical_plan(cube))[1]
    )
    assert "more fields" not in get_physical_plan(cube)


def test_latest_items_are_partially_deduplicated_before_shuffle(spark):
    facts = open_warehouse(spark, data_folder("sf0.001")).facts
    plan = get_physical_plan(get_latest_items(facts).select("price"))
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)
    assert re.search(
        r"parquet \[sales_item_key#\w+,item_updated_at_ts#\w+,price#\w+]", plan
    )


@pytest.mark.parametrize("order", [1, -1])
def test_latest_item_takes_all_columns_from_one_version(spark, order):
    versions = [
        make_fact_row(1, None, price=1),
        make_fact_row(1, "1969-01-01", price=2),
        make_fact_row(1, sku="A"),
    ]
    latest_df = get_latest_items(
        create_test_warehouse(
            spark, [*versions, make_fact_row(2, None, price=3)][::order]
        ).facts
    )
    assert values(latest_df, "sales_item_key", "price", "sku") == [
        (1, None, "A"),
        (2, 3, None),
    ]
