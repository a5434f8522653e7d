"""Tests for failure recovery and idempotency of jobs that modify stored tables."""

from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pytest

from cubewright import Warehouse, jobs, sales
from cubewright.jobs.ageing import refresh_ages
from cubewright.jobs.compaction import items_updated_since
from cubewright.jobs.publishing import catch_up, publish
from cubewright.jobs.restatement import restate
from cubewright.jobs.staging import run_load
from cubewright.jobs.workspace import Workspace
from cubewright.plain_sql import load_plain_sql
from cubewright.plans import sales_cube
from cubewright.quality.reconciliation import reconcile
from cubewright.schemas import CUBE_LOOKUPS, FACTS, PRODUCTS
from cubewright.threads import run_concurrently
from cubewright.windows import BACKFILL_WINDOW
from tests.support import (
    Stopped,
    assert_same_rows,
    make_fact_row,
    get_physical_plan,
    create_test_warehouse,
    run_duckdb_query,
    stop_before_commit,
    values,
)


@pytest.fixture
def counted(spark, monkeypatch):
    """Count the pre-join scans of each table that collect its hot keys or holidays."""
    scan_counts = Counter()
    dataframe_class = type(spark.range(0))
    original_collect = dataframe_class.collect

    def collect_spy(df):
        scan_counts.update(Path(file).stem for file in df.inputFiles())
        return original_collect(df)

    monkeypatch.setattr(dataframe_class, "collect", collect_spy)
    return scan_counts


def test_history_and_stage_share_lookup_key_counts(
    spark, as_if_large, awkward_folder, counted
):
    published_df = jobs.cube_publish_upsert(spark, awkward_folder)
    assert (max(counted[name] for name in CUBE_LOOKUPS), counted[FACTS]) == (1, 2)
    assert_same_rows(
        published_df,
        run_duckdb_query(load_plain_sql("cube_publish_upsert"), awkward_folder),
    )
    # Cached key counts are discarded when the job ends.
    sales_cube(spark, awkward_folder)
    assert counted[PRODUCTS] == 2


def test_publish_is_atomic_and_idempotent(spark):
    workspace = Workspace(spark)
    stage, cube = workspace.stage(), workspace.cube()
    initial_facts = [make_fact_row(key, status="placed") for key in (1, 2, 2)]
    cube.append(sales_cube(spark, create_test_warehouse(spark, initial_facts)))
    updated_facts = [make_fact_row(key, status="shipped") for key in (2, 3, 3)]
    run_load(create_test_warehouse(spark, updated_facts), BACKFILL_WINDOW, stage, cube)

    def read_published_rows():
        return values(workspace.cube().read(), "sales_item_key", "status")

    with stop_before_commit("sales_cube"), pytest.raises(Stopped):
        publish(stage, cube)
    assert read_published_rows() == [(1, "placed"), (2, "placed"), (2, "placed")]
    for _ in range(2):
        publish(stage, cube)
        assert read_published_rows() == [
            (1, "placed"),
            (2, "shipped"),
            (3, "shipped"),
            (3, "shipped"),
        ]


def test_concurrent_publishes_both_commit(spark):
    workspace = Workspace(spark)
    workspace.cube().replace(spark.range(1).toDF("sales_item_key"))
    for key, run_name in enumerate(["backfill", "daily"], start=1):
        workspace.stage(run_name).replace(
            spark.range(key, key + 1).toDF("sales_item_key")
        )
    run_concurrently(
        spark,
        [
            partial(publish, workspace.stage(run_name), workspace.cube())
            for run_name in ("backfill", "daily")
        ],
    )
    assert values(workspace.cube().read()) == [(0,), (1,), (2,)]


def test_catch_up_resumes_from_failed_day(spark):
    updates = [
        make_fact_row(1, "2023-07-01"),
        make_fact_row(2, "2023-07-01"),
        make_fact_row(1, "2023-07-03"),
    ]
    warehouse = create_test_warehouse(spark, [*updates, make_fact_row(3, "2023-07-04")])
    workspace = Workspace(spark)

    def run_catch_up(**options):
        tables = workspace.stage(), workspace.cube()
        run_dates = catch_up(
            warehouse, *tables, date(2023, 7, 2), date(2023, 7, 4), **options
        )
        return [run_date.day for run_date in run_dates]

    assert run_catch_up(max_runs=1) == [2]
    with stop_before_commit("sales_cube"), pytest.raises(Stopped):
        run_catch_up()
    assert run_catch_up() == [3, 4]
    assert run_catch_up() == []
    assert values(workspace.cube().read(), "sales_item_key", "last_refresh_time") == [
        (1, datetime(2023, 7, 4, 6)),
        (2, datetime(2023, 7, 2, 6)),
    ]


def test_catch_up_processes_every_missed_day_after_long_outage(spark, tmp_path):
    warehouse = create_test_warehouse(
        spark, [make_fact_row(day, f"2023-06-{day}") for day in range(19, 25)]
    )
    for today in (20, 24):
        run_time = datetime(2023, 6, today, 6)
        cube_df = jobs.cube_daily_catchup(
            spark, warehouse, run_time, missed_days=1, output=str(tmp_path)
        )
    assert values(cube_df, "sales_item_key", "last_refresh_time") == [
        (day, datetime(2023, 6, day + 1, 6)) for day in range(19, 24)
    ]


def test_late_lookup_row_is_reported_and_restates_only_affected_items(spark):
    facts = [
        make_fact_row(1, product_key=7, status="complete", price=5),
        make_fact_row(2, "2023-03-02", sku=""),
    ]
    cube = Workspace(spark).cube()
    later_window = replace(BACKFILL_WINDOW, clock=datetime(2023, 7, 6))
    cube.append(sales_cube(spark, create_test_warehouse(spark, facts)))
    warehouse = create_test_warehouse(spark, facts, product=[(7, "Beds"), (7, "")])
    assert values(reconcile(cube.read(), warehouse, later_window)) == [
        (date(2023, 3, 1), 2, 1, 2, 1, -5, True),
        (date(2023, 3, 2), 1, 1, 0, 0, 0, False),
    ]
    assert [restate(cube, warehouse, later_window) for _ in range(2)] == [1, 0]
    assert values(
        cube.read(), "sales_item_key", "commercial_cat", "last_refresh_time"
    ) == [
        (1, "", later_window.clock),
        (1, "Beds", later_window.clock),
        (2, None, BACKFILL_WINDOW.clock),
    ]


def test_restatement_counts_keys_once_per_input(
    spark, as_if_large, awkward_folder, counted
):
    warehouse = Warehouse.in_folder(spark, awkward_folder)
    cube = Workspace(spark).cube()
    stale_warehouse = warehouse.with_tables(
        {PRODUCTS: warehouse.products.where("product_key % 2 = 0")}
    )
    cube.append(sales_cube(spark, stale_warehouse))
    counted.clear()
    assert restate(cube, warehouse, BACKFILL_WINDOW) > 0
    assert (max(counted[name] for name in CUBE_LOOKUPS), counted[FACTS]) == (1, 1)
    assert_same_rows(
        cube.read(), run_duckdb_query(load_plain_sql("sales_cube"), awkward_folder)
    )


def test_restatement_preserves_duplicates_and_null_keys_and_respects_window(
    spark, as_if_large
):
    states = [
        make_fact_row(1, day, product_key=7)
        for day in ("2023-03-01", "2022-12-31", None)
    ]
    facts = [*states, *states, make_fact_row(None), make_fact_row(2)]
    cube = Workspace(spark).cube()
    later_window = replace(BACKFILL_WINDOW, clock=datetime(2023, 7, 6))
    cube.append(
        sales_cube(spark, create_test_warehouse(spark, [*facts, make_fact_row(3)]))
    )
    warehouse = create_test_warehouse(
        spark, facts, product=[(7, "Beds"), (None, "Decor")]
    )
    assert restate(cube, warehouse, later_window) == 2
    assert values(
        cube.read(), "sales_item_key", "commercial_cat", "last_refresh_time"
    ) == [
        (None, None, BACKFILL_WINDOW.clock),
        *[(1, "Beds", later_window.clock)] * 2,
        (2, None, BACKFILL_WINDOW.clock),
    ]


def test_refresh_ages_updates_only_unfinished_rows_and_is_idempotent(spark):
    creation_fields = {"item_created_at_dt": "2023-05-31"}
    items = [
        make_fact_row(1, **creation_fields),
        make_fact_row(2, **creation_fields, last_can_status_dt="2023-06-01"),
    ]
    warehouse = create_test_warehouse(spark, items)
    cube = Workspace(spark).cube()
    cube.append(sales_cube(spark, warehouse))
    monday = datetime(2023, 6, 5, 6)
    (finished_file,) = cube.read({"finished": ["true"]}).inputFiles()

    def read_ages():
        return values(
            cube.read(), "sales_item_key", "creation_to_date", "last_refresh_time"
        )

    with stop_before_commit("sales_cube"), pytest.raises(Stopped):
        refresh_ages(cube, warehouse.calendar, monday)
    assert read_ages() == [(1, 1, BACKFILL_WINDOW.clock), (2, 1, BACKFILL_WINDOW.clock)]
    for _ in range(2):
        refresh_ages(cube, warehouse.calendar, monday)
        assert read_ages() == [(1, 3, monday), (2, 1, BACKFILL_WINDOW.clock)]
    assert finished_file in cube.read().inputFiles()


def test_compaction_overwrites_items_and_supports_partition_pruning(spark):
    workspace = Workspace(spark)
    days = ["2023-01-15", "2023-03-09", "2023-03-10", "2023-04-01", None]
    for facts in (
        [make_fact_row(9, "2023-05-01")],
        [make_fact_row(key, day) for key, day in enumerate(days)],
    ):
        jobs.current_items(spark, create_test_warehouse(spark, facts), workspace.folder)
    table = workspace.table("current_items")
    assert table.read().count() == len(days)

    recent_df = items_updated_since(table, date(2023, 3, 10))
    assert (len(recent_df.columns), values(recent_df, "sales_item_key")) == (
        103,
        [(2,), (3,)],
    )
    partitions = {file.split("/")[-2] for file in recent_df.inputFiles()}
    assert partitions == {"updated_month=202303", "updated_month=202304"}


def test_report_on_compacted_items_returns_same_rows_with_one_fewer_shuffle(
    spark, awkward_folder
):
    warehouse = Warehouse.in_folder(spark, awkward_folder)
    workspace = Workspace(spark)
    jobs.current_items(spark, warehouse, workspace.folder)
    compacted_warehouse = warehouse.with_stored_items(
        workspace.table("current_items").read()
    )
    reports = [
        sales.net_sales_daily(spark, source)
        for source in (compacted_warehouse, warehouse)
    ]
    assert [get_physical_plan(report).count("Exchange") for report in reports] == [1, 2]
    assert_same_rows(*reports)
