"""Test streaming jobs with late, duplicate and replayed batches, restarting for each delivery."""

from datetime import date, datetime, timedelta
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cubewright import BusinessCalendar, streaming
from cubewright.jobs.workspace import Workspace
from cubewright.schemas import APP_ITEMS, FACTS
from cubewright.sinks import FolderTable
from cubewright.streaming.job import MicroBatch
from cubewright.windows import BACKFILL_WINDOW
from tests.support import (
    create_arrow_table,
    make_fact_row,
    create_test_warehouse,
    stop_before_commit,
    values,
    written_plans,
)


class Feeds:
    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.folder = str(root / "job")
        for table in (FACTS, APP_ITEMS):
            (root / table).mkdir()

    def stream(self, table=FACTS):
        return streaming.read_feed(
            self.spark, str(self.root / table), table, files_per_batch=1
        )

    def deliver(self, *rows, table=FACTS):
        pq.write_table(
            create_arrow_table(table, rows),
            self.root / table / f"{uuid4().hex}.parquet",
        )

    def forget_last_commit(self):
        """Simulate a crash between writing the last batch and committing it to the checkpoint."""
        last_commit = max((self.root / "job/checkpoint/commits").glob("[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def feeds(spark, tmp_path):
    return Feeds(spark, tmp_path)


def run(job, *columns):
    job.start().awaitTermination()
    return values(job.read(), *columns)


def timestamp_at(hour):
    return datetime(2023, 4, 28, hour)


def test_cube_stream_resets_stage_once_and_writes_batches_exactly_once(spark, feeds):
    Workspace(spark, feeds.folder).stage().replace(spark.range(3))
    lookups = create_test_warehouse(spark, product=[(7, "Beds"), (7, "Decor")])

    def run_cube_stream():
        job = streaming.CubeStream(
            feeds.stream(), lookups, BACKFILL_WINDOW, feeds.folder
        )
        return run(job, "sales_item_key", "commercial_cat")

    feeds.deliver(
        make_fact_row(1, product_key=7),
        make_fact_row(2, "2022-12-31"),
        make_fact_row(3, None),
    )
    assert run_cube_stream() == [(1, "Beds"), (1, "Decor")]
    feeds.forget_last_commit()
    feeds.deliver(make_fact_row(4), make_fact_row(4))
    assert run_cube_stream() == [(1, "Beds"), (1, "Decor"), (4, None), (4, None)]


def test_upsert_ignores_stale_updates(feeds):
    def run_upsert():
        job = streaming.ItemUpsert(feeds.stream(), feeds.folder)
        return run(job, "sales_item_key", "status", "order_key")

    assert run_upsert() == []
    feeds.deliver(
        make_fact_row(1, str(timestamp_at(2)), status="shipped"),
        make_fact_row(2, None, order_key=5),
    )
    assert run_upsert() == [(1, "shipped", None), (2, None, 5)]
    feeds.deliver(
        make_fact_row(1, str(timestamp_at(1)), status="placed"),
        make_fact_row(1, None),
        make_fact_row(2, status="placed"),
    )
    assert run_upsert() == [(1, "shipped", None), (2, "placed", None)]


def test_upsert_classifies_items_and_rewrites_only_affected_key_ranges(feeds):
    job = streaming.ItemUpsert(feeds.stream(), feeds.folder, items_per_range=10)
    common_fields = {
        "last_del_status_dt": "2023-04-01",
        "last_rej_status_dt": "2023-04-02",
    }
    common_fields |= {"updated": str(timestamp_at(1)), "order_key": 5, "seller_key": 6}
    feeds.deliver(
        make_fact_row(1, status="Complete", price=7, **common_fields),
        make_fact_row(11, status="closed", **common_fields),
    )
    run(job)
    (untouched_file,) = (
        file for file in job.read().inputFiles() if "key_range=0" in file
    )
    feeds.deliver(
        make_fact_row(12, status="rejected", **common_fields),
        make_fact_row(13, status=" complete", **common_fields),
    )
    assert run(job) == [
        (1, timestamp_at(1), 5, 6, "Complete", 7, date(2023, 4, 1), 1),
        (11, timestamp_at(1), 5, 6, "closed", 0, date(2023, 4, 1), 0),
        (12, timestamp_at(1), 5, 6, "rejected", 0, date(2023, 4, 2), 0),
        (13, timestamp_at(1), 5, 6, " complete", 0, None, 0),
    ]
    assert untouched_file in job.read().inputFiles()


def test_large_batch_upsert_shuffles_stored_items_once(feeds, as_if_large):
    job = streaming.ItemUpsert(feeds.stream(), feeds.folder, items_per_range=10)
    feeds.deliver(
        *(
            make_fact_row(key, str(timestamp_at(2)), status="shipped")
            for key in (1, 2, 11)
        )
    )
    run(job)
    feeds.deliver(
        make_fact_row(1, str(timestamp_at(1)), status="placed"),
        make_fact_row(11, str(timestamp_at(3))),
        make_fact_row(12, None),
    )
    with written_plans() as plans:
        items = run(job, "sales_item_key", "status")
    assert items == [(1, "shipped"), (2, "shipped"), (11, None), (12, None)]
    # The other shuffle deduplicates the batch to the latest state per item.
    assert [plan.count("Exchange") for plan in plans] == [2]


def test_upsert_recovers_from_failed_merge_and_skips_replayed_batch(feeds):
    job = streaming.ItemUpsert(feeds.stream(), feeds.folder)
    feeds.deliver(make_fact_row(1, None), make_fact_row(2, str(timestamp_at(1))))
    initial_rows = run(job)
    feeds.deliver(
        make_fact_row(1, None),
        make_fact_row(2, str(timestamp_at(2))),
        make_fact_row(2, str(timestamp_at(2))),
    )
    with stop_before_commit("item_states"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run(job)
    assert values(job.read()) == initial_rows
    assert run(job, "sales_item_key", "item_updated_at_ts") == [
        (1, None),
        (2, timestamp_at(2)),
    ]
    feeds.forget_last_commit()
    with written_plans() as plans:
        assert run(job, "sales_item_key", "item_updated_at_ts") == [
            (1, None),
            (2, timestamp_at(2)),
        ]
    assert plans == []


@pytest.mark.parametrize("stopped_table", ["net_sales", "item_states"])
def test_return_retracts_sale_exactly_once_when_either_commit_fails(
    feeds, stopped_table
):
    def make_item_state(key, hour, status, region):
        sale_fields = {"last_del_status_dt": "2023-04-27", "price": 10 * key}
        return make_fact_row(
            key,
            str(timestamp_at(hour)),
            status=status,
            region_name=region,
            **sale_fields,
        )

    def run_net_sales():
        job = streaming.NetSales(feeds.stream(), feeds.folder)
        days, *other_columns = zip(*run(job))
        assert set(days) == {date(2023, 4, 27)}
        return list(zip(*other_columns))

    first_batch = [
        make_item_state(1, 1, "delivered", "North"),
        *(make_item_state(k, 1, "complete", None) for k in (2, 3)),
    ]
    feeds.deliver(*first_batch)
    assert run_net_sales() == [(None, 2, 50), ("North", 1, 10)]
    feeds.deliver(
        make_item_state(1, 2, "returned", "North"),
        make_item_state(2, 2, "complete", "South"),
        *first_batch,
    )
    with stop_before_commit(stopped_table), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_net_sales()
    assert run_net_sales() == [(None, 1, 30), ("South", 1, 20)]


def test_alerts_fire_as_event_time_advances_and_clear_on_delivery(feeds):
    order_fields = {
        "item_created_at_dt": "2023-01-01",
        "sla_max_days": 2,
        "seller_key": 9,
    }

    def run_overdue_alerts():
        calendar = BusinessCalendar(holidays=[date(2023, 1, 4)])
        job = streaming.OverdueAlerts(feeds.stream(), calendar, feeds.folder)
        return run(job)

    feeds.deliver(
        make_fact_row(1, "2023-01-03", **order_fields),
        make_fact_row(2, "2023-01-01", **order_fields),
    )
    assert run_overdue_alerts() == []
    feeds.deliver(make_fact_row(3, "2023-01-08"))
    assert run_overdue_alerts() == [
        (1, 9, date(2023, 1, 8), 4, 2),
        (2, 9, date(2023, 1, 8), 4, 2),
    ]
    feeds.deliver(
        make_fact_row(2, "2023-01-02", **order_fields, first_del_status_dt="2023-01-02")
    )
    with stop_before_commit("item_states"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_overdue_alerts()
    assert run_overdue_alerts() == [(1, 9, date(2023, 1, 8), 4, 2)]


def test_large_alert_batch_avoids_semi_joins_and_unaffected_partitions(
    feeds, as_if_large
):
    order_fields = {"item_created_at_dt": "2023-01-01", "sla_max_days": 2}
    delivered_fields = {**order_fields, "first_del_status_dt": "2023-01-02"}
    job = streaming.OverdueAlerts(feeds.stream(), BusinessCalendar(), feeds.folder, 10)
    open_items = FolderTable(feeds.spark, f"{feeds.folder}/open_items")
    feeds.deliver(
        make_fact_row(1, **order_fields),
        make_fact_row(2, **delivered_fields),
        make_fact_row(11, **order_fields),
    )
    assert run(job, "sales_item_key") == [(1,), (11,)]
    (untouched_file,) = (
        file for file in open_items.read().inputFiles() if "key_range=0" in file
    )

    untracked_rows = make_fact_row(2, "2023-01-01", **order_fields), make_fact_row(
        3, **delivered_fields
    )
    feeds.deliver(
        *untracked_rows,
        make_fact_row(11, "2023-03-02", **delivered_fields),
        make_fact_row(12, **order_fields),
    )
    with written_plans() as plans:
        assert run(job, "sales_item_key") == [(1,), (12,)]
    assert plans and not any("LeftSemi" in plan for plan in plans)
    assert untouched_file in open_items.read().inputFiles()


def test_late_update_splits_status_history_interval(feeds):
    def run_status_history():
        job = streaming.StatusHistory(feeds.stream(), feeds.folder)
        return run(job, "valid_from", "valid_to", "status", "previous_status")

    def make_item_state(hour, status):
        return make_fact_row(1, str(timestamp_at(hour)), status=status)

    feeds.deliver(
        make_item_state(1, "placed"),
        make_item_state(5, "Placed"),
        make_fact_row(1, None, status="undated"),
    )
    assert run_status_history() == [(timestamp_at(1), None, "PLACED", None)]
    feeds.deliver(
        make_item_state(0, "placed"),
        make_item_state(2, None),
        make_item_state(3, None),
        make_item_state(5, "Placed"),
    )
    with stop_before_commit("status_history"), pytest.raises(StreamingQueryException):
        run_status_history()
    assert run_status_history() == [
        (timestamp_at(0), timestamp_at(2), "PLACED", None),
        (timestamp_at(2), timestamp_at(5), None, "PLACED"),
        (timestamp_at(5), None, "PLACED", None),
    ]


def test_update_is_counted_once_per_sliding_window(feeds):
    def run_update_activity():
        job = streaming.UpdateActivity(
            feeds.stream(), feeds.folder, "12 hours", "6 hours"
        )
        return run(job, "window_end", "update_count", "updated_value")

    morning_update = make_fact_row(1, str(timestamp_at(6)), price=5)
    feeds.deliver(morning_update, morning_update, make_fact_row(2, None))
    assert run_update_activity() == [(timestamp_at(12), 1, 5), (timestamp_at(18), 1, 5)]
    feeds.forget_last_commit()
    feeds.deliver(morning_update, make_fact_row(1, str(timestamp_at(0))))
    assert run_update_activity() == [
        (timestamp_at(6), 1, 0),
        (timestamp_at(12), 2, 5),
        (timestamp_at(18), 1, 5),
    ]


def test_windows_default_to_one_day_duration_and_six_hour_slide(feeds):
    feeds.deliver(make_fact_row(1, str(timestamp_at(23)), status="placed", price=5))
    assert run(streaming.UpdateActivity(feeds.stream(), feeds.folder)) == [
        (timestamp_at(hour), timestamp_at(hour) + timedelta(days=1), "PLACED", 1, 5)
        for hour in (0, 6, 12, 18)
    ]


def test_attribution_joins_items_to_app_records_in_any_arrival_order(spark, feeds):
    lookups = create_test_warehouse(
        spark,
        retail_app_employees=[(10, 1), (10, 1), (11, 2)],
        retail_app_stores=[(1, "North")],
    )

    def run_attribution():
        streams = feeds.stream(), feeds.stream(APP_ITEMS)
        job = streaming.StoreAttribution(*streams, lookups, feeds.folder)
        return run(job, "sales_item_key", "order_channel")

    feeds.deliver(make_fact_row(1, None, mobile_order=1), make_fact_row(3))
    feeds.deliver((2, 10), (3, 11), table=APP_ITEMS)
    assert run_attribution() == []
    feeds.deliver(
        make_fact_row(1, None, mobile_order=1), make_fact_row(2, mobile_order=0)
    )
    feeds.deliver((1, 10), (2, 10), table=APP_ITEMS)
    assert run_attribution() == [(1, "App_North"), (2, "Website_North")]
    feeds.forget_last_commit()
    assert run_attribution() == [(1, "App_North"), (2, "Website_North")]


def create_store_attribution_job(feeds):
    lookups = create_test_warehouse(
        feeds.spark,
        retail_app_employees=[(10, 1), (10, 1), (11, 2), (12, None), (None, 1)],
        retail_app_stores=[(1, "North"), (2, None), (None, "Nowhere")],
    )
    streams = feeds.stream(), feeds.stream(APP_ITEMS)
    return streaming.StoreAttribution(*streams, lookups, feeds.folder)


def test_attribution_uses_one_state_store_per_partition_without_tracking_total_rows(
    feeds,
):
    feeds.deliver(make_fact_row(1))
    feeds.deliver((1, 10), table=APP_ITEMS)
    query = create_store_attribution_job(feeds).start()
    query.awaitTermination()
    state_operators = query.lastProgress.stateOperators
    assert [
        op.numStateStoreInstances / op.numShufflePartitions for op in state_operators
    ] == [1, 1, 1]
    assert all(op.numRowsUpdated > 0 and op.numRowsTotal == 0 for op in state_operators)


@pytest.mark.parametrize(
    "first_start",
    [streaming.StreamJob.start, streaming.StoreAttribution.start],
    ids=["four stores", "one store"],
)
def test_attribution_resumes_from_either_state_format_with_nulls_and_duplicates(
    feeds, first_start
):
    item_states = (
        make_fact_row(1, None, mobile_order=1),
        make_fact_row(None, mobile_order=1),
        make_fact_row(3),
        make_fact_row(4),
    )
    app_records = (2, 10), (2, 11), (None, 10), (3, None), (3, 12), (4, 10)
    feeds.deliver(*item_states, *item_states)
    feeds.deliver(*app_records, *app_records, table=APP_ITEMS)
    first_start(create_store_attribution_job(feeds)).awaitTermination()
    feeds.deliver()
    feeds.deliver(*item_states, make_fact_row(2, mobile_order=0))
    feeds.deliver(*app_records, (1, 10), table=APP_ITEMS)
    assert run(
        create_store_attribution_job(feeds),
        "sales_item_key",
        "store_key",
        "order_channel",
    ) == [
        (1, 1, "App_North"),
        (2, 1, "Website_North"),
        (2, 2, None),
        (4, 1, None),
    ]


def test_rejects_table_written_from_different_checkpoint(spark, tmp_path):
    table = FolderTable(spark, tmp_path)
    df = spark.range(1)
    table.replace(df, **MicroBatch(df, "lost stream", 5).notes)
    with pytest.raises(RuntimeError, match="another checkpoint"):
        MicroBatch(df, "new stream", 0).is_in(table)
