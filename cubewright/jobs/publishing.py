"""Upsert staged rows into the published cube."""

from __future__ import annotations

import logging
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from cubewright.jobs.staging import run_load
from cubewright.jobs.workspace import Workspace
from cubewright.operators.joins import keys_counted_once
from cubewright.plans.cube import build_cube
from cubewright.plans.layout import DIGEST_COLUMNS
from cubewright.retries import retry
from cubewright.schemas import ITEM_KEY
from cubewright.scratch import scratch_scope
from cubewright.sinks import ConcurrentWriteError, FolderTable, Table
from cubewright.sinks.upsert import upsert
from cubewright.sources.warehouse import Source, Warehouse, open_warehouse
from cubewright.windows import BACKFILL_WINDOW, DEFAULT_CLOCK, RunWindow

_log = logging.getLogger(__name__)

DAILY_RUN_TIME = time(6)

# Metadata key for the cube's watermark: the date of the last published daily run.
_PUBLISHED_THROUGH = "published_through"

_DAY = timedelta(days=1)


def publish(stage: Table, cube: FolderTable, **notes: str) -> None:
    """Upsert staged rows into the cube, replacing all existing rows for each staged item.

    Only key ranges that contain a staged item are read and rewritten. The upsert is atomic and
    idempotent. If a concurrent run commits first, it is retried on top of that commit.
    """
    staged_df = stage.read()
    item_keys = staged_df.select(ITEM_KEY)
    retry(
        lambda: upsert(cube, staged_df, item_keys, **notes), after=ConcurrentWriteError
    )
    cube.expire()


def _daily_run_window(run_date: date, since: date | None) -> RunWindow:
    """Return the morning run's window for `run_date`, covering updates through the previous day."""
    return RunWindow(
        since,
        run_date,
        datetime.combine(run_date, DAILY_RUN_TIME),
        until=run_date - _DAY,
    )


def catch_up(
    warehouse: Warehouse,
    stage: FolderTable,
    cube: FolderTable,
    start_date: date,
    end_date: date,
    max_runs: int | None = None,
) -> list[date]:
    """Backfill missed daily runs through `end_date` and return the dates processed.

    Resumes from the day after the cube's watermark, regardless of its age. `start_date` is used
    only if there is no watermark. Each day's rows and watermark are committed atomically, so after
    a failure or after `max_runs`, the next call neither repeats nor skips a day.
    """
    if watermark := cube.notes.get(_PUBLISHED_THROUGH):
        start_date = date.fromisoformat(watermark) + _DAY
    run_dates = [
        start_date + n * _DAY for n in range((end_date - start_date).days + 1)
    ][:max_runs]
    for run_date in run_dates:
        with scratch_scope():
            run_load(
                warehouse,
                _daily_run_window(run_date, since=run_date - _DAY),
                stage,
                cube,
            )
            publish(stage, cube, **{_PUBLISHED_THROUGH: run_date.isoformat()})
        stage.expire()
        _log.info("published the run of %s", run_date)
    return run_dates


@keys_counted_once()
def cube_publish_upsert(
    spark: SparkSession,
    source: Source,
    window: RunWindow = BACKFILL_WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Stage a run and upsert it into the published cube by item key.

    An empty cube is first bootstrapped with the history before the window, as of the morning of
    the window's start date.
    """
    warehouse = open_warehouse(spark, source)
    workspace = Workspace(spark, output)
    stage = workspace.stage()
    cube = workspace.cube(warehouse)
    if window.since is not None and cube.read().isEmpty():
        cube.append(
            build_cube(
                warehouse.facts, warehouse, _daily_run_window(window.since, since=None)
            )
        )
    run_load(warehouse, window, stage, cube)
    publish(stage, cube)
    return cube.read().select(*DIGEST_COLUMNS)


def cube_daily_catchup(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_CLOCK,
    missed_days: int = 7,
    batch_size: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Backfill and publish missed daily runs in order, through the date of `run_time`.

    Runs are processed in batches of `batch_size`. Each batch reopens the tables and resumes from
    the cube's watermark. `missed_days` sets the start date only if the cube has no watermark.
    """
    warehouse = open_warehouse(spark, source)
    workspace = Workspace(spark, output)
    cube = workspace.cube(warehouse)
    end_date = run_time.date()
    start_date = end_date - (missed_days - 1) * _DAY
    while catch_up(
        warehouse, workspace.stage(), workspace.cube(), start_date, end_date, batch_size
    ):
        _log.info("sitting ended")
    return cube.read().select(*DIGEST_COLUMNS)
