"""Refresh the age columns of a stored cube, since daily runs only cover recently updated items."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright.functions.business_days import BusinessCalendar
from cubewright.functions.dates import timestamp_ntz_literal
from cubewright.jobs.workspace import FINISHED, IS_FINISHED, Workspace
from cubewright.plans.cube import build_cube
from cubewright.plans.durations import AGE_COLUMNS, CREATED, age_expressions
from cubewright.plans.layout import CUBE_COLUMNS
from cubewright.schemas import ITEM_KEY, UPDATED_AT
from cubewright.sinks import FolderTable
from cubewright.sources.warehouse import Source, open_warehouse
from cubewright.windows import BACKFILL_WINDOW, DEFAULT_CLOCK, RunWindow

AGEING_COLUMNS = [
    name
    for name in CUBE_COLUMNS
    if name in {ITEM_KEY, UPDATED_AT, "last_refresh_time", *AGE_COLUMNS}
]


def refresh_ages(
    cube: FolderTable, calendar: BusinessCalendar, run_time: datetime
) -> None:
    """Recompute the ages of unfinished rows as of `run_time`, using their stored milestone dates.

    A row is unfinished until it is delivered, rejected or canceled. Partitions of finished rows
    are pruned. The update is atomic and idempotent.
    """
    is_unfinished = ~F.expr(IS_FINISHED)
    new_values = {
        name: F.expr(age)
        for name, age in age_expressions(calendar, run_time.date()).items()
    }
    new_values["last_refresh_time"] = timestamp_ntz_literal(run_time)
    updates = {
        name: F.when(is_unfinished, value).otherwise(F.col(name))
        for name, value in new_values.items()
    }
    cube.update(
        {FINISHED: ["false"]},
        lambda df: df.withColumn(CREATED, F.col("creation_date")).withColumns(updates),
    )
    cube.expire()


def cube_ageing_refresh(
    spark: SparkSession,
    source: Source,
    window: RunWindow = BACKFILL_WINDOW,
    run_time: datetime = DEFAULT_CLOCK + timedelta(days=1),
    output: str | None = None,
) -> DataFrame:
    """Refresh the ages of unfinished items in the published cube as of `run_time`.

    An empty cube is first bootstrapped with the rows in `window`.
    """
    warehouse = open_warehouse(spark, source)
    cube = Workspace(spark, output).cube(warehouse)
    if cube.read().isEmpty():
        cube.append(build_cube(warehouse.facts, warehouse, window))
    refresh_ages(cube, warehouse.calendar, run_time)
    return cube.read().select(*AGEING_COLUMNS)
