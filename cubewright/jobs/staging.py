"""Load the staging table, which holds exactly one run's cube rows until they are published.

The target cube only provides the schema and is never written here. Every load starts by resetting
the staging table, so a run that failed at any point can safely be rerun.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from cubewright.operators.items import filter_updated_between
from cubewright.plans.cube import build_cube
from cubewright.retries import retry
from cubewright.schemas import CUBE_INPUTS, conform_to_schema
from cubewright.scratch import create_scratch_folder
from cubewright.sinks import Table, UncertainLoadError
from cubewright.sources.delimited import read_delimited, write_delimited
from cubewright.sources.warehouse import Warehouse
from cubewright.threads import run_concurrently
from cubewright.windows import RunWindow

_log = logging.getLogger(__name__)


def reset_stage(stage: Table, target: Table) -> None:
    """Drop the staging table and recreate it empty with the target schema."""
    if stage == target:
        raise ValueError(f"the stage must not be the target {target!r}")
    stage.recreate(target.read().schema)


def load_stage(rows: DataFrame, stage: Table, target: Table) -> None:
    """Overwrite the staging table with `rows`, conformed to the target schema.

    A missing column leaves the table unchanged. A failed cast leaves it empty.
    """
    rows = conform_to_schema(rows, target.read().schema, f"rows for {stage!r}")

    def reset_and_load() -> None:
        reset_stage(stage, target)
        stage.append(rows)

    retry(reset_and_load, after=UncertainLoadError)
    _log.info("loaded %r", stage)


def bulk_load_stage(rows: DataFrame, stage: Table, target: Table) -> None:
    """Run `load_stage` through delimited text files in a run-specific scratch folder."""
    spark = rows.sparkSession
    schema = target.read().schema
    export_path = f"{create_scratch_folder(spark, 'bulk-load')}/files"
    write_delimited(conform_to_schema(rows, schema, f"rows for {stage!r}"), export_path)
    load_stage(read_delimited(spark, export_path, schema), stage, target)


def run_load(
    warehouse: Warehouse, window: RunWindow, stage: Table, target: Table
) -> None:
    """Build the cube rows for `window` and load them into the staging table."""
    load_stage(build_cube(warehouse.facts, warehouse, window), stage, target)


def run_loads_concurrently(
    warehouse: Warehouse, runs: Sequence[tuple[RunWindow, Table]], target: Table
) -> None:
    """Run several loads concurrently, each with its own window and staging table.

    The runs write to separate locations and use separate fair scheduler pools, so a long backfill
    does not block the daily run. A failed run does not stop the others; its error is raised after
    all runs finish.
    """
    if len({stage for _, stage in runs}) < len(runs):
        raise ValueError("runs that overlap need a stage each")
    spark = warehouse.facts.sparkSession
    warehouse.open_all(spark, CUBE_INPUTS)

    def load_in_pool(window: RunWindow, stage: Table) -> None:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", repr(stage))
        run_load(warehouse, window, stage, target)

    run_concurrently(
        spark, [partial(load_in_pool, window, stage) for window, stage in runs]
    )


def append_window(
    stage: Table, destination: Table, since: date | None, until: date
) -> None:
    """Append the staged rows updated from `since` through `until`. Reruns append duplicates."""
    if destination == stage:
        raise ValueError(f"appending {stage!r} to itself would double its rows")
    destination.append(filter_updated_between(stage.read(), since, until))
