"""Entry points that build cube rows from the input tables and load them into a staging table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright.jobs import staging
from cubewright.jobs.workspace import STAGE_TABLE, Workspace
from cubewright.plans.cube import sales_cube
from cubewright.plans.layout import DIGEST_COLUMNS
from cubewright.sinks import CatalogTable, FolderTable
from cubewright.sources.warehouse import Source, open_warehouse
from cubewright.windows import BACKFILL_WINDOW, DEFAULT_CLOCK, RunWindow

# Columns most easily corrupted by a text round trip: free text, decimals, old dates and a double.
ROUND_TRIP_COLUMNS = """
    sales_item_key item_updated_at_ts status price discount_amount seller_name store_name url_key
    sales_item_rules_applied last_dc_status last_status_sub_reason last_ready_to_ship_dt
    last_ready_to_ship_time rts_to_today_wk
""".split()

# The default backfill's date range, followed by the month that starts on its last day.
APPENDED_PERIODS = (
    (BACKFILL_WINDOW.since, BACKFILL_WINDOW.as_of),
    (BACKFILL_WINDOW.as_of, date(2023, 6, 30)),
)


def _load_stage(
    spark: SparkSession, source: Source, window: RunWindow, workspace: Workspace
) -> FolderTable:
    warehouse = open_warehouse(spark, source)
    stage = workspace.stage()
    staging.load_stage(
        sales_cube(spark, warehouse, window), stage, workspace.cube(warehouse)
    )
    return stage


def sales_cube_backfill(
    spark: SparkSession,
    source: Source,
    window: RunWindow = BACKFILL_WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Stage the cube rows for all items updated in `window`."""
    return _load_stage(spark, source, window, Workspace(spark, output)).read()


def sales_cube_daily(
    spark: SparkSession,
    source: Source,
    run_time: datetime = DEFAULT_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Stage the cube rows for items updated since the previous day, with ages as of `run_time`."""
    return sales_cube_backfill(spark, source, RunWindow.daily(run_time), output)


def sales_cube_concurrent_runs(
    spark: SparkSession,
    source: Source,
    window: RunWindow = BACKFILL_WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Run the `window` backfill and that day's daily load concurrently, staging them separately."""
    warehouse = open_warehouse(spark, source)
    workspace = Workspace(spark, output)
    run_windows = {"backfill": window, "daily": RunWindow.daily(window.clock)}
    stages = {name: workspace.stage(name) for name in run_windows}
    loads = [(run_windows[name], stage) for name, stage in stages.items()]
    staging.run_loads_concurrently(warehouse, loads, workspace.cube(warehouse))
    digests = (
        stage.read().select(F.lit(name).alias("run_name"), *DIGEST_COLUMNS)
        for name, stage in stages.items()
    )
    return reduce(DataFrame.unionByName, digests)


def stage_load(
    spark: SparkSession,
    source: Source,
    window: RunWindow = BACKFILL_WINDOW,
    output: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Load a staging table registered in the Spark catalog as `table`.

    A table in scratch space gets a unique name by default, so it cannot replace a persistent one.
    """
    warehouse = open_warehouse(spark, source)
    workspace = Workspace(spark, output)
    table_name = table or (STAGE_TABLE if output else f"{STAGE_TABLE}_{uuid4().hex}")
    stage = CatalogTable(spark, table_name, f"{workspace.folder}/catalog")
    staging.run_load(warehouse, window, stage, workspace.cube(warehouse))
    return stage.read()


def stage_bulk_load(
    spark: SparkSession,
    source: Source,
    window: RunWindow = BACKFILL_WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Load the staging table through delimited text files, as a warehouse bulk loader would."""
    warehouse = open_warehouse(spark, source)
    workspace = Workspace(spark, output)
    stage = workspace.stage()
    staging.bulk_load_stage(
        sales_cube(spark, warehouse, window), stage, workspace.cube(warehouse)
    )
    return stage.read().select(*ROUND_TRIP_COLUMNS)


def stage_reset(
    spark: SparkSession,
    source: Source,
    window: RunWindow = BACKFILL_WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Perform a dry run: load the staging table, then reset it so nothing is left to publish.

    Returns the table's column and row counts before and after the reset.
    """
    workspace = Workspace(spark, output)
    stage = _load_stage(spark, source, window, workspace)
    loaded_df = stage.read()
    staging.reset_stage(stage, workspace.cube())

    def get_counts(phase: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.lit(phase).alias("moment"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
        )

    return get_counts("loaded", loaded_df).unionByName(
        get_counts("reset", stage.read())
    )


def stage_window_append(
    spark: SparkSession,
    source: Source,
    window: RunWindow = BACKFILL_WINDOW,
    periods: Sequence[tuple[date | None, date]] = APPENDED_PERIODS,
    output: str | None = None,
) -> DataFrame:
    """Load the staging table, then archive the rows updated in each inclusive date range.

    The archive is append-only, so overlapping periods produce duplicate rows.
    """
    workspace = Workspace(spark, output)
    stage = _load_stage(spark, source, window, workspace)
    archive = workspace.table("sales_cube_archive")
    archive.create_if_missing(stage.read().schema)
    for since, until in periods:
        staging.append_window(stage, archive, since, until)
    return archive.read().select(*DIGEST_COLUMNS)


def window_append(
    spark: SparkSession,
    source: Source,
    window: RunWindow = BACKFILL_WINDOW,
    output: str | None = None,
) -> DataFrame:
    """Stage a run, then archive the rows updated from `window.since` through `window.as_of`."""
    return stage_window_append(
        spark, source, window, [(window.since, window.as_of)], output
    )
