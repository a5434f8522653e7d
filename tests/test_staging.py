from dataclasses import replace
from datetime import date, datetime
from threading import Barrier

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cubewright.jobs import staging
from cubewright.jobs.workspace import Workspace
from cubewright.plans import sales_cube
from cubewright.schemas import SchemaMismatchError
from cubewright.sinks import CatalogTable, FolderTable
from cubewright.windows import BACKFILL_WINDOW, DAILY_WINDOW
from tests.support import make_fact_row, create_test_warehouse, values


def create_january_df(spark, first_day, last_day):
    """Return one row per day of January 2023 from `first_day` to `last_day`, inclusive."""
    days_df = spark.range(first_day, last_day + 1, numPartitions=1)
    return days_df.selectExpr(
        "id", "-id AS other", "make_date(2023, 1, id) AS item_updated_at_dt"
    )


def test_table_equality_normalises_paths_and_names(spark, tmp_path):
    assert FolderTable(spark, f"file://{tmp_path}/x/../t/") == FolderTable(
        spark, tmp_path / "t"
    )
    assert CatalogTable(spark, "Default.Cube") == CatalogTable(spark, "cube")


def test_managed_catalog_table_is_never_dropped(spark, tmp_path):
    spark.range(2).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not external"):
        CatalogTable(spark, "precious", str(tmp_path)).recreate(spark.range(1).schema)
    assert spark.table("precious").count() == 2


@pytest.fixture
def warehouse(spark):
    return create_test_warehouse(
        spark, [make_fact_row(1, "2023-02-01"), *[make_fact_row(2, "2023-07-04")] * 2]
    )


def test_rerun_recovers_from_failed_load(spark, warehouse):
    workspace = Workspace(spark)
    stage, cube = workspace.stage(), workspace.cube()
    staging.run_load(warehouse, DAILY_WINDOW, stage, cube)

    failing_status = F.when(
        F.col("sales_item_key") == 2, F.raise_error("stopped")
    ).otherwise("fine")
    with pytest.raises(PySparkException, match="stopped"):
        staging.load_stage(
            sales_cube(spark, warehouse).withColumn("status", failing_status),
            stage,
            cube,
        )
    assert stage.read().isEmpty()

    rerun_time = datetime(2023, 7, 5, 8)
    staging.run_load(
        warehouse, replace(BACKFILL_WINDOW, clock=rerun_time), workspace.stage(), cube
    )
    staged_rows = values(stage.read(), "sales_item_key", "last_refresh_time")
    assert staged_rows == [(1, rerun_time), (2, rerun_time), (2, rerun_time)]
    assert cube.read().isEmpty()


def test_loads_run_concurrently_and_failures_are_isolated(spark, warehouse, tmp_path):
    append_barrier = Barrier(2, timeout=120)

    class SynchronisedTable(FolderTable):
        def append(self, df):
            append_barrier.wait()
            if self is failing_stage:
                raise OSError("disk full")
            super().append(df)

    failing_stage = SynchronisedTable(spark, tmp_path / "a")
    daily_stage = SynchronisedTable(spark, tmp_path / "b")
    cube = Workspace(spark).cube()
    with pytest.raises(OSError, match="disk full"):
        staging.run_loads_concurrently(
            warehouse,
            [(BACKFILL_WINDOW, failing_stage), (DAILY_WINDOW, daily_stage)],
            cube,
        )
    assert values(daily_stage.read(), "sales_item_key") == [(2,), (2,)]

    with pytest.raises(ValueError, match="a stage each"):
        staging.run_loads_concurrently(
            warehouse,
            [(BACKFILL_WINDOW, daily_stage), (DAILY_WINDOW, daily_stage)],
            cube,
        )
