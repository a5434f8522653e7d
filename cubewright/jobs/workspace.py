"""Table locations within a deployment's output folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cubewright.identifiers import validate_identifier
from cubewright.plans.layout import CUBE_SCHEMA, build_cube_schema
from cubewright.scratch import create_scratch_folder
from cubewright.sinks import FolderTable
from cubewright.sinks.upsert import ITEMS_PER_RANGE, partition_by_key_range
from cubewright.sources.warehouse import Warehouse

CUBE_TABLE = "sales_cube"
STAGE_TABLE = "sales_cube_stage"

# A cube row is finished once it is delivered, rejected or canceled. Only unfinished rows need
# their ages refreshed.
FINISHED = "finished"
IS_FINISHED = (
    "coalesce(last_deliver_date, last_reject_date, last_cancel_date) IS NOT NULL"
)


class Workspace:
    """Access to the tables under `folder`, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self._spark = spark
        self.folder = folder or create_scratch_folder(spark, "workspace")

    def table(self, name: str) -> FolderTable:
        return FolderTable(self._spark, f"{self.folder}/{validate_identifier(name)}")

    def stage(self, run_name: str | None = None) -> FolderTable:
        """Return the staging table. Concurrent runs must each use a distinct `run_name`."""
        return self.table(f"{STAGE_TABLE}_{run_name}" if run_name else STAGE_TABLE)

    def cube(
        self, warehouse: Warehouse | None = None, items_per_range: int = ITEMS_PER_RANGE
    ) -> FolderTable:
        """Return the published cube. If missing, create it empty with types from `warehouse`."""
        cube = self.table(CUBE_TABLE)
        if not cube.exists():
            schema = (
                build_cube_schema(lambda t: warehouse.table(t).schema)
                if warehouse
                else CUBE_SCHEMA
            )
            cube.create_if_missing(
                schema,
                {FINISHED: IS_FINISHED, **partition_by_key_range(items_per_range)},
            )
        return cube
