"""Streaming version of the cube job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cubewright.jobs.staging import reset_stage
from cubewright.jobs.workspace import STAGE_TABLE, Workspace
from cubewright.operators.items import filter_updated_between
from cubewright.plans.cube import build_cube
from cubewright.schemas import FACTS
from cubewright.sources.warehouse import Warehouse
from cubewright.streaming.job import MicroBatch, StreamJob
from cubewright.windows import RunWindow


class CubeStream(StreamJob):
    """Build cube rows from incoming facts and append them to the staging table exactly once.

    The lookup tables in `warehouse` are static. The staging table is only reset if no batch has
    been committed to it, so a restart preserves previously appended rows.
    """

    def __init__(
        self, facts: DataFrame, warehouse: Warehouse, window: RunWindow, folder: str
    ) -> None:
        super().__init__(facts.sparkSession, folder)
        self._facts, self._window = facts, window
        self._warehouse = warehouse.with_tables({FACTS: facts})
        self._workspace = Workspace(self.spark, folder)
        self._stage = self._table(STAGE_TABLE)

    def read(self) -> DataFrame:
        return self._stage.read()

    def _writer(self) -> DataStreamWriter:
        if not self._stage.notes:
            reset_stage(self._stage, self._workspace.cube(self._warehouse))
        facts_in_window = filter_updated_between(
            self._facts, self._window.since, self._window.until
        )
        return self._for_each_batch(facts_in_window, self._apply)

    def _apply(self, batch: MicroBatch) -> None:
        if not batch.is_in(self._stage):
            batch.append_to(
                self._stage, build_cube(batch.rows, self._warehouse, self._window)
            )
