"""Streaming metrics for item update activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cubewright.functions.aggregates import sum_amount
from cubewright.functions.rules import upper_status
from cubewright.schemas import ITEM_KEY, UPDATED_AT
from cubewright.scratch import materialise
from cubewright.sinks.upsert import partition_by_key_range, upsert
from cubewright.streaming.job import MicroBatch, StreamJob
from cubewright.streaming.repeats import deduplicate_stream


class UpdateActivity(StreamJob):
    """Aggregate update count and value per status over sliding windows of timezone-naive event time.

    Updates are deduplicated in the state store, so a redelivered update counts once. Each
    micro-batch emits the windows it changed, which are upserted into the output table.
    """

    def __init__(
        self,
        facts: DataFrame,
        folder: str,
        length: str = "24 hours",
        slide: str = "6 hours",
    ) -> None:
        super().__init__(facts.sparkSession, folder)
        timestamped_facts = facts.where(F.col(UPDATED_AT).isNotNull())
        updates = timestamped_facts.select(
            ITEM_KEY, UPDATED_AT, upper_status().alias("status"), "price"
        )
        self._windows = (
            deduplicate_stream(updates, [ITEM_KEY, UPDATED_AT])
            .groupBy(F.window(UPDATED_AT, length, slide), "status")
            .agg(
                F.count("*").alias("update_count"),
                sum_amount("price").alias("updated_value"),
            )
            .select(
                F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                "status",
                "update_count",
                "updated_value",
            )
        )
        self._activity = self._table("update_activity")
        quarterly_partitioning = partition_by_key_range(
            91, "unix_date(date(window_start))"
        )
        self._activity.create_if_missing(self._windows.schema, quarterly_partitioning)

    def read(self) -> DataFrame:
        return self._activity.read()

    def _writer(self) -> DataStreamWriter:
        return self._for_each_batch(self._windows, self._store).outputMode("update")

    def _store(self, batch: MicroBatch) -> None:
        # Materialise replayed batches too: Spark only commits state when a batch is evaluated.
        changed_windows = materialise(batch.rows, "changed-windows")
        if not batch.is_in(self._activity):
            upsert(
                self._activity,
                changed_windows,
                changed_windows.select("window_start", "status"),
                **batch.notes,
            )
