"""Item status history as a type 2 slowly changing dimension (SCD)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cubewright.functions.rules import upper_status
from cubewright.operators.ordering import BlockWindow
from cubewright.schemas import ITEM_KEY, UPDATED_AT
from cubewright.sinks.upsert import (
    ITEMS_PER_RANGE,
    partition_by_key_range,
    read_matching_rows,
    upsert,
)
from cubewright.streaming.job import MicroBatch, StreamJob

_HISTORY_SCHEMA = (
    f"{ITEM_KEY} bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, status string, "
    "previous_status string"
)


def build_status_intervals(states: DataFrame) -> DataFrame:
    """Collapse each item's consecutive states with the same status into one validity interval.

    `states` must be distinct and timestamped. An item's intervals have no gaps or overlaps.
    """
    item_window = BlockWindow(group=[ITEM_KEY], order=[UPDATED_AT])
    blocks = item_window.split(states).withColumn("state", F.struct("status"))
    status_changes = item_window.with_previous(blocks, "previous", "state").where(
        ~F.col("state").eqNullSafe(F.col("previous"))
    )
    return item_window.with_next(status_changes, "valid_to", UPDATED_AT).select(
        ITEM_KEY,
        F.col(UPDATED_AT).alias("valid_from"),
        "valid_to",
        "status",
        F.col("previous.status").alias("previous_status"),
    )


class StatusHistory(StreamJob):
    """Maintain validity intervals for each item's upper-cased status.

    Late-arriving data can split an interval or move its start, so all states are retained and the
    intervals are recomputed for every item in a batch. Rows with a null update time are ignored.
    """

    def __init__(
        self, facts: DataFrame, folder: str, items_per_range: int = ITEMS_PER_RANGE
    ) -> None:
        super().__init__(facts.sparkSession, folder)
        self._arriving = facts.where(F.col(UPDATED_AT).isNotNull()).select(
            ITEM_KEY, UPDATED_AT, upper_status().alias("status")
        )
        self._states = self._table("item_states")
        self._states.create_if_missing(
            self._arriving.schema, partition_by_key_range(items_per_range)
        )
        self._history = self._table("status_history")
        self._history.create_if_missing(
            StructType.fromDDL(_HISTORY_SCHEMA), partition_by_key_range(items_per_range)
        )

    def read(self) -> DataFrame:
        return self._history.read()

    def _writer(self) -> DataStreamWriter:
        return self._for_each_batch(self._arriving, self._apply, cache=True)

    def _apply(self, batch: MicroBatch) -> None:
        if not batch.is_in(self._states):
            batch.append_to(self._states, batch.rows.distinct())
        if not batch.is_in(self._history):
            item_keys = batch.rows.select(ITEM_KEY)
            intervals = build_status_intervals(
                read_matching_rows(self._states, item_keys).distinct()
            )
            upsert(self._history, intervals, item_keys, **batch.notes)
