"""Stream-stream join of order items with in-store app records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cubewright.functions.rules import order_channel
from cubewright.schemas import ITEM_KEY, UPDATED_AT
from cubewright.session import session_settings
from cubewright.sources.warehouse import Warehouse
from cubewright.streaming.job import StreamJob
from cubewright.streaming.repeats import deduplicate_stream

_JOIN_STATE_SETTINGS = {
    # Tracking the state row count costs a read before each write and only feeds progress metrics.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per join partition instead of four. Existing checkpoints keep their format.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Otherwise every state store preallocates megabytes of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class StoreAttribution(StreamJob):
    """Attribute each distinct item state to every employee and store that placed the item.

    This is a stream-stream join, so either side may arrive first. Both sides are deduplicated
    before the join, and app records without a matching store never enter the join state.

    To avoid skew from items with many states, the join key is salted into `num_salts` buckets and
    app records are replicated to each. `num_salts` must not change after the first run.
    """

    def __init__(
        self,
        facts: DataFrame,
        app_items: DataFrame,
        warehouse: Warehouse,
        folder: str,
        num_salts: int = 8,
    ) -> None:
        super().__init__(facts.sparkSession, folder)
        app_records = app_items.select(F.col("item_key").alias(ITEM_KEY), "client_key")
        salted_app_records = (
            deduplicate_stream(app_records, app_records.columns)
            .join(warehouse.employees.distinct(), "client_key")
            .join(
                warehouse.stores.distinct().withColumn("in_store", F.lit(True)),
                "store_key",
            )
            .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))))
        )
        dedup_keys = [ITEM_KEY, UPDATED_AT]
        salted_states = deduplicate_stream(
            facts.select(*dedup_keys, "mobile_order"), dedup_keys
        ).withColumn("salt", F.pmod(F.hash(UPDATED_AT), num_salts))
        self._matches = salted_states.join(
            salted_app_records, [ITEM_KEY, "salt"]
        ).select(
            ITEM_KEY,
            UPDATED_AT,
            "client_key",
            "store_key",
            "store_name",
            order_channel().alias("order_channel"),
        )
        self._path = f"{folder}/attributions"

    def start(self, interval: str | None = None) -> StreamingQuery:
        with session_settings(self.spark, _JOIN_STATE_SETTINGS):
            return super().start(interval)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._matches.schema).parquet(self._path)

    def _writer(self) -> DataStreamWriter:
        return self._matches.writeStream.format("parquet").option("path", self._path)
