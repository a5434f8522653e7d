"""Shared streaming infrastructure: file sources, checkpoints and idempotent micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cubewright.schemas import SCHEMAS
from cubewright.scratch import scratch_scope
from cubewright.session import session_settings
from cubewright.sinks import FolderTable

# Without a watermark, state grows unbounded. RocksDB keeps it on disk instead of the heap,
# and changelog checkpointing writes only each batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BATCHES_PER_COMPACTION = 50


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files in `folder` as a stream, using the declared schema of `table`."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with its query and batch IDs. Spark replays an unfinished batch on restart.

    Write `notes` as commit metadata so that `is_in` can detect an already committed batch.
    """

    rows: DataFrame
    stream: str
    number: int

    @property
    def notes(self) -> dict[str, str | int]:
        return {"stream": self.stream, "batch": self.number}

    def is_in(self, table: FolderTable) -> bool:
        metadata = table.notes
        if metadata.get("stream", self.stream) != self.stream:
            raise RuntimeError(f"{table!r} was written with another checkpoint")
        return metadata.get("batch", -1) >= self.number

    def append_to(self, table: FolderTable, df: DataFrame) -> None:
        table.append(df, **self.notes)
        if (self.number + 1) % BATCHES_PER_COMPACTION == 0:
            table.gather(BATCHES_PER_COMPACTION)


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under `folder`.

    A job recreated with the same folder resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._tables: list[FolderTable] = []

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Process available data and stop, or trigger every `interval` (e.g. "1 minute") if set."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer().option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with session_settings(self.spark, _STATE_SETTINGS):
            return writer.trigger(**trigger).start()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output as of the last completed batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return the stream writer with its sink configured."""

    def _table(self, name: str) -> FolderTable:
        self._tables.append(FolderTable(self.spark, f"{self.folder}/{name}"))
        return self._tables[-1]

    def _for_each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[MicroBatch], None],
        cache: bool = False,
    ) -> DataStreamWriter:
        """Call `handler` on each batch, then clean up scratch space and obsolete table folders.

        Set `cache` if the handler reads the batch more than once.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            try:
                with scratch_scope():
                    handler(
                        MicroBatch(
                            batch_df.persist() if cache else batch_df,
                            query_id,
                            batch_id,
                        )
                    )
            finally:
                batch_df.unpersist()
            for table in self._tables:
                table.expire()

        return stream_df.writeStream.foreachBatch(process_batch)
