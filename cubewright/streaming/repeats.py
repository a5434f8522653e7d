"""Streaming deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate `stream_df` on `keys`, emitting each row when it first arrives.

    Streaming deduplication has no partial aggregation, so all duplicates of a row would go to one
    task. To limit skew, each Arrow batch is deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.table(batch)
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    return stream_df.mapInArrow(
        deduplicate_batches, stream_df.schema.toNullable()
    ).dropDuplicates(keys)
