"""Find the few entries, among billions, that share a hash with another entry.

With one row per entry, overhead would exceed the payload, so each batch emits one row of arrays per
bucket. Entries that already collide within a batch are spread across all buckets, and only one
representative goes to the hash's own bucket. This limits skew: a hot hash adds just one entry per
batch to that bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cubewright.llm.batches import (
    Columns,
    to_list_array,
    map_groups,
    map_text_batches,
    run_start_mask,
)
from cubewright.llm.documents import shuffle_partitions

Entries = tuple[np.ndarray, Mapping[str, np.ndarray]]

BUCKET_ENTRIES = 1_000_000


def find_colliding_entries(
    texts: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Entries],
    fields: Mapping[str, str],
    expected: int,
) -> DataFrame:
    """Return the `fields` of entries that share a hash with an entry whose field values differ.

    `extract_entries` returns the unsigned hashes and field values for a batch of texts. `fields`
    maps field names to SQL types. `expected` is the estimated total entry count, which determines
    the number of buckets.
    """
    n_buckets = max(shuffle_partitions(texts), expected // BUCKET_ENTRIES)

    def assign_buckets(batch: pa.RecordBatch) -> Columns:
        hashes, columns = extract_entries(batch)
        collides, is_first = _find_collisions(hashes, columns)
        hash_bucket = (hashes % np.uint64(n_buckets)).astype(np.int64)
        uniform_bucket = np.arange(len(hashes)) * n_buckets // max(len(hashes), 1)
        bucket = np.where(
            is_first, hash_bucket, (uniform_bucket + hash_bucket.sum()) % n_buckets
        )
        indices = np.flatnonzero(is_first | collides)
        indices = indices[np.argsort(bucket[indices], kind="stable")]
        starts = np.flatnonzero(run_start_mask(bucket[indices]))
        columns = {
            **columns,
            "hash": (hashes * is_first).view(np.int64),
            "collides": collides,
        }
        offsets = np.append(starts, len(indices))
        packed = {
            name: to_list_array(offsets, values[indices])
            for name, values in columns.items()
        }
        return {"bucket": bucket[indices][starts], **packed}

    def filter_collisions(bucket: pa.Table) -> pa.Table:
        def unpack(name: str) -> np.ndarray:
            return (
                bucket[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            )

        columns = {name: unpack(name) for name in fields}
        collides = unpack("collides") | _find_collisions(unpack("hash"), columns)[0]
        return pa.table({name: values[collides] for name, values in columns.items()})

    shuffle_fields = {**fields, "hash": "long", "collides": "boolean"}
    array_schema = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in shuffle_fields.items()
    )
    bucketed = map_text_batches(texts, assign_buckets, f"bucket long, {array_schema}")
    return map_groups(
        bucketed, "bucket", filter_collisions, ", ".join(map(" ".join, fields.items()))
    )


def _find_collisions(
    hashes: np.ndarray, columns: Columns
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: entries sharing a hash with a different entry, and one entry per hash."""
    order = np.argsort(hashes)
    starts = run_start_mask(hashes[order])
    run_ids = starts.cumsum() - 1
    repeats = np.flatnonzero(~starts)
    run_collides = np.zeros(len(hashes), bool)
    for values in columns.values():
        run_collides[
            run_ids[repeats[values[order[repeats]] != values[order[repeats - 1]]]]
        ] = True
    collides = np.empty_like(run_collides)
    is_first = np.empty_like(run_collides)
    collides[order], is_first[order] = run_collides[run_ids], starts
    return collides, is_first
