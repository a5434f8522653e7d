"""Upserts into a table partitioned by key range.

When keys increase over time, recent and frequently updated rows fall into a few ranges, so the cost
of an upsert scales with the affected ranges rather than the table's full history.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubewright.operators.joins import fits_broadcast, lookup_join
from cubewright.schemas import ITEM_KEY
from cubewright.sinks.folder import (
    WRITERS_PER_PARTITION,
    PartitionFilter,
    FolderTable,
    Partitioning,
)

# Set to about one day of new items, so that a run touches tens of ranges.
ITEMS_PER_RANGE = 4_000_000
# Range IDs wrap around at this limit, which caps the partition count for any key distribution.
MAX_RANGES = 4096

_RANGE_COLUMN = "key_range"


def partition_by_key_range(
    width: int = ITEMS_PER_RANGE, key: str = ITEM_KEY
) -> Partitioning:
    """Partition by ranges of `width` consecutive values of `key`, a numeric SQL expression."""
    return {_RANGE_COLUMN: f"pmod(coalesce({key} div {int(width)}, 0), {MAX_RANGES})"}


def read_matching_rows(table: FolderTable, keys_df: DataFrame) -> DataFrame:
    """Read the rows of `table` that match `keys_df`, using all of its columns as the join key."""
    return _join_keys(
        table.read(_build_range_filter(table, keys_df)), keys_df, "left_semi"
    )


def read_candidate_rows(table: FolderTable, keys_df: DataFrame) -> DataFrame:
    """Like `read_matching_rows`, but return whole key ranges if filtering would require a shuffle.

    Use this when the caller joins on the same keys afterwards.
    """
    existing_df = table.read(_build_range_filter(table, keys_df))
    return (
        _join_keys(existing_df, keys_df, "left_semi")
        if fits_broadcast(keys_df)
        else existing_df
    )


def upsert(
    table: FolderTable, updates_df: DataFrame, keys_df: DataFrame, **notes: Any
) -> None:
    """Atomically delete the rows that match `keys_df` and insert `updates_df`."""

    def merge(existing_df: DataFrame) -> DataFrame:
        return _join_keys(existing_df, keys_df, "left_anti").unionByName(updates_df)

    table.update(_build_range_filter(table, keys_df), merge, **notes)


def upsert_newer(
    table: FolderTable,
    updates_df: DataFrame,
    keys_df: DataFrame,
    version: str,
    **notes: Any,
) -> None:
    """Upsert `updates_df`, keeping existing rows whose `version` is equal or newer.

    `updates_df` must have one row per key in `keys_df`. A null version is treated as the oldest.
    The table's partition columns must be derived from the key, so that the shuffle that distributes
    rows to writer tasks also co-locates each key's existing and incoming rows.
    """
    shuffle_keys = {name: F.expr(sql) for name, sql in table.partition_by.items()}
    shuffle_keys["_writer"] = F.pmod(
        F.xxhash64(*keys_df.columns), WRITERS_PER_PARTITION
    )
    key_window = Window.partitionBy(*shuffle_keys, *keys_df.columns)
    recency_rank = F.row_number().over(
        key_window.orderBy(F.desc_nulls_last(version), "_arriving")
    )

    def merge(existing_df: DataFrame) -> DataFrame:
        return (
            existing_df.withColumn("_arriving", F.lit(False))
            .unionByName(updates_df.withColumn("_arriving", F.lit(True)))
            .withColumns(shuffle_keys)
            .repartition(*shuffle_keys)
            .withColumn("_recency", recency_rank)
            .where("_recency = 1")
            .select(*existing_df.columns)
        )

    table.update(_build_range_filter(table, keys_df), merge, rebalance=False, **notes)


def _build_range_filter(table: FolderTable, keys_df: DataFrame) -> PartitionFilter:
    if _RANGE_COLUMN not in table.partition_by:
        return {}
    (ranges,) = keys_df.agg(
        F.collect_set(F.expr(table.partition_by[_RANGE_COLUMN]))
    ).first()
    return {_RANGE_COLUMN: set(map(str, ranges))}


def _join_keys(existing_df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    return lookup_join(
        existing_df, keys_df.distinct(), keys_df.columns, how, nulls_match=True
    )
