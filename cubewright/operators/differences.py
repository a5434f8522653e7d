"""Multiset comparison of cube rows, using row hashes to avoid shuffling wide rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubewright.identifiers import quote_identifier
from cubewright.schemas import ITEM_KEY, conform_to_schema

REFRESHED_AT = "last_refresh_time"


def count_row_occurrences(
    stored: DataFrame, expected: DataFrame, **kept: Column
) -> DataFrame:
    """Return each distinct row's item key, `kept` columns, and `stored` and `expected` counts.

    Comparison is null-safe and covers every column except the refresh time. Rows are identified
    by a 64-bit hash, which only needs to be unique among the rows of one item.
    """
    names = [
        quote_identifier(name)
        for name in stored.columns
        if name.lower() != REFRESHED_AT
    ]
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    row_hash = F.expr(
        f"xxhash64({', '.join(f'{name}, isnull({name})' for name in names)})"
    )
    group_keys = {ITEM_KEY: F.col(ITEM_KEY), "digest": row_hash, **kept}
    columns = [column.alias(name) for name, column in group_keys.items()]
    combined = stored.select(*columns, F.lit(True).alias("is_stored")).union(
        conform_to_schema(expected, stored.schema, "expected rows").select(
            *columns, F.lit(False)
        )
    )
    return combined.groupBy(*group_keys).agg(
        F.count_if("is_stored").alias("stored"),
        F.count_if(~F.col("is_stored")).alias("expected"),
    )
