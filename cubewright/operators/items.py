"""Filter fact rows by update date, or deduplicate them to the latest record per order item."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cubewright.schemas import ITEM_KEY, UPDATED_AT, UPDATED_ON


def filter_updated_between(
    df: DataFrame, since: date | None, until: date | None = None
) -> DataFrame:
    """Return rows updated between `since` and `until`, inclusive. `None` means unbounded.

    Rows with a null update date are dropped. The bounds are literals, allowing predicate pushdown.
    """
    updated_on = F.col(UPDATED_ON)
    condition = updated_on.isNotNull()
    if since is not None:
        condition &= updated_on >= since
    if until is not None:
        condition &= updated_on <= until
    return df.where(condition)


def get_latest_items(facts: DataFrame) -> DataFrame:
    """Return the latest record for each item, treating a null update time as the oldest.

    Spark runs a first-row filter as a partial group limit before the shuffle, so each input
    partition emits at most one row per item, however many versions and duplicates it has. Column
    pruning ensures that only the columns used downstream are read and shuffled.
    """
    newest_first = Window.partitionBy(ITEM_KEY).orderBy(F.desc_nulls_last(UPDATED_AT))
    ranked = facts.withColumn("_recency", F.row_number().over(newest_first))
    return ranked.where("_recency = 1").drop("_recency")
