"""Distinct order and SKU counts over trailing windows, from stored daily HyperLogLog sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubewright.jobs.workspace import Workspace
from cubewright.operators.items import filter_updated_between
from cubewright.schemas import UPDATED_ON
from cubewright.sinks import FolderTable
from cubewright.sources.warehouse import Source, open_warehouse

# 2**14 registers: at most 16 KiB per sketch, and a standard error of 0.8%.
HLL_PRECISION = 14

_DISTINCT_COUNT_COLUMNS = {"order": "order_key", "sku": "sku"}


def _build_hll_sketch(column: str) -> Column:
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), HLL_PRECISION
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    # A sketch's estimate depends on insertion order. Union it with itself so that the estimate
    # depends only on the set of values.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def build_daily_summaries(facts: DataFrame) -> DataFrame:
    """Aggregate a row count and bounded-size order and SKU sketches per region and update date."""
    sketches = (
        _build_hll_sketch(column).alias(f"{name}_sketch")
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    )
    return (
        filter_updated_between(facts, None)
        .groupBy("region_name", F.col(UPDATED_ON).alias("activity_dt"))
        .agg(F.count("*").alias("row_count"), *sketches)
    )


def refresh_summaries(summaries: FolderTable, facts: DataFrame, since: date) -> None:
    """Recompute the summaries for update dates on or after `since`, keeping the earlier ones."""
    retained_df = summaries.read().where(F.col("activity_dt") < since)
    summaries.replace(
        retained_df.unionByName(
            build_daily_summaries(filter_updated_between(facts, since))
        )
    )


def compute_trailing_activity(summaries: DataFrame, days: int) -> DataFrame:
    """Aggregate activity per region over the `days` calendar days ending on each summary date."""
    window = (
        Window.partitionBy("region_name")
        .orderBy(F.unix_date("activity_dt"))
        .rangeBetween(1 - days, 0)
    )
    estimates = {
        f"{name}_estimate": _estimate_distinct_count(
            F.hll_union_agg(f"{name}_sketch").over(window)
        )
        for name in _DISTINCT_COUNT_COLUMNS
    }
    totals = {"row_count": F.sum("row_count").over(window), **estimates}
    return summaries.withColumns(totals).select("region_name", "activity_dt", *totals)


def approx_active_orders(
    spark: SparkSession,
    source: Source,
    days: int = 28,
    since: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Estimate the distinct orders and SKUs updated in the trailing `days`, per region and day.

    The daily summaries are persisted, and the result is computed from them alone. Once they exist,
    passing `since` refreshes them incrementally, reading only facts updated on or after that date.
    """
    facts = open_warehouse(spark, source).facts
    summaries = Workspace(spark, output).table("daily_activity")
    if since is not None and summaries.exists():
        refresh_summaries(summaries, facts, since)
    else:
        summaries.replace(build_daily_summaries(facts))
    return compute_trailing_activity(summaries.read(), days)
