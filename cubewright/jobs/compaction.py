"""Compact the input tables to one row per item, and one set of terms per SKU and day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright.jobs.workspace import Workspace
from cubewright.milestones import DELIVERED
from cubewright.operators.items import get_latest_items, filter_updated_between
from cubewright.operators.terms import END, START, TERM_COLUMNS, resolve_effective_terms
from cubewright.schemas import ITEM_KEY, UPDATED_AT, UPDATED_ON
from cubewright.session import small_sort_tasks
from cubewright.sinks import FolderTable
from cubewright.sources.warehouse import Source, open_warehouse

_MONTH, _UNDATED = "updated_month", "undated"


def compact_facts(facts: DataFrame, table: FolderTable) -> None:
    """Overwrite `table` with each item's latest state, row count and state count.

    The table is partitioned by update month, with a separate partition for null update dates.
    Full rows are shuffled once, by item key, and written by the tasks that deduplicate them.
    """
    states = facts.groupBy(ITEM_KEY, UPDATED_AT).count()
    counts = states.groupBy(ITEM_KEY).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("state_count")
    )
    month_expr = f"coalesce(string(year({UPDATED_ON}) * 100 + month({UPDATED_ON})), '{_UNDATED}')"
    with small_sort_tasks(facts):
        latest_items = get_latest_items(facts).join(counts, ITEM_KEY)
        table.replace(latest_items, partition_by={_MONTH: month_expr}, rebalance=False)


def items_updated_since(table: FolderTable, since: date) -> DataFrame:
    """Read items updated on or after `since` from a compacted table, pruning older partitions."""
    months = table.partition_values(_MONTH) - {_UNDATED}
    recent_months = {
        month for month in months if int(month) >= since.year * 100 + since.month
    }
    return filter_updated_between(table.read({_MONTH: recent_months}), since)


def current_items(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each order item's latest state, partitioned by update month for incremental reads."""
    table = Workspace(spark, output).table("current_items")
    compact_facts(open_warehouse(spark, source).facts, table)
    state_columns = [
        UPDATED_AT,
        UPDATED_ON,
        "status",
        "price",
        "last_dc_status",
        DELIVERED,
    ]
    return table.read().select(ITEM_KEY, *state_columns, "row_count", "state_count")


def terms_timeline(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the dated terms as non-overlapping validity ranges to prevent join fan-out.

    Overlaps are resolved by latest start, then latest end, highest rate and highest subsidy. An
    older range applies again after a newer range nested inside it ends.
    """
    timeline = resolve_effective_terms(
        open_warehouse(spark, source).dated_terms, ties=[END, *TERM_COLUMNS]
    )
    table = Workspace(spark, output).table("terms_timeline")
    table.replace(timeline.withColumnsRenamed({START: "valid_from", END: "valid_to"}))
    return table.read()
