"""Resolve each SKU's overlapping effective-dated terms into non-overlapping date ranges.

Inputs and outputs share the columns `sku`, `sub_start_date` and `sub_end_date` (both inclusive), so
an output can be joined like the source table and matches each item at most once. Ranges are
aggregated by date before any window function, so the work per SKU is bounded by the number of
calendar dates, regardless of its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cubewright.milestones import CREATED
from cubewright.operators.joins import RangeCondition

START, END = "sub_start_date", "sub_end_date"
TERM_COLUMNS = ["commission_rate", "subsidy_amount"]

# Terms apply to items ordered within their date range.
EFFECTIVE_DATE_RANGE = RangeCondition(CREATED, START, END)


def _filter_valid_ranges(terms: DataFrame) -> DataFrame:
    return terms.where(F.col("sku").isNotNull() & (F.col(START) <= F.col(END)))


def _sku_window_by_start() -> WindowSpec:
    return Window.partitionBy("sku").orderBy(START)


def _day_before_next_start() -> Column:
    return F.date_sub(F.lead(START).over(_sku_window_by_start()), 1)


def compute_coverage_depths(terms: DataFrame) -> DataFrame:
    """Return maximal date ranges of constant `depth`, the number of the SKU's rows covering them.

    The ranges span from a SKU's first start date to its last end date, so gaps have depth 0.
    """
    boundaries = F.array(
        F.struct(F.col(START), F.lit(1).alias("change")),
        F.struct(F.date_add(END, 1).alias(START), F.lit(-1).alias("change")),
    )
    depth_changes = (
        _filter_valid_ranges(terms)
        .select("sku", F.inline(boundaries))
        .groupBy("sku", START)
        .agg(F.sum("change").alias("change"))
        .where(F.col("change") != 0)
    )
    ranges = depth_changes.select(
        "sku",
        START,
        _day_before_next_start().alias(END),
        F.sum("change").over(_sku_window_by_start()).alias("depth"),
    )
    return ranges.where(F.col(END).isNotNull())


def resolve_effective_terms(terms: DataFrame, ties: Sequence[str]) -> DataFrame:
    """Return maximal ranges of covered dates with a constant commission rate and subsidy.

    On each date, the covering row with the latest start date applies. Ties are broken by the
    `ties` columns in descending order, nulls last.
    """
    boundary_terms = _resolve_terms_at_boundaries(
        _build_candidate_ranges(_filter_valid_ranges(terms), ties)
    )
    segments = boundary_terms.withColumn(END, _day_before_next_start()).where(
        F.isnotnull("winner")
    )
    return _merge_adjacent_ranges(segments.select("sku", START, END, "winner.terms"))


def join_days_to_runs(days: DataFrame, ranges: DataFrame) -> DataFrame:
    """Inner join `days` (one row per `sku` and creation date) to the range containing each date.

    A SKU's ranges must not overlap. This is an as-of join over the sorted union of both inputs,
    which avoids comparing every date with every range.
    """
    range_columns = [name for name in ranges.columns if name != "sku"]
    range_starts = ranges.select(
        "sku", F.col(START).alias(CREATED), F.struct(*range_columns).alias("run")
    )
    as_of_window = Window.partitionBy("sku").orderBy(CREATED, F.isnull("run"))
    return (
        days.unionByName(range_starts, allowMissingColumns=True)
        .withColumn("latest", F.last("run", ignorenulls=True).over(as_of_window))
        .where(F.isnull("run") & (F.col(CREATED) <= F.col(f"latest.{END}")))
        .select(*days.columns, "latest.*")
    )


def _resolve_terms_at_boundaries(candidates: DataFrame) -> DataFrame:
    """Return the most recently agreed candidate covering each boundary date, or null if none does.

    The boundary dates are each candidate's first day and the day after its last.

    As in an interval tree, a candidate is assigned to the smallest power-of-two block of days that
    contains it, so it spans the block's midpoint. Within each half, a running maximum towards the
    midpoint gives the block's best candidate for any date. Each date is probed once per block size
    used by its SKU, so the work is linear rather than quadratic in the number of candidates.
    """

    def day_index(column: str) -> Column:
        return F.unix_date(column).cast("long") + 2**31

    def build_event(day: Column, levels: Column, candidate: Column) -> Column:
        return F.struct(
            day.alias(START), levels.alias("levels"), candidate.alias("claim")
        )

    level = (
        F.length(F.bin(day_index("first_day").bitwiseXOR(day_index("last_day")))) - 1
    )
    with_levels = candidates.withColumn("level", level).withColumn(
        "levels", F.collect_set("level").over(Window.partitionBy("sku"))
    )
    candidate = F.struct("agreed_on", "terms")
    candidate_level = F.array("level")
    endpoints = (
        build_event(F.col(day), candidate_level, candidate)
        for day in ("first_day", "last_day")
    )
    probe_dates = (F.col("first_day"), F.date_add("last_day", 1))
    probes = (build_event(day, F.col("levels"), F.lit(None)) for day in probe_dates)
    events = with_levels.select("sku", F.inline(F.array(*endpoints, *probes)))
    events = events.withColumn("level", F.explode("levels"))
    half_block_id = F.call_function("shiftright", day_index(START), F.col("level"))
    towards_midpoint = F.when(half_block_id % 2 == 0, day_index(START)).otherwise(
        -day_index(START)
    )
    best_candidate = F.max("claim").over(
        Window.partitionBy("sku", "level", half_block_id).orderBy(towards_midpoint)
    )
    probe_results = events.withColumn("best", best_candidate).where(F.isnull("claim"))
    return probe_results.groupBy("sku", START).agg(F.max("best").alias("winner"))


def _build_candidate_ranges(ranges: DataFrame, ties: Sequence[str]) -> DataFrame:
    """Clip each range to the dates where it ranks first among those with its SKU and start date."""
    distinct_ranges = ranges.groupBy("sku", START, END).agg(
        F.max(F.struct(*ties)).alias("best")
    )
    higher_ranked = (
        Window.partitionBy("sku", START)
        .orderBy(F.desc("best"), F.desc(END))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = distinct_ranges.repartition("sku").select(
        "sku",
        F.col(START).alias("agreed_on"),
        F.coalesce(F.date_add(F.max(END).over(higher_ranked), 1), START).alias(
            "first_day"
        ),
        F.col(END).alias("last_day"),
        F.struct(*(f"best.{name}" for name in TERM_COLUMNS)).alias("terms"),
    )
    return candidates.where(F.col("first_day") <= F.col("last_day"))


def _merge_adjacent_ranges(segments: DataFrame) -> DataFrame:
    is_adjacent = F.datediff(START, F.lag(END).over(_sku_window_by_start())) == 1
    extends_previous = is_adjacent & (
        F.lag("terms").over(_sku_window_by_start()) == F.col("terms")
    )
    return (
        segments.withColumn("opens", F.when(extends_previous, 0).otherwise(1))
        .withColumn("run", F.sum("opens").over(_sku_window_by_start()))
        .groupBy(
            "sku", "run", *(F.col(f"terms.{name}").alias(name) for name in TERM_COLUMNS)
        )
        .agg(F.min(START).alias(START), F.max(END).alias(END))
        .select("sku", START, END, *TERM_COLUMNS)
    )
