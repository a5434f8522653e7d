"""Detect weeks in which fulfilment metrics deviate from a seller's or region's baseline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubewright import milestones
from cubewright.functions.aggregates import safe_divide
from cubewright.functions.dates import week_start
from cubewright.functions.rules import closing_date
from cubewright.milestones import CANCELED, FIRST_DELIVERED, REJECTED
from cubewright.scratch import materialise
from cubewright.sources.warehouse import Source, Warehouse, open_warehouse
from cubewright.windows import DAILY_WINDOW

# Start and end milestones of each monitored stage. Durations are in working days.
STAGES = {
    "confirmation_days": (milestones.CREATED, milestones.CONFIRMED),
    "preparation_days": (milestones.CONFIRMED, milestones.READY_TO_SHIP),
    "dispatch_days": (milestones.READY_TO_SHIP, milestones.SHIPPED),
    "delivery_days": (milestones.SHIPPED, FIRST_DELIVERED),
}

# Durations are scaled to [0, 1), reaching 0.5 at this many days. Every duration contributes, but a
# single outlier or placeholder date cannot dominate its week.
HALF_SLOW_DAYS = 10

# Return window in calendar days after delivery. Items count only once their window has elapsed.
RETURN_DAYS = 14

# Strength of the marketplace-wide prior for each series, as pseudo-counts of items and weeks.
PRIOR_ITEMS, PRIOR_WEEKS = 10, 4

# Variance floor for an item's scaled duration, so that a constant series tolerates some delay.
MIN_VARIANCE = 0.002

# The median absolute value of a standard normal variable.
_NORMAL_MEDIAN_DEVIATION = 0.6745

_SERIES = ["scope_name", "seller_key", "region_name", "measure_name"]
_SUMS = ["item_count", "total", "squares"]


def _build_observations(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return one `value` per item and measure, in the week the stage ended or the item closed."""

    def make_observation(name: str, day: Column, value: Column) -> Column:
        return F.struct(
            F.lit(name).alias("measure_name"),
            day.alias("day"),
            value.cast("double").alias("value"),
        )

    def scale_duration(start: str, end: str) -> Column:
        """Scale a stage's duration to [0, 1), treating negative (back-dated) durations as zero."""
        days = warehouse.calendar.days_between(start, end)
        return (days + F.abs(days)) / 2 / (F.abs(days) + HALF_SLOW_DAYS)

    durations = (
        make_observation(name, F.col(date_cols[1]), scale_duration(*date_cols))
        for name, date_cols in STAGES.items()
    )
    delivery_attempt_date = F.coalesce(FIRST_DELIVERED, REJECTED)
    days_to_return = F.datediff(milestones.BEING_RETURNED, FIRST_DELIVERED)
    is_returned = F.coalesce(days_to_return <= RETURN_DAYS, F.lit(False))
    return_window_elapsed = F.datediff(F.lit(as_of), FIRST_DELIVERED) >= RETURN_DAYS
    losses = (
        make_observation(
            "cancel_rate", closing_date(), closing_date().eqNullSafe(F.col(CANCELED))
        ),
        make_observation(
            "rejection_rate", delivery_attempt_date, F.isnull(FIRST_DELIVERED)
        ),
        make_observation(
            "return_rate",
            F.col(FIRST_DELIVERED),
            F.when(return_window_elapsed, is_returned),
        ),
    )
    return (
        warehouse.items.select(
            "seller_key", "region_name", F.inline(F.array(*durations, *losses))
        )
        .dropna(subset=["day", "value"])
        .withColumn("week_start", week_start("day"))
    )


def _aggregate_weekly(observations: DataFrame) -> DataFrame:
    """Aggregate the weekly `_SUMS` for each measure, separately by seller and by region."""
    seller = F.col("seller_key")
    region = F.col("region_name")
    week_keys = ["measure_name", "week_start"]
    agg_exprs = F.count("*"), F.sum("value"), F.sum(F.col("value") ** 2)
    scope = (
        F.when(F.grouping(seller) == 0, "seller")
        .otherwise("region")
        .alias("scope_name")
    )
    grouped = observations.groupingSets(
        [[seller, *week_keys], [region, *week_keys]], seller, region, *week_keys
    )
    return grouped.agg(
        scope, *(expr.alias(name) for name, expr in zip(_SUMS, agg_exprs))
    )


def _with_baseline(weekly_stats: DataFrame) -> DataFrame:
    """Add the baseline per-item mean (`normal`), `variance` and sample size (`evidence`).

    The baseline is a leave-one-out estimate from the series' other weeks, shrunk towards a
    marketplace prior whose influence decreases as the sample grows.
    """
    measure_keys = ["scope_name", "measure_name"]
    prior_exprs = (
        safe_divide(PRIOR_ITEMS * F.sum(name), F.sum("item_count")).alias(name)
        for name in _SUMS
    )
    # Small enough to broadcast: one row per scope and measure.
    priors = F.broadcast(
        weekly_stats.groupBy(*measure_keys).agg(F.struct(*prior_exprs).alias("prior"))
    )
    n_items, total, sum_squares = (
        F.sum(name).over(Window.partitionBy(*_SERIES))
        - F.col(name)
        + F.col(f"prior.{name}")
        for name in _SUMS
    )
    variance = F.greatest(
        sum_squares / n_items - (total / n_items) ** 2, F.lit(MIN_VARIANCE)
    )
    return weekly_stats.join(priors, measure_keys).withColumns(
        {"normal": total / n_items, "variance": variance, "evidence": n_items}
    )


def _duration_score() -> Column:
    """Return the z-score of a week's mean scaled duration against the baseline."""
    standard_error = F.sqrt(
        F.col("variance") * (1 / F.col("item_count") + 1 / F.col("evidence"))
    )
    return (safe_divide("total", "item_count") - F.col("normal")) / standard_error


def _rate_score() -> Column:
    """Return a week's binomial deviance residual, which suits small samples and rare events."""

    def deviance_term(observed: Column, expected: Column) -> Column:
        return F.when(
            observed > 0, observed * F.log(safe_divide(observed, expected))
        ).otherwise(0.0)

    # Add a pseudo-count of 0.5 to each outcome so that a series' first loss gets a finite score.
    baseline_rate = (F.col("normal") * F.col("evidence") + 0.5) / (
        F.col("evidence") + 1
    )
    rate = safe_divide("total", "item_count")
    deviance = (
        2
        * F.col("item_count")
        * (
            deviance_term(rate, baseline_rate)
            + deviance_term(1 - rate, 1 - baseline_rate)
        )
    )
    baseline_weight = F.col("evidence") / (F.col("evidence") + F.col("item_count"))
    return F.signum(rate - baseline_rate) * F.sqrt(
        F.greatest(deviance * baseline_weight, F.lit(0.0))
    )


def fulfilment_anomaly_detection(
    spark: SparkSession,
    source: Source,
    as_of: date = DAILY_WINDOW.as_of,
    threshold: float = 3.5,
) -> DataFrame:
    """Score weekly stage durations and loss rates against each seller's or region's baseline.

    The baseline comes from the other weeks of the same seller or region, shrunk towards the
    marketplace mean when data is sparse. A null seller or region forms its own group. The score is
    the deviation from the baseline in standard errors, so low-volume weeks need a larger deviation
    to be flagged. Overdispersed series are rescaled by their median absolute score, which is robust
    to the anomalies themselves. A week is flagged when its absolute score is at least `threshold`.
    `observed` and `expected` are rates or typical durations in days.
    """
    series_window = Window.partitionBy(*_SERIES)
    is_duration = F.col("measure_name").isin(*STAGES)
    robust_stddev = (
        F.median(F.abs("by_chance")).over(series_window) / _NORMAL_MEDIAN_DEVIATION
    )
    n_weeks = F.count("*").over(series_window)
    scale = F.greatest(
        (n_weeks * robust_stddev + PRIOR_WEEKS) / (n_weeks + PRIOR_WEEKS), F.lit(1.0)
    )

    def to_original_units(mean: Column) -> Column:
        return F.when(
            is_duration, safe_divide(HALF_SLOW_DAYS * mean, 1 - mean)
        ).otherwise(mean)

    weekly_stats = materialise(
        _aggregate_weekly(_build_observations(open_warehouse(spark, source), as_of)),
        "weeks",
    )
    return (
        _with_baseline(weekly_stats)
        .withColumn(
            "by_chance", F.when(is_duration, _duration_score()).otherwise(_rate_score())
        )
        .select(
            *_SERIES,
            "week_start",
            "item_count",
            to_original_units(safe_divide("total", "item_count")).alias("observed"),
            to_original_units(F.col("normal")).alias("expected"),
            (F.col("by_chance") / scale).alias("score"),
        )
        .withColumn("is_anomaly", F.abs("score") >= threshold)
    )
