"""Forecast the daily number of ordered items."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright.functions.aggregates import zero_if_null, safe_divide
from cubewright.milestones import CREATED
from cubewright.operators.lookups import with_category
from cubewright.scratch import materialise
from cubewright.sources.warehouse import Source, open_warehouse
from cubewright.windows import BACKFILL_WINDOW

# Weekly exponential decay factors. The level tracks recent weeks closely, while day-of-week
# seasonality is stable and is estimated over a longer period.
LEVEL_DECAY, PATTERN_DECAY = 0.8, 0.97

# Strength, in items, of the marketplace-wide prior on each category's day-of-week seasonality.
PATTERN_PRIOR_ITEMS = 5000

BASELINE_DAYS = 28

_CATEGORY = "commercial_cat"


def forecast_by_weekday(history: DataFrame, start: date) -> DataFrame:
    """Forecast item counts per category and `weekday` from the daily `items` before `start`.

    The forecast is a category's exponentially smoothed weekly level times the weekday's share.
    """
    weeks_ago = F.floor((F.datediff(F.lit(start), "day") - 1) / 7)
    weekday_stats = history.groupBy(_CATEGORY, F.dayofweek("day").alias("weekday")).agg(
        F.sum(F.col("items") * F.pow(LEVEL_DECAY, weeks_ago)).alias("recent"),
        F.sum(F.col("items") * F.pow(PATTERN_DECAY, weeks_ago)).alias("usual"),
        F.max(weeks_ago + 1).alias("weeks"),
    )
    # Weeks without orders have no rows, but their weights must still count in the denominator.
    total_weight = (1 - F.pow(LEVEL_DECAY, F.max("weeks"))) / (1 - LEVEL_DECAY)
    category_stats = weekday_stats.groupBy(_CATEGORY).agg(
        (F.sum("recent") / total_weight).alias("level"),
        F.sum("usual").alias("usual_week"),
    )
    marketplace_stats = weekday_stats.groupBy("weekday").agg(
        F.sum("usual").alias("everyone")
    )
    prior_share = zero_if_null(
        safe_divide("everyone", weekday_stats.agg(F.sum("usual")).scalar())
    )
    weekday_share = (zero_if_null("usual") + PATTERN_PRIOR_ITEMS * prior_share) / (
        F.col("usual_week") + PATTERN_PRIOR_ITEMS
    )
    return (
        category_stats.withColumn("weekday", F.explode(F.sequence(F.lit(1), F.lit(7))))
        .join(weekday_stats, [_CATEGORY, "weekday"], "left")
        .join(marketplace_stats, "weekday", "left")
        .select(
            _CATEGORY,
            "weekday",
            (F.col("level") * weekday_share).alias("forecast_items"),
        )
    )


def category_demand_forecast(
    spark: SparkSession,
    source: Source,
    as_of: date = BACKFILL_WINDOW.as_of,
    days: int = 28,
) -> DataFrame:
    """Forecast each category's ordered items for `days` days from `as_of`, for capacity planning.

    The model is fitted only on orders before `as_of`. For evaluation, the output also includes the
    actual count and a naive baseline, the simple average of the previous 28 days.
    """
    warehouse = open_warehouse(spark, source)
    daily_demand = (
        with_category(warehouse.items, warehouse)
        .groupBy(_CATEGORY, F.col(CREATED).alias("day"))
        .agg(F.count("*").alias("items"))
        .dropna()
    )
    daily_demand = materialise(daily_demand, "daily-demand")
    history = daily_demand.where(F.col("day") < as_of)
    recent_items = F.when(
        F.col("day") >= as_of - timedelta(days=BASELINE_DAYS), F.col("items")
    )
    horizon = F.sequence(F.lit(as_of), F.lit(as_of + timedelta(days=days - 1)))
    return (
        history.groupBy(_CATEGORY)
        .agg(
            (zero_if_null(F.sum(recent_items)) / BASELINE_DAYS).alias("baseline_items")
        )
        .withColumn("day", F.explode(horizon))
        .withColumn("weekday", F.dayofweek("day"))
        .join(forecast_by_weekday(history, as_of), [_CATEGORY, "weekday"])
        .join(daily_demand, [_CATEGORY, "day"], "left")
        .select(
            _CATEGORY,
            F.col("day").alias("forecast_dt"),
            zero_if_null("items").alias("actual_items"),
            "baseline_items",
            "forecast_items",
        )
    )
