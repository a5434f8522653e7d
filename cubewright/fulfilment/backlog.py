"""Backlog reports for items that are ordered but not yet delivered, rejected or canceled."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubewright import milestones
from cubewright.functions import rules
from cubewright.functions.aggregates import sum_amount, zero_if_null
from cubewright.functions.dates import date_as_of
from cubewright.functions.labels import first_label, first_non_null_label
from cubewright.milestones import CREATED
from cubewright.operators.joins import join_on
from cubewright.schemas import MONEY_TOTAL
from cubewright.scratch import materialise
from cubewright.sources.warehouse import Source, open_warehouse
from cubewright.windows import BACKFILL_WINDOW

# Start date column for each stage of an open item, latest stage first.
STAGES = {
    "shipped": milestones.SHIPPED,
    "at_dc": milestones.AT_DC,
    "ready_to_ship": milestones.READY_TO_SHIP,
    "in_progress": milestones.IN_PROGRESS,
    "confirmed": milestones.CONFIRMED,
    "created": CREATED,
}

# Age buckets with their inclusive upper bounds in working days, plus the overflow bucket.
AGE_BUCKETS = {"0-2": 2, "3-5": 5, "6-10": 10, "11-20": 20}
OLDEST_BUCKET = "21+"


def backlog_ageing_buckets(
    spark: SparkSession, source: Source, as_of: date = BACKFILL_WINDOW.as_of
) -> DataFrame:
    """Aggregate the backlog on `as_of` by stage, shipping model and working days in the stage."""
    warehouse = open_warehouse(spark, source)
    as_of_dates = {
        name: date_as_of(name, as_of)
        for name in (*STAGES.values(), *milestones.CLOSING)
    }
    bucket_conditions = {
        name: F.col("age") <= max_days for name, max_days in AGE_BUCKETS.items()
    }
    return (
        warehouse.items.withColumns(as_of_dates)
        .where(F.col(CREATED).isNotNull() & rules.closing_date().isNull())
        .withColumn("entered_on", F.coalesce(*STAGES.values()))
        .withColumn("age", warehouse.calendar.days_between("entered_on", as_of))
        .groupBy(
            first_non_null_label(STAGES).alias("stage_name"),
            rules.shipping_module(warehouse.policy),
            first_label(bucket_conditions, OLDEST_BUCKET).alias("age_bucket"),
        )
        .agg(
            F.count("*").alias("open_items"),
            sum_amount("price").alias("open_value"),
            F.max("age").alias("max_age"),
        )
    )


def backlog_daily_history(
    spark: SparkSession,
    source: Source,
    since: date = BACKFILL_WINDOW.since,
    as_of: date = BACKFILL_WINDOW.as_of,
) -> DataFrame:
    """Compute each region's end-of-day backlog from `since` through `as_of`.

    Each item produces one opening and one closing event, regardless of how long it stays open. The
    backlog is the running sum of the daily events. Events before the period are clamped to the day
    before `since` to form the opening balance.
    """
    warehouse = open_warehouse(spark, source)
    day_before = since - timedelta(days=1)
    day_after = as_of + timedelta(days=1)

    def build_event(
        event_date: Column, opened: int, closed: int, value: Column
    ) -> Column:
        return F.struct(
            F.least(F.greatest(event_date, F.lit(day_before)), F.lit(day_after)).alias(
                "backlog_dt"
            ),
            F.lit(opened).alias("opened_items"),
            F.lit(closed).alias("closed_items"),
            value.alias("value"),
        )

    close_date = F.greatest(CREATED, F.coalesce(rules.closing_date(), F.lit(day_after)))
    price = zero_if_null("price")
    events = F.array(
        build_event(F.col(CREATED), 1, 0, price), build_event(close_date, 0, 1, -price)
    )
    delta_cols = ["opened_items", "closed_items", "value"]
    deltas_df = (
        warehouse.items.where(F.col(CREATED).isNotNull())
        .select("region_name", F.inline(events))
        .groupBy("region_name", "backlog_dt")
        .agg(*(F.sum(name).alias(name) for name in delta_cols))
    )
    deltas_df = materialise(deltas_df, "backlog-events")
    date_spine = F.explode(F.sequence(F.lit(day_before), F.lit(max(day_before, as_of))))
    spine_df = (
        deltas_df.select("region_name").distinct().withColumn("backlog_dt", date_spine)
    )
    daily_df = join_on(
        spine_df, deltas_df, spine_df.columns, "left", nulls_match=True
    ).fillna(0, delta_cols)
    running_window = Window.partitionBy("region_name").orderBy("backlog_dt")
    return daily_df.select(
        "region_name",
        "backlog_dt",
        "opened_items",
        "closed_items",
        F.sum(F.col("opened_items") - F.col("closed_items"))
        .over(running_window)
        .alias("open_items"),
        F.sum("value").over(running_window).cast(MONEY_TOTAL).alias("open_value"),
    ).where(F.col("backlog_dt") >= since)
