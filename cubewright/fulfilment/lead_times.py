"""Lead time distributions.

Lead times are whole days, so items are pre-aggregated into small histograms. Exact percentiles and
curves are then computed with window functions over the histograms instead of the item rows.
"""

from __future__ import annotations

from calendar import FRIDAY, SATURDAY, SUNDAY
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubewright.functions import rules
from cubewright.functions.aggregates import safe_divide
from cubewright.functions.business_days import BusinessCalendar
from cubewright.milestones import CREATED, DELIVERED, FIRST_DELIVERED
from cubewright.operators.lookups import with_category
from cubewright.plans.durations import LEAD_TIMES_EXC_HOLIDAY
from cubewright.sources.warehouse import Source, open_warehouse
from cubewright.windows import BACKFILL_WINDOW

# The cube's lead time measures for the main stages from order creation to delivery.
MAIN_STAGES = [
    "creation_to_confirmed",
    "inprogress_to_rts",
    "rts_to_shipped",
    "shipped_to_deliver",
]

PERCENTILES = (50, 90, 99)

WEEKENDS = {
    "fri_sat": (FRIDAY, SATURDAY),
    "sat_sun": (SATURDAY, SUNDAY),
    "fri": (FRIDAY,),
    "none": (),
}


def lead_time_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact nearest-rank percentiles of working days per category and main stage."""
    warehouse = open_warehouse(spark, source)
    lead_times = (
        warehouse.calendar.days_between(*LEAD_TIMES_EXC_HOLIDAY[name]).alias(name)
        for name in MAIN_STAGES
    )
    group_cols = ["commercial_cat", "measure_name"]
    histogram_df = (
        with_category(warehouse.items.select("product_key", *lead_times), warehouse)
        .unpivot("commercial_cat", MAIN_STAGES, "measure_name", "days")
        .where(F.col("days").isNotNull())
        .groupBy(*group_cols, "days")
        .count()
    )
    window = Window.partitionBy(*group_cols)
    ranked_df = histogram_df.withColumns(
        {
            "total": F.sum("count").over(window),
            "rank": F.sum("count").over(window.orderBy("days")),
        }
    )
    percentiles = (
        F.min(F.when(F.col("rank") * 100 >= F.col("total") * p, F.col("days"))).alias(
            f"p{p}_days"
        )
        for p in PERCENTILES
    )
    return ranked_df.groupBy(*group_cols).agg(
        F.sum("count").alias("item_count"),
        *percentiles,
        F.max("days").alias("max_days"),
    )


def working_days_by_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Count items by order-to-delivery days for each weekend definition, with and without holidays.

    This shows the effect of switching the cube to another market's calendar. Items are
    pre-aggregated by date pair, so evaluating eight calendars costs about the same as one.
    """
    warehouse = open_warehouse(spark, source)
    lead_times = (
        F.struct(
            F.lit(name).alias("weekend"),
            F.lit(skip_holidays).alias("skip_holidays"),
            BusinessCalendar(
                weekend, warehouse.calendar.holidays if skip_holidays else ()
            )
            .days_between(CREATED, DELIVERED)
            .alias("lead_days"),
        )
        for name, weekend in WEEKENDS.items()
        for skip_holidays in (True, False)
    )
    return (
        warehouse.items.groupBy(CREATED, DELIVERED)
        .count()
        .dropna()
        .select(F.inline(F.array(*lead_times)), "count")
        .groupBy("weekend", "skip_holidays", "lead_days")
        .agg(F.sum("count").alias("item_count"))
    )


def delivery_survival_curve(
    spark: SparkSession, source: Source, as_of: date = BACKFILL_WINDOW.as_of
) -> DataFrame:
    """Estimate the Kaplan-Meier probability that an item is still undelivered, by elapsed days.

    Items that were rejected, canceled or still open on `as_of` are right-censored, so slow items
    that have not arrived yet do not bias the curve towards faster delivery.
    """
    warehouse = open_warehouse(spark, source)
    observation_end = F.least(rules.closing_date(), F.lit(as_of))
    is_delivered = observation_end.eqNullSafe(F.col(FIRST_DELIVERED))
    histogram_df = (
        warehouse.items.withColumn("elapsed_days", F.datediff(observation_end, CREATED))
        .where(F.col("elapsed_days") >= 0)
        .groupBy(rules.shipping_module(warehouse.policy), "elapsed_days")
        .agg(
            F.count_if(is_delivered).alias("delivered_items"),
            F.count_if(~is_delivered).alias("censored_items"),
        )
    )
    module_window = Window.partitionBy("shipping_by_module")
    exit_count = F.col("delivered_items") + F.col("censored_items")
    survival = F.product(1 - safe_divide("delivered_items", "at_risk"))
    return histogram_df.select(
        "shipping_by_module",
        "elapsed_days",
        F.sum(exit_count)
        .over(module_window.orderBy(F.desc("elapsed_days")))
        .alias("at_risk"),
        "delivered_items",
        "censored_items",
    ).withColumn(
        "undelivered_share", survival.over(module_window.orderBy("elapsed_days"))
    )
