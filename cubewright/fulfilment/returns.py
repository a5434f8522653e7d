"""Reports on return rates, the distribution centre's reverse logistics backlog and refunds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright import milestones
from cubewright.functions.aggregates import sum_amount, zero_if_null, safe_divide
from cubewright.functions.dates import month_start
from cubewright.functions.labels import first_label
from cubewright.milestones import BACK_AT_SELLER, FIRST_DELIVERED, REFUNDED, RETURNED
from cubewright.operators.lookups import with_category
from cubewright.sources.warehouse import Source, open_warehouse
from cubewright.windows import DAILY_WINDOW

# Horizons for measuring a cohort's returns, in calendar days after delivery.
HORIZON_DAYS = [3, 7, 14, 30, 60]

# Distribution centre arrival date column for each return path, in tie-breaking order.
RETURN_PATHS = {
    "returned": milestones.DC_RETURNED,
    "rejected": milestones.DC_REJECTED,
    "canceled": milestones.DC_CANCELED,
}


def return_cohort_curves(
    spark: SparkSession, source: Source, as_of: date = DAILY_WINDOW.as_of
) -> DataFrame:
    """Compute cumulative return rates at each horizon, by delivery month and category.

    An item is eligible for a horizon only once that many days have passed since delivery, so the
    return rates of recent cohorts are not understated.
    """
    warehouse = open_warehouse(spark, source)
    delivered_df = warehouse.items.where(F.col(FIRST_DELIVERED).isNotNull())
    horizon = F.col("horizon_days")
    return_count = F.count_if(
        F.datediff(milestones.BEING_RETURNED, FIRST_DELIVERED).between(0, horizon)
    )
    return (
        with_category(delivered_df, warehouse)
        .withColumn("delivery_month", month_start(FIRST_DELIVERED))
        .withColumn("horizon_days", F.explode(F.lit(HORIZON_DAYS)))
        .where(F.datediff(F.lit(as_of), FIRST_DELIVERED) >= horizon)
        .groupBy("delivery_month", "commercial_cat", "horizon_days")
        .agg(
            F.count("*").alias("eligible_items"),
            return_count.alias("returned_items"),
            safe_divide(return_count, F.count("*")).alias("return_rate"),
        )
    )


def reverse_logistics_backlog(
    spark: SparkSession, source: Source, as_of: date = DAILY_WINDOW.as_of
) -> DataFrame:
    """Compute the distribution centre's return turnaround and backlog by seller and return path.

    Day counts exclude weekends but not holidays.
    """
    warehouse = open_warehouse(spark, source)
    path_conditions = {
        path: F.col(date_col) == F.col("arrived_on")
        for path, date_col in RETURN_PATHS.items()
    }
    is_waiting = F.isnull(BACK_AT_SELLER)
    days_held = warehouse.weekdays.days_between("arrived_on", BACK_AT_SELLER)
    days_waiting = F.when(
        is_waiting, warehouse.weekdays.days_between("arrived_on", as_of)
    )
    return (
        warehouse.items.withColumn("arrived_on", F.greatest(*RETURN_PATHS.values()))
        .where(F.col("arrived_on").isNotNull())
        .groupBy("seller_key", first_label(path_conditions).alias("return_path"))
        .agg(
            F.count(BACK_AT_SELLER).alias("handed_back_items"),
            F.count_if(is_waiting).alias("waiting_items"),
            F.avg(days_held).alias("mean_days_to_hand_back"),
            sum_amount("price", is_waiting).alias("waiting_value"),
            F.max(days_waiting).alias("oldest_waiting_days"),
        )
    )


def refund_turnaround(spark: SparkSession, source: Source) -> DataFrame:
    """Compute working days to refund and pending refunds by return month and payment method."""
    warehouse = open_warehouse(spark, source)
    is_pending = F.isnull(REFUNDED)
    paid_amount = zero_if_null("price") - zero_if_null("discount_amount")
    return (
        warehouse.items.where(F.col(RETURNED).isNotNull())
        .withColumn("refund_days", warehouse.calendar.days_between(RETURNED, REFUNDED))
        .groupBy(month_start(RETURNED).alias("return_month"), "payment_method")
        .agg(
            F.count(REFUNDED).alias("refunded_items"),
            F.count_if(is_pending).alias("pending_items"),
            F.avg("refund_days").alias("mean_refund_days"),
            F.max("refund_days").alias("max_refund_days"),
            sum_amount(paid_amount, is_pending).alias("pending_value"),
        )
    )
