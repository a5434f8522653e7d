"""Customer and seller SLA due dates and compliance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright.functions import rules
from cubewright.functions.aggregates import safe_divide
from cubewright.functions.dates import month_start
from cubewright.milestones import (
    CANCELED,
    CONFIRMED,
    CREATED,
    DELIVERED,
    READY_TO_SHIP,
    RETURNED,
)
from cubewright.schemas import ITEM_KEY
from cubewright.sources.warehouse import Source, open_warehouse

# An SLA longer than this many business days is treated as a data error.
MAX_PROMISED_DAYS = 365


def promised_delivery_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each item's customer and seller due dates, with SLA breach flags.

    If the seller SLA is zero or negative, the seller due date is the order date. Items without a
    valid SLA are kept, with null dates and flags.
    """
    warehouse = open_warehouse(spark, source)
    has_valid_sla = F.col("sla_max_days").between(1, MAX_PROMISED_DAYS)
    sla_days = {
        "customer_days": F.when(has_valid_sla, F.col("sla_max_days")),
        "seller_days": F.when(has_valid_sla, rules.seller_sla(warehouse.policy)),
    }
    due_dates = {
        "customer_due_dt": warehouse.calendar.add_days(CREATED, "customer_days"),
        "seller_due_dt": warehouse.calendar.add_days(CREATED, "seller_days"),
    }
    return (
        warehouse.items.withColumns(sla_days)
        .withColumns(due_dates)
        .select(
            ITEM_KEY,
            *due_dates,
            (F.col(DELIVERED) > F.col("customer_due_dt")).alias("customer_missed"),
            (F.col(READY_TO_SHIP) > F.col("seller_due_dt")).alias("seller_missed"),
        )
    )


def customer_sla_compliance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the on-time delivery rate by month, region and shipping model."""
    warehouse = open_warehouse(spark, source)
    days_late = F.col("lead_days") - F.col("sla_max_days")
    on_time_count = F.count_if(days_late <= 0)
    return (
        warehouse.items.dropna(subset=[CREATED, DELIVERED])
        .where(F.col("sla_max_days") > 0)
        .withColumn("lead_days", warehouse.calendar.days_between(CREATED, DELIVERED))
        .groupBy(
            month_start(DELIVERED).alias("delivery_month"),
            "region_name",
            rules.shipping_module(warehouse.policy),
        )
        .agg(
            F.count("*").alias("delivered_items"),
            on_time_count.alias("on_time_items"),
            safe_divide(on_time_count, F.count("*")).alias("on_time_rate"),
            F.avg("lead_days").alias("mean_lead_days"),
            F.avg(F.when(days_late > 0, days_late)).alias("mean_days_late"),
        )
    )


def seller_sla_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each seller's preparation SLA breach rate, with cancellation and return counts.

    Preparation runs from confirmation to ready-to-ship. The seller name comes from the seller's
    latest item with a non-null name.
    """
    warehouse = open_warehouse(spark, source)
    preparation_days = F.when(
        F.col("sla_max_days") > 0,
        warehouse.calendar.days_between(CONFIRMED, READY_TO_SHIP),
    )
    named_item_key = F.when(F.col("seller_name_eg").isNotNull(), F.col(ITEM_KEY))
    measured_count = F.count("preparation_days")
    breach_count = F.count_if(
        F.col("preparation_days") > rules.seller_sla(warehouse.policy)
    )
    return (
        warehouse.items.where(F.col("seller_key").isNotNull())
        .withColumn("preparation_days", preparation_days)
        .groupBy("seller_key")
        .agg(
            F.max_by("seller_name_eg", named_item_key).alias("seller_name"),
            F.count("*").alias("item_count"),
            F.count(CANCELED).alias("canceled_items"),
            F.count(RETURNED).alias("returned_items"),
            measured_count.alias("measured_items"),
            breach_count.alias("breached_items"),
            safe_divide(breach_count, measured_count).alias("breach_rate"),
            F.avg("preparation_days").alias("mean_preparation_days"),
        )
    )
