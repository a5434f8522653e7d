"""Seller reports: commission settlement and rolling sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubewright.functions.aggregates import sum_amount
from cubewright.milestones import CREATED, DELIVERED
from cubewright.operators.joins import lookup_join
from cubewright.operators.terms import (
    START,
    TERM_COLUMNS,
    resolve_effective_terms,
    join_days_to_runs,
)
from cubewright.sales.items import get_sales_with_month
from cubewright.schemas import ITEM_KEY, MONEY_TOTAL
from cubewright.scratch import materialise
from cubewright.sources.warehouse import Source, open_warehouse


def seller_commission_settlement(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each seller's monthly commission and subsidy due, alongside the booked commission.

    Item-level terms take precedence over the SKU-level terms effective on the order date. Ties are
    broken by highest commission rate, then highest subsidy. Commission is rounded to cents per
    item before aggregation.
    """
    warehouse = open_warehouse(spark, source)
    item_terms = warehouse.legacy_terms.groupBy(F.col("id").alias(ITEM_KEY)).agg(
        F.max(F.struct(*TERM_COLUMNS)).alias("item_terms")
    )
    sku_dates = get_sales_with_month(warehouse.facts).select("sku", CREATED).distinct()
    daily_terms = join_days_to_runs(
        sku_dates, resolve_effective_terms(warehouse.dated_terms, ties=TERM_COLUMNS)
    )
    sales = get_sales_with_month(warehouse.items).join(item_terms, ITEM_KEY, "left")
    sales = lookup_join(
        sales,
        materialise(daily_terms, "terms"),
        sku_dates.columns,
        skew_of=warehouse.facts,
    )
    terms = F.coalesce(
        "item_terms", F.when(F.col(START).isNotNull(), F.struct(*TERM_COLUMNS))
    )
    return sales.groupBy("seller_key", "sales_month").agg(
        F.count("*").alias("sold_items"),
        F.count_if(terms.isNull()).alias("items_without_terms"),
        sum_amount("price").alias("net_sales"),
        sum_amount(F.round(F.col("price") * terms["commission_rate"], 2)).alias(
            "commission_due"
        ),
        sum_amount(terms["subsidy_amount"]).alias("subsidy_due"),
        sum_amount("seller_commission").alias("commission_booked"),
    )


def seller_rolling_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily net sales per seller with rolling (7 and 28 calendar days) and running totals."""
    daily_sales = (
        get_sales_with_month(open_warehouse(spark, source).items)
        .where(F.col("seller_key").isNotNull())
        .groupBy("seller_key", F.col(DELIVERED).alias("operating_dt"))
        .agg(sum_amount("price").alias("net_sales"))
    )
    seller_window = Window.partitionBy("seller_key").orderBy(
        F.unix_date("operating_dt")
    )
    frame_starts = {
        "sales_7d": -6,
        "sales_28d": -27,
        "sales_to_date": Window.unboundedPreceding,
    }
    return daily_sales.withColumns(
        {
            name: F.sum("net_sales")
            .over(seller_window.rangeBetween(start, 0))
            .cast(MONEY_TOTAL)
            for name, start in frame_starts.items()
        }
    )
