"""Promotion reports: coupons, promotion rules and shipping fee waivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright.functions import rules
from cubewright.functions.aggregates import sum_amount, zero_if_null, safe_divide
from cubewright.milestones import CREATED
from cubewright.sales.items import sold_items
from cubewright.sources.warehouse import Source, open_warehouse


def coupon_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each coupon's usage, and the net sales and discount cost of its sold items.

    Codes are entered by customers, so they are trimmed and uppercased before grouping.
    """
    warehouse = open_warehouse(spark, source)
    normalised_code = F.nullif(F.upper(F.trim("coupon_code")), F.lit(""))
    is_sold = rules.is_sold()
    net_sales = sum_amount("price", is_sold)
    cost = sum_amount("discount_amount", is_sold)
    return (
        warehouse.items.where(F.col("coupon_rule_key").isNotNull())
        .withColumn("coupon_code", normalised_code)
        .groupBy("coupon_rule_key", "coupon_code")
        .agg(
            F.count("*").alias("item_count"),
            F.count_distinct("order_key").alias("order_count"),
            F.count_if(is_sold).alias("sold_items"),
            net_sales.alias("net_sales"),
            cost.alias("discount_cost"),
            F.when(cost > 0, safe_divide(net_sales, cost)).alias("sales_per_discount"),
            F.min(CREATED).alias("first_used_dt"),
            F.max(CREATED).alias("last_used_dt"),
        )
    )


def promotion_rule_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute usage, stacked usage, gross sales and attributed discount per promotion rule.

    An item's discount is split equally among the distinct rules applied to it.
    """
    warehouse = open_warehouse(spark, source)
    rule_ids = F.transform(
        F.split("sales_item_rules_applied", ","), lambda rule_id: F.trim(rule_id)
    )
    item_rules = (
        warehouse.items.withColumn(
            "rules", F.array_distinct(F.array_remove(rule_ids, ""))
        )
        .withColumn("rule_count", F.size("rules"))
        .withColumn("rule_id", F.explode("rules"))
    )
    return item_rules.groupBy("rule_id").agg(
        F.count("*").alias("item_count"),
        F.count_if(F.col("rule_count") > 1).alias("stacked_items"),
        sum_amount("price").alias("gross_sales"),
        F.sum(safe_divide(zero_if_null("discount_amount"), "rule_count")).alias(
            "attributed_discount"
        ),
    )


def shipping_fee_waivers(spark: SparkSession, source: Source) -> DataFrame:
    """Sum listed, charged and waived shipping fees on sold items by city and shipping model.

    Shipping that is included in an item's price counts as paid.
    """
    warehouse = open_warehouse(spark, source)
    included_fees = F.when(F.col("is_shipping_inclusive") == 1, F.col("shipping_value"))
    waiver = (
        zero_if_null("original_shipping_fees")
        - zero_if_null("shipping_fees")
        - zero_if_null(included_fees)
    )
    return (
        sold_items(warehouse.items)
        .groupBy("region_name", "address_city", rules.shipping_module(warehouse.policy))
        .agg(
            F.count("*").alias("sold_items"),
            sum_amount("original_shipping_fees").alias("listed_fees"),
            sum_amount("shipping_fees").alias("charged_fees"),
            sum_amount(waiver, waiver > 0).alias("waived_fees"),
            F.count_if(waiver > 0).alias("waived_items"),
        )
    )
