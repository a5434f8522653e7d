"""Sales totals by day, by category, by dashboard dimension and by order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubewright.functions import rules
from cubewright.functions.aggregates import (
    max_if_complete,
    sum_amount,
    zero_if_null,
    safe_divide,
)
from cubewright.functions.dates import month_start
from cubewright.functions.labels import first_label
from cubewright.milestones import CREATED, DELIVERED
from cubewright.operators.joins import lookup_join
from cubewright.operators.subtotals import (
    cube_grouping_sets,
    rollup_grouping_sets,
    compute_subtotals,
)
from cubewright.sales.items import sold_items
from cubewright.schemas import MONEY_TOTAL
from cubewright.sources.warehouse import Source, open_warehouse

# The commercial hierarchy, top first.
CATEGORY_LEVELS = ["commercial_cat", "commercial_sub_cat", "commercial_sub_sub_cat"]


def net_sales_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Net sales, returns and rejections per operating date and shipping model."""
    warehouse = open_warehouse(spark, source)
    sold = rules.is_sold()
    returned = rules.is_returned()
    rejected = rules.is_rejected()
    return (
        warehouse.items.withColumn("operating_dt", rules.operating_date())
        .where(F.col("operating_dt").isNotNull())
        .groupBy("operating_dt", rules.shipping_module(warehouse.policy))
        .agg(
            F.count_if(sold).alias("sold_items"),
            F.count_if(returned).alias("returned_items"),
            F.count_if(rejected).alias("rejected_items"),
            sum_amount("price", sold).alias("net_sales"),
            sum_amount("price", returned).alias("returned_value"),
            sum_amount("price", rejected).alias("rejected_value"),
        )
    )


def sales_category_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Net sales at every node of the commercial hierarchy, and each node's share of its parent.

    `depth` runs from 0 for the grand total to 3, and tells a subtotal from a level that is really
    null. A product with several listings is counted under the first of them, nulls last.
    """
    warehouse = open_warehouse(spark, source)
    nulls_last = F.struct(
        *(part for level in CATEGORY_LEVELS for part in (F.isnull(level), level))
    )
    listings = (
        warehouse.products.groupBy("product_key")
        .agg(F.min_by(F.struct(*CATEGORY_LEVELS), nulls_last).alias("listing"))
        .select("product_key", "listing.*")
    )
    sold = sold_items(warehouse.items)
    sales = lookup_join(sold, listings, ["product_key"], skew_of=warehouse.facts)
    measures = {"sold_items": F.lit(1), "net_sales": zero_if_null("price")}
    nodes = compute_subtotals(
        sales.withColumns(measures),
        CATEGORY_LEVELS,
        rollup_grouping_sets(CATEGORY_LEVELS),
        list(measures),
        "order_key",
    ).select(
        (len(CATEGORY_LEVELS) - F.bit_count("omitted_mask")).alias("depth"),
        *CATEGORY_LEVELS,
        "sold_items",
        F.col("distinct_count").alias("order_count"),
        F.col("net_sales").cast(MONEY_TOTAL),
    )
    depth = F.col("depth")
    parent_path = (
        F.when(depth > n, F.col(level))
        for n, level in enumerate(CATEGORY_LEVELS[:-1], start=1)
    )
    parent_sales = F.sum("net_sales").over(Window.partitionBy(depth, *parent_path))
    return nodes.withColumn(
        "share_of_parent", F.when(depth > 0, safe_divide("net_sales", parent_sales))
    )


def sales_dimension_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Dashboard totals for all 16 subsets of month, platform, shipping model and region.

    `omitted_mask` has a bit for each dimension that a row sums over, the month's being 8.
    """
    warehouse = open_warehouse(spark, source)
    dimensions = {
        "creation_month": month_start(CREATED),
        "platform": rules.order_platform(),
        "shipping_by_module": rules.shipping_module(warehouse.policy),
        "region_name": F.col("region_name"),
    }
    measures = {
        "item_count": F.lit(1),
        "sold_items": rules.net_sale_flag(),
        "gross_sales": zero_if_null("price"),
        "net_sales": zero_if_null(F.when(rules.is_sold(), F.col("price"))),
    }
    items = warehouse.items.withColumns({**dimensions, **measures})
    names = list(dimensions)
    return compute_subtotals(
        items, names, cube_grouping_sets(names), list(measures), "order_key"
    ).select(
        "omitted_mask",
        *names,
        "item_count",
        F.col("distinct_count").alias("order_count"),
        "sold_items",
        *(F.col(amount).cast(MONEY_TOTAL) for amount in ("gross_sales", "net_sales")),
    )


def order_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """One row per order: its value, sellers, split deliveries, outcome and time to completion.

    `days_to_complete` is in working days, and null until every item has been delivered.
    """
    warehouse = open_warehouse(spark, source)
    charged = (
        zero_if_null("price") + zero_if_null("shipping_fees") + zero_if_null("cod_fees")
    )
    items = F.count("*")
    sold = F.count_if(rules.is_sold())
    orders = (
        warehouse.items.where(F.col("order_key").isNotNull())
        .groupBy("order_key")
        .agg(
            items.alias("item_count"),
            sold.alias("sold_items"),
            F.count_distinct("seller_key").alias("seller_count"),
            F.count_distinct(DELIVERED).alias("delivery_dates"),
            sum_amount(charged - zero_if_null("discount_amount")).alias("order_value"),
            first_label({"full": sold == items, "none": sold == 0}, "partial").alias(
                "outcome"
            ),
            F.min(CREATED).alias("creation_date"),
            max_if_complete(DELIVERED).alias("completed_on"),
        )
    )
    days = warehouse.calendar.days_between("creation_date", "completed_on")
    return orders.withColumn("days_to_complete", days).drop("completed_on")
