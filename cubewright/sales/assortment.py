"""SKU reports: best sellers, ABC classification and price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubewright.functions.aggregates import safe_divide
from cubewright.functions.labels import first_label
from cubewright.operators.lookups import with_category
from cubewright.operators.ordering import BlockWindow
from cubewright.sales.items import get_sales_with_month, aggregate_sales, sold_items
from cubewright.schemas import ITEM_KEY, MONEY
from cubewright.sources.warehouse import Source, open_warehouse

# A SKU gets the first class whose threshold exceeds the net sales share of all higher-ranked SKUs.
ABC_PERCENTAGES = {"A": 80, "B": 95}


def top_skus_per_category(
    spark: SparkSession, source: Source, top: int = 10
) -> DataFrame:
    """Return the top SKUs by net sales for each month and commercial category."""
    warehouse = open_warehouse(spark, source)
    sales = with_category(
        get_sales_with_month(warehouse.items).where(F.col("sku").isNotNull()), warehouse
    )
    group_keys = ["sales_month", "commercial_cat"]
    rank_window = Window.partitionBy(*group_keys).orderBy(F.desc("net_sales"), "sku")
    return (
        aggregate_sales(sales, *group_keys, "sku")
        .withColumn("sales_rank", F.row_number().over(rank_window))
        .where(F.col("sales_rank") <= top)
        .select(*group_keys, "sales_rank", "sku", "sold_items", "net_sales")
    )


def sku_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank SKUs with positive net sales and classify them as A, B or C by cumulative share."""
    net_sales = F.col("net_sales")
    sku_sales = aggregate_sales(
        sold_items(open_warehouse(spark, source).items), "sku"
    ).where(F.col("sku").isNotNull() & (net_sales > 0))
    rank_window = BlockWindow(group=[], order=["negated_sales", "sku"])
    blocks = rank_window.split(
        sku_sales.select("sku", net_sales, (-net_sales).alias("negated_sales"))
    )
    ranked = rank_window.with_sums_before(
        blocks, better_skus=F.lit(1), better_sales=net_sales
    )
    total = F.col("total")
    preceding_sales = F.col("better_sales")
    class_conditions = {
        name: preceding_sales * 100 < total * percent
        for name, percent in ABC_PERCENTAGES.items()
    }
    return ranked.withColumn("total", blocks.agg(F.sum(net_sales)).scalar()).select(
        "sku",
        "net_sales",
        (F.col("better_skus") + 1).alias("sales_rank"),
        safe_divide(preceding_sales + net_sales, total).alias("cumulative_share"),
        first_label(class_conditions, otherwise="C").alias("abc_class"),
    )


def sku_price_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Build each SKU's price history by grouping consecutive items ordered at the same price."""
    warehouse = open_warehouse(spark, source)
    ordered_at = "item_created_at_ts"
    price = F.col("price")
    items = (
        warehouse.items.select("sku", ordered_at, ITEM_KEY, "price")
        .dropna()
        .where(price > 0)
    )
    sku_window = BlockWindow(group=["sku"], order=[ordered_at, ITEM_KEY])
    with_previous_price = sku_window.with_previous(
        sku_window.split(items), "previous_price", "price"
    )
    is_period_start = (~price.eqNullSafe(F.col("previous_price"))).cast("int")
    price_change = F.when(is_period_start == 1, price - F.col("previous_price"))
    return (
        sku_window.with_sums_before(
            with_previous_price, earlier_periods=is_period_start
        )
        .groupBy(
            "sku",
            (F.col("earlier_periods") + is_period_start).alias("period_no"),
            "price",
        )
        .agg(
            F.min(ordered_at).alias("first_ordered_ts"),
            F.max(ordered_at).alias("last_ordered_ts"),
            F.count("*").alias("item_count"),
            F.max(price_change).cast(MONEY).alias("price_change"),
        )
    )
