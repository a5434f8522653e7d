"""Sales by order channel and by the store employees who place orders in the app."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cubewright.functions.aggregates import safe_divide
from cubewright.functions.rules import has_known_platform, order_channel
from cubewright.operators.joins import join_on
from cubewright.operators.lookups import store_paths
from cubewright.sales.items import get_sales_with_month, aggregate_sales
from cubewright.schemas import ITEM_KEY
from cubewright.sources.warehouse import Source, Warehouse, open_warehouse


def _resolve_store_matches(warehouse: Warehouse, *columns: str) -> DataFrame:
    """Return each item's distinct store lookup results. `in_store` is null if no store matched."""
    item_key = F.col("item_key").alias(ITEM_KEY)
    return store_paths(warehouse).select(item_key, "in_store", *columns).distinct()


def channel_sales_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly net sales per order channel and growth over the previous calendar month.

    An item linked to multiple stores counts once in each distinct resulting channel.
    """
    warehouse = open_warehouse(spark, source)
    stores = _resolve_store_matches(warehouse, "store_name")
    # An unknown platform gives a null channel for every store, so skip the match to avoid fan-out.
    with_stores = join_on(
        get_sales_with_month(warehouse.items),
        stores,
        [ITEM_KEY],
        "left",
        where=has_known_platform(),
    )
    sales = with_stores.withColumn("order_channel", order_channel())
    channel_window = Window.partitionBy("order_channel").orderBy("sales_month")
    is_consecutive = F.lag("sales_month").over(channel_window) == F.add_months(
        "sales_month", -1
    )
    previous_sales = F.lag("net_sales").over(channel_window)
    growth = F.when(
        is_consecutive & (previous_sales > 0),
        safe_divide("net_sales", previous_sales) - 1,
    )
    return aggregate_sales(sales, "sales_month", "order_channel").withColumn(
        "growth", growth
    )


def store_employee_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank employees within each store and month by net sales from their in-app orders.

    An item is attributed in full to every distinct employee and store linked to it.
    """
    warehouse = open_warehouse(spark, source)
    attributions = _resolve_store_matches(warehouse, "store_key", "client_key").where(
        "in_store"
    )
    sales = get_sales_with_month(warehouse.items).join(attributions, ITEM_KEY)
    rank_window = Window.partitionBy("sales_month", "store_key").orderBy(
        F.desc("net_sales")
    )
    totals = aggregate_sales(sales, "sales_month", "store_key", "client_key")
    return totals.withColumn("store_rank", F.rank().over(rank_window))
