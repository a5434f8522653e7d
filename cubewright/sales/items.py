"""Helpers for filtering and aggregating sold items in the commercial reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.functions.aggregates import sum_amount
from cubewright.functions.dates import month_start
from cubewright.functions.rules import is_sold
from cubewright.milestones import DELIVERED


def sold_items(items: DataFrame) -> DataFrame:
    """Filter to items whose latest state is sold, which excludes items that were later returned."""
    return items.where(is_sold())


def get_sales_with_month(items: DataFrame) -> DataFrame:
    """Return sold items that have a delivery date, adding the delivery month as `sales_month`."""
    delivered = sold_items(items).where(F.col(DELIVERED).isNotNull())
    return delivered.withColumn("sales_month", month_start(DELIVERED))


def aggregate_sales(sales: DataFrame, *keys: str) -> DataFrame:
    """Compute `sold_items` and `net_sales` grouped by `keys`."""
    return sales.groupBy(*keys).agg(
        F.count("*").alias("sold_items"), sum_amount("price").alias("net_sales")
    )
