"""Hierarchies of bundle components and replacement items, linked by `parent_item_key`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright.functions.aggregates import zero_if_null
from cubewright.functions.rules import net_sale_flag
from cubewright.milestones import DELIVERED
from cubewright.operators.hierarchy import resolve_roots, subtree_totals
from cubewright.schemas import ITEM_KEY, MONEY_TOTAL
from cubewright.scratch import materialise
from cubewright.sources.warehouse import Source, open_warehouse


def _load_item_nodes(spark: SparkSession, source: Source) -> DataFrame:
    items = open_warehouse(spark, source).items
    return items.withColumnsRenamed({ITEM_KEY: "node", "parent_item_key": "parent"})


def item_root_resolution(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each item to its root bundle or original item.

    `resolution` indicates whether the parent chain reaches a root (rooted), references a missing
    item (orphaned) or enters a cycle (cyclic).
    """
    return resolve_roots(_load_item_nodes(spark, source)).select(
        F.col("node").alias(ITEM_KEY),
        F.col("root").alias("root_item_key"),
        F.col("depth").cast("int"),
        "resolution",
    )


def bundle_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up the count, value and delivery status of each parent item's descendants.

    `bundle_value` and `all_delivered_dt` include the parent itself. The date is null if any item
    in the subtree is undelivered.
    """
    items = _load_item_nodes(spark, source).select(
        "node",
        "parent",
        net_sale_flag().alias("sold"),
        zero_if_null("price").alias("price"),
        DELIVERED,
        F.isnull(DELIVERED).alias("undelivered"),
    )
    items = materialise(items, "bundle-items")
    bundles = subtree_totals(
        items, sums=["sold", "price"], maxima=[DELIVERED, "undelivered"]
    )
    sale_flags = items.select("node", F.col("sold").alias("own_sale"))
    return bundles.join(sale_flags, "node").select(
        F.col("node").alias(ITEM_KEY),
        (F.col("size") - 1).alias("descendant_count"),
        (F.col("sold") - F.col("own_sale")).alias("sold_descendants"),
        F.col("height").cast("int").alias("levels_below"),
        F.col("price").cast(MONEY_TOTAL).alias("bundle_value"),
        F.when(~F.col("undelivered"), F.col(DELIVERED)).alias("all_delivered_dt"),
    )
