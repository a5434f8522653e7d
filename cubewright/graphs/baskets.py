"""Market basket analysis. A basket is the set of distinct products in an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright.functions.aggregates import safe_divide
from cubewright.operators.components import connected_components
from cubewright.operators.cooccurrence import repeated_pairs
from cubewright.operators.joins import lookup_join
from cubewright.scratch import materialise
from cubewright.sources.warehouse import Source, open_warehouse

# Two products are linked if the Jaccard similarity of their orders is at least 1 / this value.
LINK_SHARE_DENOMINATOR = 20


def _load_baskets(spark: SparkSession, source: Source) -> DataFrame:
    items = open_warehouse(spark, source).items
    order_products = items.select("order_key", "product_key").toDF("basket", "member")
    return materialise(order_products.dropna().distinct(), "baskets")


def products_bought_together(spark: SparkSession, source: Source) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with confidence and lift."""
    baskets = _load_baskets(spark, source)
    pairs = repeated_pairs(baskets).toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b"
    )
    total_orders = baskets.agg(F.count_distinct("basket")).scalar()
    confidence = safe_divide("pair_orders", "orders_a")
    return pairs.withColumns(
        {
            "confidence": confidence,
            "lift": confidence * safe_divide(total_orders, "orders_b"),
        }
    )


def product_affinity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group products that are frequently ordered together into connected components.

    The groups are candidates for bundling and shared storage. Each is identified by its minimum
    product key.
    """
    union_size = F.col("baskets_a") + F.col("baskets_b") - F.col("shared")
    # Products with very different order counts cannot meet the similarity threshold. Spark pushes
    # this filter below the pair shuffle.
    size_filter = F.least(
        "baskets_a", "baskets_b"
    ) * LINK_SHARE_DENOMINATOR >= F.greatest("baskets_a", "baskets_b")
    pairs = repeated_pairs(_load_baskets(spark, source)).where(size_filter)
    edges = materialise(
        pairs.where(F.col("shared") * LINK_SHARE_DENOMINATOR >= union_size),
        "product-links",
    )
    members = connected_components(edges)
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_key"), F.count("*").alias("group_size")
    )
    degrees = (
        edges.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count()
    )
    joined = lookup_join(
        members.join(degrees, "node"), groups, ["component"], skew_of=members
    )
    return joined.select(
        F.col("node").alias("product_key"),
        "group_key",
        "group_size",
        F.col("count").alias("link_count"),
    )
