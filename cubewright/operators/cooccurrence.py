"""Find member pairs that co-occur in at least two baskets, without a full self-join per basket.

This is a set-overlap join with a prefix filter (Chaudhuri, Ganti and Kaushik, ICDE 2006). Two
members that share two baskets must also co-occur outside the largest basket of either. Each member
is therefore excluded from its own largest basket during candidate generation, and that basket is
verified afterwards by a lookup. The result is exact. The largest basket overall is never
self-joined, and any other basket pairs only those members that also appear in a larger one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.operators.joins import lookup_join
from cubewright.scratch import materialise

# Baskets are split into slices of about this many members to spread the self-join across tasks.
SLICE_SIZE = 256


def repeated_pairs(df: DataFrame) -> DataFrame:
    """Return the pairs `a < b` that co-occur in two or more baskets.

    `df` must have distinct (`basket`, `member`) rows, and is read several times. The result has
    the co-occurrence count `shared`, and the per-member basket counts `baskets_a` and `baskets_b`.
    """
    basket_sizes = df.groupBy("basket").agg(F.count("*").alias("size"))
    with_sizes = materialise(lookup_join(df, basket_sizes, ["basket"]), "baskets")
    member_stats = with_sizes.groupBy("member").agg(
        F.count("*").alias("baskets"),
        F.max(F.struct("size", "basket")).alias("largest"),
    )
    prefix_entries = (
        lookup_join(with_sizes.where(F.col("size") > 1), member_stats, ["member"])
        .where(F.col("basket") != F.col("largest.basket"))
        .withColumn("slices", F.ceil(F.col("size") / SLICE_SIZE))
    )

    def make_join_side(name: str) -> DataFrame:
        renames = {
            "member": name,
            "baskets": f"baskets_{name}",
            "largest": f"largest_{name}",
        }
        return prefix_entries.withColumnsRenamed(renames)

    all_slices = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    left = make_join_side("a").withColumn("slice", all_slices)
    right = make_join_side("b").withColumn("slice", F.pmod(F.xxhash64("b"), "slices"))
    # Of the two members' largest baskets, only the smaller one can contain both members.
    probe_basket = F.least("largest_a", "largest_b")["basket"].alias("basket")
    probe_member = F.when(
        F.col("largest_a") < F.col("largest_b"), F.col("b")
    ).otherwise(F.col("a"))
    candidates = (
        left.join(right, ["basket", "slice"])
        .where(F.col("a") < F.col("b"))
        .groupBy(
            "a",
            "b",
            "baskets_a",
            "baskets_b",
            probe_basket,
            probe_member.alias("member"),
        )
        .count()
    )
    verified = candidates.join(
        df.withColumn("also", F.lit(1)), ["basket", "member"], "left"
    )
    shared = (F.col("count") + F.coalesce("also", F.lit(0))).alias("shared")
    return verified.select("a", "b", shared, "baskets_a", "baskets_b").where(
        F.col("shared") >= 2
    )
