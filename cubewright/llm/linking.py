"""Connected components of similar sets, without all-pairs comparison within candidate buckets.

A large cluster of near-duplicates fills its buckets with nodes that end up in one component anyway.
The first pass therefore compares each node only with the most central member of its buckets. The
second pass checks all pairs that still span two components, as only those can change the result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cubewright.llm.documents import prevent_inlining
from cubewright.llm.union_find import union_find
from cubewright.scratch import materialise, materialised

PARITY_WORDS = 16
# Number of bucket IDs stored per node, used to skip pairs already matched in an earlier bucket.
CARRIED_BUCKETS = 8


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a decimal similarity threshold to a fraction, so boundary comparisons are exact."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold lies above 0 and up to 1, not at {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)


@dataclass(frozen=True)
class TokenSets:
    """The materialised `item` for each `node`, and a function mapping items to token arrays."""

    items: DataFrame
    threshold: Fraction
    tokens: Callable[[Column], Column] = lambda item: item

    def similar(self, pairs: DataFrame) -> DataFrame:
        """Return the node pairs (`a`, `b`) whose Jaccard similarity is at least the threshold."""
        for side in "ab":
            pairs = pairs.join(self.items.toDF(side, f"item_{side}"), side)

        token_cols = {
            f"set_{side}": prevent_inlining(self.tokens(F.col(f"item_{side}")))
            for side in "ab"
        }
        intersection_size = prevent_inlining(
            F.size(F.array_intersect(*token_cols)).cast("long")
        )
        numerator, denominator = self.threshold.as_integer_ratio()

        def meets_threshold(union_size: Column) -> Column:
            return F.col("common") * denominator >= union_size.cast("long") * numerator

        # Counting duplicate tokens overestimates the union, so most matches skip the exact union.
        is_definite_match = meets_threshold(
            sum(map(F.size, token_cols)) - F.col("common")
        )
        compared = pairs.withColumns(token_cols).withColumn("common", intersection_size)
        return compared.where(
            is_definite_match | meets_threshold(F.size(F.array_union(*token_cols)))
        ).select("a", "b")

    def outlines(self, nodes: DataFrame) -> DataFrame:
        """Build each node's `outline` sketch: distinct token count and 1,024-bit parity bitmap."""
        distinct_tokens = prevent_inlining(
            F.array_distinct(self.tokens(F.col("item")))
        ).alias("tokens")
        sets = self.items.join(nodes, "node", "left_semi").select(
            "node", distinct_tokens
        )
        tokens = sets.select("node", F.explode("tokens").alias("token"))
        word_index = F.pmod(F.shiftright("token", 6), F.lit(PARITY_WORDS))
        bit_mask = F.expr("shiftleft(1L, int(token & 63))")
        parities = (
            F.bit_xor(F.when(word_index == index, bit_mask).otherwise(0)).alias(
                f"parity{index}"
            )
            for index in range(PARITY_WORDS)
        )
        sketch = F.struct(F.count("*").alias("size"), *parities)
        return tokens.groupBy("node").agg(sketch.alias("outline"))

    def may_be_similar(self, left: Column, right: Column) -> Column:
        """Return false only if the two sketches prove the similarity is below the threshold.

        Each differing parity bit implies at least one token in the symmetric difference.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        parity_fields = (f"parity{index}" for index in range(PARITY_WORDS))
        hamming_distance = sum(
            F.bit_count(left[name].bitwiseXOR(right[name])) for name in parity_fields
        )
        min_difference = F.greatest(
            hamming_distance, F.abs(left["size"] - right["size"])
        )
        return min_difference * (denominator + numerator) <= (
            left["size"] + right["size"]
        ) * (denominator - numerator)


def find_similar_components(
    members: DataFrame, probes: DataFrame, sets: TokenSets
) -> DataFrame:
    """Return the `root` of every `node` linked directly or transitively to a smaller node.

    `members` has a row per `bucket` and `node`, with the bucket's `size`. `probes` lists the
    buckets to search for each `node`. Similar nodes are linked if each probes a bucket containing
    the other.
    """
    large_buckets = members.where(F.col("size") > 2)
    representatives = (
        members.where(F.col("size") <= 2)
        .select("bucket", "node")
        .union(_select_bucket_centres(large_buckets))
    )
    initial_pairs = materialise(
        _distinct_pairs(probes.join(representatives.toDF("bucket", "other"), "bucket")),
        "pairs",
    )
    roots = union_find(_links(initial_pairs, sets))
    new_edges = _links(
        _pairs_across(large_buckets, probes, roots, initial_pairs, sets), sets
    )
    return roots if new_edges.isEmpty() else union_find(new_edges.union(roots))


@materialised
def _links(pairs: DataFrame, sets: TokenSets) -> DataFrame:
    return sets.similar(pairs)


def _select_bucket_centres(members: DataFrame) -> DataFrame:
    """Select each bucket's most central member: the one with the largest total bucket size."""
    centrality = members.groupBy("node").agg(F.sum("size").alias("company"))
    by_bucket = members.join(centrality, "node").groupBy("bucket")
    return materialise(
        by_bucket.agg(F.max(F.struct("company", "node"))["node"]), "centres"
    )


def _distinct_pairs(matches: DataFrame) -> DataFrame:
    ordered_pair = F.least("node", "other").alias("a"), F.greatest(
        "node", "other"
    ).alias("b")
    return (
        matches.where(F.col("node") != F.col("other")).select(*ordered_pair).distinct()
    )


@materialised
def _pairs_across(
    members: DataFrame,
    probes: DataFrame,
    roots: DataFrame,
    tried: DataFrame,
    sets: TokenSets,
) -> DataFrame:
    """Return unchecked candidate pairs across components, probing only from the smaller one."""
    rank = F.struct(F.col("count"), F.col("root")).alias("rank")
    component_sizes = materialise(roots.groupBy("root").count(), "sizes")
    linked_nodes = (
        roots.join(component_sizes, "root")
        .select("node", rank)
        .union(component_sizes.select("root", rank))
    )
    ranks = materialise(linked_nodes, "ranks")

    def with_rank(nodes: DataFrame) -> DataFrame:
        singleton_rank = F.struct(
            F.lit(0).cast("long").alias("count"), F.col("node").alias("root")
        )
        joined = nodes.join(ranks, "node", "left")
        return joined.select(
            "bucket", "node", F.coalesce("rank", singleton_rank).alias("rank")
        )

    members = materialise(with_rank(members), "members")
    max_ranks = materialise(
        members.groupBy("bucket").agg(F.max("rank").alias("top")), "tops"
    )
    lower_ranked = (
        with_rank(probes).join(max_ranks, "bucket").where(F.col("rank") < F.col("top"))
    )
    active_probes = materialise(lower_ranked.drop("top"), "askers")
    probed_members = materialise(
        members.join(active_probes, "bucket", "left_semi"), "asked"
    )
    sketches = materialise(
        sets.outlines(active_probes.union(probed_members).select("node")), "outlines"
    )

    def with_pruning_columns(nodes: DataFrame) -> DataFrame:
        node_buckets = F.sort_array(
            F.collect_list("bucket").over(Window.partitionBy("node"))
        )
        first_buckets = F.slice(node_buckets, 1, CARRIED_BUCKETS).alias("early")
        return nodes.join(sketches, "node").select(
            "bucket", "node", "rank", "outline", first_buckets
        )

    targets = with_pruning_columns(probed_members).toDF(
        "bucket", "other", "other_rank", "other_outline", "other_early"
    )
    may_match = sets.may_be_similar(F.col("outline"), F.col("other_outline"))
    first_shared_bucket = F.least(
        "bucket", F.array_min(F.array_intersect("early", "other_early"))
    )
    is_candidate = (
        (F.col("rank") < F.col("other_rank"))
        & may_match
        & (first_shared_bucket == F.col("bucket"))
    )
    pairs = _distinct_pairs(
        with_pruning_columns(active_probes).join(targets, "bucket").where(is_candidate)
    )
    return pairs.join(tried, ["a", "b"], "left_anti")
