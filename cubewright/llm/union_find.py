"""Distributed union-find by hooking and path halving (Liu and Tarjan, SOSA 2019)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubewright.scratch import materialise


def union_find(edges: DataFrame) -> DataFrame:
    """Map each `node` to the `root` of its connected component, given edges between `a` and `b`.

    The root is the smallest node in its component and has no row of its own. Each iteration hooks a
    node onto its smallest neighbour, shortcuts it to that neighbour's parent, and rewires its other
    edges to the parents of their endpoints. The number of iterations is roughly logarithmic in the
    length of the longest path.
    """
    forest = _materialise_edges(edges, F.col("a"), F.col("b"), moved=F.lit(True))
    while not forest.where("moved").isEmpty():
        parents = materialise(forest.groupBy("node").agg(F.min("root")), "parents")
        edges_with_parents = forest.join(parents.toDF("node", "parent"), "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        is_parent_edge = F.col("root") == F.col("parent")
        forest = _materialise_edges(
            edges_with_parents,
            F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent")),
            F.coalesce("above", "root"),
            moved=~is_parent_edge | F.isnotnull("above"),
        )
    return forest.drop("moved")


def _materialise_edges(
    edges: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    return materialise(
        edges.where(src != dst).groupBy(*endpoints).agg(F.max(moved).alias("moved")),
        "forest",
    )
