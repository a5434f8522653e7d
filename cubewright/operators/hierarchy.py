"""Hierarchy traversal to any depth by pointer doubling, in O(log depth) iterations.

The input has one row per `node` with its `parent`, which may be null, missing from the input, or
part of a cycle. Each iteration doubles the distance spanned by each node's pointer, and is
materialised before the next begins. The state never holds more than one row per node.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubewright.operators.joins import lookup_join
from cubewright.operators.ordering import BlockWindow
from cubewright.scratch import materialise

ROOTED = "rooted"
ORPHANED = "orphaned"
CYCLIC = "cyclic"


def _run_pointer_doubling(
    state: DataFrame, step: Callable[[DataFrame, int], DataFrame], is_active: Column
) -> tuple[DataFrame, int]:
    """Apply `step` with strides 1, 2, 4, ... until the `is_active` row count is zero or unchanged.

    Return the final state and the number of rows that are still active.
    """
    previous_count = None
    for iteration in count():
        state = materialise(step(state, 2**iteration), "hierarchy")
        active_count = state.where(is_active).count()
        if active_count in (0, previous_count):
            break
        previous_count = active_count
    return state, active_count


def _join_target_state(df: DataFrame, state: DataFrame, *columns: str) -> DataFrame:
    """Look up each row's `target` in `state` and add its `columns` as the struct `ahead`."""
    lookup = state.select(
        F.col("node").alias("target"), F.struct(*columns).alias("ahead")
    )
    return lookup_join(df, lookup, ["target"])


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Return each `node` with its topmost existing ancestor `root`, `depth` and `resolution`.

    The resolution is rooted if that ancestor has no parent, and orphaned if its parent is missing.
    A node whose ancestor path enters a cycle is cyclic, and has a null root and depth.
    """
    nodes = materialise(
        nodes.select("node", F.col("parent").alias("target")), "hierarchy"
    )
    ancestor = F.col("ahead")
    is_unresolved = F.isnull("resolution")
    initial_state = _join_target_state(
        nodes.where(F.col("target").isNotNull()), nodes, "target"
    ).select(
        "node",
        F.when(ancestor.isNull(), F.col("node"))
        .otherwise(F.col("target"))
        .alias("target"),
        ancestor.isNotNull().cast("long").alias("depth"),
        F.when(ancestor.isNull(), ORPHANED)
        .when(ancestor["target"].isNull(), ROOTED)
        .alias("resolution"),
    )

    def advance_pointers(state: DataFrame, _stride: int) -> DataFrame:
        advanced = _join_target_state(
            state.where(is_unresolved), state, "target", "depth", "resolution"
        )
        depth = (F.col("depth") + ancestor["depth"]).alias("depth")
        advanced = advanced.select("node", "ahead.target", depth, "ahead.resolution")
        return state.where(~is_unresolved).unionByName(advanced)

    # Each iteration resolves at least one acyclic path while any remain. The rest are cyclic.
    non_roots, _ = _run_pointer_doubling(
        materialise(initial_state, "hierarchy"), advance_pointers, is_unresolved
    )
    roots = nodes.where(F.isnull("target")).withColumns(
        {"target": F.col("node"), "depth": F.lit(0), "resolution": F.lit(ROOTED)}
    )
    return non_roots.unionByName(roots).select(
        "node",
        F.when(~is_unresolved, F.col("target")).alias("root"),
        F.when(~is_unresolved, F.col("depth")).alias("depth"),
        F.coalesce("resolution", F.lit(CYCLIC)).alias("resolution"),
    )


def subtree_totals(
    nodes: DataFrame, sums: Sequence[str], maxima: Sequence[str]
) -> DataFrame:
    """Aggregate each non-leaf `node` together with all its descendants, counting each once.

    The result has the `sums` and `maxima` columns, the node count `size`, and the distance to the
    farthest descendant `height`. In a cycle, every member is a descendant of every other.

    After an iteration, a node holds the totals of all descendants closer than the stride. The next
    adds the totals of nodes exactly one stride below it, so the transitive closure is never built.
    `nodes` is read several times.
    """
    aggregates = [
        *(F.sum(name).alias(name) for name in ("size", *sums)),
        *(F.max(name).alias(name) for name in ("height", *maxima)),
    ]
    node_values = nodes.withColumns({"size": F.lit(1), "height": F.lit(0).cast("long")})

    def rekey_totals(df: DataFrame, key_col: str, distance: int) -> DataFrame:
        height = (F.col("height") + distance).alias("height")
        return df.select(F.col(key_col).alias("node"), "size", *sums, height, *maxima)

    def propagate_totals(state: DataFrame, stride: int) -> DataFrame:
        has_target = F.col("target").isNotNull()
        senders = state.where(has_target)
        advanced = _join_target_state(senders, senders, "target").select(
            "node", "ahead.target"
        )
        partials = (
            state.drop("target", "growing")
            .withColumn("exists", F.lit(True))
            .unionByName(advanced, allowMissingColumns=True)
            .unionByName(
                rekey_totals(senders, "target", stride).withColumn(
                    "growing", F.lit(True)
                ),
                allowMissingColumns=True,
            )
        )
        state_cols = (
            F.max(name).alias(name)
            for name in ("parent", "target", "exists", "growing")
        )
        merged = partials.groupBy("node").agg(*state_cols, *aggregates)
        return merged.where(F.col("exists") & (has_target | (F.col("size") > 1)))

    initial_state = node_values.withColumn("target", F.col("parent"))
    state, cyclic_count = _run_pointer_doubling(
        initial_state, propagate_totals, F.col("growing")
    )
    converged = state.where(F.isnull("growing"))
    tree_totals = rekey_totals(converged.where(F.col("size") > 1), "node", 0)
    if not cyclic_count:
        return tree_totals

    # Only cycle members never converge, because they count nodes repeatedly. Recompute their
    # totals from the acyclic subtree rooted at each member.
    cycle_members = _find_cycle_positions(state.where("growing"))
    branches = rekey_totals(
        node_values.where(F.col("parent").isNotNull()), "node", 0
    ).unionByName(
        rekey_totals(converged.where(F.col("target").isNotNull()), "parent", 1)
    )
    subtrees = branches.groupBy("node").agg(*aggregates).join(cycle_members, "node")
    cycle_totals = _aggregate_cycles(subtrees, aggregates).where(F.col("size") > 1)
    return tree_totals.unionByName(rekey_totals(cycle_totals, "node", 0))


def _find_cycle_positions(members: DataFrame) -> DataFrame:
    """Return each member's `leader` (its cycle's minimum node) and `position` (hops to it)."""
    state = members.selectExpr(
        "node", "parent AS target", "node AS leader", "0L AS position"
    )
    ancestor = F.col("ahead")
    improved = ancestor["leader"] < F.col("leader")
    for iteration in count():
        position = F.when(improved, ancestor["position"] + 2**iteration).otherwise(
            F.col("position")
        )
        advanced = _join_target_state(
            state, state, "target", "leader", "position"
        ).select(
            "node",
            "ahead.target",
            F.least("leader", "ahead.leader").alias("leader"),
            position.alias("position"),
            improved.alias("improved"),
        )
        state = materialise(advanced, "hierarchy")
        if state.where("improved").isEmpty():
            break
    return state.select("node", "leader", "position")


def _aggregate_cycles(subtrees: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """Return each cycle member with the totals of its whole cycle and its own height.

    Heights are first measured relative to the leader. For a given member, subtrees rooted closer
    to the leader wrap around the cycle, so their distance increases by one cycle length.
    """
    window = BlockWindow(group=["leader"], order=["position"])
    members = window.split(
        subtrees.withColumn("height", F.col("height") + F.col("position"))
    )
    cycle_totals = members.groupBy("leader").agg(
        F.count("*").alias("length"), *aggregates
    )
    with_prefix_max = window.with_maxima_before(members, nearer_height=F.col("height"))
    max_height = F.greatest("height", F.col("nearer_height") + F.col("length"))
    return lookup_join(
        with_prefix_max.select("node", "leader", "position", "nearer_height"),
        cycle_totals,
        ["leader"],
        skew_of=members,
    ).withColumn("height", max_height - F.col("position"))
