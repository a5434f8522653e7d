"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.operators.joins import lookup_join
from cubewright.scratch import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the edge endpoint columns `a` and `b` with its `component` ID.

    Each iteration maps every node to the minimum-hash node among itself and its neighbours. This
    shrinks the graph by a constant factor on average, even for long chains, so the iteration count
    is logarithmic and each iteration is smaller than the last. `edges` is read several times.
    """
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mappings.append(_choose_representatives(edges, seed=len(mappings)))
        edges = materialise(_contract(edges, mappings[-1]), "components")

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_ids = components.toDF("component", "final")
        resolved = lookup_join(mapping, final_ids, ["component"])
        components = materialise(
            resolved.select(
                "node", F.coalesce("final", "component").alias("component")
            ),
            "components",
        )
    return components


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    hashed = (
        F.struct(F.xxhash64(end, F.lit(seed)), F.col(end).alias("node")) for end in "ab"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*hashed).alias("best")
    )
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("component"))


def _contract(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    mapped = edges
    for end in "ab":
        mapped = lookup_join(
            mapped, representatives.toDF(end, f"new_{end}"), [end], skew_of=edges
        )
    return (
        mapped.where(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
