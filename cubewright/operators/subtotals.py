"""Subtotals with an exact distinct count, without expanding every row into every grouping set."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.functions.aggregates import zero_if_null
from cubewright.scratch import materialise


def cube_grouping_sets(dimensions: Sequence[str]) -> list[Sequence[str]]:
    """Return the grouping sets for a `CUBE` over `dimensions`."""
    sizes = range(len(dimensions) + 1)
    return [subset for size in sizes for subset in combinations(dimensions, size)]


def rollup_grouping_sets(dimensions: Sequence[str]) -> list[Sequence[str]]:
    """Return the grouping sets for a `ROLLUP` over `dimensions`."""
    return [dimensions[:size] for size in range(len(dimensions) + 1)]


def compute_subtotals(
    df: DataFrame,
    dimensions: Sequence[str],
    grouping_sets: Iterable[Sequence[str]],
    sum_columns: Sequence[str],
    distinct_column: str,
) -> DataFrame:
    """Sum `sum_columns` and count distinct `distinct_column` values per group in each grouping set.

    The count is returned as `distinct_count`, and `omitted_mask` is Spark's grouping ID.

    A distinct count over a cube makes Spark shuffle every value once per grouping set. However,
    values that occur in the same cells (combinations of all dimensions) contribute equally to every
    group. They are therefore collapsed into one weighted representative, and only representatives
    are expanded into the grouping sets. The number of cells per value is bounded by the cardinality
    of the dimensions, not by the value's row count.
    """
    df = materialise(df.select(distinct_column, *dimensions, *sum_columns), "subtotals")
    representatives = (
        df.where(F.col(distinct_column).isNotNull())
        .groupBy(distinct_column)
        .agg(F.sort_array(F.collect_set(F.struct(*dimensions))).alias("cells"))
        .groupBy("cells")
        .agg(F.min(distinct_column).alias("stand_in"), F.count("*").alias("weight"))
        .select("stand_in", "weight", F.inline("cells"))
    )
    sum_exprs = [F.sum(name).alias(name) for name in sum_columns]
    cell_totals = df.groupBy(*dimensions).agg(*sum_exprs)
    return (
        representatives.unionByName(cell_totals, allowMissingColumns=True)
        .groupingSets(
            [["stand_in", *columns] for columns in grouping_sets],
            "stand_in",
            *dimensions,
        )
        .agg(
            F.grouping_id().alias("omitted_mask"),
            F.max("weight").alias("weight"),
            *sum_exprs,
        )
        .groupBy(F.col("omitted_mask").cast("int").alias("omitted_mask"), *dimensions)
        .agg(zero_if_null(F.sum("weight")).alias("distinct_count"), *sum_exprs)
    )
