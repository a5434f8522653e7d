"""Reconciliation of a loaded cube against its source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.functions.aggregates import sum_amount
from cubewright.operators.differences import count_row_occurrences
from cubewright.plans.cube import build_cube
from cubewright.schemas import UPDATED_ON
from cubewright.sources.warehouse import Warehouse
from cubewright.windows import RunWindow


def reconcile(cube: DataFrame, warehouse: Warehouse, window: RunWindow) -> DataFrame:
    """Compare `cube` with a rebuild for `window` by update date, and flag the dates to reload.

    Identical rows are matched one to one. Unmatched expected rows count as missing and unmatched
    stored rows as surplus, so a modified row counts as both. `net_sales_gap` is stored minus
    expected net sales.
    """
    extra_columns = {
        UPDATED_ON: F.col(UPDATED_ON),
        "net_sales": F.col("price") * F.col("NIS_Value"),
    }
    row_counts = count_row_occurrences(
        cube, build_cube(warehouse.facts, warehouse, window), **extra_columns
    )
    count_diff = F.col("stored") - F.col("expected")
    return row_counts.groupBy(UPDATED_ON).agg(
        F.sum("expected").alias("expected_rows"),
        F.sum("stored").alias("stored_rows"),
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("surplus_rows"),
        sum_amount(F.col("net_sales") * count_diff).alias("net_sales_gap"),
        F.bool_or(count_diff != 0).alias("needs_reload"),
    )
