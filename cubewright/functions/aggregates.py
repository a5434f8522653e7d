"""Monetary sums and ratios, with consistent null handling across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cubewright.schemas import MONEY_TOTAL


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def zero_if_null(amount: Column | str) -> Column:
    # Use a tinyint zero so that coalesce does not widen the amount's type.
    return F.coalesce(amount, F.lit(0).cast("tinyint"))


def sum_amount(amount: Column | str, condition: Column | None = None) -> Column:
    """Return the exact sum of an amount, treating nulls and empty input as 0."""
    filtered_amount = (
        amount if condition is None else F.when(condition, as_column(amount))
    )
    return zero_if_null(F.sum(filtered_amount)).cast(MONEY_TOTAL)


def safe_divide(part: Column | str, whole: Column | str) -> Column:
    """Return `part / whole` as a double, or null if `whole` is 0."""
    return F.try_divide(as_column(part).cast("double"), as_column(whole).cast("double"))


def max_if_complete(column: str) -> Column:
    """Return the group's maximum, or null if any value in the group is null."""
    return F.when(F.count(column) == F.count("*"), F.max(column))
