"""Expressions that derive labels from named conditions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition."""
    labels = (F.when(condition, label) for label, condition in conditions.items())
    return F.coalesce(*labels, F.lit(otherwise))


def all_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions in order, or an empty string."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )


def first_non_null_label(
    columns: Mapping[str, str], otherwise: str | None = None
) -> Column:
    """Return the label of the first non-null column."""
    conditions = {label: F.col(column).isNotNull() for label, column in columns.items()}
    return first_label(conditions, otherwise)
