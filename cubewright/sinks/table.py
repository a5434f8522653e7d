"""The common interface for staging, target and destination tables."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


class UncertainLoadError(RuntimeError):
    """Raised when the increase in a table's row count differs from the number of rows written."""


class Table(Protocol):
    """A readable, writable table. Two tables compare equal when they refer to the same storage."""

    def read(self) -> DataFrame:
        """Return the table's current rows."""

    def recreate(self, schema: StructType) -> None:
        """Drop the table if it exists, and create an empty one with the given schema."""

    def append(self, df: DataFrame) -> None:
        """Append `df`, matching columns by name."""
