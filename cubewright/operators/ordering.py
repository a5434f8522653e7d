"""Ordered window functions for groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cubewright.functions.aggregates import zero_if_null
from cubewright.operators.joins import join_on
from cubewright.scratch import materialise

_BLOCK = "_block"


@dataclass(frozen=True)
class BlockWindow:
    """A skew-tolerant replacement for `Window.partitionBy(*group).orderBy(*order)`, ascending.

    `split` range-partitions the rows into blocks of roughly equal size. The other methods evaluate
    their window function within each block, then combine it with a carry-over value from the
    group's other blocks. Only one group can span each block boundary, so there are fewer carry-over
    rows than blocks, and those rows are broadcast.

    `order` must be unique within a group. Rows may be filtered between calls.
    """

    group: Sequence[str]
    order: Sequence[str]

    def split(self, df: DataFrame) -> DataFrame:
        """Assign block IDs and materialise them, since range partitioning is non-deterministic."""
        partitioned = df.repartitionByRange(*self.group, *self.order)
        return materialise(
            partitioned.withColumn(_BLOCK, F.spark_partition_id()), "blocks"
        )

    def with_previous(self, df: DataFrame, name: str, column: str) -> DataFrame:
        """Add the previous row's `column` as `name`; null on a group's first row."""
        return self._with_neighbour(df, name, column, F.lag, F.max_by)

    def with_next(self, df: DataFrame, name: str, column: str) -> DataFrame:
        """Add the next row's `column` as `name`; null on a group's last row."""
        return self._with_neighbour(df, name, column, F.lead, F.min_by)

    def with_sums_before(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add each value's running sum over the group's preceding rows; 0 on its first row."""
        return self._with_before(
            df, values, F.sum, lambda a, b: zero_if_null(a) + zero_if_null(b)
        )

    def with_maxima_before(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add each value's running max over the group's preceding rows; null on its first row."""
        return self._with_before(df, values, F.max, F.greatest)

    @property
    def _rows_of_block(self) -> WindowSpec:
        return Window.partitionBy(*self.group, _BLOCK).orderBy(*self.order)

    @property
    def _blocks_of_group(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(_BLOCK)

    def _with_neighbour(
        self,
        df: DataFrame,
        name: str,
        column: str,
        offset_fn: Callable[..., Column],
        boundary_fn: Callable[..., Column],
    ) -> DataFrame:
        # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
        value = F.struct(F.col(column).alias("value"))
        boundaries = df.groupBy(*self.group, _BLOCK).agg(
            boundary_fn(value, F.struct(*self.order)).alias("_carried")
        )
        carry_df = boundaries.withColumn(
            "_carried", offset_fn("_carried").over(self._blocks_of_group)
        )
        neighbour = F.coalesce(offset_fn(value).over(self._rows_of_block), "_carried")
        joined = self._join_carried(df, carry_df.where(F.col("_carried").isNotNull()))
        return joined.withColumn(name, neighbour["value"]).drop("_carried")

    def _with_before(
        self,
        df: DataFrame,
        values: Mapping[str, Column],
        agg_fn: Callable[..., Column],
        combine_fn: Callable[[Column, Column], Column],
    ) -> DataFrame:
        preceding_rows = self._rows_of_block.rowsBetween(Window.unboundedPreceding, -1)
        preceding_blocks = self._blocks_of_group.rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_columns = {name: f"_carried_{name}" for name in values}
        carry_df = (
            df.groupBy(*self.group, _BLOCK)
            .agg(
                *(
                    agg_fn(value).alias(carry_columns[name])
                    for name, value in values.items()
                )
            )
            .withColumns(
                {
                    column: agg_fn(column).over(preceding_blocks)
                    for column in carry_columns.values()
                }
            )
            .dropna(how="all", subset=list(carry_columns.values()))
        )
        running_aggregates = {
            name: combine_fn(
                agg_fn(value).over(preceding_rows), F.col(carry_columns[name])
            )
            for name, value in values.items()
        }
        return (
            self._join_carried(df, carry_df)
            .withColumns(running_aggregates)
            .drop(*carry_columns.values())
        )

    def _join_carried(self, df: DataFrame, carry_df: DataFrame) -> DataFrame:
        return join_on(
            df, F.broadcast(carry_df), [*self.group, _BLOCK], "left", nulls_match=True
        )
