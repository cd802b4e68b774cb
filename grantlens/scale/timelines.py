"""Lag, lead and running totals over ordered groups, including groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    spark_partition_id,
    struct,
    when,
)

from grantlens.scale.execution import materialize


def _running_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


@dataclass(frozen=True, eq=False)
class Timeline:
    """Window operations over each key's totally ordered rows. Each key is processed by a single task."""

    keys: Sequence[str]
    order: Sequence[Column | str]

    def _window(self, *extra_keys: Column | str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)

    def with_neighbours(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add `previous` and `next`: structs of `columns` from the adjacent rows, null at group boundaries."""
        values = struct(*columns)
        window = self._window()
        return df.withColumns(
            {"previous": lag(values).over(window), "next": lead(values).over(window)}
        )

    def with_running_total(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add `output_col`: the sum of `value` up to and including each row."""
        return df.withColumn(output_col, _running_sum(value, self._window()))


@dataclass(frozen=True, eq=False)
class SlicedTimeline(Timeline):
    """A timeline that partitions each key into slices of consecutive rows.

    Each slice is processed independently. A second window over only the boundary rows then propagates
    values across slices, so a task holds either one slice or two rows for every slice of a key.
    """

    slice: Column

    def with_neighbours(self, df: DataFrame, *columns: str) -> DataFrame:
        slice_timeline = Timeline([*self.keys, "_slice"], self.order)
        is_interior = col("previous").isNotNull() & col("next").isNotNull()
        values = struct(*columns)
        boundary_window = self._window("_slice")
        return (
            slice_timeline.with_neighbours(
                df.withColumn("_slice", self.slice), *columns
            )
            .withColumn("_slice", when(is_interior, col("_slice")))
            .withColumns(
                {
                    "previous": coalesce("previous", lag(values).over(boundary_window)),
                    "next": coalesce("next", lead(values).over(boundary_window)),
                }
            )
            .drop("_slice")
        )

    def with_running_total(
        self, df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        slice_window = self._window("_slice")
        is_slice_end = col("_ends_slice")
        boundary_window = self._window(when(~is_slice_end, col("_slice")))
        return (
            df.withColumn("_slice", self.slice)
            .withColumns(
                {
                    output_col: _running_sum(value, slice_window),
                    "_ends_slice": lead("_slice").over(slice_window).isNull(),
                }
            )
            .withColumn(
                "_carried",
                when(
                    is_slice_end,
                    _running_sum(col(output_col), boundary_window) - col(output_col),
                ),
            )
            .withColumn(
                output_col,
                col(output_col)
                + F.max("_carried").over(Window.partitionBy(*self.keys, "_slice")),
            )
            .drop("_slice", "_ends_slice", "_carried")
        )


def with_even_slices(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a slice ID in `output_col` by range partitioning on `order_by`.

    Slices are about equal in size however the values cluster. The input is materialized because
    sampling the range boundaries takes an extra pass.
    """
    return (
        materialize(df)
        .repartitionByRange(*order_by)
        .withColumn(output_col, spark_partition_id())
    )
