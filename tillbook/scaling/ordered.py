"""Lag, lead and running totals over groups of any size.

A window function processes an entire group in one task. This module splits large groups into
slices of consecutive rows. The window runs within each slice, and a second window over one summary
row per slice carries values across slice boundaries. The result matches that of a regular window.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
)

from tillbook.runtime import materialize
from tillbook.scaling.joins import look_up
from tillbook.scaling.limits import MAX_GROUP_ROWS


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function and the operations needed to combine its results across slices."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize_slice: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def previous_row(*columns: Column | str) -> SlicedWindowFunction:
    """Return the previous row's columns (lag) as a struct, which is null on a group's first row."""
    return SlicedWindowFunction(
        struct(*columns), lambda row, w: lag(row).over(w), max_by, coalesce
    )


def next_row(*columns: Column | str) -> SlicedWindowFunction:
    """Return the next row's columns (lead) as a struct, which is null on a group's last row."""
    return SlicedWindowFunction(
        struct(*columns), lambda row, w: lead(row).over(w), min_by, coalesce
    )


def preceding_sum(amount: Column) -> SlicedWindowFunction:
    """Return the running total of an integer column within a group, excluding the current row."""

    def sum_over(value: Column, window: WindowSpec) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value).over(preceding_window), lit(0))

    return SlicedWindowFunction(
        amount, sum_over, lambda value, _position: F.sum(value), operator.add
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows sorted in ascending order within groups. The sort key must be unique in each group."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    small_groups: DataFrame | None
    sliced_groups: DataFrame | None

    @classmethod
    def per_key(cls, df: DataFrame, key: str, order_by: Sequence[str]) -> "OrderedRows":
        """Deduplicate rows and group by a non-null key, slicing groups too large for one task."""
        max_rows = MAX_GROUP_ROWS.of(df)
        hot_keys = df.groupBy(key).count().where(col("count") > max_rows).select(key)
        sliced = None
        if not hot_keys.isEmpty():
            hot_keys = materialize(
                hot_keys.withColumn("_large", lit(True)), "large-groups"
            )
            tagged = look_up(df, hot_keys, [key], "left")
            large_groups = tagged.where("_large").drop("_large").distinct()
            sliced = sorted_slices(large_groups, [key, *order_by], max_rows)
            df = tagged.where("_large IS NULL").drop("_large")
        # These groups are small even with duplicates, so distinct and the windows share a shuffle.
        return cls((key,), tuple(order_by), df.repartition(key).distinct(), sliced)

    @classmethod
    def overall(cls, df: DataFrame, order_by: Sequence[str]) -> "OrderedRows":
        """Order all rows as a single group."""
        return cls(
            (),
            tuple(order_by),
            None,
            sorted_slices(df, order_by, MAX_GROUP_ROWS.of(df)),
        )

    def with_columns(self, **columns: SlicedWindowFunction) -> "OrderedRows":
        """Add columns defined by :func:`previous_row`, :func:`next_row` or :func:`preceding_sum`."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        exprs = {name: func.over(func.value, window) for name, func in columns.items()}
        return self._map(
            lambda df: df.withColumns(exprs), lambda df: self._stitch(df, columns)
        )

    def where(self, condition: Column) -> "OrderedRows":
        """Filter rows. Window columns added afterwards see only the remaining rows."""
        apply_filter = operator.methodcaller("where", condition)
        return self._map(apply_filter, apply_filter)

    def to_frame(self) -> DataFrame:
        """Return all rows as one DataFrame, including the columns added so far."""
        dfs = (df for df in (self.small_groups, self.sliced_groups) if df is not None)
        return reduce(
            DataFrame.unionByName, (df.drop("_position", "_slice") for df in dfs)
        )

    def _map(self, small_fn: Callable, sliced_fn: Callable) -> "OrderedRows":
        return replace(
            self,
            small_groups=(
                None if self.small_groups is None else small_fn(self.small_groups)
            ),
            sliced_groups=(
                None if self.sliced_groups is None else sliced_fn(self.sliced_groups)
            ),
        )

    def _stitch(
        self, df: DataFrame, columns: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        slice_keys = [*self.keys, "_slice"]
        slice_window = Window.partitionBy(*slice_keys).orderBy("_position")
        group_window = Window.partitionBy(*self.keys).orderBy("_slice")
        slice_aggs = [
            func.summarize_slice(func.value, col("_position")).alias(name)
            for name, func in columns.items()
        ]
        carry_exprs = {
            name: func.over(col(name), group_window) for name, func in columns.items()
        }
        combined_exprs = {
            name: func.combine(func.over(func.value, slice_window), col(name))
            for name, func in columns.items()
        }
        slice_summaries = (
            df.groupBy(*slice_keys).agg(*slice_aggs).withColumns(carry_exprs)
        )
        return df.join(slice_summaries, slice_keys).withColumns(combined_exprs)


def sorted_slices(df: DataFrame, order_by: Sequence[str], max_rows: int) -> DataFrame:
    """Sort and add an increasing ``_position`` and a ``_slice`` shared by up to ``max_rows`` rows.

    The IDs depend on the sort's partitioning, which can differ between attempts, so they are
    materialized before use.
    """
    numbered = df.orderBy(*order_by).withColumn(
        "_position", monotonically_increasing_id()
    )
    materialized = materialize(numbered, "sorted")
    return materialized.withColumn("_slice", expr(f"_position DIV {max_rows:d}"))
