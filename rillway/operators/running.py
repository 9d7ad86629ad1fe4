"""Skew-aware running totals per key that distribute a hot key's rows across tasks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rillway.operators.skew import RangeSplits


class Total(NamedTuple):
    """A per-row value and an aggregate function that can also merge its own partial results."""

    combine: Callable[[str], Column]
    value: Column

    @classmethod
    def count(cls) -> Total:
        return cls(F.sum, lit(1).cast("long"))

    @classmethod
    def sum(cls, value: Column) -> Total:
        return cls(F.sum, value)

    @classmethod
    def least(cls, value: Column) -> Total:
        return cls(F.min, value)

    @classmethod
    def greatest(cls, value: Column) -> Total:
        return cls(F.max, value)


def with_contributions(df: DataFrame, totals: Mapping[str, Total]) -> DataFrame:
    """Add one column per total, holding the row's contribution to it."""
    return df.withColumns({name: total.value for name, total in totals.items()})


def aggregate_totals(
    df: DataFrame, keys: Sequence[str], totals: Mapping[str, Total]
) -> DataFrame:
    """Aggregate contributions, or partial totals, into one row per key."""
    return df.groupBy(*keys).agg(
        *(t.combine(name).alias(name) for name, t in totals.items())
    )


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    totals: Mapping[str, Total],
    *,
    opening: DataFrame | None = None,
    include_current: bool = True,
    slices: RangeSplits | None = None,
) -> DataFrame:
    """Add per-key running totals to each row.

    ``order_cols`` must be non-null integer columns. Without ``keys`` the totals run over the whole
    table. ``opening`` provides initial values, as rows of keys and totals. If the hot keys are
    already known, pass their ``slices`` to skip sampling ``df``.

    A hot key is range-partitioned into slices by ``order_cols``. A small table of per-slice totals
    gives each slice its initial values, and all slices are then scanned in parallel. The input
    rows are shuffled once. Without keys, Spark warns about an unpartitioned window; that window
    holds only one row per slice.
    """

    def cumulative_exprs(window: WindowSpec, frame_end: int) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {name: total.combine(name).over(frame) for name, total in totals.items()}

    # Initial values are added as extra rows with null order columns, so they sort before the data.
    contributions = with_contributions(df, totals)
    if opening is not None:
        contributions = contributions.unionByName(
            opening.select(*keys, *totals), allowMissingColumns=True
        )

    partition_cols = list(keys)
    slices = RangeSplits.measure(df, keys, order_cols) if slices is None else slices
    if slices:
        partition_cols.append("_slice")
        # Keep rows that contribute nothing, since their slices need initial values too.
        hot_rows = slices.number(contributions.filter(slices.is_hot()), "_slice")
        contributions = slices.number(contributions, "_slice")
        slice_totals = aggregate_totals(hot_rows, partition_cols, totals)
        initial_values = slice_totals.withColumns(
            cumulative_exprs(Window.partitionBy(*keys).orderBy("_slice"), -1)
        )
        contributions = contributions.unionByName(
            initial_values, allowMissingColumns=True
        )

    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return (
        contributions.withColumns(
            cumulative_exprs(window, 0 if include_current else -1)
        )
        .filter(col(order_cols[0]).isNotNull())
        .drop("_slice")
    )
