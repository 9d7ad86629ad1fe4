"""Interval joins between records that share a key and are close in time.

Joining on the key alone would produce a cross product per key. Instead, time is bucketed into
cells as wide as the window. A right record belongs to one cell and a left record's window overlaps
at most two, so the join is an equi-join on key and cell that compares about two candidate pairs
for each one it returns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, sequence, struct

from rillway.operators.skew import salted_join

CELL = "_cell"


@dataclass(frozen=True)
class JoinWindow:
    """How far before and after a left record a right record may be. Both bounds are inclusive."""

    before_ms: int
    after_ms: int

    def __post_init__(self) -> None:
        if self.before_ms + self.after_ms < 0:
            raise ValueError("the window ends before it starts")

    def __str__(self) -> str:
        return f"from {-self.before_ms} to {self.after_ms} ms"

    @property
    def length_ms(self) -> int:
        """The number of distinct milliseconds in the window, which is also the width of a cell."""
        return self.before_ms + self.after_ms + 1

    @property
    def reach_ms(self) -> int:
        """The maximum time difference between two matching records."""
        return max(self.before_ms, self.after_ms)

    def mirrored(self) -> JoinWindow:
        """Return the equivalent window relative to the right record."""
        return JoinWindow(self.after_ms, self.before_ms)

    def holds(self, left_time: Column, right_time: Column) -> Column:
        return (right_time - left_time).between(-self.before_ms, self.after_ms)


def is_joinable(key: str, time_col: str) -> Column:
    """Return a predicate for records with a non-null join key and a non-negative timestamp."""
    return expr(f"{key} IS NOT NULL AND {time_col} IS NOT NULL AND {time_col} >= 0")


def cell_index(time_col: str, width: int, offset: int = 0) -> Column:
    """Return the cell of ``time_col + offset`` without computing the sum, which could overflow."""
    whole_cells, remainder = divmod(offset, width)
    if offset == 0:
        return expr(f"{time_col} div {width}")
    return expr(
        f"{time_col} div {width} + ({time_col} % {width} + {remainder}) div {width} + {whole_cells}"
    )


def explode_window_cells(time_col: str, window: JoinWindow, width: int) -> Column:
    """Explode each row into one row per cell that its window overlaps."""
    first = cell_index(time_col, width, -window.before_ms)
    last = cell_index(time_col, width, window.after_ms)
    return explode(sequence(first, last))


def left_cells(
    left: DataFrame, key: str, time_col: str, window: JoinWindow
) -> DataFrame:
    """Prepare the left side of the join: key, cell, and the record in the struct ``left``."""
    cells = explode_window_cells(time_col, window, window.length_ms)
    return left.filter(is_joinable(key, time_col)).select(
        key, cells.alias(CELL), struct(*left.drop(key).columns).alias("left")
    )


def right_cells(
    right: DataFrame, key: str, time_col: str, window: JoinWindow
) -> DataFrame:
    """Prepare the right side of the join: the record's own columns and its cell."""
    return right.filter(is_joinable(key, time_col)).withColumn(
        CELL, cell_index(time_col, window.length_ms)
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_col: str,
    window: JoinWindow,
    left_alias: str,
) -> DataFrame:
    """Return one row per pair of records with equal ``key`` and ``time_col`` within ``window``.

    ``time_col`` is in epoch milliseconds. Each row has the right record's columns, plus the left
    record in the struct ``left_alias``. For streams, see ``rillway.streaming.retained``.
    """
    candidates = salted_join(
        right_cells(right, key, time_col, window),
        left_cells(left, key, time_col, window),
        [key, CELL],
    )
    pairs = candidates.filter(window.holds(col("left")[time_col], col(time_col)))
    return pairs.select(*right.columns, col("left").alias(left_alias))
