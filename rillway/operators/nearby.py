"""Aggregates over the events in a time window around each record, without an interval join.

For a hot key, the number of pairs within a window grows quadratically with its traffic. A count or
a maximum does not need the pairs: records and events are sorted into one timeline, and each result
is derived from running aggregates at the two window bounds.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, when

from rillway.operators.interval import (
    CELL,
    JoinWindow,
    cell_index,
    explode_window_cells,
    is_joinable,
)
from rillway.operators.skew import estimate_salt_buckets
from rillway.session import get_shuffle_partitions

# Events near a cell boundary are replicated to the adjacent cell; wider cells mean fewer copies.
_WINDOWS_PER_CELL = 4


class NearbySum(NamedTuple):
    """The sum of an integer column over the events within ``window``; 0 if there are none."""

    column: str
    window: JoinWindow

    @property
    def combine(self) -> str:
        return "sum"

    def sql(self, partition_by: str) -> str:
        def prefix_sum(bound: int) -> str:
            return f"coalesce(sum(_sum_{self.column}) OVER {_expanding_frame(partition_by, 'ASC', bound)}, 0)"

        return f"{prefix_sum(self.window.after_ms)} - {prefix_sum(-self.window.before_ms - 1)}"


class NearbyMax(NamedTuple):
    """The maximum of a column over the events within ``window``; null if there are none.

    Maxima cannot be subtracted like prefix sums. But when time is split into blocks as long as the
    window, any window is a suffix of one block plus a prefix of the next, and each of those is
    covered by a running maximum (van Herk 1992; Gil and Werman 1993).
    """

    column: str
    window: JoinWindow

    @property
    def combine(self) -> str:
        return "max"

    def sql(self, partition_by: str) -> str:
        def block_running_max(bound: int, direction: str, sign: int) -> str:
            def block_index(shift: int) -> str:
                return f"{sign} * floor((_offset + {shift}) / {self.window.length_ms})"

            entry = f"struct({block_index(0)} AS block, _max_{self.column} AS value)"
            max_entry = f"(max({entry}) OVER {_expanding_frame(partition_by, direction, sign * bound)})"
            return (
                f"IF({max_entry}.block = {block_index(bound)}, {max_entry}.value, NULL)"
            )

        prefix_max = block_running_max(self.window.after_ms, "ASC", 1)
        suffix_max = block_running_max(-self.window.before_ms, "DESC", -1)
        return f"greatest({prefix_max}, {suffix_max})"


def aggregate_nearby(
    records: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    measures: Mapping[str, NearbySum | NearbyMax],
) -> DataFrame:
    """Add ``measures`` over the events with each record's ``key``, around its ``time_col``.

    Every record is returned once; one without a key or a valid timestamp matches no events. Work is
    partitioned by key and time cell. Events are pre-aggregated per millisecond, which bounds their
    number in a cell, and the records of a skewed cell are salted by a hash of their values.
    """
    bounding_window = JoinWindow(
        max(measure.window.before_ms for measure in measures.values()),
        max(measure.window.after_ms for measure in measures.values()),
    )
    width = _WINDOWS_PER_CELL * bounding_window.length_ms
    agg_exprs = dict.fromkeys(
        f"{measure.combine}({measure.column}) AS _{measure.combine}_{measure.column}"
        for measure in measures.values()
    )

    bucketed = records.withColumn(
        CELL, when(is_joinable(key, time_col), cell_index(time_col, width))
    )
    pre_aggregated = (
        events.filter(is_joinable(key, time_col))
        .groupBy(key, time_col)
        .agg(*map(expr, agg_exprs))
        .withColumn(
            CELL, explode_window_cells(time_col, bounding_window.mirrored(), width)
        )
    )
    salt_buckets = estimate_salt_buckets([bucketed], [key, CELL])[0].limited_by(
        pre_aggregated
    )
    salted_records = bucketed.withColumns(
        {"_lane": salt_buckets.pick(records.columns), "_asks": lit(True)}
    )
    replicated_events = pre_aggregated.withColumn("_lane", salt_buckets.every())
    timeline = salted_records.unionByName(replicated_events, allowMissingColumns=True)
    if any(isinstance(measure, NearbyMax) for measure in measures.values()):
        # Repartition early, or Spark would also shuffle the offset and two structs per maximum.
        # Set the partition count explicitly, or the narrower rows would lead to larger sorts.
        timeline = timeline.repartition(
            get_shuffle_partitions(records.sparkSession), key, CELL, "_lane"
        )

    offset_in_cell = expr(
        f"{time_col} % {width} + ({time_col} div {width} - {CELL}) * {width}"
    )
    partition_by = f"{key}, {CELL}, _lane"
    measure_exprs = [
        f"{measure.sql(partition_by)} AS `{name}`" for name, measure in measures.items()
    ]
    return (
        timeline.withColumn("_offset", offset_in_cell)
        .selectExpr(*records.columns, "_asks", *measure_exprs)
        .filter("_asks")
        .drop("_asks")
    )


def _expanding_frame(partition_by: str, direction: str, bound: int) -> str:
    """Build a SQL window spec with an expanding frame, which Spark evaluates in one pass."""
    frame_end = f"{abs(bound)} {'PRECEDING' if bound < 0 else 'FOLLOWING'}"
    return (
        f"(PARTITION BY {partition_by} ORDER BY _offset {direction} "
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
    )
