"""Sessionization: merge overlapping or nearby time intervals into sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from rillway.functions.clock import floor_div


def merge_intervals(
    intervals: DataFrame, key: str, start_col: str, end_col: str, gap: int
) -> DataFrame:
    """Merge a key's intervals wherever one starts at most ``gap`` after an earlier one ends.

    ``start_col`` and ``end_col`` hold integer timestamps, which are equal for a single record. All
    other columns are summed. The result has the input's columns, so it can be merged again with
    intervals that arrive later.

    Intervals that start in the same ``gap``-wide cell always share a session, and are aggregated
    before the shuffle. However many records a key has, only one row per cell reaches its task.
    """
    sum_cols = [
        name for name in intervals.columns if name not in (key, start_col, end_col)
    ]
    agg_exprs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    cells = intervals.groupBy(key, floor_div(col(start_col), gap).alias("_cell")).agg(
        *agg_exprs
    )

    window = Window.partitionBy(key).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_session = prev_max_end.isNull() | (col(start_col) - gap > prev_max_end)
    session_id = count_if("_starts").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        cells.withColumn("_starts", starts_session)
        .withColumn("_session", session_id)
        .groupBy(key, "_session")
        .agg(*agg_exprs)
        .select(*intervals.columns)
    )
