"""Per-key aggregations. All use map-side partial aggregation, so hot keys shuffle few rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``keys`` is null."""
    for key in keys:
        df = df.filter(col(key).isNotNull())
    return df


def group_by_key(df: DataFrame, keys: Sequence[str] = ("record_key",)) -> GroupedData:
    """Group rows by exact key match, excluding rows with a null key."""
    return drop_null_keys(df, keys).groupBy(*keys)


def count_by_key(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Count rows per key over all time. Use update output mode for streaming queries."""
    return group_by_key(df, keys).agg(count("*").alias(output_col))


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum every non-key column per key."""
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)


def max_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each non-key column's maximum per key; for a running count, its latest value."""
    maxima = [F.max(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*maxima)


def latest_by_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the highest ``order_col`` for each key. Nulls rank lowest."""
    value_cols = [name for name in df.columns if name not in keys and name != order_col]
    latest = df.groupBy(*keys).agg(
        F.max(struct(order_col, *value_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def top_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit within each task before the shuffle, for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def deduplicate_keep_first(df: DataFrame, order_col: str = "seq") -> DataFrame:
    """Deduplicate on all columns except ``order_col``, keeping the row with its lowest value."""
    dedup_cols = [name for name in df.columns if name != order_col]
    # Grouping normalizes -0.0 to 0.0, so take float values from the first row itself.
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    keys = [
        col(name).alias(f"_{name}") if name in float_cols else name
        for name in dedup_cols
    ]
    original_floats = [min_by(name, order_col).alias(name) for name in float_cols]
    deduplicated = df.groupBy(*keys).agg(
        F.min(order_col).alias(order_col), *original_floats
    )
    return deduplicated.select(*df.columns)
