"""Approximate aggregates using fixed-size sketches, where exact results need unbounded state."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

# Each task's sketch goes to one of this many partial merges, so no task merges them all.
_MERGE_GROUPS = 64

# The error of a frequent-items sketch with m entries is at most this factor times N / m.
_FREQUENT_ITEMS_ERROR = 3.5

# 2^13 HyperLogLog registers give a standard error of about 1.1%.
_DISTINCT_PRECISION = 13

# A KLL sketch of this size has a rank error of about 0.02%.
_QUANTILE_PRECISION = 16_384


def find_heavy_hitters(
    records: DataFrame, key: str, share: float, error: float
) -> DataFrame:
    """Return the keys whose ``estimated_count`` is at least ``share`` of the N records with a key.

    Every estimate is within ``error`` times N of the true count, regardless of input order or
    partitioning. The sketch size depends only on ``error``.
    """
    if not 0 < error < share:
        raise ValueError("the error must be positive and smaller than the share")
    max_items = math.ceil(_FREQUENT_ITEMS_ERROR / error)
    top_k = min(max_items, math.ceil(1 / (share - error)))
    partial_sketches = (
        records.filter(col(key).isNotNull())
        .groupBy(_merge_group_id())
        .agg(
            expr(f"approx_top_k_accumulate({key}, {max_items}) AS summary"),
            expr("count(*) n"),
        )
    )
    # Group by a constant to skip the merge on empty input, where approx_top_k_combine fails.
    return (
        partial_sketches.groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(summary, {max_items}) AS summary"),
            expr("sum(n) AS n"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(summary, {top_k}))", "n")
        .filter(col("count") >= share * col("n"))
        .select(col("item").alias(key), col("count").alias("estimated_count"))
    )


def estimate_distinct(value: Column) -> Column:
    """Return an aggregate expression that estimates the number of distinct non-null values.

    The sketch stays small for low-cardinality groups, unlike that of ``approx_count_distinct``.
    Values are hashed first because the sketch ignores empty strings.
    """
    hashed = when(value.isNotNull(), xxhash64(value))
    return hll_sketch_estimate(hll_sketch_agg(hashed, _DISTINCT_PRECISION))


def estimate_quantiles(
    df: DataFrame, key: str, value_col: str, permilles: Sequence[int]
) -> DataFrame:
    """Return an approximate quantile per key and ``permille``, taken from the key's integer values.

    The sketch stores 64-bit integers, so large values lose no precision.
    """
    merged_sketches = (
        df.filter(col(value_col).isNotNull())
        .groupBy(key, _merge_group_id())
        .agg(kll_sketch_agg_bigint(value_col, _QUANTILE_PRECISION).alias("summary"))
        .groupBy(key)
        .agg(kll_merge_agg_bigint("summary", _QUANTILE_PRECISION).alias("summary"))
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "summary", lit([p / 1000 for p in permilles])
    )
    return merged_sketches.select(
        key,
        inline(arrays_zip(lit(list(permilles)), quantiles)).alias(
            "permille", value_col
        ),
    )


def _merge_group_id() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("_merge_group")
