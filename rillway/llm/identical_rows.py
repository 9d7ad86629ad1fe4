"""Distribute duplicate rows across tasks to avoid skew.

A salt derived from column values sends all identical rows to the same task. Since those rows are
interchangeable, they can be assigned to tasks by physical position instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from rillway.operators.running import Total, add_running_totals
from rillway.session import materialize


def partition_salt() -> Column:
    """Return the row's source partition ID as a salt that is stable across task retries."""
    return spark_partition_id().alias("origin")


def largest_group(df: DataFrame, key: str) -> int:
    """Return the maximum row count for any value of ``key``, or 0 for empty input."""
    return df.groupBy(key).count().agg(F.max("count")).first()[0] or 0


def with_run_index(
    df: DataFrame, key: str, run_size: int, max_group_size: int
) -> DataFrame:
    """Split each ``key`` group into chunks of ``run_size`` rows, numbered from 0 in ``run``.

    Unlike ``partition_salt``, the result does not depend on partitioning. It requires
    materialization and a shuffle, unless ``max_group_size`` fits in a single chunk.
    """
    if max_group_size <= run_size:
        return df.withColumn("run", lit(0).cast("long"))
    indexed_df = materialize(
        df.withColumn("place", monotonically_increasing_id()), "runs"
    )
    numbered_df = add_running_totals(
        indexed_df, [key], ["place"], {"run": Total.count()}
    )
    return numbered_df.withColumn("run", expr(f"(run - 1) DIV {run_size}")).drop(
        "place"
    )
