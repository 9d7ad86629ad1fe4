"""Data skew handling: detect hot keys and distribute their rows across tasks.

Hot keys are detected from a sample of bounded size. The sample only affects partitioning:
every row is still processed, and results do not depend on which rows are sampled.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from rillway.session import get_shuffle_partitions

MIN_SHARE_ROWS = "spark.rillway.minShareRows"

# Skew is measured in shares, equal fractions of the rows; a key with two shares or more is hot.
_SHARES_PER_TASK = 4
_MIN_SHARES = 64
_MAX_SHARES = 16_384
_SAMPLES_PER_SHARE = 32


def get_min_share_rows(spark: SparkSession) -> int:
    """Return the row count below which a group is not worth splitting further."""
    return int(spark.conf.get(MIN_SHARE_ROWS, "1000"))


def key_hash(keys: Sequence[str]) -> Column:
    """Hash string or integer keys, giving the same hash for an int and a long of equal value."""
    return xxhash64(lit(0), *(col(key).cast("string") for key in keys))


@dataclass(frozen=True)
class SaltBuckets:
    """The number of salt buckets for each hot key, by ``key_hash``; other keys get one.

    One side of a join assigns each row to a bucket and the other is replicated to every bucket, so
    each pair of rows with equal keys still matches exactly once.
    """

    keys: Sequence[str]
    by_hash: Mapping[int, int]
    lane_rows: int = 1

    def __bool__(self) -> bool:
        return bool(self.by_hash)

    def pick(self, hash_cols: Sequence[str]) -> Column:
        """Return the row's salt, hashed from its values so that task retries are deterministic."""
        if not self:
            return lit(0)
        return when(self.is_hot(), pmod(F.hash(*hash_cols), self._count())).otherwise(0)

    def every(self) -> Column:
        """Explode each row into one row per salt bucket of its key."""
        if not self:
            return lit(0)
        max_salt = when(self.is_hot(), self._count() - 1).otherwise(0)
        return explode(sequence(lit(0), max_salt))

    def is_hot(self) -> Column:
        return key_hash(self.keys).isin(list(self.by_hash))

    def limited_by(self, replicated: DataFrame) -> SaltBuckets:
        """Cap bucket counts where a key's ``replicated`` rows would outnumber its salted rows."""
        if not self:
            return self
        row_counts = dict(
            replicated.filter(self.is_hot())
            .groupBy(key_hash(self.keys))
            .count()
            .collect()
        )
        capped_counts = {
            hashed: min(
                count, math.ceil(count * self.lane_rows / row_counts.get(hashed, 1))
            )
            for hashed, count in self.by_hash.items()
        }
        return replace(self, by_hash=capped_counts)

    def _count(self) -> Column:
        entries = ", ".join(
            f"{hashed}L, {count}" for hashed, count in self.by_hash.items()
        )
        return expr(f"map({entries})")[key_hash(self.keys)]


def estimate_salt_buckets(
    sides: Sequence[DataFrame], keys: Sequence[str]
) -> list[SaltBuckets]:
    """Estimate the salt buckets that split each side's hot keys into even shares of all rows."""
    tagged = [
        side.select(lit(index), key_hash(keys)) for index, side in enumerate(sides)
    ]
    sample = _sample_rows(reduce(DataFrame.union, tagged))
    bucket_counts: list[dict[int, int]] = [{} for _ in sides]
    for (index, hashed), sample_count in Counter(sample.rows).items():
        if sample_count >= 2 * sample.per_share:
            bucket_counts[index][hashed] = math.ceil(sample_count / sample.per_share)
    return [SaltBuckets(keys, by_hash, sample.share_rows) for by_hash in bucket_counts]


def measure_pair_lanes(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[SaltBuckets]:
    """Compute salt buckets for both sides of an inner join from per-key input and output counts.

    A key with few input rows can still produce most of the output. Its buckets form a grid
    proportional to its two sides, which minimizes replication. Only the hottest keys are collected.
    """
    tagged = left.select(key_hash(keys), lit(True)), right.select(
        key_hash(keys), lit(False)
    )
    num_shares = _get_share_count(left.sparkSession)
    hottest_keys = (
        DataFrame.union(*tagged)
        .toDF("hashed", "is_left")
        .groupBy("hashed")
        .agg(
            expr("count_if(is_left) AS lefts"), expr("count_if(NOT is_left) AS rights")
        )
        .withColumn("work", expr("double(lefts) * rights + lefts + rights"))
        .orderBy(desc("work"), "hashed")
        .take(num_shares)
    )
    target_cost = max(
        sum(row.work for row in hottest_keys) / num_shares,
        get_min_share_rows(left.sparkSession),
    )
    bucket_counts: list[dict[int, int]] = [{}, {}]
    for hashed, left_count, right_count, cost in hottest_keys:
        if (grid_size := cost / target_cost) >= 2:
            left_buckets = max(
                1,
                round(
                    min(
                        math.sqrt(grid_size * left_count / max(right_count, 1)),
                        grid_size,
                    )
                ),
            )
            for by_hash, count in zip(
                bucket_counts, (left_buckets, round(grid_size / left_buckets))
            ):
                if count > 1:
                    by_hash[hashed] = count
    return [SaltBuckets(keys, by_hash) for by_hash in bucket_counts]


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two batch DataFrames, salting hot keys to spread their rows across tasks.

    An inner join salts the hot keys of both sides. Left, semi and anti joins salt those of the
    left side. The salt is a hash of the row's values, so identical rows stay together. Columns
    containing maps or variants are excluded from the hash, since Spark cannot hash them.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"cannot salt a join of type {how!r}")
    buckets_by_side = (
        measure_pair_lanes(left, right, keys)
        if how == "inner"
        else estimate_salt_buckets([left], keys)
    )
    sides = [left, right]
    hash_cols = [
        [c.name for c in side.schema if _is_hashable(c.dataType)] for side in sides
    ]
    salt_cols = []
    for salted_idx, buckets in enumerate(buckets_by_side):
        if buckets:
            salt_col = f"_lane{salted_idx}"
            replicated_idx = 1 - salted_idx
            sides[salted_idx] = sides[salted_idx].withColumn(
                salt_col, buckets.pick(hash_cols[salted_idx])
            )
            # Spark's size estimate ignores the replication, so prevent a broadcast join.
            sides[replicated_idx] = (
                sides[replicated_idx]
                .withColumn(salt_col, buckets.every())
                .hint("merge")
            )
            salt_cols.append(salt_col)
    if len(salt_cols) == 2:
        # AQE would coalesce the salted partitions, since it sees input size, not join output size.
        num_partitions = _get_share_count(left.sparkSession)
        sides = [side.repartition(num_partitions, *keys, *salt_cols) for side in sides]
    return sides[0].join(sides[1], [*keys, *salt_cols], how).drop(*salt_cols)


@dataclass(frozen=True)
class RangeSplits:
    """Split points that range-partition each hot key's rows into slices by integer columns.

    Each split point in ``cuts`` is a ``key_hash`` followed by values of ``order``. Unlike the
    boundaries of ``repartitionByRange``, they are literals in the query plan, so every branch of
    a query and every retried task sees the same slices.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[tuple[int, ...]] = ()

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> RangeSplits:
        """Sample ``rows`` to find split points that divide every hot key into even shares."""
        sample = _sample_rows(rows.select(key_hash(keys), *order_cols))
        split_points = []
        for _, group in groupby(sorted(sample.rows), itemgetter(0)):
            key_samples = list(group)
            if len(key_samples) >= 2 * sample.per_share:
                split_points += key_samples[sample.per_share :: sample.per_share]
        return cls(keys, order_cols, split_points)

    @classmethod
    def spaced(
        cls, key_stats: DataFrame, total: int, keys: Sequence[str], order_col: str
    ) -> RangeSplits:
        """Build evenly spaced split points from each key's ``rows``, ``first`` and ``last``."""
        spark = key_stats.sparkSession
        share_rows = max(total // _get_share_count(spark), get_min_share_rows(spark))
        hot_keys = key_stats.filter(f"rows >= {2 * share_rows}").select(
            key_hash(keys), "rows", "first", "last"
        )
        split_points = [
            (hashed, first + (last - first) * step // (row_count // share_rows))
            for hashed, row_count, first, last in hot_keys.collect()
            for step in range(1, row_count // share_rows)
        ]
        return cls(keys, [order_col], sorted(split_points))

    def __bool__(self) -> bool:
        return bool(self.cuts)

    def is_hot(self) -> Column:
        return key_hash(self.keys).isin(
            list({split_point[0] for split_point in self.cuts})
        )

    def number(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the slice index, which is non-decreasing along ``order`` and 0 for non-hot keys.

        The index is found by binary search, unrolled so that it compiles to straight-line code.
        Each step determines one bit by comparing against one of that step's split points.
        """
        position = array(
            key_hash(self.keys), *(col(c).cast("long") for c in self.order)
        )
        rows = rows.withColumns(
            {"_position": when(self.is_hot(), position), name: lit(0)}
        )
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints_json = json.dumps(self.cuts[2**bit - 1 :: 2 ** (bit + 1)])
            midpoint = (
                f"get(from_json('{midpoints_json}', 'array<array<long>>'), {name})"
            )
            rows = rows.withColumn(
                name, expr(f"2 * {name} + IF(_position >= {midpoint}, 1, 0)")
            )
        return rows.drop("_position")


class _RowSample(NamedTuple):
    """A random sample in which ``per_share`` sampled rows represent ``share_rows`` input rows."""

    rows: list[tuple[int, ...]]
    per_share: int
    share_rows: int


def _is_hashable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_hashable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_hashable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def _get_share_count(spark: SparkSession) -> int:
    return min(
        max(_MIN_SHARES, _SHARES_PER_TASK * get_shuffle_partitions(spark)), _MAX_SHARES
    )


def _sample_rows(rows: DataFrame) -> _RowSample:
    """Sample at most about ``_MAX_SHARES * _SAMPLES_PER_SHARE`` integer rows from any input."""
    spark = rows.sparkSession
    total = rows.count()
    num_shares = min(_get_share_count(spark), total // get_min_share_rows(spark))
    if num_shares < 2:
        return _RowSample([], 1, total)
    samples_per_share = min(_SAMPLES_PER_SHARE, total // num_shares)
    sampled_rows = rows.sample(
        fraction=num_shares * samples_per_share / total, seed=0
    ).collect()
    return _RowSample(
        [tuple(row) for row in sampled_rows], samples_per_share, total // num_shares
    )
