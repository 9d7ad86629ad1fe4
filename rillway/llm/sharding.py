"""Assign rows to shards using consistent hashing with bounded loads.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent hashing with bounded loads" (2018). Each
shard owns many virtual nodes on a hash ring. A key goes to the first node clockwise from its hash
whose shard has spare capacity, so no shard is overloaded and adding a shard moves few rows.

Keys are inserted in ring order, so the rows on one arc of the ring are inserted together. The
assignment can therefore be planned from per-arc row counts, and each row's shard follows from its
rank within its arc. Both the counts and the plan scale with the ring size, not the data size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    shiftleft,
    struct,
    xxhash64,
)

from rillway.llm.hashing import hash_words
from rillway.llm.identical_rows import with_run_index, largest_group
from rillway.llm.tasks import column_function
from rillway.operators.skew import SaltBuckets, key_hash
from rillway.session import get_shuffle_partitions
from rillway.sources.scratch import scratch

_CELL_KEY = ["is_alone", "arc_lane"]
_PLAN_SCHEMA = (
    "is_alone boolean, arc_lane long, first long, last long, shard int, first_slot long"
)
_MAX_RING_POINTS = 2**20
_MIN_LANE_ROWS = 100
_LANE_BITS = 32


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring with virtual nodes and bounded shard capacity.

    ``slack`` is the fraction by which a shard may exceed the average load. With no slack, row
    counts differ by at most one. Some slack reduces overflow, so fewer rows are reassigned when
    the corpus or the ring grows.
    """

    shards: int
    virtual_nodes: int = 512
    slack: float = 0.0

    def __post_init__(self) -> None:
        if min(self.shards, self.virtual_nodes) < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs shards, virtual nodes and a slack of at least 0"
            )
        if self.shards * self.virtual_nodes > _MAX_RING_POINTS:
            raise ValueError(
                f"a ring has at most {_MAX_RING_POINTS} points; lower virtual_nodes"
            )

    def points(self) -> tuple[np.ndarray, list[int]]:
        """Return the virtual node positions in clockwise order and the shard that owns each."""
        nodes = range(self.virtual_nodes)
        node_names = [
            b"%d/%d" % (shard, node) for shard in range(self.shards) for node in nodes
        ]
        positions = hash_words(node_names).view(np.int64)
        order = positions.argsort()
        return positions[order], (order // self.virtual_nodes).tolist()

    def capacities(self, total_rows: int) -> list[int]:
        base_capacity, remainder = divmod(total_rows, self.shards)
        slack_rows = math.ceil(self.slack * total_rows / self.shards)
        return [
            base_capacity + (shard < remainder) + slack_rows
            for shard in range(self.shards)
        ]


def assign_shards(
    df: DataFrame, ring: HashRing, key: str = "text", order_by: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous zero-based index within its shard.

    Rows that share a ``key`` are assigned first, so they stay co-located unless such groups alone
    fill a shard. In that case the capacity limit takes precedence and the group overflows
    clockwise. ``order_by`` determines the order of rows within a group.

    Keys are hashed in full, and a null key is treated as empty. Null ``order_by`` values sort
    first. Duplicate rows each get a slot. All columns pass through, but existing ``shard`` and
    ``slot`` columns are replaced. Empty input returns no rows. ``df`` is evaluated twice and must
    produce the same rows both times.
    """
    spark = df.sparkSession
    positions, owners = ring.points()
    find_arc = column_function(
        spark,
        lambda hashes: positions.searchsorted(hashes.to_numpy()) % len(positions),
        "long",
    )
    hashed = df.drop("shard", "slot").select(
        xxhash64(coalesce(df[key].cast("string"), lit(""))).alias("position"),
        df[order_by].alias("order"),
        struct("*").alias("row"),
    )
    tie_hash = xxhash64("position", "order")
    with scratch(spark, "sharding") as store:
        keys = store(hashed.drop("row"))
        total_rows = keys.count()
        salt_buckets = _plan_hot_key_lanes(keys, total_rows)
        salt = salt_buckets.pick(["order"]).alias("lane")
        max_tied_rows = (
            largest_group(keys.select(tie_hash.alias("tie")), "tie")
            if salt_buckets
            else 0
        )
        if max_tied_rows > salt_buckets.lane_rows:
            # Too many rows share a key and sort value to salt on those alone, so add a run index.
            hashed = with_run_index(
                hashed.withColumn("tie", tie_hash), "tie", 1, max_tied_rows
            )
            keys, salt = store(hashed.drop("row")), salt_buckets.pick(
                ["order", "run"]
            ).alias("lane")
        salted_arc = shiftleft(find_arc("position"), _LANE_BITS) + col("lane")
        key_counts = keys.groupBy("position", salt).agg(F.count("*").alias("rows"))
        cell_counts = key_counts.groupBy(col("rows") == 1, salted_arc).sum("rows")
        plan = list(
            _assign_cells(
                sorted(cell_counts.collect()), owners, ring.capacities(total_rows)
            )
        )

    key_window = Window.partitionBy("arc_lane", "position")
    cell_window = Window.partitionBy(*_CELL_KEY)
    ranked = (
        hashed.withColumn("lane", salt)
        .withColumn("arc_lane", salted_arc)
        .repartition("arc_lane")
        .withColumn("is_alone", F.count("*").over(key_window) == 1)
        .withColumn(
            "rank", row_number().over(cell_window.orderBy("position", "order")) - 1
        )
    )
    return (
        ranked.join(broadcast(spark.createDataFrame(plan, _PLAN_SCHEMA)), _CELL_KEY)
        .filter("rank BETWEEN first AND last")
        .selectExpr("row.*", "shard", "first_slot + rank - first AS slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new ``shard=N`` directory per shard, with a contiguous slot range in each file."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _plan_hot_key_lanes(keys: DataFrame, total_rows: int) -> SaltBuckets:
    """Plan salt buckets for hot keys, which have more rows than one task should process.

    There are always fewer hot keys than tasks, so they are safe to collect.
    """
    rows_per_task = max(
        total_rows // get_shuffle_partitions(keys.sparkSession), _MIN_LANE_ROWS
    )
    hot_keys = (
        keys.groupBy(key_hash(["position"]))
        .count()
        .filter(col("count") > rows_per_task)
        .collect()
    )
    return SaltBuckets(
        ["position"],
        {key: math.ceil(count / rows_per_task) for key, count in hot_keys},
        rows_per_task,
    )


def _assign_cells(
    cells: Iterable[tuple[bool, int, int]],
    owners: Sequence[int],
    capacities: Sequence[int],
) -> Iterator[tuple]:
    """Assign each cell's rows in order, yielding rank ranges with their shard and first slot."""
    loads = [0] * len(capacities)
    for is_singleton, salted_arc, row_count in cells:
        assigned_count = 0
        node_index = salted_arc >> _LANE_BITS
        while assigned_count < row_count:
            shard = owners[node_index % len(owners)]
            chunk_size = min(
                row_count - assigned_count, capacities[shard] - loads[shard]
            )
            if chunk_size:
                yield is_singleton, salted_arc, assigned_count, assigned_count + chunk_size - 1, shard, loads[
                    shard
                ]
            loads[shard] += chunk_size
            assigned_count += chunk_size
            node_index += 1
