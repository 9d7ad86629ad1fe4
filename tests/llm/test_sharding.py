"""Test bounded-load consistent hashing against sequential row insertion."""

import zlib
from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import xxhash64

from rillway.llm.queries import shard_assignments
from rillway.llm.sharding import HashRing, assign_shards, write_shards
from tests.compare import normalize_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    max_partition_size,
    with_conflicting_columns,
    with_duplicate_rows,
)

CORPUS = [
    (doc_id, f"text {doc_id if doc_id % 5 else doc_id % 200}") for doc_id in range(6000)
]


def assert_balanced_and_gapless(assigned, num_shards):
    shard_slots = collect_sorted_rows(assigned.select("shard", "slot"))
    loads = [
        sum(shard == shard_id for shard, _ in shard_slots)
        for shard_id in range(num_shards)
    ]
    assert max(loads) - min(loads) <= 1
    assert shard_slots == [
        (shard, slot) for shard in range(num_shards) for slot in range(loads[shard])
    ]


def get_shard_assignments(spark, corpus, ring):
    return dict(
        collect_sorted_rows(
            assign_shards(make_documents_df(spark, corpus), ring).select(
                "doc_id", "shard"
            )
        )
    )


@pytest.mark.parametrize(
    "ring", [HashRing(16), HashRing(7, virtual_nodes=3, slack=0.1), HashRing(1, 1)]
)
def test_assignments_match_sequential_insertion(spark, ring):
    documents = make_documents_df(spark, CORPUS)
    keys = collect_sorted_rows(documents.select(xxhash64("text"), "doc_id"))
    key_counts = Counter(position for position, _ in keys)
    positions, owners = ring.points()
    arcs = {key: bisect_left(positions, key) % len(positions) for key in key_counts}
    capacities = ring.capacities(len(keys))
    loads = Counter()
    expected = []
    for key, doc_id in sorted(
        keys, key=lambda row: (key_counts[row[0]] == 1, arcs[row[0]], row)
    ):
        vnode = arcs[key]
        while loads[owners[vnode]] == capacities[owners[vnode]]:
            vnode = (vnode + 1) % len(owners)
        expected.append((doc_id, owners[vnode], loads[owners[vnode]]))
        loads[owners[vnode]] += 1
    assert collect_sorted_rows(assign_shards(documents, ring).drop("text")) == sorted(
        expected
    )


def test_duplicates_are_colocated_and_adding_shards_or_rows_reassigns_few_rows(spark):
    baseline = get_shard_assignments(spark, CORPUS, HashRing(16))
    assert len({(text, baseline[doc_id]) for doc_id, text in CORPUS}) == len(
        {t for _, t in CORPUS}
    )
    with_extra_shard = get_shard_assignments(spark, CORPUS, HashRing(17))
    with_extra_rows = get_shard_assignments(
        spark, CORPUS + [(-n, f"new {n}") for n in range(1, 600)], HashRing(16)
    )
    assert sum(
        baseline[doc_id] != with_extra_shard[doc_id] for doc_id in baseline
    ) < 0.13 * len(CORPUS)
    assert sum(
        baseline[doc_id] != with_extra_rows[doc_id] for doc_id in baseline
    ) < 0.05 * len(CORPUS)


def test_hot_key_overflows_to_other_shards_within_load_bound(spark):
    corpus = CORPUS + [(-n, "the same text") for n in range(1, 3001)]
    assert_balanced_and_gapless(
        assign_shards(make_documents_df(spark, corpus), HashRing(16)), 16
    )


@pytest.mark.parametrize("doc_id", [-1, None])
def test_skewed_duplicate_rows_are_ranked_across_partitions(spark, doc_id):
    documents = with_duplicate_rows(
        make_documents_df(spark, CORPUS), (doc_id, "the same row"), 3000
    )
    assigned = assign_shards(documents, HashRing(16))
    assert collect_sorted_rows(
        assigned.select("doc_id", "text")
    ) == collect_sorted_rows(documents)
    assert_balanced_and_gapless(assigned, 16)
    assert max_partition_size(assigned.filter("text = 'the same row'")) < 2500


def test_edge_case_rows_and_conflicting_columns(spark):
    corpus = [*EDGE_CASE_ROWS, (1, "long " * 1_000_000)]
    column_names = "position arc lane rank row order first"
    documents = with_conflicting_columns(
        make_documents_df(spark, corpus), f"{column_names} shard slot"
    )
    result = assign_shards(documents, HashRing(16))
    assert collect_sorted_rows(result.select("doc_id", "text")) == normalize_rows(
        corpus
    )
    assert_balanced_and_gapless(result, 16)
    assert_conflicting_columns_preserved(result, column_names)
    assert assign_shards(make_documents_df(spark, []), HashRing(16)).isEmpty()


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(make_documents_df(spark, CORPUS), HashRing(3)), f"{tmp_path}/out"
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(2000))


def test_sample_shard_assignments(spark, sample_dir):
    result = shard_assignments(spark, sample_dir)
    assert_balanced_and_gapless(result, 16)
    assert collect_sorted_rows(result.drop("shard", "slot")) == normalize_rows(
        (
            row["doc_id"],
            len(text := row["text"].encode()) + 1,
            zlib.crc32(text),
            "rows",
            None,
        )
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    )
