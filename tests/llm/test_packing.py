"""Test bin packing against reference implementations, and sequence packing round trips."""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rillway.llm.bins import best_fit_decreasing, improve_by_swaps
from rillway.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from rillway.llm.queries import packed_pieces
from tests.compare import normalize_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

LENGTHS = st.lists(st.integers(1, 30), max_size=30)


def assert_gapless(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


@given(LENGTHS)
def test_best_fit_selects_fullest_bin_with_capacity(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= 30), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    assert sorted(map(sum, best_fit_decreasing(lengths, 30))) == sorted(loads)


@given(LENGTHS)
def test_swaps_preserve_lengths_and_reach_local_optimum(lengths):
    bins = improve_by_swaps([[length] for length in lengths], 30)
    assert sorted(sum(bins, [])) == sorted(lengths)
    assert all(0 < sum(items) <= 30 for items in bins)
    if len(bins) > -(-sum(lengths) // 30):
        for fuller, lighter in permutations(bins, 2):
            outgoing_sums, incoming_sums = (
                [
                    sum(subset)
                    for size in range(3)
                    for subset in combinations(items, size)
                ]
                for items in (fuller, lighter)
            )
            gains = [
                a - b
                for a in incoming_sums
                for b in outgoing_sums
                if sum(fuller) > sum(lighter)
            ]
            assert not any(0 < gain <= 30 - sum(fuller) for gain in gains)


def test_swaps_use_fewer_bins_than_best_fit():
    assert len(initial_bins := best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)) == 3
    assert len(improve_by_swaps(initial_bins, 10)) == 2
    lengths = random.Random(1).choices(range(450, 1000), k=3000)
    lower_bound = sum(lengths) / 2048
    initial_bins = best_fit_decreasing(lengths, 2048)
    assert len(initial_bins) > 1.05 * lower_bound
    assert len(improve_by_swaps(initial_bins, 2048)) < 0.97 * len(initial_bins)


def test_edge_case_and_long_documents_round_trip(spark, plain_ids):
    corpus = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, 3 * n)) for n in range(40)),
        (50, generate_text(50, 30_000)),
    ]
    corpus += [(60 + extra, " a" * (62 + extra)) for extra in range(3)]
    expected = []
    for doc_id, text in corpus:
        ids = plain_ids(text)
        first_piece_length = (len(ids) - 1) % 64 + 1
        ends = range(first_piece_length, len(ids) + 1, 64)
        starts = [0, *ends]
        expected += [
            (doc_id, n, starts[n], ids[starts[n] : end]) for n, end in enumerate(ends)
        ]

    documents = with_conflicting_columns(
        make_documents_df(spark, corpus), "piece length offset"
    )
    packed = pack_pieces(
        split_into_pieces(documents, capacity=64), capacity=64, bucket_pieces=300
    )
    rows = packed.collect()
    assert_gapless(rows, 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.token_bytes, "<u4").tolist()
        for row in assemble_sequences(packed).collect()
    }
    assert normalize_rows(expected) == normalize_rows(
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in rows
    )


def test_tie_breaking_is_independent_of_partitioning(spark):
    column_names = "row draw bucket"
    pieces = with_conflicting_columns(
        spark.range(500).selectExpr("id", "id % 4 + 1 AS length"), column_names
    )
    single_partition, multi_partition = (
        pack_pieces(pieces.repartition(n), 9, bucket_pieces=100) for n in (1, 7)
    )
    assert collect_sorted_rows(single_partition.drop("a.map")) == collect_sorted_rows(
        multi_partition.drop("a.map")
    )
    assert_conflicting_columns_preserved(single_partition, column_names)


def test_duplicate_pieces_are_balanced_across_buckets_and_fill_gaps(spark):
    pieces = spark.range(3000).selectExpr(
        "greatest(id, 999) AS id", "IF(id < 1000, 2, 4) length"
    )
    single_partition, multi_partition = (
        pack_pieces(pieces.repartition(n), 10, 300).collect() for n in (1, 7)
    )
    assert sorted(single_partition) == sorted(multi_partition)
    assert sorted(row[:2] for row in single_partition) == collect_sorted_rows(pieces)
    assert (
        max(Counter(row.sequence_id >> 32 for row in single_partition).values()) < 360
    )
    assert len(assert_gapless(single_partition, 10)) < 1030


@pytest.mark.parametrize("length", ["NULL", "0", "2049"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.sql(f"SELECT int({length}) AS length"))


def test_empty_input(spark):
    assert assemble_sequences(
        pack_pieces(split_into_pieces(make_documents_df(spark, [])))
    ).isEmpty()


def test_sample_packs_within_one_sequence_of_lower_bound(spark, sample_dir):
    sequence_lengths = assert_gapless(packed_pieces(spark, sample_dir).collect(), 2048)
    assert len(sequence_lengths) <= -(-sum(sequence_lengths.values()) // 2048) + 1
