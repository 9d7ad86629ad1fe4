"""Test benchmark decontamination against a brute-force edit-distance search on synthetic items."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rillway.llm import decontamination
from rillway.llm.cgk import RandomWalks, closest_match, walks_for_recall
from rillway.llm.decontamination import (
    LeakSearchConfig,
    _BenchmarkIndex,
    drop_leaks,
    find_leaks,
)
from rillway.llm.hashing import hash_words
from tests.compare import normalize_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    apply_random_edits,
    generate_words,
    max_partition_size,
    generate_text,
    with_conflicting_columns,
    with_duplicate_rows,
)

BENCHMARK_ITEMS = [
    (item, " ".join(generate_words(500 + item, 10 + 6 * item))) for item in range(10)
]


def min_edit_distance(pattern, words):
    row = [0] * (len(words) + 1)
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(
                    prev_row[i] + (word != pattern_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def make_contaminated_corpus():
    """Embed each benchmark item, with 0 to 14 edits, at the start, middle or end of a document."""
    rows = []
    for item_id, text in BENCHMARK_ITEMS:
        for edits in range(15):
            doc_id = 15 * item_id + edits
            words = generate_words(doc_id, 30)
            position = (0, 12, 30)[edits % 3]
            words[position:position] = apply_random_edits(text.split(), edits, doc_id)
            rows.append((doc_id, " ".join(words)))
    return rows


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return make_documents_df(spark, items, "item_id")


@given(st.lists(st.integers(1, 3), min_size=1, max_size=8), st.lists(st.integers(1, 3)))
def test_closest_match_minimizes_edit_distance(pattern, words):
    edits, start, end = closest_match(np.array(pattern), np.array(words))
    assert (
        edits
        == min_edit_distance(pattern, words)
        == min_edit_distance(pattern, words[start:end])
    )


def test_walks_have_high_recall_and_few_false_positives_on_unseen_text():
    def hash_window(words):
        return hash_words([word.encode() for word in words[:30]])[None]

    walks = walks_for_recall(30, 6, 0.95)
    true_positives, false_positives = [], []
    for seed in range(300):
        words, unrelated = generate_words(seed, 30), generate_words(1000 + seed, 30)
        keys = walks.keys(hash_window(words))
        true_positives.append(
            (
                keys
                == walks.keys(
                    hash_window(apply_random_edits(words, 6, seed) + unrelated)
                )
            ).any()
        )
        false_positives.append((keys == walks.keys(hash_window(unrelated))).any())
    assert np.mean(true_positives) >= 0.9
    assert np.mean(false_positives) <= 0.02


@pytest.mark.parametrize(
    "search",
    [
        LeakSearchConfig(),
        LeakSearchConfig(skip_hopeless=False),
        LeakSearchConfig(block_passages=3),
    ],
)
def test_leaks_match_brute_force(spark, search):
    corpus = make_contaminated_corpus()
    expected = {
        (doc_id, item_id, edits)
        for doc_id, text in corpus
        for item_id, pattern in BENCHMARK_ITEMS
        if (edits := min_edit_distance(pattern.split(), text.split()))
        <= len(pattern.split()) // 5
    }
    leaks_df = find_leaks(
        make_documents_df(spark, corpus), make_benchmark_df(spark), search
    )
    actual = set(collect_sorted_rows(leaks_df.select("doc_id", "item_id", "edits")))
    assert 60 < len(expected) < len(corpus)
    assert actual <= expected
    assert len(actual) >= 0.98 * len(expected)
    assert actual >= {leak for leak in expected if leak[2] == 0}


def test_finds_leak_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    reformatted = ",\n".join(BENCHMARK_ITEMS[3][1].upper().split())
    text = f"{generate_text(1, 300_000)} “{reformatted}”"
    [leak] = find_leaks(
        make_documents_df(spark, [(1, text)]), make_benchmark_df(spark)
    ).collect()
    assert (leak.item_id, leak.edits, text[leak.start : leak.end]) == (
        3,
        0,
        reformatted,
    )


def test_finds_long_short_unspaced_and_repetitive_items(spark):
    long_item = generate_words(7, 150)
    items = [
        (1, " ".join(long_item)),
        (2, "Zebra"),
        (3, "山の上の古い寺に鐘がある"),
        (4, "ha " * 20),
    ]
    corpus = [
        (1, " ".join(long_item[45:105])),
        (2, "a zebra!"),
        (3, "昔、山の上の古い城に鐘がある。"),
    ]
    corpus += [(4, "oh " + "ha " * 500), (5, "zebras ha ha ha")]
    leaks_df = find_leaks(
        make_documents_df(spark, corpus), make_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(leaks_df.drop("end")) == [
        (1, 1, 1, 0, len(" ".join(long_item[45:50])) + 1),
        (2, 2, 0, 0, 2),
        (3, 3, 0, 1, 2),
        (4, 4, 0, 0, 3),
    ]


def test_leaks_of_edited_repetitive_items_match_brute_force(spark):
    periods = enumerate((1, 2, 3, 7, 15, 30))
    items = [
        (item_id, (generate_words(70 + item_id, period) * 30)[:30])
        for item_id, period in periods
    ]
    corpus = [
        (
            10 * item_id + edits,
            generate_words(edits, 20) + apply_random_edits(words, edits, item_id),
        )
        for item_id, words in items
        for edits in range(10)
    ]
    expected = {
        (doc_id, item_id, edits)
        for doc_id, words in corpus
        for item_id, pattern in items
        if (edits := min_edit_distance(pattern, words)) <= 6
    }
    corpus, items = (
        [(key, " ".join(words)) for key, words in rows] for rows in (corpus, items)
    )
    leaks_df = find_leaks(
        make_documents_df(spark, corpus), make_benchmark_df(spark, items)
    )
    actual = set(collect_sorted_rows(leaks_df.select("doc_id", "item_id", "edits")))
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 40


def test_prefilter_skips_clean_text_despite_repetitive_item(monkeypatch):
    items = [["0", "1"] * 15, generate_words(1, 30)]
    passages = [
        hash_words([word.encode() for word in words]).tobytes() for words in items
    ]
    index = _BenchmarkIndex(list(enumerate(passages)), LeakSearchConfig())
    monkeypatch.setattr(
        RandomWalks, "keys", lambda *_: pytest.fail("a hopeless window was walked")
    )
    text = " ".join(generate_words(2, 5000) + items[1][:8])
    assert index.search(pa.record_batch({"document": [1], "text": [text]})) == []


def test_skips_alignment_for_items_sharing_only_a_template(monkeypatch):
    template = generate_words(1, 20)
    items = [template + [f"item{n}x{i}" for i in range(20)] for n in range(300)]
    passages = [
        hash_words([word.encode() for word in words]).tobytes() for words in items
    ]
    index = _BenchmarkIndex(list(enumerate(passages)), LeakSearchConfig())
    aligned_passages = []

    def closest_match_spy(passage, words):
        aligned_passages.append(passage.tobytes())
        return closest_match(passage, words)

    monkeypatch.setattr(decontamination, "closest_match", closest_match_spy)
    text = " ".join(items[5][:32] + ["changed"] * 8)
    _, passage_ids, edits, *_ = index.search(
        pa.record_batch({"document": [1], "text": [text]})
    )
    assert (passage_ids, edits) == ((5,), (8,))
    assert set(aligned_passages) == {passages[5]}


def test_handles_edge_case_rows_in_corpus_and_benchmark(spark):
    leaked_text = BENCHMARK_ITEMS[0][1]
    items = [(0, leaked_text), (None, leaked_text), (1, None), (2, ""), (3, "?!")]
    contaminated_rows = [
        (1, leaked_text),
        (1, leaked_text),
        (None, leaked_text),
        (9006, leaked_text),
    ]
    col_names = "document row passage item_id edits"
    documents_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS + contaminated_rows), col_names
    )
    benchmark_df = with_conflicting_columns(
        make_benchmark_df(spark, items), "doc_id words part"
    )
    assert collect_sorted_rows(
        find_leaks(documents_df, benchmark_df).select("doc_id", "item_id")
    ) == normalize_rows(
        (doc_id, item_id) for doc_id, _ in contaminated_rows for item_id in (0, None)
    )
    clean_df = drop_leaks(documents_df, benchmark_df)
    assert collect_sorted_rows(clean_df.select("doc_id", "text")) == normalize_rows(
        EDGE_CASE_ROWS
    )
    assert_conflicting_columns_preserved(clean_df, col_names)


def test_handles_empty_inputs(spark):
    assert find_leaks(make_documents_df(spark, []), make_benchmark_df(spark)).isEmpty()
    clean_df = drop_leaks(
        make_documents_df(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(clean_df) == normalize_rows(EDGE_CASE_ROWS)


def test_drop_leaks_avoids_partition_skew_above_broadcast_limit(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MOST_KEYS_TO_BROADCAST", 0)
    contaminated_df = with_duplicate_rows(
        make_documents_df(spark, EDGE_CASE_ROWS), (1, BENCHMARK_ITEMS[0][1]), 120
    )
    documents_df = with_conflicting_columns(
        with_duplicate_rows(contaminated_df, (2, "clean"), 1200), "origin"
    )
    clean_df = drop_leaks(documents_df, make_benchmark_df(spark, BENCHMARK_ITEMS[:1]))
    assert collect_sorted_rows(clean_df.select("doc_id", "text")) == normalize_rows(
        EDGE_CASE_ROWS + [(2, "clean")] * 1200
    )
    assert max_partition_size(clean_df) <= 600
    assert_conflicting_columns_preserved(clean_df, "origin")
