"""Test seed-and-extend substring deduplication against a brute-force sliding window."""

import random
from itertools import groupby

import pytest

from rillway.llm.queries import (
    WORDS_AFTER_SUBSTRING_DEDUP_SQL,
    words_after_substring_dedup,
)
from rillway.llm.substrings import remove_repeats, repeated_spans
from tests.compare import (
    assert_same_result,
    normalize_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    apply_random_edits,
    generate_words,
    max_partition_size,
    with_conflicting_columns,
    with_duplicate_rows,
)


def reference_spans(corpus, window_size):
    first_doc_by_window, spans = {}, []
    for doc_id, text in sorted(corpus):
        words = text.encode().split()
        is_covered = [False] * len(words)
        for start in range(len(words) - window_size + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window_size]), doc_id
                )
                < doc_id
            ):
                is_covered[start : start + window_size] = [True] * window_size
        for covered, run in groupby(range(len(words)), is_covered.__getitem__):
            positions = list(run)
            spans += [(doc_id, positions[0], positions[-1] + 1)] * covered
    return spans


def assert_spans_match_reference(spark, texts, window_size):
    corpus = [(i * 37 % 1009, " ".join(words)) for i, words in enumerate(texts)]
    spans = repeated_spans(make_documents_df(spark, corpus), window_size)
    assert (
        collect_sorted_rows(spans.drop("source_id"))
        == reference_spans(corpus, window_size)
        != []
    )
    assert spans.filter("source_id >= doc_id").isEmpty()


def test_shared_passages_near_duplicates_and_repeated_words(spark, either_scale):
    rng = random.Random(1)
    passage = generate_words(0, 130)
    texts = []
    for seed in range(1, 120):
        start = rng.randrange(70)
        excerpt = passage[start : start + rng.choice([20, 49, 50, 51, 60])]
        texts.append(
            generate_words(seed, seed % 3 * 30)
            + excerpt
            + generate_words(-seed, seed % 2)
        )
    texts += [
        apply_random_edits(generate_words(500, 400), seed % 6, seed)
        for seed in range(40)
    ]
    texts += [
        ["la"] * count + ["ti", "da"] * (count // 2) for count in (30, 49, 50, 120, 500)
    ]
    assert_spans_match_reference(spark, texts, 50)


@pytest.mark.parametrize("size", [1, 9])
def test_small_vocabulary_with_anchor_collisions(spark, size):
    rng = random.Random(size)
    texts = [rng.choices("abc", k=rng.randrange(90)) for _ in range(150)]
    assert_spans_match_reference(spark, texts, size)


def test_edge_case_rows_long_texts_and_whitespace(spark):
    passage = generate_words(1, 50)
    long_text = " ".join(generate_words(2, 300_000))
    single_line = " ".join(passage)
    multiline = "\r\n\t".join(passage)
    unchanged = [
        *EDGE_CASE_ROWS,
        (1, f"{long_text} {single_line}"),
        (1, single_line),
        (None, single_line),
    ]
    unchanged += [(2, single_line.upper()), (3, single_line.replace(" ", " ", 1))]
    dedup_cases = [
        (4, f"Before\n\n{multiline} and  after", "Before\n\nand  after"),
        *[(5, single_line, "")] * 2,
    ]
    column_names = "document row spans anchor"
    corpus = unchanged + [row[:2] for row in dedup_cases]
    result = remove_repeats(
        with_conflicting_columns(
            make_documents_df(spark, corpus), f"{column_names} n_removed"
        )
    )
    assert collect_sorted_rows(
        result.select("doc_id", "text", "n_removed")
    ) == normalize_rows(
        [(*row, 0) for row in unchanged]
        + [(doc_id, expected_text, 50) for doc_id, _, expected_text in dedup_cases]
    )
    assert_conflicting_columns_preserved(result, column_names)


def test_skewed_duplicate_rows_are_processed_across_partitions(spark, at_scale):
    passage = " ".join(generate_words(1, 60))
    source_df = make_documents_df(spark, [(1, passage)])
    result = remove_repeats(
        with_duplicate_rows(source_df, (2, f"Quote: {passage}"), 1200)
    )
    assert collect_sorted_rows(result) == [(1, passage, 0)] + [(2, "Quote:", 60)] * 1200
    assert max_partition_size(result) < 600


def test_empty_input(spark):
    assert remove_repeats(make_documents_df(spark, [])).isEmpty()


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir, WORDS_AFTER_SUBSTRING_DEDUP_SQL)
    assert_same_result(words_after_substring_dedup(spark, sample_dir), expected)
