"""Test the Jaccard similarity join against a brute-force comparison of all document pairs."""

from itertools import combinations

import pytest

from rillway.llm.jaccard import (
    _ForestJoin,
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from rillway.llm.minhash import LSHForest
from rillway.sources.scratch import scratch
from tests.compare import normalize_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)


def shingles(text):
    words = (text or "").encode().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def jaccard(left, right):
    return len(left & right) / len(left | right)


def reference_classes(corpus):
    shingle_sets = [shingles(text) for _, text in corpus]
    classes = [{i} for i in range(len(shingle_sets))]
    link_counts = [0] * len(shingle_sets)
    for a, b in combinations(range(len(shingle_sets)), 2):
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8:
            link_counts[a] += 1
            link_counts[b] += 1
            for member in (merged := classes[a] | classes[b]):
                classes[member] = merged
    rows = []
    for (doc_id, _), members, link_count in zip(corpus, classes, link_counts):
        ids = [corpus[i][0] for i in members if corpus[i][0] is not None]
        rows.append((doc_id, min(ids, default=None), len(members), link_count))
    return normalize_rows(rows)


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus with several kinds of near-duplicate cluster.

    It has singletons, small clusters, a large cluster near the similarity threshold, exact
    duplicates, a transitive chain, and a pair exactly at the threshold.
    """
    texts = [generate_words(seed, 80) for seed in range(60)]
    texts += [
        apply_random_edits(texts[seed % 20], 1 + seed % 3, seed) for seed in range(50)
    ]
    texts += [
        apply_random_edits(generate_words(100, 150), seed % 4, seed)
        for seed in range(120)
    ]
    texts += [texts[3]] * 100
    texts += [
        generate_words(200, 300)[start : start + 100] for start in range(0, 200, 8)
    ]
    texts += [generate_words(300, 14)[:size] for size in (11, 12, 14)]
    return [(1000 - i, " ".join(words)) for i, words in enumerate(texts)]


@pytest.mark.parametrize("block_shingles", [250_000, 4_000])
def test_classes_and_link_counts_match_brute_force(
    spark, corpus, block_shingles, at_scale
):
    result_df = similarity_classes(
        make_documents_df(spark, corpus), block_shingles=block_shingles
    )
    assert collect_sorted_rows(result_df) == reference_classes(corpus)


def test_skipping_intra_cluster_pairs_preserves_classes(spark, corpus):
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, corpus), block_shingles=9_000
    )
    representative_ids = {class_id for _, class_id, _, _ in reference_classes(corpus)}
    assert collect_sorted_rows(deduplicated_df) == sorted(
        row for row in corpus if row[0] in representative_ids
    )


def test_similar_pairs_use_one_representative_per_duplicate_group(spark, corpus):
    representatives = {
        shingles(text): doc_id for doc_id, text in sorted(corpus, reverse=True)
    }
    expected = [
        (*sorted((representatives[left], representatives[right])), jaccard(left, right))
        for left, right in combinations(representatives, 2)
        if jaccard(left, right) >= 0.8
    ]
    assert 0.8 in [similarity for _, _, similarity in expected]
    pairs_df = similar_pairs(make_documents_df(spark, corpus), block_shingles=9_000)
    assert collect_sorted_rows(pairs_df) == sorted(expected)


def test_prunes_boilerplate_only_candidates_without_losing_links(spark):
    boilerplate = generate_words(0, 84)
    texts = [boilerplate + [f"own{n}x{i}" for i in range(30)] for n in range(300)]
    # Add a near duplicate, then two texts whose similarity is exactly at the threshold.
    texts += [texts[7] + ["more"], boilerplate + generate_words(1, 20), boilerplate]
    corpus = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    documents_df = make_documents_df(spark, corpus)
    with scratch(spark, "boilerplate") as store:
        blocks_df = _ForestJoin(documents_df, LSHForest(), 9_000, store).blocks
        busy_docs_df = blocks_df.filter("is_busy").select("document.doc_id")
        assert collect_sorted_rows(busy_docs_df) == [(7,), (300,), (301,), (302,)]
        assert blocks_df.count() < len(corpus) / 20
    assert jaccard(shingles(corpus[301][1]), shingles(corpus[302][1])) == 0.8
    assert collect_sorted_rows(similarity_classes(documents_df)) == reference_classes(
        corpus
    )


def test_reduces_prefix_depth_to_meet_target_recall():
    assert LSHForest(target_recall=0.9).depth_for({}) == 8
    assert LSHForest().depth_for({8: 1000}) == 6
    assert LSHForest().depth_for({8: 900, 5: 90, 3: 10}) == 3
    assert LSHForest(threshold=0.5).depth_for({}) == 2
    with pytest.raises(ValueError, match="trees enough"):
        LSHForest(trees=2)


def test_probe_recall_matches_theoretical_recall():
    forest = LSHForest(trees=4, target_recall=0.5)
    texts = [" ".join(generate_words(seed, 104)).encode() for seed in range(2000)]
    prefix_lengths = [forest.sign(forest.shingles(text))[1] for text in texts]
    for depth in (3, 5, 8):
        measured_recall = sum(length >= depth for length in prefix_lengths) / len(
            prefix_lengths
        )
        assert measured_recall == pytest.approx(forest.expected_recall(depth), abs=0.04)


def test_handles_edge_case_rows_and_long_texts_with_shared_prefix(spark):
    long_doc = generate_words(1, 200_000)
    texts = [
        long_doc,
        apply_random_edits(long_doc, 100, 1),
        long_doc[:150_000] + generate_words(2, 50_000),
    ]
    corpus = [
        *EDGE_CASE_ROWS,
        *((doc_id, " ".join(words)) for doc_id, words in enumerate(texts)),
    ]
    col_names = "document row set_id class_id labels"
    documents_df = with_conflicting_columns(make_documents_df(spark, corpus), col_names)
    assert collect_sorted_rows(similarity_classes(documents_df)) == reference_classes(
        corpus
    )

    deduplicated_df = drop_near_duplicates(documents_df)
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == normalize_rows(
        zip([None, None, 0, 2, 9003, 9004, 9005, 9006, 9006])
    )
    assert_conflicting_columns_preserved(deduplicated_df, col_names)


def test_handles_empty_input(spark):
    assert similarity_classes(make_documents_df(spark, [])).isEmpty()
