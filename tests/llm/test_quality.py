"""Test the label model on votes of known accuracy, and the classifier on held-out labels."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from rillway.llm.corpus import read_corpus_table
from rillway.llm.quality import (
    TrainingConfig,
    drop_low_quality,
    train_quality_model,
    with_quality,
)
from rillway.llm.weak_labels import BAD, GOOD, LabelModel
from tests.compare import normalize_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

CLEAN_DOCS = [(seed, generate_text(seed, 20 + seed)) for seed in range(200)]


def generate_low_quality_text(seed, num_words=80):
    """Generate text with one of three defects: symbol noise, all caps or a repeated word."""
    text = generate_text(seed, num_words)
    return [text.replace(" ", " ~~ "), text.upper(), f"{text.split()[1]} " * num_words][
        seed % 3
    ]


LOW_QUALITY_DOCS = [(seed, generate_low_quality_text(seed)) for seed in range(200, 245)]


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(
        with_conflicting_columns(
            make_documents_df(spark, CLEAN_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_ROWS),
            "draw",
        )
    )


def test_em_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.99, 0.97, 0.92, 0.95, 0.91])
    accuracy_on_bad = np.array([0.8, 0.7, 0.2, 0.6, 0.3])
    is_good = rng.random((50_000, 1)) < 0.75
    is_correct = rng.random((50_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, GOOD, BAD) * (rng.random((50_000, 5)) < 0.8)

    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.good_share == pytest.approx(0.75, abs=0.02)
    assert label_model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert label_model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.03)
    model_preds = label_model.posterior(votes) >= 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert (
        np.mean(model_preds == is_good[:, 0])
        > np.mean(majority_preds == is_good[:, 0]) + 0.03
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    documents = read_corpus_table(spark, sample_dir, "documents")
    labels = read_corpus_table(spark, sample_dir, "labels")
    trained_model = train_quality_model(documents.join(labels, "doc_id", "left_anti"))
    scored = with_quality(documents.join(labels, "doc_id"), trained_model)
    keep_rates = dict(
        scored.groupBy("quality").agg(avg(col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.99
    assert keep_rates[0] <= 0.06


def test_filters_edge_case_and_long_documents(spark, model):
    long_docs = [
        (1, generate_text(1, 300_000)),
        (2, f"{generate_text(2, 3_000)} {generate_low_quality_text(3, 300_000)}"),
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS + long_docs), "keep quality_score votes"
    )
    scored = with_quality(documents, model)
    expected = [row for row in EDGE_CASE_ROWS if (row[1] or "").strip()] + long_docs[:1]
    assert scored.count() == len(EDGE_CASE_ROWS + long_docs)
    assert collect_sorted_rows(
        scored.filter("keep").select("doc_id", "text")
    ) == normalize_rows(expected)
    assert collect_sorted_rows(
        drop_low_quality(documents, model).select("doc_id", "text")
    ) == normalize_rows(expected)
    assert_conflicting_columns_preserved(
        drop_low_quality(documents, model), "keep quality_score votes"
    )


def test_model_is_invariant_to_duplicates_and_partitioning(spark, model):
    docs_with_duplicates = (
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + EDGE_CASE_ROWS
        + [(doc_id, LOW_QUALITY_DOCS[0][1]) for doc_id in range(1000, 1500)]
    )
    retrained_model = train_quality_model(
        make_documents_df(spark, reversed(docs_with_duplicates)).repartition(5)
    )
    assert np.array_equal(retrained_model.weights, model.weights)


def test_model_learns_from_small_sample(spark):
    trained_model = train_quality_model(
        make_documents_df(spark, CLEAN_DOCS + LOW_QUALITY_DOCS),
        TrainingConfig(sample_documents=90),
    )
    assert all(trained_model.score(text.encode()) > 0.5 for _, text in CLEAN_DOCS)
    assert (
        np.mean(
            [trained_model.score(text.encode()) < 0.5 for _, text in LOW_QUALITY_DOCS]
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    "corpus, kept",
    [(CLEAN_DOCS, CLEAN_DOCS), (CLEAN_DOCS[:1],) * 2, (LOW_QUALITY_DOCS, []), ([], [])],
)
def test_single_class_or_empty_corpus(spark, corpus, kept):
    documents = make_documents_df(spark, corpus)
    assert (
        collect_sorted_rows(drop_low_quality(documents, train_quality_model(documents)))
        == kept
    )
