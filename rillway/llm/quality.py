"""A weakly supervised quality classifier that needs no labelled data.

Heuristic labelling functions vote on every document. A label model is fitted to the counts of
their vote patterns, of which there are at most 3 ** n for n labellers. Its posterior labels on a
bounded sample then train a logistic regression on hashed features, which generalizes to documents
where the heuristics abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, xxhash64

from rillway.llm.corpus import text_or_empty
from rillway.llm.hashing import GOLDEN_RATIO_64, hash_words, run_starts
from rillway.llm.tasks import column_function, flat_map
from rillway.llm.weak_labels import (
    BYTE_CLASSES,
    LABELLERS,
    Labeller,
    LabelModel,
    sigmoid,
    apply_labellers,
)

FEATURE_BITS = 18
THRESHOLD = 0.5

_EPOCHS = 5
_MIN_STEPS = 5_000
_LEARNING_RATE = 8.0
# Smoothing term added to the denominator of feature frequencies. Very short texts then get a
# low-norm vector, and a score close to that of a typical document.
_UNSEEN_FEATURES = 200


@dataclass(frozen=True)
class TrainingConfig:
    """Labelling functions and size limits for the linear scorer's training sample.

    Distinct texts are randomly sampled up to about ``sample_documents`` or ``sample_bytes``,
    whichever gives the smaller sample. The label model is always fitted on all texts.
    """

    labellers: Sequence[Labeller] = LABELLERS
    sample_documents: int = 10_000
    sample_bytes: int = 64 * 2**20


@dataclass(frozen=True)
class QualityModel:
    """The fitted label model and the weights of the linear scorer trained on its labels."""

    labels: LabelModel
    weights: np.ndarray

    def score(self, text: bytes) -> float:
        """Return the probability that a text is high quality, or 0 if it has no words."""
        indices, values = hashed_features(text)
        log_odds = self.labels.prior_log_odds + self.weights[indices] @ values
        return float(sigmoid(log_odds)) if len(indices) else 0.0


def train_quality_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit the label model and the scorer to a corpus.

    Texts are deduplicated so that duplicates cannot bias the model, and the result does not depend
    on row order or partitioning. Null and blank texts are ignored. If there are no other texts,
    the model scores every non-blank text 0.5, which passes the default threshold.
    """
    texts = documents.select(
        xxhash64(text_or_empty()).alias("draw"), text_or_empty().cast("binary")
    )
    texts = texts.toDF("draw", "text")

    def label_text(text_hash: int, text: bytes) -> Iterator[tuple]:
        if text.strip():
            yield text_hash, apply_labellers(text, config.labellers), len(text)

    def build_example(text_hash: int, text: bytes) -> Iterator[tuple]:
        if text.strip():
            yield text_hash, apply_labellers(text, config.labellers), *hashed_features(
                text
            )

    def to_vote_matrix(table: pa.Table) -> np.ndarray:
        return np.array(table["votes"].to_pylist()).reshape(
            len(table), len(config.labellers)
        )

    vote_patterns = (
        flat_map(texts, label_text, "draw long, votes array<tinyint>, size long")
        .distinct()
        .groupBy("votes")
        .agg(
            count("*").alias("texts"),
            F.sum("size").alias("size"),
            F.min("draw").alias("draw"),
        )
        .toArrow()
        .sort_by("draw")
    )
    counts = vote_patterns["texts"].to_numpy()
    sizes = vote_patterns["size"].to_numpy()
    label_model = LabelModel.fit(to_vote_matrix(vote_patterns), counts)

    downsample_factor = max(
        1, counts.sum() / config.sample_documents, sizes.sum() / config.sample_bytes
    )
    sampled_texts = texts.filter(
        pmod("draw", 2**53) < 2**53 / downsample_factor
    ).dropDuplicates(["draw"])
    schema = "draw long, votes array<tinyint>, slots array<int>, values array<float>"
    sample = flat_map(sampled_texts, build_example, schema).toArrow().sort_by("draw")
    features = list(zip(sample["slots"].to_numpy(), sample["values"].to_numpy()))
    targets = label_model.posterior(to_vote_matrix(sample))
    return QualityModel(
        label_model, _fit_scorer(features, targets, label_model.prior_log_odds)
    )


def with_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``quality_score`` (0 to 1) and a ``keep`` flag for scores of at least ``threshold``.

    Each row is scored on its full text without a shuffle, and identical texts get the same score.
    Null, empty and blank texts score 0. All rows and columns pass through, including duplicates
    and null ids, but existing ``quality_score`` and ``keep`` columns are replaced. Empty input
    returns no rows.
    """
    scored = documents.withColumn(
        "quality_score", _score_column(documents.sparkSession, model)
    )
    return scored.withColumn("keep", col("quality_score") >= threshold)


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``with_quality`` would flag as ``keep``, with columns unchanged."""
    return documents.filter(_score_column(documents.sparkSession, model) >= threshold)


def hashed_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of a sparse vector of square-root feature frequencies.

    The features are word unigrams, byte-class 4-grams, and the distance between repeated words up
    to four words apart.
    """
    word_hashes = hash_words(text.split())
    if not len(word_hashes):
        return np.empty(0, np.int32), np.empty(0, np.float32)
    repeat_counts = [
        np.count_nonzero(word_hashes[lag:] == word_hashes[:-lag]) for lag in range(1, 5)
    ]
    word_features = np.append(
        word_hashes, np.repeat(np.arange(1, 5, dtype=np.uint64), repeat_counts)
    )
    byte_classes = b"  " + text.translate(BYTE_CLASSES) + b" "
    class_ngrams = np.ndarray(len(byte_classes) - 3, "<u4", byte_classes, strides=1)
    indices = np.append(word_features.astype(np.uint32), class_ngrams)
    indices *= np.uint32(GOLDEN_RATIO_64 >> np.uint64(32))
    indices >>= 32 - FEATURE_BITS
    indices.sort()
    run_offsets = run_starts(indices)
    frequencies = np.diff(run_offsets, append=len(indices)) / (
        len(indices) + _UNSEEN_FEATURES
    )
    return indices[run_offsets].astype(np.int32), np.sqrt(frequencies, dtype=np.float32)


def _fit_scorer(
    features: Sequence[tuple[np.ndarray, np.ndarray]], targets: np.ndarray, bias: float
) -> np.ndarray:
    """Fit a logistic regression to soft labels using SGD with linear learning rate decay."""
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    steps = max(_EPOCHS * len(features), _MIN_STEPS) if features else 0
    for step in range(steps):
        indices, values = features[step % len(features)]
        error = targets[step % len(features)] - sigmoid(
            weights[indices] @ values + bias
        )
        weights[indices] += _LEARNING_RATE * (1 - step / steps) * error * values
    return weights


def _score_column(spark: SparkSession, model: QualityModel) -> Column:
    def score_batch(texts: pa.BinaryArray) -> list[float]:
        return [model.score(text) for text in texts.to_pylist()]

    return column_function(spark, score_batch, "double")(text_or_empty().cast("binary"))
