"""Weak supervision for quality labels: combine heuristic votes using estimated accuracies.

The label model follows Dawid and Skene, "Maximum likelihood estimation of observer error-rates
using the EM algorithm" (1979). Labellers that often agree with the others get higher weights.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1

# The character class of each byte. Non-ASCII bytes are treated as lowercase letters, and
# unlisted ASCII bytes as symbols.
_CLASS_MEMBERS = {
    "a": string.ascii_lowercase + "".join(map(chr, range(128, 256))),
    "A": string.ascii_uppercase,
    "0": string.digits,
    ".": ".?!",
    ",": ",;:'\"()-",
    " ": " \t\r\v\f",
    "\n": "\n",
}
BYTE_CLASSES = bytes(
    ord(
        next(
            (name for name, members in _CLASS_MEMBERS.items() if chr(byte) in members),
            "#",
        )
    )
    for byte in range(256)
)

# Each heuristic is designed to accept most prose and reject some low-quality text. These bounds
# prevent label switching or class collapse when the corpus is highly imbalanced.
_ACCURACY_ON_GOOD = (0.9, 0.9999)
_ACCURACY_ON_BAD = (0.1, 0.9)
_MAX_EM_ITERATIONS = 500


class TextStats:
    """Text statistics shared by all labellers."""

    def __init__(self, text: bytes):
        self.words = text.split()
        self.classes = text.translate(BYTE_CLASSES)
        self._shapes = Counter(self.classes.split())

    def count(self, classes: bytes) -> int:
        return sum(map(self.classes.count, classes))

    def share_of_words(self, predicate: Callable[[bytes], bool]) -> float:
        n_matching = sum(
            count for shape, count in self._shapes.items() if predicate(shape)
        )
        return n_matching / len(self.words)


@dataclass(frozen=True)
class Labeller:
    """A labelling function that applies thresholds to the ``flaw`` score.

    Votes ``GOOD`` at or below ``good_up_to`` and ``BAD`` at or above ``bad_from``. Abstains between
    the thresholds and on texts with fewer than ``least_words`` words.
    """

    flaw: Callable[[TextStats], float]
    good_up_to: float
    bad_from: float
    least_words: int = 1

    def vote(self, stats: TextStats) -> int:
        if len(stats.words) < max(self.least_words, 1):
            return ABSTAIN
        score = self.flaw(stats)
        if score <= self.good_up_to:
            return GOOD
        return BAD if score >= self.bad_from else ABSTAIN


def words_with_symbols(stats: TextStats) -> float:
    return stats.share_of_words(lambda shape: b"#" in shape or b".." in shape)


def words_without_letters(stats: TextStats) -> float:
    return stats.share_of_words(lambda shape: b"a" not in shape.lower())


def irregular_words(stats: TextStats) -> float:
    return stats.share_of_words(
        lambda shape: shape.strip(b".,").rstrip(b"a") not in (b"", b"A")
    )


def capitals(stats: TextStats) -> float:
    return stats.count(b"A") / max(stats.count(b"aA"), 1)


def stutter(stats: TextStats) -> float:
    return sum(map(operator.eq, stats.words, stats.words[1:])) / len(stats.words)


def top_word(stats: TextStats) -> float:
    return max(Counter(stats.words).values()) / len(stats.words)


def repeated_phrases(stats: TextStats) -> float:
    words = stats.words
    return 1 - len(set(zip(words, words[1:], words[2:]))) / (len(words) - 2)


def no_function_words(stats: TextStats) -> float:
    """Estimate the fraction of words that are not function words.

    Length is a proxy: articles, conjunctions and prepositions are short in most languages.
    """
    return 1 - stats.share_of_words(lambda shape: shape in b"aaa")


def endless_sentences(stats: TextStats) -> float:
    return 1 - stats.share_of_words(lambda shape: shape.rstrip(b",").endswith(b"a."))


LABELLERS = (
    Labeller(words_with_symbols, 0.1, 0.3, least_words=2),
    Labeller(words_without_letters, 0.2, 0.35, least_words=8),
    Labeller(irregular_words, 0.2, 0.4, least_words=4),
    Labeller(capitals, 0.15, 0.4, least_words=2),
    Labeller(stutter, 0.1, 0.3, least_words=4),
    Labeller(top_word, 0.15, 0.3, least_words=15),
    Labeller(repeated_phrases, 0.3, 0.6, least_words=8),
    Labeller(no_function_words, 0.88, 0.95, least_words=20),
    Labeller(endless_sentences, 0.98, 0.995, least_words=100),
)


def apply_labellers(text: bytes, labellers: Sequence[Labeller]) -> list[int]:
    stats = TextStats(text)
    return [labeller.vote(stats) for labeller in labellers]


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each labeller's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit by expectation-maximisation, weighting the rows of ``votes`` by ``counts``."""
        p_good = np.clip(1 - (votes == BAD).sum(axis=1) / 2, 0, 1)
        for _ in range(_MAX_EM_ITERATIONS):
            w_good = counts * p_good
            w_bad = counts * (1 - p_good)
            model = cls(
                (w_good.sum() + 1) / (counts.sum() + 2),
                _estimate_accuracies(votes, w_good, GOOD, expected=0.99).clip(
                    *_ACCURACY_ON_GOOD
                ),
                _estimate_accuracies(votes, w_bad, BAD, expected=0.4).clip(
                    *_ACCURACY_ON_BAD
                ),
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.allclose(prev_p_good, p_good, atol=1e-7):
                break
        return model

    @property
    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good for each row of ``votes``."""
        sensitivity = self.accuracy_on_good
        specificity = self.accuracy_on_bad
        return sigmoid(
            self.prior_log_odds
            + (votes == GOOD) @ np.log(sensitivity / (1 - specificity))
            + (votes == BAD) @ np.log((1 - sensitivity) / specificity)
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _estimate_accuracies(
    votes: np.ndarray, weights: np.ndarray, label: int, expected: float
) -> np.ndarray:
    """Estimate each labeller's weighted accuracy on class ``label``.

    Estimates are smoothed with ten pseudo-counts at the ``expected`` accuracy.
    """
    return (weights @ (votes == label) + 10 * expected) / (
        weights @ (votes != ABSTAIN) + 10
    )
