"""Locality-sensitive hashing for edit distance, with exact verification of candidates.

The embedding is the random walk of Chakraborty, Goldenberg and Koucký, "Streaming algorithms for
embedding and computing edit distance in the low distance regime" (2016). Each step emits the
current word, and a random bit determined by the step and the word decides whether to advance. An
edit misaligns two walks, but they tend to realign, so sequences a few edits apart get embeddings
that agree at many positions. Sampling a few positions gives a hash key.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

from rillway.llm.hashing import odd_multipliers

_SAMPLED_POSITIONS = 4
_TRIALS = 300


@dataclass(frozen=True)
class RandomWalks:
    """Independent repetitions of the CGK walk. Both arrays have shape (steps, repetitions)."""

    coins: np.ndarray
    place_weights: np.ndarray

    @classmethod
    def draw(
        cls, rng: np.random.Generator, length: int, repetitions: int
    ) -> RandomWalks:
        """Sample walks for sequences of ``length`` words, at an average of two steps per word."""
        shape = (2 * length, repetitions)
        is_sampled = rng.random(shape).argsort(axis=0) < _SAMPLED_POSITIONS
        return cls(
            odd_multipliers(rng, shape), odd_multipliers(rng, shape) * is_sampled
        )

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Hash the sampled positions for each row of word hashes and each repetition."""
        count, length = sequences.shape
        steps, repetitions = self.coins.shape
        # The padding word is 0, which always hashes to 0, so a walk never advances past it.
        padded = np.pad(sequences, ((0, 0), (0, 1))).ravel()
        offsets = np.repeat(np.arange(count) * (length + 1), repetitions).reshape(
            count, repetitions
        )
        keys = np.zeros((count, repetitions), np.uint64)
        for step in range(steps):
            words = padded.take(offsets)
            keys += (words + 1) * self.place_weights[step]
            offsets += (words * self.coins[step]).view(np.int64) < 0
        return keys


@cache
def walks_for_recall(length: int, edits: int, target_recall: float) -> RandomWalks:
    """Sample enough repetitions to reach ``target_recall`` on copies with ``edits`` edits.

    The embedding's theoretical bounds are far too loose for sizing, so recall is measured on
    simulated copies, with substitutions, insertions and deletions at random positions.
    """
    rng = np.random.default_rng([length, edits])
    original = odd_multipliers(rng, length)
    missed = np.stack(
        [_apply_random_edits(rng, original, edits) for _ in range(_TRIALS)]
    )
    walk_batches: list[RandomWalks] = []
    while len(missed) > (1 - target_recall) * _TRIALS:
        walks = RandomWalks.draw(rng, length, repetitions=max(1, 4 * edits))
        missed = missed[(walks.keys(missed) != walks.keys(original[None])).all(axis=1)]
        walk_batches.append(walks)
    return RandomWalks(
        np.hstack([walks.coins for walks in walk_batches]),
        np.hstack([walks.place_weights for walks in walk_batches]),
    )


def closest_match(pattern: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the span of ``words`` closest to ``pattern``.

    Fills the standard dynamic programming table row by row, allowing any start position. A cell
    holds ``edits * edit_cost + start``, so taking the minimum also propagates the start.
    """
    edit_cost = len(words) + 1
    row = np.arange(edit_cost)
    insertion_costs = row * edit_cost
    for word in pattern:
        substitution_costs = row[:-1] + (words != word) * edit_cost
        row = row + edit_cost
        np.minimum(row[1:], substitution_costs, out=row[1:])
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    end = int(row.argmin())
    return *divmod(int(row[end]), edit_cost), end


def _apply_random_edits(
    rng: np.random.Generator, original: np.ndarray, edits: int
) -> np.ndarray:
    """Return an edited copy, truncated or padded with random words to the original length."""
    words = list(original)
    random_words = list(odd_multipliers(rng, 2 * edits))
    for edit_type, relative_position in zip(
        rng.integers(3, size=edits), rng.random(edits)
    ):
        index = int(relative_position * len(words))
        removed, added = ((1, 1), (0, 1), (1, 0))[edit_type]
        words[index : index + removed] = [random_words.pop()] * added
    return np.array((words + random_words)[: len(original)], np.uint64)
