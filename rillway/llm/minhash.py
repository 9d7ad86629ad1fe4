"""Word shingling, MinHash labels for an LSH forest, and exact Jaccard similarity."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from rillway.llm.hashing import (
    GOLDEN_RATIO_64,
    hash_words,
    ngram_hashes,
    odd_multipliers,
    run_starts,
)

# A label packs eight 8-bit MinHash symbols into a long, most significant first. Sorted labels
# therefore form an implicit trie, in which the leaves under any node are contiguous.
LABEL_SYMBOLS = 8
SYMBOL_BITS = 8
MULTIPLE_OWNERS = -1

_SHINGLE_BATCH_SIZE = 1024
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class LSHForest:
    """Similarity criteria and LSH forest parameters for finding candidate pairs.

    Based on Bawa, Condie and Ganesan, "LSH forest: self-tuning indexes for similarity search"
    (2005). ``target_recall`` applies to pairs whose Jaccard similarity is exactly ``threshold``;
    pairs with higher similarity are missed far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.9995
    trees: int = 32

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and self.expected_recall(1) >= self.target_recall
        ):
            raise ValueError(
                "threshold must be in (0, 1], with trees enough for target_recall"
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return a text's sorted, distinct shingle hashes, padding short texts to one shingle."""
        words = text.split()
        words += [b""] * (self.shingle_words - len(words))
        hashes = np.sort(ngram_hashes(hash_words(words), self.shingle_words))
        return hashes[run_starts(hashes)]

    def sign(self, shingles: np.ndarray) -> tuple[np.ndarray, int]:
        """Return a MinHash label per tree and the longest prefix length any shares with the probe.

        The probe is a subset whose similarity just meets the threshold: the hardest match to find.
        """
        probe_size = math.ceil(self.threshold * len(shingles))
        probe_minhashes = self._minima(shingles[:probe_size])
        minhashes = np.minimum(probe_minhashes, self._minima(shingles[probe_size:]))
        symbols = (minhashes * GOLDEN_RATIO_64 >> np.uint64(64 - SYMBOL_BITS)).astype(
            np.uint8
        )
        matches = (minhashes == probe_minhashes).reshape(self.trees, LABEL_SYMBOLS)
        return symbols.view(">i8").astype(np.int64), int(
            matches.cumprod(axis=1).sum(axis=1).max()
        )

    def expected_recall(self, depth: int) -> float:
        """Return the probability that a pair at the threshold matches to ``depth`` in any tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    def depth_for(self, probes_by_prefix: Mapping[int, int]) -> int:
        """Shorten the prefix until both expected and probe-measured recall meet the target."""
        total_probes = sum(probes_by_prefix.values())
        matched_probes = 0
        for depth in range(LABEL_SYMBOLS, 1, -1):
            matched_probes += probes_by_prefix.get(depth, 0)
            measured_recall = matched_probes / total_probes if total_probes else 1
            if min(measured_recall, self.expected_recall(depth)) >= self.target_recall:
                return depth
        return 1

    @cached_property
    def _permutations(self) -> np.ndarray:
        count = self.trees * LABEL_SYMBOLS
        return odd_multipliers(np.random.default_rng(0), count).astype(np.uint32)

    def _minima(self, shingles: np.ndarray) -> np.ndarray:
        minhashes = np.full(len(self._permutations), 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = shingles[start : start + _SHINGLE_BATCH_SIZE, None].astype(
                np.uint32
            )
            np.minimum(
                minhashes, (batch * self._permutations).min(axis=0), out=minhashes
            )
        return minhashes


def find_unique_owners(
    sets: Sequence[np.ndarray], set_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct shingle with the id of its set, or ``MULTIPLE_OWNERS`` if shared."""
    codes, shingles = pd.factorize(np.concatenate(sets))
    owners = np.empty(len(shingles), np.int64)
    owners[codes] = np.repeat(set_ids, [len(shingle_set) for shingle_set in sets])
    owners[np.bincount(codes) > 1] = MULTIPLE_OWNERS
    return shingles.view(np.int64), owners


def jaccard_matrix(
    sets: Sequence[np.ndarray], rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute exact Jaccard similarities between the sets indexed by ``rows`` and ``columns``.

    Intersection sizes are a product of incidence matrices over the shingles that occur more than
    once, so entries that compare a set with itself are not meaningful.
    """
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    codes, _ = pd.factorize(np.concatenate(sets))
    is_shared = np.bincount(codes) > 1
    owners = owners[is_shared[codes]]
    codes = (is_shared.cumsum() - 1)[codes[is_shared[codes]]]

    intersections = np.zeros((len(rows), len(columns)))
    for start in range(0, is_shared.sum(), _COLUMN_BATCH_SIZE):
        in_batch = (codes >= start) & (codes < start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros((len(sets), codes[in_batch].max() - start + 1), np.float32)
        incidence[owners[in_batch], codes[in_batch] - start] = 1
        intersections += incidence[rows] @ incidence[columns].T
    return intersections / (sizes[rows, None] + sizes[columns] - intersections)
