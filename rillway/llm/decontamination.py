"""Detect benchmark contamination in a corpus, including edited copies of items.

Each sliding window of an item's length is hashed with repeated CGK walks. Windows that share a key
with an item become candidates and are verified by exact edit distance. The walks are expensive, so
a prefilter skips windows that share too few bigrams with the benchmark to match any item. Its
threshold is a proven bound and introduces no false negatives.

The benchmark is indexed in blocks of bounded size, and each block takes one scan of the corpus,
which is never shuffled.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

from rillway.llm.cgk import closest_match, walks_for_recall
from rillway.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    document_key,
    keyed_rows,
    valid_utf8_text,
)
from rillway.llm.hashing import hash_words, ngram_hashes, run_starts
from rillway.llm.identical_rows import partition_salt
from rillway.llm.tasks import Columns, flat_map, map_slices
from rillway.operators.skew import salted_join
from rillway.session import materialize
from rillway.sources.scratch import Materializer, scratch

PASSAGE_WORDS = 64

# Kana and CJK ideographs are written without spaces, so each character counts as a word.
_UNSPACED = "\u3040-\u30ff\u3400-\u9fff"
_WORD = re.compile(rf"[^\W_{_UNSPACED}]+|[{_UNSPACED}]")
# Zero padding between texts, so that no window spans two documents.
_GAP_PADDING = np.zeros(2 * PASSAGE_WORDS, np.uint64)
_WINDOW_BATCH_SIZE = 256
_MOST_KEYS_TO_BROADCAST = 500_000


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match threshold and tuning options for leak detection.

    edit_rate: the fraction of an item's words that may be substituted, inserted or deleted.
    target_recall: the desired recall for copies with that many edits. Exact copies are always
        found.
    block_passages: the approximate number of passages indexed and broadcast at a time.
    skip_hopeless: whether to filter out windows that cannot match before running the walks.
    """

    edit_rate: float = 0.2
    target_recall: float = 0.99
    block_passages: int = 10_000
    skip_hopeless: bool = True

    def __post_init__(self) -> None:
        if not (0 <= self.edit_rate < 0.5 and 0 < self.target_recall < 1):
            raise ValueError(
                "edit_rate must be in [0, 0.5) and target_recall in (0, 1)"
            )

    def edits_for(self, num_words: int) -> int:
        return math.floor(round(self.edit_rate * num_words, 9))


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Find the closest match of each benchmark item (``item_id``, ``text``) in each document.

    Returns ``doc_id``, ``item_id``, ``part``, ``edits``, and the code point offsets ``start`` and
    ``end`` (exclusive). Words are runs of letters and digits; case and punctuation are ignored.
    Items over 64 words are split into equal parts of at most 64, so partial leaks are found too.

    Texts are never truncated. Texts and items that are null or have no words match nothing, but
    single-word items are searched for. Duplicate rows are each reported, null IDs pass through,
    and ties go to the first occurrence. Other columns are ignored. Returns no rows if either input
    is empty.
    """
    leaks_df = _find_leak_matches(documents, benchmark, config)
    return leaks_df.select(
        "document.doc_id", "item_id", "part", "edits", "start", "end"
    )


def drop_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the documents matched by ``find_leaks``, leaving all columns unchanged."""
    leaked_keys_df = _find_leak_matches(documents, benchmark, config).select("document")
    keyed_df = keyed_rows(documents)
    if leaked_keys_df.count() <= _MOST_KEYS_TO_BROADCAST:
        clean_df = keyed_df.join(broadcast(leaked_keys_df), "document", "left_anti")
    else:
        clean_df = salted_join(
            keyed_df.select("*", partition_salt()),
            leaked_keys_df.distinct(),
            ["document"],
            "left_anti",
        )
    return clean_df.select("row.*")


def _find_leak_matches(
    documents: DataFrame, benchmark: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    items_df = benchmark.select(col("item_id").cast("long"), valid_utf8_text())
    texts = documents.select(document_key(), valid_utf8_text())
    with scratch(documents.sparkSession, "leak-search") as materializer:
        parts_df = flat_map(items_df, _passages, "item_id long, part int, words binary")
        parts_df = materializer(parts_df.withColumn("passage", xxhash64("words")))
        num_blocks = max(1, math.ceil(parts_df.count() / config.block_passages))
        passages_df = parts_df.select("passage", "words").distinct()
        block_matches = [
            _search_block(
                texts,
                passages_df.where(pmod("passage", num_blocks) == block),
                config,
                materializer,
            )
            for block in range(num_blocks)
        ]
        matches_df = reduce(DataFrame.union, block_matches).select(
            "*", partition_salt()
        )
        leaks_df = salted_join(matches_df, parts_df.drop("words"), ["passage"]).drop(
            "origin"
        )
        return materialize(leaks_df, "leaks")


def _search_block(
    texts: DataFrame,
    passages_df: DataFrame,
    config: LeakSearchConfig,
    materializer: Materializer,
) -> DataFrame:
    index = texts.sparkSession.sparkContext.broadcast(
        _BenchmarkIndex(passages_df.collect(), config)
    )
    schema = (
        f"document {DOCUMENT_KEY_TYPE}, passage long, edits int, start long, end long"
    )
    matches_df = materializer(
        map_slices(texts, lambda batch: index.value.search(batch), schema)
    )
    index.destroy()
    return matches_df


def _tokenize_and_hash(text: str) -> np.ndarray:
    return hash_words(" ".join(_WORD.findall(text)).casefold().encode().split())


def _passages(item_id: int | None, text: str) -> Iterator[tuple]:
    words = _tokenize_and_hash(text)
    if len(words):
        for part, passage in enumerate(
            np.array_split(words, -(-len(words) // PASSAGE_WORDS))
        ):
            yield item_id, part, passage.tobytes()


def _min_surviving_bigrams(passage: np.ndarray, edits: int) -> int:
    """Return a lower bound on the distinct bigrams left in a passage after ``edits`` edits.

    An edit breaks at most two bigrams, and a repeated bigram is lost only if every occurrence is.
    """
    _, occurrences = np.unique(ngram_hashes(passage, 2), return_counts=True)
    return int(np.count_nonzero(np.sort(occurrences).cumsum() > 2 * edits))


class _PassageHashTables:
    """LSH tables for passages with the same word count."""

    def __init__(
        self, passage_ids: Sequence[int], passages: np.ndarray, config: LeakSearchConfig
    ):
        self._names = passage_ids
        self._passages = passages
        self.length = passages.shape[1]
        self.edits = config.edits_for(self.length)
        self._walks = walks_for_recall(self.length, self.edits, config.target_recall)
        keys = np.vstack(list(self._keys_by_chunk(passages)))
        order = keys.argsort(axis=None)
        self._keys = keys.ravel()[order]
        self._owners = (order // keys.shape[1]).astype(np.int32)

        self.pairs = np.concatenate([ngram_hashes(passage, 2) for passage in passages])
        min_bigrams = min(
            _min_surviving_bigrams(passage, self.edits) for passage in passages
        )
        self.pairs_needed = min_bigrams if config.skip_hopeless else 0

    def matches(self, words: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Yield (passage ID, edits, start, end) for each LSH candidate within the edit limit."""
        has_collision = np.zeros(len(self._passages), bool)
        for keys in self._keys_by_chunk(sliding_window_view(words, self.length)):
            bucket_starts = self._keys.searchsorted(keys)
            bucket_starts = np.unique(
                bucket_starts[self._keys.take(bucket_starts, mode="clip") == keys]
            )
            for lo, hi in zip(
                bucket_starts,
                self._keys.searchsorted(self._keys[bucket_starts], "right"),
            ):
                has_collision[self._owners[lo:hi]] = True
        # Items that share a template all collide. Prune by missing words, as each costs an edit.
        candidates = np.flatnonzero(has_collision)
        missing_counts = np.isin(self._passages[candidates], words, invert=True).sum(
            axis=1
        )
        for candidate in candidates[missing_counts <= self.edits]:
            edits, start, end = closest_match(self._passages[candidate], words)
            if edits <= self.edits:
                yield self._names[candidate], edits, start, end

    def _keys_by_chunk(self, sequences: np.ndarray) -> Iterator[np.ndarray]:
        for offset in range(0, len(sequences), _WINDOW_BATCH_SIZE):
            yield self._walks.keys(sequences[offset : offset + _WINDOW_BATCH_SIZE])


class _BenchmarkIndex:
    """Index of one benchmark block: LSH tables by passage length, and a bigram-to-table bitmap.

    A table's prefilter threshold is set by its most repetitive passage. Repetitive passages get
    separate tables, since a single one could otherwise force a walk over every corpus window.
    """

    def __init__(self, passages: Sequence[tuple[int, bytes]], config: LeakSearchConfig):
        groups: dict[tuple[int, int], dict[int, np.ndarray]] = defaultdict(dict)
        for passage_id, content in passages:
            words = np.frombuffer(content, np.uint64)
            min_bigrams = _min_surviving_bigrams(words, config.edits_for(len(words)))
            repetitiveness = (len(words) // (min_bigrams + 1)).bit_length()
            groups[len(words), repetitiveness][passage_id] = words
        self._tables = [
            _PassageHashTables(list(group), np.stack(list(group.values())), config)
            for group in groups.values()
        ]
        all_bigrams = np.concatenate(
            [np.empty(0, np.uint64), *(t.pairs for t in self._tables)]
        )
        self._pairs = pd.Index(all_bigrams).unique()
        self._tables_of_pair = np.zeros(
            (len(self._tables) // 8 + 1, len(self._pairs)), np.uint8
        )
        for table_index, table in enumerate(self._tables):
            byte, bit = divmod(table_index, 8)
            self._tables_of_pair[byte, self._pairs.get_indexer(table.pairs)] |= 1 << bit

    def search(self, batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        hashed_docs = [_tokenize_and_hash(text) for text in texts]
        words = np.concatenate(
            [part for doc in hashed_docs for part in (_GAP_PADDING, doc)]
            + [_GAP_PADDING]
        )
        doc_ends = np.cumsum([len(_GAP_PADDING) + len(doc) for doc in hashed_docs])

        best_matches: dict[int, dict[int, tuple[int, int, int]]] = defaultdict(dict)
        for table, starts in self._promising_starts(words[: doc_ends[-1]]):
            rows = doc_ends.searchsorted(starts, "right")
            region_starts = run_starts(rows, starts - np.arange(len(starts)))
            for row, region in zip(
                rows[region_starts], np.split(starts, region_starts[1:])
            ):
                offset = region[0] - (doc_ends[row] - len(hashed_docs[row]))
                region_words = words[
                    region[0] : region[-1] + table.length + table.edits
                ]
                for passage_id, edits, start, end in table.matches(region_words):
                    match = (
                        edits,
                        max(start + offset, 0),
                        min(end + offset, len(hashed_docs[row])),
                    )
                    best_matches[row][passage_id] = min(
                        match, best_matches[row].get(passage_id, match)
                    )

        results = []
        for row, matches in best_matches.items():
            document = batch["document"][row].as_py()
            spans = [word.span() for word in _WORD.finditer(texts[row])]
            for passage_id, (edits, start, end) in matches.items():
                results.append(
                    (document, passage_id, edits, spans[start][0], spans[end - 1][1])
                )
        return list(zip(*results))

    def _promising_starts(
        self, words: np.ndarray
    ) -> Iterator[tuple[_PassageHashTables, np.ndarray]]:
        """Yield, per table, the start offsets of windows with enough distinct indexed bigrams."""
        bigram_ids = self._pairs.get_indexer(ngram_hashes(words, 2))
        positions = np.flatnonzero(bigram_ids >= 0)
        bigram_ids = bigram_ids[positions]
        prev_positions = (
            pd.Series(positions).groupby(bigram_ids).shift(fill_value=-1).to_numpy()
        )
        table_masks = self._tables_of_pair.take(bigram_ids, axis=1)
        for table_index, table in enumerate(self._tables):
            if table.pairs_needed <= 0:
                yield table, np.arange(len(words))
                continue
            # Count only the first occurrence of a bigram within each window.
            byte, bit = divmod(table_index, 8)
            hits = np.flatnonzero(table_masks[byte] & (1 << bit))
            ends = positions[hits]
            starts = np.sort(
                np.maximum(prev_positions[hits], ends - table.length - table.edits) + 1
            )
            # With both bounds sorted, n such ranges overlap from starts[i + n - 1] to ends[i].
            starts = starts[table.pairs_needed - 1 :]
            overlaps = np.flatnonzero(starts <= ends[: len(starts)])
            if len(overlaps):
                ranges = [np.arange(starts[i], ends[i] + 1) for i in overlaps]
                yield table, np.unique(np.concatenate(ranges))
