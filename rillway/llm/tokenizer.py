"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"

_PIECE_CACHE_SIZE = 800_000
_MAX_CACHED_PIECE_LENGTH = 48
_MAX_CHUNKS = 200
_LINE_WORDS = 100
# The character that represents a space in a byte-level vocabulary.
_SPACE = "\u0120"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file and its end-of-document token id.

    The file is read on the driver and broadcast to the executors. ``path`` defaults to
    ``byte_bpe_50k.json`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """

    path: str | None = None
    end_id: int = 0

    def encoder(self, spark: SparkSession) -> Callable[[pa.StringArray], pa.ListArray]:
        """Return a function for tasks that encodes each text and appends ``end_id``.

        Texts must not be null.
        """
        path = Path(self.path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
        definition = spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))
        return lambda texts: _get_shared_encoder(definition.value).encode(
            texts, self.end_id
        )


class Encoder:
    """Produces the same ids as ``tokenizers``, with a cache to avoid re-encoding repeated words.

    Byte-level BPE never merges across pre-tokenizer boundaries, so texts are split at a subset of
    those boundaries and each piece's ids are cached. Texts are encoded without splitting if they
    contain an added token or the tokenizer is of another type.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._splits_at_words = (
            config.get("normalizer") is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        self._added_tokens = [
            token["content"].encode() for token in config["added_tokens"]
        ]
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._opens_word = np.array(
            [(token or "").startswith(_SPACE) for token in tokens]
        )
        self._known = self._encode_pieces(pa.array([], pa.string()))

    def encode(self, texts: pa.StringArray, end_id: int) -> pa.ListArray:
        raw_texts = texts.cast(pa.binary()).to_pylist()
        content = b"".join(raw_texts)
        text_offsets = np.cumsum([0, *map(len, raw_texts)])
        is_boundary = _word_boundaries(np.frombuffer(content, np.uint8))
        for text, start, end in zip(raw_texts, text_offsets, text_offsets[1:]):
            if not self._splits_at_words or any(
                token in text for token in self._added_tokens
            ):
                is_boundary[start:end] = False
        # A boundary before a text's last byte may be an artifact of the next text's first byte.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        pieces = pa.StringArray.from_buffers(
            len(boundaries) - 1,
            pa.py_buffer(boundaries.astype(np.int32)),
            pa.py_buffer(content),
        ).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        offsets = ids.offsets.to_numpy()[boundaries.searchsorted(text_offsets)]
        terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
        return pa.ListArray.from_arrays(
            offsets + np.arange(len(offsets)), terminated_ids
        )

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        hits = self._known.filter(
            pc.is_in(self._known["piece"], pieces)
        ).combine_chunks()
        misses = self._encode_pieces(
            pieces.filter(pc.invert(pc.is_in(pieces, hits["piece"])))
        )
        is_cacheable = pc.less_equal(
            pc.binary_length(misses["piece"]), _MAX_CACHED_PIECE_LENGTH
        )
        self._known = pa.concat_tables([self._known, misses.filter(is_cacheable)])
        if len(self._known) > _PIECE_CACHE_SIZE:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._known = self._known[: _PIECE_CACHE_SIZE * 3 // 4]
        if self._known["piece"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()
        lookup = pa.concat_tables([hits, misses])
        return lookup["ids"].combine_chunks().take(pc.index_in(pieces, lookup["piece"]))

    def _encode_pieces(self, pieces: pa.Array) -> pa.Table:
        """Encode pieces into a table of ``piece`` and ``ids``.

        Plain words are batched into long lines, which halves the encoding cost. Their ids are then
        split at tokens that start with a space.
        """
        is_word = pc.and_(
            pc.match_substring_regex(pieces, r"\A \pL+\z"), self._splits_at_words
        )
        words = pieces.filter(is_word)
        non_words = pieces.filter(pc.invert(is_word))
        lines = pa.ListArray.from_arrays(
            [*range(0, len(words), _LINE_WORDS), len(words)], words
        )
        ids = self._encode_each(pc.binary_join(lines, "")).values
        starts = np.flatnonzero(self._opens_word[ids.to_numpy()])
        word_ids = pa.ListArray.from_arrays(np.append(starts, len(ids)), ids)
        columns = {
            "piece": [words, non_words],
            "ids": [word_ids, self._encode_each(non_words)],
        }
        return pa.table(
            {name: pa.concat_arrays(arrays) for name, arrays in columns.items()}
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encoded = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encoded], pa.list_(pa.int32()))


def _word_boundaries(content: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets, end included, of guaranteed pre-tokenizer boundaries."""
    is_space = content == ord(" ")
    is_newline = content == ord("\n")
    is_printable = (content > 0x20) & (content < 0x7F)
    # These are the UTF-8 lead bytes of U+00C0 to U+0FFF, a range that contains no whitespace.
    is_visible = is_printable | ((content >= 0xC3) & (content <= 0xE0))
    is_letter = (content | 0x20 >= ord("a")) & (content | 0x20 <= ord("z"))
    is_non_letter = is_printable & ~is_letter
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[:-2] = (is_space | is_newline)[:-1] & is_visible[1:]
    is_boundary[1:-1] |= (is_newline[:-1] & is_visible[1:]) | (
        is_letter[:-1] & is_non_letter[1:]
    )
    return is_boundary


@lru_cache(maxsize=1)
def _get_shared_encoder(definition: str) -> Encoder:
    """Return this Python worker's encoder, single-threaded since Spark runs one task per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
