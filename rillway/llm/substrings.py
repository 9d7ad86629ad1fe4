"""Substring deduplication: remove passages found in an earlier document, using seed-and-extend.

1. Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects an anchor in every window of the minimum
   match length: the word n-gram with the smallest hash. Identical windows select the same anchor.
   Consecutive windows that select the same anchor form that anchor's ``stretch``.
2. Documents are joined on their anchors, and anchors that occur in only one document are dropped.
3. Identical stretches are deduplicated into one variant. Each variant is aligned with the earliest
   variant of its anchor, and the match is extended word by word in both directions.
4. Two later variants may share text that is not in the earliest one, so unmatched windows are
   joined again as full-length seeds. This makes the result exact.
5. Overlapping matches are merged into maximal duplicate spans.

Each row is paired only with the earliest in its group, so the cost per document is constant even
for a passage found in a third of all documents. Location and span lists grow with the corpus and
are far larger in memory than the on-disk size Spark uses for planning, so they are never broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)
from xxhash import xxh3_128_digest

from rillway.llm.corpus import DOCUMENT_KEY_TYPE, document_id, keyed_rows, keyed_texts
from rillway.llm.hashing import SpanHashes, hash_words, run_starts
from rillway.llm.identical_rows import partition_salt
from rillway.llm.tasks import Columns, column_function, flat_map, map_slices
from rillway.operators.skew import estimate_salt_buckets, salted_join
from rillway.session import materialize
from rillway.sources.scratch import Materializer, scratch

MIN_WORDS = 50

_VARIANT_KEY = ["anchor", "stretch"]
_WORD_AND_SPACE = re.compile(rb"\S+\s*")


def repeated_spans(documents: DataFrame, least_words: int = MIN_WORDS) -> DataFrame:
    """Return the maximal spans covered by duplicate passages of at least ``least_words`` words.

    A passage is a duplicate if it also occurs in a document with a smaller ``doc_id``. Returns
    ``doc_id``, the word offsets ``start`` and ``end`` (exclusive), and ``source_id``, an earlier
    document containing part of the span. Words are split on ASCII whitespace and not normalized.

    Texts are searched in full regardless of length; null, empty and short texts have no duplicates.
    Rows with a null id are excluded from matching. Rows with the same id, including duplicate rows,
    are not matched against each other, and duplicate rows are reported once. Other columns are
    ignored, and empty input returns no rows.
    """
    spans = _find_spans(documents, least_words, _has_hot_id(documents))
    return spans.select("document.doc_id", "start", "end", "source_id")


def remove_repeats(documents: DataFrame, least_words: int = MIN_WORDS) -> DataFrame:
    """Remove ``repeated_spans`` from ``text`` and count the removed words in ``n_removed``.

    All rows are returned. Modified texts are trimmed but keep their inner whitespace. Null texts
    and texts without duplicates are unchanged. Other columns pass through, except that an existing
    ``n_removed`` is replaced.
    """
    has_hot_id = _has_hot_id(documents)
    spans = (
        _find_spans(documents, least_words, has_hot_id)
        .groupBy("document")
        .agg(
            sort_array(collect_list(array("start", "end"))).alias("spans"),
            F.sum(col("end") - col("start")).alias("n_removed"),
        )
        .hint("merge")
    )
    df = keyed_rows(documents.drop("n_removed"))
    if has_hot_id:
        df = salted_join(df.select("*", partition_salt()), spans, ["document"], "left")
    else:
        df = df.join(spans, "document", "left")
    # Mark as nondeterministic so a downstream filter on the new text does not run the UDF twice.
    remove_udf = column_function(
        documents.sparkSession, _remove_spans, "binary"
    ).asNondeterministic()
    has_repeats = col("spans").isNotNull()
    udf_input = when(
        has_repeats, struct(col("row.text").cast("binary").alias("text"), "spans")
    )
    text = coalesce(remove_udf(udf_input).cast("string"), "row.text")
    df = df.withColumn("row", col("row").withField("text", text))
    return df.select("row.*", coalesce("n_removed", lit(0)).alias("n_removed"))


def _has_hot_id(documents: DataFrame) -> bool:
    """Check whether duplicates of one row could overload a task, without reading any text."""
    return any(estimate_salt_buckets([documents.select(document_id())], ["doc_id"]))


def _find_spans(documents: DataFrame, least_words: int, has_hot_id: bool) -> DataFrame:
    texts = keyed_texts(documents.filter(col("doc_id").isNotNull()))
    if has_hot_id:
        texts = texts.dropDuplicates(["document"])
    with scratch(documents.sparkSession, "substrings") as store:
        seeds = _find_shared_seeds(texts, least_words, store)
        location = struct("document", col("starts")[0].alias("start"), "lead", "length")
        variants = seeds.groupBy(_VARIANT_KEY).agg(F.min(location).alias("place"))
        variants = store(variants.select(*_VARIANT_KEY, "place.*"))
        exact_matches = variants.selectExpr(
            *_VARIANT_KEY, "0 AS offset", "length", "document.doc_id AS source_id"
        )
        matches = (
            exact_matches.unionByName(
                _extended_matches(texts, variants, least_words, store)
            )
            .groupBy(_VARIANT_KEY)
            .agg(collect_list(struct("offset", "length", "source_id")).alias("matches"))
        )
        spans = (
            salted_join(
                seeds.select(*_VARIANT_KEY, "document", "starts"),
                matches,
                _VARIANT_KEY,
                "left",
            )
            .select("document", "starts", inline("matches"))
            .filter("source_id < document.doc_id")
            .withColumn(
                "start", explode(transform("starts", lambda pos: pos + col("offset")))
            )
            .selectExpr("document", "start", "start + length AS end", "source_id")
        )
        return materialize(_merge_overlapping_spans(spans), "repeated-spans")


def _find_shared_seeds(
    texts: DataFrame, least_words: int, store: Materializer
) -> DataFrame:
    schema = (
        f"document {DOCUMENT_KEY_TYPE}, anchor long, stretch long, starts array<int>, lead int,"
        " length int"
    )
    seeds = store(map_slices(texts, partial(_winnow, least_words=least_words), schema))
    is_shared = F.min("document.doc_id") < F.max("document.doc_id")
    shared_anchors = (
        seeds.groupBy("anchor").agg(is_shared.alias("is_shared")).filter("is_shared")
    )
    return store(salted_join(seeds, shared_anchors, ["anchor"], "left_semi"))


def _extended_matches(
    texts: DataFrame, variants: DataFrame, least_words: int, store: Materializer
) -> DataFrame:
    """Find spans shared by variants of the same anchor, with their earliest source document."""
    multi_variant_anchors = variants.groupBy("anchor").count().filter("count > 1")
    locations = (
        salted_join(variants, multi_variant_anchors, ["anchor"], "left_semi")
        .groupBy("document")
        .agg(
            collect_list(struct(*_VARIANT_KEY, "start", "lead", "length")).alias(
                "places"
            )
        )
    )
    variant_texts = texts.dropDuplicates(["document"]).join(
        locations.hint("merge"), "document"
    )
    excerpt_inputs = variant_texts.select("document.doc_id", "text", "places")
    schema = "anchor long, stretch long, doc_id long, lead int, words binary"
    excerpts = store(flat_map(excerpt_inputs, _extract_excerpts, schema))

    excerpt = struct("doc_id", "stretch", "lead", "words")
    earliest = excerpts.groupBy("anchor").agg(F.min(excerpt).alias("earliest"))
    pairs = salted_join(excerpts, earliest, ["anchor"], "left").filter(
        "stretch != earliest.stretch"
    )
    schema = "anchor long, stretch long, offset int, length int, source_id long, leftover binary"
    extend = partial(_extend_match, least_words=least_words)
    results = store(
        flat_map(pairs.select("anchor", excerpt, "earliest"), extend, schema)
    )

    unmatched = results.filter("leftover IS NOT NULL")
    sources = unmatched.groupBy("leftover").agg(F.min("source_id").alias("earliest_id"))
    window_matches = (
        salted_join(unmatched, sources, ["leftover"], "left")
        .filter("earliest_id < source_id")
        .selectExpr(*_VARIANT_KEY, "offset", "length", "earliest_id AS source_id")
    )
    return (
        results.filter("leftover IS NULL").drop("leftover").unionByName(window_matches)
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    window = Window.partitionBy("document").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    group_start = when(coalesce(col("start") > prev_max_end, lit(True)), col("start"))
    return (
        spans.withColumn("opening", group_start)
        .withColumn("start", F.max("opening").over(window))
        .groupBy("document", "start")
        .agg(F.max("end").alias("end"), F.min("source_id").alias("source_id"))
    )


def _anchor_length(least_words: int) -> int:
    """Return a third of the window: long enough to be rare, short enough for many to share."""
    return max(1, least_words // 3)


def _winnow(batch: pa.RecordBatch, least_words: int) -> Columns:
    """Return one seed per document and distinct stretch; ``lead`` is the anchor's word offset."""
    word_hashes = [hash_words(text.split()) for text in batch["text"].to_pylist()]
    word_rows = np.repeat(
        np.arange(len(word_hashes)), [len(words) for words in word_hashes]
    )
    window_end_rows = word_rows[least_words - 1 :]
    window_starts = np.flatnonzero(word_rows[: len(window_end_rows)] == window_end_rows)
    if not len(window_starts):
        return []
    hashes = SpanHashes(np.concatenate(word_hashes))
    anchor_words = _anchor_length(least_words)

    # Pack the position into the low bits so the minimum also gives the argmin, leftmost on ties.
    positions = np.arange(len(word_rows) - anchor_words + 1)
    candidates = hashes.of(positions, anchor_words).view(np.int64)
    minima = _sliding_minimum(
        candidates >> 32 << 32 | positions, least_words - anchor_words + 1
    )
    window_anchors = minima[window_starts] & 0xFFFFFFFF
    boundaries = run_starts(window_anchors)
    starts = window_starts[boundaries]
    anchors = window_anchors[boundaries]
    lengths = np.diff(boundaries, append=len(window_starts)) + least_words - 1
    stretch_hashes = hashes.of(starts, lengths).view(np.int64)
    rows = word_rows[starts]

    order = np.lexsort((stretch_hashes, rows))
    group_starts = run_starts(rows[order], stretch_hashes[order])
    first_indices = order[group_starts]
    starts_in_text = (starts - word_rows.searchsorted(rows))[order]
    return (
        batch["document"].take(rows[first_indices]),
        candidates[anchors[first_indices]],
        stretch_hashes[first_indices],
        pa.ListArray.from_arrays(np.append(group_starts, len(order)), starts_in_text),
        (anchors - starts)[first_indices],
        lengths[first_indices],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _extract_excerpts(doc_id: int, text: bytes, places: list[dict]) -> Iterator[tuple]:
    words = text.split()
    for location in places:
        excerpt = b" ".join(
            words[location["start"] : location["start"] + location["length"]]
        )
        yield location["anchor"], location["stretch"], doc_id, location["lead"], excerpt


def _extend_match(
    anchor: int, own: dict, earliest: dict, least_words: int
) -> Iterator[tuple]:
    """Yield the match around the anchor if long enough, then each window it does not fully cover."""
    words = own["words"].split()
    anchor_pos = own["lead"]
    ref_words = earliest["words"].split()
    ref_pos = earliest["lead"]
    start = anchor_pos - _common_prefix_length(
        words[:anchor_pos][::-1], ref_words[:ref_pos][::-1]
    )
    end = anchor_pos + _common_prefix_length(words[anchor_pos:], ref_words[ref_pos:])
    if end - start >= least_words:
        yield anchor, own["stretch"], start, end - start, earliest["doc_id"], None
    for offset in range(len(words) - least_words + 1):
        if offset < start or offset + least_words > end:
            window_hash = xxh3_128_digest(
                b" ".join(words[offset : offset + least_words])
            )
            yield anchor, own["stretch"], offset, least_words, own[
                "doc_id"
            ], window_hash


def _common_prefix_length(left: list[bytes], right: list[bytes]) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def _remove_spans(marked: pa.StructArray) -> list[bytes | None]:
    def remove_from_text(text: bytes, spans: list[list[int]]) -> bytes:
        words = _WORD_AND_SPACE.findall(text)
        for start, end in reversed(spans):
            del words[start:end]
        return b"".join(words).rstrip()

    return [row and remove_from_text(**row) for row in marked.to_pylist()]
