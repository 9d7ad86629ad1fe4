"""Pack tokenized documents into fixed-length training sequences with little padding.

Pieces are hash-partitioned into buckets of a target size, and each bucket is packed by one task.
Every bucket has the corpus's length distribution, so this needs barely more padding than global
packing, and the work per task does not grow with the corpus. Identical pieces share a hash, so
they are distributed round-robin across the buckets in short runs.
"""

from __future__ import annotations

import math
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from rillway.llm.bins import best_fit_decreasing, improve_by_swaps
from rillway.llm.corpus import document_id, valid_utf8_text
from rillway.llm.identical_rows import with_run_index, largest_group
from rillway.llm.tasks import Columns, extend_groups, map_slices
from rillway.llm.tokenizer import Vocabulary
from rillway.session import materialize

SEQUENCE_TOKENS = 2048

_RUNS_PER_BUCKET = 100


def split_into_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary = Vocabulary(),
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each document, EOS token included, and split only those longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``token_bytes`` (token ids as little-endian 32-bit integers). Only the first piece of a
    document can be shorter than ``capacity``.

    A null or empty text yields one piece containing the EOS token. Null ids pass through, duplicate
    rows are each processed, other columns are ignored, and empty input returns no pieces.
    """
    encode = vocabulary.encoder(documents.sparkSession)

    def split_batch(batch: pa.RecordBatch) -> Columns:
        encoded = encode(batch["text"])
        token_ids = encoded.values.to_numpy().astype("<u4")
        doc_bounds = pairwise(encoded.offsets.to_pylist())
        pieces = []
        for doc_id, (doc_start, doc_end) in zip(
            batch["doc_id"].to_pylist(), doc_bounds
        ):
            split_points = [doc_start, *reversed(range(doc_end, doc_start, -capacity))]
            for piece, (start, end) in enumerate(pairwise(split_points)):
                pieces.append(
                    (
                        doc_id,
                        piece,
                        start - doc_start,
                        end - start,
                        token_ids[start:end].tobytes(),
                    )
                )
        return list(zip(*pieces))

    schema = "doc_id long, piece int, start long, length long, token_bytes binary"
    return map_slices(
        documents.select(document_id(), valid_utf8_text()), split_batch, schema
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, bucket_pieces: int = 10_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from 0.

    Only ``length`` is required. It must be between 1 and ``capacity``; null or out-of-range values
    raise ``ValueError``. Other columns pass through, but existing ``sequence_id`` and ``offset``
    columns are replaced. The result depends only on the row contents: ties in length are broken by
    row hash, and duplicate rows are each assigned a position. Empty input returns no rows.
    """
    wrapped = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("row"), "length"
    )
    # Serialize to JSON so that any column type can be hashed, including maps.
    hashed = materialize(wrapped.withColumn("draw", xxhash64(to_json("row"))), "pieces")
    is_valid = col("length").between(1, capacity)
    total_count, valid_count = hashed.select(count("*"), count_if(is_valid)).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces do not have a length from 1 to {capacity}"
        )

    def pack_bucket(bucket: pa.Table) -> Columns:
        lengths = bucket["length"].to_pylist()
        bins = improve_by_swaps(best_fit_decreasing(lengths, capacity), capacity)
        base_sequence_id = bucket["bucket"][0].as_py() << 32
        assignments = sorted(
            (length, base_sequence_id + bin_index, offset)
            for bin_index, bin_lengths in enumerate(bins)
            for length, offset in zip(bin_lengths, accumulate(bin_lengths, initial=0))
        )
        ranks = np.lexsort((bucket["draw"].to_numpy(), lengths)).argsort()
        return np.array(assignments)[ranks, 1:].T

    num_buckets = max(1, math.ceil(total_count / bucket_pieces))
    run_size = math.ceil(bucket_pieces / _RUNS_PER_BUCKET)
    bucketed = with_run_index(hashed, "draw", run_size, largest_group(hashed, "draw"))
    bucketed = bucketed.withColumn(
        "bucket", (pmod("draw", num_buckets) + col("run")) % num_buckets
    )
    packed = extend_groups(
        bucketed, "bucket", pack_bucket, "sequence_id long, offset long"
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_bytes``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_bytes")))
    token_bytes = aggregate(
        "contents.token_bytes", lit(b""), lambda acc, x: concat(acc, x)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("contents"))
        .select(
            "sequence_id",
            col("contents.doc_id").alias("doc_ids"),
            col("contents.offset").alias("offsets"),
            token_bytes.alias("token_bytes"),
        )
    )
