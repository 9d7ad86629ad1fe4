"""Locality-sensitive text digests: similar texts get similar digests.

The method follows Oliver, Cheng and Chen, "TLSH - a locality sensitive hash" (2013), but uses
custom hash functions, so digests are not compatible with other tools. Byte triplets from a
sliding five-byte window are counted in 128 buckets, and each bucket is reduced to the quartile
that its count falls in.

A digest is 70 hex digits: two for a checksum, two for the logarithm of the length, one for each
of two ratios between the quartiles, and 64 for the buckets.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    conv,
    greatest,
    least,
    lit,
    shiftright,
    substring,
    when,
    zip_with,
)

from rillway.llm.tasks import column_function

MAX_DISTANCE = 300

_BUCKETS = 128
_WINDOW = 5
_WINDOW_BATCH_SIZE = 2**16
# A triplet is the window's last byte plus two earlier ones. Each entry gives their offsets back
# from the last byte, and an odd multiplier for hashing.
_TRIPLETS = (
    (1, 2, 0x9E3779B1),
    (1, 3, 0x85EBCA77),
    (1, 4, 0xC2B2AE3D),
    (2, 3, 0x27D4EB2F),
    (2, 4, 0x165667B1),
    (3, 4, 0xCC9E2D51),
)
_LENGTH_BASE = 1.3
_HEADER_STEP_COST = 12


def with_fingerprint(
    df: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add the digest of ``text_col`` as ``output_col``, replacing any column of that name.

    Rows are hashed independently, without truncation or a shuffle. Equal texts get equal digests,
    duplicates and other columns are preserved, and empty input returns no rows. Null is treated as
    an empty string. Texts under about 50 bytes still get a digest, but it is not very informative.
    """
    digest_udf = column_function(df.sparkSession, digests, "string")
    return df.withColumn(
        output_col, digest_udf(coalesce(df[text_col], lit("")).cast("binary"))
    )


def digest_distance(one: Column, other: Column) -> Column:
    """Return the digest distance, from 0 (equal) to ``MAX_DISTANCE``, or null if either is null.

    A bucket adds the distance between its two quartiles, doubled if they are opposite. Length and
    quartile ratios add 1 for the first step and 12 per additional step. A checksum mismatch adds 1.
    """

    def field_distance(position: int, digits: int) -> Column:
        return F.abs(
            _parse_hex(one, position, digits) - _parse_hex(other, position, digits)
        )

    def header_cost(distance: Column) -> Column:
        return (
            least(distance, lit(1)) + greatest(distance - 1, lit(0)) * _HEADER_STEP_COST
        )

    checksum_cost = least(field_distance(1, 2), lit(1))
    header_total = checksum_cost + sum(
        map(
            header_cost,
            (field_distance(3, 2), field_distance(5, 1), field_distance(6, 1)),
        )
    )
    body_costs = zip_with(_parse_body(one), _parse_body(other), _bucket_distance)
    total = aggregate(body_costs, header_total, lambda acc, cost: acc + cost)
    capped = least(total, lit(MAX_DISTANCE)).cast("int")
    return when(one.isNotNull() & other.isNotNull(), capped)


def digest_similarity(one: Column, other: Column) -> Column:
    """Convert ``digest_distance`` to a similarity score from 0 to 1 (equal digests)."""
    return 1 - digest_distance(one, other) / MAX_DISTANCE


def digests(texts: pa.BinaryArray) -> list[str]:
    return [_compute_digest(text) for text in texts.to_pylist()]


def _compute_digest(text: bytes) -> str:
    # Left-pad with zeros so that every byte of the text ends one window.
    padded = memoryview(bytes(_WINDOW - 1) + text)
    starts = range(0, len(text) + 1, _WINDOW_BATCH_SIZE)
    counts = sum(
        _bucket_counts(padded[i : i + _WINDOW_BATCH_SIZE + _WINDOW - 1]) for i in starts
    )
    quartiles = np.sort(counts)[_BUCKETS // 4 - 1 : -1 : _BUCKETS // 4]
    codes = quartiles.searchsorted(counts).reshape(-1, 4)
    q1, q2, q3 = quartiles.tolist()
    ratios = 16 * q1 // (q3 + 1) << 4 | 16 * q2 // (q3 + 1)
    log_length = int(np.log1p(len(text)) / np.log(_LENGTH_BASE))
    body = (codes @ (64, 16, 4, 1)).tolist()
    return bytes([zlib.crc32(text) & 0xFF, log_length, ratios, *body]).hex()


def _bucket_counts(chunk: memoryview) -> np.ndarray:
    values = np.frombuffer(chunk, np.uint8).astype(np.uint32)
    lagged = [values[_WINDOW - 1 - lag : len(values) - lag] for lag in range(_WINDOW)]
    high_bytes = lagged[0] << 16
    counts = np.zeros(_BUCKETS, np.int64)
    for near_lag, far_lag, multiplier in _TRIPLETS:
        triplets = high_bytes | lagged[near_lag] << 8 | lagged[far_lag]
        counts += np.bincount(
            triplets * np.uint32(multiplier) >> 25, minlength=_BUCKETS
        )
    return counts


def _parse_hex(digest: Column, position: int, digits: int) -> Column:
    return conv(substring(digest, position, digits), 16, 10).cast("long")


def _parse_body(digest: Column) -> Column:
    return array(*(_parse_hex(digest, position, 8) for position in range(7, 71, 8)))


def _bucket_distance(one: Column, other: Column) -> Column:
    """Sum the distances of 16 packed two-bit codes, based on the quartile boundaries crossed."""

    def above_quartiles(codes: Column) -> tuple[Column, Column, Column]:
        low, high = (shiftright(codes, bit).bitwiseAND(0x55555555) for bit in (0, 1))
        return low.bitwiseOR(high), high, low.bitwiseAND(high)

    diff_masks = [
        a.bitwiseXOR(b) for a, b in zip(above_quartiles(one), above_quartiles(other))
    ]
    opposite_mask = diff_masks[0].bitwiseAND(diff_masks[2])
    return sum(map(bit_count, diff_masks)) + 3 * bit_count(opposite_mask)
