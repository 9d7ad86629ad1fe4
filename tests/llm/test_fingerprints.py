"""Test quartile digests and their distance against byte-by-byte reference implementations."""

import itertools
import statistics

import pyarrow as pa
from pyspark.sql.functions import col

from rillway.llm import fingerprints
from rillway.llm.fingerprints import (
    digest_distance,
    digests,
    digest_similarity,
    with_fingerprint,
)
from tests.compare import normalize_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)


def digest(text):
    return digests(pa.array([(text or "").encode()]))[0]


def unpack_digest_codes(hex_digest):
    return [
        byte >> shift & 3
        for byte in bytes.fromhex(hex_digest[6:])
        for shift in (6, 4, 2, 0)
    ]


def reference_distance(left, right):
    total = left[:2] != right[:2]
    for field in (slice(2, 4), slice(4, 5), slice(5, 6)):
        delta = abs(int(left[field], 16) - int(right[field], 16))
        total += delta and 1 + 12 * (delta - 1)
    total += sum(
        (0, 1, 2, 6)[abs(a - b)]
        for a, b in zip(unpack_digest_codes(left), unpack_digest_codes(right))
    )
    return min(total, 300)


def test_encodes_buckets_by_triplet_count_quartile():
    text = generate_text(1, 15_000)
    padded = bytes(4) + text.encode()
    counts = [0] * 128
    for i in range(4, len(padded)):
        for near_offset, far_offset, multiplier in fingerprints._TRIPLETS:
            triplet = int.from_bytes(
                [padded[i], padded[i - near_offset], padded[i - far_offset]]
            )
            counts[triplet * multiplier % 2**32 // 2**25] += 1
    quartiles = [sorted(counts)[i] for i in (31, 63, 95)]
    assert unpack_digest_codes(digest(text)) == [
        sum(count > q for q in quartiles) for count in counts
    ]


def test_distance_and_similarity_match_reference(spark):
    words = generate_text(1, 300).split()
    texts = ["", "a", "a" * 999, generate_text(2, 300), generate_text(3, 9000)]
    texts += [
        " ".join(apply_random_edits(words, edits, edits)) for edits in (0, 1, 10, 60)
    ]
    pairs = list(itertools.product(map(digest, texts), repeat=2))
    pairs_df = spark.createDataFrame(
        [*pairs, (digest(""), None)], "one string, other string"
    )
    left, right = col("one"), col("other")
    expected = [
        (*pair, distance := reference_distance(*pair), 1 - distance / 300)
        for pair in pairs
    ]
    assert collect_sorted_rows(
        pairs_df.select(
            "*", digest_distance(left, right), digest_similarity(left, right)
        )
    ) == normalize_rows([*expected, (digest(""), None, None, None)])


def test_distance_increases_with_edit_size():
    def median_distance(edit_fn):
        texts = [(seed, generate_text(seed, 300)) for seed in range(40)]
        return statistics.median(
            reference_distance(digest(text), digest(edit_fn(seed, text)))
            for seed, text in texts
        )

    small_edit = median_distance(
        lambda seed, text: " ".join(apply_random_edits(text.split(), 3, seed))
    )
    large_edit = median_distance(
        lambda seed, text: text[:1200] + generate_text(100 + seed, 100)
    )
    unrelated = median_distance(lambda seed, text: generate_text(100 + seed, 300))
    assert 0 < 2 * small_edit < large_edit < 0.7 * unrelated


def test_appending_to_long_text_changes_digest():
    text = generate_text(1, 200_000)
    assert digest(text) != digest(text + "!")
    assert unpack_digest_codes(digest(text)) != unpack_digest_codes(
        digest(text + "xyz" * 100_000)
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    corpus = [*EDGE_CASE_ROWS, (1, generate_text(1, 600_000))]
    result_df = with_fingerprint(
        with_conflicting_columns(make_documents_df(spark, corpus), "fingerprint digest")
    )
    assert collect_sorted_rows(
        result_df.select("doc_id", "fingerprint")
    ) == normalize_rows((doc_id, digest(text)) for doc_id, text in corpus)
    assert_conflicting_columns_preserved(result_df, "digest")
    assert with_fingerprint(make_documents_df(spark, [])).isEmpty()
