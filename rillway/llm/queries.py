"""Queries that run the corpus operators with production settings on a data directory's tables.

Each query is a function of ``(spark, data_dir)``. For large outputs, such as token ids or
rewritten texts, the query returns checksums instead, so that runs can be compared.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, octet_length, regexp_replace, trim, xxhash64

from rillway.llm.corpus import read_corpus_table, text_or_empty
from rillway.llm.decontamination import find_leaks
from rillway.llm.jaccard import similarity_classes
from rillway.llm.packing import split_into_pieces, pack_pieces
from rillway.llm.quality import train_quality_model, with_quality
from rillway.llm.sharding import HashRing, assign_shards
from rillway.llm.substrings import remove_repeats
from rillway.llm.tasks import column_function
from rillway.llm.token_files import write_token_files
from rillway.session import new_workspace_path

SHARDS = 16


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact and fuzzy matches of benchmark items in the documents."""
    return find_leaks(
        _documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files, and read back each one's offset, length and checksum."""
    files = write_token_files(
        _documents(spark, data_dir), new_workspace_path(spark, "token-files")
    )
    checksum = column_function(spark, _id_checksums, "long")("token_ids")
    return files.documents().select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the documents to 16 shards whose row counts differ by at most one."""
    document_stats = _documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    return assign_shards(document_stats, HashRing(SHARDS), key="text_hash").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2048-token sequences and return each piece's position."""
    return packing_plan(_documents(spark, data_dir))


def packing_plan(documents: DataFrame) -> DataFrame:
    """Return each piece's sequence and offset, with a checksum in place of its token ids."""
    pieces = split_into_pieces(documents).withColumn("ids_crc32", crc32("token_bytes"))
    return pack_pieces(pieces.drop("token_bytes"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return similarity_classes(_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on the unlabelled documents and score them all."""
    documents = _documents(spark, data_dir)
    scored = with_quality(documents, train_quality_model(documents))
    return scored.select("doc_id", "quality_score", "keep")


def words_after_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in an earlier document, and return word counts and checksums."""
    deduplicated = remove_repeats(_documents(spark, data_dir).select("doc_id", "text"))
    normalized_text = trim(regexp_replace(text_or_empty(), r"\s{2,}|[\t-\r]", " "))
    space_count_sql = "octet_length(kept) - octet_length(replace(kept, ' '))"
    return deduplicated.withColumn("kept", normalized_text).selectExpr(
        "doc_id",
        f"n_removed + IF(kept = '', 0, {space_count_sql} + 1) AS n_words",
        "n_removed",
        "sha2(kept, 256) AS kept_sha256",
    )


WORDS_AFTER_SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS place,
        unnest([md5(array_to_string(words[p : p + 49], ' ')) FOR p IN range(1, len(words) - 48)])
            AS content
    FROM texts
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content))
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM words ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _id_checksums(token_ids: pa.ListArray) -> list[int]:
    return [
        zlib.crc32(ids.astype("<u4"))
        for ids in token_ids.to_numpy(zero_copy_only=False)
    ]
