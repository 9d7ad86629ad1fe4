"""Corpus table schemas and document key helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
DOCUMENT_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 replaced by U+FFFD, so it is safe to decode."""
    return make_valid_utf8(text_or_empty()).alias("text")


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Build a join key that sorts by ``doc_id`` and distinguishes texts with null or reused IDs."""
    # Cast to the key's stored type to avoid an extra shuffle when joining on it.
    key = struct(document_id(), xxhash64(text_or_empty())).cast(DOCUMENT_KEY_TYPE)
    return key.alias("document")


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the ``document`` key and the ``text`` as UTF-8 bytes."""
    return documents.select(
        document_key(), text_or_empty().cast("binary").alias("text")
    )


def keyed_rows(documents: DataFrame) -> DataFrame:
    """Select the ``document`` key, nesting all columns in ``row`` to avoid name collisions."""
    return documents.select(document_key(), struct("*").alias("row"))
