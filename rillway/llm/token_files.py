"""Parquet storage for a tokenized corpus, laid out for selective reads during training.

``tokens/`` has one row per document, sorted by ``doc_id`` within and across files. Token ids are
stored in a dictionary- or delta-encoded list column, with configurable row group and page sizes and
with page indexes. Each row stores its token offset within its file, and ``manifest/`` stores each
file's offset within the corpus, so the files can be written in parallel in a single pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    xxhash64,
)

from rillway.llm.corpus import document_id, valid_utf8_text, text_or_empty
from rillway.llm.identical_rows import partition_salt
from rillway.llm.tasks import Columns, map_partitions
from rillway.llm.tokenizer import Vocabulary
from rillway.session import get_shuffle_partitions

_TOKENS_SCHEMA = (
    "file int, doc_id long, start_in_file long, n_tokens long, token_ids array<int>"
)
_MANIFEST_SCHEMA = "file int, file_tokens long, longest long, file_start long"
_MAX_FILES = 1_000_000


@dataclass(frozen=True)
class FileLayout:
    """Parquet layout options for the token files.

    encoding: ``dictionary`` bit-packs ids using the fewest bits a row group's vocabulary needs;
        ``delta`` stores differences and has no dictionary to load. Metadata always uses delta.
    row_group_bytes, page_bytes: data skipping granularity; neither splits a document.
    files: output file count, capped at one million; defaults to one per shuffle partition.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 8 * 2**20
    page_bytes: int = 256 * 2**10
    compression: str = "zstd"
    files: int | None = None

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")

    def writer_options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 100,
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a directory written by ``write_token_files``."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

        Filters on ``doc_id`` are pushed down to skip files, row groups and pages.
        """
        return self._positioned(self._table("tokens", _TOKENS_SCHEMA))

    def metadata(self) -> DataFrame:
        """Return ``documents`` without ``token_ids``, which is pruned from the scan."""
        return self.documents().drop("token_ids")

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the tokens at global offsets ``[start, stop)``, in the ``documents`` schema."""
        file_start = col("file_start")
        file_end = expr("file_start + file_tokens")
        overlapping = self._table("manifest", _MANIFEST_SCHEMA).filter(
            (file_start < stop) & (file_end > start)
        )
        first_file, last_file, lower_bound, upper_bound = overlapping.select(
            F.min("file"),
            F.max("file"),
            min_by(start - file_start - col("longest"), "file"),
            max_by(stop - file_start, "file"),
        ).first()
        # Compare stored columns to literals so predicate pushdown can use the Parquet indexes.
        file = col("file")
        start_in_file = col("start_in_file")
        candidates = self._table("tokens", _TOKENS_SCHEMA).filter(
            (
                (file > first_file)
                | ((file == first_file) & (start_in_file > lower_bound))
            )
            & (
                (file < last_file)
                | ((file == last_file) & (start_in_file < upper_bound))
            )
        )
        slice_start = greatest("start", lit(start))
        length = least(expr("start + n_tokens"), lit(stop)) - slice_start
        ids = F.slice(
            "token_ids",
            (slice_start - col("start") + 1).cast("int"),
            length.cast("int"),
        )
        return (
            self._positioned(candidates)
            .filter(length > 0)
            .withColumns({"start": slice_start, "n_tokens": length, "token_ids": ids})
        )

    def _positioned(self, df: DataFrame) -> DataFrame:
        """Add global token offsets by joining with the manifest.

        The manifest is safe to broadcast: it has one small row per file, and at most a million.
        """
        file_offsets = self._table("manifest", _MANIFEST_SCHEMA).select(
            "file", "file_start"
        )
        return df.join(broadcast(file_offsets), "file").selectExpr(
            "doc_id", "file_start + start_in_file AS start", "n_tokens", "token_ids"
        )

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")


def write_token_files(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary = Vocabulary(),
    layout: FileLayout = FileLayout(),
) -> TokenFiles:
    """Tokenize each text in full, append the vocabulary's end id, and write the ids to ``path``.

    Null or empty texts produce only the end id, and long texts stay in one row. Null ids sort
    first. Rows with the same id are all written, ordered by text hash. Other columns are ignored,
    and empty input produces a readable, empty dataset. Fails if the output already exists.
    """
    spark = documents.sparkSession
    encode = vocabulary.encoder(spark)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        base_offset = 0
        for batch in batches:
            ids = encode(batch["text"])
            offsets = ids.offsets.to_numpy().astype(np.int64)
            yield batch["file"], batch["doc_id"], base_offset + offsets[:-1], np.diff(
                offsets
            ), ids
            base_offset += offsets[-1]

    sort_keys = ("doc_id", xxhash64("text"), "origin")
    sorted_df = (
        documents.select(document_id(), text_or_empty(), partition_salt())
        .repartitionByRange(
            min(layout.files or get_shuffle_partitions(spark), _MAX_FILES), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .select(spark_partition_id().alias("file"), "doc_id", valid_utf8_text())
    )
    tokens = map_partitions(sorted_df, tokenize, _TOKENS_SCHEMA)
    tokens.write.options(**layout.writer_options()).parquet(f"{path}/tokens")

    file_stats = (
        spark.read.schema(_TOKENS_SCHEMA)
        .parquet(f"{path}/tokens")
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("file_tokens"), F.max("n_tokens").alias("longest"))
    )
    file_start = F.sum("file_tokens").over(Window.orderBy("file")) - col("file_tokens")
    file_stats.withColumn("file_start", file_start).write.parquet(f"{path}/manifest")
    return TokenFiles(spark, path)
