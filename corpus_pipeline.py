"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Its output is
written to Parquet and passed to the next stage as ``docs``. Every stage except the last preserves
its input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from rillway.llm.corpus import read_corpus_table
from rillway.llm.decontamination import drop_leaks
from rillway.llm.jaccard import drop_near_duplicates
from rillway.llm.quality import drop_low_quality, train_quality_model
from rillway.llm.queries import packing_plan
from rillway.llm.substrings import remove_repeats
from rillway.session import new_workspace_path, materialize_at


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on ``docs`` and drop low-quality, null and blank texts.

    Long texts are not truncated. Duplicate rows and rows with null ids are scored as usual.
    """
    return drop_low_quality(docs, train_quality_model(docs))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id (nulls first) in each near-duplicate cluster.

    Identical rows count as near duplicates, and all null and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, dropping documents left empty as a result.

    ``n_chars`` is recomputed for modified texts. All other rows pass through unchanged, including
    those with a null text or id.
    """
    other_cols = struct("*").dropFields("text").alias("others")
    cleaned = remove_repeats(docs.select("doc_id", "text", other_cols))
    n_chars = expr("IF(n_removed > 0, length(text), others.n_chars)")
    return (
        cleaned.filter("n_removed = 0 OR text != ''")
        .withColumn("others", col("others").withField("n_chars", n_chars))
        .select("text", "others.*")
        .to(docs.schema.toNullable())
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item from ``sf_dir``. Null and empty texts are kept."""
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's chunks into sequences. A null or empty text yields only the end token."""
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", keep_one_per_class),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing plan.

    Each stage writes to ``<output>/<stage name>``. ``output`` defaults to a new shared directory.
    """
    output_dir = output or new_workspace_path(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_at(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
