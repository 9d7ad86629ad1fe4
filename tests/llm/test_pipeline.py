"""Test the five pipeline stages with injected cases for each, edge-case rows and empty input."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit

import corpus_pipeline
from rillway.session import materialize
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(900, 30)
CLEAN_DOCS = [(seed, generate_text(seed, 100 + 20 * seed)) for seed in range(60)]
# Synthetic cases: low-quality text, an exact duplicate, a near-duplicate, a quotation,
# an excerpt and benchmark contamination.
INJECTED_DOCS = [
    *(
        (100 + seed, generate_text(100 + seed, 90).replace(" ", "### "))
        for seed in range(5)
    ),
    (110, CLEAN_DOCS[1][1]),
    (111, " ".join(apply_random_edits(CLEAN_DOCS[20][1].split(), 2, seed=1))),
    (120, f"{generate_text(120, 80)} {generate_text(30, 60)}"),
    (121, generate_text(40, 60)),
    (130, f"{generate_text(130, 80)} {BENCHMARK_ITEM}"),
]


def make_documents_with_metadata(spark, corpus):
    return make_documents_df(spark, corpus).selectExpr(
        "*",
        "string(NULL) AS lang",
        "'made up' AS source",
        "bigint(length(text)) AS n_chars",
    )


@pytest.fixture
def folder(spark, tmp_path):
    make_documents_df(spark, [(1, BENCHMARK_ITEM)], "item_id").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, folder, plain_ids):
    column_names = "keep quality_score class_id n_removed others row document"
    long_docs = [(70, generate_text(70, 100_000))]
    docs = with_conflicting_columns(
        make_documents_with_metadata(
            spark, CLEAN_DOCS + long_docs + INJECTED_DOCS + EDGE_CASE_ROWS
        ),
        column_names,
    )
    dropped_by_stage = [
        [None, -5, 100, 101, 102, 103, 104, 9001, 9002],
        [110, 111, 9005],
        [121],
        [130],
    ]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_by_stage):
        stage_output = materialize(stage(spark, docs, folder), name)
        assert stage_output.dtypes == docs.dtypes
        assert collect_sorted_rows(
            docs.select("doc_id").exceptAll(stage_output.select("doc_id"))
        ) == list(zip(dropped_ids))
        docs = stage_output
    assert_conflicting_columns_preserved(docs, column_names)
    assert docs.filter(col("n_chars") != length("text")).isEmpty()
    texts = collect_sorted_rows(docs.select("doc_id", "text"))
    assert set(texts) >= {*CLEAN_DOCS, *long_docs, (120, generate_text(120, 80))}

    packed = corpus_pipeline.pack(spark, docs, folder)
    assert packed.agg(F.sum("length")).first()[0] == sum(
        len(plain_ids(text)) for _, text in texts
    )


@pytest.mark.parametrize(
    "corpus, left", [(CLEAN_DOCS + INJECTED_DOCS, [*range(60), 120]), ([], [])]
)
def test_pipeline_end_to_end(spark, folder, corpus, left):
    make_documents_with_metadata(spark, corpus).write.parquet(
        f"{folder}/documents.parquet"
    )
    packed = corpus_pipeline.run(spark, folder)
    assert collect_sorted_rows(packed.select("doc_id").distinct()) == list(zip(left))


def test_all_stages_tolerate_invalid_utf8(spark, folder):
    # Deliberately append a byte that is not valid UTF-8.
    corrupt_text = concat(col("text").cast("binary"), lit(b" \xff")).cast("string")
    docs = make_documents_with_metadata(spark, CLEAN_DOCS[:3]).withColumn(
        "text", corrupt_text
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder, f"{folder}/stages")
    assert collect_sorted_rows(packed.select("doc_id")) == [(0,), (1,), (2,)]
    assert spark.read.parquet(f"{folder}/stages/benchmark_decontamination").count() == 3
