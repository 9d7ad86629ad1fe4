"""Test token IDs against the reference tokenizer, and the Parquet layout of token files."""

import os
import struct
import zlib
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from rillway.llm.queries import token_file_checksums
from rillway.llm.token_files import FileLayout, write_token_files
from rillway.llm.tokenizer import DEFAULT_FILE, Encoder
from tests.compare import normalize_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
    with_duplicate_rows,
)

CORPUS = [(3 * seed, generate_text(seed, 20 + seed)) for seed in reversed(range(600))]
FRAGMENTS = [*" \n\t\r.,'sa1Aéß日😀 \u0085 ́\x00\x1f", "  ", "\n\n", "<|endoftext|>"]


@cache
def encoders(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def written(request, spark, tmp_path_factory):
    layout = FileLayout(
        request.param, row_group_bytes=50_000, page_bytes=8_000, files=3
    )
    path = tmp_path_factory.mktemp("tokens") / "corpus"
    return layout, write_token_files(
        make_documents_df(spark, CORPUS), str(path), layout=layout
    )


@pytest.mark.parametrize("name", [DEFAULT_FILE, "word_bpe_49k.json"])
@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    encoder, reference_tokenizer = encoders(name)
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids + [7]
        for text in texts
    ]
    assert encoder.encode(pa.array(texts), end_id=7).to_pylist() == expected


def test_files_store_token_ids_in_doc_id_order(written, plain_ids):
    parts = sorted(Path(written[1].path, "tokens").glob("*.parquet"))
    table = pa.concat_tables(map(pq.read_table, parts))
    assert table["token_ids"].to_pylist() == [
        plain_ids(text) for _, text in sorted(CORPUS)
    ]


def test_files_match_configured_layout(written):
    layout, files = written
    parts = list(Path(files.path, "tokens").glob("*.parquet"))
    expected_encoding = {
        "dictionary": "RLE_DICTIONARY",
        "delta": "DELTA_BINARY_PACKED",
    }[layout.encoding]
    footers = [pq.read_metadata(part) for part in parts]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert len(parts) == layout.files < len(row_groups)
    for row_group in row_groups:
        doc_ids = row_group.column(1)
        token_ids = row_group.column(4)
        assert (
            expected_encoding in token_ids.encodings
            and "DELTA_BINARY_PACKED" in doc_ids.encodings
        )
        assert token_ids.has_offset_index and doc_ids.has_column_index
        assert token_ids.total_compressed_size < 2 * layout.row_group_bytes


def test_metadata_scan_prunes_token_ids_and_pushes_down_filter(written, capsys):
    written[1].metadata().filter("doc_id = 30").explain("formatted")
    plan = capsys.readouterr().out
    assert "token_ids" not in plan and "EqualTo(doc_id,30)" in plan


def test_reads_arbitrary_token_ranges(written, plain_ids):
    stream = [token for _, text in sorted(CORPUS) for token in plain_ids(text)]
    size = len(stream)
    for start, stop in [
        (0, 1),
        (500, 503),
        (10, size - 10),
        (size - 2, size + 9),
        (size, 2**40),
    ]:
        rows = written[1].token_range(start, stop).orderBy("start").collect()
        assert [token for row in rows for token in row.token_ids] == stream[start:stop]


def test_edge_case_and_long_documents_round_trip_with_contiguous_offsets(
    spark, tmp_path, plain_ids
):
    corpus = [*EDGE_CASE_ROWS, (7, generate_text(7, 400_000))]
    documents = with_conflicting_columns(
        make_documents_df(spark, corpus), "file start token_ids"
    )
    rows = (
        write_token_files(documents, str(tmp_path))
        .documents()
        .orderBy("start")
        .collect()
    )
    assert normalize_rows(
        (row.doc_id, row.token_ids) for row in rows
    ) == normalize_rows((doc_id, plain_ids(text)) for doc_id, text in corpus)
    assert [row.doc_id for row in rows] == [
        doc_id for doc_id, _ in normalize_rows(corpus)
    ]
    assert [row.start for row in rows] == [0] + [
        row.start + row.n_tokens for row in rows[:-1]
    ]


def test_skewed_duplicate_rows_are_split_across_files(spark, tmp_path):
    documents = with_duplicate_rows(
        make_documents_df(spark, CORPUS), (700, "the same row"), 600
    )
    files = write_token_files(documents, str(tmp_path), layout=FileLayout(files=8))
    rows = files.metadata().orderBy("start").collect()
    assert [(row.doc_id,) for row in rows] == collect_sorted_rows(
        documents.select("doc_id")
    )
    assert [row.start for row in rows] == [0] + [
        row.start + row.n_tokens for row in rows[:-1]
    ]
    assert (
        max(
            pq.read_metadata(part).num_rows
            for part in tmp_path.glob("tokens/*.parquet")
        )
        < 250
    )


def test_empty_corpus_reads_as_empty_and_is_not_overwritten(spark, tmp_path):
    files = write_token_files(make_documents_df(spark, []), str(tmp_path))
    assert files.documents().isEmpty() and files.token_range(0, 5).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(make_documents_df(spark, EDGE_CASE_ROWS), str(tmp_path))


def test_sample_checksums_match_reference(spark, sample_dir, plain_ids):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = plain_ids(row["text"])
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append((row["doc_id"], start, len(ids), checksum))
        start += len(ids)
    assert collect_sorted_rows(token_file_checksums(spark, sample_dir)) == expected
