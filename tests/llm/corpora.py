"""Small test corpora and related helpers. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit, spark_partition_id

from rillway.session import settings

Document = tuple[int | None, str | None]

_SYLLABLES = "ba be do fu gi ka le mi no pu ra se ti vo wa zu ñe ör".split()
_FUNCTION_WORDS = "the of and to a in is it".split()

# Null and blank text, non-Latin scripts, a duplicate row, a duplicate id and null ids.
EDGE_CASE_ROWS: list[Document] = [
    (-5, None),
    (9001, ""),
    (9002, " \t\n"),
    (9003, "one"),
    (9004, "Some 日本語のテキスト and 😀, a\u00a0b, and one \x00 in the middle of it."),
    (9005, "a repeated row"),
    (9005, "a repeated row"),
    (9006, "first text of a reused id"),
    (9006, "second text of a reused id"),
    (None, "a text without an id"),
    (None, None),
]


def generate_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_text(seed: int, count: int) -> str:
    """Generate ``count`` synthetic words, grouped into ten-word sentences."""
    words = generate_words(seed, count)
    return " ".join(
        f"{' '.join(words[i : i + 10]).capitalize()}." for i in range(0, count, 10)
    )


def apply_random_edits(words: Sequence[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    rng, words = random.Random(seed), list(words)
    for i in range(num_edits):
        position = rng.randrange(len(words))
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[position : position + num_removed] = [f"edit{seed}x{i}"] * num_added
    return words


def make_documents_df(
    spark: SparkSession, rows: Iterable[Document], id_col="doc_id"
) -> DataFrame:
    schema = pa.schema({id_col: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_duplicate_rows(df: DataFrame, row: Document, num_copies: int) -> DataFrame:
    """Append ``num_copies`` copies of ``row``, spread over twelve partitions."""
    values = lit(row[0]).cast("long"), lit(row[1])
    return df.union(df.sparkSession.range(0, num_copies, 1, 12).select(*values))


def max_partition_size(df: DataFrame) -> int:
    """Return the row count of the largest partition, with AQE partition coalescing disabled."""
    with settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = df.withColumn("task", spark_partition_id()).collect()
    return max(Counter(row.task for row in rows).values())


def with_conflicting_columns(df: DataFrame, col_names: str) -> DataFrame:
    """Add columns whose values are their own names, plus a map column with a dot in its name."""
    map_col = create_map(lit("k"), lit(1))
    return df.withColumns(
        {name: lit(name) for name in col_names.split()} | {"a.map": map_col}
    )


def assert_conflicting_columns_preserved(df: DataFrame, col_names: str) -> None:
    assert "a.map" in df.columns
    assert df.select(*col_names.split()).distinct().collect() == [
        tuple(col_names.split())
    ]
