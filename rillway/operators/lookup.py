"""Lookup joins against a table's current state, and point-in-time (as-of) joins on its history."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lead,
    lit,
    max_by,
    octet_length,
    struct,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from rillway.operators.aggregates import group_by_key, drop_null_keys
from rillway.operators.running import Total, add_running_totals
from rillway.operators.skew import salted_join

BROADCAST_LIMIT_BYTES = "spark.rillway.broadcastLimitBytes"
FOUND = "found"

_DEFAULT_BROADCAST_LIMIT = 64 * 2**20
_BYTES_PER_VALUE = 16
_MAX_VERSIONS_TO_COMPARE = 64


class DuplicateKeyError(ValueError):
    """Raised when a lookup table has duplicate keys, which would fan out the matching records."""


class TableStats(NamedTuple):
    """Size and key statistics collected in one pass over a keyed table."""

    fits_broadcast: bool
    most_rows_of_a_key: int
    that_key: object


class Lookup:
    """A lookup table whose key uniqueness and size are checked on construction.

    It is broadcast only if it is within ``spark.rillway.broadcastLimitBytes``. Larger tables use
    a shuffle join with hot keys salted. A null key never matches.
    """

    def __init__(self, entries: DataFrame, key: str):
        self._entries = entries
        self._key = key
        self._fits_broadcast = require_unique(entries, key).fits_broadcast

    def enrich(self, records: DataFrame) -> DataFrame:
        """Return the matching records with the lookup columns added (inner join)."""
        return self._join(records, self._entries, "inner")

    def attach(self, records: DataFrame) -> DataFrame:
        """Return all records with the lookup columns and a ``found`` flag added (left join)."""
        joined = self._join(records, self._entries.withColumn(FOUND, lit(True)), "left")
        return joined.withColumn(FOUND, col(FOUND).isNotNull())

    def known(self, records: DataFrame) -> DataFrame:
        """Return the records that have a match, unchanged (left semi join)."""
        return self._join(records, self._entries.select(self._key), "left_semi")

    def unknown(self, records: DataFrame) -> DataFrame:
        """Return the records that have no match, unchanged (left anti join)."""
        return self._join(records, self._entries.select(self._key), "left_anti")

    def _join(self, records: DataFrame, entries: DataFrame, how: str) -> DataFrame:
        if self._fits_broadcast:
            joined = records.join(broadcast(entries), self._key, how)
        elif records.isStreaming:
            # Hot keys cannot be detected on a stream. Jobs join per micro-batch, where they can be.
            joined = records.join(entries.hint("merge"), self._key, how)
        else:
            joined = salted_join(records, entries.hint("merge"), [self._key], how)
        lookup_cols = [name for name in joined.columns if name not in records.columns]
        return joined.select(*records.columns, *lookup_cols)


def require_unique(table: DataFrame, key: str) -> TableStats:
    """Return the table's statistics, raising ``DuplicateKeyError`` if ``key`` is not unique."""
    stats = _measure(table, key)
    if stats.most_rows_of_a_key > 1:
        raise DuplicateKeyError(f"the lookup repeats {key} {stats.that_key!r}")
    return stats


def as_of_join(
    records: DataFrame, versions: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Join each record to the version of its key that was valid at the record's ``record_time``.

    That is the version with the latest ``record_time`` at or before the record's; ties go to the
    highest ``seq``. A version whose ``record_time`` and ``seq`` are null is valid from the start.
    The version's other columns go in the struct ``output_col``, which is null if none matches.

    A small history with few versions per key is broadcast as validity intervals, and the records
    are not shuffled. Otherwise records and versions are unioned into one timeline per key and the
    latest version is forward-filled, which avoids pairing a record with many versions.
    """
    min_long = lit(-(2**63))
    payload_cols = [
        name for name in versions.columns if name not in (key, "record_time", "seq")
    ]
    history = drop_null_keys(versions, [key]).select(
        key,
        coalesce(unix_micros("record_time"), min_long).alias("_time"),
        coalesce("seq", min_long).alias("seq"),
        struct(*payload_cols).alias(output_col),
    )
    timestamped = records.withColumn("_time", unix_micros("record_time"))
    stats = _measure(versions, key)
    if stats.fits_broadcast and stats.most_rows_of_a_key <= _MAX_VERSIONS_TO_COMPARE:
        joined = _as_of_broadcast_join(timestamped, history, key, output_col)
    else:
        joined = _as_of_forward_fill(timestamped, history, key, output_col)
    return joined.select(*records.columns, output_col)


def _as_of_broadcast_join(
    records: DataFrame, history: DataFrame, key: str, output_col: str
) -> DataFrame:
    intervals = history.select(
        col(key).alias("_key"),
        col("_time").alias("_from"),
        lead("_time")
        .over(Window.partitionBy(key).orderBy("_time", "seq"))
        .alias("_until"),
        output_col,
    )
    in_interval = expr("_from <= _time AND (_until IS NULL OR _time < _until)")
    return records.join(
        broadcast(intervals), (col(key) == col("_key")) & in_interval, "left"
    )


def _as_of_forward_fill(
    records: DataFrame, history: DataFrame, key: str, output_col: str
) -> DataFrame:
    timeline = history.withColumn("_is_record", lit(0)).unionByName(
        records.withColumn("_is_record", lit(1)), allowMissingColumns=True
    )
    version = when(col("_is_record") == 0, struct("_time", "seq", output_col))
    filled = add_running_totals(
        timeline,
        [key],
        ["_time", "_is_record", "seq"],
        {"_latest": Total.greatest(version)},
    )
    return filled.filter(col("_is_record") == 1).withColumn(
        output_col, col("_latest")[output_col]
    )


def _measure(table: DataFrame, key: str) -> TableStats:
    row_bytes = sum(_value_bytes(field) for field in table.schema)
    key_stats = group_by_key(table, [key]).agg(
        count("*").alias("_rows"), F.sum(row_bytes).alias("_bytes")
    )
    total_bytes, max_rows_per_key, most_frequent_key = key_stats.agg(
        F.sum("_bytes"), F.max("_rows"), max_by(key, "_rows")
    ).first()
    limit = int(
        table.sparkSession.conf.get(
            BROADCAST_LIMIT_BYTES, str(_DEFAULT_BROADCAST_LIMIT)
        )
    )
    return TableStats(
        (total_bytes or 0) <= limit, max_rows_per_key or 0, most_frequent_key
    )


def _value_bytes(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        value = to_json(value)
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return lit(_BYTES_PER_VALUE)
    return coalesce(octet_length(value).cast("long"), lit(0)) + _BYTES_PER_VALUE
