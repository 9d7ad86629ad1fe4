"""Stateless per-record operators. None of them shuffles, and all support batch and streaming.

A caller's logic is passed as ``Column`` expressions, which keeps it visible to the optimizer.
To filter, use ``DataFrame.where``: it keeps key and value, and treats a null predicate as false.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from rillway.functions.clock import from_epoch_ms
from rillway.functions.text import to_record_key
from rillway.records import ENVELOPE_FIELDS


def map_values(records: DataFrame, *payload: Column | str) -> DataFrame:
    """Replace the payload, keeping the record's key, position and timestamps."""
    envelope_cols = [
        name
        for name in records.columns
        if name in ENVELOPE_FIELDS or name == "event_time"
    ]
    return records.select(*envelope_cols, *payload)


def rekey(records: DataFrame, key: Column) -> DataFrame:
    """Replace the key, leaving other columns unchanged. Records whose new key is null are kept."""
    return records.withColumn("record_key", to_record_key(key))


def map_records(records: DataFrame, key: Column, *payload: Column | str) -> DataFrame:
    """Replace the key and payload, computing both from the original record."""
    mapped = map_values(records, key.alias("_key"), *payload)
    return rekey(mapped, col("_key")).drop("_key")


def route(
    records: DataFrame, predicates: Mapping[str, Column], output_col: str = "branch"
) -> DataFrame:
    """Label each record with the name of its first matching predicate; drop unmatched records."""
    if not predicates:
        raise ValueError("routing needs at least one test")
    label = coalesce(*(when(predicate, name) for name, predicate in predicates.items()))
    return records.withColumn(output_col, label).filter(col(output_col).isNotNull())


def branch(
    records: DataFrame, predicates: Mapping[str, Column]
) -> dict[str, DataFrame]:
    """Split records into one DataFrame per predicate. Each record goes to its first match only."""
    routed = route(records, predicates, "_branch")
    return {
        name: routed.filter(col("_branch") == name).drop("_branch")
        for name in predicates
    }


def merge_topics(
    topics: Mapping[str, DataFrame], topic_col: str = "topic"
) -> DataFrame:
    """Union topics by column name, labelling rows with their source. Missing columns are null."""
    labelled = (
        df.select(lit(topic).alias(topic_col), "*") for topic, df in topics.items()
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled)


def payload_time(field: str) -> Column:
    """Return an event-time rule that reads a payload field as epoch milliseconds."""
    return from_epoch_ms(col(field))


def sender_time() -> Column:
    """Return an event-time rule that uses the timestamp set by the record's producer."""
    return col("record_time")


def with_event_time(
    records: DataFrame, topic: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Add ``event_time`` using the topic's rule. Raise ``ValueError`` if the topic has no rule."""
    if topic not in rules:
        raise ValueError(f"no event-time rule for topic {topic!r}")
    return records.withColumn("event_time", rules[topic])
