"""Audit reports on the logs: completeness, ordering, latency, key skew and schema versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    try_subtract,
    unix_micros,
    unix_millis,
)

from rillway.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    floor_div,
    floor_time,
    utc_date,
)
from rillway.operators.aggregates import group_by_key, top_by_key
from rillway.operators.keyed import merge_topics, with_event_time
from rillway.operators.lookup import Lookup
from rillway.operators.running import Total, add_running_totals
from rillway.operators.sketches import estimate_quantiles
from rillway.operators.wire import OK, Decoder, extract_schema_id
from rillway.records import RecordType

LogsByType = Mapping[RecordType, DataFrame]

_EMPTY_VALUE_PREDICATES = {
    "string": "{} = ''",
    "float": "abs({}) >= double('Infinity')",
}


def extract_event_times(logs: LogsByType, rules: Mapping[str, Column]) -> DataFrame:
    """Extract each record's event time using its topic's rule."""
    timestamped_logs = {
        record_type: with_event_time(log, record_type.topic, rules)
        for record_type, log in logs.items()
    }
    return _union_logs(timestamped_logs, "seq", "record_key", "event_time")


def count_field_violations(logs: LogsByType) -> DataFrame:
    """Count the null and empty values of each required field, scanning each log once."""

    def audit_log(record_type: RecordType, log: DataFrame) -> DataFrame:
        row_exprs = [
            f"""struct('{name}' AS field_name, count(*) AS record_count,
                count_if(_deletion) AS deletion_markers,
                count_if({name} IS NULL AND NOT _deletion) AS null_values,
                count_if({_EMPTY_VALUE_PREDICATES.get(field_type, "false").format(name)}) AS empty_values)"""
            for name, field_type in record_type.fields.items()
        ]
        flagged = log.withColumn("_deletion", record_type.is_deletion())
        return flagged.selectExpr(f"inline(array({', '.join(row_exprs)}))")

    return merge_topics(
        {
            record_type.topic: audit_log(record_type, log)
            for record_type, log in logs.items()
        }
    )


def summarize_lateness_by_day(logs: LogsByType) -> DataFrame:
    """Summarize record lateness per topic and UTC day.

    Lateness is measured against the topic's maximum ``record_time`` when the record arrived.
    """
    sent_micros = unix_micros("record_time")
    with_stream_time = add_running_totals(
        _union_logs(logs, "seq", "record_time"),
        ["topic"],
        ["seq"],
        {"clock": Total.greatest(sent_micros)},
    )
    late_ms = col("late_ms")
    return (
        with_stream_time.withColumn(
            "late_ms", floor_div(col("clock") - sent_micros, 1_000)
        )
        .groupBy("topic", utc_date(unix_millis("record_time")).alias("record_day"))
        .agg(
            count("*").alias("record_count"),
            count_if(late_ms > 0).alias("out_of_order"),
            count_if(late_ms > 10 * MINUTE_MS).alias("over_10_minutes"),
            count_if(late_ms > DAY_MS).alias("over_24_hours"),
            F.max(late_ms).alias("max_late_ms"),
        )
    )


def find_top_keys(logs: LogsByType, top_n: int) -> DataFrame:
    """Return each log's ``top_n`` most frequent keys, with their share and peak hourly count."""
    hour = floor_time(col("record_time"), HOUR_MS).alias("hour")
    keyed = _union_logs(logs, col("record_key").alias("new_key"), hour)
    key_counts = (
        group_by_key(keyed, ["topic", "new_key", "hour"])
        .count()
        .groupBy("topic", "new_key")
        .agg(
            F.sum("count").alias("record_count"),
            F.max("count").alias("peak_hour_count"),
        )
    )
    top_keys = top_by_key(
        key_counts, ["topic"], [desc("record_count"), asc("new_key")], top_n, "key_rank"
    )
    topic_counts = keyed.groupBy("topic").agg(count("new_key").alias("topic_count"))
    return top_keys.join(broadcast(topic_counts), "topic").selectExpr(
        "topic",
        "key_rank",
        "new_key",
        "record_count",
        "record_count / topic_count AS key_share",
        "peak_hour_count",
    )


def estimate_send_delays(logs: LogsByType, permilles: Sequence[int]) -> DataFrame:
    """Estimate quantiles of the delay between an event's ``timestamp_ms`` and its send time."""
    # Clamp delays that underflow 64 bits to the minimum long value.
    delay = try_subtract(unix_millis("record_time"), "timestamp_ms")
    delays = (
        _union_logs(logs, "record_time", "timestamp_ms")
        .filter("timestamp_ms >= 0")
        .select("topic", coalesce(delay, lit(-(2**63))).alias("delay_ms"))
    )
    return estimate_quantiles(delays, "topic", "delay_ms", permilles)


def summarize_schema_usage(archive: DataFrame, schemas: DataFrame) -> DataFrame:
    """Summarize which schema ids each topic used and when, parsing only the frame headers."""
    headers = archive.select(
        "topic",
        "seq",
        "record_time",
        extract_schema_id(col("payload")).alias("schema_id"),
    )
    usage = group_by_key(headers.distinct(), ["topic", "schema_id"]).agg(
        count("*").alias("record_count"),
        F.min("record_time").alias("first_time"),
        F.max("record_time").alias("last_time"),
    )
    versions = schemas.select("schema_id", "record_name", "schema_version")
    enriched = Lookup(versions, "schema_id").attach(usage)
    return enriched.select(
        "topic", *versions.columns, "record_count", "first_time", "last_time"
    )


def summarize_decode_failures(
    archive: DataFrame, schemas: DataFrame, record_types: Sequence[RecordType]
) -> DataFrame:
    """Count decode failures by topic, status and schema id, listing any fields the schema lacks."""
    decoder = Decoder(schemas, record_types)
    failures = (
        decoder.decode(archive)
        .filter(col("status") != OK)
        .withColumn("schema_id", extract_schema_id(col("payload")))
        .groupBy("topic", "status", "schema_id")
        .agg(
            count_distinct("seq").alias("record_count"),
            F.min("seq").alias("first_seq"),
            F.max("record_time").alias("last_time"),
        )
    )
    missing_fields = archive.sparkSession.createDataFrame(
        [
            (*schema_key, "incompatible", ", ".join(names))
            for *schema_key, names in decoder.missing_fields()
        ],
        "topic string, schema_id long, status string, missing_fields string",
    )
    enriched = failures.join(missing_fields, ["topic", "status", "schema_id"], "left")
    return enriched.select(*failures.columns, "missing_fields")


def _union_logs(logs: LogsByType, *columns: Column | str) -> DataFrame:
    return merge_topics(
        {record_type.topic: log.select(*columns) for record_type, log in logs.items()}
    )
