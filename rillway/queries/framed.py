"""Queries over the wire-format records in ``topic_archive``. Payloads are shown as hex."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lower, unix_millis

from rillway.jobs import framed as jobs
from rillway.launcher import JOBS, TOPIC_JOBS, launch_between_topics
from rillway.operators.keyed import merge_topics
from rillway.plans.audits import summarize_decode_failures, summarize_schema_usage
from rillway.records import CLIENT, COUPON, INPUT_TYPES, PURCHASE, SALE, SONG
from rillway.session import run_in_parallel, new_workspace_path
from rillway.sources.stored import read_output
from rillway.sources.tables import read_table, read_tables, table_location
from rillway.sources.topics import Location
from rillway.streaming.replay import LogReplay, stream_in_two_runs, replay_log
from rillway.streaming.runner import CheckpointConfig, await_completion

_TABLES = ("topic_archive", "record_schemas")
_LOOKUP_TABLES = {"schemas": "record_schemas", "stores": "stores"}


def archive_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the multi-topic archive into typed columns, with an error reason for each failure."""
    output_path = new_workspace_path(spark, "decoded")
    jobs.decode_archive(*read_tables(spark, data_dir, *_TABLES), output_path)
    return jobs.read_decoded_archive(spark, output_path)


SCHEMA_USAGE_SQL = """
WITH headers AS (
  SELECT DISTINCT topic, seq, record_time, ('0x' || hex(payload)[3:10])::BIGINT AS unsigned,
         CASE WHEN unsigned < 2147483648 THEN unsigned ELSE unsigned - 4294967296 END AS schema_id
  FROM topic_archive WHERE octet_length(payload) >= 5 AND starts_with(hex(payload), '00'))
SELECT topic, schema_id, record_name, schema_version, count(*) AS record_count,
       min(record_time) AS first_time, max(record_time) AS last_time
FROM headers LEFT JOIN record_schemas USING (schema_id) GROUP BY ALL
"""


def archive_schema_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schema versions used by each topic, to check before changing or retiring one."""
    return summarize_schema_usage(*read_tables(spark, data_dir, *_TABLES))


def archive_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize why archived records fail to decode, so that their producers can be fixed."""
    return summarize_decode_failures(
        *read_tables(spark, data_dir, *_TABLES), INPUT_TYPES
    )


def framed_vip_clients_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the VIP filter with wire-format input and output."""
    work_dir = new_workspace_path(spark, "framed-vip")
    schemas = read_table(spark, data_dir, "record_schemas")
    output_paths = (f"{work_dir}/vip", f"{work_dir}/quarantine")
    checkpoint = CheckpointConfig(f"{work_dir}/progress")
    for (records,) in _stream_unordered(spark, data_dir, work_dir, CLIENT.topic):
        await_completion(
            jobs.start_framed_vip_filter(records, schemas, *output_paths, checkpoint)
        )
    return _hex_encode_payload(read_output(spark, f"{work_dir}/vip"), "seq")


def framed_sale_enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich wire-format sales, writing wire-format enriched, error and quarantine outputs."""
    work_dir = new_workspace_path(spark, "framed-enrichment")
    schemas, stores = read_tables(spark, data_dir, "record_schemas", "stores")
    output_paths = {
        route: f"{work_dir}/{route}" for route in ("enriched", "error", "quarantine")
    }
    checkpoint = CheckpointConfig(f"{work_dir}/progress")
    for (records,) in _stream_unordered(spark, data_dir, work_dir, SALE.topic):
        await_completion(
            jobs.start_framed_enrichment(
                records, schemas, stores, *output_paths.values(), checkpoint
            )
        )
    outputs_by_route = {
        route: read_output(spark, path) for route, path in output_paths.items()
    }
    return _hex_encode_payload(merge_topics(outputs_by_route, "route"), "seq", "route")


def framed_coupon_discount_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming coupon join with wire-format input and output and one-day retention."""
    work_dir = new_workspace_path(spark, "framed-discount-stream")
    archive, schemas = read_tables(spark, data_dir, *_TABLES)
    offer_events = archive.filter(col("topic").isin(COUPON.topic, PURCHASE.topic))
    output_paths = (f"{work_dir}/discounts", f"{work_dir}/quarantine")
    checkpoint = CheckpointConfig(f"{work_dir}/progress")
    for (records,) in LogReplay([offer_events], work_dir, [unix_millis("record_time")]):
        await_completion(
            jobs.start_framed_discounts(records, schemas, *output_paths, checkpoint)
        )
    return _hex_encode_payload(
        read_output(spark, f"{work_dir}/discounts"), "coupon_seq", "purchase_seq"
    )


def framed_artist_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream wire-format songs, emitting an artist key and eight-byte running count for each."""
    work_dir = new_workspace_path(spark, "framed-count-stream")
    archive, schemas = read_tables(spark, data_dir, *_TABLES)
    output_paths = (f"{work_dir}/counts", f"{work_dir}/quarantine")
    checkpoint = CheckpointConfig(f"{work_dir}/progress")
    for records in replay_log(archive.filter(col("topic") == SONG.topic), work_dir):
        await_completion(
            jobs.start_framed_artist_counts(records, schemas, *output_paths, checkpoint)
        )
    return _hex_encode_payload(read_output(spark, f"{work_dir}/counts"), "seq")


def framed_coupon_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the archived coupons and purchases, and write the discounts in wire format."""
    work_dir = new_workspace_path(spark, "framed-discounts")
    archive, schemas = read_tables(spark, data_dir, *_TABLES)
    jobs.backfill_framed_discounts(
        archive, schemas, f"{work_dir}/discounts", f"{work_dir}/quarantine"
    )
    return _hex_encode_payload(
        read_output(spark, f"{work_dir}/discounts"), "coupon_seq", "purchase_seq"
    )


def framed_artist_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived songs, writing each running count as an eight-byte value keyed by artist."""
    work_dir = new_workspace_path(spark, "framed-counts")
    archive, schemas = read_tables(spark, data_dir, *_TABLES)
    jobs.backfill_framed_artist_counts(
        archive, schemas, f"{work_dir}/counts", f"{work_dir}/quarantine"
    )
    return _hex_encode_payload(read_output(spark, f"{work_dir}/counts"), "seq")


def topic_to_topic_jobs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four core jobs topic to topic, and count records and bytes per output topic and key."""
    work_dir = new_workspace_path(spark, "topics")
    replay = LogReplay(
        [read_table(spark, data_dir, "topic_archive")], work_dir, [col("seq")]
    )
    (source,), sink = replay.locations(), Location(f"{work_dir}/topics")
    framed_jobs = {job_name: JOBS[f"framed_{job_name}"] for job_name in TOPIC_JOBS}

    def run_job(job_name: str) -> None:
        topics = {
            key: record_type.topic for key, record_type in TOPIC_JOBS[job_name].items()
        }
        topics |= {key: key for key in framed_jobs[job_name].outputs} | {
            "quarantine": f"{job_name}.quarantine"
        }
        tables = {
            key: table_location(data_dir, _LOOKUP_TABLES[key])
            for key in framed_jobs[job_name].tables
        }
        checkpoint = CheckpointConfig(f"{work_dir}/progress/{job_name}")
        await_completion(
            launch_between_topics(
                spark, job_name, topics, source, sink, tables, checkpoint
            )
        )

    for _ in replay:
        run_in_parallel(run_job, TOPIC_JOBS)
    output_topics = [
        key
        for job in framed_jobs.values()
        for key in job.outputs
        if key != "quarantine"
    ]
    published = reduce(
        DataFrame.union,
        (read_output(spark, sink.child(key).path) for key in output_topics),
    )
    return published.groupBy(
        col("topic").alias("output_topic"),
        col("key").cast("string").alias("record_key"),
    ).agg(
        count("*").alias("record_count"), F.sum(length("value")).alias("payload_bytes")
    )


def _stream_unordered(
    spark: SparkSession, data_dir: str, work: str, topic: str
) -> Iterator[list[DataFrame]]:
    matches_topic = col("topic") == topic
    return stream_in_two_runs(
        spark,
        data_dir,
        work,
        "topic_archive",
        needed=lambda log: log.filter(matches_topic),
    )


def _hex_encode_payload(records: DataFrame, *leading_columns: str) -> DataFrame:
    return records.select(
        *leading_columns, "record_key", lower(F.hex("payload")).alias("payload_hex")
    )
