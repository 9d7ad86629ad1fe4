"""Operational queries over the event logs: launching jobs, mirroring, exporting and auditing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from rillway.jobs import transfer
from rillway.launcher import JOBS, launch
from rillway.operators.keyed import merge_topics, payload_time, rekey, sender_time
from rillway.plans import audits
from rillway.plans.sales import store_lookup
from rillway.queries.discounts import ON_TIME_DISCOUNTS_SQL
from rillway.records import (
    COUPON,
    INPUT_TYPES,
    PURCHASE,
    SALE_AND_STORE,
    SONG,
    RecordType,
)
from rillway.session import run_in_parallel, new_workspace_path
from rillway.sources.stored import read_output
from rillway.sources.tables import read_table, read_tables, read_topics, table_location
from rillway.streaming.replay import stream_in_two_runs
from rillway.streaming.runner import CheckpointConfig, await_completion

TOP_KEY_COUNT = 20
DELAY_PERMILLES = (500, 900, 990, 999)

# Source table for each input of the four core jobs.
_CORE_JOBS = {
    "vip_filter": {"clients": "client_events"},
    "sale_enrichment": {"sales": "sale_events", "stores": "stores"},
    "coupon_discounts": {"coupons": "coupon_events", "purchases": "purchase_events"},
    "artist_changelog": {"songs": "song_events"},
}

OUTPUT_SIZES_SQL = f"""
SELECT 'vip_clients' AS output_name, count(*) AS row_count FROM client_events WHERE vip
UNION ALL SELECT 'enriched_sales', count(*) FROM sale_events SEMI JOIN stores USING (storeid)
UNION ALL SELECT 'error_sales', count(*) FROM sale_events ANTI JOIN stores USING (storeid)
UNION ALL SELECT 'discounted_purchases', count(*) FROM ({ON_TIME_DISCOUNTS_SQL})
UNION ALL SELECT 'artist_counts', count(artist) FROM song_events
"""


def job_launcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch the four core jobs by name, restart them, and count the rows in each output."""
    work_dir = new_workspace_path(spark, "launcher")
    output_paths = {
        key: f"{work_dir}/{key}"
        for job_name in _CORE_JOBS
        for key in JOBS[job_name].outputs
    }

    def run_job(job_name: str) -> None:
        inputs = {
            key: table_location(data_dir, table)
            for key, table in _CORE_JOBS[job_name].items()
        }
        outputs = {key: output_paths[key] for key in JOBS[job_name].outputs}
        await_completion(
            launch(
                spark,
                job_name,
                inputs,
                outputs,
                CheckpointConfig(f"{work_dir}/progress/{job_name}"),
            )
        )

    run_in_parallel(run_job, _CORE_JOBS)
    run_in_parallel(run_job, _CORE_JOBS)
    row_counts = {
        key: read_output(spark, path).agg(count("*").alias("row_count"))
        for key, path in output_paths.items()
    }
    return merge_topics(row_counts, "output_name")


MIRRORED_SONGS_SQL = "SELECT * FROM song_events"


def topic_mirror_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally mirror the song stream to an append-only directory."""
    work_dir = new_workspace_path(spark, "mirror")
    for (songs,) in stream_in_two_runs(spark, data_dir, work_dir, "song_events"):
        await_completion(
            transfer.start_mirror(
                songs, f"{work_dir}/mirror", CheckpointConfig(f"{work_dir}/progress")
            )
        )
    return read_output(spark, f"{work_dir}/mirror")


EXPORT_RECONCILIATION_SQL = " UNION ALL ".join(f"""
    SELECT '{record_type.topic}' AS topic, count(*) FILTER (complete) AS exported,
           count(*) FILTER (NOT complete) AS quarantined,
           count(*) FILTER (complete AND record_key IS NULL) AS keyless,
           coalesce(sum(text_bytes) FILTER (complete), 0)::BIGINT AS text_bytes
    FROM (SELECT record_key,
                 {" AND ".join(f"{name} IS NOT NULL" for name in record_type.fields)} AS complete,
                 {" + ".join(f"strlen({name})" for name in record_type.text_fields)} AS text_bytes
          FROM {record_type.topic}_events)
    """ for record_type in INPUT_TYPES)


def avro_export_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all five logs as Avro files with required fields, and reconcile the record counts."""
    work_dir = new_workspace_path(spark, "avro-export")

    def export_topic(record_type: RecordType) -> tuple[str, DataFrame]:
        topic = record_type.topic
        output_paths = f"{work_dir}/avro/{topic}", f"{work_dir}/quarantine/{topic}"
        transfer.export_avro(
            read_table(spark, data_dir, f"{topic}_events"), record_type, *output_paths
        )
        return topic, transfer.reconcile_export(spark, record_type, *output_paths)

    return merge_topics(dict(run_in_parallel(export_topic, INPUT_TYPES)))


COMPLETE_ENRICHED_SALES_SQL = """
SELECT seq, record_key, amount, product, storeaddress, storecity
FROM sale_events JOIN stores USING (storeid)
WHERE amount IS NOT NULL AND product IS NOT NULL
  AND storeaddress IS NOT NULL AND storecity IS NOT NULL
"""


def avro_export_enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the enriched sales as Avro files in which every payload field is required."""
    work_dir = new_workspace_path(spark, "avro-sales")
    sales, stores = read_tables(spark, data_dir, "sale_events", "stores")
    enriched = store_lookup(stores).enrich(sales)
    transfer.export_avro(
        enriched, SALE_AND_STORE, f"{work_dir}/avro", f"{work_dir}/quarantine"
    )
    return transfer.read_export(spark, SALE_AND_STORE, f"{work_dir}/avro").drop(
        "record_time"
    )


_PAYLOAD_TIME_SQL = (
    "CASE WHEN timestamp_ms BETWEEN 0 AND 253402300799999"
    " THEN make_timestamptz(timestamp_ms * 1000) END"
)

EVENT_TIMES_SQL = f"""
SELECT 'client' AS topic, seq, record_key, record_time AS event_time FROM client_events
UNION ALL SELECT 'sale', seq, record_key, record_time FROM sale_events
UNION ALL SELECT 'song', seq, record_key, record_time FROM song_events
UNION ALL SELECT 'coupon', seq, record_key, {_PAYLOAD_TIME_SQL} FROM coupon_events
UNION ALL SELECT 'purchase', seq, record_key, {_PAYLOAD_TIME_SQL} FROM purchase_events
"""


def event_time_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract event times, using the payload timestamp if the topic has one, else the send time."""
    time_rules = {
        "client": sender_time(),
        "sale": sender_time(),
        "coupon": payload_time("timestamp_ms"),
        "purchase": payload_time("timestamp_ms"),
        "song": sender_time(),
    }
    return audits.extract_event_times(
        read_topics(spark, data_dir, *INPUT_TYPES), time_rules
    )


_EMPTY_VALUE_SQL = {"string": "{} = ''", "float": "NOT isfinite({})"}

FIELD_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{record_type.topic}' AS topic, '{name}' AS field_name, count(*) AS record_count,
           count(*) FILTER ({" AND ".join(f"{field} IS NULL" for field in record_type.fields)})
             AS deletion_markers,
           count(*) - count({name}) - deletion_markers AS null_values,
           count(*) FILTER ({_EMPTY_VALUE_SQL.get(field_type, "false").format(name)}) AS empty_values
    FROM {record_type.topic}_events
    """
    for record_type in INPUT_TYPES
    for name, field_type in record_type.fields.items()
)


def required_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every log against its record schema, and count the violations per required field."""
    return audits.count_field_violations(read_topics(spark, data_dir, *INPUT_TYPES))


LATENESS_BY_DAY_SQL = " UNION ALL ".join(f"""
    SELECT '{record_type.topic}' AS topic, make_timestamp(epoch_us(record_time))::DATE AS record_day,
           count(*) AS record_count, count(*) FILTER (late_ms > 0) AS out_of_order,
           count(*) FILTER (late_ms > 600000) AS over_10_minutes,
           count(*) FILTER (late_ms > 86400000) AS over_24_hours, max(late_ms) AS max_late_ms
    FROM (SELECT record_time,
                 (epoch_us(max(record_time) OVER (ORDER BY seq)) - epoch_us(record_time)) // 1000
                   AS late_ms
          FROM {record_type.topic}_events)
    GROUP BY record_day
    """ for record_type in INPUT_TYPES)


def late_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far records arrive out of order, to see what a lateness threshold would drop."""
    return audits.summarize_lateness_by_day(read_topics(spark, data_dir, *INPUT_TYPES))


TOP_KEYS_SQL = """
WITH keyed AS (
  SELECT 'coupon' AS topic, productid AS new_key, record_time FROM coupon_events
  UNION ALL SELECT 'purchase', productid, record_time FROM purchase_events
  UNION ALL SELECT 'song', artist, record_time FROM song_events),
hours AS (
  SELECT topic, new_key, count(*) AS records FROM keyed WHERE new_key IS NOT NULL
  GROUP BY topic, new_key, floor(epoch(record_time) / 3600))
SELECT topic,
       (row_number() OVER (PARTITION BY topic ORDER BY sum(records) DESC, new_key))::INTEGER
         AS key_rank,
       new_key, sum(records)::BIGINT AS record_count,
       sum(records) / sum(sum(records)) OVER (PARTITION BY topic) AS key_share,
       max(records) AS peak_hour_count
FROM hours GROUP BY topic, new_key QUALIFY key_rank <= 20
"""


def rekey_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hot product and artist keys in each stream, for sizing joins and aggregations."""
    key_columns = {COUPON: "productid", PURCHASE: "productid", SONG: "artist"}
    logs = read_topics(spark, data_dir, *key_columns)
    rekeyed = {
        record_type: rekey(log, col(key_columns[record_type]))
        for record_type, log in logs.items()
    }
    return audits.find_top_keys(rekeyed, TOP_KEY_COUNT)


def send_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the delay from event time to send time, to choose a retention period."""
    return audits.estimate_send_delays(
        read_topics(spark, data_dir, COUPON, PURCHASE), DELAY_PERMILLES
    )
