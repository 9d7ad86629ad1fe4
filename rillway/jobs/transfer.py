"""Jobs that move records between formats and folders without changing them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length
from pyspark.sql.streaming import StreamingQuery

from rillway.records import RecordType
from rillway.session import run_in_parallel
from rillway.sources.avro import avro_output
from rillway.sources.stored import StoredTable
from rillway.sources.topics import Location
from rillway.streaming.runner import CheckpointConfig, start_append, start_fan_out


def start_mirror(
    records: DataFrame, output: str | Location, progress: CheckpointConfig
) -> StreamingQuery:
    """Copy a stream to ``output`` incrementally; each run appends only unprocessed records."""
    return start_append(records, output, progress)


def start_ingest(
    records: DataFrame,
    table: str,
    quarantine: str,
    progress: CheckpointConfig,
    record_type: RecordType,
) -> StreamingQuery:
    """Append complete records to ``table`` and those with a missing field to ``quarantine``."""
    outputs = {
        table: lambda batch: batch.filter(record_type.is_complete()),
        quarantine: lambda batch: batch.filter(~record_type.is_complete()),
    }
    return start_fan_out(records, outputs, progress)


def export_avro(
    records: DataFrame, record_type: RecordType, output: str, quarantine: str
) -> None:
    """Write complete records as Avro files and incomplete ones unchanged to ``quarantine``."""
    spark = records.sparkSession
    projected = records.select(*record_type.schema.names)
    is_complete = record_type.is_complete()
    writes = {
        _export_table(spark, record_type, output): projected.filter(is_complete),
        StoredTable(spark, quarantine): projected.filter(~is_complete),
    }
    run_in_parallel(lambda table: table.replace(writes[table]), writes)


def read_export(spark: SparkSession, record_type: RecordType, output: str) -> DataFrame:
    """Read the exported Avro files with the declared schema."""
    return _export_table(spark, record_type, output).read()


def reconcile_export(
    spark: SparkSession, record_type: RecordType, output: str, quarantine: str
) -> DataFrame:
    """Return a one-row reconciliation summary of an export, computed from the written files."""
    text_bytes = sum(
        octet_length(name).cast("long") for name in record_type.text_fields
    )
    exported = read_export(spark, record_type, output).select(
        lit(True).alias("exported"), "record_key", text_bytes.alias("text_bytes")
    )
    quarantined = StoredTable(spark, quarantine, record_type.schema).read()
    return exported.unionByName(
        quarantined.select(lit(False).alias("exported")), allowMissingColumns=True
    ).selectExpr(
        "count_if(exported) AS exported",
        "count_if(NOT exported) AS quarantined",
        "count_if(exported AND record_key IS NULL) AS keyless",
        "coalesce(sum(text_bytes), 0) AS text_bytes",
    )


def _export_table(
    spark: SparkSession, record_type: RecordType, output: str
) -> StoredTable:
    return StoredTable(spark, avro_output(output, record_type), record_type.schema)
