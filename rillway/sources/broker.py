"""Topics of wire-format records, backed by a Kafka broker or a directory that emulates one.

Broker access requires Spark's Kafka connector. Add the ``spark-sql-kafka-0-10`` package to the
session to use it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, when

from rillway.records import ARCHIVE_SCHEMA, RecordType
from rillway.sources.stored import StoredTable
from rillway.sources.topics import Location, stream_log

# The format of a ``Location`` whose path is a broker's bootstrap servers.
KAFKA_FORMAT = "kafka"

_MAX_PARTITIONS = 2**16


@dataclass(frozen=True)
class Topic:
    """An output topic: its name and the broker or parent directory that hosts it."""

    name: str
    home: Location


class TopicOutput:
    """Publishes a job's batches as topic name, key bytes and payload bytes.

    File output is exactly-once, in a subdirectory named after the topic. Kafka output is
    at-least-once: a batch is resent if the job fails before recording its commit in ``commit_dir``.
    """

    def __init__(self, spark: SparkSession, topic: Topic, commit_dir: str):
        self._topic = topic
        location = (
            Location(commit_dir) if topic.home.format == KAFKA_FORMAT else topic.home
        )
        self._stored = StoredTable(spark, location.child(topic.name))
        self.path = self._stored.path

    def last_batch(self) -> int:
        return self._stored.last_batch()

    def append(self, df: DataFrame, batch_id: int) -> bool:
        name = self._topic.name
        location = self._topic.home
        records = to_kafka_rows(df).select(lit(name).alias("topic"), "*")
        if location.format == KAFKA_FORMAT and not self._stored.has_batch(batch_id):
            send(records, kafka_sink(location.path, name, **location.options))
            records = records.limit(0)
        return self._stored.append(records, batch_id)


def stream_topics(
    spark: SparkSession, location: Location, topics: Mapping[str, RecordType]
) -> DataFrame:
    """Stream ``topics`` from Kafka or an archive directory as input for the wire-format jobs."""
    if location.format == KAFKA_FORMAT:
        return stream_broker(spark, location.path, topics, **location.options)
    records = stream_log(spark, location, ARCHIVE_SCHEMA).filter(
        col("topic").isin(list(topics))
    )
    return records.withColumn("topic", _record_topic(topics))


def send(records: DataFrame, topic: Location) -> None:
    records.write.save(format=topic.provider, mode="append", **topic.options)


def stream_broker(
    spark: SparkSession, servers: str, topics: Mapping[str, RecordType], **options: str
) -> DataFrame:
    """Stream Kafka ``topics`` for the wire-format jobs, from the earliest offsets by default."""
    reader_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        **options,
    }
    return from_kafka_rows(
        spark.readStream.load(format="kafka", **reader_options), topics
    )


def kafka_sink(servers: str, topic: str, **options: str) -> Location:
    """Return a Kafka sink location for rows from ``to_kafka_rows``."""
    return Location(
        topic, "kafka", {"kafka.bootstrap.servers": servers, "topic": topic, **options}
    )


def from_kafka_rows(df: DataFrame, topics: Mapping[str, RecordType]) -> DataFrame:
    """Convert Kafka rows to the archive schema. ``topics`` maps Kafka topics to record types.

    ``seq`` is unique within a topic and preserves the order within each partition.
    """
    return df.select(
        (col("offset") * _MAX_PARTITIONS + col("partition")).alias("seq"),
        _record_topic(topics).alias("topic"),
        make_valid_utf8("key").alias("record_key"),
        col("timestamp").alias("record_time"),
        col("value").alias("payload"),
    )


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert a wire-format job's output to Kafka ``key`` and ``value`` columns."""
    return records.selectExpr("binary(record_key) AS key", "payload AS value")


def _record_topic(topics: Mapping[str, RecordType]) -> Column:
    """Map each source topic name to the canonical topic name of its record type."""
    if len(set(topics.values())) < len(topics):
        raise ValueError("two topics of one record type would have clashing positions")
    cases = [
        when(col("topic") == name, record_type.topic)
        for name, record_type in topics.items()
    ]
    return coalesce(*cases, "topic")
