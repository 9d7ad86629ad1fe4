"""Test frame decoding, schema resolution and the Kafka adapters. Malformed frames are synthetic."""

import json
from unittest import mock

import pytest

from rillway.jobs.framed import (
    decode_archive,
    read_decoded,
    read_quarantine,
    start_framed_vip_filter,
)
from rillway.jobs.transfer import start_mirror
from rillway.launcher import launch_between_topics
from rillway.operators.wire import Decoder, rename_fields
from rillway.records import ARCHIVE_SCHEMA, CLIENT, REGISTRY_SCHEMA
from rillway.sources.broker import (
    kafka_sink,
    from_kafka_rows,
    stream_broker,
    to_kafka_rows,
)
from rillway.sources.stored import StoredTable, read_output
from rillway.sources.topics import Location
from rillway.streaming.runner import CheckpointConfig, await_completion
from tests import plain_avro
from tests.builders import Topic, make_df
from tests.compare import collect_sorted_rows

SAMPLE_CLIENT = {"clientname": "Ann", "age": 39, "vip": True}
# Placeholder address; the tests never connect to it.
BOOTSTRAP_SERVERS = "broker.invalid:9092"
KAFKA_SOURCE_SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"


def encode_client_frame(schema_id):
    return plain_avro.encode(schema_id, CLIENT.fields, SAMPLE_CLIENT)


def make_registry_df(spark, schemas):
    return make_df(
        spark,
        REGISTRY_SCHEMA,
        [
            (schema_id, "Client", 1, schema_json)
            for schema_id, schema_json in schemas.items()
        ],
    )


def make_client_schema(**overrides):
    return plain_avro.schema_json("Client", {**CLIENT.fields, **overrides})


@pytest.mark.usefixtures("either_scale")
def test_decoder_assigns_first_matching_status(spark):
    annotated_schema = make_client_schema(
        clientname={"type": "string", "doc": "a, b"}, note=["null", "int"]
    )
    schemas = {
        1: make_client_schema(),
        2: json.dumps(json.loads(annotated_schema), indent=2),
        3: make_client_schema(age="long"),
        4: make_client_schema(vip=["null", "boolean"]),
        5: make_client_schema(tags={"type": "array", "items": "string"}),
        6: "not a schema",
        7: make_client_schema(vip=["null", "boolean", "string"]),
        8: plain_avro.schema_json(
            "Client", {"name": "string", "age": "int", "vip": "boolean"}
        ),
    }
    cases = [
        ("client", encode_client_frame(1), "ok"),
        ("client", encode_client_frame(1) + b"stray", "ok"),
        ("client", encode_client_frame(2) + b"\x02\x08", "ok"),
        ("client", encode_client_frame(2), "bad_body"),
        ("client", encode_client_frame(2) + b"\x04\x08", "bad_body"),
        ("client", encode_client_frame(1)[:-1] + b"\x02", "bad_body"),
        ("client", encode_client_frame(1).replace(b"Ann", b"A\xffn"), "bad_body"),
        ("client", encode_client_frame(1)[:5], "bad_body"),
        ("client", encode_client_frame(4)[:-1] + b"\x02\x01", "ok"),
        ("client", encode_client_frame(4)[:-1] + b"\x00", "null_field"),
        ("client", encode_client_frame(5) + b"\x02\x02a\x00", "ok"),
        ("client", encode_client_frame(5), "bad_body"),
        ("client", encode_client_frame(8), "ok"),
        *(
            ("client", encode_client_frame(schema_id), "incompatible")
            for schema_id in (3, 6, 7)
        ),
        ("client", encode_client_frame(-1), "unknown_schema"),
        ("client", encode_client_frame(1)[:4], "bad_frame"),
        ("client", b"\x01" + encode_client_frame(1)[1:], "bad_frame"),
        ("client", None, "deleted"),
        ("heartbeat", None, "unknown_topic"),
    ]
    rows = [
        (seq, topic, None, 0, payload) for seq, (topic, payload, _) in enumerate(cases)
    ]
    decoded_df = Decoder(make_registry_df(spark, schemas), [CLIENT]).decode(
        make_df(spark, ARCHIVE_SCHEMA, rows)
    )
    assert [row[5:] for row in collect_sorted_rows(decoded_df)] == [
        (status, *(SAMPLE_CLIENT.values() if status == "ok" else [None] * 3))
        for *_, status in cases
    ]


def test_quarantined_record_decodes_after_schema_is_registered(spark, tmp_path):
    archive = make_df(
        spark, ARCHIVE_SCHEMA, [(1, "client", "ann", 0, encode_client_frame(2))]
    )
    decode_archive(archive, make_registry_df(spark, {}), f"{tmp_path}/first")
    quarantined_df = read_quarantine(spark, f"{tmp_path}/first")
    assert collect_sorted_rows(quarantined_df) == [
        (1, "client", "ann", 0, encode_client_frame(2), "unknown_schema")
    ]
    decode_archive(
        quarantined_df,
        make_registry_df(spark, {2: make_client_schema()}),
        f"{tmp_path}/again",
    )
    clients_df = read_decoded(spark, f"{tmp_path}/again", CLIENT)
    assert collect_sorted_rows(clients_df) == [(1, "ann", 0, *SAMPLE_CLIENT.values())]


def test_job_reads_and_writes_kafka_connector_rows(spark, tmp_path, progress):
    writer_schema = plain_avro.schema_json(
        "Client", {"name": "string", "age": "int", "vip": "boolean"}
    )
    schemas = rename_fields(
        make_registry_df(spark, {1: writer_schema}), {"name": "clientname"}
    )
    broker = Topic(
        spark, tmp_path / "broker", make_df(spark, KAFKA_SOURCE_SCHEMA, []).schema
    )
    vips_path = f"{tmp_path}/vips"
    sink_path = f"{tmp_path}/sent"
    mock_spark = mock.Mock()
    for partition in (0, 1):
        mock_spark.readStream.load.return_value = broker.send(
            (b"ann", encode_client_frame(1), "crm.clients", partition, 7, 0)
        )
        input_stream = stream_broker(
            mock_spark, BOOTSTRAP_SERVERS, {"crm.clients": CLIENT}
        )
        await_completion(
            start_framed_vip_filter(
                input_stream, schemas, vips_path, f"{tmp_path}/bad", progress
            )
        )
        output_stream = to_kafka_rows(StoredTable(spark, vips_path).stream())
        await_completion(
            start_mirror(
                output_stream, sink_path, CheckpointConfig(f"{tmp_path}/sending")
            )
        )
    assert (
        collect_sorted_rows(read_output(spark, sink_path))
        == [(b"ann", encode_client_frame(1))] * 2
    )
    assert mock_spark.readStream.load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": BOOTSTRAP_SERVERS,
        "subscribe": "crm.clients",
        "startingOffsets": "earliest",
    }


def test_kafka_sink_sets_provider_and_options():
    sink = kafka_sink(BOOTSTRAP_SERVERS, "crm.vips")
    assert sink.provider == "kafka"
    assert sink.options == {
        "kafka.bootstrap.servers": BOOTSTRAP_SERVERS,
        "topic": "crm.vips",
    }


def test_launcher_runs_job_between_kafka_topics(spark, tmp_path, progress, monkeypatch):
    writer_schema = plain_avro.schema_json(
        "Client", {"who": "string", "age": "int", "vip": "boolean"}
    )
    make_registry_df(spark, {1: writer_schema}).write.parquet(f"{tmp_path}/schemas")
    tables = {"schemas": Location(f"{tmp_path}/schemas", aliases={"who": "clientname"})}
    topics = {
        "clients": "crm.clients",
        "vip_clients": "crm.vips",
        "quarantine": "crm.bad",
    }
    input_stream = Topic(
        spark, tmp_path / "broker", make_df(spark, KAFKA_SOURCE_SCHEMA, []).schema
    ).send(
        (b"ann", encode_client_frame(1), "crm.clients", 0, 7, 0),
        (None, b"?", "crm.clients", 1, 7, 0),
    )
    sent_records = []
    monkeypatch.setattr(
        "rillway.sources.broker.stream_broker",
        lambda _, __, types_by_topic: from_kafka_rows(input_stream, types_by_topic),
    )
    monkeypatch.setattr(
        "rillway.sources.broker.send",
        lambda df, _: sent_records.extend(collect_sorted_rows(df)),
    )
    broker = Location(BOOTSTRAP_SERVERS, "kafka")
    for _ in range(2):
        await_completion(
            launch_between_topics(
                spark, "vip_filter", topics, broker, broker, tables, progress
            )
        )
    assert sorted(sent_records) == [
        ("crm.bad", None, b"?"),
        ("crm.vips", b"ann", encode_client_frame(1)),
    ]
