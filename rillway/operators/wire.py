"""The record wire format: magic byte 0, a four-byte big-endian schema id, then Avro binary.

Spark parses the header and flags the records that cannot be read. Only the remaining bodies are
decoded, in Arrow batches, each with its writer schema. A malformed record never fails the job:
every record gets a ``status``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    expr,
    lit,
    lpad,
    octet_length,
    regexp_replace,
    shiftleft,
    shiftright,
    struct,
    substr,
    substring,
    unhex,
    when,
)
from pyspark.sql.types import BinaryType, StructType

from rillway.functions import avro_binary
from rillway.functions.avro_schemas import missing_fields, parse_writer_fields
from rillway.records import FIELD_ALIASES, RecordType

OK = "ok"

_MAGIC_BYTE = b"\x00"
_HEADER_BYTES = 5
_MAX_SCHEMAS = 50_000

# Pickle the codec by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(avro_binary)


def extract_schema_id(payload: Column) -> Column:
    """Extract the signed schema id from the frame header; null if there is no valid header."""
    has_header = (octet_length(payload) >= _HEADER_BYTES) & (
        substring(payload, 1, 1) == _MAGIC_BYTE
    )
    unsigned_id = conv(F.hex(when(has_header, substring(payload, 2, 4))), 16, 10).cast(
        "long"
    )
    return shiftright(shiftleft(unsigned_id, 32), 32)


def encode_frame(record_type: RecordType, schema_id: int) -> Column:
    """Serialize the row's ``record_type`` fields as a frame; null if any of them is null."""
    field_types = list(record_type.fields.values())

    @arrow_udf(BinaryType())
    def write_avro(record: pa.Array) -> pa.Array:
        return avro_binary.write_records(record.flatten(), field_types)

    header = _MAGIC_BYTE + schema_id.to_bytes(4, "big", signed=True)
    return concat(lit(header), write_avro(struct(*record_type.fields)))


def encode_long(value: Column) -> Column:
    """Encode a number as eight big-endian bytes, the wire format for plain counts."""
    return unhex(lpad(F.hex(value.cast("long")), 16, "0"))


class Decoder:
    """Decodes the topics of ``record_types``, given a table of the registered schemas.

    Fields are matched by name or by ``aliases``, and may be optional. An int may be read as a long,
    and extra fields of any type and trailing bytes are ignored. The schemas are serialized with the
    tasks, so at most 50,000 are accepted. ``status`` is the first of these that applies:

    ``unknown_topic``   the topic is not one of ``record_types``
    ``deleted``         the payload is null (a tombstone)
    ``bad_frame``       the payload does not start with a frame header
    ``unknown_schema``  the schema id is not registered
    ``incompatible``    the schema is not a record, or a required field is missing or mistyped
    ``bad_body``        the body is truncated or malformed, or contains invalid UTF-8
    ``null_field``      a required field is optional in the writer schema, and null
    ``ok``              the topic's fields are populated
    """

    def __init__(
        self,
        schemas: DataFrame,
        record_types: Sequence[RecordType],
        aliases: Mapping[str, str] = FIELD_ALIASES,
    ):
        registered = schemas.filter("schema_id IS NOT NULL").select(
            "schema_id", "schema_json"
        )
        entries = registered.take(_MAX_SCHEMAS + 1)
        if len(entries) > _MAX_SCHEMAS:
            raise ValueError(
                f"more than {_MAX_SCHEMAS} schemas; pass those of the job's topics"
            )
        if len(dict(entries)) < len(set(entries)):
            raise ValueError("two different schemas are registered under one id")
        self._record_types = record_types
        self._writers = {
            schema_id: parse_writer_fields(text, aliases) for schema_id, text in entries
        }

    def missing_fields(self) -> list[tuple[str, int, list[str]]]:
        """Return, for each topic and schema id, the required fields the schema cannot supply."""
        return [
            (
                record_type.topic,
                schema_id,
                missing_fields(writer_fields, record_type.fields),
            )
            for record_type in self._record_types
            for schema_id, writer_fields in self._writers.items()
        ]

    def decode(self, records: DataFrame) -> DataFrame:
        """Add ``status`` and the payload fields to a table or stream of topics and payloads."""
        topic = col("topic")
        schema_id = col("_schema_id")
        compatible = [
            f"{writer_id} {name}"
            for name, writer_id, missing in self.missing_fields()
            if not missing
        ]
        is_compatible = concat_ws(" ", schema_id, topic).isin(compatible)
        is_known_topic = topic.isin(
            [record_type.topic for record_type in self._record_types]
        ).eqNullSafe(True)
        has_null_field = " OR ".join(
            f"(topic = '{record_type.topic}' AND _body.{name} IS NULL)"
            for record_type in self._record_types
            for name in record_type.fields
        )
        status = (
            when(~is_known_topic, "unknown_topic")
            .when(col("payload").isNull(), "deleted")
            .when(schema_id.isNull(), "bad_frame")
            .when(~schema_id.isin(list(self._writers)), "unknown_schema")
            .when(~is_compatible, "incompatible")
            .when(col("_body").isNull(), "bad_body")
            .when(expr(has_null_field), "null_field")
            .otherwise(OK)
        )
        # The explode blocks predicate pushdown, so a ``status`` filter cannot decode a record twice.
        return (
            records.withColumn("_schema_id", extract_schema_id(col("payload")))
            .withColumn(
                "_body", explode(array(self._read_body(when(is_compatible, schema_id))))
            )
            .withColumn("status", status)
            .select(*records.columns, "status", *self._topic_fields())
        )

    def _read_body(self, schema_id: Column) -> Column:
        reader_fields = {
            name: dtype
            for record_type in self._record_types
            for name, dtype in record_type.fields.items()
        }
        struct_fields = {
            name: record_type.schema[name]
            for record_type in self._record_types
            for name in record_type.fields
        }
        writer_schemas = self._writers

        @arrow_udf(StructType(list(struct_fields.values())))
        def read_avro(bodies: pa.Array, schema_ids: pa.Array) -> pa.Array:
            return avro_binary.read_records(
                bodies, schema_ids, writer_schemas, reader_fields
            )

        return read_avro(substr("payload", lit(_HEADER_BYTES + 1)), schema_id)

    def _topic_fields(self) -> list[Column]:
        """Return a column per payload field, populated only for the topics that declare it."""
        topics_by_field: dict[str, list[str]] = {}
        for record_type in self._record_types:
            for name in record_type.fields:
                topics_by_field.setdefault(name, []).append(record_type.topic)
        is_ok = col("status") == OK
        return [
            when(is_ok & col("topic").isin(topics), col(f"_body.{name}")).alias(name)
            for name, topics in topics_by_field.items()
        ]


def rename_fields(schemas: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename fields in the registered schemas, for producers that use different field names.

    Avro binary does not store field names, so the payloads do not need rewriting.
    """
    renamed = col("schema_json")
    for old, new in new_names.items():
        renamed = regexp_replace(renamed, rf'"name"\s*:\s*"{old}"', f'"name": "{new}"')
    return schemas.withColumn("schema_json", renamed)
