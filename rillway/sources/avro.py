"""Schemas and locations for reading and writing records as Avro container files."""

from __future__ import annotations

import json
from collections.abc import Mapping

from rillway.records import FIELD_ALIASES, RecordType
from rillway.sources.topics import Location

_ENVELOPE_FIELDS = [
    {"name": "seq", "type": "long"},
    {"name": "record_key", "type": ["null", "string"], "default": None},
    {
        "name": "record_time",
        "type": {"type": "long", "logicalType": "timestamp-micros"},
    },
]


def avro_schema(record_type: RecordType, required: bool = True) -> str:
    """Build a record's Avro schema, with envelope. Payload fields are nullable unless ``required``."""
    payload_fields = [
        (
            {"name": name, "type": dtype}
            if required
            else {"name": name, "type": ["null", dtype], "default": None}
        )
        for name, dtype in record_type.fields.items()
    ]
    fields = _ENVELOPE_FIELDS + payload_fields
    return json.dumps({"type": "record", "name": record_type.name, "fields": fields})


def avro_output(path: str, record_type: RecordType) -> Location:
    """Return an Avro output location. Writing a null payload field fails."""
    return Location(path, "avro", {"avroSchema": avro_schema(record_type)})


def avro_input(
    path: str, record_type: RecordType, aliases: Mapping[str, str] = FIELD_ALIASES
) -> Location:
    """Return an Avro input location that reads any schema version of a record.

    Fields are resolved by name or alias; missing fields are read as null.
    """
    schema = json.loads(avro_schema(record_type, required=False))
    for field in schema["fields"]:
        field["aliases"] = [
            alias for alias, name in aliases.items() if name == field["name"]
        ]
    return Location(path, "avro", {"avroSchema": json.dumps(schema)})
