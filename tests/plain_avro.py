"""A simple, unoptimized reference codec for framed Avro records, to test the production codec."""

from __future__ import annotations

import io
import json
import struct
from collections.abc import Mapping

from rillway.records import INPUT_TYPES

Fields = Mapping[str, str | list[str]]

_REQUIRED_FIELDS = {
    record_type.topic: record_type.fields for record_type in INPUT_TYPES
}
_FLOAT_FORMATS = {"float": "<f", "double": "<d"}


def schema_json(name: str, fields: Mapping[str, object]) -> str:
    field_defs = [
        {"name": field, "type": avro_type} for field, avro_type in fields.items()
    ]
    return json.dumps({"type": "record", "name": name, "fields": field_defs})


def parse_schema_fields(schema: str) -> Fields:
    return {field["name"]: field["type"] for field in json.loads(schema)["fields"]}


def encode(schema_id: int, fields: Fields, record: Mapping[str, object]) -> bytes:
    body = b"".join(
        _write(avro_type, record[name]) for name, avro_type in fields.items()
    )
    return struct.pack(">bi", 0, schema_id) + body


def decode(
    topic: str, payload: bytes | None, registry: Mapping[int, Fields]
) -> tuple[str, dict]:
    """Return the decode status and the topic's required field values (empty unless 'ok')."""
    if topic not in _REQUIRED_FIELDS:
        return "unknown_topic", {}
    if payload is None:
        return "deleted", {}
    if len(payload) < 5 or payload[0] != 0:
        return "bad_frame", {}
    fields = registry.get(struct.unpack(">i", payload[1:5])[0])
    if fields is None:
        return "unknown_schema", {}
    for name, avro_type in _REQUIRED_FIELDS[topic].items():
        if fields.get(name) not in (
            ["int", "long"] if avro_type == "long" else [avro_type]
        ):
            return "incompatible", {}
    body = io.BytesIO(payload[5:])
    try:
        record = {name: _read(avro_type, body) for name, avro_type in fields.items()}
    except ValueError:
        return "bad_body", {}
    return "ok", {name: record[name] for name in _REQUIRED_FIELDS[topic]}


def _write(avro_type: str | list[str], value: object) -> bytes:
    if isinstance(avro_type, list):
        index = next(
            i
            for i, branch in enumerate(avro_type)
            if (branch == "null") == (value is None)
        )
        return _write("int", index) + _write(avro_type[index], value)
    if avro_type in ("int", "long"):
        zigzag = 2 * value if value >= 0 else -2 * value - 1
        encoded = b""
        while zigzag > 127:
            zigzag, low_bits = divmod(zigzag, 128)
            encoded += bytes([low_bits + 128])
        return encoded + bytes([zigzag])
    if avro_type in ("string", "bytes"):
        data = value.encode() if isinstance(value, str) else value
        return _write("long", len(data)) + data
    if avro_type in _FLOAT_FORMATS:
        return struct.pack(_FLOAT_FORMATS[avro_type], value)
    return b"" if avro_type == "null" else bytes([value])


def _read(avro_type: str | list[str], body: io.BytesIO) -> object:
    if isinstance(avro_type, list):
        return _read(avro_type[_check_bounds(_read("int", body), len(avro_type))], body)
    if avro_type in ("int", "long"):
        bit_width = 32 if avro_type == "int" else 64
        zigzag = 0
        for shift in range(0, bit_width, 7):
            (byte,) = _read_bytes(body, 1)
            zigzag += byte % 128 << shift
            if byte < 128:
                value_bits, sign_bit = divmod(_check_bounds(zigzag, 2**bit_width), 2)
                return -value_bits - 1 if sign_bit else value_bits
        raise ValueError("endless number")
    if avro_type in ("string", "bytes"):
        data = _read_bytes(body, _read("long", body))
        return data.decode() if avro_type == "string" else data
    if avro_type in _FLOAT_FORMATS:
        fmt = _FLOAT_FORMATS[avro_type]
        return struct.unpack(fmt, _read_bytes(body, struct.calcsize(fmt)))[0]
    return (
        None if avro_type == "null" else bool(_check_bounds(_read_bytes(body, 1)[0], 2))
    )


def _read_bytes(body: io.BytesIO, length: int) -> bytes:
    return body.read(_check_bounds(length, len(body.getvalue()) - body.tell() + 1))


def _check_bounds(value: int, limit: int) -> int:
    if not 0 <= value < limit:
        raise ValueError("out of range")
    return value
