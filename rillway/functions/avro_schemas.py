"""Parse Avro writer schemas into the type information needed to decode or skip their fields."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from rillway.functions.avro_binary import PRIMITIVES, Fields, AvroType, is_readable_as


def parse_writer_fields(schema_json: str | None, aliases: Mapping[str, str]) -> Fields:
    """Return a record schema's fields in wire order, or an empty mapping if it is invalid.

    Fields are renamed using ``aliases``, unless the target name already exists in the schema.
    """
    try:
        schema = json.loads(schema_json)
        field_types = _resolve_type(schema, {})["fields"]
        field_names = [field["name"] for field in schema["fields"]]
    except (KeyError, TypeError, ValueError):
        return {}
    renames = {old: new for old, new in aliases.items() if new not in field_names}
    return {
        renames.get(name, name): avro_type
        for name, avro_type in zip(field_names, field_types)
    }


def missing_fields(
    writer_fields: Fields, reader_fields: Mapping[str, str]
) -> list[str]:
    """Return ``name:type`` for each reader field that is absent or incompatible in the writer.

    A nullable writer field is compatible if all of its non-null branches are.
    """

    def has_compatible_field(name: str, reader_type: str) -> bool:
        writer_type = writer_fields.get(name)
        branches = [
            t
            for t in (writer_type if isinstance(writer_type, list) else [writer_type])
            if t != "null"
        ]
        return bool(branches) and all(
            is_readable_as(branch, reader_type) for branch in branches
        )

    return [
        f"{name}:{avro_type}"
        for name, avro_type in reader_fields.items()
        if not has_compatible_field(name, avro_type)
    ]


def _resolve_type(schema: Any, named_types: dict[str, AvroType]) -> AvroType:
    """Strip annotations and resolve named type references to their definitions."""
    if isinstance(schema, list):
        return [_resolve_type(branch, named_types) for branch in schema]
    if isinstance(schema, str):
        return (
            schema if schema in PRIMITIVES else named_types[schema.rpartition(".")[2]]
        )
    resolved = {"type": schema["type"]}
    if schema["type"] in ("record", "enum", "fixed"):
        named_types[schema["name"].rpartition(".")[2]] = resolved
    match schema["type"]:
        case "record":
            resolved["fields"] = [
                _resolve_type(field["type"], named_types) for field in schema["fields"]
            ]
        case "enum":
            resolved["size"] = len(schema["symbols"])
        case "fixed":
            resolved["size"] = int(schema["size"])
        case "array":
            resolved["entry"] = [_resolve_type(schema["items"], named_types)]
        case "map":
            resolved["entry"] = ["string", _resolve_type(schema["values"], named_types)]
        case other:
            return _resolve_type(other, named_types)
    return resolved
