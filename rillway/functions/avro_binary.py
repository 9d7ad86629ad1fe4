"""Vectorised Avro binary encoding and decoding for Arrow batches.

Integers are zigzag varints, floats are little-endian, booleans are one byte, and strings are a
varint length followed by UTF-8. Loops iterate over fields, never over rows. Primitive fields,
including nullable ones, are decoded; fields of any other type are skipped. This replaces
``from_avro`` and ``to_avro``, which require the optional ``spark-avro`` module and support only one
writer schema at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")

# A primitive type name, a list of union branches, or a complex type parsed by ``avro_schemas``.
AvroType = str | list | dict
Fields = Mapping[str, AvroType]

_MAX_NESTING_DEPTH = 100
_NUMPY_TYPES = {
    "boolean": "?",
    "int": "<i4",
    "long": "<i8",
    "float": "<f4",
    "double": "<f8",
}

# Well-formed UTF-8 byte sequences, as defined by the Unicode Standard.
_WELL_FORMED_UTF8 = (
    r"\A(?:[\x00-\x7F]"
    r"|[\xC2-\xDF][\x80-\xBF]"
    r"|\xE0[\xA0-\xBF][\x80-\xBF]"
    r"|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}"
    r"|[\xF1-\xF3][\x80-\xBF]{3}"
    r"|\xF4[\x80-\x8F][\x80-\xBF]{2})*\z"
)


def is_readable_as(writer_type: AvroType | None, reader_type: str | None) -> bool:
    """Return whether the types match, allowing promotion from int to long."""
    return writer_type == reader_type or (writer_type, reader_type) == ("int", "long")


def read_records(
    payloads: pa.Array,
    schema_ids: pa.Array,
    writer_schemas: Mapping[int, Fields],
    reader_fields: Mapping[str, str],
) -> pa.Array:
    """Decode each payload into a struct of ``reader_fields``, or null if it is malformed.

    Missing and null fields decode to null. Rows without a schema id yield a null struct.
    """
    cursor = _BatchCursor(payloads)
    values = {
        name: _default_values(avro_type, len(payloads))
        for name, avro_type in reader_fields.items()
    }
    has_value = {name: np.zeros(len(payloads), bool) for name in reader_fields}
    encoded_ids = schema_ids.dictionary_encode()
    schema_indices = encoded_ids.indices.fill_null(-1).to_numpy()
    for index, schema_id in enumerate(encoded_ids.dictionary.to_pylist()):
        rows = np.flatnonzero(schema_indices == index)
        for name, avro_type in writer_schemas[schema_id].items():
            for branch, branch_rows in cursor.branches(avro_type, rows):
                value = cursor.read(branch, branch_rows)
                if is_readable_as(branch, reader_fields.get(name)):
                    values[name][branch_rows], has_value[name][branch_rows] = (
                        value,
                        True,
                    )

    failed = cursor.failed | (schema_indices < 0)
    columns = []
    for name, avro_type in reader_fields.items():
        valid_mask = has_value[name] & ~failed
        valid_values = values[name][valid_mask]
        dense = (
            cursor.cut(valid_values).cast(pa.string())
            if avro_type == "string"
            else pa.array(valid_values)
        )
        columns.append(
            dense.take(pa.array(np.cumsum(valid_mask) - 1, mask=~valid_mask))
        )
    return pa.StructArray.from_arrays(
        columns, list(reader_fields), mask=pa.array(failed)
    )


def write_records(columns: Sequence[pa.Array], avro_types: Sequence[str]) -> pa.Array:
    """Encode each row as an Avro payload, or null if any of its values is null."""
    encoded_fields = [
        pc.if_else(column.is_valid(), _write(column, avro_type), None)
        for column, avro_type in zip(columns, avro_types)
    ]
    return pc.binary_join_element_wise(*encoded_fields, b"")


class _BatchCursor:
    """Tracks a read offset for each payload in a batch and flags malformed rows in ``failed``."""

    def __init__(self, payloads: pa.Array):
        payloads = payloads.cast(pa.large_binary())
        _, offsets, data = payloads.buffers()
        bounds = np.frombuffer(
            offsets, np.int64, len(payloads) + 1, 8 * payloads.offset
        )
        # Pad the buffer so fixed-width reads stay in bounds if the last payload is truncated.
        self._bytes = np.concatenate(
            [np.frombuffer(data, np.uint8), np.zeros(8, np.uint8)]
        )
        self._position = bounds[:-1].copy()
        self._end = bounds[1:]
        self.failed = np.zeros(len(payloads), bool)

    def branches(
        self, avro_type: AvroType, rows: np.ndarray
    ) -> list[tuple[AvroType, np.ndarray]]:
        """Read the union index and group ``rows`` by branch. A non-union type has one branch."""
        if not isinstance(avro_type, list):
            return [(avro_type, rows)]
        branch_indices = self._choice(rows, len(avro_type))
        return [
            (branch, rows[branch_indices == index])
            for index, branch in enumerate(avro_type)
        ]

    def read(
        self, avro_type: str | dict, rows: np.ndarray, depth: int = 0
    ) -> np.ndarray | None:
        """Read one value per row. Strings and bytes yield (start, stop) spans for ``cut``."""
        if isinstance(avro_type, dict):
            self._pass_over(avro_type, rows, depth)
        elif avro_type in ("int", "long"):
            return self._varint(rows, 32 if avro_type == "int" else 64)
        elif avro_type in ("string", "bytes"):
            start = self._advance(rows, self._varint(rows, 64))
            spans = np.column_stack([start, self._position[rows]])
            if avro_type == "string":
                is_valid_utf8 = pc.match_substring_regex(
                    self.cut(spans), _WELL_FORMED_UTF8
                )
                self.failed[rows] |= ~is_valid_utf8.to_numpy(zero_copy_only=False)
            return spans
        elif avro_type != "null":
            width = np.dtype(_NUMPY_TYPES[avro_type]).itemsize
            raw = self._bytes[self._advance(rows, width)[:, None] + np.arange(width)]
            if avro_type == "boolean":
                self.failed[rows] |= raw[:, 0] > 1
            return raw.view(_NUMPY_TYPES[avro_type])[:, 0]
        return None

    def cut(self, spans: np.ndarray) -> pa.Array:
        """Extract each span's bytes by viewing the buffer as alternating spans and gaps."""
        bounds = np.maximum.accumulate(np.append(spans.ravel(), 0))
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self._bytes)]
        spans_and_gaps = pa.Array.from_buffers(pa.large_binary(), spans.size, buffers)
        return spans_and_gaps.take(np.arange(0, spans.size, 2))

    def _pass_over(self, avro_type: dict, rows: np.ndarray, depth: int) -> None:
        def skip_values(
            value_types: Sequence[AvroType], row_indices: np.ndarray
        ) -> None:
            for value_type in value_types:
                for branch, branch_rows in self.branches(value_type, row_indices):
                    self.read(branch, branch_rows, depth + 1)

        self.failed[rows] |= depth > _MAX_NESTING_DEPTH
        rows = rows[~self.failed[rows]]
        if avro_type["type"] == "enum":
            self._choice(rows, avro_type["size"])
        elif avro_type["type"] == "fixed":
            self._advance(rows, avro_type["size"])
        elif avro_type["type"] == "record" and rows.size:
            skip_values(avro_type["fields"], rows)
        # Arrays and maps are encoded in blocks; a negative count is followed by the size in bytes.
        while "entry" in avro_type and rows.size:
            counts = self._varint(rows, 64)
            self._advance(rows[counts < 0], self._varint(rows[counts < 0], 64))
            remaining = np.maximum(counts, 0)
            while (active := np.flatnonzero((remaining > 0) & ~self.failed[rows])).size:
                start = self._position[rows[active]]
                skip_values(avro_type["entry"], rows[active])
                remaining[active] = np.where(
                    self._position[rows[active]] > start, remaining[active] - 1, 0
                )
            rows = rows[(counts != 0) & ~self.failed[rows]]

    def _choice(self, rows: np.ndarray, options: int) -> np.ndarray:
        indices = self._varint(rows, 32)
        self.failed[rows] |= (indices < 0) | (indices >= options)
        return indices

    def _advance(self, rows: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        start = self._position[rows]
        in_bounds = (length >= 0) & (length <= self._end[rows] - start)
        self.failed[rows] |= ~in_bounds
        self._position[rows] = start + np.where(in_bounds, length, 0)
        return start

    def _varint(self, rows: np.ndarray, width: int) -> np.ndarray:
        bits = np.zeros(len(rows), np.uint64)
        active = np.arange(len(rows))
        for shift in range(0, width, 7):
            byte = self._bytes[self._advance(rows[active], 1)].astype(np.uint64)
            bits[active] |= (byte & np.uint64(127)) << np.uint64(shift)
            if shift + 7 > width:
                self.failed[rows[active]] |= byte >= 1 << (width - shift)
            active = active[byte > 127]
            if not active.size:
                break
        return (bits >> np.uint64(1)).view(np.int64) ^ -(bits.view(np.int64) & 1)


def _default_values(avro_type: str, count: int) -> np.ndarray:
    if avro_type == "string":
        return np.zeros((count, 2), np.int64)
    return np.zeros(count, _NUMPY_TYPES[avro_type])


def _write(column: pa.Array, avro_type: str) -> pa.Array:
    if avro_type == "string":
        length_prefix = _write(pc.binary_length(column), "long")
        return pc.binary_join_element_wise(length_prefix, column.cast(pa.binary()), b"")
    values = column.fill_null(pa.scalar(0).cast(column.type)).to_numpy(
        zero_copy_only=False
    )
    if avro_type in ("int", "long"):
        signed = values.astype(np.int64)
        zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
        shifted = zigzag[:, None] >> np.arange(0, 64, 7, dtype=np.uint64)
        byte_mask = (shifted > 0) | (np.arange(10) == 0)
        data = (shifted.astype(np.uint8) | (shifted > 127).view(np.uint8) << 7)[
            byte_mask
        ]
        lengths = byte_mask.sum(axis=1)
    else:
        # NaN bit patterns vary between processors, so write a canonical NaN.
        data = np.where(values == values, values, np.nan).astype(
            _NUMPY_TYPES[avro_type]
        )
        lengths = np.full(len(data), data.itemsize)
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(column), buffers)
