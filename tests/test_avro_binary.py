"""Test the batch Avro codec against the reference codec. Corrupt payloads are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rillway.functions.avro_binary import read_records, write_records
from rillway.functions.avro_schemas import parse_writer_fields
from rillway.records import CLIENT, PURCHASE
from tests import plain_avro
from tests.compare import normalize_rows

AVRO_FIELD_TYPES = {
    "text": "string",
    "small": "int",
    "large": "long",
    "share": "float",
    "flag": "boolean",
}
ARROW_TYPES = [pa.string(), pa.int32(), pa.int64(), pa.float32(), pa.bool_()]
RECORDS = st.fixed_dictionaries(
    {
        "text": st.text() | st.just("long " * 5_000),
        "small": st.integers(-(2**31), 2**31 - 1),
        "large": st.integers(-(2**63), 2**63 - 1),
        "share": st.floats(width=32, allow_nan=False),
        "flag": st.booleans(),
    }
)
EDGE_CASE_BYTES = st.sampled_from(b"\0\1\2\4a\x80\xc3\xa9\xed\xff")
PAYLOADS = st.binary(max_size=24) | st.lists(EDGE_CASE_BYTES).map(bytes)

thorough_settings = settings(max_examples=300, deadline=None, database=None)


def read(bodies, writer_fields, reader_fields=None):
    schema_ids = pa.array([1] * len(bodies), pa.int64())
    records = read_records(
        pa.array(bodies, pa.binary()),
        schema_ids,
        {1: writer_fields},
        reader_fields or writer_fields,
    )
    return records.to_pylist()


def test_matches_avro_spec_examples():
    numbers = pa.array([0, -1, 1, -2, 2, -64, 64])
    encoded = [body.hex() for body in write_records([numbers], ["long"]).to_pylist()]
    assert encoded == ["00", "01", "02", "03", "04", "7f", "8001"]
    assert read([b"\x36\x06foo"], {"a": "long", "b": "string"}) == [
        {"a": 27, "b": "foo"}
    ]


@thorough_settings
@given(st.lists(RECORDS, max_size=20))
def test_encoding_matches_reference_and_round_trips(records):
    columns = pa.array(records, pa.struct(zip(AVRO_FIELD_TYPES, ARROW_TYPES))).flatten()
    bodies = write_records(columns, list(AVRO_FIELD_TYPES.values())).to_pylist()
    assert bodies == [
        plain_avro.encode(0, AVRO_FIELD_TYPES, record)[5:] for record in records
    ]
    assert read(bodies, AVRO_FIELD_TYPES) == records


@thorough_settings
@given(st.sampled_from([CLIENT, PURCHASE]), st.lists(PAYLOADS, max_size=20))
def test_decoding_arbitrary_bytes_matches_reference(record_type, bodies):
    expected = [
        plain_avro.decode(record_type.topic, bytes(5) + body, {0: record_type.fields})[
            1
        ]
        for body in bodies
    ]
    for actual_record, expected_record in zip(
        read(bodies, record_type.fields), expected, strict=True
    ):
        assert normalize_rows([(actual_record or {}).values()]) == normalize_rows(
            [expected_record.values()]
        )


@pytest.mark.parametrize(
    "bad", [b"\xc0\x80", b"\xed\xa0\x80", b"\xf4\x90\x80\x80", b"\xe2\x82"]
)
def test_invalid_utf8_decodes_to_null_record(bad):
    bodies = [b"\x02a", bytes([2 * len(bad)]) + bad, b"\x02b"]
    assert read(bodies, {"text": "string"}) == [{"text": "a"}, None, {"text": "b"}]


def test_null_field_encodes_to_null_body():
    columns = [pa.array(["a", None, "c"]), pa.array([1, 2, None])]
    assert write_records(columns, ["string", "int"]).to_pylist() == [
        b"\x02a\x02",
        None,
        None,
    ]


def test_reads_sliced_batch_with_mixed_writer_schemas():
    bodies = pa.array(
        [b"junk", b"\x02a\x04", None, b"\x02\x02x\x06\x02b", b"\x00\x08\x02c"]
    )
    reader_fields = {"text": "string", "n": "long"}
    writer_schemas = {
        1: reader_fields,
        2: {"note": ["null", "string"], "n": "int", "text": "string"},
    }
    schema_ids = pa.array([None, 1, None, 2, 2])
    assert read_records(
        bodies[1:], schema_ids[1:], writer_schemas, reader_fields
    ).to_pylist() == [
        {"n": 2, "text": "a"},
        None,
        {"n": 3, "text": "b"},
        {"n": 4, "text": "c"},
    ]


@pytest.mark.parametrize(
    "kind, well_formed, malformed",
    [
        (
            {"type": "enum", "name": "E", "symbols": ["a", "b"]},
            ["00", "02"],
            ["04", "01"],
        ),
        ({"type": "fixed", "name": "F", "size": 2}, ["ffff"], []),
        (
            {"type": "array", "items": "string"},
            ["00", "04026100020000", "0104026100"],
            ["7e"],
        ),
        ({"type": "array", "items": "null"}, ["feffffffff0f00"], []),
        (
            {"type": "map", "values": ["null", "int"]},
            ["040261000262020800"],
            ["02026104"],
        ),
        (
            {
                "type": "record",
                "name": "a.R",
                "fields": [{"name": "r", "type": ["null", "R"]}],
            },
            ["00", "020200"],
            ["02" * 5_000 + "00"],
        ),
    ],
)
def test_skips_extra_fields_of_any_type(kind, well_formed, malformed):
    writer_fields = parse_writer_fields(
        plain_avro.schema_json("T", {"extra": kind, "n": ["int", "null"]}), {}
    )
    bodies = [bytes.fromhex(extra + "000e") for extra in well_formed + malformed]
    expected = [{"n": 7}] * len(well_formed) + [None] * len(malformed)
    assert read(bodies, writer_fields, {"n": "long"}) == expected
