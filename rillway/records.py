"""Schemas for all job inputs and outputs.

A record is one flat row: an envelope followed by the payload fields of its type. The envelope
holds ``seq`` (the log offset, which gives the arrival order), ``record_key`` and
``record_time`` (the event time set by the producer).
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ENVELOPE_FIELDS = {"seq": "long", "record_key": "string", "record_time": "timestamp"}

_SPARK_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "boolean": BooleanType(),
    "bytes": BinaryType(),
    "timestamp": TimestampType(),
}


def _struct(**fields: str) -> StructType:
    return StructType(
        [StructField(name, _SPARK_TYPES[dtype]) for name, dtype in fields.items()]
    )


@dataclass(frozen=True, eq=False)
class RecordType:
    """A record definition: its Avro name, topic, and required fields with their Avro types."""

    name: str
    topic: str
    fields: Mapping[str, str]

    @property
    def schema(self) -> StructType:
        """The Spark schema of the envelope and payload fields."""
        return _struct(**ENVELOPE_FIELDS, **self.fields)

    @property
    def text_fields(self) -> list[str]:
        return [name for name, dtype in self.fields.items() if dtype == "string"]

    def is_complete(self) -> Column:
        """Return a predicate matching records whose required fields are all non-null."""
        return reduce(operator.and_, (col(name).isNotNull() for name in self.fields))

    def is_deletion(self) -> Column:
        """Return a predicate matching tombstones: records whose payload fields are all null."""
        return reduce(operator.and_, (col(name).isNull() for name in self.fields))


# The six record types, each with its payload fields in wire order.
CLIENT = RecordType(
    "Client", "client", {"clientname": "string", "age": "int", "vip": "boolean"}
)
SALE = RecordType(
    "Sale", "sale", {"amount": "float", "product": "string", "storeid": "long"}
)
SALE_AND_STORE = RecordType(
    "SaleAndStore",
    "enriched_sale",
    {
        "amount": "float",
        "product": "string",
        "storeaddress": "string",
        "storecity": "string",
    },
)
COUPON = RecordType(
    "Coupon",
    "coupon",
    {"timestamp_ms": "long", "productid": "string", "discount": "float"},
)
PURCHASE = RecordType(
    "Purchase",
    "purchase",
    {
        "timestamp_ms": "long",
        "productid": "string",
        "productdescription": "string",
        "amount": "float",
    },
)
SONG = RecordType(
    "Song",
    "song",
    {
        "title": "string",
        "duration": "int",
        "artist": "string",
        "album": "string",
        "genre": "string",
    },
)

INPUT_TYPES = (CLIENT, SALE, COUPON, PURCHASE, SONG)

# Maps field names commonly used by producers to their canonical names.
FIELD_ALIASES = {"name": "clientname", "timestamp": "timestamp_ms"}

STORES_SCHEMA = _struct(storeid="long", storeaddress="string", storecity="string")
STORE_UPDATES_SCHEMA = _struct(
    seq="long",
    storeid="long",
    record_time="timestamp",
    storeaddress="string",
    storecity="string",
)
ARCHIVE_SCHEMA = _struct(
    seq="long",
    topic="string",
    record_key="string",
    record_time="timestamp",
    payload="bytes",
)
REGISTRY_SCHEMA = _struct(
    schema_id="long", record_name="string", schema_version="int", schema_json="string"
)
