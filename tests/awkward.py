"""A small edge-case dataset. All values, including the corrupt bytes, are synthetic.

It covers hot keys, heavily duplicated records, timestamps on window boundaries and at range limits,
out-of-order events, nulls, special floats, and text that differs only in case or Unicode form.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rillway.functions.clock import DAY_MS, HOUR_MS, MAX_EPOCH_MS, MINUTE_MS
from rillway.records import CLIENT, COUPON, PURCHASE, SALE, SALE_AND_STORE, SONG
from rillway.sources.tables import TABLE_SCHEMAS
from tests import plain_avro

# 2025-03-17 00:00 UTC
MIDPOINT_MS = 1_742_169_600_000

REGISTRY = {
    1: ("Client", CLIENT.fields),
    2: ("Sale", {**SALE.fields, "storeid": "int"}),
    3: ("SaleAndStore", SALE_AND_STORE.fields),
    4: ("Coupon", COUPON.fields),
    5: ("Purchase", PURCHASE.fields),
    6: ("Song", SONG.fields),
    -7: ("Client", {"note": ["null", "string"], **CLIENT.fields, "score": "double"}),
    42: ("Sale", {"channel": "string", **dict(reversed(SALE.fields.items()))}),
    130: ("Coupon", {**COUPON.fields, "featured": "boolean"}),
    70_000: ("Purchase", {"channel": "string", **PURCHASE.fields, "age": "int"}),
    262: ("Song", {**dict(reversed(SONG.fields.items())), "amount": "float"}),
    300: ("Sale", {"amount": "float", "product": "string"}),
    301: ("Song", {**SONG.fields, "duration": "long"}),
}

_TEXTS = [
    "",
    " ",
    "\u00e9",
    "e\u0301",
    "É",
    "Ａ\u00a0b",
    "a \tB ",
    '🎵"\n',
    "ΟΔΟΣ",
    "İ",
]
_FLOATS = [
    0.0,
    -0.0,
    math.nan,
    math.inf,
    -math.inf,
    1e-42,
    -5.0,
    100.0,
    120.0,
    500.0,
    10.99,
    15.0,
]
_WINDOW_EDGES = [
    0,
    1,
    60_000,
    299_999,
    300_000,
    300_001,
    600_000,
    600_001,
    899_999,
    900_000,
]
_INVALID_TIMESTAMPS = [
    0,
    1,
    -1,
    -(2**63),
    2**63 - 1,
    2**63 - 300_001,
    MAX_EPOCH_MS,
    MAX_EPOCH_MS + 1,
]
_DELAYS = [
    10 * MINUTE_MS,
    HOUR_MS,
    DAY_MS - 1,
    DAY_MS,
    DAY_MS + 1,
    3 * DAY_MS,
    5 * DAY_MS,
]

Row = dict[str, object]


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Row]]) -> str:
    """Write all tables as Parquet. Omitted tables are empty; timestamps are epoch microseconds."""
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[Row]]:
    generator = _RecordGenerator(seed)
    return {
        "client_events": generator.log(generator.client, 300),
        "sale_events": generator.log(generator.sale, 400),
        "coupon_events": generator.log(generator.coupon, 200),
        "purchase_events": generator.log(generator.purchase, 500),
        "song_events": generator.log(generator.song, 700),
        "stores": [{"storeid": storeid, **generator.store()} for storeid in range(12)],
        "store_updates": generator.numbered(
            [generator.store_update() for _ in range(30)]
        ),
        "topic_archive": generator.archive(120),
        "record_schemas": [
            {
                "schema_id": schema_id,
                "record_name": name,
                "schema_version": 1 if 1 <= schema_id <= 6 else 2,
                "schema_json": plain_avro.schema_json(name, fields),
            }
            for schema_id, (name, fields) in REGISTRY.items()
        ],
    }


class _RecordGenerator(random.Random):
    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def text(self, prefix: str, cardinality: int) -> str:
        if self.chance(0.15):
            return self.choice(_TEXTS)
        return f"{prefix}{0 if self.chance(0.3) else self.randrange(cardinality)}"

    def number(self, high: float) -> float:
        return self.choice(_FLOATS) if self.chance(0.3) else self.uniform(0, high)

    def moment_ms(self) -> int:
        base_ms = MIDPOINT_MS + self.choice([-9, -1, 0, 1, 3, 7, 8]) * DAY_MS
        base_ms += self.choice([0, 0, 1, 2, 36]) * 30 * MINUTE_MS
        base_ms = 0 if self.chance(0.04) else base_ms
        return base_ms + self.choice([-1, 1]) * self.choice(_WINDOW_EDGES)

    def envelope(self, sent_ms: int | None = None) -> Row:
        sent_ms = self.moment_ms() if sent_ms is None else sent_ms
        return {
            "record_key": None if self.chance(0.1) else self.text("user", 25),
            "record_time": sent_ms * 1_000 + self.choice([0, 0, 0, 1, 999]),
        }

    def timed(self) -> Row:
        event_ms = self.moment_ms()
        delay_ms = (
            self.choice([-1, 1]) * self.choice(_DELAYS) if self.chance(0.3) else 0
        )
        return {
            **self.envelope(event_ms + delay_ms),
            "timestamp_ms": (
                self.choice(_INVALID_TIMESTAMPS) if self.chance(0.1) else event_ms
            ),
            "productid": self.text("product", 5),
        }

    def client(self) -> Row:
        age = self.choice([-11, -1, 0, 9, 10, 35, 39, 40, 999, 2**31 - 1])
        payload = {
            "clientname": self.text("name", 9),
            "age": age,
            "vip": self.chance(0.6),
        }
        return {**self.envelope(), **payload}

    def sale(self) -> Row:
        payload = {"amount": self.number(900), "product": self.text("thing", 9)}
        return {**self.envelope(), **payload, "storeid": self.randrange(-1, 20)}

    def coupon(self) -> Row:
        return {**self.timed(), "discount": self.number(60)}

    def purchase(self) -> Row:
        description = "long " * 5_000 if self.chance(0.01) else self.text("thing", 9)
        return {
            **self.timed(),
            "productdescription": description,
            "amount": self.number(900),
        }

    def song(self) -> Row:
        return {
            **self.envelope(),
            "title": self.text("title", 12),
            "duration": self.choice([-1, 0, 29, 30, 200, 201, 2**31 - 1]),
            "artist": self.text("artist", 60),
            "album": self.text("album", 6),
            "genre": self.text("genre", 3),
        }

    def store(self) -> Row:
        return {
            "storeaddress": None if self.chance(0.35) else self.text("street", 50),
            "storecity": None if self.chance(0.35) else self.text("city", 4),
        }

    def store_update(self) -> Row:
        sent_us = (MIDPOINT_MS + self.choice([-1, 0, 3]) * DAY_MS) * 1_000
        return {
            "storeid": self.randrange(6, 18),
            "record_time": sent_us,
            **self.store(),
        }

    def log(self, record_factory: Callable[[], Row], size: int) -> list[Row]:
        rows = [record_factory() for _ in range(size)]
        for row in rows[1:]:
            is_tombstone = self.chance(0.03)
            for field in list(row)[2:]:
                row[field] = None if is_tombstone or self.chance(0.04) else row[field]
        duplicates = self.choices(rows, k=size // 10) + [rows[0]] * (size // 2)
        return self.numbered(rows + duplicates)

    def numbered(self, rows: Sequence[Row]) -> list[Row]:
        seq_numbers = self.sample(range(-(10**6), 10**12), len(rows))
        return [{**row, "seq": seq} for row, seq in zip(rows, seq_numbers)]

    def archive(self, size: int) -> list[Row]:
        factories = [self.client, self.sale, self.coupon, self.purchase, self.song]
        factory_by_topic = {factory.__name__: factory for factory in factories}
        rows = [
            {
                **record,
                "seq": seq,
                "topic": topic,
                "payload": self.payload(topic, record),
            }
            for topic, factory in factory_by_topic.items()
            for seq in range(size)
            for record in [factory()]
        ]
        rows += [{**row, "topic": "Client"} for row in rows[:5]]
        rows += self.choices(rows, k=size) + [rows[0], rows[size]] * size
        self.shuffle(rows)
        return rows

    def payload(self, topic: str, record: Row) -> bytes | None:
        schema_id = self.choice(
            [n for n, (name, _) in REGISTRY.items() if name.lower() == topic]
        )
        defaults = {
            "score": 0.5,
            "channel": "web",
            "featured": True,
            "age": 1,
            "amount": 1.0,
        }
        values = {"note": self.choice([None, "é"]), **defaults, **record}
        encoded = plain_avro.encode(schema_id, REGISTRY[schema_id][1], values)
        offset = self.randrange(len(encoded))
        corrupt_payloads = [
            None,
            b"",
            b'{"plain": "json"}',
            encoded[:offset],
            encoded + b"\xff\x00",
            encoded[:offset] + self.randbytes(1) + encoded[offset + 1 :],
            encoded[:offset] + b"\xff" * 12,
            b"\x00\xff\xff\xff\xfe" + encoded[5:],
        ]
        return self.choice(corrupt_payloads) if self.chance(0.3) else encoded
