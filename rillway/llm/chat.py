"""Normalize conversations from mixed JSON layouts and format them as training text.

The paths of a record's nested fields are hashed into a fingerprint, which selects the layout used
to extract its turns. Layouts are declarative: to support another source, add a ``Layout``.
Normalization and formatting are row-level Spark SQL expressions and do not shuffle. A table with
one row per turn is aggregated first, splitting any conversation that would overload a task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    lit,
    map_entries,
    map_from_arrays,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    url_decode,
    url_encode,
    when,
    xxhash64,
    zip_with,
)

from rillway.operators.skew import RangeSplits

# Special tokens of the ChatML template.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_MAX_PATH_DEPTH = 6
_TURNS_PER_CHUNK = 512
_MAX_TURN_INDEX = 2**63 - 1


@dataclass(frozen=True)
class Turn:
    """A turn with a fixed role. Its text is the values of ``fields``, joined by blank lines.

    An ``optional`` turn is omitted when it has no text.
    """

    role: str
    fields: Sequence[str]
    optional: bool = False

    def paths(self) -> tuple[Sequence[str], Sequence[str]]:
        """Return the required and optional field paths."""
        return (
            ((), self.fields) if self.optional else (self.fields[:1], self.fields[1:])
        )

    def turns(self, record: Column) -> Column:
        texts = [nullif(_text_at(record, path), lit("")) for path in self.fields]
        turns = F.array(_turn_struct(lit(self.role), concat_ws("\n\n", *texts)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """One turn per element of an array. Roles that ``role_names`` does not list stay unchanged."""

    array: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> tuple[Sequence[str], Sequence[str]]:
        return (f"{self.array}[].{self.role}", f"{self.array}[].{self.text}"), ()

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _text_at(message, self.role)
            role_cases = [
                when(role == old, new) for old, new in self.role_names.items()
            ]
            return _turn_struct(
                coalesce(*role_cases, role), _text_at(message, self.text)
            )

        return transform(_elements_at(record, self.array), to_turn)


@dataclass(frozen=True)
class Layout:
    """A mapping from a record schema to turns. In a path, ``[]`` denotes an array's elements."""

    name: str
    parts: Sequence[Turn | Messages]

    def path_sets(self) -> Iterator[tuple[str, ...]]:
        """Yield this layout's sorted field paths for each combination of optional fields."""
        required = [path for part in self.parts for path in part.paths()[0]]
        optional = [path for part in self.parts for path in part.paths()[1]]
        for count in range(len(optional) + 1):
            for subset in combinations(optional, count):
                yield tuple(sorted([*required, *subset]))


# The field names and role names of common public fine-tuning formats.
_SYSTEM_TURN = Turn("system", ["system"], optional=True)
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}
LAYOUTS = (
    Layout("messages", [_SYSTEM_TURN, Messages("messages", "role", "content")]),
    Layout(
        "message_parts", [_SYSTEM_TURN, Messages("messages", "role", "content[].text")]
    ),
    Layout(
        "speakers",
        [_SYSTEM_TURN, Messages("conversations", "from", "value", _ROLE_ALIASES)],
    ),
    Layout(
        "completion",
        [_SYSTEM_TURN, Turn("user", ["prompt"]), Turn("assistant", ["completion"])],
    ),
    Layout(
        "response",
        [_SYSTEM_TURN, Turn("user", ["prompt"]), Turn("assistant", ["response"])],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM_TURN,
            Turn("user", ["instruction", "input"]),
            Turn("assistant", ["output"]),
        ],
    ),
)


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into canonical turn arrays.

    Returns ``conv_id``, ``part`` and ``turns``. Each conversation is one row with a null ``part``,
    unless it exceeds one task's share of all turns. Such hot keys are range-split by turn number
    into ascending parts, whose formatted texts concatenate to that of the whole conversation.

    Null turn numbers sort last, ties are broken by role and text, and duplicates are preserved. A
    null role or text becomes an empty string, and rows with a null ID form one conversation. Texts
    are not truncated, other columns are ignored, and empty input returns no rows.
    """
    turns_df = df.select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_MAX_TURN_INDEX)).alias("place"),
        _turn_struct(col("role"), col("text")).alias("said"),
    )
    sorted_turns = sort_array(collect_list(struct("place", "said")))
    splits = RangeSplits.measure(turns_df, ["conv_id"], ["place"])
    part = when(splits.is_hot(), col("slice"))
    split_df = splits.number(turns_df, "slice").withColumn("part", part)
    return split_df.groupBy("conv_id", "part").agg(sorted_turns["said"].alias("turns"))


def normalize_turns(
    records: DataFrame, record_col: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add the ``layout`` and ``turns`` (structs of role and text) of the JSON in ``record_col``.

    Fields that no layout uses are excluded from the fingerprint. A record that is null, is invalid
    JSON, has no turns, or matches no layout exactly is kept with both columns null. A null role or
    text becomes an empty string. Texts are not truncated, but the JSON parser is limited to 20
    million characters. Duplicates are preserved, and empty input returns no rows. Existing
    ``layout`` and ``turns`` columns are replaced; other columns pass through.
    """
    layout_names = _layouts_by_paths(layouts)
    known_paths = lit(sorted({path for paths in layout_names for path in paths}))
    layout_by_fingerprint = map_from_arrays(
        F.array(*(_fingerprint(lit(list(paths))) for paths in layout_names)),
        lit([*layout_names.values()]),
    )
    parsed = col("parsed")
    fingerprint = _fingerprint(array_intersect(field_paths(parsed), known_paths))
    layout_cases = [
        when(
            col("layout") == layout.name,
            concat(*(part.turns(parsed) for part in layout.parts)),
        )
        for layout in layouts
    ]
    return (
        records.drop("layout", "turns")
        .select(
            struct("*").alias("row"),
            try_parse_json(records[record_col]).alias("parsed"),
        )
        .withColumn("layout", try_element_at(layout_by_fingerprint, fingerprint))
        .select("row.*", "layout", coalesce(*layout_cases).alias("turns"))
    )


def layout_report(
    records: DataFrame, record_col: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Count ``records`` per set of ``paths``. A null ``layout`` marks an unsupported schema."""
    normalized_df = normalize_turns(
        records.select(records[record_col].alias("record")), layouts=layouts
    )
    paths_df = normalized_df.select(
        field_paths(try_parse_json("record")).alias("paths"), "layout"
    )
    return paths_df.groupBy("paths", "layout").agg(F.count("*").alias("records"))


def field_paths(record: Column) -> Column:
    """Return the sorted, distinct paths to the values in a variant, up to six levels deep."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = map_entries(try_variant_get(value, "$", "map<string, variant>"))
        elements = try_variant_get(value, "$", "array<variant>")
        return coalesce(
            transform(
                fields, lambda x: make_node(concat_ws(".", path, x["key"]), x["value"])
            ),
            transform(elements, lambda x: make_node(concat_ws("", path, lit("[]")), x)),
            F.array(make_node(path, lit(None).cast("variant"))),
        )

    nodes = F.array(make_node(lit(None).cast("string"), record))
    for _ in range(_MAX_PATH_DEPTH):
        nodes = flatten(transform(nodes, expand_node))
    return sort_array(array_compact(array_distinct(nodes["path"])))


def format_chat(conversations: DataFrame, learn_turn_end: bool = False) -> DataFrame:
    """Render ``turns`` as ChatML in ``formatted``, and add the loss mask as ``loss_spans``.

    A span is the zero-based ``start`` and ``length``, in UTF-8 bytes, of one assistant text; with
    ``learn_turn_end`` it includes the end token. Texts and roles are escaped to prevent special
    token injection, and the turns round-trip exactly through ``parse_chat``.

    A null array produces nulls, an empty array an empty string, and an empty assistant text an
    empty span. Rows are formatted independently, without truncation. Existing ``formatted`` and
    ``loss_spans`` columns are replaced.
    """

    def render_turn(turn: Column) -> Column:
        role = url_encode(coalesce(turn["role"], lit("")))
        return struct(
            concat(lit(TURN_START), role, lit("\n")).alias("head"),
            escape(coalesce(turn["text"], lit(""))).alias("body"),
            (turn["role"] == "assistant").alias("is_learnt"),
        )

    def make_state(position: Column, spans: Column) -> Column:
        return struct(position.cast("long").alias("position"), spans.alias("spans"))

    def accumulate_turn(acc: Column, turn: Column) -> Column:
        start = acc["position"] + octet_length(turn["head"])
        length = octet_length(turn["body"])
        span_length = length + (len(TURN_END) if learn_turn_end else 0)
        span = struct(start.alias("start"), span_length.cast("long").alias("length"))
        spans = when(turn["is_learnt"], array_append(acc["spans"], span))
        return make_state(start + length + len(suffix), spans.otherwise(acc["spans"]))

    def accumulate_chunk(acc: Column, chunk_start: Column) -> Column:
        """Collect spans per chunk to keep arrays short, since each append copies the array."""
        return aggregate(
            F.slice("rendered", chunk_start, _TURNS_PER_CHUNK),
            make_state(acc["position"], empty_spans),
            accumulate_turn,
            lambda chunk: make_state(
                chunk["position"], concat(acc["spans"], chunk["spans"])
            ),
        )

    suffix = f"{TURN_END}\n"
    texts = transform(
        "rendered", lambda turn: concat(turn["head"], turn["body"], lit(suffix))
    )
    empty_spans = F.array().cast("array<struct<start: long, length: long>>")
    initial_state = make_state(lit(0), empty_spans)
    chunk_starts = expr(f"sequence(1, greatest(size(rendered), 1), {_TURNS_PER_CHUNK})")
    return (
        conversations.drop("formatted", "loss_spans")
        .select(
            struct("*").alias("row"), transform("turns", render_turn).alias("rendered")
        )
        .select(
            "row",
            array_join(texts, "").alias("formatted"),
            aggregate(chunk_starts, initial_state, accumulate_chunk)["spans"].alias(
                "loss_spans"
            ),
        )
        .select("row.*", "formatted", "loss_spans")
    )


def parse_chat(formatted: Column) -> Column:
    """Parse ChatML text back into turns."""
    pattern = lit(f"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n")
    roles, bodies = (regexp_extract_all(formatted, pattern, group) for group in (1, 2))
    return zip_with(
        roles, bodies, lambda role, body: _turn_struct(url_decode(role), unescape(body))
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""

    def extract_spans(content: Column) -> Column:
        segments = transform(
            loss_spans, lambda span: content.substr(span.start + 1, span.length)
        )
        return transform(segments, lambda segment: unescape(segment.cast("string")))

    # Byte offsets resolve in constant time, and the array makes Spark cast the text only once.
    return transform(F.array(formatted.cast("binary")), extract_spans)[0]


def escape(text: Column) -> Column:
    """Insert a backslash into every ``<|``, including those that are already escaped."""
    return regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(?=\\*\|)", "<")


def _layouts_by_paths(layouts: Sequence[Layout]) -> dict[tuple[str, ...], str]:
    layout_names: dict[tuple[str, ...], str] = {}
    for layout in layouts:
        for paths in layout.path_sets():
            if layout_names.setdefault(paths, layout.name) != layout.name:
                raise ValueError(
                    f"layouts {layout_names[paths]} and {layout.name} have the same paths"
                )
    return layout_names


def _fingerprint(paths: Column) -> Column:
    return xxhash64(array_join(sort_array(paths), "\n"))


def _turn_struct(role: Column, text: Column) -> Column:
    empty = lit("")
    return struct(
        coalesce(role, empty).alias("role"), coalesce(text, empty).alias("text")
    )


def _elements_at(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


def _text_at(value: Column, path: str) -> Column:
    """Extract the text at ``path``, concatenating element texts if it traverses an array."""
    array_path, separator, subpath = path.partition("[].")
    if not separator:
        return try_variant_get(value, f"$.{path}", "string")
    return array_join(
        transform(_elements_at(value, array_path), lambda x: _text_at(x, subpath)), ""
    )
