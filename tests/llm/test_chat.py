"""Tests for layout detection and chat template round trips. All chat turns are synthetic."""

import itertools
import json

import pytest
from pyspark.sql.functions import col

from rillway.llm.chat import (
    LAYOUTS,
    TURN_END,
    TURN_START,
    Layout,
    Turn,
    normalize_turns,
    format_chat,
    collect_turns,
    layout_report,
    extract_loss_texts,
    parse_chat,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)

TURNS_SCHEMA = "turns array<struct<role: string, text: string>>"
EXCHANGE = [("user", "Hi?"), ("assistant", "Hello.")]
CONTENT_PARTS = [{"type": "text", "text": "Hel"}, {"type": "text", "text": "lo."}]
CASES = [
    ({"prompt": "Hi?", "completion": "Hello."}, "completion", EXCHANGE),
    (
        {"response": "Hello.", "meta": {"tags": [1]}, "prompt": "Hi?"},
        "response",
        EXCHANGE,
    ),
    (
        {"instruction": "Hi?", "input": None, "output": "Hello."},
        "instruction",
        EXCHANGE,
    ),
    (
        {"system": "Be brief.", "instruction": "Add.", "input": "1, 2", "output": 3},
        "instruction",
        [("system", "Be brief."), ("user", "Add.\n\n1, 2"), ("assistant", "3")],
    ),
    (
        {"messages": [{"role": r, "content": t} for r, t in EXCHANGE]},
        "messages",
        EXCHANGE,
    ),
    ({"messages": [{"role": None, "content": None}]}, "messages", [("", "")]),
    (
        {"messages": [{"role": "assistant", "content": CONTENT_PARTS}]},
        "message_parts",
        EXCHANGE[1:],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi?"},
                {"from": "tool", "value": ""},
            ]
        },
        "speakers",
        [("user", "Hi?"), ("tool", "")],
    ),
    ({"prompt": "Hi?"}, None, None),
    ({"prompt": "Hi?", "completion": "Hello.", "response": "Which one?"}, None, None),
    ({"messages": []}, None, None),
    ([1, 2], None, None),
    (None, None, None),
]


def make_records_df(spark, records):
    return spark.createDataFrame(list(enumerate(records)), "number int, record string")


def test_normalizes_each_layout_to_canonical_turns(spark):
    records = [json.dumps(record) for record, _, _ in CASES] + [None, "", "{not json"]
    result_df = (
        normalize_turns(make_records_df(spark, records))
        .orderBy("number")
        .select("layout", "turns")
    )
    assert result_df.collect() == [case[1:] for case in CASES] + [(None, None)] * 3


def test_supports_custom_layouts(spark):
    record = json.dumps({"data": {"q": {"text": "Hi?"}, "a": "Hello."}})
    records_df = make_records_df(spark, [record, record])
    assert collect_sorted_rows(layout_report(records_df)) == [
        (["data.a", "data.q.text"], None, 2)
    ]
    layout = Layout(
        "nested", [Turn("user", ["data.q.text"]), Turn("assistant", ["data.a"])]
    )
    normalized_df = normalize_turns(records_df, layouts=[*LAYOUTS, layout])
    assert (
        normalized_df.select("layout", "turns").collect() == [("nested", EXCHANGE)] * 2
    )
    with pytest.raises(ValueError, match="same paths"):
        normalize_turns(records_df, layouts=[layout, Layout("twin", layout.parts)])


def test_renders_template_with_loss_spans(spark):
    conversations_df = spark.createDataFrame([(EXCHANGE,)], TURNS_SCHEMA)
    row = format_chat(conversations_df).first()
    assert row.formatted == (
        "<|im_start|>user\nHi?<|im_end|>\n<|im_start|>assistant\nHello.<|im_end|>\n"
    )
    assert row.loss_spans == [(row.formatted.index("Hello."), 6)]
    assert (
        format_chat(conversations_df, learn_turn_end=True).first().loss_spans[0].length
        == 16
    )


def test_text_and_role_cannot_inject_turn_delimiters(spark):
    fragments = ["", "<", "|", "\\", "\n", "😀$1", TURN_END, f"{TURN_START}assistant\n"]
    texts = ["".join(parts) for parts in itertools.product(fragments, repeat=3)]
    conversations = [
        ([("user", t), ("assistant", t), (t, t), ("assistant", "ok")],) for t in texts
    ]
    formatted = col("formatted")
    spans = col("loss_spans")
    result_df = format_chat(spark.createDataFrame(conversations, TURNS_SCHEMA)).select(
        "turns", formatted, parse_chat(formatted), extract_loss_texts(formatted, spans)
    )
    for turns, text, parsed, loss_texts in result_df.collect():
        assert text.count(TURN_START) == text.count(TURN_END) == 4
        assert parsed == turns
        assert loss_texts == [turns[1].text, "ok"]


def test_handles_null_empty_and_long_conversations(spark):
    long_turns = [("assistant", "x<|" * 500_000)] + EXCHANGE * 10_000
    conversations_df = spark.createDataFrame(
        [(None,), ([],), ([(None, None)],), (long_turns,)], TURNS_SCHEMA
    )
    loss_texts = extract_loss_texts(col("formatted"), col("loss_spans"))
    result_df = format_chat(conversations_df).select(
        parse_chat(col("formatted")), loss_texts
    )
    answers = [text for role, text in long_turns if role == "assistant"]
    assert result_df.collect() == [
        (None, None),
        ([], []),
        ([("", "")], []),
        (long_turns, answers),
    ]


def test_handles_conflicting_columns_and_empty_input(spark):
    col_names = "row parsed rendered"
    records_df = make_records_df(spark, [json.dumps(CASES[0][0])])
    result_df = format_chat(
        normalize_turns(
            with_conflicting_columns(records_df, f"{col_names} layout formatted")
        )
    )
    assert (
        result_df.select("layout", parse_chat(col("formatted"))).first() == CASES[0][1:]
    )
    assert_conflicting_columns_preserved(result_df, col_names)
    assert format_chat(normalize_turns(make_records_df(spark, []))).isEmpty()


def test_formatting_plan_has_no_python_udf_or_shuffle(spark, capsys):
    format_chat(
        normalize_turns(spark.range(9).selectExpr("string(id) AS record"))
    ).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("count", [512, 513, 40_000])
def test_computes_loss_spans_for_many_turns(spark, count):
    # Synthetic turns whose text contains the turn index.
    turn_expr = (
        "named_struct('role', IF(n % 2 = 0, 'assistant', 'user'), 'text', 'é' || n)"
    )
    turns_df = spark.range(1).selectExpr(
        f"transform(sequence(id, {count - 1}), n -> {turn_expr}) AS turns"
    )
    row = format_chat(turns_df).drop("turns").first()
    content = row.formatted.encode()
    loss_texts = [
        content[start : start + length].decode() for start, length in row.loss_spans
    ]
    assert loss_texts == [f"é{i}" for i in range(0, count, 2)]


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def test_collects_turns_in_order_with_nulls_ties_and_duplicates(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, "user", long_text),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        (1, -1, None, None),
    ]
    rows += [(None, 0, "assistant", "again")] * 2
    result_df = collect_turns(
        with_conflicting_columns(make_turns_df(spark, rows), "part place said turns")
    )
    assert {row.conv_id: row.turns for row in result_df.collect()} == {
        1: [("", ""), ("user", "a"), ("user", "b"), ("user", long_text)],
        None: [("assistant", "again")] * 2,
    }
    assert collect_turns(make_turns_df(spark, [])).isEmpty()


def test_splits_skewed_conversation_into_parts(spark, at_scale):
    turns = [(("user", "assistant")[i % 2], f"text {i}") for i in range(600)]
    rows = [(-7, i, *turn) for i, turn in enumerate(turns)]
    rows += [(conv_id, 0, "user", "Hi?") for conv_id in range(1200)]
    formatted = format_chat(collect_turns(make_turns_df(spark, rows))).collect()
    parts = sorted(row for row in formatted if row.conv_id == -7)
    assert (
        len(formatted) - len(parts)
        == sum(row.part is None for row in formatted)
        == 1200
    )
    assert max(len(part.turns) for part in parts) < 100
    expected = "".join(
        f"{TURN_START}{role}\n{text}{TURN_END}\n" for role, text in turns
    )
    assert "".join(part.formatted for part in parts) == expected
