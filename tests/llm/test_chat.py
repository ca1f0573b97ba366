"""Tests for chat layouts and templating. All turns are synthetic, including those that imitate special tokens."""

import json
import random
from hashlib import sha256

from pyspark.sql.functions import col, lit

from tests.llm.corpus import collect_by_id, random_text, table
from tillstar.llm.chat_layouts import LAYOUTS, Turn, normalise_turns, layout_catalogue
from tillstar.llm.chat_template import (
    TURN_END,
    TURN_START,
    audit,
    format_turns,
    parse_turns,
    extract_loss_text,
)
from tillstar.operators.relational import create_literal_table

SAMPLE_TURNS = [("user", "Hi"), ("assistant", "Hello")]
TURNS_SCHEMA = "conv_id long, part long, turns array<struct<role string, text string>>"


def records(spark, values: list):
    texts = [
        json.dumps(value) if isinstance(value, dict) else value for value in values
    ]
    return table(spark, list(enumerate(texts)), "conv_id long, record string")


def test_all_layouts_normalise_to_same_turns(spark):
    payloads = {
        "messages": {
            "id": 1,
            "messages": [
                {"role": role, "content": text} for role, text in SAMPLE_TURNS
            ],
        },
        "conversations": {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        "dialogue": {
            "dialogue": {
                "turns": [
                    {"author": {"role": role}, "text": text}
                    for role, text in SAMPLE_TURNS
                ]
            }
        },
        "instruction": {"instruction": "Hi", "input": "", "output": "Hello"},
        "instruction_with_context": {
            "instruction": "Hi",
            "response": "Hello",
            "system": None,
        },
        "completion": {"prompt": "Hi", "completion": "Hello", "meta": {"tags": [1, 2]}},
        "question": {"answer": "Hello", "question": "Hi"},
    }
    normalised = collect_by_id(normalise_turns(records(spark, list(payloads.values()))))
    assert (
        [normalised[n].layout for n in range(len(payloads))]
        == list(payloads)
        == list(LAYOUTS)
    )
    assert all(row.turns == SAMPLE_TURNS for row in normalised.values())


def test_handles_optional_null_and_non_string_fields(spark):
    payloads = [
        {"system": "Be brief", "instruction": "Add", "input": "1 2", "output": 3},
        {"messages": [{"role": None, "content": None}, {"content": "x"}]},
    ]
    normalised = collect_by_id(normalise_turns(records(spark, payloads)))
    assert normalised[0].turns == [
        ("system", "Be brief"),
        ("user", "Add\n\n1 2"),
        ("assistant", "3"),
    ]
    assert normalised[1].turns == [("", ""), ("", "x")]


def test_fingerprint_depends_on_json_paths_not_values(spark):
    payloads = [
        {"a": [{"b": 1}], "c": "x"},
        {"c": None, "a": [{"b": "y"}, {"b": 2}]},
        {"a": {"b": 1}, "c": "x"},
    ]
    catalogue_df = layout_catalogue(records(spark, payloads)).select(
        "paths", "records", "layout"
    )
    assert sorted(catalogue_df.collect()) == [
        (["a.b", "c"], 1, None),
        (["a[].b", "c"], 2, None),
    ]
    custom_layouts = {"mine": [Turn("user", ["c"]), Turn("assistant", ["a.b"])]}
    normalised = collect_by_id(
        normalise_turns(records(spark, payloads), custom_layouts)
    )
    assert (
        normalised[0].fingerprint
        == normalised[1].fingerprint
        != normalised[2].fingerprint
    )
    assert [normalised[n].turns for n in range(3)] == [
        None,
        None,
        [("user", "x"), ("assistant", "1")],
    ]


def test_invalid_records_preserve_rows_and_extra_columns(spark):
    invalid_df = records(
        spark,
        [None, "", "{cut", "[1]", "7", "[" * 5000, {"messages": []}, {"other": 1}],
    )
    duplicated_df = invalid_df.union(invalid_df).withColumns(
        {name: lit("own") for name in ("row", "layout", "formatted")}
    )
    result_df = format_turns(normalise_turns(duplicated_df)).select(
        "row", "layout", "turns", "formatted", "loss_spans"
    )
    assert result_df.collect() == [("own", None, None, None, None)] * 16
    assert (
        audit(
            format_turns(normalise_turns(records(spark, []).withColumn("part", lit(0))))
        ).count()
        == 0
    )


def test_template_produces_expected_text_and_loss_spans(spark):
    row = format_turns(
        create_literal_table(
            spark, [(1, 0, [("user", "a\\b <|x"), ("assistant", "😀k")])], TURNS_SCHEMA
        )
    ).first()
    assert (
        row.formatted
        == "<|im_start|>user\na\\b <\\|x<|im_end|>\n<|im_start|>assistant\n😀k<|im_end|>\n"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == ["😀k"]


def test_format_and_parse_round_trip_arbitrary_turns(spark):
    rng = random.Random(0)

    def generate_fuzz_text() -> str:
        fragments = [*"<<||\\\\\n\r$+% é", TURN_START, TURN_END, "assistant"]
        return "".join(rng.choices(fragments, k=rng.randint(0, 9)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", generate_fuzz_text()]),
                generate_fuzz_text(),
            )
            for _ in range(n % 5)
        ]
        for n in range(600)
    ]
    chats.append(
        [("assistant", random_text(1, 200_000)), ("user", "<" + "\\" * 50_000 + "|")]
    )
    formatted_df = format_turns(
        create_literal_table(
            spark, [(n, 0, turns) for n, turns in enumerate(chats)], TURNS_SCHEMA
        )
    )
    text = col("formatted")
    parsed_df = formatted_df.select(
        "conv_id", parse_turns(text), extract_loss_text(text, col("loss_spans")), text
    )
    for n, row in collect_by_id(parsed_df).items():
        assert row[1:3] == (
            chats[n],
            "".join(text for role, text in chats[n] if role == "assistant"),
        )
        assert row.formatted.count("<|") == 2 * len(chats[n])


def test_audit_is_independent_of_conversation_chunking(spark):
    turns = [(role, f"{text} {n}é") for n in range(30) for role, text in SAMPLE_TURNS]
    rows = [
        (1, 0, turns),
        *((None, n, turns[n : n + 7]) for n in reversed(range(0, 60, 7))),
        (1, 1, None),
    ]
    audited = collect_by_id(
        audit(
            format_turns(create_literal_table(spark, rows, TURNS_SCHEMA).repartition(4))
        )
    )
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for _, text in turns[1::2])
    transcript_hash, loss_text_hash = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    assert audited[1][1:5] == (60, transcript_hash, len(loss_text), loss_text_hash)
    assert audited[1][1:] == audited[None][1:]
