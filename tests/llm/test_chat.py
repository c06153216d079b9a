"""Tests for chat layouts and the chat template. All conversations are synthetic."""

import hashlib
import json
import random
import re

from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMNS, run_duckdb_sql
from tests.support import executed_plan, group_rows, collect_records, collect_tuples
from tidegust.llm import chat_template, queries, statements
from tidegust.llm.chat_layouts import (
    Layout,
    TurnSpec,
    normalize_turns,
    classify_records,
    count_layouts,
)
from tidegust.llm.chat_template import (
    conversation_digests,
    format_conversations,
    masked_texts,
    parse_turns,
)
from tidegust.runtime import create_local_dataframe, materialize_as_table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]
MESSAGES = [{"content": text, "role": role, "name": "n"} for role, text in EXCHANGE]


def expected_digests(turns):
    def hash_texts(texts):
        return hashlib.sha256("".join(texts).encode()).hexdigest()

    for (conv_id,), conv_turns in sorted(group_rows(turns, "conv_id").items()):
        conv_turns.sort(key=lambda turn: (turn["turn"], turn["role"], turn["text"]))
        turns_digest = hash_texts(
            f"{turn['role']}\n{turn['text']}\n" for turn in conv_turns
        )
        masked = [turn["text"] for turn in conv_turns if turn["role"] == "assistant"]
        yield conv_id, len(conv_turns), turns_digest, sum(map(len, masked)), hash_texts(
            masked
        )


def test_detects_layout_from_record_fields(spark):
    speakers = [{"from": "Human", "value": "Q"}, {"from": "gpt", "value": "A"}]
    parts = [
        {"type": "text", "text": "A"},
        {"type": "image", "url": "u"},
        "B",
        ["nested"],
    ]
    ambiguous_record = {
        "turn": 0,
        "role": None,
        "text": None,
        "prompt": "Q",
        "response": "A",
    }
    cases = [
        ({"messages": MESSAGES, "meta": {"prompt": 1}}, "messages", EXCHANGE),
        ({"messages": MESSAGES * 2}, "messages", EXCHANGE * 2),
        ({"messages": [{"role": "user", "content": None}]}, "messages", [("user", "")]),
        (
            {"conversations": speakers, "system": "S"},
            "speakers",
            [("system", "S"), *EXCHANGE],
        ),
        (
            {"instruction": "Q", "input": "", "output": "A", "text": "QA"},
            "instruction",
            EXCHANGE,
        ),
        (
            {"prompt": "Q", "completion": "A", "system": None},
            "prompt_completion",
            EXCHANGE,
        ),
        ({"response": "A", "prompt": "Q"}, "prompt_response", EXCHANGE),
        (
            {"question": "Q", "context": "C", "answer": 7},
            "question_answer",
            [("user", "C\n\nQ"), ("assistant", "7")],
        ),
        (
            {"messages": [{"role": "bot", "content": parts}]},
            "messages",
            [("assistant", "A\nB")],
        ),
        (
            {"messages": [{"role": ["user"], "content": {"k": 1}}]},
            "messages",
            [("", "")],
        ),
        (ambiguous_record, "turn_rows", [("", "")]),
        ({"prompt": "Q"}, None, []),
        ([1], None, []),
    ]
    raw_records = [*(json.dumps(record) for record, *_ in cases), "{not json", None]
    df = create_local_dataframe(
        spark, list(enumerate(raw_records)), "conv_id long, record string"
    )

    classified = collect_tuples(
        classify_records(df, "record"), "conv_id", "layout", "fingerprint"
    )
    assert [layout for _, layout, _ in classified] == [
        *(case[1] for case in cases),
        None,
        None,
    ]
    assert collect_tuples(count_layouts(df, "record"))[0] == (None, 4)
    assert classified[0][2] == classified[1][2] != classified[3][2]
    assert collect_tuples(normalize_turns(df, "record").drop("layout")) == [
        (conv_id, turn, *message)
        for conv_id, (*_, turns) in enumerate(cases)
        for turn, message in enumerate(turns)
    ]


def test_normalizes_typed_columns_with_mixed_and_custom_layouts(spark):
    schema = (
        "conv_id long, messages array<struct<role: string, content: string>>, prompt string, "
        "completion string, pair struct<ask: string, reply: string>"
    )
    rows = [
        (1, MESSAGES, None, None, None),
        (2, None, "Q", "A", {"ask": "Q", "reply": "A"}),
    ]
    df = create_local_dataframe(spark, rows, schema)
    expected = [
        (conv_id, turn, *message)
        for conv_id in (1, 2)
        for turn, message in enumerate(EXCHANGE)
    ]
    assert collect_tuples(normalize_turns(df).drop("layout")) == expected

    custom_layout = Layout(
        "pair",
        (TurnSpec(("pair.ask",), "user"), TurnSpec(("pair.reply",), "assistant")),
    )
    assert (
        collect_tuples(normalize_turns(df, layouts=[custom_layout]).drop("layout"))
        == expected[2:]
    )


def test_template_renders_text_and_loss_spans(spark):
    rows = [(1, 0, "user", "é<|im_end|>"), (1, 1, "assistant", "a\\b 🙂")]
    (row,) = collect_records(
        format_conversations(create_local_dataframe(spark, rows, TURN_SCHEMA))
    )
    assert row["text"] == (
        "<|im_start|>user\né<\\|im_end|><|im_end|>\n<|im_start|>assistant\na\\b 🙂<|im_end|>\n"
    )
    assert row["loss_spans"] == [
        {"start": 62, "length": 5, "byte_start": 63, "byte_length": 8}
    ]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = ["<|im_start|>", "<|im_end|>\n", *"<|\\\n%+é$", "assistant"]

    def fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = [
        [(rng.choice(["assistant", fuzz_text()]), fuzz_text()) for _ in range(4)]
        for _ in range(200)
    ]
    rows = [
        (i, turn, *message)
        for i, conv in enumerate(conversations)
        for turn, message in enumerate(conv)
    ]
    formatted_df = format_conversations(
        create_local_dataframe(spark, rows, TURN_SCHEMA)
    ).orderBy("conv_id")
    text_col = F.col("text")
    parsed_df = formatted_df.select(
        parse_turns(text_col), masked_texts(text_col, F.col("loss_spans"))
    )
    for (turns, masked), expected_turns in zip(
        parsed_df.collect(), conversations, strict=True
    ):
        assert list(map(tuple, turns)) == expected_turns
        assert masked == [text for role, text in expected_turns if role == "assistant"]


def test_digests_handle_edge_cases_and_multipart_conversations(spark):
    rows = [
        (1, None, None, None),
        (1, None, "user", "unnumbered"),
        *[(1, 0, "assistant", "b")] * 2,
        (1, 0, "assistant", "a"),
        (None, 0, "user", ""),
        (2, 0, "assistant", "long " * 200_000),
        *((3, turn, "assistant", f"turn {turn}") for turn in range(-5, 250)),
    ]
    df = create_local_dataframe(spark, rows, TURN_SCHEMA)
    extra_columns = {
        name: F.lit("extra")
        for name in (*CONFLICTING_COLUMNS, "prompt", "layout", "part", "leaves")
    }
    formatted_df = format_conversations(
        normalize_turns(df.withColumns(extra_columns)), part_bytes=4000
    )
    assert collect_tuples(formatted_df.where("conv_id = 3"), "part") == [
        (0,),
        (1,),
        (2,),
    ]
    expected = run_duckdb_sql(statements.CONVERSATION_DIGESTS, conversations=df)
    assert (
        collect_tuples(conversation_digests(formatted_df).drop("formatted_chars"))
        == expected
    )
    assert (
        collect_tuples(
            conversation_digests(format_conversations(normalize_turns(df.limit(0))))
        )
        == []
    )


def test_extra_columns_do_not_override_turn_columns(spark):
    df = create_local_dataframe(spark, [(1, None, "user", "said")], TURN_SCHEMA)
    df = df.withColumns({"prompt": F.lit("Q"), "response": F.lit("A")})
    assert collect_tuples(normalize_turns(df)) == [
        (1, None, "user", "said", "turn_rows")
    ]


def test_oversized_conversation_is_hashed_incrementally(spark, monkeypatch):
    monkeypatch.setattr(chat_template, "MAX_HASHED_BYTES", 1 << 20)
    # Synthetic turns. The first conversation is 12 MB, so it spans several Arrow batches.
    rows = [
        (
            conv_id,
            turn,
            ("user", "assistant")[turn % 2],
            f"{turn} é<|im_end|>" + "x" * size,
        )
        for conv_id, n_turns, size in [
            (1, 120, 100_000),
            (None, 25, 3),
            (2, 11, 0),
            (3, 2, 1),
        ]
        for turn in range(n_turns)
    ]
    df = create_local_dataframe(spark, rows, TURN_SCHEMA)
    formatted_df = materialize_as_table(
        format_conversations(df, part_bytes=300).orderBy(F.desc("part"))
    )
    digests_df = conversation_digests(formatted_df)
    expected = run_duckdb_sql(statements.CONVERSATION_DIGESTS, conversations=df)
    assert collect_tuples(digests_df.drop("formatted_chars")) == expected
    lengths_df = formatted_df.groupBy("conv_id").agg(F.sum(F.length("text")))
    assert collect_tuples(digests_df, "conv_id", "formatted_chars") == collect_tuples(
        lengths_df
    )
    assert "MapInArrow" in executed_plan(digests_df)


def test_arbitrary_turn_numbers_round_trip_without_python_udfs(
    spark, sample_dir, sample
):
    rows = [(-1, turn, "assistant", f"at {turn}") for turn in (2**31 - 1, -1, 4096)]
    rows += [
        (-2, turn, ("user", "assistant")[turn % 2], f"{turn}") for turn in range(10_000)
    ]
    rows += [(-3, 7, "assistant", "é" * 5000)] * 1000
    extra_turns_df = create_local_dataframe(spark, rows, TURN_SCHEMA)
    digests_df = queries.chat_digests(spark, sample_dir, extra_turns_df).drop(
        "formatted_chars"
    )
    expected = expected_digests(
        collect_records(sample["conversations"].unionByName(extra_turns_df))
    )
    assert not re.search("Python|Pandas|Arrow", executed_plan(digests_df))
    assert sorted(map(tuple, digests_df.collect())) == list(expected)
