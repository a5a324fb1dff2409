"""Formatted conversations read back exactly. All turns are made up for the tests."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from plugtide.llm import chat, queries
from plugtide.llm.dataset import read_corpus_table
from tests.llm.corpora import sha256
from tests.support import assert_same_rows, collect_rows, read_table_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string, part string, turns string, formatted string"


def make_turns_df(frame, rows):
    return frame([(*row, "x", "y", "z") for row in rows], TURNS_SCHEMA)


def expected_digests(turn_rows):
    for conv_id, rows in itertools.groupby(turn_rows, lambda row: row[0]):
        turns = [(role, text or "") for _, _, role, text in rows]
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        digest = sha256("".join(f"{role}\n{text}\n" for role, text in turns))
        yield conv_id, len(turns), digest, len(assistant_text), sha256(assistant_text)


def test_round_trip_digests_match_input(spark, corpus_dir):
    actual = queries.digest_chat_round_trip(
        read_corpus_table(spark, corpus_dir, "conversations")
    )
    assert_same_rows(
        actual.drop("formatted_chars"),
        list(expected_digests(sorted(read_table_rows(corpus_dir, "conversations")))),
    )


def test_one_digest_row_per_conversation_regardless_of_part_count(frame):
    rows = [(None, 5, "assistant", "again")] * (chat.TURNS_PER_PART + 1)
    rows += [(1, 5, "assistant", "again")] * chat.TURNS_PER_PART + [
        (2, 0, "user", "a"),
        (2, None, "assistant", "b"),
    ]
    actual = queries.digest_chat_round_trip(make_turns_df(frame, rows))
    assert {dtype for _, dtype in actual.dtypes} == {"bigint", "string"}
    assert_same_rows(actual.drop("formatted_chars"), list(expected_digests(rows)))


def test_formatting_merges_same_role_turns_and_handles_ties_and_nulls(frame):
    rows = [
        (None, 1, "user", "b</s>"),
        (None, 1, "user", "a<b>"),
        (None, 0, None, None),
    ]
    rows += [
        (None, 2, "assistant", "😀"),
        (None, 2, "assistant", "😀"),
        (None, None, "user", "late"),
    ]
    formatted = chat.format_conversations(make_turns_df(frame, rows))
    prompt = (
        "<|im_start|><|im_sep|><|im_end|>"
        "<|im_start|>user<|im_sep|>a<b><|turn|>b<\\/s><|im_end|>"
        "<|im_start|>assistant<|im_sep|>"
    )
    spans = [
        {"start": start, "end": start + 1}
        for start in (len(prompt), len(prompt + "😀<|turn|>"))
    ]
    expected = [
        (None, {"stretch": 0, "overflow": 0}, prompt + "😀<|turn|>😀<|im_end|>", spans),
        (
            None,
            {"stretch": 2**63 - 1, "overflow": 0},
            "<|im_start|>user<|im_sep|>late<|im_end|>",
            [],
        ),
    ]
    assert_same_rows(formatted, expected)
    assert "Python" not in formatted._jdf.queryExecution().executedPlan().toString()


def test_escaping_prevents_turn_injection(frame):
    rng = random.Random(6)
    template = chat.ChatTemplate()
    fragments = [
        "<",
        "[",
        "\\",
        "\\\\",
        "|im_end|>",
        "|im_sep|>",
        "|turn|>",
        "/s>",
        "INST]",
        "<|im_start|>",
        "$1",
        "é",
    ]
    roles = ["user", "assistant", "assistant", "<|im_sep|>", "<"]
    turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 9))))
        for _ in range(2000)
    ]
    parts = chat.format_conversations(
        make_turns_df(frame, [(1, n, *turn) for n, turn in enumerate(turns)]),
        template,
        64,
    )
    formatted = F.col("formatted")
    spans = F.col("loss_spans")
    parsed = parts.select(
        "part",
        formatted,
        template.turns(formatted),
        template.trained_texts(formatted, spans),
    )
    _, outputs, parsed_turns, assistant_texts = zip(
        *collect_rows(parsed.orderBy("part"))
    )

    assert max(map(len, parsed_turns)) == 64
    assert [
        (turn["role"], turn["text"]) for turn in itertools.chain(*parsed_turns)
    ] == turns
    assert list(itertools.chain(*assistant_texts)) == [
        text for role, text in turns if role == "assistant"
    ]
    assert not any(token in output for output in outputs for token in template.reserved)


def test_part_size_is_bounded_with_duplicate_or_null_turn_numbers(frame):
    texts = sorted(f"text {n % 70}" for n in range(200))
    rows = [
        (1, turn_number, "user", text)
        for turn_number in (None, 9, 3)
        for text in reversed(texts)
    ]
    parts = chat.format_conversations(
        make_turns_df(frame, rows), turns_per_part=16
    ).orderBy("part")
    actual = [
        turns
        for (turns,) in collect_rows(
            parts.select(chat.ChatTemplate().turns(F.col("formatted")).text)
        )
    ]
    assert max(map(len, actual)) == 16
    assert list(itertools.chain(*actual)) == texts * 3


@pytest.mark.parametrize(
    "marks", [{"end": "<|turn|>x"}, {"end": "##"}, {"end": "<\\e>"}, {"end": "\n"}]
)
def test_rejects_control_strings_that_cannot_round_trip(marks):
    with pytest.raises(ValueError, match="Control strings"):
        chat.ChatTemplate(**marks)
