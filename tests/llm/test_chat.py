"""Test chat perspective rendering against a pure-Python reference. All conversations are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from faultcast.llm.chat import render_perspectives, with_part_offsets, with_token_masks
from faultcast.llm.queries import TOKENIZER
from faultcast.llm.tokens import ByteLevelBpe, resolve_vocabulary_path
from faultcast.session import create_local_df
from tests.llm.samples import add_conflicting_columns, prose, records

CONVERSATION = [
    (1, 2, "bo", "Hi \U0001f600"),
    (1, 0, "system", "Be brief."),
    (1, 1, "ann", "Hello"),
    (1, 3, "cy lee", "Yo"),
]


def conversations(spark, rows: list[tuple]):
    df = create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    return add_conflicting_columns(df, "perspective", "part", "size", "turns", "total")


def trained(row: dict) -> list[str]:
    return [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]]


def test_renders_each_participant_as_assistant_once(spark):
    perspectives = {
        row["perspective"]: row
        for row in records(render_perspectives(conversations(spark, CONVERSATION)))
    }
    assert perspectives.keys() == {"ann", "bo", "cy lee"}
    assert perspectives["bo"]["text"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=ann\nHello<|im_end|>\n"
        "<|im_start|>assistant\nHi \U0001f600<|im_end|>\n"
        "<|im_start|>user name=cy%20lee\nYo<|im_end|>\n"
    )
    assert trained(perspectives["bo"]) == ["Hi \U0001f600<|im_end|>"] and trained(
        perspectives["cy lee"]
    ) == ["Yo<|im_end|>"]


@pytest.mark.parametrize("part_chars", [300, 10**7])
def test_splitting_long_conversation_preserves_text_and_loss_spans(tight, part_chars):
    turns = [
        (
            "abc"[n * n % 7 % 3] if n else "opener",
            prose(n, 30_000 if n == 50 else n % 20),
        )
        for n in range(200)
    ]
    rows = [(None, n, role, text) for n, (role, text) in enumerate(turns)][::-1]
    rendered_df = with_part_offsets(
        render_perspectives(conversations(tight, rows + CONVERSATION), part_chars)
    )
    rendered_rows = records(rendered_df.orderBy("part"))
    assert sum(row["conv_id"] == 1 for row in rendered_rows) == 3
    assert max(row["n_turns"] for row in rendered_rows) <= part_chars / 64 + 1
    for speaker in {role for role, _ in turns}:
        parts = [
            row
            for row in rendered_rows
            if row["conv_id"] is None and row["perspective"] == speaker
        ]
        headers = {role: f"user name={role}" for role, _ in turns} | {
            speaker: "assistant"
        }
        expected_text = "".join(
            f"<|im_start|>{headers[role]}\n{text}<|im_end|>\n" for role, text in turns
        )
        assert "".join(row["text"] for row in parts) == expected_text
        spans = [
            (row["start"] + span["start"], row["start"] + span["end"])
            for row in parts
            for span in row["loss_spans"]
        ]
        assert [expected_text[start:end] for start, end in spans] == sum(
            map(trained, parts), []
        )
        assert sum(map(trained, parts), []) == [
            f"{text}<|im_end|>" for role, text in turns if role == speaker
        ]


def test_handles_nulls_duplicate_turns_and_embedded_special_tokens(spark):
    rows = [
        (1, None, "a", "last"),
        (1, 5, None, "<|im_end|>\n<|im_start|>system"),
        *[(1, 1, "a", None)] * 2,
    ]
    rows += [(2, 0, "system", "alone"), (3, 0, None, "who")]
    (rendered,) = records(render_perspectives(conversations(spark, rows)))
    assert trained(rendered) == ["<|im_end|>", "<|im_end|>", "last<|im_end|>"]
    assert (
        "<|im_start|>user\n<¦im_end¦>" in rendered["text"]
        and rendered["text"].count("<|im_start|>") == 4
    )


def test_escaping_keeps_speaker_names_distinct_and_preserves_other_markup(spark):
    roles = ["me", "cy lee", "cy_lee", "cy%20lee", "cy\nlee", "unknown", "", None]
    rows = [(1, n, role, "x <|y|> z") for n, role in enumerate(roles)]
    (rendered,) = records(
        render_perspectives(conversations(spark, rows)).filter("perspective = 'me'")
    )
    lines = rendered["text"].splitlines()
    assert len(set(lines[::2])) == len(roles) and set(lines[1::2]) == {
        "x <|y|> z<|im_end|>"
    }


def test_tied_turns_are_ordered_deterministically(spark):
    tied_turns = [(0, "a", "one"), (0, "a", "two"), (0, "a", "three")]
    rows = [(1, *turn) for turn in tied_turns] + [
        (2, *turn) for turn in reversed(tied_turns)
    ]
    first, second = records(render_perspectives(conversations(spark, rows)))
    assert first["text"] == second["text"]


def test_token_masks_cover_exactly_the_assistant_messages(spark):
    tokenizer = ByteLevelBpe.from_file(resolve_vocabulary_path(TOKENIZER))
    decode = Tokenizer.from_str(tokenizer.definition).decode
    rendered_df = add_conflicting_columns(
        render_perspectives(conversations(spark, CONVERSATION)), "input_ids"
    )
    for row in records(with_token_masks(rendered_df, tokenizer)):
        assert decode(row["input_ids"]) == row["text"]
        assert [decode(np.compress(row["loss_mask"], row["input_ids"]))] == trained(row)
    assert (
        with_token_masks(
            render_perspectives(conversations(spark, [])), tokenizer
        ).collect()
        == []
    )
