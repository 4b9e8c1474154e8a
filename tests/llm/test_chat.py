"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict
from itertools import compress

import pytest

from filmloom.llm.chat import (
    MARKERS,
    ChatFormat,
    load_chat_tokenizer,
    format_conversations,
    parse_turns,
    unescape,
)
from filmloom.llm.plans import CHAT_TOKENIZER
from filmloom.llm.tokenizing import resolve_tokenizer_path
from filmloom.sources.tables import literal_table
from tests.llm.made_up import EDGE_CASE_TEXTS, prose, add_conflicting_columns
from tests.support import index_by_key, records


def formatted(spark, rows, chat_format=ChatFormat()):
    turns = literal_table(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return records(
        format_conversations(
            add_conflicting_columns(turns),
            resolve_tokenizer_path(CHAT_TOKENIZER),
            chat_format,
        )
    )


@pytest.fixture(scope="module")
def tokenizer():
    return load_chat_tokenizer(resolve_tokenizer_path(CHAT_TOKENIZER))


def decode_loss_tokens(tokenizer, row):
    return tokenizer.decode(
        list(compress(row["input_ids"], row["loss_mask"])), skip_special_tokens=False
    )


def test_turns_and_loss_tokens_round_trip(spark, tokenizer):
    rng = random.Random(1)
    fragments = [
        *MARKERS,
        "<|endoftext|>",
        "\\",
        "<",
        "turn>",
        " ",
        "\n",
        "😀",
        "é",
        "ok",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 30_000),
        *("".join(rng.choices(fragments, k=k % 9)) for k in range(400)),
    ]
    roles = ["user", "assistant", "assistant", None, "assistant<text>"]
    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(9)]),
            rng.choice(roles),
            t,
        )
        for t in texts
    ]
    rows += rows[:7]
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is None, r[1] or 0, r[2] or "", r[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))

    actual = index_by_key(formatted(spark, rows), "conv_id")
    assert actual.keys() == expected.keys()
    for conv_id, row in actual.items():
        turns = expected[conv_id]
        assert row["is_whole"] and parse_turns(row["formatted"]) == turns
        assert (
            tokenizer.decode(row["input_ids"], skip_special_tokens=False)
            == row["formatted"]
        )
        assert unescape(decode_loss_tokens(tokenizer, row)) == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert sum(
            token in tokenizer.get_added_tokens_decoder()
            for token in set(row["input_ids"])
        ) == len(MARKERS)


def test_loss_mask_includes_end_of_turn_token_when_enabled(spark, tokenizer):
    [row] = formatted(
        spark,
        [(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes?")],
        ChatFormat(learn_turn_end=True),
    )
    assert (
        row["formatted"] == "<turn>user<text>Hi</turn><turn>assistant<text>Yes?</turn>"
    )
    assert decode_loss_tokens(tokenizer, row) == "Yes?</turn>"


@pytest.mark.parametrize(
    "numbers", [range(300), [5] * 300, [None, -(2**63), 2**63 - 1, *range(297)]]
)
def test_splits_oversized_conversation_losslessly(shuffling_spark, numbers):
    rows = [
        (1, turn, ("user", "assistant")[i % 2], f"message {i}")
        for i, turn in enumerate(numbers)
    ]
    [unsplit] = formatted(shuffling_spark, rows)
    parts = sorted(
        formatted(shuffling_spark, rows, ChatFormat(max_chars=500)),
        key=lambda row: row["part"],
    )
    assert all(len(part["formatted"]) <= 500 and not part["is_whole"] for part in parts)
    for name in ("formatted", "input_ids", "loss_mask"):
        assert [element for part in parts for element in part[name]] == list(
            unsplit[name]
        )


def test_empty_input(spark):
    assert formatted(spark, []) == []
