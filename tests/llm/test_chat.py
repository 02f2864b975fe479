"""Test chat formatting. All conversation turns are synthetic."""

import base64
import random

import pytest

from fleetscope.llm.chat import (
    load_chat_encoding,
    format_conversations,
    decode_to_digests,
)
from fleetscope.llm.corpus import resolve_vocabulary_path
from fleetscope.llm.kernels.turns import ChatTemplate
from fleetscope.validation import InvalidOptions
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    make_df,
    random_prose,
    with_extra_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def ranks():
    return resolve_vocabulary_path("byte_bpe_50k.tiktoken")


def round_trip(turns_df, ranks, window_tokens: int) -> dict:
    windows_df = format_conversations(turns_df, ranks, window_tokens=window_tokens)
    return {row[0]: row[1:5] for row in decode_to_digests(windows_df, ranks).collect()}


@pytest.mark.parametrize("train_turn_end", [False, True])
def test_produces_expected_tokens_and_loss_mask(spark, ranks, train_turn_end):
    template = ChatTemplate(train_turn_end=train_turn_end)
    turns = [(1, 1, "assistant", "a\\b </s>"), (1, 0, "user", "[INST]<|role|>")]
    [row] = format_conversations(
        make_df(spark, TURNS_SCHEMA, turns), ranks, template
    ).collect()
    encoding = load_chat_encoding(ranks)
    assert encoding.decode(row.ids) == (
        r"<|role|>user<|text|>[\INST]<\|role|></s><|role|>assistant<|text|>a\\b <\/s></s>"
    )
    assert [token for token in row.ids if token >= 50256] == [50256, 50257, 50258] * 2
    target_text = encoding.decode(
        [token for token, in_loss in zip(row.ids, row.loss_mask) if in_loss]
    )
    assert target_text == r"a\\b <\/s>" + "</s>" * train_turn_end


def test_edge_case_rows_round_trip(spark, ranks):
    rng = random.Random(1)
    fragments = [
        "</s>",
        "<",
        "/s>",
        "\\",
        "\\\\",
        "<|text|>",
        "[INST]",
        "<\\/s>",
        "\n",
        " ",
        "😀",
        "é",
    ]
    adversarial_texts = ["".join(rng.choices(fragments, k=8)) for _ in range(100)]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "",
        "</s>\\",
        "Assistant",
    ]
    turns = [
        (
            rng.choice([None, -1, 1, 2, 3]),
            rng.choice([None, 0, 1, 2]),
            rng.choice(roles),
            text,
        )
        for text in adversarial_texts + EDGE_CASE_TEXTS * 3
    ]
    turns += turns[:10]
    name_collision_df = with_extra_columns(
        make_df(spark, TURNS_SCHEMA, turns), "tokens", "end", "window"
    )
    assert round_trip(name_collision_df, ranks, 7) == brute_force.conversation_digests(
        turns
    )


def test_long_texts_match_direct_encoding(spark, ranks):
    long_text = random_prose(random.Random(1), 5000)
    turns = [
        (1, 0, "assistant", long_text),
        (2, 0, "assistant", "a" * 300_000 + " " * 100_000),
    ]
    actual = round_trip(make_df(spark, TURNS_SCHEMA, turns), ranks, 999)
    assert actual == brute_force.conversation_digests(turns)
    windows = sorted(
        format_conversations(make_df(spark, TURNS_SCHEMA, turns[:1]), ranks).collect()
    )
    target_ids = [
        token
        for row in windows
        for token, in_loss in zip(row.ids, row.loss_mask)
        if in_loss
    ]
    assert target_ids == load_chat_encoding(ranks).encode_ordinary(long_text)
    assert {len(row.ids) for row in windows[:-1]} == {8192}


def test_skewed_conversations_round_trip(spark, ranks, split_groups):
    turns = [
        (max(n - 900, 0), n, ["user", "assistant"][n % 2], f"turn {n}")
        for n in range(1000)
    ]
    actual = round_trip(make_df(spark, TURNS_SCHEMA, turns), ranks, 50)
    assert actual == brute_force.conversation_digests(turns)


def test_empty_input_returns_no_rows(spark, ranks):
    assert round_trip(make_df(spark, TURNS_SCHEMA, []), ranks, 50) == {}


def test_rejects_unescapable_template(ranks):
    with pytest.raises(InvalidOptions):
        load_chat_encoding(ranks, ChatTemplate(turn_end="$"))


def test_long_texts_without_spaces_match_direct_encoding(spark, ranks):
    texts = [
        random_prose(random.Random(1), 2000).replace(" ", sep) for sep in ("\n", "")
    ]
    turns_df = make_df(
        spark, TURNS_SCHEMA, [(n, 0, "assistant", text) for n, text in enumerate(texts)]
    )
    for row in format_conversations(turns_df, ranks, window_tokens=10**6).collect():
        target_ids = [
            token for token, in_loss in zip(row.ids, row.loss_mask) if in_loss
        ]
        assert target_ids == load_chat_encoding(ranks).encode_ordinary(
            texts[row.conv_id]
        )


@pytest.mark.parametrize("first_id", [65_277, 65_278])
def test_preserves_token_ids_at_uint16_boundary(spark, tmp_path, first_id):
    ranks_path = tmp_path / "bytes.tiktoken"
    entries = [
        b"%s %d" % (base64.b64encode(bytes([n])), first_id + n) for n in range(256)
    ]
    ranks_path.write_bytes(b"\n".join(entries))
    [row] = format_conversations(
        make_df(spark, TURNS_SCHEMA, [(1, 0, "a", "b")]), ranks_path
    ).collect()
    assert [token - first_id for token in row.ids] == [
        256,
        ord("a"),
        257,
        ord("b"),
        258,
    ]
