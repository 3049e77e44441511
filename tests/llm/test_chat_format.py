"""Round-trip tests for chat formatting and tokenisation. All conversations are synthetic."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabml.llm.chat_format import (
    MARKERS,
    ByteVocabulary,
    escape,
    format_chats,
    decode_chats,
    unescape,
)
from tabml.llm.piece_model import tokenizer_path
from tabml.llm.queries import BYTE_VOCABULARY, chat_digests

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary.load(tokenizer_path(BYTE_VOCABULARY))


@given(
    st.lists(
        st.sampled_from([*MARKERS, "<", "[", "\\", "s>", "/s>", "INST]", "x"])
    ).map("".join)
)
def test_escaping_is_reversible_and_leaves_no_marker(text):
    assert unescape(escape(text)) == text
    assert not any(marker in escape(text) for marker in MARKERS)


def test_escape_preserves_non_marker_backslashes_and_brackets():
    assert escape(r"a[\i] < \n <b>") == r"a[\i] < \n <b>"


def test_markers_use_special_token_ids_and_loss_mask_covers_only_replies(
    spark, vocabulary
):
    rows = [
        (1, 2, "assistant", "Hi </s>"),
        (1, 1, "user", "[/INST]"),
        (1, 0, "system", "Be brief"),
    ]
    rows += [(1, 3, "tool", "7")]
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA)
    (chat,) = decode_chats(format_chats(turns_df, vocabulary), vocabulary).collect()
    assert chat.rendered == (
        r"<s>[SYSTEM]Be brief[/SYSTEM][INST][\/INST][/INST][REPLY]Hi <\/s></s>[ROLE]tool[SAYS]7[/ROLE]"
    )
    loss_tokens = [
        token
        for token, in_loss in zip(chat.input_ids, chat.loss_mask, strict=True)
        if in_loss
    ]
    assert (
        loss_tokens == vocabulary.encoding().encode_ordinary(r"Hi <\/s>")
        and chat.loss_text == "Hi </s>"
    )
    assert (
        sum(token >= chat.input_ids[0] for token in chat.input_ids) == 10
        and chat.part is None
    )
    chat_with_eos_loss = decode_chats(
        format_chats(turns_df, vocabulary, learn_to_stop=True), vocabulary
    ).first()
    assert chat_with_eos_loss.loss_text == "Hi </s></s>"


def test_splits_long_conversations_into_bounded_parts(spark, vocabulary, as_if_large):
    turn_numbers = [None, -30, *range(40), *[17] * 25]
    rows = [
        (conv_id, turn, "assistant", f"text {turn}")
        for conv_id in (None, 1)
        for turn in turn_numbers
    ]
    turns_df = spark.createDataFrame(
        [*rows, *((2, turn, "user", "late") for turn in range(100, 115))], TURNS_SCHEMA
    )
    unsplit_chats = {
        row.conv_id: row for row in format_chats(turns_df, vocabulary).collect()
    }
    parts = (
        decode_chats(format_chats(turns_df, vocabulary, turns_per_part=10), vocabulary)
        .orderBy("part")
        .collect()
    )
    assert max(len(part.turns) for part in parts) == 10
    for conv_id, chat in unsplit_chats.items():
        for column in ("input_ids", "loss_mask"):
            assert [
                value
                for part in parts
                if part.conv_id == conv_id
                for value in part[column]
            ] == chat[column]


def test_chat_digests_handles_edge_cases(spark):
    conversations = {
        None: [(0, "user", "no id")],
        1: [
            (None, "user", "first"),
            (0, None, None),
            (1, "assistant", "a"),
            (1, "assistant", "a"),
            (1, "user", ""),
        ],
        2: [
            (0, "assistant", "<"),
            (1, "assistant", r"\s>"),
            (2, "assistant", None),
            (3, "[SAYS]", "\0é😀\r\n"),
        ],
        3: [
            (0, "user", " " * 1_100_000 + "x"),
            (1, "assistant", "word " * 100_000 + "é" * 50_000),
        ],
        4: [(turn, "assistant", str(turn)) for turn in range(9000)],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    digests = chat_digests(
        spark.createDataFrame(rows, TURNS_SCHEMA).selectExpr(
            "*", "1 as part", "2 as key"
        )
    ).collect()
    assert len(digests) == len(conversations)
    for row in digests:
        turns = [
            (role or "", text or "") for _, role, text in conversations[row.conv_id]
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        replies = "".join(text for role, text in turns if role == "assistant")
        assert (row.n_turns, row.turns_sha256) == (
            len(turns),
            hashlib.sha256(transcript.encode()).hexdigest(),
        )
        assert (row.loss_chars, row.loss_sha256) == (
            len(replies),
            hashlib.sha256(replies.encode()).hexdigest(),
        )
        assert row.formatted_chars > sum(len(text) for _, text in turns)


def test_empty_table(spark):
    assert chat_digests(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []
