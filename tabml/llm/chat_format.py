"""Encode conversations as token sequences with a loss mask, and decode those sequences.

The chat template is `<s>[SYSTEM]text[/SYSTEM][INST]text[/INST][REPLY]text</s>`, and turns with any other role use
`[ROLE]name[SAYS]text[/ROLE]`. Each text is tokenized separately and the markers are inserted as special tokens, so
input text can never produce a marker's token id. A literal marker in the text is escaped with a backslash after its
first character, which keeps the rendered string unambiguous as well.
"""

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    floor,
    greatest,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from tabml.llm.batches import (
    Columns,
    add_columns,
    from_list_array,
    lengths_to_offsets,
    to_list_array,
    sanitise_utf8,
)
from tabml.operators.joins import join_lookup
from tabml.sources.scratch import materialize

BEGIN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
OTHER_ROLE = "[ROLE]"
OTHER_TEXT = "[SAYS]"
OTHER_END = "[/ROLE]"
# Ordered by token id. Marker ids start after the last id of the vocabulary.
MARKERS = (
    BEGIN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    OTHER_ROLE,
    OTHER_TEXT,
    OTHER_END,
)
# The pre-tokenization pattern commonly used by byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TURNS_PER_PART = 4096

# Matches the position after a marker's first character, however many times the marker is already escaped.
_ESCAPE_POINT = "|".join(
    rf"(?<={re.escape(marker[0])})(?=\\*{re.escape(marker[1:])})" for marker in MARKERS
)
_TO_ESCAPE = re.compile(rf"([<\[])(?:{_ESCAPE_POINT})")
_TO_UNESCAPE = re.compile(rf"([<\[])(?:{_ESCAPE_POINT})\\")
# The tokenizer's regex engine overflows its stack on runs much longer than this.
_LONG_RUN_CHARS = 20_000
_LONG_RUN_PATTERN = re.compile(
    rf"((?<!\s)\s{{{_LONG_RUN_CHARS},}}|(?<!\S)\S{{{_LONG_RUN_CHARS},}})"
)


def escape(text: str) -> str:
    """Escape every marker in the text. Text with no markers, escaped or unescaped, is returned unchanged."""
    return _TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Reverse `escape`."""
    return _TO_UNESCAPE.sub(r"\1", text)


@dataclass(frozen=True)
class ByteVocabulary:
    """A byte-level BPE vocabulary: the contents of a rank file and the pre-tokenization pattern."""

    rank_file: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteVocabulary":
        """Read a local `.tiktoken` file. Spark ships the contents to executors, so they do not need the file."""
        with open(path, "rb") as file:
            return cls(file.read(), pattern)

    def encoding(self) -> tiktoken.Encoding:
        """Build the tokenizer, registering each of the `MARKERS` as a special token."""
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.rank_file.splitlines())
        }
        special_tokens = {
            marker: token_id
            for token_id, marker in enumerate(MARKERS, max(ranks.values()) + 1)
        }
        return tiktoken.Encoding(
            "chat",
            pat_str=self.pattern,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )


def format_chats(
    turns_df: DataFrame,
    vocabulary: ByteVocabulary,
    learn_to_stop: bool = False,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Tokenize `conv_id, turn, role, text` into `conv_id, part, input_ids, loss_mask`, one row per conversation.

    The loss mask covers assistant text and, with `learn_to_stop`, the end marker of each assistant turn. `part` is null
    unless a conversation has more than `turns_per_part` turns, in which case it is split across several tasks and
    rows. Concatenate those rows in `part` order to get the full sequence.

    A null text or role is treated as empty, and null ids form one conversation. Turns are sorted by turn number (nulls
    first), then by role and text. Duplicate rows are kept as repeated turns. Other columns are ignored.
    """
    text_columns = (sanitise_utf8(name).alias(name) for name in ("role", "text"))
    keyed_df = turns_df.select(
        "conv_id", struct("conv_id").alias("key"), "turn", *text_columns
    )
    section = greatest(expr(f"turn div {turns_per_part}"), lit(0))
    turn_counts_df = keyed_df.groupBy("key").agg(
        count("*").alias("turns"), F.min(section).alias("first_section")
    )
    long_chats_df = materialize(
        turn_counts_df.filter(col("turns") > turns_per_part).drop("turns")
    )
    keyed_df = join_lookup(keyed_df, long_chats_df, ["key"], "left").withColumn(
        "section", section - col("first_section")
    )
    # Turn numbers can repeat, so a section can still be too long for one row.
    turn_index = (
        row_number().over(
            Window.partitionBy("conv_id", "section").orderBy("turn", "role", "text")
        )
        - 1
    )
    parts_df = (
        keyed_df.withColumn("piece", floor(turn_index / turns_per_part))
        .groupBy("conv_id", "section", "piece")
        .agg(sort_array(collect_list(struct("turn", "role", "text"))).alias("turns"))
    )
    encoder_input = struct(
        expr("coalesce(section, 0) = 0 and piece = 0").alias("opens"), "turns"
    )
    encoder_factory = partial(_ChatEncoder, vocabulary, learn_to_stop)
    encoded_df = add_columns(
        parts_df,
        encoder_input,
        encoder_factory,
        "input_ids array<int>, loss_mask array<boolean>",
    )
    part = when(col("section").isNotNull(), struct("section", "piece"))
    return encoded_df.select("conv_id", part.alias("part"), "input_ids", "loss_mask")


def decode_chats(formatted_df: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Decode the `input_ids` and `loss_mask` produced by `format_chats` back into text.

    Adds `rendered` (the sequence as a string), `turns` (each `role` and unescaped `text`) and `loss_text` (the
    unescaped text covered by the loss mask), replacing any existing columns with these names.
    """
    schema = "rendered string, turns array<struct<role: string, text: string>>, loss_text string"
    return add_columns(
        formatted_df,
        struct("input_ids", "loss_mask"),
        partial(_ChatDecoder, vocabulary),
        schema,
    )


class _ChatEncoder:
    def __init__(self, vocabulary: ByteVocabulary, learn_to_stop: bool):
        self._encoding = vocabulary.encoding()
        self._learn_to_stop = learn_to_stop
        self._reserved = {
            marker: [self._encoding.encode_single_token(marker)] for marker in MARKERS
        }

    def __call__(self, parts: pa.StructArray) -> Columns:
        return [
            to_list_array(column)
            for column in zip(*(self._assemble(**part) for part in parts.to_pylist()))
        ]

    def _assemble(
        self, opens: bool, turns: list[dict]
    ) -> tuple[np.ndarray, np.ndarray]:
        bos_segments = [(self._reserved[BEGIN], False)] if opens else []
        turn_segments = (
            segment
            for turn in turns
            for segment in self._segments(turn["role"], turn["text"])
        )
        segments, loss_flags = zip(*bos_segments, *turn_segments)
        # The mask only changes at segment boundaries, so build it as a cumulative sum of those changes.
        offsets = lengths_to_offsets([len(token_ids) for token_ids in segments])
        mask_deltas = np.bincount(
            offsets[:-1], np.diff(np.array(loss_flags, np.int8), prepend=0), offsets[-1]
        )
        return (
            np.concatenate(segments, dtype=np.int32, casting="unsafe"),
            np.cumsum(mask_deltas) > 0,
        )

    def _segments(self, role: str, text: str) -> Iterator[tuple[list[int], bool]]:
        start_marker, end_marker = ROLE_MARKERS.get(role, (OTHER_TEXT, OTHER_END))
        if role not in ROLE_MARKERS:
            yield self._reserved[OTHER_ROLE], False
            yield self._encode(role), False
        yield self._reserved[start_marker], False
        yield self._encode(text), role == "assistant"
        yield self._reserved[end_marker], role == "assistant" and self._learn_to_stop

    def _encode(self, text: str) -> list[int]:
        escaped, token_ids = escape(text), []
        for index, fragment in enumerate(
            _LONG_RUN_PATTERN.split(escaped)
            if len(escaped) > _LONG_RUN_CHARS
            else [escaped]
        ):
            chunk_size = _LONG_RUN_CHARS if index % 2 else len(fragment) + 1
            for start in range(0, len(fragment), chunk_size):
                token_ids += self._encoding.encode_ordinary(
                    fragment[start : start + chunk_size]
                )
        return token_ids


class _ChatDecoder:
    def __init__(self, vocabulary: ByteVocabulary):
        self._encoding = vocabulary.encoding()
        self._first_marker = self._encoding.encode_single_token(MARKERS[0])
        self._role_opened_by = {
            start_marker: role for role, (start_marker, _) in ROLE_MARKERS.items()
        }

    def __call__(self, rows: pa.StructArray) -> Columns:
        sequences, masks = (
            from_list_array(rows.field(name)) for name in ("input_ids", "loss_mask")
        )
        rendered = [
            self._encoding.decode(token_ids.tolist()) for token_ids in sequences
        ]
        return (
            rendered,
            [list(self._turns(token_ids)) for token_ids in sequences],
            list(map(self._masked, sequences, masks)),
        )

    def _text(self, token_ids: np.ndarray) -> str:
        return unescape(self._encoding.decode(token_ids.tolist()))

    def _turns(self, token_ids: np.ndarray) -> Iterator[tuple[str, str]]:
        other_role = ""
        for start, end in pairwise(np.flatnonzero(token_ids >= self._first_marker)):
            marker = MARKERS[token_ids[start] - self._first_marker]
            if marker == OTHER_ROLE:
                other_role = self._text(token_ids[start + 1 : end])
            elif marker == OTHER_TEXT or marker in self._role_opened_by:
                yield self._role_opened_by.get(marker, other_role), self._text(
                    token_ids[start + 1 : end]
                )

    def _masked(self, token_ids: np.ndarray, mask: np.ndarray) -> str:
        spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        return "".join(self._text(token_ids[start:end]) for start, end in spans)
