"""Count unigram tokenizer tokens without materializing them.

An Aho-Corasick automaton yields all vocabulary matches ordered by end position. A Viterbi pass stores only the best
score and its token count at each position, so no lattice or backtracking is needed.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tabml.llm.batches import (
    Columns,
    TextCache,
    add_columns,
    lengths_to_offsets,
    sanitise_utf8,
)
from tabml.llm.piece_model import BYTE, UNIGRAM, Normaliser, PieceModel, Segmenter
from tabml.llm.unigram import SinglePrecisionViterbi, Steps, UnigramMatcher
from tabml.operators.layout import spread


def count_tokens(
    docs: DataFrame,
    model: PieceModel,
    text_column: str = "text",
    single_precision: bool = False,
) -> DataFrame:
    """Add or replace `n_tokens`, the token count of each full text, excluding BOS and EOS tokens.

    Ties between paths go to the one with the longer final piece, even if it has more pieces. With byte fallback, an
    unknown character counts as one token per byte; otherwise consecutive unknown characters count as one token. Null
    and empty texts have 0 tokens, and invalid UTF-8 is decoded as U+FFFD.

    Scores are accumulated in double precision, matching the tokenizers library. Set `single_precision` to match the
    rounding of the sentencepiece library, which is slower and only affects near-ties.
    """
    if model.algorithm != UNIGRAM:
        raise ValueError(
            "a Viterbi count is the tokenizer's count only for a unigram model"
        )
    text_bytes = sanitise_utf8(text_column).cast("binary")
    return add_columns(
        spread(docs),
        text_bytes,
        partial(TokenCounter, model, single_precision),
        "n_tokens bigint",
    )


def token_totals(counts_df: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate `count_tokens` output by group: `n_documents`, total `n_tokens` and `most_tokens` (the maximum)."""
    return counts_df.groupBy(*group_columns).agg(
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("most_tokens"),
    )


class TokenCounter:
    """Computes token counts for batches of UTF-8 texts."""

    def __init__(self, model: PieceModel, single_precision: bool = False):
        self._normalise = Normaliser(model)
        self._segment = Segmenter(model)
        self._has_bytes = BYTE in model.kinds
        if single_precision:
            self._count = partial(
                self._count_in_context, SinglePrecisionViterbi(model, self._count_steps)
            )
        else:
            self._count = partial(
                self._count_by_segment, UnigramMatcher(model), TextCache()
            )

    def __call__(self, texts: pa.Array) -> Columns:
        return [
            self._count(
                *self._segment([self._normalise(text)[0] for text in texts.to_pylist()])
            )
        ]

    def _count_by_segment(
        self,
        matcher: UnigramMatcher,
        cache: TextCache,
        segments: list[str],
        segment_ids: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        counts = np.array(
            cache.results(partial(self._viterbi, matcher), segments), np.int64
        )
        return np.diff(lengths_to_offsets(counts[segment_ids])[offsets])

    @staticmethod
    def _count_in_context(
        viterbi: SinglePrecisionViterbi,
        segments: list[str],
        segment_ids: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        texts = (
            map(segments.__getitem__, ids)
            for ids in np.split(segment_ids, offsets[1:-1])
        )
        return np.array([sum(viterbi(text)) for text in texts], np.int64)

    def _count_steps(self, segment: str, steps: Steps) -> int:
        counts = [0]
        for pos, (length, _, is_unknown) in enumerate(steps):
            num_pieces = (
                self._unknown_pieces(segment[pos], pos > 0 and steps[pos - 1][2])
                if is_unknown
                else 1
            )
            counts.append(counts[-length] + num_pieces)
        return counts[-1]

    def _unknown_pieces(self, character: str, follows_unknown: bool) -> int:
        return len(character.encode()) if self._has_bytes else int(not follows_unknown)

    def _viterbi(self, matcher: UnigramMatcher, segment: str) -> int:
        # Entry i describes the best path ending at character i. The sentinel at index -1 is the empty path.
        scores = [-math.inf] * len(segment) + [0.0]
        counts = [0] * (len(segment) + 1)
        ends_unknown = [False] * len(counts)
        for pos, (length, score, is_unknown) in matcher.matches(segment):
            prev_pos = pos - length
            if (path_score := scores[prev_pos] + score) > scores[pos]:
                num_pieces = (
                    self._unknown_pieces(segment[pos], ends_unknown[prev_pos])
                    if is_unknown
                    else 1
                )
                scores[pos], counts[pos], ends_unknown[pos] = (
                    path_score,
                    counts[prev_pos] + num_pieces,
                    is_unknown,
                )
        return counts[-2]
