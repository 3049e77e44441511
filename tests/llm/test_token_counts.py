"""Test token counts against the output lengths of reference unigram tokenizers."""

import random
from dataclasses import replace

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tabml.llm import queries
from tabml.llm.piece_model import NORMAL, UNIGRAM, PieceModel
from tabml.llm.token_counts import TokenCounter, count_tokens, token_totals
from tests.llm.helpers import read_table_rows
from tests.llm.piece_models import (
    field,
    build_near_tie_case,
    public_model,
    build_tiny_model,
    with_normalisation,
    with_user_pieces,
)


def counts_of(model_proto, texts, single_precision=False):
    return TokenCounter(PieceModel.parse(model_proto), single_precision)(
        pa.array(texts, pa.binary())
    )[0].tolist()


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {
        "▁": -1.0,
        "a": -1.0,
        "b": -1.0,
        "c": -9.0,
        "d": -1.0,
        "abc": -2.0,
        "cd": -1.0,
    }
    model_proto = build_tiny_model(UNIGRAM, scores)
    assert SentencePieceProcessor(model_proto=model_proto).encode(
        "abcd", out_type=str
    ) == ["▁", "a", "b", "cd"]
    assert counts_of(model_proto, ["abcd"]) == [4]


@pytest.mark.parametrize("seed", range(8))
def test_counts_match_sentencepiece_with_tied_scores(seed):
    rng = random.Random(seed)
    pieces = [
        "▁",
        *(
            "".join(rng.choices("▁abcé", k=rng.randint(1, 4)))
            for _ in range(10 + 8 * seed)
        ),
    ]
    model_proto = build_tiny_model(
        UNIGRAM, {piece: -float(rng.randint(1, 3)) for piece in pieces}
    )
    model_proto = with_normalisation(
        model_proto, "nmt_nfkc_cf", seed % 2 == 0, seed % 4 < 2
    )
    texts = [
        "".join(rng.choices("  aabbcéÉx漢\n", k=rng.randint(0, 30))) for _ in range(500)
    ]
    assert counts_of(model_proto, texts) == list(
        map(len, SentencePieceProcessor(model_proto=model_proto).encode(texts))
    )


@pytest.mark.parametrize("cost", [0.01, 3.3, 1000.7, 70_000.1])
def test_near_tie_counts_match_sentencepiece_in_single_precision(cost):
    model_proto, texts = build_near_tie_case(cost)
    expected = list(
        map(len, SentencePieceProcessor(model_proto=model_proto).encode(texts))
    )
    assert counts_of(model_proto, texts, single_precision=True) == expected


def test_public_vocabulary_counts_match_sentencepiece_in_single_precision(small_dir):
    model_proto = public_model() + field(2, field(3, UNIGRAM))
    texts = [row["text"] or "" for row in read_table_rows(small_dir, "documents")]
    expected = list(
        map(len, SentencePieceProcessor(model_proto=model_proto).encode(texts))
    )
    assert counts_of(model_proto, texts, single_precision=True) == expected


def test_user_defined_pieces_count_as_one_token_and_skip_normalisation():
    rng = random.Random(9)
    model_proto = with_user_pieces(
        build_tiny_model(UNIGRAM, {"▁": -1.0, "a": -2.0, "x": -3.0}),
        ["<X>", "<X>a", "\n\n"],
    )
    model_proto = with_normalisation(model_proto, "nmt_nfkc_cf", True, True)
    texts = [
        "".join(rng.choices(["<X>", "<", "X", "a", " ", "\n"], k=rng.randint(0, 12)))
        for _ in range(500)
    ]
    assert counts_of(model_proto, texts) == list(
        map(len, SentencePieceProcessor(model_proto=model_proto).encode(texts))
    )


@pytest.fixture(scope="module")
def full_count():
    """Return a reference unigram token counter for the public vocabulary. It also sums scores in double precision."""
    model = PieceModel.parse(public_model())
    scores = [
        score if kind == NORMAL else min(model.scores)
        for score, kind in zip(model.scores, model.kinds)
    ]
    tokenizer = Unigram(
        [
            (piece.replace(" ", "▁"), score)
            for piece, score in zip(model.pieces, scores)
        ],
        0,
        True,
    )
    return lambda text: (
        len(tokenizer.tokenize(f" {text}".replace(" ", "▁"))) if text else 0
    )


def test_handles_edge_case_rows(spark, full_count):
    model = replace(PieceModel.parse(public_model()), algorithm=UNIGRAM)
    texts = [
        None,
        "",
        " ",
        "Hé\n😀 12",
        "Hé\n😀 12",
        "a" * 100_000,
        "many words " * 50_000,
    ]
    docs_df = spark.createDataFrame(
        [(text, "old", None) for text in texts],
        "text string, n_tokens string, lang string",
    )
    counts_df = count_tokens(docs_df, model)
    expected = list(map(full_count, texts))
    assert counts_df.columns == ["text", "lang", "n_tokens"]
    assert [row.n_tokens for row in counts_df.collect()] == expected
    assert tuple(token_totals(counts_df, "lang").first()) == (
        None,
        len(texts),
        sum(expected),
        max(expected),
    )
    assert count_tokens(docs_df.limit(0), model).collect() == []


def test_rejects_bpe_model(spark):
    with pytest.raises(ValueError, match="unigram"):
        count_tokens(spark.range(1), PieceModel.parse(public_model()))


def test_query_matches_reference_tokenizer(spark, small_dir, full_count):
    expected = {
        row["doc_id"]: full_count(row["text"])
        for row in read_table_rows(small_dir, "documents")
    }
    assert dict(queries.unigram_token_counts(spark, small_dir).collect()) == expected
