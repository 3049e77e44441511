"""Test token IDs, offsets and decoded text against the SentencePiece library."""

import hashlib
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tabml.llm import queries
from tabml.llm.piece_encoding import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from tabml.llm.piece_model import BPE, UNIGRAM, PieceModel
from tests.llm.helpers import read_table_rows
from tests.llm.piece_models import (
    field,
    build_near_tie_case,
    public_model,
    build_tiny_model,
    with_normalisation,
    with_user_pieces,
)

# Synthetic fragments covering ligatures, combining marks, control characters, the whitespace marker and special tokens.
TEXT_FRAGMENTS = [
    " ",
    " ",
    " " * 9,
    "\n",
    "\r",
    "\t",
    "\0",
    "\x01",
    "\xa0",
    "　",
    "▁",
    "a",
    "b",
    "aaa",
    "the",
    "ing",
    "X",
    "1",
]
TEXT_FRAGMENTS += [
    ".",
    ");",
    "é",
    "é",
    "ﬁ",
    "㍿",
    "¨",
    "ｶﾞ",
    "漢",
    "😀",
    "\U000e0041",
    "�",
    "<s>",
    "</s>",
    "<0x41>",
]
# User-defined pieces that overlap each other, contain the whitespace marker, or would be changed by normalisation.
USER_PIECES = ["Xa", "Xab", "aaab", "b1", "\n\n", "▁X.", "ﬁ1", "漢😀", "㍿"]
TIED_SCORES = dict.fromkeys("▁abthe", -2.0) | {
    "aa": -4.0,
    "ab": -3.0,
    "▁a": -4.0,
    "a▁a": -1.0,
    "th": -3.0,
    "he": -3.0,
}
MODELS = {
    "user pieces": lambda: with_user_pieces(public_model(), USER_PIECES),
    "user pieces, folding": lambda: with_user_pieces(MODELS["folding"](), USER_PIECES),
    "unigram": lambda: build_tiny_model(UNIGRAM, TIED_SCORES),
    "unigram, folding": lambda: with_normalisation(
        MODELS["unigram"](), "nmt_nfkc_cf", True, True
    ),
    "unigram, user pieces": lambda: with_user_pieces(
        build_tiny_model(UNIGRAM, {"▁": -1.0, "a": -2.0}), USER_PIECES
    ),
    "public": public_model,
    "folding": lambda: with_normalisation(public_model(), "nmt_nfkc_cf", True, True),
    "spaces kept": lambda: with_normalisation(public_model(), "nmt_nfkc", True, False),
    "no prefix": lambda: with_normalisation(public_model(), "nfkc", False, True),
    "no bytes": lambda: build_tiny_model(
        BPE,
        dict.fromkeys("▁ab", -5.0) | {"aa": -1.0, "ab": -1.0, "▁a": -2.0, "a▁a": -0.5},
    ),
}


@pytest.mark.parametrize("name", MODELS)
def test_ids_and_offsets_match_sentencepiece(name):
    model_proto = MODELS[name]()
    rng = random.Random(4)
    reference = SentencePieceProcessor(model_proto=model_proto)
    encoder = PieceEncoder(PieceModel.parse(model_proto), False)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12))) for _ in range(3000)
    ]
    all_ids, all_offsets = encoder(pa.array(texts, pa.binary()))
    for text, ids, offsets in zip(
        texts, all_ids.to_pylist(), all_offsets.to_pylist(), strict=True
    ):
        expected = reference.encode_as_offset_mapping(text)
        assert ids == expected["ids"], ascii(text)
        char_offsets = [len(text.encode()[:offset].decode()) for offset in offsets]
        assert list(pairwise(char_offsets)) == expected["offsets"], ascii(text)


@pytest.mark.parametrize("cost", [0.01, 3.3, 1000.7, 70_000.1])
def test_near_ties_in_long_texts_match_sentencepiece(cost):
    model_proto, texts = build_near_tie_case(cost)
    ids, _ = PieceEncoder(PieceModel.parse(model_proto), False)(
        pa.array(texts, pa.binary())
    )
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=model_proto).encode(
        texts
    )


@pytest.mark.parametrize("name", MODELS)
def test_decoding_random_ids_matches_sentencepiece(name):
    model_proto = MODELS[name]()
    rng = random.Random(5)
    reference = SentencePieceProcessor(model_proto=model_proto)
    pieces = [
        "<unk>",
        "<s>",
        "</s>",
        "▁",
        "▁▁",
        "▁a",
        "a",
        "<0x20>",
        "<0xC3>",
        "<0xA9>",
        "<0xE2>",
        "<0x96>",
        "<0x81>",
    ]
    id_sequences = [
        reference.piece_to_id(rng.choices(pieces, k=rng.randint(1, 6)))
        for _ in range(3000)
    ]
    (decoded,) = PieceDecoder(PieceModel.parse(model_proto))(pa.array(id_sequences))
    for ids, text in zip(id_sequences, decoded, strict=True):
        assert text == reference.decode(ids), reference.id_to_piece(ids)


def test_edge_case_rows_round_trip(spark):
    model = PieceModel.parse(public_model())
    reference = SentencePieceProcessor(model_proto=public_model())
    texts = [
        None,
        "",
        "Hé 😀",
        "Hé 😀",
        "a" * 100_000,
        " " * 50_000,
        "many words " * 50_000,
    ]
    docs_df = spark.createDataFrame(
        [(text, "replaced") for text in texts], "text string, IDS string"
    )
    rows = decode_pieces(encode_pieces(docs_df, model), model).collect()
    assert list(rows[0].asDict()) == ["text", "ids", "offsets", "decoded"]
    for text, row in zip((text or "" for text in texts), rows, strict=True):
        assert row.ids == [1, *reference.encode(text), 2] and row.decoded == text
        assert len(row.offsets) == len(row.ids) + 1 and row.offsets[-1] == len(
            text.encode()
        )
    assert encode_pieces(docs_df.limit(0), model).collect() == []


def test_handles_invalid_utf8_and_invalid_ids(spark):
    model = PieceModel.parse(public_model())
    invalid_utf8_df = spark.sql("select cast(x'61ff' as string) as text")
    assert (
        decode_pieces(encode_pieces(invalid_utf8_df, model), model).first().decoded
        == "a�"
    )
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None],), ([-1, 99_999],)], "ids array<int>"
    )
    assert [row.decoded for row in decode_pieces(ids_df, model).collect()] == [
        "",
        "",
        " ⁇ ",
        " ⁇  ⁇ ",
    ]


def test_rejects_unsupported_models(spark):
    with pytest.raises(ValueError, match="suffixes"):
        PieceModel.parse(public_model() + field(2, field(24, True)))
    word_model_type = 3
    with pytest.raises(ValueError, match="BPE or unigram"):
        encode_pieces(
            spark.range(1),
            PieceModel.parse(build_tiny_model(word_model_type, {"a": -1.0})),
        )


def test_query_digests_match_sentencepiece(spark, small_dir):
    reference = SentencePieceProcessor(model_proto=public_model())
    expected = []
    for row in read_table_rows(small_dir, "documents"):
        ids = reference.encode(row["text"], add_bos=True, add_eos=True)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (np.array(ids, "<u4"), reference.decode(ids).encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(
        map(tuple, queries.piece_digests(spark, small_dir).collect())
    ) == sorted(expected)
