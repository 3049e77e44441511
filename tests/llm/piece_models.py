"""Serialised SentencePiece models for tests: variants of the public model, and tiny synthetic ones."""

import random
import struct
from pathlib import Path

import sentencepiece

from tabml.llm.piece_model import UNIGRAM, tokenizer_path
from tabml.llm.queries import PIECE_MODEL


def _encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def field(field_number, value):
    """Encode one protobuf field. Appending it to a message overrides or extends an earlier occurrence."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def public_model():
    return Path(tokenizer_path(PIECE_MODEL)).read_bytes()


def with_normalisation(model, rule_name, add_dummy_prefix, remove_extra_spaces):
    spec = sentencepiece.SentencePieceNormalizer(
        rule_name=rule_name
    ).serialized_normalizer_spec()
    return model + field(
        3,
        spec
        + field(3, add_dummy_prefix)
        + field(4, remove_extra_spaces)
        + field(5, True),
    )


def with_user_pieces(model, pieces):
    return model + b"".join(
        field(1, field(1, piece.encode()) + field(2, 0.0) + field(3, 4))
        for piece in pieces
    )


def build_tiny_model(model_type, scores):
    """Build a minimal model without byte-fallback pieces."""
    pieces = [
        ("<unk>", 0.0, 2),
        ("<s>", 0.0, 3),
        ("</s>", 0.0, 3),
        *((*entry, 1) for entry in scores.items()),
    ]
    entries = (
        field(1, field(1, piece.encode()) + field(2, score) + field(3, kind))
        for piece, score, kind in pieces
    )
    return (
        b"".join(entries)
        + field(2, field(3, model_type))
        + field(3, field(1, b"identity"))
    )


def build_near_tie_case(cost_per_char):
    """Build a synthetic unigram model and long texts of repeated words.

    Every segmentation costs about `cost_per_char` per character, so their scores are nearly tied.
    """
    rng = random.Random(cost_per_char)
    pieces = [
        "▁",
        "a",
        "b",
        *("".join(rng.choices("aabbé", k=rng.randint(2, 5))) for _ in range(40)),
    ]
    scores = {
        piece: -cost_per_char * len(piece) * rng.uniform(1 - 1e-5, 1 + 1e-5)
        for piece in pieces
    }
    words = [
        "".join(rng.choices("aaaaaaaabbbbbbbbéx", k=rng.randint(1, 12)))
        for _ in range(60)
    ]
    texts = [
        " ".join(rng.choices(words, k=num_words))
        for num_words in (0, 1, 5, 50, 300, 300, 8000)
    ]
    return with_user_pieces(build_tiny_model(UNIGRAM, scores), ["xa", "bxb"]), [
        *texts,
        texts[-2].replace(" ", ""),
    ]
