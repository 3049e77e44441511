"""SentencePiece model parsing, text normalisation with source offsets, and segmentation."""

import os
import re
import struct
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tabml.llm.batches import lengths_to_offsets, ragged_indices

# Enum values for the model type and piece type in the SentencePiece protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

_SPACE = ord(" ")
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model with `pieces`, `scores` and `kinds` indexed by token id.

    The word-start marker is stored as a plain space.
    """

    algorithm: int
    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    begin_piece: str = "<s>"
    end_piece: str = "</s>"
    unknown_text: str = " \N{DOUBLE QUESTION MARK} "
    character_map: bytes = b""
    add_dummy_prefix: bool = True
    remove_extra_spaces: bool = True

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a model from a local file. Spark ships the model to executors, so they do not need the file."""
        with open(path, "rb") as file:
            return cls.parse(file.read())

    @classmethod
    def parse(cls, model: bytes) -> "PieceModel":
        """Parse a serialised model, raising `ValueError` if it requires an unsupported feature."""
        sections: dict[int, list[bytes]] = {}
        for field_number, section in _fields(model):
            sections.setdefault(field_number, []).append(section)
        entries = [dict(_fields(entry)) for entry in sections.get(1, ())]
        trainer, normaliser, denormaliser = (
            dict(_fields(b"".join(sections.get(n, ())))) for n in (2, 3, 5)
        )
        kinds = tuple(entry.get(3, NORMAL) for entry in entries)
        requirements = {
            "unused pieces": UNUSED in kinds,
            "spaces as suffixes": trainer.get(24, False),
            "unescaped spaces": not normaliser.get(5, True)
            or any(b" " in entry[1] for entry in entries),
            "denormalisation": denormaliser.get(2, b""),
        }
        if unsupported := [
            feature for feature, required in requirements.items() if required
        ]:
            raise ValueError(f"models with {', '.join(unsupported)} are not supported")
        return cls(
            algorithm=trainer.get(3, UNIGRAM),
            pieces=tuple(
                entry[1].decode().replace(_SPACE_MARK, " ") for entry in entries
            ),
            scores=tuple(entry.get(2, 0.0) for entry in entries),
            kinds=kinds,
            begin_piece=trainer.get(46, cls.begin_piece.encode()).decode(),
            end_piece=trainer.get(47, cls.end_piece.encode()).decode(),
            unknown_text=trainer.get(44, cls.unknown_text.encode()).decode(),
            character_map=normaliser.get(2, b""),
            add_dummy_prefix=bool(normaliser.get(3, True)),
            remove_extra_spaces=bool(normaliser.get(4, True)),
        )

    def ids_of(self, *kinds: int) -> dict[str, int]:
        """Return a mapping from piece to token id for the given piece types."""
        return {
            piece: token_id
            for token_id, piece in enumerate(self.pieces)
            if self.kinds[token_id] in kinds
        }


def longest_match_pattern(pieces: Iterable[str]) -> str:
    """Build a regex that captures the longest piece matching at a given position."""
    return f"({'|'.join(map(re.escape, sorted(pieces, key=len, reverse=True)))})"


def _fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield `(field_number, value)` from a protobuf message of integers, floats, strings and nested messages."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        elif wire_type in (2, 5):
            size = read_varint() if wire_type == 2 else 4
            value, offset = message[offset : offset + size], offset + size
            yield field_number, (
                value if wire_type == 2 else struct.unpack("<f", value)[0]
            )
        else:
            raise ValueError("not a SentencePiece model")


class Normaliser:
    """Applies a model's normalisation rules and tracks the source offset of each output byte.

    The model's character map is a double-array trie of the byte sequences to replace, followed by their replacements.
    User-defined pieces take precedence over the map's rules and pass through unchanged.
    """

    def __init__(self, model: PieceModel):
        self._model = model
        trie_end = 4 + int.from_bytes(model.character_map[:4], "little")
        self._units = np.frombuffer(model.character_map[4:trie_end], "<u4").astype(
            np.int64
        )
        self._jumps = self._units >> 10 << ((self._units & 0x200) >> 6)
        protected = [
            piece.replace(" ", _SPACE_MARK) for piece in model.ids_of(USER_DEFINED)
        ]
        self._protected = (
            re.compile(f"(?={longest_match_pattern(protected)})".encode())
            if protected
            else None
        )
        replacements = bytearray(model.character_map[trie_end:])
        self._place_of = {}
        for piece in map(str.encode, protected):
            self._place_of[piece] = len(replacements)
            replacements += piece + b"\0"
        self._replacements = np.frombuffer(replacements, np.uint8)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and its source offsets: one per byte, plus a final end offset."""
        data, offsets, start = self._replace(np.frombuffer(text, np.uint8))
        end = len(text)
        if not self._model.remove_extra_spaces:
            start = 0
        elif len(data):
            run_start = np.maximum.accumulate(
                np.where(np.roll(data, 1) == _SPACE, 0, np.arange(len(data)))
            )
            is_extra_space = (data == _SPACE) & (
                (run_start == 0) | (offsets[run_start] != offsets)
            )
            data = data[~is_extra_space]
            offsets = offsets[~is_extra_space]

        normalised = data.tobytes()
        marker = _SPACE_MARK.encode()
        if marker in normalised:
            matches = np.flatnonzero(
                (data[:-2] == marker[0])
                & (data[1:-1] == marker[1])
                & (data[2:] == marker[2])
            )
            normalised = normalised.replace(marker, b" ")
            offsets = np.delete(offsets, [matches + 1, matches + 2])
        prefix = b" " if self._model.add_dummy_prefix and start < end else b""
        normalised = prefix + normalised
        offsets = np.concatenate(
            [[start] * len(prefix), offsets, [end]], dtype=np.int32, casting="unsafe"
        )
        if self._model.remove_extra_spaces:
            normalised = normalised.rstrip(b" ")
        return normalised, offsets[: len(normalised) + 1]

    def _replace(self, source: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Apply the character map.

        Returns the output bytes, their source offsets, and the source offset where leading whitespace ends. Anything
        that normalises to a single space counts as whitespace.
        """
        is_start = (source & 0xC0) != 0x80
        offsets = np.maximum.accumulate(
            np.arange(len(source), dtype=np.int32) * is_start
        )
        data, is_space = source, source == _SPACE
        if len(self._replacements):
            starts, lengths, values = self._longest_prefixes(
                source, np.flatnonzero(is_start)
            )
            match_idx, pos = ragged_indices(lengths - 1)
            widths = np.ones(len(source), np.int64)
            widths[starts[match_idx] + pos + 1] = is_start[
                starts[match_idx] + pos + 1
            ] = 0
            widths[starts] = (
                self._terminators[np.searchsorted(self._terminators, values)] - values
            )
            is_space[starts] = (widths[starts] == 1) & (
                self._replacements[values] == _SPACE
            )
            data = np.repeat(source, widths)
            offsets = np.repeat(offsets, widths)
            match_idx, pos = ragged_indices(widths[starts])
            data[lengths_to_offsets(widths)[starts][match_idx] + pos] = (
                self._replacements[values[match_idx] + pos]
            )
        return data, offsets, np.append(is_start & ~is_space, True).argmax()

    def _longest_prefixes(
        self, source: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, length and replacement offset of each non-overlapping leftmost-longest match."""
        lengths = np.zeros(len(source), np.int64)
        values = np.zeros(len(source), np.int64)
        if len(self._units):
            self._walk_trie(source, starts, lengths, values)
        for match in (
            self._protected.finditer(source.tobytes()) if self._protected else ()
        ):
            lengths[match.start()], values[match.start()] = (
                len(match[1]),
                self._place_of[match[1]],
            )
        selected, prev_end = [], 0
        for start in np.flatnonzero(lengths).tolist():
            if start >= prev_end:
                selected.append(start)
                prev_end = start + lengths[start]
        return np.array(selected, np.int64), lengths[selected], values[selected]

    def _walk_trie(
        self,
        source: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        values: np.ndarray,
    ) -> None:
        """Traverse the trie from all `starts` at once, writing each longest match to `lengths` and `values`."""
        nodes = np.full(len(starts), self._jumps[0])
        depth = 0
        while len(starts):
            labels = source[starts + depth]
            nodes ^= labels
            has_transition = (self._units[nodes] & 0x800000FF) == labels
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            is_match = (self._units[nodes] & 0x100) != 0
            nodes ^= self._jumps[nodes]
            lengths[starts[is_match]], values[starts[is_match]] = (
                depth,
                self._units[nodes[is_match]] & 0x7FFFFFFF,
            )
            in_bounds = starts + depth < len(source)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]


class Segmenter:
    """Splits normalised texts at boundaries that no piece can span, so segments can be tokenised independently.

    Most segments are words, and each distinct segment only needs to be tokenised once.
    """

    def __init__(self, model: PieceModel):
        pieces = [piece.encode() for piece in model.ids_of(NORMAL, USER_DEFINED)]
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for left, right in {pair for piece in pieces for pair in pairwise(piece)}:
            can_split[left, right] = False
        if BYTE not in model.kinds:
            # Without byte fallback, consecutive unknown characters merge into one piece.
            maybe_unknown = np.setdiff1d(
                np.arange(256), [piece[0] for piece in pieces if len(piece) == 1]
            )
            can_split[np.ix_(maybe_unknown, maybe_unknown)] = False
        self._may_cut = can_split.ravel()

    def __call__(
        self, texts: Sequence[bytes]
    ) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Return the distinct segments, all segments' dictionary indices, and each text's offset into the indices."""
        joined = b"".join(texts)
        text_starts = lengths_to_offsets([len(text) for text in texts])
        data = np.frombuffer(joined, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_starts] = True
        offsets = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(joined)
        )
        encoded = segments.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return (
            distinct,
            encoded.indices.to_numpy(),
            np.searchsorted(offsets, text_starts),
        )
