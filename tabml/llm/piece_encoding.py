"""SentencePiece encoding and decoding. Encoding tracks each piece's byte offsets in the source text."""

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tabml.llm.batches import (
    Columns,
    TextCache,
    add_columns,
    from_list_array,
    lengths_to_offsets,
    to_list_array,
    sanitise_utf8,
)
from tabml.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    Normaliser,
    PieceModel,
    Segmenter,
    longest_match_pattern,
)
from tabml.llm.unigram import SinglePrecisionViterbi, best_path_pieces
from tabml.operators.layout import spread

_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    add_ends: bool = True,
    also_decode: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Encode every whole text with a BPE or unigram model, by default between its begin and end ids.

    Adds `ids` and `offsets`, in place of any columns with these names. Piece `i` came from the UTF-8 bytes of the text
    from `offsets[i]` up to `offsets[i + 1]`. The begin and end ids have empty spans, and a character that gives several
    pieces belongs to the last of them. A null text is encoded like an empty one, and broken UTF-8 as U+FFFD.

    Unigram scores add up over the whole text in single precision, so near ties fall as in the sentencepiece library.

    `also_decode` does `decode_pieces` in the same pass, so that the ids need not travel to Python again.
    """
    if model.algorithm not in (BPE, UNIGRAM):
        raise ValueError("encoding needs a BPE or unigram model")
    if (
        add_ends
        and not {model.begin_piece, model.end_piece} <= model.ids_of(CONTROL).keys()
    ):
        raise ValueError("the model has no begin and end pieces")
    make_encoder = partial(
        _make_round_trip_encoder if also_decode else PieceEncoder, model, add_ends
    )
    schema = "ids array<int>, offsets array<int>" + ", decoded string" * also_decode
    return add_columns(
        spread(docs), sanitise_utf8(text_column).cast("binary"), make_encoder, schema
    )


def _make_round_trip_encoder(
    model: PieceModel, add_ends: bool
) -> Callable[[pa.Array], Columns]:
    encode = PieceEncoder(model, add_ends)
    decode = PieceDecoder(model)

    def encode_and_decode(texts: pa.Array) -> Columns:
        ids, offsets = encode(texts)
        return ids, offsets, *decode(ids)

    return encode_and_decode


def decode_pieces(
    encoded_df: DataFrame, model: PieceModel, ids_column: str = "ids"
) -> DataFrame:
    """Decode piece ids into a `decoded` text column, replacing any existing column with that name.

    A null array decodes to an empty string, and each byte piece that is not part of valid UTF-8 decodes to U+FFFD.
    Null and out-of-vocabulary ids are decoded as the unknown piece.
    """
    ids = coalesce(ids_column, F.array())
    return add_columns(encoded_df, ids, partial(PieceDecoder, model), "decoded string")


class PieceEncoder:
    """Encodes batches of UTF-8 texts into piece ids and byte offsets."""

    def __init__(self, model: PieceModel, add_ends: bool):
        self._normalise = Normaliser(model)
        self._segment = Segmenter(model)
        self._id_of = model.ids_of(NORMAL, USER_DEFINED)
        self._unknown_id = model.kinds.index(UNKNOWN)
        byte_ids = model.ids_of(BYTE)
        control_ids = model.ids_of(CONTROL)
        self._id_of_byte = [
            byte_ids.get(f"<0x{byte:02X}>", self._unknown_id) for byte in range(256)
        ]
        bos_eos_ids = (
            [control_ids[model.begin_piece], control_ids[model.end_piece]]
            if add_ends
            else []
        )
        self._ends = np.array(bos_eos_ids, np.int32)
        self._widths = np.ones(len(model.pieces), np.int32)
        self._widths[list(self._id_of.values())] = [
            len(piece.encode()) for piece in self._id_of
        ]
        if model.algorithm == UNIGRAM:
            viterbi = SinglePrecisionViterbi(
                model,
                lambda segment, steps: self._pack(best_path_pieces(segment, steps)),
            )
            self._ids = partial(_encode_with_context, viterbi)
        else:
            split = _make_bpe_splitter(model)
            self._ids = partial(
                _encode_context_free,
                partial(
                    TextCache().results, lambda segment: self._pack(split(segment))
                ),
            )

    def __call__(self, texts: pa.Array) -> Columns:
        normalised, source_offsets = zip(*map(self._normalise, texts.to_pylist()))
        ids_per_text = self._ids(*self._segment(normalised))
        return [
            to_list_array(column)
            for column in zip(*map(self._project, ids_per_text, source_offsets))
        ]

    def _project(
        self, ids: np.ndarray, source_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map piece boundaries to source offsets, merging consecutive unknown bytes into one piece."""
        offsets = source_offsets[lengths_to_offsets(self._widths[ids])]
        if (is_unknown := ids == self._unknown_id).any():
            repeated_unknowns = np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1
            ids = np.delete(ids, repeated_unknowns)
            offsets = np.delete(offsets, repeated_unknowns)
        if not len(self._ends):
            return ids, offsets
        ids = np.concatenate([self._ends[:1], ids, self._ends[1:]])
        return ids, np.concatenate([offsets[:1], offsets, offsets[-1:]])

    def _pack(self, symbols: Iterable[str]) -> bytes:
        """Pack a segment's piece ids into bytes, using byte fallback for out-of-vocabulary characters."""
        ids, piece_to_id = array("i"), self._id_of
        for symbol in symbols:
            if symbol in piece_to_id:
                ids.append(piece_to_id[symbol])
            else:
                ids.extend(self._id_of_byte[byte] for byte in symbol.encode())
        return ids.tobytes()


def _encode_context_free(
    pack_all: Callable[[list[str]], list[bytes]],
    distinct: list[str],
    segments: np.ndarray,
    first_segments: np.ndarray,
) -> list[np.ndarray]:
    """Return each text's ids, for models that encode a segment independently of its context."""
    packed_ids = pack_all(distinct)
    offsets = lengths_to_offsets(list(map(len, packed_ids))) // 4
    ids_per_segment = pa.ListArray.from_arrays(
        offsets, np.frombuffer(b"".join(packed_ids), np.int32)
    ).take(segments)
    return np.split(
        ids_per_segment.flatten().to_numpy(),
        ids_per_segment.offsets.to_numpy()[first_segments[1:-1]],
    )


def _encode_with_context(
    paths: SinglePrecisionViterbi,
    distinct: list[str],
    segments: np.ndarray,
    first_segments: np.ndarray,
) -> list[np.ndarray]:
    """Return each text's ids, for models where a segment's encoding depends on the preceding segments."""
    texts = (
        map(distinct.__getitem__, indices)
        for indices in np.split(segments, first_segments[1:-1])
    )
    return [np.frombuffer(b"".join(paths(text)), np.int32) for text in texts]


def _make_bpe_splitter(model: PieceModel) -> Callable[[str], Iterable[str]]:
    """Return a function that splits a segment into BPE pieces and out-of-vocabulary characters."""
    merge = partial(
        _apply_bpe_merges,
        {
            piece: -model.scores[piece_id]
            for piece, piece_id in model.ids_of(NORMAL).items()
        },
    )
    if USER_DEFINED not in model.kinds:
        return merge
    user_defined_pattern = re.compile(longest_match_pattern(model.ids_of(USER_DEFINED)))

    def split_with_user_defined(segment: str) -> Iterator[str]:
        for i, part in enumerate(user_defined_pattern.split(segment)):
            yield from [part] if i % 2 else merge(part)

    return split_with_user_defined


def _apply_bpe_merges(cost_of: dict[str, float], segment: str) -> Iterable[str]:
    """Apply byte-pair encoding by repeatedly merging the lowest-cost adjacent pair, leftmost first on ties."""
    # Each symbol is stored at the index of its first character. Merging into the left neighbour leaves it empty.
    symbols = [*segment, ""]
    prev_index = list(range(-1, len(segment)))
    pairs = enumerate(map(str.__add__, segment, segment[1:]))
    heap = [(cost_of[pair], i, pair) for i, pair in pairs if pair in cost_of]
    heapify(heap)
    while heap:
        _, left, piece = heappop(heap)
        right = left + len(symbols[left])
        if symbols[left] + symbols[right] != piece or not symbols[right]:
            continue
        symbols[left], symbols[right] = piece, ""
        next_index = left + len(piece)
        prev_index[next_index] = left
        if left and (pair := symbols[prev_index[left]] + piece) in cost_of:
            heappush(heap, (cost_of[pair], prev_index[left], pair))
        if symbols[next_index] and (pair := piece + symbols[next_index]) in cost_of:
            heappush(heap, (cost_of[pair], left, pair))
    return filter(None, symbols)


class PieceDecoder:
    """Decodes batches of piece id lists into text."""

    def __init__(self, model: PieceModel):
        def get_surface_bytes(piece: str, piece_type: int) -> bytes:
            if piece_type == BYTE:
                return bytes.fromhex(piece[3:5])
            return (
                {CONTROL: "", UNKNOWN: model.unknown_text}
                .get(piece_type, piece)
                .encode()
            )

        self._model = model
        self._surfaces = pa.array(
            map(get_surface_bytes, model.pieces, model.kinds), pa.binary()
        )
        self._is_control = np.array(model.kinds) == CONTROL
        self._unknown_id = model.kinds.index(UNKNOWN)

    def __call__(self, id_lists: pa.Array) -> Columns:
        return [[self._decode(ids) for ids in from_list_array(id_lists)]]

    def _decode(self, ids: np.ndarray) -> str:
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id
        ).astype(np.int64)
        # Split at control ids so that bytes on either side cannot combine into one character.
        boundaries = [-1, *np.flatnonzero(self._is_control[ids]).tolist(), len(ids)]
        text = "".join(
            self._join(ids[start + 1 : end])
            for start, end in pairwise(boundaries)
            if end > start + 1
        )
        return text[self._added_spaces(ids) :]

    def _join(self, ids: np.ndarray) -> str:
        surfaces = self._surfaces.take(ids)
        text_bytes = surfaces.buffers()[2][: surfaces.total_values_length].to_pybytes()
        try:
            return text_bytes.decode()
        except UnicodeDecodeError:
            return _INVALID_BYTE_PATTERN.sub(
                "\N{REPLACEMENT CHARACTER}", text_bytes.decode(errors="surrogateescape")
            )

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces that come from normalisation rather than the source text."""
        model, num_spaces = self._model, 0
        for piece_id in (
            ids if model.add_dummy_prefix or model.remove_extra_spaces else ()
        ):
            if model.kinds[piece_id] != CONTROL:
                num_spaces += model.pieces[piece_id].startswith(" ")
                if model.pieces[piece_id] != " " or not model.remove_extra_spaces:
                    break
        return num_spaces
