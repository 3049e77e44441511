"""Vectorized word tokenization and hashing for batches of texts, without allocating a Python object per word."""

from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np

from tabml.llm.batches import lengths_to_offsets, ragged_indices

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _make_translation_table(separators: Iterable[int]) -> bytes:
    """Build a translation table that lowercases A-Z and maps the separators to spaces."""
    separator_set = set(separators)
    return bytes(
        _SPACE if byte in separator_set else byte for byte in range(256)
    ).lower()


# Split words on either ASCII whitespace only or all non-alphanumeric ASCII characters.
SPLIT_ON_WHITESPACE = _make_translation_table(b" \t\n\v\f\r")
SPLIT_ON_PUNCTUATION = _make_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


class TokenisedTexts:
    """A batch of texts split into words, which are indexed consecutively across the batch.

    `folded` is the normalized buffer of all texts, where text `i` starts at `text_starts[i]`. Word `w` is
    `folded[starts[w]:ends[w]]`, and text `i` has `counts[i]` words starting at word index `first[i]`.
    """

    def __init__(self, texts: Sequence[bytes], folding: bytes):
        # Pad the buffer so the last word can be read in 8-byte chunks.
        self.folded = b" ".join([b"", *texts, b" " * 7]).translate(folding)
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        in_word = np.frombuffer(self.folded, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each word in bytes."""
        return self.ends - self.starts

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        chunks = np.ndarray(len(self.folded) - 7, "<u8", self.folded, strides=(1,))
        hashes = mix64(
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        )
        long_words = np.flatnonzero(self.lengths > 8)
        long_word_idx, chunk_idx = ragged_indices((self.lengths[long_words] - 1) // 8)
        word_idx = long_words[long_word_idx]
        offset = 8 * (chunk_idx + 1)
        tail = (
            chunks[self.starts[word_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths[word_idx] - offset, 8)]
        )
        np.add.at(hashes, word_idx, mix64(mix64(tail) + offset.view(np.uint64)))
        return hashes + self.lengths.view(np.uint64)

    def shingle_hashes(self, width: int) -> np.ndarray:
        """Return a 64-bit hash of the `width`-word shingle starting at each word, truncated at the end of its text."""
        return mix64(self._fold_ahead(self.hashes, width, _HASH_MULTIPLIER))

    def shingle_lengths(self, width: int) -> np.ndarray:
        """Return the byte length of the `width`-word shingle starting at each word, excluding separators."""
        return self._fold_ahead(self.lengths, width, 1)

    def per_text(self, values: np.ndarray, width: int) -> list[np.ndarray]:
        """Split per-word `values` by text, keeping only those that start a complete shingle.

        A non-empty text with fewer than `width` words is treated as a single shingle.
        """
        counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        return [
            values[start : start + count]
            for start, count in zip(self.first.tolist(), counts.tolist())
        ]

    def _fold_ahead(
        self, values: np.ndarray, width: int, multiplier: int
    ) -> np.ndarray:
        last_words = self.first[1:][self.counts > 0] - 1
        acc, shifted = values.copy(), values
        for _ in range(width - 1):
            shifted = np.roll(shifted, -1)
            shifted[last_words] = 0
            acc *= multiplier
            acc += shifted
        return acc


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than `np.unique` for short arrays."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_run_start
