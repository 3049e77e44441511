"""A Bloom filter over the word n-grams of test items, used to prefilter texts against all items in a single pass.

The filter discards most texts and has no false negatives. It is built in blocks with Spark and then broadcast, with
its size capped at `MAX_FILTER_BYTES`.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tabml.llm.batches import Batches, Columns, add_columns, map_batches, map_groups
from tabml.llm.words import SPLIT_ON_PUNCTUATION, TokenisedTexts, mix64
from tabml.sources.scratch import materialize

MAX_FILTER_BYTES = 128 << 20

_BLOCK_BITS = 1 << 20
_NUM_PROBES = 8


def filter_candidates(
    texts: DataFrame, items: DataFrame, words_needed: Callable[[int], int]
) -> DataFrame:
    """Return the `texts` that may share `words_needed(item word count)` consecutive words with any of the `items`.

    Both DataFrames must have a non-null `text` column of UTF-8 bytes. The filter is sized at one byte per byte of item
    text, up to `MAX_FILTER_BYTES`. Beyond that limit, the false positive rate increases.
    """
    num_bytes = min(
        items.agg(F.sum(F.length("text"))).first()[0] or 1, MAX_FILTER_BYTES
    )
    bitmap = np.zeros(
        (math.ceil(8 * num_bytes / _BLOCK_BITS), _BLOCK_BITS // 8), np.uint8
    )
    hash_windows = partial(_hash_windows_to_bits, words_needed, 8 * bitmap.size)
    bits_df = materialize(
        map_batches(
            items.select("text"), hash_windows, "words int, block int, bit int"
        ).distinct()
    )
    for block, bits in map_groups(
        bits_df, ["block"], _pack_block, "block int, bits binary"
    ).toLocalIterator():
        bitmap[block] = np.frombuffer(bits, np.uint8)
    lengths = [
        num_words for (num_words,) in bits_df.select("words").distinct().collect()
    ]
    probe = partial(
        _probe_bloom_filter,
        texts.sparkSession.sparkContext.broadcast(bitmap.ravel()),
        lengths,
    )
    return (
        add_columns(texts, col("text"), lambda: probe, "is_suspect boolean")
        .filter("is_suspect")
        .drop("is_suspect")
    )


def _places(hashes: np.ndarray, probe: int, bits: int) -> np.ndarray:
    return mix64(hashes + np.uint64(probe)) % np.uint64(bits)


def _hash_windows_to_bits(
    words_needed: Callable[[int], int], bits: int, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        words = TokenisedTexts(batch["text"].to_pylist(), SPLIT_ON_PUNCTUATION)
        window_sizes = list(map(words_needed, words.counts.tolist()))
        for length in set(window_sizes) - {0}:
            windows = words.per_text(words.shingle_hashes(length), length)
            hashes = np.concatenate(
                [
                    item_hashes
                    for item_hashes, size in zip(windows, window_sizes)
                    if size == length
                ]
            )
            for probe in range(_NUM_PROBES):
                yield np.full(len(hashes), length), *np.divmod(
                    _places(hashes, probe, bits), _BLOCK_BITS
                )


def _pack_block(places: pa.Table) -> Columns:
    is_set = np.zeros(_BLOCK_BITS, bool)
    is_set[places["bit"].to_numpy()] = True
    return [places["block"][0].as_py()], [
        np.packbits(is_set, bitorder="little").tobytes()
    ]


def _probe_bloom_filter(
    bloom_filter: Broadcast, lengths: Sequence[int], texts: pa.Array
) -> Columns:
    words = TokenisedTexts(texts.to_pylist(), SPLIT_ON_PUNCTUATION)
    bitmap = bloom_filter.value
    is_candidate = np.zeros(len(texts), bool)
    for length in lengths:
        hashes = words.shingle_hashes(length)
        starts = np.arange(len(words.starts))
        for probe in range(_NUM_PROBES):
            bit_positions = _places(hashes[starts], probe, 8 * len(bitmap))
            starts = starts[bitmap[bit_positions >> 3] >> (bit_positions & 7) & 1 == 1]
        is_candidate[np.searchsorted(words.first, starts, "right") - 1] = True
    return [is_candidate]
