"""Detection of licence texts and notices in documents.

Each template is assigned a `scale`, a power of two at least 1.25 times its length. Documents are split into sliding
windows of `2 * scale` shingles with 50% overlap, so every occurrence fits entirely in one window. Windows and templates
are joined on their MinHash LSH bands, and each candidate pair is verified by exact containment.

Shingles that appear in no template cannot contribute to a match, so a Bloom filter removes them first. Windows around
the same notice then become identical, and each distinct window is hashed and verified once for the whole corpus.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    log2,
    max_by,
    md5,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tabml.llm.batches import Columns, add_columns, to_utf8_bytes, to_list_array
from tabml.llm.words import SPLIT_ON_PUNCTUATION, TokenisedTexts
from tabml.operators.joins import join_lookup
from tabml.operators.layout import spread
from tabml.sources.scratch import materialize

SHINGLE_WORDS = 3
HASHES_PER_BAND = 2

_WINDOW_SLACK_FACTOR = 1.25
_FILTER_BITS = 22
_WINDOWS_SCHEMA = "windows array<struct<scale: bigint, found: array<struct<shingle: bigint, start: bigint, end: bigint>>>>"


def min_lsh_bands(jaccard: float, miss_chance: float) -> int:
    """Return the fewest LSH bands that give a false negative rate of at most `miss_chance` at similarity `jaccard`."""
    return math.ceil(math.log(miss_chance) / math.log1p(-(jaccard**HASHES_PER_BAND)))


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    containment: float = 0.8,
    miss_chance: float = 1e-4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find the `templates` (`license, text`) that meet the `containment` threshold in some window of each document.

    Containment is the fraction of a template's distinct three-word shingles found in the window, ignoring case and
    punctuation. The number of bands is chosen so that even the weakest qualifying match has a false negative rate of
    at most `miss_chance`. There are no false positives.

    Returns one row per input row: the id, `licenses` (sorted names) and `matches` (`start` and `end` as UTF-8 byte
    offsets, `license` and `containment`, in text order). Only the best match per template is reported. It is suppressed
    if an overlapping match has higher containment, or equal containment and more shingles; exact ties are all kept.
    Null texts have no matches, templates with a null name or fewer than three words are skipped, and other columns
    are ignored.
    """
    if not 0 < containment <= 1 or not 0 < miss_chance < 1:
        raise ValueError(
            f"containment and miss_chance must be shares, not {containment} and {miss_chance}"
        )
    doc_key = struct(
        col(id_column).alias("id"), xxhash64(text_column).alias("text_hash")
    ).alias("key")
    template_shingles = materialize(_shingle_templates(templates, containment))
    # Jaccard lower bound: a match shares at least `needed` shingles, and a window has at most `2 * scale`.
    jaccard_bound = col("needed") / (
        2 * col("scale") + size("shingles") - col("needed")
    )
    scale_stats = (
        template_shingles.groupBy("scale")
        .agg(F.min("needed"), F.min(jaccard_bound))
        .collect()
    )
    bands_by_scale = {
        scale: min_lsh_bands(min_jaccard, miss_chance)
        for scale, _, min_jaccard in scale_stats
    }

    find_windows = partial(
        _find_candidate_windows,
        _build_bloom_filter(template_shingles),
        {scale: min_overlap for scale, min_overlap, _ in scale_stats},
    )
    texts = spread(docs.select(id_column, text_column)).select(
        doc_key, to_utf8_bytes(text_column).alias("text")
    )
    doc_windows = materialize(
        add_columns(texts, col("text"), lambda: find_windows, _WINDOWS_SCHEMA).drop(
            "text"
        )
    )
    content = struct(
        "scale", sort_array(array_distinct("found.shingle")).alias("shingles")
    )
    windows = doc_windows.select("key", inline("windows")).withColumn(
        "content", content
    )
    windows = windows.withColumn("window", md5(to_json("content")))

    distinct_windows = materialize(windows.select("window", "content.*").distinct())
    window_matches = materialize(
        _match_windows(distinct_windows, template_shingles, bands_by_scale)
    )
    doc_matches = materialize(
        _best_matches(join_lookup(windows.drop("content"), window_matches, ["window"]))
    )
    result_df = join_lookup(doc_windows.select("key"), doc_matches, ["key"], "left")
    result_df = result_df.select(
        col("key.id").alias("id"), coalesce("matches", array()).alias("matches")
    )
    licenses = sort_array(array_distinct("matches.license"))
    return result_df.select(
        col("id").alias(id_column), licenses.alias("licenses"), "matches"
    )


def _shingle_templates(templates: DataFrame, containment: float) -> DataFrame:
    valid_df = (
        templates.select("license", "text").filter("license is not null").distinct()
    )
    shingled_df = add_columns(
        valid_df,
        to_utf8_bytes("text"),
        lambda: _shingle_texts,
        "in_order array<bigint>",
    )
    shingles = array_distinct("in_order")
    return shingled_df.filter(size("in_order") > 0).select(
        monotonically_increasing_id().alias("template"),
        "license",
        shingles.alias("shingles"),
        F.pow(2, ceil(log2(_WINDOW_SLACK_FACTOR * size("in_order"))))
        .cast("bigint")
        .alias("scale"),
        ceil(F.round(containment * size(shingles), 9)).alias("needed"),
    )


def _shingle_texts(texts: pa.Array) -> Columns:
    words = TokenisedTexts(texts.to_pylist(), SPLIT_ON_PUNCTUATION)
    shingles = words.per_text(
        words.shingle_hashes(SHINGLE_WORDS).view(np.int64), SHINGLE_WORDS
    )
    return [
        to_list_array(
            [
                hashes if num_words >= SHINGLE_WORDS else hashes[:0]
                for hashes, num_words in zip(shingles, words.counts)
            ]
        )
    ]


def _build_bloom_filter(template_shingles: DataFrame) -> Broadcast:
    """Broadcast a fixed-size Bloom filter, indexed by the two lowest `_FILTER_BITS`-bit slices of each shingle hash."""
    bit_indices = (
        shiftright("col", shift).bitwiseAND((1 << _FILTER_BITS) - 1)
        for shift in (0, _FILTER_BITS)
    )
    set_bits = (
        template_shingles.select(explode("shingles"))
        .select(explode(array(*bit_indices)))
        .distinct()
        .toArrow()
    )
    bitmap = np.zeros(1 << _FILTER_BITS, bool)
    bitmap[set_bits["col"].to_numpy()] = True
    return template_shingles.sparkSession.sparkContext.broadcast(bitmap)


def _find_candidate_windows(
    bloom_filter: Broadcast, needed_at_scale: dict[int, int], texts: pa.Array
) -> Columns:
    words = TokenisedTexts(texts.to_pylist(), SPLIT_ON_PUNCTUATION)
    shingles = words.shingle_hashes(SHINGLE_WORDS).view(np.int64)
    bitmap = bloom_filter.value
    hits = np.flatnonzero(bitmap[shingles & len(bitmap) - 1])
    hits = hits[bitmap[shingles[hits] >> _FILTER_BITS & len(bitmap) - 1]]
    rows = np.searchsorted(words.first, hits, "right") - 1
    is_complete = hits + SHINGLE_WORDS <= words.first[rows + 1]
    hits, rows = hits[is_complete], rows[is_complete]

    def iter_windows(
        row: int, row_hits: np.ndarray
    ) -> Iterator[tuple[int, list[tuple]]]:
        text_start = words.text_starts[row]
        positions = row_hits - words.first[row]
        starts = words.starts[row_hits] - text_start
        ends = words.ends[row_hits + SHINGLE_WORDS - 1] - text_start
        shingle_spans = list(
            zip(shingles[row_hits].tolist(), starts.tolist(), ends.tolist())
        )
        for scale, min_overlap in needed_at_scale.items():
            # Skip windows whose first half is empty, since the next window contains all their hits.
            window_starts = np.unique(positions // scale) * scale
            for start, end in np.searchsorted(
                positions, [window_starts, window_starts + 2 * scale]
            ).T.tolist():
                if end - start >= min_overlap:
                    yield scale, shingle_spans[start:end]

    windows = [[] for _ in range(len(texts))]
    rows_with_hits, row_offsets = np.unique(rows, return_index=True)
    for row, row_hits in zip(rows_with_hits, np.split(hits, row_offsets[1:])):
        windows[row] = list(iter_windows(row, row_hits))
    return [windows]


def _band_keys(bands_by_scale: dict[int, int]) -> Column:
    """Explode `shingles` into one join key per MinHash band. Only sets with the same `scale` can collide."""

    def compute_minhash(band: Column, hash_index: int) -> Column:
        return array_min(
            transform(
                "shingles", lambda shingle: xxhash64(band, lit(hash_index), shingle)
            )
        )

    def hash_band(band: Column) -> Column:
        return xxhash64(
            "scale",
            band,
            *(
                compute_minhash(band, hash_index)
                for hash_index in range(HASHES_PER_BAND)
            ),
        )

    num_bands = coalesce(
        *(
            when(col("scale") == scale, count)
            for scale, count in bands_by_scale.items()
        ),
        lit(1),
    )
    return explode(transform(sequence(lit(1), num_bands), hash_band)).alias("band")


def _match_windows(
    windows: DataFrame, template_shingles: DataFrame, bands_by_scale: dict[int, int]
) -> DataFrame:
    """Return the window-template pairs that collide in an LSH band and meet the containment threshold."""
    lsh_index = materialize(
        template_shingles.select("template", _band_keys(bands_by_scale))
    )
    candidates_df = (
        join_lookup(
            windows.select("window", _band_keys(bands_by_scale)), lsh_index, ["band"]
        )
        .drop("band")
        .distinct()
    )
    candidates_df = materialize(
        candidates_df.join(
            windows.select("window", col("shingles").alias("in_window")), "window"
        )
    )
    pairs_df = join_lookup(candidates_df, template_shingles, ["template"])
    pairs_df = pairs_df.withColumn("common", array_intersect("shingles", "in_window"))
    containment = (size("common") / size("shingles")).alias("containment")
    return pairs_df.filter(size("common") >= col("needed")).select(
        "window", "template", "license", "common", containment
    )


def _best_matches(matches: DataFrame) -> DataFrame:
    matched_spans = F.filter(
        "found", lambda span: array_contains("common", span["shingle"])
    )
    start = array_min(matched_spans["start"])
    end = array_max(matched_spans["end"])
    rank = struct("containment", size("common").alias("size"))
    match = struct(
        start.alias("start"),
        end.alias("end"),
        "license",
        "containment",
        rank.alias("rank"),
    )
    sort_key = struct(
        "containment", (start - end).alias("tightness"), (-start).alias("earliness")
    )
    best_per_template = matches.groupBy("key", "template").agg(
        max_by(match, sort_key).alias("match")
    )

    def is_suppressed(candidate: Column) -> Column:
        overlapping = F.filter(
            "all",
            lambda other: (other.start < candidate.end) & (candidate.start < other.end),
        )
        return array_max(overlapping["rank"]) > candidate.rank

    top_matches = transform(
        F.filter("all", lambda m: ~is_suppressed(m)), lambda m: m.dropFields("rank")
    )
    doc_matches = best_per_template.groupBy("key").agg(
        collect_set("match").alias("all")
    )
    return doc_matches.select("key", sort_array(top_matches).alias("matches"))
