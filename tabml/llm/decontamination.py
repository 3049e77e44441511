"""Detect and remove test set contamination in training documents.

Test items are broadcast and indexed in a `SuffixAutomaton`, so documents are scanned without a shuffle. If the items do
not fit in one automaton, they are split into shards. An n-gram prefilter then selects the few candidate texts, and all
shards but the last scan only those, so the number of passes over the corpus does not grow with the number of shards.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    length,
    lit,
    sha2,
    struct,
)

from tabml.llm.batches import Columns, add_columns, to_utf8_bytes
from tabml.llm.suffix_automaton import SuffixAutomaton
from tabml.llm.window_filter import filter_candidates
from tabml.llm.words import SPLIT_ON_PUNCTUATION, TokenisedTexts
from tabml.operators.joins import join_lookup
from tabml.operators.layout import spread
from tabml.operators.ordering import with_running_totals
from tabml.sources.scratch import materialize

SHARD_BYTES = 1 << 20

_MATCH_SCHEMA = (
    "n_words bigint, n_hit bigint, longest_match bigint, item_ids array<string>, "
    "spans array<struct<start: bigint, end: bigint>>, remainder string"
)
_FILTER_NGRAM_SIZE = 3
_FILTER_BITS = 22


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for a match: `window` consecutive words of an item, or a run covering a `coverage` fraction of it."""

    window: int = 10
    coverage: float = 1.0

    def __post_init__(self):
        if self.window < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                f"need a positive window and a coverage above 0 and up to 1, not {self}"
            )

    def words_needed(self, item_word_count: int) -> int:
        """Return the minimum match length, in words, for an item of the given length."""
        return min(self.window, math.ceil(round(self.coverage * item_word_count, 9)))


def find_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate documents with the passages that match test items in `items_df` (`item_id, text`).

    Text is split into words on non-alphanumeric ASCII characters, with A-Z lowercased. Every row is returned with these
    columns, replacing any with the same names: `n_words`, `n_hit` (number of matched words), `longest_match` (the
    longest run of one item's words that ends in a match), `item_ids` (the matched items, as sorted distinct strings)
    and `spans` (the UTF-8 byte ranges of the matches, merged and sorted).

    Documents and items whose text is null or has no words never match. An item with a null id can match but is omitted
    from `item_ids`. Each automaton holds up to `shard_bytes` of item text, plus at most one more item.
    """
    scanned_df = _scan_shards(
        _pack_rows(docs_df, text_column),
        _shard_items(items_df, shard_bytes),
        thresholds,
    )
    match_columns = ["n_words", "n_hit", "longest_match", "item_ids", "spans"]
    return scanned_df.select(
        *(
            scanned_df.row[name].alias(name)
            for name in docs_df.columns
            if name.lower() not in match_columns
        ),
        *match_columns,
    )


def remove_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    text_column: str = "text",
    length_column: str | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove the spans found by `find_contamination` from each text, preserving unmatched rows and all columns.

    A document is dropped if no words remain, or if concatenating the remaining text creates a new match. For modified
    texts, `length_column` is updated to the new character count.
    """
    shards = _shard_items(items_df, shard_bytes)
    clean_df = _scan_shards(
        _pack_rows(docs_df, text_column), shards, thresholds
    ).filter("n_hit = 0 or remainder is not null")
    clean_df = clean_df.selectExpr("row", "remainder as rest")
    if unchecked_shards := shards[:-1]:
        clean_df = _scan_shards(
            materialize(clean_df).withColumn("text", to_utf8_bytes("rest")),
            unchecked_shards,
            thresholds,
        ).filter("n_hit = 0")
    updates = {text_column: col("rest"), length_column: length("rest")}
    columns = (
        coalesce(updates.get(name, lit(None)), col("row")[name]).alias(name)
        for name in docs_df.columns
    )
    return clean_df.select(*columns)


def _pack_rows(docs_df: DataFrame, text_column: str) -> DataFrame:
    """Select `text` and nest the original columns in a `row` struct to avoid column name collisions."""
    return spread(docs_df).select(
        struct("*").alias("row"), to_utf8_bytes(text_column).alias("text")
    )


def _shard_items(items_df: DataFrame, shard_bytes: int) -> list[DataFrame]:
    sized_df = items_df.select(
        col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    )
    sized_df = sized_df.filter(length("text") > 0).withColumn("size", length("text"))
    total_bytes = sized_df.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= shard_bytes:
        return [sized_df]
    cumulative_df = materialize(
        with_running_totals(sized_df, ["text", "item_id"], bytes_so_far="size")[0]
    )
    shard_key = floor((col("bytes_so_far") - 1) / shard_bytes)
    return [
        cumulative_df.filter(shard_key == shard_id)
        for (shard_id,) in cumulative_df.select(shard_key).distinct().collect()
    ]


def _scan_shards(
    docs_df: DataFrame, shards: list[DataFrame], thresholds: MatchThresholds
) -> DataFrame:
    """Add the `_MATCH_SCHEMA` columns for `text`. The last shard's scan merges the others' materialized matches."""
    *prior_shards, last_shard = shards
    if not prior_shards:
        return _scan_shard(docs_df, struct("text"), last_shard, thresholds)
    candidates_df = filter_candidates(
        docs_df.select("text"),
        reduce(DataFrame.union, prior_shards),
        thresholds.words_needed,
    ).distinct()
    docs_df, candidates_df = (
        df.withColumn("digest", sha2("text", 256))
        for df in (docs_df, materialize(candidates_df))
    )
    match_struct = struct("longest_match", "item_ids", "spans").alias("finding")
    scans = (
        _scan_shard(candidates_df, struct("text"), shard, thresholds).filter(
            "n_hit > 0"
        )
        for shard in prior_shards
    )
    matches_df = reduce(
        DataFrame.union,
        (materialize(scan.select("digest", match_struct)) for scan in scans),
    )
    prior_matches_df = materialize(
        matches_df.groupBy("digest").agg(collect_list("finding").alias("earlier"))
    )
    return _scan_shard(
        join_lookup(docs_df, prior_matches_df, ["digest"], "left"),
        struct("text", "earlier"),
        last_shard,
        thresholds,
    )


def _scan_shard(
    docs_df: DataFrame,
    scanner_input: Column,
    shard: DataFrame,
    thresholds: MatchThresholds,
) -> DataFrame:
    broadcast_items = docs_df.sparkSession.sparkContext.broadcast(
        shard.select("item_id", "text").toArrow().to_pydict()
    )
    return add_columns(
        docs_df,
        scanner_input,
        lambda: _ContaminationScanner(
            broadcast_items.value["item_id"], broadcast_items.value["text"], thresholds
        ),
        _MATCH_SCHEMA,
    )


class _ContaminationScanner:
    """Compute the `_MATCH_SCHEMA` columns for batches of texts.

    `remainder` is the text with its matched spans removed, provided the result has words and no further match.

    Every n-gram of a match also occurs in an item. A lookup table of item n-gram hashes rules out most of each text
    with vectorized NumPy operations, and the automaton scans only the remaining candidate ranges.
    """

    def __init__(
        self,
        item_ids: list[str | None],
        texts: list[bytes],
        thresholds: MatchThresholds,
    ):
        item_words = (
            (item_id, text.translate(SPLIT_ON_PUNCTUATION).split())
            for item_id, text in zip(item_ids, texts)
        )
        items = [
            (item_id, words, thresholds.words_needed(len(words)))
            for item_id, words in item_words
            if words
        ]
        self._automaton = SuffixAutomaton(items)
        self._shortest_hit = min((min_length for _, _, min_length in items), default=1)
        self._filter_words = min(self._shortest_hit, _FILTER_NGRAM_SIZE)
        self._in_items = np.zeros(1 << _FILTER_BITS, bool)
        self._in_items[self._slots(TokenisedTexts(texts, SPLIT_ON_PUNCTUATION))] = True

    def _slots(self, words: TokenisedTexts) -> np.ndarray:
        return words.shingle_hashes(self._filter_words) >> 64 - _FILTER_BITS

    def _stretches(self, words: TokenisedTexts) -> list[list[int]]:
        """Return the row, start word and end word indices of each candidate range long enough to contain a match."""
        in_filter = self._in_items[self._slots(words)]
        continues_run = np.append(in_filter & np.roll(in_filter, 1), False)
        continues_run[words.first] = False
        starts = np.flatnonzero(in_filter & ~continues_run[:-1])
        rows = np.searchsorted(words.first, starts, "right") - 1
        ends = np.minimum(
            np.flatnonzero(in_filter & ~continues_run[1:]) + self._filter_words,
            words.first[rows + 1],
        )
        return np.column_stack([rows, starts, ends])[
            ends - starts >= self._shortest_hit
        ].tolist()

    def __call__(self, batch: pa.StructArray) -> Columns:
        texts = batch.field("text").to_pylist()
        words = TokenisedTexts(texts, SPLIT_ON_PUNCTUATION)
        is_hit = np.zeros(len(words.starts), bool)
        longest_matches = [0] * len(batch)
        item_ids = [set() for _ in range(len(batch))]
        for row, start, end in self._stretches(words):
            candidate_words = words.folded[
                words.starts[start] : words.ends[end - 1]
            ].split()
            for hit_end, hit_length, match_length, matched_ids in self._automaton.hits(
                candidate_words
            ):
                is_hit[start + hit_end - hit_length : start + hit_end] = True
                longest_matches[row] = max(longest_matches[row], match_length)
                item_ids[row] |= matched_ids

        for row, prior_matches in enumerate(
            batch.field("earlier").to_pylist() if "earlier" in batch.type.names else ()
        ):
            for prior_match in prior_matches or ():
                for span in prior_match["spans"]:
                    start, end = np.searchsorted(
                        words.starts,
                        words.text_starts[row] + [span["start"], span["end"]],
                    )
                    is_hit[start:end] = True
                longest_matches[row] = max(
                    longest_matches[row], prior_match["longest_match"]
                )
                item_ids[row].update(prior_match["item_ids"])

        n_hit = np.diff(np.searchsorted(np.flatnonzero(is_hit), words.first))
        spans = [
            _hit_spans(words, row, is_hit) if hit_count else []
            for row, hit_count in enumerate(n_hit.tolist())
        ]
        remainders = [
            self._remainder(text, text_spans) if text_spans else None
            for text, text_spans in zip(texts, spans)
        ]
        return (
            words.counts,
            n_hit,
            longest_matches,
            [sorted(matched_ids - {None}) for matched_ids in item_ids],
            spans,
            remainders,
        )

    def _remainder(self, text: bytes, spans: list[tuple[int, int]]) -> str | None:
        boundaries = [0, *chain.from_iterable(spans), len(text)]
        remainder = b"".join(
            text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
        )
        words = remainder.translate(SPLIT_ON_PUNCTUATION).split()
        return (
            remainder.decode(errors="replace")
            if words and not any(self._automaton.hits(words))
            else None
        )


def _hit_spans(
    words: TokenisedTexts, row: int, is_hit: np.ndarray
) -> list[tuple[int, int]]:
    first_word = words.first[row]
    text_offset = words.text_starts[row]
    boundaries = first_word + np.flatnonzero(
        np.diff(is_hit[first_word : words.first[row + 1]], prepend=False, append=False)
    )
    return list(
        zip(
            (words.starts[boundaries[0::2]] - text_offset).tolist(),
            (words.ends[boundaries[1::2] - 1] - text_offset).tolist(),
        )
    )
