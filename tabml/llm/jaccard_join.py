"""Exact Jaccard similarity self-join on word n-grams, using prefix trees.

1. Hash each n-gram to a token and sort tokens in one global order, with the most frequent in the corpus last.
2. Apply prefix filtering: two similar sets must share several prefix tokens. All sets with a given prefix token are
   assigned to the cell identified by their smallest set key. Near-duplicates mostly map to the same cell, so a set is
   replicated a few times rather than once per token, and it skips cells where it shares only a few incidental tokens.
3. Self-join each cell with a `PrefixTree`, splitting large cells into tiles. A pair that occurs in several cells is
   compared only in the first, so each link is counted once.

Identical sets are deduplicated into a single node. The token order affects only performance, never the result.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from tabml.llm.batches import (
    Batches,
    Columns,
    add_columns,
    from_list_array,
    map_batches,
    map_groups,
    to_utf8_bytes,
    to_list_array,
)
from tabml.llm.prefix_tree import PrefixTree
from tabml.llm.tiles import (
    LINK_SUMMARY_SCHEMA,
    TILE_KEY,
    add_connected_components,
    replicate_to_tiles,
    summarise_links,
    tile_pairs,
)
from tabml.llm.words import (
    SPLIT_ON_WHITESPACE,
    TokenisedTexts,
    run_starts,
    sorted_unique,
)
from tabml.operators.joins import join_lookup
from tabml.operators.layout import spread
from tabml.sources.scratch import materialize, materialize_with_cleanup

SETS_PER_PART = 1024

_TOKENS_PER_PART = 1 << 20
_POSTINGS_PER_BUCKET = 1 << 20
_BITMAP_WORDS = 1 << 20
# Token bit layout, from high to low: frequency level, length rank (longest first), shingle hash.
_FREQUENCY_SHIFT = 58
_LENGTH_RANK_SHIFT = 52
# Number of counters used to estimate token frequencies, independent of corpus size.
_NUM_COUNTERS = 1 << 22
# Extend the minimal prefix by one token per this many set tokens. Each extra token raises the required overlap by one.
_TOKENS_PER_SPARE = 32
_POSTINGS_SCHEMA = (
    "bucket int, keys array<bigint>, anchors array<bigint>, counts array<bigint>"
)
# Sentinel bucket that holds set keys instead of tokens, each with the number of its tokens that map to the anchor.
_FOLLOWERS = -1
# The two halves of a set's 128-bit digest. The first alone is enough for routing.
_SET_KEY_COLUMNS = ["set_key", "set_check"]


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    sets_per_part: int = SETS_PER_PART,
) -> DataFrame:
    """Link documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, with A-Z lower-cased. A text shorter than `width` words forms a single shingle.
    Shingles are compared by length and a 52-bit hash. The threshold is an exact fraction, so pairs exactly at the
    threshold are linked.

    Returns one row per input row: the id, `n_shingles`, `component_id` (the smallest id in the connected component) and
    `n_links` (the number of directly linked rows). Null texts and texts without words are never linked. Rows are
    compared by text only, so duplicate rows link to each other. A null id is never used as the `component_id` of a
    component that has a non-null id. Other columns are ignored.
    """
    joined_df = _join(docs, width, threshold, id_column, text_column, sets_per_part)
    return joined_df.select(
        col("id").alias(id_column), "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id from each `jaccard_join` component.

    All columns are preserved. Unlinked rows are always kept, including duplicate rows without words.
    """
    linked_df = materialize_with_cleanup(
        lambda: _join(docs, width, threshold, id_column, text_column, SETS_PER_PART)
        .filter("n_links > 0")
        .groupBy("component", "row_key")
        .count()
    )
    canonical_keys = (
        linked_df.groupBy("component")
        .agg(_first_row_key())
        .select("row_key", lit(True).alias("chosen"))
    )
    # Rows with the same id and text are indistinguishable, so drop them all and restore one row per canonical key.
    drop_keys = materialize(
        linked_df.join(canonical_keys, "row_key", "left").filter(
            "chosen is null or count > 1"
        )
    )
    probed_df = _probe_bloom_filter(
        docs.select(_row_key(id_column, text_column), struct("*").alias("row")),
        drop_keys,
    )
    candidates_df = probed_df.filter("maybe")
    key_counts = drop_keys.withColumnRenamed("count", "row_count")
    deduped_df = probed_df.filter("not maybe").union(
        join_lookup(
            candidates_df, drop_keys.select("row_key"), ["row_key"], "anti", key_counts
        )
    )
    deduped_df = deduped_df.drop("maybe")
    restore_keys = drop_keys.filter("chosen").select("row_key")
    if not restore_keys.isEmpty():
        duplicates_df = join_lookup(
            candidates_df, restore_keys, ["row_key"], "semi", key_counts
        )
        deduped_df = deduped_df.unionByName(
            duplicates_df.groupBy("row_key").agg(first("row").alias("row"))
        )
    return deduped_df.select("row.*")


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key of id and text hash, which distinguishes texts even with null or duplicate ids."""
    return struct(
        col(id_column).alias("id"), xxhash64(text_column).alias("text_hash")
    ).alias("row_key")


def _first_row_key() -> Column:
    return F.min(struct(col("row_key.id").isNull(), "row_key"))["row_key"].alias(
        "row_key"
    )


def _probe_bloom_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Add a `maybe` column that is false only if the row's `row_key` is definitely not in `keys_df`.

    The keys are hashed into a fixed-size bitmap, which is broadcast so that rejected rows need not be shuffled.
    """
    key_hash = xxhash64("row_key")
    word_index = pmod(shiftright(key_hash, 6), _BITMAP_WORDS)
    bit_index = pmod(key_hash, 64).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bitmap = keys_df.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    probed_df = df.withColumn("word", word_index).join(
        broadcast(bitmap), "word", "left"
    )
    return probed_df.select(
        *df.columns, bit_get("bits", bit_index).eqNullSafe(1).alias("maybe")
    )


def _join(
    docs: DataFrame,
    width: int,
    similarity: float,
    id_column: str,
    text_column: str,
    sets_per_part: int,
) -> DataFrame:
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError(
            f"need a positive width and a threshold above 0 and up to 1, not {width} and {similarity}"
        )
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    texts = spread(docs.select(id_column, text_column))
    texts = texts.select(
        _row_key(id_column, text_column), to_utf8_bytes(text_column).alias("text")
    )

    profile_schema = (
        "n_shingles bigint, set_key bigint, set_check bigint, repeats array<int>"
    )
    profiles = materialize(
        add_columns(
            texts, col("text"), lambda: partial(_profile_sets, width), profile_schema
        ).drop("text")
    )
    nodes = materialize(
        profiles.filter("n_shingles > 0")
        .groupBy(*_SET_KEY_COLUMNS, "n_shingles")
        .agg(count("*").alias("copies"), _first_row_key())
        .withColumns(
            {"first_id": col("row_key.id"), "node": monotonically_increasing_id()}
        )
    )
    frequencies = _estimate_token_frequencies(profiles)
    cell_members = materialize_with_cleanup(
        lambda: _select_cell_members(
            _count_prefix_overlaps(texts, nodes, width, threshold, frequencies),
            nodes,
            threshold,
        )
    )

    candidates_df = (
        _probe_bloom_filter(texts, cell_members)
        .filter("maybe")
        .drop("maybe")
        .dropDuplicates(["row_key"])
    )
    routed_df = candidates_df.join(_route_nodes(cell_members, sets_per_part), "row_key")
    tokenise = partial(_ordered_sets, width, frequencies)
    token_sets = add_columns(
        routed_df, col("text"), lambda: tokenise, "tokens array<bigint>"
    )
    cell_sets = token_sets.select(
        "node",
        "copies",
        "tokens",
        col("cells.cell").alias("all_cells"),
        inline("cells"),
    )
    summaries = map_groups(
        replicate_to_tiles(cell_sets),
        ["cell", *TILE_KEY],
        partial(_join_tile, threshold),
        LINK_SUMMARY_SCHEMA,
    )
    return add_connected_components(
        profiles.select("row_key", "row_key.id", "n_shingles", *_SET_KEY_COLUMNS),
        _SET_KEY_COLUMNS,
        nodes,
        summaries,
    )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct tokens, without frequency bits.

    Longer shingles sort first because long words tend to be rare.
    """
    words = TokenisedTexts(texts.to_pylist(), SPLIT_ON_WHITESPACE)
    length_ranks = np.maximum(
        (1 << _FREQUENCY_SHIFT - _LENGTH_RANK_SHIFT) - 1 - words.shingle_lengths(width),
        0,
    )
    hashes = (words.shingle_hashes(width) >> 64 - _LENGTH_RANK_SHIFT).view(np.int64)
    return [
        sorted_unique(tokens)
        for tokens in words.per_text(length_ranks << _LENGTH_RANK_SHIFT | hashes, width)
    ]


def _hash_sets(token_sets: list[np.ndarray]) -> np.ndarray:
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, token_sets)), np.int64
    ).reshape(-1, 2)


def _sort_by_frequency(tokens: np.ndarray, commonness: np.ndarray) -> np.ndarray:
    return np.sort(
        tokens
        | commonness[tokens & _NUM_COUNTERS - 1].astype(np.int64) << _FREQUENCY_SHIFT
    )


def _ordered_sets(width: int, commonness: Broadcast, texts: pa.Array) -> Columns:
    return [
        to_list_array(
            [
                _sort_by_frequency(tokens, commonness.value)
                for tokens in _shingle_sets(texts, width)
            ]
        )
    ]


def _profile_sets(width: int, texts: pa.Array) -> Columns:
    """Return the size and digest of each text's token set.

    The first row also lists a counter index for each third or later occurrence of a token in the batch's distinct sets.
    """
    token_sets = _shingle_sets(texts, width)
    digests = _hash_sets(token_sets)
    tokens = np.sort(
        np.concatenate(
            [token_sets[row] for row in np.unique(digests[:, 0], return_index=True)[1]]
        )
    )
    counter_indices = tokens[2:][tokens[2:] == tokens[:-2]] & _NUM_COUNTERS - 1
    return (
        [len(token_set) for token_set in token_sets],
        digests[:, 0],
        digests[:, 1],
        [counter_indices, *[None] * (len(token_sets) - 1)],
    )


def _estimate_token_frequencies(profiles: DataFrame) -> Broadcast:
    """Broadcast a one-byte frequency level per counter.

    The level is the log-scaled ratio of the corpus-wide count to the noise floor, or 0 at or below the floor.
    """
    counts = (
        profiles.select(explode("repeats").alias("counter")).groupBy("counter").count()
    )
    noise_floor = (
        1
        + 16
        * (profiles.agg(F.sum(array_size("repeats"))).first()[0] or 0)
        // _NUM_COUNTERS
    )
    # At most 1 in 16 counters can exceed 16 times the mean, which bounds the rows collected to the driver.
    heavy_hitters = counts.filter(col("count") > noise_floor).toArrow()
    levels = np.zeros(_NUM_COUNTERS, np.uint8)
    levels[heavy_hitters["counter"].to_numpy()] = 1 + np.log2(
        heavy_hitters["count"].to_numpy() / noise_floor
    )
    return profiles.sparkSession.sparkContext.broadcast(levels)


def _count_prefix_overlaps(
    texts: DataFrame,
    nodes: DataFrame,
    width: int,
    threshold: Fraction,
    commonness: Broadcast,
) -> DataFrame:
    """Count each set's shared prefix tokens per cell, as `cell, set_key, ties`. The sum of `ties` is an upper bound.

    Within a batch, one anchor set represents all sets that contain a token (its followers), and only the anchor is
    shuffled. A bucket therefore receives at most two postings per token per batch, however frequent the token is.
    """
    num_prefix_tokens = (nodes.agg(F.sum("n_shingles")).first()[0] or 0) * (
        1 - threshold
    )
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_buckets = max(
        4 * shuffle_partitions, math.ceil(num_prefix_tokens / _POSTINGS_PER_BUCKET)
    )
    build_postings = partial(
        _build_prefix_postings, width, threshold, commonness, num_buckets
    )
    # Anchors depend on batch boundaries, so materialize them to give both downstream reads the same values.
    postings = materialize(
        map_batches(texts.select("text"), build_postings, _POSTINGS_SCHEMA)
    )

    is_follower_bucket = col("bucket") == _FOLLOWERS
    token_postings = postings.filter(~is_follower_bucket)
    anchor_cells = map_groups(
        token_postings,
        ["bucket"],
        _assign_cells,
        "cell bigint, anchor bigint, ties bigint",
    )
    anchor_cells = materialize(
        anchor_cells.groupBy("cell", "anchor").agg(F.sum("ties").alias("ties"))
    )
    followers = postings.filter(is_follower_bucket).select(
        inline(arrays_zip("keys", "anchors", "counts"))
    )
    follower_cells = join_lookup(
        followers.toDF("set_key", "anchor", "count"), anchor_cells, ["anchor"]
    )
    return follower_cells.select(
        "cell", "set_key", least("count", "ties").alias("ties")
    ).union(anchor_cells)


def _prefix_tokens(tokens: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return an ordered set's prefix tokens, tagged with its power-of-two size band and any larger band it can match.

    Matching a larger set requires a larger overlap, so a shorter prefix is enough for the larger bands.
    """
    size = len(tokens)
    numerator = threshold.numerator
    denominator = threshold.denominator
    min_overlap = 1 + size // _TOKENS_PER_SPARE
    same_band_prefix = (
        tokens[: size * (denominator - numerator) // denominator + min_overlap]
        ^ size.bit_length()
    )
    short_prefix = tokens[
        : size * (denominator - numerator) // (denominator + numerator) + min_overlap
    ]
    larger_bands = range(
        size.bit_length() + 1, (size * denominator // numerator).bit_length() + 1
    )
    return np.concatenate(
        [same_band_prefix, *(short_prefix ^ band for band in larger_bands)]
    )


def _build_prefix_postings(
    width: int,
    threshold: Fraction,
    commonness: Broadcast,
    buckets: int,
    batches: Batches,
) -> Iterator[Columns]:
    for batch in batches:
        token_sets = [
            tokens for tokens in _shingle_sets(batch["text"], width) if len(tokens)
        ]
        if not token_sets:
            continue
        distinct_keys, distinct_rows = np.unique(
            _hash_sets(token_sets)[:, 0], return_index=True
        )
        prefixes = [
            _prefix_tokens(
                _sort_by_frequency(token_sets[row], commonness.value), threshold
            )
            for row in distinct_rows
        ]
        tokens, set_keys, anchors = _anchor_postings(
            np.concatenate(prefixes), np.repeat(distinct_keys, list(map(len, prefixes)))
        )
        is_follower = set_keys != anchors
        yield [_FOLLOWERS], *(
            [column]
            for column in _count_pairs(set_keys[is_follower], anchors[is_follower])
        )

        # A second posting marks the token as shared, even if it appears in no other batch.
        is_first = run_starts(tokens)
        posting_indices = np.flatnonzero(is_first | np.roll(is_first, 1))
        posting_indices = posting_indices[np.argsort(tokens[posting_indices] % buckets)]
        bucket_ids = tokens[posting_indices] % buckets
        offsets = np.append(np.flatnonzero(run_starts(bucket_ids)), len(bucket_ids))
        list_arrays = (
            pa.ListArray.from_arrays(offsets, values[posting_indices])
            for values in (tokens, anchors)
        )
        yield bucket_ids[offsets[:-1]], *list_arrays, [None] * (len(offsets) - 1)


def _assign_cells(bucket: pa.Table) -> Columns:
    postings = (
        bucket[name].combine_chunks().flatten().to_numpy()
        for name in ("keys", "anchors")
    )
    tokens, anchors, cells = _anchor_postings(*postings)
    is_duplicate = ~run_starts(tokens)
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    return _count_pairs(cells[is_shared], anchors[is_shared])


def _count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort([left, right])
    group_starts = np.flatnonzero(run_starts(left[order]) | run_starts(right[order]))
    return (
        left[order[group_starts]],
        right[order[group_starts]],
        np.diff(group_starts, append=len(order)),
    )


def _anchor_postings(
    tokens: np.ndarray, set_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort postings by token and add each one's anchor, the smallest set key for that token."""
    order = np.argsort(tokens)
    tokens, set_keys = tokens[order], set_keys[order]
    is_first = run_starts(tokens)
    return (
        tokens,
        set_keys,
        np.minimum.reduceat(set_keys, np.flatnonzero(is_first))[
            np.cumsum(is_first) - 1
        ],
    )


def _select_cell_members(
    overlaps: DataFrame, nodes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Assign nodes to cells, returning one row per `cell` and node.

    Similar sets share at least `min_overlap` prefix tokens. If each prunes fewer than half that many, both are still
    assigned to the cell of one shared token. A large group of near-duplicates still produces several cells with mostly
    the same members, so each cell is merged into the lowest cell assigned to the set whose key identifies it.
    """
    min_match_size = f"n_shingles * {threshold.numerator} div {threshold.denominator}"
    min_overlap = expr(f"1 + {min_match_size} div {_TOKENS_PER_SPARE}")
    node_window = Window.partitionBy("set_key", "node")
    is_member = (F.sum("ties").over(node_window) >= min_overlap) & (
        2 * F.sum("ties").over(node_window.orderBy("ties", "cell")) >= min_overlap
    )
    overlap_totals = overlaps.groupBy("set_key", "cell").agg(
        F.sum("ties").alias("ties")
    )
    cell_members = (
        overlap_totals.join(nodes, "set_key")
        .withColumn("is_kept", is_member)
        .filter("is_kept")
    )
    node_columns = ["node", "n_shingles", "copies", "row_key"]
    cell_members = materialize(
        cell_members.select(
            "cell",
            "set_key",
            F.min("cell").over(node_window).alias("first_cell"),
            *node_columns,
        )
    )
    cell_mapping = cell_members.filter(
        "first_cell < set_key and cell = first_cell"
    ).selectExpr("set_key as cell", "first_cell")
    merged_df = join_lookup(
        cell_members.drop("first_cell"), cell_mapping, ["cell"], "left"
    )
    return merged_df.select(
        coalesce("first_cell", "cell").alias("cell"), *node_columns
    ).distinct()


def _route_nodes(cell_members: DataFrame, sets_per_part: int) -> DataFrame:
    """Return a representative `row_key` and the `cells` (with their `parts`) of each node that shares a cell."""
    num_parts = ceil(
        greatest(count("*") / sets_per_part, F.sum("n_shingles") / _TOKENS_PER_PART)
    )
    cells = (
        cell_members.groupBy("cell")
        .agg(count("*").alias("sets"), num_parts.alias("parts"))
        .filter("sets > 1")
    )
    assignments = join_lookup(cell_members, materialize(cells.drop("sets")), ["cell"])
    cell_list = collect_list(struct("cell", "parts")).alias("cells")
    return assignments.groupBy("row_key").agg(
        first("node").alias("node"), first("copies").alias("copies"), cell_list
    )


def _join_tile(threshold: Fraction, tile: pa.Table) -> Columns:
    left, right, is_pair = tile_pairs(tile)
    is_candidate = np.zeros((len(tile), len(tile)), bool)
    is_candidate[np.ix_(left, right)] = is_pair
    current_cell = tile["cell"][0].as_py()
    rows_by_earlier_cell = {}
    for row, cells in enumerate(tile["all_cells"].to_pylist()):
        for cell in cells:
            if cell < current_cell:
                rows_by_earlier_cell.setdefault(cell, []).append(row)
    for compared_rows in rows_by_earlier_cell.values():
        is_candidate[np.ix_(compared_rows, compared_rows)] = False

    is_similar = np.zeros_like(is_candidate)
    if is_candidate.any():
        tree = PrefixTree(
            from_list_array(tile["tokens"]), np.flatnonzero(is_candidate.any(axis=1))
        )
        for indexed_rows, probe_rows in tree.matches(
            np.flatnonzero(is_candidate.any(axis=0)), threshold
        ):
            is_similar[indexed_rows, probe_rows] = True
    return summarise_links(tile, *np.nonzero(is_similar & is_candidate))
