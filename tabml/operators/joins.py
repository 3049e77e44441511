"""Lookup joins that handle skewed join keys.

A lookup table has few rows per key. It is broadcast when `can_broadcast` allows. Otherwise a salted shuffle join is
used: the rows of each hot key are spread over several salt values, and its lookup row is replicated for each salt. The
join type `how` is inner, left, left_semi or left_anti.
"""

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from tabml.operators.layout import estimate_size_bytes
from tabml.operators.packing import Rows
from tabml.operators.sketches import approx_top_values
from tabml.sources.scratch import materialize

SIDES = (1, 2)

# Any key outside the top 100 has under 1% of the rows, and adaptive query execution handles the remaining skew.
_MAX_HOT_KEYS = 100
_SALTS_PER_PARTITION = 64
_DECOMPRESSION_FACTOR = 8
_MIN_BYTES_TO_MEASURE = 8 << 10
_VARIABLE_SIZE_TYPE_PATTERN = "string|binary|array|map"
_BYTES_PER_ELEMENT = 12
_BYTES_SORTED_IN_MEMORY = 128 << 20
_LOOKUP_BYTES_PER_BUCKET = 64 << 20
# Each map task writes a block per reduce task. Above this task count, blocks have too few rows to compress well.
_MAX_PACKED_TASKS = 4096
# These types round-trip through Arrow unchanged, and Arrow compares the three key types exactly as Spark does.
_PACKED_KEYS = {"int", "bigint", "string"}
_PACKED_TYPES = {
    *_PACKED_KEYS,
    "tinyint",
    "smallint",
    "float",
    "double",
    "boolean",
    "binary",
    "date",
}


def can_broadcast(lookup_df: DataFrame, source: DataFrame | None = None) -> bool:
    """Whether a table is within `spark.sql.autoBroadcastJoinThreshold` and stays small when unpacked.

    Repeated values can shrink a thousandfold in Parquet, so the true size of texts and nested values is measured. Spark
    can only guess at the stored size of a table derived row by row, so that is taken from its `source`.
    """
    threshold = _threshold(lookup_df)
    stored_bytes = estimate_size_bytes(lookup_df if source is None else source)
    if _MIN_BYTES_TO_MEASURE < stored_bytes <= threshold:
        return (
            _measure_variable_width_bytes(lookup_df)
            <= _DECOMPRESSION_FACTOR * threshold
        )
    return stored_bytes <= threshold


def _measure_variable_width_bytes(df: DataFrame) -> int:
    """Return the uncompressed size of the variable-width columns. Scans the table once if it has any."""
    sizes = [
        F.sum(_estimate_uncompressed_bytes(name, dtype))
        for name, dtype in df.dtypes
        if re.search(_VARIABLE_SIZE_TYPE_PATTERN, dtype)
    ]
    return sum(size or 0 for size in df.agg(*sizes).collect()[0]) if sizes else 0


def _estimate_uncompressed_bytes(name: str, kind: str) -> Column:
    string_bytes = octet_length(col(name).cast("string"))
    return (
        string_bytes + _BYTES_PER_ELEMENT * array_size(name)
        if kind.startswith("array")
        else string_bytes
    )


def _threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table on the shared `key` columns.

    Detecting hot keys requires a scan of `rows`, unless `counts` already provides the `row_count` of each key.
    """
    if can_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(key), how)
    other_id_cols = [
        name for name, dtype in rows.dtypes if dtype == "bigint" and name not in key
    ]
    hot_keys = (
        _find_hot_keys(rows, xxhash64(*key))
        if counts is None
        else _find_hot_keys_from_counts(counts, xxhash64(*key))
    )
    return _salted_join(rows, lookup_df, list(key), how, hot_keys, other_id_cols[:1])


def estimate_pair_join_tasks(pairs_df: DataFrame, lookup_df: DataFrame) -> int:
    """Estimate the tasks `join_pair_sides` needs to sort two materialized tables without spilling; 0 if one is enough.

    Spark only coalesces shuffle partitions, so a fixed partition count can be too low for pairs with a wide first side.
    """
    tasks = (
        _DECOMPRESSION_FACTOR * estimate_size_bytes(lookup_df) / _BYTES_SORTED_IN_MEMORY
    )
    tasks *= 1 + pairs_df.count() / max(1, lookup_df.count())
    cores = pairs_df.sparkSession.sparkContext.defaultParallelism
    return math.ceil(tasks / cores) * cores if tasks > 1 else 0


def join_pair_sides(
    pairs_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    source: DataFrame | None = None,
    tasks: int = 0,
) -> DataFrame:
    """Join the lookup table on `<key>_1` and `<key>_2`, adding its other columns with the suffixes `_1` and `_2`.

    Both joins use the same salts so that Spark can shuffle the lookup table once. See `can_broadcast` for `source`.
    A positive `tasks` sets the minimum number of shuffle partitions. An inner join whose column types are all supported
    then shuffles its rows as compressed blocks.
    """
    keys = [f"{key}_{side}" for side in SIDES]
    has_arrays = any(dtype.startswith("array") for _, dtype in lookup_df.dtypes)
    if (
        has_arrays
        and source is not None
        and estimate_size_bytes(source) <= _threshold(source)
    ):
        # Materialize the expensive array columns to avoid computing them twice, for the size check and for the join.
        lookup_df = materialize(lookup_df)
    use_broadcast = can_broadcast(lookup_df, source)
    hot_keys = (
        {}
        if use_broadcast
        else _find_hot_keys(pairs_df, explode(array(*map(xxhash64, keys))))
    )
    if (
        not use_broadcast
        and tasks > 0
        and how == "inner"
        and _can_pack(pairs_df, lookup_df, key)
    ):
        tasks = max(
            tasks,
            math.ceil(
                _measure_variable_width_bytes(lookup_df) / _LOOKUP_BYTES_PER_BUCKET
            ),
        )
        if tasks <= _MAX_PACKED_TASKS:
            return _join_sides_packed(pairs_df, lookup_df, key, hot_keys, tasks)
    for side, side_key in zip(SIDES, keys):
        suffixed_df = lookup_df.toDF(*(f"{name}_{side}" for name in lookup_df.columns))
        if use_broadcast:
            pairs_df = pairs_df.join(broadcast(suffixed_df), side_key, how)
        else:
            pairs_df = _salted_join(
                pairs_df, suffixed_df, [side_key], how, hot_keys, keys, tasks
            )
    return pairs_df


def _can_pack(pairs_df: DataFrame, lookup_df: DataFrame, key: str) -> bool:
    pair_types = dict(pairs_df.dtypes)
    lookup_types = dict(lookup_df.dtypes)
    key_types_match = all(
        pair_types.get(f"{key}_{side}") == lookup_types.get(key) for side in SIDES
    )
    return (
        key_types_match
        and lookup_types.get(key) in _PACKED_KEYS
        and {*pair_types.values(), *lookup_types.values()} <= _PACKED_TYPES
    )


def _join_sides_packed(
    pairs_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_keys: Mapping[int, int],
    tasks: int,
) -> DataFrame:
    """Join both sides as compressed blocks, bucketing by key hash and salting hot keys across consecutive buckets."""
    keys = [f"{key}_{side}" for side in SIDES]
    hot_keys = {
        key_hash: min(num_salts, tasks) for key_hash, num_salts in hot_keys.items()
    }

    def assign_bucket(name: str, salt: Column) -> Column:
        return pmod(pmod(F.hash(name), tasks) + salt, tasks)

    replicated_df = lookup_df.withColumn(
        "_bucket", _explode_salts(hot_keys, [key])
    ).withColumn("_bucket", assign_bucket(key, col("_bucket")))
    packed_lookup = Rows.of(replicated_df.dropna(subset=key)).pack("_bucket", tasks)
    bucket_cols = {
        f"_bucket_{side}": assign_bucket(name, _salt(hot_keys, [name], keys))
        for side, name in zip(SIDES, keys)
    }
    rows = Rows.of(pairs_df.dropna(subset=keys).withColumns(bucket_cols))
    for side, name in zip(SIDES, keys):
        rows = rows.pack(f"_bucket_{side}", tasks).join(
            packed_lookup.suffixed(f"_{side}"), name
        )
    return rows.to_table()


def _find_hot_keys(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map the `xxhash64` of each hot key to its number of salts. Scans the table once."""
    return _pieces(
        approx_top_values(
            rows.select(key_hash.alias("key")), "key", _MAX_HOT_KEYS, max_error=0.001
        )
    )


def _find_hot_keys_from_counts(counts: DataFrame, key_hash: Column) -> dict[int, int]:
    total = lit(counts.agg(F.sum("row_count")).first()[0])
    return _pieces(
        counts.orderBy(desc("row_count"))
        .limit(_MAX_HOT_KEYS)
        .select(key_hash, "row_count", total)
    )


def _pieces(top_keys_df: DataFrame) -> dict[int, int]:
    total_salts = (
        int(top_keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _SALTS_PER_PARTITION
    )
    salt_counts = {
        key: min(count, total_salts * count // total)
        for key, count, total in top_keys_df.collect()
    }
    return {key: num_salts for key, num_salts in salt_counts.items() if num_salts > 1}


def _salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: list[str],
    how: str,
    hot_keys: Mapping[int, int],
    salt_cols: Sequence[str],
    tasks: int = 0,
) -> DataFrame:
    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if tasks > 0:
            left = left.repartition(tasks, *on)
            right = right.repartition(tasks, *on)
        return left.join(right, on, how)

    if estimate_size_bytes(lookup_df) <= _threshold(lookup_df):
        # Force a sort-merge join, or Spark would broadcast the lookup table based on its on-disk size alone.
        rows = rows.hint("merge")
    if not hot_keys:
        return join(rows, lookup_df, key)
    salted_df = rows.withColumn("salt", _salt(hot_keys, key, salt_cols))
    replicated_df = lookup_df.withColumn("salt", _explode_salts(hot_keys, key))
    return join(salted_df, replicated_df, [*key, "salt"]).drop("salt")


def _salt_count(hot_keys: Mapping[int, int], key: Sequence[str]) -> Column:
    if not hot_keys:
        return lit(1)
    salt_counts = expr(
        f"map({', '.join(f'{key_hash}L, {count}' for key_hash, count in hot_keys.items())})"
    )
    return coalesce(try_element_at(salt_counts, xxhash64(*key)), lit(1))


def _salt(
    hot_keys: Mapping[int, int], key: Sequence[str], salt_cols: Sequence[str]
) -> Column:
    # The partition ID spreads duplicate rows across salts. Unlike a random number, it is stable across task retries.
    return pmod(F.hash(spark_partition_id(), *salt_cols), _salt_count(hot_keys, key))


def _explode_salts(hot_keys: Mapping[int, int], key: Sequence[str]) -> Column:
    return explode(sequence(lit(0), _salt_count(hot_keys, key) - 1))
