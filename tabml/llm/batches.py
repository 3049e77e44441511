"""Utilities for running NumPy and Arrow code on record batches inside Spark tasks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import filterfalse, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, inline, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]
# One list or array per column of a declared schema.
Columns = Sequence[Sequence | np.ndarray | pa.Array]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def sanitise_utf8(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences with U+FFFD, treating null as an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def add_columns(
    df: DataFrame,
    input_col: Column,
    make_batch_fn: Callable[[], Callable[[pa.Array], Columns]],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema` using an Arrow UDF, replacing existing columns with the same names.

    Each task calls `make_batch_fn` once and applies the returned function to every batch of `input_col` values. Only
    `input_col` is sent to the Python workers. Results are expanded through a single-row generator expression so that a
    downstream filter cannot cause the optimizer to evaluate the UDF twice.
    """
    _limit_batch_size(df.sparkSession)
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def transform(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or make_batch_fn()
            yield batch_fn(batch)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            batch.to_struct_array()
            for batch in _run_task(transform(batches), arrow_schema)
        )

    replaced_cols = [df[name] for name in df.columns if name.lower() in fields.names]
    return df.select("*", inline(F.array(arrow_udf(compute, fields)(input_col)))).drop(
        *replaced_cols
    )


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Iterator[Columns]], schema: str
) -> DataFrame:
    """Apply `transform` to each partition's Arrow batches, producing any number of batches that match `schema`."""
    _limit_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _run_task(transform(batches), arrow_schema), schema
    )


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    transform: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Group by the integer columns `key_cols` and apply `transform` to each group. Groups must be bounded in size.

    Unlike `applyInArrow`, this sends many small groups to the Python worker in a single batch.
    """

    def split_by_key(batches: Batches) -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in batches:
            keys = np.column_stack([batch[name].to_numpy() for name in key_cols])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in pairwise([0, *boundaries, len(keys)]):
                yield keys[start].tolist(), batch[start:end]

    def transform_groups(batches: Batches) -> Iterator[Columns]:
        for _, chunks in groupby(split_by_key(batches), itemgetter(0)):
            yield transform(pa.Table.from_batches([chunk for _, chunk in chunks]))

    return map_batches(
        df.repartition(*key_cols).sortWithinPartitions(*key_cols),
        transform_groups,
        schema,
    )


def _run_task(results: Iterator[Columns], schema: pa.Schema) -> Batches:
    """Yield `results` as record batches, then release unused Arrow memory, as Spark keeps idle Python workers alive."""
    for columns in results:
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(columns, schema, strict=True)
        ]
        yield pa.record_batch(arrays, schema=schema)
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. Text processing uses many times the batch size in memory."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment ID and the position within that segment for each element of a flattened ragged array."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert a non-empty sequence of NumPy arrays to an Arrow list array."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
    )


def from_list_array(column: pa.ListArray | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert a numeric Arrow list column to one NumPy array per row. The column must not contain nulls."""
    return [row.values.to_numpy(zero_copy_only=False) for row in column]


class TextCache:
    """Result cache keyed by text, cleared once the total length of its keys exceeds `max_chars`."""

    def __init__(self, max_chars: int = 3_000_000):
        self._known = {}
        self._max_chars = max_chars
        self._chars = 0

    def results(self, compute: Callable[[str], object], texts: Sequence[str]) -> list:
        """Return `compute(text)` for each text, reusing cached results. `texts` must be distinct."""
        if self._chars > self._max_chars:
            self._known, self._chars = {}, 0
        cache_misses = list(filterfalse(self._known.__contains__, texts))
        self._known.update(zip(cache_misses, map(compute, cache_misses)))
        self._chars += sum(map(len, cache_misses))
        return list(map(self._known.__getitem__, texts))
