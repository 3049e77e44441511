"""Pack text-heavy rows into compressed Arrow blocks to reduce shuffle size.

Spark's shuffle is row-based and uses a lightweight codec that cannot be set per job. In a columnar layout with zstd,
the same text takes about half the space. Spark shuffles the blocks and joins them by bucket; tasks then unpack them.

Executor-side functions are vectorized over Arrow arrays and pickled by value, so executors do not need this package.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

_BYTES_AT_ONCE = 64 << 20
_JOINED_ROWS_AT_ONCE = 2048


@dataclass(frozen=True)
class Packed:
    """Compressed rows with the given `schema`. `table` holds the `blocks` of each `bucket`, one bucket per partition."""

    table: DataFrame
    schema: pa.Schema

    def suffixed(self, suffix: str) -> "Packed":
        """Return the same blocks with `suffix` appended to every column name."""
        return replace(
            self,
            schema=pa.schema(
                field.with_name(field.name + suffix) for field in self.schema
            ),
        )

    def join(self, lookup: "Packed", key: str) -> "Rows":
        """Inner join on `key` within each bucket. Each task holds one decompressed bucket of `lookup` in memory."""
        buckets_df = self.table.hint("merge").join(
            lookup.table.toDF("bucket", "lookup"), "bucket"
        )
        schema = pa.schema(
            [
                self.schema.field(key),
                *_drop_field(self.schema, key),
                *_drop_field(lookup.schema, key),
            ]
        )
        return Rows(
            buckets_df, partial(_join_buckets, self.schema, lookup.schema, key), schema
        )


@dataclass(frozen=True)
class Rows:
    """Rows produced by applying `read` to the batches of `source`. They can be packed without a JVM round trip."""

    source: DataFrame
    read: Callable[[Batches], Batches]
    schema: pa.Schema

    @classmethod
    def of(cls, df: DataFrame) -> "Rows":
        """Wrap the rows of a DataFrame."""
        schema = pa.schema(
            field.with_nullable(True) for field in to_arrow_schema(df.schema)
        )
        return cls(
            df, lambda batches: (batch.cast(schema) for batch in batches), schema
        )

    def pack(self, bucket: str, num_buckets: int) -> Packed:
        """Compress and shuffle the rows by the `bucket` column, which holds 0 to `num_buckets - 1` and is dropped."""
        read = self.read
        blocks_df = self.source.mapInArrow(
            lambda batches: _pack(read(batches), bucket), "bucket int, block binary"
        )
        grouped = blocks_df.repartitionById(num_buckets, "bucket").groupBy("bucket")
        return Packed(
            grouped.agg(collect_list("block").alias("blocks")),
            _drop_field(self.schema, bucket),
        )

    def to_table(self) -> DataFrame:
        """Convert the rows to a DataFrame."""
        return self.source.mapInArrow(self.read, from_arrow_schema(self.schema))


def _drop_field(schema: pa.Schema, name: str) -> pa.Schema:
    return schema.remove(schema.get_field_index(name))


def _coalesce_batches(batches: Batches) -> Batches:
    """Concatenate the input into batches of about `_BYTES_AT_ONCE` bytes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _BYTES_AT_ONCE:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def _pack(batches: Batches, bucket: str) -> Batches:
    codec = pa.Codec("zstd", compression_level=3)
    for batch in filter(len, _coalesce_batches(batches)):
        bucket_ids, rows = batch[bucket].to_numpy(), batch.drop_columns(bucket)
        sort_order = bucket_ids.argsort(kind="stable")
        unique_ids, offsets = np.unique(bucket_ids[sort_order], return_index=True)
        blocks = [
            codec.compress(rows.take(indexes).serialize(), asbytes=True)
            for indexes in np.split(sort_order, offsets[1:])
        ]
        yield pa.record_batch(
            {"bucket": pa.array(unique_ids, pa.int32()), "block": blocks}
        )


def _unpack(blocks: Iterable[pa.BinaryScalar], schema: pa.Schema) -> Batches:
    for block in blocks:
        yield pa.ipc.read_record_batch(
            pa.input_stream(block.as_buffer(), compression="zstd").read(), schema
        )


def _join_buckets(
    schema: pa.Schema, lookup_schema: pa.Schema, key: str, batches: Batches
) -> Batches:
    """Join each bucket to its lookup rows, clustering the output by key so that repeated text compresses well."""
    for batch in batches:
        for blocks, lookup_blocks in zip(batch["blocks"], batch["lookup"]):
            lookup = pa.concat_batches(list(_unpack(lookup_blocks, lookup_schema)))
            lookup_keys = pa.table(
                {"key": lookup[key], "entry": np.arange(len(lookup))}
            )
            lookup_values = lookup.drop_columns(key)
            for rows in _coalesce_batches(_unpack(blocks, schema)):
                left = rows.select([key, *_drop_field(schema, key).names])
                left_keys = pa.table({"key": left[key], "row": np.arange(len(left))})
                matches = left_keys.join(
                    lookup_keys, "key", join_type="inner", use_threads=False
                )
                sorted_matches = matches.sort_by(
                    [("key", "ascending"), ("row", "ascending")]
                )
                for chunk in sorted_matches.to_batches(_JOINED_ROWS_AT_ONCE):
                    columns = [
                        *left.take(chunk["row"]).columns,
                        *lookup_values.take(chunk["entry"]).columns,
                    ]
                    yield pa.record_batch(
                        columns, names=[*left.column_names, *lookup_values.column_names]
                    )
