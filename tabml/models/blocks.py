"""Cache training data on the executors as compact NumPy blocks, so multiple fits can share a single pass."""

import pickle
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, unwrap_udt, when

from tabml.functions.byte_lists import bytes_of

# Pickle these functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Output column of `parse_byte_list`. If present, the features column is an array, populated only where this is null.
PACKED_FEATURES_COLUMN = "packed_features"

# Per-row holdout index (-1 for none), class index and features.
Rows = tuple[np.ndarray, np.ndarray, np.ndarray]


def feature_columns(df: DataFrame, features: str = "features") -> list[Column]:
    """Return the two input columns of `iter_feature_matrices`, from feature vectors or `PACKED_FEATURES_COLUMN`."""
    if PACKED_FEATURES_COLUMN in df.columns:
        return [
            col(features).alias("values"),
            col(PACKED_FEATURES_COLUMN)["bytes"].alias("bytes"),
        ]
    # Read a dense vector's underlying array directly, since `vector_to_array` would copy it element by element.
    vector = unwrap_udt(features)
    values = when(vector["indices"].isNull(), vector["values"]).otherwise(
        vector_to_array(col(features))
    )
    return [values.alias("values"), lit(None).cast("binary").alias("bytes")]


def iter_feature_matrices(
    values: pa.Array, packed: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, feature matrix) for a batch's double rows, then its byte rows, skipping empty groups."""
    for column, flatten in (
        (values, lambda lists: lists.flatten().to_numpy()),
        (packed, bytes_of),
    ):
        if len(row_indices := np.flatnonzero(column.is_valid())):
            yield row_indices, flatten(column.drop_null()).reshape(len(row_indices), -1)


@contextmanager
def cached_blocks(
    train: DataFrame,
    features: str,
    holdouts: Sequence[Column],
    pack: Callable[[Iterator[Rows]], Iterator[Any]],
) -> Iterator[RDD]:
    """Yield a persisted RDD of the blocks that `pack` builds from each partition, and unpersist it on exit.

    The `holdouts` must not overlap.
    """
    holdout = coalesce(
        *(when(is_held_out, index) for index, is_held_out in enumerate(holdouts)),
        lit(-1),
    )

    def iter_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[Rows]:
        for batch in batches:
            for row_indices, matrix in iter_feature_matrices(batch[2], batch[3]):
                yield batch[0].to_numpy()[row_indices], batch[1].to_numpy()[
                    row_indices
                ], matrix

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in pack(iter_arrays(batches)):
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    input_df = train.select(
        holdout.alias("holdout"),
        col("label").cast("int"),
        *feature_columns(train, features),
    )
    blocks = input_df.mapInArrow(pack_partition, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        blocks.unpersist()
