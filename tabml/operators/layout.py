"""Utilities for partitioning, running concurrent actions and avoiding recomputation."""

import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, spark_partition_id, struct

_MIN_BYTES_PER_TASK = 128 << 10
# Spark's default bounds on the size of a file split.
_MIN_SPLIT_BYTES = 4 << 20
_MAX_SPLIT_BYTES = 128 << 20

Result = TypeVar("Result")


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by `explain("cost")`. Only reliable for materialized tables."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def spread(table: DataFrame) -> DataFrame:
    """Repartition a materialized table before expensive per-row work if its splits would leave most cores idle.

    This applies to small tables and to those with few Parquet row groups. Large tables are never shuffled.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(table)
    num_partitions = min(cores, math.ceil(size_bytes / _MIN_BYTES_PER_TASK))
    if num_partitions <= 1 or size_bytes >= cores * _MAX_SPLIT_BYTES:
        return table
    if (
        size_bytes >= _MIN_SPLIT_BYTES
        and 2 * table.select(spark_partition_id()).distinct().count() > num_partitions
    ):
        return table
    return table.repartition(num_partitions)


def ensure_min_partitions(table: DataFrame, min_partitions: int) -> DataFrame:
    """Repartition a materialized table if it has fewer than `min_partitions` partitions. Zero disables the check."""
    needs_repartition = (
        min_partitions > 0 and table._jdf.rdd().getNumPartitions() < min_partitions
    )
    return table.repartition(min_partitions) if needs_repartition else table


def with_columns_no_pushdown(table: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns and block predicate pushdown of later filters on them.

    The optimizer pushes a filter through a projection by inlining the projected expressions, which would parse each
    line several times. Filters are not pushed through generators, so the columns are emitted by a single-row generator.
    """
    row = struct(*(column.alias(name) for name, column in columns.items()))
    return table.select(
        *(name for name in table.columns if name not in columns), inline(array(row))
    )


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
