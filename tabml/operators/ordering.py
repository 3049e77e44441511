"""Global row numbers and running totals, computed without moving all rows to a single partition.

The data is range-partitioned by the sort key, each partition is accumulated independently, and every row is offset by
the total of the preceding partitions. Spark picks range boundaries by sampling, so the partitioned data is materialized
before use. Only per-partition totals are collected to the driver.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
)

from tabml.sources.scratch import materialize

_RANGE_COLUMN = "key_range"
# `monotonically_increasing_id` stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def position_in_partition() -> Column:
    """Return each row's zero-based position within its partition."""
    return monotonically_increasing_id().bitwiseAND(_POSITION_MASK)


def with_row_ids(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str = "row_id"
) -> DataFrame:
    """Add consecutive zero-based row IDs in the given sort order."""
    partitioned_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {_RANGE_COLUMN: spark_partition_id(), output_col: position_in_partition()}
        )
    )
    partition_sizes = dict(partitioned_df.groupBy(_RANGE_COLUMN).count().collect())
    return partitioned_df.withColumn(
        output_col, col(output_col) + _range_offset(partition_sizes)
    ).drop(_RANGE_COLUMN)


def with_running_totals(
    df: DataFrame, order_by: Sequence[str | Column], **sum_cols: str
) -> tuple[DataFrame, dict[str, int]]:
    """Add a cumulative sum, including the current row, for each `output_name="integer_column"` argument.

    Returns the DataFrame and the grand totals keyed by output name.
    """
    running_window = (
        Window.partitionBy(_RANGE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn(_RANGE_COLUMN, spark_partition_id())
    )
    range_sums = (
        partitioned_df.groupBy(_RANGE_COLUMN)
        .agg(*(F.sum(column).alias(name) for name, column in sum_cols.items()))
        .collect()
    )
    totals = {
        name: {row[_RANGE_COLUMN]: row[name] or 0 for row in range_sums}
        for name in sum_cols
    }
    running_totals = {
        name: F.sum(column).over(running_window) + _range_offset(totals[name])
        for name, column in sum_cols.items()
    }
    repartitioned_df = partitioned_df.repartitionById(
        max((row[_RANGE_COLUMN] for row in range_sums), default=0) + 1, _RANGE_COLUMN
    )
    return repartitioned_df.withColumns(running_totals).drop(_RANGE_COLUMN), {
        name: sum(totals[name].values()) for name in sum_cols
    }


def _range_offset(totals: dict[int, int]) -> Column:
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{_RANGE_COLUMN}]"
    )


def with_duplicate_index(
    df: DataFrame, output_col: str = "copy", copies_per_task: int = 1 << 20
) -> DataFrame:
    """Index the duplicates of each row from 0, giving a keyless table a unique key independent of partitioning.

    Duplicates are counted before the shuffle and expanded again in chunks, so a row may have any number of them.
    """
    counts_df = (
        df.select(struct("*").alias("row"))
        .groupBy("row")
        .agg(count("*").alias("copies"))
    )
    chunks_df = counts_df.withColumn(
        "first", explode(sequence(lit(0), col("copies") - 1, lit(copies_per_task)))
    )
    repartitioned_df = chunks_df.filter("first = 0").union(
        chunks_df.filter("first > 0").repartition("row", "first")
    )
    indexes = sequence(
        "first", least(col("first") + copies_per_task, col("copies")) - 1
    )
    return repartitioned_df.select("row.*", explode(indexes).alias(output_col))
