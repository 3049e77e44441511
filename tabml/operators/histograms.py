"""Exact value counts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit

from tabml.operators.joins import join_lookup
from tabml.sources.scratch import materialize


def stack_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into `column_name` and `column_value` (cast to string), preceded by the `keep` columns."""
    stack_args = ", ".join(f"'{name}', cast(`{name}` as string)" for name in columns)
    return df.selectExpr(
        *keep, f"stack({len(columns)}, {stack_args}) as (column_name, column_value)"
    )


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `column_name, column_value, row_count` for `columns`, including nulls, in one scan and one shuffle."""
    return (
        stack_values(df, columns)
        .groupBy("column_name", "column_value")
        .agg(count("*").alias("row_count"))
    )


def count_values_by_table(columns: Sequence[str], **tables: DataFrame) -> DataFrame:
    """Compute `count_values` over the union of `tables`, adding a count column per table named after its keyword."""
    tagged_dfs = (
        table.select(*columns, lit(name).alias("table"))
        for name, table in tables.items()
    )
    unpivoted_df = stack_values(
        reduce(DataFrame.unionByName, tagged_dfs), columns, keep=["table"]
    )
    table_counts = (count_if(col("table") == name).alias(name) for name in tables)
    return unpivoted_df.groupBy("column_name", "column_value").agg(
        count("*").alias("row_count"), *table_counts
    )


def with_frequency_rank(
    histogram: DataFrame, by: Sequence[str], count_col: str = "row_count"
) -> DataFrame:
    """Add `frequency_rank`: 1 plus the number of rows in the same `by` group that have a larger count.

    Only the distinct counts are sorted. Counts that sum to n have fewer than sqrt(2n) distinct values (1.5 million per
    group for a trillion rows), regardless of the histogram's size. Intended for a small number of groups.
    """
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        histogram.groupBy(*by, count_col)
        .agg(count("*").alias("ties"))
        .select(
            *by,
            count_col,
            (coalesce(F.sum("ties").over(preceding_window), lit(0)) + 1).alias(
                "frequency_rank"
            ),
        )
    )
    return join_lookup(histogram, materialize(ranks), [*by, count_col]).select(
        *histogram.columns, "frequency_rank"
    )


def count_statuses(validated_df: DataFrame) -> DataFrame:
    """Return the line count and first line ID for each `file_name` and `status`."""
    return validated_df.groupBy("file_name", "status").agg(
        count("*").alias("line_count"), F.min("line_id").alias("first_line_id")
    )
