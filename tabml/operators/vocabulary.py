"""Frequency-ordered indexing of categorical columns.

`StringIndexer` collects every distinct value in one process, which fails for high-cardinality columns such as addresses.
`Vocabulary` assigns the same indexes but stays distributed. Only small vocabularies are collected; the rest are joined.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    desc,
    format_string,
    from_json,
    get,
    lit,
    nullifzero,
    raise_error,
)

from tabml.operators.histograms import count_values
from tabml.operators.joins import join_lookup
from tabml.operators.ordering import with_row_ids
from tabml.sources.tables import read_with_spark, save_and_reload

# Up to this size, a linear search with the most frequent value first is faster than a hash join.
MAX_INLINE_VALUES = 256

_SCHEMA = (
    "column_name string, column_value string, row_count bigint, value_index double"
)


@dataclass(frozen=True)
class Vocabulary:
    """Maps each column's non-null values to zero-based indexes by descending frequency, breaking ties lexicographically.

    `table` has `column_name, column_value, row_count, value_index`, and `sizes` holds the cardinality of each column.
    """

    table: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Count and index the values of all `columns` in one pass."""
        return cls.from_counts(count_values(df, columns))

    @classmethod
    def from_counts(cls, counts_df: DataFrame) -> "Vocabulary":
        """Build a vocabulary from value counts in the format of `count_values`. Extra columns are preserved."""
        non_null_df = counts_df.filter("column_value is not null")
        numbered_df = with_row_ids(
            non_null_df, ["column_name", desc("row_count"), "column_value"]
        )
        id_ranges = (
            numbered_df.groupBy("column_name")
            .agg(F.min("row_id"), count("*"))
            .collect()
        )
        first_ids = _literal(
            {name: first_id for name, first_id, _ in id_ranges}, "map<string, bigint>"
        )
        index = col("row_id") - first_ids[col("column_name")]
        table = numbered_df.withColumn("value_index", index.cast("double")).drop(
            "row_id"
        )
        return cls(table, {name: size for name, _, size in id_ranges})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Read a saved vocabulary."""
        table = read_with_spark(spark, path, schema=_SCHEMA)
        return cls(table, dict(table.groupBy("column_name").count().collect()))

    def save(self, path: str) -> "Vocabulary":
        """Write the vocabulary as a Parquet table for `load`, and return the saved copy."""
        return Vocabulary(save_and_reload(self.table, path), self.sizes)

    @cached_property
    def lists(self) -> dict[str, list[str]]:
        """The values in index order for each column with at most `MAX_INLINE_VALUES` distinct values."""
        values_by_column = {
            name: [""] * size
            for name, size in self.sizes.items()
            if size <= MAX_INLINE_VALUES
        }
        for entry in self.table.filter(
            col("column_name").isin(list(values_by_column))
        ).collect():
            values_by_column[entry.column_name][
                int(entry.value_index)
            ] = entry.column_value
        return values_by_column

    def encode(
        self,
        df: DataFrame,
        output_cols: Mapping[str, str],
        unseen: Literal["null", "last", "error"] = "null",
    ) -> DataFrame:
        """Add an index column for each entry of `output_cols`, which maps input columns to output columns.

        `unseen` controls how null and unseen values are handled: `null` gives a null index, `last` gives the index
        after the last known value, and `error` fails the query.
        """
        dtypes = dict(df.dtypes)
        joined_df = df
        index_cols = []
        for column, output_col in output_cols.items():
            if column in self.lists:
                values = _literal(self.lists[column], "array<string>").cast(
                    f"array<{dtypes[column]}>"
                )
                index = nullifzero(array_position(values, col(column))) - 1.0
            else:
                lookup_df = self._entries(column, output_col, column, dtypes[column])
                joined_df = join_lookup(
                    joined_df,
                    lookup_df.drop("row_count"),
                    [column],
                    "left",
                    counts=lookup_df,
                )
                index = col(output_col)
            index_cols.append(
                coalesce(index, self._fallback(column, unseen)).alias(output_col)
            )
        return joined_df.select(*df.columns, *index_cols)

    def decode(
        self, df: DataFrame, column: str, index_col: str, output_col: str
    ) -> DataFrame:
        """Map the indexes in `index_col` back to the values of `column`, adding them as strings in `output_col`."""
        if column in self.lists:
            values = _literal(self.lists[column], "array<string>")
            return df.withColumn(output_col, get(values, col(index_col).cast("int")))
        lookup_df = self._entries(column, index_col, output_col, "string")
        return join_lookup(
            df, lookup_df.drop("row_count"), [index_col], "left", lookup_df
        ).select(*df.columns, output_col)

    def _entries(
        self, column: str, index_col: str, value_col: str, value_type: str
    ) -> DataFrame:
        entries_df = self.table.filter(col("column_name") == column)
        typed_value = col("column_value").cast(value_type).alias(value_col)
        return entries_df.select(
            col("value_index").alias(index_col), typed_value, "row_count"
        )

    def _fallback(self, column: str, unseen: str) -> Column:
        if unseen == "null":
            return lit(None)
        if unseen == "last":
            return lit(float(self.sizes.get(column, 0)))
        if unseen == "error":
            return raise_error(
                format_string(f"unseen value in {column}: %s", col(column))
            )
        raise ValueError(f"unseen must be null, last or error, not {unseen!r}")


def _literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal from a single JSON string, avoiding one JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)
