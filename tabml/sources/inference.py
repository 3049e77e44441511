"""Schema inference for CSV files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    get,
    inline,
    lit,
    struct,
    when,
)

from tabml.functions.numbers import INTEGER, MISSING_TEXT, PLAIN_DECIMAL
from tabml.functions.text import is_full_match
from tabml.sources.csv_files import read_csv
from tabml.sources.scratch import materialize

# Ordered from narrowest to widest: each type accepts every value of the preceding types.
TYPES = ("int", "bigint", "double", "string")


@dataclass(frozen=True)
class InferredCsv:
    """Schema inference result: the typed `table` and its `profile`, which has one row per column."""

    table: DataFrame
    profile: DataFrame


def read_csv_inferred(
    spark: SparkSession, path: str, partitions: int = 0
) -> InferredCsv:
    """Read CSV files with a header and infer the narrowest type that fits all values of each column.

    Nulls, empty strings and `null` count as missing. Spark's built-in inference supports only one null marker, and
    infers non-string types for padded numbers, `NaN` and dates. A positive `partitions` caps the partition count.
    """
    raw_df = read_csv(spark, path)
    names = raw_df.columns
    strings_df = raw_df.toDF(*(f"c{position}" for position in range(len(names))))
    values = [
        when(~strings_df[name].isin("", MISSING_TEXT), strings_df[name])
        for name in strings_df.columns
    ]
    profile_df = materialize(_profile_columns(strings_df, values, names))
    types = dict(profile_df.select("column_name", "inferred_type").collect())
    typed_df = strings_df.select(
        *(value.cast(types[name]).alias(name) for name, value in zip(names, values))
    )
    return InferredCsv(
        typed_df.coalesce(partitions) if partitions > 0 else typed_df, profile_df
    )


def _profile_columns(
    strings_df: DataFrame, values: list[Column], names: list[str]
) -> DataFrame:
    types = lit(list(TYPES))
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_position"),
            count_if(value.isNull()).alias("missing_count"),
            count(value).alias("present_count"),
            coalesce(
                get(types, F.max(_narrowest_type_index(value))), lit("string")
            ).alias("inferred_type"),
        )
        for position, (name, value) in enumerate(zip(names, values))
    ]
    return strings_df.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def _narrowest_type_index(value: Column) -> Column:
    """Return the index in `TYPES` of the narrowest type that fits the value, or null if the value is missing."""
    is_integer = is_full_match(value, INTEGER)
    return (
        when(
            ~is_full_match(value, rf"{PLAIN_DECIMAL}(?:[eE][+-]?[0-9]++)?"),
            TYPES.index("string"),
        )
        .when(~is_integer, TYPES.index("double"))
        .when(value.try_cast("int").isNotNull(), TYPES.index("int"))
        .when(value.try_cast("bigint").isNotNull(), TYPES.index("bigint"))
        .when(is_integer, TYPES.index("double"))
    )
