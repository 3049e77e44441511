"""Readers for job inputs: CSV files with a header, or Parquet. Type conversion never silently drops a value."""

import re
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import every, expr, length, struct, when
from pyspark.sql.types import StructType

from tabml.functions.numbers import MISSING_TEXT, PLAIN_DECIMAL
from tabml.functions.text import is_full_match
from tabml.operators.layout import run_concurrently
from tabml.schemas import Schema
from tabml.sources.csv_files import read_csv
from tabml.sources.inference import TYPES
from tabml.sources.tables import is_parquet, read_with_spark

# Optional column, added on request, whose values increase in file order.
SOURCE_POSITION_COLUMN = "place_in_files"

_INTEGER_TYPES = ("int", "bigint")
# Matches everything Spark can cast to an integer: signed digits padded with whitespace or control characters.
_INTEGER_LIKE_PATTERN = "[^!-~]*+[+-]?+[0-9]++(?:[.]0++)?+[^!-~]*+"


def load_table(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
    **options: Any,
) -> DataFrame:
    """Read a table written by `save_table`, or any other file source.

    CSV uses `read_csv`, which can split any file, unless `options` specifies more than a header and `sep`. That case
    and all other formats fall back to Spark's reader.
    """
    if (
        file_format != "csv"
        or options.get("header", True) is not True
        or options.keys() - {"header", "sep"}
    ):
        return read_with_spark(spark, path, file_format, schema, **options)
    raw_df = read_csv(spark, path, separator=options.get("sep", ","))
    fields = (
        StructType.fromDDL(schema)
        if isinstance(schema, str)
        else schema or raw_df.schema
    )
    return raw_df.toDF(*fields.names).select(
        *(F.col(f"`{field.name}`").cast(field.dataType) for field in fields)
    )


@dataclass(frozen=True)
class InputSpec:
    """An input's path, expected column `types`, whether values may contain line breaks, and the columns to select."""

    path: str
    types: Schema
    multi_line: bool = True
    columns: Collection[str] | None = None


def read_input(
    spark: SparkSession, path: str, types: Schema, multi_line: bool = True
) -> DataFrame:
    """Read a table and enforce the column `types`. A value that cannot be cast raises an error identifying it.

    Headers such as `itemID_1` become `item_id_1`. In typed columns, empty strings and `null` are null, and `7.0` is 7.
    """
    df = _read_source(spark, InputSpec(path, types, multi_line))
    return _cast_columns(
        df, types, _infer_narrowest_types(df, types, path, may_widen=False)
    )


def read_related_inputs(spark: SparkSession, *specs: InputSpec) -> list[DataFrame]:
    """Like `read_input`, for tables that will be joined. Key and label types are inferred from all their rows.

    Integer columns are widened as needed, up to string. Columns that refer to the same key, such as `item_id`,
    `item_id_1` and `i_item_id_2`, get the same type in all tables.
    """

    def read_and_infer_types(spec: InputSpec) -> tuple[DataFrame, Schema]:
        df = _read_source(spark, spec)
        return df, _infer_narrowest_types(df, spec.types, spec.path, may_widen=True)

    results = run_concurrently(
        spark, [partial(read_and_infer_types, spec) for spec in specs]
    )
    inferred = [(name, dtype) for _, types in results for name, dtype in types.items()]
    widest = {
        _base_column_name(name): dtype
        for name, dtype in sorted(inferred, key=lambda col: TYPES.index(col[1]))
    }
    return [
        _cast_columns(
            df, spec.types, {name: widest[_base_column_name(name)] for name in types}
        )
        for spec, (df, types) in zip(specs, results)
    ]


def _base_column_name(column: str) -> str:
    return re.sub("^i_|_[12]$", "", column)


def _to_snake_case(header: str) -> str:
    return re.sub("(?<=[a-z])(?=[A-Z])", "_", header).lower()


def _read_source(spark: SparkSession, spec: InputSpec) -> DataFrame:
    def is_selected(header: str) -> bool:
        return spec.columns is None or _to_snake_case(header) in spec.columns

    def get_type(header: str) -> str | None:
        return spec.types.get(_to_snake_case(header))

    position_col = (
        SOURCE_POSITION_COLUMN
        if SOURCE_POSITION_COLUMN in (spec.columns or ())
        else None
    )
    if is_parquet(spec.path):
        df = spark.read.parquet(spec.path)
        if position_col:
            df = df.withColumn(
                position_col, struct("_metadata.file_path", "_metadata.row_index")
            )
        df = df.drop(*(name for name in df.columns if not is_selected(name)))
    else:
        df = read_csv(
            spark,
            spec.path,
            spec.multi_line,
            wanted=is_selected,
            line_id_as=position_col,
            usual_type=get_type,
        )
    return df.toDF(*map(_to_snake_case, df.columns))


def _try_cast(name: str, dtype: str) -> Column:
    """Cast a column to `dtype`, returning null for missing or invalid values."""
    value_sql = f"cast(`{name}` as string)"
    if dtype == "string":
        return expr(f"if({value_sql} in ('', '{MISSING_TEXT}'), null, {value_sql})")
    if dtype in _INTEGER_TYPES:
        value_sql = f"if(contains({value_sql}, '.'), regexp_replace({value_sql}, '[.]0+$', ''), {value_sql})"
    return expr(f"try_cast({value_sql} as {dtype})")


def _is_castable(name: str, dtype: str) -> Column:
    """Check whether a value casts to `dtype`. Failed integer casts throw internally, so pre-filter with a regex."""
    cast_succeeds = _try_cast(name, dtype).isNotNull()
    if dtype not in _INTEGER_TYPES:
        return cast_succeeds
    return when(
        is_full_match(F.col(f"`{name}`").cast("string"), _INTEGER_LIKE_PATTERN),
        cast_succeeds,
    ).otherwise(False)


def _infer_narrowest_types(
    df: DataFrame, types: Schema, path: str, may_widen: bool
) -> Schema:
    """For each declared integer column, return the first of `TYPES`, from its declared type up, that fits all rows."""
    actual_types = {name: dtype for name, dtype in df.dtypes if name in types}
    int_types = {
        name: types[name] for name in actual_types if types[name] in _INTEGER_TYPES
    }
    mismatched = [name for name, dtype in actual_types.items() if dtype != types[name]]
    invalid_values = {
        name: when(~_is_castable(name, types[name]), _try_cast(name, "string"))
        for name in mismatched
    }
    invalid_counts = (
        df.agg(*map(F.count, invalid_values.values())).first() if invalid_values else ()
    )
    to_widen = [name for name, count in zip(invalid_values, invalid_counts) if count]
    for name in to_widen:
        if not (may_widen and name in int_types):
            value = df.select(invalid_values[name].alias(name)).dropna().first()[0]
            raise ValueError(
                f"{path}: column {name} holds {value!r}, which is no {types[name]}"
            )
    widened_types = (
        df.agg(*map(_infer_widened_type, to_widen)).first() if to_widen else ()
    )
    return int_types | dict(zip(to_widen, widened_types))


def _infer_widened_type(name: str) -> Column:
    """Build an aggregate that returns the first of bigint, double and string that fits all values of a column."""
    text = _try_cast(name, "string")
    # A double is exact only up to 15 digits, so longer numbers remain strings.
    is_safe_double = is_full_match(text, PLAIN_DECIMAL) & (length(text) <= 15)
    all_bigint, all_double = (
        every(text.isNull() | fits)
        for fits in (_is_castable(name, "bigint"), is_safe_double)
    )
    return when(all_bigint, "bigint").when(all_double, "double").otherwise("string")


def _cast_columns(df: DataFrame, expected: Schema, inferred: Schema) -> DataFrame:
    actual_types = {name: dtype for name, dtype in df.dtypes if name in expected}
    to_cast = [
        name
        for name, dtype in actual_types.items()
        if not dtype == expected[name] == inferred.get(name, dtype)
    ]
    return df.withColumns(
        {name: _try_cast(name, inferred.get(name, expected[name])) for name in to_cast}
    )
