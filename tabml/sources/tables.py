"""Read and write tables in any Spark file format, with options that make the round trip lossless."""

import uuid
from collections.abc import Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabml.schemas import TABLES, Schema, to_ddl

_FORMAT_OPTIONS: dict[str, dict[str, Any]] = {
    # RFC 4180 quoting. A fixed line separator keeps the reader from rewriting CRLF inside values.
    "csv": {
        "header": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {},
}
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_WRITE_OPTIONS = {
    name: {**options, **_TIMESTAMP_OPTIONS} for name, options in _FORMAT_OPTIONS.items()
}
# Nulls are written as empty fields and empty strings as "". The reader distinguishes them only if nullValue is neither.
_READ_OPTIONS = {
    "csv": {
        **_FORMAT_OPTIONS["csv"],
        "multiLine": True,
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
}


def save_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    max_files: int = 128,
    mode: str = "overwrite",
    **options: Any,
) -> None:
    """Write a DataFrame as at most `max_files` files, overwriting `path` by default.

    Zero or less disables the limit, which suits very large tables. If coalescing would leave cores idle in upstream
    steps, the data is repartitioned instead, so that only the write runs with reduced parallelism.
    """
    spark, output_df = df.sparkSession, df
    if max_files > 0:
        parallelism = spark.sparkContext.defaultParallelism
        output_df = (
            df.repartition(max_files)
            if max_files < parallelism
            else df.coalesce(max_files)
        )
    output_df.write.save(
        path,
        format=file_format,
        mode=mode,
        **{**_WRITE_OPTIONS.get(file_format, {}), **options},
    )


def read_with_spark(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
    **options: Any,
) -> DataFrame:
    """Read a file source with Spark's built-in reader, using options that match `save_table`."""
    return spark.read.load(
        path,
        format=file_format,
        schema=schema,
        **{**_READ_OPTIONS.get(file_format, {}), **options},
    )


def save_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting `path`, and read it back."""
    save_table(df, path, max_files=0)
    return read_with_spark(df.sparkSession, path, schema=df.schema)


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.sql(
        f"select {', '.join(f'cast(null as {dtype}) as {col}' for col, dtype in schema.items())} limit 0"
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so it needs no Python worker and has a known size."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name` under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables defined in `tabml.schemas`."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(data_dir, name))


def is_parquet(path: str) -> bool:
    """Return whether `path` ends in `.parquet`. Jobs treat any other path as text."""
    return path.rstrip("/").endswith(".parquet")
