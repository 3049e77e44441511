"""Writers for text reports and single-file tables, intended for people and single-machine tools."""

import time
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, lit, transform, when

from tabml.functions.text import quoted_if_needed
from tabml.functions.vectors import vector_to_string
from tabml.operators.ordering import position_in_partition
from tabml.sources.scratch import materialize, scratch_scope
from tabml.sources.tables import save_table


def resolve_output_folder(data: str, output: str | None) -> str:
    """Return the output folder, by default `<data>.out.<epoch ms>`. A blank `output` gives "", disabling writes."""
    return (
        f"{data.rstrip('/')}.out.{time.time_ns() // 1_000_000}"
        if output is None
        else output.strip()
    )


def write_text_report(
    spark: SparkSession, lines: Iterable[str], path: str, mode: str = "overwrite"
) -> None:
    """Write lines, in order, to a single text file in the folder `path`."""
    spark.range(1, numPartitions=1).select(lit("\n".join(lines))).write.mode(mode).text(
        path
    )


def save_csv(
    table: DataFrame,
    path: str,
    order_by: str | None = None,
    one_file: bool = True,
    separator: str = ",",
    mode: str = "overwrite",
) -> None:
    """Write CSV with a header. Vectors are serialized as `[v0,v1,...]`.

    With `one_file`, only the final write runs in a single task. Otherwise each task writes its own file with a header.
    """
    vector_columns = [
        field.name for field in table.schema if isinstance(field.dataType, VectorUDT)
    ]
    serialized_df = table.withColumns(
        {name: vector_to_string(col(name)) for name in vector_columns}
    )
    with _prepare_for_write(serialized_df, one_file) as output_df:
        if order_by:
            output_df = (
                output_df.sortWithinPartitions(order_by)
                if one_file
                else output_df.orderBy(order_by)
            )
        save_table(output_df, path, "csv", max_files=0, mode=mode, sep=separator)


@contextmanager
def _prepare_for_write(table: DataFrame, one_file: bool) -> Iterator[DataFrame]:
    """Yield `table`, materialized in parallel and coalesced to one partition if `one_file` is set.

    The single writer then streams a compressed columnar copy, which is far smaller than shuffled rows.
    """
    with scratch_scope():
        yield materialize(table, compact=True).coalesce(1) if one_file else table


def save_tsv(
    table: DataFrame, path: str, order_by: str | None = None, one_file: bool = True
) -> None:
    """Write tab-separated output with `save_csv`. Fail if the path already exists."""
    save_csv(table, path, order_by, one_file, separator="\t", mode="errorifexists")


def save_fields(
    rows: DataFrame, header: Sequence[str], path: str, one_file: bool = True
) -> None:
    """Write a column of string arrays as CSV. Names in `header` may be empty or differ only in case."""

    def to_csv_line(fields: Column) -> Column:
        return array_join(transform(fields, quoted_if_needed), ",")

    lines_df = rows.select(to_csv_line(rows[0]).alias("line"))
    indexed_df = (lines_df.repartition(1) if one_file else lines_df).withColumn(
        "position", position_in_partition()
    )
    output_text = concat_ws(
        "\n", when(col("position") == 0, to_csv_line(lit(list(header)))), "line"
    )
    if rows.isEmpty():
        indexed_df = rows.sparkSession.range(1, numPartitions=1)
        output_text = to_csv_line(lit(list(header)))
    indexed_df.select(output_text).write.mode("overwrite").text(path)


def save_parquet(table: DataFrame, path: str, one_file: bool = True) -> None:
    """Write Parquet, as a single file by default. Fail if the path already exists."""
    with _prepare_for_write(table, one_file) as output_df:
        save_table(output_df, path, max_files=0, mode="errorifexists")


def save_rejected_rows(rows: DataFrame, output: str, name: str = "Rejected") -> None:
    """Write a job's rejected rows as Parquet alongside its other outputs."""
    if output:
        save_table(rows, f"{output}/{name}", max_files=0)
