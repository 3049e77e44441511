"""Streaming cleanup of ad exports whose lines may arrive out of order.

Line ids have gaps, so no record is ever known to be final: a late line can fall inside it, or flip the quote state of
all later lines. Raw lines are therefore persisted, and each batch reprocesses its files from the last valid record that
starts before the batch's first line. A small state table tracks that restart point per file. When lines arrive in
order, a batch reads only the shards at the ends of its files, however long the stream has run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, least, sequence
from pyspark.sql.streaming import StreamingQuery

from tabml.operators.joins import join_lookup
from tabml.operators.layout import run_concurrently
from tabml.operators.records import DEFAULT_MAX_LINES, assemble_records, flatten_records
from tabml.schemas import ADS, LINES, Schema
from tabml.sources.scratch import materialize, scratch_scope
from tabml.sources.sharded import ShardedTable, id_range_bucket
from tabml.streaming.common import start

_RECORD_SCHEMA: Schema = {
    "line_id": "bigint",
    "file_name": "string",
    "record": "string",
}
# Per-file state: the min and max line ids seen so far, and the line id where the last valid record starts.
_FILE_STATE_SCHEMA: Schema = {
    "file_name": "string",
    "first_id": "bigint",
    "last_id": "bigint",
    "restart": "bigint",
}


def _table_sharded_by_line_id(
    spark: SparkSession, path: str, schema: Schema
) -> ShardedTable:
    return ShardedTable(spark, path, schema, ["line_id"], id_range_bucket("line_id"))


def record_table(spark: SparkSession, output: str) -> ShardedTable:
    """Return the table of valid records maintained by `stream_clean`."""
    return _table_sharded_by_line_id(spark, f"{output}/table", _RECORD_SCHEMA)


def rejected_table(spark: SparkSession, output: str) -> ShardedTable:
    """Return the table of rejected records and their status. Later lines may still complete an `unclosed` record."""
    return _table_sharded_by_line_id(
        spark, f"{output}/rejected", {**_RECORD_SCHEMA, "status": "string"}
    )


def stream_clean(
    lines: DataFrame,
    output: str,
    interval: str | None = None,
    max_lines: int = DEFAULT_MAX_LINES,
) -> StreamingQuery:
    """Incrementally update `record_table` and `rejected_table` to match batch cleaning of all lines received."""
    spark = lines.sparkSession
    valid_table = record_table(spark, output)
    invalid_table = rejected_table(spark, output)
    lines_table = _table_sharded_by_line_id(spark, f"{output}/lines", LINES)
    state_table = ShardedTable(
        spark,
        f"{output}/files",
        _FILE_STATE_SCHEMA,
        ["file_name"],
        F.hash("file_name"),
        shards=64,
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope():
            lines_table.upsert(batch_df)
            files = materialize(
                _get_files_to_reprocess(batch_df, state_table, valid_table)
            )
            # A file's first line is treated as its header, so prepend an empty line when resuming mid-file.
            placeholder_headers = files.filter("restart is not null").selectExpr(
                "restart - 1", "file_name", "''"
            )
            assembled = assemble_records(
                _read_from_restart(lines_table, files).union(placeholder_headers)
            )
            records = materialize(flatten_records(assembled, max_lines, width=len(ADS)))
            valid_records = records.filter("status = 'ok'")
            upserts = [
                lambda: valid_table.upsert(
                    valid_records, removing=_read_from_restart(valid_table, files)
                ),
                lambda: invalid_table.upsert(
                    records.filter("status != 'ok'"),
                    removing=_read_from_restart(invalid_table, files),
                ),
            ]
            run_concurrently(spark, upserts)
            state_table.upsert(_set_restart_to_last_record(files, valid_records))

    return start(lines.writeStream.foreachBatch(process_batch), output, interval)


def _get_files_to_reprocess(
    batch_df: DataFrame, state_table: ShardedTable, valid_table: ShardedTable
) -> DataFrame:
    """Return `_FILE_STATE_SCHEMA` rows for the files in a batch.

    `restart` precedes the file's new lines, or is null if the file must be processed from the beginning.
    """
    bounds = materialize(
        batch_df.groupBy("file_name").agg(
            F.min("line_id").alias("low"), F.max("line_id").alias("high")
        )
    )
    files = materialize(
        bounds.join(state_table.read_near(bounds), "file_name", "left").selectExpr(
            "file_name",
            "least(first_id, low) as first_id",
            "greatest(last_id, high) as last_id",
            "if(restart < low, restart, null) as restart",
            "restart >= low as is_late",
            "low",
        )
    )
    lookback_ranges = files.filter("is_late and first_id < low").selectExpr(
        "file_name", "first_id", "low - 1"
    )
    return _set_restart_to_last_record(
        files, _read_line_ranges(valid_table, lookback_ranges)
    )


def _set_restart_to_last_record(files: DataFrame, records: DataFrame) -> DataFrame:
    last_starts = records.groupBy("file_name").agg(F.max("line_id").alias("last_start"))
    joined = files.join(last_starts, "file_name", "left")
    return joined.withColumn("restart", coalesce("last_start", "restart")).select(
        *_FILE_STATE_SCHEMA
    )


def _read_from_restart(table: ShardedTable, files: DataFrame) -> DataFrame:
    return _read_line_ranges(
        table, files.selectExpr("file_name", "coalesce(restart, first_id)", "last_id")
    )


def _read_line_ranges(table: ShardedTable, ranges: DataFrame) -> DataFrame:
    """Read the rows within each file's inclusive range, given as (file name, min line id, max line id)."""
    ranges = ranges.toDF("file_name", "low", "high")
    buckets = sequence(
        id_range_bucket("low"),
        least(id_range_bucket("high"), id_range_bucket("low") + table.shards),
    )
    pruned_df = table.read(ranges.select(explode(buckets)))
    return (
        join_lookup(pruned_df, ranges, ["file_name"])
        .filter("line_id between low and high")
        .select(*table.schema)
    )
