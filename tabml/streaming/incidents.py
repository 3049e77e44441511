"""Streaming jobs for raw incident lines and incident reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    struct,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from tabml.functions.dates import parse_date_time, slot_start
from tabml.operators.histograms import count_values
from tabml.operators.joins import join_lookup
from tabml.operators.layout import cached
from tabml.operators.vocabulary import Vocabulary
from tabml.plans import incidents
from tabml.schemas import REPORTS, Schema
from tabml.sources.lines import get_malformed_lines
from tabml.sources.scratch import materialize, scratch_scope
from tabml.sources.sharded import ShardedTable, id_range_bucket
from tabml.streaming.common import (
    append_batch,
    read_appended,
    start,
    start_update_stream,
)

VOCABULARY_COLUMNS = ("category", "pd_district", "day_of_week")
LATE_AFTER_HOURS = 24

_FIELDS_SCHEMA: Schema = {
    "line_id": "bigint",
    "label": "string",
    **dict.fromkeys(incidents.LAYOUT.indexed, "string"),
    **dict.fromkeys(incidents.LAYOUT.numeric, "double"),
}
_WINDOW_KEY_SCHEMA: Schema = {"window_start": "timestamp_ntz", "pd_district": "string"}
_WINDOW_COUNTS_SCHEMA: Schema = {
    **_WINDOW_KEY_SCHEMA,
    "report_count": "bigint",
    "incident_count": "bigint",
    "late_count": "bigint",
}
_SEEN_REPORTS_SCHEMA: Schema = {
    **_WINDOW_KEY_SCHEMA,
    "incident_id": "bigint",
    "filed_at": "timestamp_ntz",
    "is_late": "boolean",
}
_VALUE_COUNTS_SCHEMA: Schema = {
    "column_name": "string",
    "column_value": "string",
    "row_count": "bigint",
}


def stream_fields(
    lines: DataFrame,
    output: str,
    interval: str | None = None,
    header: str = incidents.DEFAULT_HEADER,
) -> StreamingQuery:
    """Repair and parse raw lines, appending their fields to `table` and malformed lines to `rejected`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        columns = [
            *_FIELDS_SCHEMA,
            "status",
            "file_name",
            "if(status = 'ok', null, line) as line",
        ]
        with cached(
            incidents.parse_lines(batch_df, header).selectExpr(*columns)
        ) as parsed_df:
            append_batch(
                parsed_df.filter("status = 'ok'").select(*_FIELDS_SCHEMA),
                f"{output}/table",
                batch_id,
            )
            append_batch(get_malformed_lines(parsed_df), f"{output}/rejected", batch_id)

    return start(lines.writeStream.foreachBatch(process_batch), output, interval)


def read_fields(spark: SparkSession, output: str) -> DataFrame:
    """Read the parsed rows written by `stream_fields`."""
    return read_appended(spark, f"{output}/table", _FIELDS_SCHEMA)


def latest_table(spark: SparkSession, output: str) -> ShardedTable:
    """Return the table of each incident's latest report, maintained by `stream_latest`."""
    return ShardedTable(
        spark,
        f"{output}/table",
        REPORTS,
        ["incident_id"],
        id_range_bucket("incident_id"),
    )


def stream_latest(
    reports: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert reports into a table, keeping the latest version of each incident by `filed_at`.

    The target table is the only state. Stale versions, duplicate deliveries and replayed batches are ignored because
    they are not newer than the stored row.
    """
    table = latest_table(reports.sparkSession, output)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope():
            latest = materialize(incidents.get_latest_reports(batch_df))
            stored = table.read_near(latest).select(
                "incident_id", col("filed_at").alias("stored_at")
            )
            table.upsert(
                latest.join(stored, "incident_id", "left").filter(
                    "stored_at is null or stored_at < filed_at"
                )
            )

    return start(reports.writeStream.foreachBatch(process_batch), output, interval)


def _table_sharded_by_day(
    spark: SparkSession, path: str, schema: Schema, key_schema: Schema
) -> ShardedTable:
    return ShardedTable(
        spark,
        path,
        schema,
        list(key_schema),
        unix_date(col("window_start").cast("date")),
    )


def window_table(spark: SparkSession, output: str) -> ShardedTable:
    """Return the table of windowed counts maintained by `stream_windows`."""
    return _table_sharded_by_day(
        spark, f"{output}/table", _WINDOW_COUNTS_SCHEMA, _WINDOW_KEY_SCHEMA
    )


def stream_windows(
    reports: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of distinct reports, distinct incidents and late reports per three-hour window and district.

    No watermark is used, because reports can arrive weeks late and none may be dropped. Instead, report keys are stored
    sharded by day, and each batch recomputes only the affected windows. Batch writes are idempotent.
    """
    spark = reports.sparkSession
    counts_table = window_table(spark, output)
    seen_table = _table_sharded_by_day(
        spark, f"{output}/seen", _SEEN_REPORTS_SCHEMA, _SEEN_REPORTS_SCHEMA
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        parsed_df = batch_df.withColumn("moment", parse_date_time(col("dates"))).filter(
            "moment is not null"
        )
        is_late = expr(f"filed_at > moment + interval {LATE_AFTER_HOURS} hours")
        windowed_df = parsed_df.withColumns(
            {"window_start": slot_start(col("moment")), "is_late": is_late}
        )
        with scratch_scope():
            report_keys = materialize(
                windowed_df.select(*_SEEN_REPORTS_SCHEMA).distinct()
            )
            seen_table.upsert(report_keys)
            window = struct(*_WINDOW_KEY_SCHEMA).alias("window")
            affected_windows = materialize(report_keys.select(window).distinct())
            counts = (
                join_lookup(
                    seen_table.read_near(report_keys).select("*", window),
                    affected_windows,
                    ["window"],
                    "left_semi",
                )
                .groupBy(*_WINDOW_KEY_SCHEMA)
                .agg(count("*"), count_distinct("incident_id"), count_if("is_late"))
            )
            counts_table.upsert(counts.toDF(*_WINDOW_COUNTS_SCHEMA))

    return start(reports.writeStream.foreachBatch(process_batch), output, interval)


def _count_table(spark: SparkSession, output: str) -> ShardedTable:
    key_columns = ["column_name", "column_value"]
    return ShardedTable(
        spark,
        f"{output}/table",
        _VALUE_COUNTS_SCHEMA,
        key_columns,
        F.hash(*key_columns),
        shards=64,
    )


def stream_value_counts(
    reports: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of report counts for each category, district and weekday value.

    Each batch contains running totals rather than increments, so writes are idempotent.
    """
    table = _count_table(reports.sparkSession, output)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope():
            table.upsert(materialize(batch_df))

    return start_update_stream(
        count_values(reports, VOCABULARY_COLUMNS), process_batch, output, interval
    )


def read_current_vocabulary(spark: SparkSession, output: str) -> Vocabulary:
    """Build the vocabulary of all reports processed by `stream_value_counts`."""
    return Vocabulary.from_counts(_count_table(spark, output).read())
