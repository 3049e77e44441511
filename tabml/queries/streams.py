"""Queries that run a streaming job over stored tables and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabml.jobs import streams as jobs
from tabml.queries.pairs import CATALOG_TABLES
from tabml.sources.scratch import new_persistent_folder
from tabml.sources.tables import table_path
from tabml.streaming import ad_export, incidents, scoring


def _run_streaming_job(
    job: Callable[..., StreamingQuery], spark: SparkSession, data_dir: str, *tables: str
) -> str:
    """Run a job until its streaming source (the first table) is fully processed and return its output directory."""
    output_dir = new_persistent_folder(spark, job.__name__)
    job(
        spark, *(table_path(data_dir, name) for name in tables), output_dir
    ).awaitTermination()
    return output_dir


def stream_clean_ad_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ad export's valid records, one per line."""
    return ad_export.record_table(
        spark,
        _run_streaming_job(
            jobs.stream_clean_ad_export, spark, data_dir, "ad_export_lines"
        ),
    ).read()


def stream_incident_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label, location and calendar fields of each valid incident line."""
    return incidents.read_fields(
        spark,
        _run_streaming_job(
            jobs.stream_incident_fields, spark, data_dir, "incident_lines"
        ),
    )


def stream_incident_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports, distinct incidents and late reports per three-hour window and district."""
    return incidents.window_table(
        spark,
        _run_streaming_job(
            jobs.stream_incident_windows, spark, data_dir, "incident_reports"
        ),
    ).read()


def stream_incident_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest report for each incident."""
    return incidents.latest_table(
        spark,
        _run_streaming_job(
            jobs.stream_incident_latest, spark, data_dir, "incident_reports"
        ),
    ).read()


def stream_vocabulary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and frequency index of each category, district and weekday."""
    output_dir = _run_streaming_job(
        jobs.stream_value_counts, spark, data_dir, "incident_reports"
    )
    return incidents.read_current_vocabulary(spark, output_dir).table


def stream_candidate_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master table rows for the candidate pairs."""
    output_dir = _run_streaming_job(
        jobs.stream_candidate_master, spark, data_dir, "ad_candidates", *CATALOG_TABLES
    )
    return scoring.read_master(spark, output_dir)


def stream_score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each candidate pair's duplicate probability with a pretrained random forest."""
    output_dir = _run_streaming_job(
        jobs.stream_score_candidates,
        spark,
        data_dir,
        "ad_candidates",
        "ad_pairs",
        *CATALOG_TABLES
    )
    return scoring.read_pair_scores(spark, output_dir)


def stream_score_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the digit in each valid scan with a pretrained neural network."""
    output_dir = _run_streaming_job(
        jobs.stream_score_digits, spark, data_dir, "digit_scan_lines", "digit_lines"
    )
    return scoring.read_scan_labels(spark, output_dir)
