"""Streaming job entry points. Each job monitors the `data` directory for Parquet files.

Each job stores its `table` and `checkpoint` under `output` and resumes from the checkpoint on restart. With a trigger
`interval` such as "1 minute", it runs until stopped; otherwise it processes the available data and terminates.
"""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabml.jobs.pair_master import read_catalog, read_pairs
from tabml.models.forest import Forest
from tabml.operators.records import DEFAULT_MAX_LINES
from tabml.plans import digits
from tabml.plans.pair_features import RICH, fit_pair_forest, build_rich_rows
from tabml.schemas import CANDIDATES, LINES, REPORTS
from tabml.sources.lines import read_lines
from tabml.streaming import ad_export, incidents, scoring
from tabml.streaming.common import read_stream


def stream_clean_ad_export(
    spark: SparkSession,
    data: str,
    output: str,
    interval: str | None = None,
    max_lines: int = DEFAULT_MAX_LINES,
) -> StreamingQuery:
    """Clean multi-line advert CSV records from a stream of lines that may arrive out of order."""
    return ad_export.stream_clean(
        read_stream(spark, data, LINES), output, interval, max_lines
    )


def stream_incident_fields(
    spark: SparkSession, data: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Repair and parse a stream of raw incident lines."""
    return incidents.stream_fields(read_stream(spark, data, LINES), output, interval)


def stream_incident_windows(
    spark: SparkSession, data: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Count incident reports per district and three-hour window, handling late and duplicate events."""
    return incidents.stream_windows(read_stream(spark, data, REPORTS), output, interval)


def stream_incident_latest(
    spark: SparkSession, data: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest version of each incident."""
    return incidents.stream_latest(read_stream(spark, data, REPORTS), output, interval)


def stream_value_counts(
    spark: SparkSession, data: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the value counts used to build the incident vocabularies."""
    return incidents.stream_value_counts(
        read_stream(spark, data, REPORTS), output, interval
    )


def stream_candidate_master(
    spark: SparkSession,
    data: str,
    info: str,
    category: str,
    location: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Join candidate pairs to both adverts, their regions and their parent categories."""
    catalog = read_catalog(spark, info, category, location)
    return scoring.stream_master(
        read_stream(spark, data, CANDIDATES), catalog, output, interval
    )


def stream_score_candidates(
    spark: SparkSession,
    data: str,
    pairs: str,
    info: str,
    category: str,
    location: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score candidate pairs with a random forest trained on the labelled `pairs` when the job first starts."""
    catalog = read_catalog(spark, info, category, location)

    def train() -> Forest:
        df, _ = build_rich_rows(read_pairs(spark, pairs), catalog)
        return fit_pair_forest(df, RICH)

    return scoring.stream_pair_scores(
        read_stream(spark, data, CANDIDATES), catalog, train, output, interval
    )


def stream_score_digits(
    spark: SparkSession,
    data: str,
    labelled: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Classify a stream of digit scans with a neural network trained on `labelled` when the job first starts."""
    scans = read_stream(spark, data, LINES)
    return scoring.stream_scan_labels(
        scans, lambda: digits.fit(read_lines(spark, labelled)), output, interval
    )
