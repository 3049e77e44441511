"""Queries on the raw incident files and the incident report feed."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tabml.functions.dates import calendar_parts, parse_date_time, weekend_flag
from tabml.functions.sampling import assign_fold, assign_split
from tabml.functions.vectors import slot_columns
from tabml.jobs import incidents as jobs
from tabml.operators import metrics
from tabml.operators.histograms import count_values, count_statuses, with_frequency_rank
from tabml.operators.ordering import with_row_ids
from tabml.operators.sketches import approx_frequent_values
from tabml.operators.vocabulary import Vocabulary
from tabml.plans import incidents
from tabml.queries.results import forest_search_table, number, score_of_split
from tabml.sources import scratch
from tabml.sources.tables import read_table, table_path


def _job_arguments(spark: SparkSession, data_dir: str) -> tuple[SparkSession, str, str]:
    return (
        spark,
        table_path(data_dir, "incident_lines"),
        scratch.new_persistent_folder(spark, "incidents"),
    )


def _load_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.parse_lines(read_table(spark, data_dir, "incident_lines"))


def _load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_reports")


def job_incident_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile field counts on both sides of the weekday field, before and after quote repair."""
    return jobs.incident_profile(spark, table_path(data_dir, "incident_lines"))


def job_incident_stage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired lines that have the expected field count, with their labels."""
    return jobs.incident_stages(*_job_arguments(spark, data_dir))


def job_incident_stage_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label, location and calendar fields of each valid line."""
    return jobs.incident_stages(*_job_arguments(spark, data_dir), stage=1)


def job_incident_stage_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the output of `job_incident_stage_fields` with district and weekday frequency indexes added."""
    return jobs.incident_stages(*_job_arguments(spark, data_dir), stage=3)


def job_incident_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid line's label and its feature vector expanded into nine columns."""
    features_df = jobs.incident_features(*_job_arguments(spark, data_dir))
    return features_df.select(
        "line_id", "label", *slot_columns(col("features"), incidents.LAYOUT.slots)
    )


def job_incident_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage 0, resume from its checkpoint alone, and return each row's status and, if valid, its feature vector."""
    _, lines_path, output_dir = _job_arguments(spark, data_dir)
    jobs.incident_stages(
        spark, lines_path, f"{output_dir}/stage-0", stage=0, one_file=False
    )
    header = incidents.read_header(read_table(spark, data_dir, "incident_lines"))
    resumed_df = jobs.incident_resume(
        spark, f"{output_dir}/stage-0/parquet", header, f"{output_dir}/resumed"
    )
    features = when(col("status") == "ok", vector_to_array(col("features"))).alias(
        "features"
    )
    return resumed_df.select(
        "line_id", "label", "status", "district", "day_of_week", features
    )


def job_incident_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's predicted category for each valid line, with the accuracy on that line's split."""
    run = jobs.incident_forest(*_job_arguments(spark, data_dir))
    return run.predictions.select("*", score_of_split(run.scores, "accuracy"))


def job_incident_forest_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions as in `job_incident_forest`, with the mean 10-fold cross-validation accuracy."""
    run = jobs.incident_forest_cv(*_job_arguments(spark, data_dir))
    accuracy_columns = score_of_split(run.scores, "accuracy"), number(
        run.selection.score, "cv_accuracy"
    )
    return run.predictions.select("*", *accuracy_columns)


def incident_forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated F1 of random forests with max depth 5 and 8, and the best model's test F1."""
    run = jobs.incident_forest_cv(
        *_job_arguments(spark, data_dir), max_depth=(5, 8), metric="f1"
    )
    return forest_search_table(run, "f1").drop("num_trees", "max_bins")


def score_incident_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each report with a valid timestamp and location."""
    input_paths = (
        table_path(data_dir, name) for name in ("incident_lines", "incident_reports")
    )
    return jobs.score_incident_reports(
        spark, *input_paths, scratch.new_persistent_folder(spark, "incidents")
    )


def incident_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and rejected lines by file and parse status."""
    return count_statuses(_load_parsed_lines(spark, data_dir))


def incident_mix_by_place_and_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the category distribution by district, three-hour bucket and weekend flag."""
    return incidents.compute_category_distribution(
        _load_parsed_lines(spark, data_dir).filter("status = 'ok'")
    )


def kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid line to a split and each training line to one of ten folds, matching the forest jobs."""
    key_columns = ["line_id"]
    split_df = (
        _load_parsed_lines(spark, data_dir)
        .filter("status = 'ok'")
        .select("line_id", assign_split(key_columns).alias("split"))
    )
    return split_df.withColumn(
        "fold", when(col("split") == "train", assign_fold(key_columns, folds=10))
    )


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential zero-based row IDs to the non-header lines across all files."""
    lines_df = read_table(spark, data_dir, "incident_lines")
    data_lines_df = lines_df.filter(
        col("line") != incidents.read_header(lines_df)
    ).drop("line")
    return with_row_ids(data_lines_df, ["file_name", "line_id"])


def index_and_decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each valid line's label as a class index, then decode it using the saved vocabulary."""
    labels_df = scratch.materialize(
        _load_parsed_lines(spark, data_dir)
        .filter("status = 'ok'")
        .select("line_id", "label")
    )
    vocabulary = Vocabulary.fit(labels_df, ["label"]).save(
        scratch.new_persistent_folder(spark, "labels")
    )
    encoded_df = vocabulary.encode(labels_df, {"label": "label_index"}).drop("label")
    return vocabulary.decode(encoded_df, "label", "label_index", "decoded_label")


def checkpoint_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint the reports as Parquet and JSON, then read both back and return their union."""
    reports_df = _load_reports(spark, data_dir)
    checkpoint_dir = scratch.new_persistent_folder(spark, "checkpoints")
    parquet_df, json_df = (
        scratch.checkpoint_table(reports_df, checkpoint_dir, file_format).select(
            lit(file_format).alias("file_format"), "*"
        )
        for file_format in ("parquet", "json")
    )
    return parquet_df.unionByName(json_df)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each report's day, month, hour, three-hour bucket and weekend flag."""
    parsed_df = _load_reports(spark, data_dir).withColumn(
        "moment", parse_date_time(col("dates"))
    )
    features = {
        **calendar_parts(col("moment")),
        "weekend": weekend_flag(col("day_of_week")),
    }
    return parsed_df.withColumns(features).select("incident_id", "filed_at", *features)


def index_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each report's district, weekday and address as frequency indexes, saving the vocabularies for reuse."""
    reports_df = _load_reports(spark, data_dir)
    output_columns = {
        name: f"{name}_index" for name in ("pd_district", "day_of_week", "address")
    }
    vocabulary = Vocabulary.fit(reports_df, list(output_columns)).save(
        scratch.new_persistent_folder(spark, "vocabulary")
    )
    return vocabulary.encode(reports_df, output_columns).select(
        "incident_id", "filed_at", *output_columns.values()
    )


def value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact count and frequency rank of each value in five report columns."""
    columns = ["category", "day_of_week", "pd_district", "resolution", "address"]
    return with_frequency_rank(
        scratch.materialize(count_values(_load_reports(spark, data_dir), columns)),
        ["column_name"],
    )


def approx_frequent_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a frequency sketch to find addresses that appear in at least 0.5% of reports."""
    return approx_frequent_values(_load_reports(spark, data_dir), "address")


def multiclass_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted precision, recall and F1 for predicting each address's most frequent category."""
    return metrics.multiclass_metrics(
        incidents.predict_address_baseline(_load_reports(spark, data_dir)),
        weight="reports",
    )


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the address baseline's precision, recall and F1 for each category."""
    metrics_df = metrics.per_class_metrics(
        incidents.predict_address_baseline(_load_reports(spark, data_dir)),
        weight="reports",
    )
    return metrics_df.withColumnRenamed("label", "category")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the address baseline's confusion matrix of actual versus predicted categories."""
    matrix_df = metrics.confusion_matrix(
        incidents.predict_address_baseline(_load_reports(spark, data_dir)),
        weight="reports",
    )
    return matrix_df.toDF(
        "category", "predicted_category", "row_count", "category_share"
    )
