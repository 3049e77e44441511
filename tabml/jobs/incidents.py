"""Jobs for raw incident files.

Results are written to `output`, by default `<data>.out.<epoch ms>`; a blank `output` disables writing. Lines with the
wrong field count or an unparseable date or number are written to `Rejected` under `output`. Disable `one_file` to write
tables in parallel.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, desc, lit, replace

from tabml.functions.sampling import DEFAULT_SEED
from tabml.functions.text import QUOTED_COMMA
from tabml.jobs.forest_outputs import write_forest_outputs
from tabml.models.encoding import FeatureEncoder
from tabml.models.forest import ForestGrid, ForestRun, fit_forest, train_and_test_forest
from tabml.models.tuning import ExperimentConfig, Metric
from tabml.operators.layout import ensure_min_partitions, run_concurrently, spread
from tabml.operators.slots import MAX_CATEGORIES
from tabml.plans import incidents
from tabml.schemas import REPORTS
from tabml.sources.inputs import load_table, read_input
from tabml.sources.lines import read_lines, read_text
from tabml.sources.reports import (
    resolve_output_folder,
    save_csv,
    save_fields,
    save_parquet,
    save_rejected_rows,
)
from tabml.sources.scratch import materialize
from tabml.sources.tables import save_and_reload

log = logging.getLogger(__name__)

VECTOR_STAGE = 4


def incident_profile(spark: SparkSession, data: str) -> DataFrame:
    """Locate extra commas using four histograms of field counts around the weekday, each sorted most frequent first."""
    profile_df = incidents.profile_field_counts(read_text(spark, data))
    return profile_df.orderBy("stage", desc("side"), "frequency_rank", "field_count")


def incident_stages(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    stage: int = 0,
    one_file: bool = True,
    partitions: int = 0,
) -> DataFrame:
    """Run preprocessing up to `stage` and save the result to `parquet`, which must not exist yet, and to `csv`.

    Stage 0 produces labelled lines, 1 parses their fields, 2 adds the district index, 3 adds the weekday index, and
    higher stages produce feature vectors. Lines are parsed in at least `partitions` tasks.
    """
    df, rejected_df = incidents.prepare_to_stage(
        ensure_min_partitions(read_lines(spark, data), partitions), stage
    )
    log.info("stage %d has %d rows", stage, df.count())
    if output := resolve_output_folder(data, output):
        save_parquet(df, f"{output}/parquet", one_file)
        _export(df, "csv", rejected_df, output, one_file)
    return df


def incident_features(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    one_file: bool = True,
    partitions: int = 0,
) -> DataFrame:
    """Export the training data, a label and a nine-feature vector per row, as CSV to the `df` subdirectory."""
    df, rejected_df = incidents.prepare_to_stage(
        ensure_min_partitions(read_lines(spark, data), partitions), VECTOR_STAGE
    )
    if output := resolve_output_folder(data, output):
        _export(df.select("label", "features"), "df", rejected_df, output, one_file)
    return df


def incident_resume(
    spark: SparkSession,
    saved: str,
    header: str,
    output: str | None = None,
    saved_format: str = "parquet",
    one_file: bool = True,
    partitions: int = 9,
) -> DataFrame:
    """Resume `incident_features` from a saved table of `label` and `row_text`, such as stage 0, and the `header` line.

    Returns every saved row with any extra columns and a `status`. Rows with status `ok` also have their parsed fields
    and `features`.
    """
    df, rejected_df = incidents.resume_preparation(
        ensure_min_partitions(load_table(spark, saved, saved_format), partitions),
        header,
    )
    if output := resolve_output_folder(saved, output):
        _export(df.select("label", "features"), "df", rejected_df, output, one_file)
    return df.unionByName(rejected_df.drop("row_text"), allowMissingColumns=True)


def _export(
    df: DataFrame, subdir: str, rejected_df: DataFrame, output: str, one_file: bool
) -> None:
    writers = [
        lambda: save_csv(df, f"{output}/{subdir}", one_file=one_file),
        lambda: save_rejected_rows(rejected_df, output),
    ]
    run_concurrently(df.sparkSession, writers)


def _prepare_training_data(
    spark: SparkSession, data: str, output: str
) -> tuple[DataFrame, FeatureEncoder]:
    valid_df, rejected_df = incidents.prepare_to_stage(read_lines(spark, data), stage=1)
    save_rejected_rows(rejected_df, output)
    return valid_df, FeatureEncoder.fit(
        incidents.LAYOUT, valid_df, also_index=["label"]
    )


def _train(
    spark: SparkSession,
    data: str,
    output: str,
    metric: str,
    grid: ForestGrid,
    experiment: ExperimentConfig,
    one_file: bool,
) -> ForestRun:
    eval_metric = Metric.multiclass(metric)
    run = train_and_test_forest(
        *_prepare_training_data(spark, data, output),
        ["line_id"],
        eval_metric,
        grid,
        experiment,
    )
    write_forest_outputs(run, output, one_file, splits=["test"])
    return run


def incident_forest(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    train_ratio: float = 0.8,
    num_trees: int = 10,
    max_depth: int = 5,
    max_bins: int = 100,
    metric: str = "precision",
    seed: int = DEFAULT_SEED,
    partitions: int = 0,
    max_categories: int = MAX_CATEGORIES,
    one_file: bool = True,
) -> ForestRun:
    """Train and evaluate a random forest that predicts an incident's category from its location and time.

    `metric` is `precision` or `recall` (both aliases for accuracy), `f1`, `weightedPrecision` or `weightedRecall`.
    """
    grid = ForestGrid([num_trees], [max_depth], [max_bins], max_categories)
    experiment = ExperimentConfig(train_ratio, seed=seed, partitions=partitions)
    return _train(
        spark,
        data,
        resolve_output_folder(data, output),
        metric,
        grid,
        experiment,
        one_file,
    )


def incident_forest_cv(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    train_ratio: float = 0.8,
    folds: int = 10,
    num_trees: Sequence[int] = (10,),
    max_depth: Sequence[int] = (5,),
    max_bins: Sequence[int] = (100,),
    metric: str = "precision",
    seed: int = DEFAULT_SEED,
    partitions: int = 0,
    max_categories: int = MAX_CATEGORIES,
    one_file: bool = True,
) -> ForestRun:
    """Run a cross-validated grid search for `incident_forest`, then refit and evaluate the best model."""
    grid = ForestGrid(num_trees, max_depth, max_bins, max_categories)
    experiment = ExperimentConfig(train_ratio, folds, seed=seed, partitions=partitions)
    return _train(
        spark,
        data,
        resolve_output_folder(data, output),
        metric,
        grid,
        experiment,
        one_file,
    )


def incident_submit(
    spark: SparkSession,
    data: str,
    unlabelled: str,
    output: str | None = None,
    train_ratio: float = 0.8,
    num_trees: int = 10,
    max_depth: int = 5,
    max_bins: int = 100,
    metric: str = "precision",
    seed: int = DEFAULT_SEED,
    partitions: int = 0,
    max_categories: int = MAX_CATEGORIES,
    one_file: bool = True,
    smoothing: float = 0.01,
    one_submit_file: bool = False,
) -> DataFrame:
    """Run `incident_forest`, then predict per-category probabilities for each incident in the `unlabelled` files.

    Those files have their own header, which includes `Id`. A `smoothing` fraction of the probability mass is
    distributed across all categories so that none has zero probability. `SubmitPredictions` is CSV with `Id` and one
    column per category, and invalid lines are written to `RejectedUnlabelled`. Returns `id`, `probabilities` in
    lexicographic category order, and `predicted_label`.

    With one probability per category, `SubmitPredictions` is several times the size of the input. It is written in
    parallel, one file with a header per task, unless `one_submit_file` is set.
    """
    grid = ForestGrid([num_trees], [max_depth], [max_bins], max_categories)
    experiment = ExperimentConfig(train_ratio, seed=seed, partitions=partitions)
    output = resolve_output_folder(data, output)
    parsed_df = incidents.parse_unlabelled(read_lines(spark, unlabelled))
    valid_df, rejected_df = incidents.split_valid_and_rejected(
        parsed_df, ["line_id", "id", *incidents.LAYOUT.columns]
    )
    forest = _train(spark, data, output, metric, grid, experiment, one_file).forest
    scored_df = materialize(
        forest.probabilities(valid_df, smoothing).select(
            "id", "probabilities", "predicted_label"
        )
    )
    if output:
        values = concat(array("id"), col("probabilities").cast("array<string>"))
        submission_df = scored_df.select(values.alias("fields"))
        save_fields(
            submission_df,
            ["Id", *forest.labels()],
            f"{output}/SubmitPredictions",
            one_submit_file,
        )
        save_rejected_rows(rejected_df, output, "RejectedUnlabelled")
    return scored_df


def score_incident_reports(
    spark: SparkSession, data: str, reports: str, output: str
) -> DataFrame:
    """Fit a random forest on all historical files in `data` and predict a category for each of the live `reports`.

    Writes Parquet: results to `Predictions`, and reports without a valid timestamp or location to `RejectedReports`.
    """
    forest = fit_forest(*_prepare_training_data(spark, data, output), ["line_id"])
    features_df = incidents.extract_report_features(
        spread(read_input(spark, reports, REPORTS))
    )
    category = replace("predicted_label", lit(QUOTED_COMMA), lit(",")).alias(
        "predicted_category"
    )
    scored_df = forest.predict(features_df.filter("status = 'ok'"))
    predictions_df = scored_df.select(
        "report.incident_id", "report.filed_at", "report.category", category
    )
    save_rejected_rows(
        features_df.filter("status != 'ok'").select("report.*", "status"),
        output,
        "RejectedReports",
    )
    return save_and_reload(predictions_df, f"{output}/Predictions")
