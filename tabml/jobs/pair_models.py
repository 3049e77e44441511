"""Jobs that train, save and apply the duplicate classifier on master tables produced by `build_pair_master`.

Training jobs write reports to `output` (default: `<data>.out.<epoch ms>`); a blank `output` disables writing.
`metric` is `areaUnderROC` or `areaUnderPR`, both computed on predicted labels, or `probabilityROC`. Labels must be
1/true/yes or 0/false/no; any other value raises an error. Set `one_file=False` to write predictions in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lower, raise_error, when

from tabml.functions.sampling import DEFAULT_SEED
from tabml.jobs.forest_outputs import write_forest_outputs
from tabml.jobs.pair_master import read_master, read_master_inputs
from tabml.models.encoding import FeatureEncoder
from tabml.models.forest import Forest, ForestGrid, ForestRun, train_and_test_forest
from tabml.models.tuning import ExperimentConfig, Metric
from tabml.operators.joins import SIDES
from tabml.operators.ordering import with_row_ids
from tabml.operators.slots import MAX_CATEGORIES
from tabml.plans import pair_features as features
from tabml.plans.pair_features import BASIC, NUMBER_DEFAULTS, RICH, WITH_CONTENT
from tabml.plans.pairs import PAIR_IDS
from tabml.sources.inputs import SOURCE_POSITION_COLUMN
from tabml.sources.reports import resolve_output_folder, save_csv, save_rejected_rows
from tabml.sources.scratch import materialize
from tabml.sources.tables import save_and_reload

_NUMERIC_COLUMNS = [f"{name}_{side}" for side in SIDES for name in NUMBER_DEFAULTS]
_COLUMNS = [
    "pair_id",
    "id",
    *PAIR_IDS,
    "is_duplicate",
    *BASIC.columns,
    *_NUMERIC_COLUMNS,
]


def _read_labelled(spark: SparkSession, path: str) -> DataFrame:
    master = read_master(spark, path, _COLUMNS)
    text = lower(col("is_duplicate").cast("string"))
    label_error = raise_error(
        format_string("column is_duplicate holds %s, which is no label", text)
    )
    label = (
        when(text.isin("1", "true", "yes"), 1)
        .when(text.isin("0", "false", "no"), 0)
        .otherwise(label_error)
    )
    return master.withColumn("is_duplicate", label)


def _read_candidates(spark: SparkSession, path: str) -> DataFrame:
    """Read candidate pairs keyed by `pair_id`, falling back to `id` and then to 0-based row IDs in file order."""
    master = read_master(spark, path, [*_COLUMNS, SOURCE_POSITION_COLUMN])
    if "pair_id" in master.columns:
        return master
    if "id" in master.columns:
        return master.withColumnRenamed("id", "pair_id")
    return with_row_ids(master, [SOURCE_POSITION_COLUMN], "pair_id")


def _train(
    df: DataFrame,
    encoder: FeatureEncoder,
    metric: Metric,
    grid: ForestGrid,
    experiment: ExperimentConfig,
    output: str,
    one_file: bool,
) -> ForestRun:
    run = train_and_test_forest(df, encoder, PAIR_IDS, metric, grid, experiment)
    write_forest_outputs(run, output, one_file)
    return run


def pair_forest(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    train_ratio: float = 0.8,
    num_trees: int = 10,
    max_depth: int = 5,
    max_bins: int = 100,
    metric: str = "areaUnderROC",
    seed: int = DEFAULT_SEED,
    partitions: int = 0,
    max_categories: int = MAX_CATEGORIES,
    one_file: bool = True,
) -> ForestRun:
    """Train and evaluate a random forest on the category, location, region and parent category of both adverts."""
    eval_metric = Metric.binary(metric)
    grid = ForestGrid([num_trees], [max_depth], [max_bins], max_categories)
    experiment = ExperimentConfig(train_ratio, seed=seed, partitions=partitions)
    output = resolve_output_folder(data, output)
    df = features.build_basic_rows(_read_labelled(spark, data))
    return _train(
        df,
        FeatureEncoder.fit(BASIC, df),
        eval_metric,
        grid,
        experiment,
        output,
        one_file,
    )


def pair_forest_cv(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    train_ratio: float = 0.8,
    folds: int = 5,
    num_trees: Sequence[int] = (10,),
    max_depth: Sequence[int] = (5,),
    max_bins: Sequence[int] = (100,),
    metric: str = "areaUnderROC",
    seed: int = DEFAULT_SEED,
    partitions: int = 0,
    max_categories: int = MAX_CATEGORIES,
    one_file: bool = True,
) -> ForestRun:
    """Run a cross-validated grid search on the `pair_forest` features, then refit and evaluate the best model."""
    eval_metric = Metric.binary(metric)
    grid = ForestGrid(num_trees, max_depth, max_bins, max_categories)
    experiment = ExperimentConfig(train_ratio, folds, seed=seed, partitions=partitions)
    output = resolve_output_folder(data, output)
    df = features.build_basic_rows(_read_labelled(spark, data))
    return _train(
        df,
        FeatureEncoder.fit(BASIC, df),
        eval_metric,
        grid,
        experiment,
        output,
        one_file,
    )


def pair_rich_cv(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    train_ratio: float = 0.8,
    folds: int = 5,
    num_trees: Sequence[int] = (10,),
    max_depth: Sequence[int] = (5,),
    max_bins: Sequence[int] = (100,),
    metric: str = "areaUnderROC",
    seed: int = DEFAULT_SEED,
    partitions: int = 0,
    max_categories: int = MAX_CATEGORIES,
    one_file: bool = True,
) -> ForestRun:
    """Run the `pair_forest_cv` grid search with match flags, prices and coordinates as additional features.

    Pairs with an unparseable price or coordinate are written to `Rejected`.
    """
    eval_metric = Metric.binary(metric)
    grid = ForestGrid(num_trees, max_depth, max_bins, max_categories)
    experiment = ExperimentConfig(train_ratio, folds, seed=seed, partitions=partitions)
    output = resolve_output_folder(data, output)
    df, rejected = features.build_rich_rows_from_master(_read_labelled(spark, data))
    save_rejected_rows(rejected, output)
    return _train(
        df,
        FeatureEncoder.fit(RICH, df),
        eval_metric,
        grid,
        experiment,
        output,
        one_file,
    )


def pair_content_forest(
    spark: SparkSession,
    pairs: str,
    info: str,
    category: str,
    location: str,
    output: str | None = None,
    train_ratio: float = 0.8,
    num_trees: int = 10,
    max_depth: int = 5,
    max_bins: int = 100,
    metric: str = "probabilityROC",
    seed: int = DEFAULT_SEED,
    partitions: int = 0,
    max_categories: int = MAX_CATEGORIES,
    one_file: bool = True,
) -> ForestRun:
    """Train and evaluate a random forest on the `pair_rich_cv` features plus text, image and attribute comparisons.

    Reads the source tables instead of the master table so that each advert's content is parsed only once.
    """
    eval_metric = Metric.binary(metric)
    grid = ForestGrid([num_trees], [max_depth], [max_bins], max_categories)
    experiment = ExperimentConfig(train_ratio, seed=seed, partitions=partitions)
    output = resolve_output_folder(pairs, output)
    df, rejected = features.build_content_rows(
        *read_master_inputs(spark, pairs, info, category, location)
    )
    save_rejected_rows(rejected, output)
    return _train(
        df,
        FeatureEncoder.fit(WITH_CONTENT, df),
        eval_metric,
        grid,
        experiment,
        output,
        one_file,
    )


def pair_submit(
    spark: SparkSession,
    train_data: str,
    submit_data: str | None = None,
    output: str | None = None,
    train_ratio: float = 0.8,
    num_trees: int = 10,
    max_depth: int = 5,
    max_bins: int = 100,
    metric: str = "areaUnderROC",
    seed: int = DEFAULT_SEED,
    partitions: int = 0,
    max_categories: int = MAX_CATEGORIES,
    one_file: bool = True,
    submit_probability: bool = False,
) -> tuple[ForestRun, DataFrame | None]:
    """Train as in `pair_forest`, fitting vocabularies on both datasets, then score the pairs in `submit_data`.

    `SubmitPredictions` has the header `id,probability`. Its `probability` column holds the predicted label, or the
    duplicate probability if `submit_probability` is set. Returns `(run, scored_pairs)`, or `(run, None)` if
    `submit_data` is not provided.
    """
    eval_metric = Metric.binary(metric)
    grid = ForestGrid([num_trees], [max_depth], [max_bins], max_categories)
    experiment = ExperimentConfig(train_ratio, seed=seed, partitions=partitions)
    output = resolve_output_folder(train_data, output)
    df = features.build_basic_rows(_read_labelled(spark, train_data))
    if not submit_data:
        return (
            _train(
                df,
                FeatureEncoder.fit(BASIC, df),
                eval_metric,
                grid,
                experiment,
                output,
                one_file,
            ),
            None,
        )

    candidates = features.build_basic_rows(_read_candidates(spark, submit_data))
    run = _train(
        df,
        FeatureEncoder.fit(BASIC, df, candidates),
        eval_metric,
        grid,
        experiment,
        output,
        one_file,
    )
    scored = materialize(
        run.forest.predict(candidates).select(
            "pair_id", *PAIR_IDS, "probability", "predicted_label"
        )
    )
    if output:
        submission = scored.select(
            "pair_id", "probability" if submit_probability else "predicted_label"
        )
        save_csv(
            submission.toDF("id", "probability"),
            f"{output}/SubmitPredictions",
            "id",
            one_file,
        )
    return run, scored


def save_pair_model(
    spark: SparkSession,
    data: str,
    model: str,
    num_trees: int = 10,
    max_depth: int = 5,
    max_bins: int = 100,
    seed: int = DEFAULT_SEED,
    max_categories: int = MAX_CATEGORIES,
) -> Forest:
    """Fit a random forest on all valid pairs using the `pair_rich_cv` features and save it to the `model` directory."""
    df, _ = features.build_rich_rows_from_master(_read_labelled(spark, data))
    grid = ForestGrid([num_trees], [max_depth], [max_bins], max_categories)
    forest = features.fit_pair_forest(df, RICH, grid=grid, seed=seed)
    forest.save(model)
    return forest


def score_with_saved_model(
    spark: SparkSession, data: str, model: str, output: str
) -> DataFrame:
    """Score a master table of candidate pairs with a model from `save_pair_model`. No training data is required.

    Writes `pair_id, match_count, probability` as Parquet to `Scores`, and pairs with unparseable numbers to `Rejected`.
    """
    df, rejected = features.build_rich_rows_from_master(_read_candidates(spark, data))
    save_rejected_rows(rejected, output)
    return save_and_reload(
        features.score_pairs(Forest.load(spark, model), df), f"{output}/Scores"
    )
