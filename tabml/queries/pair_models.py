"""Queries that train, inspect and apply the duplicate classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode, rtrim, split, split_part

from tabml.jobs import pair_models
from tabml.jobs.export_to_model import export_to_model
from tabml.jobs.forest_outputs import write_forest_description
from tabml.jobs.pair_master import build_pair_master
from tabml.models import inspection
from tabml.models.forest import Forest
from tabml.plans import pair_features
from tabml.plans.pair_features import BASIC, RICH
from tabml.plans.pairs import PAIR_IDS
from tabml.queries.pairs import CATALOG_TABLES, build_narrow_master, open_catalog
from tabml.queries.results import forest_search_table, score_of_split
from tabml.sources.scratch import new_persistent_folder
from tabml.sources.tables import read_table, table_path


def _get_input_paths(data_dir: str, pairs_table: str = "ad_pairs") -> list[str]:
    return [table_path(data_dir, name) for name in (pairs_table, *CATALOG_TABLES)]


def _write_master(spark: SparkSession, data_dir: str, pairs_table: str) -> str:
    path = f"{new_persistent_folder(spark, 'master')}/master.parquet"
    build_pair_master(
        spark, *_get_input_paths(data_dir, pairs_table), path, max_files=0
    )
    return path


def pair_forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search 10 and 20 trees at depths 5 and 8 on the 22 features; return CV AUCs and the best model's test AUC."""
    master_path = _write_master(spark, data_dir, "ad_pairs")
    return forest_search_table(
        pair_models.pair_rich_cv(
            spark, master_path, num_trees=(10, 20), max_depth=(5, 8)
        ),
        "area",
    )


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a 22-feature random forest, then predict each candidate pair's duplicate probability."""
    output_dir = new_persistent_folder(spark, "saved-model")
    labelled_path, candidates_path = (
        _write_master(spark, data_dir, table) for table in ("ad_pairs", "ad_candidates")
    )
    pair_models.save_pair_model(spark, labelled_path, f"{output_dir}/model")
    return pair_models.score_with_saved_model(
        spark, candidates_path, f"{output_dir}/model", output_dir
    )


def pair_forest_with_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return probabilities and exact per-split ROC AUC from a forest with added text, image and attribute features."""
    run = pair_models.pair_content_forest(spark, *_get_input_paths(data_dir), output="")
    return run.predictions.select(
        *PAIR_IDS, "label", "split", "probability", score_of_split(run.scores, "area")
    )


def _fit_baseline_forest(spark: SparkSession, data_dir: str) -> Forest:
    return pair_features.fit_pair_forest(
        pair_features.build_basic_rows(build_narrow_master(spark, data_dir)), BASIC
    )


def forest_tree_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline forest on all labelled pairs and return one row per tree node."""
    forest = _fit_baseline_forest(spark, data_dir)
    return inspection.tree_table(spark, forest).withColumnRenamed(
        "positive_share", "duplicate_share"
    )


def forest_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the baseline forest's tree and parameter reports and return them as `report, line_number, line` rows."""
    output_dir = new_persistent_folder(spark, "forest-report")
    write_forest_description(
        spark, _fit_baseline_forest(spark, data_dir).selection, output_dir
    )
    lines_df = spark.read.text(f"{output_dir}/*", wholetext=True).select(
        split_part("_metadata.file_path", lit("/"), lit(-2)).alias("report"),
        posexplode(split(rtrim("value", lit("\n")), "\n")).alias("position", "line"),
    )
    return lines_df.selectExpr("report", "position + 1 as line_number", "line")


def pair_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importances of the 22 features for a random forest fitted on all valid labelled pairs."""
    valid_df, _ = pair_features.build_rich_rows(
        read_table(spark, data_dir, "ad_pairs"), open_catalog(spark, data_dir)
    )
    forest = pair_features.fit_pair_forest(valid_df, RICH)
    row_count = lit(valid_df.count()).cast("bigint").alias("row_count")
    return inspection.feature_importances(spark, forest).select(
        "slot", "feature", row_count, "importance"
    )


def ads_export_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw export to model evaluation and return each stage's row count and the test AUC."""
    input_paths = (
        table_path(data_dir, name)
        for name in ("ad_export_lines", "ad_pairs", *CATALOG_TABLES)
    )
    return export_to_model(
        spark, *input_paths, new_persistent_folder(spark, "export-to-model")
    )
