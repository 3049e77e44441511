"""Queries on ad pairs: master tables, features, label statistics and baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tabml.functions.sampling import assign_split
from tabml.functions.vectors import slot_columns
from tabml.jobs.pair_master import refresh_pair_master
from tabml.models.encoding import FeatureEncoder
from tabml.operators import curves
from tabml.operators.histograms import count_values_by_table
from tabml.operators.joins import SIDES
from tabml.operators.layout import spread
from tabml.operators.ordering import with_duplicate_index
from tabml.operators.sketches import digest, estimate_distinct_counts
from tabml.operators.vocabulary import Vocabulary
from tabml.plans import duplicate_groups, pair_content, pairs
from tabml.plans.pair_features import (
    BASIC,
    NUMBER_DEFAULTS,
    RICH,
    build_basic_rows,
    build_rich_rows,
)
from tabml.plans.pairs import PAIR_IDS, Catalog
from tabml.sources.reports import save_rejected_rows
from tabml.sources.scratch import new_persistent_folder
from tabml.sources.tables import read_table, table_path

CATALOG_TABLES = ("ad_info", "ad_categories", "ad_locations")


def open_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Load the ad, category and location tables from `data_dir`."""
    return Catalog(*(read_table(spark, data_dir, name) for name in CATALOG_TABLES))


def build_narrow_master(
    spark: SparkSession, data_dir: str, pairs_table: str = "ad_pairs", *ad_columns: str
) -> DataFrame:
    """Build master rows by joining a pair table to the catalog, with ads pruned to their keys and `ad_columns`."""
    catalog = open_catalog(spark, data_dir).narrowed(*ad_columns)
    return pairs.join_catalog(spread(read_table(spark, data_dir, pairs_table)), catalog)


def _load_labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_pairs").select(*PAIR_IDS, "is_duplicate")


def pair_master_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the master table, refresh it from the ad export, and return the added, removed or changed pairs."""
    input_paths = (table_path(data_dir, name) for name in ("ad_pairs", *CATALOG_TABLES))
    return refresh_pair_master(
        spark,
        table_path(data_dir, "ad_export_lines"),
        new_persistent_folder(spark, "master"),
        *input_paths,
    )


def pair_join_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labelled pairs dropped by each of the master table's six lookup joins."""
    return pairs.compute_join_funnel(
        _load_labelled_pairs(spark, data_dir), open_catalog(spark, data_dir)
    )


def dropped_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate pairs that cannot be scored because a lookup fails, with the reason."""
    return pairs.find_dropped_pairs(
        read_table(spark, data_dir, "ad_candidates"), open_catalog(spark, data_dir)
    )


def pair_match_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each pair's ads match on category, location, region and parent category."""
    return pairs.with_match_flags(
        _load_labelled_pairs(spark, data_dir), open_catalog(spark, data_dir)
    )


def duplicate_rate_by_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duplicate rate for each combination of attribute match flags."""
    return pairs.duplicate_rate_by_match(build_narrow_master(spark, data_dir))


def duplicate_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duplicate rate and distinct ad count by parent category and region."""
    return pairs.duplicate_rate_by_segment(build_narrow_master(spark, data_dir))


def duplicate_ad_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of ads linked by duplicate labels."""
    return duplicate_groups.find_duplicate_groups(_load_labelled_pairs(spark, data_dir))


def duplicate_group_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs labelled as non-duplicates whose ads belong to the same duplicate group."""
    return duplicate_groups.find_group_conflicts(_load_labelled_pairs(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled pairs 80:20 deterministically. There is no unique key; identical rows are assigned independently."""
    labelled_df = with_duplicate_index(read_table(spark, data_dir, "ad_pairs"))
    return labelled_df.withColumn("split", assign_split(labelled_df.columns)).drop(
        "copy"
    )


def approx_feature_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of 18 master table columns. Text columns are hashed before the join."""
    text_columns = ("title", *NUMBER_DEFAULTS)
    catalog = open_catalog(spark, data_dir).narrowed(
        *(digest(col(name)).alias(name) for name in text_columns)
    )
    columns = (
        "item_id",
        *(f"{attribute}_id" for attribute in pairs.ATTRIBUTES),
        *text_columns,
    )
    master_df = pairs.join_catalog(_load_labelled_pairs(spark, data_dir), catalog)
    return estimate_distinct_counts(
        master_df, [f"{name}_{side}" for side in SIDES for name in columns]
    )


def shared_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save eight vocabularies on labelled and candidate pairs combined; return values with per-table counts."""
    counts_df = count_values_by_table(
        BASIC.columns,
        train_count=build_narrow_master(spark, data_dir),
        candidate_count=build_narrow_master(spark, data_dir, "ad_candidates"),
    )
    feature_exprs = "column_name as feature", "bigint(column_value) as feature_value"
    vocabulary = Vocabulary.from_counts(counts_df).save(
        new_persistent_folder(spark, "vocabulary")
    )
    return vocabulary.table.selectExpr(
        *feature_exprs, "train_count", "candidate_count", "value_index"
    )


def apply_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode candidate pairs with vocabularies fitted only on labelled pairs. Unseen values become null."""
    vocabulary = Vocabulary.fit(build_narrow_master(spark, data_dir), BASIC.columns)
    encoded_df = vocabulary.encode(
        build_narrow_master(spark, data_dir, "ad_candidates"), BASIC.indexed
    )
    unseen_count = expr(
        " + ".join(f"int({feature} is null)" for feature in BASIC.slots)
    )
    return encoded_df.select(
        "pair_id", *BASIC.slots, unseen_count.alias("unseen_count")
    )


def _slots(
    encoder: FeatureEncoder, df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    return encoder.transform(df).select(
        *passthrough_columns, *slot_columns(col("features"), encoder.layout.slots)
    )


def pair_features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and eight baseline features of each labelled pair."""
    labelled_df = build_basic_rows(build_narrow_master(spark, data_dir))
    return _slots(
        FeatureEncoder.fit(BASIC, labelled_df), labelled_df, *PAIR_IDS, "label"
    )


def candidate_features_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate pair's eight baseline features, using vocabularies shared with the labelled pairs."""
    candidates_df = build_basic_rows(
        build_narrow_master(spark, data_dir, "ad_candidates")
    )
    return _slots(
        FeatureEncoder.fit(BASIC, build_narrow_master(spark, data_dir), candidates_df),
        candidates_df,
        "pair_id",
    )


def pair_features_rich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and 22 features of each labelled pair with valid numeric fields."""
    valid_df, rejected_df = build_rich_rows(
        _load_labelled_pairs(spark, data_dir), open_catalog(spark, data_dir)
    )
    save_rejected_rows(rejected_df, new_persistent_folder(spark, "pair-features"))
    return _slots(FeatureEncoder.fit(RICH, valid_df), valid_df, *PAIR_IDS, "label")


def pair_text_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute title and description token overlap for each pair."""
    return pair_content.TEXTS.apply(
        _load_labelled_pairs(spark, data_dir), read_table(spark, data_dir, "ad_info")
    )


def pair_image_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-ad and shared image counts for each pair."""
    return pair_content.IMAGES.apply(
        _load_labelled_pairs(spark, data_dir), read_table(spark, data_dir, "ad_info")
    )


def pair_attrs_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON attributes per ad, and the shared keys and matching values per pair."""
    return pair_content.JSON_ATTRIBUTES.apply(
        _load_labelled_pairs(spark, data_dir), read_table(spark, data_dir, "ad_info")
    )


def _compute_price_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs.score_price_similarity(
        _load_labelled_pairs(spark, data_dir), read_table(spark, data_dir, "ad_info")
    )


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC using price similarity as the duplicate score."""
    return curves.area_under_roc(_compute_price_scores(spark, data_dir))


def area_under_roc_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute `area_under_roc` grouped by the first ad's category."""
    return curves.area_under_roc(
        _compute_price_scores(spark, data_dir).filter("category_id is not null"),
        by=["category_id"],
    )


def approx_area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate `area_under_roc` to within 0.001 using a downsampled curve."""
    return curves.approx_area_under_roc(_compute_price_scores(spark, data_dir))


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall AUC of the price similarity score."""
    return curves.area_under_pr(_compute_price_scores(spark, data_dir))


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ROC and precision-recall curve points at every price similarity threshold."""
    return curves.threshold_curve(_compute_price_scores(spark, data_dir))


def hard_prediction_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC and precision-recall AUC for each match flag used as a binary duplicate classifier."""
    return pairs.evaluate_match_rules(build_narrow_master(spark, data_dir))
