"""Tests for training the duplicate classifier, reporting its metrics and scoring candidate pairs."""

from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql.functions import col, concat, lit, when

from tabml.jobs import pair_models as jobs
from tabml.jobs.pair_master import build_pair_master
from tabml.plans.pair_features import RICH
from tabml.queries import pair_models, pairs_sql, streams
from tabml.queries.pairs import CATALOG_TABLES
from tabml.sources.inputs import load_table
from tabml.sources.tables import read_with_spark, save_table, table_path
from tests.helpers import assert_same_rows, read_single_part_file, run_sql

PAIR_AND_LABEL_COLUMNS = ["item_id_1", "item_id_2", "label"]


def build_masters(spark, data_dir, output_dir):
    """Build the full CSV master tables for labelled and candidate pairs and return their paths."""
    for name in ("ad_pairs", "ad_candidates"):
        input_paths = (table_path(data_dir, table) for table in (name, *CATALOG_TABLES))
        build_pair_master(spark, *input_paths, f"{output_dir}/{name}")
    return output_dir / "ad_pairs", output_dir / "ad_candidates"


@pytest.fixture(scope="module")
def masters(spark, odd_dir, tmp_path_factory):
    return build_masters(spark, odd_dir, tmp_path_factory.mktemp("masters"))


@pytest.fixture(scope="module")
def medium_masters(spark, medium_dir, tmp_path_factory):
    return build_masters(spark, medium_dir, tmp_path_factory.mktemp("masters"))


def mean_recall(rows):
    return fmean(
        fmean(row.predicted_label == label for row in rows if row.label == label)
        for label in (0, 1)
    )


@pytest.mark.parametrize(
    ("job", "features", "floor"),
    [
        (jobs.pair_forest, pairs_sql.BASIC_PAIR_FEATURES, 0.65),
        (jobs.pair_forest_cv, pairs_sql.BASIC_PAIR_FEATURES, 0.65),
        (jobs.pair_rich_cv, pairs_sql.RICH_PAIR_FEATURES, 0.8),
    ],
    ids=["basic", "basic validated", "rich validated"],
)
def test_forests_beat_chance_on_held_out_pairs(
    spark, medium_dir, medium_masters, job, features, floor
):
    run = job(spark, str(medium_masters[0]), output="")
    assert_same_rows(
        run.predictions.select(PAIR_AND_LABEL_COLUMNS),
        run_sql(features, medium_dir).select(PAIR_AND_LABEL_COLUMNS),
    )
    rows = run.predictions.collect()
    assert fmean(row.split == "train" for row in rows) == pytest.approx(0.8, abs=0.03)
    for split, auc in run.scores.items():
        assert (
            auc
            == pytest.approx(mean_recall([row for row in rows if row.split == split]))
            and auc >= floor
        )
    assert job is jobs.pair_forest or run.selection.score >= floor


def test_training_accepts_string_keys_and_labels_and_reports_invalid_label(
    spark, masters, tmp_path
):
    master_df = load_table(spark, str(masters[0]), "csv")
    string_keys = {
        name: concat(lit("x"), name)
        for name in ("item_id_1", "item_id_2", "region_id_1")
    }
    for positive_label in ("Yes", "maybe"):
        label = when(col("is_duplicate") == "1", positive_label).otherwise("no")
        save_table(
            master_df.withColumns({**string_keys, "is_duplicate": label}),
            f"{tmp_path}/{positive_label}.parquet",
        )
    predictions_df = jobs.pair_forest(
        spark, f"{tmp_path}/Yes.parquet", output="", num_trees=2
    ).predictions
    assert predictions_df.count() == master_df.count()
    assert (
        predictions_df.filter("label = 1").count()
        == master_df.filter("is_duplicate = '1'").count()
    )
    with pytest.raises(Exception, match="is_duplicate holds maybe"):
        jobs.pair_forest(spark, f"{tmp_path}/maybe.parquet", output="")


def test_content_features_achieve_high_auc_on_held_out_pairs(spark, medium_dir):
    rows = pair_models.pair_forest_with_content(spark, medium_dir).collect()
    assert len(rows) == run_sql(pairs_sql.RICH_PAIR_FEATURES, medium_dir).num_rows
    test_rows = [row for row in rows if row.split == "test"]
    positives, negatives = (
        [row.probability for row in test_rows if row.label == label] for label in (1, 0)
    )
    auc = fmean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    assert test_rows[0].area == pytest.approx(auc) and auc >= 0.93


def test_grid_search_evaluates_only_best_model_on_test_set(spark, medium_dir):
    *others, best = (
        pair_models.pair_forest_grid_search(spark, medium_dir)
        .orderBy("cv_area")
        .collect()
    )
    assert {row[:3] for row in [*others, best]} == {
        (10, 5, 100),
        (10, 8, 100),
        (20, 5, 100),
        (20, 8, 100),
    }
    assert best.is_best and best.test_area >= 0.8
    assert all(
        row.cv_area >= 0.8 and not row.is_best and row.test_area is None
        for row in others
    )


def test_candidates_score_higher_in_categories_with_high_duplicate_rates(
    spark, medium_dir, medium_masters
):
    scores = {
        row.pair_id: row
        for row in jobs.pair_submit(spark, *map(str, medium_masters), output="")[
            1
        ].collect()
    }
    sql = f"""WITH master AS ({pairs_sql.PAIR_MASTER})
        SELECT pair_id, parent_category_id_1 IN (
            SELECT parent_category_id_1 FROM master GROUP BY 1
            HAVING avg(is_duplicate) > (SELECT avg(is_duplicate) FROM master)
        ) AS risky FROM ({pairs_sql.CANDIDATE_MASTER})"""
    high_rate_flags = {
        row["pair_id"]: row["risky"] for row in run_sql(sql, medium_dir).to_pylist()
    }
    assert scores.keys() == high_rate_flags.keys()
    assert all(
        row.predicted_label == (row.probability > 0.5) for row in scores.values()
    )
    high_rate_mean, low_rate_mean = (
        fmean(
            scores[key].probability
            for key in high_rate_flags
            if high_rate_flags[key] is flag
        )
        for flag in (True, False)
    )
    assert high_rate_mean >= low_rate_mean + 0.1


def test_batch_and_streaming_scores_agree_and_increase_with_match_count(
    spark, medium_dir
):
    batch_df = pair_models.score_with_saved_model(spark, medium_dir)
    mean_score_by_match_count = dict(
        batch_df.groupBy("match_count").avg("probability").collect()
    )
    assert mean_score_by_match_count[4] >= mean_score_by_match_count[0] + 0.3
    assert_same_rows(streams.stream_score_candidates(spark, medium_dir), batch_df)


def test_tree_table_is_consistent(spark, medium_dir):
    nodes = {
        (row.tree, row.node): row
        for row in pair_models.forest_tree_table(spark, medium_dir).collect()
    }
    duplicate_rate = fmean(
        run_sql(pairs_sql.PAIR_MASTER, medium_dir)["is_duplicate"].to_pylist()
    )
    assert [nodes[tree, 1].duplicate_share for tree in range(10)] == pytest.approx(
        [duplicate_rate] * 10, abs=0.03
    )
    for (tree, node_id), node in nodes.items():
        children = [
            nodes[tree, child_id]
            for child_id in (2 * node_id, 2 * node_id + 1)
            if (tree, child_id) in nodes
        ]
        if node.slot is None:
            assert (
                1 < node_id < 64
                and not children
                and node.threshold is None
                and node.left_values is None
            )
        else:
            assert len(children) == 2 and (node.threshold is None) != (
                node.left_values is None
            )
            assert sum(child.weight for child in children) == node.weight
            duplicate_weight = sum(
                child.weight * child.duplicate_share for child in children
            )
            assert duplicate_weight == pytest.approx(node.weight * node.duplicate_share)


def test_text_report_has_all_trees_and_both_parameter_lists(spark, small_dir):
    reports = defaultdict(list)
    for row in sorted(pair_models.forest_text_report(spark, small_dir).collect()):
        reports[row.report].append(row.line)
    assert sum(line.startswith("  Tree ") for line in reports["RfModel"]) == 10
    assert (
        reports["RfModelParams"][0] == "RfTransformerParams"
        and "RfEstimatorParams" in reports["RfModelParams"]
    )
    assert (
        sum(
            line.startswith("seed:") and "13309" in line
            for line in reports["RfModelParams"]
        )
        == 2
    )


def test_comparison_features_have_high_importance(spark, medium_dir):
    rows = sorted(pair_models.pair_feature_importance(spark, medium_dir).collect())
    assert [row.feature for row in rows] == RICH.slots
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert (
        sum(
            row.importance
            for row in rows
            if "match" in row.feature or "diff" in row.feature
        )
        >= 0.3
    )


def test_reports_are_written_next_to_input_unless_disabled(spark, masters):
    labelled_path, _ = masters
    run_without_reports = jobs.pair_forest(
        spark, str(labelled_path), output=" ", num_trees=3, metric="areaUnderPR"
    )
    assert not list(labelled_path.parent.glob("*.out.*"))
    run = jobs.pair_forest(spark, str(labelled_path), num_trees=3, metric="areaUnderPR")
    assert_same_rows(run.predictions, run_without_reports.predictions)
    (output_dir,) = labelled_path.parent.glob("ad_pairs.out.*")
    assert "numTrees=3" in read_single_part_file(output_dir / "RfModel")[0]
    assert read_single_part_file(output_dir / "TrainMetric_areaUnderPR") == [
        f"areaUnderPR : {run.scores['train']}"
    ]
    assert read_single_part_file(output_dir / "TestMetric_areaUnderPR") == [
        f"areaUnderPR : {run.scores['test']}"
    ]
    header, *data_lines = read_single_part_file(output_dir / "TestPredictions")
    test_rows = run.predictions.filter("split = 'test'").collect()
    assert header == "predictedLabel,label"
    assert Counter(data_lines) == Counter(
        f"{row.predicted_label},{row.label}" for row in test_rows
    )


def test_pairs_with_unparseable_numbers_are_quarantined(
    spark, odd_dir, masters, tmp_path, as_if_large
):
    settings = {
        "folds": 2,
        "max_depth": [2, 3],
        "max_bins": [4],
        "max_categories": 4,
        "metric": "probabilityROC",
    }
    run = jobs.pair_rich_cv(spark, str(masters[0]), str(tmp_path), **settings)
    rejected_count = spark.read.parquet(f"{tmp_path}/Rejected").count()
    assert (
        run.predictions.count()
        == run_sql(pairs_sql.RICH_PAIR_FEATURES, odd_dir).num_rows
    )
    assert (
        rejected_count
        and run.predictions.count() + rejected_count
        == run_sql(pairs_sql.PAIR_MASTER, odd_dir).num_rows
    )


@pytest.mark.parametrize("column", ["predicted_label", "probability"])
def test_submission_file_matches_predictions(spark, masters, tmp_path, column):
    _, scored_df = jobs.pair_submit(
        spark,
        *map(str, masters),
        str(tmp_path),
        submit_probability=column == "probability",
    )
    header, *data_lines = read_single_part_file(tmp_path / "SubmitPredictions")
    assert header == "id,probability"
    expected = sorted(scored_df.select("pair_id", column).collect())
    assert [tuple(map(float, line.split(","))) for line in data_lines] == expected


def test_candidates_without_pair_id_are_numbered_in_file_order(
    spark, masters, tmp_path
):
    candidates_df = load_table(spark, str(masters[1]), "csv").drop("pair_id")
    save_table(candidates_df, str(tmp_path), "csv", max_files=1)
    _, scored_df = jobs.pair_submit(spark, str(masters[0]), str(tmp_path), output="")
    input_rows = read_with_spark(spark, str(tmp_path), "csv").collect()
    expected_pairs = [(int(row.item_id_1), int(row.item_id_2)) for row in input_rows]
    assert [(row[0], row[1:3]) for row in sorted(scored_df.collect())] == list(
        enumerate(expected_pairs)
    )


def test_submit_without_candidates_only_trains_model(spark, masters, tmp_path):
    _, scored_df = jobs.pair_submit(spark, str(masters[0]), output=str(tmp_path))
    assert (
        scored_df is None
        and (tmp_path / "RfModel").exists()
        and not (tmp_path / "SubmitPredictions").exists()
    )
