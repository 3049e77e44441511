"""Tests that random forests trained jointly in shared passes are consistent with Spark's trainer."""

from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col

from tabml.functions.vectors import class_metadata
from tabml.models import forest
from tabml.models import joint_forests as joint
from tabml.models.encoding import FeatureEncoder, FeatureLayout
from tabml.models.tuning import ExperimentConfig, Metric
from tabml.operators.slots import fit_slot_categories
from tabml.sources.tables import create_local_dataframe

CATEGORIES = {0: 4, 1: 9}


def examples(spark, classes):
    """Generate synthetic rows with two categorical features, two continuous features and noisy labels."""
    rng = np.random.default_rng(classes)
    values = rng.integers(0, [4, 9, 40, 60], (4000, 4))
    labels = (
        values[:, 0] % 2
        + (values[:, 1] % 4 == 0)
        + (values[:, 2] > 30)
        + rng.poisson(0.3, 4000)
    ) % classes
    rows = list(
        zip(range(4000), labels.astype(float).tolist(), values.astype(float).tolist())
    )
    df = create_local_dataframe(
        spark, rows, "id bigint, label double, features array<double>"
    ).coalesce(2)
    df = df.withColumn("features", array_to_vector(col("features")))
    return (
        fit_slot_categories(df, 10)
        .transform(df)
        .withMetadata("label", class_metadata(classes))
    )


def make_candidate_forest(num_trees, max_depth, **kwargs):
    return RandomForestClassifier(
        featuresCol="indexed_features",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=100,
        **kwargs,
    )


def get_tree_rules(model):
    return model.toDebugString.splitlines()[1:]


def assert_fold_models_match_spark(spark, classes):
    train_df = examples(spark, classes)
    estimator = make_candidate_forest(1, 3, bootstrap=False)
    holdouts = [col("id") % 2 == fold for fold in range(2)]
    with joint.joint_forests(
        train_df, holdouts, classes, CATEGORIES, seed=1
    ) as trainer:
        models = trainer([(estimator, 1), (estimator, None)])
    for model, df in zip(models, [train_df.filter(~holdouts[1]), train_df]):
        spark_model = estimator.fit(df)
        assert model.featureImportances.toArray() == pytest.approx(
            spark_model.featureImportances.toArray()
        )
        actual, expected = (
            m.transform(train_df).select("id", "probability").collect()
            for m in (model, spark_model)
        )
        assert dict(actual) == dict(expected)


def test_grid_search_trains_only_largest_forest_per_fold(spark, monkeypatch):
    depths_per_call, original_grow = [], joint._grow

    def spy_grow(blocks, bin_edges, depths, *args):
        depths_per_call.append(list(depths.values()))
        return original_grow(blocks, bin_edges, depths, *args)

    monkeypatch.setattr(joint, "_grow", spy_grow)
    monkeypatch.setattr(forest, "JOINT_FROM_ROWS", 100)
    df = spark.range(2000).selectExpr(
        "id", "string(id % 3) as colour", "id / 7 as size", "int(id < 900) as label"
    )
    encoder = FeatureEncoder.fit(
        FeatureLayout({"colour": "colour_index"}, ["size"]), df
    )
    grid = forest.ForestGrid([2, 3], [1, 2])
    run = forest.train_and_test_forest(
        df, encoder, ["id"], Metric.binary(), grid, ExperimentConfig(folds=2)
    )
    assert depths_per_call[0] == [2] * 6 and len(depths_per_call) == 2
    assert min(*run.selection.scores, run.scores["test"]) > 0.98


def test_binary_tree_splits_match_spark(spark):
    assert_fold_models_match_spark(spark, classes=2)


def test_bootstrap_weights_are_deterministic_poisson_counts_excluding_holdout():
    fold_ids = np.arange(200_000) % 5
    tree_config = joint._TreeConfig(100, 3, 1, 0, True, 2)
    weights = joint._sample_bootstrap_weights(tree_config, (0, 0), fold_ids)
    assert not weights[fold_ids == 3].any()
    assert [
        weights[fold_ids != 3].mean(),
        weights[fold_ids != 3].var(),
    ] == pytest.approx([1, 1], abs=0.02)
    assert (
        weights == joint._sample_bootstrap_weights(tree_config, (0, 0), fold_ids)
    ).all()
    assert (
        weights != joint._sample_bootstrap_weights(tree_config, (1, 0), fold_ids)
    ).any()
    assert (
        weights
        != joint._sample_bootstrap_weights(
            tree_config._replace(number=1), (0, 0), fold_ids
        )
    ).any()


def test_candidate_trees_are_unchanged_when_trained_with_deeper_candidate(spark):
    small_forest = make_candidate_forest(2, 2, seed=1)
    large_forest = make_candidate_forest(3, 3, seed=1)
    with joint.joint_forests(examples(spark, 3), [], 3, CATEGORIES, seed=1) as trainer:
        (standalone,), (joint_small, joint_large) = trainer(
            [(small_forest, None)]
        ), trainer([(small_forest, None), (large_forest, None)])
    assert get_tree_rules(standalone) == get_tree_rules(joint_small)
    assert [
        max(tree.depth for tree in model.trees) for model in (joint_small, joint_large)
    ] == [2, 3]


def test_multiclass_tree_splits_match_spark(spark):
    assert_fold_models_match_spark(spark, classes=4)


@pytest.mark.parametrize(
    ("classes", "metric"), [(2, Metric.binary()), (4, Metric.multiclass("f1"))]
)
def test_scores_on_binned_features_match_model_scores(spark, classes, metric):
    train_df = examples(spark, classes)
    holdouts = [col("id") % 3 == 0, col("id") % 3 == 1, col("id") < 0]
    with joint.joint_forests(
        train_df, holdouts, classes, CATEGORIES, seed=1
    ) as trainer:
        forests = trainer.train(
            [
                (make_candidate_forest(3, depth, seed=1), fold)
                for fold, depth in enumerate([3, 2, 1])
            ]
        )
        scores = trainer.score(forests, metric)
        models = trainer.models(forests[:2])
    expected = [
        metric.of(model.transform(train_df.filter(holdout)))
        for model, holdout in zip(models, holdouts)
    ]
    assert scores[:2] == pytest.approx(expected, rel=1e-12) and scores[2] is None


def test_folds_with_identical_splits_share_histogram_computation(monkeypatch):
    rng = np.random.default_rng(1)
    block = (
        (0, 0),
        rng.integers(-1, 3, 500),
        rng.integers(0, 3, 500),
        rng.integers(0, 4, (2, 500), np.uint8),
    )
    tree_specs = [
        (
            joint._TreeConfig(100, fold, 1, 0, True, 1),
            {1: (0, np.arange(4) < threshold)},
            {2: [1], 3: [1]},
        )
        for fold, threshold in [(0, 2), (1, 2), (2, 1), (3, 2), (None, 2)]
    ]
    expected = [
        next(joint._count([spec], [4, 4], 3, [block]))[1].tolist()
        for spec in tree_specs
    ]
    monkeypatch.setattr(np, "bincount", Mock(wraps=np.bincount))
    assert [
        counts.tolist() for _, counts in joint._count(tree_specs, [4, 4], 3, [block])
    ] == expected
    assert np.bincount.call_count == 4
