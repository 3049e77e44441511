"""Tests that compare metrics and curves with brute-force results and Spark's built-in evaluators."""

import random

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import expr

from tabml.models.tuning import Metric
from tabml.operators import curves
from tabml.operators.metrics import binary_metrics, multiclass_metrics
from tabml.sources.tables import create_local_dataframe

SCORES_SCHEMA = "segment int, label int, score double"


@pytest.fixture(scope="module")
def scored():
    rng = random.Random(5)
    labels = [int(rng.random() < 0.4) for _ in range(600)]
    return [
        (
            rng.randrange(4),
            label,
            rng.choice([0.5, round(rng.gauss(label, 1), 1), rng.random()]),
        )
        for label in labels
    ]


def brute_force_auc(rows):
    positives, negatives = (
        [score for _, label, score in rows if label == target_label]
        for target_label in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return (
        len(positives),
        len(negatives),
        u_statistic / (len(positives) * len(negatives)),
    )


def test_roc_auc_matches_brute_force(spark, scored, as_if_large):
    df = create_local_dataframe(spark, scored, SCORES_SCHEMA)
    assert curves.area_under_roc(df).first() == pytest.approx(brute_force_auc(scored))
    for segment, *actual in curves.area_under_roc(df, by=["segment"]).collect():
        assert actual == pytest.approx(
            brute_force_auc([row for row in scored if row[0] == segment])
        )


@pytest.mark.parametrize(
    ("area", "name"),
    [(curves.area_under_roc, "areaUnderROC"), (curves.area_under_pr, "areaUnderPR")],
)
def test_auc_of_probability_vectors_matches_unbinned_evaluator(
    spark, scored, area, name
):
    # Adding zero normalizes -0.0, which the evaluator ranks below 0.0 although the two are equal.
    df = create_local_dataframe(spark, scored, SCORES_SCHEMA).withColumn(
        "score", array_to_vector(expr("array(-score, score + 0)"))
    )
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", metricName=name, numBins=0
    ).evaluate(df)
    assert area(df).first().area == pytest.approx(expected)


@pytest.mark.parametrize(
    "schema",
    [
        "label int, score string",
        "label int, score array<double>",
        "label string, score int",
    ],
)
def test_rejects_unsupported_column_types(spark, schema):
    with pytest.raises(TypeError, match="must be a number"):
        curves.area_under_pr(create_local_dataframe(spark, [], schema))


@pytest.mark.parametrize(
    "area", [curves.area_under_roc, curves.approx_area_under_roc, curves.area_under_pr]
)
def test_auc_is_null_without_positive_labels(spark, area):
    assert area(create_local_dataframe(spark, [], SCORES_SCHEMA)).collect() == [
        (0, 0, None)
    ]
    assert area(
        create_local_dataframe(spark, [(0, 0, 0.3)], SCORES_SCHEMA)
    ).collect() == [(0, 1, None)]


@pytest.mark.parametrize("size", [3, 4, 10, 57, 600])
def test_approx_auc_is_accurate_with_small_partitions(spark, scored, size):
    rows = [(0, 1, 0.5), (0, 0, 0.4), *scored[: size - 2]]
    approx_df = curves.approx_area_under_roc(
        create_local_dataframe(spark, rows, SCORES_SCHEMA).repartition(7)
    )
    assert approx_df.first() == pytest.approx(brute_force_auc(rows), abs=0.001)


def test_approx_auc_is_accurate_with_tied_and_nearly_equal_scores(spark):
    df = spark.range(60_000).selectExpr(
        "int(id % 5 = 0) as label",
        "case when id % 3 = 0 then 1 else 1 - pmod(hash(id), if(id % 5 = 0, 50000, 100000)) * 1e-12 end as score",
    )
    exact = curves.area_under_roc(df).first()
    assert curves.approx_area_under_roc(df).first() == pytest.approx(exact, abs=0.001)


@pytest.mark.parametrize("name", ["areaUnderROC", "areaUnderPR"])
def test_auc_of_hard_predictions_matches_evaluator(spark, name):
    df = create_local_dataframe(
        spark,
        [(1, 1)] * 2 + [(1, 0), (0, 1)] + [(0, 0)] * 4,
        "prediction double, label double",
    )
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="prediction", metricName=name
    ).evaluate(df)
    assert Metric.binary(name).of(df) == pytest.approx(expected)


def test_binary_metrics_handle_single_predicted_class(spark):
    predictions_df = create_local_dataframe(
        spark, [(0, 1), (0, 0), (0, 0), (0, 0)], "prediction int, label int"
    )
    assert binary_metrics(predictions_df).first() == (0, 0, 1, 3, 0.5, 0.25)
    assert binary_metrics(predictions_df.filter("label = 0")).first() == (
        0,
        0,
        0,
        3,
        None,
        None,
    )


@pytest.mark.parametrize(
    "name",
    ["precision", "recall", "accuracy", "f1", "weightedPrecision", "weightedRecall"],
)
def test_multiclass_metrics_match_evaluator(spark, name):
    rows = [(0, 0), (0, 0), (1, 0), (1, 1), (1, 1), (1, 2), (3, 2)]
    df = create_local_dataframe(spark, rows, "prediction double, label double")
    evaluator = MulticlassClassificationEvaluator(
        metricName="accuracy" if name in ("precision", "recall") else name
    )
    assert Metric.multiclass(name).of(df) == pytest.approx(evaluator.evaluate(df))


def test_multiclass_metrics_are_null_for_empty_input(spark):
    assert multiclass_metrics(
        create_local_dataframe(spark, [], "prediction int, label int")
    ).collect() == [(0, *[None] * 4)]


def test_rejects_unsupported_metric_name():
    with pytest.raises(ValueError, match="areaUnderROC"):
        Metric.binary("f1")
