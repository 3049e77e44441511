"""Classification metrics. Every function accepts any DataFrame with `label` and `prediction` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, stack, try_divide, when

# Maps the metric names that jobs accept to result columns. Micro-averaged precision and recall equal accuracy.
MULTICLASS_METRICS = {
    "accuracy": "accuracy",
    "precision": "accuracy",
    "recall": "accuracy",
    "f1": "f1",
    "weightedPrecision": "weighted_precision",
    "weightedRecall": "weighted_recall",
}
BINARY_METRICS = {"areaUnderROC": "roc_area", "areaUnderPR": "pr_area"}


def _weight(name: str | None) -> Column:
    return lit(1) if name is None else col(name)


def confusion_matrix(predictions: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the confusion matrix as `label, prediction, row_count` and `label_share`, the count normalized per label.

    `weight` names a column of frequency weights: the number of rows that each row represents.
    """
    counts_df = predictions.groupBy("label", "prediction").agg(
        F.sum(_weight(weight)).alias("row_count")
    )
    return counts_df.withColumn(
        "label_share",
        col("row_count") / F.sum("row_count").over(Window.partitionBy("label")),
    )


def per_class_metrics(
    predictions: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute counts, precision, recall and F1 per `label` and `by` group. A metric with a zero denominator is 0."""
    unpivoted_df = predictions.select(
        *by,
        _weight(weight).alias("rows"),
        (col("label") == col("prediction")).alias("right"),
        stack(lit(2), "label", lit(True), "prediction", lit(False)).alias(
            "label", "is_truth"
        ),
    )
    conditions = {
        "true_count": col("is_truth"),
        "predicted_count": ~col("is_truth"),
        "right_count": col("is_truth") & col("right"),
    }
    counts_df = unpivoted_df.groupBy(*by, "label").agg(
        *(
            F.sum(when(condition, col("rows")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        )
    )
    actual, predicted, correct = (col(name) for name in conditions)
    denominators = {
        "precision": predicted,
        "recall": actual,
        "f1": (actual + predicted) / 2,
    }
    return counts_df.withColumns(
        {
            name: coalesce(try_divide(correct, denominator), lit(0.0))
            for name, denominator in denominators.items()
        }
    )


def multiclass_metrics(
    predictions: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute `row_count`, `accuracy` and support-weighted precision, recall and F1 for each `by` group."""
    total_count = F.sum("true_count")
    accuracy = try_divide(F.sum("right_count"), total_count)
    return (
        per_class_metrics(predictions, by, weight)
        .groupBy(*by)
        .agg(
            coalesce(total_count, lit(0)).alias("row_count"),
            accuracy.alias("accuracy"),
            try_divide(F.sum(col("precision") * col("true_count")), total_count).alias(
                "weighted_precision"
            ),
            accuracy.alias("weighted_recall"),
            try_divide(F.sum(col("f1") * col("true_count")), total_count).alias("f1"),
        )
    )


def binary_metrics(
    predictions: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute `tp, fp, fn, tn, roc_area, pr_area` of binary predictions for each `by` group. The positive class is 1.

    Hard predictions give a single point on each curve, so both areas follow from the four counts. The ROC area is null
    if either class is absent, and the precision-recall area is null if there are no positives.
    """

    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, _weight(weight))), lit(0))

    actual_positive = col("label") == 1
    predicted_positive = col("prediction") == 1
    counts_df = predictions.groupBy(*by).agg(
        count_where(actual_positive & predicted_positive).alias("tp"),
        count_where(~actual_positive & predicted_positive).alias("fp"),
        count_where(actual_positive & ~predicted_positive).alias("fn"),
        count_where(~actual_positive & ~predicted_positive).alias("tn"),
    )
    tp, fp, fn, tn = (col(name) for name in ("tp", "fp", "fn", "tn"))
    recall = try_divide(tp, tp + fn)
    base_rate = try_divide(tp + fn, tp + fp + fn + tn)
    precision = coalesce(try_divide(tp, tp + fp), base_rate)
    return counts_df.withColumns(
        {
            "roc_area": (recall + try_divide(tn, tn + fp)) / 2,
            "pr_area": recall * precision + (1 - recall) * (precision + base_rate) / 2,
        }
    )
