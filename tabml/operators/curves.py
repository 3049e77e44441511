"""ROC and precision-recall curves for a score column. `label` 1 is the positive class.

Rows are aggregated by distinct score and cumulative counts are then computed in parallel, so exact results require
neither binning nor a single-partition sort, regardless of the number of distinct scores.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from tabml.operators.ordering import with_running_totals
from tabml.operators.sketches import quantiles, summarize
from tabml.sources.tables import create_local_dataframe


def _extract_score(rows: DataFrame, column_name: str) -> Column:
    """Return a numeric column as a double, or the positive-class element (index 1) of a probability vector."""
    data_type = rows.schema[column_name].dataType
    if isinstance(data_type, VectorUDT):
        return vector_to_array(col(column_name))[1]
    if isinstance(data_type, NumericType):
        return col(column_name).cast("double")
    raise TypeError(
        f"score column {column_name} must be a number or a vector, not {data_type.simpleString()}"
    )


def _compute_curve_points(
    rows: DataFrame, score: str, by: Sequence[str] = ()
) -> tuple[DataFrame, dict[str, int]]:
    """Compute cumulative counts per `by` group and distinct score. The counts do not reset between groups."""
    if not isinstance(rows.schema["label"].dataType, NumericType):
        raise TypeError(
            f"label must be a number, not {rows.schema['label'].dataType.simpleString()}"
        )
    is_positive = col("label") == 1
    counts = rows.groupBy(*by, _extract_score(rows, score).alias("threshold")).agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
        lit(1).alias("step"),
    )
    order = [*by, desc("threshold")]
    return with_running_totals(
        counts,
        order,
        point="step",
        true_positives="positives",
        false_positives="negatives",
    )


def _class_counts() -> list[Column]:
    return [
        coalesce(F.sum(name), lit(0)).alias(name) for name in ("positives", "negatives")
    ]


def threshold_curve(rows: DataFrame, score: str = "score") -> DataFrame:
    """Return one curve point per distinct score, highest first, treating scores >= `threshold` as positive."""
    points, totals = _compute_curve_points(rows, score)
    true_positives = col("true_positives")
    false_positives = col("false_positives")
    return points.select(
        "point",
        "threshold",
        true_positives,
        false_positives,
        try_divide(true_positives, lit(totals["true_positives"])).alias("recall"),
        try_divide(false_positives, lit(totals["false_positives"])).alias(
            "false_positive_rate"
        ),
        (true_positives / (true_positives + false_positives)).alias("precision"),
    )


def area_under_roc(
    rows: DataFrame, score: str = "score", by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ROC AUC, returning `positives, negatives, area` per `by` group.

    The area is the fraction of positive-negative pairs in which the positive scores higher, with ties counting as
    half. It is null if either class is absent.
    """
    points, _ = _compute_curve_points(rows, score, by)
    # Use decimals: products of two row counts can overflow 64 bits, and doubles would lose precision for a small
    # group that follows large ones.
    negatives = col("negatives").cast("decimal(18, 0)")
    preceding_positives = col("true_positives") - col("positives")
    twice_u_statistic = F.sum(negatives * (2 * preceding_positives + col("positives")))
    group_offset = F.sum(negatives) * (2 * F.min(preceding_positives))
    num_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    area = try_divide((twice_u_statistic - group_offset).cast("double"), 2 * num_pairs)
    return points.groupBy(*by).agg(*_class_counts(), area.alias("area"))


def area_under_pr(rows: DataFrame, score: str = "score") -> DataFrame:
    """Compute the area under the precision-recall curve, returning `positives, negatives, area`.

    The curve starts at recall 0 with the first point's precision and is integrated with the trapezoidal rule. The area
    is null if there are no positives.
    """
    points, _ = _compute_curve_points(rows, score)
    true_positives = col("true_positives")
    predicted_positives = col("true_positives") + col("false_positives")
    precision = true_positives / predicted_positives
    prev_precision = try_divide(
        true_positives - col("positives"),
        predicted_positives - col("positives") - col("negatives"),
    )
    trapezoid_area = (
        col("positives") * (precision + coalesce(prev_precision, precision)) / 2
    )
    return points.agg(
        *_class_counts(),
        try_divide(F.sum(trapezoid_area), F.sum("positives")).alias("area"),
    )


def approx_area_under_roc(
    rows: DataFrame, score: str = "score", max_error: float = 0.001
) -> DataFrame:
    """Approximate `area_under_roc` to within `max_error` in a single pass, without shuffling the scores.

    The curve is built from evenly spaced quantiles of each class's scores. The sketch and the quantile spacing each
    add at most `max_error / 4` of error to a class's CDF, regardless of skew or ties. The error in the area is bounded
    by the sum of the errors for both classes.
    """
    num_quantiles = math.ceil(2 / max_error)
    probabilities = [(i + 0.5) / num_quantiles for i in range(num_quantiles)]
    class_scores = [
        when(in_class, _extract_score(rows, score))
        for in_class in (col("label") == 1, col("label") != 1)
    ]
    aggregates = [
        *map(count, class_scores),
        *(quantiles(scores, probabilities, max_error / 4) for scores in class_scores),
    ]
    positives, negatives, positive_quantiles, negative_quantiles = summarize(
        rows, *aggregates
    ).collect()[0]
    area = None
    if positives and negatives:
        negatives_below = (
            sum(
                np.searchsorted(negative_quantiles, positive_quantiles, side)
                for side in ("left", "right")
            )
            / 2
        )
        area = float(negatives_below.mean() / num_quantiles)
    schema = "positives bigint, negatives bigint, area double"
    return create_local_dataframe(
        rows.sparkSession, [(positives, negatives, area)], schema
    )
