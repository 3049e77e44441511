"""Single-pass approximate aggregations with bounded memory."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

_MAX_PARTIAL_SKETCHES = 4096
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14


def summarize(df: DataFrame, *sketches: Column) -> DataFrame:
    """Aggregate a DataFrame into a single row.

    A single task merges the partial sketches of all partitions, so an input with very many splits is coalesced first,
    which does not require a shuffle.
    """
    return df.coalesce(_MAX_PARTIAL_SKETCHES).agg(*sketches)


def quantiles(
    column: Column | str, probabilities: Iterable[float], max_error: float
) -> Column:
    """Return an aggregate for approximate quantiles of the non-null values, with relative rank error up to `max_error`."""
    probability_array = expr(
        f"array({', '.join(f'{probability}D' for probability in probabilities)})"
    )
    return percentile_approx(column, probability_array, math.ceil(1 / max_error))


def approx_top_values(
    df: DataFrame, column: str, limit: int, max_error: float
) -> DataFrame:
    """Return the `limit` most frequent values, with their `estimated_count` and the exact `total_count` of rows.

    Each estimate is within `max_error * total_count` of the true count.
    """
    max_items_tracked = max(limit, math.ceil(3 / max_error))
    top_k = expr(f"approx_top_k(`{column}`, {limit}, {max_items_tracked})")
    summary_df = summarize(df, top_k.alias("top"), count("*").alias("total"))
    return summary_df.select(inline("top"), "total").toDF(
        column, "estimated_count", "total_count"
    )


def approx_frequent_values(
    df: DataFrame, column: str, min_support: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return all values found in at least `min_support` of the non-null rows, and none below `min_support - tolerance`."""
    non_null_df = df.filter(col(column).isNotNull())
    top_df = approx_top_values(
        non_null_df,
        column,
        math.ceil(1 / (min_support - tolerance)),
        max_error=tolerance / 2,
    )
    return top_df.filter(
        col("estimated_count") >= (min_support - tolerance / 2) * col("total_count")
    )


def digest(value: Column) -> Column:
    """Return a 64-bit hash of a value of any type and length, preserving nulls."""
    return when(value.isNotNull(), xxhash64(value))


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column: its name (`feature`), exact non-null count (`present_count`) and `distinct_estimate`."""
    summaries = [
        struct(
            lit(name).alias("feature"),
            count(name).alias("present_count"),
            hll_sketch_estimate(
                hll_sketch_agg(digest(col(name)), _REGISTER_BITS)
            ).alias("distinct_estimate"),
        )
        for name in columns
    ]
    return summarize(df, array(*summaries).alias("summaries")).select(
        inline("summaries")
    )


def compute_bin_boundaries(
    df: DataFrame,
    columns: Sequence[str],
    num_bins: int = 100,
    max_error: float = 0.0005,
) -> DataFrame:
    """Compute the `num_bins - 1` thresholds that split each numeric column into approximately equal-frequency bins.

    The rank error of each threshold is at most `max_error * value_count`. Nulls are ignored.
    """
    probabilities = [boundary / num_bins for boundary in range(1, num_bins)]
    summaries = [
        struct(
            lit(name).alias("feature"),
            count(name).alias("value_count"),
            quantiles(name, probabilities, max_error).alias("thresholds"),
        )
        for name in columns
    ]
    return (
        summarize(df, array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .select(
            "feature",
            "value_count",
            posexplode("thresholds").alias("position", "threshold"),
        )
        .select(
            "feature",
            (col("position") + 1).alias("boundary"),
            "value_count",
            "threshold",
        )
    )
