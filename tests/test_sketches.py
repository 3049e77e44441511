"""Tests that approximate results stay within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import mode

from tabml.operators.sketches import (
    compute_bin_boundaries,
    estimate_distinct_counts,
    approx_frequent_values,
)
from tabml.queries import ads, incidents, pairs, pairs_sql
from tabml.sources.tables import read_table
from tests.helpers import rows_of, run_sql


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_frequent_items(actual, values):
    counts = Counter(value for value in values if value is not None)
    total = counts.total()
    assert {value for value, count in counts.items() if count >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for value, estimate, actual_total in actual:
        assert actual_total == total
        assert counts[value] >= 0.004 * total
        assert abs(estimate - counts[value]) <= 0.001 * total


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(200_000, numPartitions=16).selectExpr(
        """case when id % 3 = 0 then 'hot' when id % 600 in (1, 2, 4, 5) then '' when id % 300 = 7 then 'rare'
                when id % 30 = 8 then null else string(id) end as value"""
    )
    assert_frequent_items(
        approx_frequent_values(df, "value").collect(),
        [row.value for row in df.collect()],
    )
    assert approx_frequent_values(df.filter("value is null"), "value").isEmpty()


def test_frequent_addresses(spark, data_dir):
    addresses = [
        row.address for row in read_table(spark, data_dir, "incident_reports").collect()
    ]
    assert_frequent_items(
        incidents.approx_frequent_addresses(spark, data_dir).collect(), addresses
    )


def test_feature_cardinality(spark, data_dir):
    master = run_sql(pairs_sql.PAIR_MASTER, data_dir)
    actual = pairs.approx_feature_cardinality(spark, data_dir).collect()
    assert len(actual) == 18
    for feature, non_null_count, estimate in actual:
        values = master[feature].drop_null()
        assert non_null_count == len(values)
        assert estimate == pytest.approx(len(values.unique()), rel=0.05, abs=2)


def test_distinct_estimates_for_unique_constant_and_null_columns(spark):
    df = spark.range(300_000).selectExpr("id", "'' as blank", "string(null) as nothing")
    actual = {
        feature: counts
        for feature, *counts in estimate_distinct_counts(df, df.columns).collect()
    }
    assert actual == {
        "id": [300_000, pytest.approx(300_000, rel=0.05)],
        "blank": [300_000, 1],
        "nothing": [0, 0],
    }


def assert_quantile_boundaries(actual, df):
    for feature in df.columns:
        values = sorted(row[0] for row in df.select(feature).dropna().collect())
        rows = sorted(row[1:] for row in actual if row.feature == feature)
        assert [boundary for boundary, _, _ in rows] == (
            list(range(1, 100)) if values else []
        )
        assert [row[2] for row in rows] == sorted(row[2] for row in rows)
        for boundary, count, threshold in rows:
            target_rank = count * boundary / 100
            tolerance = 0.002 * count + 1
            lower_rank = bisect_left(values, threshold)
            upper_rank = bisect_right(values, threshold)
            assert count == len(values) and lower_rank < upper_rank
            assert (
                lower_rank <= target_rank + tolerance
                and upper_rank >= target_rank - tolerance
            )


def test_bin_boundaries_over_many_partitions(spark):
    df = spark.range(100_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, double(hash(id))) as skewed",
        "double(id) as sorted",
        "double(null) as nothing",
    )
    assert_quantile_boundaries(compute_bin_boundaries(df, df.columns).collect(), df)


def test_split_thresholds(spark, data_dir):
    numeric_df = ads.ad_numeric_defaults(spark, data_dir).select("price", "lat", "lon")
    assert_quantile_boundaries(
        ads.approx_split_thresholds(spark, data_dir).collect(), numeric_df
    )


def test_approx_area_under_roc(spark, data_dir):
    (exact,) = rows_of(run_sql(pairs_sql.ROC_AREA, data_dir))
    assert pairs.approx_area_under_roc(spark, data_dir).first() == pytest.approx(
        exact, abs=0.001
    )


def test_train_test_split_ratio_holds_in_large_subsets(spark, data_dir):
    split_df = pairs.train_test_split(spark, data_dir)
    assert rows_of(split_df.drop("split")) == rows_of(
        read_table(spark, data_dir, "ad_pairs")
    )
    most_frequent_id = split_df.agg(mode("item_id_1")).first()[0]
    for predicate in (
        "true",
        "is_duplicate = 0",
        "is_duplicate = 1",
        f"item_id_1 = {most_frequent_id}",
    ):
        count, train_count = (
            split_df.filter(predicate)
            .selectExpr("count(*)", "count_if(split = 'train')")
            .first()
        )
        assert train_count == pytest.approx(0.8 * count, abs=3 * math.sqrt(count))


def test_kfold_assignment_is_balanced(spark, data_dir):
    counts = Counter(
        (row.split, row.fold)
        for row in incidents.kfold_assignment(spark, data_dir).collect()
    )
    total = counts.total()
    assert counts.pop(("test", None)) == pytest.approx(
        0.2 * total, abs=3 * math.sqrt(total)
    )
    assert counts == {
        ("train", fold): pytest.approx(0.08 * total, abs=1.5 * math.sqrt(total))
        for fold in range(10)
    }
