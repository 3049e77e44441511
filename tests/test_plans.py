"""Tests that physical plans avoid unnecessary scans, shuffles and computation."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tabml.queries import ads, incidents, pairs


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "query",
    [
        ads.ad_numeric_defaults,
        pairs.pair_match_flags,
        incidents.calendar_features,
        incidents.kfold_assignment,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(
    spark, small_dir, capsys, query
):
    assert not re.search(
        "ShuffleQueryStage|Python|Arrow",
        get_final_plan(query(spark, small_dir), capsys),
    )


@pytest.mark.parametrize(
    "query",
    [
        pairs.train_test_split,
        pairs.threshold_curve,
        pairs.area_under_roc_by_category,
        pairs.duplicate_rate_by_segment,
        pairs.duplicate_group_conflicts,
        incidents.value_histograms,
        incidents.index_categoricals,
        incidents.assign_row_ids,
    ],
)
def test_large_results_avoid_single_partition_and_cross_joins(
    spark, small_dir, as_if_large, capsys, query
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop",
        get_final_plan(query(spark, small_dir), capsys),
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (pairs.duplicate_rate_by_match, ["item_id", "category_id", "location_id"]),
        (pairs.pair_join_funnel, ["item_id", "category_id", "location_id"]),
        (pairs.pair_text_features, ["item_id", "title", "description"]),
        (pairs.pair_attrs_features, ["item_id", "attrs_json"]),
    ],
)
def test_ads_are_scanned_once_for_both_sides_with_column_pruning(
    spark, small_dir, as_if_large, capsys, query, columns
):
    scans = re.findall(
        r"FileScan parquet \[(item_id#.*?)\]",
        get_final_plan(query(spark, small_dir), capsys),
    )
    assert [re.findall(r"(\w+)#", scan) for scan in scans] == [columns]


@pytest.mark.parametrize(
    "query", [incidents.value_histograms, incidents.multiclass_metrics]
)
def test_reports_are_scanned_once(spark, small_dir, capsys, monkeypatch, query):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_final_plan(writer._df, capsys))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_final_plan(query(spark, small_dir), capsys))
    assert len(re.findall(r"FileScan parquet \[category#", "".join(plans))) == 1
