"""Tests for the correctness and partition balance of joins, row numbering and running totals."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    md5,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tabml.operators.joins import join_pair_sides, join_lookup
from tabml.operators.layout import run_concurrently, spread, with_columns_no_pushdown
from tabml.operators.ordering import (
    with_running_totals,
    with_duplicate_index,
    with_row_ids,
)
from tabml.sources.scratch import materialize
from tests.helpers import assert_same_rows, rows_of


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    """Return skewed rows: a third have key 7, a third have null keys, and some others have no lookup match."""
    return spark.range(30_000, numPartitions=64).selectExpr(
        "case id % 3 when 0 then 7 when 1 then id end as key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(25_000).selectExpr("id as key", "string(id * 2) as value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, lookup, as_if_large, how):
    assert_same_rows(
        join_lookup(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


def test_salted_join_reduces_skew_from_hot_and_null_keys(skewed, lookup, as_if_large):
    assert largest_task_share(skewed.join(lookup, "key", "left")) > 1 / 3
    assert largest_task_share(join_lookup(skewed, lookup, ["key"], "left")) < 1 / 5


def test_lookup_is_broadcast_only_within_threshold(skewed, lookup, configure, capsys):
    assert "BroadcastHashJoin" in get_query_plan(
        join_lookup(skewed, lookup, ["key"]), capsys
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert "Broadcast" not in get_query_plan(
        join_lookup(skewed, lookup, ["key"]), capsys
    )


def test_lookup_with_large_uncompressed_size_is_not_broadcast(
    spark, skewed, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", "200k")
    short_text_df, long_text_df = (
        materialize(
            spark.range(5000, numPartitions=1).selectExpr(
                "id as key", f"repeat('a', {size}) as text"
            )
        )
        for size in (10, 10_000)
    )
    assert "Broadcast" in get_query_plan(
        skewed.join(long_text_df, "key", "left"), capsys
    )
    assert "Broadcast" not in get_query_plan(
        join_lookup(skewed, long_text_df, ["key"], "left"), capsys
    )
    assert "Broadcast" in get_query_plan(
        join_lookup(skewed, short_text_df, ["key"], "left"), capsys
    )


def test_pair_join_reuses_lookup_shuffle_for_both_sides(
    spark, lookup, as_if_large, capsys
):
    pairs_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 7, id) as key_1", "id * 10 as key_2"
    )
    joined_df = join_pair_sides(pairs_df, lookup, "key").select(
        "key_1", "key_2", "value_1", "value_2"
    )
    expected = [
        (key_1, key_2, str(key_1 * 2), str(key_2 * 2))
        for key_1, key_2 in pairs_df.collect()
        if key_2 < 25_000
    ]
    assert sorted(joined_df.collect()) == sorted(expected)
    assert "ReusedExchange" in get_query_plan(joined_df, capsys)


def test_join_lookup_handles_empty_input(skewed, lookup, as_if_large):
    assert join_lookup(materialize(skewed.limit(0)), lookup, ["key"]).isEmpty()


def test_row_ids_are_consecutive_in_sort_order(spark, as_if_large):
    df = (
        spark.range(5000)
        .selectExpr("if(id % 3 = 0, 'hot', string(id % 50)) as name", "id")
        .repartition(5)
    )
    order = ["name", desc("id")]
    numbered_df = with_row_ids(df, order)
    assert_same_rows(
        numbered_df,
        df.withColumn(
            "row_id", row_number().over(Window.orderBy(*order)).cast("long") - 1
        ),
    )
    assert largest_task_share(numbered_df) < 1 / 3


def test_running_totals_match_unpartitioned_window(spark, as_if_large):
    df = spark.range(5000).selectExpr("hash(id) as key", "id % 7 - 2 as amount")
    cumulative_df, totals = with_running_totals(df, ["key"], so_far="amount")
    assert_same_rows(
        cumulative_df,
        df.withColumn("so_far", F.sum("amount").over(Window.orderBy("key"))),
    )
    assert totals == {"so_far": sum(i % 7 - 2 for i in range(5000))}
    assert largest_task_share(cumulative_df) < 1 / 5


def test_row_ids_and_running_totals_handle_empty_input(spark):
    assert rows_of(with_row_ids(spark.range(0), ["id"])) == []
    cumulative_df, totals = with_running_totals(spark.range(0), ["id"], so_far="id")
    assert rows_of(cumulative_df) == [] and totals == {"so_far": 0}


def test_spread_repartitions_only_tables_with_too_few_splits(spark, capsys):
    def create_table(num_rows, num_files):
        return materialize(
            spark.range(num_rows, numPartitions=num_files).select(
                xxhash64("id").alias("noise")
            )
        )

    num_cores = spark.sparkContext.defaultParallelism
    assert spread(create_table(1_000_000, 1)).rdd.getNumPartitions() >= min(
        num_cores, 8
    )
    assert "Exchange" not in get_query_plan(
        spread(create_table(1_000_000, num_cores)), capsys
    )
    assert "Exchange" not in get_query_plan(spread(create_table(10, 1)), capsys)


def test_filter_does_not_recompute_expensive_column(spark, capsys):
    df = with_columns_no_pushdown(spark.range(10), digest=md5(col("id").cast("string")))
    assert (
        get_query_plan(df.filter("digest > '1' and digest < 'a'"), capsys).count("md5")
        == 1
    )


def test_concurrent_actions_preserve_order_and_propagate_local_properties_and_errors(
    spark,
):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "test")
    assert run_concurrently(
        spark, [spark.range(5).count, lambda: sc.getLocalProperty("owner")]
    ) == [5, "test"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0])


def test_duplicate_index_is_consecutive_across_tasks(spark):
    df = spark.range(60).selectExpr("if(id < 50, null, id % 5) as value")
    expected = [(None, index) for index in range(50)] + [
        (value, index) for value in range(5) for index in range(2)
    ]
    assert (
        with_duplicate_index(df, copies_per_task=7).orderBy("value", "copy").collect()
        == expected
    )
