"""Tests that the task count of the master table joins scales with input size."""

from tabml.jobs.pair_master import build_pair_master, read_master
from tabml.operators import joins
from tabml.queries.pairs import CATALOG_TABLES
from tabml.queries.pairs_sql import PAIR_MASTER
from tabml.sources.scratch import materialize
from tabml.sources.tables import table_path
from tests.helpers import assert_same_rows, list_part_files, run_sql


def test_task_count_scales_with_pair_count_without_changing_results(
    spark, as_if_large, monkeypatch
):
    lookup_df = materialize(
        spark.range(500).selectExpr("id as key", "sha1(string(id)) as text").coalesce(1)
    )
    small_df, large_df = (
        spark.range(num_rows).selectExpr("id % 600 as key_1", "id % 7 as key_2")
        for num_rows in (500, 20_000)
    )
    assert joins.estimate_pair_join_tasks(large_df, lookup_df) == 0
    sort_memory_bytes = (
        16
        * joins.estimate_size_bytes(lookup_df)
        / spark.sparkContext.defaultParallelism
    )
    monkeypatch.setattr(joins, "_BYTES_SORTED_IN_MEMORY", sort_memory_bytes)
    assert joins.estimate_pair_join_tasks(
        large_df, lookup_df
    ) >= 10 * joins.estimate_pair_join_tasks(small_df, lookup_df)
    joined_df = joins.join_pair_sides(small_df, lookup_df, "key", tasks=11)
    assert joined_df.rdd.getNumPartitions() == 11
    assert_same_rows(joined_df, joins.join_pair_sides(small_df, lookup_df, "key"))


def test_large_master_uses_more_tasks_than_shuffle_partitions(
    spark, small_dir, tmp_path, as_if_large, monkeypatch
):
    inputs = [table_path(small_dir, name) for name in ("ad_pairs", *CATALOG_TABLES)]
    monkeypatch.setattr(
        joins,
        "_BYTES_SORTED_IN_MEMORY",
        joins.estimate_size_bytes(spark.read.parquet(inputs[1])),
    )
    build_pair_master(spark, *inputs, f"{tmp_path}/master", gzip=True)
    assert len(list_part_files(tmp_path)) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert_same_rows(
        read_master(spark, f"{tmp_path}/master"), run_sql(PAIR_MASTER, small_dir)
    )
