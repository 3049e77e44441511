"""Tests that joins using compressed blocks match plain joins and shuffle fewer bytes. All text data is synthetic."""

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tabml.operators import joins, packing
from tabml.sources.scratch import materialize
from tabml.sources.tables import create_local_dataframe
from tests.helpers import assert_same_rows


def reference_join_sides(pairs_df, lookup_df, how="inner"):
    for side in joins.SIDES:
        pairs_df = pairs_df.join(
            lookup_df.toDF(*(f"{name}_{side}" for name in lookup_df.columns)),
            f"key_{side}",
            how,
        )
    return pairs_df


def collect_with_shuffle_bytes(df):
    """Collect a DataFrame as an Arrow table and return it with the total bytes of newly written shuffle files."""
    disk_manager = df.sparkSession._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    return df.toArrow(), sum(
        path.stat().st_size for path in list_shuffle_files() - existing_files
    )


def test_packed_join_reduces_shuffle_bytes_for_text(spark, as_if_large):
    rng = random.Random(1)
    words = [
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 9)))
        for _ in range(2000)
    ]
    lookup_rows = [(key, " ".join(rng.choices(words, k=40))) for key in range(8000)]
    lookup_df = materialize(
        create_local_dataframe(spark, lookup_rows, "key bigint, text string").coalesce(
            2
        )
    )
    pairs_df = spark.range(8000, numPartitions=2).selectExpr(
        "id as key_1", "id * 37 % 8000 as key_2"
    )
    actual, packed_bytes = collect_with_shuffle_bytes(
        joins.join_pair_sides(pairs_df, lookup_df, "key", tasks=8)
    )
    expected, plain_bytes = collect_with_shuffle_bytes(
        reference_join_sides(pairs_df, lookup_df)
    )
    assert_same_rows(actual, expected)
    assert 0 < packed_bytes < 0.65 * plain_bytes


@pytest.mark.parametrize(
    ("kind", "how"),
    [("bigint", "inner"), ("string", "inner"), ("double", "inner"), ("bigint", "left")],
)
def test_packed_join_handles_duplicate_null_and_unmatched_keys(
    spark, as_if_large, monkeypatch, kind, how
):
    monkeypatch.setattr(packing, "_BYTES_AT_ONCE", 300)
    monkeypatch.setattr(packing, "_JOINED_ROWS_AT_ONCE", 7)
    texts = [None, "", "null", 'two\nlines, "quoted"', "é 雪"]
    lookup_rows = [
        (key, texts[i % 5], i / 3 if i % 2 else None)
        for i, key in enumerate([*range(12), 3, 3, None])
    ]
    lookup_df = create_local_dataframe(
        spark, lookup_rows, "key bigint, text string, number double"
    )
    keys = [*range(14), 3, None]
    pairs_df = create_local_dataframe(
        spark,
        [(key_2, key_1, key_2) for key_1 in keys for key_2 in keys],
        "own int, key_1 bigint, key_2 bigint",
    )
    lookup_df = lookup_df.withColumn("key", col("key").cast(kind))
    pairs_df = pairs_df.withColumns(
        {name: col(name).cast(kind) for name in ("key_1", "key_2")}
    )
    assert_same_rows(
        joins.join_pair_sides(pairs_df, lookup_df, "key", how, tasks=5),
        reference_join_sides(pairs_df, lookup_df, how),
    )


@pytest.mark.parametrize(("pair_count", "entry_count"), [(0, 9), (9, 0), (9, 9)])
def test_packed_join_handles_no_matches(spark, as_if_large, pair_count, entry_count):
    pairs_df = spark.range(pair_count).selectExpr("id as key_1", "id + 100 as key_2")
    lookup_df = spark.range(entry_count).selectExpr("id as key", "string(id) as text")
    assert_same_rows(
        joins.join_pair_sides(pairs_df, lookup_df, "key", tasks=2),
        reference_join_sides(pairs_df, lookup_df),
    )


def test_hot_key_is_distributed_across_buckets(spark, as_if_large):
    pairs_df = spark.range(9000).selectExpr(
        "id as key_1", "if(id % 2 = 0, 7, id) as key_2"
    )
    lookup_df = spark.range(9000).selectExpr("id as key", "string(id) as text")
    joined_df = joins.join_pair_sides(pairs_df, lookup_df, "key", tasks=8)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 9000 / 5


def test_bucket_count_scales_with_uncompressed_size(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "_LOOKUP_BYTES_PER_BUCKET", 100_000)
    lookup_df = materialize(
        spark.range(100).selectExpr("id as key", "repeat('a', 10000) as text")
    )
    pairs_df = spark.range(100).selectExpr("id as key_1", "99 - id as key_2")
    assert (
        joins.join_pair_sides(
            pairs_df, lookup_df, "key", tasks=2
        ).rdd.getNumPartitions()
        == 10
    )
