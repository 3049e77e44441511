"""Tests that sharded table upserts are incremental and atomic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tabml.schemas import to_ddl
from tabml.sources import sharded
from tabml.sources.sharded import ShardedTable, id_range_bucket
from tabml.sources.tables import create_local_dataframe
from tests.helpers import list_part_files, rows_of

SCHEMA = {"id": "bigint", "note": "string"}


@pytest.fixture
def table(spark, tmp_path):
    sharded_table = ShardedTable(
        spark,
        str(tmp_path / "table"),
        SCHEMA,
        ["id"],
        id_range_bucket("id", ids_per_run=10),
    )
    assert not sharded_table.exists() and sharded_table.read().isEmpty()
    sharded_table.upsert(spark.range(3000).selectExpr("id", "'old' as note"))
    assert sharded_table.exists()
    return sharded_table


def test_upsert_writes_only_changed_rows_once(spark, table):
    files_before = set(list_part_files(table.path))
    table.upsert(
        create_local_dataframe(spark, [(2, None), (5000, "new")], to_ddl(SCHEMA))
    )
    assert dict(rows_of(table.read())) == dict.fromkeys(range(3000), "old") | {
        2: None,
        5000: "new",
    }
    files_after = set(list_part_files(table.path))
    assert (
        files_before < files_after
        and sum(pq.read_metadata(path).num_rows for path in files_after - files_before)
        == 2
    )


def test_read_near_prunes_unrelated_partitions(spark, table):
    for path in list_part_files(f"{table.path}/layer-0/shards_from=0"):
        path.write_text("unreadable on purpose")
    assert sorted(
        row.id for row in table.read_near(spark.range(2004, 2006)).collect()
    ) == list(range(2000, 2010))


def test_repeated_upserts_and_deletes_compact_layers(spark, table):
    rng, expected = random.Random(1), {key: ["old"] for key in range(3000)}
    for step in range(12):
        *updated_keys, deleted_key = rng.sample(
            [None, *range(0, 3000, 400)], 1 + step % 4
        )
        rows = [(key, f"{step}{suffix}") for key in updated_keys for suffix in "ab"]
        table.upsert(
            create_local_dataframe(spark, rows, to_ddl(SCHEMA)),
            removing=create_local_dataframe(spark, [(deleted_key,)], "id bigint"),
        )
        expected |= {key: [f"{step}a", f"{step}b"] for key in updated_keys} | {
            deleted_key: []
        }
        assert set(rows_of(table.read())) == {
            (key, note) for key, notes in expected.items() for note in notes
        }
    assert table.read().count() == sum(map(len, expected.values()))
    assert len(list(Path(table.path).glob("layer-*"))) <= 5


@pytest.mark.parametrize("stop_in", ["rows", "state"])
def test_interrupted_upsert_leaves_table_unchanged(spark, table, monkeypatch, stop_in):
    original_write = ShardedTable._write

    def interrupt_data_write(sharded_table, df, output_dir):
        original_write(sharded_table, df.filter("id = 1"), output_dir)
        raise KeyboardInterrupt

    def interrupt_state_write(_, path, __):
        Path(path).write_text('{"vers')
        raise KeyboardInterrupt

    failure_patches = {
        "rows": (ShardedTable, "_write", interrupt_data_write),
        "state": (sharded, "write_note", interrupt_state_write),
    }
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(*failure_patches[stop_in])
        table.upsert(
            create_local_dataframe(spark, [(1, "new"), (11, "new")], to_ddl(SCHEMA))
        )
    assert table.read().filter("note = 'old'").count() == table.read().count() == 3000

    table.upsert(create_local_dataframe(spark, [(12, "later")], to_ddl(SCHEMA)))
    assert rows_of(table.read().filter("note != 'old'")) == [(12, "later")]


def test_bulk_load_preserves_input_partitioning(spark, tmp_path):
    sharded_table = ShardedTable(
        spark, str(tmp_path), SCHEMA, ["id"], id_range_bucket("id", ids_per_run=10)
    )
    sharded_table.upsert(
        spark.range(3000, numPartitions=2).selectExpr(
            "id * 7 % 3000 as id", "'old' as note"
        ),
        regroup=False,
    )
    shards_per_file = [
        pq.ParquetFile(path).read()["shard"].to_pylist()
        for path in list_part_files(tmp_path)
    ]
    assert list(map(len, shards_per_file)) == [1500, 1500] and shards_per_file == list(
        map(sorted, shards_per_file)
    )
    sharded_table.upsert(create_local_dataframe(spark, [(2004, "new")], to_ddl(SCHEMA)))
    notes_by_id = dict(rows_of(sharded_table.read_near(spark.range(2004, 2006))))
    assert notes_by_id == dict.fromkeys(range(2000, 2010), "old") | {2004: "new"}
