"""Tests for cleaning, importing and upserting ad exports, and building the master table from the result."""

from functools import partial

import pytest

from tabml.jobs import export_to_model
from tabml.jobs.ad_export import (
    BadRecordError,
    ad_table,
    clean_ad_export,
    import_ad_export,
    upsert_ads,
)
from tabml.jobs.pair_master import (
    build_pair_master,
    master_table,
    read_master,
    refresh_pair_master,
)
from tabml.queries import ads_sql, pairs_sql
from tabml.queries.pairs import CATALOG_TABLES
from tabml.sources.sharded import ShardedTable
from tabml.sources.tables import save_table, table_path
from tests.helpers import (
    assert_same_rows,
    read_single_part_file,
    list_part_files,
    rows_of,
    run_sql,
    write_text,
)
from tests.odd_tables import AD_HEADER

# Synthetic export. The third record is intentionally malformed.
EXPORT_LINES = [
    AD_HEADER,
    '1,9,Lamp,"first line,',
    "",
    'said ""new""",,"{""a"":""b""}",10,5,,1.5,2',
    "2,9,Desk,plain,,,null,5,7.0,,",
    "3,too,few",
    '1,9,Lamp again,"",,,12,5,,1.5,2',
]


def table_paths(data_dir, *names):
    return [table_path(data_dir, name) for name in names]


def test_clean_writes_next_to_input_and_quarantines_bad_records(spark, tmp_path):
    export_path = write_text(tmp_path / "ads.csv", EXPORT_LINES)
    for _ in range(2):
        clean_ad_export(spark, export_path)
    assert read_single_part_file(f"{export_path}.clean.csv") == [
        AD_HEADER,
        '1,9,Lamp,"first line,said new",,"{a:b}",10,5,,1.5,2',
        "2,9,Desk,plain,,,null,5,7.0,,",
        "1,9,Lamp again,,,,12,5,,1.5,2",
    ]
    rejected_df = spark.read.parquet(f"{export_path}.clean.csv/_rejected")
    assert rows_of(rejected_df.drop("file_name")) == [(5, "3,too,few", "bad_width")]


def test_clean_can_fail_on_first_bad_record(spark, tmp_path):
    write_text(tmp_path / "in" / "a.csv", EXPORT_LINES[:5])
    write_text(tmp_path / "in" / "b.csv", EXPORT_LINES)
    with pytest.raises(BadRecordError, match=r"b\.csv, line 6 .*bad_width"):
        clean_ad_export(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), fail_on_bad_record=True
        )
    with pytest.raises(BadRecordError, match=r"a\.csv, line 2 .*too_long"):
        clean_ad_export(
            spark,
            str(tmp_path / "in"),
            str(tmp_path / "out"),
            max_lines=1,
            fail_on_bad_record=True,
        )
    assert not (tmp_path / "out").exists()


def test_import_is_lossless(spark, tmp_path):
    ads_df = import_ad_export(
        spark, write_text(tmp_path / "ads.csv", EXPORT_LINES), str(tmp_path / "out")
    )
    expected_first_row = (
        1,
        1,
        9,
        "Lamp",
        'first line,\n\nsaid "new"',
        None,
        '{"a":"b"}',
        "10",
        5,
        None,
        "1.5",
        "2",
    )
    assert rows_of(ads_df)[0] == expected_first_row and ads_df.count() == 3
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/out/_rejected").select("status")
    ) == [("bad_width",)]


def test_builds_master_from_cleaned_export(spark, tmp_path):
    clean_ad_export(
        spark, write_text(tmp_path / "ads.csv", EXPORT_LINES[:6]), lines_per_part=2
    )
    pair_lines = [
        "itemID_1,itemID_2,isDuplicate,generationMethod",
        "1,2,0,1",
        "2,3,1,1",
    ]
    inputs = (
        write_text(tmp_path / "pairs.csv", pair_lines),
        f"{tmp_path}/ads.csv.clean.csv",
        write_text(tmp_path / "category.csv", ["categoryID,parentCategoryID", "9,90"]),
        write_text(tmp_path / "location.csv", ["locationID,regionID", "5,50"]),
    )
    write_text(tmp_path / "master" / "part-earlier.csv", ["stale"])
    build_pair_master(
        spark, *inputs, str(tmp_path / "master"), max_files=1, multi_line=False
    )
    (row,) = read_master(spark, str(tmp_path / "master")).collect()
    assert (row.title_1, row.price_2, row.region_id_2, row.parent_category_id_1) == (
        "Lamp",
        "null",
        50,
        90,
    )
    header, _ = read_single_part_file(tmp_path / "master")
    assert len(header.split(",")) == 30


@pytest.mark.parametrize(
    ("pairs", "sql"),
    [("ad_pairs", "PAIR_MASTER"), ("ad_candidates", "CANDIDATE_MASTER")],
)
def test_written_master_matches_reference_sql(
    spark, odd_dir, tmp_path, as_if_large, pairs, sql
):
    build_pair_master(
        spark, *table_paths(odd_dir, pairs, *CATALOG_TABLES), str(tmp_path)
    )
    assert_same_rows(
        read_master(spark, str(tmp_path)), run_sql(getattr(pairs_sql, sql), odd_dir)
    )


def crash_before_and_after_commit(monkeypatch, job):
    """Run a job twice, simulating a crash first just before its commit and then just after it."""
    original_switch = ShardedTable._switch
    for should_commit in (False, True):

        def switch_with_crash(table, state, layers, note):
            if should_commit or not note:
                original_switch(table, state, layers, note)
            if note:
                raise KeyboardInterrupt

        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(ShardedTable, "_switch", switch_with_crash)
            job()


def test_upsert_recovers_from_crash_and_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch
):
    export_path, info_path = table_paths(odd_dir, "ad_export_lines", "ad_info")
    upsert = partial(upsert_ads, spark, export_path, str(tmp_path), info_path)
    expected = run_sql(ads_sql.MERGED_ADS, odd_dir)
    crash_before_and_after_commit(monkeypatch, upsert)
    assert_same_rows(upsert(), expected)
    assert upsert().filter("origin = 'added'").isEmpty()
    assert_same_rows(
        ad_table(spark, str(tmp_path)).read(), expected.drop_columns("origin")
    )


def test_upsert_preserves_rejected_records_from_earlier_exports(spark, tmp_path):
    for bad_record in ("1,too,few", "2,too,few", "2,too,few"):
        upsert_ads(
            spark,
            write_text(tmp_path / "ads.csv", [AD_HEADER, bad_record]),
            f"{tmp_path}/table",
        )
    rejected_df = spark.read.parquet(f"{tmp_path}/table/_rejected")
    assert rows_of(rejected_df.select("record")) == [("1,too,few",), ("2,too,few",)]


def test_resumed_refresh_returns_same_changes(spark, odd_dir, tmp_path, monkeypatch):
    export_path, *inputs = table_paths(
        odd_dir, "ad_export_lines", "ad_pairs", *CATALOG_TABLES
    )
    refresh = partial(refresh_pair_master, spark, export_path, str(tmp_path), *inputs)
    crash_before_and_after_commit(monkeypatch, refresh)
    assert_same_rows(refresh(), run_sql(pairs_sql.CHANGED_PAIRS, odd_dir))


def test_incremental_refresh_matches_full_rebuild(spark, odd_dir, tmp_path):
    export_path, pairs_path, info_path, *lookup_paths = table_paths(
        odd_dir, "ad_export_lines", "ad_pairs", *CATALOG_TABLES
    )
    later_export_path = write_text(
        tmp_path / "later.csv", [AD_HEADER, "0,10,Edited later,,,,1,10,,1,1"]
    )
    master_path = str(tmp_path / "master")
    for i, batch_path in enumerate([export_path, later_export_path]):
        assert refresh_pair_master(
            spark, batch_path, master_path, pairs_path, info_path, *lookup_paths
        ).count()
        merged_path = f"{tmp_path}/merged{i}.parquet"
        save_table(
            upsert_ads(spark, batch_path, str(tmp_path / "ads"), info_path).drop(
                "origin"
            ),
            merged_path,
        )
        rebuilt_path = f"{tmp_path}/rebuilt{i}.parquet"
        build_pair_master(spark, pairs_path, merged_path, *lookup_paths, rebuilt_path)
        assert_same_rows(
            master_table(spark, master_path).read(), read_master(spark, rebuilt_path)
        )

    files_before = master_table(spark, master_path).read().inputFiles()
    assert refresh_pair_master(
        spark, later_export_path, master_path, pairs_path, info_path, *lookup_paths
    ).isEmpty()
    assert master_table(spark, master_path).read().inputFiles() == files_before


def test_restart_skips_completed_stages_and_reruns_the_rest(
    spark, medium_dir, tmp_path
):
    inputs = table_paths(medium_dir, "ad_export_lines", "ad_pairs", *CATALOG_TABLES)
    stage_dirs = {
        stage: tmp_path / name for stage, name in export_to_model.OUTPUT_DIRS.items()
    }
    summary = export_to_model.export_to_model(spark, *inputs, str(tmp_path)).collect()
    clean, ads, master, model = summary
    assert clean == ("clean", run_sql(ads_sql.VALID_RECORDS, medium_dir).num_rows, None)
    assert ads.row_count > run_sql("FROM ad_info", medium_dir).num_rows
    assert model.row_count == master.row_count and model.test_area >= 0.65

    files_before = {stage: list_part_files(path) for stage, path in stage_dirs.items()}
    (stage_dirs["master"] / export_to_model.COMPLETION_MARKER).unlink()
    files_before["master"][0].write_text("half written")
    assert (
        export_to_model.export_to_model(spark, *inputs, str(tmp_path)).collect()
        == summary
    )
    assert [
        stage
        for stage, path in stage_dirs.items()
        if list_part_files(path) != files_before[stage]
    ] == ["master", "model"]


@pytest.mark.parametrize(
    ("pairs", "sql"),
    [("ad_pairs", "PAIR_MASTER"), ("ad_candidates", "CANDIDATE_MASTER")],
)
def test_gzip_master_matches_reference_sql(spark, odd_dir, tmp_path, pairs, sql):
    build_pair_master(
        spark, *table_paths(odd_dir, pairs, *CATALOG_TABLES), str(tmp_path), gzip=True
    )
    assert {path.name.split(".", 1)[1] for path in list_part_files(tmp_path)} == {
        "csv.gz"
    }
    assert_same_rows(
        read_master(spark, str(tmp_path)), run_sql(getattr(pairs_sql, sql), odd_dir)
    )
