"""Tests for reading and writing tables, lines, reports and checkpoints."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import rand, spark_partition_id

from tabml.schemas import LINES, PAIRS, to_ddl
from tabml.sources import inputs, reports, scratch
from tabml.sources.csv_files import read_csv
from tabml.sources.inference import read_csv_inferred
from tabml.sources.inputs import InputSpec, load_table, read_input, read_related_inputs
from tabml.sources.lines import get_first_line, read_lines, write_lines
from tabml.sources.tables import read_table, save_table, create_local_dataframe
from tests.helpers import (
    assert_same_rows,
    read_single_part_file,
    list_part_files,
    rows_of,
    write_text,
)
from tests.odd_tables import make_edge_case_text


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet", "orc"])
def test_edge_case_text_round_trips(spark, tmp_path, file_format):
    rng = random.Random(1)
    rows = [
        (make_edge_case_text(rng, 5), number, make_edge_case_text(rng, 5))
        for number in range(10_000)
    ]
    df = create_local_dataframe(spark, rows, "first string, number bigint, last string")
    save_table(df, str(tmp_path), file_format)
    assert_same_rows(load_table(spark, str(tmp_path), file_format, df.schema), df)


@pytest.mark.parametrize(("max_files", "files"), [(3, 3), (128, 10), (0, 10), (-1, 10)])
def test_save_table_limits_file_count_and_overwrites_output(
    spark, tmp_path, max_files, files
):
    save_table(spark.range(1000, 1005), str(tmp_path))
    save_table(spark.range(100, numPartitions=10), str(tmp_path), max_files=max_files)
    assert len(list_part_files(tmp_path)) == files
    assert_same_rows(load_table(spark, str(tmp_path)), spark.range(100))


def test_max_files_does_not_reduce_upstream_join_parallelism(
    spark, tmp_path, as_if_large
):
    joined_df = (
        spark.range(1000).selectExpr("id % 500 as id").join(spark.range(500), "id")
    )
    save_table(
        joined_df.withColumn("task", spark_partition_id()), str(tmp_path), max_files=2
    )
    assert len(list_part_files(tmp_path)) == 2
    for path in list_part_files(tmp_path):
        assert spark.read.parquet(str(path)).select("task").distinct().count() == 8


def test_options_are_passed_to_writer_and_reader(spark, tmp_path):
    df = create_local_dataframe(spark, [(1, "a;b")], "id bigint, text string")
    save_table(df, str(tmp_path), "csv", sep=";")
    assert read_single_part_file(tmp_path) == ["id;text", '1;"a;b"']
    assert_same_rows(load_table(spark, str(tmp_path), "csv", df.schema, sep=";"), df)


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize("line_end", ["", "\r"])
def test_read_input_accepts_camel_case_headers(spark, tmp_path, line_end, multi_line):
    lines = [
        "itemID_1,itemID_2,isDuplicate,generationMethod",
        "1,5000000000,1,3",
        "2,3,0,null",
    ]
    path = write_text(tmp_path / "pairs.csv", [line + line_end for line in lines])
    pairs_df = read_input(spark, path, PAIRS, multi_line)
    assert dict(pairs_df.dtypes) == PAIRS
    assert rows_of(pairs_df) == [(1, 5000000000, 1, 3), (2, 3, 0, None)]


def test_large_multi_line_csv_is_read_correctly_in_parallel(
    spark, tmp_path, configure, as_if_large
):
    rng = random.Random(2)
    rows = [
        (make_edge_case_text(rng), number, make_edge_case_text(rng))
        for number in range(40_000)
    ]
    df = create_local_dataframe(spark, rows, "first string, number bigint, last string")
    save_table(df, str(tmp_path), "csv", max_files=1)
    configure("spark.sql.files.maxPartitionBytes", 100_000)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    actual_df = read_input(spark, str(tmp_path), {"number": "bigint"})
    assert len(actual_df.inputFiles()) > 2
    assert_same_rows(actual_df, df)


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize("separator", [",", "|", "\t", "^", "§"])
def test_read_csv_preserves_separators_quotes_and_special_characters(
    spark, tmp_path, multi_line, separator
):
    lines = ["a,b,c", '"x,y","""",', '"",\ufeff é\rz,","', "", '\0,"a""b,""c",\\']
    path = write_text(
        tmp_path / "a.csv", [line.replace(",", separator) for line in lines]
    )
    expected = [
        (f"x{separator}y", '"', None),
        ("", "\ufeff é\rz", separator),
        ("\0", f'a"b{separator}"c', "\\"),
    ]
    df = read_csv(spark, path, multi_line, separator, line_id_as="place")
    assert df.orderBy("place").drop("place").collect() == expected


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize("damaged", ["3", "3,4,5", '3,disk 5" wide', '3,"a"b', '"3,4"'])
def test_malformed_csv_record_raises(spark, tmp_path, multi_line, damaged):
    with pytest.raises(
        Exception, match="made-up.csv: malformed CSV record at line_id 2"
    ):
        read_input(
            spark,
            write_text(tmp_path / "made-up.csv", ["a,b", "1,2", damaged]),
            {},
            multi_line,
        )


@pytest.mark.parametrize("multi_line", [True, False])
def test_mismatched_column_order_across_files_raises(spark, tmp_path, multi_line):
    write_text(tmp_path / "a.csv", ["item_id_1,item_id_2", "1,2"])
    write_text(tmp_path / "b.csv", ["item_id_2,item_id_1", "1,2"])
    with pytest.raises(
        Exception, match="headers of (a.csv and b.csv|b.csv and a.csv) differ"
    ):
        read_input(spark, str(tmp_path), PAIRS, multi_line)


def test_type_mismatch_error_reports_column_and_value(spark, tmp_path):
    path = write_text(tmp_path / "pairs.csv", ["item_id_1,item_id_2", "1.0,x7"])
    with pytest.raises(ValueError, match="column item_id_2 holds 'x7'"):
        read_input(spark, path, PAIRS, multi_line=False)


def test_join_key_types_widen_across_related_inputs(spark, tmp_path):
    pairs = [
        "item_id_1,item_id_2,is_duplicate,generation_method",
        "007,x7,1.0,1.5",
        "null,7,0,2",
    ]
    ads_spec = InputSpec(
        write_text(tmp_path / "ads.csv", ["item_id", "007"]),
        {"item_id": "bigint"},
        multi_line=False,
    )
    dfs = read_related_inputs(
        spark,
        InputSpec(write_text(tmp_path / "pairs.csv", pairs), PAIRS, multi_line=False),
        ads_spec,
    )
    assert list(map(rows_of, dfs)) == [
        [("007", "x7", 1, 1.5), (None, "7", 0, 2.0)],
        [("007",)],
    ]


def test_types_are_inferred_from_every_row(spark, tmp_path):
    typical = ["1,1,1,1,1,,1"] * 3000
    edge_cases = [
        "-2147483648,2147483648,9223372036854775808,1.5E3, 1,null,NaN",
        'null,"",,null,,"",',
    ]
    path = write_text(
        tmp_path / "table.csv",
        ["small,large,huge,real,padded,no.values,word", *typical, *edge_cases],
    )
    inferred = read_csv_inferred(spark, path, partitions=1)
    expected_types = ["int", "bigint", "double", "double", "string", "string", "string"]
    assert [dtype for _, dtype in inferred.table.dtypes] == expected_types
    assert (-(2**31), 2**31, 2.0**63, 1500.0, " 1", None, "NaN") in rows_of(
        inferred.table
    )
    assert (None,) * 7 in rows_of(inferred.table)
    assert ("no.values", 5, 3002, 0, "string") in rows_of(inferred.profile)


def test_line_ids_follow_file_order_across_input_splits(
    spark, tmp_path, configure, as_if_large
):
    files = {
        "b.csv": [f"b {number}" for number in range(3000)],
        "a.csv": ["header", "", "é"],
        "s + t/a.csv": ["z"],
    }
    for name, lines in files.items():
        write_text(tmp_path / name, lines)
    configure("spark.sql.files.maxPartitionBytes", 3000)
    lines = read_lines(spark, str(tmp_path))
    actual = lines.orderBy("line_id").collect()
    assert [row.line_id for row in actual] == list(range(3004))
    assert [row[1:] for row in actual] == [
        (name, line) for name in sorted(files) for line in files[name]
    ]
    assert get_first_line(lines) == "header"
    assert get_first_line(lines.limit(0)) is None


def test_read_lines_does_not_materialize_or_shuffle(
    spark, tmp_path, as_if_large, capsys
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    read_lines(spark, write_text(tmp_path / "a.csv", ["a", "b"])).explain()
    assert (
        "Exchange hashpartitioning" not in capsys.readouterr().out
        and set(checkpoint_dir.iterdir()) == paths_before
    )


def test_write_lines_partitions_by_source_file_and_round_trips(spark, tmp_path):
    files = {
        "ads.csv": ["H1", *map(str, range(17))],
        "ads.csv.1": ["H2", "x", "y"],
        "in/a=b%": ["H3"],
    }
    rows = [
        (line_id, *row)
        for line_id, row in enumerate(
            (name, line) for name in files for line in files[name]
        )
    ]
    df = create_local_dataframe(spark, rows, to_ddl(LINES)).repartition(4)
    write_lines(
        df.filter("line like 'H%'"),
        df.filter("line not like 'H%'"),
        str(tmp_path),
        lines_per_part=10,
    )
    parts = [
        path.read_text().splitlines()
        for path in list_part_files(tmp_path / "file_name=ads.csv")
    ]
    assert parts == [files["ads.csv"][:10], files["ads.csv"][10:]]
    assert read_single_part_file(tmp_path / "file_name=ads.csv.1") == files["ads.csv.1"]
    assert sorted(read_lines(spark, str(tmp_path)).collect()) == rows


def test_edge_case_file_names_get_distinct_partition_dirs_inside_output(
    spark, tmp_path
):
    names = ["", "../up", "дом.csv", "сад.csv", "nul\x00", "/" * 500, "x" + "/" * 500]
    headers_df = create_local_dataframe(
        spark, [(i, name, str(i)) for i, name in enumerate(names)], to_ddl(LINES)
    )
    write_lines(headers_df, headers_df.limit(0), str(tmp_path))
    assert sorted(
        read_single_part_file(folder) for folder in tmp_path.glob("file_name=*")
    ) == [[digit] for digit in "0123456"]


def test_text_report_preserves_line_order(spark, tmp_path):
    reports.write_text_report(spark, ["b : 2", "", "a : 1"], str(tmp_path))
    assert read_single_part_file(tmp_path) == ["b : 2", "", "a : 1"]


def test_single_csv_writes_vectors_as_lists(spark, tmp_path):
    rows = [("b", Vectors.sparse(2, {1: 3.0})), ("a", Vectors.dense(1, 2.5))]
    reports.save_csv(
        spark.createDataFrame(rows, ["label", "features"]),
        str(tmp_path),
        order_by="label",
    )
    assert read_single_part_file(tmp_path) == [
        "label,features",
        'a,"[1.0,2.5]"',
        'b,"[0.0,3.0]"',
    ]


@pytest.mark.parametrize(("one_file", "files"), [(True, 1), (False, 3)])
def test_one_file_flag_controls_output_file_count(spark, tmp_path, one_file, files):
    reports.save_csv(
        spark.range(100, numPartitions=3), f"{tmp_path}/ids", one_file=one_file
    )
    assert len(list_part_files(tmp_path / "ids")) == files
    assert_same_rows(
        load_table(spark, f"{tmp_path}/ids", "csv", "id bigint"), spark.range(100)
    )

    fields_df = spark.range(3, numPartitions=3).selectExpr("array('x', 'a,b', '')")
    reports.save_fields(fields_df, ["Id", "id", ""], f"{tmp_path}/fields", one_file)
    written = [
        path.read_text().splitlines() for path in list_part_files(tmp_path / "fields")
    ]
    assert written == [["Id,id,", *['x,"a,b",'] * (3 // files)]] * files


@pytest.mark.parametrize("save", [reports.save_tsv, reports.save_parquet])
def test_tsv_and_parquet_writers_raise_if_output_exists(spark, tmp_path, save):
    save(spark.range(20, numPartitions=4), str(tmp_path / "out"))
    assert len(list_part_files(tmp_path)) == 1
    with pytest.raises(AnalysisException, match="already exists"):
        save(spark.range(1), str(tmp_path / "out"))


def test_output_folder_defaults_to_sibling_of_input():
    assert (
        reports.resolve_output_folder("/data/master/", None)
        .removeprefix("/data/master.out.")
        .isdigit()
    )
    assert reports.resolve_output_folder("/data/master", "  ") == ""


@pytest.mark.parametrize(
    ("file_format", "suffix"),
    [("parquet", ".parquet"), ("json", ".json"), ("odd", ".parquet")],
)
def test_each_checkpoint_writes_to_new_folder(
    spark, odd_dir, tmp_path, file_format, suffix
):
    df = read_table(spark, odd_dir, "incident_reports")
    first_df, second_df = (
        scratch.checkpoint_table(df, str(tmp_path), file_format) for _ in range(2)
    )
    assert [path.name[:4] for path in tmp_path.iterdir()] == ["dfCp", "dfCp"]
    assert all(
        str(tmp_path) in name and name.endswith(suffix)
        for name in first_df.inputFiles()
    )
    assert not set(first_df.inputFiles()) & set(second_df.inputFiles())
    assert_same_rows(first_df, df)


def test_materialized_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_storage_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    outer_df = scratch.materialize(spark.range(3).withColumn("drawn", rand()))
    with scratch.scratch_scope():
        scoped_dir = get_storage_dir(scratch.materialize(outer_df))
        assert scoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scoped_dir.exists()
    assert get_storage_dir(outer_df).exists()

    temp_dfs = []
    result_df = scratch.materialize_with_cleanup(
        lambda: temp_dfs.append(scratch.materialize(outer_df)) or temp_dfs[0]
    )
    assert result_df.count() == 3 and not get_storage_dir(temp_dfs[0]).exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_key_types_widen_in_one_pass_without_inferring_numbers_as_strings(
    spark, monkeypatch
):
    numbers = ["7", " 7\t", "+7", "-7.00", "7.0\n", "\x007\x7f", "", "null", None]
    rows = [(number, "5000000000", "1.5", "A7", "7-7") for number in numbers]
    df = create_local_dataframe(
        spark, rows, "a string, b string, c string, d string, e string"
    )
    agg_calls, original_agg = [], type(df).agg
    monkeypatch.setattr(
        type(df), "agg", lambda *args: agg_calls.append(1) or original_agg(*args)
    )
    actual = inputs._infer_narrowest_types(
        df, dict.fromkeys("abcde", "int"), "keys.csv", may_widen=True
    )
    assert actual == {
        "a": "int",
        "b": "bigint",
        "c": "double",
        "d": "string",
        "e": "string",
    }
    assert len(agg_calls) == 2


def test_max_files_equal_to_core_count_avoids_shuffle(spark, tmp_path, configure):
    cores = spark.sparkContext.defaultParallelism
    configure("spark.sql.shuffle.partitions", 2 * cores)
    save_table(
        spark.range(100 * cores, numPartitions=2 * cores),
        str(tmp_path),
        "csv",
        max_files=cores,
    )
    written = [
        int(line)
        for path in list_part_files(tmp_path)
        for line in path.read_text().splitlines()[1:]
    ]
    assert len(list_part_files(tmp_path)) == cores and written == list(
        range(100 * cores)
    )


@pytest.mark.parametrize("save", [reports.save_csv, reports.save_parquet])
def test_single_file_output_is_staged_in_parallel_as_compressed_parquet(
    spark, tmp_path, monkeypatch, save
):
    staged_files = []

    def save_table_spy(df, *args, **kwargs):
        staged_files.extend(df.inputFiles())
        save_table(df, *args, **kwargs)

    monkeypatch.setattr(reports, "save_table", save_table_spy)
    save(spark.range(1000, numPartitions=4), f"{tmp_path}/out")
    assert len(staged_files) == 4 and all(
        name.endswith(".zstd.parquet") for name in staged_files
    )
    assert len(list_part_files(tmp_path)) == 1
