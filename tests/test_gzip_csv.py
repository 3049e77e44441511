"""Tests that gzip CSV files are decompressed once and yield the same rows as plain files. All data is synthetic."""

import gzip

import pytest

from tabml.sources import csv_files
from tests.helpers import assert_same_rows, rows_of, write_text

# Intentional edge cases: a byte order mark, an invalid UTF-8 byte, blank lines, an empty file and no trailing newline.
FILES = {
    "a.csv": b'\xef\xbb\xbfid,text\n1,"two\nlines, ""quoted"""\n\n2,\n3,""\n'
    + b'4,"\xc3\xa9\n\n"\n' * 20,
    "b.csv": b"",
    "c d.csv": b"id,text\n5,bad \xff byte\n6,last",
    "e.csv": b"id,text\n",
}


def test_reads_gzip_files_without_line_counting_pass(spark, tmp_path, monkeypatch):
    for dir_name, suffix, encode in (
        ("plain", "", bytes),
        ("packed", ".gz", gzip.compress),
    ):
        (tmp_path / dir_name).mkdir()
        for name, content in FILES.items():
            (tmp_path / dir_name / f"{name}{suffix}").write_bytes(encode(content))
    expected_df = csv_files.read_csv(spark, f"{tmp_path}/plain", line_id_as="place")
    monkeypatch.setattr(csv_files, "number_lines", None)
    monkeypatch.setattr(csv_files, "_UNPACKED_AT_ONCE", 16)
    assert expected_df.count() == 25
    assert_same_rows(
        csv_files.read_csv(spark, f"{tmp_path}/packed", line_id_as="place"), expected_df
    )


@pytest.mark.parametrize("damaged", [b"3,4,5\n", b'3,"never closed\n4,5\n'])
def test_malformed_record_in_gzip_file_raises(spark, tmp_path, damaged):
    (tmp_path / "made-up.csv.gz").write_bytes(gzip.compress(b"a,b\n1,2\n" + damaged))
    with pytest.raises(
        Exception, match="made-up.csv.gz: malformed CSV record at line_id 2"
    ):
        csv_files.read_csv(spark, str(tmp_path))


def test_casts_columns_to_int_only_when_lossless(spark, tmp_path, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    path = write_text(
        tmp_path / "a.csv", ["a,b,c,d", "1,2,3,4", "-5,007,3000000000,0x1F", ",8,9,10"]
    )
    df = csv_files.read_csv(
        spark, path, multi_line=False, usual_type=lambda name: "int"
    )
    assert rows_of(df) == [
        (-5, "007", "3000000000", "0x1F"),
        (1, "2", "3", "4"),
        (None, "8", "9", "10"),
    ]
