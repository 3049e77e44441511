"""Tests that compare multi-line CSV record parsing with a sequential reference parser."""

import csv
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from tabml.operators.records import (
    BLOCKS_PER_SPAN,
    assemble_records,
    flatten_records,
    parse_record_fields,
)
from tabml.schemas import LINES, to_ddl
from tabml.sources.tables import create_local_dataframe
from tests.odd_tables import number_lines


def parse_records_sequentially(lines):
    """Return (line_id, record, closed) for every non-header record."""
    records = []
    for _, file_lines in groupby(
        sorted(lines, key=lambda row: (row[1], row[0])), key=lambda row: row[1]
    ):
        start_line_id, record_lines = None, []
        for line_id, _, line in list(file_lines)[1:]:
            start_line_id = line_id if not record_lines else start_line_id
            record_lines = [*record_lines, line]
            if "".join(record_lines).count('"') % 2 == 0:
                records.append((start_line_id, "\n".join(record_lines), True))
                record_lines = []
        if record_lines:
            records.append((start_line_id, "\n".join(record_lines), False))
    return sorted(records)


def create_lines_df(spark, lines):
    return create_local_dataframe(
        spark,
        [(line_id, "file", line) for line_id, line in enumerate(lines)],
        to_ddl(LINES),
    )


@pytest.mark.parametrize(
    ("ids_per_block", "blocks_per_span"),
    [
        (1, 1),
        (1, 9),
        (7, 3),
        *((block_size, BLOCKS_PER_SPAN) for block_size in (1, 7, 60, 1 << 14)),
    ],
)
def test_records_are_independent_of_block_and_span_sizes(
    spark, as_if_large, ids_per_block, blocks_per_span
):
    rng = random.Random(ids_per_block)
    sample_lines = ["a,b", "", "plain", "plain", '"', '""', 'x"y', '"a","b']
    lines = number_lines(
        {f"file {i}": rng.choices(sample_lines, k=150) for i in range(6)},
        rng,
        widest_gap=3,
    )
    records_df = assemble_records(
        create_local_dataframe(spark, lines, to_ddl(LINES)),
        ids_per_block,
        blocks_per_span=blocks_per_span,
    )
    actual = (
        records_df.filter("not is_header")
        .select("line_id", "record", "closed")
        .collect()
    )
    assert sorted(actual) == parse_records_sequentially(lines)
    assert records_df.filter("is_header").count() == 6


def test_multi_block_record_is_assembled_or_reported_as_oversized(spark):
    long_record = ['1,"opens', *(f"line {i}" for i in range(200)), 'end"']
    lines_df = create_lines_df(spark, ["id,t", *long_record, "2,x"])
    record_text = "\n".join(long_record)
    records_df = assemble_records(
        lines_df, ids_per_block=5, max_record_bytes=len(record_text)
    ).filter("not is_header")
    assert records_df.orderBy("line_id").select("record", "closed").collect() == [
        (record_text, True),
        ("2,x", True),
    ]
    with pytest.raises(ValueError, match="file: the record at line_id 1 "):
        assemble_records(
            lines_df, ids_per_block=5, max_record_bytes=len(record_text) - 1
        )


def test_flatten_records_validates_each_record(spark):
    cases = {
        '1,"a\n\nb",5': ('1,"ab",5', "ok"),
        '2,"say ""hi"", ok",7': ('2,"say hi, ok",7', "ok"),
        '3,"",9': ("3,,9", "ok"),
        "4,x,": ("4,x,", "ok"),
        '4,"\n",': ('4,"",', "ok"),
        "5,y": ("5,y", "bad_width"),
        "6,z,1,2": ("6,z,1,2", "bad_width"),
        '7,a"b"c,1': ('7,a"b"c,1', "bad_quote"),
        '7,"a" ,1,2': ('7,"a" ,1,2', "bad_quote"),
        '8,"a\n""\nb\nc",1': ('8,"abc",1', "ok"),
        '9,"a\nb\nc\nd"x': ('9,"abcd"x', "too_long"),
        '10,"a\nb\nc\nd': ('10,"abcd', "unclosed"),
    }
    records_df = assemble_records(
        create_lines_df(
            spark, "\n".join(['id,"t, or title",p', "", '""', *cases]).split("\n")
        )
    )
    actual = (
        flatten_records(records_df, max_lines=3)
        .orderBy("line_id")
        .select("record", "status")
        .collect()
    )
    assert actual == list(cases.values())
    with_quotes_df = (
        flatten_records(records_df, joiner=" ", keep_quotes=True)
        .orderBy("line_id")
        .select("record", "status")
    )
    assert with_quotes_df.take(3) == [
        ('""', "bad_width"),
        ('1,"a b",5', "ok"),
        ('2,"say ""hi"", ok",7', "ok"),
    ]


def test_parsed_fields_match_csv_module(spark):
    valid = [
        'a,"b,c","d""e",,""',
        '"line\nbreak", padded ,\\',
        "",
        '"' + 'long "" field ' * 20_000 + '"',
    ]
    malformed = ['a"b', '"a"b', ' "a"', '"open']
    df = create_local_dataframe(
        spark, [(record,) for record in valid + malformed], "record string"
    )
    csv.field_size_limit(1 << 20)
    expected = [
        [field or None for field in next(csv.reader([record])) or [""]]
        for record in valid
    ]
    assert [
        row[0] for row in df.select(parse_record_fields(col("record"))).collect()
    ] == expected + [None] * len(malformed)
