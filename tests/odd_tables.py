"""Small edge-case tables. All data, including the malformed records, is synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tabml.functions.dates import WEEKDAYS
from tabml.plans.incidents import DEFAULT_HEADER
from tabml.schemas import TABLES, Schema

AD_HEADER = "itemID,categoryID,title,description,images_array,attrsJSON,price,locationID,metroID,lat,lon"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
TEXT_FRAGMENTS = [
    "Red",
    "red",
    "ÉTÉ",
    "дом",
    "42",
    "٣",
    "²",
    "_",
    "😀",
    "￮",
    "null",
    "#",
    "'",
    "\\",
    '"',
    ",",
    "\x00",
]
TEXT_FRAGMENTS += [" ", " ", " ", "\t", "\n", "\r", "\r\n", "﻿", " "]
_VALID_NUMBERS = [
    "100",
    "100.0",
    "250.5",
    "007",
    "0",
    "-0",
    "-3.5",
    "1" + "0" * 30,
    None,
    "null",
]
_INVALID_NUMBERS = [
    "",
    " 5",
    "5\n",
    "+5",
    "5.",
    ".5",
    "1e3",
    "NaN",
    "NULL",
    "1d",
    "٣",
    "1 200,50",
]
_ATTRIBUTES = [
    None,
    "{}",
    ' { "a" : "1" , "b":"2" }\n',
    '{"b":"2","a":"9"}',
    '{"a":"9","a":"1"}',
    '{"\\u0061":"1","":""}',
    '{"a:":"1","a":":1"}',
    '{"a":1}',
    '{"a":null}',
    '{"a":{"b":"2"}}',
    "{'a':'1'}",
    '{"a":"1"} trailing',
    '{"a":"1",}',
    '[{"a":"1"}]',
    '{"a":"line\nbreak"}',
    '{"a":"cut',
    json.dumps({f"key {number}": 'long "value" ' * 50 for number in range(300)}),
]
_INVALID_DATES = [
    "2024-02-30 10:00:00",
    "2023-02-29 10:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 10:00:60",
]
_INVALID_DATES += [
    "2024-1-1 10:00:00",
    " 2024-01-01 10:00:00",
    "2024-01-01T10:00:00",
    "0000-01-01 10:00:00",
    "",
]
# A leap day, a time in a daylight saving gap, and a date in the Julian-Gregorian cutover gap.
_EDGE_CASE_DATES = ["2024-02-29 23:59:59", "2024-03-10 02:30:00", "1582-10-10 00:00:00"]


def write_rows(rows: list[tuple], schema: Schema, path: Path) -> str:
    """Write rows as one Parquet file."""
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in schema.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema, row)) for row in rows], arrow_schema),
        path,
    )
    return str(path)


def number_lines(
    files: dict[str, list[str]], rng: random.Random, widest_gap: int = 9000
) -> list[tuple]:
    """Return shuffled line rows with IDs that interleave across files, start below zero and have gaps."""
    file_order = [name for name, lines in files.items() for _ in lines]
    rng.shuffle(file_order)
    line_iterators = {name: iter(lines) for name, lines in files.items()}
    rows, line_id = [], -3 * widest_gap
    for name in file_order:
        line_id += rng.randint(1, widest_gap)
        rows.append((line_id, name, next(line_iterators[name])))
    rng.shuffle(rows)
    return rows


def make_edge_case_text(rng: random.Random, max_fragments: int = 8) -> str | None:
    return (
        None
        if rng.random() < 0.1
        else "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, max_fragments)))
    )


def _random_number(rng: random.Random) -> str | None:
    return rng.choice(_INVALID_NUMBERS if rng.random() < 0.07 else _VALID_NUMBERS)


def _random_date(rng: random.Random) -> str:
    typical_date = str(datetime(2024, 1, 29) + timedelta(hours=rng.randrange(120)))
    return rng.choices(
        [typical_date, rng.choice(_EDGE_CASE_DATES), rng.choice(_INVALID_DATES)],
        [8, 1, 1],
    )[0]


def _random_ad(rng: random.Random, item_id: int) -> tuple:
    return (
        item_id,
        rng.choices([9, 10, -1, 77, None], [6, 6, 6, 1, 1])[0],
        make_edge_case_text(rng),
        make_edge_case_text(rng, 40),
        rng.choice([None, "", " , ", "1, 2", "2,2 , 3", "02,\t3", "1,,4"]),
        rng.choice(_ATTRIBUTES),
        _random_number(rng),
        rng.choices([9, 10, 100, 2**62, 77, None], [5, 5, 5, 5, 1, 1])[0],
        rng.choice([None, 3.0, 1e7, 0.1, -0.0]),
        _random_number(rng),
        _random_number(rng),
    )


def _quote_csv_field(value: object) -> str:
    text = "" if value is None else str(value).replace("\r", "")
    return '"' + text.replace('"', '""') + '"' if set(text) & set('",\n') else text


def make_export_files(rng: random.Random, ads: list[tuple]) -> dict[str, list[str]]:
    """Generate export files with updated, unchanged, new and malformed ads."""

    def make_record() -> str:
        fields = [
            _quote_csv_field(value)
            for value in rng.choice(
                [rng.choice(ads), _random_ad(rng, rng.randrange(50, 100))]
            )
        ]
        malformed = [
            fields[:-1],
            [*fields, ""],
            ["x", *fields[1:]],
            ["9" * 20, *fields[1:]],
            [],
            ['""'],
        ]
        malformed += [
            [fields[0], 'a"b"', *fields[2:]],
            [f'"{fields[0]}"', "1.5", '""', *fields[3:]],
        ]
        return ",".join(rng.choice(malformed) if rng.random() < 0.3 else fields)

    def make_lines(num_records: int) -> list[str]:
        return "\n".join(make_record() for _ in range(num_records)).split("\n")

    at_limit, over_limit = (
        ['60,9,t,"start', *["middle", ""] * repeats, 'end",,,1,9,,1,1']
        for repeats in (998, 999)
    )
    return {
        "big.csv": [AD_HEADER, *make_lines(25), *at_limit, *over_limit, *make_lines(5)],
        "stray quote.csv": [
            AD_HEADER,
            *make_lines(4),
            '61,9,17" screen,d,,,1,9,,1,1',
            *make_lines(6),
        ],
        "cut/off.csv": [AD_HEADER, *make_lines(3), '62,9,t,"never', "closed"],
        "only_header.csv": [AD_HEADER],
    }


def make_incident_files(rng: random.Random) -> dict[str, list[str]]:
    def make_line() -> str:
        fields = [
            _random_date(rng),
            rng.choice(["THEFT", "THEFT", "theft", '"FIRE, SMALL"', "", "😀", "￮"]),
            rng.choice(
                [
                    "plain",
                    '"a ""b, c"" d"',
                    '"on Monday, late"',
                    '"Sun""day"',
                    "__DOW__",
                    "",
                    'un"paired',
                ]
            ),
            rng.choice([*WEEKDAYS, "sunday", " Saturday", ""]),
            rng.choice(["9", "10", "NORTH", "north ", ""]),
            rng.choice(["OPEN", '"HELD, FINED"']),
            "1 MAIN WAY",
            *(
                rng.choice(
                    ["-41.25", "28", "-0", "0.0", "12.5", "1e3", "east", ""][
                        : rng.choice([5, 8])
                    ]
                )
                for _ in "xy"
            ),
        ]
        text = ",".join(fields)
        return rng.choices(
            [text, text + ",,", text + ",x", text[:30], "", ",,,", DEFAULT_HEADER],
            [30, *[1] * 6],
        )[0]

    line_counts = {"b.csv": 250, "a.csv": 100, "é.csv": 50, "10.csv": 0}
    return {
        name: [DEFAULT_HEADER, *(make_line() for _ in range(count))]
        for name, count in line_counts.items()
    }


def make_report_rows(rng: random.Random) -> list[tuple]:
    """Generate reports with multiple versions per incident, duplicates and skew (one report is a third of the rows)."""
    reports = []
    for version in range(200):
        filed_at = datetime(2024, 1, 30) + timedelta(
            hours=version, microseconds=rng.choice([0, 1])
        )
        reports.append(
            (
                rng.randrange(-3, 60) * 150_000,
                filed_at if version else datetime(2024, 3, 10, 2, 30, 0, 123456),
                rng.choices([_random_date(rng), None], [15, 1])[0],
                rng.choice(
                    [None, "", "THEFT", "THEFT", "theft", "FIRE, SMALL", "😀", "￮"]
                ),
                make_edge_case_text(rng),
                rng.choice([*WEEKDAYS, "sunday", None]),
                rng.choice(["NORTH", "9", "10", "UNSEEN", "", None]),
                None,
                rng.choice([None, "", "1 MAIN WAY", make_edge_case_text(rng, 1)]),
                rng.choice(
                    [
                        -41.25,
                        28.0,
                        -0.0,
                        0.1 + 0.2,
                        5e-324,
                        None,
                        float("nan"),
                        float("inf"),
                    ]
                ),
                rng.choice([28.0, 12.5, 1e308, None]),
            )
        )
    rows = reports + rng.choices(reports, k=40) + [reports[7]] * 120
    rng.shuffle(rows)
    return rows


def make_digit_line(
    rng: random.Random, label: int | None, num_pixels: int = 784, digit: int = 0
) -> str:
    """Generate the CSV line of a noisy image with high intensity at every tenth pixel, offset by the digit."""
    digit = digit if label is None else label
    values = [
        rng.randint(100, 255) if i % 10 == digit else rng.randrange(i % 150 + 1)
        for i in range(num_pixels)
    ]
    return ",".join(map(str, values if label is None else [label, *values]))


def _make_digit_file(rng: random.Random, labelled: bool, num_images: int) -> list[str]:
    header = ",".join(["label"] * labelled + [f"pixel{i}" for i in range(784)])
    lines = [
        make_digit_line(
            rng, rng.randrange(9) if labelled else None, digit=rng.randrange(9)
        )
        for _ in range(num_images)
    ]
    suffix = lines[0].split(",", 2)[2]
    prefixes = [
        "7.0,12.0",
        "-0,-0.0",
        "3,-5",
        "3,007",
        "3,0." + "3" * 1200,
        "10,0",
        "2.5,0",
        "-1,0",
    ]
    prefixes += ["3,", "3,?", "3, 1", "3,1e2", "3,1.", "3", "3,0,0", "Label,0"]
    return [
        header,
        *lines,
        header,
        "",
        ",,",
        lines[0],
        lines[1] + ",,",
        *(f"{prefix},{suffix}" for prefix in prefixes),
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write all ten edge-case tables to a directory as Parquet files."""
    rng = random.Random(seed)
    ids = [-(2**63), 2**63 - 1, *range(-3, 75)]
    ads = [_random_ad(rng, item_id) for item_id in ids]
    ads[5] = (0, 9, "Red", "word " * 5000 + "end", "1", "{}", "100", 9, None, "1", "1")

    def make_pair() -> tuple[int, int]:
        return rng.choice([0, rng.choice(ids), rng.choice(ids)]), rng.choice(
            [*ids, 80, 81, 999]
        )

    pairs = [
        (*make_pair(), int(rng.random() < 0.15), rng.choice([1, 2, None]))
        for _ in range(400)
    ]
    pairs += [
        (0, 0, 1, 1),
        (0, 0, 0, 1),
        (500, 500, 1, None),
        *[(0, 3, 0, 2)] * 150,
        (3, 0, 1, 2),
    ]
    tables = {
        "ad_info": ads,
        "ad_categories": [(9, 10), (10, 9), (-1, 9), (5, 5)],
        "ad_locations": [(9, 1), (10, 1), (100, 2), (2**62, -2)],
        "ad_pairs": pairs,
        "ad_candidates": [(i * 7 - 20, *make_pair()) for i in range(150)],
        "ad_export_lines": number_lines(
            make_export_files(rng, ads), rng, widest_gap=900
        ),
        "incident_lines": number_lines(make_incident_files(rng), rng),
        "incident_reports": make_report_rows(rng),
        "digit_lines": number_lines(
            {
                "a.csv": _make_digit_file(rng, True, 200),
                "b.csv": _make_digit_file(rng, True, 20),
            },
            rng,
        ),
        "digit_scan_lines": number_lines(
            {"scans.csv": _make_digit_file(rng, False, 20)}, rng
        ),
    }
    for name, rows in tables.items():
        write_rows(rows, TABLES[name], output_dir / f"{name}.parquet")
    return str(output_dir)
