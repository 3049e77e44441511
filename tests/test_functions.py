"""Tests for column expressions, using explicit cases and plain Python reference implementations."""

import json
import math
import re
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array, array_size, col, desc

from tabml.functions import content, dates, numbers, sampling, text
from tabml.sources.tables import create_local_dataframe

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, function, values):
    df = create_local_dataframe(spark, [(value,) for value in values], "value string")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_function_outputs(spark, function, cases):
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


def test_quoted_commas_are_protected(spark):
    cases = {
        'a,"b,c",d': "a,b__OR__c,d",
        '"x ""y,z"" w",1': "x y__OR__z w,1",
        '"a,b","c,d': 'a__OR__b,"c,d',
        '"': '"',
        "a,b": "a,b",
        "": "",
        None: None,
    }
    assert_function_outputs(spark, text.protect_quoted_commas, cases)


@few_examples
@given(st.lists(st.text('",a😀\\$', max_size=12), min_size=50, max_size=50))
def test_protect_quoted_commas_matches_reference_regex(spark, lines):
    expected = [
        re.sub('"([^"]*)"', lambda match: match[1].replace(",", "__OR__"), line)
        for line in lines
    ]
    assert evaluate(spark, text.protect_quoted_commas, lines) == expected


def test_only_trailing_empty_fields_are_ignored(spark):
    assert_function_outputs(
        spark,
        text.split_fields,
        {"a,,c": ["a", "", "c"], "a,b,,": ["a", "b"], ",a, ": ["", "a", " "]},
    )


def test_tokens_are_replaced_literally(spark):
    cases = {
        "x,Monday,y": "x,__DOW__,y",
        "monday": "monday",
        "SundayFriday": "__DOW____DOW__",
    }
    assert_function_outputs(
        spark, lambda line: text.replace_tokens(line, dates.WEEKDAYS, "__DOW__"), cases
    )


def test_parse_decimal_accepts_only_plain_decimals(spark):
    invalid = [
        "",
        " 1",
        "1 ",
        "1\n",
        "+1",
        "1.",
        ".5",
        "1e3",
        "1d",
        "NaN",
        "Infinity",
        "٣",
        "--1",
        None,
    ]
    assert_function_outputs(
        spark,
        numbers.parse_decimal,
        {"12": 12.0, "-0.50": -0.5, "007": 7.0, **dict.fromkeys(invalid)},
    )


def test_parse_integer_accepts_only_64_bit_integers(spark):
    assert_function_outputs(
        spark,
        numbers.parse_integer,
        {str(-(2**63)): -(2**63), "0" * 30 + "7": 7, str(2**63): None, "7.0": None},
    )


def test_validates_and_parses_decimal_lists(spark):
    invalid = ["1,2", "1,2,3,4", "1,,2", ",1,2", "1,2,?", "1,2,1.2.3", ""]
    assert_function_outputs(
        spark,
        lambda value: numbers.is_decimal_list(value, 3),
        {"1,2.5,-3": True, **dict.fromkeys(invalid, False)},
    )
    long_decimal = "0." + "3" * 2000
    assert_function_outputs(
        spark,
        numbers.parse_decimal_list,
        {"1,2.5": [1.0, 2.5], "1,007,2": [1.0, 7.0, 2.0], long_decimal: [1 / 3]},
    )
    assert [
        math.copysign(1, zero)
        for zero in evaluate(spark, numbers.parse_decimal_list, ["-0,-0.0"])[0]
    ] == [1, 1]


def test_missing_numbers_use_default(spark):
    cases = {None: 1.0, "null": 1.0, "12.5": 12.5, "NULL": None, "": None}
    assert_function_outputs(
        spark, lambda value: numbers.number_or_default(value, 1), cases
    )
    assert_function_outputs(
        spark,
        lambda value: numbers.number_or_default(value, strict=True),
        {None: 0.0, "2": 2.0},
    )
    with pytest.raises(SparkRuntimeException, match="not a plain decimal: on request"):
        evaluate(
            spark,
            lambda value: numbers.number_or_default(value, strict=True),
            ["1", "on request"],
        )


def test_log10_or_zero_returns_zero_for_non_positive_values(spark):
    cases = {"100": 2.0, "0": 0.0, "-5": 0.0, None: None}
    assert_function_outputs(
        spark, lambda value: numbers.log10_or_zero(value.cast("double")), cases
    )


def test_is_finite_rejects_nan_infinity_and_null(spark):
    cases = {
        "1e308": True,
        "NaN": False,
        "Infinity": False,
        "-Infinity": False,
        None: False,
    }
    assert_function_outputs(
        spark, lambda value: numbers.is_finite(value.cast("double")), cases
    )


def test_calendar_parts(spark):
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 1:00:00",
        "2024-01-01 01:00:00\n",
        None,
    ]
    cases = {
        "2024-01-06 23:59:59": [6, 0, 23, 7],
        "2024-12-31 02:00:00": [31, 11, 2, 0],
        "2024-03-10 02:30:00": [10, 2, 2, 0],
        **dict.fromkeys(invalid, [None] * 4),
    }
    assert_function_outputs(
        spark,
        lambda value: array(
            *dates.calendar_parts(dates.parse_date_time(value)).values()
        ),
        cases,
    )


def test_time_slot_start_is_inclusive(spark):
    cases = {
        "2024-03-10 03:00:00": datetime(2024, 3, 10, 3),
        "1969-12-31 23:59:59": datetime(1969, 12, 31, 21),
    }
    assert_function_outputs(
        spark, lambda value: dates.slot_start(dates.parse_date_time(value)), cases
    )


def test_weekend_flag_requires_exact_day_name(spark):
    assert_function_outputs(
        spark,
        dates.weekend_flag,
        {"Saturday": 1, "Sunday": 1, "sunday": 0, " Sunday": 0, "Monday": 0, None: 0},
    )


def test_word_set_returns_distinct_lowercase_tokens(spark):
    cases = {
        "Red, RED red_car": ["red", "car"],
        "ÉTÉ Дом 4x4 m²": ["été", "дом", "4x4", "m"],
        "a " * 50_000 + "last": ["a", "last"],
        "😀": [],
        None: [],
    }
    assert_function_outputs(spark, content.word_set, cases)


def test_item_set_returns_distinct_non_empty_items(spark):
    assert_function_outputs(
        spark,
        content.item_set,
        {"1, 2,1,, 02 ": ["1", "2", "02"], "\t1": ["\t1"], "": [], None: []},
    )


def attribute_sizes(value):
    attributes = content.parse_attributes(value)
    return array(
        array_size(content.attribute_key_set(attributes)),
        array_size(content.attribute_entry_set(attributes)),
    )


def test_attributes_must_be_json_object_of_strings(spark):
    invalid = [
        '{"a":1}',
        '{"a":null}',
        "{'a':'1'}",
        '{"a":"1"} x',
        '{"a":"1",}',
        '{"a":"\\x"}',
        "[]",
        "",
        None,
    ]
    cases = {
        "{}": [0, 0],
        '{"a":"1","b":"2","\\u0061":"3"}': [2, 2],
        **dict.fromkeys(invalid, [None, None]),
    }
    assert_function_outputs(spark, attribute_sizes, cases)


@few_examples
@given(
    st.lists(
        st.dictionaries(st.text(max_size=4), st.text(max_size=4), max_size=4),
        min_size=10,
        max_size=10,
    )
)
def test_parses_any_json_object_of_strings(spark, objects):
    json_strings = [
        json.dumps(obj, ensure_ascii=escaped, indent=1)
        for obj in objects
        for escaped in (True, False)
    ]
    assert evaluate(spark, attribute_sizes, json_strings) == [
        [len(obj)] * 2 for obj in objects for _ in range(2)
    ]


def test_splits_and_folds_are_proportional_and_independent(spark):
    num_rows = 50_000
    assigned_df = spark.range(num_rows).select(
        sampling.assign_split(["id"], 0.7), sampling.assign_fold(["id"], 5)
    )
    counts = Counter(map(tuple, assigned_df.collect()))
    assert set(counts) == {
        (split, fold) for split in ("train", "test") for fold in range(5)
    }
    for (split, _), count in counts.items():
        assert count == pytest.approx(
            num_rows * (0.7 if split == "train" else 0.3) / 5,
            abs=1.5 * math.sqrt(num_rows),
        )


def test_splits_depend_on_seed_but_not_row_order_or_partitioning(spark):
    def collect_splits(df, seed):
        return dict(df.select("id", sampling.assign_split(["id"], seed=seed)).collect())

    ids_df = spark.range(500)
    assert (
        collect_splits(ids_df, 1)
        == collect_splits(ids_df.orderBy(desc("id")).repartition(7), 1)
        != collect_splits(ids_df, 2)
    )


def test_rejects_invalid_train_ratio_and_fold_count(spark):
    with pytest.raises(ValueError, match="train_ratio"):
        sampling.assign_split(["id"], 80)
    with pytest.raises(ValueError, match="folds"):
        sampling.assign_fold(["id"], 1)
