"""Test suffix-automaton decontamination against a brute-force n-gram comparison."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabml.llm import queries, queries_sql
from tabml.llm.decontamination import (
    MatchThresholds,
    find_contamination,
    remove_contamination,
)
from tabml.llm.suffix_automaton import SuffixAutomaton
from tabml.llm.window_filter import filter_candidates
from tests.helpers import assert_same_rows
from tests.llm.helpers import canonicalize_rows, run_sql

DOCS = "doc_id bigint, text string"
ITEMS = "item_id bigint, text string"


@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=9), st.integers(1, 5)), max_size=5
    ),
    st.text("abcd"),
)
def test_automaton_reports_every_hit_with_the_longest_match(items, text):
    automaton = SuffixAutomaton(
        (item_id, item, min_length) for item_id, (item, min_length) in enumerate(items)
    )
    actual = {
        (end, length, longest, item_id)
        for end, length, longest, ids in automaton.hits(text)
        for item_id in ids
    }
    assert actual == {
        (
            end,
            min_length,
            max(
                n
                for n in range(end + 1)
                for other, _ in items
                if text[end - n : end] in other
            ),
            item_id,
        )
        for item_id, (item, min_length) in enumerate(items)
        for end in range(min_length, len(text) + 1)
        if text[end - min_length : end] in item
    }


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, limits):
    words, hit_positions, item_ids = split_words(text), set(), set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        size = limits.words_needed(len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions |= set(range(start, start + size))
                item_ids |= {str(item_id)} - {"None"}
    return (
        len(words),
        [words[position] for position in sorted(hit_positions)],
        sorted(item_ids),
    )


@pytest.mark.parametrize(
    ("limits", "shard_bytes"),
    [
        (MatchThresholds(6), 10_000),
        (MatchThresholds(7, 0.6), 150),
        (MatchThresholds(1), 10_000),
    ],
)
def test_find_contamination_matches_brute_force(spark, limits, shard_bytes):
    rng = random.Random(2)

    def random_text(num_words):
        words = rng.choices(["a", "B", "b", "çé", "9"], k=num_words)
        return "".join(word + rng.choice([" ", ", ", "_"]) for word in words)

    items = [(item_id, random_text(rng.randint(4, 14))) for item_id in range(12)]
    items += [
        (20, None),
        (21, ""),
        (22, "?!"),
        (None, "only in the nameless item"),
        items[0],
        (100, items[1][1]),
    ]
    docs = [(doc_id, random_text(rng.randint(0, 60))) for doc_id in range(150)]
    docs += [
        (None, None),
        (200, ""),
        (201, "Only in the nameless item"),
        (202, random_text(30_000)),
    ]
    docs += [docs[3], (203, items[1][1])]
    docs_df = spark.createDataFrame(docs, DOCS).selectExpr(
        "*", "'kept' as row", "'replaced' as N_HIT"
    )
    result_df = find_contamination(
        docs_df, spark.createDataFrame(items, ITEMS), limits, shard_bytes=shard_bytes
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "row",
        "n_words",
        "n_hit",
        "longest_match",
        "item_ids",
        "spans",
    ]
    rows = result_df.collect()
    assert canonicalize_rows(row[:2] for row in rows) == canonicalize_rows(docs)
    for row in rows:
        span_words = [
            word
            for start, end in row.spans
            for word in split_words(row.text.encode()[start:end].decode())
        ]
        assert (row.n_words, span_words, row.item_ids) == brute_force_contamination(
            row.text, items, limits
        )
        assert row.n_hit == len(span_words) and bool(row.longest_match) == bool(
            row.n_hit
        )


@pytest.mark.parametrize(
    ("shard_bytes", "colours"), [(1000, "red green blue"), (18, "azure green blue")]
)
def test_removes_contaminated_spans_and_preserves_clean_rows(
    spark, shard_bytes, colours
):
    items_df = spark.createDataFrame([(1, "one two three four"), (2, colours)], ITEMS)
    texts = [None, "", "one two five", f"Ça: One, two three! Fin. {colours}"]
    texts += ["two three four.", colours.replace("blue", "one two three blue")]
    docs_df = spark.createDataFrame(
        [(text, -1, "x") for text in texts], "text string, n_chars bigint, spans string"
    )
    cleaned_df = remove_contamination(
        docs_df,
        items_df,
        MatchThresholds(3),
        length_column="n_chars",
        shard_bytes=shard_bytes,
    )
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = [(text, -1, "x") for text in texts[:3]] + [("Ça: ! Fin. ", 11, "x")]
    assert canonicalize_rows(cleaned_df.collect()) == canonicalize_rows(expected)


def test_filter_candidates_keeps_only_texts_with_a_matching_ngram(spark):
    rng = random.Random(3)

    def random_words(count):
        return [f"w{rng.randrange(1000)}".encode() for _ in range(count)]

    def make_df(texts):
        return spark.createDataFrame(
            [(b" ".join(text),) for text in texts], "text binary"
        )

    items = [random_words(rng.randint(4, 40)) for _ in range(400)]
    contaminated = [
        random_words(i % 3 * 20) + item[-10:] + random_words(i % 2 * 20)
        for i, item in enumerate(items)
    ]
    clean = [
        [],
        *(
            random_words(50) + [b"x", *item[1:10], b"x"] + random_words(50)
            for item in items
        ),
    ]
    candidates_df = filter_candidates(
        make_df(contaminated + clean),
        make_df([*items, [b"?"]]),
        MatchThresholds().words_needed,
    )
    assert canonicalize_rows(candidates_df.collect()) == canonicalize_rows(
        make_df(contaminated).collect()
    )


def test_empty_tables(spark):
    docs_df = spark.createDataFrame([(1, "a b")], DOCS)
    items_df = spark.createDataFrame([(1, "a b")], ITEMS)
    assert find_contamination(docs_df.limit(0), items_df).collect() == []
    assert tuple(find_contamination(docs_df, items_df.limit(0)).first()) == (
        1,
        "a b",
        2,
        0,
        0,
        [],
        [],
    )


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_sql(queries_sql.CONTAMINATION_REPORT, medium_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.contamination_report(spark, medium_dir), expected)
