"""Test the prefix-tree Jaccard join against a brute-force pairwise comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabml.llm import queries, queries_sql
from tabml.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tabml.llm.prefix_tree import PrefixTree
from tests.helpers import assert_same_rows
from tests.llm.helpers import canonicalize_rows, compute_degrees_and_components, run_sql


def make_numbered_words(count, start=0):
    return " ".join(f"w{number}" for number in range(start, start + count))


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=2, max_size=12),
    st.integers(1, 10),
)
@settings(deadline=None)
def test_prefix_tree_matches_brute_force(sets, threshold_tenths):
    threshold = Fraction(threshold_tenths, 10)
    set_ids = np.arange(len(sets))
    tree = PrefixTree([np.array(sorted(tokens)) for tokens in sets], set_ids)
    actual = {
        (indexed, probe)
        for indexed, probes in tree.matches(set_ids, threshold)
        for probe in probes
    }
    pairs = [(a, b) for a in set_ids for b in set_ids]
    expected = {
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }
    assert {(a, b) for a, b in actual if a != b} == {
        (a, b) for a, b in expected if a != b
    }


def make_corpus():
    rng = random.Random(5)
    vocabulary = [f"v{number}" * rng.randint(1, 3) for number in range(60)]
    boilerplate = rng.choices(vocabulary, k=40)
    texts = []
    for num_copies in [60, 20, *[3] * 40]:
        base = rng.choices(vocabulary, k=rng.choice([8, 33, 66, 130])) + boilerplate * (
            rng.random() < 0.5
        )
        for _ in range(num_copies):
            words = base[: len(base) - rng.randint(0, 6)]
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    # Edge cases: transitive matches, pairs at and just below the threshold, and very long, short or empty texts.
    texts += [make_numbered_words(50, start) for start in range(1000, 1100, 4)]
    texts += [
        make_numbered_words(22),
        make_numbered_words(18),
        make_numbered_words(23, 500),
        make_numbered_words(18, 500),
    ]
    texts += [make_numbered_words(60_000, 2000), make_numbered_words(55_000, 2000)]
    texts += [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one",
        "É",
        "é",
        "a\xa0b c",
        "a b c",
    ]
    ids = rng.sample(range(-50, 5000), len(texts))
    rows = list(zip(ids, texts))
    return (
        rows
        + rows[:3]
        + [
            (None, texts[0]),
            (None, "alone with no id"),
            (ids[0], "another text under a used id"),
        ]
    )


def test_join_matches_brute_force_across_batches_and_tiles(
    spark, as_if_large, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    rows = make_corpus()
    ids = [row[0] for row in rows]
    sets = [shingle_set(row[1], 3) for row in rows]
    degrees, components = compute_degrees_and_components(
        ids,
        lambda a, b: sets[a]
        and 9 * len(sets[a] & sets[b]) >= 4 * (len(sets[a]) + len(sets[b])),
    )
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr(
        "*", "1 as node", "2 as n_shingles"
    )
    result_df = jaccard_join(docs_df, width=3, threshold=0.8, sets_per_part=7)
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert canonicalize_rows(result_df.collect()) == canonicalize_rows(
        zip(ids, map(len, sets), components, degrees)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a = make_numbered_words(100)
    text_b = make_numbered_words(100, 300)
    expected = [
        (1, text_a, "a"),
        (7, text_b, "b"),
        (9, None, "c"),
        (9, None, "c"),
        (None, "no id", "d"),
        (2, "x", "e"),
    ]
    duplicates = [
        (1, text_a, "a"),
        (2, make_numbered_words(95), "f"),
        (None, text_b, "g"),
        (8, text_b.upper(), "h"),
    ]
    deduped_df = drop_near_duplicates(
        spark.createDataFrame(
            duplicates + expected, "doc_id bigint, text string, row_key string"
        )
    )
    assert deduped_df.columns == ["doc_id", "text", "row_key"]
    assert canonicalize_rows(deduped_df.collect()) == canonicalize_rows(expected)


def test_empty_table(spark):
    assert (
        jaccard_join(spark.createDataFrame([], "doc_id bigint, text string")).collect()
        == []
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(spark.range(1), threshold=0)


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, medium_dir)
    assert_same_rows(queries.near_duplicate_groups(spark, medium_dir), expected)
