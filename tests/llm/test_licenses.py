"""Test that licence scanning detects exact and edited texts at any offset and distinguishes similar licences."""

import random

import pytest

from tabml.llm import queries
from tabml.llm.license_templates import common_templates, template_texts
from tabml.llm.licenses import HASHES_PER_BAND, min_lsh_bands, scan_licenses
from tests.llm.helpers import canonicalize_rows, read_table_rows

DOCS = "doc_id bigint, text string"
TEMPLATES = "license string, text string"


def make_filler_text(rng, num_words):
    return "".join(f"fé{rng.randrange(1000)} " for _ in range(num_words))


@pytest.mark.parametrize("jaccard", [0.05, 0.2, 0.9])
def test_lsh_band_count_is_minimal_for_target_false_negative_rate(jaccard):
    num_bands = min_lsh_bands(jaccard, 1e-4)
    band_miss_probability = 1 - jaccard**HASHES_PER_BAND
    assert (
        band_miss_probability**num_bands
        <= 1e-4
        < band_miss_probability ** (num_bands - 1)
    )


def test_detects_license_and_span_for_each_common_template(spark):
    rng = random.Random(1)
    templates = template_texts()
    texts = [
        f"{make_filler_text(rng, rng.randrange(300))}{text.upper()}\n{make_filler_text(rng, 5)}"
        for _, text in templates
    ]
    rows = scan_licenses(
        spark.createDataFrame(list(enumerate(texts)), DOCS), common_templates(spark)
    ).collect()
    assert len(rows) == len(templates)
    for doc_id, licenses, (match,) in rows:
        assert licenses == [templates[doc_id][0]] and match.containment == 1
        assert texts[doc_id].encode()[match.start : match.end].decode() == templates[
            doc_id
        ][1].upper().rstrip(".")


def test_scan_matches_brute_force_on_edited_texts(spark, as_if_large):
    rng = random.Random(2)
    # Embed synthetic licences of varying lengths, with up to about 10% of their words replaced.
    templates = {
        f"L{size}": [f"t{size}x{i}" for i in range(size)]
        for size in (3, 9, 15, 28, 54, 120, 900)
    }
    docs, expected = [], {}
    for doc_id in range(300):
        name, words = rng.choice(list(templates.items()))
        edit_rate = rng.uniform(0, 0.12)
        edited = ["edited" if rng.random() < edit_rate else word for word in words]
        containment = len(
            set(zip(words, words[1:], words[2:]))
            & set(zip(edited, edited[1:], edited[2:]))
        ) / (len(words) - 2)
        docs.append(
            (doc_id, make_filler_text(rng, rng.randrange(500)) + " ".join(edited))
        )
        expected[doc_id] = [(name, containment)] if containment >= 0.8 else []
    templates_df = spark.createDataFrame(
        [(name, " ".join(words)) for name, words in templates.items()], TEMPLATES
    )
    rows = scan_licenses(spark.createDataFrame(docs, DOCS), templates_df).collect()
    assert {
        row.doc_id: [(match.license, match.containment) for match in row.matches]
        for row in rows
    } == expected


def test_handles_edge_case_rows_and_templates(spark):
    notice = "free for all"
    templates = [("A", notice), ("A", notice), ("B", "Free, for all!")]
    templates += [(None, "x y z"), ("C", None), ("D", "two words")]
    docs = [
        (1, None),
        (2, ""),
        (3, "x y z two words"),
        (None, notice),
        (None, notice),
        (4, "free for"),
        (4, "all"),
    ]
    docs += [(5, "word " * 300_000 + notice)]
    docs_df = (
        spark.createDataFrame(docs, DOCS)
        .coalesce(1)
        .selectExpr("*", "1 as licenses", "2 as key")
    )
    result_df = scan_licenses(docs_df, spark.createDataFrame(templates, TEMPLATES))
    expected = [
        (doc_id, ["A", "B"] if notice in (text or "") else []) for doc_id, text in docs
    ]
    assert canonicalize_rows(
        result_df.select("doc_id", "licenses").collect()
    ) == canonicalize_rows(expected)


def test_empty_tables(spark):
    docs_df = spark.createDataFrame([(1, "All rights reserved")], DOCS)
    assert scan_licenses(docs_df.limit(0), common_templates(spark)).collect() == []
    assert tuple(
        scan_licenses(docs_df, spark.createDataFrame([], TEMPLATES)).first()
    ) == (1, [], [])


def test_query_detects_license_notices_in_corpus(spark, medium_dir):
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "MIT": "under the MIT License",
        "Proprietary": "All rights reserved",
    }
    docs = read_table_rows(medium_dir, "documents")
    expected = {
        doc["doc_id"]: ",".join(
            name for name, notice in notices.items() if notice in doc["text"]
        )
        for doc in docs
    }
    assert any(expected.values())
    assert (
        dict(
            queries.document_licenses(spark, medium_dir)
            .select("doc_id", "licenses")
            .collect()
        )
        == expected
    )
