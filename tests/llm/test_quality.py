"""Tests for the quality classifier: training on document labels, passage attention and held-out performance."""

import random

import numpy as np
import pytest

from tabml.llm import queries
from tabml.llm.attention import forward, compute_gradients, init_weights
from tabml.llm.quality import (
    NUM_FEATURES,
    QualityModel,
    filter_by_quality,
    passage_features,
    score_quality,
    train_quality_model,
)
from tests.llm.helpers import read_table_rows

DOCS = "doc_id bigint, text string"
LABELS = "doc_id bigint, quality int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in init_weights(4, rng).items()
    }
    instances = rng.standard_normal((9, 4))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 0.5])

    def compute_loss(name, delta):
        scores = forward(
            weights | {name: weights[name] + delta}, instances, sizes
        ).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in compute_gradients(weights, instances, sizes, labels).items():
        step = 1e-6 * rng.standard_normal(gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_passage_features_are_independent_of_batching():
    texts = [b"", b"a b a b a", b" ", b"a a " * 9 + "É!".encode(), b"a", b""]
    batch_features, sizes = passage_features(texts, passage_words=4)
    assert sizes.tolist() == [1, 2, 1, 5, 1, 1] and batch_features.shape == (
        11,
        NUM_FEATURES,
    )
    assert np.array_equal(
        batch_features,
        np.concatenate([passage_features([text], 4)[0] for text in texts]),
    )


def make_synthetic_text(rng, num_passages, noisy_index=None):
    """Generate random text in 16-word passages, optionally adding noise to the passage at `noisy_index`."""
    words = [
        "".join(rng.choices("etaoinshr", k=rng.randint(2, 8)))
        for _ in range(16 * num_passages)
    ]
    return " ".join(
        word + "$$$" * (i // 16 == noisy_index) for i, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs = [
        (doc_id, make_synthetic_text(rng, 8, None if doc_id % 2 else rng.randrange(8)))
        for doc_id in range(400)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(420)] + [
        (None, 1),
        (3, None),
        (5, 1),
    ]
    docs = spark.createDataFrame(
        [*docs, docs[0], (None, "no id"), (500, None)], DOCS
    ).selectExpr("*", "0 as label")
    return train_quality_model(
        docs, spark.createDataFrame(labels, LABELS), max_documents=350, passage_words=16
    )


def test_noisy_passage_has_highest_attention_weight(spark, model):
    rng = random.Random(2)
    docs = [
        (noisy_index, make_synthetic_text(rng, 20, noisy_index))
        for noisy_index in [*range(20), *[None] * 20]
    ]
    for row in score_quality(spark.createDataFrame(docs, DOCS), model).collect():
        assert row.predicted == (row.doc_id is None)
        assert row.doc_id is None or np.argmax(row.attention) == row.doc_id


def test_scores_edge_case_rows_consistently_after_save_and_load(spark, model, tmp_path):
    long_text = make_synthetic_text(random.Random(3), 5000)
    docs_df = spark.createDataFrame(
        [(1, None), (2, ""), (None, "a"), (None, "a"), (5, long_text)], DOCS
    )
    docs_df = docs_df.selectExpr("*", "'replaced' as Score", "'kept' as row")
    rows = score_quality(docs_df, model).collect()
    assert list(rows[0].asDict()) == [
        "doc_id",
        "text",
        "row",
        "score",
        "predicted",
        "attention",
    ]
    assert all(
        0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1) for row in rows
    )
    assert (
        rows[0].score == rows[1].score
        and rows[2] == rows[3]
        and len(rows[4].attention) == 5000
    )

    model.save(spark, str(tmp_path / "model.json"))
    assert (
        score_quality(
            docs_df, QualityModel.load(spark, str(tmp_path / "model.json"))
        ).collect()
        == rows
    )
    assert filter_by_quality(docs_df, model).collect() == [
        doc for doc, row in zip(docs_df.collect(), rows) if row.predicted
    ]


def test_untrained_model_predicts_positive_class(spark):
    docs_df = spark.createDataFrame([(1, "some text")], DOCS)
    untrained_model = train_quality_model(
        docs_df.limit(0), spark.createDataFrame([], LABELS)
    )
    assert tuple(
        score_quality(docs_df, untrained_model).select("score", "predicted").first()
    ) == (0.5, 1)
    assert score_quality(docs_df.limit(0), untrained_model).collect() == []


def test_held_out_recall_is_high_for_both_classes(spark, medium_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(medium_dir, "labels")
    }
    rows = queries.quality_scores(spark, medium_dir).collect()
    assert len(rows) == len(read_table_rows(medium_dir, "documents"))
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) > 0.94 * len(predictions)
