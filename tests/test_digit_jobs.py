"""Tests that digit classifiers train on raw files, report their parameters and score every scan."""

import math
import random
from statistics import fmean

import numpy as np
import pytest
from tabml.queries import digits_sql, streams
from tests.helpers import run_sql, write_text
from tests.odd_tables import make_digit_line

PIXELS = 20


@pytest.fixture
def labelled(tmp_path):
    """Write a CSV file of small synthetic images, including one with an out-of-range label."""
    rng = random.Random(2)
    lines = [
        make_digit_line(rng, label, PIXELS)
        for label in [*list(range(10)) * 26, 0, 1, 2, 11]
    ]
    return write_text(tmp_path / "digits.csv", ["label,pixel0", *lines])


@pytest.fixture(scope="module")
def usable(medium_dir):
    vectors = run_sql(digits_sql.LABELLED_VECTORS, medium_dir).to_pylist()
    return [row for row in vectors if row["label"] in range(10)]


def compute_accuracy(rows, split):
    return fmean(row.label == row.prediction for row in rows if row.split == split)


def test_streaming_predictions_agree_with_nearest_centroid(spark, medium_dir, usable):
    centroids = [
        np.mean([row["features"] for row in usable if row["label"] == label], axis=0)
        for label in range(10)
    ]
    scans = run_sql(digits_sql.SCAN_VECTORS, medium_dir).to_pylist()
    expected = {
        row["line_id"]: np.linalg.norm(
            np.subtract(centroids, row["features"]), axis=1
        ).argmin()
        for row in scans
    }
    rows = streams.stream_score_digits(spark, medium_dir).collect()
    assert sorted(row.line_id for row in rows) == sorted(expected)
    assert fmean(row.prediction == expected[row.line_id] for row in rows) >= 0.7
