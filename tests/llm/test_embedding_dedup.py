"""Test the subspace similarity join against a brute-force pairwise comparison."""

import numpy as np

from tabml.llm import queries, queries_sql
from tabml.llm.embedding_dedup import find_embedding_duplicates
from tests.helpers import assert_same_rows
from tests.llm.helpers import canonicalize_rows, compute_degrees_and_components, run_sql

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_vector_rows():
    rng, rows = np.random.default_rng(3), []
    # Clusters offset from the origin, with cosine similarities near the threshold, two dimensionalities and two labels.
    for size, dims, label in [
        (120, 20, 1),
        (30, 20, 2),
        (30, 7, 1),
        *[(3, 20, 1)] * 50,
    ]:
        centre = rng.standard_normal(dims) + 0.5
        noise = (
            rng.standard_normal((size, dims))
            * 0.15
            * np.linalg.norm(centre)
            / np.sqrt(dims)
        )
        rows += [
            ((vector * rng.uniform(0.1, 9)).tolist(), label)
            for vector in centre + noise
        ]
    rows += [
        ([float(np.cos(angle)), float(np.sin(angle))], 3)
        for angle in np.arange(0, 3, 0.15)
    ]
    rows += [(rows[0][0], 1)] * 5 + [
        (rows[0][0], 2),
        (rows[0][0], None),
        (rows[0][0], None),
    ]
    rows += [
        (vector, 3)
        for vector in (None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0])
    ] * 2
    rows += [([1e200, 1e199], 3), ([1e-200, 1e-201], 3)]
    rows = [
        (vec_id, *row) for vec_id, row in zip(rng.permutation(len(rows)).tolist(), rows)
    ]
    return rows + rows[5:7] + [(None, rows[8][1], 1), (None, [1.0], 9)]


def normalize_vector(vector):
    values = np.array(vector or [0], float)
    if np.isfinite(values).all() and values.any():
        values /= np.abs(values).max()
        return values / np.linalg.norm(values)
    return np.zeros(0)


def test_join_matches_brute_force_across_cells_and_tiles(spark, as_if_large):
    rows = make_vector_rows()
    ids = [row[0] for row in rows]
    unit_vectors = [normalize_vector(row[1]) for row in rows]
    labels = [row[2] for row in rows]

    def are_similar(a, b):
        is_comparable = (
            labels[a] is not None
            and labels[a] == labels[b]
            and len(unit_vectors[a]) == len(unit_vectors[b])
        )
        return is_comparable and unit_vectors[a] @ unit_vectors[b] >= 0.98

    degrees, components = compute_degrees_and_components(ids, are_similar)
    vectors_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 as node", "'x' as kept"
    )
    result_df = find_embedding_duplicates(vectors_df, block_dims=6, points_per_part=25)
    assert result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    keep_flags = [vec_id == component for vec_id, component in zip(ids, components)]
    assert canonicalize_rows(result_df.collect()) == canonicalize_rows(
        zip(ids, degrees, components, keep_flags)
    )


def test_threshold_is_inclusive_and_label_column_is_optional(spark):
    vectors_df = spark.createDataFrame(
        [(1, [1.0, 0.0], 1), (2, [4.0, 3.0], None), (3, [3.0, -4.0], 1)], SCHEMA
    )
    result_df = find_embedding_duplicates(vectors_df, threshold=0.8, label_column=None)
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_empty_table(spark):
    assert find_embedding_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_query_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        queries.embedding_groups(spark, small_dir),
        run_sql(queries_sql.EMBEDDING_GROUPS, small_dir),
    )
