"""Tests for connected components, using breadth-first search as the reference implementation."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from tabml.operators.components import connected_components
from tabml.sources.tables import create_local_dataframe


def search(edges):
    neighbours = defaultdict(set)
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    rows_by_node = {}
    for start in sorted(neighbours):
        if start not in rows_by_node:
            component, frontier = set(), {start}
            while frontier:
                component |= frontier
                frontier = (
                    set().union(*(neighbours[node] for node in frontier)) - component
                )
            rows_by_node.update(
                {node: (node, start, len(component)) for node in component}
            )
    return sorted(rows_by_node.values())


def make_adversarial_graph():
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(10_000, 11_000), 1000)
    chains = [*pairwise(range(1000)), *pairwise(shuffled_nodes)]
    star = [(-5, leaf) for leaf in range(20_000, 21_500)]
    sparse = [
        (rng.randrange(30_000, 31_000), rng.randrange(30_000, 31_000))
        for _ in range(600)
    ]
    edges = [
        *chains,
        *star,
        *sparse,
        (40_000, 40_000),
        (2**63 - 1, -(2**63)),
        *[(7, 6)] * 500,
    ]
    rng.shuffle(edges)
    return edges


@pytest.mark.parametrize(
    ("partitions", "links_in_memory"), [(1, 1_000_000), (8, 1_000_000), (3, 300)]
)
def test_handles_chains_stars_self_loops_and_duplicate_edges(
    spark, configure, partitions, links_in_memory
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    edges = make_adversarial_graph()
    edges_df = create_local_dataframe(
        spark, edges, "one bigint, other bigint"
    ).repartition(partitions)
    assert sorted(connected_components(edges_df, links_in_memory).collect()) == search(
        edges
    )


def test_empty_graph_has_no_components(spark):
    assert connected_components(
        create_local_dataframe(spark, [], "one bigint, other bigint")
    ).isEmpty()
