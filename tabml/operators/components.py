"""Connected components of a graph represented as an edge list.

In each iteration, every task contracts its local edges into stars. A node seen by several tasks connects their roots,
and those edges form the smaller graph for the next iteration. Roots are chosen by a hash that changes each iteration,
so even a long chain shrinks by a constant fraction each time (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). No task has to hold an entire component or all the edges of a single node.
"""

import math
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tabml.operators.joins import join_lookup
from tabml.sources.scratch import materialize

MAX_EDGES_IN_MEMORY = 1_000_000

Batches = Iterator[pa.RecordBatch]


def connected_components(
    edge_list: DataFrame, max_edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return `node, component, component_size` for an edge list with two node ID columns.

    Each component is identified by its smallest node ID.
    """
    edges = edge_list.toDF("left", "right").selectExpr(
        "cast(left as bigint)", "cast(right as bigint)"
    )
    roots_by_level, num_tasks = [], None
    for level in count():
        stars = materialize(
            edges.mapInArrow(
                _make_star_contractor(level, max_edges_in_memory),
                "node bigint, centre bigint",
            )
        )
        if num_tasks == 1:
            labels = stars
            break
        roots_by_level.append(
            stars.groupBy("node").agg(F.min("centre").alias("centre"))
        )
        # A node has at most one row per task here, so this window stays small even for high-degree nodes.
        min_root = F.min("centre").over(Window.partitionBy("node"))
        root_edges = stars.select(
            col("centre").alias("left"), min_root.alias("right")
        ).where("left != right")
        root_edges = materialize(root_edges.distinct())
        num_tasks = math.ceil(root_edges.count() / max_edges_in_memory)
        if not num_tasks:
            labels = materialize(roots_by_level.pop())
            break
        # Range partitioning co-locates a node's edges when they fit in one task, and splits them when they do not.
        edges = (
            root_edges.repartitionByRange(num_tasks, "left", "right")
            if num_tasks > 1
            else root_edges.coalesce(1)
        )

    for roots in reversed(roots_by_level):
        merged = join_lookup(
            roots, labels.toDF("centre", "merged_centre"), ["centre"], "left"
        )
        labels = materialize(
            merged.select("node", coalesce("merged_centre", "centre").alias("centre"))
        )
    components = labels.groupBy("centre").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return join_lookup(labels, components, ["centre"]).drop("centre")


def _make_star_contractor(
    level: int, max_edges_in_memory: int
) -> Callable[[Batches], Batches]:
    """Build the `mapInArrow` function that contracts a partition's edges into stars.

    The function is self-contained, so executors do not need this package installed.
    """

    def contract_edges(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch.column(side).to_numpy() for side in (0, 1) for batch in buffer]
        )
        # The hash is one-to-one, so it indexes the distinct nodes in pseudorandom order.
        _, first_indices, node_indices = np.unique(
            pd.util.hash_array(endpoints ^ level),
            return_index=True,
            return_inverse=True,
        )
        left, right = np.split(node_indices, 2)
        parent = np.arange(len(first_indices))
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            roots_differ = parent[left] != parent[right]
            left = parent[left[roots_differ]]
            right = parent[right[roots_differ]]
        nodes = endpoints[first_indices]
        return pa.record_batch({"node": nodes, "centre": nodes[parent]})

    def contract_partition(batches: Batches) -> Batches:
        buffer, num_edges = [], 0
        for batch in batches:
            buffer.append(batch)
            num_edges += batch.num_rows
            if num_edges >= max_edges_in_memory:
                yield contract_edges(buffer)
                buffer, num_edges = [], 0
        if num_edges:
            yield contract_edges(buffer)

    return contract_partition
