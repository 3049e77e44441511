"""Shared helpers for similarity joins: splitting oversized cells into tiles and computing connected components.

A join first deduplicates identical items into one `node`, then assigns candidate matches to the same cell. A cell too
large for one task is hash-partitioned into parts, and each pair of parts, including a part with itself, forms a tile.
Every pair of nodes in the cell is therefore compared in exactly one tile. Tiles emit one row per node, not per pair.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tabml.llm.batches import Columns
from tabml.operators.components import connected_components
from tabml.operators.joins import join_lookup
from tabml.sources.scratch import materialize

TILE_KEY = ["low_part", "high_part"]
# A node, the root of its component within the tile, and the number of rows its direct neighbours represent.
LINK_SUMMARY_SCHEMA = "node bigint, centre bigint, links bigint"


def replicate_to_tiles(df: DataFrame) -> DataFrame:
    """Assign each row to a `part` by hashing its `node`, and replicate it to every tile that includes that part.

    `df` must contain `node` and `parts`, the number of parts in the row's cell.
    """
    with_part = df.withColumn("part", pmod(xxhash64("node"), "parts"))
    replicated = with_part.withColumn(
        "other", explode(sequence(lit(0), col("parts") - 1))
    )
    tile_columns = {
        "low_part": least("part", "other"),
        "high_part": greatest("part", "other"),
    }
    return replicated.withColumns(tile_columns).drop("other", "parts")


def tile_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's left and right sides, and a boolean mask of the pairs to compare."""
    part = tile["part"].to_numpy()
    low, high = (tile[name][0].as_py() for name in TILE_KEY)
    left = np.flatnonzero(part == low)
    right = np.flatnonzero(part == high)
    return (
        left,
        right,
        (
            left[:, None] < right
            if low == high
            else np.ones((len(left), len(right)), bool)
        ),
    )


def summarise_links(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> Columns:
    """Aggregate a tile's matched pairs into `LINK_SUMMARY_SCHEMA` columns, preserving connectivity and link counts."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    roots = np.arange(len(nodes))
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    has_links = link_counts > 0
    return (
        nodes[has_links],
        nodes[roots[has_links]],
        link_counts[has_links].astype(np.int64),
    )


def add_connected_components(
    df: DataFrame, keys: Sequence[str], nodes: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Add `n_links`, `component_id` and, for linked rows, a `component` number to `df`.

    `df` must contain `id` and the join `keys`. `nodes` must contain the same keys, `node`, its row count (`copies`) and
    its smallest row id (`first_id`). Rows of the same node link to each other, and rows without a node have no links.
    """
    summaries = materialize(summaries)
    components = connected_components(summaries.select("node", "centre"))
    node_attrs = nodes.select("node", *keys, "copies", "first_id").unionByName(
        summaries.drop("centre"), True
    )
    node_attrs = node_attrs.unionByName(components.select("node", "component"), True)
    agg_exprs = (
        first(name, ignorenulls=True).alias(name)
        for name in (*keys, "copies", "first_id", "component")
    )
    linked = (
        node_attrs.groupBy("node")
        .agg(F.sum("links").alias("links"), *agg_exprs)
        .filter("copies > 1 or links > 0")
    )
    linked = materialize(linked.withColumn("component", coalesce("component", "node")))
    component_ids = materialize(
        linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    labelled = join_lookup(linked, component_ids, ["component"])
    component_lookup = materialize(
        labelled.select(*keys, n_links.alias("n_links"), "component", "component_id")
    )
    return join_lookup(df, component_lookup, keys, "left").withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": coalesce("component_id", "id"),
        }
    )
