"""Deduplicate embeddings with an exact cosine similarity self-join, using the pigeonhole principle over subspaces.

Unit vectors with a cosine similarity of at least `t` are within a squared distance of `2 - 2t`. A random rotation
spreads their differences evenly. The coordinates are then split into blocks, and each block gets a share of that
distance budget proportional to its dimensions. Two similar vectors must be within budget in at least one block.

Each block is range-joined on a grid that bisects one axis at a time. A point is replicated to all cells within half the
radius, so two close points both appear in the cell containing their midpoint, and only that cell processes the pair.
This step shuffles only the block's few coordinates. Full vectors are joined back for points that have a candidate, and
each candidate pair is verified in the first block that found it. Rotated coordinates are quantised to integers, so
these decisions are consistent across tasks.
"""

import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    ceil,
    col,
    collect_list,
    concat,
    count,
    first,
    greatest,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    zip_with,
)

from tabml.llm.batches import (
    Batches,
    Columns,
    add_columns,
    from_list_array,
    map_batches,
    map_groups,
    to_list_array,
)
from tabml.llm.tiles import (
    LINK_SUMMARY_SCHEMA,
    TILE_KEY,
    add_connected_components,
    replicate_to_tiles,
    summarise_links,
    tile_pairs,
)
from tabml.operators.joins import join_lookup
from tabml.sources.scratch import materialize, materialize_with_cleanup

POINTS_PER_PART = 2048

# The norm of a rotated vector, chosen so that its coordinates fit in 16 bits even after centring.
_QUANTISATION_SCALE = (1 << 14) - 1
_CELL_KEY = ["space", "block", "cell"]
_GRID_POINT_SCHEMA = "space bigint, block int, cell bigint, dims int, depth int, node bigint, position array<smallint>"


def find_embedding_duplicates(
    vectors_df: DataFrame,
    threshold: float = 0.98,
    block_dims: int = 16,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    points_per_part: int = POINTS_PER_PART,
) -> DataFrame:
    """Link vectors with the same label and dimension whose double-precision cosine similarity is at least `threshold`.

    Returns one row per input row: the id, `n_links` (number of other directly linked rows), `component_id` (the
    smallest id in the connected component) and `kept` (whether that is the row's own id). A row has no links if its
    label is null or its vector is null, empty, all zeros, or contains a null or non-finite value. Duplicate rows link
    to each other, and `component_id` is null only if the component has no non-null id. Other columns are ignored.

    Without a `label_column` all vectors are compared. A smaller `block_dims` gives more blocks and more false positive
    candidates.
    """
    if not 0 < threshold <= 1 or not 1 <= block_dims <= 62:
        raise ValueError(
            f"need a threshold above 0 and up to 1 and 1 to 62 block_dims, not {threshold}, {block_dims}"
        )
    label = col(label_column) if label_column else lit(0)
    df = vectors_df.select(
        col(id_column).alias("id"),
        label.alias("label"),
        col(vector_column).alias("vector"),
    )
    # Vectors are only compared within a space, which is keyed by dimension and label.
    space_key = concat(array_size("vector"), lit(":"), col("label").cast("string"))
    df = df.withColumn("space_name", space_key)
    df = add_columns(
        df, struct("space_name", "vector"), lambda: _hash_vectors, "digest binary"
    )

    first_values = (first(name).alias(name) for name in ("space_name", "vector"))
    deduped_df = df.filter("digest is not null").groupBy("digest")
    deduped_df = deduped_df.agg(
        count("*").alias("copies"), F.min("id").alias("first_id"), *first_values
    )
    rotated_df = add_columns(
        deduped_df, col("vector"), _make_rotator, "coordinates array<smallint>"
    )
    nodes_df = materialize(rotated_df.withColumn("node", monotonically_increasing_id()))

    range_join = _BlockRangeJoin(threshold, block_dims)
    candidates_df = materialize_with_cleanup(
        lambda: _find_candidate_points(nodes_df, range_join, points_per_part)
    )
    candidate_vectors_df = candidates_df.join(
        nodes_df.select("node", "copies", "coordinates", "vector"), "node"
    )
    summaries_df = map_groups(
        candidate_vectors_df,
        [*_CELL_KEY, *TILE_KEY],
        range_join.verify,
        LINK_SUMMARY_SCHEMA,
    )
    components_df = add_connected_components(
        materialize(df.select("id", "digest")), ["digest"], nodes_df, summaries_df
    )
    is_canonical = col("id").eqNullSafe(col("component_id"))
    return components_df.select(
        col("id").alias(id_column),
        "n_links",
        "component_id",
        is_canonical.alias("kept"),
    )


def _hash_vectors(rows: pa.StructArray) -> Columns:
    """Hash each vector with its space for exact deduplication. The digest is null for rows that cannot be linked."""

    def hash_vector(space_name: str | None, row: pa.ListScalar) -> bytes | None:
        if space_name is None:
            return None
        vector = row.values.to_numpy(zero_copy_only=False)
        is_valid = np.isfinite(vector).all() and vector.any()
        return (
            xxhash.xxh3_128_digest(space_name.encode() + vector.tobytes())
            if is_valid
            else None
        )

    return [
        list(
            map(hash_vector, rows.field("space_name").to_pylist(), rows.field("vector"))
        )
    ]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and rescale so squaring cannot overflow or underflow. Power-of-two scaling preserves cosines."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])


def _make_rotator() -> Callable[[pa.Array], Columns]:
    @cache
    def get_rotation_matrix(dims: int) -> np.ndarray:
        return np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims))).Q

    def rotate(vector: np.ndarray) -> np.ndarray:
        return np.rint(
            get_rotation_matrix(len(vector))
            @ vector
            * (_QUANTISATION_SCALE / np.linalg.norm(vector))
        ).astype(np.int16)

    return lambda vectors: [
        to_list_array(
            [rotate(_rescale_vectors(vector)) for vector in from_list_array(vectors)]
        )
    ]


def _to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


class _BlockRangeJoin:
    """Range join over coordinate blocks: assigns points to grid cells, then finds and verifies pairs in each tile."""

    def __init__(self, threshold: float, block_dims: int):
        self._threshold = threshold
        self._block_dims = block_dims

    def _split(self, coordinates: np.ndarray) -> list[np.ndarray]:
        return np.array_split(
            coordinates, math.ceil(coordinates.shape[1] / self._block_dims), axis=1
        )

    def _radius(self, block: np.ndarray, dims: int) -> float:
        """Return the block's search radius: its share of the distance budget plus the maximum quantisation error."""
        width = block.shape[1]
        return (
            _QUANTISATION_SCALE * math.sqrt((2 - 2 * self._threshold) * width / dims)
            + math.sqrt(width)
            + 1
        )

    def place(self, batches: Batches) -> Iterator[Columns]:
        """Assign `centred` points to a grid over each block's first `depth` axes, as `_GRID_POINT_SCHEMA` rows."""
        for batch in batches:
            shapes = np.column_stack(
                [batch["centred"].value_lengths().to_numpy(), batch["depth"].to_numpy()]
            )
            for dims, depth in np.unique(shapes, axis=0).tolist():
                shape_group = pa.table(
                    batch.filter((shapes == (dims, depth)).all(axis=1))
                )
                spaces = shape_group["space"].to_numpy()
                nodes = shape_group["node"].to_numpy()
                for block_index, block in enumerate(
                    self._split(_to_matrix(shape_group["centred"]))
                ):
                    rows, cells = _cells_within(
                        block[:, :depth], self._radius(block, dims) / 2
                    )
                    shape_columns = (
                        np.full(len(rows), value) for value in (dims, depth)
                    )
                    positions = pa.FixedSizeListArray.from_arrays(
                        block[rows].ravel(), block.shape[1]
                    )
                    yield spaces[rows], np.full(
                        len(rows), block_index
                    ), cells, *shape_columns, nodes[rows], positions

    def _are_close(
        self, block: np.ndarray, dims: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        block = block.astype(np.float64)
        squared_norms = (block**2).sum(axis=1)
        return (
            squared_norms[left, None]
            + squared_norms[right]
            - 2 * block[left] @ block[right].T
            <= self._radius(block, dims) ** 2
        )

    def _range_join(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return left and right row indices, and a mask of pairs within the radius whose midpoint is in this cell."""
        dims, depth, cell = (
            tile[name][0].as_py() for name in ("dims", "depth", "cell")
        )
        left, right, is_candidate = tile_pairs(tile)
        block = _to_matrix(tile["position"])
        is_candidate &= self._are_close(block, dims, left, right)
        for axis, values in enumerate(block.T[:depth]):
            is_candidate &= (values[left, None] >= -values[right]) == bool(
                cell >> axis & 1
            )
        return left, right, is_candidate

    def screen(self, tile: pa.Table) -> Columns:
        """Filter a tile to the rows that belong to at least one of its candidate pairs."""
        left, right, is_candidate = self._range_join(tile)
        rows = np.union1d(
            left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)]
        )
        return [column.combine_chunks() for column in tile.take(rows).columns]

    def verify(self, tile: pa.Table) -> Columns:
        """Summarise the candidate pairs whose exact cosine meets the threshold, skipping any an earlier block found."""
        left, right, is_candidate = self._range_join(tile)
        coordinates = _to_matrix(tile["coordinates"])
        vectors = _rescale_vectors(_to_matrix(tile["vector"]))
        for prior_block in self._split(coordinates)[: tile["block"][0].as_py()]:
            is_candidate &= ~self._are_close(
                prior_block, coordinates.shape[1], left, right
            )
        squared_norms = (vectors**2).sum(axis=1)
        similarities = (
            vectors[left]
            @ vectors[right].T
            / np.sqrt(squared_norms[left, None] * squared_norms[right])
        )
        left_matches, right_matches = np.nonzero(
            is_candidate & (similarities >= self._threshold)
        )
        return summarise_links(tile, left[left_matches], right[right_matches])


def _cells_within(points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Pair each point's row index with every orthant within `radius` of it, encoded as one bit per axis."""
    rows = np.arange(len(points))
    cells = np.zeros(len(points), np.int64)
    budget = np.full(len(points), radius**2)
    for axis, values in enumerate(points.T.astype(np.int64)):
        cells = cells | (values[rows] >= 0).astype(np.int64) << axis
        remaining_budget = budget - values[rows] ** 2
        crosses_boundary = remaining_budget >= 0
        rows = np.append(rows, rows[crosses_boundary])
        cells = np.append(cells, cells[crosses_boundary] ^ 1 << axis)
        budget = np.append(budget, remaining_budget[crosses_boundary])
    return rows, cells


def _build_grids(nodes_df: DataFrame, points_per_part: int) -> DataFrame:
    """Compute each space's id, the `centre` where its grid splits, and the `depth` at which a cell should fit one part."""
    by_axis = nodes_df.select("space_name", "node", posexplode("coordinates")).groupBy(
        "space_name", "pos"
    )
    means_df = by_axis.agg(
        avg("col").cast("smallint").alias("mean"),
        count("*").alias("n"),
        F.min("node").alias("node"),
    )
    # Counting points replicated to both sides, each split leaves about two thirds of the points in a cell.
    depth = greatest(ceil(log(1.5, F.max("n") / points_per_part)), lit(0))
    centre = sort_array(collect_list(struct("pos", "mean")))["mean"]
    return means_df.groupBy("space_name").agg(
        F.min("node").alias("space"), depth.alias("depth"), centre.alias("centre")
    )


def _find_candidate_points(
    nodes_df: DataFrame, range_join: _BlockRangeJoin, points_per_part: int
) -> DataFrame:
    grids_df = materialize(_build_grids(nodes_df, points_per_part))
    points_df = join_lookup(
        nodes_df.select("space_name", "node", "coordinates"), grids_df, ["space_name"]
    )
    centred = zip_with("coordinates", "centre", lambda value, mean: value - mean).alias(
        "centred"
    )
    grid_points_df = materialize(
        map_batches(
            points_df.select("space", "depth", "node", centred),
            range_join.place,
            _GRID_POINT_SCHEMA,
        )
    )
    cells_df = grid_points_df.groupBy(*_CELL_KEY).count().filter("count > 1")
    cells_df = materialize(
        cells_df.select(*_CELL_KEY, ceil(col("count") / points_per_part).alias("parts"))
    )
    tiled_df = replicate_to_tiles(join_lookup(grid_points_df, cells_df, _CELL_KEY))
    return map_groups(
        tiled_df,
        [*_CELL_KEY, *TILE_KEY],
        range_join.screen,
        tiled_df.schema.toNullable().toDDL(),
    )
