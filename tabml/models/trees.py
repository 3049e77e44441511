"""Decision trees over binned features: split selection, pruning, prediction and conversion to `pyspark.ml` models."""

import json
import sys
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession

from tabml.sources.reports import write_text_report
from tabml.sources.scratch import new_scratch_folder, scratch_scope
from tabml.sources.tables import create_local_dataframe

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NODE_DATA_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


class Node(NamedTuple):
    """A tree node's class counts and, for internal nodes, the split's gain, feature index and left-child bin mask."""

    class_counts: np.ndarray
    gain: float = 0.0
    slot: int | None = None
    goes_left: np.ndarray | None = None

    @property
    def is_split(self) -> bool:
        """Whether the node has children."""
        return self.slot is not None


# Nodes keyed by ID. The root is node 1, and node n has children 2n and 2n + 1.
Tree = dict[int, Node]


def find_best_split(
    histograms: Mapping[int, np.ndarray], categorical: Collection[int], max_bins: int
) -> tuple[Node, tuple]:
    """Find the split with the highest Gini gain, and return the resulting node and its children's class counts.

    `histograms` maps each candidate feature index to its row counts by bin and class.
    """
    total = next(iter(histograms.values())).sum(axis=0)
    node, child_counts = Node(total), ()
    for feature, histogram in histograms.items():
        num_bins, num_classes = histogram.shape
        is_unordered = (
            feature in categorical and num_classes > 2 and 2**num_bins - 2 <= max_bins
        )
        if is_unordered:
            subsets = (
                np.arange(1, 2 ** (num_bins - 1))[:, None] >> np.arange(num_bins) & 1
            )
            left = subsets @ histogram
        else:
            order = (
                _order_categories(histogram)
                if feature in categorical
                else np.arange(num_bins)
            )
            left = histogram[order[:-1]].cumsum(axis=0)
        right = total - left
        left_frac = left.sum(axis=1) / max(total.sum(), 1)
        gains = (
            (_gini(total) - left_frac * _gini(left) - (1 - left_frac) * _gini(right))
            * (left_frac > 0)
            * (left_frac < 1)
        )
        if gains.max(initial=0) > node.gain:
            best = gains.argmax()
            goes_left = subsets[best] == 1 if is_unordered else order.argsort() <= best
            node = Node(total, float(gains[best]), feature, goes_left)
            child_counts = (left[best], right[best])
    return node, child_counts


def _order_categories(histogram: np.ndarray) -> np.ndarray:
    """Sort categories by class 1 count (binary) or impurity (multiclass), as Spark does when not trying all subsets."""
    sort_keys = histogram[:, 1] if histogram.shape[1] == 2 else _gini(histogram)
    return np.where(histogram.any(axis=1), sort_keys, np.inf).argsort(kind="stable")


def _gini(class_counts: np.ndarray) -> np.ndarray:
    return (
        1
        - np.square(class_counts).sum(axis=-1)
        / np.maximum(class_counts.sum(axis=-1), 1) ** 2
    )


def prune_tree(tree: Tree, max_depth: int, node_id: int = 1) -> Tree:
    """Return `tree` pruned to `max_depth`, root first. As in Spark, merge sibling leaves with the same prediction."""
    node = tree[node_id]
    if node.is_split and node_id.bit_length() <= max_depth:
        descendants = prune_tree(tree, max_depth, 2 * node_id) | prune_tree(
            tree, max_depth, 2 * node_id + 1
        )
        if (
            len(descendants) > 2
            or len({leaf.class_counts.argmax() for leaf in descendants.values()}) > 1
        ):
            return {node_id: node} | descendants
    return {node_id: Node(node.class_counts)}


class TreePredictor:
    """Array representation of a pruned tree for vectorized prediction on binned rows. Leaves point to themselves."""

    def __init__(self, tree: Tree, num_bins: int) -> None:
        index_by_id = {node_id: index for index, node_id in enumerate(tree)}
        counts = np.array([node.class_counts for node in tree.values()])
        self.shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        self.slots = np.array([node.slot or 0 for node in tree.values()])
        self.depth = max(tree).bit_length() - 1
        self.onward = np.arange(len(tree), dtype=np.min_scalar_type(len(tree)))[
            :, None
        ].repeat(num_bins, axis=1)
        for transitions, (node_id, node) in zip(self.onward, tree.items()):
            if node.is_split:
                transitions[: len(node.goes_left)] = np.where(
                    node.goes_left,
                    index_by_id[2 * node_id],
                    index_by_id[2 * node_id + 1],
                )

    def votes(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's class probabilities, given bin indices of shape (features, rows)."""
        rows = np.arange(bins.shape[1])
        node_indices = np.zeros(bins.shape[1], np.intp)
        for _ in range(self.depth):
            bin_indices = bins.take(self.slots.take(node_indices) * len(rows) + rows)
            node_indices = self.onward.take(
                node_indices * self.onward.shape[1] + bin_indices
            ).astype(np.intp)
        return self.shares.take(node_indices, axis=0)


def to_spark_forest(
    spark: SparkSession,
    forest: RandomForestClassifier,
    trees: Sequence[Tree],
    borders: Sequence[np.ndarray],
    categorical: Collection[int],
) -> RandomForestClassificationModel:
    """Convert pruned `trees` to a Spark model with the params of `forest`.

    PySpark cannot construct the model directly, so it is written in Spark's persistence format and loaded back.
    """

    def build_metadata(model_type: str, uid: str, **extra_fields: object) -> str:
        class_name = (
            f"org.apache.spark.ml.classification.{model_type}ClassificationModel"
        )
        base_fields = {
            "class": class_name,
            "uid": uid,
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {**base_fields, "paramMap": {}, "defaultParamMap": {}, **extra_fields}
        )

    def serialize_subtree(tree: Tree, node_id: int, preorder_id: int) -> list[tuple]:
        node = tree[node_id]
        counts = tree[node_id].class_counts
        node_fields = (
            preorder_id,
            float(counts.argmax()),
            float(_gini(counts)),
            counts.tolist(),
            int(counts.sum()),
        )
        if not node.is_split:
            return [(*node_fields, -1.0, -1, -1, (-1, [], -1))]
        left = serialize_subtree(tree, 2 * node_id, preorder_id + 1)
        right = serialize_subtree(tree, 2 * node_id + 1, preorder_id + 1 + len(left))
        left_bins = np.flatnonzero(node.goes_left)
        if node.slot in categorical:
            split = node.slot, left_bins.astype(float).tolist(), len(node.goes_left)
        else:
            split = node.slot, [float(borders[node.slot][left_bins[-1]])], -1
        return [
            (*node_fields, node.gain, left[0][0], right[0][0], split),
            *left,
            *right,
        ]

    param_map = forest.extractParamMap()
    forest_metadata = build_metadata(
        "RandomForest",
        forest.uid,
        paramMap={
            param.name: value
            for param, value in param_map.items()
            if forest.isSet(param)
        },
        defaultParamMap={
            param.name: value
            for param, value in param_map.items()
            if not forest.isSet(param)
        },
        numFeatures=len(borders),
        numClasses=len(trees[0][1].class_counts),
        numTrees=len(trees),
    )
    node_rows = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in serialize_subtree(tree, 1, 0)
    ]
    tree_rows = [
        (tree_id, build_metadata("DecisionTree", f"{forest.uid}_{tree_id}"), 1.0)
        for tree_id in range(len(trees))
    ]
    tables = {
        "data": (node_rows, _NODE_DATA_SCHEMA),
        "treesMetadata": (tree_rows, "treeID int, metadata string, weights double"),
    }
    with scratch_scope():
        model_dir = new_scratch_folder(spark, "forest")
        write_text_report(spark, [forest_metadata], f"{model_dir}/metadata")
        for name, (rows, schema) in tables.items():
            create_local_dataframe(spark, rows, schema).coalesce(1).write.parquet(
                f"{model_dir}/{name}"
            )
        return RandomForestClassificationModel.load(model_dir)
