"""Joint training of multiple random forests using shared passes over a large dataset.

Spark's trainer converts, bins and caches the data again for every fold and candidate. Here it is binned once. One job
per tree level then builds class histograms for all active nodes of all trees and shuffles them by tree to select
splits, using the same rules as Spark. Smaller or shallower forests are subsets of the largest one, so they need no
extra training. Holdout rows are also predicted from their binned features, in one pass for all folds and candidates.
"""

import math
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import cache, partial
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark import RDD, TaskContext, cloudpickle
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tabml.models.blocks import Rows, cached_blocks
from tabml.models.trees import (
    Node,
    Tree,
    TreePredictor,
    to_spark_forest,
    find_best_split,
    prune_tree,
)
from tabml.models.tuning import Fit, JointFitter, Metric
from tabml.operators.layout import run_concurrently

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FEATURES = "indexed_features"
# As in Spark, bin edges are computed from a sample of about this many rows, or max_bins squared if that is larger.
_BINNING_SAMPLE_ROWS = 10_000
_BATCHES_PER_BLOCK = 32
# Votes (rows x classes) per batch, sized to stay in the CPU cache while they are summed across trees.
_PREDICTION_BATCH_SIZE = 1 << 16
# Inverse CDF of Poisson(1) at 65,536 evenly spaced quantiles. A lookup is ten times as fast as sampling directly.
_POISSON_WEIGHT_TABLE = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


class _TreeConfig(NamedTuple):
    """The parameters that determine how a single tree is trained."""

    max_bins: int
    holdout: int | None
    seed: int
    number: int
    bootstrap: bool
    slots_per_node: int


class _TreeState(NamedTuple):
    """Task-local training state of a tree: its current splits and the histograms of its active nodes."""

    holdout: int | None
    splits: Mapping[int, tuple]
    tables: Mapping[int, dict]


class _FittedForest(NamedTuple):
    """An estimator, its holdout index and the pruned trees trained for them."""

    forest: RandomForestClassifier
    holdout: int | None
    trees: list[Tree]


@contextmanager
def joint_forests(
    train: DataFrame,
    holdouts: Sequence[Column],
    classes: int,
    categories: Mapping[int, int],
    seed: int,
) -> Iterator[JointFitter]:
    """Yield a `JointFitter` that trains random forests on the `indexed_features` of `train` using Gini impurity.

    `categories` maps each categorical feature index to its cardinality. Like the categories, the bins are computed
    without the labels and are shared by all holdouts.
    """
    spark = train.sparkSession
    row_count = train.count()
    with ExitStack() as stack:

        @cache
        def get_binned_data(max_bins: int) -> tuple[RDD, list[np.ndarray]]:
            borders = _compute_bin_edges(train, row_count, categories, max_bins, seed)
            return (
                stack.enter_context(
                    cached_blocks(train, _FEATURES, holdouts, partial(_pack, borders))
                ),
                borders,
            )

        def train_forests(fits: Sequence[Fit]) -> list[_FittedForest]:
            depths_by_max_bins, trees = defaultdict(dict), {}
            fit_configs = [
                _build_tree_configs(
                    forest, holdout, len(get_binned_data(forest.getMaxBins())[1])
                )
                for forest, holdout in fits
            ]
            for (forest, _), configs in zip(fits, fit_configs):
                max_depths = depths_by_max_bins[forest.getMaxBins()]
                max_depths |= {
                    config: max(forest.getMaxDepth(), max_depths.get(config, 0))
                    for config in configs
                }
            for max_bins, configs in depths_by_max_bins.items():
                trees |= _grow(
                    *get_binned_data(max_bins), configs, classes, set(categories)
                )
            return [
                _FittedForest(
                    forest,
                    holdout,
                    [
                        prune_tree(trees[config], forest.getMaxDepth())
                        for config in configs
                    ],
                )
                for (forest, holdout), configs in zip(fits, fit_configs)
            ]

        def build_model(fitted: _FittedForest) -> RandomForestClassificationModel:
            return to_spark_forest(
                spark,
                fitted.forest,
                fitted.trees,
                get_binned_data(fitted.forest.getMaxBins())[1],
                categories,
            )

        def score_holdout(fitted: _FittedForest, metric: Metric) -> float | None:
            return metric.of(
                build_model(fitted).transform(train.filter(holdouts[fitted.holdout]))
            )

        def score_forests(
            fits: Sequence[_FittedForest], metric: Metric
        ) -> list[float | None]:
            if not metric.follows_from_counts:
                return run_concurrently(
                    spark, [partial(score_holdout, fitted, metric) for fitted in fits]
                )
            predictors_by_max_bins, scores = defaultdict(dict), {}
            for fit_index, (forest, holdout, trees) in enumerate(fits):
                num_bins = max(map(len, get_binned_data(forest.getMaxBins())[1])) + 1
                predictors_by_max_bins[forest.getMaxBins()][fit_index] = holdout, [
                    TreePredictor(tree, num_bins) for tree in trees
                ]
            for max_bins, predictors in predictors_by_max_bins.items():
                counts_rdd = get_binned_data(max_bins)[0].mapPartitions(
                    partial(_count_predictions, predictors, classes)
                )
                counts_df = spark.createDataFrame(
                    counts_rdd, "fit int, label int, prediction int, row_count bigint"
                )
                scores |= metric.of_counts(counts_df, "fit")
            return [scores.get(fit_index) for fit_index in range(len(fits))]

        yield JointFitter(
            train_forests,
            score_forests,
            lambda fits: run_concurrently(
                spark, [partial(build_model, fitted) for fitted in fits]
            ),
        )


def _build_tree_configs(
    forest: RandomForestClassifier, holdout: int | None, num_features: int
) -> list[_TreeConfig]:
    num_trees = forest.getNumTrees()
    seed = forest.getSeed() % (1 << 64)
    features_per_node = (
        num_features if num_trees == 1 else math.ceil(math.sqrt(num_features))
    )
    return [
        _TreeConfig(
            forest.getMaxBins(),
            holdout,
            seed,
            i,
            forest.getBootstrap(),
            features_per_node,
        )
        for i in range(num_trees)
    ]


def _compute_bin_edges(
    train: DataFrame,
    row_count: int,
    categories: Mapping[int, int],
    max_bins: int,
    seed: int,
) -> list[np.ndarray]:
    """Return each feature's upper bin edges, excluding that of the last bin.

    Categorical features get one bin per category; continuous features get approximately equal-frequency bins.
    """
    fraction = min(1.0, max(_BINNING_SAMPLE_ROWS, max_bins**2) / row_count)
    sample_df = (
        train.select(_FEATURES)
        .sample(fraction=fraction, seed=seed)
        .select(vector_to_array(col(_FEATURES)))
    )
    borders = []
    for feature, column in enumerate(
        np.array([row[0] for row in sample_df.collect()]).T
    ):
        values, counts = np.unique(column, return_counts=True)
        midpoints = (values[:-1] + values[1:]) / 2
        if feature in categories:
            midpoints = np.arange(categories[feature] - 1) + 0.5
        elif len(values) > max_bins:
            edge_indices, stride = [], len(column) / max_bins
            for index, midrank in enumerate(np.cumsum(counts[:-1]) + counts[1:] / 2):
                if midrank > stride * (len(edge_indices) + 1):
                    edge_indices.append(index)
            midpoints = midpoints[edge_indices]
        borders.append(midpoints)
    return borders


def _pack(borders: list[np.ndarray], batches: Iterator[Rows]) -> Iterator[tuple]:
    """Bin the features and combine batches into blocks, each with an ID that seeds its bootstrap sampling."""
    dtype = np.min_scalar_type(max(map(len, borders)))
    binned_batches = (
        (
            holdouts.copy(),
            labels.copy(),
            np.array(list(map(np.searchsorted, borders, values.T)), dtype),
        )
        for holdouts, labels, values in batches
    )
    for block_index, group in enumerate(
        iter(lambda: list(islice(binned_batches, _BATCHES_PER_BLOCK)), [])
    ):
        yield (TaskContext.get().partitionId(), block_index), *(
            np.concatenate(arrays, axis=-1) for arrays in zip(*group)
        )


def _grow(
    blocks: RDD,
    borders: list[np.ndarray],
    depths: Mapping[_TreeConfig, int],
    classes: int,
    categorical: set[int],
) -> dict[_TreeConfig, Tree]:
    sizes = [len(edges) + 1 for edges in borders]
    trees: dict[_TreeConfig, Tree] = {config: {} for config in depths}
    active_nodes = {config: [1] for config in depths}
    while active_nodes:
        work = [
            (
                config,
                {
                    node_id: (node.slot, node.goes_left)
                    for node_id, node in trees[config].items()
                    if node.is_split
                },
                {
                    node_id: _sample_node_slots(config, node_id, len(sizes))
                    for node_id in node_ids
                },
            )
            for config, node_ids in active_nodes.items()
        ]
        counts = blocks.mapPartitions(partial(_count, work, sizes, classes))
        counts_by_tree = counts.partitionBy(
            min(len(work), blocks.context.defaultParallelism), int
        )
        best_splits = counts_by_tree.mapPartitions(
            partial(_find_node_splits, work, sizes, classes, categorical)
        ).collect()
        active_nodes = defaultdict(list)
        for tree_index, node_id, node, child_counts in best_splits:
            config = work[tree_index][0]
            trees[config][node_id] = node
            for child_id, class_counts in enumerate(child_counts, 2 * node_id):
                trees[config][child_id] = Node(class_counts)
                if (
                    child_id.bit_length() <= depths[config]
                    and np.count_nonzero(class_counts) > 1
                ):
                    active_nodes[config].append(child_id)
    return trees


def _sample_node_slots(config: _TreeConfig, node: int, num_features: int) -> list[int]:
    rng = np.random.default_rng([0, config.seed, config.number, node])
    return sorted(rng.permutation(num_features)[: config.slots_per_node].tolist())


def _count(
    work: list[tuple], sizes: list[int], classes: int, blocks: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield each tree's class counts per bin for every candidate feature of its active nodes."""
    blocks = list(blocks)
    tree_groups = defaultdict(dict)
    for tree_index, tree in enumerate(work):
        tree_groups[tree[0]._replace(holdout=None)][tree_index] = tree
    for shared_config, trees in tree_groups.items():
        counts, states = {}, []
        for tree_index, (config, splits, node_features) in trees.items():
            counts[tree_index] = np.zeros(
                (
                    sum(
                        sizes[feature]
                        for features in node_features.values()
                        for feature in features
                    ),
                    classes,
                )
            )
            states.append(
                _TreeState(
                    config.holdout,
                    splits,
                    _get_node_histograms(counts[tree_index], node_features, sizes),
                )
            )
        for block in blocks:
            _update_histograms(shared_config, states, classes, block)
        for tree_index, tree_counts in counts.items():
            yield tree_index, tree_counts.astype(
                np.min_scalar_type(int(tree_counts.max()))
            )


def _update_histograms(
    config: _TreeConfig, states: list[_TreeState], classes: int, block: tuple
) -> None:
    """Accumulate a block into the histograms of trees whose configs differ only in their holdout.

    When several trees reach a node through the same splits, its rows are aggregated once, grouped by holdout. Each
    tree then adds the total minus the counts for its own holdout.
    """
    block_id, holdouts, labels, bins = block
    get_weights = cache(
        lambda holdout: _sample_bootstrap_weights(
            config._replace(holdout=holdout), block_id, holdouts
        )
    )
    num_groups = max(holdouts.max(), *(state.holdout or 0 for state in states)) + 2
    for node_id, rows, node_states in _group_rows_by_node(
        np.flatnonzero(get_weights(None) > 0), bins, states
    ):
        node_labels = labels.take(rows).astype(np.intp)
        is_shared = len(node_states) > 1
        weights = (
            get_weights(None if is_shared else node_states[0].holdout)
            .take(rows)
            .astype(float)
        )
        group_ids = np.add(holdouts.take(rows), 1, dtype=np.intp) if is_shared else None
        for feature, histogram in node_states[0].tables[node_id].items():
            flat_indices = np.multiply(bins[feature].take(rows), classes, dtype=np.intp)
            flat_indices += node_labels
            if not is_shared:
                histogram += np.bincount(flat_indices, weights, histogram.size).reshape(
                    histogram.shape
                )
                continue
            flat_indices += group_ids * histogram.size
            group_counts = np.bincount(
                flat_indices, weights, num_groups * histogram.size
            ).reshape(num_groups, *histogram.shape)
            total = group_counts.sum(axis=0)
            for holdout, _, histograms in node_states:
                histograms[node_id][feature] += (
                    total if holdout is None else total - group_counts[holdout + 1]
                )


def _sample_bootstrap_weights(
    config: _TreeConfig, block_id: tuple[int, int], holdouts: np.ndarray
) -> np.ndarray:
    """Return a tree's sample weight for each row of a block, deterministic across passes and task retries."""
    weights = np.ones(len(holdouts), np.uint8)
    if config.bootstrap:
        rng = np.random.default_rng([1, config.seed, config.number, *block_id])
        weights = _POISSON_WEIGHT_TABLE.take(
            rng.integers(
                len(_POISSON_WEIGHT_TABLE), size=len(holdouts), dtype=np.uint16
            )
        )
    return weights if config.holdout is None else weights * (holdouts != config.holdout)


def _group_rows_by_node(
    rows: np.ndarray, bins: np.ndarray, states: list[_TreeState]
) -> Iterator[tuple]:
    """Yield each active node's ID, its row indices and the states of the trees that reach it via the same splits."""
    stack = [(1, rows, states)]
    while stack:
        node_id, rows, node_states = stack.pop()
        if len(rows) and (
            active_states := [state for state in node_states if node_id in state.tables]
        ):
            yield node_id, rows, active_states
        states_by_split = defaultdict(list)
        for state in node_states:
            if node_id in state.splits:
                feature, goes_left = state.splits[node_id]
                states_by_split[feature, goes_left.tobytes()].append(state)
        for group in states_by_split.values():
            feature, goes_left = group[0].splits[node_id]
            is_left = goes_left.take(bins[feature].take(rows))
            stack += [
                (2 * node_id, rows.compress(is_left), group),
                (2 * node_id + 1, rows.compress(~is_left), group),
            ]


def _get_node_histograms(
    counts: np.ndarray, wanted: Mapping[int, list[int]], sizes: list[int]
) -> dict[int, dict]:
    """Return views into a tree's `counts` array, keyed by node ID and feature index."""
    views = iter(
        np.split(
            counts,
            np.cumsum(
                [sizes[feature] for features in wanted.values() for feature in features]
            ),
        )
    )
    return {
        node_id: {feature: next(views) for feature in features}
        for node_id, features in wanted.items()
    }


def _find_node_splits(
    work: list[tuple],
    sizes: list[int],
    classes: int,
    categorical: set[int],
    counts: Iterator[tuple],
) -> Iterator[tuple]:
    totals = defaultdict(float)
    for tree_index, partial_counts in counts:
        totals[tree_index] += partial_counts.astype(float)
    for tree_index, total in totals.items():
        config, _, node_features = work[tree_index]
        for node_id, histograms in _get_node_histograms(
            total, node_features, sizes
        ).items():
            yield tree_index, node_id, *find_best_split(
                histograms, categorical, config.max_bins
            )


def _count_predictions(
    fits: Mapping[int, tuple], classes: int, blocks: Iterator[tuple]
) -> Iterator[tuple]:
    """Count holdout rows by label and prediction for each fit, given as a (holdout, tree predictors) pair."""
    counts = Counter()
    batch_size = math.ceil(_PREDICTION_BATCH_SIZE / classes)
    for _, holdouts, labels, bins in blocks:
        for fit_index, (holdout, predictors) in fits.items():
            rows = np.flatnonzero(holdouts == holdout)
            flat_indices = labels.take(rows).astype(np.int64) * classes
            for start in range(0, len(rows), batch_size):
                batch = bins.take(rows[start : start + batch_size], axis=1)
                flat_indices[start : start + batch_size] += sum(
                    predictor.votes(batch) for predictor in predictors
                ).argmax(axis=1)
            for flat_index, count in np.transpose(
                np.unique(flat_indices, return_counts=True)
            ).tolist():
                counts[fit_index, flat_index] += count
    return (
        (fit_index, *divmod(flat_index, classes), count)
        for (fit_index, flat_index), count in counts.items()
    )
