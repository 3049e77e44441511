"""Summarize fitted models as DataFrames and text."""

from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.sql import DataFrame, SparkSession

from tabml.models.forest import Forest
from tabml.models.tuning import ModelSelectionResult
from tabml.sources.scratch import new_persistent_folder
from tabml.sources.tables import create_local_dataframe

_NODE_SCHEMA = "tree int, node int, weight double, positive_share double, slot int, threshold double, left_values array<double>"


def tree_table(spark: SparkSession, forest: Forest) -> DataFrame:
    """Return one row per node of a forest with 0/1 labels: its training `weight`, weighted `positive_share` and split.

    The root is node 1, and node n has children 2n and 2n + 1. Rows go to 2n if their value in `slot` is at most
    `threshold` or is in `left_values`. PySpark does not expose tree nodes, so they are read from the saved model.
    The number of nodes collected is bounded by the hyperparameters, regardless of data size.
    """
    model_dir = new_persistent_folder(spark, "trees")
    forest.trees.save(model_dir)
    nodes = {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(f"{model_dir}/data").collect()
    }
    slot_values = {
        slot: {index: value for value, index in category_map.items()}
        for slot, category_map in forest.pipeline.stages[0].categoryMaps.items()
    }
    rows = []
    stack = [(tree_id, 0, 1) for tree_id in range(forest.trees.getNumTrees)]
    while stack:
        tree_id, saved_id, node_id = stack.pop()
        node = nodes[tree_id, saved_id]
        slot = threshold = left_values = None
        if node.leftChild >= 0:
            stack += [
                (tree_id, node.leftChild, 2 * node_id),
                (tree_id, node.rightChild, 2 * node_id + 1),
            ]
            slot, split_values = (
                node.split.featureIndex,
                node.split.leftCategoriesOrThreshold,
            )
            if node.split.numCategories < 0:
                threshold = split_values[0]
            else:
                left_values = sorted(
                    slot_values[slot][int(index)] for index in split_values
                )
        weight = sum(node.impurityStats)
        positive_share = node.impurityStats[1] / weight if weight else None
        rows.append(
            (tree_id, node_id, weight, positive_share, slot, threshold, left_values)
        )
    return create_local_dataframe(spark, sorted(rows), _NODE_SCHEMA)


def feature_importances(spark: SparkSession, forest: Forest) -> DataFrame:
    """Return `slot, feature, importance`, where importance is the normalized impurity decrease averaged over trees."""
    importances = forest.trees.featureImportances.toArray().tolist()
    rows = [
        (slot, name, importances[slot])
        for slot, name in enumerate(forest.encoder.layout.slots)
    ]
    return create_local_dataframe(
        spark, rows, "slot int, feature string, importance double"
    )


def loss_curve(
    spark: SparkSession, model: MultilayerPerceptronClassificationModel
) -> DataFrame:
    """Return `iteration, loss` for a newly fitted network, starting with the loss at the initial weights."""
    return create_local_dataframe(
        spark,
        list(enumerate(model.summary().objectiveHistory)),
        "iteration int, loss double",
    )


def forest_parameters(selection: ModelSelectionResult) -> list[str]:
    """Return all parameters of the best forest model and its estimator, with descriptions."""
    return [
        "RfTransformerParams",
        selection.model.explainParams(),
        "RfEstimatorParams",
        selection.estimator.explainParams(),
    ]


def network_details(selection: ModelSelectionResult) -> list[str]:
    """Return the best network's parameters as `name : value` lines."""
    best_estimator = selection.estimator
    details = {
        "Blocksize": best_estimator.getBlockSize(),
        "Iterations": best_estimator.getMaxIter(),
        "Layers": ",".join(map(str, best_estimator.getLayers())),
        "Features Col": best_estimator.getFeaturesCol(),
        "Label Col": best_estimator.getLabelCol(),
        "Prediction Col": best_estimator.getPredictionCol(),
        "Tolerance": best_estimator.getTol(),
        "Seed": best_estimator.getSeed(),
    }
    return [f"{name} : {value}" for name, value in details.items()]
