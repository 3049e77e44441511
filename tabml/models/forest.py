"""Random forest classifiers trained on encoded features.

The `label` column must contain either binary labels (0 and 1) or strings in the encoder's vocabulary.
"""

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, element_at, expr, get, lit, transform

from tabml.functions.sampling import DEFAULT_SEED
from tabml.functions.vectors import class_metadata
from tabml.models.encoding import FeatureEncoder
from tabml.models.joint_forests import joint_forests
from tabml.models.tuning import (
    ExperimentConfig,
    Metric,
    ModelSelectionResult,
    TaskSizing,
    select_model,
)
from tabml.operators.layout import cached
from tabml.operators.slots import MAX_CATEGORIES, fit_slot_categories
from tabml.sources.filesystem import read_metadata, write_note
from tabml.sources.scratch import materialize

_ROWS_PER_TASK = {"min_rows": 5_000, "max_rows": 500_000}
# Beyond this depth, caching each row's node ID is faster than traversing from the root at every level.
_SHALLOW_DEPTH = 5
# Below this many rows per fit, starting Python tasks at every level outweighs the savings, so Spark's trainer is used.
JOINT_FROM_ROWS = 200_000


@dataclass(frozen=True)
class ForestGrid:
    """Random forest hyperparameter grid. Every combination is a candidate.

    All candidates treat a feature as categorical if it has at most `max_categories` distinct values.
    """

    num_trees: Sequence[int] = (10,)
    max_depth: Sequence[int] = (5,)
    max_bins: Sequence[int] = (100,)
    max_categories: int = MAX_CATEGORIES

    def estimators(self, seed: int) -> list[RandomForestClassifier]:
        """Return one estimator per combination, with the last hyperparameter varying fastest."""
        return [
            RandomForestClassifier(
                featuresCol="indexed_features",
                numTrees=num_trees,
                maxDepth=max_depth,
                maxBins=max_bins,
                seed=seed,
                cacheNodeIds=max_depth > _SHALLOW_DEPTH,
            )
            for num_trees, max_depth, max_bins in product(
                self.num_trees, self.max_depth, self.max_bins
            )
        ]


@dataclass(frozen=True)
class Forest:
    """A fitted model ready for scoring: the feature encoder and a pipeline of the category indexer and random forest.

    `selection` holds the model selection result and is not persisted.
    """

    encoder: FeatureEncoder
    pipeline: PipelineModel
    selection: ModelSelectionResult | None = None

    @property
    def trees(self) -> RandomForestClassificationModel:
        """The fitted random forest model."""
        return self.pipeline.stages[-1]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add `predicted_label` and, for 0/1 labels, the positive class `probability`."""
        scored_df = self.pipeline.transform(self.encoder.transform(rows, finite=True))
        return _decode(self.encoder, scored_df, rows.columns)

    def labels(self) -> list[str]:
        """Return the string labels in lexicographic order."""
        return sorted(self._class_numbers())

    def probabilities(self, rows: DataFrame, smoothing: float = 0.0) -> DataFrame:
        """Add `probabilities` in `labels` order, and the most probable label (the first on ties) as `predicted_label`.

        A `smoothing` fraction of the probability mass is distributed uniformly, because trees assign zero probability
        to labels that their leaves did not see during training.
        """
        label_to_index = self._class_numbers()
        labels = self.labels()
        scored_df = self.pipeline.transform(self.encoder.transform(rows, finite=True))
        scored_df = scored_df.withColumn(
            "by_class", vector_to_array(col("probability"))
        )
        class_indices = lit([label_to_index[label] for label in labels])
        uniform_mass = smoothing / len(labels)
        smoothed = transform(
            class_indices,
            lambda index: (1 - smoothing) * get("by_class", index) + uniform_mass,
        )
        top_label = element_at(
            lit(labels),
            expr("int(array_position(probabilities, array_max(probabilities)))"),
        )
        return scored_df.select(
            *rows.columns, smoothed.alias("probabilities")
        ).withColumn("predicted_label", top_label)

    def _class_numbers(self) -> dict[str, int]:
        labels_df = self.encoder.vocabulary.table.filter("column_name = 'label'")
        return dict(labels_df.selectExpr("column_value", "int(value_index)").collect())

    def save(self, path: str) -> None:
        """Save the forest and its vocabularies under `path`."""
        spark = self.encoder.vocabulary.table.sparkSession
        write_note(spark, f"{path}/complete.json", False)
        self.encoder.save(path)
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        write_note(spark, f"{path}/complete.json", True)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether a `save` to `path` completed successfully."""
        return bool(read_metadata(spark, f"{path}/complete.json"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        """Load a saved forest from the self-contained directory `path`."""
        if not cls.is_saved(spark, path):
            raise FileNotFoundError(f"{path} holds no completely saved forest")
        return cls(
            FeatureEncoder.load(spark, path), PipelineModel.load(f"{path}/pipeline")
        )


@dataclass(frozen=True)
class ForestRun:
    """A fitted forest and its evaluation results.

    `predictions` contains each row's key, `label` and `split`, plus the columns added by `Forest.predict`.
    """

    forest: Forest
    predictions: DataFrame
    metric: Metric
    scores: dict[str, float | None]

    @property
    def selection(self) -> ModelSelectionResult:
        """The forest's model selection result."""
        return self.forest.selection


def fit_forest(
    rows: DataFrame,
    encoder: FeatureEncoder,
    key: Sequence[str],
    grid: ForestGrid = ForestGrid(),
    seed: int = DEFAULT_SEED,
) -> Forest:
    """Fit a forest on all rows of a materialized table. The `key` columns identify a row, apart from duplicates."""
    training = _Training(
        rows, encoder, key, ExperimentConfig(train_ratio=1.0, seed=seed)
    )
    with cached(training.examples):
        return training.fit(grid, Metric.multiclass())


def train_and_test_forest(
    rows: DataFrame,
    encoder: FeatureEncoder,
    key: Sequence[str],
    metric: Metric,
    grid: ForestGrid = ForestGrid(),
    experiment: ExperimentConfig = ExperimentConfig(),
) -> ForestRun:
    """Tune and fit a forest on the training split only, then score all rows and evaluate both splits."""
    training = _Training(rows, encoder, key, experiment)
    with cached(training.examples) as examples:
        forest = training.fit(grid, metric)
        scored_df = forest.pipeline.transform(examples).withColumn(
            "label", col("given_label")
        )
        predictions = materialize(_decode(encoder, scored_df, [*key, "label", "split"]))
    scores = metric.by_split(
        predictions.withColumnRenamed("predicted_label", "prediction")
    )
    return ForestRun(forest, predictions, metric, scores)


class _Training:
    """Holds an experiment's encoded `examples`, with class indices in `label`, and fits forests on them."""

    def __init__(
        self,
        rows: DataFrame,
        encoder: FeatureEncoder,
        key: Sequence[str],
        experiment: ExperimentConfig,
    ) -> None:
        self.encoder = encoder
        self.seed = experiment.seed
        self.holdouts = experiment.holdouts(key)
        self.sizing = TaskSizing.of(
            rows, **_ROWS_PER_TASK, partitions=experiment.partitions
        )
        encoded_df = encoder.transform(self.sizing.arrange(rows, key), finite=True)
        if _has_text_labels(encoder):
            encoded_df = encoder.vocabulary.encode(
                encoded_df, {"label": "class_number"}
            )
        else:
            encoded_df = encoded_df.withColumn(
                "class_number", col("label").cast("double")
            )
        self.classes = max(2, encoder.vocabulary.sizes.get("label", 2))
        self.examples = encoded_df.select(
            *key,
            col("label").alias("given_label"),
            col("class_number").alias("label", metadata=class_metadata(self.classes)),
            experiment.split(key).alias("split"),
            "features",
        )

    def fit(self, grid: ForestGrid, metric: Metric) -> Forest:
        is_train = col("split") == "train"
        train_filters = [
            is_train,
            *(is_train & ~is_held_out for is_held_out in self.holdouts),
        ]
        min_train_rows = min(
            self.examples.agg(*map(count_if, train_filters)).collect()[0]
        )
        if not min_train_rows:
            raise ValueError("there are no usable rows to train on")
        indexer = fit_slot_categories(self.examples, grid.max_categories)
        for slot, values in indexer.categoryMaps.items():
            if len(values) > min(min_train_rows, *grid.max_bins):
                raise ValueError(
                    f"the categorical feature {self.encoder.layout.slots[slot]} has {len(values)} values and needs as "
                    f"many bins and training rows, but a fit has {min(grid.max_bins)} bins and {min_train_rows} rows; "
                    "raise max_bins or lower max_categories"
                )
        train = indexer.transform(self.examples.filter(is_train))
        arities = {slot: len(values) for slot, values in indexer.categoryMaps.items()}
        is_joint = self.holdouts and min_train_rows >= JOINT_FROM_ROWS
        with (
            joint_forests(train, self.holdouts, self.classes, arities, self.seed)
            if is_joint
            else nullcontext()
        ) as fit:
            selection = select_model(
                grid.estimators(self.seed),
                train,
                self.holdouts,
                metric,
                self.sizing,
                fit,
            )
        # Unseen categories only occur at scoring time. Trees route them to an existing branch, so they need no bin.
        scoring_indexer = indexer.copy({indexer.handleInvalid: "keep"})
        return Forest(
            self.encoder, PipelineModel([scoring_indexer, selection.model]), selection
        )


def _has_text_labels(encoder: FeatureEncoder) -> bool:
    return "label" in encoder.vocabulary.sizes


def _decode(
    encoder: FeatureEncoder, scored_df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    if _has_text_labels(encoder):
        decoded_df = encoder.vocabulary.decode(
            scored_df, "label", "prediction", "predicted_label"
        )
        return decoded_df.select(*keep, "predicted_label")
    return scored_df.select(
        *keep,
        col("prediction").cast("int").alias("predicted_label"),
        vector_to_array(col("probability"))[1].alias("probability"),
    )
