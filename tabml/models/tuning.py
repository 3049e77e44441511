"""Train/test splitting, cross-validation and model selection."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from statistics import fmean
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from tabml.functions.sampling import DEFAULT_SEED, draw, assign_fold, assign_split
from tabml.operators.curves import area_under_roc
from tabml.operators.layout import run_concurrently
from tabml.operators.metrics import (
    BINARY_METRICS,
    MULTICLASS_METRICS,
    binary_metrics,
    multiclass_metrics,
)

# A candidate estimator and the index of the holdout to exclude from training, or None to fit on all training rows.
Fit = tuple[Estimator, int | None]


@dataclass(frozen=True)
class Metric:
    """An evaluation metric (higher is better), read from `column` of the DataFrame returned by `summarize`."""

    name: str
    summarize: Callable[..., DataFrame]
    column: str

    @classmethod
    def binary(cls, name: str = "areaUnderROC") -> "Metric":
        """Create an area-under-curve metric over predicted labels, or over probabilities for `probabilityROC`."""
        column = _resolve_metric({**BINARY_METRICS, "probabilityROC": "area"}, name)
        summarize = (
            binary_metrics
            if name in BINARY_METRICS
            else partial(area_under_roc, score="probability")
        )
        return cls(name, summarize, column)

    @classmethod
    def multiclass(cls, name: str = "precision") -> "Metric":
        """Create a multiclass metric: accuracy, or a per-class metric weighted by class support."""
        return cls(name, multiclass_metrics, _resolve_metric(MULTICLASS_METRICS, name))

    @property
    def follows_from_counts(self) -> bool:
        """Whether the metric can be computed from the confusion matrix alone."""
        return self.summarize in (binary_metrics, multiclass_metrics)

    def of_counts(self, counts: DataFrame, by: str) -> dict[Any, float | None]:
        """Compute the metric per `by` group from confusion matrix rows with `label`, `prediction` and `row_count`."""
        return dict(
            self.summarize(counts, by=[by], weight="row_count")
            .select(by, self.column)
            .collect()
        )

    def of(self, predictions: DataFrame) -> float | None:
        """Compute the metric over all rows, returning None if it is undefined."""
        return self.summarize(predictions, by=()).collect()[0][self.column]

    def by_split(self, predictions: DataFrame) -> dict[str, float | None]:
        """Compute the metric separately for the `train` and `test` splits."""
        split_scores = (
            self.summarize(predictions, by=["split"])
            .select("split", self.column)
            .collect()
        )
        return {"train": None, "test": None, **dict(split_scores)}


@dataclass(frozen=True)
class JointFitter:
    """Fits multiple estimators in shared passes over the data.

    `score` evaluates the results of `train` on their holdouts, and `models` converts them to Spark models.
    """

    train: Callable[[Sequence[Fit]], Sequence[Any]]
    score: Callable[[Sequence[Any], Metric], Sequence[float | None]]
    models: Callable[[Sequence[Any]], Sequence[Model]]

    def __call__(self, fits: Sequence[Fit]) -> Sequence[Model]:
        """Train and return one model per fit."""
        return self.models(self.train(fits))


def _resolve_metric(metrics: dict[str, str], name: str) -> str:
    if name not in metrics:
        raise ValueError(f"unknown metric {name!r}; choose one of {', '.join(metrics)}")
    return metrics[name]


@dataclass(frozen=True)
class ExperimentConfig:
    """Data splitting and validation settings for an experiment.

    `train_ratio` is the fraction of rows used for training; the rest form the test set. Hyperparameters are compared
    within the training set: by cross-validation if `folds` is set, or by fitting on a `fit_ratio` fraction and
    validating on the remainder. A positive `partitions` overrides the number of training tasks.
    """

    train_ratio: float = 0.8
    folds: int | None = None
    fit_ratio: float | None = None
    seed: int = DEFAULT_SEED
    partitions: int = 0

    def split(self, key: Sequence[str]) -> Column:
        """Return a column that assigns each row to `train` or `test`."""
        return assign_split(key, self.train_ratio, self.seed)

    def holdouts(self, key: Sequence[str]) -> list[Column]:
        """Return one predicate per validation set, selecting its holdout rows."""
        if self.folds is not None:
            fold = assign_fold(key, self.folds, self.seed)
            return [fold == fold_index for fold_index in range(self.folds)]
        if self.fit_ratio is not None:
            return [draw(key, self.seed, "validation") >= self.fit_ratio]
        return []


TRAIN_ON_ALL_ROWS = ExperimentConfig(train_ratio=1.0)


@dataclass(frozen=True)
class TaskSizing:
    """Task count bounds for a fit: `most` when it runs alone, and at least `fewest` when fits run concurrently.

    Training runs many short jobs, so each task needs enough rows to justify its scheduling overhead while still
    fitting in memory.
    """

    fewest: int
    most: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        min_rows: int,
        max_rows: int,
        partitions: int = 0,
        row_count: int | None = None,
    ) -> "TaskSizing":
        """Derive task count bounds from the row count, unless a positive `partitions` overrides them.

        If `row_count` is omitted, `rows` is counted, so it should be cheap to count.
        """
        if partitions > 0:
            return cls(partitions, partitions)
        row_count = rows.count() if row_count is None else row_count
        cores = rows.sparkSession.sparkContext.defaultParallelism
        min_tasks = max(1, math.ceil(row_count / max_rows))
        core_aligned_tasks = math.ceil(min_tasks / cores) * cores
        return cls(
            min_tasks, max(min_tasks, min(core_aligned_tasks, row_count // min_rows))
        )

    def sharing(self, cores: int, fits: int) -> int:
        """Return the task count per concurrent fit. Data with more partitions than cores keeps its partitioning."""
        return (
            self.most
            if self.most > cores
            else min(self.most, max(self.fewest, math.ceil(cores / fits)))
        )

    def arrange(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Repartition round-robin, which also spreads duplicates evenly, and sort each partition by the hash of `key`.

        A seed then reproduces the same model for the same files and task count. A different layout distributes rows
        differently, which changes the trees' random sampling but not the train/test split or the folds.
        """
        return rows.repartition(self.most).sortWithinPartitions(xxhash64(*key))


@dataclass(frozen=True)
class ModelSelectionResult:
    """The candidates, their mean validation scores, and the best one's index and model fitted on all training rows."""

    candidates: Sequence[Estimator]
    scores: Sequence[float | None]
    best: int
    model: Model

    @property
    def estimator(self) -> Estimator:
        """The best estimator."""
        return self.candidates[self.best]

    @property
    def score(self) -> float | None:
        """The best estimator's validation score, or None if no validation was performed."""
        return self.scores[self.best]


def select_model(
    candidates: Sequence[Estimator],
    train: DataFrame,
    holdouts: Sequence[Column],
    metric: Metric,
    sizing: TaskSizing,
    joint_fitter: JointFitter | None = None,
) -> ModelSelectionResult:
    """Evaluate every candidate on the same holdouts and fit the best on all of `train`, taking the first on ties.

    Spark's tuners fail on an empty fold, and their splits depend on row order. Here, holdouts on which the metric is
    undefined are excluded from the mean. Fits run with enough concurrency to keep the cores busy, or in shared passes
    over the data if `joint_fitter` is provided.
    """
    if len(candidates) != 1 and not (candidates and holdouts):
        raise ValueError(
            "give one combination of settings, or several and a way to validate them"
        )
    if joint_fitter:
        return _select_jointly(candidates, len(holdouts), metric, joint_fitter)
    if not holdouts:
        return ModelSelectionResult(candidates, [None], 0, candidates[0].fit(train))
    spark = train.sparkSession
    cores = spark.sparkContext.defaultParallelism
    num_tasks = sizing.sharing(cores, fits=len(candidates) * len(holdouts))
    coalesced_df = train.coalesce(num_tasks)
    parallelism = math.ceil(2 * cores / num_tasks)

    def fit_and_score(candidate: Estimator, is_holdout: Column) -> float | None:
        return metric.of(
            candidate.fit(coalesced_df.filter(~is_holdout)).transform(
                coalesced_df.filter(is_holdout)
            )
        )

    actions = [
        partial(fit_and_score, candidate.copy(), is_holdout)
        for candidate in candidates
        for is_holdout in holdouts
    ]
    if len(candidates) == 1:
        # A single candidate is always selected, so its final fit can run concurrently with validation.
        model, *holdout_scores = run_concurrently(
            spark, [partial(candidates[0].fit, coalesced_df), *actions], parallelism
        )
        return ModelSelectionResult(candidates, [_mean(holdout_scores)], 0, model)
    scores, best = _rank_candidates(
        run_concurrently(spark, actions, parallelism), len(candidates)
    )
    return ModelSelectionResult(candidates, scores, best, candidates[best].fit(train))


def _select_jointly(
    candidates: Sequence[Estimator],
    num_holdouts: int,
    metric: Metric,
    fitter: JointFitter,
) -> ModelSelectionResult:
    validation_fits = [
        (candidate, holdout)
        for candidate in candidates
        for holdout in range(num_holdouts)
    ]
    final_fits = [(candidates[0], None)] if len(candidates) == 1 else []
    trained = fitter.train([*validation_fits, *final_fits])
    scores, best = _rank_candidates(
        (
            fitter.score(trained[: len(validation_fits)], metric)
            if validation_fits
            else []
        ),
        len(candidates),
    )
    (model,) = (
        fitter.models(trained[-1:])
        if final_fits
        else fitter([(candidates[best], None)])
    )
    return ModelSelectionResult(candidates, scores, best, model)


def _rank_candidates(
    holdout_scores: Sequence[float | None], num_candidates: int
) -> tuple[list[float | None], int]:
    """Return each candidate's mean score and the index of the first maximum, given scores ordered by candidate."""
    num_holdouts = len(holdout_scores) // num_candidates
    scores = [
        _mean(holdout_scores[i * num_holdouts : (i + 1) * num_holdouts])
        for i in range(num_candidates)
    ]
    return scores, max(
        range(num_candidates),
        key=lambda i: -math.inf if scores[i] is None else scores[i],
    )


def _mean(values: Sequence[float | None]) -> float | None:
    non_null_values = [value for value in values if value is not None]
    return fmean(non_null_values) if non_null_values else None
