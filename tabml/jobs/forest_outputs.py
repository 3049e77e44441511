"""Writers for the output files common to all random forest jobs."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from tabml.models.forest import ForestRun
from tabml.models.inspection import forest_parameters
from tabml.models.tuning import ModelSelectionResult
from tabml.operators.layout import run_concurrently
from tabml.sources.reports import save_csv, write_text_report

log = logging.getLogger(__name__)

_SPLITS = ("train", "test")


def write_forest_description(
    spark: SparkSession, selection: ModelSelectionResult, output: str
) -> None:
    """Write the model's debug string to `RfModel` and its parameters with their descriptions to `RfModelParams`."""
    write_text_report(spark, [selection.model.toDebugString], f"{output}/RfModel")
    write_text_report(spark, forest_parameters(selection), f"{output}/RfModelParams")


def write_forest_outputs(
    run: ForestRun, output: str, one_file: bool, splits: Sequence[str] = _SPLITS
) -> None:
    """Write the model description, `TestPredictions`, and `TrainMetric_<name>` or `TestMetric_<name>` per split."""
    name = run.metric.name
    log.info(
        "%s: validation %s, train %s, test %s",
        name,
        run.selection.score,
        run.scores["train"],
        run.scores["test"],
    )
    if not output:
        return
    spark = run.predictions.sparkSession
    test_df = run.predictions.filter("split = 'test'").selectExpr(
        "predicted_label as predictedLabel", "label"
    )
    writers = [
        partial(save_csv, test_df, f"{output}/TestPredictions", one_file=one_file),
        partial(write_forest_description, spark, run.selection, output),
    ]
    for split in splits:
        line = f"{name} : {'NaN' if run.scores[split] is None else run.scores[split]}"
        writers.append(
            partial(
                write_text_report,
                spark,
                [line],
                f"{output}/{split.title()}Metric_{name}",
            )
        )
    run_concurrently(spark, writers)
