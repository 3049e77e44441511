"""Streaming enrichment and scoring of ad pairs and digit scans."""

from collections.abc import Callable

from pyspark.ml.classification import MultilayerPerceptronClassificationModel as Network
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabml.models.forest import Forest
from tabml.operators.layout import spread
from tabml.plans import digits
from tabml.plans.pair_features import NUMBER_DEFAULTS, build_rich_rows, score_pairs
from tabml.plans.pairs import CANDIDATE_MASTER, Catalog, pair_master
from tabml.schemas import Schema
from tabml.sources.filesystem import read_metadata, write_note
from tabml.sources.lines import get_malformed_lines
from tabml.sources.scratch import scratch_scope
from tabml.streaming.common import append_batch, read_appended, start

_PAIR_SCORES_SCHEMA: Schema = {
    "pair_id": "bigint",
    "match_count": "int",
    "probability": "double",
}
_SCAN_LABELS_SCHEMA: Schema = {
    "line_id": "bigint",
    "file_name": "string",
    "prediction": "double",
}


def stream_master(
    candidates: DataFrame, catalog: Catalog, output: str, interval: str | None = None
) -> StreamingQuery:
    """Enrich incoming candidate pairs from the catalog and append them to the master table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            append_batch(
                pair_master(spread(batch_df), catalog.restricted_to(batch_df)),
                f"{output}/table",
                batch_id,
            )

    return start(candidates.writeStream.foreachBatch(process_batch), output, interval)


def read_master(spark: SparkSession, output: str) -> DataFrame:
    """Read the master rows written by `stream_master`."""
    return read_appended(spark, f"{output}/table", CANDIDATE_MASTER)


def stream_pair_scores(
    candidates: DataFrame,
    catalog: Catalog,
    train_fn: Callable[[], Forest],
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append duplicate probabilities for incoming pairs to `table`, and pairs with unparseable numbers to `rejected`.

    `train_fn` is called on the first run only. The model is saved under `output` and reloaded on restart.
    """
    spark = candidates.sparkSession
    model_path = f"{output}/model"
    if not Forest.is_saved(spark, model_path):
        train_fn().save(model_path)
    model = Forest.load(spark, model_path)
    narrow_catalog = catalog.narrowed(*NUMBER_DEFAULTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            features_df, rejected_df = build_rich_rows(
                batch_df, narrow_catalog.restricted_to(batch_df)
            )
            append_batch(score_pairs(model, features_df), f"{output}/table", batch_id)
            append_batch(rejected_df, f"{output}/rejected", batch_id)

    return start(candidates.writeStream.foreachBatch(process_batch), output, interval)


def read_pair_scores(spark: SparkSession, output: str) -> DataFrame:
    """Read the scores written by `stream_pair_scores`."""
    return read_appended(spark, f"{output}/table", _PAIR_SCORES_SCHEMA)


def stream_scan_labels(
    lines: DataFrame,
    train_fn: Callable[[], Network],
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append predicted digits for incoming scans to `table`, and malformed lines to `rejected`.

    `train_fn` is called on the first run only. The model is saved under `output` and reloaded on restart.
    """
    spark = lines.sparkSession
    model_path = f"{output}/model"
    if not read_metadata(spark, f"{model_path}/complete.json"):
        train_fn().write().overwrite().save(f"{model_path}/network")
        write_note(spark, f"{model_path}/complete.json", True)
    model = Network.load(f"{model_path}/network")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            digits.label_scans(model, spread(batch_df)), f"{output}/table", batch_id
        )
        append_batch(
            get_malformed_lines(digits.check_scans(batch_df, model.numFeatures)),
            f"{output}/rejected",
            batch_id,
        )

    return start(lines.writeStream.foreachBatch(process_batch), output, interval)


def read_scan_labels(spark: SparkSession, output: str) -> DataFrame:
    """Read the predictions written by `stream_scan_labels`."""
    return read_appended(spark, f"{output}/table", _SCAN_LABELS_SCHEMA)
