"""Resumable end-to-end job that trains and evaluates a duplicate classifier from a raw ad export."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tabml.jobs.ad_export import REJECTED_DIR
from tabml.jobs.pair_master import read_catalog, read_pairs
from tabml.jobs.pair_models import pair_forest
from tabml.operators.layout import spread
from tabml.operators.records import assemble_records, flatten_records
from tabml.plans.ad_export import get_latest_ads, upsert_ads, parse_ads
from tabml.plans.pairs import pair_master
from tabml.schemas import ADS
from tabml.sources.filesystem import read_metadata, write_note
from tabml.sources.inputs import load_table, read_input
from tabml.sources.lines import read_lines
from tabml.sources.reports import save_rejected_rows
from tabml.sources.scratch import materialize_with_cleanup, scratch_scope
from tabml.sources.tables import save_and_reload, create_local_dataframe

log = logging.getLogger(__name__)

OUTPUT_DIRS = {
    "clean": "clean.parquet",
    "ads": "ads.parquet",
    "master": "master.parquet",
    "model": "model",
}
COMPLETION_MARKER = "_finished.json"


def export_to_model(
    spark: SparkSession,
    export: str,
    pairs: str,
    info: str,
    category: str,
    location: str,
    output: str,
) -> DataFrame:
    """Clean an export, upsert it into the ads, build the master table and run `pair_forest` on it.

    Each stage reads the previous stage's directory under `output` and writes a completion marker when it finishes. A
    restart with the same `output` skips completed stages and reruns everything from the first incomplete stage.
    Returns one row per stage: `stage, row_count, test_area`.
    """
    stage_dirs = {stage: f"{output}/{name}" for stage, name in OUTPUT_DIRS.items()}

    def save_stage(stage: str, df: DataFrame) -> dict:
        return {"row_count": save_and_reload(df, stage_dirs[stage]).count()}

    def clean_export() -> dict:
        records_df = materialize_with_cleanup(
            lambda: flatten_records(assemble_records(read_lines(spark, export)))
        )
        result = save_stage("clean", records_df.filter("status = 'ok'").drop("status"))
        save_rejected_rows(
            records_df.filter("status != 'ok'"), stage_dirs["clean"], REJECTED_DIR
        )
        return result

    def merge_ads() -> dict:
        updates_df = get_latest_ads(
            parse_ads(load_table(spark, stage_dirs["clean"])).filter("status = 'ok'")
        )
        return save_stage("ads", upsert_ads(read_input(spark, info, ADS), updates_df))

    def build_master() -> dict:
        catalog = read_catalog(spark, stage_dirs["ads"], category, location)
        return save_stage(
            "master", pair_master(spread(read_pairs(spark, pairs)), catalog)
        )

    def train_model() -> dict:
        run = pair_forest(spark, stage_dirs["master"], stage_dirs["model"])
        return {"row_count": run.predictions.count(), "test_area": run.scores["test"]}

    stages = {
        "clean": clean_export,
        "ads": merge_ads,
        "master": build_master,
        "model": train_model,
    }
    marker_paths = [f"{stage_dirs[stage]}/{COMPLETION_MARKER}" for stage in stages]
    summary = []
    for index, (stage, run_stage) in enumerate(stages.items()):
        result = read_metadata(spark, marker_paths[index])
        if result is None:
            log.info("running stage %s", stage)
            for stale_marker in marker_paths[index + 1 :]:
                write_note(spark, stale_marker, None)
            with scratch_scope():
                result = run_stage()
            write_note(spark, marker_paths[index], result)
        summary.append((stage, result["row_count"], result.get("test_area")))
    return create_local_dataframe(
        spark, summary, "stage string, row_count bigint, test_area double"
    )
