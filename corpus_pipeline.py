"""Convert raw documents to token ids: quality filtering, near-duplicate removal, decontamination and tokenisation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabml.llm import stages
from tabml.llm.queries import read_table
from tabml.sources.scratch import materialize_with_cleanup

STAGES = [
    ("quality_classifier", stages.filter_quality),
    ("ngram_jaccard_join", stages.deduplicate),
    ("benchmark_decontamination", stages.decontaminate),
    ("sentencepiece_encoding", stages.tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet under `spark.checkpoint.dir` and read back as the next stage's input.
    """
    docs_df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs_df = materialize_with_cleanup(partial(stage, spark, docs_df, sf_dir))
    return docs_df
