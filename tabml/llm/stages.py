"""Pipeline stages that turn raw documents into token ids. Each stage takes `(spark, docs, data_dir)`.

`docs` must contain `doc_id` and `text`, and `data_dir` is a directory of tables as described in `tabml.llm.queries`.
Filtering stages preserve the input columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from tabml.llm.decontamination import remove_contamination
from tabml.llm.jaccard_join import drop_near_duplicates
from tabml.llm.piece_encoding import encode_pieces
from tabml.llm.piece_model import PieceModel, tokenizer_path
from tabml.llm.quality import filter_by_quality
from tabml.llm.queries import PIECE_MODEL, quality_model, read_table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the `labels` table. Null text is treated as empty."""
    return filter_by_quality(docs, quality_model(spark, data_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per connected component.

    Uses a Jaccard threshold of 0.8 over five-word shingles. Rows with no words are always kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove benchmark passages from the texts and update `n_chars` if present. Uncontaminated rows are unchanged."""
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return remove_contamination(
        docs, read_table(spark, data_dir, "benchmark"), length_column=length_column
    )


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise each document, treating null text as empty.

    Returns `doc_id, n_tokens, ids, offsets` and a `lossless` flag for whether the ids decode to the original text.
    """
    model = PieceModel.load(tokenizer_path(PIECE_MODEL))
    tokenised = encode_pieces(docs.select("doc_id", "text"), model, also_decode=True)
    is_lossless = col("decoded") == coalesce("text", lit(""))
    n_tokens = size("ids").cast("bigint")
    return tokenised.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        "ids",
        "offsets",
        is_lossless.alias("lossless"),
    )
