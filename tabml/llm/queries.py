"""Predefined queries over a directory with the tables `documents`, `labels`, `benchmark`, `pages` and `embeddings`.

Each query takes `(spark, data_dir)` and applies one operator to a full table. Large outputs, such as token ids, are
reported as digests so that runs are cheap to compare.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import replace
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    to_json,
)

from tabml.llm.batches import (
    Batches,
    Columns,
    add_columns,
    from_list_array,
    map_batches,
)
from tabml.llm.chat_format import ByteVocabulary, format_chats, decode_chats
from tabml.llm.decontamination import find_contamination
from tabml.llm.embedding_dedup import find_embedding_duplicates
from tabml.llm.html_text import example_blocks, extract_main_text, train_block_tree
from tabml.llm.jaccard_join import jaccard_join
from tabml.llm.license_templates import common_templates
from tabml.llm.licenses import scan_licenses
from tabml.llm.piece_encoding import encode_pieces
from tabml.llm.piece_model import UNIGRAM, PieceModel, tokenizer_path
from tabml.llm.quality import QualityModel, score_quality, train_quality_model
from tabml.llm.token_counts import count_tokens
from tabml.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"

_ROWS_PER_BATCH = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at a Jaccard threshold of 0.85 over four-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using a decision tree trained on the built-in examples."""
    extracted = extract_main_text(
        read_table(spark, data_dir, "pages"), train_block_tree(example_blocks(spark))
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, component and keep flag at a cosine threshold of 0.98 within its label."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document, using the pieces and scores of `PIECE_MODEL` as a unigram vocabulary.

    `PIECE_MODEL` is natively a BPE model; see `piece_digests` for its BPE token counts.
    """
    model = replace(PieceModel.load(tokenizer_path(PIECE_MODEL)), algorithm=UNIGRAM)
    return count_tokens(read_table(spark, data_dir, "documents"), model).select(
        "doc_id", "n_tokens"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matching item ids."""
    matches = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality classifier on the labelled documents, holding out a third for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_quality_model(read_table(spark, data_dir, "documents"), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, prediction and holdout flag."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the common licences detected in each document, comma-separated, with match locations as JSON."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"), common_templates(spark)
    )
    return scanned.select(
        "doc_id",
        size("licenses").cast("bigint").alias("n_licenses"),
        array_join("licenses", ",").alias("licenses"),
        to_json("matches").alias("matches"),
    )


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count under `PIECE_MODEL`, with digests of the token ids and decoded text."""
    model = PieceModel.load(tokenizer_path(PIECE_MODEL))
    encoded = encode_pieces(
        read_table(spark, data_dir, "documents"), model, also_decode=True
    )
    stats = encoded.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) as n_tokens",
        "sha2(decoded, 256) as decoded_sha256",
    )
    digests = add_columns(stats, col("ids"), lambda: _digest_ids, "ids_sha256 string")
    return digests.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def _digest_ids(lists: pa.Array) -> Columns:
    return [
        [
            hashlib.sha256(ids.astype("<u4")).hexdigest()
            for ids in from_list_array(lists)
        ]
    ]


def chat_digests(turns: DataFrame) -> DataFrame:
    """Encode and decode each conversation, returning its length statistics and digests of its turns and loss text."""
    vocabulary = ByteVocabulary.load(tokenizer_path(BYTE_VOCABULARY))
    parts = decode_chats(format_chats(turns, vocabulary), vocabulary)
    parts = parts.select(
        "conv_id", "part", "turns", "loss_text", length("rendered").alias("chars")
    )
    # Partial digests cannot be merged, so all parts of a very long conversation must stream through one task.
    multipart = (
        parts.filter("part is not null")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    schema = (
        f"conv_id {dict(parts.dtypes)['conv_id']}, n_turns bigint, turns_sha256 string, "
        "loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
    single_part = parts.filter("part is null")
    return map_batches(single_part, _digest_chats, schema).union(
        map_batches(multipart, _digest_chats, schema)
    )


def _digest_chats(batches: Batches) -> Iterator[Columns]:
    rows = []
    for conv_id, parts in groupby(
        (part for batch in batches for part in batch.to_pylist()), itemgetter("conv_id")
    ):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            turns_hash.update(
                "".join(
                    f"{turn['role']}\n{turn['text']}\n" for turn in part["turns"]
                ).encode()
            )
            loss_hash.update(part["loss_text"].encode())
            n_turns += len(part["turns"])
            loss_chars += len(part["loss_text"])
            formatted_chars += part["chars"]
        rows.append(
            (
                conv_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
            )
        )
        if len(rows) == _ROWS_PER_BATCH:
            yield list(zip(*rows))
            rows = []
    if rows:
        yield list(zip(*rows))
