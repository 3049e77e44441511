"""A document quality classifier that learns attention weights over passages from document-level labels."""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, struct, xxhash64

from tabml.functions.sampling import DEFAULT_SEED, draw
from tabml.llm.attention import GatedAttention
from tabml.llm.batches import (
    Columns,
    add_columns,
    lengths_to_offsets,
    to_utf8_bytes,
    ragged_indices,
)
from tabml.llm.words import SPLIT_ON_WHITESPACE, TokenisedTexts, run_starts
from tabml.operators.layout import spread
from tabml.sources.filesystem import read_metadata, write_note
from tabml.sources.scratch import materialize, scratch_scope

# Bytes are counted by class, with one class per punctuation mark. A final catch-all class covers all other bytes.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    *string.punctuation,
)
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES)
            if chr(byte) in chars
        ),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_MAX_WORD_LENGTH = 16
_WORD_BUCKETS = 64
_REPETITION_NGRAM_SIZES = (1, 2, 5)
NUM_FEATURES = (
    len(_BYTE_CLASSES)
    + 1
    + _MAX_WORD_LENGTH
    + _WORD_BUCKETS
    + len(_REPETITION_NGRAM_SIZES)
    + 2
)


def passage_features(
    texts: list[bytes], passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of `NUM_FEATURES` features per passage, and the passage count of each text.

    Each text is split evenly into passages of at most `passage_words` words; a text with no words yields one empty
    passage. The features are the relative frequencies of byte classes, word lengths and word hash buckets, the
    fractions of n-grams seen earlier in the text and of words that repeat the previous word, and the passage length.
    """
    words = TokenisedTexts(texts, SPLIT_ON_WHITESPACE)
    n_passages = np.maximum(-(-words.counts // passage_words), 1)
    text_idx, passage_idx = ragged_indices(n_passages)
    first_word = (
        words.first[text_idx]
        + words.counts[text_idx] * passage_idx // n_passages[text_idx]
    )
    first_byte = np.where(
        passage_idx == 0,
        words.text_starts[text_idx],
        np.append(words.starts, 0)[first_word],
    )
    n_words = np.diff(first_word, append=words.first[-1])
    n_bytes = np.diff(first_byte, append=words.text_starts[-1])

    def compute_frequencies(
        bin_ids: np.ndarray, n_bins: int, totals: np.ndarray
    ) -> np.ndarray:
        indices = np.repeat(np.arange(len(totals)) * n_bins, totals) + bin_ids
        return (
            np.bincount(indices, minlength=len(totals) * n_bins).reshape(-1, n_bins)
            / np.maximum(totals, 1)[:, None]
        )

    byte_classes = np.frombuffer(
        b" ".join([*texts, b""]).translate(_CLASS_OF_BYTE), np.uint8
    )
    word_to_text, position = ragged_indices(words.counts)
    ngram_repeats = [
        _flag_repeated_hashes(words.shingle_hashes(n), word_to_text)
        for n in _REPETITION_NGRAM_SIZES
    ]
    consecutive_repeats = (words.hashes == np.roll(words.hashes, 1)) & (position > 0)
    features = [
        compute_frequencies(byte_classes, len(_BYTE_CLASSES) + 1, n_bytes),
        compute_frequencies(
            np.minimum(words.lengths, _MAX_WORD_LENGTH) - 1, _MAX_WORD_LENGTH, n_words
        ),
        compute_frequencies(
            words.hashes.view(np.int64) & _WORD_BUCKETS - 1, _WORD_BUCKETS, n_words
        ),
        *(
            compute_frequencies(flags, 2, n_words)[:, 1]
            for flags in (*ngram_repeats, consecutive_repeats)
        ),
        n_words / passage_words,
    ]
    return np.column_stack(features).astype(np.float32), n_passages


def _flag_repeated_hashes(hashes: np.ndarray, word_to_text: np.ndarray) -> np.ndarray:
    """Flag hashes seen earlier in the same text. Positions are packed into the low bits so a single sort suffices."""
    n_bits = len(hashes).bit_length()
    sorted_keys = np.sort(
        hashes >> n_bits << n_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    positions = (sorted_keys & (1 << n_bits) - 1).view(np.int64)
    is_repeat = np.empty(len(hashes), bool)
    is_repeat[positions] = ~run_starts(sorted_keys >> n_bits) & ~run_starts(
        word_to_text[positions]
    )
    return is_repeat


@dataclass(frozen=True)
class QualityModel:
    """A gated attention `network` over passages of at most `passage_words` words."""

    network: GatedAttention
    passage_words: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single small JSON file."""
        arrays = {
            "mean": self.network.mean,
            "spread": self.network.spread,
            **self.network.weights,
        }
        json_arrays = {name: values.tolist() for name, values in arrays.items()}
        write_note(
            spark, path, {"passage_words": self.passage_words, "arrays": json_arrays}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by `save`."""
        if (metadata := read_metadata(spark, path)) is None:
            raise FileNotFoundError(f"no quality model at {path}")
        arrays = {name: np.array(values) for name, values in metadata["arrays"].items()}
        mean, std = (arrays.pop(name).astype(np.float32) for name in ("mean", "spread"))
        return cls(GatedAttention(mean, std, arrays), metadata["passage_words"])


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_documents: int = 5000,
    max_passages: int = 100_000,
    passage_words: int = 64,
    steps: int = 600,
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Train a model on `docs` (`doc_id, text`) and `labels` (`doc_id` and a 0/1 label), using only text features.

    The network is fitted on a seeded sample of whole documents, capped by `max_documents` and `max_passages`. Null ids
    and labels are dropped, multiple labels for a document are averaged, and document rows are deduplicated. With no
    labels, the model scores every document 0.5.
    """
    targets = (
        labels.filter(col(label_column).isNotNull())
        .groupBy("doc_id")
        .agg(avg(label_column).alias("label"))
    )
    targets = targets.join(docs.select("doc_id").distinct(), "doc_id").withColumn(
        "draw", draw(["doc_id"], seed, "sample")
    )
    with scratch_scope():
        sampled_targets = materialize(
            targets.orderBy("draw", "doc_id").limit(max_documents)
        )
        texts = docs.select("doc_id", "text").join(broadcast(sampled_targets), "doc_id")
        featurise = partial(_featurise_batch, passage_words)
        bags = add_columns(
            texts,
            to_utf8_bytes("text"),
            lambda: featurise,
            "size bigint, features binary",
        )
        bags = materialize(
            bags.select(
                "draw",
                xxhash64("doc_id", "text").alias("bag"),
                "label",
                "size",
                "features",
            )
        )
        eligible_bags = (
            bags.filter(col("size") <= max_passages)
            .select("draw", "bag", "size")
            .distinct()
        )
        sorted_bags = (
            eligible_bags.orderBy("draw", "bag").limit(max_documents).toArrow()
        )
        bag_ids = sorted_bags.filter(
            np.cumsum(sorted_bags["size"].to_numpy()) <= max_passages
        ).select(["bag"])
        sample = bags.join(
            broadcast(docs.sparkSession.createDataFrame(bag_ids)), "bag"
        ).dropDuplicates(["bag"])
        sample = sample.toArrow().sort_by("bag")
    instances = np.frombuffer(
        b"".join(sample["features"].to_pylist()), np.float32
    ).reshape(-1, NUM_FEATURES)
    network = GatedAttention.fit(
        instances, sample["size"].to_numpy(), sample["label"].to_numpy(), steps, seed
    )
    return QualityModel(network, passage_words)


def _featurise_batch(passage_words: int, texts: pa.Array) -> Columns:
    features, n_passages = passage_features(texts.to_pylist(), passage_words)
    return n_passages, [
        bag.tobytes() for bag in np.split(features, np.cumsum(n_passages)[:-1])
    ]


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Score each document's full text. Null text is treated as empty, and identical texts get identical scores.

    Adds or replaces the columns `score` (0 to 1, higher when label 1 is more likely), `predicted` (1 if the score is at
    least 0.5, else 0) and `attention` (the weight of each passage, in order, summing to 1).
    """
    score_fn = partial(_score_batch, model.network, model.passage_words)
    schema = "score double, predicted int, attention array<float>"
    return add_columns(
        spread(docs), to_utf8_bytes(text_column), lambda: score_fn, schema
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Return the rows that `score_quality` predicts as 1, with only their original columns."""
    nested_docs = docs.select(struct("*").alias("row"), col(text_column).alias("text"))
    return score_quality(nested_docs, model).filter("predicted = 1").select("row.*")


def _score_batch(
    network: GatedAttention, passage_words: int, texts: pa.Array
) -> Columns:
    features, n_passages = passage_features(texts.to_pylist(), passage_words)
    result = network.apply(features, n_passages)
    # Round off floating-point noise from the matrix routines, which varies with a text's position in the batch.
    scores = result.scores.round(9)
    attention = pa.ListArray.from_arrays(
        lengths_to_offsets(n_passages), result.attention.astype(np.float32)
    )
    return scores, (scores >= 0.5).astype(np.int32), attention
