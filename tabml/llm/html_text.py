"""Main text extraction from web pages using shallow text features (Kohlschütter, Fankhauser and Nejdl, 2010).

Each page is flattened into blocks. A decision tree classifies each block by its word count and link density, those of
both neighbours, and its enclosing element type. The tree compiles to a SQL expression, so extraction needs no shuffle.
"""

from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)

from tabml.functions.sampling import DEFAULT_SEED
from tabml.llm.batches import Columns, add_columns, sanitise_utf8
from tabml.llm.html_blocks import Block, extract_blocks
from tabml.llm.html_examples import MAIN_WORD, generate_example_pages
from tabml.operators.layout import cached, spread
from tabml.sources.tables import create_local_dataframe

# Maps feature name to (block offset, field). The offset selects the current, previous or next block.
FEATURES = {name: (0, name) for name in Block._fields[1:]} | {
    f"{neighbour}_{name}": (offset, name)
    for neighbour, offset in (("previous", -1), ("next", 1))
    for name in ("words", "link_density")
}
_BLOCKS_SCHEMA = f"blocks array<struct<text: string, {', '.join(f'{name}: double' for name in Block._fields[1:])}>>"


@dataclass(frozen=True)
class Split:
    """An internal decision tree node. Leaves are booleans indicating whether the block is main text."""

    feature: str
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


def block_table(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Return one row per block for labelling: `page` (the non-HTML columns), `position`, `text` and the `FEATURES`."""

    def build_block_struct(block: Column, position: Column) -> Column:
        features = (_feature(name, position).alias(name) for name in FEATURES)
        return struct(
            position.alias("position"), block["text"].alias("text"), *features
        )

    return _with_blocks(pages, html_column).select(
        "page", inline(transform("blocks", build_block_struct))
    )


def example_blocks(
    spark: SparkSession, pages: int = 800, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a small training set of blocks from the built-in example pages, labelled with `is_main`."""
    examples = create_local_dataframe(
        spark,
        list(enumerate(generate_example_pages(pages, seed))),
        "number int, html string",
    )
    return block_table(examples.coalesce(1)).withColumn(
        "is_main", col("text").contains(MAIN_WORD)
    )


def train_block_tree(
    labelled_df: DataFrame, max_depth: int = 8, min_blocks: int = 15
) -> Split | bool:
    """Fit a decision tree on `block_table` rows with a boolean `is_main` label.

    If there are no labelled rows, the returned tree keeps every block.
    """
    feature_vector = array_to_vector(array(*FEATURES)).alias("features")
    train_df = labelled_df.dropna(subset=["is_main", *FEATURES]).select(
        col("is_main").cast("double").alias("label"), feature_vector
    )
    with cached(train_df):
        if train_df.isEmpty():
            return True
        classifier = DecisionTreeClassifier(
            maxDepth=max_depth, minInstancesPerNode=min_blocks, seed=DEFAULT_SEED
        )
        return _convert_tree(classifier.fit(train_df)._call_java("rootNode"))


def _convert_tree(node: Any) -> Split | bool:
    if not node.numDescendants():
        return node.prediction() == 1
    split = node.split()
    feature = list(FEATURES)[split.featureIndex()]
    return Split(
        feature,
        split.threshold(),
        _convert_tree(node.leftChild()),
        _convert_tree(node.rightChild()),
    )


def extract_main_text(
    pages: DataFrame, tree: Split | bool, html_column: str = "html"
) -> DataFrame:
    """Extract the blocks that `tree` classifies as main text into a `text` column, separated by blank lines.

    The new column replaces the HTML column and any existing `text` column. Scripts, styles, comments, controls and
    hidden elements are skipped. Character references are decoded, and whitespace within a block is collapsed to a
    single space. Null pages and pages without main text produce an empty string. Each row is processed in full,
    independently of other rows.
    """

    def is_main(node: Split | bool, position: Column) -> Column:
        if isinstance(node, bool):
            return lit(node)
        within_threshold = _feature(node.feature, position) <= node.threshold
        return when(within_threshold, is_main(node.at_most, position)).otherwise(
            is_main(node.above, position)
        )

    main_blocks = F.filter("blocks.text", lambda _, position: is_main(tree, position))
    text_df = _with_blocks(spread(pages), html_column).select(
        "page", array_join(main_blocks, "\n\n").alias("text")
    )
    other_columns = (
        text_df.page[name].alias(name)
        for name in text_df.schema["page"].dataType.names
        if name.lower() != "text"
    )
    return text_df.select(*other_columns, "text")


def _with_blocks(pages: DataFrame, html_column: str) -> DataFrame:
    page_struct = struct(
        *(pages[i] for i, name in enumerate(pages.columns) if name != html_column)
    )
    html_df = pages.select(
        page_struct.alias("page"), sanitise_utf8(html_column).alias("html")
    )
    return add_columns(html_df, col("html"), lambda: _split_pages, _BLOCKS_SCHEMA).drop(
        "html"
    )


def _split_pages(pages: pa.Array) -> Columns:
    return [[extract_blocks(page) for page in pages.to_pylist()]]


def _feature(name: str, position: Column) -> Column:
    """Return the named feature for the block at `position`, defaulting to 0 for a missing neighbour."""
    offset, field = FEATURES[name]
    return coalesce(get("blocks", position + offset)[field], lit(0.0))
