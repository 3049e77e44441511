"""Text, image and attribute similarity measures for advert pairs.

Each advert is converted to sets once, before the join, regardless of how many pairs it appears in.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, size

from tabml.functions.content import (
    item_set,
    attribute_entry_set,
    attribute_key_set,
    jaccard_similarity,
    parse_attributes,
    intersection_size,
    word_set,
)
from tabml.operators.joins import join_pair_sides
from tabml.operators.layout import spread

_TEXTS = ("title", "description")


@dataclass(frozen=True)
class Comparison:
    """A content comparison: `prepare` converts advert `inputs` to sets, `compare` adds `measures` to joined pairs."""

    inputs: tuple[str, ...]
    prepare: Callable[[DataFrame], DataFrame]
    compare: Callable[[DataFrame], DataFrame]
    measures: tuple[str, ...]

    def apply(self, pairs: DataFrame, ads: DataFrame) -> DataFrame:
        """Add the similarity measures to `pairs`, dropping pairs where either advert is missing."""
        prepared = self.prepare(spread(ads.select("item_id", *self.inputs)))
        joined = join_pair_sides(spread(pairs), prepared, "item_id", source=ads)
        return self.compare(joined).select(*pairs.columns, *self.measures)


def _side_columns(name: str) -> tuple:
    return col(f"{name}_1"), col(f"{name}_2")


def _prepare_texts(ads: DataFrame) -> DataFrame:
    return ads.withColumns({name: word_set(col(name)) for name in _TEXTS})


def _compare_texts(pairs: DataFrame) -> DataFrame:
    with_counts = pairs.withColumns(
        {f"{name}_shared": intersection_size(*_side_columns(name)) for name in _TEXTS}
    )
    return with_counts.withColumns(
        {
            f"{name}_overlap": jaccard_similarity(
                col(f"{name}_shared"), *_side_columns(name)
            )
            for name in _TEXTS
        }
    )


def _prepare_images(ads: DataFrame) -> DataFrame:
    return ads.withColumn("images", item_set(col("images_array"))).drop("images_array")


def _compare_images(pairs: DataFrame) -> DataFrame:
    images_1, images_2 = _side_columns("images")
    return pairs.withColumns(
        {
            "image_count_1": size(images_1),
            "image_count_2": size(images_2),
            "image_count_diff": size(images_1) - size(images_2),
            "shared_images": intersection_size(images_1, images_2),
        }
    )


def _prepare_attributes(ads: DataFrame) -> DataFrame:
    parsed = ads.withColumn("attributes", parse_attributes(col("attrs_json")))
    set_columns = {
        "names": attribute_key_set(col("attributes")),
        "members": attribute_entry_set(col("attributes")),
    }
    return parsed.withColumns(set_columns).drop("attrs_json", "attributes")


def _compare_attributes(pairs: DataFrame) -> DataFrame:
    return pairs.withColumns(
        {
            "attr_count_1": array_size("names_1"),
            "attr_count_2": array_size("names_2"),
            "shared_names": intersection_size(*_side_columns("names")),
            "equal_values": intersection_size(*_side_columns("members")),
        }
    )


TEXTS = Comparison(
    _TEXTS,
    _prepare_texts,
    _compare_texts,
    ("title_shared", "title_overlap", "description_shared", "description_overlap"),
)
IMAGES = Comparison(
    ("images_array",),
    _prepare_images,
    _compare_images,
    ("image_count_1", "image_count_2", "image_count_diff", "shared_images"),
)
# These measures are null when an advert's attributes are not a JSON object of strings.
JSON_ATTRIBUTES = Comparison(
    ("attrs_json",),
    _prepare_attributes,
    _compare_attributes,
    ("attr_count_1", "attr_count_2", "shared_names", "equal_values"),
)
COMPARISONS = (TEXTS, IMAGES, JSON_ATTRIBUTES)
