"""Advert pairs enriched with the catalog data for both sides."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    sha2,
    struct,
    to_json,
)

from tabml.functions.numbers import parse_decimal
from tabml.operators.joins import SIDES, join_pair_sides, can_broadcast, join_lookup
from tabml.operators.metrics import binary_metrics
from tabml.schemas import ADS, CANDIDATES, PAIRS, Schema
from tabml.sources.scratch import materialize
from tabml.sources.tables import create_local_dataframe

PAIR_IDS = ("item_id_1", "item_id_2")
ATTRIBUTES = ("category", "location", "region", "parent_category")
MATCH_FLAGS = tuple(f"{attribute}_match" for attribute in ATTRIBUTES)

# The six lookups that build the master table, in order: (name, join key, column that is non-null on a match).
LOOKUPS = (
    ("ad_1", "item_id_1", "i_item_id_1"),
    ("ad_2", "item_id_2", "i_item_id_2"),
    ("location_1", "location_id_1", "region_id_1"),
    ("location_2", "location_id_2", "region_id_2"),
    ("category_1", "category_id_1", "parent_category_id_1"),
    ("category_2", "category_id_2", "parent_category_id_2"),
)

# Columns that the master table adds to the pair columns.
SIDE_COLUMNS: Schema = {
    **{
        f"{name}_{side}".replace("item_id", "i_item_id"): dtype
        for side in SIDES
        for name, dtype in ADS.items()
    },
    **{
        f"{name}_{side}": "bigint"
        for name in ("region_id", "parent_category_id")
        for side in SIDES
    },
}
PAIR_MASTER: Schema = {**PAIRS, **SIDE_COLUMNS}
CANDIDATE_MASTER: Schema = {**CANDIDATES, **SIDE_COLUMNS}


@dataclass(frozen=True)
class Catalog:
    """The adverts table and its category and location lookup tables."""

    ads: DataFrame
    categories: DataFrame
    locations: DataFrame

    def narrowed(self, *columns: str | Column) -> "Catalog":
        """Prune the adverts to their join keys and `columns` to reduce broadcast or shuffle size."""
        return replace(
            self, ads=self.ads.select("item_id", "category_id", "location_id", *columns)
        )

    def restricted_to(self, pairs: DataFrame) -> "Catalog":
        """Filter to the adverts referenced by `pairs`, so a small batch scans a large catalog without shuffling it."""
        if can_broadcast(self.ads):
            return self
        item_ids = materialize(
            pairs.select(explode(array(*PAIR_IDS)).alias("item_id")).distinct()
        )
        return replace(
            self, ads=materialize(self.ads.join(item_ids, "item_id", "left_semi"))
        )


def join_catalog(
    pairs: DataFrame,
    catalog: Catalog,
    ad_join: str = "inner",
    lookup_join: str = "inner",
    prepare: Callable[[DataFrame], DataFrame] = lambda ads: ads,
    tasks: int = 0,
) -> DataFrame:
    """Add each side's advert, region and parent category. An inner join drops pairs with a null or unmatched key.

    `prepare` and the two lookup joins run once per advert, before the join to the much larger pairs table.
    `tasks` is passed to `join_pair_sides`.
    """
    ads = prepare(catalog.ads).withColumn("i_item_id", col("item_id"))
    ads = join_lookup(ads, catalog.locations, ["location_id"], lookup_join)
    ads = join_lookup(ads, catalog.categories, ["category_id"], lookup_join)
    return join_pair_sides(
        pairs, ads, "item_id", ad_join, source=catalog.ads, tasks=tasks
    )


def pair_master(pairs: DataFrame, catalog: Catalog, tasks: int = 0) -> DataFrame:
    """Build the master table for labelled or unlabelled pairs: the pair columns followed by `SIDE_COLUMNS`."""
    return join_catalog(pairs, catalog, tasks=tasks).select(
        *pairs.columns, *SIDE_COLUMNS
    )


def split_by_ads(pairs: DataFrame, ads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `pairs` into those that reference one of `ads` on either side and those that do not."""
    flagged = join_pair_sides(
        pairs, ads.select("item_id", lit(True).alias("listed")), "item_id", "left"
    )
    is_matched = expr("coalesce(listed_1, listed_2, false)")
    return flagged.filter(is_matched).select(*pairs.columns), flagged.filter(
        ~is_matched
    ).select(*pairs.columns)


def diff_masters(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the id pairs that differ between two master tables, with `change_kind`. Only row hashes are shuffled."""
    # Adding zero normalizes -0.0 to 0.0, so both have the same hash.
    values = [
        (col(name) + 0.0).alias(name) if dtype == "double" else name
        for name, dtype in SIDE_COLUMNS.items()
    ]
    row_hash = sha2(to_json(struct(*values)), 256)
    versions = old.select(*PAIR_IDS, row_hash.alias("old")).unionByName(
        new.select(*PAIR_IDS, row_hash.alias("new")), allowMissingColumns=True
    )
    pair_hashes = versions.groupBy(*PAIR_IDS).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    change_kind = "case when old is null then 'added' when new is null then 'removed' else 'changed' end as change_kind"
    return pair_hashes.filter("old is distinct from new").selectExpr(
        *PAIR_IDS, change_kind
    )


def match_flags() -> dict[str, Column]:
    """Return a flag per attribute for whether both sides are equal; null if either side is null."""
    return {f"{name}_match": expr(f"{name}_id_1 = {name}_id_2") for name in ATTRIBUTES}


def match_count() -> Column:
    """Count the attributes that match between the two sides."""
    return expr(" + ".join(f"int({name}_id_1 = {name}_id_2)" for name in ATTRIBUTES))


def with_match_flags(pairs: DataFrame, catalog: Catalog) -> DataFrame:
    """Add the match flags to the pairs whose adverts exist, even if a category or location lookup has no match."""
    joined = join_catalog(pairs, catalog.narrowed(), lookup_join="left")
    return joined.withColumns(match_flags()).select(*pairs.columns, *MATCH_FLAGS)


def _with_lookups_passed(pairs: DataFrame, catalog: Catalog) -> DataFrame:
    when_clauses = " ".join(
        f"when {match_column} is null then {index}"
        for index, (_, _, match_column) in enumerate(LOOKUPS)
    )
    lookups_passed = expr(f"case {when_clauses} else {len(LOOKUPS)} end")
    return join_catalog(pairs, catalog.narrowed(), "left", "left").withColumn(
        "passed", lookups_passed
    )


def find_dropped_pairs(pairs: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the pairs missing from the master table, with the first failed lookup as `reason` and its `missing_key`."""
    lookup_names, join_keys, _ = zip(*LOOKUPS)
    unmatched = _with_lookups_passed(pairs, catalog).filter(
        col("passed") < len(LOOKUPS)
    )
    return unmatched.select(
        *pairs.columns,
        get(lit(list(lookup_names)), "passed").alias("reason"),
        get(array(*join_keys), "passed").alias("missing_key"),
    )


def compute_join_funnel(pairs: DataFrame, catalog: Catalog) -> DataFrame:
    """Count labelled pairs and duplicates before and after each lookup, in a single pass. Always returns seven rows."""
    lookups_passed = col("passed")
    stages = [
        struct(
            lit(stage).alias("stage"),
            lit(name).alias("stage_name"),
            count_if(lookups_passed >= stage).alias("pair_count"),
            count_if((lookups_passed >= stage) & (col("is_duplicate") == 1)).alias(
                "duplicate_count"
            ),
            count_if(lookups_passed == stage - 1).alias("lost_count"),
        )
        for stage, name in enumerate(["pairs", *(name for name, _, _ in LOOKUPS)])
    ]
    return (
        _with_lookups_passed(pairs, catalog)
        .agg(array(*stages).alias("stages"))
        .select(inline("stages"))
    )


def _with_duplicate_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "duplicate_rate", col("duplicate_count") / col("pair_count")
    )


def duplicate_rate_by_match(master: DataFrame) -> DataFrame:
    """Compute the pair count, duplicate count and duplicate rate for each combination of match flags."""
    counts = (
        master.withColumns(match_flags())
        .groupBy(*MATCH_FLAGS)
        .agg(
            count("*").alias("pair_count"),
            count_if(col("is_duplicate") == 1).alias("duplicate_count"),
        )
    )
    return _with_duplicate_rate(counts)


def duplicate_rate_by_segment(master: DataFrame) -> DataFrame:
    """Compute pair, duplicate and distinct advert counts and the duplicate rate by side 1's parent category and region.

    Pre-aggregating per advert distributes a large segment across all tasks and scans the master table only once.
    """
    sides = master.selectExpr(
        "parent_category_id_1 as parent_category_id",
        "region_id_1 as region_id",
        "stack(2, item_id_1, 1, is_duplicate, item_id_2, 0, 0) as (item_id, pair_count, duplicate_count)",
    )
    segment_keys = ["parent_category_id", "region_id"]
    sums = [F.sum(name).alias(name) for name in ("pair_count", "duplicate_count")]
    counts = (
        sides.groupBy(*segment_keys, "item_id")
        .agg(*sums)
        .groupBy(*segment_keys)
        .agg(*sums, count("*").alias("ad_count"))
    )
    return _with_duplicate_rate(counts).select(
        *segment_keys, "pair_count", "duplicate_count", "duplicate_rate", "ad_count"
    )


def evaluate_match_rules(master: DataFrame) -> DataFrame:
    """Compute `binary_metrics` by `rule_name` for four baselines that predict a duplicate if one attribute matches."""
    rules = ", ".join(
        f"'{name}', int({name}_id_1 = {name}_id_2)" for name in ATTRIBUTES
    )
    predictions = master.selectExpr(
        f"stack({len(ATTRIBUTES)}, {rules})", "is_duplicate"
    )
    # Placeholder rows do not affect the metrics, but give each rule a result row when there are no pairs.
    placeholder_rows = [(name, None, None) for name in ATTRIBUTES]
    placeholders = create_local_dataframe(
        master.sparkSession,
        placeholder_rows,
        "rule_name string, prediction int, label int",
    )
    return binary_metrics(placeholders.union(predictions), by=["rule_name"])


def score_price_similarity(pairs: DataFrame, ads: DataFrame) -> DataFrame:
    """Return `label, score, category_id` for a baseline that scores a pair by the ratio of its lower to higher price.

    Pairs without two parseable, positive prices are dropped. The category is taken from the first advert.
    """
    priced_ads = ads.select(
        "item_id", "category_id", parse_decimal(col("price")).alias("price")
    ).filter("price > 0")
    return join_pair_sides(pairs, priced_ads, "item_id").selectExpr(
        "is_duplicate as label",
        "least(price_1, price_2) / greatest(price_1, price_2) as score",
        "category_id_1 as category_id",
    )
