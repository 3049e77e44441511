"""The duplicate classifier's three feature sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct, when

from tabml.functions.numbers import log10_or_zero, number_or_default
from tabml.models.encoding import FeatureEncoder, FeatureLayout
from tabml.models.forest import Forest, fit_forest
from tabml.operators.joins import SIDES
from tabml.operators.layout import spread
from tabml.plans.pair_content import COMPARISONS
from tabml.plans.pairs import (
    ATTRIBUTES,
    MATCH_FLAGS,
    PAIR_IDS,
    Catalog,
    join_catalog,
    match_count,
    match_flags,
)
from tabml.sources.scratch import materialize

# Numeric advert columns stored as strings, with their defaults for missing values. A price of 1 has a logarithm of 0.
NUMBER_DEFAULTS = {"price": 1.0, "lat": 0.0, "lon": 0.0}
# Sentinel below any valid count, so that a tree can split off the pairs with unknown attributes.
UNKNOWN_MEASURE = -1

BASIC = FeatureLayout(
    {
        f"{name}_id_{side}": f"{name}_index_{side}"
        for side in SIDES
        for name in ATTRIBUTES
    }
)
RICH = FeatureLayout(
    {**BASIC.indexed, **{flag: f"{flag}_index" for flag in MATCH_FLAGS}},
    [
        *(
            f"{name}_{side}"
            for side in SIDES
            for name in (*NUMBER_DEFAULTS, "price_log")
        ),
        "lat_diff",
        "lon_diff",
    ],
)
_MEASURES = [measure for comparison in COMPARISONS for measure in comparison.measures]
WITH_CONTENT = FeatureLayout(RICH.indexed, [*RICH.numeric, *_MEASURES])


def with_numbers(rows: DataFrame, suffix: str = "", strict: bool = False) -> DataFrame:
    """Parse `price`, `lat` and `lon` as numbers, for adverts or, with a `suffix`, for one side of a master table.

    The original strings are kept as `*_raw`. Also adds `price_log` and `unreadable`, a struct of the three strings if
    any fails to parse and null otherwise. An unparseable value becomes null, or fails the query if `strict` is set.
    """
    raw_columns = {name: col(f"{name}_raw{suffix}") for name in NUMBER_DEFAULTS}
    parsed = {
        name + suffix: number_or_default(raw, NUMBER_DEFAULTS[name], strict)
        for name, raw in raw_columns.items()
    }
    has_parse_error = expr(" or ".join(f"{name} is null" for name in parsed))
    derived = {
        f"price_log{suffix}": log10_or_zero(col(f"price{suffix}")),
        f"unreadable{suffix}": when(
            has_parse_error,
            struct(*(raw.alias(name) for name, raw in raw_columns.items())),
        ),
    }
    renamed = rows.withColumnsRenamed(
        {name + suffix: f"{name}_raw{suffix}" for name in NUMBER_DEFAULTS}
    )
    return renamed.withColumns(parsed).withColumns(derived)


def _id_and_label_columns(master: DataFrame) -> list[str | Column]:
    """Return the pair's id columns, plus `is_duplicate` aliased to `label` if present."""
    id_columns = [name for name in ("pair_id", *PAIR_IDS) if name in master.columns]
    return (
        [*id_columns, col("is_duplicate").alias("label")]
        if "is_duplicate" in master.columns
        else id_columns
    )


def build_basic_rows(master: DataFrame) -> DataFrame:
    """Materialize each pair's ids, label and `BASIC` inputs, so that fitting and encoding do not rerun the joins."""
    return materialize(master.select(*_id_and_label_columns(master), *BASIC.columns))


def _split_valid_rows(
    joined: DataFrame, layout: FeatureLayout
) -> tuple[DataFrame, DataFrame]:
    comparisons = {
        **match_flags(),
        "lat_diff": expr("lat_1 - lat_2"),
        "lon_diff": expr("lon_1 - lon_2"),
    }
    error_columns = [f"unreadable_{side}" for side in SIDES]
    rows = materialize(
        joined.withColumns(comparisons).select(
            *_id_and_label_columns(joined), *error_columns, *layout.columns
        )
    )
    is_valid = coalesce(*error_columns).isNull()
    return rows.filter(is_valid).drop(*error_columns), rows.filter(~is_valid).drop(
        *layout.columns
    )


def build_rich_rows(pairs: DataFrame, catalog: Catalog) -> tuple[DataFrame, DataFrame]:
    """Like `build_basic_rows`, for `RICH`. The second DataFrame holds the pairs rejected for an unparseable number."""
    return _split_valid_rows(
        join_catalog(
            spread(pairs), catalog.narrowed(*NUMBER_DEFAULTS), prepare=with_numbers
        ),
        RICH,
    )


def build_rich_rows_from_master(master: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Like `build_rich_rows`, from a stored master table. An advert's numbers are reparsed for each of its pairs."""
    return _split_valid_rows(with_numbers(with_numbers(master, "_1"), "_2"), RICH)


def build_content_rows(
    pairs: DataFrame, catalog: Catalog
) -> tuple[DataFrame, DataFrame]:
    """Like `build_rich_rows`, for `WITH_CONTENT`."""

    def prepare_ads(ads: DataFrame) -> DataFrame:
        ads = with_numbers(spread(ads))
        for comparison in COMPARISONS:
            ads = comparison.prepare(ads)
        return ads

    joined = join_catalog(spread(pairs), catalog, prepare=prepare_ads)
    for comparison in COMPARISONS:
        joined = comparison.compare(joined)
    return _split_valid_rows(joined.fillna(UNKNOWN_MEASURE, _MEASURES), WITH_CONTENT)


def fit_pair_forest(rows: DataFrame, layout: FeatureLayout, **forest_params) -> Forest:
    """Fit vocabularies and a forest on all of `rows`. `forest_params` are passed to `fit_forest`."""
    return fit_forest(rows, FeatureEncoder.fit(layout, rows), PAIR_IDS, **forest_params)


def score_pairs(forest: Forest, rows: DataFrame) -> DataFrame:
    """Return `pair_id, match_count, probability` for new pairs, which must have the forest's input columns."""
    return forest.predict(rows).select(
        "pair_id", match_count().alias("match_count"), "probability"
    )
