"""Jobs that build and incrementally refresh the master table of ad pairs."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tabml.jobs.ad_export import UpdatePlan, ad_table, apply_export, read_export
from tabml.operators.joins import join_lookup, estimate_pair_join_tasks
from tabml.operators.layout import spread
from tabml.plans.ad_export import upsert_ads
from tabml.plans.pairs import (
    CANDIDATE_MASTER,
    PAIR_IDS,
    PAIR_MASTER,
    Catalog,
    diff_masters,
    pair_master,
    split_by_ads,
)
from tabml.schemas import ADS, CANDIDATES, CATEGORIES, LOCATIONS, PAIRS
from tabml.sources.inputs import InputSpec, read_input, read_related_inputs
from tabml.sources.scratch import materialize, scratch_scope
from tabml.sources.sharded import ShardedTable, id_range_bucket
from tabml.sources.tables import is_parquet, save_table

# Options for `save_table`. The lowest compression level gives most of the size reduction in a fraction of the time.
FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def read_catalog(
    spark: SparkSession,
    info: str,
    category: str,
    location: str,
    multi_line: bool = True,
) -> Catalog:
    """Read the ads and the category and location lookup tables."""
    return Catalog(
        read_input(spark, info, ADS, multi_line),
        read_input(spark, category, CATEGORIES, multi_line=False),
        read_input(spark, location, LOCATIONS, multi_line=False),
    )


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read labelled or unlabelled ad pairs."""
    return read_input(spark, path, {**PAIRS, **CANDIDATES}, multi_line=False)


def read_master_inputs(
    spark: SparkSession,
    pairs: str,
    info: str,
    category: str,
    location: str,
    multi_line: bool = True,
) -> tuple[DataFrame, Catalog]:
    """Read the pairs and their catalog. Join keys and labels may be strings or numbers."""
    pairs_df, *catalog_dfs = read_related_inputs(
        spark,
        InputSpec(pairs, {**PAIRS, **CANDIDATES}, multi_line=False),
        InputSpec(info, ADS, multi_line),
        InputSpec(category, CATEGORIES, multi_line=False),
        InputSpec(location, LOCATIONS, multi_line=False),
    )
    return pairs_df, Catalog(*catalog_dfs)


def read_master(
    spark: SparkSession, path: str, columns: Collection[str] | None = None
) -> DataFrame:
    """Read the master table written by `build_pair_master`, optionally selecting only those `columns` that exist."""
    return read_related_inputs(
        spark,
        InputSpec(
            path, {"id": "bigint", **PAIR_MASTER, **CANDIDATE_MASTER}, columns=columns
        ),
    )[0]


def build_pair_master(
    spark: SparkSession,
    pairs: str,
    info: str,
    category: str,
    location: str,
    output: str,
    max_files: int = 128,
    multi_line: bool = True,
    gzip: bool = False,
) -> None:
    """Join labelled or unlabelled pairs to both ads, their regions and their parent categories.

    Overwrites `output` with at most `max_files` CSV files (0 for no limit), or with Parquet if the path ends in
    `.parquet`. Join keys and labels may be strings or numbers. Disable `multi_line` for a cheaper read if `info` is
    already cleaned. The master table repeats an ad's text for each of its pairs; set `gzip` to compress the files,
    which all jobs can still read.
    """
    with scratch_scope():
        pairs_df, catalog = read_master_inputs(
            spark, pairs, info, category, location, multi_line
        )
        master_df = pair_master(
            spread(pairs_df), catalog, estimate_pair_join_tasks(pairs_df, catalog.ads)
        )
        save_table(
            master_df,
            output,
            "parquet" if is_parquet(output) else "csv",
            max_files,
            **(FAST_GZIP_OPTIONS if gzip else {}),
        )


def master_table(spark: SparkSession, path: str) -> ShardedTable:
    """Return the sharded master table maintained by `refresh_pair_master`."""
    return ShardedTable(
        spark, path, PAIR_MASTER, PAIR_IDS, id_range_bucket("item_id_1")
    )


def refresh_pair_master(
    spark: SparkSession,
    export: str,
    table: str,
    pairs: str,
    info: str,
    category: str,
    location: str,
) -> DataFrame:
    """Refresh the master table from an export of new and updated ads, building it from `info` on the first run.

    Only pairs that reference an exported ad are rejoined. Exported ads accumulate in `_exported` under `table`, so
    `info` need not change between exports. Returns the pairs whose master row differs from the stored one, with their
    `change_kind` (`added`, `removed` or `changed`), and saves each change report under `_changes`. Only those pairs'
    rows are written. The job is idempotent, and rerunning it completes an interrupted refresh.
    """
    catalog = read_catalog(spark, info, category, location)
    pairs_df = read_pairs(spark, pairs)
    target = master_table(spark, table)
    exported_ads = ad_table(spark, f"{table}/_exported")
    if not target.exists():
        target.upsert(pair_master(spread(pairs_df), catalog), regroup=False)
    snapshot = read_export(spark, export, table)

    def plan_update() -> UpdatePlan:
        exported_ads.upsert(snapshot.ads)
        updated_catalog = replace(
            catalog, ads=upsert_ads(catalog.ads, exported_ads.read())
        )
        affected_df = materialize(split_by_ads(pairs_df, snapshot.ads)[0])
        rebuilt_df = materialize(
            pair_master(
                spread(affected_df), updated_catalog.restricted_to(affected_df)
            ),
            compact=True,
        )
        changes_df = materialize(
            diff_masters(
                split_by_ads(target.read_near(affected_df), snapshot.ads)[0], rebuilt_df
            )
        )
        return UpdatePlan(
            report=join_lookup(affected_df, changes_df, PAIR_IDS).select(
                *affected_df.columns, "change_kind"
            ),
            rows=join_lookup(rebuilt_df, changes_df, PAIR_IDS, "left_semi"),
            removing=changes_df.filter("change_kind = 'removed'"),
        )

    return apply_export(target, snapshot, plan_update)
