"""Queries on adverts and their raw exports."""

from pyspark.sql import DataFrame, SparkSession

from tabml.jobs.ad_export import clean_ad_export, import_ad_export, upsert_ads
from tabml.operators.ordering import with_row_ids
from tabml.operators.sketches import compute_bin_boundaries
from tabml.plans.pair_features import NUMBER_DEFAULTS, with_numbers
from tabml.sources.lines import number_lines
from tabml.sources.scratch import new_persistent_folder
from tabml.sources.tables import read_table, table_path


def job_clean_ad_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export and return each record as a single line, with its structural validation status."""
    return clean_ad_export(
        spark,
        table_path(data_dir, "ad_export_lines"),
        new_persistent_folder(spark, "clean-export"),
    )


def read_cleaned_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export and read the output back as plain text lines, returning the records numbered in file order."""
    output_dir = new_persistent_folder(spark, "clean-export")
    clean_ad_export(spark, table_path(data_dir, "ad_export_lines"), output_dir)
    records = (
        number_lines(spark, output_dir)
        .filter("not is_first")
        .selectExpr("line_id", "line as record")
    )
    return with_row_ids(records, ["line_id"]).select("row_id", "record")


def read_ad_export_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's well-formed records as typed adverts, preserving embedded quotes and line breaks."""
    return import_ad_export(
        spark,
        table_path(data_dir, "ad_export_lines"),
        new_persistent_folder(spark, "imported-ads"),
    )


def ad_info_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into a stored copy of the adverts and return the result with each row's origin."""
    export_path = table_path(data_dir, "ad_export_lines")
    ad_info_path = table_path(data_dir, "ad_info")
    return upsert_ads(
        spark, export_path, new_persistent_folder(spark, "ads"), ad_info_path
    )


def ad_numeric_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each advert's raw and parsed price and coordinates, with defaults for missing values."""
    raw_columns = [f"{name}_raw" for name in NUMBER_DEFAULTS]
    parsed = with_numbers(read_table(spark, data_dir, "ad_info"))
    return parsed.selectExpr(
        "item_id",
        *raw_columns,
        *NUMBER_DEFAULTS,
        "price_log",
        "unreadable is null as readable",
    )


def approx_split_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the boundaries of 100 approximately equal-frequency bins for price, latitude and longitude."""
    return compute_bin_boundaries(
        with_numbers(read_table(spark, data_dir, "ad_info")), list(NUMBER_DEFAULTS)
    )
