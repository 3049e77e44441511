"""Parse raw CSV advert exports into typed advert records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, max_by, size, struct, when

from tabml.functions.numbers import parse_decimal, parse_integer
from tabml.operators.layout import with_columns_no_pushdown
from tabml.operators.records import assemble_records, parse_record_fields
from tabml.schemas import ADS
from tabml.sources.scratch import materialize_with_cleanup

_PARSERS = {
    "bigint": parse_integer,
    "double": parse_decimal,
    "string": lambda text: text,
}


def parse_ads(records: DataFrame) -> DataFrame:
    """Parse `record` into the advert columns and add a `status`: `bad_quote`, `bad_width`, `bad_id` or `ok`.

    Empty fields and unparseable ids become null. Price and coordinates remain strings.
    """
    with_fields = with_columns_no_pushdown(
        records, fields=parse_record_fields(col("record"))
    )
    ad_columns = {
        name: _PARSERS[dtype](get("fields", position))
        for position, (name, dtype) in enumerate(ADS.items())
    }
    status = (
        when(col("fields").isNull(), "bad_quote")
        .when(size("fields") != len(ADS), "bad_width")
        .when(ad_columns["item_id"].isNull(), "bad_id")
        .otherwise("ok")
    )
    return with_fields.withColumns({**ad_columns, "status": status}).drop("fields")


def parse_ad_export(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return an export's valid adverts (with `line_id`) and its malformed records. Each record is parsed once."""

    def parse() -> DataFrame:
        parsed = parse_ads(
            assemble_records(lines).filter(~col("is_header") & (col("record") != ""))
        )
        validated = parsed.withColumn(
            "status", when(col("closed"), col("status")).otherwise("unclosed")
        )
        return validated.selectExpr(
            "line_id",
            "file_name",
            "if(status = 'ok', null, record) as record",
            "status",
            *ADS
        )

    materialized = materialize_with_cleanup(parse)
    return materialized.filter("status = 'ok'").select(
        "line_id", *ADS
    ), materialized.filter("status != 'ok'").drop(*ADS)


def get_latest_ads(ads: DataFrame) -> DataFrame:
    """Deduplicate adverts by `item_id`, keeping the record with the highest `line_id`."""
    return (
        ads.groupBy("item_id")
        .agg(max_by(struct(*ADS), "line_id").alias("ad"))
        .select("ad.*")
    )


def upsert_ads(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `existing` by `item_id`, replacing matched rows in full."""
    return existing.join(updates.select("item_id"), "item_id", "left_anti").unionByName(
        updates
    )
