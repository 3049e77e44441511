"""Input table schemas, with columns in storage order."""

from collections.abc import Mapping

Schema = Mapping[str, str]

ADS: Schema = {
    "item_id": "bigint",
    "category_id": "bigint",
    "title": "string",
    "description": "string",
    "images_array": "string",
    "attrs_json": "string",
    "price": "string",
    "location_id": "bigint",
    "metro_id": "double",
    "lat": "string",
    "lon": "string",
}
CATEGORIES: Schema = {"category_id": "bigint", "parent_category_id": "bigint"}
LOCATIONS: Schema = {"location_id": "bigint", "region_id": "bigint"}
PAIRS: Schema = {
    "item_id_1": "bigint",
    "item_id_2": "bigint",
    "is_duplicate": "int",
    "generation_method": "int",
}
CANDIDATES: Schema = {"pair_id": "bigint", "item_id_1": "bigint", "item_id_2": "bigint"}
REPORTS: Schema = {
    "incident_id": "bigint",
    "filed_at": "timestamp_ntz",
    "dates": "string",
    "category": "string",
    "descript": "string",
    "day_of_week": "string",
    "pd_district": "string",
    "resolution": "string",
    "address": "string",
    "x": "double",
    "y": "double",
}
# Raw text files, one row per physical line. `line_id` is unique and increases monotonically within each file.
LINES: Schema = {"line_id": "bigint", "file_name": "string", "line": "string"}

TABLES: Mapping[str, Schema] = {
    "ad_info": ADS,
    "ad_categories": CATEGORIES,
    "ad_locations": LOCATIONS,
    "ad_pairs": PAIRS,
    "ad_candidates": CANDIDATES,
    "ad_export_lines": LINES,
    "incident_reports": REPORTS,
    "incident_lines": LINES,
    "digit_lines": LINES,
    "digit_scan_lines": LINES,
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
