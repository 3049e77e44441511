"""DuckDB SQL reference implementations of the `tabml.queries.digits` queries with exact results."""

from tabml.queries.common_sql import decimal


def _validate_lines_sql(
    table: str, header_prefix: str, field_count: int, label_predicate: str
) -> str:
    return f"""
    SELECT line_id, file_name,
           list_transform(string_split(rtrim(line, ','), ','), lambda text: {decimal("text")}) AS numbers,
           CASE WHEN starts_with(line, '{header_prefix}') THEN 'header' WHEN line = '' THEN 'empty'
                WHEN len(numbers) < {field_count} THEN 'too_few' WHEN len(numbers) > {field_count} THEN 'too_many'
                WHEN list_count(numbers) < {field_count} THEN 'bad_number' WHEN NOT ({label_predicate}) THEN 'bad_label'
                ELSE 'ok' END AS status
    FROM {table}"""


_LABELLED = _validate_lines_sql(
    "digit_lines",
    "label",
    785,
    "numbers[1] BETWEEN 0 AND 9 AND numbers[1] = floor(numbers[1])",
)
_SCANS = _validate_lines_sql("digit_scan_lines", "pixel", 784, "true")
_PIXELS = f"""
pixels AS (
    SELECT line_id, numbers[1] AS label, unnest(range(784))::INTEGER AS slot, unnest(numbers[2:]) AS slot_value
    FROM ({_LABELLED}) WHERE status = 'ok'
),
categories AS (
    SELECT slot, slot_value,
           (row_number() OVER (PARTITION BY slot ORDER BY slot_value <> 0, slot_value) - 1)::INTEGER AS category_index
    FROM pixels GROUP BY slot, slot_value QUALIFY count(*) OVER (PARTITION BY slot) <= 100
)"""

LABELLED_VECTORS = f"""
SELECT line_id, numbers[1] AS label, numbers[2:] AS features FROM ({_LABELLED}) WHERE status IN ('ok', 'bad_label')"""

SCAN_VECTORS = f"SELECT line_id, 0 AS label, numbers AS features FROM ({_SCANS}) WHERE status = 'ok'"

LINE_AUDIT = f"""
SELECT source, file_name, status, count(*) AS line_count, min(line_id) AS first_line_id
FROM (SELECT 'labelled' AS source, * FROM ({_LABELLED}) UNION ALL SELECT 'scan', * FROM ({_SCANS})) GROUP BY ALL"""

CLASS_PROFILES = f"""
WITH {_PIXELS}
SELECT label::INTEGER AS label, slot, count(*) AS line_count, count(*) FILTER (slot_value <> 0) AS inked_count,
       avg(slot_value) AS mean_value, stddev_pop(slot_value) AS std_value
FROM pixels GROUP BY ALL"""

SLOT_CATEGORIES = f"WITH {_PIXELS} SELECT * FROM categories"

INDEXED_VECTORS = f"""
WITH {_PIXELS}
SELECT line_id, label, list(coalesce(category_index, slot_value) ORDER BY slot) AS features
FROM pixels LEFT JOIN categories USING (slot, slot_value) GROUP BY line_id, label"""
