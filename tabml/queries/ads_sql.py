"""DuckDB SQL reference implementations of `tabml.queries.ads`."""

from tabml.queries.common_sql import decimal, integer, log10_or_zero, number_or_default
from tabml.schemas import ADS

_RECORD_LINES = """
body AS (
    SELECT *, length(line) - length(replace(line, '"', '')) AS quotes,
           first_value(len(string_split(line, ','))) OVER file AS width
    FROM ad_export_lines WINDOW file AS (PARTITION BY file_name ORDER BY line_id) QUALIFY row_number() OVER file > 1
),
flagged AS (
    SELECT *, (sum(quotes) OVER (PARTITION BY file_name ORDER BY line_id) - quotes) % 2 = 0 AS starts FROM body
),
record_lines AS (
    SELECT *, max(line_id) FILTER (starts) OVER (PARTITION BY file_name ORDER BY line_id) AS first_id FROM flagged
)"""

CLEANED_RECORDS = f"""
WITH {_RECORD_LINES},
records AS (
    SELECT first_id AS line_id, file_name, width, count(*) AS lines, sum(quotes) AS quotes,
           string_agg(replace(line, '""', ''), '' ORDER BY record_lines.line_id) AS record
    FROM record_lines WHERE replace(line, '""', '') <> '' GROUP BY first_id, file_name, width
)
SELECT line_id, file_name, record,
       CASE WHEN quotes % 2 = 1 THEN 'unclosed'
            WHEN lines > 1000 THEN 'too_long'
            WHEN NOT regexp_full_match(record, '("[^"]*"|[^",]*)(,("[^"]*"|[^",]*))*') THEN 'bad_quote'
            WHEN len(string_split(regexp_replace(record, '"[^"]*"', '', 'g'), ',')) <> width THEN 'bad_width'
            ELSE 'ok' END AS status
FROM records"""

VALID_RECORDS = (
    f"SELECT line_id, file_name, record FROM ({CLEANED_RECORDS}) WHERE status = 'ok'"
)

NUMBERED_VALID_RECORDS = f"""
SELECT row_number() OVER (ORDER BY file_name, line_id) - 1 AS row_id, record FROM ({VALID_RECORDS})"""

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_PARSERS = {"bigint": integer, "double": decimal, "string": str}
_TYPED_FIELDS = ", ".join(
    f"{_PARSERS[dtype](f'fields[{position}]')} AS {name}"
    for position, (name, dtype) in enumerate(ADS.items(), 1)
)

EXPORTED_ADS = f"""
WITH {_RECORD_LINES},
records AS (SELECT first_id, string_agg(line, chr(10) ORDER BY line_id) AS record FROM record_lines GROUP BY first_id),
split AS (
    SELECT first_id AS line_id, list_transform(
        regexp_extract_all(record || ',', '({_FIELD_PATTERN}),', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END, '')
    ) AS fields
    FROM records WHERE regexp_full_match(record, '{_FIELD_PATTERN}(,{_FIELD_PATTERN}){{10}}')
)
SELECT * FROM (SELECT line_id, {_TYPED_FIELDS} FROM split) WHERE item_id IS NOT NULL"""

MERGED_ADS = f"""
WITH arriving AS (
    SELECT * EXCLUDE (line_id) FROM ({EXPORTED_ADS})
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_id DESC) = 1
)
SELECT *, 'kept' AS origin FROM ad_info WHERE item_id NOT IN (SELECT item_id FROM arriving)
UNION ALL
SELECT *, CASE WHEN item_id IN (SELECT item_id FROM ad_info) THEN 'replaced' ELSE 'added' END FROM arriving"""

AD_NUMBERS = f"""
SELECT *, {log10_or_zero("price")} AS price_log, price IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AS readable
FROM (
    SELECT item_id, a.price AS price_raw, a.lat AS lat_raw, a.lon AS lon_raw,
           {number_or_default("a.price", 1)} AS price, {number_or_default("a.lat", 0)} AS lat, {number_or_default("a.lon", 0)} AS lon
    FROM ad_info a
)"""
