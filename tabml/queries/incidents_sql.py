"""DuckDB reference SQL for the exact results of `tabml.queries.incidents` and streaming queries on the same tables."""

from tabml.queries.common_sql import decimal, frequency_index


def _parse_timestamp_sql(expr: str) -> str:
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} AND year({parsed}) > 0 THEN {parsed} END"


def _field_sql(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


def _unpivot_sql(*columns: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, {name} AS column_value FROM incident_reports"
        for name in columns
    )


_CALENDAR_COLUMNS = """
    day(moment)::DOUBLE AS day_of_month, (month(moment) - 1)::DOUBLE AS month, hour(moment)::DOUBLE AS hr,
    (hour(moment) // 3)::DOUBLE AS quarter, coalesce(day_of_week IN ('Saturday', 'Sunday'), false)::DOUBLE AS weekend"""
_HEADER = "(SELECT arg_min(line, line_id) FROM incident_lines)"
# Tokenize a line into quoted segments, unquoted segments and any final unmatched quote.
_LINE_TOKENS = """regexp_extract_all(line, '"[^"]*"|[^"]+|"')"""

_PARSED_LINES = f"""
repaired AS (
    SELECT *, line = {_HEADER} AS is_header, string_split({_HEADER}, ',') AS names,
           array_to_string(list_transform({_LINE_TOKENS}, lambda run:
               CASE WHEN run LIKE '"%"' THEN replace(replace(run, '"', ''), ',', '__OR__') ELSE run END
           ), '') AS row_text,
           string_split(rtrim(row_text, ','), ',') AS fields
    FROM incident_lines
),
parsed AS (
    SELECT *, {_field_sql("Category")} AS label, {_field_sql("PdDistrict")} AS district, {_field_sql("DayOfWeek")} AS day_of_week,
           {_parse_timestamp_sql(_field_sql("Dates"))} AS moment, {decimal(_field_sql("X"))} AS x_coord, {decimal(_field_sql("Y"))} AS y_coord,
           CASE WHEN is_header THEN 'header' WHEN line = '' THEN 'empty'
                WHEN len(fields) < len(names) THEN 'too_few' WHEN len(fields) > len(names) THEN 'too_many'
                WHEN moment IS NULL THEN 'bad_date' WHEN x_coord IS NULL OR y_coord IS NULL THEN 'bad_number'
                ELSE 'ok' END AS status
    FROM repaired
),
kept AS (SELECT line_id, label, district, day_of_week, x_coord, y_coord, {_CALENDAR_COLUMNS} FROM parsed WHERE status = 'ok')"""
_INDEXES = f"""
    {frequency_index("district", "kept", "k")} AS district_num,
    {frequency_index("day_of_week", "kept", "k")} AS day_of_week_num"""

FIELD_COUNT_PROFILE = f"""
WITH texts AS (
    SELECT line AS raw, coalesce(array_to_string(list_transform(
        {_LINE_TOKENS}, lambda run: CASE WHEN run LIKE '"%"' THEN replace(run, ',', ';') ELSE run END
    ), ''), '') AS repaired
    FROM incident_lines WHERE NOT starts_with(line, 'Dates')
),
cut AS (
    SELECT stage, regexp_split_to_array(text, '(Mon|Tues|Wednes|Thurs|Fri|Satur|Sun)day') AS segments
    FROM (UNPIVOT texts ON raw, repaired INTO NAME stage VALUE text)
),
sides AS (
    SELECT stage, 'before' AS side, segments[1] AS text FROM cut UNION ALL SELECT stage, 'after', segments[2] FROM cut
)
SELECT stage, side, coalesce(len(string_split(text, ',')), 0)::INTEGER AS field_count, count(*) AS line_count,
       (rank() OVER (PARTITION BY stage, side ORDER BY count(*) DESC))::INTEGER AS frequency_rank
FROM sides GROUP BY stage, side, field_count"""

LABELLED_LINES = f"""
WITH {_PARSED_LINES} SELECT line_id, label, row_text FROM parsed WHERE status IN ('ok', 'bad_date', 'bad_number')"""

LINE_FIELDS = f"WITH {_PARSED_LINES} SELECT * FROM kept"

INDEXED_LINE_FIELDS = f"WITH {_PARSED_LINES} SELECT *, {_INDEXES} FROM kept k"

LINE_FEATURES = f"""
WITH {_PARSED_LINES}
SELECT line_id, label, {_INDEXES}, x_coord, y_coord, day_of_month, month, hr, quarter, weekend FROM kept k"""

RESUMED_LINES = f"""
WITH {_PARSED_LINES},
vectors AS (
    SELECT line_id, district, day_of_week,
           [district_num, day_of_week_num, x_coord, y_coord, day_of_month, month, hr, quarter, weekend] AS features
    FROM (SELECT *, {_INDEXES} FROM kept k)
)
SELECT line_id, label, status, v.district, v.day_of_week, features
FROM parsed LEFT JOIN vectors v USING (line_id) WHERE status IN ('ok', 'bad_date', 'bad_number')"""

LINE_AUDIT = f"""
WITH {_PARSED_LINES}
SELECT file_name, status, count(*) AS line_count, min(line_id) AS first_line_id FROM parsed GROUP BY ALL"""

CATEGORY_DISTRIBUTION = f"""
WITH {_PARSED_LINES}
SELECT *, line_count / sum(line_count) OVER (PARTITION BY district, quarter, weekend) AS label_share
FROM (
    SELECT district, quarter::INTEGER AS quarter, weekend = 1 AS weekend, label, count(*) AS line_count
    FROM kept GROUP BY ALL
)"""

NUMBERED_LINES = f"""
SELECT line_id, file_name, row_number() OVER (ORDER BY file_name, line_id) - 1 AS row_id
FROM incident_lines WHERE line <> {_HEADER}"""

LABEL_INDEXES = f"""
WITH {_PARSED_LINES}
SELECT line_id, {frequency_index("label", "kept", "k")} AS label_index, label AS decoded_label FROM kept k"""

CHECKPOINTED_REPORTS = """
SELECT 'parquet' AS file_format, * FROM incident_reports UNION ALL SELECT 'json', * FROM incident_reports"""

CALENDAR_FEATURES = f"""
SELECT incident_id, filed_at, {_CALENDAR_COLUMNS} FROM (SELECT *, {_parse_timestamp_sql("dates")} AS moment FROM incident_reports)"""

INDEXED_REPORTS = f"""
SELECT incident_id, filed_at,
       {frequency_index("pd_district", "incident_reports", "r")} AS pd_district_index,
       {frequency_index("day_of_week", "incident_reports", "r")} AS day_of_week_index,
       {frequency_index("address", "incident_reports", "r")} AS address_index
FROM incident_reports r"""

VALUE_HISTOGRAMS = f"""
SELECT column_name, column_value, count(*) AS row_count,
       rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC) AS frequency_rank
FROM ({_unpivot_sql("category", "day_of_week", "pd_district", "resolution", "address")}) GROUP BY column_name, column_value"""

REPORT_VOCABULARY = f"""
SELECT column_name, column_value, count(*) AS row_count,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value) - 1)::DOUBLE AS value_index
FROM ({_unpivot_sql("category", "pd_district", "day_of_week")})
WHERE column_value IS NOT NULL GROUP BY column_name, column_value"""

_ADDRESS_BASELINE = """
known AS (SELECT address, category FROM incident_reports WHERE address IS NOT NULL AND category IS NOT NULL),
commonest AS (
    SELECT address, category AS predicted_category FROM known GROUP BY address, category
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY count(*) DESC, category) = 1
),
predictions AS (SELECT category, predicted_category FROM known JOIN commonest USING (address))"""

BASELINE_CONFUSION = f"""
WITH {_ADDRESS_BASELINE}
SELECT category, predicted_category, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS category_share
FROM predictions GROUP BY category, predicted_category"""

BASELINE_CLASS_METRICS = f"""
WITH {_ADDRESS_BASELINE},
counts AS (
    SELECT category, count(*) AS true_count,
           (SELECT count(*) FROM predictions WHERE predicted_category = p.category) AS predicted_count,
           count(*) FILTER (category = predicted_category) AS right_count
    FROM predictions p GROUP BY category
)
SELECT *, right_count / greatest(predicted_count, 1) AS precision, right_count / true_count AS recall,
       CASE WHEN right_count = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM counts"""

BASELINE_METRICS = f"""
SELECT coalesce(sum(true_count), 0)::BIGINT AS row_count, sum(right_count) / sum(true_count) AS accuracy,
       sum(precision * true_count) / sum(true_count) AS weighted_precision,
       sum(recall * true_count) / sum(true_count) AS weighted_recall, sum(f1 * true_count) / sum(true_count) AS f1
FROM ({BASELINE_CLASS_METRICS})"""

LATEST_REPORTS = """
SELECT * FROM incident_reports QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY filed_at DESC) = 1"""

REPORT_WINDOWS = f"""
SELECT time_bucket(INTERVAL 3 HOUR, moment) AS window_start, pd_district, count(*) AS report_count,
       count(DISTINCT incident_id) AS incident_count,
       count(*) FILTER (filed_at > moment + INTERVAL 24 HOUR) AS late_count
FROM (SELECT DISTINCT incident_id, filed_at, pd_district, {_parse_timestamp_sql("dates")} AS moment FROM incident_reports)
WHERE moment IS NOT NULL GROUP BY ALL"""
