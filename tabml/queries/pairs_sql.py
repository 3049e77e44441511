"""DuckDB reference SQL for the exact results of `tabml.queries.pairs`."""

from collections.abc import Mapping

from tabml.plans.pair_features import BASIC, RICH
from tabml.plans.pairs import ATTRIBUTES
from tabml.queries.ads_sql import AD_NUMBERS, MERGED_ADS
from tabml.queries.common_sql import decimal, frequency_index
from tabml.schemas import ADS


def _master_sql(
    pairs_table: str,
    ads: str = "ad_info",
    ad_join: str = "JOIN",
    lookup_join: str = "JOIN",
) -> str:
    ad_columns = ", ".join(
        f"a{side}.{name} AS {'i_' * (name == 'item_id')}{name}_{side}"
        for side in (1, 2)
        for name in ADS
    )
    return f"""
    SELECT p.*, {ad_columns}, l1.region_id AS region_id_1, l2.region_id AS region_id_2,
           c1.parent_category_id AS parent_category_id_1, c2.parent_category_id AS parent_category_id_2
    FROM {pairs_table} p
    {ad_join} {ads} a1 ON a1.item_id = p.item_id_1
    {ad_join} {ads} a2 ON a2.item_id = p.item_id_2
    {lookup_join} ad_locations l1 ON l1.location_id = a1.location_id
    {lookup_join} ad_locations l2 ON l2.location_id = a2.location_id
    {lookup_join} ad_categories c1 ON c1.category_id = a1.category_id
    {lookup_join} ad_categories c2 ON c2.category_id = a2.category_id"""


def _first_failed_lookup_sql(pairs_table: str) -> str:
    return f"""
    SELECT *, CASE WHEN i_item_id_1 IS NULL THEN 1 WHEN i_item_id_2 IS NULL THEN 2
                   WHEN region_id_1 IS NULL THEN 3 WHEN region_id_2 IS NULL THEN 4
                   WHEN parent_category_id_1 IS NULL THEN 5 WHEN parent_category_id_2 IS NULL THEN 6
                   ELSE 7 END AS failure
    FROM ({_master_sql(pairs_table, ad_join="LEFT JOIN", lookup_join="LEFT JOIN")})"""


def _frequency_indexes_sql(
    output_columns: Mapping[str, str], fit_table: str, row: str
) -> str:
    return ", ".join(
        f"{frequency_index(column, fit_table, row)} AS {alias}"
        for column, alias in output_columns.items()
    )


def _comparison_sql(prepared_ads_sql: str, features_sql: str) -> str:
    return f"""
    WITH prepared AS ({prepared_ads_sql})
    SELECT item_id_1, item_id_2, is_duplicate, {features_sql}
    FROM ad_pairs JOIN prepared a ON a.item_id = item_id_1 JOIN prepared b ON b.item_id = item_id_2"""


PAIR_MASTER = _master_sql("ad_pairs")
CANDIDATE_MASTER = _master_sql("ad_candidates")

_MATCH_FLAG_COLUMNS = ", ".join(
    f"{name}_id_1 = {name}_id_2 AS {name}_match" for name in ATTRIBUTES
)
_DUPLICATE_RATE_AGGREGATES = "count(*) AS pair_count, sum(is_duplicate)::BIGINT AS duplicate_count, avg(is_duplicate) AS duplicate_rate"
_LOOKUP_NAMES = (
    "['ad_1', 'ad_2', 'location_1', 'location_2', 'category_1', 'category_2']"
)

CHANGED_PAIRS = f"""
WITH merged AS ({MERGED_ADS}),
ids AS (SELECT DISTINCT item_id_1, item_id_2 FROM ad_pairs),
earlier AS ({_master_sql("ids")}),
later AS ({_master_sql("ids", "merged")})
SELECT p.*, CASE WHEN o.item_id_1 IS NULL THEN 'added' WHEN n.item_id_1 IS NULL THEN 'removed' ELSE 'changed' END
       AS change_kind
FROM ad_pairs p
LEFT JOIN earlier o ON (o.item_id_1, o.item_id_2) = (p.item_id_1, p.item_id_2)
LEFT JOIN later n ON (n.item_id_1, n.item_id_2) = (p.item_id_1, p.item_id_2)
WHERE o IS DISTINCT FROM n"""

JOIN_FUNNEL = f"""
WITH tried AS ({_first_failed_lookup_sql("ad_pairs")})
SELECT stage::INTEGER AS stage, coalesce({_LOOKUP_NAMES}[stage], 'pairs') AS stage_name,
       (SELECT count(*) FROM tried WHERE failure > stage) AS pair_count,
       (SELECT count(*) FROM tried WHERE failure > stage AND is_duplicate = 1) AS duplicate_count,
       (SELECT count(*) FROM tried WHERE failure = stage) AS lost_count
FROM range(7) stages(stage)"""

DROPPED_CANDIDATES = f"""
WITH tried AS ({_first_failed_lookup_sql("ad_candidates")})
SELECT pair_id, item_id_1, item_id_2, {_LOOKUP_NAMES}[failure] AS reason,
       [item_id_1, item_id_2, location_id_1, location_id_2, category_id_1, category_id_2][failure] AS missing_key
FROM tried WHERE failure < 7"""

MATCH_FLAGS = f"""
SELECT item_id_1, item_id_2, is_duplicate, {_MATCH_FLAG_COLUMNS} FROM ({_master_sql("ad_pairs", lookup_join="LEFT JOIN")})"""

DUPLICATE_RATE_BY_MATCH = f"SELECT {_MATCH_FLAG_COLUMNS}, {_DUPLICATE_RATE_AGGREGATES} FROM ({PAIR_MASTER}) GROUP BY ALL"

DUPLICATE_RATE_BY_SEGMENT = f"""
SELECT parent_category_id_1 AS parent_category_id, region_id_1 AS region_id, {_DUPLICATE_RATE_AGGREGATES},
       len(list_distinct(list(item_id_1) || list(item_id_2))) AS ad_count
FROM ({PAIR_MASTER}) GROUP BY parent_category_id_1, region_id_1"""

DUPLICATE_GROUPS = """
WITH RECURSIVE links AS (
    SELECT item_id_1 AS here, item_id_2 AS there FROM ad_pairs WHERE is_duplicate = 1
    UNION SELECT item_id_2, item_id_1 FROM ad_pairs WHERE is_duplicate = 1
),
smallest(item_id, group_id) USING KEY (item_id) AS (
    SELECT DISTINCT here, here FROM links
    UNION ALL
    SELECT there, min(news.group_id)
    FROM smallest news JOIN links ON here = news.item_id JOIN recurring.smallest known ON known.item_id = there
    WHERE news.group_id < known.group_id GROUP BY there
)
SELECT item_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM smallest"""

GROUP_CONFLICTS = f"""
WITH members AS ({DUPLICATE_GROUPS})
SELECT least(item_id_1, item_id_2) AS low_id, greatest(item_id_1, item_id_2) AS high_id, a.group_id,
       count(*) FILTER (is_duplicate = 0) AS denied_count, count(*) FILTER (is_duplicate = 1) AS confirmed_count
FROM ad_pairs JOIN members a ON a.item_id = item_id_1 JOIN members b ON b.item_id = item_id_2
GROUP BY ALL HAVING denied_count > 0 AND bool_and(a.group_id = b.group_id)"""

_BOTH_MASTERS = f"""
labelled AS ({PAIR_MASTER}),
candidates AS ({CANDIDATE_MASTER}),
together AS (SELECT * FROM labelled UNION ALL BY NAME SELECT * FROM candidates)"""

SHARED_VOCABULARY = f"""
WITH {_BOTH_MASTERS}
SELECT feature, feature_value, count(is_duplicate) AS train_count, count(pair_id) AS candidate_count,
       (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, feature_value::VARCHAR) - 1)::DOUBLE
       AS value_index
FROM (UNPIVOT together ON {", ".join(BASIC.columns)} INTO NAME feature VALUE feature_value)
GROUP BY feature, feature_value"""

CANDIDATES_WITH_UNSEEN_VALUES = f"""
WITH {_BOTH_MASTERS}
SELECT *, ({" + ".join(f"({feature} IS NULL)::INTEGER" for feature in BASIC.slots)}) AS unseen_count
FROM (SELECT pair_id, {_frequency_indexes_sql(BASIC.indexed, "labelled", "c")} FROM candidates c)"""

BASIC_PAIR_FEATURES = f"""
WITH labelled AS ({PAIR_MASTER})
SELECT item_id_1, item_id_2, is_duplicate AS label, {_frequency_indexes_sql(BASIC.indexed, "labelled", "p")} FROM labelled p"""

BASIC_CANDIDATE_FEATURES = f"""
WITH {_BOTH_MASTERS} SELECT pair_id, {_frequency_indexes_sql(BASIC.indexed, "together", "c")} FROM candidates c"""

RICH_PAIR_FEATURES = f"""
WITH numbers AS (SELECT * FROM ({AD_NUMBERS}) WHERE readable),
usable AS (
    SELECT *, {_MATCH_FLAG_COLUMNS} FROM ({PAIR_MASTER})
    WHERE item_id_1 IN (SELECT item_id FROM numbers) AND item_id_2 IN (SELECT item_id FROM numbers)
)
SELECT item_id_1, item_id_2, is_duplicate AS label, {_frequency_indexes_sql(RICH.indexed, "usable", "p")},
       a.price AS price_1, a.lat AS lat_1, a.lon AS lon_1, a.price_log AS price_log_1,
       b.price AS price_2, b.lat AS lat_2, b.lon AS lon_2, b.price_log AS price_log_2,
       a.lat - b.lat AS lat_diff, a.lon - b.lon AS lon_diff
FROM usable p JOIN numbers a ON a.item_id = item_id_1 JOIN numbers b ON b.item_id = item_id_2"""

TEXT_SIMILARITY = _comparison_sql(
    r"""SELECT item_id,
        list_distinct(regexp_extract_all(lower(coalesce(COLUMNS(['title', 'description']), '')), '[\p{L}\p{Nd}]+'))
        FROM ad_info""",
    ", ".join(
        f"""len(list_intersect(a.{column}, b.{column}))::INTEGER AS {column}_shared,
        {column}_shared / greatest(len(list_distinct(a.{column} || b.{column})), 1) AS {column}_overlap"""
        for column in ("title", "description")
    ),
)

IMAGE_SIMILARITY = _comparison_sql(
    """SELECT item_id, list_distinct(
           list_transform(string_split(coalesce(images_array, ''), ','), lambda id: nullif(trim(id, ' '), ''))
       ) AS images FROM ad_info""",
    """len(a.images)::INTEGER AS image_count_1, len(b.images)::INTEGER AS image_count_2,
       image_count_1 - image_count_2 AS image_count_diff,
       len(list_intersect(a.images, b.images))::INTEGER AS shared_images""",
)

ATTRIBUTE_SIMILARITY = _comparison_sql(
    """WITH objects AS (
           SELECT item_id, TRY_CAST(attrs_json AS JSON) AS body FROM ad_info
           WHERE json_type(body) = 'OBJECT' AND NOT regexp_matches(attrs_json, ',\\s*}\\s*$')
       ),
       members AS (
           SELECT item_id, key, arg_max(value ->> '$', id) AS text, bool_and(type = 'VARCHAR') AS is_text
           FROM objects, json_each(body) GROUP BY item_id, key
       ),
       known AS (
           SELECT item_id, coalesce(list(key) FILTER (key IS NOT NULL), []) AS names,
                  coalesce(list([key, text]) FILTER (key IS NOT NULL), []) AS entries
           FROM objects LEFT JOIN members USING (item_id) GROUP BY item_id HAVING coalesce(bool_and(is_text), true)
       )
       SELECT item_id, names, entries FROM ad_info LEFT JOIN known USING (item_id)""",
    """len(a.names)::INTEGER AS attr_count_1, len(b.names)::INTEGER AS attr_count_2,
       attr_count_1 + attr_count_2 - len(list_distinct(a.names || b.names))::INTEGER AS shared_names,
       attr_count_1 + attr_count_2 - len(list_distinct(a.entries || b.entries))::INTEGER AS equal_values""",
)

_SCORES = f"""
prices AS (SELECT item_id, category_id, {decimal("price")} AS amount FROM ad_info WHERE amount > 0),
scores AS (
    SELECT is_duplicate AS label, least(a.amount, b.amount) / greatest(a.amount, b.amount) AS score, a.category_id
    FROM ad_pairs JOIN prices a ON a.item_id = item_id_1 JOIN prices b ON b.item_id = item_id_2
)"""
_CLASS_COUNTS = (
    "count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives"
)
# Compute ROC AUC with the rank-sum (Mann-Whitney U) formula.
_RANK_SUM_AUC = "(sum(mid_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS area"

ROC_AREA = f"""
WITH {_SCORES}
SELECT {_CLASS_COUNTS}, {_RANK_SUM_AUC}
FROM (SELECT *, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mid_rank FROM scores)"""

ROC_AREA_BY_CATEGORY = f"""
WITH {_SCORES}
SELECT category_id, {_CLASS_COUNTS}, {_RANK_SUM_AUC}
FROM (
    SELECT *, rank() OVER (PARTITION BY category_id ORDER BY score)
              + (count(*) OVER (PARTITION BY category_id, score) - 1) / 2 AS mid_rank
    FROM scores WHERE category_id IS NOT NULL
) GROUP BY category_id"""

THRESHOLD_CURVE = f"""
WITH {_SCORES},
points AS (
    SELECT row_number() OVER falling AS point, score AS threshold,
           (sum(sum(label)) OVER falling)::BIGINT AS true_positives,
           (sum(sum(1 - label)) OVER falling)::BIGINT AS false_positives
    FROM scores GROUP BY score WINDOW falling AS (ORDER BY score DESC)
)
SELECT *, true_positives / nullif(max(true_positives) OVER (), 0) AS recall,
       false_positives / nullif(max(false_positives) OVER (), 0) AS false_positive_rate,
       true_positives / (true_positives + false_positives) AS precision
FROM points"""

PR_AREA = f"""
SELECT coalesce(max(true_positives), 0) AS positives, coalesce(max(false_positives), 0) AS negatives, sum(strip) AS area
FROM (
    SELECT *, (recall - lag(recall, 1, 0) OVER path) * (precision + lag(precision, 1, precision) OVER path) / 2 AS strip
    FROM ({THRESHOLD_CURVE}) WINDOW path AS (ORDER BY point)
)"""

_RULE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS rule_name,
        count(*) FILTER ({name}_match AND is_duplicate = 1) AS tp,
        count(*) FILTER ({name}_match AND is_duplicate = 0) AS fp,
        count(*) FILTER (NOT {name}_match AND is_duplicate = 1) AS fn,
        count(*) FILTER (NOT {name}_match AND is_duplicate = 0) AS tn FROM flagged"""
    for name in ATTRIBUTES
)

MATCH_RULE_AREAS = f"""
WITH flagged AS (SELECT is_duplicate, {_MATCH_FLAG_COLUMNS} FROM ({PAIR_MASTER})),
rates AS (
    SELECT *, tp / nullif(tp + fn, 0) AS r, (tp + fn) / (tp + fp + fn + tn) AS b,
           coalesce(tp / nullif(tp + fp, 0), b) AS p
    FROM ({_RULE_COUNTS})
)
SELECT rule_name, tp, fp, fn, tn, (r + tn / nullif(tn + fp, 0)) / 2 AS roc_area,
       r * p + (1 - r) * (p + b) / 2 AS pr_area
FROM rates"""
