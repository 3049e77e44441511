"""Tests that every query with an exactly specified result matches its reference SQL in DuckDB.

Each query runs on standard, empty and edge-case datasets. The edge-case run forces the plans used for large tables.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tabml.queries import (
    ads,
    ads_sql,
    incidents,
    incidents_sql,
    pairs,
    pairs_sql,
    streams,
)
from tests.helpers import LARGE_DATA_CONFIG, assert_same_rows, run_sql, settings

REFERENCE_SQL_BY_QUERY = {
    ads.job_clean_ad_export: ads_sql.CLEANED_RECORDS,
    ads.read_cleaned_export: ads_sql.NUMBERED_VALID_RECORDS,
    ads.read_ad_export_lossless: ads_sql.EXPORTED_ADS,
    ads.ad_info_upsert: ads_sql.MERGED_ADS,
    ads.ad_numeric_defaults: ads_sql.AD_NUMBERS,
    pairs.pair_master_refresh: pairs_sql.CHANGED_PAIRS,
    pairs.pair_join_funnel: pairs_sql.JOIN_FUNNEL,
    pairs.dropped_candidates: pairs_sql.DROPPED_CANDIDATES,
    pairs.pair_match_flags: pairs_sql.MATCH_FLAGS,
    pairs.duplicate_rate_by_match: pairs_sql.DUPLICATE_RATE_BY_MATCH,
    pairs.duplicate_rate_by_segment: pairs_sql.DUPLICATE_RATE_BY_SEGMENT,
    pairs.duplicate_ad_groups: pairs_sql.DUPLICATE_GROUPS,
    pairs.duplicate_group_conflicts: pairs_sql.GROUP_CONFLICTS,
    pairs.shared_vocabulary: pairs_sql.SHARED_VOCABULARY,
    pairs.apply_vocabulary: pairs_sql.CANDIDATES_WITH_UNSEEN_VALUES,
    pairs.pair_features_basic: pairs_sql.BASIC_PAIR_FEATURES,
    pairs.candidate_features_basic: pairs_sql.BASIC_CANDIDATE_FEATURES,
    pairs.pair_features_rich: pairs_sql.RICH_PAIR_FEATURES,
    pairs.pair_text_features: pairs_sql.TEXT_SIMILARITY,
    pairs.pair_image_features: pairs_sql.IMAGE_SIMILARITY,
    pairs.pair_attrs_features: pairs_sql.ATTRIBUTE_SIMILARITY,
    pairs.area_under_roc: pairs_sql.ROC_AREA,
    pairs.area_under_roc_by_category: pairs_sql.ROC_AREA_BY_CATEGORY,
    pairs.area_under_pr: pairs_sql.PR_AREA,
    pairs.threshold_curve: pairs_sql.THRESHOLD_CURVE,
    pairs.hard_prediction_areas: pairs_sql.MATCH_RULE_AREAS,
    incidents.job_incident_profile: incidents_sql.FIELD_COUNT_PROFILE,
    incidents.job_incident_stage_lines: incidents_sql.LABELLED_LINES,
    incidents.job_incident_stage_fields: incidents_sql.LINE_FIELDS,
    incidents.job_incident_stage_indexes: incidents_sql.INDEXED_LINE_FIELDS,
    incidents.job_incident_features: incidents_sql.LINE_FEATURES,
    incidents.job_incident_resume: incidents_sql.RESUMED_LINES,
    incidents.incident_line_audit: incidents_sql.LINE_AUDIT,
    incidents.incident_mix_by_place_and_time: incidents_sql.CATEGORY_DISTRIBUTION,
    incidents.assign_row_ids: incidents_sql.NUMBERED_LINES,
    incidents.index_and_decode_labels: incidents_sql.LABEL_INDEXES,
    incidents.checkpoint_table: incidents_sql.CHECKPOINTED_REPORTS,
    incidents.calendar_features: incidents_sql.CALENDAR_FEATURES,
    incidents.index_categoricals: incidents_sql.INDEXED_REPORTS,
    incidents.value_histograms: incidents_sql.VALUE_HISTOGRAMS,
    incidents.multiclass_metrics: incidents_sql.BASELINE_METRICS,
    incidents.per_class_metrics: incidents_sql.BASELINE_CLASS_METRICS,
    incidents.confusion_matrix: incidents_sql.BASELINE_CONFUSION,
    streams.stream_clean_ad_export: ads_sql.VALID_RECORDS,
    streams.stream_incident_fields: incidents_sql.LINE_FIELDS,
    streams.stream_incident_windows: incidents_sql.REPORT_WINDOWS,
    streams.stream_incident_latest: incidents_sql.LATEST_REPORTS,
    streams.stream_vocabulary_counts: incidents_sql.REPORT_VOCABULARY,
    streams.stream_candidate_master: pairs_sql.CANDIDATE_MASTER,
}


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Yield a future for each selected query. Queries run concurrently because they mostly wait on small inputs."""
    data_dir = request.getfixturevalue(tables)
    selected_queries = {
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    }

    def run_query(query):
        return query(spark, data_dir).toArrow()

    with settings(
        spark, LARGE_DATA_CONFIG if tables == "odd_dir" else {}
    ), ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(run_query, query)
            for query in REFERENCE_SQL_BY_QUERY
            if query in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(request, tables, results, query):
    expected = run_sql(REFERENCE_SQL_BY_QUERY[query], request.getfixturevalue(tables))
    assert expected.num_rows or tables == "empty_dir"
    assert_same_rows(results[query].result(), expected)
