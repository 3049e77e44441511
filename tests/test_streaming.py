"""Tests that streaming results match batch results regardless of arrival order, restarts and replayed batches."""

import random

import pyarrow.parquet as pq
import pytest

from tabml.jobs import streams as jobs
from tabml.plans.pair_features import (
    RICH,
    fit_pair_forest,
    build_rich_rows,
    score_pairs,
)
from tabml.queries import ads_sql, incidents_sql, pairs_sql
from tabml.queries.pairs import CATALOG_TABLES, open_catalog
from tabml.schemas import CANDIDATES, LINES
from tabml.sources.sharded import IDS_PER_RANGE, ShardedTable
from tabml.sources.tables import read_table, table_path
from tabml.streaming import ad_export, incidents, scoring
from tabml.streaming.common import read_stream
from tests.helpers import assert_same_rows, rows_of, run_sql
from tests.odd_tables import AD_HEADER, write_rows


@pytest.fixture
def deliver(odd_dir, tmp_path):
    """Return a function that streams a table through a job in three batches and returns the output directory.

    The job is restarted between batches. The second batch's commit marker is deleted to simulate a crash just
    after the batch was written, forcing a replay.
    """

    def run(table_name, start_query, in_order=False):
        table = pq.read_table(table_path(odd_dir, table_name))
        shuffled_indices = random.Random(1).sample(
            range(table.num_rows), table.num_rows
        )
        table = table.sort_by("line_id") if in_order else table.take(shuffled_indices)
        input_dir = tmp_path / "arrivals"
        output_dir = tmp_path / "output"
        batch_size = table.num_rows // 3 + 1
        input_dir.mkdir()
        for batch_id in range(3):
            pq.write_table(
                table.slice(batch_id * batch_size, batch_size),
                input_dir / f"{batch_id}.parquet",
            )
            start_query(str(input_dir), str(output_dir)).awaitTermination()
            if batch_id == 1:
                for commit_file in ("1", ".1.crc"):
                    (output_dir / "checkpoint" / "commits" / commit_file).unlink()
        return str(output_dir)

    return run


@pytest.mark.parametrize("in_order", [True, False])
def test_records_are_reassembled_across_batches(spark, odd_dir, deliver, in_order):
    output_dir = deliver(
        "ad_export_lines",
        lambda *dirs: jobs.stream_clean_ad_export(spark, *dirs),
        in_order,
    )
    assert_same_rows(
        ad_export.record_table(spark, output_dir).read(),
        run_sql(ads_sql.VALID_RECORDS, odd_dir),
    )
    expected_rejected = run_sql(
        f"FROM ({ads_sql.CLEANED_RECORDS}) WHERE status <> 'ok'", odd_dir
    )
    assert_same_rows(
        ad_export.rejected_table(spark, output_dir).read(), expected_rejected
    )


def test_late_arriving_line_can_retract_records(spark, tmp_path):
    def ingest_lines(name, lines):
        write_rows(
            [(line_id, "file", line) for line_id, line in lines.items()],
            LINES,
            tmp_path / "in" / name,
        )
        jobs.stream_clean_ad_export(
            spark, f"{tmp_path}/in", f"{tmp_path}/out"
        ).awaitTermination()
        return [
            row[0]
            for row in rows_of(ad_export.record_table(spark, f"{tmp_path}/out").read())
        ]

    assert ingest_lines(
        "first.parquet", {10: AD_HEADER, 30: "," * 10, 40: "," * 10}
    ) == [30, 40]
    assert ingest_lines("second.parquet", {20: '1,"opens and never closes'}) == []


def test_rows_read_per_batch_do_not_grow_with_history(spark, tmp_path, monkeypatch):
    original_read, rows_read = ShardedTable.read, []

    def read_spy(table, runs=None):
        rows_read[-1].append(original_read(table, runs).count())
        return original_read(table, runs)

    with monkeypatch.context() as patch:
        patch.setattr(ShardedTable, "read", read_spy)
        for batch_id in range(5):
            lines = [
                (batch_id * IDS_PER_RANGE + offset, "file", "," * 10)
                for offset in range(50)
            ]
            write_rows(lines, LINES, tmp_path / "in" / f"{batch_id}.parquet")
            rows_read.append([])
            jobs.stream_clean_ad_export(
                spark, f"{tmp_path}/in", f"{tmp_path}/out"
            ).awaitTermination()
    assert sum(rows_read[4]) == sum(rows_read[2]) < 160
    assert ad_export.record_table(spark, f"{tmp_path}/out").read().count() == 249


def test_incident_fields(spark, odd_dir, deliver):
    output_dir = deliver(
        "incident_lines", lambda *dirs: jobs.stream_incident_fields(spark, *dirs)
    )
    assert_same_rows(
        incidents.read_fields(spark, output_dir),
        run_sql(incidents_sql.LINE_FIELDS, odd_dir),
    )
    rejection_reasons = {
        row.status for row in spark.read.parquet(f"{output_dir}/rejected").collect()
    }
    assert rejection_reasons == {"too_few", "too_many", "bad_date", "bad_number"}


def test_latest_versions(spark, odd_dir, deliver):
    output_dir = deliver(
        "incident_reports", lambda *dirs: jobs.stream_incident_latest(spark, *dirs)
    )
    assert_same_rows(
        incidents.latest_table(spark, output_dir).read(),
        run_sql(incidents_sql.LATEST_REPORTS, odd_dir),
    )


def test_window_counts(spark, odd_dir, deliver):
    output_dir = deliver(
        "incident_reports", lambda *dirs: jobs.stream_incident_windows(spark, *dirs)
    )
    assert_same_rows(
        incidents.window_table(spark, output_dir).read(),
        run_sql(incidents_sql.REPORT_WINDOWS, odd_dir),
    )


def test_vocabulary_counts(spark, odd_dir, deliver):
    original_conf = spark.conf.getAll
    output_dir = deliver(
        "incident_reports", lambda *dirs: jobs.stream_value_counts(spark, *dirs)
    )
    expected = run_sql(incidents_sql.REPORT_VOCABULARY, odd_dir)
    assert_same_rows(
        incidents.read_current_vocabulary(spark, output_dir).table, expected
    )
    assert spark.conf.getAll == original_conf


def test_candidate_master(spark, odd_dir, deliver):
    catalog_paths = [table_path(odd_dir, name) for name in CATALOG_TABLES]
    output_dir = deliver(
        "ad_candidates",
        lambda src, dst: jobs.stream_candidate_master(spark, src, *catalog_paths, dst),
    )
    assert_same_rows(
        scoring.read_master(spark, output_dir),
        run_sql(pairs_sql.CANDIDATE_MASTER, odd_dir),
    )


def test_pair_scoring_reuses_model_across_restarts(spark, odd_dir, deliver):
    catalog = open_catalog(spark, odd_dir)
    train_df, candidates_df = (
        build_rich_rows(read_table(spark, odd_dir, name), catalog)[0]
        for name in ("ad_pairs", "ad_candidates")
    )
    model = fit_pair_forest(train_df, RICH)
    train_once = [model].pop

    def start_query(input_dir, output_dir):
        return scoring.stream_pair_scores(
            read_stream(spark, input_dir, CANDIDATES), catalog, train_once, output_dir
        )

    assert_same_rows(
        scoring.read_pair_scores(spark, deliver("ad_candidates", start_query)),
        score_pairs(model, candidates_df),
    )


def test_query_with_trigger_interval_stays_active(spark, odd_dir, tmp_path):
    (tmp_path / "in").mkdir()
    query = jobs.stream_incident_fields(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert incidents.read_fields(spark, f"{tmp_path}/out").isEmpty()
        pq.write_table(
            pq.read_table(table_path(odd_dir, "incident_lines")),
            tmp_path / "lines.parquet",
        )
        (tmp_path / "lines.parquet").rename(tmp_path / "in" / "lines.parquet")
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_same_rows(
        incidents.read_fields(spark, f"{tmp_path}/out"),
        run_sql(incidents_sql.LINE_FIELDS, odd_dir),
    )
