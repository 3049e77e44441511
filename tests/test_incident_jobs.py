"""End-to-end tests for the incident jobs, from raw text files to tables, reports and predictions."""

import csv
from collections import Counter
from statistics import fmean

import pytest
from pyspark.errors import AnalysisException

from tabml.jobs import incidents as jobs
from tabml.plans.incidents import FIELDS, IncidentFieldExtractor
from tabml.queries import incidents, incidents_sql
from tabml.sources.tables import read_table, table_path
from tests.helpers import (
    assert_same_rows,
    read_single_part_file,
    list_part_files,
    rows_of,
    run_sql,
    write_text,
)

# Synthetic lines with a non-default column order. The last three are intentionally malformed.
HEADER = 'X,Y,"Category",Dates,PdDistrict,DayOfWeek'
LINES = [
    HEADER,
    '1.5,2,"FIRE, SMALL",2024-01-06 23:59:59,NORTH,Saturday',
    HEADER,
    "",
    "3,4,THEFT,2024-12-31 02:00:00,EAST,Tuesday,,",
    "5,6,THEFT,2024-12-31 03:00:00,NORTH,Tuesday",
    "5,6,THEFT,2024-02-30 03:00:00,NORTH,Friday",
    "east,6,THEFT,2024-02-03 03:00:00,NORTH,Friday",
    "5,6,THEFT",
]


@pytest.fixture
def data(tmp_path):
    return write_text(tmp_path / "incidents.csv", LINES)


def majority_class_share(labels):
    counts = Counter(labels)
    return max(counts.values()) / counts.total()


@pytest.mark.parametrize(
    ("stage", "columns", "rows"),
    [
        (0, ["line_id", "label", "row_text"], 5),
        (1, [*FIELDS], 3),
        (2, [*FIELDS, "district_num"], 3),
        (3, [*FIELDS, "district_num", "day_of_week_num"], 3),
        (11, ["line_id", "label", "features"], 3),
    ],
)
def test_each_stage_logs_row_count_and_writes_parquet_and_csv(
    spark, data, tmp_path, caplog, stage, columns, rows
):
    caplog.set_level("INFO", "tabml")
    stage_df = jobs.incident_stages(spark, data, str(tmp_path), stage)
    assert stage_df.columns == columns and f"has {rows} rows" in caplog.text
    assert sorted(spark.read.parquet(f"{tmp_path}/parquet").collect()) == sorted(
        stage_df.collect()
    )
    assert len(list_part_files(tmp_path / "parquet")) == 1
    header, *csv_lines = read_single_part_file(tmp_path / "csv")
    assert header == ",".join(columns) and len(csv_lines) == rows


def test_stage_does_not_overwrite_existing_parquet_output(spark, data, tmp_path):
    (tmp_path / "parquet").mkdir()
    with pytest.raises(AnalysisException, match="already exists"):
        jobs.incident_stages(spark, data, str(tmp_path))


def test_feature_export(spark, data, tmp_path):
    for _ in range(2):
        features_df = jobs.incident_features(spark, data, str(tmp_path))
    assert sorted(csv.reader(read_single_part_file(tmp_path / "df"))) == [
        ["FIRE__OR__ SMALL", "[0.0,1.0,1.5,2.0,6.0,0.0,23.0,7.0,1.0]"],
        ["THEFT", "[0.0,0.0,5.0,6.0,31.0,11.0,3.0,1.0,0.0]"],
        ["THEFT", "[1.0,0.0,3.0,4.0,31.0,11.0,2.0,0.0,0.0]"],
        ["label", "features"],
    ]
    attrs_by_type = features_df.schema["features"].metadata["ml_attr"]["attrs"]
    assert [attr["name"] for attr in attrs_by_type["numeric"]] == [
        "x_coord",
        "y_coord",
    ] and len(attrs_by_type["nominal"]) == 7
    rejected_df = spark.read.parquet(f"{tmp_path}/Rejected").select("line", "status")
    assert dict(rows_of(rejected_df)) == dict(
        zip(LINES[-3:], ["bad_date", "bad_number", "too_few"])
    )


def test_resumes_from_saved_first_stage(spark, data, tmp_path):
    jobs.incident_stages(spark, data, f"{tmp_path}/first", partitions=3)
    saved_df = spark.read.parquet(f"{tmp_path}/first/parquet")
    extracted_df = (
        IncidentFieldExtractor(HEADER)
        .transform(saved_df)
        .filter("status = 'ok'")
        .select(*FIELDS)
    )
    assert_same_rows(extracted_df, jobs.incident_stages(spark, data, "", stage=1))

    saved_df.drop("line_id").write.json(f"{tmp_path}/keyless")
    resumed_df = jobs.incident_resume(
        spark, f"{tmp_path}/keyless", HEADER, f"{tmp_path}/resumed", saved_format="json"
    )
    assert Counter(row.status for row in resumed_df.collect()) == {
        "ok": 3,
        "bad_date": 1,
        "bad_number": 1,
    }
    jobs.incident_features(spark, data, f"{tmp_path}/direct")
    assert sorted(read_single_part_file(tmp_path / "resumed" / "df")) == sorted(
        read_single_part_file(tmp_path / "direct" / "df")
    )
    assert spark.read.parquet(f"{tmp_path}/resumed/Rejected").count() == 2


def test_predicts_probability_per_category_for_unlabelled_files(spark, tmp_path):
    labels = {"NORTH": "theft", "EAST": "THEFT", "WEST": '"FIRE, SMALL"'}
    labelled_lines = [
        f"1,2,{label},2024-01-06 10:00:00,{district},Saturday"
        for district, label in labels.items()
    ] * 40
    unlabelled_lines = [
        f"{district},2024-01-06 10:00:00,Saturday,1,2,{i}"
        for i, district in enumerate([*labels, "NEW"])
    ]
    labelled_path = write_text(tmp_path / "labelled.csv", [HEADER, *labelled_lines])
    unlabelled_path = write_text(
        tmp_path / "new.csv",
        [
            "PdDistrict,Dates,DayOfWeek,X,Y,Id",
            *unlabelled_lines,
            "NEW,soon,Monday,1,2,9",
        ],
    )
    rows = sorted(
        jobs.incident_submit(
            spark, labelled_path, unlabelled_path, f"{tmp_path}/out", num_trees=30
        ).collect()
    )
    assert [row.predicted_label for row in rows[:3]] == [
        "theft",
        "THEFT",
        "FIRE__OR__ SMALL",
    ]
    assert all(
        min(row.probabilities) > 0 and sum(row.probabilities) == pytest.approx(1)
        for row in rows
    )
    header, *csv_rows = csv.reader(
        read_single_part_file(tmp_path / "out" / "SubmitPredictions")
    )
    assert header == ["Id", "FIRE__OR__ SMALL", "THEFT", "theft"]
    assert sorted((fields[0], list(map(float, fields[1:]))) for fields in csv_rows) == [
        row[:2] for row in rows
    ]
    assert rows_of(
        spark.read.parquet(f"{tmp_path}/out/RejectedUnlabelled").select("status")
    ) == [("bad_date",)]


def test_header_missing_required_field_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="no field Category"):
        jobs.incident_features(
            spark, write_text(tmp_path / "other.csv", ["Id,Dates", "1,2"]), output=""
        )


def test_profile_sorts_each_histogram_by_descending_frequency(spark, tmp_path):
    lines = ["Dates,x", *['d,c,"p,q",Monday,D1,none,addr,1,2'] * 2, "no,weekday"]
    assert jobs.incident_profile(
        spark, write_text(tmp_path / "raw.csv", lines)
    ).collect() == [
        ("raw", "before", 5, 2, 1),
        ("raw", "before", 2, 1, 2),
        ("raw", "after", 6, 2, 1),
        ("raw", "after", 0, 1, 2),
        ("repaired", "before", 4, 2, 1),
        ("repaired", "before", 2, 1, 2),
        ("repaired", "after", 6, 2, 1),
        ("repaired", "after", 0, 1, 2),
    ]


@pytest.mark.parametrize(
    "query", [incidents.job_incident_forest, incidents.job_incident_forest_cv]
)
def test_forests_beat_majority_class_baseline_on_held_out_data(
    spark, medium_dir, query
):
    result_df = query(spark, medium_dir)
    expected = run_sql(incidents_sql.LINE_FIELDS, medium_dir).select(
        ["line_id", "label"]
    )
    assert_same_rows(result_df.select("line_id", "label"), expected)
    rows = result_df.collect()
    min_accuracy = majority_class_share(row.label for row in rows) + 0.08
    for split in ("train", "test"):
        split_rows = [row for row in rows if row.split == split]
        (accuracy,) = {row.accuracy for row in split_rows}
        assert (
            accuracy
            == pytest.approx(
                fmean(row.label == row.predicted_label for row in split_rows)
            )
            and accuracy >= min_accuracy
        )
    assert "cv_accuracy" not in result_df.columns or rows[0].cv_accuracy >= min_accuracy


def test_grid_search_evaluates_only_best_model_on_test_set(spark, medium_dir):
    worst, best = (
        incidents.incident_forest_grid_search(spark, medium_dir)
        .orderBy("cv_f1")
        .collect()
    )
    assert {worst.max_depth, best.max_depth} == {5, 8}
    assert best.is_best and best.test_f1 >= 0.2
    assert worst.cv_f1 >= 0.2 and not worst.is_best and worst.test_f1 is None


def test_forest_writes_reports_for_edge_case_input(spark, odd_dir, tmp_path):
    run = jobs.incident_forest(
        spark,
        table_path(odd_dir, "incident_lines"),
        str(tmp_path),
        metric="weightedPrecision",
    )
    expected_outputs = {
        "RfModel",
        "RfModelParams",
        "TestMetric_weightedPrecision",
        "TestPredictions",
        "Rejected",
    }
    assert {path.name for path in tmp_path.iterdir()} == expected_outputs
    assert read_single_part_file(tmp_path / "TestMetric_weightedPrecision") == [
        f"weightedPrecision : {run.scores['test']}"
    ]
    rows = run.predictions.collect()
    assert "" in {row.label for row in rows} >= {row.predicted_label for row in rows}


def test_report_predictions_beat_majority_class_baseline(spark, medium_dir):
    rows = (
        incidents.score_incident_reports(spark, medium_dir)
        .filter("category is not null")
        .collect()
    )
    accuracy = fmean(row.category == row.predicted_category for row in rows)
    assert accuracy >= majority_class_share(row.category for row in rows) + 0.08
    assert any("," in row.predicted_category for row in rows)


def test_every_report_is_scored_or_rejected(spark, odd_dir, tmp_path):
    inputs = table_path(odd_dir, "incident_lines"), table_path(
        odd_dir, "incident_reports"
    )
    scored_df = jobs.score_incident_reports(spark, *inputs, str(tmp_path))
    valid_reports_sql = f"""SELECT incident_id, filed_at, category FROM incident_reports
        SEMI JOIN (FROM ({incidents_sql.CALENDAR_FEATURES}) WHERE hr IS NOT NULL) USING (incident_id, filed_at)
        WHERE isfinite(x) AND isfinite(y)"""
    assert_same_rows(
        scored_df.dropna(subset="predicted_category").drop("predicted_category"),
        run_sql(valid_reports_sql, odd_dir),
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/RejectedReports")
    assert (
        scored_df.count() + rejected_df.count()
        == read_table(spark, odd_dir, "incident_reports").count()
    )


def test_writes_probabilities_to_multiple_part_files(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 8000)
    # Synthetic incidents.
    labelled_lines = [
        f"1,2,{name},2024-01-06 10:00:00,{name},Saturday" for name in ("NORTH", "EAST")
    ] * 20
    unlabelled_lines = [
        f"NORTH,2024-01-06 10:00:00,Saturday,1,2,{i}" for i in range(600)
    ]
    labelled_path = write_text(tmp_path / "labelled.csv", [HEADER, *labelled_lines])
    unlabelled_path = write_text(
        tmp_path / "new.csv", ["PdDistrict,Dates,DayOfWeek,X,Y,Id", *unlabelled_lines]
    )
    jobs.incident_submit(
        spark, labelled_path, unlabelled_path, f"{tmp_path}/out", num_trees=2
    )
    part_files = [
        path.read_text().splitlines()
        for path in list_part_files(tmp_path / "out" / "SubmitPredictions")
    ]
    assert len(part_files) > 1 and {lines[0] for lines in part_files} == {
        "Id,EAST,NORTH"
    }
    assert sorted(
        int(line.split(",")[0]) for lines in part_files for line in lines[1:]
    ) == list(range(600))
    assert (
        read_single_part_file(tmp_path / "out" / "TestPredictions")[0]
        == "predictedLabel,label"
    )
