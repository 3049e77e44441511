"""Tests for CLI argument parsing and job dispatch."""

import pytest

from tabml import cli
from tabml.jobs.pair_models import pair_forest_cv
from tabml.sources.tables import table_path
from tests.helpers import list_part_files, write_text


def test_options_use_types_and_defaults_from_job_signature():
    args = cli.build_parser().parse_args(
        ["pair-forest-cv", "--data=m", "--num-trees=10,20", "--train-ratio", "0.5"]
    )
    assert (args.job, args.data, args.num_trees, args.train_ratio) == (
        pair_forest_cv,
        "m",
        [10, 20],
        0.5,
    )
    assert (args.output, args.folds, args.max_bins, args.seed) == (
        None,
        5,
        (100,),
        13309,
    )


def test_boolean_flags_can_be_disabled():
    assert (
        cli.build_parser()
        .parse_args(["incident-stages", "--data=d", "--no-one-file"])
        .one_file
        is False
    )


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_prints_help_and_requires_input(job, capsys):
    command = job.__name__.replace("_", "-")
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert job.__doc__.splitlines()[0] in capsys.readouterr().out
    with pytest.raises(SystemExit, match="2"):
        cli.main([command])
    assert "required" in capsys.readouterr().err


def test_prints_report_to_stdout(spark, tmp_path, capsys):
    cli.main(
        [
            "incident-profile",
            "--data",
            write_text(tmp_path / "raw.csv", ["a,Monday,b,c"]),
        ]
    )
    output_lines = capsys.readouterr().out.splitlines()
    assert output_lines[:2] == [
        "stage\tside\tfield_count\tline_count\tfrequency_rank",
        "raw\tbefore\t2\t1\t1",
    ]


def test_awaits_streaming_query_termination(spark, odd_dir, tmp_path):
    cli.main(
        [
            "stream-incident-latest",
            "--data",
            table_path(odd_dir, "incident_reports"),
            "--output",
            str(tmp_path),
        ]
    )
    assert list_part_files(tmp_path / "table") and not spark.streams.active


def test_query_command_saves_result(spark, odd_dir, tmp_path):
    cli.main(
        [
            "query",
            "--name",
            "pairs.pair_join_funnel",
            "--data-dir",
            odd_dir,
            "--output",
            f"{tmp_path}/funnel",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/funnel").count() == 7
