"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import importlib
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabml.jobs import ad_export, digits, incidents, pair_master, pair_models, streams
from tabml.jobs.export_to_model import export_to_model
from tabml.session import build_session
from tabml.sources.tables import save_table


def query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Save the result of a query from `tabml.queries`, such as `pairs.duplicate_ad_groups`, as Parquet."""
    module_name, _, function_name = name.rpartition(".")
    result_df = getattr(
        importlib.import_module(f"tabml.queries.{module_name}"), function_name
    )(spark, data_dir)
    save_table(result_df, output, max_files=0, mode="errorifexists")


JOBS = (
    ad_export.clean_ad_export,
    ad_export.import_ad_export,
    ad_export.upsert_ads,
    pair_master.build_pair_master,
    pair_master.refresh_pair_master,
    pair_models.pair_forest,
    pair_models.pair_forest_cv,
    pair_models.pair_rich_cv,
    pair_models.pair_content_forest,
    pair_models.pair_submit,
    pair_models.save_pair_model,
    pair_models.score_with_saved_model,
    export_to_model,
    incidents.incident_profile,
    incidents.incident_stages,
    incidents.incident_features,
    incidents.incident_resume,
    incidents.incident_forest,
    incidents.incident_forest_cv,
    incidents.incident_submit,
    incidents.score_incident_reports,
    digits.digit_mlp,
    digits.digit_mlp_tv,
    digits.digit_mlp_cv,
    streams.stream_clean_ad_export,
    streams.stream_incident_fields,
    streams.stream_incident_windows,
    streams.stream_incident_latest,
    streams.stream_value_counts,
    streams.stream_candidate_master,
    streams.stream_score_candidates,
    streams.stream_score_digits,
    query,
)
# Jobs that return a small DataFrame to print to stdout.
_PRINTED_JOBS = (incidents.incident_profile, export_to_model)


def whole_numbers(text: str) -> list[int]:
    """Parse a comma-separated list of integers, such as `10,20`."""
    return [int(item) for item in text.split(",")]


def _add_command(subparsers: argparse._SubParsersAction, job: Callable) -> None:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        job.__name__.replace("_", "-"),
        help=description.splitlines()[0],
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        option = "--" + parameter.name.replace("_", "-")
        annotation = parameter.annotation
        if parameter.default is parameter.empty:
            kwargs = {"required": True}
        else:
            kwargs = {"default": parameter.default, "help": "default: %(default)r"}
        if annotation is bool:
            subparser.add_argument(
                option, action=argparse.BooleanOptionalAction, **kwargs
            )
        elif typing.get_origin(annotation) is Sequence:
            subparser.add_argument(
                option, type=whole_numbers, metavar="N[,N...]", **kwargs
            )
        else:
            subparser.add_argument(
                option, type=annotation if annotation in (int, float) else str, **kwargs
            )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tabml", description="From messy tabular files to trained classifiers."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        _add_command(subparsers, job)
    return parser


def _print_table(df: DataFrame) -> None:
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*row, sep="\t")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tabml").setLevel(logging.INFO)
    result = job(build_session(f"tabml {job.__name__}"), **arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif job in _PRINTED_JOBS:
        _print_table(result)
