"""Jobs for raw ad exports: CSV files with multi-line quoted fields."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from tabml.operators.layout import run_concurrently
from tabml.operators.records import DEFAULT_MAX_LINES, assemble_records, flatten_records
from tabml.plans.ad_export import parse_ad_export, get_latest_ads
from tabml.schemas import ADS
from tabml.sources.inputs import read_input
from tabml.sources.lines import LINES_PER_PART, read_lines, write_lines
from tabml.sources.reports import save_rejected_rows
from tabml.sources.scratch import materialize, scratch_scope
from tabml.sources.sharded import ShardedTable, id_range_bucket
from tabml.sources.tables import save_and_reload

# Spark's readers skip underscore-prefixed directories, so rejected records can be stored inside the table directory.
REJECTED_DIR = "_rejected"


class BadRecordError(ValueError):
    """Raised when an export contains a malformed record and `fail_on_bad_record` is set."""


def clean_ad_export(
    spark: SparkSession,
    input: str,
    output: str | None = None,
    max_lines: int = DEFAULT_MAX_LINES,
    fail_on_bad_record: bool = False,
    joiner: str = "",
    keep_quotes: bool = False,
    lines_per_part: int = LINES_PER_PART,
) -> DataFrame:
    """Rewrite multi-line CSV files with one record per line, so that any reader can split them.

    Each record's lines are concatenated with `joiner`. Unless `keep_quotes` is set, doubled quotes are removed, which
    breaks JSON values. Each file's header and valid records are written in order to `output` (by default
    `<input>.clean.csv`), with one part file per `lines_per_part` raw lines. Malformed records are written to
    `_rejected` under `output`. Returns every record with its status.
    """
    output = output or f"{input.rstrip('/')}.clean.csv"
    lines_df = read_lines(spark, input)
    assembled_df = assemble_records(lines_df)
    records_df = materialize(
        flatten_records(assembled_df, max_lines, joiner, keep_quotes)
    )
    rejected_df = records_df.filter("status != 'ok'")
    if fail_on_bad_record:
        _raise_on_bad_record(rejected_df, lines_df)
    line_exprs = ("line_id", "file_name", "record as line")
    headers_df = assembled_df.filter("is_header")
    valid_df = records_df.filter("status = 'ok'")
    write_lines(
        headers_df.selectExpr(*line_exprs),
        valid_df.selectExpr(*line_exprs),
        output,
        lines_per_part,
    )
    save_rejected_rows(rejected_df, output, REJECTED_DIR)
    return records_df


def _raise_on_bad_record(rejected_df: DataFrame, lines_df: DataFrame) -> None:
    if row := rejected_df.drop("record").orderBy("line_id").first():
        line_number = lines_df.filter(
            (col("file_name") == row.file_name) & (col("line_id") <= row.line_id)
        ).count()
        raise BadRecordError(
            f"{row.file_name}, line {line_number} (line_id {row.line_id}): {row.status}"
        )


def import_ad_export(spark: SparkSession, input: str, output: str) -> DataFrame:
    """Load multi-line CSV files into a typed Parquet table, preserving quotes and line breaks.

    Malformed records are written to `_rejected` under `output`. Returns the written table.
    """
    ads_df, malformed_df = parse_ad_export(read_lines(spark, input))
    written_df = save_and_reload(ads_df, output)
    save_rejected_rows(malformed_df, output, REJECTED_DIR)
    return written_df


@dataclass(frozen=True)
class ExportSnapshot:
    """The latest version of each ad in a raw export, with a `digest` of all the export's records."""

    ads: DataFrame
    digest: str


@dataclass(frozen=True)
class UpdatePlan:
    """A planned table update: the change `report`, the `rows` to upsert and the keys to delete (`removing`)."""

    report: DataFrame
    rows: DataFrame
    removing: DataFrame | None = None


def read_export(spark: SparkSession, path: str, output: str) -> ExportSnapshot:
    """Read a raw export, writing malformed records to a per-export partition of `_rejected` under `output`."""
    ads_df, malformed_df = parse_ad_export(read_lines(spark, path))

    def compute_digest_and_save_rejects() -> str:
        hashes_df = ads_df.select(xxhash64("*").alias("hash")).union(
            malformed_df.select(xxhash64("*"))
        )
        digest = f"x{(hashes_df.agg(bit_xor('hash')).first()[0] or 0) % (1 << 64):016x}"
        save_rejected_rows(malformed_df, output, f"{REJECTED_DIR}/export={digest}")
        return digest

    return ExportSnapshot(
        *run_concurrently(
            spark,
            [
                lambda: materialize(get_latest_ads(ads_df)),
                compute_digest_and_save_rejects,
            ],
        )
    )


def apply_export(
    table: ShardedTable, export: ExportSnapshot, plan_update: Callable[[], UpdatePlan]
) -> DataFrame:
    """Apply the update built by `plan_update` and return its change report, stored under the table's `_changes`.

    The report is committed together with the update, so resuming an interrupted run returns the same report whether
    or not that run had already modified the table.
    """
    metadata = table.note()
    if not metadata or metadata["export"] != export.digest:
        metadata = {
            "export": export.digest,
            "report": f"_changes/version={table.version() + 1}",
        }
        with scratch_scope():
            update = plan_update()
            if not save_and_reload(
                update.report, f"{table.path}/{metadata['report']}"
            ).isEmpty():
                table.upsert(update.rows, update.removing, metadata)
    report_df = table.spark.read.parquet(f"{table.path}/{metadata['report']}")
    if table.note():
        table.leave_note(None)
    return report_df


def ad_table(spark: SparkSession, path: str) -> ShardedTable:
    """Return the sharded ad table maintained by `upsert_ads`."""
    return ShardedTable(spark, path, ADS, ["item_id"], id_range_bucket("item_id"))


def upsert_ads(
    spark: SparkSession, export: str, table: str, info: str | None = None
) -> DataFrame:
    """Upsert a raw export into the ad table, which is initialized from `info` on the first run.

    The latest record for each ad replaces its entire row. The job is idempotent, and rerunning it completes an
    interrupted merge. Returns the stored ads with their `origin` in this merge: `kept`, `replaced` or `added`.
    """
    target = ad_table(spark, table)
    if info and not target.exists():
        target.upsert(read_input(spark, info, ADS))
    snapshot = read_export(spark, export, table)

    def plan_update() -> UpdatePlan:
        existing_df = target.read_near(snapshot.ads).select(
            "item_id", lit("replaced").alias("origin")
        )
        return UpdatePlan(
            snapshot.ads.select("item_id")
            .join(existing_df, "item_id", "left")
            .fillna("added"),
            snapshot.ads,
        )

    changes_df = apply_export(target, snapshot, plan_update)
    return target.read().join(changes_df, "item_id", "left").fillna({"origin": "kept"})
