"""Read and write raw text files as DataFrames of numbered lines."""

import os.path
import re
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    expr,
    format_string,
    lit,
    make_valid_utf8,
    md5,
    monotonically_increasing_id,
    regexp_replace,
    right,
    when,
)

from tabml.functions.text import is_full_match
from tabml.operators.joins import join_lookup
from tabml.schemas import LINES, to_ddl
from tabml.sources.scratch import materialize
from tabml.sources.tables import is_parquet, create_local_dataframe

LINES_PER_PART = 1_000_000

# Escaping can triple a name's length, and folder names are limited to 255 bytes.
_MAX_FOLDER_NAME_LENGTH = 64
_PART_PATH_PATTERN = re.compile(r"(.*/)file_name=([^/]*)/part=[0-9]+/[^/]*")
_SPLITS_SCHEMA = (
    "url string, split_start bigint, file_name string, split bigint, shift bigint, first_id bigint, "
    "tally_before_split bigint"
)
# A broadcast of about 100 MB, which covers 128 TB of text at the default split size.
_MAX_BROADCAST_SPLITS = 1 << 20
_MAX_WHOLE_FILE_BYTES = 128 << 20


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read only the `line` column of `read_lines`, in a single pass."""
    if is_parquet(path):
        return read_lines(spark, path).select("line")
    return spark.read.text(path, recursiveFileLookup=True).toDF("line")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as `line_id, file_name, line`. A `.parquet` path must already have that schema."""
    if is_parquet(path):
        return spark.read.schema(to_ddl(LINES)).parquet(path)
    return number_lines(spark, path).select(*LINES)


def number_lines(
    spark: SparkSession,
    path: str,
    line_sep: str | None = None,
    tally: Column | None = None,
) -> DataFrame:
    """Read text files as `line_id, file_name, line, is_first`, splitting on `line_sep` (default: any line break).

    Lines are numbered from 0 across the files in name order, and the part files written by `write_lines` count as
    their original file. A first pass counts the lines in each split, so ids do not depend on how the files are split.
    The text is neither copied nor shuffled.

    `tally` is an optional integer expression over `line` to add as a column. Each line then also has its `split` id
    and `tally_before_split`, the sum of `tally` over the preceding splits of its file.
    """
    scan_df = spark.read.text(path, lineSep=line_sep, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("url"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("position"),
        make_valid_utf8("value").alias("line"),
    )
    # Spark replans splits for each action based on the available cores. Pin the plan to keep positions stable.
    pinned_rdd = scan_df._jdf.queryExecution().toRdd()
    scan_df = DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            pinned_rdd, scan_df._jdf.schema(), False
        ),
        spark,
    )
    scan_df = scan_df.withColumn("tally", lit(0) if tally is None else tally)
    splits = (
        scan_df.groupBy("url", "split_start")
        .agg(F.min("position"), F.count("*"), F.sum("tally"))
        .collect()
    )
    offsets_df = create_local_dataframe(
        spark, list(_compute_split_offsets(splits)), _SPLITS_SCHEMA
    )
    if len(splits) <= _MAX_BROADCAST_SPLITS:
        offsets_df = broadcast(offsets_df)
    tally_columns = [] if tally is None else ["tally", "split", "tally_before_split"]
    line_id = (col("position") + col("shift")).alias("line_id", metadata={"lowest": 0})
    numbered_df = scan_df.join(offsets_df, ["url", "split_start"]).select("*", line_id)
    return numbered_df.selectExpr(
        *LINES, "line_id = first_id as is_first", *tally_columns
    )


def _compute_split_offsets(splits: list[Row]) -> Iterator[tuple]:
    """Yield a `_SPLITS_SCHEMA` row per split. Safe on the driver, which already listed the splits to plan the scan."""
    names = _get_relative_paths({split.url for split in splits})
    next_id = 0
    sorted_splits = sorted(splits, key=lambda split: (names[split.url], split))
    for name, file_splits in groupby(sorted_splits, lambda split: names[split.url]):
        first_id, running_tally = next_id, 0
        for url, start, position, count, tally in file_splits:
            yield url, start, name, next_id, next_id - position, first_id, running_tally
            next_id = next_id + count
            running_tally = running_tally + tally


def _get_relative_paths(urls: set[str]) -> dict[str, str]:
    """Map each URL to its path relative to the deepest common parent folder."""
    paths = {url: unquote(url) for url in urls}
    for url, path in paths.items():
        if part_match := _PART_PATH_PATTERN.fullmatch(path):
            paths[url] = part_match[1] + unquote(part_match[2])
    prefix_length = os.path.commonprefix(list(paths.values())).rfind("/") + 1
    return {url: path[prefix_length:] for url, path in paths.items()}


def read_whole_gzip_files(
    spark: SparkSession, path: str
) -> tuple[DataFrame, dict[str, str]] | None:
    """Return a `url, content` DataFrame and a mapping from URL to `file_name`.

    Return None unless `path` contains only uniquely named gzip files, each small enough for a task to load compressed.
    """
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    if not all(url.endswith(".gz") for url in files_df.inputFiles()):
        return None
    url = col("_metadata.file_path").alias("url")
    sizes = dict(files_df.select(url, "length").collect())
    names = _get_relative_paths(set(sizes))
    if len(set(names.values())) < len(names) or any(
        size > _MAX_WHOLE_FILE_BYTES for size in sizes.values()
    ):
        return None
    return files_df.select(url, "content"), names


def get_first_line(lines_df: DataFrame) -> str | None:
    """Return the line with the lowest id without scanning all the text, or None if there are no lines."""

    def find_line(line_id: int | None) -> Row | None:
        return lines_df.filter(col("line_id") == line_id).select("line").first()

    row = find_line(lines_df.schema["line_id"].metadata.get("lowest")) or find_line(
        lines_df.agg(F.min("line_id")).first()[0]
    )
    return row and row.line


def get_malformed_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines whose `status` marks them as malformed."""
    return validated_df.filter("status not in ('ok', 'header', 'empty')").select(
        *LINES, "status"
    )


def write_lines(
    headers_df: DataFrame,
    body_df: DataFrame,
    path: str,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write each file's header and body as text under `path/file_name=.../part=N`, overwriting `path`.

    Each part covers `lines_per_part` line ids, counted from the file's header, and parts are written in parallel.
    Concatenating them in name order reconstructs the file with a single header.
    """
    headers_df = materialize(headers_df.select(*LINES))
    header_ids_df = headers_df.select("file_name", col("line_id").alias("top"))
    lines_df = join_lookup(
        headers_df.unionByName(body_df.select(*LINES)), header_ids_df, ["file_name"]
    )
    part = format_string("%019d", expr(f"(line_id - top) div {lines_per_part}"))
    (
        lines_df.select(
            "line_id",
            "line",
            _safe_folder_name().alias("file_name"),
            part.alias("part"),
        )
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_id")
        .drop("line_id")
        .write.partitionBy("file_name", "part")
        .option("partitionOverwriteMode", "static")
        .mode("overwrite")
        .text(path)
    )


def _safe_folder_name() -> Column:
    """Return `file_name`, sanitized if it is too long or has characters that some file systems do not support."""
    name = col("file_name")
    sanitized = concat_ws(
        "-",
        right(regexp_replace(name, "[^ -~]", "_"), lit(_MAX_FOLDER_NAME_LENGTH)),
        md5(name),
    )
    return when(
        is_full_match(name, f"[ -~]{{1,{_MAX_FOLDER_NAME_LENGTH}}}"), name
    ).otherwise(sanitized)
