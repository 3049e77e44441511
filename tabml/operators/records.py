"""Distributed parsing of CSV records with multiline quoted fields.

Spark's `multiLine` reader uses one task per file and loses record boundaries after an unbalanced quote. This module
distributes a file of any size across the cluster. A line with an odd number of quotes toggles the in-quotes state, so
a block of lines only needs the number of preceding toggles in its file and the position of the last one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    first,
    lit,
    min_by,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tabml.functions.text import count_char, is_full_match
from tabml.operators.joins import join_lookup
from tabml.operators.layout import with_columns_no_pushdown
from tabml.sources.scratch import materialize

IDS_PER_BLOCK = 1 << 14
BLOCKS_PER_SPAN = 1 << 22
# Spark's size limit for a single value, minus headroom for the rest of the row.
MAX_RECORD_BYTES = (2 << 30) - (1 << 20)
DEFAULT_MAX_LINES = 1000

_SIMPLE_QUOTED_PATTERN = r'"[^"]*+"'
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = f'(?:{_QUOTED_PATTERN}|[^",]*+)'
_BLOCK_KEY = ["file_name", "block"]
_SPAN_KEY = ["file_name", "span"]
_RECORD_COLUMNS = ["line_id", "file_name", "record", "closed", "is_header"]


def assemble_records(
    lines_df: DataFrame,
    ids_per_block: int = IDS_PER_BLOCK,
    max_record_bytes: int = MAX_RECORD_BYTES,
    blocks_per_span: int = BLOCKS_PER_SPAN,
) -> DataFrame:
    """Group lines into CSV records. A record ends at the first line break where its quote count is even.

    Returns one row per record: `line_id` of its first line, `file_name`, `record` (its lines joined by newlines),
    `closed` (false if the file ends mid-record) and `is_header` (the file's first line, always its own record). An
    unbalanced quote can make a record too large for one Spark value, so a record over `max_record_bytes` raises an
    error with its file name and line ID.

    Blocks are aggregated into spans of `blocks_per_span`, and the single task per file sees only one row per span. The
    work therefore stays distributed even when line IDs are so sparse that each line is its own block.
    """
    block = expr(f"line_id div {ids_per_block}")
    block_lines_df = lines_df.withColumns(
        {"block": block, "toggle": quote_toggle(col("line"))}
    )
    states_df = _compute_block_states(block_lines_df, blocks_per_span)
    fragments_df = materialize(
        _build_fragments(
            block_lines_df.join(states_df.hint("shuffle_hash"), _BLOCK_KEY)
        )
    )
    is_closed = (F.sum("toggle") % 2 == 0).alias("closed")
    record_key = ["file_name", "start", "is_header"]
    merged_df = merge_fragments(
        fragments_df.filter("not closed"),
        record_key,
        is_closed,
        max_record_bytes=max_record_bytes,
    )
    return (
        fragments_df.filter("closed")
        .select(*_RECORD_COLUMNS)
        .unionByName(merged_df.select(*_RECORD_COLUMNS))
    )


def quote_toggle(line: Column) -> Column:
    """Return 1 if the line has an odd number of quotes and so opens or closes a multiline record, otherwise 0."""
    return count_char(line, '"') % 2


def merge_fragments(
    fragments_df: DataFrame,
    record_key: Sequence[str],
    *extra_aggs: Column,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Concatenate fragments by `record_key`, returning each record with its first `line_id` and any `extra_aggs`."""
    sizes_df = fragments_df.groupBy(*record_key).agg(
        F.min("line_id").alias("line_id"), F.sum(octet_length("record") + 1)
    )
    if (
        oversized := sizes_df.filter(sizes_df[-1] - 1 > max_record_bytes)
        .orderBy("line_id")
        .first()
    ):
        raise ValueError(
            f"{oversized.file_name}: the record at line_id {oversized.line_id} has over {max_record_bytes} bytes"
        )
    return _concat_lines(fragments_df, record_key, *extra_aggs)


def _compute_block_states(block_lines_df: DataFrame, blocks_per_span: int) -> DataFrame:
    """Return, for each block, its file's header line ID and the quote toggles between the header and the block."""
    # A non-nullable span avoids a null filter on the join key, so both sides of the join share one scan of the lines.
    span = coalesce(expr(f"block div {blocks_per_span}"), lit(0))
    blocks_df = block_lines_df.groupBy(*_BLOCK_KEY).agg(
        span.alias("span"),
        F.sum("toggle").alias("toggles"),
        F.max(when(col("toggle") == 1, col("line_id"))).alias("last_toggle"),
        F.min("line_id").alias("first_id"),
        min_by("toggle", "line_id").alias("first_toggle"),
    )
    preceding_window = (
        Window.partitionBy(*_SPAN_KEY)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_header_toggle = when(col("first_id") == col("header_id"), col("first_toggle"))
    toggles = col("toggles_before_span") + coalesce(
        block_header_toggle, F.sum("toggles").over(preceding_window), lit(0)
    )
    return blocks_df.join(_compute_span_states(blocks_df), _SPAN_KEY).select(
        *_BLOCK_KEY,
        "header_id",
        (toggles - col("header_toggle")).alias("toggles_before"),
        coalesce(
            F.max("last_toggle").over(preceding_window), "last_toggle_before_span"
        ).alias("last_toggle_before"),
    )


def _compute_span_states(blocks_df: DataFrame) -> DataFrame:
    """Return, for each span of blocks, its file's header line ID and the quote toggles in the file's earlier spans."""
    spans_df = blocks_df.groupBy(*_SPAN_KEY).agg(
        F.sum("toggles").alias("toggles"),
        F.max("last_toggle").alias("last_toggle"),
        F.min("first_id").alias("first_id"),
        min_by("first_toggle", "first_id").alias("first_toggle"),
    )
    file_window = Window.partitionBy("file_name").orderBy("span")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    return spans_df.select(
        *_SPAN_KEY,
        first("first_id").over(file_window).alias("header_id"),
        first("first_toggle").over(file_window).alias("header_toggle"),
        coalesce(F.sum("toggles").over(preceding_window), lit(0)).alias(
            "toggles_before_span"
        ),
        F.max("last_toggle").over(preceding_window).alias("last_toggle_before_span"),
    )


def _build_fragments(lines_df: DataFrame) -> DataFrame:
    """Build one fragment per record and block. At most two fragments per block are incomplete records."""
    is_header = col("line_id") == col("header_id")
    flagged_df = lines_df.withColumns(
        {"is_header": is_header, "toggle": when(is_header, 0).otherwise(col("toggle"))}
    )
    preceding_window = (
        Window.partitionBy(*_BLOCK_KEY)
        .orderBy("line_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    in_quotes = (
        col("toggles_before") + coalesce(F.sum("toggle").over(preceding_window), lit(0))
    ) % 2 == 1
    last_toggle = F.max(when(col("toggle") == 1, col("line_id"))).over(preceding_window)
    start_id = when(in_quotes, coalesce(last_toggle, "last_toggle_before")).otherwise(
        col("line_id")
    )
    parts_df = flagged_df.withColumns({"start": start_id, "record": col("line")})
    fragments_df = _concat_lines(
        parts_df, [*_BLOCK_KEY, "start", "is_header"], F.sum("toggle").alias("toggle")
    )
    return fragments_df.withColumn(
        "closed", (col("line_id") == col("start")) & (col("toggle") % 2 == 0)
    )


def _concat_lines(
    parts_df: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    sorted_parts = sort_array(collect_list(struct("line_id", "record")))
    record = array_join(sorted_parts["record"], "\n").alias("record")
    return parts_df.groupBy(*key).agg(
        F.min("line_id").alias("line_id"), record, *extra_aggs
    )


def flatten_records(
    records_df: DataFrame,
    max_lines: int = DEFAULT_MAX_LINES,
    joiner: str = "",
    keep_quotes: bool = False,
    width: int | None = None,
) -> DataFrame:
    """Flatten each assembled record to a single line and validate it. Headers and blank lines are dropped.

    Escaped (doubled) quotes are removed unless `keep_quotes` is set, and non-empty lines are joined by `joiner`.
    Returns `line_id, file_name, record, status`, where the status is the first match among `unclosed`, `too_long` (more
    than `max_lines` lines), `bad_quote` (quotes that do not enclose a whole field), `bad_width` (field count differs
    from `width`, which defaults to that of the file's header) and `ok`.
    """
    data_df = records_df.filter("not is_header")
    if width is None:
        field_count = (
            count_char(regexp_replace("record", _SIMPLE_QUOTED_PATTERN, ""), ",") + 1
        )
        widths_df = materialize(
            records_df.filter("is_header").select(
                "file_name", field_count.alias("width")
            )
        )
        data_df = join_lookup(data_df, widths_df, ["file_name"])
    else:
        data_df = data_df.withColumn("width", lit(width))
    text = col("record") if keep_quotes else replace("record", lit('""'))
    df = with_columns_no_pushdown(data_df, kept=array_remove(split(text, "\n"), ""))
    df = df.filter(size("kept") > 0).withColumn("record", array_join("kept", joiner))
    # Replace each quoted field with one quote character. In a valid record, that character is the entire field.
    df = df.withColumn(
        "outline",
        regexp_replace(
            "record", _QUOTED_PATTERN if keep_quotes else _SIMPLE_QUOTED_PATTERN, '"'
        ),
    )
    status = (
        when(~col("closed"), "unclosed")
        .when(size("kept") > max_lines, "too_long")
        .when(col("outline").rlike('[^,]"|"[^,]'), "bad_quote")
        .when(count_char(col("outline"), ",") + 1 != col("width"), "bad_width")
        .otherwise("ok")
    )
    return with_columns_no_pushdown(df, status=status).select(
        "line_id", "file_name", "record", "status"
    )


def parse_record_fields(record: Column) -> Column:
    """Parse a record into unquoted fields, with empty fields as null. Returns null if its quoting violates RFC 4180."""
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    return when(
        is_full_match(record, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"),
        transform(fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    unquoted = (
        field.cast("binary").substr(lit(2), octet_length(field) - 2).cast("string")
    )
    unescaped = replace(unquoted, lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
