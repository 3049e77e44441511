"""Distributed RFC 4180 reader for CSV files of any size with a header.

Spark's built-in reader assigns a whole file to one task if values may contain line breaks, because a split cannot tell
whether it starts inside quotes. This reader first counts the quotes in each split. Each task then assembles its lines
into records, and only the few records that span a boundary are shuffled. Gzip files have no split boundaries, so they
are decompressed only once.

Executor-side functions are vectorized over Arrow arrays and self-contained, so executors do not need this package.
"""

import codecs
import csv
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import suppress
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit, make_valid_utf8

from tabml.operators.records import quote_toggle, merge_fragments
from tabml.sources.lines import number_lines, read_whole_gzip_files
from tabml.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]

_INTEGER_TYPES = {"int": pa.int32(), "bigint": pa.int64()}
_UNPACKED_AT_ONCE = 1 << 20
# Until all gzip line counts are known, a line id has the line number in this many low bits and the file index above.
_LINE_BITS = 40


def read_csv(
    spark: SparkSession,
    path: str,
    multi_line: bool = True,
    separator: str = ",",
    wanted: Callable[[str], bool] = lambda name: True,
    line_id_as: str | None = None,
    usual_type: Callable[[str], str | None] = lambda name: None,
) -> DataFrame:
    """Parse and materialize the `wanted` columns as strings. An empty field is null, and `""` is an empty string.

    All files must have the same header. A record with invalid quoting or the wrong field count fails the job with an
    error identifying it. Disable `multi_line` for a cheaper read when each record is one line. `line_id_as` names an
    extra column holding the id of each record's first line. A column whose `usual_type` is int or bigint is returned
    as that type if all its values round-trip through it unchanged.
    """
    if gzipped := multi_line and read_whole_gzip_files(spark, path):
        files_df, file_names = gzipped
        header = _read_gzip_header(spark, path, file_names)
    else:
        lines_df = number_lines(
            spark, path, "\n", tally=quote_toggle(col("line")) if multi_line else None
        )
        header = lines_df.filter("is_first").first()
    if not header:
        raise ValueError(f"{path} holds no CSV header")
    names = next(csv.reader([header.line], delimiter=separator))
    positions = [pos for pos, name in enumerate(names) if wanted(name)]
    int_types = {
        pos: dtype
        for pos in positions
        if (dtype := usual_type(names[pos])) in _INTEGER_TYPES
    }
    parse = _make_record_parser(header, separator, len(names), positions, int_types)
    fields = [
        *(f"c{pos} string" for pos in positions),
        *(f"n{pos} {dtype}" for pos, dtype in int_types.items()),
    ]
    schema = ", ".join(
        ["line_id bigint, file_name string, record string, unfinished bigint", *fields]
    )

    def parse_complete_records(records_df: DataFrame) -> DataFrame:
        complete_df = records_df.withColumn("unfinished", lit(None).cast("bigint"))
        return materialize(complete_df.mapInArrow(parse, schema), compact=True)

    if gzipped:
        df = materialize(
            files_df.mapInArrow(_make_gzip_parser(file_names, parse), schema),
            compact=True,
        )
        df = (_with_contiguous_line_ids(df) if line_id_as else df).filter(
            "unfinished is null"
        )
    elif multi_line:
        assemble_records = _make_record_assembler()
        df = materialize(
            lines_df.mapInArrow(
                lambda batches: parse(assemble_records(batches)), schema
            ),
            compact=True,
        )
        merged_df = merge_fragments(
            df.filter("unfinished is not null"), ["file_name", "unfinished"]
        )
        df = df.filter("unfinished is null").union(
            parse_complete_records(merged_df.withColumn("is_first", lit(False)))
        )
    else:
        df = parse_complete_records(lines_df.withColumnRenamed("line", "record"))
    columns = {pos: col(f"c{pos}") for pos in positions}
    for pos, str_count in zip(
        int_types,
        df.agg(*(count(f"c{pos}") for pos in int_types)).first() if int_types else (),
    ):
        columns[pos] = (
            coalesce(columns[pos], col(f"n{pos}").cast("string"))
            if str_count
            else col(f"n{pos}")
        )
    aliased = [column.alias(names[pos]) for pos, column in columns.items()]
    return df.select(
        *aliased, *([col("line_id").alias(line_id_as)] if line_id_as else [])
    )


def _read_gzip_header(
    spark: SparkSession, path: str, file_names: Mapping[str, str]
) -> Row | None:
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    first_row = lines_df.select("_metadata.file_path", make_valid_utf8("value")).first()
    return first_row and Row(file_name=file_names[first_row[0]], line=first_row[1])


def _make_gzip_parser(
    file_names: Mapping[str, str], parse: Callable[[Batches], Batches]
) -> Callable[[Batches], Batches]:
    """Build a function that decompresses and parses whole files in chunks.

    Each non-empty file ends with an empty `unfinished` sentinel row whose id is one past the file's last line.
    """
    first_ids = {
        url: index << _LINE_BITS
        for index, url in enumerate(sorted(file_names, key=file_names.get))
    }

    def iter_record_chunks(content: pa.Buffer) -> Iterator[tuple]:
        stream = pa.input_stream(content, compression="gzip")
        next_id = 0
        is_eof = False
        data = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
        while not is_eof:
            data += (chunk := stream.read(max(_UNPACKED_AT_ONCE, len(data))))
            if (is_eof := not chunk) and data and not data.endswith(b"\n"):
                data += b"\n"
            newlines, quotes = (
                np.flatnonzero(np.frombuffer(data, np.uint8) == byte) for byte in b'\n"'
            )
            is_record_end = quotes.searchsorted(newlines) % 2 == 0
            # Emit an unterminated record at EOF so that the parser rejects it.
            is_record_end[-1:] |= is_eof
            if len(ends := np.flatnonzero(is_record_end)):
                offsets = np.append(0, newlines[ends] + 1).astype(np.int64)
                raw = pa.Array.from_buffers(
                    pa.large_binary(),
                    len(ends),
                    [None, *map(pa.py_buffer, (offsets, data))],
                )
                yield next_id + np.append(0, ends[:-1] + 1), decode_utf8(
                    pc.binary_slice(raw, 0, -1)
                ), None
                data, next_id = data[offsets[-1] :], next_id + ends[-1] + 1
        if next_id:
            yield np.array([next_id]), pa.array([""]), 0

    def decode_utf8(records: pa.Array) -> pa.Array:
        try:
            return records.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [record.decode(errors="replace") for record in records.to_pylist()]
            )

    def iter_batches(url: str, content: pa.Buffer) -> Batches:
        for ids, records, unfinished in iter_record_chunks(content):
            constants = {
                "file_name": pa.scalar(file_names[url]),
                "unfinished": pa.scalar(unfinished, pa.int64()),
            }
            repeated = {
                name: pa.repeat(value, len(ids)) for name, value in constants.items()
            }
            yield pa.record_batch(
                {"line_id": ids, "is_first": ids == 0, "record": records, **repeated}
            )

    def parse_files(batches: Batches) -> Batches:
        for batch in batches:
            for url, content in zip(batch["url"].to_pylist(), batch["content"]):
                for parsed in parse(iter_batches(url, content.as_buffer())):
                    yield parsed.set_column(
                        0, "line_id", pc.add(parsed["line_id"], first_ids[url])
                    )

    return parse_files


def _with_contiguous_line_ids(df: DataFrame) -> DataFrame:
    """Renumber the line ids assigned by `_make_gzip_parser` so that they are contiguous across files."""
    sentinels = df.filter("unfinished is not null").select("line_id").collect()
    line_counts = dict(divmod(row.line_id, 1 << _LINE_BITS) for row in sentinels)
    offsets = accumulate(
        (line_counts.get(index, 0) for index in range(max(line_counts, default=0))),
        initial=0,
    )
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[int(shiftright(line_id, {_LINE_BITS}))]"
    return df.withColumn("line_id", expr(f"{offset_sql} + line_id % {1 << _LINE_BITS}"))


def _make_record_assembler() -> Callable[[Batches], Batches]:
    """Build a function that assembles each batch's lines into records.

    Fragments of a record that spans batches share an `unfinished` id.
    """

    def assemble_records(batches: Batches) -> Batches:
        toggles_by_split = {}
        for batch in batches:
            splits = batch["split"].to_numpy()
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(splits)) + 1, len(splits)]
            ):
                chunk = batch[start:end]
                prior_toggles = toggles_by_split.get(
                    splits[start], chunk["tally_before_split"][0].as_py()
                )
                running_toggles = np.cumsum(
                    np.append(prior_toggles, chunk["tally"].to_numpy())
                )
                toggles_by_split = {splits[start]: running_toggles[-1]}
                outside_quotes = running_toggles % 2 == 0
                boundaries = np.concatenate(
                    [[0], np.flatnonzero(outside_quotes[1:-1]) + 1, [len(chunk)]]
                )
                is_complete = (
                    outside_quotes[boundaries[:-1]] & outside_quotes[boundaries[1:]]
                )
                yield (
                    chunk.select(["line_id", "file_name", "is_first"])
                    .take(boundaries[:-1])
                    .append_column(
                        "record",
                        pc.binary_join(
                            pa.ListArray.from_arrays(boundaries, chunk["line"]), "\n"
                        ),
                    )
                    .append_column(
                        "unfinished",
                        pa.array(
                            running_toggles[boundaries[:-1]] // 2, mask=is_complete
                        ),
                    )
                )

    return assemble_records


def _make_record_parser(
    header: Row,
    separator: str,
    width: int,
    positions: Sequence[int],
    int_types: Mapping[int, str],
) -> Callable[[Batches], Batches]:
    """Build a parser that extracts the fields at `positions` from complete records.

    Fragments pass through, and headers are validated and dropped. Within a batch, a column listed in `int_types` is
    cast to that type if all its values round-trip unchanged.
    """
    field_pattern = f'(?:"(?:[^"]|"")*"|[^"{re.escape(separator)}]*)'
    record_pattern = rf"\A{field_pattern}(?:{re.escape(separator)}{field_pattern})*\z"
    meta = [
        ("line_id", pa.int64()),
        ("file_name", pa.string()),
        ("record", pa.string()),
        ("unfinished", pa.int64()),
    ]
    int_fields = [
        (f"n{pos}", _INTEGER_TYPES[dtype]) for pos, dtype in int_types.items()
    ]
    schema = pa.schema(
        [*meta, *((f"c{pos}", pa.string()) for pos in positions), *int_fields]
    )
    separator_bytes = separator.encode()

    def require(
        is_valid: pa.Array, records: pa.RecordBatch, error_template: str
    ) -> None:
        if (row := pc.index(is_valid, False).as_py()) >= 0:
            raise ValueError(
                error_template.format(
                    header.file_name, **records.slice(row, 1).to_pylist()[0]
                )
            )

    def split_fields(records: pa.RecordBatch, strings: pa.Array) -> Iterator[pa.Array]:
        """Yield the still-quoted fields at each of `positions`, ignoring separators inside quotes."""
        error_template = "{file_name}: malformed CSV record at line_id {line_id}"
        require(
            pc.match_substring_regex(strings, record_pattern), records, error_template
        )
        _, offsets, content = strings.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(strings) + 1)
        raw_bytes = np.frombuffer(content, np.uint8, offsets[-1])
        is_separator = raw_bytes == separator_bytes[0]
        for shift, byte in enumerate(separator_bytes[1:], 1):
            is_separator &= np.roll(raw_bytes, -shift) == byte
        token_offsets = np.flatnonzero(is_separator | (raw_bytes == ord('"')))
        is_quote = raw_bytes.take(token_offsets) == ord('"')
        boundaries = token_offsets.compress(
            ~(is_quote | np.logical_xor.accumulate(is_quote))
        )
        require(
            pa.array(np.diff(boundaries.searchsorted(offsets)) == width - 1),
            records,
            error_template,
        )
        for pos in positions:
            starts = (
                boundaries[pos - 1 :: width - 1] + len(separator_bytes)
                if pos
                else offsets[:-1]
            )
            ends = boundaries[pos :: width - 1] if pos < width - 1 else offsets[1:]
            spans = np.column_stack([starts, ends]).astype(np.int32).ravel()
            with_gaps = pa.Array.from_buffers(
                pa.string(), len(spans) - 1, [None, pa.py_buffer(spans), content]
            )
            yield with_gaps.take(np.arange(0, len(spans), 2))

    def unquote_fields(fields: pa.Array) -> pa.Array:
        inner = fields
        is_quoted = pc.starts_with(fields, '"')
        if is_quoted.true_count:
            inner = pc.replace_substring(
                pc.binary_slice(fields.view(pa.binary()), 1, -1), '""', '"'
            ).view(pa.string())
        elif pc.min(pc.binary_length(fields)).as_py():
            return fields
        return pc.case_when(
            pc.make_struct(is_quoted, pc.not_equal(fields, "")), inner, fields
        )

    def parse_column(pos: int, fields: pa.Array) -> tuple[str, pa.Array]:
        strings = unquote_fields(fields)
        if pos in int_types:
            with suppress(pa.ArrowInvalid):
                # A cast reports every invalid value, which is slow, so try one value first to fail fast.
                strings[:1].cast(pa.int64())
                values = strings.cast(schema.field(f"n{pos}").type)
                if values.cast(pa.string()).equals(strings):
                    return f"n{pos}", values
        return f"c{pos}", strings

    def pad_to_schema(line_id: pa.Array, **columns: pa.Array) -> pa.RecordBatch:
        nulls = {field.name: pa.nulls(len(line_id), field.type) for field in schema}
        return pa.record_batch(nulls | columns | {"line_id": line_id}, schema=schema)

    def parse(batches: Batches) -> Batches:
        for batch in batches:
            headers = batch.filter(batch["is_first"])
            body = batch.filter(pc.invert(batch["is_first"]))
            require(
                pc.equal(headers["record"], header.line),
                headers,
                "the headers of {} and {file_name} differ",
            )
            if fragments := body.filter(body["unfinished"].is_valid()):
                yield pad_to_schema(**{name: fragments[name] for name, _ in meta})
            strings = body["record"]
            if header.line.endswith("\r"):
                strings = pc.if_else(
                    pc.ends_with(strings, "\r"),
                    pc.utf8_slice_codeunits(strings, 0, -1),
                    strings,
                )
            is_data = pc.and_(body["unfinished"].is_null(), pc.not_equal(strings, ""))
            if complete_records := body.filter(is_data):
                fields = split_fields(
                    complete_records, strings.filter(is_data).cast(pa.string())
                )
                yield pad_to_schema(
                    complete_records["line_id"],
                    **dict(map(parse_column, positions, fields)),
                )

    return parse
