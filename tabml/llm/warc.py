"""Read and write WARC files."""

import re
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, regexp_replace

from tabml.llm.archive_files import (
    read_archives,
    read_record_block,
    sha1_base32,
    split_http,
    write_archives,
)

_COLUMN_OF_HEADER = {
    "warc-record-id": "record_id",
    "warc-type": "record_type",
    "warc-date": "date",
    "warc-target-uri": "url",
    "warc-refers-to": "refers_to",
    "warc-payload-digest": "payload_digest",
}
_RECORD_SCHEMA = (
    f"offset bigint, problem string, {', '.join(f'{name} string' for name in _COLUMN_OF_HEADER.values())}, "
    "headers map<string, string>, head binary, payload binary, payload_bytes bigint"
)
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
_SHA1 = re.compile("sha1:[A-Z2-7]{32}")
_WARCINFO_BLOCK = b"software: tabml\r\nformat: WARC File Format 1.1\r\n"


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the plain or gzipped WARC files under `path`, one row per record. Each file must be smaller than 2 GiB.

    The columns are `file`, `offset` (in the decompressed file), `record_id`, `record_type`, `date`, `url`, `refers_to`,
    `payload_digest`, `headers` (keyed by lowercase name), the HTTP `head` if present, `payload_bytes` and, if
    `payloads` is true, `payload`. `problem` is null for a valid record, otherwise `bad_header`, `bad_digest` (block
    SHA-1 mismatch), `truncated` or `bad_gzip`. After a malformed header, parsing resumes at the next record.
    """
    return read_archives(
        spark,
        path,
        _parse_records,
        _RECORD_SCHEMA,
        without=[] if payloads else ["payload"],
    )


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    is_resyncing = False
    for line in stream:
        if not line.strip():
            continue
        offset = stream.tell() - len(line)
        headers = _parse_headers(stream) if _VERSION_LINE.fullmatch(line) else {}
        was_resyncing = is_resyncing
        is_resyncing = not re.fullmatch(
            "[0-9]{1,18}", headers.get("content-length", "")
        )
        if not is_resyncing:
            yield _parse_record(
                headers, read_record_block(stream, int(headers["content-length"]))
            ) | {"offset": offset}
        elif not was_resyncing:
            yield {"offset": offset, "problem": "bad_header"}


def _parse_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip():
        if line[0] in " \t" and name:
            headers[name] = f"{headers[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip()
    return headers


def _parse_record(headers: dict[str, str], block: bytes) -> dict:
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    head, payload = split_http(block) if is_http else (b"", block)
    expected_digest = headers.get("warc-block-digest", "")
    has_digest_mismatch = (
        _SHA1.fullmatch(expected_digest)
        and expected_digest != f"sha1:{sha1_base32(block)}"
    )
    record = {column: headers.get(name) for name, column in _COLUMN_OF_HEADER.items()}
    record |= {
        "headers": list(headers.items()),
        "head": head,
        "payload": payload,
        "payload_bytes": len(payload),
    }
    return record | {"problem": "bad_digest" if has_digest_mismatch else None}


def write_warc(
    records: DataFrame, headers: Mapping[str, Column], block: Column, path: str
) -> None:
    """Write each row as a WARC record to the new directory `path`, with one `.warc.gz` file per partition.

    Null headers are omitted, line breaks in header values are replaced with spaces, and a null block is written as
    empty. The block length and digest headers are added automatically, and each file starts with a `warcinfo` record.
    """
    lines = (
        concat(lit(f"{name}: "), regexp_replace(value, "[\r\n]", " "))
        for name, value in headers.items()
    )
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines).cast("binary")
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def build_warcinfo(file_index: int) -> bytes:
        record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{file_index}@{now}").urn
        fields = (
            f"WARC-Type: warcinfo\r\nWARC-Record-ID: <{record_id}>\r\nWARC-Date: {now}"
        )
        return _serialise(
            f"WARC/1.1\r\n{fields}\r\nContent-Type: application/warc-fields".encode(),
            _WARCINFO_BLOCK,
        )

    output_df = records.select(
        header.alias("header"), coalesce(block, lit(b"")).alias("block")
    )
    write_archives(output_df, _serialise, path, ".warc.gz", build_warcinfo)


def _serialise(header: bytes, block: bytes) -> bytes:
    extra_headers = f"\r\nWARC-Block-Digest: sha1:{sha1_base32(block)}\r\nContent-Length: {len(block)}\r\n\r\n"
    return b"".join([header, extra_headers.encode(), block, b"\r\n\r\n"])
