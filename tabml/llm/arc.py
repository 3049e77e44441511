"""Read legacy ARC files (versions 1 and 2) and convert them to WARC."""

import re
import uuid
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    nullif,
    overlay,
    regexp_replace,
    replace,
    sha1,
    struct,
    substring,
    translate,
    when,
)

from tabml.llm.archive_files import (
    read_archives,
    read_record_block,
    sha1_base32,
    split_http,
)
from tabml.llm.warc import write_warc
from tabml.operators.joins import can_broadcast, join_lookup
from tabml.sources.scratch import materialize, scratch_scope

_RECORD_SCHEMA = (
    "offset bigint, problem string, version int, url string, ip string, date string, mime string, status string, "
    "checksum string, location string, head binary, payload binary, payload_bytes bigint, payload_digest string, "
    "payload_check string"
)
# Header patterns per ARC version. Legacy crawlers left spaces in URLs and content types and omitted seconds from dates.
_COMMON_FIELDS = r"(?P<url>[A-Za-z][A-Za-z0-9+.-]*+:.*?) (?P<ip>\S++) (?P<date>[0-9]{12,17}) (?P<mime>.*)"
_V2_FIELDS = r"(?P<status>\S++) (?P<checksum>\S++) (?P<location>\S++) [0-9-]++ \S++"
_HEADER_PATTERNS = {
    1: re.compile(rf"{_COMMON_FIELDS} (?P<length>[0-9]{{1,18}})"),
    2: re.compile(rf"{_COMMON_FIELDS} {_V2_FIELDS} (?P<length>[0-9]{{1,18}})"),
}
_VERSION_BLOCK_PREFIX = "filedesc:"
_PAYLOAD_COLUMNS = ["payload_digest", "payload_check", "payload_bytes"]
_ORIGINAL_RECORD_COLUMNS = ["record_id", "url", "date"]
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the uncompressed or gzipped ARC files under `path`, one row per record. Each file must be under 2 GiB.

    Columns are `file`, `offset` (in the decompressed file), `version`, the ARC header fields (`url`, `ip`, ISO 8601
    `date` and `mime`, plus `status`, `checksum` and `location` in version 2; `-` becomes null), the HTTP headers in
    `head` if present, and the payload size and digests. `payload` is included unless `payloads` is False.

    `problem` is null for valid records. Otherwise it is `bad_header`, `bad_length` (no newline after the declared
    length), `bad_date`, `unknown_version`, `truncated` or `bad_gzip`. The last three stop parsing of the file; after
    the others, parsing resumes at the next header line.
    """
    return read_archives(
        spark,
        path,
        _parse_records,
        _RECORD_SCHEMA,
        without=[] if payloads else ["payload"],
    )


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    version, needs_resync = 1, False
    for raw_line in stream:
        if not (line := raw_line.decode(errors="replace").rstrip("\r\n")):
            continue
        offset = stream.tell() - len(raw_line)
        is_version_block = line.startswith(_VERSION_BLOCK_PREFIX)
        # The version 1 pattern also extracts the length from headers of later versions.
        if not (
            header := _HEADER_PATTERNS[1 if is_version_block else version].fullmatch(
                line
            )
        ):
            if not needs_resync:
                yield {"offset": offset, "problem": "bad_header"}
            needs_resync = True
            continue
        block = read_record_block(stream, int(header["length"]))
        if is_version_block:
            if not (version := {b"1 ": 1, b"2 ": 2}.get(block[:2])):
                yield {"offset": offset, "problem": "unknown_version"}
                return
            header = _HEADER_PATTERNS[version].fullmatch(line) or header
        # ARC writers differ on whether a version block's length includes the trailing newline.
        needs_resync = not is_version_block and bool(stream.readline().strip(b"\r\n"))
        record = _parse_record(header, block) | {"offset": offset, "version": version}
        yield record | {"problem": "bad_length"} if needs_resync else record


def _parse_record(header: re.Match, block: bytes) -> dict:
    record = {
        name: None if value in ("-", "") else value
        for name, value in header.groupdict().items()
    }
    timestamp = header["date"].ljust(14, "0")
    try:
        record["date"] = (
            datetime.fromisoformat(f"{timestamp[:8]}T{timestamp[8:14]}").isoformat()
            + "Z"
        )
    except ValueError:
        record["problem"] = "bad_date"
    is_http = header["url"].lower().startswith(
        ("http:", "https:")
    ) and block.startswith(b"HTTP/")
    http_headers, payload = split_http(block) if is_http else (b"", block)
    return record | {
        "head": http_headers,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": sha1_base32(payload),
        # A second hash guards against SHA-1 collisions, which exist in real web content.
        "payload_check": xxhash.xxh3_64_hexdigest(payload),
    }


def convert_arc_to_warc(
    spark: SparkSession,
    source: str,
    output: str,
    min_revisit_bytes: int | None = 0,
    rank: Column | None = None,
) -> None:
    """Convert the ARC files under `source` to `.warc.gz` files in the new directory `output`.

    Version blocks become `metadata` records, HTTP and DNS captures become `response` records, and all others become
    `resource` records. Record IDs are derived from the file and offset, so they are stable across runs. Malformed
    records are listed in a Parquet table at `output/_rejected`.

    HTTP captures with identical payloads of at least `min_revisit_bytes` are deduplicated (None disables this): the
    one with the lowest `rank` remains a response and the others become `revisit` records that reference it. `rank` is
    an expression over the `read_arc` columns and defaults to the date. Nulls sort last and ties are broken by record
    ID. The input is read twice so that the aggregation handles only digests, not payloads.
    """
    rank = col("date") if rank is None else rank
    with scratch_scope():
        index = _add_record_ids(read_arc(spark, source, payloads=False)).withColumn(
            "rank", rank
        )
        index = materialize(
            index.select(
                "file",
                "offset",
                "problem",
                "is_http",
                "rank",
                *_ORIGINAL_RECORD_COLUMNS,
                *_PAYLOAD_COLUMNS,
            )
        )
        revisits = materialize(_find_revisits(index, min_revisit_bytes))
        records = _add_record_ids(read_arc(spark, source)).filter("problem is null")
        records = records.join(
            revisits.hint("broadcast" if can_broadcast(revisits) else "merge"),
            "record_id",
            "left",
        )
        is_revisit = col("original").isNotNull()
        block = when(is_revisit, col("head")).otherwise(concat("head", "payload"))
        write_warc(records, _warc_headers(is_revisit), block, output)
        rejected = index.filter("problem is not null").select(
            "file", "offset", "url", "problem"
        )
        rejected.hint("rebalance").write.parquet(f"{output}/_rejected")


def _add_record_ids(records: DataFrame) -> DataFrame:
    """Add `record_id` (the UUIDv5 of `<file>#<offset>`) and the `is_http` flag."""
    name = concat_ws("#", "file", "offset").cast("binary")
    digest = sha1(concat(lit(uuid.NAMESPACE_URL.bytes), name))
    variant = translate(substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    uuid_pattern = "^(.{8})(.{4}).(.{3})(.{4})(.{12}).*"
    record_id = regexp_replace(
        overlay(digest, variant, 17), uuid_pattern, "<urn:uuid:$1-$2-5$3-$4-$5>"
    )
    return records.withColumns({"record_id": record_id, "is_http": length("head") > 0})


def _find_revisits(index: DataFrame, min_bytes: int | None) -> DataFrame:
    """Return `record_id, original` for each record that duplicates another record's payload."""
    eligible = index.filter("problem is null and is_http").filter(
        col("payload_bytes") >= lit(min_bytes)
    )
    first = F.min(
        struct(
            col("rank").isNull().alias("unranked"),
            "rank",
            struct(*_ORIGINAL_RECORD_COLUMNS).alias("original"),
        )
    )
    payloads = eligible.groupBy(*_PAYLOAD_COLUMNS).agg(
        first["original"].alias("original"), count("*").alias("captures")
    )
    duplicates = materialize(payloads.filter("captures > 1").drop("captures"))
    captures = join_lookup(
        eligible.select("record_id", "offset", *_PAYLOAD_COLUMNS),
        duplicates,
        _PAYLOAD_COLUMNS,
    )
    return captures.filter("record_id != original.record_id").select(
        "record_id", "original"
    )


def _warc_headers(is_revisit: Column) -> dict[str, Column]:
    is_version_block = col("url").startswith(_VERSION_BLOCK_PREFIX)
    is_http = col("is_http")
    record_type = when(is_version_block, "metadata").when(is_revisit, "revisit")
    record_type = record_type.when(
        is_http | col("url").startswith("dns:"), "response"
    ).otherwise("resource")
    content_type = when(is_http, "application/http; msgtype=response")
    content_type = content_type.when(col("mime").contains("/"), col("mime"))
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": col("date"),
        "WARC-Target-URI": replace("url", lit(" "), lit("%20")),
        "WARC-IP-Address": nullif("ip", lit("0.0.0.0")),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": col("original.record_id"),
        "WARC-Refers-To-Target-URI": replace("original.url", lit(" "), lit("%20")),
        "WARC-Refers-To-Date": col("original.date"),
        "WARC-Payload-Digest": when(
            ~is_version_block, concat(lit("sha1:"), "payload_digest")
        ),
        "Content-Type": content_type.otherwise("application/octet-stream"),
    }
