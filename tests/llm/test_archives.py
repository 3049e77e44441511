"""Tests for ARC to WARC conversion. All captures and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import uuid
import zlib

from pyspark.sql.functions import col, expr, lit

from tabml.llm.arc import convert_arc_to_warc, read_arc
from tabml.llm.warc import read_warc, write_warc

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# These lines look like record headers; only the declared length identifies them as payload.
ADVERSARIAL_PAYLOAD = b"\xff\x00\r\n\r\n\nhttp://fake.example/ 1.1.1.1 20000101000000 text/html 5\nWARC/1.1\r\n"


def record(url, block, date="19961104142103", mime="text/html", version=1, length=None):
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.1 {date} {mime}{v2_fields} {length or len(block)}\n".encode()
        + block
        + b"\n"
    )


def version_block(version):
    return record(
        "filedesc://old.arc",
        f"{version} 0 Test\nURL ...\n".encode(),
        mime="text/plain",
        version=version,
    )


def write_files(directory, **contents):
    directory.mkdir()
    for name, content in contents.items():
        (directory / name).write_bytes(content)
    return str(directory)


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(data)
        assert decompressor.eof
        data = decompressor.unused_data


def test_converts_arc_v1_and_v2_with_types_dates_digests_and_revisits(
    spark, tmp_path, as_if_large
):
    v1_records = [
        version_block(1),
        record(
            "http://a.example/with space",
            HTTP_HEADERS + ADVERSARIAL_PAYLOAD,
            date="199711041421",
            mime="text/html; charset=x",
        ),
        record("dns:a.example", b"192.0.2.1", mime="text/dns"),
        record("ftp://a.example/file", ADVERSARIAL_PAYLOAD, mime="no-type"),
        record("http://a.example/empty", HTTP_HEADERS),
    ]
    v2_records = [
        version_block(2),
        record("http://b.example/0", HTTP_HEADERS + ADVERSARIAL_PAYLOAD, version=2),
        record("http://b.example/1", HTTP_HEADERS, version=2),
    ]
    input_dir = write_files(
        tmp_path / "arc",
        one=b"".join(v1_records),
        two=b"".join(map(gzip.compress, v2_records)),
    )
    captures = {row.url: row for row in read_arc(spark, input_dir).collect()}
    v2_row = captures["http://b.example/0"]
    assert (v2_row.version, v2_row.status, v2_row.location, v2_row.payload) == (
        2,
        "200",
        None,
        ADVERSARIAL_PAYLOAD,
    )
    assert captures["http://a.example/with space"].mime == "text/html; charset=x"

    convert_arc_to_warc(spark, input_dir, str(tmp_path / "warc"), min_revisit_bytes=1)
    records = read_warc(spark, str(tmp_path / "warc")).collect()
    assert not any(row.problem for row in records) and len(
        {row.record_id for row in records}
    ) == len(records)
    by_url = {row.url: row for row in records}
    assert {url: row.record_type for url, row in by_url.items()} == {
        None: "warcinfo",
        "filedesc://old.arc": "metadata",
        "http://a.example/with%20space": "revisit",
        "dns:a.example": "response",
        "ftp://a.example/file": "resource",
        "http://a.example/empty": "response",
        "http://b.example/0": "response",
        "http://b.example/1": "response",
    }
    original = by_url["http://b.example/0"]
    revisit = by_url["http://a.example/with%20space"]
    assert (original.head, original.payload, original.date) == (
        HTTP_HEADERS,
        ADVERSARIAL_PAYLOAD,
        "1996-11-04T14:21:03Z",
    )
    assert (
        original.record_id
        == f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{v2_row.file}#{v2_row.offset}').urn}>"
    )
    assert (revisit.refers_to, revisit.head, revisit.payload) == (
        original.record_id,
        HTTP_HEADERS,
        b"",
    )
    assert (
        revisit.date == "1997-11-04T14:21:00Z"
        and revisit.headers["warc-refers-to-date"] == original.date
    )
    digest = base64.b32encode(hashlib.sha1(ADVERSARIAL_PAYLOAD).digest()).decode()
    assert revisit.payload_digest == original.payload_digest == f"sha1:{digest}"

    members = [
        member
        for path in (tmp_path / "warc").glob("*.warc.gz")
        for member in iter_gzip_members(path.read_bytes())
    ]
    assert len(members) == len(records)
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )


def test_rejects_corrupt_records_and_converts_valid_ones(spark, tmp_path):
    valid = record("http://good.example/", HTTP_HEADERS + b"fine")
    corrupt_records = [
        b"junk\nmore junk\n",
        record("http://x/", b"12345", length=2),
        record("http://x/", b"1", date="19961304142103"),
    ]
    input_dir = write_files(
        tmp_path / "arc",
        mixed=version_block(1)
        + valid.join(corrupt_records)
        + valid
        + record("http://x/", b"cut", length=10**15),
        future=version_block(3) + valid,
        cut=gzip.compress(valid) + gzip.compress(valid)[:-20],
        empty=b"",
    )
    convert_arc_to_warc(spark, input_dir, str(tmp_path / "warc"))
    rejected = spark.read.parquet(str(tmp_path / "warc" / "_rejected")).collect()
    expected_problems = [
        "bad_date",
        "bad_header",
        "bad_length",
        "truncated",
        "truncated",
        "unknown_version",
    ]
    assert sorted(row.problem for row in rejected) == expected_problems
    converted = (
        read_warc(spark, str(tmp_path / "warc"))
        .filter("url = 'http://good.example/'")
        .collect()
    )
    assert sorted(row.record_type for row in converted) == [
        "response",
        "revisit",
        "revisit",
        "revisit",
    ]


def test_round_trips_null_empty_and_large_blocks(spark, tmp_path):
    large_size = 17 << 20
    df = spark.createDataFrame(
        [(None, None), ("a\r\nb", 0), ("long", large_size), ("last", 1)],
        "record string, n int",
    )
    headers = {"WARC-Type": lit("resource"), "WARC-Target-URI": col("record")}
    write_warc(
        df.coalesce(1),
        headers,
        expr("cast(repeat('x', n) as binary)"),
        str(tmp_path / "warc"),
    )
    records = (
        read_warc(spark, str(tmp_path / "warc"), payloads=False)
        .filter("record_type = 'resource'")
        .collect()
    )
    assert [(row.url, row.payload_bytes) for row in records] == [
        (None, 0),
        ("a  b", 0),
        ("long", large_size),
        ("last", 1),
    ]


def test_detects_corrupt_warc_records(spark, tmp_path):
    bad_digest = (
        b"WARC/1.0\r\nWARC-Block-Digest: sha1:"
        + b"A" * 32
        + b"\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
    )
    folded_header = (
        b"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
    )
    input_dir = write_files(
        tmp_path / "warc",
        file=bad_digest + b"junk\nmore junk\n" + folded_header + folded_header[:-5],
    )
    records = read_warc(spark, input_dir).collect()
    assert [row.problem for row in records] == [
        "bad_digest",
        "bad_header",
        None,
        "truncated",
    ]
    assert records[2].record_type == "resource"


def test_empty_input_produces_no_captures(spark, tmp_path):
    convert_arc_to_warc(spark, write_files(tmp_path / "arc"), str(tmp_path / "warc"))
    assert (
        read_warc(spark, str(tmp_path / "warc"))
        .filter("record_type != 'warcinfo'")
        .collect()
        == []
    )
