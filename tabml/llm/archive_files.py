"""Shared I/O for ARC and WARC files, which store HTTP messages as length-prefixed records, one gzip member each.

I/O uses Spark's built-in data sources, so it works with any storage Spark supports and is safe under task retries.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from typing import BinaryIO

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tabml.llm.batches import Batches, Columns, map_batches
from tabml.sources.filesystem import resolve_hadoop_path, glob_names

_BATCH_BYTES = 4 << 20
_MAX_READ_BYTES = 16 << 20
_DECOMPRESS_CHUNK_BYTES = 8 << 10
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n")


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the format used by web archives."""
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its headers (including the trailing blank line) and payload."""
    separator = _END_OF_HTTP_HEAD.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def read_record_block(stream: BinaryIO, length: int) -> bytes:
    """Read a record block in chunks, so that a corrupt `length` far past EOF cannot cause a huge allocation."""
    chunks = []
    while length:
        chunks.append(stream.read(min(length, _MAX_READ_BYTES)))
        if not chunks[-1]:
            raise EOFError
        length -= len(chunks[-1])
    return b"".join(chunks)


class _MultiMemberGzipReader(io.RawIOBase):
    """Streaming reader for concatenated gzip members. Much faster than `gzip.GzipFile` when members are small."""

    def __init__(self, compressed: memoryview):
        self._pieces = self._unpack(compressed)
        self._rest = memoryview(b"")
        self._position = 0

    @staticmethod
    def _unpack(compressed: memoryview) -> Iterator[bytes]:
        offset = 0
        while offset < len(compressed):
            decompressor = zlib.decompressobj(wbits=_GZIP_WBITS)
            while not decompressor.eof:
                if not (chunk := compressed[offset : offset + _DECOMPRESS_CHUNK_BYTES]):
                    raise EOFError
                yield decompressor.decompress(chunk)
                offset += len(chunk) - len(decompressor.unused_data)

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        self._rest = self._rest or memoryview(next(filter(None, self._pieces), b""))
        size = min(len(buffer), len(self._rest))
        buffer[:size], self._rest = self._rest[:size], self._rest[size:]
        self._position += size
        return size


def read_archives(
    spark: SparkSession,
    path: str,
    parse: Callable[[BinaryIO], Iterator[dict]],
    schema: str,
    without: Sequence[str],
) -> DataFrame:
    """Read uncompressed or gzipped archives with `parse`, returning one row per record with its source `file`.

    Each task reads one file at a time. If a file is truncated or fails to decompress, a final row is emitted with
    `problem` set to `truncated` or `bad_gzip`.
    """
    fields = StructType(
        [
            field
            for field in StructType.fromDDL(f"file string, {schema}")
            if field.name not in without
        ]
    )

    def iter_records(content: memoryview) -> Iterator[tuple[dict, int]]:
        stream = (
            io.BufferedReader(_MultiMemberGzipReader(content))
            if content[:2] == _GZIP_MAGIC
            else io.BytesIO(content)
        )
        end = 0
        try:
            for record in parse(stream):
                end = stream.tell()
                yield record, end
        except (EOFError, zlib.error) as error:
            yield {
                "offset": end,
                "problem": "truncated" if isinstance(error, EOFError) else "bad_gzip",
            }, end

    def read_file(file_path: str, content: memoryview) -> Iterator[Columns]:
        rows, batch_start = [], 0
        for record, end in iter_records(content):
            record["file"] = file_path
            rows.append([record.get(column) for column in fields.names])
            if end - batch_start >= _BATCH_BYTES:
                yield list(zip(*rows))
                rows, batch_start = [], end
        if rows:
            yield list(zip(*rows))

    def read_files(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for file_path, content in zip(*batch.columns):
                yield from read_file(
                    file_path.as_py(), memoryview(content.as_buffer()).cast("B")
                )

    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        "path", "content"
    )
    return map_batches(files, read_files, fields.toDDL())


def write_archives(
    records: DataFrame,
    serialise: Callable[..., bytes],
    path: str,
    suffix: str,
    build_header: Callable[[int], bytes],
    compression_level: int = 1,
) -> None:
    """Write `serialise(*row)` for each row as a separate gzip member under the new directory `path`.

    Each partition produces one file, which starts with `build_header(partition_id)` and has a name ending in `suffix`.
    """

    def compress_record(record: bytes) -> bytes:
        # The text writer appends a NUL separator to each value. A gzip member ends with the high byte of its
        # uncompressed size, which is zero below 16 MiB, so drop that byte and let the separator replace it.
        # For larger records, append an empty member so that the last byte is still zero.
        member = gzip.compress(record, compression_level, mtime=0)
        return (
            member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0)
        )[:-1]

    def compress_partition(batches: Batches) -> Iterator[Columns]:
        yield [[compress_record(build_header(TaskContext.get().partitionId()))]]
        for batch in batches:
            yield [
                [
                    compress_record(serialise(*row))
                    for row in zip(*batch.to_pydict().values())
                ]
            ]

    spark = records.sparkSession
    compressed = map_batches(records, compress_partition, "member binary").select(
        col("member").cast("string")
    )
    compressed.write.text(path, compression="none", lineSep="\0")
    for name in glob_names(spark, f"{path}/part-*.txt"):
        fs, part_path = resolve_hadoop_path(spark, f"{path}/{name}")
        if not fs.rename(
            part_path,
            resolve_hadoop_path(spark, f"{path}/{name.removesuffix('.txt')}{suffix}")[
                1
            ],
        ):
            raise OSError(f"could not give {part_path} the suffix {suffix}")
