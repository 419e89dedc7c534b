"""Read, parse and serialise WARC records (ISO 28500)."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm.arrays import CHUNK_BYTES
from candlemill.llm.frames import with_kernel_columns

HEADERS_TYPE = "array<struct<name: string, value: string>>"
# Maps output columns to the WARC header fields they are read from.
FIELDS = {
    "warc_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "warc_date": "warc-date",
    "profile": "warc-profile",
}

GZIP_MAGIC = b"\x1f\x8b"
HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
FOLDED_LINE_PATTERN = re.compile(r"\r?\n[ \t]+")
CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,10})[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
STATUS_LINE_PATTERN = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files under a path into one (``file``, ``record``) row per record.

    A task holds one raw file in memory and decompresses it incrementally. Corrupt data that cannot be split into
    records is returned as a record that :func:`parse_records` flags in ``fault``.
    """
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.warc{,.gz}")
        .load(path)
    )
    return files.select("path", "content").mapInArrow(
        _split_files, "file string, record binary"
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Replace ``record`` with the :data:`FIELDS`, the HTTP ``status``, ``http_headers`` and ``payload``, and ``fault``.

    Each input row produces one output row. ``fault`` is ``malformed`` for a null or unparseable record, ``truncated``
    for one that is incomplete or has a WARC-Truncated header, and null otherwise. Invalid dates become null. If the
    content block is not an HTTP response, the whole block is the payload. Header order, case and duplicates are
    preserved, and the payload is not decoded.
    """
    columns = [f"{name} string" for name in FIELDS]
    schema = ", ".join(
        [
            *columns,
            "status int",
            f"http_headers {HEADERS_TYPE}",
            "payload binary",
            "fault string",
        ]
    )
    parsed = with_kernel_columns(
        records,
        lambda raw: zip(*map(_parse_record, raw.to_pylist())),
        ["record"],
        schema,
    )
    iso_timestamp = F.regexp_extract(
        "warc_date", r"^\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-]\d\d:\d\d)$", 0
    )
    return parsed.drop("record").withColumn(
        "warc_date", iso_timestamp.try_cast("timestamp")
    )


def format_record(
    fields: Mapping[str, Column], status_line: str, headers: Column, payload: Column
) -> Column:
    """Serialise an HTTP response as a binary WARC record, omitting null fields."""
    lines = F.transform(
        headers, lambda header: F.concat(header["name"], F.lit(": "), header["value"])
    )
    block = F.concat(
        F.encode(
            F.concat_ws("\r\n", F.lit(status_line), lines, F.lit("\r\n")), "ISO-8859-1"
        ),
        payload,
    )
    fields = {
        **fields,
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(block),
    }
    field_lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *field_lines, F.lit("\r\n"))
    return F.concat(head.cast("binary"), block, F.lit(b"\r\n\r\n"))


def format_date(timestamp: Column) -> Column:
    """Format a timestamp as a WARC date in UTC, regardless of the session time zone."""
    return F.to_csv(
        F.struct(timestamp),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX", "timeZone": "UTC"},
    )


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            records, buffered_bytes = [], 0
            for record in _split_records(content.as_buffer()):
                if buffered_bytes > CHUNK_BYTES:
                    yield pa.record_batch(
                        {"file": [path] * len(records), "record": records}
                    )
                    records, buffered_bytes = [], 0
                records.append(record)
                buffered_bytes += len(record)
            if records:
                yield pa.record_batch(
                    {"file": [path] * len(records), "record": records}
                )


def _split_records(content: pa.Buffer) -> Iterator[bytes]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(len(GZIP_MAGIC)).startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    head = bytearray()
    try:
        for line in stream:
            if line.strip():
                head += line
            elif head:
                length_match = CONTENT_LENGTH_PATTERN.search(head)
                yield bytes(head) + line + stream.read(
                    int(length_match[1]) if length_match else 0
                )
                head.clear()
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield bytes(head)
    else:
        if head:
            yield bytes(head)


def _parse_record(record: bytes | None) -> tuple:
    head, body = _split_head_and_body(record or b"")
    length_match = CONTENT_LENGTH_PATTERN.search(head)
    if not head.startswith(b"WARC/") or not length_match:
        return (*[None] * len(FIELDS), None, None, None, "malformed")
    fields = {
        name.lower(): value
        for name, value in _parse_headers(head.decode(errors="replace"))
    }
    block = body[: int(length_match[1])]
    fault = (
        "truncated"
        if len(block) < int(length_match[1]) or "warc-truncated" in fields
        else None
    )
    status_match = STATUS_LINE_PATTERN.match(block)
    http_head, payload = _split_head_and_body(block) if status_match else (b"", block)
    headers = _parse_headers(http_head.decode("latin-1"))
    return (
        *map(fields.get, FIELDS.values()),
        status_match and int(status_match[1]),
        headers,
        payload,
        fault,
    )


def _split_head_and_body(message: bytes) -> tuple[bytes, bytes]:
    separator = HEADER_END_PATTERN.search(message)
    return (
        (message[: separator.start()], message[separator.end() :])
        if separator
        else (message, b"")
    )


def _parse_headers(head: str) -> list[tuple[str, str]]:
    lines = (
        line.partition(":")
        for line in FOLDED_LINE_PATTERN.sub(" ", head).split("\n")[1:]
    )
    return [
        (name.strip(), value.strip(" \t\r")) for name, colon, value in lines if colon
    ]
