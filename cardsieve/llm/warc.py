"""Read web archives (WARC, ISO 28500) into one row per record."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from cardsieve.llm.tasks import Rows, map_rows

RECORDS_SCHEMA = """
    archive string, record_id string, warc_type string, target_uri string, warc_date timestamp, profile string,
    truncated boolean, http_status int, http_headers string, payload binary
"""
DAMAGED = "damaged"

GZIP_MAGIC = b"\x1f\x8b"
BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n|\Z")
STATUS_LINE_PATTERN = re.compile(rb"HTTP/[\d.]+ +(\d{3})[^\r\n]*")


def _parse_timestamp(text: str) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_http_message(block: bytes) -> tuple[int | None, str | None, bytes]:
    """Split an HTTP response into status, headers and body. Any other block is returned whole as the body."""
    if not (status_match := STATUS_LINE_PATTERN.match(block)):
        return None, None, block
    separator = BLANK_LINE_PATTERN.search(block, status_match.end())
    return (
        int(status_match[1]),
        block[status_match.end() : separator.start()].strip().decode("latin-1"),
        block[separator.end() :],
    )


def _iter_records(stream: BinaryIO) -> Iterator[tuple]:
    for version_line in stream:
        if not version_line.strip():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError("No record starts here")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        if not (length := headers.get("content-length", "")).isdecimal():
            raise ValueError("A record has no length")
        # Read in chunks, since a corrupt Content-Length may far exceed the available data.
        remaining, chunks = int(length), []
        while remaining and (chunk := stream.read(min(remaining, 2**24))):
            remaining -= len(chunk)
            chunks.append(chunk)
        yield (
            headers.get("warc-record-id", "").strip("<>") or None,
            headers.get("warc-type", "").lower() or None,
            headers.get("warc-target-uri", "").strip("<>") or None,
            _parse_timestamp(headers.get("warc-date", "")),
            headers.get("warc-profile"),
            "warc-truncated" in headers or remaining > 0,
            *_parse_http_message(b"".join(chunks)),
        )


def parse_archives(archives: DataFrame) -> DataFrame:
    """Parse plain or gzipped archives, given as ``path`` and ``content`` columns, into one row per record.

    ``http_headers`` holds a response's header lines and ``payload`` its raw body. Missing or
    unparseable fields are null. Incomplete records are flagged as ``truncated``. If parsing fails,
    the rest of the archive becomes a single row of type 'damaged'. Null content yields no records.
    """

    def parse(rows: Rows) -> Rows:
        for path, content in rows:
            stream = io.BytesIO(content)
            try:
                for record in _iter_records(
                    gzip.open(stream)
                    if content and content.startswith(GZIP_MAGIC)
                    else stream
                ):
                    yield path, *record
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
                yield path, None, DAMAGED, None, None, None, True, None, None, None

    return map_rows(archives.select("path", "content"), parse, RECORDS_SCHEMA)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all ``.warc`` and ``.warc.gz`` files under ``path``. Tasks hold the raw file bytes in memory."""
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return parse_archives(files)
