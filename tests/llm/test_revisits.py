"""Test WARC parsing and revisit resolution. All records, including the corrupt ones, are synthetic."""

import gzip
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from cardsieve.llm.as_of import as_of_join
from cardsieve.llm.revisits import resolve_revisits, with_payloads
from cardsieve.llm.urls import canonical_url
from cardsieve.llm.warc import RECORDS_SCHEMA, parse_archives, read_archives
from tests.llm.support import make_df
from tests.support.tables import collect_by_key

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
LAST_MODIFIED_HEADER = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"


def make_warc_record(warc_type, record_id, url, day, block, *fields):
    header_lines = [
        "WARC/1.1",
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Target-URI: {url}",
        *fields,
    ]
    header_lines += [
        f"WARC-Date: 2024-03-{day:02d}T10:00:00Z",
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(header_lines).encode() + block + b"\r\n\r\n"


def response(record_id, url, day, *headers, status=200, fields=()):
    http_header = "\r\n".join([f"HTTP/1.1 {status} Whatever", *headers, "", ""])
    return make_warc_record(
        "response",
        record_id,
        url,
        day,
        http_header.encode() + b"\xff\r\n\r\nWARC/1.1 " + record_id.encode(),
        *fields,
    )


def revisit(record_id, url, day, *headers, profile=REVISIT_PROFILE):
    http_header = "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""])
    return make_warc_record(
        "revisit", record_id, url, day, http_header.encode(), f"WARC-Profile: {profile}"
    )


def parse_records(spark, *records):
    return parse_archives(
        make_df(
            spark,
            "path string, content binary",
            [("a.warc", b"".join(records)), (None, None)],
        )
    )


def test_canonical_url_normalizes_url_variants(spark):
    expected = {
        " HTTP://User:pw@Example.COM.:080 ": "http://example.com/",
        "https://a.test:443/a/./b/../%63%2f%zz?b=2&utm_source=x&&a=%7e#top": "https://a.test/a/c%2F%zz?a=~&b=2",
        "https://example.com:80/A//b/..": "https://example.com:80/A//",
        "http://[::1]:8080/../x?": "http://[::1]:8080/x",
        "http://example.com?q=a@b": "http://example.com/?q=a@b",
        "example.com/page": None,
        "": None,
        None: None,
    }
    urls_df = make_df(spark, "url string", [(url,) for url in expected])
    assert (
        collect_by_key(
            urls_df.withColumn("canonical", canonical_url(F.col("url"))),
            "url",
            "canonical",
        )
        == expected
    )


@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join_is_correct_when_hot_key_spans_partitions(spark, strict):
    rng = Random(strict)
    keys = ["hot"] * 6 + ["a", "b", None]
    times = [None, *range(25)]

    def generate_rows(count):
        return [(rng.choice(keys), rng.choice(times), n) for n in range(count)]

    rows = generate_rows(900)
    versions = generate_rows(20)
    valid_versions = [version for version in versions if None not in version]
    expected = {
        row_id: max(
            (
                v
                for v in valid_versions
                if time is not None and v[0] == key and v[1] <= time - strict
            ),
            default=None,
        )
        for key, time, row_id in rows
    }
    schema = "name string, at int, number int"
    joined_df = as_of_join(
        make_df(spark, schema, rows),
        make_df(spark, schema, versions),
        ["name"],
        "at",
        strict,
    )
    assert collect_by_key(joined_df, "number", "version") == expected
    assert (
        max(
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 900 / 4
    )


def test_reads_plain_and_gzipped_archives_and_flags_corrupt_records(spark, tmp_path):
    first = response("one", "http://a.test/", 1, "A: 1", "B: 2")
    second = revisit("two", "http://a.test/", 2)
    (tmp_path / "zipped.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second)
    )
    (tmp_path / "cut.warc").write_bytes(response("cut", "http://a.test/", 99)[:-8])
    (tmp_path / "junk.warc").write_bytes(b"not an archive")
    records_df = read_archives(spark, str(tmp_path)).withColumn(
        "second", F.unix_seconds("warc_date")
    )
    timestamp = datetime(2024, 3, 1, 10, tzinfo=UTC).timestamp()
    columns = (
        "warc_type",
        "second",
        "truncated",
        "http_status",
        "http_headers",
        "payload",
    )
    assert collect_by_key(records_df, "record_id", *columns) == {
        "one": (
            "response",
            timestamp,
            False,
            200,
            "A: 1\r\nB: 2",
            b"\xff\r\n\r\nWARC/1.1 one",
        ),
        "two": ("revisit", timestamp + 86_400, False, 304, "", b""),
        "cut": ("response", None, True, 200, "", b"\xff\r\n\r\nWARC/1.1"),
        None: ("damaged", None, True, None, None, None),
    }


def test_revisit_resolves_to_latest_prior_full_response_when_validators_match(
    spark, either_plan
):
    url = "http://a.test/page"
    records_df = parse_records(
        spark,
        response("old", url, 2, 'ETag: "1"'),
        response(
            "new", "HTTP://A.test:80/page#top", 10, 'ETag: "2"', LAST_MODIFIED_HEADER
        ),
        response("error", url, 11, status=500),
        response("partial", url, 12, 'ETag: "2"', fields=["WARC-Truncated: length"]),
        response("bare a", "http://b.test/", 1),
        response("bare b", "http://b.test/", 1),
        response("weak", "http://c.test/", 1, 'ETag: W/"3"'),
        revisit("too early", url, 1, 'ETag: "1"'),
        revisit("same instant", url, 10, 'etag:"1"'),
        revisit("strong", url, 20, 'ETag: "2"'),
        revisit("weakened", url, 20, 'ETag: W/"2"'),
        revisit("dated", url, 20, LAST_MODIFIED_HEADER),
        revisit("outdated", url, 20, 'ETag: "1"', LAST_MODIFIED_HEADER),
        revisit("silent", url, 20),
        revisit("tie", "http://b.test", 2),
        revisit("strengthened", "http://c.test/", 2, 'ETag: "3"'),
        revisit("undated", url, 99, 'ETag: "2"'),
        revisit("nowhere", "", 20),
        revisit(
            "by digest",
            url,
            20,
            profile=REVISIT_PROFILE.replace(
                "server-not-modified", "identical-payload-digest"
            ),
        ),
    ).withColumn("version", F.lit("a column of the caller's"))
    results = collect_by_key(
        with_payloads(resolve_revisits(records_df), records_df),
        "record_id",
        "resolution",
        "payload",
    )
    assert {
        record_id: payload[14:].decode() if payload else resolution
        for record_id, (resolution, payload) in results.items()
    } == {
        "too early": "no_original",
        "same instant": "old",
        "strong": "new",
        "weakened": "new",
        "dated": "new",
        "outdated": "validator_mismatch",
        "silent": "unverified",
        "tie": "bare b",
        "strengthened": "validator_mismatch",
        "undated": "no_original",
        "nowhere": "no_original",
    }


def test_updates_only_allowed_headers_and_preserves_duplicate_revisits(spark):
    original_headers = (
        "Content-Length: 17",
        "Content-Encoding: gzip",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "Server: old",
        "X-Hop: 1",
    )
    revisit_headers = (
        "Content-Length: 0",
        "set-cookie: c",
        "Set-Cookie: d",
        "Connection: X-Hop",
        "X-Hop: 2",
        "Vary: a,\r\n\tb",
    )
    revisit_record = revisit("again", "http://a.test/", 2, *revisit_headers)
    resolved_df = resolve_revisits(
        parse_records(
            spark,
            response("first", "http://a.test/", 1, *original_headers),
            revisit_record,
            revisit_record,
        )
    )
    merged_headers = [
        *original_headers[:2],
        *original_headers[4:],
        "set-cookie: c",
        "Set-Cookie: d",
        "Vary: a, b",
    ]
    assert [row.http_headers.split("\r\n") for row in resolved_df.collect()] == [
        merged_headers,
        merged_headers,
    ]


@pytest.mark.parametrize("rows", [[], [(None,) * 10]])
def test_input_without_revisits_returns_empty_result(spark, rows):
    records_df = make_df(spark, RECORDS_SCHEMA, rows)
    assert with_payloads(resolve_revisits(records_df), records_df).isEmpty()
