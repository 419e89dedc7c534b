"""Test WARC parsing and revisit resolution. All records, hosts and headers are synthetic."""

from __future__ import annotations

import gzip
import random
from collections import Counter

from pyspark.sql import functions as F

from candlemill.llm.revisits import to_response_records, canonical_url, resolve_revisits
from candlemill.llm.warc import parse_records, read_records
from tests.llm.samples import table

WARC_PROFILE_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)
MONDAY = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
TUESDAY = "Last-Modified: Tue, 02 Jan 2024 00:00:00 GMT"


def record(
    warc_type: str,
    record_id: str,
    url: str,
    second: int,
    status: int,
    headers,
    payload: bytes,
    fields=(),
) -> bytes:
    block = (
        "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode("latin-1")
        + payload
    )
    warc_headers = [
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        *fields,
    ]
    warc_headers += [
        f"WARC-Date: 2024-03-01T00:00:{second:02}Z",
        f"Content-Length: {len(block)}",
    ]
    return (
        "\r\n".join(["WARC/1.1", *warc_headers, "", ""]).encode() + block + b"\r\n\r\n"
    )


def response(
    record_id, url, second, *headers, payload=b"page", status=200, fields=()
) -> bytes:
    return record("response", record_id, url, second, status, headers, payload, fields)


def revisit(record_id, url, second, *headers, profile=WARC_PROFILE_HEADER) -> bytes:
    return record("revisit", record_id, url, second, 304, headers, b"", [profile])


def parse_and_resolve_revisits(spark, records):
    return resolve_revisits(
        parse_records(
            table(spark, zip(records), "record binary").withColumn("row", F.lit("own"))
        )
    )


def test_canonical_url_normalises_url_variants(spark):
    expected = {
        "HTTP://Example.COM:80": "http://example.com/",
        "<https://example.com:443/a/./b/../c?z=1&utm_source=x&a=2#top>": "https://example.com/a/c?a=2&z=1",
        "https://example.com:80/%7euser/%2f%zz/%c3%a9/..?": "https://example.com:80/~user/%2F%zz/",
        "http://Ann@example.com//A/": "http://Ann@example.com//A/",
        "no url": None,
        "": None,
        None: None,
    }
    urls_df = table(spark, zip(expected), "url string")
    assert (
        dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == expected
    )


def test_revisits_are_validated_by_etag_or_last_modified(spark):
    cases = [
        (['ETag: "1"'], ['etag: "1"'], "resolved", "etag"),
        (['ETag: "1"'], ['ETag: W/"1"'], "resolved", "etag"),
        (['ETag: W/"1"'], ['ETag: "1"'], "validator_mismatch", None),
        (['ETag: "1"', MONDAY], ['ETag: "2"', MONDAY], "validator_mismatch", None),
        (['ETag: "1"', MONDAY], ['ETag: "1"', TUESDAY], "resolved", "etag"),
        (['ETag: "1"', MONDAY], [MONDAY], "resolved", "last-modified"),
        ([MONDAY], [TUESDAY], "validator_mismatch", None),
        ([], [MONDAY], "validator_mismatch", None),
        ([MONDAY], ['ETag: "1"'], "validator_mismatch", None),
        (['ETag: "1"'], [], "resolved", None),
    ]
    records = []
    for case_id, (stored_headers, revisit_headers, *_) in enumerate(cases):
        url = f"http://example.com/{case_id}"
        records += [
            response("older", url, 0, *revisit_headers),
            response("r", url, 1, *stored_headers),
            revisit(case_id, url, 2, *revisit_headers),
        ]
    actual = (
        parse_and_resolve_revisits(spark, records)
        .orderBy("record_id")
        .select("outcome", "validator")
        .collect()
    )
    assert actual == [case[2:] for case in cases]


def test_merges_only_allowed_headers_into_valid_response_record(spark):
    payload = b"\xff\r\n\r\n" + bytes(3_000_000)
    stored_headers = [
        "Content-Length: 3000005",
        "Link: <a>",
        "X-Name: caf\xe9",
        "link: <b>",
        "X-Hop: old",
    ]
    revisit_headers = [
        "Content-Length: 0",
        "LINK: <c>,",
        "  <d>",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "Age: 5",
    ]
    url = "http://example.com/"
    resolved_df = parse_and_resolve_revisits(
        spark,
        [
            response("r", url, 1, *stored_headers, payload=payload),
            revisit("v", url.upper(), 2, *revisit_headers),
        ],
    )
    (reparsed,) = (
        parse_records(to_response_records(resolved_df))
        .withColumn("at", F.unix_seconds("warc_date"))
        .collect()
    )
    assert (reparsed.warc_type, reparsed.record_id, reparsed.at) == (
        "response",
        "v",
        1709251202,
    )
    assert (reparsed.status, reparsed.fault, reparsed.payload) == (200, None, payload)
    assert [": ".join(header) for header in reparsed.http_headers] == [
        "Content-Length: 3000005",
        "X-Name: caf\xe9",
        "X-Hop: old",
        "LINK: <c>, <d>",
        "Age: 5",
    ]


def test_as_of_join_matches_brute_force_when_hot_url_spans_many_partitions(
    spark, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "23",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(0)

    def generate_fetches(id_prefix: str, count: int) -> list[tuple]:
        pages = (max(0, rng.randint(-9, 9)) for _ in range(count))
        return [
            (f"{id_prefix}{n}", f"http://example.com/{page}", rng.randrange(30))
            for n, page in enumerate(pages)
        ]

    responses = generate_fetches("r", 40)
    revisits = generate_fetches("v", 400)
    expected = {}
    for revisit_id, url, second in revisits:
        earlier_responses = [
            (response_second, response_id)
            for response_id, response_url, response_second in responses
            if response_url == url and response_second < second
        ]
        expected[revisit_id] = max(earlier_responses, default=(0, None))[1]
    records = [response(*fetch, payload=fetch[0].encode()) for fetch in responses] + [
        revisit(*fetch) for fetch in revisits
    ]
    actual = parse_and_resolve_revisits(spark, records).collect()
    assert (
        len(actual) == 400
        and {row.record_id: row.response_id for row in actual} == expected
    )
    assert all(
        (row.payload and row.payload.decode()) == row.response_id for row in actual
    )


def test_resolution_handles_invalid_duplicate_and_unmatched_records(spark):
    url = "http://example.com/"
    other_url = "http://example.org/"
    records = [
        None,
        b"",
        b"not a record",
        *[response("whole", url, 1)] * 2,
        *[revisit("twice", url, 9)] * 2,
    ]
    records += [
        response("error", url, 2, status=500),
        response("cut", url, 3)[:-6],
        response("same time", url, 9),
    ]
    records += [
        response("says cut", url, 4, fields=["WARC-Truncated: length"]),
        response("undated", other_url, 99),
    ]
    records += [
        revisit("orphan", other_url, 5),
        revisit("bad date", url, 99),
        revisit("bad url", "?", 5),
    ]
    records += [
        revisit("other kind", url, 5, profile="WARC-Profile: identical-payload-digest")
    ]
    assert Counter(
        map(
            tuple,
            parse_and_resolve_revisits(spark, records)
            .select("record_id", "outcome", "response_id")
            .collect(),
        )
    ) == {
        ("twice", "resolved", "whole"): 2,
        ("orphan", "no_earlier_response", None): 1,
        ("bad date", "unusable", None): 1,
        ("bad url", "unusable", None): 1,
    }
    assert parse_and_resolve_revisits(spark, []).collect() == []


def test_reads_plain_gzipped_and_corrupt_warc_files(spark, tmp_path):
    first_record, second_record = (
        response(record_id, "http://example.com/", 1, payload=b"WARC/1.1\r\n\r\nx")
        for record_id in ("one", "two")
    )
    (tmp_path / "deep").mkdir()
    (tmp_path / "plain.warc").write_bytes(first_record + second_record)
    (tmp_path / "deep" / "packed.warc.gz").write_bytes(
        gzip.compress(first_record) + gzip.compress(second_record)
    )
    (tmp_path / "damaged.warc.gz").write_bytes(
        gzip.compress(first_record) + gzip.compress(second_record)[:60]
    )
    (tmp_path / "notes.txt").write_bytes(first_record)
    parsed_df = parse_records(read_records(spark, str(tmp_path)))
    result_df = parsed_df.select("record_id", F.col("payload").cast("string"), "fault")
    assert Counter(map(tuple, result_df.collect())) == {
        ("one", "WARC/1.1\r\n\r\nx", None): 3,
        ("two", "WARC/1.1\r\n\r\nx", None): 2,
        (None, None, "malformed"): 1,
    }
