"""All archives in these tests are synthetic, including the corrupt ones."""

import gzip
import random
from datetime import UTC, datetime

from pyspark.sql.functions import col, lit

from tests.llm.corpora import collect_by_id
from tickwin.llm.revisits import canonical_url, resolve_revisits
from tickwin.llm.warc import parse_archives, read_warc

NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified\r\n"
)


def make_warc_record(record_id, record_type, url, epoch_seconds, block=b"", fields=""):
    date = (
        "never"
        if epoch_seconds is None
        else datetime.fromtimestamp(epoch_seconds, UTC).isoformat()
    )
    header = (
        f"WARC/1.1\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: {record_id}\r\nWARC-Target-URI: {url}\r\n"
        f"WARC-Date: {date}\r\n{fields}Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def make_http_response(status, headers, body=b""):
    return "\r\n".join([f"HTTP/1.1 {status} Text", *headers, "", ""]).encode() + body


def make_response_record(
    record_id, url, epoch_seconds, *headers, status=200, fields=""
):
    return make_warc_record(
        record_id,
        "response",
        url,
        epoch_seconds,
        make_http_response(status, headers, record_id.encode()),
        fields,
    )


def make_revisit_record(record_id, url, epoch_seconds, *headers, fields=NOT_MODIFIED):
    return make_warc_record(
        record_id,
        "revisit",
        url,
        epoch_seconds,
        make_http_response(304, headers) if headers else b"",
        fields,
    )


def parse_test_archives(spark, *archives):
    rows = [(str(index), content) for index, content in enumerate(archives)]
    return parse_archives(spark.createDataFrame(rows, "path string, content binary"))


def parse_and_resolve(spark, *records):
    conflicting_columns = dict.fromkeys(
        ("outcome", "capture", "canonical_url"), lit("other")
    )
    return resolve_revisits(
        parse_test_archives(spark, *records).withColumns(conflicting_columns)
    ).drop("archive")


def test_canonical_urls(spark):
    cases = {
        "HTTP://Example.COM:80": "http://example.com/",
        "<https://a.test:443/X/./y/../z?b=2&utm_source=f&a=1#top>": "https://a.test/X/z?a=1&b=2",
        "https://a.test:80/p/..?gclid=1": "https://a.test:80/",
        "http://a.test/.well-known//x/": "http://a.test/.well-known//x/",
        "no url": None,
        None: None,
    }
    urls = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(urls.select("url", canonical_url(col("url"))).collect()) == cases


def test_revisit_resolution_outcomes(spark):
    url_a, url_b, url_c = (f"http://{host}.test/" for host in "abc")
    result = parse_and_resolve(
        spark,
        make_response_record("old", url_a, 10, 'ETag: "1"'),
        make_response_record("new", url_a, 200, 'ETag: "2"', "Last-Modified: Monday"),
        make_response_record("missing", url_a, 210, status=404),
        make_response_record(
            "partial", url_a, 220, fields="WARC-Truncated: length\r\n"
        ),
        make_revisit_record("before all", url_a, 5, 'ETag: "1"'),
        make_revisit_record("same instant", url_a, 200, 'ETag: "1"'),
        make_revisit_record(
            "weak tag",
            "HTTP://A.test:80#x",
            300,
            'ETag: W/"2"',
            "Last-Modified: Friday",
        ),
        make_revisit_record(
            "stale tag", url_a, 300, 'ETag: "1"', "Last-Modified: Monday"
        ),
        make_revisit_record("by date", url_a, 300, "Last-Modified: Monday"),
        make_revisit_record("other date", url_a, 300, "Last-Modified: Friday"),
        make_revisit_record("bare", url_a, 300),
        make_revisit_record("undated", url_a, None),
        make_revisit_record("no url", "", 300),
        make_revisit_record(
            "other profile",
            url_a,
            300,
            fields="WARC-Profile: identical-payload-digest\r\n",
        ),
        make_response_record("tie 2", url_b, 1),
        make_response_record("tie 1", url_b, 1),
        make_revisit_record("after tie", url_b, 2),
        make_response_record(
            "digested", url_c, 1, 'ETag: "1"', fields="WARC-Payload-Digest: sha1:A\r\n"
        ),
        make_revisit_record(
            "digest",
            url_c,
            2,
            'ETag: "1"',
            fields=f"{NOT_MODIFIED}WARC-Payload-Digest: B\r\n",
        ),
    )
    assert collect_by_id(result, "outcome", "response_id", "payload") == {
        "before all": ("no_response", None, None),
        "same instant": ("resolved", "old", b"old"),
        "weak tag": ("resolved", "new", b"new"),
        "stale tag": ("mismatch", "new", None),
        "by date": ("resolved", "new", b"new"),
        "other date": ("mismatch", "new", None),
        "bare": ("unverified", "new", b"new"),
        "undated": ("no_response", None, None),
        "no url": ("no_response", None, None),
        "after tie": ("unverified", "tie 2", b"tie 2"),
        "digest": ("mismatch", "digested", None),
    }


def test_merges_only_allowed_headers_and_preserves_duplicate_rows(spark):
    response_headers = [
        "Content-Length: 4",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "Server: one,",
        "\ttwo",
    ]
    revisit_headers = [
        "content-length: 0",
        "Set-Cookie: c",
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "Age: 3",
    ]
    records = make_response_record(
        "page", "http://a.test", 1, *response_headers
    ), make_revisit_record("r", "http://a.test", 2, *revisit_headers)
    merged_headers = [
        ("content-length", "4"),
        ("server", "one, two"),
        ("set-cookie", "c"),
        ("age", "3"),
    ]
    rows = parse_and_resolve(spark, *records, *records).collect()
    assert [list(map(tuple, row.headers)) for row in rows] == [
        merged_headers,
        merged_headers,
    ]


def test_skewed_urls_match_brute_force(spark):
    rng = random.Random(19)
    urls = ["http://hot.test/"] * 9 + [f"http://{n}.test/" for n in range(9)]
    responses = [
        (f"f{n:03}", rng.choice(urls), rng.randrange(3_000)) for n in range(150)
    ]
    revisits = [
        (f"r{n:03}", rng.choice(urls), rng.randrange(3_000)) for n in range(600)
    ]
    expected = {}
    for revisit_id, url, revisit_ts in revisits:
        candidates = [
            (ts, response_id)
            for response_id, response_url, ts in responses
            if response_url == url and ts < revisit_ts
        ]
        expected[revisit_id] = (max(candidates)[1] if candidates else None,)
    result = parse_and_resolve(
        spark,
        *(make_response_record(*row) for row in responses),
        *(make_revisit_record(*row) for row in revisits),
    )
    assert collect_by_id(result, "response_id") == expected


def test_read_warc_preserves_payload_bytes(spark, tmp_path):
    body = bytes(range(256)) * 20_000 + b"\r\n\r\nWARC/1.1\r\n"
    records = [
        make_warc_record(
            record_id, "response", "http://a.test", 1, make_http_response(200, [], body)
        )
        for record_id in "ab"
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    rows = read_warc(spark, str(tmp_path)).collect()
    assert sorted(row.record_id for row in rows) == list("aabb")
    assert all(row.payload == body and row.error is None for row in rows)


def test_reports_corrupt_records_and_continues_parsing(spark):
    valid_record = make_response_record("good", "http://a.test", 1)
    record_without_length = valid_record.replace(b"Content-Length", b"Length")
    archives = [
        None,
        b"",
        b"junk\nmore\n" + valid_record,
        record_without_length + valid_record,
        valid_record[:-9],
        b"\x1f\x8b junk",
    ]
    assert [
        (row.archive, row.error)
        for row in parse_test_archives(spark, *archives).collect()
    ] == [
        ("2", "text outside a record"),
        ("2", None),
        ("3", "no usable content length"),
        ("3", None),
        ("4", "cut short"),
        ("5", "broken compression"),
    ]


def test_empty_table(spark):
    assert parse_and_resolve(spark).count() == 0
