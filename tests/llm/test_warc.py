"""Tests for WARC I/O and revisit resolution, using synthetic and deliberately corrupt records."""

import gzip

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, collect_rows
from tillwise.execution import create_local_df
from tillwise.llm.revisits import resolve_revisits
from tillwise.llm.warc import (
    RECORD_SCHEMA,
    get_header_value,
    read_warc,
    build_warc_record,
    write_warc,
)

NOT_MODIFIED_PROFILE_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)
PAYLOADS = [
    b"",
    b"\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
    bytes(range(256)) * 20_000,
]


def make_record(
    record_id, warc_type, url, day, http_head, payload=b"", *fields
) -> tuple:
    lines = [
        "WARC/1.1",
        f"WARC-Type: {warc_type}",
        f"warc-record-id: {record_id}",
        *fields,
    ]
    lines += [f"WARC-Target-URI: {url}", f"WARC-Date: 2024-01-{day:02}T00:00:00Z"]
    return "file", 0, "\r\n".join(lines), http_head, payload, None


def make_response(record_id, url, day, *headers, status=200, fields=()) -> tuple:
    http_head = "\r\n".join([f"HTTP/1.1 {status} X", *headers])
    return make_record(
        record_id, "response", url, day, http_head, record_id.encode(), *fields
    )


def make_revisit(
    record_id, url, day, *headers, fields=(NOT_MODIFIED_PROFILE_HEADER,)
) -> tuple:
    return make_record(
        record_id,
        "revisit",
        url,
        day,
        "\r\n".join(["HTTP/1.1 304 X", *headers]),
        b"",
        *fields,
    )


@pytest.mark.parametrize("gzipped", [True, False])
def test_write_and_read_round_trip(spark, tmp_path, gzipped):
    blocks_df = create_local_df(
        spark, enumerate([*PAYLOADS, None]), "id int, block binary"
    )
    fields = {
        "WARC-Record-ID": col("id"),
        "Absent": lit(None),
        "Odd": lit("a\r\n\r\nb"),
    }
    path = str(tmp_path / "archive")
    records_df = blocks_df.select(
        build_warc_record(fields, col("block")).alias("record")
    )
    write_warc(records_df, path, gzipped=gzipped)
    record_id = get_header_value("warc_head", "WARC-Record-ID").cast("int")
    actual = collect_rows(
        read_warc(spark, path, gzipped).select(record_id, "payload", "error")
    )
    assert sorted(actual) == [
        (n, payload, None) for n, payload in enumerate([*PAYLOADS, b""])
    ]


def test_reads_per_record_gzip_files_with_corrupt_records(spark, tmp_path):
    block = b"HTTP/1.1 200 OK\r\nName: caf\xe9\r\n\r\nbody\r\n\r\nmore"
    head_template = (
        b"WARC/1.0\r\nContent-Type: application/http\r\nContent-Length: %d\r\n\r\n"
    )
    valid_record = head_template % len(block) + block + b"\r\n\r\n"
    parts = [
        valid_record,
        b"stray bytes",
        b"WARC/1.0\r\nA: b\r\n\r\nlost\r\n\r\n",
        valid_record,
        valid_record[:-10],
    ]
    (tmp_path / "one.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    (tmp_path / "empty.warc.gz").write_bytes(gzip.compress(b""))
    offsets = [len(b"".join(parts[:i])) for i in range(len(parts))]
    http_head = "HTTP/1.1 200 OK\r\nName: café"
    assert_same_rows(
        read_warc(spark, str(tmp_path)).select(
            "position", "http_head", "payload", "error"
        ),
        [
            (0, http_head, b"body\r\n\r\nmore", None),
            (offsets[2], None, b"", "no_length"),
            (offsets[3], http_head, b"body\r\n\r\nmore", None),
            (offsets[4], http_head, b"body\r\n", "truncated"),
        ],
    )


def test_matches_revisits_to_originals_and_checks_validators(spark):
    last_modified = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
    digest = "WARC-Payload-Digest: sha1:"
    originals = [
        make_response("old", "http://a.example/?x=1&y=2", 1, 'ETag: "1"'),
        make_response(
            "new", "<http://a.example/?x=1&y=2>", 5, 'etag: "2"', last_modified
        ),
        make_response("gone", "http://a.example/?x=1&y=2", 6, status=404),
        make_response(
            "cut", "http://a.example/?x=1&y=2", 7, fields=["WARC-Truncated: length"]
        ),
        make_response("tie-a", "http://b.example/", 1, 'ETag: W/"1"'),
        *[
            make_response(
                "tie-b", "http://b.example/", 1, 'ETag: W/"1"', fields=[digest + "A"]
            )
        ]
        * 2,
    ]
    url_a, url_b = "https://WWW.a.example:443?y=2&x=1#top", "http://b.example"
    cases = [
        (make_revisit("0", url_a, 3, 'ETag: "1"'), "resolved", "old"),
        (make_revisit("1", url_a, 5, 'ETag: "1"'), "resolved", "old"),
        (make_revisit("2", url_a, 9, 'ETag: W/"2"'), "resolved", "new"),
        (
            make_revisit("3", url_a, 9, 'ETag: "1"', last_modified),
            "validator_mismatch",
            "new",
        ),
        (make_revisit("4", url_a, 9, last_modified), "resolved", "new"),
        (make_revisit("5", url_a, 3, last_modified), "validator_mismatch", "old"),
        (make_revisit("6", url_a, 1), "no_original", None),
        (make_revisit("7", url_b, 2, 'ETag: "1"'), "validator_mismatch", "tie-b"),
        (
            make_revisit(
                "8", url_b, 2, fields=[NOT_MODIFIED_PROFILE_HEADER, digest + "B"]
            ),
            "validator_mismatch",
            "tie-b",
        ),
        (
            make_response("9", url_b, 2, status=304, fields=[digest + "B"]),
            "resolved",
            "tie-b",
        ),
        (
            make_record(
                "10", "revisit", url_b, 2, None, None, NOT_MODIFIED_PROFILE_HEADER
            ),
            "resolved",
            "tie-b",
        ),
        (make_revisit("11", "", 2), "no_original", None),
        (make_revisit("12", url_b, 99), "no_original", None),
    ]
    ignored = [
        make_revisit("by-digest", url_b, 2, fields=["WARC-Profile: other"]),
        (None,) * 6,
    ]
    rows = [*originals, *ignored, *(case[0] for case in cases)]
    records_df = create_local_df(spark, rows, RECORD_SCHEMA)
    records_df = records_df.selectExpr(
        "*", "0 AS url", "0 AS outcome", "0 AS locator", "0 AS count"
    )
    assert_same_rows(
        resolve_revisits(records_df).select(
            "record_id", "outcome", "original_id", "payload"
        ),
        [
            (
                str(i),
                outcome,
                original_id,
                original_id.encode() if outcome == "resolved" else None,
            )
            for i, (_, outcome, original_id) in enumerate(cases)
        ],
    )


def test_merges_allowed_headers_for_every_revisit_of_skewed_url(spark, large_plans):
    stored_headers = (
        "Content-Length: 4",
        "Set-Cookie: a",
        "Date: old",
        "set-cookie: b",
        "X: one\r\n two",
    )
    revisit_headers = (
        "Content-Length: 0",
        "SET-COOKIE: c",
        "Connection: close, X",
        "X: hop",
        "Date: new",
    )
    rows = [
        make_revisit(str(n // 2), "http://a.example/", 2 + n % 3, *revisit_headers)
        for n in range(300)
    ]
    rows += [*rows[:10], make_response("page", "http://a.example/", 1, *stored_headers)]
    resolved_df = resolve_revisits(create_local_df(spark, rows, RECORD_SCHEMA))
    expected_head = "HTTP/1.1 200 X\r\nContent-Length: 4\r\nX: one two\r\nSET-COOKIE: c\r\nDate: new"
    assert collect_rows(resolved_df.groupBy("http_head", "payload").count()) == [
        (expected_head, b"page", 310)
    ]


def test_handles_empty_archive(spark, tmp_path):
    assert resolve_revisits(read_warc(spark, str(tmp_path))).isEmpty()
