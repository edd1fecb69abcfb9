"""All crawl records in these tests are synthetic."""

import gzip
import random
from datetime import datetime, timedelta

from tests.llm.corpora import with_conflicting_columns
from tillroll.llm.revisits import MISMATCH, NO_RESPONSE, RESOLVED, resolve_revisits
from tillroll.llm.warc import parse_records, read_warc
from tillroll.runtime.execution import create_small_dataframe

URL = "https://example.org/a?x=1&y=2"
REVISIT_PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit/"


def record(
    kind, name, minute, status, headers=(), body=b"", url=URL, extra=()
) -> bytes:
    block = (
        "\r\n".join([f"HTTP/1.1 {status} Text", *headers, "", ""]).encode("latin-1")
        + body
    )
    date = None if minute is None else datetime(2026, 1, 1) + timedelta(minutes=minute)
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": name,
        "warc-target-uri": url,
        "WARC-Date": date and f"{date.isoformat()}Z",
        "Content-Length": len(block),
    }
    lines = [
        f"{field}: {value}" for field, value in fields.items() if value is not None
    ]
    return (
        "\r\n".join(["WARC/1.1", *lines, *extra, "", ""]).encode() + block + b"\r\n\r\n"
    )


def response(name, minute, headers=(), status=200, **more) -> bytes:
    return record(
        "response", name, minute, status, headers, f"body {name}".encode(), **more
    )


def revisit(name, minute, headers=(), profile="server-not-modified", **more) -> bytes:
    extra = [f"WARC-Profile: {REVISIT_PROFILE_PREFIX}{profile}"]
    return record("revisit", name, minute, 304, headers, extra=extra, **more)


def parse_test_records(spark, records):
    return parse_records(
        create_small_dataframe(spark, zip(records), "record binary").repartition(3)
    )


def collect_resolved_revisits(spark, records) -> list:
    return resolve_revisits(
        with_conflicting_columns(parse_test_records(spark, records))
    ).collect()


def test_read_warc_splits_by_content_length_and_preserves_payloads(spark, tmp_path):
    body = bytes(range(256)) + b"\r\n\r\n" + response("inner", 0)
    records = [
        record("response", "outer", 5, 200, ["X-A: é", " folded ", "X-A: 2"], body)
    ]
    records.append(revisit("again", 6))
    (tmp_path / "plain file.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    records_df = read_warc(spark, str(tmp_path))
    assert sorted(row.record for row in records_df.collect()) == sorted(records * 2)

    row = parse_records(records_df).filter("record_id = 'outer'").first()
    assert (row.warc_type, row.url, row.status, row.payload) == (
        "response",
        URL,
        200,
        body,
    )
    assert row.headers == [("x-a", "é folded"), ("x-a", "2")]


def test_revisit_resolves_to_latest_prior_complete_response(spark):
    rows = collect_resolved_revisits(
        spark,
        [
            revisit("too early", 0),
            response("first", 1),
            revisit("same instant", 1),
            revisit(
                "respelled", 2, url="HTTPS://Example.org:443/a?y=2&utm_source=z&x=1#top"
            ),
            revisit("other page", 2, url="https://example.org/A?x=1&y=2"),
            response("error", 3, status=503),
            response("cut", 4, extra=["WARC-Truncated: length"]),
            record("request", "asked", 5, 200),
            revisit("past the failures", 6),
            *[response("tie a", 7), response("tie b", 7)] * 2,
            *[revisit("twice", 8)] * 2,
            revisit(None, 9),
            revisit("by digest", 9, profile="identical-payload-digest"),
            revisit("undated", None),
            revisit("nowhere", 9, url=None),
            response("undated", None),
            response("nowhere", 1, url=None),
            None,
            b"",
            b"\xff\xfe not a record\r\nContent-Length: 99999999999",
        ],
    )
    actual = [(row.record_id or "", row.outcome, row.payload) for row in rows]
    assert sorted(actual) == [
        ("", RESOLVED, b"body tie b"),
        ("nowhere", NO_RESPONSE, None),
        ("other page", NO_RESPONSE, None),
        ("past the failures", RESOLVED, b"body first"),
        ("respelled", RESOLVED, b"body first"),
        ("same instant", NO_RESPONSE, None),
        ("too early", NO_RESPONSE, None),
        *[("twice", RESOLVED, b"body tie b")] * 2,
        ("undated", NO_RESPONSE, None),
    ]


def test_etag_takes_precedence_over_last_modified(spark):
    cases = {
        "weak": (['ETag: W/"1"', "Last-Modified: never"], RESOLVED, "etag"),
        "other tag": (['etag: "2"', "Last-Modified: Monday"], MISMATCH, "etag"),
        "date": (["Last-Modified: Monday"], RESOLVED, "last-modified"),
        "other date": (["Last-Modified: Friday"], MISMATCH, "last-modified"),
        "none": ([], RESOLVED, None),
    }
    stored = response("stored", 0, ['ETag: "1"', "Last-Modified: Monday"])
    rows = collect_resolved_revisits(
        spark, [stored, *[revisit(name, 1, case[0]) for name, case in cases.items()]]
    )
    assert {row.record_id: (row.outcome, row.validator) for row in rows} == {
        name: case[1:] for name, case in cases.items()
    }
    assert all((row.payload is None) == (row.outcome == MISMATCH) for row in rows)
    assert {row.response_id for row in rows} == {"stored"}


def test_only_permitted_headers_are_merged(spark):
    stored = [
        "Content-Length: 11",
        "Vary: a",
        "Vary: b",
        "Content-Type: text/html",
        "X-Hop: old",
    ]
    fresh = [
        "Content-Length: 0",
        "VARY: c",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "Age: 3",
    ]
    (row,) = collect_resolved_revisits(
        spark, [response("stored", 0, stored), revisit("fresh", 1, fresh)]
    )
    assert row.headers == [
        ("content-length", "11"),
        ("content-type", "text/html"),
        ("x-hop", "old"),
        ("vary", "c"),
        ("age", "3"),
    ]


def test_hot_url_spanning_all_range_partitions_matches_brute_force(spark):
    rng = random.Random(4)
    events = [
        (
            f"http://h/{rng.choice([0] * 20 + [1, 2, 3])}",
            rng.randrange(900),
            rng.random() < 0.01,
        )
        for _ in range(1_500)
    ]
    # Later range partitions have no responses, so one must be carried forward across partitions.
    events = [
        (url, minute, is_response and minute < 300)
        for url, minute, is_response in events
    ]
    records = [
        (response if is_response else revisit)(f"{index:04}", minute, url=url)
        for index, (url, minute, is_response) in enumerate(events)
    ]
    responses = [
        (url, minute, f"{n:04}")
        for n, (url, minute, is_response) in enumerate(events)
        if is_response
    ]

    def find_latest_response_id(url: str, minute: int) -> str | None:
        earlier = [
            candidate
            for candidate in responses
            if candidate[0] == url and candidate[1] < minute
        ]
        return max(earlier)[2] if earlier else None

    rows = collect_resolved_revisits(spark, records)
    assert all(
        row.payload == f"body {row.response_id}".encode()
        for row in rows
        if row.response_id
    )
    assert {row.record_id: row.response_id for row in rows} == {
        f"{index:04}": find_latest_response_id(url, minute)
        for index, (url, minute, is_response) in enumerate(events)
        if not is_response
    }


def test_empty_input_returns_no_rows(spark):
    assert collect_resolved_revisits(spark, []) == []
