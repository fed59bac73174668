"""Tests for URL filtering. All URLs and filter list entries are synthetic."""

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import assert_native_plan
from tests.support import assert_same_rows, collect_rows
from tillwise.execution import create_local_df
from tillwise.llm.timeline import as_of_join
from tillwise.llm.url_filters import KINDS, apply_url_filters, build_validity_intervals
from tillwise.llm.urls import canonicalize_url

CAPTURE_SCHEMA = "page_id bigint, url string, fetched_at timestamp"
ENTRY_SCHEMA = (
    "list_name string, kind string, value string, action string,"
    " effective_at timestamp, expires_at timestamp"
)


def day(offset: int | None) -> datetime | None:
    return (
        None if offset is None else datetime(2024, 1, 1, tzinfo=UTC) + timedelta(offset)
    )


def make_entries_df(spark, rows):
    return create_local_df(
        spark, [(*row[:4], day(row[4]), day(row[5])) for row in rows], ENTRY_SCHEMA
    )


def test_canonicalizes_urls(spark):
    expected = {
        "HTTP://WWW.Example.COM:80": "example.com/",
        " https://user:pw@example.com.:443/A/./b/../c/..?z=1&utm_source=x&a=2#top": (
            "example.com/A/?a=2&z=1"
        ),
        "http://good.example@bad.example:8080//x/.hidden?": "bad.example:8080//x/.hidden",
        "example.com:81/a?to=http://x.example/@b": "example.com:81/a?to=http://x.example/@b",
        "http://[::1]/../../a": "[::1]/a",
        "http://www.com/": "www.com/",
        "http://example.com" + "/a" * 20_000: "example.com" + "/a" * 20_000,
        **dict.fromkeys(
            [None, "", "not a url", "http://", "mailto:someone@example.com", "/a"]
        ),
    }
    urls_df = create_local_df(spark, [[url] for url in expected], "url string")
    assert (
        dict(collect_rows(urls_df.select("url", canonicalize_url(col("url")))))
        == expected
    )


def test_builds_validity_intervals_from_entries(spark):
    history = [
        ("block", 0, None),
        ("remove", 10, None),
        ("allow", 20, None),
        ("block", 20, 22),
    ]
    history += [
        ("block", 20, 25),
        ("block", 20, 25),
        ("allow", 30, 99),
        ("block", 40, None),
    ]
    invalid = [("block", None, None), (None, 5, None), ("ban", 5, None)]
    rows = [(None, "host", "WWW.Shop.example", *change) for change in history + invalid]
    rows += [
        ("a", "host", None, "block", 0, None),
        ("a", "regex", "x", "block", 0, None),
    ]
    rows += [("a", "host", "over.example", "block", 5, 5), (None,) * 6]
    expected = [
        ("block", 0, 10),
        ("block", 20, 25),
        ("allow", 30, 40),
        ("block", 40, None),
    ]
    assert collect_rows(
        build_validity_intervals(make_entries_df(spark, rows)).orderBy("valid_from")
    ) == [
        ("host", "shop.example", "", action, day(start), day(end))
        for action, start, end in expected
    ]


def test_filter_decisions_match_reference_implementation(spark, large_plans):
    rng = random.Random(0)
    hosts = ["hot.example"] * 4 + [
        "m.hot.example",
        "a.b.hot.example",
        "shot.example",
        "c.test",
    ]
    paths = ["/", "/en", "/en/", "/en/1", "/end", "/fr/2"]

    def make_random_entry() -> tuple:
        kind, start = rng.choice(KINDS), rng.randrange(60)
        path = rng.choice(
            {"prefix": ["", "/en", "/en/1"], "url": paths}.get(kind, [""])
        )
        action = rng.choice(["block", "allow", "remove"])
        end = start + rng.randrange(15)
        return rng.choice("ab"), kind, rng.choice(hosts) + path, action, start, end

    def reference_decision(host: str, path: str, fetch_day: int) -> tuple:
        action_priority = {"remove": 0, "allow": 1, "block": 2}
        latest_entries = {}
        for row in sorted(
            entries, key=lambda row: (row[4], action_priority[row[3]], row[5])
        ):
            if row[4] <= fetch_day:
                latest_entries[row[:3]] = row
        matchers = {
            "domain": lambda value: f".{host}".endswith(f".{value}"),
            "host": lambda value: host == value,
            "prefix": lambda value: f"{host}{path}/".startswith(f"{value}/"),
            "url": lambda value: host + path == value,
        }
        active_matches = [
            (KINDS.index(kind), len(value), action == "block", kind, value, list_name)
            for list_name, kind, value, action, _, end in latest_entries.values()
            if action != "remove" and fetch_day < end and matchers[kind](value)
        ]
        return max(active_matches)[2:] if active_matches else (False, None, None, None)

    entries = [make_random_entry() for _ in range(200)]
    captures = [tuple(map(rng.choice, (hosts, paths, range(70)))) for _ in range(900)]
    rows = [
        (n, f"https://{host}{path}#x", day(fetch_day))
        for n, (host, path, fetch_day) in enumerate(captures)
    ]
    result_df = apply_url_filters(
        create_local_df(spark, rows, CAPTURE_SCHEMA), make_entries_df(spark, entries)
    )
    assert_native_plan(result_df)
    assert_same_rows(
        result_df.select("page_id", "blocked", "kind", "target", "list_name"),
        [
            (page_id, *reference_decision(*capture))
            for page_id, capture in enumerate(captures)
        ],
    )


@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join_forward_fills_ranges_without_events(spark, large_plans, strict):
    probes = [(probe_id, "hot", 5) for probe_id in range(300)]
    probes += [(300, "hot", 9), (301, "zero", 9), (302, None, 9), (303, "hot", None)]
    events = [
        ("hot", 1, "a"),
        ("hot", 1, "b"),
        ("hot", 9, "c"),
        (None, 1, "d"),
        ("hot", None, "e"),
    ]
    joined_df = as_of_join(
        create_local_df(spark, probes, "id int, key string, at int"),
        create_local_df(spark, events, "key string, at int, name string"),
        *(["key"], "at", "event", strict),
    )
    expected = ["b"] * 300 + ["b" if strict else "c", None, None, None]
    assert_same_rows(joined_df.select("id", "event.name"), list(enumerate(expected)))


def test_handles_dirty_and_empty_input(spark):
    url = "http://bad.example" + "/deep" * 5_000
    rows = [(1, url, day(1)), (1, url, day(1)), (None, url, day(1)), (2, url, None)]
    rows += [(3, None, day(1)), (4, "", day(1))]
    captures_df = create_local_df(spark, rows, CAPTURE_SCHEMA)
    captures_df = captures_df.selectExpr("*", "0 AS kind", "0 AS blocked", "0 AS at")
    entries_df = make_entries_df(
        spark, [("a", "domain", "example", "block", 0, None)]
    ).drop("expires_at")
    assert_same_rows(
        apply_url_filters(captures_df, entries_df.selectExpr("*", "0 target")).select(
            "page_id", "blocked"
        ),
        [(1, True), (None, True), (2, False), (3, False), (4, False)],
    )
    assert (
        apply_url_filters(captures_df, entries_df.limit(0)).where("NOT blocked").count()
        == 5
    )
    assert apply_url_filters(captures_df.limit(0), entries_df).isEmpty()
