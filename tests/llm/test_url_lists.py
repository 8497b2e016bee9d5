"""Captures are matched against the URL lists as of their fetch time. All hosts are fictional."""

from datetime import UTC, datetime, timedelta
from random import Random

import pytest

from inktrail.llm.url_lists import drop_blocked, flag_blocked
from tests.llm.corpus import (
    check_and_drop_conflicting_columns,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.rows import create_dataframe

ENTRY_SCHEMA = "list_name string, pattern string, action string, dated_at timestamp, expires_at timestamp"


def at(hours):
    return (
        None
        if hours is None
        else datetime(1969, 12, 28, tzinfo=UTC) + timedelta(hours=hours)
    )


def make_tables(spark, captures, entries):
    captures = [(n, url, at(hour)) for n, (url, hour) in enumerate(captures)]
    entries = [(*rule, at(start), at(end)) for *rule, start, end in entries]
    return (
        with_conflicting_columns(
            create_dataframe(
                spark, "id int, url string, fetched_at timestamp", captures
            )
        ),
        with_conflicting_columns(create_dataframe(spark, ENTRY_SCHEMA, entries)),
    )


def replay_rules(entries, url, hour):
    """Replay the list entries up to the fetch time and apply the most specific matching rule."""
    state = {}
    sorted_entries = sorted(
        entries, key=lambda entry: (entry[3], entry[2], entry[4] or 999)
    )
    for name, pattern, action, start, end in sorted_entries:
        if start <= hour:
            state[name, pattern] = action if end is None or hour < end else "remove"
    host, _, path = url.partition("/")
    matches = [
        (domain.count("."), pattern.count("/"), action == "block", name, pattern)
        for (name, pattern), action in state.items()
        for domain, slash, prefix in [pattern.partition("/")]
        if action != "remove"
        and f".{host}".endswith(f".{domain}")
        and f"{path}/".startswith(prefix + slash)
    ]
    return max(matches)[2:] if matches else (False, None, None)


@pytest.mark.parametrize("scale", ["spark", "as_if_huge"])
def test_flag_blocked_matches_reference_implementation(request, spark, scale):
    request.getfixturevalue(scale)
    rng = Random(5)
    actions = ["block", "block", "allow", "remove", "remove"]
    hosts = ["a.test", "www.a.test", "x.www.a.test", "aa.test", "b.test"]
    urls = [host + path for host in hosts for path in ("", "/p", "/p/q", "/pq")]
    entries = [
        (rng.choice("AB"), rng.choice(urls[:9]), rng.choice(actions), start, end)
        for start in rng.choices(range(0, 200, 4), k=200)
        for end in [rng.choice([None, start + rng.randint(1, 30)])]
    ]
    captures = [(rng.choice(urls), rng.randrange(420) / 2) for _ in range(1500)]
    flagged_df = flag_blocked(*make_tables(spark, captures, entries))
    expected = [
        (n, *replay_rules(entries, *capture)) for n, capture in enumerate(captures)
    ]
    assert_same_rows(
        flagged_df.select("id", "blocked", "list_name", "pattern"), expected
    )


def test_validity_interval_includes_start_and_excludes_end(spark):
    changes = [("block", 10, None), ("remove", 100, None), ("block", 200, None)]
    fetch_hours = [10 - 1e-6, 10, 100 - 1e-6, 100, 10**6]
    flagged_df = flag_blocked(
        *make_tables(
            spark,
            [("a.test", hour) for hour in fetch_hours],
            [("A", "a.test", *c) for c in changes],
        )
    )
    intervals = [(None, None), (10, 100), (10, 100), (None, None), (200, None)]
    expected = [(n, at(start), at(end)) for n, (start, end) in enumerate(intervals)]
    assert_same_rows(flagged_df.select("id", "valid_from", "valid_to"), expected)


def test_normalizes_urls_and_keeps_malformed_captures(spark):
    entries = [
        *[(None, "*.Bad.test", "block", 0, None)] * 2,
        ("A", "https://ok.test/Ads/", "block", 0, None),
        ("A", None, "block", 0, None),
        ("A", "", "block", 0, None),
        ("A", "ok.test", None, 0, None),
        ("A", "ok.test", "block", None, None),
    ]
    blocked = ["HTTPS://me:pw@WWW.BAD.TEST.:8080/x?y#z", "//bad.test", "ok.test/ads?x"]
    blocked += ["ok.test//ads/1", "a." * 50_000 + "bad.test" + "/b" * 50_000]
    allowed = [
        "http://bad.test@ok.test/",
        "ok.test/?u=bad.test",
        "notbad.test",
        "",
        None,
        "://",
    ]
    rows = [(url, 1) for url in blocked + allowed] + [("bad.test", None)]
    captures, entries = make_tables(spark, rows, entries)
    actual = check_and_drop_conflicting_columns(
        drop_blocked(captures.union(captures), entries), captures
    )
    assert_same_rows(
        [row[1:2] for row in actual], [(url,) for url in [*allowed, "bad.test"] * 2]
    )


def test_empty_tables(spark):
    assert flag_blocked(
        *make_tables(spark, [], [("A", "a.test", "block", 0, None)])
    ).isEmpty()
    assert drop_blocked(*make_tables(spark, [("a.test", 1)], [])).count() == 1
