"""Tests for filtering captures against blocklists as of the fetch date. All URLs and entries are synthetic."""

from datetime import UTC, date, datetime, timedelta
from random import Random

from pyspark.sql import functions as F

from cardsieve.llm.url_filters import (
    ACTIONS,
    drop_blocked,
    flag_blocked_captures,
    validity_intervals,
)
from tests.llm.support import make_df
from tests.support.plans import get_physical_plan
from tests.support.tables import in_order


def day(offset):
    return None if offset is None else date(2024, 6, 1) + timedelta(offset)


def make_entries_df(spark, *rows):
    schema = "list_name string, pattern string, action string, listed_on date, expires_on date"
    return make_df(
        spark, schema, [(*row[:3], day(row[3]), day(row[4])) for row in rows]
    )


def make_captures_df(spark, *rows):
    """Build a captures DataFrame from (URL, days since 2024-06-01) pairs. Days may be fractional."""
    timestamps = [
        None if days is None else datetime(2024, 6, 1, tzinfo=UTC) + timedelta(days)
        for _, days in rows
    ]
    indexed_rows = [
        (index, url, timestamps[index]) for index, (url, _) in enumerate(rows)
    ]
    return make_df(spark, "number int, url string, fetched_at timestamp", indexed_rows)


def test_builds_non_overlapping_validity_intervals(spark):
    entries_df = make_entries_df(
        spark,
        ("spam", "*.Bad.test/", "block", 0, None),
        ("spam", "https://bad.test", "remove", 5, None),
        ("spam", "bad.test", "allow", 8, None),
        ("spam", "bad.test", "BLOCK", 8, 20),
        ("spam", "bad.test", "block", 10, 12),
        ("spam", "bad.test", "block", 10, 12),
        ("spam", "bad.test", "block", 30, None),
        ("spam", "bad.test", "frown", 1, None),
        ("spam", "bad.test", "block", None, None),
        ("spam", None, "block", 1, None),
        (None, "bad.test", "block", 1, None),
    )
    intervals = (
        validity_intervals(entries_df)
        .select("pattern", "action", "valid_from", "valid_to")
        .collect()
    )
    expected = [(0, 5), (8, 10), (10, 12), (30, None)]
    assert sorted(intervals) == [
        ("bad.test", "block", day(start), day(end)) for start, end in expected
    ]


def test_matches_domains_and_paths_within_interval_bounds(spark):
    entries_df = make_entries_df(
        spark,
        ("spam", "bad.test", "block", 1, 3),
        ("spam", "bad.test/ok", "allow", 0, None),
    )
    expected = {
        ("http://bad.test", 0.9999): False,
        ("http://bad.test", 1): True,
        ("https://me@WWW.bad.test.:8443/x?y#z", 2.9999): True,
        ("http://bad.test", 3): False,
        ("http://notbad.test/bad.test", 2): False,
        ("http://bad.test/ok/page", 2): False,
        ("http://bad.test/okay", 2): True,
        ("http://bad.test/ok/../x", 2): True,
        ("http://" + "a." * 3000 + "bad.test" + "/b" * 3000, 2): True,
        ("bad.test", 2): False,
        (None, 2): False,
        ("http://bad.test", None): False,
    }
    flagged_df = flag_blocked_captures(make_captures_df(spark, *expected), entries_df)
    assert in_order(flagged_df, "capture.number", "blocked") == list(expected.values())
    assert not any(
        operator in get_physical_plan(flagged_df)
        for operator in ("Python", "Arrow", "NestedLoop")
    )


def test_block_reasons_match_brute_force_replay(spark, either_plan):
    rng = Random(0)
    patterns = ["a.test", "a.test/x", "b.a.test", "b.a.test/x", "b.a.test/x/y"]
    rows = [
        (
            rng.choice("LM"),
            rng.choice(patterns),
            rng.choice(ACTIONS),
            start,
            rng.choice([None, start + 4]),
        )
        for start in rng.choices(range(30), k=60)
    ]
    captures = [(rng.choice(patterns), rng.randrange(35)) for _ in range(300)]

    def find_blocking_entries(url, fetch_day):
        for list_name in "LM":
            active_entries = []
            for pattern in (pattern for pattern in patterns if pattern in url):
                history = [
                    row
                    for row in rows
                    if row[:2] == (list_name, pattern) and row[3] <= fetch_day
                ]
                latest = max(
                    history,
                    key=lambda row: (row[3], ACTIONS.index(row[2]), row[4] or 99),
                    default=None,
                )
                active_entries += (
                    [latest]
                    if latest
                    and latest[2] != "remove"
                    and fetch_day < (latest[4] or 99)
                    else []
                )
            if active_entries and active_entries[-1][2] == "block":
                yield active_entries[-1][:2]

    flagged_df = flag_blocked_captures(
        make_captures_df(
            spark, *((f"http://{url}", fetch_day) for url, fetch_day in captures)
        ),
        make_entries_df(spark, *rows),
    )
    actual = [
        [entry[:2] for entry in reasons]
        for reasons in in_order(flagged_df, "capture.number", "blocked_by")
    ]
    assert actual == [list(find_blocking_entries(*capture)) for capture in captures]


def test_preserves_duplicates_and_input_columns_and_handles_empty_tables(spark):
    captures_df = make_captures_df(
        spark, ("http://good.test", 1), ("http://bad.test", 1)
    )
    captures_df = captures_df.union(captures_df).withColumns(
        dict.fromkeys(["day", "blocked", "capture", "pattern"], F.lit("own"))
    )
    entries_df = make_entries_df(spark, ("spam", "bad.test", "block", 0, None))
    assert (
        drop_blocked(captures_df, entries_df).collect()
        == captures_df.filter("number = 0").collect()
    )
    assert drop_blocked(captures_df, make_entries_df(spark)).count() == 4
    assert flag_blocked_captures(make_captures_df(spark), entries_df).isEmpty()
