import random
import re
from datetime import timedelta

from pyspark.sql import functions as F

from cohortline.llm.url_lists import (
    ACTIONS,
    classify_captures,
    build_validity_intervals,
)
from tests.helpers import parse_ts, make_df, physical_plan, collect_sorted
from tests.llm import corpora

ENTRIES_SCHEMA = "list_name string, pattern string, action string, listed_at timestamp_ntz, expires_at timestamp_ntz"
CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp_ntz"


def day(offset_days):
    return parse_ts("2024-03-01") + timedelta(offset_days)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("a", "Site.example", "block", day(1)),
        ("a", "site.example", "block", day(1)),
        ("a", "http://site.example/", "remove", day(1)),
        ("a", "site.example", "remove", day(1.5)),
        ("a", "site.example", "allow", day(4), day(5)),
        ("a", "site.example", "block", day(7)),
        (None, "site.example/x", "block", day(2), day(9)),
        ("a", "expired.example", "block", day(2), day(2)),
        ("a", None, "block", day(1)),
        ("a", "site.example", None, day(8)),
        ("a", "site.example", "remove", None),
    ]
    assert collect_sorted(
        build_validity_intervals(
            corpora.with_conflicting_columns(make_df(spark, ENTRIES_SCHEMA, entries))
        )
    ) == [
        (None, "site.example/x", "block", day(2), day(9)),
        ("a", "site.example", "allow", day(4), day(5)),
        ("a", "site.example", "block", day(1), day(1.5)),
        ("a", "site.example", "block", day(7), None),
    ]


def test_applies_most_specific_rule_and_allows_malformed_captures(spark):
    rules = {
        "site.example": "block",
        "site.example/docs": "allow",
        "site.example/docs/a?v=1": "block",
    }
    entries_df = make_df(
        spark, ENTRIES_SCHEMA, [("a", *rule, day(0)) for rule in rules.items()]
    ).drop("expires_at")
    expected_rule_by_url = {
        "HTTPS://user@www.Site.Example.:8080/": "site.example",
        "site.example/docsets": "site.example",
        "http://site.example//docs/a?v=2": "site.example/docs",
        "http://site.example/docs/a?v=1#top": "site.example/docs/a?v=1",
        "http://site.example/docs" + "/deep" * 50_000: "site.example/docs",
        "http://othersite.example/?site.example": None,
        "http://site.example@other.example/": None,
        "http://[::1]/ %%": None,
        "": None,
        None: None,
    }
    rows = [(None, url, day(0)) for url in expected_rule_by_url] * 2 + [
        (None, "site.example", None)
    ]
    captures_df = corpora.with_conflicting_columns(
        make_df(spark, CAPTURES_SCHEMA, rows)
    ).withColumn("rule", F.lit(1))
    classified_df = classify_captures(captures_df, entries_df)
    results = classified_df.collect()
    assert len(results) == len(rows) and set(captures_df.columns) < set(
        classified_df.columns
    )
    assert all(
        (row.rule, row.blocked)
        == (expected_rule_by_url.get(row.url), rules.get(row.rule) == "block")
        for row in results
    )
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", physical_plan(classified_df)
    )
    assert collect_sorted(
        classify_captures(captures_df, entries_df.limit(0)), "blocked"
    ) == [(False,)] * len(rows)
    assert collect_sorted(classify_captures(captures_df.limit(0), entries_df)) == []


def test_classification_matches_point_in_time_replay(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(0)
    rules = ["example", "a.example", "a.example/x", "a.example/x/y"]
    timestamps = [
        day(0) + rng.choice([-1, 1]) * timedelta(microseconds=2 ** rng.uniform(0, 52))
        for _ in range(80)
    ]
    entries = [
        (
            rng.choice("pq"),
            rng.choice(rules),
            rng.choice(ACTIONS),
            rng.choice(timestamps),
            rng.choice([None, expiry]),
        )
        for expiry in timestamps * 3
    ]
    fetch_times = [
        ts + timedelta(microseconds=offset)
        for ts in timestamps
        for offset in (-1, 0, 1)
    ]
    captures = [
        (page_id, rng.choice(rules), fetched_at)
        for page_id, fetched_at in enumerate(fetch_times * 3)
    ]

    def classify_by_replay(url, fetched_at):
        for rule in reversed(rules[: rules.index(url) + 1]):
            history = [
                entry
                for entry in entries
                if entry[1] == rule and entry[3] <= fetched_at
            ]
            history.sort(
                key=lambda entry: (
                    entry[3],
                    ACTIONS.index(entry[2]),
                    entry[4] or parse_ts("9999-01-01"),
                )
            )
            latest = {name: (action, expiry) for name, _, action, _, expiry in history}
            active = [
                (action, name)
                for name, (action, expiry) in latest.items()
                if not expiry or expiry > fetched_at
            ]
            for target_action in ("block", "allow"):
                if list_names := [
                    name for action, name in active if action == target_action
                ]:
                    return rule, target_action, min(list_names)
        return None, None, None

    classified_df = classify_captures(
        make_df(spark, CAPTURES_SCHEMA, captures),
        make_df(spark, ENTRIES_SCHEMA, entries),
    )
    expected = [
        (page_id, *classify_by_replay(url, fetched_at))
        for page_id, url, fetched_at in captures
    ]
    assert (
        collect_sorted(classified_df, "page_id", "rule", "action", "list_name")
        == expected
    )
