"""Tests for URL blocklists and allowlists. All URLs and lists are synthetic."""

from datetime import UTC, datetime, timedelta
from random import Random

import pytest

from quarterbook.llm.url_lists import (
    ACTIONS,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support.compare import assert_same_rows


def day_to_timestamp(day):
    return (
        None if day is None else datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=day)
    )


def make_entries_df(spark, entries):
    rows = [
        (*fields, day_to_timestamp(listed), day_to_timestamp(expires))
        for *fields, listed, expires in entries
    ]
    schema = "list_name string, target string, action string, listed_at timestamp, expires_at timestamp"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def run_capture_checks(spark, captures, entries):
    rows = [(url, day_to_timestamp(day), day) for url, day in captures]
    captures_df = with_conflicting_columns(
        spark.createDataFrame(rows, "url string, fetched_at timestamp, day int")
    )
    return flag_blocked_captures(captures_df, make_entries_df(spark, entries))


def test_entry_is_valid_until_superseded_or_expired(spark):
    history = [
        ("block", 1, None),
        ("block", 1, None),
        ("remove", 3, None),
        ("block", 5, 6),
        ("allow", 8, 20),
    ]
    history += [
        ("block", 9, None),
        ("remove", 9, None),
        ("unknown", 10, None),
        ("remove", None, None),
    ]
    entries = [("list", "HTTP://Bad.Example/", *entry) for entry in history] + [
        ("list", None, "block", 1, None)
    ]
    intervals = (
        build_validity_intervals(make_entries_df(spark, entries))
        .orderBy("valid_from")
        .toArrow()
        .to_pylist()
    )
    assert [
        (row["target"], row["action"], row["valid_from"], row["valid_to"])
        for row in intervals
    ] == [
        ("bad.example", action, day_to_timestamp(start), day_to_timestamp(end))
        for action, start, end in [
            ("block", 1, 3),
            ("block", 5, 6),
            ("allow", 8, 9),
            ("block", 9, None),
        ]
    ]


def test_target_matches_on_host_path_and_validity_interval(spark):
    entries = [
        (None, "bad.example", "block", 1, 5),
        ("other", "bad.example/fine", "allow", 1, None),
    ]
    expected_blocked = {
        ("https://user:pw@WWW.Bad.Example.:8080/a?b#c", 1): True,
        ("bad.example/finer", 4): True,
        ("http://" + "x." * 5000 + "bad.example" + "/y" * 5000, 2): True,
        ("http://bad.example", 0): False,
        ("http://bad.example", 5): False,
        ("http://bad.example", None): False,
        ("http://m.bad.example/fine/page", 2): False,
        ("http://notbad.example/", 2): False,
        ("http://bad.example@good.example/bad.example", 2): False,
        ("", 2): False,
        (None, 2): False,
    }
    result_df = run_capture_checks(spark, [*expected_blocked] * 2, entries).select(
        "url", "day", "blocked"
    )
    assert_same_rows(
        result_df,
        [(*capture, blocked) for capture, blocked in expected_blocked.items()] * 2,
    )


def test_skewed_host_with_long_history_matches_brute_force(spark, like_a_cluster):
    rng = Random(1)
    targets = ["hot.example"] * 6 + [
        "a.hot.example",
        "hot.example/x",
        "hot.example/x/y",
        "b.example",
    ]
    entries = [
        (
            rng.choice("pq"),
            rng.choice(targets),
            rng.choice(ACTIONS),
            listed,
            listed + rng.randrange(30),
        )
        for listed in rng.choices(range(100), k=150)
    ]
    captures = [
        (rng.choice([*targets, "a.hot.example/x/z"]), rng.randrange(140))
        for _ in range(600)
    ]

    def find_best_match(url, fetched):
        (host, _, path), latest_entries, candidates = url.partition("/"), {}, []
        for entry in sorted(
            entries, key=lambda entry: (entry[3], ACTIONS.index(entry[2]), entry[4])
        ):
            latest_entries |= {entry[:2]: entry} if entry[3] <= fetched else {}
        for name, target, action, _, expires in latest_entries.values():
            target_host, _, target_path = target.partition("/")
            if (
                action != "remove"
                and fetched < expires
                and host.endswith(target_host)
                and path.startswith(target_path)
            ):
                candidates.append(
                    (
                        -len(target_host),
                        -len(target_path),
                        action == "allow",
                        name,
                        target,
                        action,
                    )
                )
        return min(candidates, default=(None,) * 6)[3:]

    result_df = run_capture_checks(spark, captures, entries).select(
        "url", "day", "entry.list_name", "entry.target", "entry.action"
    )
    assert_same_rows(
        result_df, [(*capture, *find_best_match(*capture)) for capture in captures]
    )


@pytest.mark.parametrize("captures", [[], [("a.example", 1)]])
def test_empty_lists_block_nothing(spark, captures):
    assert_same_rows(
        run_capture_checks(spark, captures, []).select("blocked", "entry"),
        [(False, None)] * len(captures),
    )
