"""Stage visits, medians, post credit and merged contacts on rows made up for the tests."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from leadflow.operators import identity, stages

START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def day(n):
    return START + timedelta(days=n)


def log_of(spark, rows):
    return spark.createDataFrame(rows, "change_id long, vid long, changed_at timestamp, stage string")


def test_repeated_and_empty_entries_end_no_visit(spark):
    log = log_of(spark, [
        (1, 7, day(0), "New"), (2, 7, day(1), "New"), (3, 7, day(2), None), (4, 7, day(3), ""), (9, 7, day(4), "Contacted"),
        # Logged late: between the two above by time, and after a change of the same moment.
        (10, 7, day(4), "New"), (11, 8, day(0), "New"), (12, 8, day(10), "Contacted"), (13, 9, day(0), None),
    ])
    got = {(r.from_stage, r.to_stage): (r.visits, r.contacts, r.median_days) for r in stages.stage_transitions(log).collect()}
    assert got == {
        ("New", "Contacted"): (2, 2, 7.0),
        ("Contacted", "New"): (1, 1, 0.0),
        ("New", None): (1, 1, None),
        ("Contacted", None): (1, 1, None),
    }
    assert stages.stage_transitions(log.limit(0)).count() == 0


def test_medians_are_exact(spark):
    rng = random.Random(3)
    groups = {"one": [5], "two": [1, 4000], "same": [7] * 50, "gap": [0, 0, 99, 5000], "wide": [rng.randint(0, 9000) for _ in range(301)]}
    groups["even"] = [rng.choice([3, 250, rng.randint(0, 900)]) for _ in range(400)]
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v long")
    got = {r.k: r.median for r in stages.medians(rows, ["k"], "v", 100).collect()}
    assert got == {k: statistics.median(values) for k, values in groups.items()}


def test_credit_is_shared_by_the_posts_before_qualification(spark):
    log = log_of(spark, [(1, 1, day(5), "Qualified"), (2, 1, day(9), "Qualified"), (3, 2, day(5), "Qualified"), (4, 3, day(5), "New")])
    contacts = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "vid long, link string")
    e = spark.createDataFrame(
        [("a", "p", day(1)), ("a", "p", day(2)), ("a", "q", day(5)), ("a", "r", day(6)), ("b", "q", day(0)), ("b", "p", day(0)),
         ("b", None, day(0)), ("c", "p", day(0)), ("b", "s", None)],
        "profileLink string, postUrl string, engaged_at timestamp",
    )
    got = {r.postUrl: tuple(r)[1:] for r in stages.post_credit(contacts, log, e).collect()}
    # Both posts of contact 2 share a moment, so the lesser is first and last.
    assert got == {"p": (2, 2, 1, pytest.approx(1.0)), "q": (2, 0, 1, pytest.approx(1.0))}


def test_merged_contacts_keep_what_only_a_duplicate_holds(spark):
    people = {10: "a", 9: "a", 11: "a", 20: "b", 30: "c"}
    nodes = [(f"vid:{vid}", f"link:{name}") for vid, name in people.items()] + [("link:a", "link:a")]
    merges = identity.merged_into(spark.createDataFrame(nodes, "node string, cluster string"))
    assert {r.vid: r.survivor for r in merges.collect()} == {9: 9, 10: 9, 11: 9, 20: 20, 30: 30}
    rows = [
        (9, "email", ""), (9, "city", " "), (9, "hs_object_id", "9"), (10, "email", None), (10, "Email", "x"), (11, "email", "y"),
        (10, "city", "z"), (20, "email", "w"), (30, "email", None),
    ]
    merged = identity.merge_properties(spark.createDataFrame(rows, "vid long, property string, value string"), merges)
    got = defaultdict(dict)
    for r in merged.collect():
        got[r.vid][r.property] = (r.value, r.source_vid)
    assert got == {9: {"email": ("y", 11), "city": (" ", 9), "Email": ("x", 10)}, 20: {"email": ("w", 20)}}
