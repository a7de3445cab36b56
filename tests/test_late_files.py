"""Exports that land in several files, in part again, or in the wrong order."""

from __future__ import annotations

import pytest

from leadflow.sources.engagements import read_post_links
from leadflow.sources.warehouse import Warehouse
from leadflow.streaming import facts, ingest, reactions
from tests.builders import engagement_rows, engagements_df
from tests.conftest import data_dir


def lines(spark, export_id, people):
    # Made-up reactions to one post.
    rows = engagement_rows([dict(profileLink=f"p/{p}", postUrl="post", export_id=export_id) for p in people])
    return engagements_df(spark, rows)


def land(df, scratch, name):
    df.coalesce(1).write.parquet(f"{scratch}/landing/{name}")


@pytest.mark.parametrize("stop_between", [False, True])
def test_export_in_two_files(spark, scratch, stop_between):
    table = reactions.reactions_table(spark, f"{scratch}/table")
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    links = read_post_links(spark, data_dir("sf0.001"))

    def run():
        reactions.start_reactions_stream(spark, f"{scratch}/landing/*", table, f"{scratch}/ck1")
        ingest.start_ingest_stream(spark, f"{scratch}/landing/*", links, warehouse, f"{scratch}/ck2")

    land(lines(spark, 2, "bcd"), scratch, "second-export")
    if not stop_between:
        land(lines(spark, 1, "ab"), scratch, "first-export")
    run()
    land(lines(spark, 2, "be"), scratch, "more-of-second")
    run()
    got = {(r.profileLink, r.export_id) for r in table.read("reactions").collect()}
    want = {("p/b", 2), ("p/c", 2), ("p/d", 2), ("p/e", 2)}
    if not stop_between:
        want = {("p/a", 1), ("p/b", 1), ("p/c", 2), ("p/d", 2), ("p/e", 2)}
    assert got == want
    assert {r.profileLink for r in warehouse.read("contacts").collect()} == {link for link, _ in want}


def test_facts_do_not_depend_on_arrival(spark, scratch):
    table = facts.facts_table(spark, f"{scratch}/table")
    for name, export_id, people in [("late", 2, "ab"), ("early", 1, "a"), ("again", 2, "bc")]:
        land(lines(spark, export_id, people), scratch, name)
        facts.start_facts_stream(spark, f"{scratch}/landing/*", table, f"{scratch}/ck")
    got = {(r.profileLink, r.first_export_id, r.last_export_id, r.exports) for r in facts.stored_facts(table).collect()}
    assert got == {("p/a", 1, 2, 2), ("p/b", 2, 2, 1), ("p/c", 2, 2, 1)}


def test_a_merge_stores_one_fact_per_person_and_post(spark, scratch):
    table = facts.facts_table(spark, f"{scratch}/table")
    facts.merge_exports(table, lines(spark, 1, "aab").unionByName(lines(spark, 2, "ab")))
    assert sorted((r.profileLink, sorted(r.export_ids)) for r in table.read("facts").collect()) == [("p/a", [1, 2]), ("p/b", [1, 2])]
