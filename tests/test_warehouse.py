"""Warehouse rewrites: compaction and upserts replace a table in place."""

from __future__ import annotations

from leadflow.plans.ingest import backfill_posts, compact_contacts, refresh_followers
from leadflow.schemas import POSTS
from leadflow.sources.warehouse import Warehouse
from tests.builders import companies_df, contacts_df, post_links_df, posts_df


def contact(link, post_id, name="N"):
    return (1, name, "occ", link, "1st", None, post_id, "Like", "LinkedIn", None)


def test_compaction_keeps_whole_stored_rows(spark, scratch):
    rows = [contact("p/a", "1"), contact("p/a", "1"), contact("p/a", "2", "Other"), contact(None, "3"),
            contact(None, "4"), contact("p/b", None)]
    wh = Warehouse(spark, scratch)
    wh.seed("contacts", contacts_df(spark, rows))
    wh.replace("contacts", compact_contacts(wh.read("contacts")))
    got = [tuple(r) for r in wh.read("contacts").collect()]
    assert sorted(r[3] for r in got) == ["p/a", "p/b"]
    assert all(r in rows for r in got)


def test_refresh_followers(spark, scratch):
    stored = companies_df(spark, [("x", "X", "c/x", "1 follower"), ("x", "X", "c/x", "1 follower"),
                                  ("y", "Y", "c/y", "2 followers")])
    latest = companies_df(spark, [("x", "X", "c/x", "10 followers"), ("z", "Z", "c/z", "3 followers")])
    got = sorted(tuple(r) for r in refresh_followers(stored, latest).collect())
    assert got == [("x", "X", "c/x", "10 followers"), ("x", "X", "c/x", "10 followers"),
                   ("y", "Y", "c/y", "2 followers"), ("z", "Z", "c/z", "3 followers")]


def test_backfill_posts(spark):
    stored = posts_df(spark, [("u1", "LinkedIn", None, ""), ("u2", "LinkedIn", "2", None), ("u3", "LinkedIn", "", "Old"),
                              ("u1", "LinkedIn", None, "")])
    links = post_links_df(spark, [("u1", "Launch", "1"), ("u2", "Summit", "22"), ("u1", "Later", "9")])
    got = sorted(tuple(r) for r in backfill_posts(stored, links).collect())
    assert got == [("u1", "LinkedIn", "1", "Launch"), ("u1", "LinkedIn", "1", "Launch"),
                   ("u2", "LinkedIn", "2", "Summit"), ("u3", "LinkedIn", "", "Old")]


def test_replace_writes_a_new_version_and_skips_unfinished_ones(spark, scratch):
    import os

    wh = Warehouse(spark, scratch)
    wh.seed("posts", posts_df(spark, [("u1", "LinkedIn", "1", "A")]))
    wh.replace("posts", posts_df(spark, [("u2", "LinkedIn", "2", "B")]))
    assert wh.current_version("posts") == 1
    assert [r.postUrl for r in wh.read("posts").collect()] == ["u2"]
    # A rewrite that died before committing leaves a folder without _SUCCESS.
    os.makedirs(f"{scratch}/posts/version=2/load=x", exist_ok=True)
    assert wh.current_version("posts") == 1
    assert [r.postUrl for r in wh.read("posts").collect()] == ["u2"]
    wh.replace("posts", posts_df(spark, [("u3", "LinkedIn", "3", "C")]))
    assert wh.current_version("posts") == 3
    wh.append("posts", posts_df(spark, [("u4", "LinkedIn", "4", "D")]), "b1")
    assert sorted(r.postUrl for r in wh.read("posts").collect()) == ["u3", "u4"]
    assert os.path.isdir(f"{scratch}/posts/version=0")


def test_small_loads_are_one_file_each(spark, scratch):
    wh = Warehouse(spark, scratch, {"posts": POSTS})
    rows = spark.range(400).selectExpr("string(id) postUrl", "'x' platform", "'1' postId", "'n' postName", "concat('x', id % 5) load")
    wh.append_loads("posts", rows.repartition(8), [f"x{i}" for i in range(5)])
    assert len(wh.read("posts").inputFiles()) == 5
    assert wh.read("posts").count() == 400
