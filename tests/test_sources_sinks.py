"""JSON page reader and the organization lookup stage."""

from __future__ import annotations

import json

from leadflow.operators import crm
from leadflow.sinks.lookup import fetch_org_responses


def test_read_crm_pages_json(spark, scratch):
    from leadflow.sources.crm_pages import read_crm_pages_json

    # Made-up landed responses of one list read; the second lacks contacts.
    pages = [
        {"page": 0, "has-more": True, "vid-offset": 2,
         "contacts": [{"vid": 1, "properties": {"email": {"value": "a@x.example"}}}, {"vid": 2}]},
        {"page": 1, "has-more": False, "vid-offset": 2},
    ]
    with open(f"{scratch}/pages.jsonl", "w", encoding="utf-8") as fh:
        fh.write("\n".join(json.dumps(p) for p in pages))
    df = read_crm_pages_json(spark, f"{scratch}/pages.jsonl", list_id=9)
    rows = sorted(df.collect(), key=lambda r: r.page)
    assert [(r.list_id, r.page, r.has_more, r.vid_offset) for r in rows] == [(9, 0, True, 2), (9, 1, False, 2)]
    assert rows[1].contacts is None
    assert rows[0].contacts[0].properties["email"].value == "a@x.example"
    assert rows[0].contacts[1].properties is None
    validation = crm.validate_lists(df).first()
    assert validation.reason == "unreadable_page"


def fake_fetch(domain):
    if domain == "down.example":
        raise TimeoutError("no answer")
    if domain == "busy.example":
        return 429, "Too Many Requests"
    return 200, json.dumps({"organization": {"name": domain.split(".")[0]}})


def test_fetch_once_per_domain(spark):
    queue = spark.createDataFrame(
        [("a.example", 3), ("a.example", 1), ("busy.example", 2), ("down.example", 1), (None, 4)],
        "domain string, contacts bigint",
    )
    got = {r.domain: r for r in fetch_org_responses(queue, fake_fetch, concurrency=2).collect()}
    assert set(got) == {"a.example", "busy.example", "down.example"}
    assert got["a.example"].status == 200 and "organization" in got["a.example"].body
    assert got["busy.example"].status == 429
    assert got["down.example"].status is None and "no answer" in got["down.example"].body
