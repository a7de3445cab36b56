"""Lists read by their cursor from a made-up page service."""

from __future__ import annotations

import json

from leadflow.operators import crm
from leadflow.plans.crm import read_crm_lists
from leadflow.sources import crm_lists


def service(list_id: int, cursor: int | None) -> str:
    """List 1 has two pages, 2 fails on its second, 3 at once, 4 turns in a circle, 5 is empty."""
    if list_id == 3 or (list_id == 2 and cursor):
        raise TimeoutError("no answer")
    if list_id == 5:
        return json.dumps({"contacts": []})
    vid = list_id * 10 + (cursor or 0)
    contacts = [{"vid": vid, "properties": {"email": {"value": f"{vid}@x.example"}}}, {"vid": 7}]
    last = list_id == 1 and cursor == 1
    return json.dumps({"contacts": contacts, "has-more": not last, "vid-offset": 1})


def test_broken_lists_are_told_and_stop_no_other(spark, scratch):
    got = read_crm_lists(spark, [1, 2, 3, 4, 5, 5], service, f"{scratch}/broken").collect()
    assert sorted((r.list_id, r.position, r.vid, r.email, r.complete) for r in got) == [
        (1, 0, 10, "10@x.example", True), (1, 1, 7, None, True), (1, 2, 11, "11@x.example", True), (1, 3, 7, None, True),
        (2, 0, 20, "20@x.example", False), (2, 1, 7, None, False),
        (4, 0, 40, "40@x.example", False), (4, 1, 7, None, False),
    ]
    broken = {(r.list_id, r.page): r.error for r in spark.read.parquet(f"{scratch}/broken").collect()}
    assert {key: error.split(":")[0] for key, error in broken.items()} == {
        (2, 1): "TimeoutError", (3, 0): "TimeoutError", (4, 1): "ValueError"
    }


def test_pages_pass_through_list_validation(spark):
    pages = crm_lists.read_crm_lists(spark, [1, 2, 3, 5], service)
    got = {r.list_id: r.reason for r in crm.validate_lists(pages).collect()}
    assert got == {1: None, 2: "unreadable_page", 3: "unreadable_page", 5: None}
    assert read_crm_lists(spark, [], service).count() == 0
