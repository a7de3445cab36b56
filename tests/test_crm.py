"""List validation, page handling and CRM views on built pages."""

from __future__ import annotations

from leadflow.operators import crm
from tests.builders import crm_pages_df


def pages(spark):
    # Made-up CRM list reads: list 1 complete (page 0 landed twice), list 2
    # misses page 1, list 3 has an unreadable page, list 4 stops while
    # has_more is still true, list 5 has two different copies of a page.
    a = [(1, {"email": "a@x.example", "hs_linkedin_url": " p/a "}), (2, None)]
    b = [(3, {"email": "b@X.example"}), (1, {"email": "a@x.example"})]
    return crm_pages_df(
        spark,
        [
            (1, 0, True, 2, a),
            (1, 0, True, 2, a),
            (1, 1, False, 3, b),
            (2, 0, True, 9, [(9, {})]),
            (2, 2, False, 9, [(10, {})]),
            (3, 0, True, 11, [(11, {})]),
            (3, 1, False, None, None),
            (4, 0, True, 12, [(12, {})]),
            (5, 0, False, 13, [(13, {})]),
            (5, 0, False, 13, [(14, {})]),
        ],
    )


def test_validation_reasons(spark):
    got = {r.list_id: (r.complete, r.reason, r.pages, r.last_page, r.contacts) for r in crm.validate_lists(pages(spark)).collect()}
    assert got == {
        1: (True, None, 2, 1, 3),
        2: (False, "missing_page", 2, 2, 2),
        3: (False, "unreadable_page", 2, 1, 1),
        4: (False, "ends_with_has_more", 1, 0, 1),
        5: (False, "conflicting_copies", 1, 0, 2),
    }


def test_missing_has_more_and_partly_readable_pages(spark):
    # Made-up list reads: 1 ends on a page without has_more, 2 has copies of a
    # page with has_more missing and false, 3 has a page with one null copy.
    one, two = [(1, {})], [(2, {})]
    rows = [
        (1, 0, True, 1, one), (1, 1, None, 2, two), (2, 0, None, 1, one), (2, 0, False, 1, one),
        (3, 0, True, 1, one), (3, 1, False, 2, two), (3, 1, False, 2, None),
    ]
    got = {r.list_id: (r.reason, r.contacts) for r in crm.validate_lists(crm_pages_df(spark, rows)).collect()}
    assert got == {1: (None, 2), 2: (None, 1), 3: ("unreadable_page", 1)}


def test_snapshot_first_occurrence(spark):
    snap = crm.snapshot_contacts(pages(spark))
    got = {r.vid: (r.list_id, r.page, r.position) for r in snap.collect()}
    assert got == {1: (1, 0, 0), 2: (1, 0, 1), 3: (1, 1, 0)}


def test_contacts_from_pages_counts_each_page_once(spark):
    rows = crm.contacts_from_pages(pages(spark)).where("list_id = 1").collect()
    assert sorted((r.page, r.position, r.vid) for r in rows) == [(0, 0, 1), (0, 1, 2), (1, 0, 3), (1, 1, 1)]


def test_flatten_wide_and_long(spark):
    snap = crm.snapshot_contacts(pages(spark))
    wide = crm.flatten_all(snap)
    assert wide.columns == ["vid", "email", "hs_linkedin_url"]
    long = {(r.vid, r.property): r.value for r in crm.property_long(snap).collect()}
    assert long == {(1, "email"): "a@x.example", (1, "hs_linkedin_url"): " p/a ", (3, "email"): "b@X.example"}


def test_email_quality_classes(spark):
    # Made-up email values, one per defect class.
    values = [None, "", "plain", "a@b@c", " a@b.example", "a@B.example", "a@b.example"]
    contacts = [(i, None if v is None else {"email": v}) for i, v in enumerate(values)]
    snap = crm.snapshot_contacts(crm_pages_df(spark, [(1, 0, False, 0, contacts)]))
    got = {r.email_class: r.contacts for r in crm.email_quality(snap).collect()}
    assert got == {"missing": 1, "empty": 1, "no_at": 1, "several_at": 1, "outer_space": 1,
                   "upper_case_domain": 1, "ok": 1}
