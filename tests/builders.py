"""Small made-up inputs the tests build. All names and links are invented."""

from __future__ import annotations

import datetime as dt

from leadflow.schemas import CONTACTS, CRM_PAGES, ENGAGEMENTS, POST_LINKS, POSTS, COMPANIES

T0 = dt.datetime(2026, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def engagement_rows(rows, export_id=1, exported_at=T0):
    """Rows given as dicts (missing keys are null), numbered from 1 in order."""
    out = []
    for i, r in enumerate(rows, start=1):
        rec = {f.name: None for f in ENGAGEMENTS.fields}
        rec.update(export_id=export_id, row_no=i, exported_at=exported_at, sourceUserId=7)
        rec.update(r)
        out.append(tuple(rec[f.name] for f in ENGAGEMENTS.fields))
    return out


def engagements_df(spark, rows):
    return spark.createDataFrame(rows, ENGAGEMENTS)


def post_links_df(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], POST_LINKS)


def contacts_df(spark, rows):
    return spark.createDataFrame(rows, CONTACTS)


def companies_df(spark, rows):
    return spark.createDataFrame(rows, COMPANIES)


def posts_df(spark, rows):
    return spark.createDataFrame(rows, POSTS)


def crm_pages_df(spark, pages):
    """pages: (list_id, page, has_more, vid_offset, [(vid, {prop: value})] or None)."""
    rows = []
    for list_id, page, has_more, offset, contacts in pages:
        if contacts is not None:
            contacts = [
                (vid, None if props is None else {k: (v,) for k, v in props.items()}) for vid, props in contacts
            ]
        rows.append((list_id, page, has_more, offset, contacts))
    return spark.createDataFrame(rows, CRM_PAGES)


# The golden case: ten export lines exercising ordering, lookup fan-out,
# company rows, slug collisions and null keys.
GOLDEN_LINES = [
    dict(name="Ada Example", profileLink="p/ada", postUrl="u1"),
    dict(name="Ada Example", profileLink="p/ada", postUrl="u2"),
    dict(name="Solo", profileLink="p/solo", postUrl="u9"),
    dict(name="Acme, Inc.", profileLink="c/acme", postUrl="u1", companyName=" Acme, Inc. ",
         companyUrl="c/acme", followersCount="1,059 followers"),
    dict(name="Acme, Inc.", profileLink="c/acme?x", postUrl="u1", companyName="Acme, Inc.",
         companyUrl="c/acme", followersCount="1,060 followers"),
    dict(name="Beta Co", profileLink="c/beta", postUrl="u1", companyName="Beta Co", companyUrl="c/beta"),
    dict(name="ACME Inc", profileLink="c/acme2", postUrl="u1", companyName="ACME Inc",
         companyUrl="c/acme2", followersCount="3 followers"),
    dict(name="Bo van Dyk, CPA", profileLink="p/bo", postUrl="u2"),
    dict(postUrl="u1"),
    dict(name="No Link", postUrl="u1"),
]

GOLDEN_LINKS = [("link", "post", "id"), ("u1", "Launch", "1"), ("u2", "Summit", "2"), ("u2", "Summit copy", "22")]
