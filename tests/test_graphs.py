"""Audience overlap and identity clusters against brute force on built rows."""

from __future__ import annotations

import itertools

from leadflow.operators import overlap
from leadflow.operators.identity import identity_clusters
from tests.builders import crm_pages_df, engagement_rows, engagements_df


def test_overlap_matches_pairs(spark):
    # Made-up audience: many posts, a person on
    # every post, repeated lines and null keys.
    lines = []
    for p in range(70):
        for person in range(p % 5 + 1):
            lines.append(dict(profileLink=f"p{person}", postUrl=f"post{p:02d}"))
    lines += [dict(profileLink="all", postUrl=f"post{p:02d}") for p in range(70)]
    lines += [dict(profileLink="p1", postUrl="post03"), dict(profileLink=None, postUrl="post01"),
              dict(profileLink="x", postUrl=None)]
    e = engagements_df(spark, engagement_rows(lines))
    got = {(r.post_a, r.post_b): (r.shared, round(r.jaccard, 9))
           for r in overlap.post_overlap(overlap.audience(e)).collect()}
    aud = {}
    for ln in lines:
        if ln.get("profileLink") and ln.get("postUrl"):
            aud.setdefault(ln["postUrl"], set()).add(ln["profileLink"])
    expected = {}
    for a, b in itertools.combinations(sorted(aud), 2):
        shared = len(aud[a] & aud[b])
        if shared:
            expected[(a, b)] = (shared, round(shared / len(aud[a] | aud[b]), 9))
    assert got == expected


def test_identity_clusters(spark):
    # Made-up CRM contacts: 1 and 2 share an email (case and spaces differ),
    # 2 links to p/b, 3 links to p/c which nobody engaged with, 4 is alone.
    pages = crm_pages_df(
        spark,
        [(1, 0, False, 4, [
            (1, {"email": "Ann@x.example "}),
            (2, {"email": "ann@x.example", "hs_linkedin_url": " p/b"}),
            (3, {"hs_linkedin_url": "p/c", "email": "noat"}),
            (4, {"email": "noat"}),
        ])],
    )
    from leadflow.operators.crm import snapshot_contacts

    e = engagements_df(spark, engagement_rows([dict(profileLink="p/b", postUrl="u"), dict(profileLink="p/z", postUrl="u")]))
    got = {r.node: (r.cluster, r.size) for r in identity_clusters(snapshot_contacts(pages), e).collect()}
    assert got == {
        "vid:1": ("link:p/b", 3),
        "vid:2": ("link:p/b", 3),
        "link:p/b": ("link:p/b", 3),
        "vid:3": ("link:p/c", 2),
        "link:p/c": ("link:p/c", 2),
        "vid:4": ("vid:4", 1),
        "link:p/z": ("link:p/z", 1),
    }
