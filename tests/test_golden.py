"""The hand-worked golden case through the entity builders, loads and lead sync."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leadflow.operators import entities as ent
from leadflow.operators import leads as ld
from leadflow.plans.ingest import ingest
from leadflow.sources.warehouse import Warehouse
from tests.builders import GOLDEN_LINES, GOLDEN_LINKS, engagement_rows, engagements_df, post_links_df


@pytest.fixture()
def golden(spark):
    e = engagements_df(spark, engagement_rows(GOLDEN_LINES))
    links = post_links_df(spark, GOLDEN_LINKS)
    return e, links, ent.join_post_lookup(e, links)


def rows_of(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_lookup_join_fans_out(golden):
    _, _, joined = golden
    assert joined.count() == 12
    counts = {r.row_no: r.n for r in joined.groupBy("row_no").agg(F.count("*").alias("n")).collect()}
    assert counts[2] == 2 and counts[8] == 2
    assert joined.where("row_no = 3").first().sheet_row is None


def test_companies(golden):
    _, _, joined = golden
    got = rows_of(ent.build_companies(joined), "companyId", "companyUrl", "followersCount")
    assert got == [("acmeinc", "c/acme", "1,059 followers"), ("acmeinc", "c/acme2", "3 followers")]


def test_contacts(golden):
    _, _, joined = golden
    contacts = ent.build_contacts(joined)
    names = {r.profileLink: r for r in contacts.collect()}
    assert set(names) == {"p/ada", "p/solo", "c/acme?x", "c/beta", "p/bo", None}
    assert names["p/solo"].postId is None
    assert names["p/bo"].postId == "2"
    assert names["p/ada"].postId == "1"
    assert all(r.companyId is None for r in names.values())
    strict = {r.profileLink for r in ent.build_contacts(joined, strict_people=True).collect()}
    assert strict == {"p/ada", "p/solo", "p/bo", None}


def test_posts(golden):
    _, _, joined = golden
    got = rows_of(ent.build_posts(joined), "postUrl", "postId", "postName")
    assert got == sorted([("u1", "1", "Launch"), ("u2", "2", "Summit"), ("u9", None, None)], key=repr)


def test_new_rows_against_stored(spark, golden):
    _, _, joined = golden
    stored_contacts = spark.createDataFrame([("p/ada",)], "profileLink string")
    stored_companies = spark.createDataFrame([("acmeinc",)], "companyId string")
    stored_posts = spark.createDataFrame([("u1",)], "postUrl string")
    contacts = {r.profileLink for r in ent.new_contacts(ent.build_contacts(joined), stored_contacts).collect()}
    assert contacts == {"p/solo", "c/acme?x", "c/beta", "p/bo", None}
    assert ent.new_companies(ent.build_companies(joined), stored_companies).count() == 0
    posts = {r.postUrl for r in ent.new_posts(ent.build_posts(joined), stored_posts).collect()}
    assert posts == {"u2", "u9"}


def test_second_ingest_adds_only_null_keys(spark, golden, scratch):
    e, links, _ = golden
    wh = Warehouse(spark, scratch)
    first = dict(ingest(spark, e, links, wh, "b1").collect())
    assert first == {"contacts": 6, "companies": 2, "posts": 3}
    second = dict(ingest(spark, e, links, wh, "b2").collect())
    assert second == {"contacts": 1, "companies": 0, "posts": 0}
    assert wh.load_rows("contacts", "b2").first().profileLink is None
    third = dict(ingest(spark, e, links, wh, "b3", null_safe=True).collect())
    assert third == {"contacts": 0, "companies": 0, "posts": 0}


def test_rerun_of_a_load_is_idempotent(spark, golden, scratch):
    e, links, _ = golden
    wh = Warehouse(spark, scratch)
    ingest(spark, e, links, wh, "b1")
    again = dict(ingest(spark, e, links, wh, "b1").collect())
    assert again == {"contacts": 6, "companies": 2, "posts": 3}
    assert wh.read("contacts").count() == 6


def test_new_leads_against_crm(spark, golden):
    _, _, joined = golden
    contacts = ent.build_contacts(joined)
    posts = ent.build_posts(joined)
    leads = ld.warehouse_leads(contacts, posts)
    crm = spark.createDataFrame(
        [(1, {"hs_linkedin_url": (" p/ada ",)}), (2, {"hs_linkedin_url": ("P/SOLO",)}), (3, {"email": ("x@y",)})],
        "vid bigint, properties map<string, struct<value: string>>",
    )
    new = {r.profileLink for r in ld.leads_not_in_crm(leads, ld.crm_profile_keys(crm)).collect()}
    assert new == {"p/solo", "c/acme?x", "c/beta", "p/bo", None}
    payload = {r.hs_linkedin_url: r for r in ld.create_payload(leads).collect()}
    assert payload["p/bo"].firstname == "Bo" and payload["p/bo"].lastname == "van Dyk, CPA"
    assert payload[None].firstname == "" and payload[None].lastname == ""
    assert payload["p/ada"].phantombuster_source_user_id == "7"
    assert payload["p/ada"].company_id is None


def test_outbox_payloads_round_trip(spark):
    import json

    from leadflow.plans import enrich, leads
    from tests.conftest import data_dir

    d = data_dir("sf0.01")
    records = {r.hs_linkedin_url: r.asDict() for r in leads.lead_sync_records(spark, d).collect()}
    outbox = leads.lead_sync_outbox(spark, d).collect()
    assert len(outbox) == len(records)
    for row in outbox:
        assert json.loads(row.payload) == {"properties": records[row.record_key]}
    updates = {str(r.vid): r.asDict() for r in enrich.enrich_updates(spark, d).collect()}
    for row in enrich.enrich_update_outbox(spark, d).collect():
        sent = {k: v for k, v in updates[row.record_key].items() if k != "vid" and v is not None}
        assert json.loads(row.payload) == {"properties": sent}


def test_create_payload_null_text(spark, golden):
    _, _, joined = golden
    rows = ld.create_payload(ent.build_contacts(joined).withColumn("postName", F.lit(None).cast("string")),
                             null_text="None").collect()
    assert {r.company_id for r in rows} == {"None"}
    assert {r.phantombuster_source_user_id for r in rows} == {"7"}


def test_lead_priority_keeps_every_lead(spark):
    from leadflow.plans import leads
    from tests.conftest import data_dir

    d = data_dir("sf0.01")
    records = leads.lead_sync_records(spark, d)
    ranked = leads.lead_priority(spark, d)
    assert ranked.count() == records.count()
    assert ranked.select("hs_linkedin_url").distinct().count() == records.select("hs_linkedin_url").distinct().count()
    from leadflow.sources.engagements import read_engagements

    engaged = {r.profileLink for r in read_engagements(spark, d).select("profileLink").distinct().collect()}
    for r in ranked.collect():
        if r.hs_linkedin_url is not None and r.hs_linkedin_url in engaged:
            assert r.score is not None and 0.0 <= r.score <= 1.0
        else:
            assert r.score is None
