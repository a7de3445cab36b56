"""Plan shape: JVM-only operators, no cartesian products, no global windows."""

from __future__ import annotations

import re

import pytest

from leadflow.plans import crm, delivery, engagement, enrich, ingest, leads
from tests.conftest import data_dir

READ_ONLY = [
    ingest.read_engagements, ingest.engagement_post_join, ingest.build_companies, ingest.build_contacts,
    ingest.build_contacts_strict, ingest.build_posts, ingest.new_contacts, ingest.new_companies,
    ingest.new_posts, ingest.company_slug_collisions, ingest.stored_key_duplicates,
    ingest.company_followers_parsed, leads.warehouse_leads, leads.lead_sync_records, leads.lead_sync_counts,
    leads.new_leads_per_post, leads.crm_match_normalized, leads.lead_funnel, crm.crm_contacts_from_pages,
    crm.crm_contacts_flat, crm.crm_property_long, crm.crm_duplicate_profiles, crm.crm_email_quality,
    crm.crm_stage_by_post, enrich.org_response_parse, enrich.latest_org_per_domain, enrich.enriched_contacts,
    enrich.enrich_updates, enrich.email_domains, enrich.funding_stage_summary, enrich.crm_patch_changes,
    engagement.reaction_mix_per_post, engagement.post_engagement_summary,
    engagement.approx_distinct_engagers_per_post, engagement.repeat_engagers, engagement.engager_post_history,
    engagement.company_engagement_rollup, engagement.degree_mix_per_post, engagement.new_engagers_per_export,
    engagement.export_quality_report, engagement.late_engagements, engagement.reaction_changes,
    engagement.post_engagement_growth, engagement.profile_link_variants, engagement.post_lookup_gaps,
    delivery.delivery_outcomes_daily, delivery.double_created_contacts,
]
# Top-n reports rank at most n rows in one window.
TOP_N = {"enrichment_batch_first_n", "top_posts_by_engagers"}

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def global_windows(df) -> list[str]:
    """Window specs in the optimized plan whose first item is an ordering, not a partition key."""
    text = df._jdf.queryExecution().optimizedPlan().toString()
    found = []
    for first in re.findall(r"windowspecdefinition\(([^,)]*)", text):
        if " ASC" in first or " DESC" in first or first.startswith("specifiedwindowframe"):
            found.append(first)
    return found


def test_global_window_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert global_windows(df)


@pytest.mark.parametrize("plan", READ_ONLY, ids=[f.__name__ for f in READ_ONLY])
def test_plan_shape(spark, plan):
    df = plan(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert not any(n in text for n in PYTHON_NODES), "Python evaluation in plan"
    assert not any(n in text for n in PAIR_NODES), "pairwise join in plan"
    assert not global_windows(df), "unpartitioned window in plan"


def test_scan_reads_only_needed_columns(spark):
    df = engagement.company_engagement_rollup(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert set(c.split(":")[0] for c in schema.split(",")) == {"postUrl", "companyName", "companyUrl"}


def test_top_n_windows_are_bounded(spark):
    for plan in (enrich.enrichment_batch_first_n, engagement.top_posts_by_engagers):
        text = plan_text(plan(spark, data_dir("sf0.001")))
        assert "TakeOrderedAndProject" in text or "Limit" in text
    assert TOP_N


def test_distinct_counts_shuffle_on_the_pair(spark):
    df = engagement.post_engagement_summary(spark, data_dir("sf0.001"))
    text = plan_text(df)
    pair_exchange = [
        line for line in text.splitlines()
        if "Exchange hashpartitioning(" in line and "postUrl" in line and "profileLink" in line
    ]
    assert pair_exchange, "expected a shuffle keyed by (postUrl, profileLink) before the per-post count"
