"""The lead sync job and the reports around it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.text import email_domain, normalize_profile_link
from leadflow.operators import crm
from leadflow.operators import leads as ld
from leadflow.operators.relational import stack
from leadflow.session import new_work_dir, stored
from leadflow.sources.tables import read_table


def warehouse_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored contacts with their post's name, one row per profile link."""
    return ld.warehouse_leads(read_table(spark, data_dir, "wh_contacts"), read_table(spark, data_dir, "wh_posts"))


def crm_pages_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts on the pages of complete lists (a contact on two lists twice)."""
    return crm.list_entries(crm.complete_pages(read_table(spark, data_dir, "crm_pages")))


def new_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse leads whose profile link no CRM contact holds."""
    keys = ld.crm_profile_keys(crm_pages_snapshot(spark, data_dir))
    return ld.leads_not_in_crm(warehouse_leads(spark, data_dir), keys)


def lead_sync_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """New leads shaped as the twelve CRM create properties."""
    return ld.create_payload(new_leads(spark, data_dir))


def lead_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole lead sync: write the create outbox and return the records.

    Lists whose read is incomplete are left out of the CRM side. The outbox
    holds the create properties plus (record_key, payload) with payload
    {"properties": {...}}, nulls kept. It is computed once and written; the
    run's counts and the returned records are read from the written outbox.
    """
    from leadflow.schemas import CREATE_PROPERTIES

    records = lead_sync_records(spark, data_dir)
    rows = records.select(
        *CREATE_PROPERTIES,
        F.col("hs_linkedin_url").alias("record_key"),
        ld.create_payload_json().alias("payload"),
    )
    out = new_work_dir(spark, "lead-sync")
    rows.write.parquet(f"{out}/outbox")
    outbox = spark.read.parquet(f"{out}/outbox")
    lead_sync_counts_of(spark, data_dir, outbox.count()).write.parquet(f"{out}/counts")
    return outbox.select(*CREATE_PROPERTIES)


def recreated_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads that the sync would create again although a delivery shows that the CRM has them.

    The create records of all other leads are written to a fresh folder.
    """
    records = stored(lead_sync_records(spark, data_dir), "lead-records")
    confirmed = (
        read_table(spark, data_dir, "delivery_log")
        .where("kind = 'create' AND status IN (201, 409)")
        .groupBy(F.col("record_key").alias("hs_linkedin_url"))
        .agg(F.count_if(F.col("status") == 201).alias("creates"), F.max("attempted_at").alias("last_confirmed_at"))
    )
    confirmed = stored(confirmed, "confirmed-creates")
    records.join(confirmed, "hs_linkedin_url", "left_anti").write.parquet(new_work_dir(spark, "unconfirmed-leads"))
    again = records.select("hs_linkedin_url").join(confirmed, "hs_linkedin_url")
    return again.withColumnRenamed("hs_linkedin_url", "profileLink")


def lead_sync_counts_of(spark: SparkSession, data_dir: str, leads_to_push: int | None = None) -> DataFrame:
    crm_contacts = crm_pages_snapshot(spark, data_dir).agg(F.count("*").alias("v"))
    wl = warehouse_leads(spark, data_dir).agg(F.count("*").alias("v"))
    if leads_to_push is None:
        push = lead_sync_records(spark, data_dir).agg(F.count("*").alias("v"))
    else:
        push = spark.range(1).select(F.lit(leads_to_push).cast("bigint").alias("v"))
    return (
        crm_contacts.select(F.lit("crm_contacts").alias("metric"), F.col("v").alias("value"))
        .unionByName(wl.select(F.lit("warehouse_leads").alias("metric"), F.col("v").alias("value")))
        .unionByName(push.select(F.lit("leads_to_push").alias("metric"), F.col("v").alias("value")))
    )


def lead_sync_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sync's counts: CRM contacts read, warehouse leads, leads to push."""
    return lead_sync_counts_of(spark, data_dir)


def new_leads_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads to push counted per (post_id, post_name)."""
    return lead_sync_records(spark, data_dir).groupBy("post_id", "post_name").agg(F.count("*").alias("leads"))


def crm_match_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads to push that the CRM holds under a differently written profile URL."""
    leads = lead_sync_records(spark, data_dir).where(F.col("hs_linkedin_url").isNotNull())
    listed = crm_pages_snapshot(spark, data_dir)
    crm_norm = (
        listed.select("vid", normalize_profile_link(crm.prop("hs_linkedin_url")).alias("_norm"))
        .where(F.col("_norm").isNotNull())
        .groupBy("_norm")
        .agg(F.min("vid").alias("vid"), F.count_distinct("vid").alias("matches"))
    )
    keyed = leads.select(
        F.col("hs_linkedin_url").alias("profileLink"),
        normalize_profile_link("hs_linkedin_url").alias("_lead_norm"),
    )
    return keyed.join(crm_norm, keyed["_lead_norm"] == crm_norm["_norm"], "inner").select(
        "profileLink", "vid", "matches"
    )



def lead_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report of the funnel from export lines to enriched CRM contacts.

    Every stage is built once: rows are marked by whether the next stage takes
    them, and one pass counts both.
    """
    from leadflow.plans import enrich as enrich_plan
    from leadflow.plans import ingest as ingest_plan
    from leadflow.sources.engagements import read_engagements

    def metrics(df: DataFrame, **values: Column) -> DataFrame:
        counted = df.agg(*[value.cast("bigint").alias(name) for name, value in values.items()])
        return counted.select(F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value")) for n in values])))

    def marked(df: DataFrame, key: str, others: DataFrame, other_key: str) -> DataFrame:
        others = others.select(F.col(other_key).alias("_other")).distinct()
        return df.join(others, df[key] == others["_other"], "left")

    used = F.map_filter("properties", lambda name, _: name.isin("email", "hs_linkedin_url")).alias("properties")
    listed = crm_pages_snapshot(spark, data_dir).select("list_id", "page", "position", "vid", used)
    listed = stored(listed, "listed-contacts")
    email = crm.prop("email")
    contacts = crm.first_entries(listed).select("vid", email.alias("email"), email_domain(email).alias("domain"))
    organizations = enrich_plan.latest_org_per_domain(spark, data_dir).where("organization_found")
    built, stored_contacts = ingest_plan.build_contacts(spark, data_dir), read_table(spark, data_dir, "wh_contacts")
    unmatched, matched = F.count_if(F.col("_other").isNull()), F.count_if(F.col("_other").isNotNull())
    return stack(
        [
            metrics(
                read_engagements(spark, data_dir), export_lines=F.count("*"), engagers=F.count_distinct("profileLink")
            ),
            metrics(
                marked(built, "profileLink", stored_contacts, "profileLink"),
                contacts_built=F.count("*"),
                contacts_new=unmatched,
            ),
            metrics(
                marked(warehouse_leads(spark, data_dir), "profileLink", ld.crm_profile_keys(listed), "crm_key"),
                warehouse_leads=F.count("*"),
                leads_to_push=unmatched,
            ),
            metrics(
                marked(contacts, "domain", organizations, "domain"),
                crm_contacts=F.count("vid"),
                crm_with_email=F.count("email"),
                crm_with_organization=matched,
            ),
        ]
    )


def lead_stage_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every engaged person's chance of becoming a qualified lead.

    Trained on people the CRM holds with a known sales stage; returns
    (profileLink, label, score) with label null for people not in the CRM.
    """
    from leadflow.operators import propensity
    from leadflow.sources.engagements import read_engagements

    from leadflow.session import checkpoint_root

    checkpoint_root(spark)
    features = propensity.engagement_features(read_engagements(spark, data_dir)).checkpoint()
    labels = propensity.stage_labels(crm.snapshot_contacts(read_table(spark, data_dir, "crm_pages")))
    scores, _model = propensity.train_and_score(features, labels)
    return scores


def lead_sync_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """The create outbox: (record_key, payload) per new lead, null values kept in the JSON."""
    return ld.create_records_json(lead_sync_records(spark, data_dir))


def lead_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leads to push with their stage-propensity score, likeliest first to contact.

    Every lead of the sync keeps its row. Leads are scored from how they
    engaged, so a lead whose profile link is null or appears in no export
    line gets a null score.
    """
    records = lead_sync_records(spark, data_dir)
    scores = lead_stage_propensity(spark, data_dir).select(F.col("profileLink").alias("_scored"), "score")
    return records.join(scores, records["hs_linkedin_url"] == scores["_scored"], "left").drop("_scored")
