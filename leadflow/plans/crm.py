"""CRM snapshot views built from landed list pages."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import crm
from leadflow.session import new_work_dir, stored
from leadflow.sources import crm_lists
from leadflow.sources.crm_lists import Fetch
from leadflow.sources.tables import read_table


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crm_pages")


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts of complete lists, one per vid (vid, properties, list order)."""
    return crm.snapshot_contacts(pages(spark, data_dir))


def crm_list_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landed list read and quarantine the lists that fail.

    The validation and the pages of rejected lists (with their reason) are
    written to a fresh folder, so that no job reads rejected lists as a
    snapshot.
    """
    p = pages(spark, data_dir)
    out = new_work_dir(spark, "crm-validation")
    crm.validate_lists(p).write.parquet(f"{out}/validation")
    validation = spark.read.parquet(f"{out}/validation")
    crm.rejected_pages(p, validation).write.parquet(f"{out}/quarantine")
    return validation


def crm_contacts_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed contact on every landed page, in list order."""
    return crm.contacts_from_pages(pages(spark, data_dir))


def read_crm_lists(spark: SparkSession, list_ids: Sequence[int], fetch: Fetch, location: str | None = None) -> DataFrame:
    """The contacts of CRM lists, read page by page through ``fetch``, with whether each read is complete.

    Broken reads are written to ``location`` as (list_id, page, error), also
    those without a contact; without a location, to the work folder.
    """
    pages = crm_lists.read_crm_lists(spark, list_ids, fetch)
    broken = pages.where("error IS NOT NULL").select("list_id", "page", "error")
    broken.write.mode("append").parquet(location or new_work_dir(spark, "broken-list-reads"))
    return crm.contacts_read(pages)


def crm_contacts_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """vid plus thirteen fixed properties for snapshot contacts."""
    return crm.flatten_fixed(snapshot(spark, data_dir))


def crm_contacts_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """vid plus one column for every property name seen on any snapshot contact."""
    return crm.flatten_all(snapshot(spark, data_dir))


def crm_property_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """(vid, property, value) for every property of every snapshot contact."""
    return crm.property_long(snapshot(spark, data_dir))


def crm_duplicate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile URLs held by two or more CRM contacts, over all listings on complete lists."""
    return crm.duplicate_profiles(crm.list_entries(crm.complete_pages(pages(spark, data_dir))))


def crm_email_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot contacts counted per email defect class."""
    return crm.email_quality(snapshot(spark, data_dir))


def crm_stage_by_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts per (post_id, organic_social_stage), nulls as their own groups."""
    flat = crm.flatten_fixed(snapshot(spark, data_dir), ["post_id", "organic_social_stage"])
    return flat.groupBy("post_id", "organic_social_stage").agg(F.count("vid").alias("contacts"))


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM contacts and engagement profiles grouped into people, transitively."""
    from leadflow.operators.identity import identity_clusters
    from leadflow.sources.engagements import read_engagements

    p = pages(spark, data_dir)
    listed = crm.list_entries(crm.complete_pages(p))
    return identity_clusters(listed, read_engagements(spark, data_dir))


def identity_cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM contacts, profile links and engaged links of every person with two or more nodes."""
    from leadflow.sources.engagements import read_engagements

    nodes = contact_identity_clusters(spark, data_dir).where("size > 1")
    seen = read_engagements(spark, data_dir).select(F.concat(F.lit("link:"), "profileLink").alias("node"))
    seen = seen.where("node IS NOT NULL").distinct().withColumn("seen", F.lit(1))
    return nodes.join(seen, "node", "left").groupBy("cluster").agg(
        F.count_if(F.col("node").startswith("vid:")).alias("vids"),
        F.count_if(F.col("node").startswith("link:")).alias("links"),
        F.count("seen").alias("engaged_links"),
    )


def merge_crm_contacts(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """CRM contacts that are one person merged into one record each, with every property any of them holds.

    Writes the merge list (vid, merged_into) and the merged snapshot to new
    folders under ``location``, or to the work folder, and returns the snapshot.
    """
    from leadflow.operators.identity import merge_properties, merged_into

    out = location or new_work_dir(spark, "merged-contacts")
    merges = stored(merged_into(contact_identity_clusters(spark, data_dir)), "merges")
    merged_away = merges.where("vid != survivor").withColumnRenamed("survivor", "merged_into")
    merged_away.write.parquet(f"{out}/merges")
    merge_properties(crm_property_long(spark, data_dir), merges).write.parquet(f"{out}/snapshot")
    return spark.read.parquet(f"{out}/snapshot")


def crm_title_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM contacts whose latest scraped headline differs from their job title.

    Writes the partial updates ({"properties": {"jobtitle": ...}}) to a fresh
    folder and returns the old and new titles.
    """
    from leadflow.functions.text import py_strip
    from leadflow.operators.relational import keep_last
    from leadflow.sources.engagements import read_engagements

    contacts = crm.snapshot_contacts(pages(spark, data_dir)).select(
        "vid", py_strip(crm.prop("hs_linkedin_url")).alias("profileLink"), crm.prop("jobtitle").alias("old_title")
    )
    headlines = keep_last(
        read_engagements(spark, data_dir).where("profileLink IS NOT NULL AND occupation IS NOT NULL"),
        ["profileLink"],
        ["export_id", "row_no"],
        ["profileLink", "occupation", "exported_at"],
    )
    changed = contacts.where("profileLink != ''").join(headlines, "profileLink").where("NOT old_title <=> occupation")
    updates = stored(
        changed.select("vid", "old_title", F.col("occupation").alias("new_title"), F.col("exported_at").alias("seen_at")),
        "title-updates",
    )
    payload = F.to_json(F.struct(F.struct(F.col("new_title").alias("jobtitle")).alias("properties")))
    outbox = updates.select(F.col("vid").cast("string").alias("record_key"), payload.alias("payload"))
    outbox.write.parquet(new_work_dir(spark, "title-outbox"))
    return updates


def crm_list_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pages of list reads that failed validation, with the reason, one row per landed page."""
    return crm.rejected_pages(pages(spark, data_dir)).select(
        "list_id", "page", "reason", "has_more", "vid_offset",
        F.when(F.col("contacts").isNotNull(), F.size("contacts")).alias("contacts"),
    )
