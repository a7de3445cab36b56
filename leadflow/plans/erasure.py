"""Erasing people who asked to be forgotten from everything that is stored about them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.text import normalize_profile_link
from leadflow.operators.crm import list_entries, prop
from leadflow.session import new_work_dir, stored
from leadflow.sources.tables import read_table, table_path

TABLES = ("engagements", "wh_contacts", "crm_pages", "delivery_log")


def identities(pages: DataFrame, asked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The profile links (link) of the contacts ``asked`` (vid), and all contacts (vid) that have one of them.

    Links are compared without case, query string and closing slashes. All
    landed pages count, since any of them may show a link.
    """
    contacts = list_entries(pages).select("vid", normalize_profile_link(prop("hs_linkedin_url")).alias("link"))
    contacts = stored(contacts.where("vid IS NOT NULL").distinct(), "contact-links")
    links = stored(contacts.join(asked, "vid", "left_semi").where("link <> ''").select("link").distinct(), "links")
    same_link = contacts.join(links, "link", "left_semi").select("vid")
    return links, stored(asked.unionByName(same_link).distinct(), "vids")


def _without(rows: DataFrame, key: Column, erased: DataFrame) -> DataFrame:
    return rows.withColumn("_key", key).join(erased.toDF("_key"), "_key", "left_anti").drop("_key")


def pages_without(pages: DataFrame, vids: DataFrame) -> DataFrame:
    """``pages`` with the contacts in ``vids`` taken out of their lists; every page stays."""
    gone = list_entries(pages).join(vids, "vid", "left_semi").groupBy("list_id", "page")
    gone = gone.agg(F.collect_set("vid").alias("_gone")).withColumnsRenamed({"list_id": "_list", "page": "_page"})
    same = F.col("list_id").eqNullSafe(F.col("_list")) & F.col("page").eqNullSafe(F.col("_page"))
    left = F.filter("contacts", lambda c: ~F.coalesce(F.array_contains("_gone", c["vid"]), F.lit(False)))
    return pages.join(gone, same, "left").withColumn("contacts", left).select(*pages.columns)


def log_without(log: DataFrame, links: DataFrame, vids: DataFrame) -> DataFrame:
    """``log`` without creates for one of ``links`` and patches of one of ``vids``."""
    key = F.when(F.col("kind") == "create", normalize_profile_link("record_key"))
    key = F.struct("kind", key.when(F.col("kind") == "patch", F.col("record_key")).alias("key"))
    erased = links.select(F.lit("create").alias("kind"), F.col("link").alias("key"))
    erased = erased.unionByName(vids.select(F.lit("patch").alias("kind"), F.col("vid").cast("string").alias("key")))
    # A key that is null is nobody's, and no erased key is null.
    return _without(log, key, erased.select(F.struct("kind", "key")))


def _entries(name: str, table: DataFrame) -> DataFrame:
    """How many rows ``table`` has; for list pages, how many contacts are on them."""
    n = F.sum(F.greatest(F.size("contacts"), F.lit(0))) if name == "crm_pages" else F.count("*")
    return table.agg(F.lit(name).alias("table_name"), F.coalesce(n, F.lit(0)).cast("bigint").alias("n"))


def erase(spark: SparkSession, data_dir: str, asked: DataFrame, location: str) -> DataFrame:
    """Write the tables without the people ``asked`` (vid) to ``location``; returns what was removed and kept.

    The landed tables stay as they are, so they can be retired once the new
    ones are in use.
    """
    before = {name: read_table(spark, data_dir, name) for name in TABLES}
    links, vids = identities(before["crm_pages"], asked)
    after = {
        "engagements": _without(before["engagements"], normalize_profile_link("profileLink"), links),
        "wh_contacts": _without(before["wh_contacts"], normalize_profile_link("profileLink"), links),
        "crm_pages": pages_without(before["crm_pages"], vids),
        "delivery_log": log_without(before["delivery_log"], links, vids),
    }
    report = None
    for name in TABLES:
        after[name].write.parquet(table_path(location, name))
        kept = _entries(name, read_table(spark, location, name)).withColumnRenamed("n", "rows_kept")
        row = _entries(name, before[name]).join(kept, "table_name")
        row = row.select("table_name", (F.col("n") - F.col("rows_kept")).alias("rows_removed"), "rows_kept")
        report = row if report is None else report.unionByName(row)
    return report


def erase_contacts(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Forget the contacts whose outreach was closed as lost, in all four tables."""
    lost = list_entries(read_table(spark, data_dir, "crm_pages")).where(prop("organic_social_stage") == "Closed Lost")
    asked = stored(lost.where("vid IS NOT NULL").select("vid").distinct(), "erasure-requests")
    return erase(spark, data_dir, asked, location or new_work_dir(spark, "erased"))
