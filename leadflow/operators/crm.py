"""CRM list pages: validation, flattening and property views.

A list read lands as pages. A read is trusted as a snapshot only when every
page 0..last is present and readable, the last page says no more follow, and
copies of one page agree. All views below start from the pages of complete
lists, with each page taken once.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.operators.relational import keep_first
from leadflow.schemas import FLAT_CRM_PROPERTIES


def with_page_digest(pages: DataFrame) -> DataFrame:
    """Add a digest of a page's content, so identical copies compare equal.

    Maps are not comparable in Spark, so the content is compared through the
    JSON text of their sorted entries.
    """
    contacts = F.transform(
        "contacts", lambda c: F.struct(c["vid"], F.array_sort(F.map_entries(c["properties"])).alias("properties"))
    )
    content = F.to_json(
        F.struct(F.coalesce("has_more", F.lit(False)), F.col("vid_offset"), contacts.alias("contacts")),
        {"ignoreNullFields": "false"},
    )
    return pages.withColumn("_digest", F.sha2(content, 256))


def validate_lists(pages: DataFrame) -> DataFrame:
    """One row per list read: pages, last page, completeness and the reason.

    reason is the first of 'missing_page', 'unreadable_page',
    'ends_with_has_more', 'conflicting_copies' that applies, null when the
    list is complete. A missing has_more says that no more follow. A page is
    readable if all of its copies are; contacts counts distinct vids there.
    """
    digested = with_page_digest(pages)
    per_page = digested.groupBy("list_id", "page").agg(
        F.count_distinct("_digest").alias("_versions"),
        F.bool_and(F.col("contacts").isNotNull()).alias("_readable"),
        F.bool_and(~F.coalesce("has_more", F.lit(False))).alias("_ends"),
    )
    per_list = per_page.groupBy("list_id").agg(
        F.count("page").alias("pages"),
        F.max("page").alias("last_page"),
        F.min("page").alias("_first_page"),
        F.bool_and("_readable").alias("_all_readable"),
        F.max_by("_ends", "page").alias("_last_ends"),
        F.max("_versions").alias("_max_versions"),
    )
    unreadable = per_page.where(~F.col("_readable")).select("list_id", "page")
    vids = (
        pages.join(unreadable, ["list_id", "page"], "left_anti")
        .select("list_id", F.explode("contacts").alias("c"))
        .groupBy("list_id")
        .agg(F.count_distinct("c.vid").alias("contacts"))
    )
    reason = (
        F.when(
            (F.col("_first_page") != 0) | (F.col("pages") != F.col("last_page") + 1),
            F.lit("missing_page"),
        )
        .when(~F.col("_all_readable"), F.lit("unreadable_page"))
        .when(~F.col("_last_ends"), F.lit("ends_with_has_more"))
        .when(F.col("_max_versions") > 1, F.lit("conflicting_copies"))
    )
    return (
        per_list.join(vids, "list_id", "left")
        .select(
            "list_id",
            "pages",
            "last_page",
            reason.isNull().alias("complete"),
            reason.alias("reason"),
            F.coalesce(F.col("contacts"), F.lit(0)).cast("bigint").alias("contacts"),
        )
    )


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One copy per (list_id, page); copies of a good read are identical."""
    digested = with_page_digest(pages)
    return keep_first(
        digested, ["list_id", "page"], ["_digest"], ["list_id", "page", "has_more", "vid_offset", "contacts"]
    )


def complete_pages(pages: DataFrame, validation: DataFrame | None = None) -> DataFrame:
    """Pages of complete lists only, each page once."""
    validation = validation if validation is not None else validate_lists(pages)
    ok = validation.where("complete").select("list_id")
    return distinct_pages(pages.join(ok, "list_id", "left_semi"))


def rejected_pages(pages: DataFrame, validation: DataFrame | None = None) -> DataFrame:
    """Landed pages of lists that failed validation, with the reason."""
    validation = validation if validation is not None else validate_lists(pages)
    bad = validation.where(~F.col("complete")).select("list_id", "reason")
    return pages.join(bad, "list_id", "inner")


def list_entries(pages: DataFrame) -> DataFrame:
    """One row per listed contact: list_id, page, position, vid, properties.

    A page with null contacts contributes nothing.
    """
    return pages.select(
        "list_id", "page", F.posexplode("contacts").alias("position", "c")
    ).select(
        "list_id",
        "page",
        F.col("position").cast("bigint").alias("position"),
        F.col("c.vid").alias("vid"),
        F.col("c.properties").alias("properties"),
    )


def contacts_from_pages(pages: DataFrame) -> DataFrame:
    """Every listed contact of every landed list, complete or not, in list order."""
    entries = list_entries(distinct_pages(pages))
    return entries.select(
        "list_id",
        "page",
        "position",
        "vid",
        F.col("properties")["email"]["value"].alias("email"),
        F.col("properties")["hs_linkedin_url"]["value"].alias("hs_linkedin_url"),
    )


def contacts_read(pages: DataFrame) -> DataFrame:
    """Every contact of lists read page by page (list_id, page, contacts, error), in reading order.

    ``position`` counts a list's contacts from 0, and ``complete`` tells whether
    its read went through to the last page.
    """
    own = Window.partitionBy("list_id")
    before = F.sum(F.size("contacts")).over(own.orderBy("page").rowsBetween(Window.unboundedPreceding, -1))
    # Windows run over pages, of which a list has few; contacts stay packed in them.
    placed = pages.withColumns(
        {"before": F.coalesce(before, F.lit(0)), "complete": F.count("error").over(own) == 0}
    ).where(F.col("contacts").isNotNull())
    entries = placed.select("list_id", "before", "complete", F.posexplode("contacts").alias("place", "c"))
    value = F.col("c.properties")
    return entries.select(
        "list_id",
        (F.col("before") + F.col("place")).alias("position"),
        F.col("c.vid").alias("vid"),
        value["email"]["value"].alias("email"),
        value["hs_linkedin_url"]["value"].alias("hs_linkedin_url"),
        "complete",
    )


def snapshot_contacts(pages: DataFrame, validation: DataFrame | None = None) -> DataFrame:
    """Contacts of complete lists, one per vid at its first (list, page, position)."""
    return first_entries(list_entries(complete_pages(pages, validation)))


def first_entries(entries: DataFrame) -> DataFrame:
    """One of the listed contacts per vid: its first by (list, page, position)."""
    return keep_first(
        entries,
        ["vid"],
        ["list_id", "page", "position"],
        ["vid", "properties", "list_id", "page", "position"],
    )


def prop(name: str):
    return F.col("properties")[name]["value"]


def flatten_fixed(contacts: DataFrame, names: Sequence[str] = FLAT_CRM_PROPERTIES) -> DataFrame:
    """vid plus the value of each named property, null where missing."""
    return contacts.select("vid", *[prop(n).alias(n) for n in names])


def property_long(contacts: DataFrame) -> DataFrame:
    """One row per contact and property name; null or '' values are kept."""
    return contacts.select("vid", F.explode("properties").alias("property", "v")).select(
        "vid", "property", F.col("v.value").alias("value")
    )


def property_names(contacts: DataFrame) -> list[str]:
    """Distinct property names over all contacts, sorted: the columns of the wide form."""
    names = contacts.select(F.explode(F.map_keys("properties")).alias("k")).distinct()
    return sorted(r.k for r in names.collect())


def column_names(names: Sequence[str]) -> dict[str, str]:
    """A column name for each property: its own, numbered where it differs from a column only by case.

    Files cannot hold two columns like 'Email' and 'email'.
    """
    taken, columns = {"vid"}, {}
    for name in names:
        column, n = name, 1
        while column.lower() in taken:
            n += 1
            column = f"{name}_{n}"
        taken.add(column.lower())
        columns[name] = column
    return columns


def flatten_all(contacts: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """One column per property seen on any contact, plus vid.

    vid wins over a property of that name.
    """
    names = list(names) if names is not None else property_names(contacts)
    columns = column_names([n for n in names if n != "vid"])
    return contacts.select("vid", *[prop(n).alias(column) for n, column in columns.items()])


def duplicate_profiles(contacts: DataFrame) -> DataFrame:
    """Profile keys (stripped hs_linkedin_url) held by two or more distinct vids."""
    from leadflow.functions.text import py_strip

    keyed = contacts.select("vid", py_strip(prop("hs_linkedin_url")).alias("profile_key"))
    return (
        keyed.where(F.col("profile_key").isNotNull() & (F.col("profile_key") != ""))
        .groupBy("profile_key")
        .agg(F.array_sort(F.collect_set("vid")).alias("vids"))
        .where(F.size("vids") >= 2)
    )


def email_quality(contacts: DataFrame) -> DataFrame:
    """Count contacts per email defect class, first matching class wins."""
    from leadflow.functions.text import py_strip

    email = prop("email")
    domain_part = F.substring_index(email, "@", -1)
    at_count = F.length(email) - F.length(F.regexp_replace(email, "@", ""))
    cls = (
        F.when(email.isNull(), "missing")
        .when(email == "", "empty")
        .when(at_count == 0, "no_at")
        .when(at_count > 1, "several_at")
        .when(email != py_strip(email), "outer_space")
        .when(domain_part != F.lower(domain_part), "upper_case_domain")
        .otherwise("ok")
    )
    return contacts.select(cls.alias("email_class")).groupBy("email_class").agg(
        F.count("*").alias("contacts")
    )
