"""Split joined export lines into the contacts, companies and posts entities.

Source order is (export_id, row_no, sheet_row with nulls first): the line's
place in its export, then the sheet row its post link matched. "First" always
means first in that order, computed with the aggregate ``keep_first`` so a hot
key never lands in one task as a sorted partition.

The builders take columns ``by``: lines that differ there are separate exports,
whose entities are built side by side in one pass.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import company_slug
from leadflow.operators.relational import absent_from, keep_first
from leadflow.schemas import COMPANIES, CONTACTS, PLATFORM, POSTS

SOURCE_ORDER = ("export_id", "row_no", "sheet_row")
ROW_IDENTITY = SOURCE_ORDER
COMPANY_COLUMNS = [f.name for f in COMPANIES.fields]
CONTACT_COLUMNS = [f.name for f in CONTACTS.fields]
POST_COLUMNS = [f.name for f in POSTS.fields]


def join_post_lookup(engagements: DataFrame, post_links: DataFrame, platform: str = PLATFORM) -> DataFrame:
    """Attach post name and id from the lookup sheet to every export line.

    Left join on postUrl = link, exact. Every sheet row whose link matches
    yields one output row (a link listed twice doubles the line); a line with
    no match keeps null sheet_row, postName and postId. The sheet is small
    and read once; the planner broadcasts it when its size allows.
    """
    links = post_links.select(
        F.col("sheet_row"),
        F.col("link"),
        F.col("post").alias("postName"),
        F.col("id").alias("postId"),
    )
    joined = engagements.join(links, engagements["postUrl"] == links["link"], "left").drop("link")
    return joined.withColumn("platform", F.lit(platform))


def with_company_id(joined: DataFrame) -> DataFrame:
    return joined.withColumn("companyId", company_slug("companyName"))


def complete_company_rows(joined: DataFrame) -> DataFrame:
    """Lines whose company id, name, URL and follower text are all present."""
    return with_company_id(joined).dropna(
        how="any", subset=["companyId", "companyName", "companyUrl", "followersCount"]
    )


def company_winners(joined: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The first complete line per companyUrl, with its row identity."""
    return keep_first(
        complete_company_rows(joined),
        [*by, "companyUrl"],
        list(SOURCE_ORDER),
        [*COMPANY_COLUMNS, *ROW_IDENTITY, *by],
    )


def build_companies(joined: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per company page with a slug id, from its first complete line."""
    return company_winners(joined, by).select(*COMPANY_COLUMNS, *by)


def first_line_per_profile(joined: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The first line per profileLink (null links form one group)."""
    cols = [c for c in CONTACT_COLUMNS if c != "companyId" and c not in by] + ["companyName"]
    return keep_first(joined, [*by, "profileLink"], list(SOURCE_ORDER), [*cols, *ROW_IDENTITY, *by])


def build_contacts(
    joined: DataFrame, strict_people: bool = False, winners: DataFrame | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """First line per profile link, minus the lines that became company rows.

    A chosen line is dropped only if it is the very line chosen for some
    companyUrl; a company page whose first line was incomplete, or whose URL
    another line won, stays. ``strict_people`` also drops chosen lines that
    name a company. companyId is always null. ``winners`` may pass in
    company_winners(joined) when the caller already computed it.
    """
    firsts = first_line_per_profile(joined, by)
    winners = (winners if winners is not None else company_winners(joined, by)).select(
        *[F.col(c).alias(f"_w_{c}") for c in (*ROW_IDENTITY, *by)]
    )
    cond = (
        (firsts["export_id"] == winners["_w_export_id"])
        & (firsts["row_no"] == winners["_w_row_no"])
        & firsts["sheet_row"].eqNullSafe(winners["_w_sheet_row"])
    )
    for c in by:
        cond &= firsts[c] == winners[f"_w_{c}"]
    people = firsts.join(winners, cond, "left_anti")
    if strict_people:
        people = people.where(F.col("companyName").isNull() & F.col("companyUrl").isNull())
    return people.withColumn("companyId", F.lit(None).cast("string")).select(
        *[c for c in CONTACT_COLUMNS if c not in by], *by
    )


def build_posts(joined: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per postUrl from the first line that mentions it."""
    return keep_first(joined, [*by, "postUrl"], list(SOURCE_ORDER), [*[c for c in POST_COLUMNS if c not in by], *by])


def new_contacts(contacts: DataFrame, stored: DataFrame, null_safe: bool = False) -> DataFrame:
    """Contacts whose profileLink the warehouse does not hold (exact match)."""
    return absent_from(contacts, stored, "profileLink", null_safe=null_safe)


def new_companies(companies: DataFrame, stored: DataFrame, null_safe: bool = False) -> DataFrame:
    """Companies whose slug id the warehouse does not hold.

    Deduplication is by companyUrl but matching by companyId, so two new
    pages sharing one id both load, and a renamed company loads again.
    """
    return absent_from(companies, stored, "companyId", null_safe=null_safe)


def new_posts(posts: DataFrame, stored: DataFrame, null_safe: bool = False) -> DataFrame:
    """Posts whose postUrl the warehouse does not hold (exact match)."""
    return absent_from(posts, stored, "postUrl", null_safe=null_safe)
