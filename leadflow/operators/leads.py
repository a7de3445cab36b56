"""Lead sync: stored contacts with post names, minus people the CRM holds.

The CRM side is a snapshot of complete list reads (see operators.crm); the
result is shaped as create records for delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import first_name, last_name, py_strip
from leadflow.operators.relational import asc_nulls_last, keep_first
from leadflow.schemas import CONTACTS, CREATE_PROPERTIES

LEAD_COLUMNS = [f.name for f in CONTACTS.fields] + ["postName"]


def warehouse_leads(contacts: DataFrame, posts: DataFrame) -> DataFrame:
    """Stored contacts with the name of their post, one row per profile link.

    Left join on postId (exact: '' matches '', null matches nothing, a postId
    held by several stored posts has the smallest of their names). The
    surviving row per profileLink has the smallest postName, then the smallest remaining
    columns in table order, all ascending with nulls last.
    """
    names = posts.groupBy(F.col("postId").alias("_p_postId")).agg(F.min("postName").alias("postName"))
    joined = contacts.join(names, contacts["postId"] == names["_p_postId"], "left").drop("_p_postId")
    order = [asc_nulls_last("postName")] + [
        asc_nulls_last(c) for c in LEAD_COLUMNS if c != "postName"
    ]
    return keep_first(joined, ["profileLink"], order, LEAD_COLUMNS)


def crm_profile_keys(crm_contacts: DataFrame) -> DataFrame:
    """One key per CRM contact: its hs_linkedin_url stripped, '' when missing."""
    return crm_contacts.select(
        py_strip(F.coalesce(F.col("properties")["hs_linkedin_url"]["value"], F.lit(""))).alias(
            "crm_key"
        )
    )


def leads_not_in_crm(leads: DataFrame, crm_keys: DataFrame) -> DataFrame:
    """Leads whose profileLink equals no CRM key exactly; a null link is always new."""
    keys = crm_keys.select(F.col("crm_key")).distinct()
    return leads.join(keys, leads["profileLink"] == keys["crm_key"], "left_anti")


def create_payload(leads: DataFrame, null_text: str | None = None) -> DataFrame:
    """Map each lead to the twelve CRM create properties; nulls stay null.

    ``null_text`` (for example "None") renders a null company id and source
    user id as that text instead, for CRMs that expect the old text form.
    """

    def as_text(c: str):
        value = F.col(c).cast("string")
        return F.coalesce(value, F.lit(null_text)) if null_text is not None else value

    return leads.select(
        F.col("postId").alias("post_id"),
        F.col("reactionType").alias("reaction_type"),
        F.col("platform"),
        as_text("companyId").alias("company_id"),
        F.col("postName").alias("post_name"),
        first_name("name").alias("firstname"),
        last_name("name").alias("lastname"),
        F.col("occupation").alias("jobtitle"),
        F.col("profileLink").alias("linkedin_profile_url_organic_social_pipeline"),
        F.col("profileLink").alias("hs_linkedin_url"),
        F.col("profileLink").alias("pb_linkedin_profile_url"),
        as_text("sourceUserId").alias("phantombuster_source_user_id"),
    )


def create_payload_json() -> F.Column:
    """{"properties": {...}} of the create properties, null values kept."""
    props = F.struct(*[F.col(c) for c in CREATE_PROPERTIES])
    return F.to_json(F.struct(props.alias("properties")), {"ignoreNullFields": "false"})


def create_records_json(payload: DataFrame, key: str = "hs_linkedin_url") -> DataFrame:
    """Outbox rows: (record_key, payload) with payload {"properties": {...}}.

    Create records keep null values in the JSON.
    """
    return payload.select(F.col(key).alias("record_key"), create_payload_json().alias("payload"))
