"""Declared schemas, property lists and field mappings.

Every table the jobs read or write has its schema stated here, so readers
never infer types and writers conform frames before appending.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw engagement export lines (one per exported line, repeats included).
ENGAGEMENTS = T.StructType(
    [
        T.StructField("export_id", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("sourceUserId", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("profileLink", T.StringType()),
        T.StructField("degree", T.StringType()),
        T.StructField("reactionType", T.StringType()),
        T.StructField("postUrl", T.StringType()),
        T.StructField("companyName", T.StringType()),
        T.StructField("companyUrl", T.StringType()),
        T.StructField("followersCount", T.StringType()),
        T.StructField("engaged_at", T.TimestampType()),
    ]
)

# The post lookup sheet, positional, all cells text.
POST_LINKS = T.StructType(
    [
        T.StructField("sheet_row", T.LongType()),
        T.StructField("link", T.StringType()),
        T.StructField("post", T.StringType()),
        T.StructField("id", T.StringType()),
    ]
)

CONTACTS = T.StructType(
    [
        T.StructField("sourceUserId", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("profileLink", T.StringType()),
        T.StructField("degree", T.StringType()),
        T.StructField("companyUrl", T.StringType()),
        T.StructField("postId", T.StringType()),
        T.StructField("reactionType", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("companyId", T.StringType()),
    ]
)

COMPANIES = T.StructType(
    [
        T.StructField("companyId", T.StringType()),
        T.StructField("companyName", T.StringType()),
        T.StructField("companyUrl", T.StringType()),
        T.StructField("followersCount", T.StringType()),
    ]
)

POSTS = T.StructType(
    [
        T.StructField("postUrl", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("postId", T.StringType()),
        T.StructField("postName", T.StringType()),
    ]
)

# Warehouse table name -> (schema, key column used to find already-loaded rows).
WAREHOUSE_TABLES = {
    "contacts": (CONTACTS, "profileLink"),
    "companies": (COMPANIES, "companyId"),
    "posts": (POSTS, "postUrl"),
}

PROPERTY_VALUE = T.StructType([T.StructField("value", T.StringType())])
PROPERTIES = T.MapType(T.StringType(), PROPERTY_VALUE)
CRM_CONTACT = T.StructType(
    [T.StructField("vid", T.LongType()), T.StructField("properties", PROPERTIES)]
)

# Landed pages of CRM list reads.
CRM_PAGES = T.StructType(
    [
        T.StructField("list_id", T.LongType()),
        T.StructField("page", T.LongType()),
        T.StructField("has_more", T.BooleanType()),
        T.StructField("vid_offset", T.LongType()),
        T.StructField("contacts", T.ArrayType(CRM_CONTACT)),
    ]
)

ORG_RESPONSES = T.StructType(
    [
        T.StructField("domain", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

DELIVERY_LOG = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("attempted_at", T.TimestampType()),
    ]
)

STAGE_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("vid", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("stage", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "engagements": ENGAGEMENTS,
    "post_links": POST_LINKS,
    "wh_contacts": CONTACTS,
    "wh_companies": COMPANIES,
    "wh_posts": POSTS,
    "crm_pages": CRM_PAGES,
    "crm_stage_changes": STAGE_CHANGES,
    "org_responses": ORG_RESPONSES,
    "delivery_log": DELIVERY_LOG,
}

# Text the export reader turns into null: the default missing-value markers
# of pandas.read_csv, so an export reads the same here as with pandas.
# Matching is exact.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The platform every engagement export comes from.
PLATFORM = "LinkedIn"

# The thirteen properties of the fixed CRM contact flattening, in output order.
FLAT_CRM_PROPERTIES = (
    "firstname",
    "lastname",
    "email",
    "company",
    "createdate",
    "organic_social_stage",
    "organic_social_outreached",
    "linkedin_profile_url_organic_social_pipeline",
    "latest_funding_date",
    "latest_funding_stage",
    "total_funding",
    "post_id",
    "post",
)

# Organization document fields read by the enrichment: (JSON field, column).
ORGANIZATION_FIELDS = (
    ("name", "company_name"),
    ("crunchbase_url", "crunchbase_url"),
    ("total_funding", "total_funding"),
    ("latest_funding_stage", "latest_funding_stage"),
    ("annual_revenue", "annual_revenue"),
    ("latest_funding_round_date", "latest_funding_date"),
    ("state", "state"),
)

MONEY = T.DecimalType(38, 2)

ORGANIZATION = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("crunchbase_url", T.StringType()),
        T.StructField("total_funding", MONEY),
        T.StructField("latest_funding_stage", T.StringType()),
        T.StructField("annual_revenue", MONEY),
        T.StructField("latest_funding_round_date", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)

# Placeholder texts the update payload sends when an organization column is
# absent from the enriched frame (and, on request, when its value is null).
UPDATE_DEFAULTS = {
    "crunchbase_url": "In Crunchbase (URL not listed)",
    "latest_funding_stage": "Venture backed (funding stage not listed)",
    "annualrevenue": "Venture Backed (annual rev not listed)",
    "state": "",
}

# Properties of a create record, in payload order.
CREATE_PROPERTIES = (
    "post_id",
    "reaction_type",
    "platform",
    "company_id",
    "post_name",
    "firstname",
    "lastname",
    "jobtitle",
    "linkedin_profile_url_organic_social_pipeline",
    "hs_linkedin_url",
    "pb_linkedin_profile_url",
    "phantombuster_source_user_id",
)

# Properties of an update record, in payload order.
UPDATE_PROPERTIES = (
    "company",
    "crunchbase_url",
    "total_funding",
    "latest_funding_stage",
    "annualrevenue",
    "state",
)
