"""Reference SQL (DuckDB dialect) for the CRM snapshot views."""

from __future__ import annotations

from leadflow.plans.ingest_sql import py_strip_sql

# List validation over the landed pages.
VALIDATION_CTE = """pg AS (
  SELECT DISTINCT list_id, page, coalesce(has_more, false) AS has_more, vid_offset, contacts FROM crm_pages
),
per_page AS (
  SELECT list_id, page, count(*) AS versions, bool_and(contacts IS NOT NULL) AS readable,
    bool_and(NOT has_more) AS ends
  FROM pg GROUP BY list_id, page
),
per_list AS (
  SELECT list_id, count(*) AS pages, max(page) AS last_page, min(page) AS first_page,
    bool_and(readable) AS all_readable, arg_max(ends, page) AS last_ends, max(versions) AS max_versions
  FROM per_page GROUP BY list_id
),
list_vids AS (
  SELECT list_id, count(DISTINCT c.vid) AS contacts
  FROM (SELECT list_id, unnest(contacts) AS c FROM crm_pages JOIN per_page USING (list_id, page) WHERE readable)
  GROUP BY list_id
),
validation AS (
  SELECT p.list_id, pages, last_page, reason IS NULL AS complete, reason,
    coalesce(v.contacts, 0) AS contacts
  FROM (
    SELECT *, CASE
      WHEN first_page <> 0 OR pages <> last_page + 1 THEN 'missing_page'
      WHEN NOT all_readable THEN 'unreadable_page'
      WHEN NOT last_ends THEN 'ends_with_has_more'
      WHEN max_versions > 1 THEN 'conflicting_copies' END AS reason
    FROM per_list) p
  LEFT JOIN list_vids v USING (list_id)
)"""

# Every listed contact of every landed page (each page once).
ENTRIES_CTE = """one_page AS (
  SELECT DISTINCT ON (list_id, page) list_id, page, contacts FROM crm_pages ORDER BY list_id, page
),
entries AS (
  SELECT list_id, page, position, c.vid AS vid, c.properties AS properties
  FROM (SELECT list_id, page, unnest(contacts) AS c, unnest(range(len(contacts))) AS position
        FROM one_page WHERE contacts IS NOT NULL)
)"""

# Snapshot: contacts of complete lists, one per vid at its first occurrence.
SNAPSHOT_CTE = f"""{VALIDATION_CTE},
{ENTRIES_CTE},
complete_entries AS (
  SELECT * FROM entries WHERE list_id IN (SELECT list_id FROM validation WHERE complete)
),
snap AS (
  SELECT * FROM complete_entries
  QUALIFY row_number() OVER (PARTITION BY vid ORDER BY list_id, page, position) = 1
)"""

FLAT_PROPS = (
    "firstname", "lastname", "email", "company", "createdate", "organic_social_stage",
    "organic_social_outreached", "linkedin_profile_url_organic_social_pipeline",
    "latest_funding_date", "latest_funding_stage", "total_funding", "post_id", "post",
)

CRM_LIST_VALIDATION = f"WITH {VALIDATION_CTE} SELECT * FROM validation"

CRM_CONTACTS_FROM_PAGES = f"""WITH {ENTRIES_CTE}
SELECT list_id, page, position, vid, properties['email'].value AS email,
  properties['hs_linkedin_url'].value AS hs_linkedin_url
FROM entries"""

CRM_CONTACTS_FLAT = f"""WITH {SNAPSHOT_CTE}
SELECT vid, {", ".join(f"properties['{p}'].value AS {p}" for p in FLAT_PROPS)} FROM snap"""

CRM_PROPERTY_LONG = f"""WITH {SNAPSHOT_CTE}
SELECT vid, k AS property, v.value AS value
FROM (SELECT vid, unnest(map_keys(properties)) AS k, unnest(map_values(properties)) AS v FROM snap)"""

CRM_DUPLICATE_PROFILES = f"""WITH {SNAPSHOT_CTE},
k AS (SELECT vid, {py_strip_sql("properties['hs_linkedin_url'].value")} AS profile_key FROM complete_entries)
SELECT profile_key, list_sort(list(DISTINCT vid)) AS vids FROM k
WHERE profile_key IS NOT NULL AND profile_key <> ''
GROUP BY profile_key HAVING count(DISTINCT vid) >= 2"""

CRM_EMAIL_QUALITY = f"""WITH {SNAPSHOT_CTE},
m AS (SELECT properties['email'].value AS email FROM snap)
SELECT CASE
  WHEN email IS NULL THEN 'missing'
  WHEN email = '' THEN 'empty'
  WHEN strpos(email, '@') = 0 THEN 'no_at'
  WHEN length(email) - length(replace(email, '@', '')) > 1 THEN 'several_at'
  WHEN email <> {py_strip_sql('email')} THEN 'outer_space'
  WHEN split_part(email, '@', 2) <> lower(split_part(email, '@', 2)) THEN 'upper_case_domain'
  ELSE 'ok' END AS email_class, count(*) AS contacts
FROM m GROUP BY 1"""

CRM_STAGE_BY_POST = f"""WITH {SNAPSHOT_CTE}
SELECT properties['post_id'].value AS post_id,
  properties['organic_social_stage'].value AS organic_social_stage, count(vid) AS contacts
FROM snap GROUP BY 1, 2"""

CRM_LIST_QUARANTINE = f"""WITH {VALIDATION_CTE}
SELECT p.list_id, p.page, v.reason, p.has_more, p.vid_offset,
  CAST(len(p.contacts) AS INTEGER) AS contacts
FROM crm_pages p JOIN validation v ON v.list_id = p.list_id WHERE NOT v.complete"""

SQL = {
    "crm_list_validation": CRM_LIST_VALIDATION,
    "crm_contacts_from_pages": CRM_CONTACTS_FROM_PAGES,
    "crm_contacts_flat": CRM_CONTACTS_FLAT,
    "crm_property_long": CRM_PROPERTY_LONG,
    "crm_duplicate_profiles": CRM_DUPLICATE_PROFILES,
    "crm_email_quality": CRM_EMAIL_QUALITY,
    "crm_stage_by_post": CRM_STAGE_BY_POST,
    "crm_list_quarantine": CRM_LIST_QUARANTINE,
}
