"""Reference SQL (DuckDB dialect) for the lead sync and its reports."""

from __future__ import annotations

from leadflow.plans.crm_sql import ENTRIES_CTE, SNAPSHOT_CTE, VALIDATION_CTE
from leadflow.plans.enrich_sql import ENRICHED_CONTACTS, ENRICHED_CTE
from leadflow.plans.ingest_sql import BUILD_CONTACTS, NEW_CONTACTS, READ_ENGAGEMENTS, py_strip_sql

_SNAPSHOT = f"WITH {SNAPSHOT_CTE} SELECT * FROM snap"
_WITH_ORG = f"""WITH {ENRICHED_CTE}
SELECT * FROM enriched WHERE domain IN (SELECT domain FROM latest WHERE organization_found)"""

_LEAD_COLS = (
    "sourceUserId", "name", "occupation", "profileLink", "degree", "companyUrl", "postId",
    "reactionType", "platform", "companyId",
)

LEADS_CTE = f"""leads AS (
  SELECT c.*, p.postName FROM wh_contacts c LEFT JOIN wh_posts p ON c.postId = p.postId
  QUALIFY row_number() OVER (PARTITION BY c.profileLink ORDER BY p.postName NULLS LAST,
    {", ".join(f"c.{x} NULLS LAST" for x in _LEAD_COLS)}) = 1
)"""

CRM_KEYS_CTE = f"""{VALIDATION_CTE},
{ENTRIES_CTE},
complete_entries AS (
  SELECT * FROM entries WHERE list_id IN (SELECT list_id FROM validation WHERE complete)
),
crm_keys AS (
  SELECT coalesce({py_strip_sql("properties['hs_linkedin_url'].value")}, '') AS crm_key
  FROM complete_entries
)"""

RECORDS_CTE = f"""{LEADS_CTE},
{CRM_KEYS_CTE},
records AS (
  SELECT postId AS post_id, reactionType AS reaction_type, platform,
    CAST(companyId AS VARCHAR) AS company_id, postName AS post_name,
    CASE WHEN name IS NULL THEN '' ELSE split_part(name, ' ', 1) END AS firstname,
    CASE WHEN name IS NULL OR strpos(name, ' ') = 0 THEN ''
      ELSE substr(name, strpos(name, ' ') + 1) END AS lastname,
    occupation AS jobtitle,
    profileLink AS linkedin_profile_url_organic_social_pipeline,
    profileLink AS hs_linkedin_url, profileLink AS pb_linkedin_profile_url,
    CAST(sourceUserId AS VARCHAR) AS phantombuster_source_user_id
  FROM leads l
  WHERE NOT EXISTS (SELECT 1 FROM crm_keys k WHERE k.crm_key = l.profileLink)
)"""

WAREHOUSE_LEADS = f"WITH {LEADS_CTE} SELECT * FROM leads"

LEAD_SYNC = f"WITH {RECORDS_CTE} SELECT * FROM records"

RECREATED_LEADS = f"""WITH {RECORDS_CTE}
SELECT hs_linkedin_url AS profileLink, count(*) FILTER (WHERE status = 201) AS creates,
  max(attempted_at) AS last_confirmed_at
FROM records JOIN delivery_log ON record_key = hs_linkedin_url
WHERE kind = 'create' AND status IN (201, 409) GROUP BY 1"""

LEAD_SYNC_COUNTS = f"""WITH {RECORDS_CTE}
SELECT 'crm_contacts' AS metric, (SELECT count(*) FROM complete_entries) AS value
UNION ALL SELECT 'warehouse_leads', (SELECT count(*) FROM leads)
UNION ALL SELECT 'leads_to_push', (SELECT count(*) FROM records)"""

NEW_LEADS_PER_POST = f"""WITH {RECORDS_CTE}
SELECT post_id, post_name, count(*) AS leads FROM records GROUP BY 1, 2"""


def _norm(expr: str) -> str:
    return f"lower(regexp_replace(split_part({py_strip_sql(expr)}, '?', 1), '/+$', ''))"


CRM_MATCH_NORMALIZED = f"""WITH {RECORDS_CTE},
crm_norm AS (
  SELECT {_norm("properties['hs_linkedin_url'].value")} AS n, min(vid) AS vid,
    count(DISTINCT vid) AS matches
  FROM complete_entries GROUP BY 1 HAVING n IS NOT NULL
)
SELECT r.hs_linkedin_url AS profileLink, c.vid, c.matches
FROM records r JOIN crm_norm c ON {_norm('r.hs_linkedin_url')} = c.n
WHERE r.hs_linkedin_url IS NOT NULL"""

LEAD_FUNNEL = f"""
SELECT 'export_lines' AS metric, (SELECT count(*) FROM engagements) AS value
UNION ALL SELECT 'engagers', (SELECT count(DISTINCT profileLink) FROM ({READ_ENGAGEMENTS}))
UNION ALL SELECT 'contacts_built', (SELECT count(*) FROM ({BUILD_CONTACTS}))
UNION ALL SELECT 'contacts_new', (SELECT count(*) FROM ({NEW_CONTACTS}))
UNION ALL SELECT 'warehouse_leads', (SELECT count(*) FROM ({WAREHOUSE_LEADS}))
UNION ALL SELECT 'leads_to_push', (SELECT count(*) FROM ({LEAD_SYNC}))
UNION ALL SELECT 'crm_contacts', (SELECT count(DISTINCT vid) FROM ({_SNAPSHOT}))
UNION ALL SELECT 'crm_with_email', (SELECT count(*) FROM ({ENRICHED_CONTACTS}))
UNION ALL SELECT 'crm_with_organization', (SELECT count(*) FROM ({_WITH_ORG}))"""

SQL = {
    "warehouse_leads": WAREHOUSE_LEADS,
    "lead_sync": LEAD_SYNC,
    "recreated_leads": RECREATED_LEADS,
    "lead_sync_counts": LEAD_SYNC_COUNTS,
    "new_leads_per_post": NEW_LEADS_PER_POST,
    "crm_match_normalized": CRM_MATCH_NORMALIZED,
    "lead_funnel": LEAD_FUNNEL,
}
