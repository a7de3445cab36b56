"""Reference SQL (DuckDB dialect) for the enrichment queries."""

from __future__ import annotations

from leadflow.plans.crm_sql import SNAPSHOT_CTE
from leadflow.plans.ingest_sql import E_CTE, py_strip_sql

_FOUND = (
    "(jb IS NOT NULL AND json_type(jb) = 'OBJECT' "
    "AND coalesce(json_type(json_extract(jb, '$.organization')) = 'OBJECT', false))"
)


def _field(path: str) -> str:
    return f"CASE WHEN {_FOUND} THEN json_extract_string(jb, '$.organization.{path}') END"


def _money(path: str) -> str:
    return f"TRY_CAST({_field(path)} AS DECIMAL(38,2))"


PARSED_CTE = f"""parsed AS (
  SELECT domain, fetched_at, status, body, {_FOUND} AS organization_found,
    {_field('name')} AS company_name, {_field('crunchbase_url')} AS crunchbase_url,
    {_money('total_funding')} AS total_funding,
    {_field('latest_funding_stage')} AS latest_funding_stage,
    {_money('annual_revenue')} AS annual_revenue,
    {_field('latest_funding_round_date')} AS latest_funding_date, {_field('state')} AS state
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS jb FROM org_responses)
)"""

_ORG_COLS = (
    "company_name, crunchbase_url, total_funding, latest_funding_stage, annual_revenue, "
    "latest_funding_date, state"
)

LATEST_CTE = f"""{PARSED_CTE},
latest AS (
  SELECT domain, fetched_at, organization_found, {_ORG_COLS} FROM parsed WHERE status = 200
  QUALIFY row_number() OVER (PARTITION BY domain ORDER BY fetched_at DESC, body DESC) = 1
)"""

ENRICHED_CTE = f"""{SNAPSHOT_CTE},
{LATEST_CTE},
with_email AS (
  SELECT vid, properties['email'].value AS email,
    CASE WHEN strpos(properties['email'].value, '@') > 0
      THEN split_part(properties['email'].value, '@', 2) END AS domain,
    list_id, page, position
  FROM snap WHERE properties['email'].value IS NOT NULL
),
enriched AS (
  SELECT w.vid, w.domain, {", ".join("o." + c.strip() for c in _ORG_COLS.split(","))}
  FROM with_email w LEFT JOIN (SELECT * FROM latest WHERE organization_found) o ON w.domain = o.domain
)"""


def _money_text(c: str) -> str:
    t = f"CAST({c} AS VARCHAR)"
    return f"CASE WHEN strpos({t}, '.') > 0 THEN rtrim(rtrim({t}, '0'), '.') ELSE {t} END"


UPDATES_CTE = f"""{ENRICHED_CTE},
updates AS (
  SELECT vid, CASE WHEN company_name <> '' THEN company_name END AS company, crunchbase_url,
    {_money_text('total_funding')} AS total_funding, latest_funding_stage,
    {_money_text('annual_revenue')} AS annualrevenue, state
  FROM enriched WHERE vid IS NOT NULL
),
sent AS (
  SELECT * FROM (
    SELECT vid, 'company' AS property, company AS value FROM updates
    UNION ALL SELECT vid, 'crunchbase_url', crunchbase_url FROM updates
    UNION ALL SELECT vid, 'total_funding', total_funding FROM updates
    UNION ALL SELECT vid, 'latest_funding_stage', latest_funding_stage FROM updates
    UNION ALL SELECT vid, 'annualrevenue', annualrevenue FROM updates
    UNION ALL SELECT vid, 'state', state FROM updates
  ) WHERE value IS NOT NULL
),
snap_long AS (
  SELECT vid, k AS property, v.value AS value
  FROM (SELECT vid, unnest(map_keys(properties)) AS k, unnest(map_values(properties)) AS v FROM snap)
)"""

ORG_RESPONSE_PARSE = f"""WITH {PARSED_CTE}
SELECT domain, fetched_at, status, organization_found, {_ORG_COLS} FROM parsed"""

LATEST_ORG_PER_DOMAIN = f"WITH {LATEST_CTE} SELECT * FROM latest"

ENRICHED_CONTACTS = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"

ENRICH_CRM_CONTACTS = f"WITH {UPDATES_CTE} SELECT * FROM updates"

ENRICHMENT_BATCH_FIRST_N = f"""WITH {ENRICHED_CTE}
SELECT CAST(row_number() OVER (ORDER BY list_id, page, position) AS INTEGER) AS rank, vid, email
FROM with_email ORDER BY list_id, page, position LIMIT 20"""

EMAIL_DOMAINS = f"""WITH {ENRICHED_CTE}
SELECT e.domain, count(DISTINCT e.vid) AS contacts,
  EXISTS (SELECT 1 FROM org_responses r WHERE r.status = 200 AND r.domain = e.domain) AS has_response,
  EXISTS (SELECT 1 FROM latest l WHERE l.organization_found AND l.domain = e.domain) AS has_organization
FROM enriched e GROUP BY e.domain"""

DOMAINS_TO_FETCH = f"""WITH {ENRICHED_CTE}
SELECT domain, count(DISTINCT vid) AS contacts FROM enriched e
WHERE domain IS NOT NULL AND domain <> ''
  AND NOT EXISTS (SELECT 1 FROM org_responses r WHERE r.status = 200 AND r.domain = e.domain)
GROUP BY domain"""

FUNDING_STAGE_SUMMARY = f"""WITH {ENRICHED_CTE},
reached AS (SELECT * FROM latest WHERE organization_found AND domain IN (SELECT domain FROM enriched))
SELECT latest_funding_stage, count(*) AS organizations,
  (SELECT count(DISTINCT vid) FROM enriched e WHERE e.domain IN
    (SELECT domain FROM reached r2 WHERE r2.latest_funding_stage IS NOT DISTINCT FROM r.latest_funding_stage)) AS contacts,
  CAST(sum(total_funding) AS DECIMAL(38,2)) AS total_funding
FROM reached r GROUP BY latest_funding_stage"""

CRM_PATCH_CHANGES = f"""WITH {UPDATES_CTE}
SELECT s.vid, s.property, l.value AS old_value, s.value AS new_value
FROM sent s LEFT JOIN snap_long l ON l.vid = s.vid AND l.property = s.property
WHERE l.value IS DISTINCT FROM s.value"""

PATCH_CRM_SNAPSHOT = f"""WITH {UPDATES_CTE}
SELECT coalesce(s.vid, l.vid) AS vid, coalesce(s.property, l.property) AS property,
  CASE WHEN s.vid IS NOT NULL THEN s.value ELSE l.value END AS value
FROM snap_long l FULL OUTER JOIN sent s ON l.vid = s.vid AND l.property = s.property"""

ACCOUNT_ENGAGEMENT = f"""WITH {E_CTE},
{ENRICHED_CTE},
people AS (
  SELECT w.vid, w.domain, {py_strip_sql("s.properties['hs_linkedin_url'].value")} AS link
  FROM with_email w JOIN snap s USING (vid)
)
SELECT o.domain, any_value(o.company_name) AS company_name,
  any_value(o.latest_funding_stage) AS latest_funding_stage, any_value(o.total_funding) AS total_funding,
  count(DISTINCT p.vid) AS contacts,
  count(DISTINCT CASE WHEN e.postUrl IS NOT NULL THEN p.vid END) AS engaged_contacts,
  count(DISTINCT e.postUrl) AS posts, max(e.engaged_at) AS last_engaged_at
FROM latest o JOIN people p ON p.domain = o.domain
LEFT JOIN e ON e.profileLink = p.link AND p.link <> '' AND e.postUrl IS NOT NULL
WHERE o.organization_found GROUP BY o.domain"""

CONTACT_EMPLOYERS = r"""WITH names AS (
  SELECT regexp_replace(trim(regexp_replace(lower(companyName), '[^\p{L}\p{N}]+', ' ', 'g')),
    '( (inc|llc|ltd|gmbh|co))+$', '') AS employer, companyId
  FROM wh_companies
),
found AS (
  SELECT profileLink, employer, names.companyId FROM wh_contacts JOIN names
    ON contains(' ' || regexp_replace(lower(occupation), '[^\p{L}\p{N}]+', ' ', 'g') || ' ', ' ' || employer || ' ')
  WHERE profileLink IS NOT NULL AND employer <> ''
)
SELECT profileLink, employer, min(companyId) AS companyId FROM found GROUP BY profileLink, employer
QUALIFY row_number() OVER (PARTITION BY profileLink ORDER BY length(employer) DESC, employer) = 1"""

SQL = {
    "contact_employers": CONTACT_EMPLOYERS,
    "account_engagement": ACCOUNT_ENGAGEMENT,
    "org_response_parse": ORG_RESPONSE_PARSE,
    "latest_org_per_domain": LATEST_ORG_PER_DOMAIN,
    "enriched_contacts": ENRICHED_CONTACTS,
    "enrich_crm_contacts": ENRICH_CRM_CONTACTS,
    "enrichment_batch_first_n": ENRICHMENT_BATCH_FIRST_N,
    "email_domains": EMAIL_DOMAINS,
    "domains_to_fetch": DOMAINS_TO_FETCH,
    "funding_stage_summary": FUNDING_STAGE_SUMMARY,
    "crm_patch_changes": CRM_PATCH_CHANGES,
    "patch_crm_snapshot": PATCH_CRM_SNAPSHOT,
}
