"""Reference SQL (DuckDB dialect) for the erasure report."""

from __future__ import annotations

from leadflow.plans.ingest_sql import py_strip_sql


def _norm(expr: str) -> str:
    return f"lower(regexp_replace(split_part({py_strip_sql(expr)}, '?', 1), '/+$', ''))"


ERASE_CONTACTS = f"""WITH c AS (
  SELECT c.vid AS vid, c.properties['organic_social_stage'].value AS stage,
    {_norm("c.properties['hs_linkedin_url'].value")} AS link
  FROM (SELECT unnest(contacts) AS c FROM crm_pages)
),
asked AS (SELECT DISTINCT vid FROM c WHERE stage = 'Closed Lost' AND vid IS NOT NULL),
l AS (SELECT DISTINCT link FROM c WHERE link <> '' AND vid IN (FROM asked)),
v AS (FROM asked UNION SELECT vid FROM c WHERE vid IS NOT NULL AND link IN (FROM l)),
hits AS (
  SELECT 'engagements' AS table_name, {_norm("profileLink")} IN (FROM l) AS gone FROM engagements
  UNION ALL SELECT 'wh_contacts', {_norm("profileLink")} IN (FROM l) FROM wh_contacts
  UNION ALL SELECT 'crm_pages', vid IN (FROM v) FROM c
  UNION ALL SELECT 'delivery_log', CASE kind WHEN 'create' THEN {_norm("record_key")} IN (FROM l)
    WHEN 'patch' THEN record_key IN (SELECT CAST(vid AS VARCHAR) FROM v) END FROM delivery_log
)
SELECT table_name, count(*) FILTER (WHERE gone) AS rows_removed,
  count(*) FILTER (WHERE gone IS NOT TRUE) AS rows_kept
FROM hits GROUP BY table_name"""

SQL = {"erase_contacts": ERASE_CONTACTS}
