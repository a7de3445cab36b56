"""Reference SQL (DuckDB dialect) for the reports on sales stages."""

from __future__ import annotations

from leadflow.plans.crm_sql import SNAPSHOT_CTE
from leadflow.plans.ingest_sql import E_CTE, py_strip_sql

STAGE_TRANSITIONS = """WITH marked AS (
  SELECT *, lag(stage) OVER (PARTITION BY vid ORDER BY changed_at, change_id) AS before
  FROM crm_stage_changes WHERE stage <> ''
),
visits AS (
  SELECT vid, stage AS from_stage, lead(stage) OVER w AS to_stage,
    epoch_us(lead(changed_at) OVER w) - epoch_us(changed_at) AS length
  FROM marked WHERE stage IS DISTINCT FROM before
  WINDOW w AS (PARTITION BY vid ORDER BY changed_at, change_id)
)
SELECT from_stage, to_stage, count(*) AS visits, count(DISTINCT vid) AS contacts,
  median(length) / 86400000000 AS median_days
FROM visits GROUP BY from_stage, to_stage"""

QUALIFIED_POST_CREDIT = f"""WITH {E_CTE},
{SNAPSHOT_CTE},
q AS (SELECT vid, min(changed_at) AS qualified_at FROM crm_stage_changes WHERE stage = 'Qualified' GROUP BY vid),
touches AS (
  SELECT vid, postUrl, min(engaged_at) AS touched_at
  FROM (SELECT vid, {py_strip_sql("properties['hs_linkedin_url'].value")} AS link FROM snap)
  JOIN q USING (vid) JOIN e ON profileLink = link AND engaged_at <= qualified_at
  WHERE link <> '' AND postUrl IS NOT NULL GROUP BY vid, postUrl
),
per_contact AS (
  SELECT vid, count(*) AS posts, first(postUrl ORDER BY touched_at, postUrl) AS first_post,
    first(postUrl ORDER BY touched_at DESC, postUrl) AS last_post
  FROM touches GROUP BY vid
)
SELECT postUrl, count(*) AS contacts, count(*) FILTER (WHERE postUrl = first_post) AS first_touches,
  count(*) FILTER (WHERE postUrl = last_post) AS last_touches, sum(1 / posts) AS credit
FROM touches JOIN per_contact USING (vid) GROUP BY postUrl"""

SQL = {
    "stage_transitions": STAGE_TRANSITIONS,
    "qualified_post_credit": QUALIFIED_POST_CREDIT,
}
