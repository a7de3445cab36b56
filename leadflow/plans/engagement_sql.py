"""Reference SQL (DuckDB dialect) for the engagement reports."""

from __future__ import annotations

from leadflow.plans.ingest_sql import E_CTE, TOKENS, py_strip_sql, slug_sql

PP_CTE = f"""{E_CTE},
pp AS (SELECT * FROM e WHERE profileLink IS NOT NULL AND postUrl IS NOT NULL)"""

FACTS_CTE = f"""{PP_CTE},
last_line AS (
  SELECT profileLink, postUrl, reactionType FROM pp
  QUALIFY row_number() OVER (PARTITION BY profileLink, postUrl ORDER BY export_id DESC, row_no DESC) = 1
),
facts AS (
  SELECT a.profileLink, a.postUrl, l.reactionType, a.first_export_id, a.last_export_id, a.exports,
    a.first_engaged_at
  FROM (SELECT profileLink, postUrl, min(export_id) AS first_export_id, max(export_id) AS last_export_id,
          count(DISTINCT export_id) AS exports, min(engaged_at) AS first_engaged_at
        FROM pp GROUP BY 1, 2) a
  JOIN last_line l USING (profileLink, postUrl)
)"""

REACTION_FACTS = f"WITH {FACTS_CTE} SELECT * FROM facts"

REACTION_MIX_PER_POST = f"""WITH {FACTS_CTE}
SELECT postUrl, reactionType, count(*) AS engagers FROM facts GROUP BY 1, 2"""

POST_ENGAGEMENT_SUMMARY = f"""WITH {E_CTE},
entry AS (
  SELECT link, post FROM post_links
  QUALIFY row_number() OVER (PARTITION BY link ORDER BY sheet_row) = 1
)
SELECT p.postUrl, entry.post AS post_name, p.lines, p.engagers, p.company_pages
FROM (SELECT postUrl, count(*) AS lines, count(DISTINCT profileLink) AS engagers,
        count(DISTINCT companyUrl) AS company_pages
      FROM e WHERE postUrl IS NOT NULL GROUP BY postUrl) p
LEFT JOIN entry ON entry.link = p.postUrl"""

TOP_POSTS_BY_ENGAGERS = f"""WITH {E_CTE}
SELECT CAST(row_number() OVER (ORDER BY engagers DESC, postUrl) AS INTEGER) AS rank, postUrl, engagers
FROM (SELECT postUrl, count(DISTINCT profileLink) AS engagers FROM e WHERE postUrl IS NOT NULL GROUP BY 1)
ORDER BY engagers DESC, postUrl LIMIT 10"""

REPEAT_ENGAGERS = f"""WITH {FACTS_CTE}
SELECT f.profileLink, f.posts, s.first_engaged_at, s.last_engaged_at
FROM (SELECT profileLink, count(*) AS posts FROM facts GROUP BY 1 HAVING count(*) >= 2) f
LEFT JOIN (SELECT profileLink, min(engaged_at) AS first_engaged_at, max(engaged_at) AS last_engaged_at
           FROM e WHERE profileLink IS NOT NULL GROUP BY 1) s USING (profileLink)"""

ENGAGER_POST_HISTORY = f"""WITH {PP_CTE},
firsts AS (
  SELECT profileLink, postUrl, export_id, row_no FROM pp
  QUALIFY row_number() OVER (PARTITION BY profileLink, postUrl ORDER BY export_id, row_no) = 1
)
SELECT profileLink, list(postUrl ORDER BY export_id, row_no) AS posts FROM firsts GROUP BY 1"""

COMPANY_ENGAGEMENT_ROLLUP = f"""WITH {E_CTE},
c AS (SELECT {slug_sql('companyName')} AS companyId, companyUrl, postUrl FROM e
      WHERE companyName IS NOT NULL AND companyUrl IS NOT NULL)
SELECT companyId, count(DISTINCT companyUrl) AS pages, count(DISTINCT postUrl) AS posts, count(*) AS lines
FROM c WHERE companyId <> '' GROUP BY 1"""

DEGREE_MIX_PER_POST = f"""WITH {PP_CTE},
last_line AS (
  SELECT postUrl, degree FROM pp
  QUALIFY row_number() OVER (PARTITION BY profileLink, postUrl ORDER BY export_id DESC, row_no DESC) = 1
)
SELECT postUrl, degree, count(*) AS engagers FROM last_line GROUP BY 1, 2"""

NEW_ENGAGERS_PER_EXPORT = f"""WITH {E_CTE},
firsts AS (SELECT profileLink, min(export_id) AS export_id FROM e WHERE profileLink IS NOT NULL GROUP BY 1)
SELECT x.export_id, x.exported_at, x.lines, x.engagers,
  (SELECT count(*) FROM firsts f WHERE f.export_id = x.export_id) AS new_engagers
FROM (SELECT export_id, min(exported_at) AS exported_at, count(*) AS lines,
        count(DISTINCT profileLink) AS engagers FROM e GROUP BY 1) x"""

_RAW_STRINGS = (
    "name", "occupation", "profileLink", "degree", "reactionType", "postUrl", "companyName",
    "companyUrl", "followersCount",
)

EXPORT_QUALITY_REPORT = f"""WITH {E_CTE},
tok AS (
  SELECT export_id,
    CAST(sum({" + ".join(f"(CASE WHEN {c} IN ({TOKENS}) THEN 1 ELSE 0 END)" for c in _RAW_STRINGS)}) AS BIGINT)
      AS null_token_cells
  FROM engagements GROUP BY 1
)
SELECT x.export_id, count(*) AS lines, count(DISTINCT row_no) AS positions,
  count(*) - count(DISTINCT row_no) AS repeated_lines, any_value(tok.null_token_cells) AS null_token_cells,
  count(*) FILTER (WHERE profileLink IS NULL) AS null_profile_links,
  count(*) FILTER (WHERE postUrl IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM post_links l WHERE l.link = x.postUrl)) AS unknown_posts,
  count(*) FILTER (WHERE companyUrl IS NOT NULL) AS company_rows
FROM e x JOIN tok USING (export_id) GROUP BY x.export_id"""

LATE_ENGAGEMENTS = f"""WITH {E_CTE}
SELECT DISTINCT export_id, row_no, profileLink, postUrl,
  (epoch_us(exported_at) - epoch_us(engaged_at)) / 3600000000.0 AS delay_hours
FROM e WHERE engaged_at IS NOT NULL AND exported_at - engaged_at > INTERVAL 7 DAY"""

REACTION_CHANGES = f"""WITH {PP_CTE},
d AS (SELECT DISTINCT profileLink, postUrl, export_id, row_no, reactionType FROM pp WHERE reactionType IS NOT NULL),
l AS (SELECT *, lag(reactionType) OVER (PARTITION BY profileLink, postUrl ORDER BY export_id, row_no) AS prev FROM d)
SELECT profileLink, postUrl, export_id, row_no, prev AS from_reaction, reactionType AS to_reaction
FROM l WHERE prev IS NOT NULL AND prev <> reactionType"""

POST_ENGAGEMENT_GROWTH = f"""WITH {PP_CTE},
present AS (SELECT DISTINCT postUrl, export_id FROM pp),
firsts AS (SELECT postUrl, profileLink, min(export_id) AS export_id FROM pp GROUP BY 1, 2)
SELECT p.postUrl, p.export_id,
  (SELECT count(*) FROM firsts f WHERE f.postUrl = p.postUrl AND f.export_id = p.export_id) AS new_engagers,
  (SELECT count(*) FROM firsts f WHERE f.postUrl = p.postUrl AND f.export_id <= p.export_id) AS cumulative_engagers
FROM present p"""


def _norm(expr: str) -> str:
    return f"lower(regexp_replace(split_part({py_strip_sql(expr)}, '?', 1), '/+$', ''))"


PROFILE_LINK_VARIANTS = f"""WITH {E_CTE}
SELECT {_norm('profileLink')} AS normalized_link, list_sort(list(DISTINCT profileLink)) AS variants,
  count(*) AS lines
FROM e WHERE profileLink IS NOT NULL GROUP BY 1 HAVING count(DISTINCT profileLink) >= 2"""

POST_LOOKUP_GAPS = f"""WITH {E_CTE},
p AS (SELECT postUrl, count(*) AS lines FROM e WHERE postUrl IS NOT NULL GROUP BY 1),
s AS (SELECT link, count(*) AS listed, arg_min(id, sheet_row) AS first_id FROM post_links GROUP BY 1)
SELECT postUrl, 'not_in_sheet' AS gap, lines FROM p WHERE postUrl NOT IN (SELECT link FROM s)
UNION ALL
SELECT postUrl, 'blank_id', lines FROM p JOIN s ON s.link = p.postUrl WHERE s.first_id = ''
UNION ALL
SELECT postUrl, 'listed_twice', lines FROM p JOIN s ON s.link = p.postUrl WHERE s.listed >= 2"""

SQL = {
    "reaction_facts": REACTION_FACTS,
    "reaction_mix_per_post": REACTION_MIX_PER_POST,
    "post_engagement_summary": POST_ENGAGEMENT_SUMMARY,
    "top_posts_by_engagers": TOP_POSTS_BY_ENGAGERS,
    "repeat_engagers": REPEAT_ENGAGERS,
    "engager_post_history": ENGAGER_POST_HISTORY,
    "company_engagement_rollup": COMPANY_ENGAGEMENT_ROLLUP,
    "degree_mix_per_post": DEGREE_MIX_PER_POST,
    "new_engagers_per_export": NEW_ENGAGERS_PER_EXPORT,
    "export_quality_report": EXPORT_QUALITY_REPORT,
    "late_engagements": LATE_ENGAGEMENTS,
    "reaction_changes": REACTION_CHANGES,
    "post_engagement_growth": POST_ENGAGEMENT_GROWTH,
    "profile_link_variants": PROFILE_LINK_VARIANTS,
    "post_lookup_gaps": POST_LOOKUP_GAPS,
}
