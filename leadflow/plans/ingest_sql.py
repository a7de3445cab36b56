"""Reference SQL (DuckDB dialect) for the ingest-side queries.

Each constant states a query's result directly over the landed tables,
registered as views under their table names. Tests compare the Spark plans
with these statements.
"""

from __future__ import annotations

from leadflow.functions.text import PY_WHITESPACE
from leadflow.schemas import NULL_TOKENS

# Python's default strip set as a DuckDB character-list expression.
WHITESPACE_CHARS = "||".join(f"chr({ord(c)})" for c in PY_WHITESPACE)
TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _nulled(c: str) -> str:
    return f"CASE WHEN {c} IN ({TOKENS}) THEN NULL ELSE {c} END AS {c}"


def py_strip_sql(expr: str) -> str:
    return f"trim({expr}, {WHITESPACE_CHARS})"


def slug_sql(expr: str) -> str:
    return f"lower(regexp_replace({py_strip_sql(expr)}, '[ ,.]', '', 'g'))"


# E: the export with null tokens applied.
E_CTE = f"""e AS (
  SELECT export_id, row_no, exported_at, sourceUserId,
    {_nulled('name')}, {_nulled('occupation')}, {_nulled('profileLink')}, {_nulled('degree')},
    {_nulled('reactionType')}, {_nulled('postUrl')}, {_nulled('companyName')},
    {_nulled('companyUrl')}, {_nulled('followersCount')}, engaged_at
  FROM engagements
)"""

J_CTE = f"""{E_CTE},
j AS (
  SELECT e.*, l.sheet_row, l.post AS postName, l.id AS postId, 'LinkedIn' AS platform
  FROM e LEFT JOIN post_links l ON e.postUrl = l.link
)"""

WINNERS_CTE = f"""{J_CTE},
comp AS (SELECT *, {slug_sql('companyName')} AS companyId FROM j),
winners AS (
  SELECT companyId, companyName, companyUrl, followersCount, export_id, row_no, sheet_row
  FROM comp
  WHERE companyId IS NOT NULL AND companyName IS NOT NULL AND companyUrl IS NOT NULL
    AND followersCount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY companyUrl ORDER BY export_id, row_no, sheet_row NULLS FIRST) = 1
)"""

READ_ENGAGEMENTS = f"WITH {E_CTE} SELECT * FROM e"

ENGAGEMENT_POST_JOIN = f"""WITH {J_CTE}
SELECT export_id, row_no, sheet_row, profileLink, postUrl, postId, postName, platform FROM j"""

BUILD_COMPANIES = f"""WITH {WINNERS_CTE}
SELECT companyId, companyName, companyUrl, followersCount FROM winners"""

_CONTACTS_BODY = """firsts AS (
  SELECT * FROM j
  QUALIFY row_number() OVER (PARTITION BY profileLink ORDER BY export_id, row_no, sheet_row NULLS FIRST) = 1
),
contacts AS (
  SELECT sourceUserId, name, occupation, profileLink, degree, companyUrl, postId, reactionType,
    platform, CAST(NULL AS VARCHAR) AS companyId, companyName
  FROM firsts f
  WHERE NOT EXISTS (
    SELECT 1 FROM winners w
    WHERE w.export_id = f.export_id AND w.row_no = f.row_no
      AND w.sheet_row IS NOT DISTINCT FROM f.sheet_row)
)"""

_CONTACT_COLS = (
    "sourceUserId, name, occupation, profileLink, degree, companyUrl, postId, reactionType, platform, companyId"
)

BUILD_CONTACTS = f"""WITH {WINNERS_CTE},
{_CONTACTS_BODY}
SELECT {_CONTACT_COLS} FROM contacts"""

BUILD_CONTACTS_STRICT = f"""WITH {WINNERS_CTE},
{_CONTACTS_BODY}
SELECT {_CONTACT_COLS} FROM contacts WHERE companyName IS NULL AND companyUrl IS NULL"""

_POSTS_CTE = f"""{J_CTE},
posts AS (
  SELECT postUrl, platform, postId, postName FROM j
  QUALIFY row_number() OVER (PARTITION BY postUrl ORDER BY export_id, row_no, sheet_row NULLS FIRST) = 1
)"""

BUILD_POSTS = f"WITH {_POSTS_CTE} SELECT * FROM posts"

NEW_CONTACTS = f"""WITH {WINNERS_CTE},
{_CONTACTS_BODY}
SELECT {_CONTACT_COLS} FROM contacts c
WHERE NOT EXISTS (SELECT 1 FROM wh_contacts s WHERE s.profileLink = c.profileLink)"""

NEW_COMPANIES = f"""WITH {WINNERS_CTE}
SELECT companyId, companyName, companyUrl, followersCount FROM winners w
WHERE NOT EXISTS (SELECT 1 FROM wh_companies s WHERE s.companyId = w.companyId)"""

NEW_POSTS = f"""WITH {_POSTS_CTE}
SELECT * FROM posts p WHERE NOT EXISTS (SELECT 1 FROM wh_posts s WHERE s.postUrl = p.postUrl)"""

COMPANY_SLUG_COLLISIONS = f"""WITH {E_CTE},
c AS (
  SELECT {slug_sql('companyName')} AS companyId, companyUrl FROM e
  WHERE companyName IS NOT NULL AND companyUrl IS NOT NULL AND followersCount IS NOT NULL
)
SELECT companyId, count(DISTINCT companyUrl) AS pages, list_sort(list(DISTINCT companyUrl)) AS urls
FROM c WHERE companyId IS NOT NULL
GROUP BY companyId HAVING count(DISTINCT companyUrl) >= 2"""

STORED_KEY_DUPLICATES = """
SELECT 'contacts' AS table_name, profileLink AS key_value, count(*) AS rows,
  count(*) - count(DISTINCT (sourceUserId, name, occupation, profileLink, degree, companyUrl,
    postId, reactionType, platform, companyId)) AS exact_copies
FROM wh_contacts GROUP BY profileLink HAVING count(*) >= 2
UNION ALL
SELECT 'companies', companyId, count(*),
  count(*) - count(DISTINCT (companyId, companyName, companyUrl, followersCount))
FROM wh_companies GROUP BY companyId HAVING count(*) >= 2
UNION ALL
SELECT 'posts', postUrl, count(*),
  count(*) - count(DISTINCT (postUrl, platform, postId, postName))
FROM wh_posts GROUP BY postUrl HAVING count(*) >= 2"""

COMPANY_FOLLOWERS_PARSED = f"""WITH {E_CTE},
p AS (
  SELECT companyUrl, export_id, row_no, exported_at, trim(followersCount) AS t FROM e
  WHERE companyUrl IS NOT NULL
    AND regexp_full_match(trim(followersCount), '([0-9]+|[0-9]{{1,3}}(,[0-9]{{3}})+) followers?')
)
SELECT companyUrl, CAST(replace(split_part(t, ' ', 1), ',', '') AS BIGINT) AS followers,
  exported_at AS as_of
FROM p
QUALIFY row_number() OVER (PARTITION BY companyUrl ORDER BY export_id DESC, row_no DESC) = 1"""

ENGAGEMENT_ROW_QUARANTINE = f"""WITH {E_CTE},
pos AS (
  SELECT export_id, row_no, count(*) AS copies, bool_or(profileLink IS NULL) AS no_link,
    bool_or(postUrl IS NULL) AS no_post
  FROM e GROUP BY 1, 2
)
SELECT export_id, row_no, 'null_profile_link' AS reason, copies FROM pos WHERE no_link
UNION ALL SELECT export_id, row_no, 'null_post_url', copies FROM pos WHERE no_post
UNION ALL SELECT export_id, row_no, 'repeated_line', copies FROM pos WHERE copies > 1"""

INGEST_ENGAGEMENTS = f"""
SELECT 'contacts' AS table_name, (SELECT count(*) FROM ({NEW_CONTACTS})) AS rows_loaded
UNION ALL SELECT 'companies', (SELECT count(*) FROM ({NEW_COMPANIES}))
UNION ALL SELECT 'posts', (SELECT count(*) FROM ({NEW_POSTS}))"""

REFRESH_COMPANY_FOLLOWERS = f"""WITH {E_CTE},
latest AS (
  SELECT {slug_sql('companyName')} AS companyId, companyName, companyUrl, followersCount FROM e
  WHERE companyName IS NOT NULL AND companyUrl IS NOT NULL AND followersCount IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY companyUrl ORDER BY export_id DESC, row_no DESC) = 1
)
SELECT s.companyId, s.companyName, s.companyUrl, coalesce(l.followersCount, s.followersCount) AS followersCount
FROM wh_companies s LEFT JOIN latest l ON l.companyUrl = s.companyUrl
UNION ALL
SELECT companyId, companyName, companyUrl, followersCount FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM wh_companies s WHERE s.companyUrl = l.companyUrl)"""

BACKFILL_POST_NAMES = """WITH entry AS (
  SELECT link, post, id FROM post_links
  QUALIFY row_number() OVER (PARTITION BY link ORDER BY sheet_row) = 1
)
SELECT p.postUrl, p.platform,
  CASE WHEN en.link IS NOT NULL AND (p.postId IS NULL OR p.postId = '') THEN en.id ELSE p.postId END AS postId,
  CASE WHEN en.link IS NOT NULL AND (p.postName IS NULL OR p.postName = '') THEN en.post ELSE p.postName END
    AS postName
FROM wh_posts p LEFT JOIN entry en ON en.link = p.postUrl"""

WAREHOUSE_QUERY = """
SELECT platform, count(DISTINCT profileLink) AS people, count(DISTINCT postId) AS engaged_posts,
  (SELECT count(DISTINCT postUrl) FROM wh_posts) AS stored_posts,
  (SELECT count(DISTINCT companyId) FROM wh_companies) AS stored_companies
FROM wh_contacts GROUP BY platform"""

SQL = {
    "read_engagements": READ_ENGAGEMENTS,
    "engagement_post_join": ENGAGEMENT_POST_JOIN,
    "build_companies": BUILD_COMPANIES,
    "build_contacts": BUILD_CONTACTS,
    "build_contacts_strict": BUILD_CONTACTS_STRICT,
    "build_posts": BUILD_POSTS,
    "new_contacts": NEW_CONTACTS,
    "new_companies": NEW_COMPANIES,
    "new_posts": NEW_POSTS,
    "company_slug_collisions": COMPANY_SLUG_COLLISIONS,
    "stored_key_duplicates": STORED_KEY_DUPLICATES,
    "company_followers_parsed": COMPANY_FOLLOWERS_PARSED,
    "engagement_row_quarantine": ENGAGEMENT_ROW_QUARANTINE,
    "ingest_engagements": INGEST_ENGAGEMENTS,
    "refresh_company_followers": REFRESH_COMPANY_FOLLOWERS,
    "backfill_post_names": BACKFILL_POST_NAMES,
    "warehouse_query": WAREHOUSE_QUERY,
}
