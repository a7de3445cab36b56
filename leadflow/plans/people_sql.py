"""Reference SQL (DuckDB dialect) for headline history, identity clusters and audience overlap."""

from __future__ import annotations

from leadflow.plans.crm_sql import CRM_PROPERTY_LONG, SNAPSHOT_CTE
from leadflow.plans.ingest_sql import E_CTE, py_strip_sql

CONTACT_HEADLINE_HISTORY = f"""WITH {E_CTE},
l AS (
  SELECT DISTINCT profileLink, export_id, row_no, occupation, exported_at FROM e
  WHERE profileLink IS NOT NULL AND occupation IS NOT NULL
),
f AS (
  SELECT *, lag(occupation) OVER (PARTITION BY profileLink ORDER BY export_id, row_no) AS prev FROM l
),
s AS (SELECT * FROM f WHERE prev IS NULL OR prev <> occupation)
SELECT profileLink, occupation, export_id AS from_export_id, row_no AS from_row_no,
  exported_at AS valid_from,
  lead(exported_at) OVER (PARTITION BY profileLink ORDER BY export_id, row_no) AS valid_to,
  lead(row_no) OVER (PARTITION BY profileLink ORDER BY export_id, row_no) IS NULL AS is_current
FROM s"""

POST_AUDIENCE_OVERLAP = f"""WITH {E_CTE},
a AS (SELECT DISTINCT postUrl, profileLink FROM e WHERE postUrl IS NOT NULL AND profileLink IS NOT NULL),
n AS (SELECT postUrl, count(*) AS n FROM a GROUP BY 1),
s AS (
  SELECT x.postUrl AS post_a, y.postUrl AS post_b, count(*) AS shared
  FROM a x JOIN a y ON x.profileLink = y.profileLink AND x.postUrl < y.postUrl GROUP BY 1, 2
)
SELECT post_a, post_b, shared, shared / (na.n + nb.n - shared) AS jaccard
FROM s JOIN n na ON na.postUrl = post_a JOIN n nb ON nb.postUrl = post_b"""

# Identity components by recursive reachability over the (small) test graph.
CONTACT_IDENTITY_CLUSTERS = f"""WITH RECURSIVE {E_CTE},
{SNAPSHOT_CTE},
c AS (
  SELECT 'vid:' || CAST(vid AS VARCHAR) AS v,
    {py_strip_sql("properties['hs_linkedin_url'].value")} AS url,
    lower({py_strip_sql("properties['email'].value")}) AS email
  FROM complete_entries WHERE vid IS NOT NULL
),
edges AS (
  SELECT v AS a, 'link:' || url AS b FROM c WHERE url IS NOT NULL AND url <> ''
  UNION SELECT 'link:' || url, v FROM c WHERE url IS NOT NULL AND url <> ''
  UNION SELECT x.v, y.v FROM c x JOIN c y ON x.email = y.email
    WHERE x.email <> '' AND strpos(x.email, '@') > 0 AND x.v <> y.v
),
nodes AS (
  SELECT DISTINCT v AS node FROM c
  UNION SELECT 'link:' || url FROM c WHERE url IS NOT NULL AND url <> ''
  UNION SELECT 'link:' || profileLink FROM e WHERE profileLink IS NOT NULL
),
reach(node, other) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT r.node, ed.b FROM reach r JOIN edges ed ON ed.a = r.other
),
cl AS (SELECT node, min(other) AS cluster FROM reach GROUP BY node)
SELECT node, cluster, count(*) OVER (PARTITION BY cluster) AS size FROM cl"""

IDENTITY_CLUSTER_SUMMARY = f"""WITH {E_CTE}, nodes AS ({CONTACT_IDENTITY_CLUSTERS})
SELECT cluster, count(*) FILTER (WHERE node LIKE 'vid:%') AS vids, count(*) FILTER (WHERE node LIKE 'link:%') AS links,
  count(*) FILTER (WHERE node IN (SELECT 'link:' || profileLink FROM e WHERE profileLink IS NOT NULL)) AS engaged_links
FROM nodes WHERE size > 1 GROUP BY cluster"""

CRM_TITLE_UPDATES = f"""WITH {E_CTE},
{SNAPSHOT_CTE},
c AS (
  SELECT vid, {py_strip_sql("properties['hs_linkedin_url'].value")} AS url, properties['jobtitle'].value AS old_title
  FROM snap
),
h AS (
  SELECT profileLink, occupation, exported_at FROM e WHERE occupation IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY profileLink ORDER BY export_id DESC, row_no DESC) = 1
)
SELECT vid, old_title, occupation AS new_title, exported_at AS seen_at
FROM c JOIN h ON url = profileLink WHERE url <> '' AND old_title IS DISTINCT FROM occupation"""

MERGE_CRM_CONTACTS = f"""WITH nodes AS ({CONTACT_IDENTITY_CLUSTERS}),
people AS (
  SELECT CAST(node[5:] AS BIGINT) AS source_vid, min(CAST(node[5:] AS BIGINT)) OVER (PARTITION BY cluster) AS survivor
  FROM nodes WHERE node LIKE 'vid:%'
),
properties AS ({CRM_PROPERTY_LONG})
SELECT survivor AS vid, property, value, source_vid
FROM properties JOIN people ON vid = source_vid
WHERE value <> '' AND property <> 'hs_object_id'
QUALIFY row_number() OVER (PARTITION BY survivor, property ORDER BY source_vid) = 1"""

SQL = {
    "merge_crm_contacts": MERGE_CRM_CONTACTS,
    "identity_cluster_summary": IDENTITY_CLUSTER_SUMMARY,
    "crm_title_updates": CRM_TITLE_UPDATES,
    "contact_headline_history": CONTACT_HEADLINE_HISTORY,
    "post_audience_overlap": POST_AUDIENCE_OVERLAP,
    "contact_identity_clusters": CONTACT_IDENTITY_CLUSTERS,
}
