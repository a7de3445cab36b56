"""Reference SQL (DuckDB dialect) for the delivery log reports."""

from __future__ import annotations

_OK = "((kind = 'create' AND status = 201) OR (kind = 'patch' AND status BETWEEN 200 AND 299))"

DELIVERY_RETRY_QUEUE = f"""
WITH r AS (
  SELECT kind, record_key, count(*) AS attempts, bool_or(coalesce({_OK}, false)) AS ok
  FROM delivery_log GROUP BY 1, 2
),
last AS (
  SELECT kind, record_key, status AS last_status, error AS last_error, attempted_at AS last_attempt_at
  FROM delivery_log
  QUALIFY row_number() OVER (PARTITION BY kind, record_key ORDER BY attempted_at DESC, attempt_id DESC) = 1
)
SELECT r.kind, r.record_key, attempts, last_status, last_error, last_attempt_at,
  (last_status IS NULL OR last_status = 429 OR last_status >= 500) AS retryable
FROM r JOIN last ON last.kind = r.kind AND last.record_key IS NOT DISTINCT FROM r.record_key
WHERE NOT ok"""

DELIVERY_OUTCOMES_DAILY = f"""
SELECT CAST(attempted_at AS DATE) AS day, kind, count(*) AS attempts,
  count(*) FILTER (WHERE {_OK}) AS successes, count(*) - count(*) FILTER (WHERE {_OK}) AS failures,
  count(DISTINCT record_key) AS records, count(*) FILTER (WHERE status IS NULL) AS failed_without_status
FROM delivery_log GROUP BY 1, 2"""

DOUBLE_CREATED_CONTACTS = """
SELECT record_key, count(*) AS successes, min(attempted_at) AS first_at, max(attempted_at) AS last_at,
  count(DISTINCT run_id) AS runs
FROM delivery_log WHERE kind = 'create' AND status = 201
GROUP BY 1 HAVING count(*) >= 2"""

SQL = {
    "delivery_retry_queue": DELIVERY_RETRY_QUEUE,
    "delivery_outcomes_daily": DELIVERY_OUTCOMES_DAILY,
    "double_created_contacts": DOUBLE_CREATED_CONTACTS,
}
