"""Deliver outbox records to the CRM and report the outcome of each.

Sending is the only per-row Python in the pipeline. Records are deduplicated
per key and keys that already succeeded (according to the delivery log) are
skipped, then ``mapInPandas`` hands Arrow batches to a caller-supplied
``send``. The partition count bounds how many calls run at once, and every
call carries the record key, which a CRM can use as an idempotency key when a
task is retried.
"""

from __future__ import annotations

import json
import sys
from typing import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.operators.relational import keep_first

# The send loop runs in Python workers; shipping this module's functions by
# value spares executors from having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# send(kind, record_key, payload) -> (status or None, error text or None)
Sender = Callable[[str, str, str], tuple]

RESULT_SCHEMA = (
    "kind string, record_key string, payload string, status int, ok boolean, error string, "
    "attempted_at timestamp"
)


def is_success(kind, status) -> F.Column:
    """A create succeeds with 201, a patch with any 2xx status."""
    kind = F.col(kind) if isinstance(kind, str) else kind
    status = F.col(status) if isinstance(status, str) else status
    return F.coalesce(
        ((kind == "create") & (status == 201)) | ((kind == "patch") & status.between(200, 299)),
        F.lit(False),
    )


def dry_run_sender(kind: str, record_key: str, payload: str) -> tuple:
    """A sender that checks records without calling any service.

    A record is accepted (201 for create, 200 for patch) when its payload is
    a JSON object holding a "properties" object and it has a key; otherwise
    it is rejected with 400 and the reason. Useful to validate an outbox
    before a real delivery run.
    """
    ok_status = 201 if kind == "create" else 200
    if record_key is None:
        return 400, "missing record key"
    try:
        doc = json.loads(payload)
    except (TypeError, ValueError) as exc:
        return 400, f"payload is not JSON: {exc}"
    if not isinstance(doc, dict) or not isinstance(doc.get("properties"), dict):
        return 400, "payload has no properties object"
    return ok_status, None


def _send_batches(kind: str, send: Sender):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, oks, errors, times = [], [], [], []
            for key, payload in zip(batch["record_key"], batch["payload"]):
                try:
                    status, error = send(kind, key, payload)
                except Exception as exc:
                    status, error = None, f"{type(exc).__name__}: {exc}"
                ok = status is not None and (
                    status == 201 if kind == "create" else 200 <= int(status) <= 299
                )
                statuses.append(status)
                oks.append(ok)
                errors.append(None if ok else (error or f"status {status}"))
                times.append(pd.Timestamp.now(tz="UTC"))
            yield pd.DataFrame(
                {
                    "kind": kind,
                    "record_key": batch["record_key"],
                    "payload": batch["payload"],
                    "status": pd.array(statuses, dtype="Int32"),
                    "ok": oks,
                    "error": errors,
                    "attempted_at": times,
                }
            )

    return run


def pending_records(outbox: DataFrame, delivery_log: DataFrame | None, kind: str) -> DataFrame:
    """One record per key, leaving out what the log shows as already delivered.

    A create is done once its key succeeded; a patch is done only when the
    same payload succeeded, so changed values are sent again.
    """
    one = keep_first(outbox, ["record_key"], ["payload"], ["record_key", "payload"])
    if delivery_log is None:
        return one
    done = delivery_log.where((F.col("kind") == kind) & is_success("kind", "status")).select(
        F.col("record_key").alias("_done_key"), F.col("payload").alias("_done_payload")
    )
    cond = one["record_key"].eqNullSafe(done["_done_key"])
    if kind == "create":
        done = done.select("_done_key").distinct()
    else:
        done = done.distinct()
        cond = one["record_key"].eqNullSafe(done["_done_key"]) & (one["payload"] == done["_done_payload"])
    return one.join(done, cond, "left_anti")


def deliver(
    outbox: DataFrame,
    kind: str,
    send: Sender = dry_run_sender,
    delivery_log: DataFrame | None = None,
    concurrency: int = 8,
) -> DataFrame:
    """Send each pending record once and return one result row per record."""
    pending = pending_records(outbox, delivery_log, kind).repartition(concurrency)
    return pending.mapInPandas(_send_batches(kind, send), RESULT_SCHEMA)


def as_log_rows(results: DataFrame, run_id: int, first_attempt_id: int) -> DataFrame:
    """Delivery results in the delivery log's shape, with fresh attempt ids.

    Ids are ``first_attempt_id`` plus a per-partition increasing id: unique
    and rising within the run, assigned once when the results are written.
    """
    return results.select(
        (F.lit(first_attempt_id).cast("bigint") + F.monotonically_increasing_id()).alias("attempt_id"),
        F.lit(run_id).cast("bigint").alias("run_id"),
        "kind",
        "record_key",
        "payload",
        "status",
        "error",
        "attempted_at",
    )
