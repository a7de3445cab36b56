"""Delivery jobs and the reports over the delivery log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.text import utc_date
from leadflow.operators import enrich as en
from leadflow.operators import leads as ld
from leadflow.plans import enrich as enrich_plan
from leadflow.plans import leads as leads_plan
from leadflow.schemas import DELIVERY_LOG
from leadflow.session import checkpoint_root, new_work_dir
from leadflow.sinks.delivery import as_log_rows, deliver, dry_run_sender, is_success
from leadflow.sources.tables import read_table
from leadflow.sources.warehouse import Warehouse


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "delivery_log")


def retry_queue(log: DataFrame) -> DataFrame:
    """Records with no successful attempt, their last outcome and retryability."""
    last = F.struct("attempted_at", "attempt_id")
    per_record = log.groupBy("kind", "record_key").agg(
        F.count("*").alias("attempts"),
        F.bool_or(is_success("kind", "status")).alias("_ok"),
        F.max_by(F.struct("status", "error", "attempted_at", "payload"), last).alias("_last"),
    )
    status = F.col("_last.status")
    return per_record.where(~F.col("_ok")).select(
        "kind",
        "record_key",
        "attempts",
        status.alias("last_status"),
        F.col("_last.error").alias("last_error"),
        F.col("_last.attempted_at").alias("last_attempt_at"),
        (status.isNull() | (status == 429) | (status >= 500)).alias("retryable"),
        F.col("_last.payload").alias("_payload"),
    )


def delivery_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records never delivered; the retryable ones are written as the next outbox."""
    out = new_work_dir(spark, "retry-queue")
    retry_queue(_log(spark, data_dir)).write.parquet(f"{out}/queue")
    queue = spark.read.parquet(f"{out}/queue")
    outbox = queue.where("retryable").select("kind", "record_key", F.col("_payload").alias("payload"))
    outbox.write.parquet(f"{out}/outbox")
    return queue.drop("_payload")


def delivery_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, successes, failures and distinct records per day and kind."""
    log = _log(spark, data_dir)
    ok = is_success("kind", "status")
    return (
        log.groupBy(utc_date("attempted_at").alias("day"), "kind")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(ok).alias("successes"),
            F.count_distinct("record_key").alias("records"),
            F.count_if(F.col("status").isNull()).alias("failed_without_status"),
        )
        .select(
            "day",
            "kind",
            "attempts",
            "successes",
            (F.col("attempts") - F.col("successes")).alias("failures"),
            "records",
            "failed_without_status",
        )
    )


def double_created_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records created more than once: successful creates per key, across runs."""
    created = _log(spark, data_dir).where((F.col("kind") == "create") & (F.col("status") == 201))
    return (
        created.groupBy("record_key")
        .agg(
            F.count("*").alias("successes"),
            F.min("attempted_at").alias("first_at"),
            F.max("attempted_at").alias("last_at"),
            F.count_distinct("run_id").alias("runs"),
        )
        .where(F.col("successes") >= 2)
    )


def deliver_and_log(
    spark: SparkSession, outbox: DataFrame, kind: str, send, log: Warehouse, run_id: int | None = None
) -> DataFrame:
    """Deliver the pending records of ``outbox`` and append every outcome to ``log``.

    Keys the log already shows as delivered are skipped, so rerunning a
    delivery sends only what has not succeeded yet. The outcomes are
    materialised in the checkpoint folder before they are logged, so
    writing the log never calls the sender again.
    """
    checkpoint_root(spark)
    stored = log.read("delivery_log")
    last = stored.agg(F.max("attempt_id").alias("a"), F.max("run_id").alias("r")).first()
    run_id = run_id if run_id is not None else (last.r or 0) + 1
    results = deliver(outbox, kind, send, stored).checkpoint(eager=True)
    log.append("delivery_log", as_log_rows(results, run_id, (last.a or 0) + 1), f"run{run_id:012d}", count=False)
    return results


def delivery_log_store(spark: SparkSession, data_dir: str, purpose: str) -> Warehouse:
    """A delivery log table in a fresh folder, seeded with the landed log."""
    log = Warehouse(spark, new_work_dir(spark, purpose), {"delivery_log": DELIVERY_LOG})
    log.seed("delivery_log", _log(spark, data_dir))
    return log


def deliver_crm_creates(spark: SparkSession, data_dir: str, send=dry_run_sender) -> DataFrame:
    """Send the lead sync's create records once per key and record each outcome.

    Keys the delivery log already shows as created are skipped; the
    outcomes are appended to a copy of the log and returned.
    """
    outbox = ld.create_records_json(leads_plan.lead_sync_records(spark, data_dir))
    return deliver_and_log(spark, outbox, "create", send, delivery_log_store(spark, data_dir, "deliver-creates"))


def deliver_crm_patches(spark: SparkSession, data_dir: str, send=dry_run_sender) -> DataFrame:
    """Send the enrichment's update records as partial updates and record each outcome."""
    outbox = en.update_records_json(enrich_plan.enrich_updates(spark, data_dir))
    return deliver_and_log(spark, outbox, "patch", send, delivery_log_store(spark, data_dir, "deliver-patches"))
