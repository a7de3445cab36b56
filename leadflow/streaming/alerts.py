"""Alert sales when a contact they already approached reacts to a further post.

The stream's state holds which people were seen on which posts, so an export
is compared with its own lines' pairs only, however many came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.sources.engagements import apply_null_tokens
from leadflow.sources.warehouse import Warehouse
from leadflow.streaming.exports import export_stream, run_until_caught_up

ALERTS = T.StructType(
    [
        T.StructField("vid", T.LongType()),
        T.StructField("postUrl", T.StringType()),
        T.StructField("export_id", T.LongType()),
        T.StructField("engaged_at", T.TimestampType()),
        T.StructField("stage", T.StringType()),
    ]
)


def new_sightings(lines: DataFrame) -> DataFrame:
    """The first line of every person and post in the stream ``lines``, in source order within a micro-batch.

    A pair is new if all of its lines arrived in one micro-batch. ``lines`` has to
    be written in update mode, which shows the pairs of the current one.
    """
    lines = lines.where("profileLink IS NOT NULL AND postUrl IS NOT NULL").withColumn("arrived", F.current_timestamp())
    pairs = lines.groupBy("profileLink", "postUrl").agg(
        F.min(F.struct("export_id", "row_no", "engaged_at")).alias("first"),
        F.min("arrived").alias("first_arrived"),
        F.max("arrived").alias("last_arrived"),
    )
    return pairs.where("first_arrived = last_arrived").select("profileLink", "postUrl", "first.*")


def approached(sightings: DataFrame, contacts: DataFrame, log: DataFrame) -> DataFrame:
    """Alerts for ``sightings`` of contacts (vid, link) whose stage at that moment was past 'New'.

    ``log`` is the CRM's stage log; entries without a stage are skipped.
    """
    seen = sightings.join(contacts, F.col("profileLink") == F.col("link")).where("engaged_at IS NOT NULL")
    past = seen.join(log.where("stage != ''"), "vid").where("changed_at <= engaged_at")
    stage = F.max_by("stage", F.struct("changed_at", "change_id")).alias("stage")
    return past.groupBy("vid", "postUrl", "export_id", "engaged_at").agg(stage).where("stage != 'New'")


def alerts_table(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root, {"alerts": ALERTS})


def start_alerts_stream(
    spark: SparkSession,
    landing_glob: str,
    contacts: DataFrame,
    log: DataFrame,
    table: Warehouse,
    checkpoint: str,
    state_partitions: int | None = None,
):
    """Append the alerts of every export landed since the last run, then stop.

    Each micro-batch is one load of the table, so one that is run again after
    a crash takes the place of its first try.
    """

    def emit(sightings: DataFrame, batch_id: int) -> None:
        table.append("alerts", approached(sightings, contacts, log), f"b{batch_id:015d}")

    lines = apply_null_tokens(export_stream(spark, landing_glob))
    writer = new_sightings(lines).writeStream.outputMode("update").foreachBatch(emit)
    return run_until_caught_up(writer, checkpoint, state_partitions)
