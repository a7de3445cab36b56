"""The stream of landed exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.schemas import ENGAGEMENTS


def export_stream(spark: SparkSession, landing_glob: str) -> DataFrame:
    """Raw export lines as a stream; a micro-batch takes all files that are pending.

    Files may land in any order, so a job can only follow the exports' own
    order within what it takes at once.
    """
    return spark.readStream.schema(ENGAGEMENTS).parquet(landing_glob)


def landed_exports(batch: DataFrame, landing_glob: str) -> tuple[list[int], DataFrame]:
    """The exports that ``batch`` has lines of, and all of their landed lines.

    An export may land in several files, at different times. Its lines are
    read from the landing folder, so that a later file adds to the earlier
    ones instead of taking their place.
    """
    landed = batch.sparkSession.read.schema(ENGAGEMENTS).parquet(landing_glob)
    export_ids = sorted(r.export_id for r in batch.select("export_id").distinct().collect())
    return export_ids, landed.where(F.col("export_id").isin(export_ids))


def run_until_caught_up(writer, checkpoint: str, state_partitions: int | None = None):
    """Start ``writer`` on everything landed so far and wait until it is done.

    ``state_partitions`` says how many partitions hold a new stream's state, if
    not as many as the session shuffles to.
    """
    spark, key = SparkSession.getActiveSession(), "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions or before))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        spark.conf.set(key, before)
    return query
