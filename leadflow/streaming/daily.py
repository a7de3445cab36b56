"""Daily distinct people per post, kept current as exports stream in.

Lines of any lateness count, so every (post, day, person) seen is stored. A
micro-batch adds those it is the first to show, and how many they are for each
post and day; a day's figure is the sum of what the batches added. So an update
writes only what is new, and a batch that is run again takes the place of its
first try.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.functions.text import utc_date
from leadflow.sources.engagements import apply_null_tokens
from leadflow.sources.warehouse import Warehouse
from leadflow.streaming.exports import export_stream, run_until_caught_up

POST_DAY = [T.StructField("postUrl", T.StringType()), T.StructField("day", T.DateType())]
TABLES = {
    "people": T.StructType([*POST_DAY, T.StructField("profileLink", T.StringType())]),
    "days": T.StructType([*POST_DAY, T.StructField("engagers", T.LongType())]),
}


def daily_people(lines: DataFrame) -> DataFrame:
    """(postUrl, day, profileLink) of the lines with post, person and reaction time."""
    kept = lines.where(
        F.col("postUrl").isNotNull() & F.col("profileLink").isNotNull() & F.col("engaged_at").isNotNull()
    )
    return kept.select("postUrl", utc_date("engaged_at").alias("day"), "profileLink")


def add_lines(table: Warehouse, lines: DataFrame, load_id: str) -> None:
    """Bring the daily table up to date with ``lines``, as its load ``load_id``."""
    known = table.read("people", exclude_load=load_id).withColumn("known", F.lit(True))
    seen = daily_people(lines).withColumn("known", F.lit(False)).unionByName(known)
    new = seen.groupBy("postUrl", "day", "profileLink").agg(F.max("known").alias("known")).where(~F.col("known"))
    table.append("people", new, load_id, count=False)
    added = table.load_rows("people", load_id).groupBy("postUrl", "day").agg(F.count("*").alias("engagers"))
    table.append("days", added, load_id, count=False)


def start_daily_stream(spark: SparkSession, landing_glob: str, table_path: str, checkpoint: str):
    """Update the stored daily table with every export landed since the last run, then stop."""
    table = Warehouse(spark, table_path, TABLES)
    writer = export_stream(spark, landing_glob).writeStream.foreachBatch(
        lambda batch, batch_id: add_lines(table, apply_null_tokens(batch), f"b{batch_id:015d}")
    )
    return run_until_caught_up(writer, checkpoint)


def read_daily(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored daily table (postUrl, day, engagers)."""
    table = Warehouse(spark, table_path, TABLES)
    if table.is_empty("days"):
        raise FileNotFoundError(f"no committed daily table under {table_path}")
    return table.read("days").groupBy("postUrl", "day").agg(F.sum("engagers").alias("engagers"))
