"""Headline history per person: one period per run of an unchanged headline.

Runs are found in two levels so no person's lines become one sorted
partition: first within each (person, export), whose size is bounded by one
export, then across the per-export summaries of a person, whose count is the
number of exports the person appears in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.session import stored
from leadflow.sources.warehouse import Warehouse, batch_load_id

HISTORY = T.StructType(
    [
        T.StructField("profileLink", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("from_export_id", T.LongType()),
        T.StructField("from_row_no", T.LongType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)
LINES = T.StructType(
    [
        T.StructField("profileLink", T.StringType()),
        T.StructField("export_id", T.LongType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)


def headline_lines(e: DataFrame) -> DataFrame:
    """The lines with a person and a headline, repeated ones once: the columns of ``LINES``."""
    return (
        e.where(F.col("profileLink").isNotNull() & F.col("occupation").isNotNull())
        .groupBy("profileLink", "export_id", "row_no")
        .agg(F.any_value("occupation").alias("occupation"), F.any_value("exported_at").alias("exported_at"))
    )


def period_starts(e: DataFrame) -> DataFrame:
    """Lines that open a new headline period: (profileLink, export_id, row_no, occupation, exported_at)."""
    lines = headline_lines(e)
    in_export = Window.partitionBy("profileLink", "export_id").orderBy("row_no")
    flagged = lines.withColumn("_prev", F.lag("occupation").over(in_export))
    within = flagged.where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("occupation")))
    firsts = flagged.where(F.col("_prev").isNull())
    per_export = lines.groupBy("profileLink", "export_id").agg(
        F.max_by("occupation", "row_no").alias("_last_occ")
    )
    across = Window.partitionBy("profileLink").orderBy("export_id")
    prev_last = per_export.withColumn("_prev_export_last", F.lag("_last_occ").over(across)).drop("_last_occ")
    boundary = firsts.join(prev_last, ["profileLink", "export_id"], "left").where(
        F.col("_prev_export_last").isNull() | (F.col("_prev_export_last") != F.col("occupation"))
    )
    cols = ["profileLink", "export_id", "row_no", "occupation", "exported_at"]
    return within.select(*cols).unionByName(boundary.select(*cols))


def periods_from_starts(starts: DataFrame) -> DataFrame:
    """Close each period at the next period's start."""
    w = Window.partitionBy("profileLink").orderBy("export_id", "row_no")
    nxt = F.lead("exported_at").over(w)
    return starts.select(
        "profileLink",
        "occupation",
        F.col("export_id").alias("from_export_id"),
        F.col("row_no").alias("from_row_no"),
        F.col("exported_at").alias("valid_from"),
        nxt.alias("valid_to"),
        F.lead("row_no").over(w).isNull().alias("is_current"),
    )


def headline_history(e: DataFrame) -> DataFrame:
    """The full history from the given lines."""
    return periods_from_starts(period_starts(e))


def merge_lines(table: Warehouse, e: DataFrame) -> None:
    """Add the lines of ``e`` to a stored history, in whatever order and pieces exports land.

    ``table`` keeps all headline lines beside the periods, so that the history of
    the people whom new lines show is made again from theirs; that of others
    stays. The lines are added last: a run that fails before is made up for
    by the next.
    """
    held = table.read("lines")
    new = stored(headline_lines(e).join(held, ["profileLink", "export_id", "row_no"], "left_anti"), "headline-lines")
    if new.isEmpty():
        return
    people = new.select("profileLink").distinct()
    theirs = held.unionByName(new).join(people, "profileLink", "left_semi")
    others = table.read("headlines").join(people, "profileLink", "left_anti")
    table.replace("headlines", others.unionByName(headline_history(theirs)))
    table.append("lines", new, batch_load_id(), count=False)
