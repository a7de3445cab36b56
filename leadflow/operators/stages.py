"""Sales stages over time: visits from the CRM's stage log, and what led to qualified contacts."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000  # microseconds


def stage_visits(log: DataFrame) -> DataFrame:
    """One row per stay of a contact in a stage: vid, from_stage, to_stage, length.

    ``log`` holds one row per time a stage was saved (change_id, vid,
    changed_at, stage). Saving the same stage again does not end a visit, and
    entries without a stage are skipped. ``length`` is in microseconds; it and
    ``to_stage`` are null while the contact is still in the stage.
    """
    history = Window.partitionBy("vid").orderBy("changed_at", "change_id")
    entered = log.where("stage != ''").withColumn("before", F.lag("stage").over(history))
    entered = entered.where("NOT stage <=> before").withColumn("at", F.unix_micros("changed_at"))
    return entered.select(
        "vid",
        F.col("stage").alias("from_stage"),
        F.lead("stage").over(history).alias("to_stage"),
        (F.lead("at").over(history) - F.col("at")).alias("length"),
    )


def medians(rows: DataFrame, keys: Sequence[str], value: str, width: int) -> DataFrame:
    """The exact median of the whole numbers in ``value`` for each combination of ``keys`` (none null).

    Values are counted in bins of ``width`` first, and only the bins that hold
    the middle are sorted, so a group of any size spreads over many tasks.
    """
    keys = list(keys)
    counts = rows.groupBy(*keys, value).agg(F.count("*").alias("n")).withColumn("bin", F.floor(F.col(value) / width))
    group = Window.partitionBy(*keys)
    bins = (
        counts.groupBy(*keys, "bin")
        .agg(F.sum("n").alias("held"))
        .withColumn("earlier", F.sum("held").over(group.orderBy("bin")) - F.col("held"))
        .withColumn("total", F.sum("held").over(group))
        .where("earlier <= total div 2 AND earlier + held > (total - 1) div 2")
    )
    inside = Window.partitionBy(*keys, "bin").orderBy(value)
    ranked = counts.join(bins, [*keys, "bin"]).withColumn("end", F.col("earlier") + F.sum("n").over(inside))
    # The values at both middle ranks; they are one and the same in groups of odd size.
    lower, upper = (
        F.max(F.when(F.expr(f"{rank} >= end - n AND {rank} < end"), F.col(value)))
        for rank in ("(total - 1) div 2", "total div 2")
    )
    return ranked.groupBy(*keys).agg(((lower + upper) / 2).alias("median"))


def stage_transitions(log: DataFrame) -> DataFrame:
    """Visits, contacts and median days for each stage and the stage that followed (null: still open)."""
    visits = stage_visits(log)
    pair = ["from_stage", "to_stage"]
    counted = visits.groupBy(*pair).agg(F.count("*").alias("visits"), F.count_distinct("vid").alias("contacts"))
    lengths = medians(visits.where("to_stage IS NOT NULL"), pair, "length", DAY)
    return counted.join(lengths, pair, "left").select(
        *pair, "visits", "contacts", (F.col("median") / DAY).alias("median_days")
    )


def post_credit(contacts: DataFrame, log: DataFrame, e: DataFrame) -> DataFrame:
    """Posts that contacts (vid, link) reacted to up to the time they first qualified.

    Each qualified contact gives one credit in all, shared equally by its
    posts, and counts once for its first and once for its last post.
    """
    qualified = log.where("stage = 'Qualified'").groupBy("vid").agg(F.min("changed_at").alias("qualified_at"))
    reactions = e.where("profileLink IS NOT NULL AND postUrl IS NOT NULL AND engaged_at IS NOT NULL")
    reactions = reactions.groupBy(F.col("profileLink").alias("link"), "postUrl").agg(F.min("engaged_at").alias("at"))
    touches = contacts.join(qualified, "vid").join(reactions, "link").where("at <= qualified_at")
    own = Window.partitionBy("vid")
    touches = touches.select(
        "postUrl",
        F.count("*").over(own).alias("posts"),
        F.row_number().over(own.orderBy("at", "postUrl")).alias("nth"),
        F.row_number().over(own.orderBy(F.desc("at"), "postUrl")).alias("nth_last"),
    )
    return touches.groupBy("postUrl").agg(
        F.count("*").alias("contacts"),
        F.count_if(F.col("nth") == 1).alias("first_touches"),
        F.count_if(F.col("nth_last") == 1).alias("last_touches"),
        F.sum(1 / F.col("posts")).alias("credit"),
    )
