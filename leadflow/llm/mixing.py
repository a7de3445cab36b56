"""Mixing sources to target weights with a hierarchical token budget.

The corpus is a tree: domain, language, source. Each leaf has a weight and a
supply of tokens. The total budget runs down the tree: children share their
parent's budget by weight, but none gets more than it can supply, and what one
child cannot take goes to its siblings. Only what a whole subtree cannot take
reaches the parent's siblings.

A leaf fills its budget from seeded epochs: whole passes over its documents,
then a prefix of the next pass in that pass's own random order. The cut of the
prefix is found from sums over slots of the order, and only the slot that
holds the cut is looked at document by document, so a leaf with a third of
the corpus is never sorted in one task.
The document on the cut is taken if half of it or more fits, so that small
leaves meet their budgets on average.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.llm.spans import text_digest
from leadflow.session import stored
from leadflow.sources.tables import read_table

#: Documents in a slot of the random order, on average.
SLOT_DOCS = 2000
#: Leaves are weighted by tokens to this power, which lifts the small ones.
FLATTEN = 0.7
LEVELS = ("domain", "lang", "source")


def word_count(text: Column) -> Column:
    """Words in ``text``; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def length_domain(tokens: Column) -> Column:
    """The kind of document by its length: note, article or long read."""
    return F.when(tokens < 200, "note").when(tokens < 2000, "article").otherwise("long read")


def share_out(children: DataFrame) -> DataFrame:
    """``children`` (parent, node, weight, supply, budget of the parent) with the share of each.

    Children that cannot use their part by weight give all they have; the
    others share the rest by weight. The former are the first in the order of
    supply for each unit of weight, so one pass in that order finds them.
    """
    level = F.when(F.col("weight") > 0, F.col("supply") / F.col("weight")).otherwise(F.lit(float("inf")))
    siblings = Window.partitionBy("parent")
    before = siblings.orderBy("level", "node").rowsBetween(Window.unboundedPreceding, -1)
    rows = children.withColumn("level", level)
    rows = rows.withColumn("used", F.coalesce(F.sum("supply").over(before), F.lit(0.0)))
    rows = rows.withColumn("left", F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    rows = rows.withColumn(
        "full", (F.col("weight") > 0) & (F.col("used") + F.col("level") * F.col("left") <= F.col("budget"))
    )
    spent = F.coalesce(F.sum(F.when(F.col("full"), F.col("supply"))).over(siblings), F.lit(0.0))
    weights = F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings)
    part = (F.col("budget") - spent) * F.col("weight") / weights
    share = F.when(F.col("full"), F.col("supply")).when(F.col("weight") > 0, part).otherwise(0.0)
    return rows.select("node", share.alias("budget"))


def _path(levels: Sequence[str]) -> Column:
    return F.to_json(F.struct(*levels)) if levels else F.lit("all")


def leaf_budgets(leaves: DataFrame, total: float, levels: Sequence[str] = LEVELS) -> DataFrame:
    """(node, budget) for every leaf of ``leaves`` (the levels, weight, supply); node is the leaf's path."""
    budgets = None
    for depth in range(1, len(levels) + 1):
        nodes = leaves.groupBy(_path(levels[: depth - 1]).alias("parent"), _path(levels[:depth]).alias("node")).agg(
            F.sum("weight").cast("double").alias("weight"), F.sum("supply").cast("double").alias("supply")
        )
        if budgets is None:
            nodes = nodes.withColumn("budget", F.lit(float(total)))
        else:
            nodes = nodes.join(budgets.withColumnRenamed("node", "parent"), "parent")
        budgets = share_out(nodes)
    return budgets


def _order(seed: int, epoch: Column) -> Column:
    """A document's place, from 0 to 1, in the random order of an epoch."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, "doc_id", "digest"), 11) / F.lit(float(2**53))


def leaf_cuts(
    sizes: DataFrame,
    share: float,
    max_epochs: int,
    seed: int,
    levels: Sequence[str] = LEVELS,
    weights: DataFrame | None = None,
) -> DataFrame:
    """Where each leaf's selection ends: (node, epochs, place, last).

    ``sizes`` has doc_id, digest (of the text), tokens and the levels. A leaf gives ``epochs`` whole
    passes and, of the next one, the documents up to (place, last).

    ``weights`` (the levels, weight) sets the target weights; leaves that it
    does not list, or not above zero, give nothing. Without it, leaves are
    weighted by their tokens to the power ``FLATTEN``.
    """
    leaves = sizes.groupBy(*levels).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("docs"))
    leaves = stored(leaves, "leaves")
    total = share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
    if weights is None:
        weighted = leaves.withColumn("weight", F.pow("tokens", F.lit(FLATTEN)))
    else:
        targets = weights.where("weight > 0").groupBy(_path(levels).alias("node")).agg(F.sum("weight").alias("weight"))
        weighted = leaves.withColumn("node", _path(levels)).join(targets, "node")
    weighted = weighted.select(*levels, "weight", (F.col("tokens") * max_epochs).alias("supply"))
    plans = leaves.select(_path(levels).alias("node"), "tokens", "docs").join(
        leaf_budgets(weighted, total, levels), "node"
    )
    # A budget equal to a whole number of passes may come out a trifle lower.
    passes = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0).cast("int")
    plans = stored(
        plans.select(
            "node",
            passes.alias("epochs"),
            (F.col("budget") - passes * F.col("tokens") + 1e-6).alias("rest"),
            F.ceil(F.col("docs") / SLOT_DOCS).alias("slots"),
        ),
        "leaf-plans",
    )
    docs = sizes.select("doc_id", "digest", "tokens", _path(levels).alias("node")).join(plans, "node")
    docs = docs.withColumn("place", _order(seed, F.col("epochs")))
    docs = docs.withColumn("slot", F.floor(F.col("place") * F.col("slots")))
    earlier = Window.partitionBy("node").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = docs.groupBy("node", "slot").agg(F.sum("tokens").alias("in_slot"), F.first("rest").alias("rest"))
    slots = slots.withColumn("before", F.coalesce(F.sum("in_slot").over(earlier), F.lit(0)))
    cut_slots = slots.where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("in_slot") > F.col("rest")))
    cut_slots = stored(cut_slots.select("node", "slot", "before"), "cut-slots")
    so_far = F.sum("tokens").over(Window.partitionBy("node").orderBy("place", "digest"))
    last = (
        docs.join(cut_slots, ["node", "slot"])
        .withColumn("so_far", F.col("before") + so_far)
        .where(F.col("so_far") - F.col("tokens") / 2 <= F.col("rest"))
        .groupBy("node")
        .agg(F.max(F.struct("place", "digest")).alias("end"))
    )
    # Without a cut slot, the whole of the next pass fits (an empty leaf).
    # Without a document in it, the selection ends where the slot begins.
    starts = cut_slots.join(plans, "node").select("node", (F.col("slot") / F.col("slots")).alias("start"))
    return stored(
        plans.join(starts, "node", "left")
        .join(last, "node", "left")
        .select(
            "node",
            "epochs",
            F.coalesce("end.place", "start", F.lit(1.0)).alias("place"),
            F.col("end.digest").alias("last"),
        ),
        "cuts",
    )


def with_passes(docs: DataFrame, cuts: DataFrame, seed: int, levels: Sequence[str] = LEVELS) -> DataFrame:
    """``docs`` with how many times each is in the mix, as ``passes``; those not in it go."""
    rows = docs.withColumn("node", _path(levels)).join(cuts, "node")
    place = _order(seed, F.col("epochs"))
    in_prefix = (place < F.col("place")) | ((place == F.col("place")) & (F.col("digest") <= F.col("last")))
    rows = rows.withColumn("passes", F.col("epochs") + F.coalesce(in_prefix, F.lit(False)).cast("int"))
    return rows.where(F.col("passes") > 0).drop("node", "epochs", "place", "last")


def _sizes(docs: DataFrame) -> DataFrame:
    sized = docs.select("doc_id", text_digest(docs["text"]).alias("digest"), "lang", "source", word_count(docs["text"]).alias("tokens"))
    return sized.withColumn("domain", length_domain(F.col("tokens")))


def training_mix(
    spark: SparkSession,
    sf_dir: str,
    share: float = 0.8,
    max_epochs: int = 2,
    seed: int = 1,
    weights: DataFrame | None = None,
) -> DataFrame:
    """The documents of the mix and how many passes each is taken in.

    Returns doc_id, domain, lang, source, tokens (words) and passes. The mix
    has ``share`` times the corpus's tokens; no document is taken more than
    ``max_epochs`` times. Rows with equal doc_id and text are taken or left together;
    null levels make a branch of their own. ``weights`` (domain, lang, source,
    weight) sets the target weights, as in ``leaf_cuts``.
    """
    sizes = stored(_sizes(read_table(spark, sf_dir, "documents")), "sizes")
    return with_passes(sizes, leaf_cuts(sizes, share, max_epochs, seed, weights=weights), seed).select(
        "doc_id", *LEVELS, "tokens", "passes"
    )


def mixed_documents(docs: DataFrame, share: float, seed: int = 1, weights: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, lang, source and any others) in the mix, each once, unchanged.

    ``weights`` (domain, lang, source, weight) sets the target weights, as in ``leaf_cuts``.
    """
    cuts = leaf_cuts(stored(_sizes(docs), "sizes"), share, 1, seed, weights=weights)
    own = docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        text_digest(docs["text"]).alias("digest"),
        "lang",
        "source",
        word_count(docs["text"]).alias("tokens"),
    )
    own = own.withColumn("domain", length_domain(F.col("tokens")))
    return with_passes(own, cuts, seed).select("row.*")
