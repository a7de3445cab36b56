"""Spans to remove from documents: merging them, and what is left of a text.

A document is known by its doc_id and the digest of its text: equal rows are
one document, and rows that share only their doc_id are several.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DOC = ("doc_id", "digest")


def text_digest(text: Column) -> Column:
    return F.xxhash64(text)


def merged(spans: DataFrame) -> DataFrame:
    """(doc_id, digest, gaps): each document's spans (start, end), overlapping and touching ones joined, in order."""
    place = Window.partitionBy(*DOC).orderBy("start")
    reach = F.max("end").over(place.rowsBetween(Window.unboundedPreceding, -1))
    rows = spans.withColumn("opens", F.coalesce(F.col("start") > reach, F.lit(True)).cast("int"))
    rows = rows.withColumn("gap", F.sum("opens").over(place.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.groupBy(*DOC, "gap").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return rows.groupBy(*DOC).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("gaps"))


def with_gaps(docs: DataFrame, gaps: DataFrame) -> DataFrame:
    """``docs`` (doc_id, digest and others) with the gaps of each, null where there are none.

    Gaps grow with the documents, so they are merged in order, never broadcast.
    """
    gaps = gaps.select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"), "gaps")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest"))
    return docs.join(gaps.hint("merge"), same, "left").drop("_id", "_digest")


def removed(gaps: Column) -> Column:
    """The total length of ``gaps``."""
    total = F.aggregate(gaps, F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return F.coalesce(total, F.lit(0))


def between(gaps: Column, length: Column) -> Column:
    """What ``gaps`` leave of a sequence of ``length``, as an array of (a, b): from a to before b."""
    none = F.lit(0).cast("long")
    starts = F.concat(F.array(none), F.transform(gaps, lambda x: x["end"].cast("long")))
    ends = F.concat(F.transform(gaps, lambda x: x["start"].cast("long")), F.array(length.cast("long")))
    return F.arrays_zip(starts.alias("a"), ends.alias("b"))


def remaining_bytes(text: Column, gaps: Column) -> Column:
    """The UTF-8 bytes of ``text`` outside ``gaps``; null text is empty."""
    data = F.coalesce(text, F.lit("")).cast("binary")
    parts = F.transform(
        between(gaps, F.octet_length(data)),
        lambda x: F.substring(data, (x["a"] + 1).cast("int"), (x["b"] - x["a"]).cast("int")).cast("string"),
    )
    return F.when(gaps.isNull(), data).otherwise(F.array_join(parts, "").cast("binary"))
