"""Removal of repeated runs of lines, by prefix doubling over line ids.

Documents are sequences of line ids. Prefix doubling names runs of 1, 2, 4, ...
lines: the name of a run is the place where it first occurs, and a run of twice
the length is named from the names of its halves. Runs with one name are an
interval of the suffix array whose common prefix is at least the run. Only runs
that occur again go on to the next doubling, so the tables shrink with every
round.

A run counts as repeated text once it has enough bytes, so that short lines
such as headings stay unless their neighbours repeat too. Every line of such a
run lies in a window: the shortest run with enough bytes that starts at some
line, or the shortest that ends at one. What a window holds decides where it
ends, so the copies of a window are windows too. Two runs of a doubled length,
one from its start and one up to its end, cover a window and name it. Removing
the windows that occur earlier thus removes all later copies of repeated runs,
whole, and keeps the first.

Everything is DataFrame operations. Names are minima that combine before the
shuffle, and a line that is in a third of all documents is one row of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.llm.spans import DOC, between, merged, removed, text_digest, with_gaps
from leadflow.session import stored
from leadflow.sources.tables import read_table

#: Bytes, without line breaks, from which a repeated run is removed.
RUN_BYTES = 100


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _named(runs: DataFrame, key: list[str]) -> DataFrame:
    """``runs`` that occur again, with ``first``: the least place of the runs with the same ``key``."""
    firsts = runs.groupBy(*key).agg(F.min(F.struct(*DOC, "line")).alias("first"), F.count("*").alias("n"))
    firsts = firsts.where("n > 1").drop("n")
    return runs.join(firsts, key).drop(*key)


def _windows(lines: DataFrame, run_bytes: int) -> DataFrame:
    """(doc_id, digest, line, end): the windows of two or more of ``lines`` (doc_id, digest, line, bytes).

    Windows do not reach across lines that are missing.
    """
    order = Window.partitionBy(*DOC).orderBy("line")
    upto = F.sum("bytes").over(order.rowsBetween(Window.unboundedPreceding, 0))
    rows = lines.select(
        *DOC,
        "line",
        "bytes",
        upto.alias("upto"),
        (F.col("line") - F.row_number().over(order)).alias("stretch"),
        F.coalesce(F.lead("line").over(order) > F.col("line") + 1, F.lit(True)).alias("is_last"),
    )
    # The borders between lines, with the bytes before them.
    start = F.struct(F.col("line").alias("at"), (F.col("upto") - F.col("bytes")).alias("before"))
    end = F.struct((F.col("line") + 1).alias("at"), F.col("upto").alias("before"))
    borders = rows.select(*DOC, "stretch", F.inline(F.when(F.col("is_last"), F.array(start, end)).otherwise(F.array(start))))
    stretch = Window.partitionBy(*DOC, "stretch")
    far = (Window.unboundedPreceding, -run_bytes)
    borders = borders.select(
        *DOC,
        "at",
        F.max("at").over(stretch.orderBy("before").rangeBetween(*far)).alias("start"),
        F.min("at").over(stretch.orderBy(F.desc("before")).rangeBetween(*far)).alias("end"),
    )
    ends = F.array(F.struct(F.col("start").alias("line"), F.col("at").alias("end")), F.struct(F.col("at").alias("line"), "end"))
    return borders.select(*DOC, F.inline(ends)).where(F.col("end") - F.col("line") > 1).distinct()


def _later_windows(windows: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Those of ``windows`` with ``length`` to twice as many lines that occur earlier, named by ``runs`` of ``length``."""
    rows = windows.withColumn("n_lines", F.col("end") - F.col("line"))
    rows = rows.where((F.col("n_lines") >= length) & (F.col("n_lines") < 2 * length))
    for name, line in (("half", F.col("line")), ("half2", F.col("end") - length)):
        names = runs.select(F.struct(*DOC, "line").alias("_place"), F.col("first").alias(name))
        rows = rows.withColumn("_place", F.struct(*DOC, line.alias("line"))).join(names, "_place").drop("_place")
    return _later(_named(rows, ["n_lines", "half", "half2"])).select(*DOC, "line", "end")


def _later(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("first") < F.struct(*DOC, "line"))


def later_copies(docs: DataFrame, run_bytes: int = RUN_BYTES) -> DataFrame:
    """(doc_id, digest, line, end): runs that cover all runs of lines in ``docs`` that occur earlier too.

    Documents are ordered by doc_id, then by the digest of their text.
    """
    lines = docs.select("doc_id", text_digest(F.col("text")).alias("digest"), F.posexplode(_lines(F.col("text"))).alias("line", "s"))
    lines = lines.select(
        *DOC, "line", F.octet_length("s").alias("bytes"), F.xxhash64("s").alias("id"), F.hash("s").alias("id2")
    )
    # Equal rows are one document, so their lines count once.
    runs = stored(_named(stored(lines, "lines"), ["id", "id2"]).distinct(), "runs")
    copies = _later(runs.where(F.col("bytes") >= run_bytes)).select(*DOC, "line", (F.col("line") + 1).alias("end"))
    windows = stored(_windows(runs, run_bytes), "windows")
    longest = windows.agg(F.max(F.col("end") - F.col("line"))).first()[0] or 0
    length = 1
    while 2 * length <= longest:
        next_half = Window.partitionBy(*DOC).orderBy("line").rangeBetween(length, length)
        doubled = runs.select(
            *DOC, "line", F.col("first").alias("half"), F.first("first").over(next_half).alias("half2")
        )
        runs = stored(_named(doubled.where(F.col("half2").isNotNull()), ["half", "half2"]), "runs")
        length *= 2
        copies = copies.unionByName(_later_windows(windows, runs, length))
    return copies


def without_later_copies(docs: DataFrame, run_bytes: int = RUN_BYTES) -> DataFrame:
    """``docs`` (doc_id, text and any others) as ``row``, with text, n_lines and n_removed.

    Null texts stay null and have no lines. Equal rows count as one document
    and stay equal; rows that share only their doc_id are separate documents.
    """
    copies = later_copies(docs, run_bytes).withColumnRenamed("line", "start")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", text_digest(F.col("text")).alias("digest"))
    rows = with_gaps(rows, stored(merged(copies), "gaps"))
    n_lines = F.size(_lines(F.col("text")))
    rows = rows.withColumn("lines", F.when(F.col("gaps").isNotNull(), _lines(F.col("text"))))
    kept = F.transform(
        between(F.col("gaps"), n_lines),
        lambda x: F.slice("lines", (x["a"] + 1).cast("int"), (x["b"] - x["a"]).cast("int")),
    )
    return rows.select(
        "row",
        F.when(F.col("gaps").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(kept), "\n")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(n_lines).cast("long").alias("n_lines"),
        removed(F.col("gaps")).alias("n_removed"),
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without later copies of repeated runs: doc_id, text, n_lines and n_removed."""
    rows = without_later_copies(read_table(spark, sf_dir, "documents"))
    return rows.select("row.doc_id", "text", "n_lines", "n_removed")


def documents_without_later_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with shortened texts and the same columns; documents that lose every line go."""
    rows = without_later_copies(docs).where((F.col("n_removed") < F.col("n_lines")) | (F.col("n_lines") == 0))
    return rows.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
