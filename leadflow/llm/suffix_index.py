"""Removal of every long passage that occurs more than once, byte by byte.

A passage is repeated if the ``PASSAGE`` bytes from some place on also start
anywhere else. Suffixes are indexed at sampled places: of each passage's first
``WINDOW`` places, the one with the least hash of the bytes there. Equal
passages sample the same place, so each repeated passage has a sampled suffix
whose first ``CORE`` bytes occur again.

The index is a family of sorted suffix tables. Each batch of documents gets its
own, which is merge-scanned against the tables that exist; then tables of equal
rank merge into one of the next, so that a suffix is rewritten only as often as
the logarithm of the number of batches.

What the index finds is settled exactly. Suffixes that agree in all passages
that belong to them are repeated as a whole. Where they agree only in part, at
the ends of copies, their passages are compared in blocks, and those of blocks
that again agree in part one by one. One suffix stands for all equal ones, so a
text that a third of all documents contain costs no more there than a text in
two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.spans import DOC, merged, remaining_bytes, removed, text_digest, with_gaps
from leadflow.session import stored
from leadflow.sources.tables import read_table

PASSAGE = 400
WINDOW = 256
CORE = PASSAGE - WINDOW + 1
BATCHES = 4
#: A key is hot if more than one in so many rows have it; there are fewer hot keys than that.
HOT = 1000
#: Passages in a block, from step to step.
BLOCKS = (16, 1)
#: Random numbers for the hash of 16 bytes that picks the sampled places.
BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
MULTIPLIERS = [np.uint64(0x9E3779B97F4A7C15 ** (1 << i) % (1 << 64)) for i in range(4)]


def sampled_suffixes(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sampled places in ``data``, and the first and last passage that belongs to each."""
    passages = len(data) - PASSAGE + 1
    if passages <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none
    hashes = BYTE_VALUES[np.frombuffer(data, np.uint8)]
    for i, factor in enumerate(MULTIPLIERS):
        hashes = hashes[: -(1 << i)] * factor + hashes[1 << i :]
    # The place below the hash makes the first of equal hashes the least.
    least = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    step = 1
    while step < WINDOW:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    place = (least[:passages] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return place[first], first, np.append(first[1:], passages) - 1


TABLE = "doc_id long, digest long, core long, whole long, place long, first long, last long"


def suffix_table(docs: DataFrame) -> DataFrame:
    """Every sampled suffix of ``docs`` (doc_id, digest, text).

    ``place`` is where it starts, ``core`` the digest of its first bytes and
    ``whole`` that of all bytes of its passages, which start from ``first`` to
    ``last``.
    """

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            rows, size = [], 0
            for doc_id, text_id, text in zip(batch["doc_id"], batch["digest"], batch["text"]):
                data = text.encode() if text else b""
                place, first, last = sampled_suffixes(data)
                spans = list(zip(place.tolist(), first.tolist(), last.tolist()))
                core = np.array([digest(data[p : p + CORE]) for p, _, _ in spans], np.uint64)
                whole = np.array([digest(data[a : b + PASSAGE], p - a) for p, a, b in spans], np.uint64)
                digests = {"core": core.view(np.int64), "whole": whole.view(np.int64)}
                columns = digests | {"place": place, "first": first, "last": last}
                rows.append(pd.DataFrame({"doc_id": doc_id, "digest": text_id, **columns}))
                size += len(spans)
                if size > 100_000:
                    yield pd.concat(rows)
                    rows, size = [], 0
            if rows:
                yield pd.concat(rows)

    return docs.select("doc_id", "digest", "text").mapInPandas(suffixes, TABLE)


class SuffixIndex:
    """Sorted tables of suffixes, each twice as large as the next smaller one."""

    def __init__(self) -> None:
        self.tables: list[tuple[int, DataFrame]] = []

    def add(self, suffixes: DataFrame) -> list[DataFrame]:
        """Index a batch; returns tables of the cores that occur again within it or in earlier batches.

        n is how often a core occurs in the batch.
        """
        while len(self.tables) > 1 and self.tables[-1][0] == self.tables[-2][0]:
            (rank, a), (_, b) = self.tables.pop(), self.tables.pop()
            self.tables.append((rank + 1, stored(a.unionByName(b).distinct(), "suffixes")))
        own = stored(suffixes.groupBy("core").agg(F.count("*").alias("n")), "suffixes")
        again = [own.where("n > 1")]
        again += [own.join(earlier, "core", "left_semi") for _, earlier in self.tables]
        self.tables.append((0, own.select("core")))
        return again


def _having(table: DataFrame, keys: DataFrame, *on: str) -> DataFrame:
    """The rows of the stored ``table`` whose columns ``on`` are in ``keys``, where n is how many rows have them.

    Rows of hot keys stay where they are, and the keys come to them: the number
    of hot keys is bounded by ``HOT``. Only the others meet in a shuffle.
    """
    hot = F.col("n") > table.count() / HOT
    few = F.broadcast(keys.where(hot).select(*on))
    others = table.join(few, [*on], "left_anti").join(keys.where(~hot).select(*on), [*on], "left_semi")
    return table.join(few, [*on], "left_semi").unionByName(others)


def _settled(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans of ``table`` that are repeated as a whole, and what agrees with others in its core only.

    The latter has one row for each document, with one range for all equal ones.
    """
    one = F.min(F.struct(*DOC, "place", "first", "last")).alias("one")
    kinds = stored(table.groupBy("core", "whole").agg(F.count("*").alias("n"), one), "kinds")
    spans = _having(table, kinds.where("n > 1"), "core", "whole")
    spans = spans.select(*DOC, F.col("first").alias("start"), (F.col("last") + PASSAGE).alias("end"))
    mixed = stored(kinds.groupBy("core").agg(F.count("*").alias("n")).where("n > 1"), "mixed")
    partly = _having(kinds, mixed, "core").groupBy("one.doc_id", "one.digest")
    ranges = F.collect_list(F.struct("core", "one.place", "one.first", "one.last"))
    return spans, stored(partly.agg(ranges.alias("ranges")), "partly-repeated")


def _joined(docs: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
    """``docs`` with the row of ``other`` for the same document; both grow, so neither is broadcast."""
    other = other.withColumnsRenamed({"doc_id": "_id", "digest": "_digest"}).hint("merge")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest"))
    return docs.join(other, same, how)


def _blocks(docs: DataFrame, width: int) -> DataFrame:
    """The ``ranges`` of ``docs`` in blocks of ``width`` passages, as a table like that of the suffixes.

    Blocks are counted back from the suffix, so that equal passages are in
    equal blocks. The core of a block is what all of its passages contain.
    """

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for doc_id, text_id, text, ranges in zip(*[batch[c] for c in ("doc_id", "digest", "text", "ranges")]):
                data, rows = text.encode(), []
                for r in ranges:
                    place, first, last = r["place"], r["first"], r["last"]
                    for back in range((place - last) // width * width, place - first + 1, width):
                        a, b = max(first, place - back - width + 1), min(last, place - back)
                        seed = (r["core"] + back) % (1 << 64)
                        core = digest(data[place - back : place - back - width + 1 + PASSAGE], seed)
                        rows.append((core, digest(data[a : b + PASSAGE], place - back - a), place - back, a, b))
                core, whole, *places = zip(*rows)
                digests = {"core": np.array(core, np.uint64), "whole": np.array(whole, np.uint64)}
                digests = {name: values.view(np.int64) for name, values in digests.items()}
                columns = digests | dict(zip(("place", "first", "last"), places))
                yield pd.DataFrame({"doc_id": doc_id, "digest": text_id, **columns})

    return docs.select("doc_id", "digest", "text", "ranges").mapInPandas(blocks, TABLE)


def without_repeated_passages(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """The rows of ``docs`` (doc_id, digest, text) that have repeated passages: doc_id, digest, gaps and kept.

    gaps are the removed spans and kept the remaining bytes. Equal rows repeat
    each other, so their passages go from all of them.
    """
    suffixes = suffix_table(docs).withColumn("batch", F.pmod(F.hash("digest"), F.lit(batches)))
    suffixes = stored(suffixes, "suffixes")
    index = SuffixIndex()
    again = []
    for batch in range(batches):
        again += index.add(suffixes.where(F.col("batch") == batch))
    cores = again[0]
    for more in again[1:]:
        cores = cores.unionByName(more)
    # The most in any batch, so that all cores together have no more than all rows.
    cores = stored(cores.groupBy("core").agg(F.max("n").alias("n")), "cores")
    known = stored(_having(suffixes, cores, "core").drop("batch"), "repeated-suffixes")
    # All further steps read only the texts that share something.
    texts = stored(_joined(docs, known.select(*DOC).distinct(), "left_semi"), "sharing-texts")
    spans, partly = _settled(known)
    for width in BLOCKS:
        more, partly = _settled(stored(_blocks(_joined(texts, partly), width), "blocks"))
        spans = spans.unionByName(more)
    changed = with_gaps(texts, stored(merged(spans), "gaps")).where(F.col("gaps").isNotNull())
    return changed.select(*DOC, "gaps", remaining_bytes(F.col("text"), F.col("gaps")).alias("kept"))


def removal_report(docs: DataFrame) -> DataFrame:
    """What goes from each row of ``docs`` (doc_id, text), and the digest of what is left; null text is empty."""
    docs = docs.select("doc_id", text_digest(docs["text"]).alias("digest"), "text")
    changed = without_repeated_passages(docs).select(
        *DOC,
        removed(F.col("gaps")).alias("n_removed"),
        F.size("gaps").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    # Equal rows have equal results.
    changed = stored(changed.distinct(), "changed").withColumnRenamed("kept_sha256", "changed_sha256")
    data = F.coalesce("text", F.lit("")).cast("binary")
    every = docs.select(*DOC, F.octet_length(data).cast("long").alias("n_bytes"), F.sha2(data, 256).alias("sha256"))
    return _joined(every, changed, "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("changed_sha256", "sha256").alias("kept_sha256"),
    )


def repeated_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document is passages that occur more than once in the documents table."""
    return removal_report(read_table(spark, sf_dir, "documents"))
