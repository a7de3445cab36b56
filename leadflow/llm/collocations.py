"""Mining of phrases whose words occur together more often than by chance.

Texts are cut at punctuation and line ends into pieces, and phrases never leave
a piece. Every phrase of up to ``LONGEST`` words is known by a Rabin-Karp
fingerprint: one running sum of polynomial terms over the hashes of the words
gives that of any phrase by a subtraction and a product. Counting takes three
reads of the texts, each of which adds up equal fingerprints in the task before
anything is shuffled:

1. single words and pairs are counted;
2. longer phrases are counted where all pairs of words in them are frequent;
3. each frequent fingerprint is looked up where it occurs: a pointer to its
   first occurrence in the task gives the words, all others are compared with
   them, and phrases are counted again by their words. So phrases that share a
   fingerprint by accident are told apart, and only frequent ones become text.
   Most tasks meet most frequent phrases, so this read has a few tasks for each
   core, however large the table is: more would repeat every phrase more often.

What is frequent reaches the tasks as a table of bits of fixed size. If very
many phrases are frequent the table lets more through, which costs time but
changes no result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.session import stored
from leadflow.sources.tables import read_table

#: Words of the longest phrase.
LONGEST = 5
#: Occurrences from which a phrase is a candidate.
FREQUENT = 100
#: Phrases reported for each language.
REPORTED = 2000
#: Language of texts that have none.
UNKNOWN = "und"
#: Bytes that end a piece, and bytes between words.
BREAKS = re.compile(rb"[.,;:!?\n\x0b\x0c\r]")
BREAK, SPACE = 2, 1
KINDS = np.zeros(256, np.uint8)
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
KINDS[list(b" \t")] = SPACE
#: Bytes of text that are hashed at once, and fingerprints that a task holds.
SLICE_BYTES = 1 << 21
HELD = 1 << 20
#: Phrases that a task holds as text.
HELD_PHRASES = 1 << 19
#: Tasks for each core that count phrases by their words.
TASKS_PER_CORE = 2
#: Base of the polynomial, odd so that it has an inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Columns of counted phrases.
PHRASE = ["lang", "size", "phrase", "n"]
#: Size of the table of frequent fingerprints: 16 MB.
TABLE_BITS = 27


def mixed(values: np.ndarray) -> np.ndarray:
    """``values`` with every bit depending on all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    terms = np.full(n, base, np.uint64)
    terms[:1] = 1
    return np.multiply.accumulate(terms)


class Slice:
    """The words of some text in one language, and the fingerprints of its phrases."""

    def __init__(self, lang: str, data: bytes) -> None:
        self.lang = lang
        codes = np.frombuffer(data, np.uint8)
        kinds = KINDS[codes]
        inside = kinds == 0
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(kinds == BREAK, dtype=np.int32)[starts]
        offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
        letters = pa.py_buffer(codes[inside].tobytes())
        found = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), letters).dictionary_encode()
        self.words, self.ids = found.dictionary, found.indices.to_numpy()
        hashes = [xxhash.xxh64_intdigest(w) for w in self.words.cast(pa.binary()).to_pylist()]
        terms = np.array(hashes, np.uint64)[self.ids] * powers(BASE, len(self.ids))
        self.sums = np.append(np.uint64(0), np.cumsum(terms, dtype=np.uint64))
        self.shift = powers(INVERSE, len(self.ids))

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases of ``size`` words start, and their fingerprints."""
        at = np.flatnonzero(self.piece[size - 1 :] == self.piece[: len(self.piece) - size + 1])
        own = np.uint64(xxhash.xxh64_intdigest(self.lang, size))
        return at, mixed((self.sums[at + size] - self.sums[at]) * self.shift[at] + own)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Slice]:
    """The texts of ``batches`` (text, lang), by language and cut between pieces."""
    for batch in batches:
        texts: dict[str, list[str]] = {}
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
            if text:
                texts.setdefault(UNKNOWN if lang is None else lang, []).append(text)
        for lang, own in texts.items():
            data, start = "\n".join(own).encode().lower(), 0
            while start < len(data):
                cut = BREAKS.search(data, start + SLICE_BYTES)
                end = cut.end() if cut else len(data)
                part = Slice(lang, data[start:end])
                start = end
                if len(part.ids):
                    yield part


def added_up(prints: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint once, with its total count."""
    every, weights = np.concatenate(prints), np.concatenate(counts)
    order = np.argsort(every)
    every = every[order]
    first = np.flatnonzero(np.append(True, every[1:] != every[:-1]))
    return every[first], np.add.reduceat(weights[order], first)


def frequent_fingerprints(docs: DataFrame, found: Callable[[Slice], Iterator[np.ndarray]], least: int) -> DataFrame:
    """The fingerprints (print) that ``found`` yields ``least`` times or more in ``docs``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(prints: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(counts)], ["print", "n"])

        prints, counts, held = [], [], 0
        for part in slices(batches):
            for own in found(part):
                own, n = np.unique(own, return_counts=True)
                prints, counts, held = [*prints, own], [*counts, n], held + len(own)
            if held > HELD:
                every, n = added_up(prints, counts)
                prints, counts, held = [every], [n], len(every)
                if held > HELD // 2:
                    yield rows(every, n)
                    prints, counts, held = [], [], 0
        if held:
            yield rows(*added_up(prints, counts))

    tallied = docs.select("text", "lang").mapInArrow(counted, "print long, n long")
    return stored(tallied.groupBy("print").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("print"), "prints")


class FrequentTable:
    """A table of bits that holds fingerprints; others are found in it by accident only."""

    def __init__(self, prints: DataFrame) -> None:
        placed = prints.select(F.shiftrightunsigned("print", 64 - TABLE_BITS).alias("place"))
        bits = F.expr("bit_or(shiftleft(1L, CAST(place & 63 AS INT)))").alias("bits")
        rows = placed.groupBy(F.shiftright("place", 6).alias("at")).agg(bits).toPandas()
        bits = np.zeros(1 << (TABLE_BITS - 6), np.int64)
        bits[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
        self.shared = prints.sparkSession.sparkContext.broadcast(bits.view(np.uint8))

    def holds(self, prints: np.ndarray) -> np.ndarray:
        place = prints >> np.uint64(64 - TABLE_BITS)
        return self.shared.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def spelled(part: Slice, size: int, frequent: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The frequent phrases of ``size`` words in ``part`` with their counts, told apart by their words."""
    at, prints = part.phrases(size)
    known = frequent(prints)
    at, prints = at[known], prints[known]
    while len(at):
        _, first, own = np.unique(prints, return_index=True, return_inverse=True)
        pointer = at[first]
        same = np.logical_and.reduce([part.ids[at + i] == part.ids[pointer[own] + i] for i in range(size)])
        words = [part.words.take(pa.array(part.ids[pointer + i])) for i in range(size)]
        yield pc.binary_join_element_wise(*words, " "), np.bincount(own[same])
        at, prints = at[~same], prints[~same]


def same_added_up(tables: list[pa.Table]) -> pa.Table:
    """Each phrase of ``tables`` once, with its total count."""
    total = pa.concat_tables(tables).group_by(PHRASE[:3]).aggregate([("n", "sum")])
    return total.select([*PHRASE[:3], "n_sum"]).rename_columns(PHRASE)


def tallied_phrases(docs: DataFrame, frequent: FrequentTable) -> DataFrame:
    """(lang, size, phrase, n) of the ``frequent`` phrases, counted in each task; size 0 is the number of words."""

    def by_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, tables, new = [], [], 0
        for part in slices(batches):
            found = [(0, pa.array([""]), np.array([len(part.ids)]))]
            for size in range(1, LONGEST + 1):
                found += [(size, *more) for more in spelled(part, size, frequent.holds)]
            for size, phrases, n in found:
                columns = [pa.array([part.lang] * len(n)), pa.array(np.full(len(n), size, np.int32)), phrases, pa.array(n)]
                tables.append(pa.table(columns, PHRASE))
                new += len(n)
            if new > HELD_PHRASES // 2:
                every = same_added_up(total + tables)
                if len(every) > HELD_PHRASES:
                    # Those found most often will be found again, so they stay.
                    often = pc.greater(every["n"], pc.quantile(every["n"], 0.5)[0])
                    yield from every.filter(pc.invert(often)).to_batches()
                    every = every.filter(often)
                total, tables, new = [every], [], 0
        if total or tables:
            yield from same_added_up(total + tables).to_batches()

    tasks = TASKS_PER_CORE * docs.sparkSession.sparkContext.defaultParallelism
    return docs.select("text", "lang").coalesce(tasks).mapInArrow(by_words, "lang string, size int, phrase string, n long")


def phrase_counts(docs: DataFrame, least: int = FREQUENT) -> DataFrame:
    """(lang, size, phrase, f) of all phrases that occur ``least`` times or more; size 0 is the number of words."""

    def short(part: Slice) -> Iterator[np.ndarray]:
        for size in (1, 2):
            yield part.phrases(size)[1]

    few = frequent_fingerprints(docs, short, least)
    pairs = FrequentTable(few)

    def long(part: Slice) -> Iterator[np.ndarray]:
        at, prints = part.phrases(2)
        # How many frequent pairs in a row start at each word.
        pair = np.zeros(len(part.ids) + LONGEST, bool)
        pair[at] = pairs.holds(prints)
        for size in range(3, LONGEST + 1):
            at, prints = part.phrases(size)
            yield prints[np.logical_and.reduce([pair[at + i] for i in range(size - 1)])]

    frequent = FrequentTable(few.unionByName(frequent_fingerprints(docs, long, least)))
    counts = tallied_phrases(docs, frequent).groupBy("lang", "size", "phrase").agg(F.sum("n").alias("f"))
    return stored(counts.where((F.col("f") >= least) | (F.col("size") == 0)), "phrases")


def _words(words: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def scored(counts: DataFrame) -> DataFrame:
    """(lang, phrase, size, a, l, r, n, score) of the phrases of two words or more in ``counts``.

    Cut in two, a phrase scores 1000 times how much more often it occurs than
    its parts would side by side by chance, rounded down. Its weakest cut counts.
    """
    known = counts.where("size > 0").select("lang", "phrase", "f")
    total = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    words = F.split("phrase", " ")
    phrases = counts.where("size > 1").withColumnRenamed("f", "a")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("left", _words(words, F.lit(1), F.col("cut")))
    cuts = cuts.withColumn("right", _words(words, F.col("cut") + 1, F.col("size") - F.col("cut")))
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.withColumnsRenamed({"phrase": part, "f": name}), ["lang", part])
    # 37 digits hold both products exactly.
    score = F.expr(
        "(CAST(a AS DECIMAL(18,0)) * 1000 * CAST(n AS DECIMAL(15,0)))"
        " div (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(19,0)))"
    )
    cuts = cuts.join(total, "lang").withColumn("score", score)
    weakest = F.min(F.struct("score", "cut", "l", "r", "a", "n")).alias("least")
    return cuts.groupBy("lang", "phrase", "size").agg(weakest).select("lang", "phrase", "size", "least.*").drop("cut")


def without_parts(phrases: DataFrame) -> DataFrame:
    """``phrases`` (lang, phrase, size, a) without those that occur only inside one longer phrase."""
    words = F.split("phrase", " ")
    inner = phrases.where("size > 2").select(
        "lang",
        F.col("a").alias("longer"),
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(2), F.col("size") - 1),
                    lambda size: F.transform(
                        F.sequence(F.lit(1), F.col("size") - size + 1), lambda start: _words(words, start, size)
                    ),
                )
            )
        ).alias("phrase"),
    )
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = phrases.join(inner, ["lang", "phrase"], "left")
    return kept.where(F.col("longer").isNull() | (F.col("longer") < F.col("a"))).drop("longer")


def collocations(docs: DataFrame, least: int = FREQUENT, reported: int = REPORTED) -> DataFrame:
    """The ``reported`` best phrases of each language in ``docs`` (text, lang).

    Null and empty texts have no words, and texts without a language count as
    one of their own, ``und``. Repeated rows count as often as they occur. Ties go
    to the phrase that occurs more often, then to the first by its bytes.
    """
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    phrases = without_parts(stored(scored(phrase_counts(docs, least)), "scored"))
    ranked = phrases.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= reported)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best phrases of every language in the documents table."""
    return collocations(read_table(spark, sf_dir, "documents"))
