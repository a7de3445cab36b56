"""SimHash near-duplicates by counting shared bytes at the same position.

Fingerprints of 64 bits are eight bytes. Two that differ in at most four bits
differ in at most four bytes, so they share at least four bytes at the same
positions. The index therefore lists every fingerprint under each choice of
four positions and the bytes there. Fingerprints that meet in a list are
tallied: a pair is looked at only in the list of the first four bytes that it
shares, and is linked if its bits differ in at most four places.

Lists that are too long for pairs are linked through midpoints instead: two
fingerprints within four bits of each other have a point within two bits of
both, and points that share such a midpoint are within four bits. So links grow
with the number of fingerprints, however many are alike, and give the same groups.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.llm.spans import DOC, text_digest
from leadflow.operators.components import connected_components
from leadflow.session import stored
from leadflow.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Longest list whose members are compared in pairs.
LONG_LIST = 128
#: For each set of positions that have equal bytes (as eight bits), the first four of them; 0 if fewer.
CHOICES = [sum(1 << i for i in chosen) for chosen in combinations(range(8), 4)]
FIRST_FOUR = [
    sum(1 << i for i in shared[:4]) if len(shared) >= 4 else 0
    for shared in ([i for i in range(8) if bits >> i & 1] for bits in range(256))
]


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The majority of each bit over the hashes of all shingles; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    spans = zip(starts.tolist(), ends[last:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in spans], ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        ones += np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of ``text`` as a signed 64-bit number."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return of_texts(text)


def _lists(point: Column) -> Column:
    """The keys of the lists that ``point`` is in: the choice of positions and the bytes there."""
    keys = []
    for number, choice in enumerate(CHOICES):
        key = F.lit(number).cast("long")
        for i in range(8):
            if choice >> i & 1:
                key = F.shiftleft(key, 8).bitwiseOR(F.shiftright(point, 8 * i).bitwiseAND(F.lit(255)))
        keys.append(key)
    return F.array(*keys)


def _shared_bytes(a: Column, b: Column) -> Column:
    """The positions at which two fingerprints have equal bytes, as eight bits."""
    other = a.bitwiseXOR(b)
    equal = [F.when(F.shiftright(other, 8 * i).bitwiseAND(F.lit(255)) == 0, 1 << i).otherwise(0) for i in range(8)]
    return sum(equal[1:], equal[0])


def _midpoints(point: Column) -> Column:
    """``point`` and all points within two bits of it."""
    flips = F.array(*[F.lit((1 << i) - (1 << 64 if i == 63 else 0)) for i in range(64)])
    one = F.transform(flips, lambda x: point.bitwiseXOR(x))
    two = F.flatten(
        F.transform(flips, lambda x: F.transform(F.filter(flips, lambda y: y > x), lambda y: point.bitwiseXOR(x).bitwiseXOR(y)))
    )
    return F.concat(F.array(point), one, two)


def _crowded_links(points: DataFrame) -> DataFrame:
    """Links (src, dst) for the groups of ``points``, found at shared midpoints.

    In each round every group gets one link, to another that it meets at a
    midpoint. So the number of groups falls by half at least, and there are
    fewer links in all than twice the number of points.
    """
    links, members = None, points.withColumn("group", F.col("point"))
    while True:
        at = Window.partitionBy("midpoint")
        met = members.select(F.explode(_midpoints(F.col("point"))).alias("midpoint"), F.col("group").alias("dst"))
        met = met.withColumns({"least": F.min("dst").over(at), "most": F.max("dst").over(at)}).where("least < most")
        other = F.when(F.col("least") < F.col("dst"), F.col("least")).otherwise(F.col("most"))
        found = stored(met.groupBy("dst").agg(F.min(other).alias("src")).select("src", "dst"), "crowded-links")
        if found.isEmpty():
            return found if links is None else links
        links = found if links is None else links.unionByName(found)
        groups = stored(connected_components(links), "crowded-groups").withColumnRenamed("node", "point")
        members = points.join(groups, "point", "left").select("point", F.coalesce("component", "point").alias("group"))


def fingerprint_links(points: DataFrame, long_list: int = LONG_LIST) -> DataFrame:
    """Links (src, dst) that join the distinct fingerprints ``point`` into their groups."""
    spark = points.sparkSession
    spread = points.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "point")
    listed = spread.select("point", F.explode(_lists(F.col("point"))).alias("list"))
    listed = listed.withColumn("n", F.count("*").over(Window.partitionBy("list"))).where("n > 1")
    listed = stored(listed, "lists")
    short = listed.where(F.col("n") <= long_list)
    a, b = short.select("list", F.col("point").alias("src")), short.select("list", F.col("point").alias("dst"))
    choice = F.array(*map(F.lit, CHOICES))[F.shiftright("list", 32).cast("int")]
    first_four = F.array(*map(F.lit, FIRST_FOUR))[_shared_bytes(F.col("src"), F.col("dst"))]
    near = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= MAX_BITS
    joined = a.join(b.withColumnRenamed("list", "_list"), (F.col("list") == F.col("_list")) & (F.col("src") < F.col("dst")) & near & (choice == first_four))
    crowded = stored(listed.where(F.col("n") > long_list).select("point").distinct(), "crowded")
    links = joined.select("src", "dst")
    return links if crowded.isEmpty() else links.unionByName(_crowded_links(crowded))


def _grouped(own: DataFrame, least: Column) -> DataFrame:
    """(point, component, first): the group of each fingerprint of ``own``, and ``least`` of the rows with it."""
    points = stored(own.groupBy("point").agg(least.alias("first")), "points")
    groups = stored(connected_components(fingerprint_links(points.select("point"))), "groups")
    points = points.join(groups.withColumnRenamed("node", "point"), "point", "left")
    return points.withColumn("component", F.coalesce("component", "point"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint and component_id for each row of ``docs`` (doc_id, text).

    component_id is the least doc_id that links of at most ``MAX_BITS`` bits
    reach. Rows without words have fingerprint zero and link like any other; a
    row without a doc_id gets the least one of its group, if there is any.
    """
    own = stored(docs.select("doc_id", fingerprints(docs["text"], shingle_words).alias("point")), "fingerprints")
    points = _grouped(own, F.min("doc_id"))
    least = points.groupBy("component").agg(F.min("first").alias("component_id"))
    members = stored(points.join(least, "component").select("point", "component_id"), "members")
    return own.join(members, "point").select(
        "doc_id", F.lower(F.lpad(F.hex("point"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, unchanged: that of the least doc_id.

    A missing doc_id comes last. Rows of different groups all stay, also if
    they share a doc_id or have none.
    """
    digest = text_digest(F.col("text")).alias("digest")
    own = stored(docs.select("doc_id", digest, fingerprints(docs["text"]).alias("point")), "fingerprints")
    points = _grouped(own, F.min(F.struct(F.col("doc_id").isNull().alias("missing"), *DOC)))
    least = points.groupBy("component").agg(F.min("first").alias("first"))
    # As a struct, a missing doc_id equals another, so one shuffle of the texts
    # serves both steps below.
    first = stored(least.select(F.struct("first.doc_id", "first.digest").alias("_id")), "first")
    # The ids grow with the documents, so they are merged in order, never broadcast.
    rows = docs.select(F.struct("doc_id", digest).alias("_id"), F.struct("*").alias("row"))
    rows = rows.join(first.hint("merge"), "_id", "left_semi")
    # Rows with equal doc_id and text are of one group.
    again = F.row_number().over(Window.partitionBy("_id").orderBy("_id"))
    return rows.withColumn("_again", again).where("_again = 1").select("row.*")
