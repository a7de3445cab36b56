"""Judging URLs by a list of rules, each a host with its subdomains and the start of a path.

A URL can fall under as many rules as its host has endings and its path has
beginnings. All of these are looked up in a blocked Bloom filter of the list: a
table of bits in which each entry sets a few bits of one small block, so that a
look-up reads one place in memory. What the filter lets through goes to an
exact hash join with the list, which removes what it let through by accident.
Most URLs are on no list and never get there.

The filter has ``BITS`` bits for each rule, up to a fixed size. A list that is
too long for it lets more through, which costs time but changes no result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.session import stored
from leadflow.sources.tables import read_table

#: (host, path, verdict) of the rules that pages are judged by.
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
#: Verdict on URLs that are under no rule.
UNLISTED = "allow"
#: Bits of the filter for each rule, and how many of them a rule sets.
BITS, SET_BITS = 16, 6
#: Longest filter, in blocks of 64 bytes: 32 MB.
MOST_BLOCKS = 1 << 19


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, with A-Z in lower case; else empty."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, letters, letters.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


class BlockedBloomFilter:
    """Tells which hashes may be among those of a table (``key``, long)."""

    def __init__(self, keys: DataFrame) -> None:
        n = keys.count()
        self.blocks = min(MOST_BLOCKS, max(1, -(-n * BITS // 512)))
        at = F.pmod("key", F.lit(self.blocks)).alias("block")
        # Nine bits of the mixed hash for each bit to set.
        own = F.xxhash64("key")
        places = F.array(*[F.shiftrightunsigned(own, 9 * i).bitwiseAND(F.lit(511)) for i in range(SET_BITS)])
        rows = keys.select(at, own.alias("own"), F.explode(places).alias("place"))
        rows = rows.groupBy("block", F.shiftright("place", 6).alias("word"))
        rows = rows.agg(F.expr("bit_or(shiftleft(1L, CAST(place & 63 AS INT)))").alias("bits")).toPandas()
        words = np.zeros((self.blocks, 8), np.int64)
        words[rows["block"].to_numpy(np.int64), rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
        self.words = keys.sparkSession.sparkContext.broadcast(words)

    def may_hold(self, keys: Column) -> Column:
        """Those elements of the array ``keys`` that the filter can't rule out, as their places from 1."""
        words, blocks = self.words, self.blocks

        @F.pandas_udf("array<int>")
        def passed(keys: pd.Series, mixed: pd.Series) -> pd.Series:
            ends = np.cumsum(keys.str.len().to_numpy(np.int64))
            block = np.concatenate(keys.to_numpy()) % blocks
            own = np.concatenate(mixed.to_numpy()).view(np.uint64)
            hit = np.ones(len(own), bool)
            for i in range(SET_BITS):
                place = (own >> np.uint64(9 * i) & np.uint64(511)).astype(np.int64)
                hit &= words.value[block, place >> 6] >> (place & 63) & 1 == 1
            place = np.arange(len(own)) - np.repeat(np.append(0, ends[:-1]), np.diff(ends, prepend=0)) + 1
            return pd.Series(np.split(place[hit], np.append(0, np.cumsum(hit))[ends[:-1]]))

        return passed(keys, F.transform(keys, lambda key: F.xxhash64(key)))


def _starts(host: Column, path: Column, lengths: list[int]) -> Column:
    """(host, path) of every rule that a URL could fall under, where rules have paths of ``lengths``."""
    labels = F.split(host, r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length(path))
    return F.flatten(
        F.transform(endings, lambda h: F.transform(fitting, lambda n: F.struct(h.alias("host"), F.substring(path, F.lit(1), n).alias("path"))))
    )


def judged_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict for each row of ``pages`` (page_id, url).

    ``rules`` has host, path and verdict. The longest rule that fits a URL
    decides; of rules for the same host and path the last verdict by name, so
    ``block`` beats ``allow``. URLs under no rule, null ones and those without a
    host among them, have a null rule and are allowed. Rules with a null or
    without a host fit nothing.
    """
    rules = rules.where("host != '' AND path IS NOT NULL AND verdict IS NOT NULL")
    rules = stored(rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")), "rules")
    # No more than a path has characters.
    lengths = [r[0] for r in rules.select(F.length("path")).distinct().collect()]
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    if not lengths:
        return rows.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(UNLISTED)})
    known = BlockedBloomFilter(rules.select(F.xxhash64("host", "path").alias("key")))
    rows = rows.withColumn("starts", _starts(F.col("host"), F.col("path"), lengths))
    hits = known.may_hold(F.transform("starts", lambda x: F.xxhash64(x["host"], x["path"])))
    starts = F.transform(hits, lambda i: F.element_at("starts", i))
    rows = stored(rows.withColumn("starts", starts), "possible-hits")
    listed = rows.select("host", "path", F.explode("starts").alias("start"))
    rule = F.concat("_host", "_path")
    names = rules.select(F.struct("host", "path").alias("start"), F.col("host").alias("_host"), F.col("path").alias("_path"), "verdict")
    longest = F.max(F.struct(F.length(rule), F.length("_host"), rule.alias("rule"), "verdict")).alias("longest")
    listed = listed.join(names, "start").groupBy("host", "path").agg(longest)
    listed = listed.select("host", "path", "longest.rule", "longest.verdict")
    rest = rows.where(F.size("starts") == 0).select("page_id", "host", "path")
    asked = rows.where(F.size("starts") > 0).select("page_id", "host", "path").join(listed, ["host", "path"], "left")
    judged = asked.unionByName(rest, allowMissingColumns=True)
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(UNLISTED)).alias("verdict"))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on the URL of every page."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judged_urls(read_table(spark, sf_dir, "pages"), rules)
