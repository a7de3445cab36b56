"""Connected components by alternating star contraction.

Every round links each node's larger neighbours to its least neighbour, then
each node's smaller neighbours to the least of them. Components shrink to
stars around their least node in a number of rounds that grows with the
logarithm of their size, so a long chain of links settles as surely as a
dense group. Minima combine map-side and the joins are on single nodes, which
adaptive execution splits where one node has very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.session import stored


def _links(df: DataFrame) -> DataFrame:
    return df.where(F.col("lo") < F.col("hi")).distinct()


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("lo", "hi"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst); null ends are no edge.

    The component is its least node. Loops and repeated edges change nothing;
    a node whose only edge is a loop is left out, being linked to no other.
    """
    links = stored(
        _links(edges.select(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi")).where(
            edges["src"].isNotNull() & edges["dst"].isNotNull()
        )),
        "links",
    )
    before = _signature(links)
    while True:
        both = links.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
            links.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
        )
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("lo"))
        large = _links(both.join(least, "u").where(F.col("v") > F.col("u")).select("lo", F.col("v").alias("hi")))
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").select(F.col("m").alias("lo"), F.explode(F.array("lo", "hi")).alias("hi"))
        links = stored(_links(small), "links")
        after = _signature(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)
