"""Audience overlap between posts that share someone.

People are joined to themselves on the person, which gives only pairs of posts
that do share someone, and the pairs are counted with a partial count before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def post_overlap(audience: DataFrame) -> DataFrame:
    """(post_a, post_b, shared, jaccard) for post pairs sharing someone, post_a < post_b.

    ``audience`` holds distinct (postUrl, profileLink) pairs.
    """
    a = audience.select("profileLink", F.col("postUrl").alias("post_a"))
    b = audience.select("profileLink", F.col("postUrl").alias("post_b"))
    pairs = a.join(b, "profileLink").where(F.col("post_a") < F.col("post_b"))
    shared = pairs.groupBy("post_a", "post_b").agg(F.count("*").alias("shared"))
    sizes = audience.groupBy("postUrl").agg(F.count("*").alias("n"))
    return (
        shared.join(sizes.select(F.col("postUrl").alias("post_a"), F.col("n").alias("n_a")), "post_a")
        .join(sizes.select(F.col("postUrl").alias("post_b"), F.col("n").alias("n_b")), "post_b")
        .select(
            "post_a",
            "post_b",
            "shared",
            (F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))).alias("jaccard"),
        )
    )


def audience(e: DataFrame) -> DataFrame:
    """Distinct (postUrl, profileLink) over lines with both."""
    return (
        e.where(F.col("profileLink").isNotNull() & F.col("postUrl").isNotNull())
        .select("postUrl", "profileLink")
        .distinct()
    )
