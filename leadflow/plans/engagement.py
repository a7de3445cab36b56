"""Engagement reports: reach, reactions and audience growth per post and person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import engagement as eg
from leadflow.operators import history
from leadflow.schemas import NULL_TOKENS
from leadflow.session import new_work_dir
from leadflow.sources.engagements import read_engagements, read_post_links
from leadflow.sources.tables import read_table
from leadflow.sources.warehouse import Warehouse
from leadflow.streaming import facts


def _e(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_engagements(spark, data_dir)


def reaction_facts(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """One fact per person and post, merged into the fact table at ``location``.

    Without a location, the table is a new one. Merging an export again
    changes nothing.
    """
    table = facts.facts_table(spark, location or new_work_dir(spark, "reaction-facts"))
    facts.merge_exports(table, _e(spark, data_dir))
    return facts.stored_facts(table)


def reaction_mix_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per (post, latest reaction)."""
    latest = eg.reaction_facts(_e(spark, data_dir))
    return latest.groupBy("postUrl", "reactionType").agg(F.count("*").alias("engagers"))


def post_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach of each post: lines, distinct people and company pages, sheet name."""
    return eg.post_engagement_summary(_e(spark, data_dir), read_post_links(spark, data_dir))


def top_posts_by_engagers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` posts that reached the most distinct people."""
    from leadflow.operators.relational import ranked_first_n

    per_post = eg.engagers_per_post(_e(spark, data_dir))
    top = ranked_first_n(per_post, [F.col("engagers").desc(), F.col("postUrl").asc()], n)
    return top.select("rank", "postUrl", "engagers")


def approx_distinct_engagers_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct people per post estimated with HyperLogLog++ (1% relative error)."""
    return eg.approx_engagers_per_post(_e(spark, data_dir))


def repeat_engagers(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who reacted to two or more posts, with their time span."""
    e = _e(spark, data_dir)
    return eg.repeat_engagers(e, eg.reaction_facts(e))


def engager_post_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person, the posts reacted to in the order first seen."""
    return eg.engager_post_history(_e(spark, data_dir))


def company_engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages, posts and lines per company id."""
    return eg.company_engagement_rollup(_e(spark, data_dir))


def degree_mix_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per connection degree on each post."""
    return eg.degree_mix_per_post(_e(spark, data_dir))


def new_engagers_per_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience growth: people each export brought that no earlier export had."""
    return eg.new_engagers_per_export(_e(spark, data_dir))


def export_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-export quality figures so a bad export can be spotted before loading."""
    raw = read_table(spark, data_dir, "engagements")
    return eg.export_quality_report(raw, None, read_post_links(spark, data_dir), NULL_TOKENS)


def late_engagements(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Lines that reached an export more than ``days`` after the reaction."""
    return eg.late_lines(_e(spark, data_dir), days)


def reaction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who changed their reaction to a post between lines."""
    return eg.reaction_changes(_e(spark, data_dir))


def post_engagement_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative audience of each post after every export."""
    return eg.post_engagement_growth(_e(spark, data_dir))


def profile_link_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile links written several ways for one profile."""
    return eg.profile_link_variants(_e(spark, data_dir))


def post_lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose sheet entry is missing, blank or listed twice."""
    return eg.post_lookup_gaps(_e(spark, data_dir), read_post_links(spark, data_dir))


def contact_headline_history(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Each person's headline periods, merged into the history table at ``location``.

    Exports may land late, in several files or again: the table always tells
    the history that all lines seen so far give. Without a location, it is a
    new one.
    """
    root = location or new_work_dir(spark, "headline-history")
    table = Warehouse(spark, root, {"headlines": history.HISTORY, "lines": history.LINES})
    history.merge_lines(table, _e(spark, data_dir))
    return table.read("headlines")


def post_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared people and Jaccard index for every pair of posts sharing someone."""
    from leadflow.operators import overlap

    return overlap.post_overlap(overlap.audience(_e(spark, data_dir)))
