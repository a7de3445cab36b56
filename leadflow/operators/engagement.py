"""Engagement analytics over E: facts per person and post, reach, growth.

Exports re-scrape their posts, so one reaction recurs in many exports. The
operators here reduce lines to facts with aggregates that combine map-side
(no window over a hot post), and only then shape reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from leadflow.functions.text import company_slug, normalize_profile_link
from leadflow.operators.relational import keep_first, keep_last

POSITION = ("export_id", "row_no")


def position_struct() -> F.Column:
    return F.struct(F.col("export_id").alias("e"), F.col("row_no").alias("r"))


def person_post_lines(e: DataFrame) -> DataFrame:
    """Lines with both a profile link and a post URL."""
    return e.where(F.col("profileLink").isNotNull() & F.col("postUrl").isNotNull())


def reaction_facts(e: DataFrame) -> DataFrame:
    """One fact per (profileLink, postUrl): latest reaction, first/last export, sightings."""
    lines = person_post_lines(e)
    return lines.groupBy("profileLink", "postUrl").agg(
        F.max_by(F.col("reactionType"), position_struct()).alias("reactionType"),
        F.min("export_id").alias("first_export_id"),
        F.max("export_id").alias("last_export_id"),
        F.count_distinct("export_id").alias("exports"),
        F.min("engaged_at").alias("first_engaged_at"),
    )


def partial_facts(e: DataFrame) -> DataFrame:
    """What the lines ``e`` show of each person's reaction to a post, so that it can be merged with others.

    ``last`` is the last line's position and reaction, ``export_ids`` has every
    export once. Neither depends on the order or on repeats of the lines.
    """
    return _by_person_and_post(person_post_lines(e)).agg(
        F.max(F.struct("export_id", "row_no", "reactionType")).alias("last"),
        F.collect_set("export_id").alias("export_ids"),
        F.min("engaged_at").alias("first_engaged_at"),
    ).drop("_h")


def merged_facts(parts: DataFrame) -> DataFrame:
    """The facts, as ``reaction_facts`` gives them, over all lines that went into ``parts``."""
    merged = _by_person_and_post(parts).agg(
        F.max("last").alias("last"),
        F.array_distinct(F.flatten(F.collect_list("export_ids"))).alias("export_ids"),
        F.min("first_engaged_at").alias("first_engaged_at"),
    )
    return merged.select(
        "profileLink",
        "postUrl",
        "last.reactionType",
        F.array_min("export_ids").alias("first_export_id"),
        F.col("last.export_id").alias("last_export_id"),
        F.size("export_ids").cast("long").alias("exports"),
        "first_engaged_at",
    )


def _by_person_and_post(df: DataFrame) -> GroupedData:
    # Spark sorts for these aggregates. Links all start alike, so their hash goes first: it settles most comparisons.
    return df.groupBy(F.xxhash64("profileLink", "postUrl").alias("_h"), "profileLink", "postUrl")


def post_entry(post_links: DataFrame) -> DataFrame:
    """Each link's sheet entry: its row with the smallest sheet_row."""
    return keep_first(post_links, ["link"], ["sheet_row"], ["link", "post", "id", "sheet_row"])


def post_engagement_summary(e: DataFrame, post_links: DataFrame) -> DataFrame:
    """Per post: lines, distinct people, distinct company pages, and its sheet name."""
    per_post = (
        e.where(F.col("postUrl").isNotNull())
        .groupBy("postUrl")
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct("profileLink").alias("engagers"),
            F.count_distinct("companyUrl").alias("company_pages"),
        )
    )
    names = post_entry(post_links).select(F.col("link"), F.col("post").alias("post_name"))
    return per_post.join(names, per_post["postUrl"] == names["link"], "left").select(
        "postUrl", "post_name", "lines", "engagers", "company_pages"
    )


def engagers_per_post(e: DataFrame) -> DataFrame:
    return (
        e.where(F.col("postUrl").isNotNull())
        .groupBy("postUrl")
        .agg(F.count_distinct("profileLink").alias("engagers"))
    )


def approx_engagers_per_post(e: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Sketch estimate of distinct people per post, exact for small audiences and within about 1% for large ones."""
    return (
        e.where(F.col("postUrl").isNotNull())
        .groupBy("postUrl")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("profileLink", log2_registers)).cast("double").alias("engagers_estimate"))
    )


def repeat_engagers(e: DataFrame, facts: DataFrame) -> DataFrame:
    """People with facts on two or more posts, with their engagement time span."""
    posts = facts.groupBy("profileLink").agg(F.count("*").alias("posts")).where(F.col("posts") >= 2)
    span = (
        e.where(F.col("profileLink").isNotNull())
        .groupBy("profileLink")
        .agg(F.min("engaged_at").alias("first_engaged_at"), F.max("engaged_at").alias("last_engaged_at"))
    )
    return posts.join(span, "profileLink", "left").select(
        "profileLink", "posts", "first_engaged_at", "last_engaged_at"
    )


def engager_post_history(e: DataFrame) -> DataFrame:
    """Per person, the distinct posts in the order each was first seen."""
    firsts = (
        person_post_lines(e)
        .groupBy("profileLink", "postUrl")
        .agg(F.min(position_struct()).alias("p"))
    )
    return firsts.groupBy("profileLink").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("p"), F.col("postUrl")))), lambda x: x["postUrl"]
        ).alias("posts")
    )


def company_engagement_rollup(e: DataFrame) -> DataFrame:
    """Per company id: distinct pages, distinct posts, lines."""
    rows = e.where(F.col("companyName").isNotNull() & F.col("companyUrl").isNotNull()).withColumn(
        "companyId", company_slug("companyName")
    )
    return (
        rows.where(F.col("companyId") != "")
        .groupBy("companyId")
        .agg(
            F.count_distinct("companyUrl").alias("pages"),
            F.count_distinct("postUrl").alias("posts"),
            F.count("*").alias("lines"),
        )
    )


def degree_mix_per_post(e: DataFrame) -> DataFrame:
    """People per (post, degree), each person taking the degree of their last line."""
    last = keep_last(person_post_lines(e), ["profileLink", "postUrl"], list(POSITION), ["postUrl", "degree"])
    return last.groupBy("postUrl", "degree").agg(F.count("*").alias("engagers"))


def new_engagers_per_export(e: DataFrame) -> DataFrame:
    """Per export: lines, distinct people, and people no earlier export had."""
    per_export = e.groupBy("export_id").agg(
        F.min("exported_at").alias("exported_at"),
        F.count("*").alias("lines"),
        F.count_distinct("profileLink").alias("engagers"),
    )
    first_seen = (
        e.where(F.col("profileLink").isNotNull())
        .groupBy("profileLink")
        .agg(F.min("export_id").alias("export_id"))
        .groupBy("export_id")
        .agg(F.count("*").alias("new_engagers"))
    )
    return per_export.join(first_seen, "export_id", "left").select(
        "export_id",
        "exported_at",
        "lines",
        "engagers",
        F.coalesce(F.col("new_engagers"), F.lit(0)).cast("bigint").alias("new_engagers"),
    )


def late_lines(e: DataFrame, days: int = 7) -> DataFrame:
    """Line positions whose reaction happened more than ``days`` before the export."""
    micros = F.unix_micros("exported_at") - F.unix_micros("engaged_at")
    late = e.where(F.col("engaged_at").isNotNull() & (micros > F.lit(days * 86_400_000_000)))
    one = late.groupBy("export_id", "row_no").agg(
        F.any_value("profileLink").alias("profileLink"),
        F.any_value("postUrl").alias("postUrl"),
        F.any_value(micros / F.lit(3_600_000_000.0)).alias("delay_hours"),
    )
    return one


def reaction_changes(e: DataFrame) -> DataFrame:
    """Rows where a person's reaction to a post differs from their previous line."""
    from pyspark.sql import Window

    lines = person_post_lines(e).where(F.col("reactionType").isNotNull())
    distinct = lines.groupBy("profileLink", "postUrl", "export_id", "row_no").agg(
        F.any_value("reactionType").alias("reactionType")
    )
    w = Window.partitionBy("profileLink", "postUrl").orderBy("export_id", "row_no")
    prev = distinct.withColumn("from_reaction", F.lag("reactionType").over(w))
    return prev.where(
        F.col("from_reaction").isNotNull() & (F.col("from_reaction") != F.col("reactionType"))
    ).select(
        "profileLink",
        "postUrl",
        "export_id",
        "row_no",
        "from_reaction",
        F.col("reactionType").alias("to_reaction"),
    )


def post_engagement_growth(e: DataFrame) -> DataFrame:
    """Per (post, export): people new to the post there, and the running audience."""
    from pyspark.sql import Window

    lines = person_post_lines(e)
    present = lines.select("postUrl", "export_id").distinct()
    firsts = (
        lines.groupBy("postUrl", "profileLink")
        .agg(F.min("export_id").alias("export_id"))
        .groupBy("postUrl", "export_id")
        .agg(F.count("*").alias("new_engagers"))
    )
    grid = present.join(firsts, ["postUrl", "export_id"], "left").withColumn(
        "new_engagers", F.coalesce(F.col("new_engagers"), F.lit(0)).cast("bigint")
    )
    w = Window.partitionBy("postUrl").orderBy("export_id").rowsBetween(Window.unboundedPreceding, 0)
    return grid.withColumn("cumulative_engagers", F.sum("new_engagers").over(w).cast("bigint"))


def profile_link_variants(e: DataFrame) -> DataFrame:
    """Normalized links written two or more ways, with the raw forms and their lines."""
    links = e.where(F.col("profileLink").isNotNull()).withColumn(
        "normalized_link", normalize_profile_link("profileLink")
    )
    return (
        links.groupBy("normalized_link")
        .agg(F.array_sort(F.collect_set("profileLink")).alias("variants"), F.count("*").alias("lines"))
        .where(F.size("variants") >= 2)
    )


def post_lookup_gaps(e: DataFrame, post_links: DataFrame) -> DataFrame:
    """Posts whose sheet entry is missing, blank or ambiguous, one row per gap."""
    per_post = e.where(F.col("postUrl").isNotNull()).groupBy("postUrl").agg(F.count("*").alias("lines"))
    sheet = post_links.groupBy("link").agg(
        F.count("*").alias("_listed"), F.min_by("id", "sheet_row").alias("_first_id")
    )
    joined = per_post.join(sheet, per_post["postUrl"] == sheet["link"], "left")
    gaps = F.array(
        F.when(F.col("link").isNull(), F.lit("not_in_sheet")),
        F.when(F.col("_first_id") == "", F.lit("blank_id")),
        F.when(F.col("_listed") >= 2, F.lit("listed_twice")),
    )
    return (
        joined.select("postUrl", "lines", F.explode(gaps).alias("gap"))
        .where(F.col("gap").isNotNull())
        .select("postUrl", "gap", "lines")
    )


def export_quality_report(raw: DataFrame, e: DataFrame, post_links: DataFrame, tokens) -> DataFrame:
    """Per-export quality figures computed in one pass over the raw lines.

    ``raw`` is the export before null tokens; E's nulls are derived in the
    same pass from the raw cells.
    """
    from pyspark.sql import types as T

    string_cols = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)]
    token_list = list(tokens)
    token_cells = sum(F.when(F.col(c).isin(token_list), 1).otherwise(0) for c in string_cols)

    def e_value(c: str):
        return F.when(F.col(c).isin(token_list), None).otherwise(F.col(c))

    links = post_links.select(F.col("link").alias("_link")).distinct()
    joined = raw.join(links, e_value("postUrl") == links["_link"], "left")
    return joined.groupBy("export_id").agg(
        F.count("*").alias("lines"),
        F.count_distinct("row_no").alias("positions"),
        (F.count("*") - F.count_distinct("row_no")).alias("repeated_lines"),
        F.sum(token_cells).cast("bigint").alias("null_token_cells"),
        F.count_if(e_value("profileLink").isNull()).alias("null_profile_links"),
        F.count_if(e_value("postUrl").isNotNull() & F.col("_link").isNull()).alias("unknown_posts"),
        F.count_if(e_value("companyUrl").isNotNull()).alias("company_rows"),
    )
