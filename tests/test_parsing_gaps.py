"""Odd texts that a parser must not take for good ones. All are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leadflow.functions.text import normalize_profile_link
from leadflow.operators.crm import flatten_all, validate_lists
from leadflow.operators.engagement import approx_engagers_per_post
from tests.builders import crm_pages_df, engagement_rows, engagements_df


def test_line_break_before_the_query_string(spark):
    df = spark.createDataFrame([("HTTPS://x.example/in/a/\n?trk=1",)], "link string")
    assert df.select(normalize_profile_link(F.col("link"))).first()[0] == "https://x.example/in/a/\n"


def test_names_that_differ_by_case_can_be_written(spark, scratch):
    pages = crm_pages_df(spark, [(1, 0, False, 1, [(1, {"Email": "a", "email": "b"})])])
    wide = flatten_all(pages.select(F.explode("contacts").alias("c")).select("c.*"))
    wide.write.parquet(f"{scratch}/wide")
    assert wide.first().asDict() == {"vid": 1, "Email": "a", "email_2": "b"}


def test_copies_with_reordered_properties_are_equal(spark):
    pages = [(1, 0, False, 1, [(1, {"a": "1", "b": "2"})]), (1, 0, False, 1, [(1, {"b": "2", "a": "1"})])]
    assert validate_lists(crm_pages_df(spark, pages)).first().complete


def test_small_audiences_are_estimated_well(spark):
    lines = [dict(profileLink=f"p{p}", postUrl=f"u{n}-{i}") for n in range(1, 21) for i in range(40) for p in range(n)]
    got = approx_engagers_per_post(engagements_df(spark, engagement_rows(lines))).collect()
    assert all(abs(r.engagers_estimate / int(r.postUrl[1:].split("-")[0]) - 1) <= 0.05 for r in got)
