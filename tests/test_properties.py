"""Properties: keep-first equals a brute force, and results ignore partitioning."""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadflow.operators import entities as ent
from leadflow.operators.relational import Order, absent_from, keep_first
from leadflow.sources.engagements import read_engagements, read_post_links
from tests.conftest import data_dir

rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", None]),
        st.one_of(st.none(), st.integers(0, 3)),
        st.integers(0, 3),
        st.text(alphabet="xyz", max_size=2),
    ),
    min_size=0,
    max_size=25,
)


def brute_first(data, nulls_last):
    """Sort by (o1 with nulls first or last, o2) and keep the first row per key."""
    df = pd.DataFrame(data, columns=["k", "o1", "o2", "v"])
    if df.empty:
        return set()
    df["_null"] = df["o1"].isna()
    df["_o1"] = df["o1"].astype("float").fillna(-1.0)
    keys = ["_null", "_o1", "o2", "v"] if nulls_last else ["_o1", "o2", "v"]
    df = df.sort_values(keys, kind="stable")
    firsts = df.groupby(df["k"].fillna("<null>"), sort=False).head(1)
    return {(None if pd.isna(r.k) else r.k, None if pd.isna(r.o1) else int(r.o1), int(r.o2), r.v)
            for r in firsts.itertuples()}


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, nulls_last=st.booleans())
def test_keep_first_matches_brute_force(spark, data, nulls_last):
    df = spark.createDataFrame(data, "k string, o1 int, o2 int, v string")
    order = [Order("o1", True, not nulls_last), Order("o2"), Order("v")]
    got = {tuple(r) for r in keep_first(df, ["k"], order).collect()}
    assert got == brute_first(data, nulls_last)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=st.lists(st.sampled_from(["a", "b", None]), max_size=8),
       right=st.lists(st.sampled_from(["a", "c", None]), max_size=8),
       null_safe=st.booleans())
def test_absent_from_null_semantics(spark, left, right, null_safe):
    l_df = spark.createDataFrame([(x,) for x in left], "k string")
    r_df = spark.createDataFrame([(x,) for x in right], "k string")
    got = sorted((r.k for r in absent_from(l_df, r_df, "k", null_safe=null_safe).collect()), key=repr)
    stored = set(right)
    expected = [x for x in left if (x is None and not (null_safe and None in stored)) or (x is not None and x not in stored)]
    assert got == sorted(expected, key=repr)


def test_entities_ignore_partitioning_and_keys_are_unique(spark):
    d = data_dir("sf0.01")
    e = read_engagements(spark, d)
    links = read_post_links(spark, d)
    plain = ent.join_post_lookup(e, links)
    shuffled = ent.join_post_lookup(e.repartition(7, F.rand(5)), links)
    for build in (ent.build_contacts, ent.build_companies, ent.build_posts):
        a = sorted((tuple(r) for r in build(plain).collect()), key=repr)
        b = sorted((tuple(r) for r in build(shuffled).collect()), key=repr)
        assert a == b
    contacts = ent.build_contacts(plain)
    assert contacts.count() == contacts.select("profileLink").distinct().count()
    posts = ent.build_posts(plain)
    assert posts.count() == posts.select("postUrl").distinct().count()


def test_quarantine_split_is_complete(spark):
    from leadflow.plans.ingest import line_positions, quarantine_lines

    e = read_engagements(spark, data_dir("odd"))
    positions = line_positions(e)
    clean, quarantine = quarantine_lines(positions)
    n_positions = positions.count()
    assert clean.count() == clean.select("export_id", "row_no").distinct().count()
    assert clean.where(F.col("profileLink").isNull() | F.col("postUrl").isNull()).count() == 0
    null_positions = quarantine.where(F.col("reason") != "repeated_line").select("export_id", "row_no").distinct()
    assert clean.count() + null_positions.count() == n_positions
    repeated = e.groupBy("export_id", "row_no").count().where("count > 1").count()
    assert quarantine.where(F.col("reason") == "repeated_line").count() == repeated
