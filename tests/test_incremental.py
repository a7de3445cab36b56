"""Merging export by export gives the same tables as one pass over all exports."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadflow.operators import engagement as eg
from leadflow.operators import history
from leadflow.plans import engagement
from leadflow.sources.engagements import read_engagements
from leadflow.sources.tables import read_table, table_path
from leadflow.sources.warehouse import Warehouse
from leadflow.streaming import facts
from tests.compare import norm
from tests.conftest import data_dir


def as_set(df, cols):
    return sorted((tuple(norm(x) for x in r) for r in df.select(*cols).collect()), key=repr)


def test_history_merge_matches_full(spark, scratch):
    e = read_engagements(spark, data_dir("odd"))
    table = Warehouse(spark, scratch, {"headlines": history.HISTORY, "lines": history.LINES})
    newest = e.agg(F.max("export_id")).first()[0]
    # The newest export comes first and in two pieces, the others come together, then all again.
    last, rest = e.where(F.col("export_id") == newest), e.where(F.col("export_id") < newest)
    for landed in (last.where("row_no % 2 = 0"), last.where("row_no % 2 = 1"), rest, e):
        history.merge_lines(table, landed)
    columns = history.HISTORY.names
    full = history.headline_history(e)
    assert as_set(table.read("headlines"), columns) == as_set(full, columns)
    assert full.groupBy("profileLink").count().where("count > 1").count() > 0


def test_stored_tables_take_in_later_exports(spark, scratch):
    full = data_dir("sf0.001")
    raw = read_table(spark, full, "engagements")
    first = raw.agg(F.min("export_id")).first()[0]
    raw.where(F.col("export_id") == first).write.parquet(table_path(f"{scratch}/first", "engagements"))
    for job in (engagement.contact_headline_history, engagement.reaction_facts):
        kept = f"{scratch}/{job.__name__}"
        want = job(spark, full)
        columns = want.columns
        assert job(spark, f"{scratch}/first", kept).count() < want.count()
        for _ in range(2):
            assert as_set(job(spark, full, kept), columns) == as_set(want, columns)


def test_fact_merge_matches_full(spark, scratch):
    e = read_engagements(spark, data_dir("odd"))
    table = facts.facts_table(spark, scratch)
    ids = sorted(r.export_id for r in e.select("export_id").distinct().collect())
    # The newest export comes first, and one of them twice.
    for export_id in [*reversed(ids), ids[0]]:
        facts.merge_exports(table, e.where(F.col("export_id") == export_id))
    full = eg.reaction_facts(e)
    assert as_set(facts.stored_facts(table), full.columns) == as_set(full, full.columns)


def test_approx_engagers_within_bound(spark):
    e = read_engagements(spark, data_dir("sf0.01"))
    exact = {r.postUrl: r.engagers for r in eg.engagers_per_post(e).collect()}
    approx = {r.postUrl: r.engagers_estimate for r in eg.approx_engagers_per_post(e).collect()}
    assert set(exact) == set(approx)
    for post, n in exact.items():
        if n == 0:
            assert approx[post] == 0
        else:
            assert abs(approx[post] - n) <= 0.05 * n
