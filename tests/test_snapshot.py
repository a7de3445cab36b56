"""The stored CRM snapshot: patches touch only the parts of their contacts."""

from __future__ import annotations

from leadflow.plans import enrich
from leadflow.sinks.snapshot import SNAPSHOT, StoredSnapshot
from tests.conftest import data_dir


def content(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_patch_rewrites_only_its_parts(spark, scratch):
    rows = [(vid, name, f"{name} {vid}") for vid in range(200) for name in ("state", "company")] + [(None, "state", "x")]
    kept = StoredSnapshot(spark, f"{scratch}/crm", parts=16)
    assert kept.read().count() == 0
    kept.write(spark.createDataFrame(rows, SNAPSHOT))
    before = kept.folders()
    assert len(before) == 16 and content(kept.read()) == sorted(rows, key=repr)
    sent = [(3, "state", "Ohio"), (3, "company", "company 3"), (900, "company", "New"), (50, "state", "state 50")]
    touched = kept.patch(spark.createDataFrame(sent, SNAPSHOT))
    after = kept.folders()
    assert 1 <= len(touched) <= 2 and {p for p in after if after[p] != before.get(p)} == set(touched)
    expected = {r[:2]: r[2] for r in rows} | {r[:2]: r[2] for r in sent}
    assert {(r.vid, r.property): r.value for r in kept.read().collect()} == expected
    # The same updates again change nothing.
    assert kept.patch(spark.createDataFrame(sent, SNAPSHOT)) == [] and kept.folders() == after


def test_unfinished_patch_is_not_read(spark, scratch):
    kept = StoredSnapshot(spark, f"{scratch}/crm", parts=1)
    kept.write(spark.createDataFrame([(1, "state", "Ohio")], SNAPSHOT))
    half = spark.createDataFrame([(1, "state", "Utah")], SNAPSHOT)
    half.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/crm/version=2/part=0")
    assert content(kept.read()) == [(1, "state", "Ohio")]
    kept.patch(spark.createDataFrame([(1, "state", "Iowa")], SNAPSHOT))
    assert content(kept.read()) == [(1, "state", "Iowa")]


def test_enrichment_patches_a_kept_snapshot(spark, scratch):
    tables = data_dir("sf0.001")
    fresh = content(enrich.patch_crm_snapshot(spark, tables, f"{scratch}/crm"))
    kept = StoredSnapshot(spark, f"{scratch}/crm")
    before = kept.folders()
    assert fresh and content(enrich.patch_crm_snapshot(spark, tables, f"{scratch}/crm")) == fresh
    assert kept.folders() == before
