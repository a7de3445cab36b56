"""Landed CSV exports of any dialect, and warehouses and answers that last."""

from __future__ import annotations

import io
from collections import Counter
from datetime import datetime, timezone
from functools import partial

import pandas as pd
from pyspark.sql import functions as F

from leadflow.plans import enrich, ingest
from leadflow.schemas import NULL_TOKENS
from leadflow.sinks.lookup import fetch_org_responses
from leadflow.sources.engagements import read_post_links
from leadflow.sources.exports import FIELDS, export_lines, read_export_files, read_export_lines
from leadflow.sources.tables import read_table
from tests.conftest import data_dir


def test_dialects_give_equal_lines(spark):
    # Made-up exports: the same two lines in two dialects, and files without lines.
    plain = 'name,occupation,postUrl,sourceUserId,engaged_at\nA\\n,"x, ""y""\nz",p,7,2026-03-04T05:06:07.123Z\n NA,NA,q,,'
    quoted = (
        '\ufeff"engaged_at","exportNote","postUrl","occupation","name","sourceUserId"\r\n\r\n'
        '"2026-03-04T05:06:07.123Z","n","p","x, ""y""\nz","A\\n","7"\r\n"","n","q","NA"," NA","null"\r\n\r\n'
    )
    at = datetime(2026, 3, 5, 1, 2, 3, 456789, tzinfo=timezone.utc)
    rows = [(1, at, plain), (2, at, quoted), (3, at, ""), (4, None, None), (5, at, "name\n")]
    exports = spark.createDataFrame(rows, "export_id long, exported_at timestamp, content string")
    lines = export_lines(exports)
    columns = ["row_no", F.unix_micros("exported_at"), "sourceUserId", "name", "occupation", "postUrl", "degree", F.unix_millis("engaged_at")]
    micros, millis = int(at.timestamp()) * 10**6 + 456789, 1772600767123
    expected = [(1, micros, 7, "A\\n", 'x, "y"\nz', "p", None, millis), (2, micros, None, " NA", None, "q", None, None)]
    for export_id in (1, 2):
        assert [tuple(r) for r in lines.where(F.col("export_id") == export_id).select(*columns).orderBy("row_no").collect()] == expected
    assert lines.where("export_id > 2").isEmpty()


def test_landed_exports_match_pandas(spark):
    for folder in ("sf0.01", "odd"):
        d = data_dir(folder)
        got = ingest.engagement_csv_reader(spark, d).toPandas().set_index(["export_id", "row_no"])
        seen = 0
        for export in read_table(spark, d, "engagements_csv").where("content IS NOT NULL").collect():
            frame = pd.read_csv(
                io.StringIO(export.content.removeprefix("\ufeff"), newline=""),
                dtype=str, keep_default_na=False, na_values=list(NULL_TOKENS),
            )
            own = got.loc[export.export_id].sort_index()
            assert own.index.tolist() == list(range(1, len(frame) + 1))
            seen += len(frame)
            for field in FIELDS:
                if field.dataType.simpleString() == "string" and field.name in frame:
                    assert own[field.name].fillna("").tolist() == frame[field.name].fillna("").tolist()
        assert len(got) == seen > 0


def test_second_ingest_adds_only_rows_without_key(spark, scratch):
    d = data_dir("sf0.001")
    ingest.ingest_engagements(spark, d, scratch)
    held = ingest.seed_warehouse(spark, d, "unused", scratch).read("contacts").count()
    again = {r.table_name: r.rows_loaded for r in ingest.ingest_engagements(spark, d, scratch).collect()}
    no_key = {
        "contacts": ingest.build_contacts(spark, d).where("profileLink IS NULL").count(),
        "companies": 0,
        "posts": ingest.build_posts(spark, d).where("postUrl IS NULL").count(),
    }
    assert again == no_key
    assert ingest.seed_warehouse(spark, d, "unused", scratch).read("contacts").count() == held + no_key["contacts"]


def test_split_files_give_equal_lines(spark, scratch):
    """Files cut into parts of a few bytes, many of them inside quoted fields, read as when whole."""
    exports = read_table(spark, data_dir("odd"), "engagements_csv").where("content IS NOT NULL")
    exports.write.partitionBy("platform", "exported_at", "export_id").text(f"{scratch}/landed")
    whole = export_lines(read_export_files(spark, f"{scratch}/landed"))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "700")
    try:
        parts = spark.read.text(f"{scratch}/landed").rdd.getNumPartitions()
        split = read_export_lines(spark, f"{scratch}/landed").select(whole.columns).collect()
    finally:
        spark.conf.set(key, before)
    assert parts > 5 * exports.count()
    assert Counter(split) == Counter(whole.collect())


def test_one_pass_loads_as_month_by_month(spark, scratch):
    d = data_dir("odd")
    exports, links = read_table(spark, d, "engagements_csv"), read_post_links(spark, d)
    month = F.date_format("exported_at", "yyyy-MM")
    whole, single = (ingest.seed_warehouse(spark, d, "unused", f"{scratch}/{name}") for name in ("whole", "single"))
    got = ingest.load_exports(spark, exports, links, whole).collect()
    want = []
    for row in exports.select(month.alias("m")).distinct().orderBy("m").collect():
        want += ingest.load_exports(spark, exports.where(month == row.m), links, single).collect()
    assert len({r.month for r in got}) > 1 and sorted(got) == sorted(want)
    for name in ("contacts", "companies", "posts"):
        assert Counter(whole.read(name).collect()) == Counter(single.read(name).collect())


def look_up(domain: str) -> tuple:
    """A made-up service: fails for one domain, has no answer for those with an odd length."""
    if domain.startswith("b"):
        raise TimeoutError(domain)
    return (404, None) if len(domain) % 2 else (200, '{"organization": {"name": "Made Up"}}')


def test_only_open_domains_are_asked_again(spark, scratch):
    d = data_dir("sf0.001")
    ask = partial(fetch_org_responses, fetch=look_up, concurrency=2)
    first = enrich.fetch_organizations(spark, d, ask, scratch).collect()
    assert {r.domain for r in first} == {r.domain for r in enrich.domains_to_fetch(spark, d).collect()}
    assert all(r.organization_found == (r.status == 200) for r in first)
    again = enrich.fetch_organizations(spark, d, ask, scratch).collect()
    assert {r.domain for r in again} == {r.domain for r in first if r.status != 200}
