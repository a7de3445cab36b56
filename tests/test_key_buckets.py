"""Loads compared with keys in buckets: the same tables, and no shuffle of what is stored."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from leadflow.operators import entities
from leadflow.plans import ingest
from leadflow.sources.engagements import read_engagements, read_post_links
from leadflow.sources.warehouse import Warehouse
from tests.conftest import data_dir


@pytest.fixture()
def no_broadcast(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def test_same_tables_without_shuffle_of_stored_keys(spark, scratch, no_broadcast):
    d = data_dir("sf0.001")
    e, links = read_engagements(spark, d), read_post_links(spark, d)
    middle = e.agg(F.median("export_id")).first()[0]
    tables = []
    for buckets in (None, 4):
        wh = Warehouse(spark, f"{scratch}/{buckets}", key_buckets=buckets)
        ingest.ingest(spark, e.where(F.col("export_id") < middle), links, wh, "b1")
        ingest.ingest(spark, e, links, wh, "b2")
        # The first load again, with more lines: its keys are read anew.
        ingest.ingest(spark, e.where(F.col("export_id") <= middle), links, wh, "b1")
        ingest.ingest(spark, e, links, wh, "b3")
        tables.append([Counter(wh.read_with_load(name).collect()) for name in ingest.ENTITY_KEYS])
    assert tables[0] == tables[1] and all(tables[0])
    for name, key in ingest.ENTITY_KEYS.items():
        built = spark.createDataFrame([("a",)], f"{key} string")
        new = entities.absent_from(built, wh.held(name, key), key)
        plan = new._jdf.queryExecution().executedPlan().toString()
        assert "SelectedBucketsCount: 4 out of 4" in plan or "Bucketed: true" in plan
        assert plan.count("Exchange") == 1, plan
