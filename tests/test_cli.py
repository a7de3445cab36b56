"""The command-line runner writes a job's result and never overwrites a path."""

from __future__ import annotations

import pytest

from leadflow.__main__ import jobs, main
from tests.conftest import data_dir


def test_cli_lists_jobs_and_writes_result(spark, scratch):
    available = jobs()
    assert {"ingest_engagements", "lead_sync", "enrich_crm_contacts", "top_posts_by_engagers"} <= set(available)
    out = f"{scratch}/top"
    main(["top_posts_by_engagers", data_dir("sf0.001"), "--out", out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    with pytest.raises(Exception):
        main(["top_posts_by_engagers", data_dir("sf0.001"), "--out", out])
