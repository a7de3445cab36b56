"""Every query with reference SQL returns exactly the SQL's rows.

Runs at sf0.01 and on the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from leadflow.plans import (
    crm,
    crm_sql,
    delivery,
    delivery_sql,
    engagement,
    engagement_sql,
    enrich,
    enrich_sql,
    erasure,
    erasure_sql,
    ingest,
    ingest_sql,
    leads,
    leads_sql,
    people_sql,
    stages,
    stages_sql,
)
from tests.compare import assert_same
from tests.conftest import data_dir

PLANS = (ingest, crm, leads, enrich, engagement, delivery, erasure, stages)
CASES = [
    (name, sql)
    for module in (ingest_sql, crm_sql, leads_sql, enrich_sql, engagement_sql, delivery_sql, people_sql, erasure_sql, stages_sql)
    for name, sql in module.SQL.items()
]


def plan_for(name: str):
    for module in PLANS:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


#: Where copies of a landed page differ, either may be shown, so such tables have no one result.
OPEN = {("crm_contacts_from_pages", "odd")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    if (name, folder) in OPEN:
        pytest.skip("copies of a page differ")
    d = data_dir(folder)
    assert_same(plan_for(name)(spark, d), d, sql)
