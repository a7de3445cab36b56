"""Company names in headlines, on contacts and companies made up for the tests."""

from __future__ import annotations

from leadflow.operators import employers


def test_longest_whole_name_wins(spark):
    companies = [("Velcor, Inc.", "v2"), ("velcor", "v1"), ("Velcor Data Co. Ltd", "vd"), ("Co Inc", "c"), ("Ärzte-Haus GmbH", "h"), (None, "n"), ("--", "d"), ("Arc", "a")]
    contacts = [
        ("p1", "CTO at VELCOR (data)", None), ("p2", "Velcors arcade", None), ("p3", "ärzte haus, Arc", "own"), ("p4", None, None),
        (None, "Arc", None), ("p5", "co-founder", None), ("p1", "CTO at Arc", None), ("p6", "", None), ("p3", "ärzte haus, Arc", None),
    ]
    companies = spark.createDataFrame(companies, "companyName string, companyId string")
    contacts = spark.createDataFrame(contacts, "profileLink string, occupation string, companyId string")
    found = employers.find_employers(contacts, companies)
    assert {tuple(r) for r in found.collect()} == {("p1", "velcor data", "vd"), ("p3", "ärzte haus", "h"), ("p5", "co", "c")}
    filled = employers.fill_company_ids(contacts, found).collect()
    assert len(filled) == 9
    assert {(r.profileLink, r.companyId) for r in filled if r.companyId} == {("p1", "vd"), ("p3", "own"), ("p3", "h"), ("p5", "c")}
    assert employers.find_employers(contacts, companies.limit(0)).count() == 0
