"""Stream jobs: one export per batch, and a stop and restart changes nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leadflow.plans.ingest import ingest
from leadflow.schemas import ENGAGEMENTS
from leadflow.sources.warehouse import Warehouse
from leadflow.streaming import alerts, daily, reactions
from leadflow.streaming import ingest as stream_ingest
from leadflow.streaming.claims import HELD, owned_rows, owner_after
from tests.builders import GOLDEN_LINKS, engagement_rows, engagements_df, post_links_df

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)

# Made-up exports: repeats across exports, a changed reaction, null keys,
# a late line, a company page renamed between exports, a repeated line.
EXPORTS = {
    1: [dict(profileLink="p/a", postUrl="u1", reactionType="Like", engaged_at=T0 - 2 * DAY),
        dict(profileLink="c/x", postUrl="u1", companyName="X Co", companyUrl="c/x", followersCount="5 followers"),
        dict(postUrl="u2", engaged_at=T0 - DAY)],
    2: [dict(profileLink="p/a", postUrl="u1", reactionType="Celebrate", engaged_at=T0 - 2 * DAY),
        dict(profileLink="p/b", postUrl="u2", reactionType="Like", engaged_at=T0 - 30 * DAY),
        dict(profileLink="c/y", postUrl="u2", companyName="X. co", companyUrl="c/y", followersCount="9 followers"),
        dict(postUrl="u1")],
    3: [dict(profileLink="p/c", postUrl="u9", engaged_at=T0),
        dict(profileLink="p/c", postUrl="u9", engaged_at=T0),
        dict(profileLink="p/b", postUrl="u1", reactionType="Like", engaged_at=T0 - DAY)],
}


def land(spark, folder, export_id):
    rows = engagement_rows(EXPORTS[export_id], export_id=export_id, exported_at=T0 + export_id * DAY)
    if export_id == 3:
        rows.append(rows[1])
    spark.createDataFrame(rows, ENGAGEMENTS).coalesce(1).write.parquet(f"{folder}/export-{export_id:04d}")


def expected_ingest(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/expected")
    links = post_links_df(spark, GOLDEN_LINKS)
    for export_id in sorted(EXPORTS):
        rows = engagement_rows(EXPORTS[export_id], export_id=export_id, exported_at=T0 + export_id * DAY)
        ingest(spark, engagements_df(spark, rows), links, wh, f"x{export_id:015d}", null_safe=True)
    return sorted((tuple(r) for r in stream_ingest.loaded_entities(wh).collect()), key=repr)


def test_ingest_stream_restart(spark, scratch):
    links = post_links_df(spark, GOLDEN_LINKS)
    wh = Warehouse(spark, f"{scratch}/wh")
    land(spark, f"{scratch}/landing", 1)
    land(spark, f"{scratch}/landing", 2)
    stream_ingest.start_ingest_stream(spark, f"{scratch}/landing/*", links, wh, f"{scratch}/ck")
    land(spark, f"{scratch}/landing", 3)
    stream_ingest.start_ingest_stream(spark, f"{scratch}/landing/*", links, wh, f"{scratch}/ck")
    stream_ingest.start_ingest_stream(spark, f"{scratch}/landing/*", links, wh, f"{scratch}/ck")
    got = sorted((tuple(r) for r in stream_ingest.loaded_entities(wh).collect()), key=repr)
    assert got == expected_ingest(spark, scratch)
    contacts = wh.read("contacts")
    assert contacts.where(F.col("profileLink").isNull()).count() == 1
    companies = {r.companyUrl for r in wh.read("companies").collect()}
    assert companies == {"c/x"}


def test_owner_of_a_key():
    """The first load keeps a key until it shows it no longer; a load that holds a row has it anyway."""
    assert owner_after(None, [("x2", 0, True), ("x1", 0, True)]) == "x1"
    assert owner_after("x2", [("x1", 1, True)]) == "x2"
    assert owner_after("x2", [("x2", 1, False)]) is None
    assert owner_after("x2", [("x2", 1, False), ("x3", 1, True), ("x2", 2, True)]) == "x2"
    assert owner_after("x2", [("x2", 1, False), ("x3", 1, True)]) == "x3"
    assert owner_after("x2", [("seed", HELD, True), ("x1", 1, True)]) == "seed"


def test_owners_of_whole_tables(spark):
    """Exports 1 to 3 are loaded (again); each key's owner is the one that the rule for a single key gives."""
    loads, cases = ["x1", "x2", "x3"], {}
    for before in (None, "seed", "x0", "x1", "x2"):
        for shown in ("1", "2", "12", "23", "123"):
            cases[f"{before}-{shown}"] = before, [f"x{n}" for n in shown]
    cases[None] = "x2", ["x1", "x2"]
    built = spark.createDataFrame([(k, load) for k, (_, shown) in cases.items() for load in shown], "k string, load string")
    held = spark.createDataFrame([(k, before) for k, (before, _) in cases.items() if before], built.schema)
    got = {r.k: r.load for r in owned_rows(built, held, "k", loads).collect()}
    want = {}
    for k, (before, shown) in cases.items():
        elsewhere = [(before, HELD, True)] if before in ("seed", "x0") else []
        want[k] = owner_after(before, elsewhere + [(load, 1, load in shown) for load in loads])
    assert got == {k: load for k, load in want.items() if load in loads}


def test_a_link_that_is_first_a_company_comes_as_contact_later(spark, scratch):
    # Made-up page: export 1 shows it as a complete company only, export 2 without its followers.
    page = dict(profileLink="c/x", postUrl="u1", companyName="X Co", companyUrl="c/x")
    for export_id, row in ((1, page | dict(followersCount="5 followers")), (2, page), (3, page)):
        engagements_df(spark, engagement_rows([row], export_id=export_id)).write.parquet(f"{scratch}/landing/{export_id}")
    wh = Warehouse(spark, f"{scratch}/wh")
    stream_ingest.start_ingest_stream(spark, f"{scratch}/landing/*", post_links_df(spark, GOLDEN_LINKS), wh, f"{scratch}/ck")
    got = sorted(tuple(r) for r in stream_ingest.loaded_entities(wh).collect())
    assert got == [("companies", "xco", 1), ("contacts", "c/x", 2), ("posts", "u1", 1)]


def test_stored_keys_and_rewritten_tables_are_known(spark, scratch):
    links = post_links_df(spark, GOLDEN_LINKS)
    wh = Warehouse(spark, f"{scratch}/wh")
    old = engagements_df(spark, engagement_rows([dict(profileLink="p/b", postUrl="u2")]))
    ingest(spark, old, links, wh, "b1")
    land(spark, f"{scratch}/landing", 1)
    land(spark, f"{scratch}/landing", 2)
    stream_ingest.start_ingest_stream(spark, f"{scratch}/landing/*", links, wh, f"{scratch}/ck")
    people = sorted(r.profileLink or "" for r in wh.read("contacts").collect())
    assert people == ["", "p/a", "p/b"]
    # After a rewrite, the export that brought the rows lands again, with one more person.
    wh.replace("contacts", wh.read("contacts"), "b2")
    rows = engagement_rows([*EXPORTS[1], dict(profileLink="p/new", postUrl="u1")], export_id=1)
    spark.createDataFrame(rows, ENGAGEMENTS).write.parquet(f"{scratch}/landing/export-1-again")
    stream_ingest.start_ingest_stream(spark, f"{scratch}/landing/*", links, wh, f"{scratch}/ck")
    assert sorted(r.profileLink or "" for r in wh.read("contacts").collect()) == [*people, "p/new"]


def test_daily_stream_restart(spark, scratch):
    land(spark, f"{scratch}/landing", 1)
    daily.start_daily_stream(spark, f"{scratch}/landing/*", f"{scratch}/daily", f"{scratch}/ck")
    land(spark, f"{scratch}/landing", 2)
    land(spark, f"{scratch}/landing", 3)
    daily.start_daily_stream(spark, f"{scratch}/landing/*", f"{scratch}/daily", f"{scratch}/ck")
    got = {(r.postUrl, str(r.day)): r.engagers for r in daily.read_daily(spark, f"{scratch}/daily").collect()}
    assert got == {("u1", "2026-03-30"): 1, ("u2", "2026-03-02"): 1, ("u9", "2026-04-01"): 1,
                   ("u1", "2026-03-31"): 1}


def test_daily_table_grows_by_new_people_only(spark, scratch):
    table = Warehouse(spark, f"{scratch}/daily", daily.TABLES)
    for load_id, people in (("b1", "ab"), ("b2", "bc"), ("b2", "bc"), ("b3", "a")):
        rows = engagement_rows([dict(profileLink=p, postUrl="u1", engaged_at=T0) for p in people])
        daily.add_lines(table, engagements_df(spark, rows), load_id)
    assert sorted(r.profileLink for r in table.read("people").collect()) == ["a", "b", "c"]
    assert [r.engagers for r in daily.read_daily(spark, f"{scratch}/daily").collect()] == [3]


def test_reactions_stream_restart(spark, scratch):
    table = reactions.reactions_table(spark, f"{scratch}/table")
    land(spark, f"{scratch}/landing", 1)
    land(spark, f"{scratch}/landing", 2)
    reactions.start_reactions_stream(spark, f"{scratch}/landing/*", table, f"{scratch}/ck")
    land(spark, f"{scratch}/landing", 3)
    reactions.start_reactions_stream(spark, f"{scratch}/landing/*", table, f"{scratch}/ck")
    got = sorted(tuple(r) for r in table.read("reactions").collect())
    assert got == [("c/x", "u1", 1, 2, None), ("c/y", "u2", 2, 3, None), ("p/a", "u1", 1, 1, "Like"),
                   ("p/b", "u1", 3, 3, "Like"), ("p/b", "u2", 2, 2, "Like"), ("p/c", "u9", 3, 1, None)]


def test_reactions_of_many_exports_are_written_at_once(spark, scratch):
    writes = []

    class Recorded(Warehouse):
        def append(self, name, df, load_id, count=True):
            writes.append([load_id])
            return super().append(name, df, load_id, count)

        def append_loads(self, name, df, load_ids):
            writes.append([*load_ids])
            super().append_loads(name, df, load_ids)

    for export_id in EXPORTS:
        land(spark, f"{scratch}/landing", export_id)
    table = Recorded(spark, f"{scratch}/table", {"reactions": reactions.REACTIONS})
    reactions.start_reactions_stream(spark, f"{scratch}/landing/*", table, f"{scratch}/ck")
    assert [len(loads) for loads in writes] == [len(EXPORTS)]
    assert table.read("reactions").count() == 6


def test_a_reaction_stays_with_the_export_that_emitted_it(spark, scratch):
    table = reactions.reactions_table(spark, f"{scratch}/table")
    land(spark, f"{scratch}/landing", 2)
    reactions.start_reactions_stream(spark, f"{scratch}/landing/*", table, f"{scratch}/ck")
    land(spark, f"{scratch}/landing", 1)
    rows = engagement_rows([dict(profileLink="p/new", postUrl="u1")], export_id=2)
    spark.createDataFrame(rows, ENGAGEMENTS).write.parquet(f"{scratch}/landing/more-of-2")
    reactions.start_reactions_stream(spark, f"{scratch}/landing/*", table, f"{scratch}/ck")
    got = sorted((r.profileLink, r.postUrl, r.export_id) for r in table.read("reactions").collect())
    assert got == [("c/x", "u1", 1), ("c/y", "u2", 2), ("p/a", "u1", 2), ("p/b", "u2", 2), ("p/new", "u1", 2)]


def test_seen_pairs_are_kept_without_python(spark, scratch):
    land(spark, f"{scratch}/landing", 1)
    lines = spark.readStream.schema(ENGAGEMENTS).parquet(f"{scratch}/landing/*")
    assert "Pandas" not in alerts.new_sightings(lines)._jdf.queryExecution().analyzed().toString()


def test_alerts_stream_restart(spark, scratch):
    table = alerts.alerts_table(spark, f"{scratch}/table")
    contacts = spark.createDataFrame([(1, "p/a"), (2, "p/a"), (3, "p/b"), (4, "p/c")], "vid long, link string")
    # Made-up stage log: 2 was new again by then, 3 was approached between its two reactions, 4 afterwards.
    log = [(1, 1, -9, "New"), (2, 1, -5, "Contacted"), (3, 1, -3, None), (4, 2, -5, "Replied"), (5, 2, -5, "New"), (6, 3, -8, "Contacted"), (7, 4, 1, "Replied")]
    log = [(change, vid, T0 + days * DAY, stage) for change, vid, days, stage in log]
    log = spark.createDataFrame(log, "change_id long, vid long, changed_at timestamp, stage string")
    land(spark, f"{scratch}/landing", 1)
    for landed in (2, 3, None):
        alerts.start_alerts_stream(spark, f"{scratch}/landing/*", contacts, log, table, f"{scratch}/ck", 2)
        if landed:
            land(spark, f"{scratch}/landing", landed)
    got = sorted((r.vid, r.postUrl, r.export_id, r.stage) for r in table.read("alerts").collect())
    assert got == [(1, "u1", 1, "Contacted"), (3, "u1", 3, "Contacted")]


class CrashingWarehouse(Warehouse):
    """Fails the first write to one table, as a lost driver would between tables."""

    def __init__(self, spark, root, fail_table):
        super().__init__(spark, root)
        self.fail_table = fail_table
        self.failed = False

    def append_loads(self, name, df, load_ids):
        if name == self.fail_table and not self.failed:
            self.failed = True
            raise RuntimeError("simulated crash")
        super().append_loads(name, df, load_ids)


def test_ingest_stream_crash_mid_export(spark, scratch):
    import pytest
    from pyspark.errors import StreamingQueryException

    links = post_links_df(spark, GOLDEN_LINKS)
    for export_id in EXPORTS:
        land(spark, f"{scratch}/landing", export_id)
    crashing = CrashingWarehouse(spark, f"{scratch}/wh", "companies")
    with pytest.raises((StreamingQueryException, RuntimeError)):
        stream_ingest.start_ingest_stream(spark, f"{scratch}/landing/*", links, crashing, f"{scratch}/ck")
    assert crashing.failed
    assert crashing.read("contacts").count() > 0
    wh = Warehouse(spark, f"{scratch}/wh")
    stream_ingest.start_ingest_stream(spark, f"{scratch}/landing/*", links, wh, f"{scratch}/ck")
    got = sorted((tuple(r) for r in stream_ingest.loaded_entities(wh).collect()), key=repr)
    expected = expected_ingest(spark, scratch)
    assert got == expected
