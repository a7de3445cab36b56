"""Delivery through an in-process sender: once per key, failures recorded."""

from __future__ import annotations

import datetime as dt

from leadflow.sinks.delivery import deliver, dry_run_sender


def flaky_sender(kind, key, payload):
    if key == "boom":
        raise ConnectionError("reset by peer")
    if key == "bad":
        return 400, "invalid property"
    return (201 if kind == "create" else 204), None


def test_deliver_once_per_key_and_skip_done(spark):
    outbox = spark.createDataFrame(
        [("a", '{"properties":{}}'), ("a", '{"properties":{}}'), ("b", '{"properties":{}}'),
         ("bad", '{"properties":{}}'), ("boom", '{"properties":{}}'), ("done", '{"properties":{}}')],
        "record_key string, payload string",
    )
    log = spark.createDataFrame(
        [(1, 1, "create", "done", "{}", 201, None, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))],
        "attempt_id bigint, run_id bigint, kind string, record_key string, payload string, status int, "
        "error string, attempted_at timestamp",
    )
    got = {r.record_key: r for r in deliver(outbox, "create", flaky_sender, log, concurrency=2).collect()}
    assert set(got) == {"a", "b", "bad", "boom"}
    assert got["a"].ok and got["a"].status == 201
    assert not got["bad"].ok and got["bad"].status == 400 and got["bad"].error == "invalid property"
    assert not got["boom"].ok and got["boom"].status is None and "reset by peer" in got["boom"].error


def test_patch_success_is_any_2xx(spark):
    outbox = spark.createDataFrame([("1", '{"properties":{"state":"Ohio"}}')], "record_key string, payload string")
    row = deliver(outbox, "patch", flaky_sender).first()
    assert row.ok and row.status == 204


def test_dry_run_checks_payload(spark):
    assert dry_run_sender("create", "k", '{"properties":{"a":null}}') == (201, None)
    assert dry_run_sender("patch", "k", "not json")[0] == 400
    assert dry_run_sender("patch", None, '{"properties":{}}')[0] == 400


def test_second_run_sends_only_failures(spark, scratch):
    from leadflow.plans.delivery import deliver_and_log
    from leadflow.schemas import DELIVERY_LOG
    from leadflow.sources.warehouse import Warehouse

    outbox = spark.createDataFrame(
        [("a", '{"properties":{}}'), ("bad", '{"properties":{}}'), ("boom", '{"properties":{}}')],
        "record_key string, payload string",
    )
    log = Warehouse(spark, scratch, {"delivery_log": DELIVERY_LOG})
    first = {r.record_key: r.ok for r in deliver_and_log(spark, outbox, "create", flaky_sender, log).collect()}
    assert first == {"a": True, "bad": False, "boom": False}
    second = {r.record_key for r in deliver_and_log(spark, outbox, "create", flaky_sender, log).collect()}
    assert second == {"bad", "boom"}
    logged = log.read("delivery_log").collect()
    assert len(logged) == 5
    assert len({r.attempt_id for r in logged}) == 5
    assert sorted({r.run_id for r in logged}) == [1, 2]


def test_patch_resent_only_when_payload_changes(spark, scratch):
    from leadflow.plans.delivery import deliver_and_log
    from leadflow.schemas import DELIVERY_LOG
    from leadflow.sources.warehouse import Warehouse

    log = Warehouse(spark, scratch, {"delivery_log": DELIVERY_LOG})
    first = spark.createDataFrame([("1", '{"properties":{"state":"Ohio"}}')], "record_key string, payload string")
    assert deliver_and_log(spark, first, "patch", flaky_sender, log).count() == 1
    assert deliver_and_log(spark, first, "patch", flaky_sender, log).count() == 0
    changed = spark.createDataFrame([("1", '{"properties":{"state":"Utah"}}')], "record_key string, payload string")
    assert deliver_and_log(spark, changed, "patch", flaky_sender, log).count() == 1
