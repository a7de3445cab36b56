"""Connected components and clusters of long chains."""

from __future__ import annotations

import random

from leadflow.operators import components


def test_chain_star_loops_and_nulls(spark, monkeypatch):
    ids = list(range(300))
    random.Random(5).shuffle(ids)
    edges = [(a, b) for a, b in zip(ids, ids[1:])]
    edges += [(1000, 1000 + i) for i in range(1, 50)] * 2 + [(7, 7), (2000, 2000), (None, 3), (3, None)]
    rounds = []
    signature = components._signature
    monkeypatch.setattr(components, "_signature", lambda links: rounds.append(1) or signature(links))
    found = components.connected_components(spark.createDataFrame(edges, "src long, dst long"))
    got = {r.node: r.component for r in found.collect()}
    assert got == {i: 0 for i in ids} | {1000 + i: 1000 for i in range(50)}
    assert len(rounds) < 15


def test_no_edges(spark):
    assert components.connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0
