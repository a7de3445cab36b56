"""Whitening against whole numbers of any size and a covariance in one array."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from leadflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, at string, n string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)


def test_same_as_in_one_array(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 1 + k) * 0.2 for k in range(7)]) for i in range(1500)]
    rows += rows[:40] + [(5000 + i, rows[0][1]) for i in range(300)] + [(None, rows[1][1])]
    odd = [None, [], [1.0] * 6 + [None], [1.0] * 6 + [math.nan], [1.0] * 6 + [math.inf], [1.0] * 3, [3e38] * 7]
    got = whitening.whitened_vectors(table(spark, rows + [(9000 + i, v) for i, v in enumerate(odd)])).collect()
    exact = [(i, tuple(math.floor(256 * float(np.float32(c))) for c in v)) for i, v in rows]
    fit = sorted({x for _, x in exact})
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    deviation = {x: sum((n * a - s) ** 2 for a, s in zip(x, sums)) for x in fit}
    assert Counter((r.vec_id, r.component, r.n, r.deviation) for r in got) == Counter(
        (i, c, n, deviation[x]) for i, x in exact for c in range(1, 5)
    )
    centred = np.array(fit) - np.array(sums) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    known = dict(exact)
    for c in range(1, 5):
        own = {r.vec_id: r for r in got if r.component == c and r.vec_id is not None}
        want = np.array([(np.array(known[i]) - np.array(sums) / n) @ directions[:, -c] for i in own]) / math.sqrt(values[-c])
        found = np.array([r.whitened for r in own.values()])
        assert np.allclose(found, want * np.sign(found[0] * want[0]), atol=1e-9)
        assert [r.explained for r in own.values()] == pytest.approx([values[-c] / values.sum()] * len(own))
    assert max(r.identity_error for r in got) < 1e-9


def test_components_without_variance(spark):
    rows = [(i, [float(i % 5), 2.0, 0.0]) for i in range(50)]
    got = {(r.component, r.whitened is None) for r in whitening.whitened_vectors(table(spark, rows)).collect()}
    assert got == {(1, False), (2, True), (3, True)}
    same = whitening.whitened_vectors(table(spark, [(1, [1.0, 2.0])] * 3)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in same] == [(1, 0, None, 0.0)] * 6
    assert whitening.whitened_vectors(table(spark, rows).limit(0)).count() == 0


def test_blocks_of_wide_vectors(spark, monkeypatch):
    """Blocks smaller than the matrix in both directions give the same product."""
    monkeypatch.setattr(whitening, "BLOCK", 4)
    values = np.random.default_rng(1).normal(size=(30, 10))
    rows = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(values)], "at long, vector array<double>")
    matrix = whitening.block_matrix(rows)
    assert np.allclose(whitening.scatter(matrix), values.T @ values)
    onto = np.random.default_rng(2).normal(size=(10, 3))
    found = {r["at"]: r["vector"] for r in whitening.rows_of(whitening.projected(matrix, onto)).collect()}
    assert np.allclose([found[i] for i in range(30)], values @ onto)
