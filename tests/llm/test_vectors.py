"""Links between vectors against brute force, on vectors made up for the test."""

from __future__ import annotations

import numpy as np

from curbside.llm import vectors
from tests.llm.test_jaccard import smallest_reachable


def test_links(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 40)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(25, 16))
    rows = [centres[rng.integers(25)] + rng.normal(size=16) * rng.choice([0.05, 0.2, 0.4]) for _ in range(400)]
    rows += [rows[0]] * 90 + [rows[1] * 7.5, -rows[1]]
    data = {i * 3: r.tolist() for i, r in enumerate(rows)}
    units = np.stack(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    ids = list(data)
    component = smallest_reachable(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(near)) if a < b])
    expected = {k: (int(near[i].sum()), component[k]) for i, k in enumerate(ids)}
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15, [1.0, 2.0]]
    for i, v in enumerate(odd):
        data[5000 + i], expected[5000 + i] = v, (0, 5000 + i)
    frame = spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(data.items())], "vec_id long, embedding array<double>, id int")
    got = vectors.near_duplicates(spark, frame).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert near.sum() > 8000


def test_partners_across_borders(spark, monkeypatch):
    """Partners that differ in one direction only, the one in which vectors
    spread, so that their steps cross borders at a right angle."""
    monkeypatch.setattr(vectors, "BLOCK", 20)
    angle = np.random.default_rng(2).uniform(0, np.pi, 600)
    rows = np.zeros((600, 64))
    rows[:, 0], rows[:, 1] = np.cos(angle), np.sin(angle)
    frame = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in vectors.near_duplicates(spark, frame).collect()}
    assert got == dict(enumerate(((rows @ rows.T >= 0.95).sum(axis=1) - 1).tolist()))


def test_each_length_among_itself(spark, monkeypatch):
    monkeypatch.setattr(vectors, "FIT_ROWS", 3)
    rows = [[1.0, 2.0], [1.0, 2.0], [1.0, 2.1], [1.0, 2.0, 0.0], [2.0, 4.0, 0.1], [0.0, 0.0, 1.0], [3.0], [4.0], [-1.0], [1.0] * 9]
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.near_duplicates(spark, frame).collect()}
    assert got == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (1, 3), 4: (1, 3), 5: (0, 5), 6: (1, 6), 7: (1, 6), 8: (0, 8), 9: (0, 9)}


def test_no_vectors(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vectors.near_duplicates(spark, none).collect()] == [(1, 0, 1, True)]
    assert vectors.near_duplicates(spark, none.limit(0)).count() == 0
