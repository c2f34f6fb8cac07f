"""Links between near vectors against a comparison of all pairs."""

import numpy as np
import pytest

from boheom.llm import near_vectors
from tests.llm.texts import by_key

SCHEMA = "vec_id bigint, embedding array<float>, label int, filter string, home string"


def invented(dimensions, groups, members, spread, seed=3):
    """Groups of vectors around random directions, in random order of labels."""
    draw = np.random.default_rng(seed)
    centres = np.repeat(draw.normal(size=(groups, dimensions)), members, 0)
    noise = draw.normal(size=centres.shape) * spread * np.linalg.norm(centres, axis=1)[:, None] / dimensions ** 0.5
    return (centres + noise).astype(np.float32).tolist()


def expected(rows, least):
    """(links, smallest id reached) of each usable row."""
    out = {}
    for label in {row[2] for row in rows}:
        own = [row for row in rows if row[2] == label]
        ids = np.array([row[0] for row in own])
        unit = np.array([row[1] for row in own], np.float64)
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        linked = unit @ unit.T >= least
        reached = ids
        while (further := np.where(linked, reached[None, :], 1 << 60).min(1)).tolist() != reached.tolist():
            reached = further
        out |= {int(i): (int(n) - 1, int(r)) for i, n, r in zip(ids, linked.sum(1), reached)}
    return out


@pytest.mark.parametrize("dimensions", [2, 3, 24, 96])
def test_all_links_are_found(spark, monkeypatch, dimensions):
    monkeypatch.setattr(near_vectors, "SLICE_ROWS", 40)
    monkeypatch.setattr(near_vectors, "VECTORS_PER_FILTER", 5)
    vectors = invented(dimensions, 30, 12, 0.12)
    rows = [(i, v, i % 12 // 6) for i, v in enumerate(vectors)] + [(1000 + i, v, 0) for i, v in enumerate(vectors[:5] * 3)]
    table = spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA).repartition(3)
    found = by_key(near_vectors.near_vectors(table), "vec_id")
    assert {k: (r.n_links, r.component_id) for k, r in found.items()} == expected(rows, 0.98)
    assert all(r.kept == (r.component_id == k) for k, r in found.items())


def test_odd_vectors_are_linked_with_nothing(spark):
    v = [1.0, 2.0]
    odd = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [1.0, 2.0, 0.0]]
    rows = [(i, x, 1, "", "") for i, x in enumerate(odd)] + [(10, v, None, "", ""), (11, v, None, "", ""), (12, v, 2, "", ""), (None, v, 1, "", "")]
    rows += [(20, v, 1, "", ""), (21, [10.0, 20.0], 1, "", ""), (22, v, 1, "", ""), (23, [-1.0, -2.0], 1, "", "")]
    found = by_key(near_vectors.near_vectors(spark.createDataFrame(rows, SCHEMA)), "vec_id")
    assert len(found) == len(rows) - 1
    assert {k: (r.n_links, r.component_id) for k, r in found.items() if r.n_links} == {20: (2, 20), 21: (2, 20), 22: (2, 20)}
    assert near_vectors.near_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    twice = near_vectors.near_vectors(spark.createDataFrame([(1, v, 1, "", "")] * 2, SCHEMA)).collect()
    assert [tuple(r) for r in twice] == [(1, 0, 1, True)] * 2
