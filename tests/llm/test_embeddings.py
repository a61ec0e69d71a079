"""Links and groups against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from clickflow.llm.embeddings import RADII, Pivots, cover, similar_vectors

SCHEMA = "vec_id long, embedding array<float>, key string, copies int, v string"


def all_pairs(rows: list[tuple], cosine: float) -> list[tuple]:
    usable = lambda v: v is not None and len(v) and None not in v and np.isfinite(v).all() and np.any(v)
    units = [np.array(v, dtype=np.float32).astype(np.float64) if usable(v) else None for _, v, *_ in rows]
    units = [None if u is None else u / np.linalg.norm(u) for u in units]
    near = lambda a, b: a is not None and b is not None and len(a) == len(b) and a @ b >= cosine
    links = [[j for j, b in enumerate(units) if i != j and near(a, b)] for i, a in enumerate(units)]
    group = list(range(len(rows)))
    for i, js in enumerate(links):
        for j in js:
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    least: dict = {}
    for (id_, *_), g in zip(rows, group):
        least[g] = min((x for x in (least.get(g), id_) if x is not None), default=None)
    return [(r[0], len(js), least[g]) for r, js, g in zip(rows, links, group)]


@pytest.mark.parametrize("piece", [10, 40, 8192])
def test_links_are_those_of_all_pairs(spark, piece):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 8))
    vectors = [(c + rng.normal(size=8) * s).tolist() for c in centres for s in (0.01, 0.05, 0.1, 0.2, 0.4, 0.8) for _ in range(4)]
    vectors += [vectors[0]] * 4 + [[2 * x for x in vectors[1]], [-x for x in vectors[2]], [1e-30] * 8, [1e30] * 8]
    vectors += [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [float("inf")] * 8, [None] + [1.0] * 7, [1.0, 2.0], [1.0, 2.01]]
    rows = [(i, v, "clash", 1, "clash") for i, v in enumerate(vectors)]
    rows += [(None, vectors[0], None, None, None), (None, [-5.0] + [0.0] * 7, None, None, None), (3, vectors[3], None, None, None)]
    got = similar_vectors(spark.createDataFrame(rows, SCHEMA), piece=piece).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, all_pairs(rows, 0.95)))


def test_vectors_descend_to_a_pivot_nearby():
    x = np.random.default_rng(5).normal(size=(2000, 3))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    pivots = Pivots(np.concatenate([x[:150], x[:1]]))  # one occurs twice
    pivot, away = pivots.nearest(x)
    assert np.allclose(np.linalg.norm(x - pivots.centres[pivot], axis=1), away, atol=1e-6)
    assert sorted(np.concatenate(pivots.below)) == list(range(151)) and np.median(away) < 0.2


def test_balls_cover_all_vectors():
    x = np.random.default_rng(0).normal(size=(3000, 3))
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    for radius in RADII:
        centre = cover(x, radius)
        assert (np.linalg.norm(x - x[centre], axis=1) <= radius + 1e-3).all()
        own = np.unique(centre)
        assert (centre[own] == own).all()
        apart = np.linalg.norm(x[own][:, None] - x[own][None], axis=2) + 9 * np.eye(len(own))
        assert apart.min() >= radius - 1e-3


def test_empty_table(spark):
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
