"""Exact search against all scores."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from parlor.llm import nearest


def plain(rows, k, every):
    usable = {(i, tuple(math.floor(1024 * x) for x in v)) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for q, a in usable:
        if q % every == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != q and len(a) == len(b))
            found += [(q, r, i, -s) for r, (s, i) in enumerate(scores[:k], start=1)]
    return sorted(found)


@pytest.mark.parametrize("shard_rows", [8192, 40])
def test_matches_all_scores(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(nearest, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(nearest, "WAVE", 3)
    monkeypatch.setattr(nearest, "HOSTS", 2)
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 1) for _ in range(5)]) for i in range(400)]
    rows += [(i, [0.5] * 5) for i in range(400, 700)] + [(1000, None), (1010, []), (1020, [None] * 5), (1030, [math.nan] * 5), (1040, [math.inf] * 5)]
    rows += [(1050, [1.0, 2.0]), (1051, [3.0, -1.0]), (None, [1.0] * 5), rows[0]]
    found = nearest.top_k(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), k=4, every=10)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, 4, 10)


def test_boxes_rule_out_far_vectors():
    """Vectors in tight groups: a query finds its best scores in few leaves."""
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 1, (16, 8)) * 1000
    vectors = np.floor(np.repeat(centres, 512, axis=0) + rng.normal(0, 1, (8192, 8)))
    tree = nearest.Tree(np.arange(8192), vectors.copy())
    asked, queries = tree.ids[:40].copy(), tree.vectors[:40].copy()
    least = np.full(40, -np.inf)
    scores, _ = tree.search(asked, queries, least, 5)
    every = queries @ vectors.T
    every[np.arange(40), asked] = -np.inf
    assert (scores == -np.sort(-every, axis=1)[:, :5]).all()
    leaves = nearest.best_scores(queries, tree.lows[tree.inner :], tree.highs[tree.inner :])
    assert (leaves >= least[:, None]).mean() < 0.2


def test_cells_keep_close_vectors_together():
    rng = np.random.default_rng(3)
    sample = rng.normal(0, 1, (4000, 3))
    splits = nearest.Splits(sample, 8)
    cells = splits.cells(sample)
    assert np.bincount(cells, minlength=8).tolist() == [500] * 8
    assert max(np.ptp(sample[cells == c], axis=0).min() for c in range(8)) < np.ptp(sample, axis=0).min()


def test_no_rows(spark):
    assert nearest.top_k(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0
