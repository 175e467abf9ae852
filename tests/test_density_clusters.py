"""Density clustering against all pairs, also where many points share a spot."""

import numpy as np
import pytest

from quarry.operators.cluster import dbscan_2d


def by_all_pairs(pts, eps, min_samples):
    xy = pts[:, 1:]
    near = ((xy[:, None] - xy[None]) ** 2).sum(-1) <= eps * eps
    core = near.sum(1) >= min_samples
    label = np.where(core, np.arange(len(pts)), len(pts))
    while True:
        lower = np.where(core, np.where(near & core[None], label[None], len(pts)).min(1), len(pts))
        if (lower == label).all():
            break
        label = lower
    border = np.where(near & core[None], label[None], len(pts)).min(1)
    return {int(p[0]): (int(pts[b, 0]) if b < len(pts) else -1, bool(c)) for p, b, c in zip(pts, border, core)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_all_pairs(spark, seed):
    rng = np.random.default_rng(seed)
    xy = np.round(np.vstack([rng.normal(0, 0.6, (200, 2)), rng.uniform(-4, 4, (250, 2)), rng.normal(2, 0.1, (100, 2))]), seed)
    pts = np.column_stack([np.arange(len(xy)), xy])
    df = spark.createDataFrame([(int(i), float(x), float(y)) for i, x, y in pts], "id long, x double, y double")
    got = {r["id"]: (r["cluster"], r["is_core"]) for r in dbscan_2d(df, "id", "x", "y", 0.5, 5).collect()}
    assert got == by_all_pairs(pts, 0.5, 5)


def test_dense_spots_are_not_compared_point_by_point(spark):
    """60,000 readings in each of two spots, 0.4 apart: 14 billion pairs."""
    df = spark.range(120_000).selectExpr("id", "(id % 2) * 0.4 + (id % 1000) * 1e-5 as x", "(id % 777) * 1e-5 as y")
    found = dbscan_2d(df, "id", "x", "y", 0.5, 5).groupBy("cluster", "is_core").count().collect()
    assert [tuple(r) for r in found] == [(0, True, 120_000)]
