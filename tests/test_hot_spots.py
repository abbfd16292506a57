"""Hot spots against a version with dense matrices, on a made-up map of squares."""

from __future__ import annotations

import random

import numpy as np
import pytest

from incidentgrid.functions.geo import MULTIPOLYGON
from incidentgrid.plans.hot_spots import rate_hot_spots


def test_equals_dense_matrices(spark):
    rng = random.Random(4)
    side = 5
    cells = [(x, y) for x in range(side) for y in range(side)]
    square = lambda x, y: [[[[float(a), float(b)] for a, b in
                             ((x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1), (x, y))]]]
    population = np.array([rng.choice([3, 200, 9000]) for _ in cells])
    total = np.array([0 if x == 0 else rng.randrange(1 + p // (2 if x > 3 else 20))
                      for (x, _), p in zip(cells, population.tolist())])
    boundaries = [(f"{x}{y}", square(x, y)) for x, y in cells] + [("00", square(0, 0)), ("99", square(2, 5))]
    areas = [(f"{x}{y}", int(t), int(p)) for (x, y), t, p in zip(cells, total, population)] + [("99", 7, 0)]
    found = {r.zcta: r for r in rate_hot_spots(
        spark.createDataFrame(areas, "zcta string, total long, population long"),
        spark.createDataFrame(boundaries, f"zcta string, geom {MULTIPOLYGON.simpleString()}")).collect()}

    near = np.array([[abs(a - c) + abs(b - d) <= 1 for c, d in cells] for a, b in cells]).astype(float)
    k, n = near.sum(1), len(cells)
    people = near @ population
    m = near @ total / people
    rate = total / population
    v = np.maximum((near * population * (rate - m[:, None]) ** 2).sum(1) / people - m * k / people, 0)
    with np.errstate(invalid="ignore"):
        smoothed = np.where(m == 0, 0, 1000 * (m + (rate - m) * v / (v + m / population)))
    z = (near @ smoothed - k * smoothed.mean()) / (smoothed.std() * np.sqrt(k * (n - k) / (n - 1)))
    assert len(found) == n
    for i, (x, y) in enumerate(cells):
        row = found[f"{x}{y}"]
        assert row.neighbours == k[i] - 1
        assert (row.smoothed_rate, row.z) == (pytest.approx(smoothed[i]), pytest.approx(z[i]))


def test_without_variation_there_is_no_statistic(spark):
    boundaries = spark.createDataFrame([], f"zcta string, geom {MULTIPOLYGON.simpleString()}")
    areas = spark.createDataFrame([("1", 5, 100)], "zcta string, total long, population long")
    assert [tuple(r) for r in rate_hot_spots(areas, boundaries).collect()] == [("1", 0, pytest.approx(50.0), None)]
    assert rate_hot_spots(areas.limit(0), boundaries).collect() == []
