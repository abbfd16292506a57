"""Nearest ZCTAs against a search over all edges, on polygons and points made up for the test."""

from __future__ import annotations

import math
import random

import pytest

from incidentgrid.functions.geo import MULTIPOLYGON
from incidentgrid.operators.nearest_zone import EARTH_RADIUS_M, uncovered_offenses

COLUMNS = "open_data_lon double, open_data_lat double, offense_count int"


def distance(point, a, b):
    """Metres between a point and an edge, by ternary search along the edge."""
    east = math.cos(math.radians(point[1]))

    def at(t):
        lon, lat = a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])
        return EARTH_RADIUS_M * math.hypot(math.radians(lon - point[0]) * east, math.radians(lat - point[1]))

    low, high = 0.0, 1.0
    for _ in range(100):
        third = (high - low) / 3
        low, high = (low, high - third) if at(low + third) < at(high - third) else (low + third, high)
    return at((low + high) / 2)


def test_equals_a_search_over_all_edges(spark):
    rng = random.Random(8)
    rings = {}
    for i in range(8):  # thin triangles with long sides, so that most points lie outside
        x, y = rng.uniform(-122.7, -122.6), rng.uniform(45.5, 45.6)
        far = [x + rng.uniform(-0.1, 0.1), y + rng.uniform(-0.1, 0.1)]
        rings[f"z{i}"] = [[x, y], far, [far[0] + 0.0002, far[1]], [x, y]]
    rings["z9"] = rings["z0"]  # a tie: the smaller code counts
    points = [(rng.uniform(-122.8, -122.5), rng.uniform(45.4, 45.7)) for _ in range(150)]
    points += [(0.0, 0.0), (-122.65, 90.0), (500.0, 45.55)]
    facts = [(*p, 2) for p in points] + [(*points[0], None), (None, 45.5, 1), (-122.6, None, 1)]
    boundaries = spark.createDataFrame([(z, [[r]]) for z, r in rings.items()],
                                       f"zcta string, geom {MULTIPOLYGON.simpleString()}")
    offenses = spark.createDataFrame(facts, COLUMNS)
    found = {(r.lon, r.lat): r for r in uncovered_offenses(offenses, boundaries).collect()}

    assert len(found) > 140 and (found[points[0]].offenses, found[points[0]].total) == (2, 2)
    near = 0
    for point, row in found.items():
        best = min((distance(point, a, b), z) for z, r in rings.items() for a, b in zip(r, r[1:]))
        if best[0] > 1000:
            assert (row.zcta, row.distance_m) == (None, None)
        else:
            near += 1
            assert row.zcta == best[1] and row.distance_m == pytest.approx(best[0], abs=1e-4)
    assert near > 20


def test_no_boundaries(spark):
    offenses = spark.createDataFrame([(1.0, 2.0, 3)], COLUMNS)
    boundaries = spark.createDataFrame([], f"zcta string, geom {MULTIPOLYGON.simpleString()}")
    assert [tuple(r) for r in uncovered_offenses(offenses, boundaries).collect()] == [(1.0, 2.0, 1, 3, None, None)]
    assert uncovered_offenses(offenses.limit(0), boundaries).collect() == []
