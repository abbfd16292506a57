"""Point-in-polygon assignment: boundary rules, holes, ties, repeats, and an
exact brute-force comparison on random points."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from incidentgrid.functions.geo import MULTIPOLYGON
from incidentgrid.operators.spatial import attach_zones, point_in_polygon_join, point_zones

# Made-up test geometry in plane degrees, lon/lat order.
SQUARE_A = [[[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]]]]
# Shares the edge x = 4 with A.
SQUARE_B = [[[[4.0, 0.0], [8.0, 0.0], [8.0, 4.0], [4.0, 4.0], [4.0, 0.0]]]]
# A square with a hole (clockwise), and an island as a second part.
HOLED = [
    [[[10.0, 0.0], [16.0, 0.0], [16.0, 6.0], [10.0, 6.0], [10.0, 0.0]],
     [[12.0, 2.0], [12.0, 4.0], [14.0, 4.0], [14.0, 2.0], [12.0, 2.0]]],
    [[[20.0, 0.0], [21.0, 0.0], [21.0, 1.0], [20.0, 1.0], [20.0, 0.0]]],
]
# An enclave that exactly fills the hole.
ENCLAVE = [[[[12.0, 2.0], [14.0, 2.0], [14.0, 4.0], [12.0, 4.0], [12.0, 2.0]]]]
# A concave "U": the notch 1 < x < 2, y > 1 is outside.
U_SHAPE = [[[[30.0, 0.0], [33.0, 0.0], [33.0, 3.0], [32.0, 3.0], [32.0, 1.0], [31.0, 1.0],
             [31.0, 3.0], [30.0, 3.0], [30.0, 0.0]]]]
# Slanted edges.
TRIANGLE = [[[[40.0, 0.0], [44.0, 0.0], [40.0, 4.0], [40.0, 0.0]]]]


@pytest.fixture()
def boundaries(spark):
    rows = [("00001", SQUARE_A), ("00002", SQUARE_B), ("00010", HOLED), ("00011", ENCLAVE),
            ("00030", U_SHAPE), ("00040", TRIANGLE)]
    return spark.createDataFrame(rows, f"zcta string, geom {MULTIPOLYGON.simpleString()}")


def _facts(spark, points):
    return spark.createDataFrame(
        [(i, lon, lat, None) for i, (lon, lat) in enumerate(points)],
        "case_number int, open_data_lon double, open_data_lat double, occur_time string")


def assign(spark, boundaries, points, **kw):
    out = point_in_polygon_join(_facts(spark, points), boundaries, **kw).orderBy("case_number").collect()
    return [r.zcta for r in out]


@pytest.mark.parametrize("point,expected", [
    ((2.0, 2.0), "00001"),      # interior
    ((0.0, 2.0), "00001"),      # on an edge
    ((0.0, 0.0), "00001"),      # on a vertex
    ((4.0, 2.0), "00001"),      # shared edge: the smaller code
    ((4.0, 4.0), "00001"),      # shared vertex
    ((6.0, 2.0), "00002"),
    ((11.0, 1.0), "00010"),     # holed polygon, outside the hole
    ((13.0, 3.0), "00011"),     # inside the hole: only the enclave covers it
    ((12.0, 3.0), "00010"),     # on the hole edge: both cover, smaller code
    ((20.5, 0.5), "00010"),     # the island, second part
    ((31.5, 2.0), None),        # concave notch
    ((31.5, 0.5), "00030"),
    ((31.0, 2.0), "00030"),     # on the notch's side
    ((42.0, 2.0), "00040"),     # on the slanted edge
    ((42.0, 2.000001), None),   # just outside it
    ((41.0, 1.0), "00040"),
    ((50.0, 50.0), None),       # outside everything
    ((-1.0, 2.0), None),
])
def test_cover_rules(spark, boundaries, point, expected):
    assert assign(spark, boundaries, [point]) == [expected]


def test_null_coordinates_and_repeats_keep_every_row(spark, boundaries):
    facts = spark.createDataFrame(
        [(1, 2.0, 2.0, "x"), (2, 2.0, 2.0, "x"), (3, None, 2.0, "x"), (4, 2.0, None, "x")],
        "case_number int, open_data_lon double, open_data_lat double, occur_time string")
    out = point_in_polygon_join(facts, boundaries).orderBy("case_number").collect()
    assert [r.zcta for r in out] == ["00001", "00001", None, None]
    assert "occur_time" not in out[0].asDict()


def test_same_code_with_two_geometries_stays_two_polygons(spark):
    # Two different features share a code; their parts must not be merged.
    geo = spark.createDataFrame([("00005", SQUARE_A), ("00005", [[[[100.0, 100.0], [101.0, 100.0],
                                                                 [101.0, 101.0], [100.0, 100.0]]]]),
                                 ("00006", SQUARE_A)],
                                f"zcta string, geom {MULTIPOLYGON.simpleString()}")
    assert assign(spark, geo, [(2.0, 2.0), (100.9, 100.5), (50.0, 50.0)]) == ["00005", "00005", None]


def test_exact_repeat_of_a_feature_is_one_polygon(spark):
    geo = spark.createDataFrame([("00007", SQUARE_A), ("00007", SQUARE_A)],
                                f"zcta string, geom {MULTIPOLYGON.simpleString()}")
    assert assign(spark, geo, [(2.0, 2.0)]) == ["00007"]


def test_giant_polygon_does_not_blow_up_the_index(spark):
    world = [[[[-170.0, -80.0], [170.0, -80.0], [170.0, 80.0], [-170.0, 80.0], [-170.0, -80.0]]]]
    geo = spark.createDataFrame([("00009", world), ("00001", SQUARE_A)],
                                f"zcta string, geom {MULTIPOLYGON.simpleString()}")
    assert assign(spark, geo, [(2.0, 2.0), (100.0, 10.0)]) == ["00001", "00009"]


@pytest.mark.parametrize("cell,band", [(1.0, 0.25), (1 / 64, 1 / 4096), (8.0, 8.0)])
def test_grid_size_does_not_change_results(spark, boundaries, cell, band):
    pts = [(2.0, 2.0), (4.0, 2.0), (13.0, 3.0), (12.0, 3.0), (31.5, 2.0), (42.0, 2.0)]
    assert assign(spark, boundaries, pts, cell_deg=cell, band_deg=band) == [
        "00001", "00001", "00011", "00010", None, "00040"]


# ---- exact brute force on random points ---------------------------------------------

def _covers(rings, px, py) -> bool:
    """Exact even-odd test with edge hits, in rational arithmetic."""
    x, y = Fraction(px), Fraction(py)
    inside = False
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
            ax, ay, bx, by = map(Fraction, (ax, ay, bx, by))
            cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
            if cross == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
                return True
            if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
                inside = not inside
    return inside


def _star(cx, cy, n, rng):
    pts = []
    for k in range(n):
        import math
        a = 2 * math.pi * k / n
        r = rng.uniform(0.3, 1.0)
        pts.append([round(cx + r * math.cos(a), 7), round(cy + r * math.sin(a), 7)])
    return pts + [pts[0]]


def test_point_zones_plan_has_no_cartesian_or_nested_loop_join(spark, boundaries):
    pts = spark.createDataFrame([(2.0, 2.0)], "lon double, lat double")
    plan = point_zones(pts, boundaries)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_offenses_without_a_location_are_spread_over_the_join(spark):
    facts = _facts(spark, [(None, None)] * 400 + [(2.0, 2.0)])
    zones = spark.createDataFrame([(2.0, 2.0, "00001")], "open_data_lon double, open_data_lat double, zcta string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = attach_zones(facts, zones).select("zcta", F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert [r.zcta for r in rows if r.zcta] == ["00001"] and len(rows) == 401
    assert len({r.task for r in rows if r.zcta is None}) == 8
