"""Crossing rings and overlapping ZCTAs against plain searches on polygons made up for the tests."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from incidentgrid.functions.geo import MULTIPOLYGON
from incidentgrid.operators.boundary_faults import boundary_faults

SCHEMA = f"zcta string, geom {MULTIPOLYGON.simpleString()}"


def square(x, y, size):
    return [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]


def found(spark, rows):
    return {(r.kind, r.zcta, r.other): r.n if r.n is not None else r.share
            for r in boundary_faults(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_faults_by_hand(spark):
    bow = [[20.0, 0.0], [22.0, 2.0], [22.0, 0.0], [20.0, 2.0], [20.0, 0.0]]
    rows = [
        ("1", [[square(0.0, 0.0, 4.0)]]),
        ("2", [[square(4.0, 0.0, 4.0)]]),                                # shares a border with 1
        ("3", [[square(3.0, 3.0, 2.0)]]),                                # a quarter on 1, a quarter on 2
        ("4", [[square(10.0, 0.0, 6.0), square(12.0, 2.0, 2.0)]]),       # has a hole
        ("5", [[square(12.0, 2.0, 2.0)]]),                               # fills it
        ("6", [[square(11.0, 1.0, 3.0)]]),                               # lies on the hole and around it
        ("7", [[bow]]), ("7", [[bow]]), ("7", [[square(20.0, 0.0, 1.0)]]),
        ("8", [[square(30.0, 0.0, 1.0)], [square(30.5, 0.5, 1.0)]]),     # two parts that cross twice
        ("9", None), (None, [[square(0.0, 0.0, 9.0)]]),
    ]
    assert found(spark, rows) == {
        ("overlap", "1", "3"): pytest.approx(0.25), ("overlap", "2", "3"): pytest.approx(0.25),
        ("overlap", "4", "6"): pytest.approx(5 / 9), ("overlap", "5", "6"): pytest.approx(1.0),
        ("crossing", "7", None): 2 + 0, ("crossing", "8", None): 2}
    assert found(spark, []) == {}


def plain_crossings(ring):
    def side(a, b, c):
        value = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
        return (value > 0) - (value < 0)

    exact = [tuple(map(Fraction, vertex)) for vertex in ring]
    return sum(side(*e, f[0]) * side(*e, f[1]) < 0 and side(*f, e[0]) * side(*f, e[1]) < 0
               for e, f in combinations(list(zip(exact, exact[1:])), 2))


def clipped_area(subject, clip):
    """Area of a triangle cut by the three sides of another, both counterclockwise."""
    for a, b in zip(clip, clip[1:] + clip[:1]):
        side = [(b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0]) for p in subject]
        kept = []
        for i, p in enumerate(subject):
            q, s, t = subject[i - 1], side[i - 1], side[i]
            if s * t < 0:
                kept.append([u + (v - u) * s / (s - t) for u, v in zip(q, p)])
            if t >= 0:
                kept.append(p)
        subject = kept
    return sum(q[0] * p[1] - p[0] * q[1] for q, p in zip(subject[-1:] + subject[:-1], subject)) / 2


def test_random_polygons_equal_plain_searches(spark):
    rng = random.Random(5)
    point = lambda: [rng.uniform(-123, -122), rng.uniform(45, 46)]
    tangles = {f"t{i}": [point() for _ in range(12)] for i in range(6)}
    triangles = {}
    for i in range(12):
        a, b, c = (point() for _ in range(3))
        turn = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
        triangles[f"a{i:02}"] = [a, b, c] if turn > 0 else [a, c, b]
    rows = [(zcta, [[ring + ring[:1]]]) for zcta, ring in (tangles | triangles).items()]
    answer = found(spark, rows)

    crossings = {z: plain_crossings(ring + ring[:1]) for z, ring in tangles.items()}
    assert {k[1]: v for k, v in answer.items() if k[0] == "crossing"} == {z: n for z, n in crossings.items() if n}
    area = {z: clipped_area(ring, ring) for z, ring in triangles.items()}
    shares = {(a, b): clipped_area(triangles[a], triangles[b]) / min(area[a], area[b])
              for a, b in combinations(sorted(triangles), 2)}
    assert ({k[1:]: v for k, v in answer.items() if k[0] == "overlap" and k[2] in triangles}
            == pytest.approx({pair: share for pair, share in shares.items() if share > 1e-9}))
