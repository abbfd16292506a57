"""Queries without reference SQL, checked against the queries they compose."""

from __future__ import annotations

import json

from incidentgrid.plans import jobs, snapshot
from tests.conftest import assert_same_rows


def test_geojson_round_trips_the_map_rows(spark, landed_small):
    rows = jobs.choropleth(spark, landed_small).collect()
    doc = json.loads(jobs.choropleth_geojson(spark, landed_small).first().geojson)
    assert doc["type"] == "FeatureCollection"
    got = [(f["properties"]["zcta"], f["properties"]["neighborhood"], f["properties"]["total"],
            f["properties"]["population"], f["properties"]["rate"], f["geometry"]["coordinates"])
           for f in doc["features"]]
    assert_same_rows(got, [(r.zcta, r.neighborhood, r.total, r.population, r.rate, r.geometry)
                           for r in rows])


def test_snapshot_routes_equal_the_individual_queries(spark, landed_small):
    snap = snapshot.dashboard_snapshot(spark, landed_small).collect()
    by_route = {}
    for r in snap:
        by_route.setdefault(r.route, []).append((r.seq, json.loads(r.payload)))
    trend = [p for _, p in sorted(by_route["trend"], key=lambda x: x[0])]
    expected = [r.asDict() for r in jobs.monthly_trend(spark, landed_small).collect()]
    assert trend == expected
    hours = sorted((p["hour"], p["total"]) for _, p in by_route["by_hour"])
    assert hours == sorted(tuple(r) for r in jobs.by_hour(spark, landed_small).collect())
    demo = sorted((p["zcta"], p["total_offenses"]) for _, p in by_route["demographics"])
    assert demo == sorted((r.zcta, r.total_offenses) for r in jobs.demographics(spark, landed_small).collect())
    assert len(by_route["geo"]) == 1 and len(by_route["meta"]) == 1
