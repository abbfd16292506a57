"""Raw payload files read into the landed-table shapes (made-up payloads)."""

from __future__ import annotations

import datetime as dt
import json
import os
import zipfile

from incidentgrid.sources import payloads as checks
from incidentgrid.sources.files import (
    read_acs_json,
    read_boundary_geojson,
    read_gazetteer_zip,
    read_weather_json,
)
from incidentgrid.sources.gazetteer import interior_points
from incidentgrid.sources.weather import daily_weather


def test_gazetteer_zip_to_points(spark, scratch):
    path = os.path.join(scratch, "gaz.zip")
    text = "GEOID\tALAND\tAWATER\tALAND_SQMI\tAWATER_SQMI\tINTPTLAT\tINTPTLONG  \n" \
           "97001\t1\t2\t3\t4\t45.5\t-122.5  \n97002\t1\t2\t3\t4\t \t-122.6\n"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("readme.pdf", "x")
        z.writestr("gaz.txt", text)
    empty = os.path.join(scratch, "empty.zip")
    with zipfile.ZipFile(empty, "w") as z:
        z.writestr("readme.pdf", "x")
    lines = read_gazetteer_zip(spark, path)
    region = spark.createDataFrame([("97001",), ("97002",)], "zcta string")
    got = interior_points(lines, region, dt.datetime(2027, 1, 10)).collect()
    assert [(r.zcta, r.intpt_lat, r.intpt_lon) for r in got] == [("97001", 45.5, -122.5)]
    assert checks.gazetteer_rejections(read_gazetteer_zip(spark, empty)).first().reason == "no_text"


def test_acs_json_rows(spark, scratch):
    folder = os.path.join(scratch, "acs", "acs_year=2023")
    os.makedirs(folder)
    body = [["NAME", "B01003_001E", "B17001_001E", "B17001_002E", "B19013_001E", "state",
             "zip code tabulation area"], ["ZCTA5 97001", "10", "9", "1", "-666666666", "41", "97001"]]
    with open(os.path.join(folder, "response.json"), "w") as fh:
        json.dump(body, fh)
    rows = read_acs_json(spark, os.path.join(scratch, "acs")).orderBy("row_num").collect()
    assert [(r.acs_year, r.row_num, r.cells[-1]) for r in rows] == [
        ("2023", 0, "zip code tabulation area"), ("2023", 1, "97001")]


def test_boundary_geojson_features(spark, scratch):
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"ZCTA5CE20": "97001", "GEOID20": "97001", "ALAND20": 5,
                                           "AWATER20": 0},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}}]}
    path = os.path.join(scratch, "zcta.geojson")
    with open(path, "w") as fh:
        json.dump(doc, fh)
    row = read_boundary_geojson(spark, path).first()
    assert (row.zcta5ce20, row.geometry_type, row.aland20) == ("97001", "Polygon", 5)
    assert json.loads(row.coordinates) == [[[0, 0], [1, 0], [1, 1], [0, 0]]]


def test_weather_json_days(spark, scratch):
    doc = {"latitude": 45.4, "longitude": -122.7,
           "daily": {"time": ["2022-01-01", "2022-01-02"], "temperature_2m_max": [5.0, None],
                     "precipitation_sum": [1.5]}}
    path = os.path.join(scratch, "weather.json")
    with open(path, "w") as fh:
        json.dump(doc, fh)
    payloads = read_weather_json(spark, path, fetched_at=dt.datetime(2022, 1, 3))
    days = daily_weather(payloads, dt.datetime(2027, 1, 10)).orderBy("obs_date").collect()
    assert [(r.obs_date, r.temp_max_c, r.precip_mm) for r in days] == [
        (dt.date(2022, 1, 1), 5.0, 1.5), (dt.date(2022, 1, 2), None, None)]


def test_gazetteer_takes_decimal_numbers_only(spark):
    rows = ["45.5", "+4.55e1", ".5", "45.", "45.5d", "0x1p3", "1f", "NaN", "Infinity", "1e999", "", " "]
    lines = spark.createDataFrame([("\t".join([str(i), "", "", "", "", text, "-1.5"]),) for i, text in enumerate(rows)],
                                  "line string")
    region = spark.createDataFrame([(str(i),) for i in range(len(rows))], "zcta string")
    found = interior_points(lines, region, dt.datetime(2024, 1, 1)).collect()
    assert {r.zcta: r.intpt_lat for r in found} == {"0": 45.5, "1": 45.5, "2": 0.5, "3": 45.0}
