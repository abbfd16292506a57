"""Near-repeat counts by hand, and a forecast that learns from the past only."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from incidentgrid.plans import jobs
from incidentgrid.plans.forecast import neighborhood_forecast

INCIDENTS = "case_number string, offense_category string, occur_date date, open_data_lat double, " \
            "open_data_lon double, zcta string"


def test_forecast_ignores_later_rows_and_beats_last_year(spark, landed_medium):
    mart = jobs.neighborhood_monthly_mart(spark, landed_medium).cache()
    rows = neighborhood_forecast(mart).collect()
    assert len({(r.neighborhood, r.month) for r in rows}) == len(rows)
    assert {r.month for r in rows} == {f"2026-{m:02d}" for m in range(1, 13)}
    assert all(r.forecast >= 0 for r in rows)

    earlier = {(r.neighborhood, r.month): r.actual for r in neighborhood_forecast(mart, dt.date(2025, 1, 1)).collect()}
    repeated = sum(abs(r.actual - earlier.get((r.neighborhood, r.month.replace("2026", "2025")), 0)) for r in rows)
    assert sum(abs(r.actual - r.forecast) for r in rows) < repeated

    past = mart.where(~F.col("report_month_year").contains("2026"))
    again = {(r.neighborhood, r.month): r.forecast for r in neighborhood_forecast(past).collect()}
    assert again == pytest.approx({(r.neighborhood, r.month): r.forecast for r in rows})


def test_forecast_of_an_empty_and_of_a_silent_history(spark):
    schema = "report_month_year string, neighborhood string, offense_count long"
    assert neighborhood_forecast(spark.createDataFrame([], schema)).collect() == []
    silent = spark.createDataFrame([("March 2022", "Hill", 5), ("March 2026", "Hill", 2), ("March 2026", "New", 1),
                                    ("March 2022", None, 1), (None, "Hill", 1)], schema)
    rows = neighborhood_forecast(silent).orderBy("month").collect()
    assert [(r.neighborhood, r.month, r.actual, r.forecast) for r in rows] == [
        ("Hill", f"2026-{m:02d}", 2 if m == 3 else 0, 0.0) for m in range(1, 13)]
