"""Nearest-vintage lookup, weather rollups and dashboard semantics on small
hand-built marts."""

from __future__ import annotations

import pytest

import datetime as dt
import json

from pyspark.sql import functions as F

from incidentgrid.operators.filters import DashboardFilter, filter_event_month, filter_occurrence_month
from incidentgrid.operators.temporal import attach_nearest_vintage, monthly_weather, nearest_vintage
from incidentgrid.plans import dashboard

D = dt.date
ACS_SCHEMA = ("zcta string, acs_year string, population long, poverty_universe long, "
              "poverty_count long, poverty_rate_pct double, median_household_income int")
MART_SCHEMA = ("month_start date, zcta string, neighborhood string, offense_category string, "
               "offense_type string, acs_year string, population long, poverty_universe long, "
               "poverty_count long, poverty_rate_pct double, median_household_income int, "
               "month_avg_high_temp_c double, month_total_precip_mm double, offense_count long")


def acs(spark):
    return spark.createDataFrame([
        ("97001", "2022", 1000, 900, 90, 10.0, 50000),
        ("97001", "2024", 1200, 1000, 50, 5.0, 60000),
    ], ACS_SCHEMA)


def test_nearest_vintage_either_direction_ties_to_earlier(spark):
    pairs = spark.createDataFrame([("97001", y) for y in (2019, 2022, 2023, 2024, 2030)]
                                  + [("99999", 2023)], "zcta string, year int")
    got = {(r.zcta, r.year): r.acs_year for r in nearest_vintage(pairs, acs(spark)).collect()}
    assert got == {("97001", 2019): "2022", ("97001", 2022): "2022", ("97001", 2023): "2022",
                   ("97001", 2024): "2024", ("97001", 2030): "2024", ("99999", 2023): None}


def test_attach_nearest_vintage_keeps_rows_and_clamps_years(spark):
    facts = spark.createDataFrame([("97001", 2019), ("97001", 2023), ("97001", 2030), ("99999", 2023),
                                   ("97001", 2030)], "zcta string, year int")
    out = attach_nearest_vintage(facts, acs(spark)).collect()
    assert len(out) == 5
    got = sorted((r.zcta, r.year, r.acs_year, r.population) for r in out)
    assert got == [("97001", 2019, "2022", 1000), ("97001", 2023, "2022", 1000),
                   ("97001", 2030, "2024", 1200), ("97001", 2030, "2024", 1200),
                   ("99999", 2023, None, None)]


def test_monthly_weather_skips_null_days(spark):
    days = spark.createDataFrame([(D(2022, 1, 1), 5.0, 1.0), (D(2022, 1, 2), None, None),
                                  (D(2022, 1, 3), 7.0, 2.0), (D(2022, 2, 1), None, None)],
                                 "obs_date date, temp_max_c double, precip_mm double")
    got = {r.month_start: (r.avg_temp_max_c, r.total_precip_mm) for r in monthly_weather(days).collect()}
    assert got == {D(2022, 1, 1): (6.0, 3.0), D(2022, 2, 1): (None, None)}


def mart_rows(spark, rows):
    full = []
    for r in rows:
        base = dict(month_start=None, zcta=None, neighborhood=None, offense_category=None,
                    offense_type="T", acs_year="2022", population=1000, poverty_universe=900,
                    poverty_count=90, poverty_rate_pct=10.0, median_household_income=50000,
                    month_avg_high_temp_c=10.0, month_total_precip_mm=100.0, offense_count=1)
        base.update(r)
        full.append(tuple(base.values()))
    return spark.createDataFrame(full, MART_SCHEMA)


def test_precipitation_inflation_and_actual(spark):
    # 6 mart rows in 2 ZCTAs for a 100 mm month: the per-ZCTA figure reads 300.
    rows = [dict(month_start=D(2023, 5, 1), zcta=z, offense_category=f"C{i}") for z in ("a", "b")
            for i in range(3)]
    mart = mart_rows(spark, rows)
    inflated = dashboard.weather_series(mart).first()
    actual = dashboard.weather_series(mart, precip=dashboard.ACTUAL).first()
    assert inflated.avg_precip_mm == 300.0 and actual.avg_precip_mm == 100.0
    assert inflated.total == 6


def test_event_floor_applies_but_occurrence_filter_has_none(spark):
    mart = mart_rows(spark, [dict(month_start=D(2021, 12, 1), zcta="a"),
                             dict(month_start=D(2022, 1, 1), zcta="a")])
    f = DashboardFilter(start="2021-01")
    assert filter_event_month(mart, f).count() == 1
    assert filter_occurrence_month(mart, f).count() == 2


def test_population_zero_or_null_absent_from_demographics_but_kept_on_map(spark):
    mart = mart_rows(spark, [
        dict(month_start=D(2023, 1, 1), zcta="a", population=0, neighborhood="N"),
        dict(month_start=D(2023, 1, 1), zcta="b", population=None, neighborhood="N"),
        dict(month_start=D(2023, 1, 1), zcta="c", population=2000, neighborhood="M", offense_count=3),
    ])
    demo = dashboard.demographics(mart).collect()
    assert [r.zcta for r in demo] == ["c"]
    geom = [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]]
    bounds = spark.createDataFrame([(z, geom) for z in ("a", "b", "c")],
                                   "zcta string, geom array<array<array<array<double>>>>")
    geo = {r.zcta: (r.population, r.rate, r.neighborhood) for r in dashboard.choropleth(mart, bounds).collect()}
    assert geo == {"a": (0, 0.0, "N"), "b": (0, 0.0, "N"), "c": (2000, 1.5, "M")}


def test_precip_by_category_needs_six_months_and_sorts_nulls_last(spark):
    rows = []
    for m in range(1, 7):
        rows.append(dict(month_start=D(2023, m, 1), zcta="a", offense_category="six",
                         offense_count=m, month_total_precip_mm=float(10 * m)))
        rows.append(dict(month_start=D(2023, m, 1), zcta="a", offense_category="flat",
                         offense_count=2, month_total_precip_mm=float(10 * m)))
    for m in range(1, 6):
        rows.append(dict(month_start=D(2023, m, 1), zcta="a", offense_category="five",
                         offense_count=m, month_total_precip_mm=float(10 * m)))
    out = dashboard.precip_by_category(mart_rows(spark, rows)).collect()
    assert [r.category for r in out] == ["six", "flat"]
    assert out[0].r_precip == 1.0 and out[0].months == 6 and out[1].r_precip is None


def test_text_greatest_label_and_month_range(spark):
    mart = spark.createDataFrame([("September 2022", "N", "C", "T", 1), ("January 2025", "N", "C", "T", 2),
                                  ("Jan 2026", "N", "C", "T", 1)],
                                 "report_month_year string, neighborhood string, offense_category string, "
                                 "offense_type string, offense_count long")
    assert dashboard.mart_summary(mart).first().latest_report_month_year == "September 2022"
    r = dashboard.month_range(mart).first()
    assert (r.min_month, r.max_month) == ("2022-09", "2025-01")


def test_top_neighborhoods_tie_at_cut_goes_to_smaller_name(spark):
    rows = [(f"N{i:02d}", 10) for i in range(14)] + [("Zed", 5), ("Abe", 5)]
    mart = spark.createDataFrame([("March 2023", n, "C", "T", c) for n, c in rows],
                                 "report_month_year string, neighborhood string, offense_category string, "
                                 "offense_type string, offense_count long")
    out = [r.neighborhood for r in dashboard.top_neighborhoods(mart).collect()]
    assert len(out) == 15 and out[-1] == "Abe"


def test_hour_category_profile_sums_to_by_hour(spark, landed_small):
    from incidentgrid.plans import jobs
    per_hour = {r.hour: r.total for r in jobs.by_hour(spark, landed_small).collect()}
    profile = jobs.hour_category_profile(spark, landed_small).groupBy("hour").agg(F.sum("total").alias("t"))
    assert {r.hour: r.t for r in profile.collect()} == per_hour


def test_the_map_fails_on_a_repeated_boundary(spark, landed_small):
    from incidentgrid.plans import dashboard
    from incidentgrid.plans.pipeline import LandedPipeline

    boundaries = LandedPipeline(spark, landed_small).clean_boundaries.select("zcta", "geom").limit(3)
    mart = boundaries.selectExpr("zcta", "timestamp'2024-05-01' as month_start", "'n' as neighborhood",
                                 "'c' as offense_category", "2L as offense_count", "1000L as population")
    assert dashboard.choropleth(mart, boundaries).count() == 3
    with pytest.raises(Exception, match="repeated boundary"):
        dashboard.choropleth(mart, boundaries.union(boundaries)).collect()
