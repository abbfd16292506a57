"""Scalar rules: trimming, shape-guarded parsing, rounding, bands, correlation."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from incidentgrid.functions import (
    blank_to_null,
    census_number,
    guarded_date,
    guarded_double,
    guarded_int,
    hour_of_day,
    month_abbrev,
    month_label_to_date,
    parse_month_param,
    pearson,
    precip_band,
    round_decimal,
    safe_ratio,
    to_multipolygon,
)
from incidentgrid.plans import jobs


def one_column(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_blank_to_null(spark):
    assert one_column(spark, [" a ", "", "  ", None, "A b"], blank_to_null) == ["a", None, None, None, "A b"]


def test_blank_to_null_keeps_tabs_and_no_break_spaces(spark):
    assert one_column(spark, ["\ta\t", " x"], blank_to_null) == ["\ta\t", " x"]


def test_guarded_int(spark):
    values = [" 3 ", "007", "-1", "1.0", "99999999999", "n/a", None, "2147483647", "+1"]
    assert one_column(spark, values, guarded_int) == [3, 7, None, None, None, None, None, 2147483647, None]


def test_guarded_double(spark):
    values = ["-122.5", "45", "+1", ".5", "5.", "1e3", "4.5e1", "0", " 45.25 ", "NaN", "-0"]
    got = one_column(spark, values, guarded_double)
    assert got[:9] == [-122.5, 45.0, None, None, None, None, None, 0.0, 45.25]
    assert got[9] is None and got[10] == 0.0


def test_guarded_date(spark):
    values = ["1/5/2023", "01/05/2023", "2023-01-05", "1/5/23", "2/30/2023", "2/31/2024",
              "2/29/2024", " 12/31/2022 ", "13/1/2023", None, ""]
    d = dt.date
    assert one_column(spark, values, guarded_date) == [
        d(2023, 1, 5), d(2023, 1, 5), None, None, None, None, d(2024, 2, 29), d(2022, 12, 31),
        None, None, None]


def test_month_label(spark):
    values = ["March 2023", "MARCH 2023", " march  2023 ", "Mar 2023", "March 2023\n", "Marchy 2023",
              None, "September 2022"]
    d = dt.date
    assert one_column(spark, values, month_label_to_date) == [
        d(2023, 3, 1), d(2023, 3, 1), d(2023, 3, 1), None, None, None, None, d(2022, 9, 1)]


def test_census_number(spark):
    values = ["0", "", " ", "abc", "-666666666", "-999999999", "12.5", "1e3", "15307", None]
    assert one_column(spark, values, census_number) == [0, None, None, None, None, None, None, None,
                                                         15307, None]


def test_hour_of_day(spark):
    values = ["7:05", "705", "0030", "2399", "2400", "45", "07:05:00", "0", "18:00", None, " 0834 "]
    assert one_column(spark, values, hour_of_day) == [7, 7, 0, 23, 24, None, None, None, 18, None, 8]


def test_round_decimal_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (2.3499999999999996,), (1.005,), (None,)], "v double")
    got = [r[0] for r in df.select(round_decimal("v", 0), round_decimal("v", 1),
                                   round_decimal("v", 2)).collect()]
    rows = df.select(round_decimal("v", 0).alias("r0"), round_decimal("v", 1).alias("r1"),
                     round_decimal("v", 2).alias("r2")).collect()
    assert [r.r0 for r in rows] == [3.0, -3.0, 2.0, 1.0, None]
    assert rows[2].r1 == 2.4
    assert rows[3].r2 == 1.01
    assert got[0] == 3.0


@pytest.mark.parametrize("value,label", [
    (49.99, "Dry (0-50mm)"), (50.0, "Light (50-100mm)"), (100.0, "Moderate (100-200mm)"),
    (200.0, "Heavy (200+mm)"), (0.0, "Dry (0-50mm)"), (None, None)])
def test_precip_band(spark, value, label):
    assert one_column(spark, [value], precip_band, "double") == [label]


def test_safe_ratio(spark):
    df = spark.createDataFrame([(5, 0), (5, 10), (None, 10), (5, None)], "n long, d long")
    pct = [r[0] for r in df.select(safe_ratio("n", "d", 100.0)).collect()]
    rate = [r[0] for r in df.select(safe_ratio("n", "d", 1000.0, default=0)).collect()]
    assert pct == [None, 50.0, None, None]
    assert rate == [0.0, 500.0, None, 0.0]


def test_pearson_skips_incomplete_pairs(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 5.0), (4.0, 6.0), (9.0, None)], "x double, y double")
    r = df.agg(round_decimal(pearson("x", "y"), 3)).first()[0]
    assert r == 0.891


@pytest.mark.parametrize("rows", [
    [(1.0, 2.0), (1.0, 5.0), (1.0, 7.0)],   # constant x
    [(1.0, 2.0)],                          # one pair
    [],                                    # no rows
])
def test_pearson_is_null_when_undefined(spark, rows):
    df = spark.createDataFrame(rows, "x double, y double")
    assert df.agg(pearson("x", "y")).first()[0] is None


def test_month_abbrev(spark):
    assert one_column(spark, [1, 12], month_abbrev, "int") == ["Jan", "Dec"]


def test_parse_month_param():
    assert parse_month_param("2023-03") == dt.date(2023, 3, 1)
    assert parse_month_param("") is None and parse_month_param(None) is None
    for bad in ["2023-3", "2023-13", "March", "2023-03-01"]:
        with pytest.raises(ValueError):
            parse_month_param(bad)


def test_to_multipolygon(spark):
    df = spark.createDataFrame([
        ("Polygon", "[[[0,0],[1,0],[1,1],[0,0]]]"),
        ("MultiPolygon", "[[[[0,0],[1,0],[1,1],[0,0]]],[[[5,5],[6,5],[6,6],[5,5]]]]"),
        ("Polygon", "not json"),
        ("Point", "[1,2]"),
    ], "t string, c string")
    got = [r[0] for r in df.select(to_multipolygon("t", "c")).collect()]
    assert got[0] == [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 0.0]]]]
    assert len(got[1]) == 2
    assert got[2] is None and got[3] is None


def test_parse_failures_by_file_sums_to_whole_table(spark, landed_small):
    whole = {r.column_name: (r.rejected, r.blank)
             for r in jobs.parse_failures(spark, landed_small).collect()}
    per_file = jobs.parse_failures_by_file(spark, landed_small)
    summed = {r.column_name: (r.rejected, r.blank)
              for r in per_file.groupBy("column_name").agg(
                  F.sum("rejected").alias("rejected"), F.sum("blank").alias("blank")).collect()}
    assert summed == whole
    files = per_file.select("source_file").distinct().count()
    assert per_file.count() == 7 * files
