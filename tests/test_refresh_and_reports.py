"""The everyday refresh, the geography report, and filters that reach the offenses."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from incidentgrid.operators.filters import DashboardFilter
from incidentgrid.operators.marts import neighborhood_mart, zcta_mart
from incidentgrid.operators.spatial import point_in_polygon_join
from incidentgrid.operators.staging import clean_acs, clean_offenses
from incidentgrid.operators.temporal import monthly_weather
from incidentgrid.plans import dashboard, jobs, quality, storage
from incidentgrid.plans.pipeline import DEFAULT_LOAD_TIME, LandedPipeline, SourceFilePipeline
from incidentgrid.plans.jobs import SECOND_LOAD_TIME
from incidentgrid.plans.refresh import Refresh, full_load_rows, replace_years
from incidentgrid.plans.storage import TableStore
from tests.conftest import assert_same_rows


def square(x: float, y: float):
    return [[[[x, y], [x + 1, y], [x + 1, y + 1], [x, y + 1], [x, y]]]]


def test_reload_into_a_lasting_store_answers_from_its_marts(spark, landed_small, scratch):
    answers = jobs.incremental_refresh(spark, landed_small, scratch).collect()
    raw = LandedPipeline(spark, landed_small).raw_offenses
    first = full_load_rows(raw, range(2022, 2026), DEFAULT_LOAD_TIME)
    mart = neighborhood_mart(clean_offenses(replace_years(first, raw, [2025, 2026], DEFAULT_LOAD_TIME)))
    for chart in ("monthly_trend", "by_category", "top_neighborhoods"):
        expected = getattr(dashboard, chart)(mart).collect()
        assert_same_rows([(r.item, r.total) for r in answers if r.chart == chart],
                         [(r[-2], r.total) for r in expected])
    placed = {chart: sum(r.total for r in answers if r.chart == chart) for chart in ("weather_series", "choropleth")}
    assert placed["weather_series"] == placed["choropleth"] > 0

    again = jobs.incremental_refresh(spark, landed_small, scratch, reloaded_years=(2026,))
    assert again.count() == len(answers)
    log = TableStore(spark, scratch)._commits()
    pairs = {frozenset(r.table_name for r in log if r.committed_at == c.committed_at) for c in log}
    assert {"zcta_geometry", "zcta_reference"} in pairs and {"neighborhood_mart", "zcta_mart"} in pairs


def marts_equal_a_rebuild(refresh) -> bool:
    """Whether both published marts equal ones built from the stored raw table, without the stored index."""
    s = refresh.store
    clean = clean_offenses(s.read("offenses_raw"))
    assigned = point_in_polygon_join(clean, s.read("zcta_geometry"))
    weather = monthly_weather(s.read("weather_daily"))
    for name, mart in (("neighborhood_mart", neighborhood_mart(clean)),
                       ("zcta_mart", zcta_mart(assigned, clean_acs(s.read("acs_zcta")), weather))):
        assert_same_rows(s.read(name).collect(), mart.select(*s.read(name).columns).collect())
    return True


def test_marts_follow_reloads_by_differences(spark, landed_small, scratch, monkeypatch):
    changed = jobs.mart_delta_refresh(spark, landed_small, scratch).collect()
    store = TableStore(spark, scratch)
    pipe = LandedPipeline(spark, landed_small, SECOND_LOAD_TIME)
    refresh = Refresh(store, pipe)
    assert marts_equal_a_rebuild(refresh)
    assert changed and all(r.before != r.after for r in changed)
    assert sum((r.after or 0) - (r.before or 0) for r in changed) != 0

    # Later landings lack some rows; no mart is rebuilt from all rows.
    monkeypatch.setattr(Refresh, "build_marts_from_store", lambda self: pytest.fail("rebuilt"))
    for years, kept in (((2023,), "offense_category like '%s%'"), ((2022, 2026), "false"), ((2022,), "true")):
        pipe.raw_offenses = pipe.table("offenses").where(kept)
        refresh.reload_years_into_marts(years)
        assert marts_equal_a_rebuild(refresh)


def test_marts_are_rebuilt_after_a_stop_between_the_steps(spark, landed_small, scratch, monkeypatch):
    refresh = Refresh(TableStore(spark, scratch), LandedPipeline(spark, landed_small))
    refresh.run_all(years=[2024, 2025])
    before = refresh.mart_totals().collect()
    with monkeypatch.context() as m:
        m.setattr(Refresh, "_publish_marts", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.reload_years_into_marts([2026])
    assert refresh.mart_totals().collect() == before and not refresh.marts_are_current()
    refresh.reload_years_into_marts([2026])
    assert marts_equal_a_rebuild(refresh)


def test_a_revised_edition_replaces_boundaries_and_index(spark, landed_small, scratch):
    features = LandedPipeline(spark, landed_small).table("zcta_features")
    one = features.where("trim(zcta5ce20) <> '' and geometry_type is not null").orderBy("zcta5ce20").limit(40)
    moved = jobs.boundary_revision(spark, landed_small, one, scratch).collect()
    store = TableStore(spark, scratch)
    assert sum(r.offenses for r in moved) == store.read("offenses_raw").count()
    assert len({r.new_zcta for r in moved}) < len({r.old_zcta for r in moved})
    assert all(r.new_zcta in (None, r.old_zcta) for r in moved)  # the rest lost their boundary
    placed = point_in_polygon_join(clean_offenses(store.read("offenses_raw")), store.read("zcta_geometry"))
    assert {(r.zcta, r["count"]) for r in placed.groupBy("zcta").count().collect()} == {
        (z, sum(r.offenses for r in moved if r.new_zcta == z)) for z in {r.new_zcta for r in moved}}


def test_a_table_in_many_folders_is_written_whole(spark, scratch, monkeypatch):
    monkeypatch.setattr(storage, "MAX_FOLDERS", 3)
    store, layout = TableStore(spark, scratch), {"year": F.col("year")}
    rows = lambda year, n: spark.createDataFrame([(str(year), n)], "year string, n int")
    store.write(rows(2020, 0).union(rows(2021, 0)), "t", layout)
    for n in range(1, 8):
        store.replace_partitions(rows(2021, n), "t", layout, ["2021"])
        assert sorted(map(tuple, store.read("t").collect())) == [("2020", 0), ("2021", n)]
        assert len(store._since_whole_write("t")) <= 3


def test_coverage_report_of_a_small_geography(spark):
    region = spark.createDataFrame([(z,) for z in "abcdef"], "zcta string")
    boundaries = spark.createDataFrame(
        [("a", square(40.0, 40.0)), ("b", square(41.0, 40.0)), ("c", square(50.0, 50.0)), ("c", square(60.0, 60.0)),
         ("f", square(70.0, 70.0))], "zcta string, geom array<array<array<array<double>>>>")
    points = spark.createDataFrame(
        [("a", 40.5, 40.5), ("b", 40.5, 41.0), ("c", 60.5, 60.5), ("d", 40.5, 40.2), ("e", 1.0, 1.0),
         ("e", 2.0, 2.0), ("f", 40.5, 40.5)], "zcta string, intpt_lat double, intpt_lon double")
    acs = spark.createDataFrame([("a", "2022", 5), ("a", "2023", 0), ("b", "2022", None)],
                                "zcta string, acs_year string, population long")
    got = quality.zcta_coverage(region, boundaries, points, acs).collect()
    assert sorted(map(tuple, got)) == [
        ("a", 1, 1, "a", True, 2),
        ("b", 1, 1, "a", True, 0),  # on the shared edge
        ("c", 2, 1, "c", True, 0),
        ("d", 0, 1, "a", None, 0),
        ("e", 0, 2, None, None, 0),
        ("f", 1, 1, "a", False, 0),
    ]


def test_filters_apply_before_the_spatial_join(spark, landed_small):
    f = DashboardFilter(start="2023-02", end="2024-05", category="Theft Offenses")
    pipe = LandedPipeline(spark, landed_small)
    mart = pipe.filtered_zcta_mart(f)
    assert_same_rows(mart.collect(), dashboard.filter_event_month(pipe.zcta_mart, f).collect())
    plan = mart._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("= Theft Offenses)") >= 2  # the distinct points and the rows joined to them


def test_a_reload_writes_only_its_years(spark, landed_small, scratch):
    pipe = LandedPipeline(spark, landed_small)
    refresh = Refresh(TableStore(spark, scratch), pipe)
    refresh.load_offenses()
    before = refresh.store.read("offenses_raw")
    expected = replace_years(before, pipe.raw_offenses, [2026], SECOND_LOAD_TIME).collect()
    after = refresh.reload_years([2026], SECOND_LOAD_TIME)
    assert_same_rows(after.collect(), expected)
    kept = {f for f in before.inputFiles() if "label_year=2026" not in f}
    assert kept <= set(after.inputFiles())

    refresh.sync_census(2022)
    first = set(refresh.store.read("acs_zcta").inputFiles())
    both = refresh.sync_census(2023, loaded_at=SECOND_LOAD_TIME)
    assert first < set(both.inputFiles())
    assert {(r.acs_year, r._loaded_at.hour) for r in both.collect()} == {("2022", 0), ("2023", 1)}


def test_a_malformed_file_stops_the_load_and_leaves_the_table(spark, landed_small, scratch):
    store = TableStore(spark, f"{scratch}/store")
    stored = Refresh(store, LandedPipeline(spark, landed_small)).load_offenses().count()
    os.makedirs(f"{scratch}/files/offenses")
    with open(f"{scratch}/files/offenses/offenses_2026.csv", "w") as fh:
        fh.write(",".join(["h"] * 18) + "\nonly,three,fields\n")  # made-up broken row
    with pytest.raises(Exception, match="MALFORMED"):
        Refresh(store, SourceFilePipeline(spark, f"{scratch}/files")).load_offenses()
    assert store.read("offenses_raw").count() == stored
