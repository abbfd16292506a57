"""Jobs over a landed folder: each takes (spark, folder) and returns a DataFrame.

``folder`` holds one Parquet dataset per raw table (offenses, zcta_features,
zcta_gazetteer, zcta_county, acs_rows, weather_payloads). Read-only jobs return
lazy DataFrames; jobs that load or refresh tables write them to a fresh store
under the session's shared ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentgrid.operators.filters import NO_FILTER, DashboardFilter
from incidentgrid.operators.staging import CLEAN_OFFENSE_COLUMNS, clean_boundaries
from incidentgrid.operators import nearest_zone, staging, temporal
from incidentgrid.operators.marts import ZCTA_KEYS
from incidentgrid.plans import dashboard, forecast, hot_spots, level_shifts, measures, near_repeat, quality
from incidentgrid.plans import reporting_delay as delays
from incidentgrid.plans.pipeline import (
    DEFAULT_LOAD_TIME,
    LandedPipeline,
    RevisedBoundaries,
    SourceFilePipeline,
)
from incidentgrid.plans.refresh import (
    FIRST_VINTAGE,
    NEIGHBORHOOD_MART,
    OFFENSES_RAW,
    ZCTA_GEOMETRY,
    ZCTA_MART,
    LoadRejected,
    Refresh,
    full_load_rows,
    load_vintages,
    missing_vintages as missing_vintage_years,
    label_year_layout,
    require_keys,
    vintage_layout,
)
from incidentgrid.plans.storage import TableStore
from incidentgrid.session import new_run_folder
from incidentgrid.sources import payloads as payload_checks
from incidentgrid.sources.acs import acs_vintages_with_data
from incidentgrid.operators.staging import CLEAN_OFFENSES_CTE
from incidentgrid.plans import reference_sql as rsql
from incidentgrid.sources.offenses import OFFENSE_COLUMNS, RAW_COLUMNS
from incidentgrid.sources.region import REGION_ZCTAS_CTE

SECOND_LOAD_TIME = dt.datetime(2027, 1, 10, 1, 0, 0, tzinfo=dt.timezone.utc)


def _pipe(spark: SparkSession, folder: str, loaded_at: dt.datetime = DEFAULT_LOAD_TIME) -> LandedPipeline:
    return LandedPipeline(spark, folder, loaded_at)


def _store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, new_run_folder(spark, purpose))


# ---- dimensions ---------------------------------------------------------------

def region_zctas(spark, folder):
    """ZCTA codes of the two-state region."""
    return _pipe(spark, folder).region


def boundary_load(spark, folder, force: bool = False):
    """Boundaries of the region, validated and key-checked, written with the
    interior points."""
    refresh = Refresh(_store(spark, "geography"), _pipe(spark, folder))
    refresh.load_geography(force)
    return refresh.store.read("zcta_geometry")


def interior_point_load(spark, folder, force: bool = False):
    """Interior points of the region, written together with the boundaries."""
    refresh = Refresh(_store(spark, "geography"), _pipe(spark, folder))
    refresh.load_geography(force)
    return refresh.store.read("zcta_reference")


def acs_load(spark, folder, vintages=None, loaded_at: dt.datetime = DEFAULT_LOAD_TIME):
    """Census rows of the region per vintage (default: every vintage with data)."""
    pipe = _pipe(spark, folder, loaded_at)
    if vintages is None:
        # One row per vintage.
        vintages = sorted(r.acs_year for r in
                          acs_vintages_with_data(pipe.table("acs_rows")).collect())
    rows = load_vintages(pipe, vintages, loaded_at)
    require_keys(rows, "acs_zcta", ["zcta", "acs_year"])
    store = _store(spark, "census")
    return store.write(rows, "acs_zcta", vintage_layout())


def clean_acs(spark, folder):
    return _pipe(spark, folder).clean_acs


def missing_vintages(spark, folder, first: int = FIRST_VINTAGE, latest: int = 2026):
    """Wanted census vintages not yet stored (stored = vintages with data rows)."""
    pipe = _pipe(spark, folder)
    return missing_vintage_years(spark, pipe.acs(), first, latest)


def acs_vintage_sync(spark, folder, stored_vintages=("2022",), latest: int = 2024,
                     force: bool = False, loaded_at: dt.datetime = DEFAULT_LOAD_TIME,
                     sync_at: dt.datetime = SECOND_LOAD_TIME):
    """Bring a stored census table up to date, loading each missing vintage."""
    store = _store(spark, "census-sync")
    pipe = _pipe(spark, folder)
    if stored_vintages:
        store.write(load_vintages(pipe, stored_vintages, loaded_at), "acs_zcta", vintage_layout())
    return Refresh(store, pipe).sync_census(latest, force, sync_at)


def weather_load(spark, folder, loaded_at: dt.datetime = DEFAULT_LOAD_TIME):
    """Daily weather from the newest valid payload, replacing the table."""
    pipe = _pipe(spark, folder, loaded_at)
    if pipe.weather_daily.isEmpty():
        raise LoadRejected("no valid weather payload")
    return Refresh(_store(spark, "weather"), pipe).replace_weather()


def payload_rejections(spark, folder):
    """Every landed payload that fails validation, with its reason."""
    pipe = _pipe(spark, folder)
    return payload_checks.payload_rejections(pipe.table("acs_rows"), pipe.table("weather_payloads"),
                                             pipe.table("zcta_features"), pipe.table("zcta_gazetteer"))


def key_violations(spark, folder):
    """Key and NOT NULL problems of the four loaded dimensions."""
    pipe = _pipe(spark, folder)
    return quality.dimension_key_violations(pipe.boundaries, pipe.interior_points, pipe.acs(),
                                            pipe.weather_daily)


def monthly_weather(spark, folder):
    return _pipe(spark, folder).monthly_weather


# ---- raw offense table -------------------------------------------------------

def offense_full_load(spark, folder, years=None, loaded_at: dt.datetime = DEFAULT_LOAD_TIME):
    """Replace the raw offense table with the current rows of the requested files."""
    pipe = _pipe(spark, folder, loaded_at)
    return Refresh(_store(spark, "offenses"), pipe).load_offenses(years, loaded_at)


def offense_year_reload(spark, folder, years=(2026,), loaded_at: dt.datetime = DEFAULT_LOAD_TIME):
    """Reload chosen years into the raw table holding every landed row."""
    pipe = _pipe(spark, folder, loaded_at)
    refresh = Refresh(_store(spark, "offenses"), pipe)
    refresh.store.write(pipe.raw_offenses.select(*RAW_COLUMNS), OFFENSES_RAW, label_year_layout())
    return refresh.reload_years(years, loaded_at)


def reload_leftovers(spark, folder):
    return quality.reload_leftovers(_pipe(spark, folder).raw_offenses)


def parse_failures(spark, folder):
    return quality.parse_failures(_pipe(spark, folder).raw_offenses)


def parse_failures_by_file(spark, folder):
    return quality.parse_failures_by_file(_pipe(spark, folder).raw_offenses)


def freshness(spark, folder):
    return dashboard.freshness(_pipe(spark, folder).raw_offenses)


# ---- staging, enrichment, marts ----------------------------------------------

def clean_offenses(spark, folder):
    return _pipe(spark, folder).clean_offenses.select(*CLEAN_OFFENSE_COLUMNS)


def offense_zcta_assignment(spark, folder):
    return _pipe(spark, folder).assigned


def offense_daily_weather(spark, folder):
    pipe = _pipe(spark, folder)
    return temporal.daily_weather_join(pipe.assigned, pipe.weather_daily)


def nearest_vintage(spark, folder):
    """Nearest census vintage per (ZCTA, event year) that has offenses."""
    pipe = _pipe(spark, folder)
    a = pipe.assigned
    year = F.year(F.coalesce("occur_date", "report_date"))
    pairs = (a.where(F.col("zcta").isNotNull()).select("zcta", year.alias("year"))
             .where(F.col("year").isNotNull()).distinct())
    return temporal.nearest_vintage(pairs, pipe.clean_acs)


def neighborhood_monthly_mart(spark, folder):
    return _pipe(spark, folder).neighborhood_mart


def zcta_monthly_mart(spark, folder):
    return _pipe(spark, folder).zcta_mart


def hourly_rollup(spark, folder):
    return _pipe(spark, folder).hourly_rollup


def mart_build(spark, folder):
    """Rebuild both marts from the raw tables and publish them."""
    pipe = _pipe(spark, folder)
    refresh = Refresh(_store(spark, "marts"), pipe)
    return refresh.build_marts(pipe.raw_offenses, pipe.boundaries, pipe.acs(), pipe.weather_daily)


def reference_ingest(spark, folder, force: bool = False):
    """Validate payloads, then load region geography, census and weather."""
    return Refresh(_store(spark, "reference"), _pipe(spark, folder)).reference_ingest(force=force)


def refresh_run(spark, folder):
    """Offense load, reference ingest and mart rebuild into one store."""
    return Refresh(_store(spark, "refresh"), _pipe(spark, folder)).run_all()


def incremental_refresh(spark, folder, storage: str | None = None, first_years=range(2022, 2026),
                        reloaded_years=(2025, 2026), loaded_at: dt.datetime = DEFAULT_LOAD_TIME,
                        reloaded_at: dt.datetime = SECOND_LOAD_TIME):
    """Fill ``storage`` from the first years, reload the latest ones into it, and
    answer the dashboard's totals from the marts published there.

    A storage that already holds the raw table skips the first load.
    """
    store = TableStore(spark, storage) if storage else _store(spark, "everyday")
    if not store.has(OFFENSES_RAW):
        Refresh(store, _pipe(spark, folder, loaded_at)).run_all(years=first_years)
    Refresh(store, _pipe(spark, folder, reloaded_at)).run_reload(reloaded_years)
    return dashboard.chart_totals(store.read(NEIGHBORHOOD_MART), store.read(ZCTA_MART),
                                  clean_boundaries(store.read(ZCTA_GEOMETRY)))


def mart_delta_refresh(spark, folder, storage: str | None = None, first_years=range(2022, 2026),
                       reloaded_years=(2025, 2026), loaded_at: dt.datetime = DEFAULT_LOAD_TIME,
                       reloaded_at: dt.datetime = SECOND_LOAD_TIME):
    """As ``incremental_refresh``, but the reload changes the published marts by the deleted
    and added rows alone. Returns the totals of the ZCTA mart that it changed."""
    store = TableStore(spark, storage) if storage else _store(spark, "everyday")
    if not store.has(OFFENSES_RAW):
        Refresh(store, _pipe(spark, folder, loaded_at)).run_all(years=first_years)
    before = store.read(ZCTA_MART)
    refresh = Refresh(store, _pipe(spark, folder, reloaded_at))
    refresh.reference_ingest()
    refresh.reload_years_into_marts(reloaded_years)
    return measures.changed_totals(before, store.read(ZCTA_MART), ZCTA_KEYS)


def boundary_revision(spark, folder, revised_features, storage: str | None = None):
    """Replace the stored boundaries by ``revised_features`` (as landed), republish the ZCTA
    mart, and count the offenses by their ZCTA before and after.

    A storage that is still empty is first filled from ``folder``.
    """
    store = TableStore(spark, storage) if storage else _store(spark, "revision")
    refresh = Refresh(store, _pipe(spark, folder))
    if not store.has(OFFENSES_RAW):
        refresh.run_all()
    clean = staging.clean_offenses(store.read(OFFENSES_RAW))
    old = refresh.zone_index
    Refresh(store, RevisedBoundaries(spark, folder, revised_features)).load_geography(force=True)
    refresh.build_marts_from_store()
    return measures.moved_offenses(clean, old, refresh.zone_index)


def refresh_from_files(spark, folder, storage: str | None = None, loaded_at: dt.datetime = DEFAULT_LOAD_TIME):
    """Load source files as delivered (see ``SourceFilePipeline``) into ``storage``, build
    the marts there and answer the map layer from them."""
    store = TableStore(spark, storage) if storage else _store(spark, "source-files")
    Refresh(store, SourceFilePipeline(spark, folder, loaded_at)).run_all()
    return dashboard.choropleth(store.read(ZCTA_MART), clean_boundaries(store.read(ZCTA_GEOMETRY)))


def zcta_coverage_check(spark, folder):
    """Gaps of the reference geography, one row per region ZCTA."""
    pipe = _pipe(spark, folder)
    return quality.zcta_coverage(pipe.region, pipe.boundaries, pipe.interior_points, pipe.acs())


def daily_weather_effect(spark, folder):
    """How daily offense totals change with temperature and precipitation."""
    pipe = _pipe(spark, folder)
    return measures.daily_weather_effect(pipe.clean_offenses, pipe.weather_daily)


def near_repeat_offenses(spark, folder):
    """How often offenses follow each other close by and soon after, per category."""
    return near_repeat.near_repeats(_pipe(spark, folder).assigned)


def rate_hot_spots(spark, folder):
    pipe = _pipe(spark, folder)
    areas = dashboard.choropleth(pipe.filtered_zcta_mart(NO_FILTER), pipe.clean_boundaries)
    return hot_spots.rate_hot_spots(areas.select("zcta", "total", "population"), pipe.clean_boundaries)


def neighborhood_level_shifts(spark, folder, first_month: dt.date = level_shifts.FIRST_MONTH,
                              years: int = level_shifts.YEARS):
    return level_shifts.neighborhood_level_shifts(_pipe(spark, folder).neighborhood_mart, first_month, years)


def reporting_delay(spark, folder, first_month: dt.date = delays.FIRST_MONTH,
                    last_month: dt.date = delays.LAST_MONTH):
    return delays.reporting_delay(_pipe(spark, folder).clean_offenses, first_month, last_month)


def uncovered_offenses(spark, folder, limit_m: float = nearest_zone.LIMIT_M):
    pipe = _pipe(spark, folder)
    return nearest_zone.uncovered_offenses(pipe.clean_offenses, pipe.clean_boundaries, limit_m)


def neighborhood_forecast(spark, folder, first_month: dt.date = forecast.FIRST_FORECAST_MONTH):
    """Monthly totals per neighborhood a year ahead, beside what happened."""
    mart = _pipe(spark, folder).neighborhood_mart_materialised
    return forecast.neighborhood_forecast(mart, first_month)


# ---- neighborhood-mart views --------------------------------------------------

def neighborhood_values(spark, folder):
    return dashboard.neighborhood_values(_pipe(spark, folder).neighborhood_mart)


def category_values(spark, folder):
    return dashboard.category_values(_pipe(spark, folder).neighborhood_mart)


def month_range(spark, folder):
    return dashboard.month_range(_pipe(spark, folder).neighborhood_mart)


def monthly_trend(spark, folder, f: DashboardFilter = NO_FILTER):
    return dashboard.monthly_trend(_pipe(spark, folder).neighborhood_mart, f)


def by_category(spark, folder, f: DashboardFilter = NO_FILTER):
    return dashboard.by_category(_pipe(spark, folder).neighborhood_mart, f)


def category_by_year(spark, folder, f: DashboardFilter = NO_FILTER):
    return dashboard.category_by_year(_pipe(spark, folder).neighborhood_mart, f)


def top_neighborhoods(spark, folder, f: DashboardFilter = NO_FILTER):
    return dashboard.top_neighborhoods(_pipe(spark, folder).neighborhood_mart, f)


def mart_summary(spark, folder):
    return dashboard.mart_summary(_pipe(spark, folder).neighborhood_mart)


def period_change(spark, folder):
    return measures.period_change(
        dashboard.monthly_trend(_pipe(spark, folder).neighborhood_mart_materialised))


# ---- hourly views ---------------------------------------------------------------

def by_hour(spark, folder, f: DashboardFilter = NO_FILTER):
    return dashboard.by_hour(_pipe(spark, folder).hourly_rollup, f)


def hour_category_profile(spark, folder, f: DashboardFilter = NO_FILTER):
    return dashboard.hour_category_profile(_pipe(spark, folder).hourly_rollup, f)


# ---- ZCTA-mart views --------------------------------------------------------------

def primary_neighborhood(spark, folder, f: DashboardFilter = NO_FILTER):
    return dashboard.zcta_primary_neighborhood(_pipe(spark, folder).filtered_zcta_mart(f), f)


def monthly_series(spark, folder, f: DashboardFilter = NO_FILTER):
    return dashboard.monthly_series_view(_pipe(spark, folder).filtered_zcta_mart(f), f)


def weather_series(spark, folder, f: DashboardFilter = NO_FILTER):
    return dashboard.weather_series(_pipe(spark, folder).filtered_zcta_mart(f), f)


def weather_series_actual(spark, folder, f: DashboardFilter = NO_FILTER):
    return dashboard.weather_series(_pipe(spark, folder).filtered_zcta_mart(f), f, precip=dashboard.ACTUAL)


def seasonality(spark, folder, f: DashboardFilter = NO_FILTER):
    return dashboard.seasonality(_pipe(spark, folder).filtered_zcta_mart(f), f)


def weather_scatter(spark, folder, f: DashboardFilter = NO_FILTER):
    return dashboard.weather_scatter(_pipe(spark, folder).filtered_zcta_mart(f), f)


def weather_correlation(spark, folder, f: DashboardFilter = NO_FILTER):
    return dashboard.weather_correlation(_pipe(spark, folder).filtered_zcta_mart(f), f)


def precip_scatter(spark, folder, f: DashboardFilter = NO_FILTER):
    return dashboard.precip_scatter(_pipe(spark, folder).filtered_zcta_mart(f), f)


def precip_buckets(spark, folder, f: DashboardFilter = NO_FILTER):
    return dashboard.precip_buckets(_pipe(spark, folder).filtered_zcta_mart(f), f)


def precip_buckets_actual(spark, folder, f: DashboardFilter = NO_FILTER):
    return dashboard.precip_buckets(_pipe(spark, folder).filtered_zcta_mart(f), f, precip=dashboard.ACTUAL)


def precip_correlation(spark, folder, f: DashboardFilter = NO_FILTER):
    return dashboard.precip_correlation(_pipe(spark, folder).filtered_zcta_mart(f), f)


def precip_by_category(spark, folder, f: DashboardFilter = NO_FILTER):
    return dashboard.precip_by_category(_pipe(spark, folder).filtered_zcta_mart(f), f)


def demographics(spark, folder, f: DashboardFilter = NO_FILTER):
    return dashboard.demographics(_pipe(spark, folder).filtered_zcta_mart(f), f)


def seasonal_heatmap(spark, folder, f: DashboardFilter = NO_FILTER):
    return dashboard.seasonal_heatmap(_pipe(spark, folder).filtered_zcta_mart(f), f)


def choropleth(spark, folder, f: DashboardFilter = NO_FILTER):
    pipe = _pipe(spark, folder)
    return dashboard.choropleth(pipe.filtered_zcta_mart(f), pipe.clean_boundaries, f)


def choropleth_geojson(spark, folder, f: DashboardFilter = NO_FILTER):
    return measures.feature_collection(choropleth(spark, folder, f))


def poverty_vs_rate(spark, folder, f: DashboardFilter = NO_FILTER):
    return measures.poverty_vs_rate(demographics(spark, folder, f))


def quantile_classes(spark, folder, f: DashboardFilter = NO_FILTER):
    return measures.quantile_classes(choropleth(spark, folder, f))


def approx_rate_quantiles(spark, folder, f: DashboardFilter = NO_FILTER):
    return measures.approx_rate_quantiles(choropleth(spark, folder, f))


def zcta_rate_by_year(spark, folder, f: DashboardFilter = NO_FILTER):
    return dashboard.zcta_rate_by_year(_pipe(spark, folder).filtered_zcta_mart(f), f)


def neighborhood_zcta_crosswalk(spark, folder):
    return measures.neighborhood_zcta_crosswalk(_pipe(spark, folder).assigned)




# ---- reference SQL (DuckDB) over the landed tables ---------------------------------

_T = "timestamptz '2027-01-10 00:00:00+00'"
_T2 = "timestamptz '2027-01-10 01:00:00+00'"
_TEXT = ", ".join(OFFENSE_COLUMNS)

REGION_ZCTAS_SQL = rsql.with_ctes(REGION_ZCTAS_CTE) + "select zcta from region"
BOUNDARY_LOAD_SQL = rsql.DIMENSION_CHAIN + "select zcta, geom, _loaded_at from boundaries"
INTERIOR_POINT_LOAD_SQL = rsql.DIMENSION_CHAIN + "select * from interior_points"
ACS_LOAD_SQL = rsql.DIMENSION_CHAIN + "select * from acs_load"
CLEAN_ACS_SQL = rsql.DIMENSION_CHAIN + "select * from clean_acs"
WEATHER_LOAD_SQL = rsql.DIMENSION_CHAIN + "select * from weather_load"
MONTHLY_WEATHER_SQL = rsql.DIMENSION_CHAIN + """select cast(date_trunc('month', obs_date) as date)
       as month_start, avg(temp_max_c) as avg_temp_max_c, sum(precip_mm) as total_precip_mm
from weather_load group by 1"""

MISSING_VINTAGES_SQL = rsql.DIMENSION_CHAIN + """select lpad(cast(y as varchar), 4, '0') as acs_year
from range(2022, 2027) t(y)
where lpad(cast(y as varchar), 4, '0') not in (select distinct acs_year from acs_load)"""

ACS_VINTAGE_SYNC_SQL = rsql.DIMENSION_CHAIN + f"""select zcta, acs_year, population, poverty_universe,
       poverty_count, median_household_income,
       case when acs_year = '2022' then {_T} else {_T2} end as _loaded_at
from acs_load where acs_year in ('2022', '2023', '2024')"""

PAYLOAD_REJECTIONS_SQL = """select 'acs' as kind, acs_year as payload, 'too_few_rows' as reason
from acs_rows group by acs_year having count(distinct row_num) < 2
union all
select 'acs', acs_year, 'html' from acs_rows
group by acs_year having starts_with(ltrim(arg_min(cells[1], row_num)), '<')
union all
select 'weather', strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%fZ'), 'no_daily'
from weather_payloads where daily is null
union all
select 'boundaries', 'zcta_features', 'no_features' from zcta_features
having count(*) filter (where geometry_type is not null and coordinates is not null) = 0
union all
select 'gazetteer', 'zcta_gazetteer', 'no_text' from zcta_gazetteer
having count(*) filter (where line <> '') = 0
union all
select 'gazetteer', 'zcta_gazetteer', 'html' from zcta_gazetteer
having count(*) filter (where starts_with(ltrim(line), '<')) > 0"""

_CURRENT = """(select * from offenses o where o._loaded_at =
   (select max(i._loaded_at) from offenses i where i.source_file = o.source_file))"""

OFFENSE_FULL_LOAD_SQL = f"select {_TEXT}, {_T} as _loaded_at from {_CURRENT} c"

OFFENSE_YEAR_RELOAD_SQL = f"""select {_TEXT}, _loaded_at from offenses
where not coalesce(ends_with(report_month_year, '2026'), false)
union all
select {_TEXT}, {_T} as _loaded_at from {_CURRENT} c
where regexp_extract(source_file, '([0-9]{{4}})', 1) = '2026'"""

CLEAN_OFFENSES_SQL = rsql.with_ctes(CLEAN_OFFENSES_CTE) + "select * from clean_offenses"
NEIGHBORHOOD_MONTHLY_MART_SQL = rsql.NEIGHBORHOOD_CHAIN + "select * from neighborhood_mart"
HOURLY_ROLLUP_SQL = rsql.HOURLY_CHAIN + "select * from hourly_rollup"
OFFENSE_ZCTA_ASSIGNMENT_SQL = rsql.ASSIGNMENT_CHAIN + "select * from assigned"
ZCTA_MONTHLY_MART_SQL = rsql.ZCTA_CHAIN + "select * from zcta_mart"

OFFENSE_DAILY_WEATHER_SQL = rsql.ASSIGNMENT_CHAIN + """select a.*, w.temp_max_c as daily_high_temp_c,
       w.precip_mm as daily_precip_mm
from assigned a left join weather_load w on w.obs_date = coalesce(a.occur_date, a.report_date)"""

NEAREST_VINTAGE_SQL = rsql.ASSIGNMENT_CHAIN + """, pairs as (
  select distinct zcta, cast(year(coalesce(occur_date, report_date)) as integer) as year
  from assigned where zcta is not null and coalesce(occur_date, report_date) is not null)
select p.zcta, p.year,
       arg_min(a.acs_year, abs(cast(a.acs_year as integer) - p.year) * 100000
                           + cast(a.acs_year as integer)) as acs_year
from pairs p left join clean_acs a on a.zcta = p.zcta group by p.zcta, p.year"""

MART_BUILD_SQL = rsql.ZCTA_CHAIN + """, nm as (
  select report_month_year, neighborhood, offense_category, offense_type,
         sum(coalesce(offense_count, 0)) as offense_count
  from clean_offenses where report_month_year is not null group by 1, 2, 3, 4)
select 'neighborhood_mart' as mart, count(*) as rows,
       cast(coalesce(sum(offense_count), 0) as bigint) as offense_total from nm
union all
select 'zcta_mart', count(*), cast(coalesce(sum(offense_count), 0) as bigint) from zcta_mart"""

REFERENCE_INGEST_SQL = rsql.DIMENSION_CHAIN + """select 'zcta_geometry' as table_name, count(*) as rows
from boundaries
union all select 'zcta_reference', count(*) from interior_points
union all select 'acs_zcta', count(*) from acs_load
union all select 'weather_daily', count(*) from weather_load"""

# The refresh builds its marts from the freshly loaded raw table: current rows only.
REFRESH_RUN_SQL = rsql.ZCTA_CHAIN.replace("  from offenses\n)", f"  from {_CURRENT} cur\n)", 1) + f""", raw_rows as (select * from {_CURRENT} c),
nm as (select distinct report_month_year, neighborhood, offense_category, offense_type
       from clean_offenses where report_month_year is not null)
select 'offenses_raw' as table_name, count(*) as rows from raw_rows
union all select 'zcta_geometry', count(*) from boundaries
union all select 'zcta_reference', count(*) from interior_points
union all select 'acs_zcta', count(*) from acs_load
union all select 'weather_daily', count(*) from weather_load
union all select 'neighborhood_mart', count(*) from nm
union all select 'zcta_mart', count(*) from zcta_mart"""
