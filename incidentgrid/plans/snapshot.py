"""Every dashboard route for one filter set, answered from marts built once.

The marts are written to a store first (cutting the lineage of the spatial join
and the census lookups), then each route is planned against the stored marts.
The result has one row per result row of each route: (route, seq, payload),
``payload`` being the row as JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from incidentgrid.functions.numeric import precip_band_order
from incidentgrid.operators.filters import NO_FILTER, DashboardFilter
from incidentgrid.plans import dashboard, measures
from incidentgrid.plans.pipeline import LandedPipeline
from incidentgrid.plans.refresh import NEIGHBORHOOD_MART, ZCTA_MART, Refresh
from incidentgrid.plans.storage import TableStore
from incidentgrid.session import new_run_folder

HOURLY_ROLLUP = "hourly_rollup"
GEOMETRY = "zcta_geometry"


def _as_payload(route: str, df: DataFrame, order: list | None = None) -> DataFrame:
    payload = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    if order:
        # Small result sets (a route's rows); the window only numbers them.
        ranked = df.select(F.row_number().over(Window.orderBy(*order)).alias("seq"),
                           F.lit(route).alias("route"), payload.alias("payload"))
        return ranked.select("route", F.col("seq").cast("long"), "payload")
    return df.select(F.lit(route).alias("route"), F.lit(0).cast("long").alias("seq"),
                     payload.alias("payload"))


def answer_routes(nmart: DataFrame, zmart: DataFrame, hourly: DataFrame, boundaries: DataFrame,
                  raw: DataFrame, f: DashboardFilter = NO_FILTER) -> DataFrame:
    """All routes for filter ``f`` as one DataFrame of JSON rows."""
    geo = dashboard.choropleth(zmart, boundaries, f)
    parts = [
        ("filters.neighborhoods", dashboard.neighborhood_values(nmart), ["neighborhood"]),
        ("filters.categories", dashboard.category_values(nmart), ["offense_category"]),
        ("filters.month_range", dashboard.month_range(nmart), None),
        ("trend", dashboard.monthly_trend(nmart, f), ["month", "month_label"]),
        ("by_category", dashboard.by_category(nmart, f), [F.desc("total"), "category"]),
        ("category_by_year", dashboard.category_by_year(nmart, f),
         ["year", F.desc("total"), "category"]),
        ("by_neighborhood", dashboard.top_neighborhoods(nmart, f),
         [F.desc("total"), "neighborhood"]),
        ("weather_crime", dashboard.weather_series(zmart, f), ["month"]),
        ("demographics", dashboard.demographics(zmart, f), [F.desc("total_offenses"), "zcta"]),
        ("heatmap", dashboard.seasonal_heatmap(zmart, f), ["month_num", "category"]),
        ("seasonality", dashboard.seasonality(zmart, f), ["month_num"]),
        ("correlation.points", dashboard.weather_scatter(zmart, f), ["month"]),
        ("correlation.r", dashboard.weather_correlation(zmart, f), None),
        ("geo", measures.feature_collection(geo), None),
        ("precip.points", dashboard.precip_scatter(zmart, f), ["month"]),
        ("precip.buckets", dashboard.precip_buckets(zmart, f), [precip_band_order("bucket")]),
        ("precip.r", dashboard.precip_correlation(zmart, f), None),
        ("precip_by_category", dashboard.precip_by_category(zmart, f),
         [F.desc_nulls_last("r_precip"), "category"]),
        ("by_hour", dashboard.by_hour(hourly, f), ["hour"]),
        ("meta", dashboard.freshness(raw), None),
        ("summary", dashboard.mart_summary(nmart), None),
    ]
    out = None
    for route, df, order in parts:
        part = _as_payload(route, df, order)
        out = part if out is None else out.unionByName(part)
    return out


def dashboard_snapshot(spark: SparkSession, folder: str, f: DashboardFilter = NO_FILTER,
                       store: TableStore | None = None) -> DataFrame:
    """Build and publish the marts once, then answer every route for ``f``."""
    pipe = LandedPipeline(spark, folder)
    store = store or TableStore(spark, new_run_folder(spark, "snapshot"))
    refresh = Refresh(store, pipe)
    refresh.build_marts(pipe.raw_offenses, pipe.boundaries, pipe.acs(), pipe.weather_daily)
    store.write(pipe.hourly_rollup, HOURLY_ROLLUP)
    store.write(pipe.clean_boundaries, GEOMETRY)
    return answer_routes(store.read(NEIGHBORHOOD_MART), store.read(ZCTA_MART),
                         store.read(HOURLY_ROLLUP), store.read(GEOMETRY), pipe.raw_offenses, f)
