"""Index of the reference SQL statements (DuckDB dialect), by query name.

The statements live beside the code of each query; each reads the landed
tables registered as views under their own names.
"""

from __future__ import annotations

from incidentgrid.plans import dashboard as d
from incidentgrid.plans import jobs as j
from incidentgrid.plans import quality as q
from incidentgrid.plans import reporting_delay as r
from incidentgrid.plans import stream_jobs as s


def queries() -> dict[str, str]:
    return {
        "region_zctas": j.REGION_ZCTAS_SQL,
        "boundary_load": j.BOUNDARY_LOAD_SQL,
        "interior_point_load": j.INTERIOR_POINT_LOAD_SQL,
        "acs_load": j.ACS_LOAD_SQL,
        "clean_acs": j.CLEAN_ACS_SQL,
        "missing_vintages": j.MISSING_VINTAGES_SQL,
        "acs_vintage_sync": j.ACS_VINTAGE_SYNC_SQL,
        "weather_load": j.WEATHER_LOAD_SQL,
        "monthly_weather": j.MONTHLY_WEATHER_SQL,
        "payload_rejections": j.PAYLOAD_REJECTIONS_SQL,
        "key_violations": q.KEY_VIOLATIONS_SQL,
        "reference_ingest": j.REFERENCE_INGEST_SQL,
        "offense_full_load": j.OFFENSE_FULL_LOAD_SQL,
        "offense_year_reload": j.OFFENSE_YEAR_RELOAD_SQL,
        "reload_leftovers": q.RELOAD_LEFTOVERS_SQL,
        "parse_failures": q.PARSE_FAILURES_SQL,
        "parse_failures_by_file": q.PARSE_FAILURES_BY_FILE_SQL,
        "freshness": d.FRESHNESS_SQL,
        "clean_offenses": j.CLEAN_OFFENSES_SQL,
        "offense_zcta_assignment": j.OFFENSE_ZCTA_ASSIGNMENT_SQL,
        "offense_daily_weather": j.OFFENSE_DAILY_WEATHER_SQL,
        "nearest_vintage": j.NEAREST_VINTAGE_SQL,
        "neighborhood_monthly_mart": j.NEIGHBORHOOD_MONTHLY_MART_SQL,
        "zcta_monthly_mart": j.ZCTA_MONTHLY_MART_SQL,
        "hourly_rollup": j.HOURLY_ROLLUP_SQL,
        "mart_build": j.MART_BUILD_SQL,
        "refresh_run": j.REFRESH_RUN_SQL,
        "neighborhood_values": d.NEIGHBORHOOD_VALUES_SQL,
        "category_values": d.CATEGORY_VALUES_SQL,
        "month_range": d.MONTH_RANGE_SQL,
        "monthly_trend": d.MONTHLY_TREND_SQL,
        "monthly_trend_filtered": d.MONTHLY_TREND_THEFT_2023_2024_SQL,
        "by_category": d.BY_CATEGORY_SQL,
        "category_by_year": d.CATEGORY_BY_YEAR_SQL,
        "top_neighborhoods": d.TOP_NEIGHBORHOODS_SQL,
        "top_neighborhoods_filtered": d.TOP_NEIGHBORHOODS_ASSAULT_2025_SQL,
        "mart_summary": d.MART_SUMMARY_SQL,
        "period_change": d.PERIOD_CHANGE_SQL,
        "by_hour": d.BY_HOUR_SQL,
        "by_hour_filtered": d.BY_HOUR_DOWNTOWN_SQL,
        "hour_category_profile": d.HOUR_CATEGORY_PROFILE_SQL,
        "primary_neighborhood": d.PRIMARY_NEIGHBORHOOD_SQL,
        "monthly_series": d.MONTHLY_SERIES_SQL,
        "weather_series": d.WEATHER_SERIES_SQL,
        "weather_series_actual": d.WEATHER_SERIES_ACTUAL_SQL,
        "seasonality": d.SEASONALITY_SQL,
        "weather_scatter": d.WEATHER_SCATTER_SQL,
        "weather_correlation": d.WEATHER_CORRELATION_SQL,
        "weather_correlation_filtered": d.WEATHER_CORRELATION_SINCE_2023_SQL,
        "precip_scatter": d.PRECIP_SCATTER_SQL,
        "precip_buckets": d.PRECIP_BUCKETS_SQL,
        "precip_buckets_actual": d.PRECIP_BUCKETS_ACTUAL_SQL,
        "precip_correlation": d.PRECIP_CORRELATION_SQL,
        "precip_by_category": d.PRECIP_BY_CATEGORY_SQL,
        "reporting_delay": r.REPORTING_DELAY_SQL,
        "demographics": d.DEMOGRAPHICS_SQL,
        "demographics_filtered": d.DEMOGRAPHICS_DOWNTOWN_SQL,
        "seasonal_heatmap": d.SEASONAL_HEATMAP_SQL,
        "choropleth": d.CHOROPLETH_SQL,
        "choropleth_filtered": d.CHOROPLETH_DOWNTOWN_SQL,
        "zcta_rate_by_year": d.ZCTA_RATE_BY_YEAR_SQL,
        "offense_stream_ingest": s.OFFENSE_STREAM_INGEST_SQL,
        "streaming_neighborhood_mart": s.STREAMING_NEIGHBORHOOD_MART_SQL,
        "streaming_zcta_assignment": s.STREAMING_ZCTA_ASSIGNMENT_SQL,
    }
