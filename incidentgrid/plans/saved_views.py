"""Saved dashboard views: the filter sets the dashboard offers as presets.

Each is the corresponding job with one fixed DashboardFilter.
"""

from __future__ import annotations

from incidentgrid.operators.filters import DashboardFilter
from incidentgrid.plans import jobs

# Busiest neighborhood of the city, used by the neighborhood presets.
DOWNTOWN = "Harbor Center"

THEFT_2023_2024 = DashboardFilter(start="2023-03", end="2024-08", category="Theft Offenses")
ASSAULT_SINCE_2025 = DashboardFilter(start="2025-01", category="Assault Offenses")
DOWNTOWN_SINCE_MID_2021 = DashboardFilter(start="2021-06", neighborhood=DOWNTOWN)
DOWNTOWN_ONLY = DashboardFilter(neighborhood=DOWNTOWN)
SINCE_2023 = DashboardFilter(start="2023-01")
SINCE_2024 = DashboardFilter(start="2024-01")
THEFT_MID_2021_TO_EARLY_2023 = DashboardFilter(start="2021-07", end="2023-02", category="Theft Offenses")


def monthly_trend_filtered(spark, folder):
    """Theft trend from March 2023 to August 2024."""
    return jobs.monthly_trend(spark, folder, THEFT_2023_2024)


def top_neighborhoods_filtered(spark, folder):
    """Top neighborhoods for assaults since January 2025."""
    return jobs.top_neighborhoods(spark, folder, ASSAULT_SINCE_2025)


def by_hour_filtered(spark, folder):
    """Downtown hourly profile from June 2021 (the hourly view has no 2022 floor)."""
    return jobs.by_hour(spark, folder, DOWNTOWN_SINCE_MID_2021)


def demographics_filtered(spark, folder):
    """Demographics table for downtown offenses only."""
    return jobs.demographics(spark, folder, DOWNTOWN_ONLY)


def choropleth_filtered(spark, folder):
    """Map layer for downtown offenses only."""
    return jobs.choropleth(spark, folder, DOWNTOWN_ONLY)


def choropleth_since_2024(spark, folder):
    """Map layer from January 2024 on, later than the floor of 2022."""
    return jobs.choropleth(spark, folder, SINCE_2024)


def hourly_rollup_filtered_by_category(spark, folder):
    """Hourly theft profile for occurrences from July 2021 to February 2023."""
    return jobs.by_hour(spark, folder, THEFT_MID_2021_TO_EARLY_2023)


def weather_correlation_filtered(spark, folder):
    """Weather correlations over months from January 2023."""
    return jobs.weather_correlation(spark, folder, SINCE_2023)
