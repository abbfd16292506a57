"""Readers for landed files and the loaders that turn them into dimension tables."""

from incidentgrid.sources.landed import read_table
from incidentgrid.sources.offenses import (
    OFFENSE_COLUMNS,
    OFFENSE_CSV_SCHEMA,
    current_rows,
    file_year,
    scan_offense_csv,
)
from incidentgrid.sources.region import region_zctas
from incidentgrid.sources.gazetteer import interior_points
from incidentgrid.sources.acs import acs_vintages_with_data, flatten_acs
from incidentgrid.sources.boundaries import boundary_polygons
from incidentgrid.sources.weather import daily_weather
from incidentgrid.sources.payloads import payload_rejections

__all__ = [
    "read_table", "OFFENSE_COLUMNS", "OFFENSE_CSV_SCHEMA", "current_rows", "file_year",
    "scan_offense_csv", "region_zctas", "interior_points", "acs_vintages_with_data",
    "flatten_acs", "boundary_polygons", "daily_weather", "payload_rejections",
]
