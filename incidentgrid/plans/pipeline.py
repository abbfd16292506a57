"""The whole chain from landed tables to marts, as lazy DataFrames.

Nothing runs until a result is written or collected, so any single answer is
planned by Catalyst end to end: only the columns it needs are read and its
filters reach the Parquet scans.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentgrid.functions.calendar import event_month
from incidentgrid.operators import marts, spatial, staging, temporal
from incidentgrid.operators.filters import DashboardFilter, filter_event_month
from incidentgrid.sources import acs as acs_source
from incidentgrid.sources import files
from incidentgrid.sources import boundaries as boundary_source
from incidentgrid.sources import gazetteer as gazetteer_source
from incidentgrid.sources import region as region_source
from incidentgrid.sources import weather as weather_source
from incidentgrid.session import reliable_checkpoint
from incidentgrid.sources.landed import read_table
from incidentgrid.sources.offenses import current_rows, requested_files, scan_offense_csv

# Load time stamped on dimension rows when the caller gives none.
DEFAULT_LOAD_TIME = dt.datetime(2027, 1, 10, 0, 0, 0, tzinfo=dt.timezone.utc)


class LandedPipeline:
    """Every intermediate table of the refresh, built from one landed folder."""

    def __init__(self, spark: SparkSession, folder: str, loaded_at: dt.datetime = DEFAULT_LOAD_TIME,
                 states=region_source.DEFAULT_STATES,
                 cell_deg: float = spatial.DEFAULT_CELL_DEG,
                 band_deg: float = spatial.DEFAULT_BAND_DEG):
        self.spark = spark
        self.folder = folder
        self.loaded_at = loaded_at
        self.states = tuple(states)
        self.cell_deg = cell_deg
        self.band_deg = band_deg

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    # raw and staging
    @cached_property
    def raw_offenses(self) -> DataFrame:
        return self.table("offenses")

    def current_offenses(self, years=None) -> DataFrame:
        """The current rows of the files of ``years`` (all when None)."""
        return current_rows(requested_files(self.raw_offenses, years))

    @cached_property
    def clean_offenses(self) -> DataFrame:
        return staging.clean_offenses(self.raw_offenses)

    @cached_property
    def region(self) -> DataFrame:
        return region_source.region_zctas(self.table("zcta_county"), self.states)

    @cached_property
    def boundaries(self) -> DataFrame:
        return boundary_source.boundary_polygons(self.table("zcta_features"), self.region,
                                                 self.loaded_at)

    @cached_property
    def clean_boundaries(self) -> DataFrame:
        return staging.clean_boundaries(self.boundaries)

    @cached_property
    def interior_points(self) -> DataFrame:
        return gazetteer_source.interior_points(self.table("zcta_gazetteer"), self.region,
                                                self.loaded_at)

    def acs(self, vintages=None) -> DataFrame:
        return acs_source.flatten_acs(self.table("acs_rows"), self.region, self.loaded_at, vintages)

    @cached_property
    def clean_acs(self) -> DataFrame:
        return staging.clean_acs(self.acs())

    @cached_property
    def weather_daily(self) -> DataFrame:
        return weather_source.daily_weather(self.table("weather_payloads"), self.loaded_at)

    @cached_property
    def monthly_weather(self) -> DataFrame:
        return temporal.monthly_weather(staging.clean_weather(self.weather_daily))

    # enrichment and marts
    @cached_property
    def assigned(self) -> DataFrame:
        return spatial.point_in_polygon_join(self.clean_offenses, self.clean_boundaries,
                                             cell_deg=self.cell_deg, band_deg=self.band_deg)

    @cached_property
    def neighborhood_mart(self) -> DataFrame:
        return marts.neighborhood_mart(self.clean_offenses)

    @cached_property
    def hourly_rollup(self) -> DataFrame:
        return marts.hourly_rollup(self.clean_offenses)

    @cached_property
    def zcta_mart(self) -> DataFrame:
        return marts.zcta_mart(self.assigned, self.clean_acs, self.monthly_weather)

    def filtered_zcta_mart(self, f: DashboardFilter) -> DataFrame:
        """The rows of the ZCTA mart that pass ``f`` and the event-month floor.

        All filters read group keys of the mart, so they apply to the offenses
        before the spatial join and only matching offenses are placed.
        """
        month = event_month("occur_date", "report_date")
        wanted = filter_event_month(self.clean_offenses.withColumn("month_start", month), f)
        assigned = spatial.point_in_polygon_join(wanted.drop("month_start"), self.clean_boundaries,
                                                 cell_deg=self.cell_deg, band_deg=self.band_deg)
        return marts.zcta_mart(assigned, self.clean_acs, self.monthly_weather)

    @cached_property
    def neighborhood_mart_materialised(self) -> DataFrame:
        return reliable_checkpoint(self.neighborhood_mart)


class RevisedBoundaries(LandedPipeline):
    """The same chain with another edition of the boundary features."""

    def __init__(self, spark: SparkSession, folder: str, features: DataFrame, **settings):
        super().__init__(spark, folder, **settings)
        self._features = features

    def table(self, name: str) -> DataFrame:
        return self._features if name == "zcta_features" else super().table(name)


class SourceFilePipeline(LandedPipeline):
    """The same chain over source files as their publishers deliver them.

    ``folder`` holds one folder per kind: ``offenses`` (yearly CSV files), ``boundaries``
    (GeoJSON), ``gazetteer`` (ZIP archives), ``counties`` (text), ``census`` (JSON, in
    folders ``acs_year=YYYY``) and ``weather`` (JSON).
    """

    def current_offenses(self, years=None) -> DataFrame:
        """Every delivered file is current, so each is read once and its rows are moved only
        by the write that follows."""
        return requested_files(scan_offense_csv(self.spark, f"{self.folder.rstrip('/')}/offenses"), years)

    def table(self, name: str) -> DataFrame:
        spark, folder = self.spark, self.folder.rstrip("/")
        if name == "offenses":
            # A CSV with line breaks in fields is read in one task; spread its rows.
            rows = scan_offense_csv(spark, f"{folder}/offenses").hint("rebalance")
            return rows.withColumn("_loaded_at", F.lit(self.loaded_at).cast("timestamp"))
        if name == "zcta_county":
            return spark.read.text(f"{folder}/counties").withColumnRenamed("value", "line")
        readers = {"zcta_features": (files.read_boundary_geojson, "boundaries"),
                   "zcta_gazetteer": (files.read_gazetteer_zip, "gazetteer"),
                   "acs_rows": (files.read_acs_json, "census"),
                   "weather_payloads": (files.read_weather_json, "weather")}
        read, kind = readers[name]
        return read(spark, f"{folder}/{kind}")
