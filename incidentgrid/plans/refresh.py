"""Loads and refreshes: raw offense tables, the four dimensions and the marts.

Every load validates its inputs and checks key rules *before* writing, and
publishes through a TableStore, so a failed step leaves earlier tables as they
were and never exposes a half-written one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentgrid.functions.calendar import event_month
from incidentgrid.operators import marts, spatial, staging, temporal
from incidentgrid.operators.zone_index import ZoneIndex, index_tables
from incidentgrid.plans.pipeline import LandedPipeline
from incidentgrid.plans.quality import key_violations
from incidentgrid.plans.storage import TableStore
from incidentgrid.session import reliable_checkpoint, saved
from incidentgrid.sources import payloads as payload_checks
from incidentgrid.sources.acs import acs_vintages_with_data
from incidentgrid.sources.offenses import RAW_COLUMNS, current_rows, requested_files, text_columns

FIRST_VINTAGE = 2022

OFFENSES_RAW = "offenses_raw"
ZCTA_GEOMETRY = "zcta_geometry"
ZCTA_REFERENCE = "zcta_reference"
ZCTA_CELLS, ZCTA_EDGES = "zcta_index_cells", "zcta_index_edges"
ACS_ZCTA = "acs_zcta"
WEATHER_DAILY = "weather_daily"
NEIGHBORHOOD_MART = "neighborhood_mart"
ZCTA_MART = "zcta_mart"
# The marts' group sums, with the number of offense rows behind each.
NEIGHBORHOOD_GROUPS, ZCTA_GROUPS = "neighborhood_groups", "zcta_groups"


class LoadRejected(RuntimeError):
    """A payload failed validation; nothing was written."""


class KeyRuleViolated(RuntimeError):
    """A table broke its key or NOT NULL rules; nothing was written."""


def _fail_on_rows(df: DataFrame, error: type[Exception], what: str) -> None:
    # Rejections and violations are a handful of rows; only a sample is shown.
    problems = df.limit(20).collect()
    if problems:
        raise error(f"{what}: " + "; ".join(str(r.asDict()) for r in problems))


def require_keys(df: DataFrame, table_name: str, keys, required=()) -> DataFrame:
    _fail_on_rows(key_violations(df, table_name, keys, required), KeyRuleViolated, table_name)
    return df


def stamp_loaded_at(df: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Stamp every row with one load time, passed in so reruns are reproducible."""
    return df.withColumn("_loaded_at", F.lit(loaded_at).cast("timestamp"))


def label_year_layout() -> dict:
    """Layout of the raw offense table: by the year that the raw label ends with, which
    is what a reload deletes by. All other labels share one partition."""
    year = F.regexp_extract("report_month_year", r"[0-9]{4}\z", 0)
    return {"label_year": F.when(year != "", year)}


def vintage_layout() -> dict:
    return {"acs_year": F.col("acs_year")}


# ---- offense tables ---------------------------------------------------------

def full_load_rows(landed: DataFrame, years: Iterable | None,
                   loaded_at: dt.datetime) -> DataFrame:
    """The current rows of the requested yearly files, text as landed, stamped."""
    return load_rows(current_rows(requested_files(landed, years)), loaded_at)


def load_rows(current: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """``current`` rows as the raw offense table stores them."""
    return stamp_loaded_at(current.select(*text_columns(current)), loaded_at)


def replace_years(old: DataFrame, landed: DataFrame, years: Iterable,
                  loaded_at: dt.datetime) -> DataFrame:
    """Delete old rows whose raw label ends with a requested year, then append
    the current rows of those years' files.

    The delete looks at the raw, untrimmed label: a NULL label or one with a
    trailing space never matches, so such rows survive beside their reloaded
    copies. Rows of other years keep their load time.
    """
    years = [str(y) for y in years]
    hit = F.lit(False)
    for y in years:
        hit = hit | F.coalesce(F.col("report_month_year").endswith(F.lit(y)), F.lit(False))
    kept = old.where(~hit).select(*RAW_COLUMNS)
    return kept.unionByName(full_load_rows(landed, years, loaded_at))


# ---- census vintages -------------------------------------------------------

def missing_vintages(spark: SparkSession, stored: DataFrame, first: int = FIRST_VINTAGE,
                     latest: int | None = None) -> DataFrame:
    """Wanted vintages (``first`` to ``latest``) that ``stored`` (acs_year) lacks."""
    if latest is None:
        latest = dt.date.today().year
    wanted = spark.range(first, latest + 1).select(
        F.lpad(F.col("id").cast("string"), 4, "0").alias("acs_year"))
    return wanted.join(stored.select("acs_year").distinct(), "acs_year", "left_anti")


def validate_acs(acs_rows: DataFrame, vintages: Iterable[str]) -> None:
    vintages = [str(v) for v in vintages]
    requested = acs_rows.where(F.col("acs_year").isin(vintages))
    found = {r.acs_year for r in requested.select("acs_year").distinct().collect()}
    missing = sorted(set(vintages) - found)
    if missing:
        raise LoadRejected(f"census vintages without a response: {missing}")
    _fail_on_rows(payload_checks.acs_rejections(requested), LoadRejected, "census responses")


def load_vintages(pipeline: LandedPipeline, vintages: Iterable[str],
                  loaded_at: dt.datetime) -> DataFrame:
    """Flatten the requested vintages after validating each response."""
    vintages = [str(v) for v in vintages]
    validate_acs(pipeline.table("acs_rows"), vintages)
    rows = pipeline.acs(vintages)
    return stamp_loaded_at(rows.drop("_loaded_at"), loaded_at)


# ---- the refresh steps against a store --------------------------------------

class Refresh:
    """The refresh steps of one landed folder into one table store."""

    def __init__(self, store: TableStore, pipeline: LandedPipeline):
        self.store = store
        self.pipeline = pipeline

    def _current_rows(self, years, loaded_at: dt.datetime | None) -> DataFrame:
        return load_rows(self.pipeline.current_offenses(years), loaded_at or self.pipeline.loaded_at)

    def load_offenses(self, years=None, loaded_at: dt.datetime | None = None) -> DataFrame:
        """Replace the raw offense table as a whole."""
        return self.store.write(self._current_rows(years, loaded_at), OFFENSES_RAW, label_year_layout())

    def reload_years(self, years, loaded_at: dt.datetime | None = None) -> DataFrame:
        """``replace_years`` on the stored raw table; files of other years stay as they are."""
        rows = self._current_rows(years, loaded_at)
        return self.store.replace_partitions(rows, OFFENSES_RAW, label_year_layout(), [str(y) for y in years])

    def geography_due(self, force: bool = False) -> bool:
        return (force or self.store.is_empty(ZCTA_GEOMETRY) or self.store.is_empty(ZCTA_REFERENCE)
                or not self.store.has(ZCTA_CELLS))

    def validate_geography(self) -> None:
        p = self.pipeline
        _fail_on_rows(payload_checks.boundary_rejections(p.table("zcta_features")),
                      LoadRejected, "boundaries")
        _fail_on_rows(payload_checks.gazetteer_rejections(p.table("zcta_gazetteer")),
                      LoadRejected, "gazetteer")

    def validate_reference(self, vintages, force: bool = False) -> None:
        """Validate every reference payload that will be loaded before any write."""
        p = self.pipeline
        if self.geography_due(force):
            self.validate_geography()
        if vintages:
            validate_acs(p.table("acs_rows"), vintages)
        if p.weather_daily.isEmpty():
            raise LoadRejected("no valid weather payload")

    def load_geography(self, force: bool = False) -> bool:
        """Write boundaries, their grid index and interior points together, only when a
        table is missing or ``force`` is set. Returns whether they were written."""
        if not self.geography_due(force):
            return False
        self.validate_geography()
        p = self.pipeline
        boundaries = require_keys(p.boundaries, ZCTA_GEOMETRY, ["zcta"], ["geom"])
        points = require_keys(p.interior_points, ZCTA_REFERENCE, ["zcta"],
                              ["intpt_lat", "intpt_lon"])
        cells, edges = index_tables(staging.clean_boundaries(boundaries), band_deg=p.band_deg)
        self.store.write_together({ZCTA_GEOMETRY: boundaries, ZCTA_REFERENCE: points},
                                  derived={ZCTA_CELLS: cells, ZCTA_EDGES: edges})
        return True

    @property
    def zone_index(self) -> ZoneIndex:
        """The index that was published with the stored boundaries."""
        return ZoneIndex(self.store.read(ZCTA_CELLS), self.store.read(ZCTA_EDGES))

    def sync_census(self, latest: int, force: bool = False,
                    loaded_at: dt.datetime | None = None) -> DataFrame:
        """Load each wanted vintage that is not stored, or all with ``force``, as a unit.
        Stored vintages keep their files, rows and load time."""
        years = self.vintages_due(latest, force)
        if self.store.has(ACS_ZCTA) and not years:
            return self.store.read(ACS_ZCTA)
        t = loaded_at or self.pipeline.loaded_at
        loaded = load_vintages(self.pipeline, years, t) if years else self.pipeline.acs([]).limit(0)
        require_keys(loaded, ACS_ZCTA, ["zcta", "acs_year"])
        if self.store.has(ACS_ZCTA):
            return self.store.replace_partitions(loaded, ACS_ZCTA, vintage_layout(), years)
        return self.store.write(loaded, ACS_ZCTA, vintage_layout())

    def vintages_due(self, latest: int, force: bool = False) -> list[str]:
        stored = set()
        if self.store.has(ACS_ZCTA) and not force:
            stored = {r.acs_year for r in self.store.read(ACS_ZCTA).select("acs_year").distinct().collect()}
        return [str(y) for y in range(FIRST_VINTAGE, latest + 1) if str(y) not in stored]

    def replace_weather(self) -> DataFrame:
        weather = require_keys(self.pipeline.weather_daily, WEATHER_DAILY, ["obs_date"])
        return self.store.write(weather, WEATHER_DAILY)

    def latest_vintage_with_data(self) -> int:
        years = acs_vintages_with_data(self.pipeline.table("acs_rows")).agg(
            F.max(F.col("acs_year").try_cast("int"))).first()[0]
        return int(years) if years is not None else FIRST_VINTAGE - 1

    def reference_ingest(self, latest: int | None = None, force: bool = False) -> DataFrame:
        """Region, geography, missing census vintages and the full weather history."""
        latest = self.latest_vintage_with_data() if latest is None else latest
        self.validate_reference(self.vintages_due(latest, force), force)
        self.load_geography(force)
        self.sync_census(latest, force)
        self.replace_weather()
        return self.store.counts([ZCTA_GEOMETRY, ZCTA_REFERENCE, ACS_ZCTA, WEATHER_DAILY])

    def build_marts(self, raw: DataFrame, boundaries: DataFrame, acs: DataFrame,
                    weather_daily: DataFrame) -> DataFrame:
        """Rebuild both marts in full from the given tables and publish them."""
        clean = staging.clean_offenses(raw)
        assigned = spatial.point_in_polygon_join(clean, staging.clean_boundaries(boundaries),
                                                 cell_deg=self.pipeline.cell_deg,
                                                 band_deg=self.pipeline.band_deg)
        self._publish_marts(marts.neighborhood_groups(clean), marts.zcta_groups(assigned), acs, weather_daily)
        return self.mart_totals()

    def _publish_marts(self, neighborhoods: DataFrame, zctas: DataFrame, acs: DataFrame,
                       weather_daily: DataFrame) -> None:
        """Publish both marts and their group sums in one commit; the ZCTA mart is laid out
        by year of its event month."""
        neighborhoods, zctas = reliable_checkpoint(neighborhoods), reliable_checkpoint(zctas)
        weather = temporal.monthly_weather(staging.clean_weather(weather_daily))
        self.store.write_together(
            {NEIGHBORHOOD_GROUPS: neighborhoods, ZCTA_GROUPS: zctas}, {ZCTA_MART: {"year": F.year("month_start")}},
            derived={NEIGHBORHOOD_MART: neighborhoods.drop(marts.ROWS),
                     ZCTA_MART: marts.enriched_zcta_mart(zctas, staging.clean_acs(acs), weather)})

    def build_marts_from_store(self) -> DataFrame:
        """Rebuild both marts from the stored tables and the stored index."""
        s = self.store
        clean = staging.clean_offenses(s.read(OFFENSES_RAW))
        self._publish_marts(marts.neighborhood_groups(clean), marts.zcta_groups(self.zone_index.place(clean)),
                            s.read(ACS_ZCTA), s.read(WEATHER_DAILY))
        return self.mart_totals()

    def marts_are_current(self) -> bool:
        """Whether the published group sums hold the stored raw table, placed with the
        stored boundaries: they were published after both."""
        made_from = [self.store.current(t) for t in (OFFENSES_RAW, ZCTA_CELLS)]
        groups = self.store.current(ZCTA_GROUPS)
        return groups is not None and all(c and c.committed_at < groups.committed_at for c in made_from)

    def reload_years_into_marts(self, years, loaded_at: dt.datetime | None = None) -> None:
        """Reload ``years`` into the raw table and change both marts by the difference.

        Only the deleted and the added rows are cleaned and placed. Their group sums are
        taken from and added to the published ones; census measures and weather are
        attached anew. Marts that were not current (boundaries replaced, or a run stopped
        between the two steps) are rebuilt.
        """
        layout, years = label_year_layout(), [str(y) for y in years]
        current = self.marts_are_current()
        deleted = self.store.read_partitions(OFFENSES_RAW, layout, years) if current else None
        added = saved(self._current_rows(years, loaded_at), "added-offenses")
        self.store.replace_partitions(added, OFFENSES_RAW, layout, years)
        if not current:
            self.build_marts_from_store()
            return
        deleted, added = staging.clean_offenses(deleted), staging.clean_offenses(added)
        index = self.zone_index
        self._publish_marts(
            marts.changed_groups(self.store.read(NEIGHBORHOOD_GROUPS), marts.neighborhood_groups(deleted),
                                 marts.neighborhood_groups(added)),
            marts.changed_groups(self.store.read(ZCTA_GROUPS), marts.zcta_groups(index.place(deleted)),
                                 marts.zcta_groups(index.place(added))),
            self.store.read(ACS_ZCTA), self.store.read(WEATHER_DAILY))

    def mart_totals(self) -> DataFrame:
        frames = []
        for name in (NEIGHBORHOOD_MART, ZCTA_MART):
            frames.append(self.store.read(name).agg(
                F.count(F.lit(1)).alias("rows"),
                F.coalesce(F.sum("offense_count"), F.lit(0)).cast("long").alias("offense_total"),
            ).select(F.lit(name).alias("mart"), "rows", "offense_total"))
        return frames[0].unionByName(frames[1])

    def run_all(self, steps=None, years=None) -> DataFrame:
        """Offense load, reference ingest and mart rebuild, in order, stopping at
        the first failure. Each step publishes its own tables, so a rerun after a
        stop repeats the steps from clean inputs and ends in the same tables."""
        steps = steps or [lambda: self.load_offenses(years), self.reference_ingest, self.build_marts_from_store]
        for step in steps:
            step()
        return self.store.counts([OFFENSES_RAW, ZCTA_GEOMETRY, ZCTA_REFERENCE, ACS_ZCTA,
                                  WEATHER_DAILY, NEIGHBORHOOD_MART, ZCTA_MART])

    def run_reload(self, years) -> DataFrame:
        """The everyday refresh: reload the files of ``years`` into the stored raw
        table, bring the references up to date and replace both marts."""
        return self.run_all([lambda: self.reload_years(years), self.reference_ingest,
                             self.build_marts_from_store])


__all__ = [
    "LoadRejected", "KeyRuleViolated", "Refresh", "full_load_rows", "replace_years",
    "missing_vintages", "stamp_loaded_at", "event_month",
]
