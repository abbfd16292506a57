"""Data-quality reports: key rules, parse failures and reload leftovers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentgrid.functions.parse import (
    guarded_date,
    guarded_double,
    guarded_int,
    hour_of_day,
    month_label_to_date,
)
from incidentgrid.functions.text import blank_to_null
from incidentgrid.functions.parse import HOUR_OF_DAY_SQL, LABEL_MONTH_SQL
from incidentgrid.operators.spatial import covering_zones
from incidentgrid.operators.staging import date_sql, double_sql, int_sql
from incidentgrid.plans.reference_sql import DIMENSION_CHAIN
from incidentgrid.sources.offenses import file_year

VIOLATION_COLUMNS = ["table_name", "key_value", "reason", "n"]


def key_violations(df: DataFrame, table_name: str, keys: Sequence[str],
                   required: Sequence[str] = ()) -> DataFrame:
    """Duplicate keys (key values joined by '|', n >= 2 rows sharing them) and
    NULLs in required columns (reason 'null_<column>', n rows)."""
    keys = list(keys)
    full_key = F.lit(True)
    for k in keys:
        full_key = full_key & F.col(k).isNotNull()
    dups = (df.where(full_key).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= 2)
            .select(F.lit(table_name).alias("table_name"),
                    F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
                    F.lit("duplicate_key").alias("reason"), "n"))
    needed = list(dict.fromkeys(keys + list(required)))
    nulls = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in needed])
    stacked = nulls.select(F.explode(F.array(*[
        F.struct(F.lit(f"null_{c}").alias("reason"), F.col(c).alias("n")) for c in needed
    ])).alias("v")).where(F.col("v.n") > 0).select(
        F.lit(table_name).alias("table_name"), F.lit("").alias("key_value"),
        F.col("v.reason").alias("reason"), F.col("v.n").cast("long").alias("n"))
    return dups.unionByName(stacked)


def dimension_key_violations(boundaries: DataFrame, points: DataFrame, acs: DataFrame,
                             weather: DataFrame) -> DataFrame:
    """The key and NOT NULL rules of the four dimension tables."""
    return (
        key_violations(boundaries, "zcta_geometry", ["zcta"], ["geom"])
        .unionByName(key_violations(points, "zcta_reference", ["zcta"], ["intpt_lat", "intpt_lon"]))
        .unionByName(key_violations(acs, "acs_zcta", ["zcta", "acs_year"]))
        .unionByName(key_violations(weather, "weather_daily", ["obs_date"]))
    )


def _failure_counts(raw: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of ``keys`` and checked raw column: non-blank values the
    cleaning rules reject, and blanks. The counts are partial aggregates, so
    each task combines its rows before anything is shuffled; seven output rows
    per group."""
    hour = hour_of_day("occur_time")
    rules = {
        "offense_count": guarded_int("offense_count"),
        "open_data_lat": guarded_double("open_data_lat"),
        "open_data_lon": guarded_double("open_data_lon"),
        "occur_date": guarded_date("occur_date"),
        "report_date": guarded_date("report_date"),
        "report_month_year": month_label_to_date("report_month_year"),
        "occur_time": F.when(hour.between(0, 23), hour),
    }
    aggs = []
    for name, parsed in rules.items():
        blank = blank_to_null(name).isNull()
        aggs.append(F.count(F.when(blank, 1)).alias(f"{name}__blank"))
        aggs.append(F.count(F.when(~blank & parsed.isNull(), 1)).alias(f"{name}__rejected"))
    counted = raw.groupBy(*keys).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("column_name"),
                 F.col(f"{name}__rejected").cast("long").alias("rejected"),
                 F.col(f"{name}__blank").cast("long").alias("blank"))
        for name in rules
    ])
    return counted.select(*keys, F.inline(rows))


def parse_failures(raw: DataFrame) -> DataFrame:
    """Per checked raw column: non-blank values the cleaning rules reject, and
    blanks. One pass over the raw table, then seven rows."""
    return _failure_counts(raw, [])


def parse_failures_by_file(raw: DataFrame) -> DataFrame:
    """The parse-failure report per landed file, to show which yearly export
    carries the dirt: (source_file, column_name, rejected, blank). Summed over
    files it equals the whole-table report."""
    return _failure_counts(raw, ["source_file"])


def reload_leftovers(raw: DataFrame) -> DataFrame:
    """Per landed file: its rows, and those a reload of its year would not
    delete (NULL label, or a raw label not ending with the year)."""
    year = file_year("source_file")
    stays = F.col("report_month_year").isNull() | ~F.col("report_month_year").endswith(year)
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(stays, 1)).alias("leftovers"),
    )


def zcta_coverage(region: DataFrame, boundaries: DataFrame, points: DataFrame, acs: DataFrame) -> DataFrame:
    """Per region ZCTA: how many boundaries, interior points and populated census
    vintages it has, and where its interior point lies.

    ``lies_in`` is the smallest code whose boundary covers the point and ``inside``
    tells whether a boundary of the row's own code does (NULL without one). Both are
    NULL unless the ZCTA has exactly one point. Repeated codes are counted, not refused.
    """
    shapes = boundaries.groupBy("zcta").agg(F.count("*").alias("boundaries"))
    located = points.groupBy("zcta").agg(F.count("*").alias("points"), F.min("intpt_lon").alias("lon"),
                                         F.min("intpt_lat").alias("lat"))
    single = located.where("points = 1").select("zcta", "lon", "lat")
    cover = covering_zones(single.select("lon", "lat").distinct(), boundaries).withColumnRenamed("zcta", "cover")
    places = single.join(cover, ["lon", "lat"]).groupBy("zcta").agg(
        F.min("cover").alias("lies_in"), F.max(F.col("cover") == F.col("zcta")).alias("covered"))
    census = (acs.where(F.col("population").isNotNull()).groupBy("zcta")
              .agg(F.count_distinct("acs_year").alias("census_years")))
    joined = region.select("zcta")
    for side in (shapes, located.select("zcta", "points"), places, census):
        joined = joined.join(side, "zcta", "left")
    inside = F.when((F.col("points") == 1) & (F.col("boundaries") > 0), F.coalesce("covered", F.lit(False)))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return joined.select("zcta", count("boundaries"), count("points"), "lies_in", inside.alias("inside"),
                         count("census_years"))


# ---- reference SQL (DuckDB) over the landed tables ---------------------------------

RELOAD_LEFTOVERS_SQL = """select source_file, count(*) as rows,
       count(*) filter (where report_month_year is null or not ends_with(report_month_year,
                        regexp_extract(source_file, '([0-9]{4})', 1))) as leftovers
from offenses group by source_file"""


def _failure_row(name: str, parsed: str, by_file: bool = False) -> str:
    blank = f"nullif(trim({name}, ' '), '') is null"
    key, group = ("source_file, ", " group by source_file") if by_file else ("", "")
    return (f"select {key}'{name}' as column_name, count(*) filter (where not ({blank}) and "
            f"({parsed}) is null) as rejected, count(*) filter (where {blank}) as blank "
            f"from offenses{group}")


_HOUR = HOUR_OF_DAY_SQL.format(c="occur_time")

_FAILURE_RULES_SQL = [
    ("offense_count", int_sql("offense_count")),
    ("open_data_lat", double_sql("open_data_lat")),
    ("open_data_lon", double_sql("open_data_lon")),
    ("occur_date", date_sql("occur_date")),
    ("report_date", date_sql("report_date")),
    ("report_month_year", LABEL_MONTH_SQL.format(c="report_month_year")),
    ("occur_time", f"case when {_HOUR} between 0 and 23 then {_HOUR} end"),
]

PARSE_FAILURES_SQL = "\nunion all\n".join(
    _failure_row(name, parsed) for name, parsed in _FAILURE_RULES_SQL)

PARSE_FAILURES_BY_FILE_SQL = "\nunion all\n".join(
    _failure_row(name, parsed, by_file=True) for name, parsed in _FAILURE_RULES_SQL)

KEY_VIOLATIONS_SQL = DIMENSION_CHAIN + """, checks as (
  select 'zcta_geometry' as table_name, zcta as key_value, 'duplicate_key' as reason, count(*) as n
  from boundaries where zcta is not null group by zcta having count(*) >= 2
  union all select 'zcta_geometry', '', 'null_zcta', count(*) from boundaries where zcta is null
  union all select 'zcta_geometry', '', 'null_geom', count(*) from boundaries where geom is null
  union all select 'zcta_reference', zcta, 'duplicate_key', count(*)
  from interior_points where zcta is not null group by zcta having count(*) >= 2
  union all select 'zcta_reference', '', 'null_zcta', count(*) from interior_points where zcta is null
  union all select 'zcta_reference', '', 'null_intpt_lat', count(*) from interior_points
  where intpt_lat is null
  union all select 'zcta_reference', '', 'null_intpt_lon', count(*) from interior_points
  where intpt_lon is null
  union all select 'acs_zcta', zcta || '|' || acs_year, 'duplicate_key', count(*)
  from acs_load where zcta is not null and acs_year is not null
  group by zcta, acs_year having count(*) >= 2
  union all select 'acs_zcta', '', 'null_zcta', count(*) from acs_load where zcta is null
  union all select 'acs_zcta', '', 'null_acs_year', count(*) from acs_load where acs_year is null
  union all select 'weather_daily', cast(obs_date as varchar), 'duplicate_key', count(*)
  from weather_load where obs_date is not null group by obs_date having count(*) >= 2
  union all select 'weather_daily', '', 'null_obs_date', count(*) from weather_load
  where obs_date is null
)
select table_name, key_value, reason, n from checks where n > 0"""
