"""Interior points of ZCTAs from the gazetteer text file."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentgrid.functions.text import trim_spaces
from incidentgrid.operators.broadcast import broadcast_if_small

HEADER_PREFIX = "GEOID"


# A cast alone would also take Java's own forms, such as 45.5d and 0x1p3.
_DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _finite_number(c):
    n = F.when(c.rlike(_DECIMAL), c.try_cast("double"))
    return F.when(~F.isnan(n) & (F.abs(n) != F.lit(float("inf"))), n)


def interior_points(gazetteer_lines: DataFrame, region: DataFrame,
                    loaded_at: dt.datetime, line_col: str = "line") -> DataFrame:
    """One row per gazetteer line of a region ZCTA with a finite interior point.

    Lines are tab-separated (GEOID, ALAND, AWATER, ALAND_SQMI, AWATER_SQMI,
    INTPTLAT, INTPTLONG); every field is trimmed of spaces. A blank, non-numeric,
    NaN or infinite coordinate drops the line: a missing coordinate is never 0.
    """
    line = F.col(line_col)
    fields = F.split(line, "\t", -1)
    lat = _finite_number(F.nullif(trim_spaces(F.get(fields, 5)), F.lit("")))
    lon = _finite_number(F.nullif(trim_spaces(F.get(fields, 6)), F.lit("")))
    points = (
        gazetteer_lines
        .where((line != "") & ~line.startswith(HEADER_PREFIX))
        .select(trim_spaces(F.get(fields, 0)).alias("zcta"),
                lat.alias("intpt_lat"), lon.alias("intpt_lon"))
        .where(F.col("intpt_lat").isNotNull() & F.col("intpt_lon").isNotNull())
    )
    # The region is one row per ZCTA of two states: a few thousand at most.
    return (
        points.join(broadcast_if_small(region), "zcta", "left_semi")
        .withColumn("_loaded_at", F.lit(loaded_at).cast("timestamp"))
    )


# Reference SQL (DuckDB) over ``zcta_gazetteer`` and the region CTE.
INTERIOR_POINTS_CTE = """points_raw as (
  select trim(split_part(line, chr(9), 1), ' ') as zcta,
         try_cast(nullif(trim(split_part(line, chr(9), 6), ' '), '') as double) as intpt_lat,
         try_cast(nullif(trim(split_part(line, chr(9), 7), ' '), '') as double) as intpt_lon
  from zcta_gazetteer
  where line <> '' and not starts_with(line, 'GEOID')
),
interior_points as (
  select zcta, intpt_lat, intpt_lon, timestamptz '2027-01-10 00:00:00+00' as _loaded_at
  from points_raw
  where isfinite(intpt_lat) and isfinite(intpt_lon) and zcta in (select zcta from region)
)"""
