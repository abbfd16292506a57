"""ZCTA boundary features as multipolygons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentgrid.functions.geo import to_multipolygon
from incidentgrid.functions.text import trim_spaces
from incidentgrid.operators.broadcast import broadcast_if_small


def boundary_polygons(features: DataFrame, region: DataFrame,
                      loaded_at: dt.datetime) -> DataFrame:
    """One row per region feature with a key and a geometry: (zcta, geom).

    The key is ``zcta5ce20`` trimmed of spaces. Polygons become one-part
    multipolygons; coordinates are kept exactly as written.
    """
    keyed = (
        features
        .select(trim_spaces("zcta5ce20").alias("zcta"), "geometry_type", "coordinates")
        .where((F.col("zcta") != "") & F.col("geometry_type").isNotNull()
               & F.col("coordinates").isNotNull())
    )
    return (
        keyed.join(broadcast_if_small(region), "zcta", "left_semi")
        .select("zcta", to_multipolygon("geometry_type", "coordinates").alias("geom"),
                F.lit(loaded_at).cast("timestamp").alias("_loaded_at"))
    )


# Reference SQL (DuckDB) over ``zcta_features`` and the region CTE.
BOUNDARIES_CTE = """boundaries as (
  select trim(zcta5ce20, ' ') as zcta,
         case when geometry_type = 'Polygon'
                then [from_json(coordinates, '[[["DOUBLE"]]]')]
              when geometry_type = 'MultiPolygon'
                then from_json(coordinates, '[[[["DOUBLE"]]]]') end as geom,
         timestamptz '2027-01-10 00:00:00+00' as _loaded_at
  from zcta_features
  where trim(zcta5ce20, ' ') <> '' and geometry_type is not null and coordinates is not null
    and trim(zcta5ce20, ' ') in (select zcta from region)
)"""
