"""The nearest ZCTA for offense locations that no boundary covers.

Locations search the ring edges in growing reaches. For each reach the edges are dealt into
grid cells as wide as the reach, and a location looks into the few cells around it; it goes
on to the next reach only if nothing lies within this one. So most locations meet few edges,
however far the limit is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentgrid.operators.spatial import (LAT, LON, located_points, point_zones, polygon_edges,
                                            polygon_parts)
from incidentgrid.session import reliable_checkpoint

EARTH_RADIUS_M = 6_371_008.8
LIMIT_M = 1_000.0
REACHES = (1 / 16, 1 / 4, 1.0)  # shares of the limit
TIE_M = 0.001
_DEGREE_M = EARTH_RADIUS_M * math.pi / 180


def _cells(low: Column, high: Column, size: float) -> Column:
    return F.explode(F.sequence(F.floor(low / size).cast("long"), F.floor(high / size).cast("long")))


def _edge_cells(edges: DataFrame, size: float) -> DataFrame:
    """Each edge once per grid cell that it runs through: row by row, so long ones fill no boxes."""
    rows = edges.withColumn("cy", _cells(F.col("y1"), F.col("y2"), size))
    slope = F.when(F.col("y2") > F.col("y1"), (F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1")))

    def at(y: Column) -> Column:
        return F.col("x1") + (F.least(F.greatest(y, F.col("y1")), F.col("y2")) - F.col("y1")) * slope

    start = F.coalesce(at(F.col("cy") * size), F.col("x1"))
    end = F.coalesce(at((F.col("cy") + 1) * size), F.col("x2"))
    spare = 1e-9  # degrees, for rounding
    return rows.withColumn("cx", _cells(F.least(start, end) - spare, F.greatest(start, end) + spare, size))


def _distance() -> Column:
    """Metres from (lon, lat) to the edge, in the plane that touches the earth at the point's latitude."""
    east = F.cos(F.radians("lat")) * _DEGREE_M
    ax, ay = (F.col("x1") - F.col("lon")) * east, (F.col("y1") - F.col("lat")) * _DEGREE_M
    dx, dy = (F.col("x2") - F.col("x1")) * east, (F.col("y2") - F.col("y1")) * _DEGREE_M
    length = dx * dx + dy * dy
    along = F.when(length > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), -(ax * dx + ay * dy) / length))).otherwise(0.0)
    return F.hypot(ax + along * dx, ay + along * dy)


def nearest_zones(points: DataFrame, edges: DataFrame, limit_m: float = LIMIT_M) -> DataFrame:
    """``lon, lat, zcta, distance_m`` for the distinct ``points`` (lon, lat) within ``limit_m`` of an edge.

    Of ZCTAs within a millimetre of the shortest distance, the smallest code counts.
    """
    box = edges.agg(F.min("y1"), F.max("y2"), F.min(F.least("x1", "x2")), F.max(F.greatest("x1", "x2"))).first()
    found = points.select("lon", "lat", F.lit("").alias("zcta"), F.lit(0.0).alias("distance_m")).limit(0)
    if box[0] is None:
        return found
    for share in REACHES:
        reach = limit_m * share
        size = (reach + 2 * TIE_M) / _DEGREE_M
        wide = F.lit(size) / F.cos(F.radians("lat"))
        near = (points.where(F.col("lat").between(box[0] - size, box[1] + size))
                .withColumn("cy", _cells(F.col("lat") - size, F.col("lat") + size, size))
                .withColumn("west", F.greatest(F.col("lon") - wide, F.lit(box[2])))
                .withColumn("east", F.least(F.col("lon") + wide, F.lit(box[3])))
                .where("west <= east").withColumn("cx", _cells(F.col("west"), F.col("east"), size)))
        per_zone = (near.join(_edge_cells(edges, size), ["cx", "cy"])
                    .groupBy("lon", "lat", "zcta").agg(F.min(_distance()).alias("d")))
        nearest = (per_zone.groupBy("lon", "lat")  # a few ZCTAs each
                   .agg(F.min("d").alias("distance_m"), F.collect_list(F.struct("zcta", "d")).alias("zones"))
                   .where(F.col("distance_m") <= reach)
                   .select("lon", "lat", F.array_min(F.filter("zones", lambda z: z.d <= F.col("distance_m") + TIE_M))
                           .zcta.alias("zcta"), "distance_m"))
        nearest = reliable_checkpoint(nearest)
        found = found.union(nearest)
        points = points.join(nearest, ["lon", "lat"], "left_anti")
    return found


def uncovered_offenses(offenses: DataFrame, boundaries: DataFrame, limit_m: float = LIMIT_M) -> DataFrame:
    """Locations of cleaned ``offenses`` that no boundary covers, each with the nearest ZCTA.

    Returns ``lon, lat, offenses, total, zcta, distance_m``: how many offense rows lie there,
    the sum of their weights, and the ZCTA with the nearest border. The last two are NULL
    where that is further than ``limit_m``. Rows without a coordinate are no locations.
    """
    zones = point_zones(located_points(offenses), boundaries, lon=LON, lat=LAT)
    places = (offenses.where(F.col(LON).isNotNull() & F.col(LAT).isNotNull()).groupBy(LON, LAT)
              .agg(F.count("*").alias("offenses"), F.sum(F.coalesce("offense_count", F.lit(0))).alias("total")))
    uncovered = reliable_checkpoint(places.join(zones, [LON, LAT], "left_anti")
                                    .select(F.col(LON).alias("lon"), F.col(LAT).alias("lat"), "offenses", "total"))
    edges = reliable_checkpoint(polygon_edges(polygon_parts(boundaries)))
    nearest = nearest_zones(uncovered.select("lon", "lat"), edges, limit_m)
    return uncovered.join(nearest, ["lon", "lat"], "left")
