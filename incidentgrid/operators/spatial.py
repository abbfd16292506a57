"""Point-in-polygon assignment of offenses to ZCTAs.

A polygon *covers* a point on any ring edge or vertex, or strictly inside its
exterior and not strictly inside a hole. The test is the even-odd crossing rule
over all rings of one polygon, with points on an edge counted as covered.

Plan, all equi-joins and aggregates (no nested-loop or Cartesian join):

1. Explode each multipolygon into parts and each ring into edges, stored with
   the lower endpoint first so that the two ZCTAs sharing an edge evaluate it
   identically.
2. Index the parts by grid cell of their bounding box (at a per-part level of
   a power-of-two grid, so a huge polygon spans few cells), and the edges by
   the latitude band(s) of their part that they span.
3. Work on the *distinct* fact coordinates, not the fact rows: partial
   aggregation collapses repeated locations (one location can hold a large
   share of all rows) before the only shuffle of fact data.
4. Cell equi-join + bounding-box filter gives candidate parts per point; a
   (part, band) equi-join gives the edges a horizontal ray from the point can
   meet; per (point, part) the crossings are counted and edge hits flagged.
5. The smallest covering ZCTA per point is joined back to the facts on the
   coordinates, which keeps repeated fact rows and needs no row id.

Orientation signs are exact: a double-precision filter decides almost every
pair, and the rest are recomputed exactly as integers (coordinates scaled by
2**47, products in decimal(38,0)).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentgrid.session import reliable_checkpoint

# Grid for the candidate index and latitude bands for the edge index, in degrees.
DEFAULT_CELL_DEG = 1.0 / 256
DEFAULT_BAND_DEG = 1.0 / 4096

LON, LAT = "open_data_lon", "open_data_lat"

_SCALE = float(2 ** 47)
# Bound on the rounding error of a double orientation determinant, relative to
# the sum of the magnitudes of its two products (a safe multiple of 3.3e-16).
_ERR_REL = 1e-15


def polygon_parts(boundaries: DataFrame) -> DataFrame:
    """One row per polygon part: (pid, zcta, rings).

    ``pid`` is a deterministic hash of the feature and the part index, so two
    different features that share a code stay separate polygons. Exact repeats
    of a feature are dropped first: their doubled edges would flip the
    crossing parity.
    """
    features = boundaries.select("zcta", "geom").where(F.col("geom").isNotNull()).dropDuplicates()
    feature_id = F.xxhash64("zcta", F.to_json("geom"))
    return features.select("zcta", feature_id.alias("fid"), F.posexplode("geom").alias("part", "rings")) \
        .select(F.xxhash64("fid", "part").alias("pid"), "zcta", "rings")


def polygon_edges(parts: DataFrame, keys: tuple[str, ...] = ("pid", "zcta")) -> DataFrame:
    """One row per ring edge: (*keys, x1, y1, x2, y2) with y1 <= y2.

    The closing edge from the last vertex back to the first is included; for a
    closed ring it has zero length and cannot change the result.
    """
    rings = parts.select(*keys, F.explode("rings").alias("ring"))
    n = F.size("ring")
    pairs = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(
            F.get(F.col("ring"), i).alias("a"),
            F.get(F.col("ring"), (i + 1) % n).alias("b"),
        ),
    )
    edges = (
        rings.where(n >= 2)
        .select(*keys, F.explode(pairs).alias("e"))
        .select(
            *keys,
            F.get("e.a", 0).alias("ax"), F.get("e.a", 1).alias("ay"),
            F.get("e.b", 0).alias("bx"), F.get("e.b", 1).alias("by"),
        )
    )
    a_low = (F.col("ay") < F.col("by")) | ((F.col("ay") == F.col("by")) & (F.col("ax") <= F.col("bx")))
    finite = F.lit(True)
    for c in ("ax", "ay", "bx", "by"):
        finite = finite & F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return edges.where(finite).select(
        *keys,
        F.when(a_low, F.col("ax")).otherwise(F.col("bx")).alias("x1"),
        F.when(a_low, F.col("ay")).otherwise(F.col("by")).alias("y1"),
        F.when(a_low, F.col("bx")).otherwise(F.col("ax")).alias("x2"),
        F.when(a_low, F.col("by")).otherwise(F.col("ay")).alias("y2"),
    )


def _cell(c: Column, size) -> Column:
    size = size if isinstance(size, Column) else F.lit(size)
    return F.floor(c / size).cast("long")


def _level(extent: Column, base: float, per_side: int) -> Column:
    """Smallest level L >= 0 at which ``extent`` spans at most ``per_side`` steps
    of size base * 2**L."""
    ratio = extent / F.lit(base * per_side)
    return F.when(ratio <= 1, F.lit(0)).otherwise(F.ceil(F.log2(ratio))).cast("int")


# A part's bounding box is indexed at the level where it spans at most this many
# cells per side, and its edges in bands of at most 1/BANDS_PER_PART of its height
# (never finer than the base band). Index size is then linear in the number of
# parts and edges, whatever the size of a polygon.
CELLS_PER_SIDE = 8
BANDS_PER_PART = 1024


def part_boxes(edges: DataFrame, cell_deg: float, band_deg: float,
               cells_per_side: int = CELLS_PER_SIDE) -> DataFrame:
    """Bounding box, grid level and band height of each polygon part."""
    boxes = edges.groupBy("pid", "zcta").agg(
        F.least(F.min("x1"), F.min("x2")).alias("xmin"),
        F.greatest(F.max("x1"), F.max("x2")).alias("xmax"),
        F.min("y1").alias("ymin"),
        F.max("y2").alias("ymax"),
    )
    extent = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
    return (boxes
            .withColumn("level", _level(extent, cell_deg, cells_per_side))
            .withColumn("cell", F.lit(cell_deg) * F.pow(F.lit(2.0), F.col("level")))
            .withColumn("band_size", F.lit(band_deg) * F.pow(
                F.lit(2.0), _level(F.col("ymax") - F.col("ymin"), band_deg, BANDS_PER_PART))))


def part_cells(boxes: DataFrame) -> DataFrame:
    """Every grid cell, at the part's own level, that the part's box touches."""
    return (
        boxes
        .withColumn("cx", F.explode(F.sequence(_cell(F.col("xmin"), F.col("cell")),
                                               _cell(F.col("xmax"), F.col("cell")))))
        .withColumn("cy", F.explode(F.sequence(_cell(F.col("ymin"), F.col("cell")),
                                               _cell(F.col("ymax"), F.col("cell")))))
    )


def banded_edges(edges: DataFrame, boxes: DataFrame) -> DataFrame:
    """Each edge once per band of its part that its y-extent touches."""
    sized = edges.join(boxes.select("pid", "band_size"), "pid")
    return (sized.withColumn("band", F.explode(F.sequence(_cell(F.col("y1"), F.col("band_size")),
                                                          _cell(F.col("y2"), F.col("band_size")))))
            .withColumn("xmax_e", F.greatest("x1", "x2"))
            .withColumn("xmin_e", F.least("x1", "x2"))
            .drop("band_size"))


def _scaled(c: Column) -> Column:
    return c * F.lit(_SCALE)


def _exact_orientation(px, py) -> Column:
    """Sign of (x2-x1)*(py-y1) - (y2-y1)*(px-x1) in exact integer arithmetic,
    or NULL when a coordinate is not a multiple of 2**-47 (|value| < 32)."""
    vals = [F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"), px, py]
    scaled = [_scaled(v) for v in vals]
    integral = F.lit(True)
    for s in scaled:
        integral = integral & (s == F.rint(s)) & (F.abs(s) < F.lit(9.0e18))
    x1, y1, x2, y2, qx, qy = [s.try_cast("long") for s in scaled]

    def dec(c):
        return c.cast("decimal(20,0)")

    det = dec(x2 - x1) * dec(qy - y1) - dec(y2 - y1) * dec(qx - x1)
    return F.when(integral, F.signum(det).cast("int"))


def orientation_sign(px, py) -> Column:
    """Sign of the point (px, py) relative to the edge (x1,y1)->(x2,y2):
    +1 left of it, -1 right, 0 on its line."""
    left = (F.col("x2") - F.col("x1")) * (py - F.col("y1"))
    right = (F.col("y2") - F.col("y1")) * (px - F.col("x1"))
    det = left - right
    bound = F.lit(_ERR_REL) * (F.abs(left) + F.abs(right))
    return F.when(F.abs(det) > bound, F.signum(det).cast("int")).otherwise(
        F.coalesce(_exact_orientation(px, py), F.signum(det).cast("int")))


def covering_zones(points: DataFrame, boundaries: DataFrame, lon: str = "lon", lat: str = "lat",
                   cell_deg: float = DEFAULT_CELL_DEG, band_deg: float = DEFAULT_BAND_DEG) -> DataFrame:
    """For distinct points (lon, lat): the ZCTA of every polygon part that covers
    each. Points covered by no polygon are absent."""
    # The edges feed the boxes, the grid levels and the banded index; parsing the
    # boundary text once and reusing the result keeps that work single.
    edges = reliable_checkpoint(polygon_edges(polygon_parts(boundaries)))
    boxes = part_boxes(edges, cell_deg, band_deg)
    # The grid levels in use: at most a few dozen small integers.
    levels = sorted(r.level for r in boxes.select("level").distinct().collect())
    cells = part_cells(boxes)
    located = (
        points.select(F.col(lon).alias("px"), F.col(lat).alias("py"))
        .withColumn("level", F.explode(F.array(*[F.lit(v) for v in levels])
                                       if levels else F.array().cast("array<int>")))
        .withColumn("_size", F.lit(cell_deg) * F.pow(F.lit(2.0), F.col("level")))
        .withColumn("cx", _cell(F.col("px"), F.col("_size")))
        .withColumn("cy", _cell(F.col("py"), F.col("_size")))
        .drop("_size")
    )
    candidates = (
        located.join(cells, ["level", "cx", "cy"])
        .where((F.col("px") >= F.col("xmin")) & (F.col("px") <= F.col("xmax"))
               & (F.col("py") >= F.col("ymin")) & (F.col("py") <= F.col("ymax")))
        .select("px", "py", "pid", "zcta", _cell(F.col("py"), F.col("band_size")).alias("band"))
    )
    covered = covering_parts(candidates, banded_edges(edges, boxes).drop("zcta"))
    return covered.select(F.col("px").alias(lon), F.col("py").alias(lat), "zcta")


def covering_parts(candidates: DataFrame, banded: DataFrame) -> DataFrame:
    """The rows (px, py, pid, zcta) of ``candidates`` whose part covers the point.

    ``candidates`` also names the latitude ``band`` of the point in its part, and
    ``banded`` holds the parts' edges by band.
    """
    pairs = (
        candidates.join(banded, ["pid", "band"])
        .where((F.col("py") >= F.col("y1")) & (F.col("py") <= F.col("y2"))
               & (F.col("px") <= F.col("xmax_e")))
        .withColumn("s", orientation_sign(F.col("px"), F.col("py")))
    )
    per_part = pairs.groupBy("px", "py", "pid", "zcta").agg(
        F.max(((F.col("s") == 0) & (F.col("px") >= F.col("xmin_e"))).cast("int")).alias("on_edge"),
        F.sum(((F.col("py") < F.col("y2")) & (F.col("s") > 0)).cast("int")).alias("crossings"),
    )
    return (per_part.where((F.col("on_edge") == 1) | (F.col("crossings") % 2 == 1))
            .select("px", "py", "pid", "zcta"))


def point_zones(points: DataFrame, boundaries: DataFrame, lon: str = "lon", lat: str = "lat",
                cell_deg: float = DEFAULT_CELL_DEG, band_deg: float = DEFAULT_BAND_DEG) -> DataFrame:
    """For distinct points (lon, lat): the smallest ZCTA whose polygon covers each.

    Points covered by no polygon are absent.
    """
    return (covering_zones(points, boundaries, lon, lat, cell_deg, band_deg)
            .groupBy(lon, lat).agg(F.min("zcta").alias("zcta")))


def point_in_polygon_join(offenses: DataFrame, boundaries: DataFrame,
                          cell_deg: float = DEFAULT_CELL_DEG,
                          band_deg: float = DEFAULT_BAND_DEG) -> DataFrame:
    """Left spatial join of cleaned offenses to ZCTA boundaries.

    Every offense row is kept, with ``zcta`` = the smallest code among the
    polygons covering (open_data_lon, open_data_lat), NULL when a coordinate is
    NULL or nothing covers it. ``occur_time`` is dropped.
    """
    zones = point_zones(located_points(offenses), boundaries, lon=LON, lat=LAT,
                        cell_deg=cell_deg, band_deg=band_deg)
    return attach_zones(offenses, zones)


def located_points(offenses: DataFrame) -> DataFrame:
    """The distinct locations of ``offenses`` that have both coordinates."""
    return offenses.select(LON, LAT).where(F.col(LON).isNotNull() & F.col(LAT).isNotNull()).distinct()


def attach_zones(offenses: DataFrame, zones: DataFrame) -> DataFrame:
    """``offenses`` without ``occur_time`` and with the ``zcta`` of their location in ``zones``."""
    keep = [c for c in offenses.columns if c != "occur_time"]
    # Rows without coordinates match nothing; a number of their own spreads them over
    # the join's partitions instead of gathering them under one NULL key. The number of
    # the others follows from their location: a constant would be dropped from the join's keys.
    located = F.col(LON).isNotNull() & F.col(LAT).isNotNull()
    spread = F.when(located, F.xxhash64(LON, LAT)).otherwise(F.xxhash64(*keep))
    return (offenses.select(*keep, spread.alias("_spread"))
            .join(zones.withColumn("_spread", F.xxhash64(LON, LAT)), [LON, LAT, "_spread"], "left")
            .select(*keep, "zcta"))


# Reference SQL (DuckDB): a brute-force version of the same assignment over the
# ``clean_offenses`` and ``boundaries`` CTEs. It tests every edge of every part
# whose bounding box holds the point and finds crossings by interpolating the
# edge's x at the point's latitude, independently of the banded plan above.
ASSIGNMENT_CTE = """pip_parts as (
  select zcta, generate_subscripts(geom, 1) as part, unnest(geom) as poly from boundaries
),
pip_rings as (select zcta, part, unnest(poly) as ring from pip_parts),
pip_ring_idx as (select zcta, part, ring, unnest(range(1, len(ring) + 1)) as i from pip_rings),
pip_edges as (
  select zcta, part,
         ring[i][1] as xa, ring[i][2] as ya,
         ring[(i % len(ring)) + 1][1] as xb, ring[(i % len(ring)) + 1][2] as yb
  from pip_ring_idx
),
pip_boxes as (
  select zcta, part, min(least(xa, xb)) as xmin, max(greatest(xa, xb)) as xmax,
         min(least(ya, yb)) as ymin, max(greatest(ya, yb)) as ymax
  from pip_edges group by zcta, part
),
pip_points as (
  select distinct open_data_lon as px, open_data_lat as py from clean_offenses
  where open_data_lon is not null and open_data_lat is not null
),
pip_candidates as (
  select p.px, p.py, b.zcta, b.part from pip_points p join pip_boxes b
    on p.px between b.xmin and b.xmax and p.py between b.ymin and b.ymax
),
pip_tests as (
  select c.px, c.py, c.zcta, c.part,
         bool_or((e.xb - e.xa) * (c.py - e.ya) = (e.yb - e.ya) * (c.px - e.xa)
                 and c.px between least(e.xa, e.xb) and greatest(e.xa, e.xb)
                 and c.py between least(e.ya, e.yb) and greatest(e.ya, e.yb)) as on_edge,
         sum(case when (e.ya > c.py) <> (e.yb > c.py)
                   and c.px < e.xa + (c.py - e.ya) * (e.xb - e.xa) / (e.yb - e.ya)
                  then 1 else 0 end) as crossings
  from pip_candidates c join pip_edges e on c.zcta = e.zcta and c.part = e.part
  group by c.px, c.py, c.zcta, c.part
),
pip_zones as (
  select px, py, min(zcta) as zcta from pip_tests
  where on_edge or crossings % 2 = 1 group by px, py
),
assigned as (
  select o.case_number, o.neighborhood, o.offense_category, o.offense_type,
         o.council_district, o.offense_count, o.open_data_lat, o.open_data_lon,
         o.occur_date, o.report_date, o.report_month_year, o._loaded_at, z.zcta
  from clean_offenses o left join pip_zones z
    on o.open_data_lon = z.px and o.open_data_lat = z.py
)"""
