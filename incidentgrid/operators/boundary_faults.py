"""Faults in boundaries that misplace offenses: crossing rings and overlapping ZCTAs.

* **Crossings.** The edges of a feature are dealt into latitude bands, as many as it has
  edges, and compared within a band. A pair counts in the first band that both touch.
* **Overlaps.** Grid cells bring together ZCTAs whose boxes meet. The area that a pair has
  in common is summed over vertical slabs between neighbouring vertices and crossings: no
  edge starts, ends or crosses another inside a slab, so the covered length at its middle
  times its width is exact. A ZCTA paired with itself gives its own area.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentgrid.operators.spatial import orientation_sign, polygon_edges
from incidentgrid.session import reliable_checkpoint

PAIR_CELL_DEG = 0.25
LEAST_SHARE = 1e-9  # common borders give slivers of rounding errors
SLABS_AT_ONCE = 4096
_ENDS = ["x1", "y1", "x2", "y2"]
_RING = ["side", "feature", "part", "hole"]  # hole 0 is the outer ring


def feature_edges(boundaries: DataFrame) -> DataFrame:
    """Ring edges: (feature, copies, zcta, part, hole, x1, y1, x2, y2) with y1 <= y2.

    Exact repeats of a feature are one feature with several copies.
    """
    features = (boundaries.where("zcta is not null and geom is not null")
                .groupBy("zcta", "geom").agg(F.count("*").alias("copies"))
                .withColumn("feature", F.xxhash64("zcta", F.to_json("geom"))))
    rings = (features.select("feature", "copies", "zcta", F.posexplode("geom").alias("part", "rings"))
             .select("feature", "copies", "zcta", "part", F.posexplode("rings").alias("hole", "vertices"))
             .withColumn("rings", F.array("vertices")))
    return polygon_edges(rings, keys=("feature", "copies", "zcta", "part", "hole"))


def edge_crossings(edges: DataFrame) -> DataFrame:
    """``zcta, n``: pairs of edges of one feature that cross at a point inside both."""
    boxes = edges.groupBy("feature").agg(
        F.min("y1").alias("bottom"), ((F.max("y2") - F.min("y1")) / F.count("*")).alias("height"))
    sized = edges.join(boxes, "feature").where("height > 0")

    def band(y):
        return F.floor((F.col(y) - F.col("bottom")) / F.col("height")).cast("int")

    banded = (sized.select("feature", "copies", "zcta", *_ENDS, band("y1").alias("first"),
                           F.explode(F.sequence(band("y1"), band("y2"))).alias("band")))
    other = banded.select("feature", "band", F.col("first").alias("other_first"),
                          *[F.col(c).alias(f"other_{c}") for c in _ENDS])
    ends, other_ends = F.struct(*_ENDS), F.struct(*[f"other_{c}" for c in _ENDS])
    pairs = banded.join(other, ["feature", "band"]).where(
        (F.col("band") == F.greatest("first", "other_first")) & (ends < other_ends)
        & (F.greatest("x1", "x2") > F.least("other_x1", "other_x2"))
        & (F.least("x1", "x2") < F.greatest("other_x1", "other_x2")))

    def parted(frame: DataFrame) -> DataFrame:
        """The pairs whose second edge has its ends on two sides of the first one's line."""
        return frame.where(orientation_sign(F.col("other_x1"), F.col("other_y1"))
                           * orientation_sign(F.col("other_x2"), F.col("other_y2")) < 0)

    swapped = parted(pairs).select("zcta", "copies", *[F.col(f"other_{c}").alias(c) for c in _ENDS],
                                   *[F.col(c).alias(f"other_{c}") for c in _ENDS])
    return parted(swapped).groupBy("zcta").agg(F.sum("copies").alias("n"))


def _pairs_by_box(edges: DataFrame, cell_deg: float) -> DataFrame:
    """``zcta, other, low, high``: ZCTAs (zcta <= other) with parts whose boxes meet, and the
    longitudes between which they do."""
    boxes = edges.where("hole = 0").groupBy("zcta", "feature", "part").agg(
        F.min(F.least("x1", "x2")).alias("west"), F.max(F.greatest("x1", "x2")).alias("east"),
        F.min("y1").alias("south"), F.max("y2").alias("north"))

    def cells(low, high):
        return F.explode(F.sequence(*[F.floor(F.col(c) / cell_deg).cast("int") for c in (low, high)]))

    placed = boxes.withColumn("cx", cells("west", "east")).withColumn("cy", cells("south", "north"))
    a, b = placed.alias("a"), placed.alias("b")
    low, high = F.greatest("a.west", "b.west"), F.least("a.east", "b.east")
    return (a.join(b, (F.col("a.cx") == F.col("b.cx")) & (F.col("a.cy") == F.col("b.cy")))
            .where((F.col("a.zcta") <= F.col("b.zcta")) & (low < high)
                   & (F.greatest("a.south", "b.south") < F.least("a.north", "b.north")))
            .groupBy(F.col("a.zcta").alias("zcta"), F.col("b.zcta").alias("other"))
            .agg(F.min(low).alias("low"), F.max(high).alias("high")))


class _Slabs:
    """Edges that run from left to right, cut at the longitudes ``cuts``."""

    def __init__(self, edges: pd.DataFrame, cuts: np.ndarray):
        self.cuts = cuts
        self.x, self.y = edges.left.to_numpy(), edges.left_y.to_numpy()
        self.slope = (edges.right_y.to_numpy() - self.y) / (edges.right.to_numpy() - self.x)
        self.first = np.searchsorted(cuts, self.x)
        self.last = np.searchsorted(cuts, np.minimum(edges.right.to_numpy(), cuts[-1]))

    def parts(self):
        """Per some slabs: edge and slab of each piece, sorted by slab and height, and its height."""
        for start in range(0, len(self.cuts) - 1, SLABS_AT_ONCE):
            stop = min(start + SLABS_AT_ONCE, len(self.cuts) - 1)
            first = np.clip(self.first, start, stop)
            n = np.maximum(np.clip(self.last, start, stop) - first, 0)
            edge = np.repeat(np.arange(len(n)), n)
            slab = np.arange(len(edge)) - np.repeat(np.cumsum(n) - n - first, n)
            height = self.height(edge, (self.cuts[slab] + self.cuts[slab + 1]) / 2)
            order = np.lexsort((height, slab))
            yield edge[order], slab[order], height[order]

    def height(self, edge: np.ndarray, x: np.ndarray) -> np.ndarray:
        return self.y[edge] + (x - self.x[edge]) * self.slope[edge]

    def crossings(self) -> np.ndarray:
        """Longitudes inside slabs where neighbouring edges cross."""
        found = [np.empty(0)]
        for edge, slab, _ in self.parts():
            same = np.flatnonzero(slab[1:] == slab[:-1])
            lower, upper, left, right = edge[same], edge[same + 1], self.cuts[slab[same]], self.cuts[slab[same] + 1]
            before = self.height(upper, left) - self.height(lower, left)
            after = self.height(upper, right) - self.height(lower, right)
            cross = before * after < 0
            share = before[cross] / (before[cross] - after[cross])
            inside = (share > 1e-9) & (share < 1 - 1e-9)  # else a cut that rounding moved a little
            found.append((left[cross] + share * (right - left)[cross])[inside])
        return np.setdiff1d(np.concatenate(found), self.cuts)


def common_area(edges: pd.DataFrame, low: float, high: float) -> float:
    """Area between two longitudes that every ``side`` of ``edges`` covers.

    A side covers what any of its parts covers: the inside of its outer ring without the
    insides of its holes.
    """
    turned = edges.x1 > edges.x2
    edges = edges.assign(left=edges.x1.where(~turned, edges.x2), left_y=edges.y1.where(~turned, edges.y2),
                         right=edges.x2.where(~turned, edges.x1), right_y=edges.y2.where(~turned, edges.y1))
    edges = edges[edges.left < edges.right]
    number = edges.groupby(_RING).ngroup().to_numpy()
    rings = list(edges[_RING].drop_duplicates().sort_values(_RING).itertuples(index=False, name=None))
    ends = np.concatenate([edges.left, edges.right, [low, high]])
    # Edges that start further west are cut there, so that slabs begin at ``low``.
    slope = (edges.right_y - edges.left_y) / (edges.right - edges.left)
    west = edges.left < low
    edges = edges.assign(left_y=edges.left_y.where(~west, edges.left_y + (low - edges.left) * slope),
                         left=edges.left.where(~west, low))
    slabs = _Slabs(edges, np.unique(ends[(ends >= low) & (ends <= high)]))
    while len(new := slabs.crossings()):
        slabs = _Slabs(edges, np.union1d(slabs.cuts, new))

    area = 0.0
    for edge, slab, height in slabs.parts():
        ring = number[edge]
        covered: dict[int, np.ndarray] = {}
        part = None
        for i, (side, feature, part_number, hole) in enumerate(rings):
            # A ring has an even number of edges in every slab, so the count need not start anew.
            inside = np.cumsum(ring == i) % 2 == 1
            if hole == 0:
                part = inside
            else:
                part &= ~inside
            if i + 1 == len(rings) or rings[i + 1][:3] != (side, feature, part_number):
                covered[side] = covered.get(side, False) | part
        if len(edge):
            everywhere = np.logical_and.reduce(list(covered.values()))[:-1]
            width = (slabs.cuts[slab + 1] - slabs.cuts[slab])[:-1]
            area += float(np.sum((np.diff(height) * width)[everywhere & (slab[1:] == slab[:-1])]))
    return area


def overlaps(edges: DataFrame, cell_deg: float = PAIR_CELL_DEG, least_share: float = LEAST_SHARE) -> DataFrame:
    """``zcta, other, share``: ZCTAs (zcta < other) with an area in common, as a share of the smaller one."""
    pairs = _pairs_by_box(edges, cell_deg)
    sides = pairs.withColumn("member", F.explode(F.when(
        F.col("zcta") == F.col("other"), F.array("zcta")).otherwise(F.array("zcta", "other"))))
    members = (sides.join(edges.withColumnRenamed("zcta", "member"), "member")
               .where((F.greatest("x1", "x2") > F.col("low")) & (F.least("x1", "x2") < F.col("high")))
               .withColumn("side", (F.col("member") != F.col("zcta")).cast("int"))
               .select("zcta", "other", "low", "high", *_RING, *_ENDS))

    def measure(key: tuple[str, str], group: pd.DataFrame) -> pd.DataFrame:
        both = group.side.nunique() == (1 if key[0] == key[1] else 2)
        area = common_area(group, group.low.iloc[0], group.high.iloc[0]) if both else 0.0
        return pd.DataFrame({"zcta": [key[0]], "other": [key[1]], "area": [area]})

    areas = reliable_checkpoint(members.groupBy("zcta", "other").applyInPandas(
        measure, "zcta string, other string, area double"))
    own = areas.where("zcta = other and area > 0")
    return (areas.where("zcta < other")
            .join(own.select("zcta", F.col("area").alias("own")), "zcta")
            .join(own.select("other", F.col("area").alias("other_own")), "other")
            .select("zcta", "other", F.least(F.col("area") / F.least("own", "other_own"), F.lit(1.0)).alias("share"))
            .where(F.col("share") > least_share))


def boundary_faults(boundaries: DataFrame) -> DataFrame:
    """One row per fault of ``boundaries`` (zcta, geom): ``kind, zcta, other, n, share``.

    ``crossing``: the rings of a ZCTA cross themselves or each other ``n`` times; touching is
    no crossing. ``overlap``: ``zcta`` and ``other`` have an area in common, ``share`` of the
    smaller one. Several features of one code are one ZCTA and no fault.
    """
    edges = reliable_checkpoint(feature_edges(boundaries))
    crossing = edge_crossings(edges).select(
        F.lit("crossing").alias("kind"), "zcta", F.lit(None).cast("string").alias("other"), "n",
        F.lit(None).cast("double").alias("share"))
    return crossing.unionByName(overlaps(edges).select(
        F.lit("overlap").alias("kind"), "zcta", "other", F.lit(None).cast("long").alias("n"), "share"))
