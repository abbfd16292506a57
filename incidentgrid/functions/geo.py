"""Geometry values: multipolygons as nested arrays of doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentgrid.functions.text import _col

RING = T.ArrayType(T.ArrayType(T.DoubleType()))
POLYGON = T.ArrayType(RING)
# polygon -> ring (exterior first, then holes) -> vertex -> [lon, lat]
MULTIPOLYGON = T.ArrayType(POLYGON)


def to_multipolygon(geometry_type, coordinates) -> Column:
    """Parse GeoJSON coordinates text; a Polygon is promoted to a one-part
    MultiPolygon. Coordinates are kept exactly as written (no reprojection)."""
    gtype, text = _col(geometry_type), _col(coordinates)
    polygon = F.from_json(text, POLYGON)
    return (
        F.when((gtype == "Polygon") & polygon.isNotNull(), F.array(polygon))
        .when(gtype == "MultiPolygon", F.from_json(text, MULTIPOLYGON))
    )
