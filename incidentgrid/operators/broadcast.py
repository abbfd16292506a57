"""Broadcast a join side only when its size is checked, else shuffle.

Dimension sides (region ZCTAs, census lookups, days and months of weather) are
small by nature, but "small by nature" is a promise about the data, not a
fact. Each is counted before it is marked for broadcast; the count stops one
row past the bound, so the check is one short job over the dimension and never
a scan of the facts. A side over its bound is left unmarked and the join
falls back to a shuffle on the key (sort-merge), so a dimension that outgrows
its bound is never copied whole into every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows above which a dimension side is not broadcast. A few hundred thousand
# narrow rows are a few tens of MB once built into a hash relation.
DIMENSION_MAX_ROWS = 250_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds no more than ``max_rows`` rows; reads at most
    ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DIMENSION_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows,
    otherwise ``df`` unchanged so the join shuffles both sides on its key."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df
