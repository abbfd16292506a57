"""Rounding, guarded ratios, bands and correlation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from incidentgrid.functions.text import _col


def round_decimal(c, places: int) -> Column:
    """Round half away from zero on the value taken as a 10-place decimal.

    Rounding a double directly would round its binary value (2.675 -> 2.67);
    going through decimal(30,10) rounds what a reader sees.
    """
    return F.round(_col(c).cast("decimal(30,10)"), places).cast("double")


def round_to_long(c) -> Column:
    """Round half away from zero to a whole number, as a long."""
    return F.round(_col(c).cast("decimal(30,10)"), 0).cast("long")


def safe_ratio(num, den, scale: float = 1.0, default=None) -> Column:
    """num * scale / den when den > 0, else ``default`` (NULL when None)."""
    num, den = _col(num), _col(den)
    value = num.cast("double") * F.lit(float(scale)) / den.cast("double")
    fallback = F.lit(None).cast("double") if default is None else F.lit(float(default))
    return F.when(den > 0, value).otherwise(fallback)


# Precipitation bands, driest first: (upper bound in mm, exclusive; label).
PRECIP_BANDS = [
    (50.0, "Dry (0-50mm)"),
    (100.0, "Light (50-100mm)"),
    (200.0, "Moderate (100-200mm)"),
    (None, "Heavy (200+mm)"),
]


def precip_band(c) -> Column:
    c = _col(c)
    expr = None
    for bound, label in PRECIP_BANDS:
        if bound is None:
            expr = expr.otherwise(F.lit(label))
        elif expr is None:
            expr = F.when(c < bound, F.lit(label))
        else:
            expr = expr.when(c < bound, F.lit(label))
    return F.when(c.isNotNull(), expr)


def precip_band_order(band) -> Column:
    """Sort index of a band label, driest first."""
    labels = F.array(*[F.lit(label) for _, label in PRECIP_BANDS])
    return F.array_position(labels, _col(band))


def pearson(x, y) -> Column:
    """Pearson r over rows where both sides are non-NULL, as an aggregate.

    NULL with fewer than two pairs or a constant side. ``F.corr`` raises on a
    constant side under ANSI mode, so r is built from the regression sums.
    """
    x, y = _col(x).cast("double"), _col(y).cast("double")
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
