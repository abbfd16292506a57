"""Monthly rollups of the ZCTA mart shared by the weather and precipitation
views, and the primary-neighborhood ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INFLATED = "inflated"
ACTUAL = "actual"


def _precip_figure(mode: str):
    if mode == INFLATED:
        # The monthly value repeats on every mart row; summing it and dividing by
        # the month's distinct ZCTAs gives the dashboard's per-ZCTA figure, which
        # equals the true total times the rows per ZCTA.
        return F.try_divide(F.sum("month_total_precip_mm"), F.count_distinct("zcta"))
    if mode == ACTUAL:
        return F.max("month_total_precip_mm")
    raise ValueError(f"precipitation mode must be {INFLATED!r} or {ACTUAL!r}, got {mode!r}")


def monthly_series(mart: DataFrame, by: tuple[str, ...] = (), precip: str = INFLATED) -> DataFrame:
    """Per month (and ``by`` keys): summed weight, mean monthly high over the
    rows that have one, and the precipitation figure. Unrounded."""
    return mart.groupBy("month_start", *by).agg(
        F.sum("offense_count").cast("long").alias("total"),
        F.avg("month_avg_high_temp_c").alias("avg_high_c"),
        _precip_figure(precip).alias("precip_mm"),
    )


def primary_neighborhood(mart: DataFrame) -> DataFrame:
    """Per ZCTA the non-NULL neighborhood with the largest summed weight, ties to
    the smaller name in code-point order: (zcta, neighborhood, total).

    An aggregate (min_by over (-total, name)) rather than a ranking window, so a
    ZCTA with many neighborhoods never becomes one task's sort.
    """
    totals = (mart.where(F.col("neighborhood").isNotNull())
              .groupBy("zcta", "neighborhood")
              .agg(F.sum("offense_count").cast("long").alias("total")))
    pick = F.min_by(F.struct("neighborhood", "total"),
                    F.struct((-F.col("total")).alias("neg"), F.col("neighborhood")))
    return totals.groupBy("zcta").agg(pick.alias("p")).select(
        "zcta", F.col("p.neighborhood").alias("neighborhood"), F.col("p.total").alias("total"))


def largest_neighborhood() -> Column:
    """Aggregate over rows of one neighborhood each: the non-NULL name with the
    largest ``offense_count``, ties to the smaller name; NULL without a name."""
    rank = F.struct((-F.col("offense_count")).alias("neg"), F.col("neighborhood"))
    return F.min_by("neighborhood", F.when(F.col("neighborhood").isNotNull(), rank))
