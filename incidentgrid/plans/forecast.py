"""Forecast of monthly offense totals per neighborhood."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentgrid.functions.parse import month_label_to_date

FIRST_FORECAST_MONTH = dt.date(2026, 1, 1)


def neighborhood_forecast(mart: DataFrame, first_month: dt.date = FIRST_FORECAST_MONTH) -> DataFrame:
    """Forecast and actual totals of the twelve months from ``first_month``.

    A neighborhood's forecast is its monthly mean over the last twelve months before
    ``first_month`` times the season of the whole city: the mean share of that calendar
    month in earlier years. One neighborhood's own season is mostly noise. Only labels
    before ``first_month`` count; a neighborhood silent in the last year is forecast as 0.
    """
    label_month = month_label_to_date("report_month_year")
    # Months from the first forecast month on: 0 to 11 are forecast, negative ones are known.
    ahead = (F.year(label_month) - first_month.year) * 12 + F.month(label_month) - first_month.month
    series = (mart.select("neighborhood", ahead.alias("ahead"), "offense_count")
              .where(F.col("neighborhood").isNotNull() & (F.col("ahead") < 12))
              .groupBy("neighborhood", "ahead").agg(F.sum("offense_count").alias("total")))
    known = series.where("ahead < 0")

    last_year = F.when(F.col("ahead") >= -12, F.col("total")).otherwise(0)
    level = known.groupBy("neighborhood").agg((F.sum(last_year) / 12).alias("level"))

    city = known.groupBy("ahead").agg(F.sum("total").alias("total")).select(
        F.floor(F.col("ahead") / 12).alias("year"), F.pmod("ahead", F.lit(12)).alias("ahead"), "total")
    # Years with all months only: a part of a year has another mean.
    means = city.groupBy("year").agg(F.avg("total").alias("mean"), F.count("*").alias("months"))
    season = (city.join(means.where("months = 12 and mean > 0"), "year")
              .groupBy("ahead").agg(F.avg(F.col("total") / F.col("mean")).alias("season")))

    months = level.select("*", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("ahead"))
    return (months.join(season, "ahead", "left").join(series, ["neighborhood", "ahead"], "left")
            .select("neighborhood",
                    F.date_format(F.add_months(F.lit(first_month), F.col("ahead")), "yyyy-MM").alias("month"),
                    F.coalesce("total", F.lit(0)).cast("long").alias("actual"),
                    (F.col("level") * F.coalesce("season", F.lit(1.0))).alias("forecast")))
