"""Time-keyed enrichment: monthly weather, daily weather and the nearest
census vintage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentgrid.operators.broadcast import DIMENSION_MAX_ROWS, broadcast_if_small, has_at_most

ACS_COLUMNS = ["acs_year", "population", "poverty_universe", "poverty_count",
               "poverty_rate_pct", "median_household_income"]


def monthly_weather(weather_daily: DataFrame) -> DataFrame:
    """Per month with at least one day: mean daily high and total precipitation
    over the non-NULL days (NULL when none). Partial months are not scaled."""
    return weather_daily.groupBy(F.trunc("obs_date", "month").alias("month_start")).agg(
        F.avg("temp_max_c").alias("avg_temp_max_c"),
        F.sum("precip_mm").alias("total_precip_mm"),
    )


def nearest_vintage(pairs: DataFrame, acs: DataFrame) -> DataFrame:
    """As-of join, nearest in either direction: for each (zcta, year) the census
    vintage of that ZCTA with the smallest |vintage - year|, ties to the earlier
    vintage; NULL acs_year when the ZCTA has no census row.

    ``pairs`` are distinct (zcta, year); both sides are small (ZCTAs x years and
    ZCTAs x vintages), so the join and the min_by aggregate are cheap.
    """
    vintages = acs.select("zcta", F.col("acs_year"),
                          F.col("acs_year").try_cast("int").alias("vintage")).where(
        F.col("vintage").isNotNull()).distinct()
    matched = pairs.join(vintages, "zcta", "left")
    gap = F.abs(F.col("vintage") - F.col("year"))
    return matched.groupBy("zcta", "year").agg(
        F.min_by("acs_year", F.struct(gap.alias("gap"), F.col("vintage"))).alias("acs_year"))


def vintage_lookup(acs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nearest vintage for every (zcta, year) inside each ZCTA's vintage span,
    with the six census columns, plus each ZCTA's first and last vintage.

    Any year before a ZCTA's first vintage is nearest to that first vintage and
    any year after its last to the last, so clamping an event year into the span
    and looking it up gives the nearest vintage for every year. Both tables come
    from the census table alone (ZCTAs x years of the span): their size does not
    grow with offense volume.
    """
    measures = (acs.select("zcta", *ACS_COLUMNS)
                .withColumn("vintage", F.col("acs_year").try_cast("int"))
                .where(F.col("vintage").isNotNull())
                .dropDuplicates(["zcta", "acs_year"]))
    spans = measures.groupBy("zcta").agg(F.min("vintage").alias("first_vintage"),
                                         F.max("vintage").alias("last_vintage"))
    years = spans.select("zcta", F.explode(F.sequence("first_vintage", "last_vintage")).alias("year"))
    picks = nearest_vintage(years, measures)
    lookup = picks.join(measures.drop("vintage"), ["zcta", "acs_year"]).select(
        "zcta", "year", *ACS_COLUMNS)
    return lookup, spans


def attach_nearest_vintage(facts: DataFrame, acs: DataFrame, year_col: str = "year") -> DataFrame:
    """Left-join the six census columns of the nearest vintage onto ``facts``,
    which must carry ``zcta`` and ``year_col``. Row count is preserved.

    The lookup tables are bounded by ZCTAs x census years, so within the
    dimension bound they are broadcast and the facts are not shuffled for this
    join; past it the join shuffles on the ZCTA.
    """
    lookup, spans = vintage_lookup(acs)
    found = lookup.withColumnRenamed("year", "_lookup_year")
    # spans has one row per ZCTA of the lookup, never more rows than it: one
    # check bounds both sides.
    if has_at_most(found, DIMENSION_MAX_ROWS):
        spans, found = F.broadcast(spans), F.broadcast(found)
    clamped = F.least(F.greatest(F.col(year_col), F.col("first_vintage")), F.col("last_vintage"))
    with_span = facts.join(spans, "zcta", "left").withColumn("_lookup_year", clamped)
    return (with_span.join(found, ["zcta", "_lookup_year"], "left")
            .drop("_lookup_year", "first_vintage", "last_vintage"))


def daily_weather_join(assigned: DataFrame, weather_daily: DataFrame) -> DataFrame:
    """Attach the day's high and precipitation, on occur_date else report_date.

    The weather side has one row per day of the history (a few thousand rows),
    so it is broadcast after a size check and the facts are not shuffled.
    """
    w = weather_daily.select(
        F.col("obs_date").alias("_day"),
        F.col("temp_max_c").alias("daily_high_temp_c"),
        F.col("precip_mm").alias("daily_precip_mm"),
    )
    day = F.coalesce(F.col("occur_date"), F.col("report_date"))
    return (
        assigned.join(broadcast_if_small(w), day == F.col("_day"), "left")
        .drop("_day")
    )


def monthly_weather_join(facts: DataFrame, weather_monthly: DataFrame) -> DataFrame:
    """Left-join city-wide monthly weather on ``month_start`` (one row per month,
    broadcast after a size check)."""
    w = weather_monthly.select(
        "month_start",
        F.col("avg_temp_max_c").alias("month_avg_high_temp_c"),
        F.col("total_precip_mm").alias("month_total_precip_mm"),
    )
    return facts.join(broadcast_if_small(w), "month_start", "left")
