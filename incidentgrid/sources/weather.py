"""Daily weather from API payloads holding parallel arrays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def valid_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads with a ``daily`` block whose ``time`` array is not empty."""
    return payloads.where(F.col("daily").isNotNull() & (F.size("daily.time") >= 1))


def daily_weather(payloads: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """One row per day of the newest valid payload: obs_date, temp_max_c, precip_mm.

    ``time`` sets the length; a measure is NULL where its array is missing,
    shorter than ``time`` or holds NULL. Older payloads contribute nothing.
    """
    newest = valid_payloads(payloads).agg(F.max_by("daily", "fetched_at").alias("daily"))
    days = newest.where(F.col("daily").isNotNull()).select(
        F.posexplode("daily.time").alias("i", "day"), "daily")
    return days.select(
        F.try_to_date("day", "yyyy-MM-dd").alias("obs_date"),
        F.get("daily.temperature_2m_max", F.col("i")).alias("temp_max_c"),
        F.get("daily.precipitation_sum", F.col("i")).alias("precip_mm"),
        F.lit(loaded_at).cast("timestamp").alias("_loaded_at"),
    )


# Reference SQL (DuckDB) over ``weather_payloads``.
WEATHER_LOAD_CTE = """newest_payload as (
  select daily from weather_payloads
  where daily is not null and len(daily.time) >= 1
  order by fetched_at desc limit 1
),
weather_positions as (
  select unnest(range(1, len(daily.time) + 1)) as i, daily from newest_payload
),
weather_load as (
  select cast(daily.time[i] as date) as obs_date,
         daily.temperature_2m_max[i] as temp_max_c,
         daily.precipitation_sum[i] as precip_mm,
         timestamptz '2027-01-10 00:00:00+00' as _loaded_at
  from weather_positions
)"""
