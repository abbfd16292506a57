"""Typed, tidied views of the raw tables. No row is dropped from offenses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentgrid.functions.parse import guarded_date, guarded_double, guarded_int
from incidentgrid.functions.numeric import safe_ratio
from incidentgrid.functions.text import blank_to_null, trim_spaces

CLEAN_OFFENSE_COLUMNS = [
    "case_number", "neighborhood", "offense_category", "offense_type", "council_district",
    "offense_count", "open_data_lat", "open_data_lon", "occur_date", "report_date",
    "occur_time", "report_month_year", "_loaded_at",
]


def clean_offenses(raw: DataFrame) -> DataFrame:
    """Trim text and turn blanks into NULL; parse weight, coordinates and dates
    only when their text has a valid shape. Repeats are kept; nothing is dropped."""
    return raw.select(
        blank_to_null("case_number").alias("case_number"),
        blank_to_null("neighborhood").alias("neighborhood"),
        blank_to_null("offense_category").alias("offense_category"),
        blank_to_null("offense_type").alias("offense_type"),
        blank_to_null("council_district").alias("council_district"),
        guarded_int("offense_count").alias("offense_count"),
        guarded_double("open_data_lat").alias("open_data_lat"),
        guarded_double("open_data_lon").alias("open_data_lon"),
        guarded_date("occur_date").alias("occur_date"),
        guarded_date("report_date").alias("report_date"),
        blank_to_null("occur_time").alias("occur_time"),
        blank_to_null("report_month_year").alias("report_month_year"),
        F.col("_loaded_at"),
    )


def clean_acs(acs: DataFrame) -> DataFrame:
    """Trimmed keys, blank keys dropped, plus the poverty rate in percent."""
    rate = F.when(F.col("poverty_count").isNotNull(),
                  safe_ratio("poverty_count", "poverty_universe", 100.0))
    return (
        acs.withColumn("zcta", trim_spaces("zcta"))
        .where(F.col("zcta") != "")
        .select(
            "zcta",
            trim_spaces("acs_year").alias("acs_year"),
            "population", "poverty_universe", "poverty_count", "median_household_income",
            rate.alias("poverty_rate_pct"),
            "_loaded_at",
        )
    )


def clean_boundaries(geometry: DataFrame) -> DataFrame:
    """Trimmed keys; blank keys and missing geometry dropped."""
    return (
        geometry.withColumn("zcta", trim_spaces("zcta"))
        .where((F.col("zcta") != "") & F.col("geom").isNotNull())
        .select("zcta", "geom", "_loaded_at")
    )


def clean_points(reference: DataFrame) -> DataFrame:
    """Trimmed keys; blank keys and missing coordinates dropped."""
    return (
        reference.withColumn("zcta", trim_spaces("zcta"))
        .where(F.col("zcta") != "")
        .na.drop(subset=["intpt_lat", "intpt_lon"])
        .select("zcta", "intpt_lat", "intpt_lon", "_loaded_at")
    )


def clean_weather(weather: DataFrame) -> DataFrame:
    return weather.select("obs_date", "temp_max_c", "precip_mm", "_loaded_at")


# ---- reference SQL (DuckDB) over the landed ``offenses`` and ``acs_rows`` views --

def _blank(c: str) -> str:
    return f"nullif(trim({c}, ' '), '') as {c}"


def int_sql(c: str) -> str:
    return (f"(case when regexp_full_match(trim({c}, ' '), '[0-9]+') "
            f"then try_cast(trim({c}, ' ') as integer) end)")


def double_sql(c: str) -> str:
    return (f"(case when regexp_full_match(trim({c}, ' '), '-?[0-9]+([.][0-9]+)?') "
            f"then cast(trim({c}, ' ') as double) end)")


def date_sql(c: str) -> str:
    return (f"(case when regexp_full_match(trim({c}, ' '), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"then cast(try_strptime(trim({c}, ' '), '%m/%d/%Y') as date) end)")


def _int(c: str) -> str:
    return f"{int_sql(c)} as {c}"


def _dbl(c: str) -> str:
    return f"{double_sql(c)} as {c}"


def _date(c: str) -> str:
    return f"{date_sql(c)} as {c}"


CLEAN_OFFENSES_CTE = f"""clean_offenses as (
  select {_blank('case_number')}, {_blank('neighborhood')}, {_blank('offense_category')},
         {_blank('offense_type')}, {_blank('council_district')}, {_int('offense_count')},
         {_dbl('open_data_lat')}, {_dbl('open_data_lon')}, {_date('occur_date')},
         {_date('report_date')}, {_blank('occur_time')}, {_blank('report_month_year')},
         _loaded_at
  from offenses
)"""

CLEAN_OFFENSES_SQL = f"with {CLEAN_OFFENSES_CTE} select * from clean_offenses"

# Needs the acs_load CTE.
CLEAN_ACS_CTE = """clean_acs as (
  select trim(zcta, ' ') as zcta, trim(acs_year, ' ') as acs_year, population, poverty_universe,
         poverty_count, median_household_income,
         case when poverty_universe > 0 and poverty_count is not null
              then 100.0 * poverty_count / poverty_universe end as poverty_rate_pct,
         _loaded_at
  from acs_load where trim(zcta, ' ') <> ''
)"""


def with_ctes(*ctes: str) -> str:
    """Join CTE definitions into the head of one statement."""
    return "with " + ",\n".join(ctes) + "\n"
