"""The monthly marts and the hourly rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentgrid.functions.calendar import event_month
from incidentgrid.functions.parse import HOUR_OF_DAY_SQL, hour_of_day
from incidentgrid.operators.temporal import (
    ACS_COLUMNS,
    attach_nearest_vintage,
    monthly_weather_join,
)

NEIGHBORHOOD_KEYS = ["report_month_year", "neighborhood", "offense_category", "offense_type"]
ZCTA_KEYS = ["month_start", "zcta", "neighborhood", "offense_category", "offense_type"]
HOURLY_KEYS = ["occur_hour", "offense_category", "neighborhood", "report_month_year",
               "month_start"]
ROWS = "offense_rows"
ZCTA_MART_COLUMNS = ZCTA_KEYS + ACS_COLUMNS + [
    "month_avg_high_temp_c", "month_total_precip_mm", "offense_count"]


def _weight_sum():
    """Summed weight with a NULL weight counted as 0, so a total can be 0."""
    return F.sum(F.coalesce(F.col("offense_count"), F.lit(0))).cast("long").alias("offense_count")


def _group_sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(_weight_sum(), F.count(F.lit(1)).alias(ROWS))


def neighborhood_groups(clean: DataFrame) -> DataFrame:
    """The neighborhood mart with the number of rows behind each total."""
    return _group_sums(clean.where(F.col("report_month_year").isNotNull()), NEIGHBORHOOD_KEYS)


def neighborhood_mart(clean: DataFrame) -> DataFrame:
    """Weight per report-month label, neighborhood, category and type.

    Rows without a label are dropped; NULL keys form their own groups.
    """
    return neighborhood_groups(clean).drop(ROWS)


def changed_groups(groups: DataFrame, deleted: DataFrame, added: DataFrame) -> DataFrame:
    """Group sums after some rows were deleted and others added, from the sums of each.

    A group goes with its last row; one whose weights add up to 0 stays.
    """
    keys = [c for c in groups.columns if c not in ("offense_count", ROWS)]
    taken = deleted.select(*keys, *[(-F.col(c)).alias(c) for c in ("offense_count", ROWS)])
    return (groups.unionByName(taken).unionByName(added).groupBy(*keys)
            .agg(F.sum("offense_count").alias("offense_count"), F.sum(ROWS).alias(ROWS))
            .where(F.col(ROWS) > 0))


def hourly_rollup(clean: DataFrame) -> DataFrame:
    """Weight per hour of occurrence, category, neighborhood, label and
    occurrence month, over rows with an occurrence date and an hour in 0-23."""
    return (
        clean.where(F.col("occur_date").isNotNull())
        .select(
            hour_of_day("occur_time").alias("occur_hour"),
            "offense_category", "neighborhood", "report_month_year",
            F.trunc("occur_date", "month").alias("month_start"),
            "offense_count",
        )
        .where(F.col("occur_hour").between(0, 23))
        .groupBy(*HOURLY_KEYS).agg(_weight_sum())
    )


def zcta_groups(assigned: DataFrame) -> DataFrame:
    """Weight and rows per event month, ZCTA, neighborhood, category and type."""
    located = (assigned.where(F.col("zcta").isNotNull())
               .withColumn("month_start", event_month("occur_date", "report_date"))
               .where(F.col("month_start").isNotNull()))
    return _group_sums(located, ZCTA_KEYS)


def enriched_zcta_mart(groups: DataFrame, acs: DataFrame, weather_monthly: DataFrame) -> DataFrame:
    """The ZCTA mart from its group sums."""
    with_acs = attach_nearest_vintage(groups.withColumn("_year", F.year("month_start")), acs, year_col="_year")
    return monthly_weather_join(with_acs, weather_monthly).select(*ZCTA_MART_COLUMNS)


def zcta_mart(assigned: DataFrame, acs: DataFrame, weather_monthly: DataFrame) -> DataFrame:
    """Weight per event month, ZCTA, neighborhood, category and type, with the
    nearest-vintage census measures and the month's weather attached.

    The lookups depend only on group keys, so the facts are aggregated first and
    the (much smaller) groups are joined, instead of joining every fact row.
    """
    return enriched_zcta_mart(zcta_groups(assigned), acs, weather_monthly)


# ---- reference SQL (DuckDB) -------------------------------------------------------

NEIGHBORHOOD_MART_CTE = """neighborhood_mart as (
  select report_month_year, neighborhood, offense_category, offense_type,
         cast(sum(coalesce(offense_count, 0)) as bigint) as offense_count
  from clean_offenses where report_month_year is not null
  group by report_month_year, neighborhood, offense_category, offense_type
)"""

HOURLY_ROLLUP_CTE = """hourly_rollup as (
  select occur_hour, offense_category, neighborhood, report_month_year, month_start,
         cast(sum(coalesce(offense_count, 0)) as bigint) as offense_count
  from (select """ + HOUR_OF_DAY_SQL.format(c="occur_time") + """ as occur_hour,
               offense_category, neighborhood, report_month_year,
               cast(date_trunc('month', occur_date) as date) as month_start, offense_count
        from clean_offenses where occur_date is not null) t
  where occur_hour between 0 and 23
  group by occur_hour, offense_category, neighborhood, report_month_year, month_start
)"""

# Needs clean_acs, assigned and weather_load CTEs.
ZCTA_MART_CTE = """monthly_weather as (
  select cast(date_trunc('month', obs_date) as date) as month_start,
         avg(temp_max_c) as avg_temp_max_c, sum(precip_mm) as total_precip_mm
  from weather_load group by 1
),
zcta_groups as (
  select cast(date_trunc('month', coalesce(occur_date, report_date)) as date) as month_start,
         zcta, neighborhood, offense_category, offense_type,
         cast(sum(coalesce(offense_count, 0)) as bigint) as offense_count
  from assigned
  where zcta is not null and coalesce(occur_date, report_date) is not null
  group by 1, 2, 3, 4, 5
),
nearest_vintage as (
  select g.zcta, g.year,
         arg_min(a.acs_year, abs(cast(a.acs_year as integer) - g.year) * 100000
                             + cast(a.acs_year as integer)) as acs_year
  from (select distinct zcta, cast(year(month_start) as integer) as year from zcta_groups) g
  left join clean_acs a on a.zcta = g.zcta
  group by g.zcta, g.year
),
zcta_mart as (
  select g.month_start, g.zcta, g.neighborhood, g.offense_category, g.offense_type,
         a.acs_year, a.population, a.poverty_universe, a.poverty_count, a.poverty_rate_pct,
         a.median_household_income, w.avg_temp_max_c as month_avg_high_temp_c,
         w.total_precip_mm as month_total_precip_mm, g.offense_count
  from zcta_groups g
  left join nearest_vintage n on n.zcta = g.zcta and n.year = year(g.month_start)
  left join clean_acs a on a.zcta = g.zcta and a.acs_year = n.acs_year
  left join monthly_weather w on w.month_start = g.month_start
)"""
