"""Dashboard answers, one function per chart or table, over the marts.

Report-month views read the neighborhood mart, event-month views the ZCTA
mart (with the 2022 floor), and hourly views the hourly rollup. ``total`` is
always summed weight, never a row count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentgrid.functions.calendar import iso_date_text, month_abbrev, month_text
from incidentgrid.functions.numeric import (
    pearson,
    precip_band,
    precip_band_order,
    round_decimal,
    round_to_long,
    safe_ratio,
)
from incidentgrid.functions.parse import month_label_to_date
from incidentgrid.operators.filters import (
    NO_FILTER,
    DashboardFilter,
    filter_event_month,
    filter_occurrence_month,
    filter_report_month,
)
from incidentgrid.plans.reference_sql import HOURLY_CHAIN as _H
from incidentgrid.plans.reference_sql import LABEL_MONTH as _LM
from incidentgrid.plans.reference_sql import NEIGHBORHOOD_CHAIN as _N
from incidentgrid.plans.reference_sql import ZCTA_CHAIN as _Z
from incidentgrid.plans.reference_sql import pearson as _r
from incidentgrid.plans.reference_sql import rounded as _round
from incidentgrid.operators.rollups import (
    ACTUAL,
    INFLATED,
    largest_neighborhood,
    monthly_series,
    primary_neighborhood,
)

TOP_K = 15
MIN_CATEGORY_MONTHS = 6


def _total():
    return F.sum("offense_count").cast("long").alias("total")


# ---- filter menu and metadata (neighborhood mart) ----------------------------

def neighborhood_values(mart: DataFrame) -> DataFrame:
    """Distinct non-NULL neighborhoods, in code-point order."""
    return (mart.where(F.col("neighborhood").isNotNull())
            .select("neighborhood").distinct().orderBy("neighborhood"))


def category_values(mart: DataFrame) -> DataFrame:
    """Distinct non-NULL categories, in code-point order."""
    return (mart.where(F.col("offense_category").isNotNull())
            .select("offense_category").distinct().orderBy("offense_category"))


def month_range(mart: DataFrame) -> DataFrame:
    """First and last parsed report month as 'YYYY-MM'; one row."""
    m = month_label_to_date("report_month_year")
    return mart.agg(month_text(F.min(m)).alias("min_month"), month_text(F.max(m)).alias("max_month"))


def mart_summary(mart: DataFrame) -> DataFrame:
    """Row count and the text-greatest label ('September 2022' beats 'January 2026')."""
    return mart.agg(F.count(F.lit(1)).alias("mart_rows"),
                    F.max("report_month_year").alias("latest_report_month_year"))


# ---- report-month charts -----------------------------------------------------

def monthly_trend(mart: DataFrame, f: DashboardFilter = NO_FILTER) -> DataFrame:
    """Total per parsed month and label as stored; label variants of a month are
    separate rows. No zero fill."""
    rows = filter_report_month(mart, f)
    return (rows.groupBy(month_text(month_label_to_date("report_month_year")).alias("month"),
                         F.col("report_month_year").alias("month_label"))
            .agg(_total()).orderBy("month", "month_label"))


def by_category(mart: DataFrame, f: DashboardFilter = NO_FILTER) -> DataFrame:
    rows = filter_report_month(mart, f).where(F.col("offense_category").isNotNull())
    return (rows.groupBy(F.col("offense_category").alias("category")).agg(_total())
            .orderBy(F.desc("total"), "category"))


def category_by_year(mart: DataFrame, f: DashboardFilter = NO_FILTER) -> DataFrame:
    rows = filter_report_month(mart, f).where(F.col("offense_category").isNotNull())
    year = F.year(month_label_to_date("report_month_year"))
    return (rows.groupBy(year.alias("year"), F.col("offense_category").alias("category"))
            .agg(_total()).orderBy("year", F.desc("total"), "category"))


def top_neighborhoods(mart: DataFrame, f: DashboardFilter = NO_FILTER, k: int = TOP_K) -> DataFrame:
    """The k neighborhoods with the largest totals; a tie at the cut goes to the
    smaller name. Planned as a top-k (no full sort)."""
    rows = filter_report_month(mart, f).where(F.col("neighborhood").isNotNull())
    return (rows.groupBy("neighborhood").agg(_total())
            .orderBy(F.desc("total"), "neighborhood").limit(k))


# ---- hourly charts -----------------------------------------------------------

def by_hour(rollup: DataFrame, f: DashboardFilter = NO_FILTER) -> DataFrame:
    rows = filter_occurrence_month(rollup, f)
    return rows.groupBy(F.col("occur_hour").alias("hour")).agg(_total()).orderBy("hour")


def hour_category_profile(rollup: DataFrame, f: DashboardFilter = NO_FILTER) -> DataFrame:
    rows = filter_occurrence_month(rollup, f)
    return (rows.groupBy(F.col("occur_hour").alias("hour"),
                         F.col("offense_category").alias("category"))
            .agg(_total()).orderBy("hour", "category"))


# ---- event-month views over the ZCTA mart -----------------------------------

def zcta_primary_neighborhood(mart: DataFrame, f: DashboardFilter = NO_FILTER) -> DataFrame:
    return primary_neighborhood(filter_event_month(mart, f))


def monthly_series_view(mart: DataFrame, f: DashboardFilter = NO_FILTER,
                        precip: str = INFLATED) -> DataFrame:
    return monthly_series(filter_event_month(mart, f), precip=precip)


def _rounded_series(series: DataFrame) -> DataFrame:
    return series.select(
        iso_date_text("month_start").alias("month"),
        "total",
        round_decimal("avg_high_c", 1).alias("avg_high_c"),
        round_decimal("precip_mm", 1).alias("avg_precip_mm"),
    ).orderBy("month")


def weather_series(mart: DataFrame, f: DashboardFilter = NO_FILTER, precip: str = INFLATED) -> DataFrame:
    """Monthly totals beside weather, to one decimal; months without weather stay."""
    return _rounded_series(monthly_series_view(mart, f, precip))


def _scatter_months(mart: DataFrame, f: DashboardFilter, precip: str = INFLATED) -> DataFrame:
    rows = filter_event_month(mart, f).where(F.col("month_avg_high_temp_c").isNotNull())
    return monthly_series(rows, precip=precip)


def weather_scatter(mart: DataFrame, f: DashboardFilter = NO_FILTER) -> DataFrame:
    """The weather series over rows that have a temperature only."""
    return _rounded_series(_scatter_months(mart, f))


def weather_correlation(mart: DataFrame, f: DashboardFilter = NO_FILTER) -> DataFrame:
    """r of the monthly total with temperature and with precipitation, from the
    scatter months before rounding; always one row."""
    months = _scatter_months(mart, f)
    return months.agg(
        round_decimal(pearson("total", "avg_high_c"), 3).alias("r_temp"),
        round_decimal(pearson("total", "precip_mm"), 3).alias("r_precip"),
    )


def seasonality(mart: DataFrame, f: DashboardFilter = NO_FILTER) -> DataFrame:
    """Unrounded monthly series averaged per calendar month across years."""
    series = monthly_series_view(mart, f)
    return (series.groupBy(F.month("month_start").alias("month_num")).agg(
        round_to_long(F.avg("total")).alias("avg_offenses"),
        round_decimal(F.avg("avg_high_c"), 1).alias("avg_high_c"),
        round_decimal(F.avg("precip_mm"), 1).alias("avg_precip_mm"),
    ).select("month_num", month_abbrev("month_num").alias("month_name"),
             "avg_offenses", "avg_high_c", "avg_precip_mm").orderBy("month_num"))


def _precip_months(mart: DataFrame, f: DashboardFilter, precip: str = INFLATED) -> DataFrame:
    rows = filter_event_month(mart, f).where(F.col("month_total_precip_mm").isNotNull())
    return monthly_series(rows, precip=precip)


def precip_scatter(mart: DataFrame, f: DashboardFilter = NO_FILTER) -> DataFrame:
    months = _precip_months(mart, f)
    return months.select(iso_date_text("month_start").alias("month"), "total",
                         round_decimal("precip_mm", 1).alias("precip_mm")).orderBy("month")


def precip_buckets(mart: DataFrame, f: DashboardFilter = NO_FILTER, precip: str = INFLATED) -> DataFrame:
    """Months per precipitation band (on the unrounded figure) and their mean
    total, driest band first; empty bands are absent."""
    months = _precip_months(mart, f, precip)
    return (months.groupBy(precip_band("precip_mm").alias("bucket")).agg(
        F.count(F.lit(1)).alias("month_count"),
        round_to_long(F.avg("total")).alias("avg_offenses"),
    ).orderBy(precip_band_order("bucket")))


def precip_correlation(mart: DataFrame, f: DashboardFilter = NO_FILTER) -> DataFrame:
    months = _precip_months(mart, f)
    return months.agg(round_decimal(pearson("total", "precip_mm"), 3).alias("r_precip"))


def precip_by_category(mart: DataFrame, f: DashboardFilter = NO_FILTER,
                       min_months: int = MIN_CATEGORY_MONTHS) -> DataFrame:
    """Per category: r of monthly totals with the per-category precipitation
    figure, month count and mean total, for categories with enough months.
    Sorted by the unrounded r, descending, NULLs last."""
    rows = (filter_event_month(mart, f)
            .where(F.col("month_total_precip_mm").isNotNull() & F.col("offense_category").isNotNull()))
    months = monthly_series(rows, by=("offense_category",))
    per_cat = months.groupBy(F.col("offense_category").alias("category")).agg(
        pearson("total", "precip_mm").alias("_r"),
        F.count(F.lit(1)).alias("months"),
        round_to_long(F.avg("total")).alias("avg_offenses"),
    ).where(F.col("months") >= min_months)
    return (per_cat.orderBy(F.desc_nulls_last("_r"), "category")
            .select("category", round_decimal("_r", 3).alias("r_precip"), "months", "avg_offenses"))


def demographics(mart: DataFrame, f: DashboardFilter = NO_FILTER) -> DataFrame:
    """Per populated ZCTA: total beside the maximum of each census measure (each
    taken separately) and the primary neighborhood, largest total first."""
    count, lived_in = F.col("offense_count"), F.col("population") > 0
    measures = ["population", "poverty_rate_pct", "median_household_income"]
    # One row per ZCTA and neighborhood gives both the totals and the ranking.
    per_name = filter_event_month(mart, f).groupBy("zcta", "neighborhood").agg(
        F.sum(count).alias("offense_count"),
        F.sum(F.when(lived_in, count)).alias("lived_in_count"),
        *[F.max(F.when(lived_in, F.col(c))).alias(c) for c in measures])
    return (per_name.groupBy("zcta").agg(
        F.sum("lived_in_count").cast("long").alias("total_offenses"),
        F.max("population").alias("population"),
        round_decimal(F.max("poverty_rate_pct"), 1).alias("poverty_rate_pct"),
        F.max("median_household_income").alias("median_income"),
        largest_neighborhood().alias("primary_neighborhood"),
    ).where(F.col("population").isNotNull()).orderBy(F.desc("total_offenses"), "zcta"))


def seasonal_heatmap(mart: DataFrame, f: DashboardFilter = NO_FILTER) -> DataFrame:
    """Mean total per calendar month and category over the years that have rows."""
    rows = filter_event_month(mart, f).where(F.col("offense_category").isNotNull())
    per_year = rows.groupBy(F.year("month_start").alias("year"),
                            F.month("month_start").alias("month_num"),
                            F.col("offense_category").alias("category")).agg(_total())
    return (per_year.groupBy("month_num", "category")
            .agg(round_decimal(F.avg("total"), 1).alias("avg_total"))
            .orderBy("month_num", "category"))


def choropleth(mart: DataFrame, boundaries: DataFrame, f: DashboardFilter = NO_FILTER) -> DataFrame:
    """Per ZCTA with a boundary: total, population (0 when unknown), offenses per
    1,000 residents (0 without population) and the primary neighborhood under the
    same filter, with the boundary geometry."""
    per_name = filter_event_month(mart, f).groupBy("zcta", "neighborhood").agg(
        F.sum("offense_count").alias("offense_count"), F.max("population").alias("population"))
    stats = per_name.groupBy("zcta").agg(
        largest_neighborhood().alias("neighborhood"),
        F.sum("offense_count").cast("long").alias("total"),
        F.coalesce(F.max("population"), F.lit(0)).cast("long").alias("population"),
    )
    # Two shapes of one ZCTA break the key rule of the boundaries: fail, never pick one.
    repeated = F.raise_error(F.concat(F.lit("repeated boundary of ZCTA "), "zcta"))
    shapes = boundaries.groupBy("zcta").agg(F.min("geom").alias("geom"), F.count("*").alias("n")).select(
        "zcta", F.when(F.col("n") == 1, F.col("geom")).otherwise(repeated).alias("geometry"))
    rate = F.when(F.col("population") > 0,
                  round_decimal(safe_ratio("total", "population", 1000.0), 1)).otherwise(F.lit(0.0))
    return stats.join(shapes, "zcta").select("zcta", "neighborhood", "total", "population",
                                             rate.alias("rate"), "geometry")


def zcta_rate_by_year(mart: DataFrame, f: DashboardFilter = NO_FILTER) -> DataFrame:
    """Offenses per 1,000 residents per ZCTA and event year, unrounded."""
    rows = filter_event_month(mart, f)
    per_year = rows.groupBy("zcta", F.year("month_start").alias("year")).agg(
        F.max("acs_year").alias("acs_year"),
        F.sum("offense_count").cast("long").alias("total"),
        F.max("population").alias("population"),
    )
    return per_year.select("zcta", "year", "acs_year", "total", "population",
                           safe_ratio("total", "population", 1000.0).alias("rate_per_1k"))


def chart_totals(neighborhood_mart: DataFrame, zcta_mart: DataFrame, boundaries: DataFrame) -> DataFrame:
    """The totals of the main charts as ``chart, item, total``, from published marts."""
    charts = [
        ("monthly_trend", monthly_trend(neighborhood_mart), "month_label"),
        ("by_category", by_category(neighborhood_mart), "category"),
        ("top_neighborhoods", top_neighborhoods(neighborhood_mart), "neighborhood"),
        ("weather_series", weather_series(zcta_mart), "month"),
        ("choropleth", choropleth(zcta_mart, boundaries), "zcta"),
    ]
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(chart).alias("chart"), F.col(item).alias("item"), "total")
        for chart, rows, item in charts])


# ---- metadata over the raw table ----------------------------------------------

def freshness(raw: DataFrame) -> DataFrame:
    """Latest load time, latest parsed report month, and the raw row count."""
    return raw.agg(
        F.max("_loaded_at").alias("last_refreshed"),
        F.max(month_label_to_date("report_month_year")).alias("data_through"),
        F.count(F.lit(1)).alias("total_rows"),
    )


__all__ = [
    "ACTUAL", "INFLATED", "neighborhood_values", "category_values", "month_range",
    "mart_summary", "monthly_trend", "by_category", "category_by_year", "top_neighborhoods",
    "by_hour", "hour_category_profile", "zcta_primary_neighborhood", "monthly_series_view",
    "weather_series", "weather_scatter", "weather_correlation", "seasonality",
    "precip_scatter", "precip_buckets", "precip_correlation", "precip_by_category",
    "demographics", "seasonal_heatmap", "choropleth", "chart_totals", "zcta_rate_by_year", "freshness",
]



# ---- reference SQL (DuckDB) for the views, over the landed tables ---------------

NEIGHBORHOOD_VALUES_SQL = _N + """select distinct neighborhood from neighborhood_mart
where neighborhood is not null order by neighborhood"""

CATEGORY_VALUES_SQL = _N + """select distinct offense_category from neighborhood_mart
where offense_category is not null order by offense_category"""

MONTH_RANGE_SQL = _N + f"""select strftime(min({_LM}), '%Y-%m') as min_month,
       strftime(max({_LM}), '%Y-%m') as max_month from neighborhood_mart"""

MART_SUMMARY_SQL = _N + """select count(*) as mart_rows,
       max(report_month_year) as latest_report_month_year from neighborhood_mart"""

MONTHLY_TREND_SQL = _N + f"""select strftime({_LM}, '%Y-%m') as month, report_month_year as month_label,
       cast(sum(offense_count) as bigint) as total
from neighborhood_mart group by 1, 2 order by 1, 2"""

MONTHLY_TREND_THEFT_2023_2024_SQL = _N + f"""select strftime({_LM}, '%Y-%m') as month,
       report_month_year as month_label, cast(sum(offense_count) as bigint) as total
from neighborhood_mart
where {_LM} >= date '2023-03-01' and {_LM} <= date '2024-08-31'
  and offense_category = 'Theft Offenses'
group by 1, 2 order by 1, 2"""

BY_CATEGORY_SQL = _N + """select offense_category as category, cast(sum(offense_count) as bigint) as total
from neighborhood_mart where offense_category is not null group by 1 order by 2 desc"""

CATEGORY_BY_YEAR_SQL = _N + f"""select cast(year({_LM}) as integer) as year, offense_category as category,
       cast(sum(offense_count) as bigint) as total
from neighborhood_mart where offense_category is not null group by 1, 2 order by 1, 3 desc"""

TOP_NEIGHBORHOODS_SQL = _N + """select neighborhood, cast(sum(offense_count) as bigint) as total
from neighborhood_mart where neighborhood is not null
group by 1 order by 2 desc, 1 limit 15"""

TOP_NEIGHBORHOODS_ASSAULT_2025_SQL = _N + f"""select neighborhood, cast(sum(offense_count) as bigint) as total
from neighborhood_mart
where neighborhood is not null and {_LM} >= date '2025-01-01'
  and offense_category = 'Assault Offenses'
group by 1 order by 2 desc, 1 limit 15"""

PERIOD_CHANGE_SQL = _N + f""", months as (
  select strftime({_LM}, '%Y-%m') as month, {_LM} as d, sum(offense_count) as total
  from neighborhood_mart where {_LM} is not null group by 1, 2
)
select m.month, cast(m.total as bigint) as total,
       case when p.total <> 0 then 100.0 * (m.total - p.total) / p.total end as mom_pct,
       case when y.total <> 0 then 100.0 * (m.total - y.total) / y.total end as yoy_pct
from months m
left join months p on p.d = cast(m.d - interval 1 month as date)
left join months y on y.d = cast(m.d - interval 12 month as date)
order by m.month"""

BY_HOUR_SQL = _H + """select occur_hour as hour, cast(sum(offense_count) as bigint) as total
from hourly_rollup group by 1 order by 1"""

BY_HOUR_DOWNTOWN_SQL = _H + """select occur_hour as hour, cast(sum(offense_count) as bigint) as total
from hourly_rollup where month_start >= date '2021-06-01' and neighborhood = 'Harbor Center'
group by 1 order by 1"""

HOUR_CATEGORY_PROFILE_SQL = _H + """select occur_hour as hour, offense_category as category,
       cast(sum(offense_count) as bigint) as total
from hourly_rollup group by 1, 2 order by 1, 2"""

FRESHNESS_SQL = f"""select max(_loaded_at) as last_refreshed, max({_LM}) as data_through,
       count(*) as total_rows from offenses"""

_FLOOR = "month_start >= date '2022-01-01'"

PRIMARY_NEIGHBORHOOD_SQL = _Z + f"""select zcta, neighborhood, total from (
  select zcta, neighborhood, cast(sum(offense_count) as bigint) as total
  from zcta_mart where {_FLOOR} and neighborhood is not null group by 1, 2)
qualify row_number() over (partition by zcta order by total desc, neighborhood) = 1"""

_SERIES = f"""select month_start, cast(sum(offense_count) as bigint) as total,
       avg(month_avg_high_temp_c) as avg_high_c,
       sum(month_total_precip_mm) / count(distinct zcta) as precip_mm
from zcta_mart where {_FLOOR} {{extra}} group by month_start"""

MONTHLY_SERIES_SQL = _Z + _SERIES.format(extra="")

WEATHER_SERIES_SQL = _Z + f""", s as ({_SERIES.format(extra="")})
select strftime(month_start, '%Y-%m-%d') as month, total, {_round('avg_high_c', 1)} as avg_high_c,
       {_round('precip_mm', 1)} as avg_precip_mm from s order by 1"""

WEATHER_SERIES_ACTUAL_SQL = _Z + f""", s as (
  select month_start, cast(sum(offense_count) as bigint) as total,
         avg(month_avg_high_temp_c) as avg_high_c, max(month_total_precip_mm) as precip_mm
  from zcta_mart where {_FLOOR} group by 1)
select strftime(month_start, '%Y-%m-%d') as month, total, {_round('avg_high_c', 1)} as avg_high_c,
       {_round('precip_mm', 1)} as avg_precip_mm from s order by 1"""

SEASONALITY_SQL = _Z + f""", s as ({_SERIES.format(extra="")})
select cast(month(month_start) as integer) as month_num,
       strftime(min(month_start), '%b') as month_name,
       cast({_round('avg(total)', 0)} as bigint) as avg_offenses,
       {_round('avg(avg_high_c)', 1)} as avg_high_c, {_round('avg(precip_mm)', 1)} as avg_precip_mm
from s group by 1 order by 1"""

WEATHER_SCATTER_SQL = _Z + f""", s as ({_SERIES.format(extra="and month_avg_high_temp_c is not null")})
select strftime(month_start, '%Y-%m-%d') as month, total, {_round('avg_high_c', 1)} as avg_high_c,
       {_round('precip_mm', 1)} as avg_precip_mm from s order by 1"""

WEATHER_CORRELATION_SQL = _Z + f""", s as ({_SERIES.format(extra="and month_avg_high_temp_c is not null")})
select {_round(_r('cast(total as double)', 'avg_high_c'), 3)} as r_temp,
       {_round(_r('cast(total as double)', 'precip_mm'), 3)} as r_precip from s"""

WEATHER_CORRELATION_SINCE_2023_SQL = _Z + f""", s as ({_SERIES.format(
    extra="and month_avg_high_temp_c is not null and month_start >= date '2023-01-01'")})
select {_round(_r('cast(total as double)', 'avg_high_c'), 3)} as r_temp,
       {_round(_r('cast(total as double)', 'precip_mm'), 3)} as r_precip from s"""

_PRECIP_MONTHS = _SERIES.format(extra="and month_total_precip_mm is not null")

PRECIP_SCATTER_SQL = _Z + f""", s as ({_PRECIP_MONTHS})
select strftime(month_start, '%Y-%m-%d') as month, total, {_round('precip_mm', 1)} as precip_mm
from s order by 1"""

_BAND = """case when precip_mm < 50 then 'Dry (0-50mm)' when precip_mm < 100 then 'Light (50-100mm)'
     when precip_mm < 200 then 'Moderate (100-200mm)' else 'Heavy (200+mm)' end"""

PRECIP_BUCKETS_SQL = _Z + f""", s as ({_PRECIP_MONTHS})
select {_BAND} as bucket, count(*) as month_count,
       cast({_round('avg(total)', 0)} as bigint) as avg_offenses
from s group by 1 order by min(precip_mm)"""

PRECIP_BUCKETS_ACTUAL_SQL = _Z + f""", s as (
  select month_start, sum(offense_count) as total, max(month_total_precip_mm) as precip_mm
  from zcta_mart where {_FLOOR} and month_total_precip_mm is not null group by 1)
select {_BAND} as bucket, count(*) as month_count,
       cast({_round('avg(total)', 0)} as bigint) as avg_offenses
from s group by 1 order by min(precip_mm)"""

PRECIP_CORRELATION_SQL = _Z + f""", s as ({_PRECIP_MONTHS})
select {_round(_r('cast(total as double)', 'precip_mm'), 3)} as r_precip from s"""

PRECIP_BY_CATEGORY_SQL = _Z + f""", s as (
  select month_start, offense_category, sum(offense_count) as total,
         sum(month_total_precip_mm) / count(distinct zcta) as precip_mm
  from zcta_mart
  where {_FLOOR} and month_total_precip_mm is not null and offense_category is not null
  group by 1, 2)
select offense_category as category, {_round(_r('cast(total as double)', 'precip_mm'), 3)} as r_precip,
       count(*) as months, cast({_round('avg(total)', 0)} as bigint) as avg_offenses
from s group by 1 having count(*) >= 6
order by {_r('cast(total as double)', 'precip_mm')} desc nulls last"""

_PRIMARY = f"""primary_nbhd as (
  select zcta, neighborhood from (
    select zcta, neighborhood, sum(offense_count) as total
    from zcta_mart m where {_FLOOR} and neighborhood is not null {{extra}} group by 1, 2)
  qualify row_number() over (partition by zcta order by total desc, neighborhood) = 1
)"""

_DEMOGRAPHICS = f""", {_PRIMARY}
select m.zcta, cast(sum(offense_count) as bigint) as total_offenses, max(population) as population,
       {_round('max(poverty_rate_pct)', 1)} as poverty_rate_pct,
       max(median_household_income) as median_income, any_value(p.neighborhood) as primary_neighborhood
from zcta_mart m left join primary_nbhd p on p.zcta = m.zcta
where {_FLOOR} and population > 0 {{extra}}
group by m.zcta order by 2 desc"""

DEMOGRAPHICS_SQL = _Z + _DEMOGRAPHICS.format(extra="")

DEMOGRAPHICS_DOWNTOWN_SQL = _Z + _DEMOGRAPHICS.format(extra="and m.neighborhood = 'Harbor Center'")

SEASONAL_HEATMAP_SQL = _Z + f""", t as (
  select year(month_start) as y, month(month_start) as m, offense_category, sum(offense_count) as total
  from zcta_mart where {_FLOOR} and offense_category is not null group by 1, 2, 3)
select cast(m as integer) as month_num, offense_category as category,
       {_round('avg(total)', 1)} as avg_total
from t group by 1, 2 order by 1, 2"""

_CHOROPLETH = f""", {_PRIMARY},
geo_stats as (
  select zcta, cast(sum(offense_count) as bigint) as total,
         cast(coalesce(max(population), 0) as bigint) as population
  from zcta_mart m where {_FLOOR} {{extra}} group by zcta)
select g.zcta, p.neighborhood, g.total, g.population,
       case when g.population > 0 then {_round('g.total * 1000.0 / g.population', 1)} else 0.0 end as rate,
       b.geom as geometry
from geo_stats g join boundaries b on b.zcta = g.zcta left join primary_nbhd p on p.zcta = g.zcta"""

CHOROPLETH_SQL = _Z + _CHOROPLETH.format(extra="")

CHOROPLETH_DOWNTOWN_SQL = _Z + _CHOROPLETH.format(extra="and m.neighborhood = 'Harbor Center'")

ZCTA_RATE_BY_YEAR_SQL = _Z + f"""select zcta, cast(year(month_start) as integer) as year, max(acs_year) as acs_year,
       cast(sum(offense_count) as bigint) as total, max(population) as population,
       case when max(population) > 0 then sum(offense_count) * 1000.0 / max(population) end
         as rate_per_1k
from zcta_mart where {_FLOOR} group by 1, 2"""
