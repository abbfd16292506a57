"""How many offenses of recent months are still to be reported."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentgrid.operators.staging import CLEAN_OFFENSES_CTE, with_ctes

FIRST_MONTH, LAST_MONTH = dt.date(2022, 1, 1), dt.date(2026, 12, 1)


def reporting_delay(offenses: DataFrame, first_month: dt.date = FIRST_MONTH,
                    last_month: dt.date = LAST_MONTH) -> DataFrame:
    """``offense_category, month, reported, expected`` per category and month of occurrence.

    Chain ladder: older months tell by which factor a month's total grows from each month of
    delay to the next. ``expected`` is what has been ``reported`` times the factors still to
    come. Only offenses that occurred and were reported in the given months count; a report
    dated before the offense has no delay.
    """
    last = (last_month.year - first_month.year) * 12 + last_month.month - first_month.month

    def number(column):
        return (F.year(column) - first_month.year) * 12 + F.month(column) - first_month.month

    cells = (offenses.select("offense_category", number("occur_date").alias("occurred"),
                             number("report_date").alias("reported"), "offense_count")
             .where(F.col("offense_category").isNotNull() & F.col("occurred").between(0, last)
                    & F.col("reported").between(0, last))
             .groupBy("offense_category", "occurred", F.greatest(F.col("reported") - F.col("occurred"), F.lit(0)).alias("delay"))
             .agg(F.sum(F.coalesce("offense_count", F.lit(0))).alias("n")))
    # A cell counts for each delay up to which it is known and which its month has passed.
    steps = cells.where(F.col("occurred") < last).withColumn("passed", F.explode(F.sequence(
        F.greatest(F.col("delay") - 1, F.lit(0)), F.lit(last - 1) - F.col("occurred"))))
    growth = steps.groupBy("offense_category", "passed").agg(
        (F.sum("n") / F.nullif(F.sum(F.when(F.col("delay") <= F.col("passed"), F.col("n")).otherwise(0)), F.lit(0)))
        .alias("factor"))
    factors = growth.where("factor is not null").groupBy("offense_category").agg(
        F.map_from_entries(F.collect_list(F.struct("passed", "factor"))).alias("factors"))
    months = cells.groupBy("offense_category", "occurred").agg(F.sum("n").alias("reported"))
    ahead = F.filter(F.sequence(F.lit(0), F.lit(last - 1)), lambda k: k >= last - F.col("occurred"))
    return (months.join(factors, "offense_category", "left")
            .select("offense_category", F.add_months(F.lit(first_month), F.col("occurred")).alias("month"), "reported",
                    F.aggregate(ahead, F.col("reported").cast("double"),
                                lambda total, k: total * F.coalesce(F.col("factors")[k], F.lit(1.0))).alias("expected")))


# Reference SQL (DuckDB): cumulative totals per month and delay, written out as a full triangle.
_TRIANGLE_CTES = """delays as (
  select offense_category as c, datediff('month', date '2022-01-01', occur_date) as i,
         greatest(datediff('month', occur_date, report_date), 0) as d, coalesce(offense_count, 0) as n
  from clean_offenses
  where offense_category is not null and occur_date between date '2022-01-01' and date '2026-12-31'
    and report_date between date '2022-01-01' and date '2026-12-31'
),
months as (select c, i, sum(n)::bigint as reported from delays group by c, i),
triangle as (
  select m.c, m.i, k.k, coalesce(sum(r.n), 0) as total
  from months m cross join (select unnest(range(0, 60)) as k) k
  left join delays r on r.c = m.c and r.i = m.i and r.d <= k.k
  group by m.c, m.i, k.k
),
factors as (
  select a.c, a.k, case when sum(a.total) = 0 then 1.0 else sum(b.total)::double / sum(a.total) end as f
  from triangle a join triangle b on a.c = b.c and a.i = b.i and b.k = a.k + 1
  where a.i <= 58 - a.k group by a.c, a.k
)"""
REPORTING_DELAY_SQL = with_ctes(CLEAN_OFFENSES_CTE, _TRIANGLE_CTES) + """select m.c as offense_category, (date '2022-01-01' + to_months(m.i::int))::date as month, m.reported,
       m.reported * coalesce((select product(f.f) from factors f where f.c = m.c and f.k >= 59 - m.i), 1.0) as expected
from months m"""
