"""Months in which a neighborhood's offense level shifted lastingly."""

from __future__ import annotations

import datetime as dt
import math
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentgrid.functions.parse import month_label_to_date

LEAST_MONTHS = 6  # of a level
FIRST_MONTH, YEARS = dt.date(2022, 1, 1), 5
_SAME = 1e-9  # costs this close, relatively, are equal


def shifts(totals: list[int], least_months: int = LEAST_MONTHS) -> list[dict]:
    """The shifts in monthly ``totals`` of whole years: ``at`` (month number), ``before``, ``after``.

    Each calendar month's mean is taken off first. The levels chosen have the least squared
    differences plus a penalty per shift that grows with the month-to-month noise, so a series
    that only scatters has none. Dynamic programming finds them exactly; among equal choices
    the one with fewer, then earlier shifts counts.
    """
    n, mean = len(totals), sum(totals) / len(totals)
    # Whole numbers, n times too large: a series that repeats every year is exactly 0.
    scaled = [n * total - 12 * sum(totals[i % 12::12]) for i, total in enumerate(totals)]
    sums = [0, *accumulate(scaled)]
    squares = [0, *accumulate(x * x for x in scaled)]
    noise = sum((b - a) ** 2 for a, b in zip(scaled, scaled[1:])) / (n - 1) / 2
    penalty = 3 * noise * math.log(n)

    def cost(i: int, j: int) -> float:
        return ((j - i) * (squares[j] - squares[i]) - (sums[j] - sums[i]) ** 2) / (j - i)

    best: dict[int, tuple[float, int, list[int]]] = {n: (0.0, 0, [])}  # of the months from i on
    for i in range(n - least_months, -1, -1):
        found = [(cost(i, n), 0, [])]
        for j in range(i + least_months, n - least_months + 1):
            rest, count, later = best[j]
            found.append((cost(i, j) + penalty + rest, count + 1, [j, *later]))
        least = min(found)[0]
        best[i] = min((f for f in found if f[0] <= least * (1 + _SAME)), key=lambda f: f[1:])
    ends = [0, *best[0][2], n]
    levels = [(sums[j] - sums[i]) / (j - i) / n + mean for i, j in zip(ends, ends[1:])]
    return [{"at": at, "before": a, "after": b} for at, a, b in zip(ends[1:], levels, levels[1:])]


def neighborhood_level_shifts(mart: DataFrame, first_month: dt.date = FIRST_MONTH, years: int = YEARS,
                              least_months: int = LEAST_MONTHS) -> DataFrame:
    """``neighborhood, month, level_before, level_after`` per lasting shift of the monthly totals.

    The series are the ``years`` from ``first_month`` on by report month; months without
    offenses count as 0. ``month`` is the first one at the new level.
    """
    months = 12 * years
    label = month_label_to_date("report_month_year")
    number = (F.year(label) - first_month.year) * 12 + F.month(label) - first_month.month
    monthly = (mart.select("neighborhood", number.alias("number"), "offense_count")
               .where(F.col("neighborhood").isNotNull() & F.col("number").between(0, months - 1))
               .groupBy("neighborhood", "number").agg(F.coalesce(F.sum("offense_count"), F.lit(0)).alias("total")))
    series = (monthly.groupBy("neighborhood")  # one entry a month
              .agg(F.map_from_entries(F.collect_list(F.struct("number", "total"))).alias("known"))
              .select("neighborhood", F.transform(
                  F.sequence(F.lit(0), F.lit(months - 1)),
                  lambda i: F.coalesce(F.col("known")[i], F.lit(0)).cast("long")).alias("totals")))

    @F.pandas_udf("array<struct<at: int, before: double, after: double>>")
    def found(totals: pd.Series) -> pd.Series:
        return totals.map(lambda own: shifts([int(x) for x in own], least_months))

    return (series.select("neighborhood", F.explode(found("totals")).alias("shift"))
            .select("neighborhood", F.add_months(F.lit(first_month), F.col("shift.at")).alias("month"),
                    F.col("shift.before").alias("level_before"), F.col("shift.after").alias("level_after")))
