"""Level shifts against an exhaustive search, and reporting delays by hand."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import pytest

from incidentgrid.plans.level_shifts import neighborhood_level_shifts, shifts
from incidentgrid.plans.reporting_delay import reporting_delay


def searched(totals, least):
    """Cuts of the cheapest choice among all of them."""
    n = len(totals)
    season = [sum(totals[i % 12::12]) / (n / 12) for i in range(n)]
    a = [t - s + sum(totals) / n for t, s in zip(totals, season)]
    penalty = 3 * math.log(n) * sum((x - y) ** 2 for x, y in zip(a, a[1:])) / (n - 1) / 2
    choices = []
    for count in range(n // least):
        for cuts in combinations(range(least, n - least + 1), count):
            ends = [0, *cuts, n]
            runs = [a[i:j] for i, j in zip(ends, ends[1:])]
            if min(map(len, runs)) >= least:
                cost = sum(sum((x - sum(r) / len(r)) ** 2 for x in r) for r in runs)
                choices.append((cost + penalty * count, cuts))
    return list(min(choices)[1])


def test_shifts_equal_an_exhaustive_search():
    rng = random.Random(3)
    several = 0
    for _ in range(40):
        levels = [rng.choice([10, 40, 90]) for _ in range(4)]
        totals = [levels[i // 6] + rng.randrange(8) for i in range(24)]
        found = [s["at"] for s in shifts(totals, 5)]
        assert found == searched(totals, 5)
        several += len(found) > 1
    assert several


def test_only_lasting_shifts_count(spark):
    months = [dt.date(2022 + i // 12, i % 12 + 1, 1) for i in range(60)]
    label = lambda m: m.strftime("%B %Y")
    rows = [("up", label(m), 10 + 2 * (i % 2) + 50 * (i >= 30)) for i, m in enumerate(months)]
    rows += [("seasonal", label(m), 5 * m.month) for m in months]
    rows += [(None, label(months[0]), 3), ("once", label(months[7]), None), ("early", "January 2020", 9)]
    mart = spark.createDataFrame(rows, "neighborhood string, report_month_year string, offense_count long")
    (found,) = neighborhood_level_shifts(mart).collect()
    assert (found.neighborhood, found.month) == ("up", dt.date(2024, 7, 1))
    assert found.level_after - found.level_before > 40
    assert neighborhood_level_shifts(mart.limit(0)).collect() == []


def test_expected_reports_by_hand(spark):
    day = dt.date
    rows = [
        ("a", day(2026, 1, 5), day(2026, 1, 9), 4), ("a", day(2026, 1, 5), day(2026, 2, 1), 4),   # doubles in a month
        ("a", day(2026, 2, 5), day(2026, 2, 1), 6), ("a", day(2026, 2, 5), day(2026, 3, 1), 1),   # dated too early: no delay
        ("a", day(2026, 2, 5), day(2026, 3, 1), 1), ("a", day(2026, 3, 5), day(2026, 3, 6), 10),
        ("b", day(2026, 3, 1), day(2026, 3, 1), None),
        ("a", day(2026, 3, 5), day(2026, 4, 1), 99), (None, day(2026, 1, 1), day(2026, 1, 1), 9), ("a", None, day(2026, 1, 1), 9),
    ]
    offenses = spark.createDataFrame(rows, "offense_category string, occur_date date, report_date date, offense_count int")
    found = {(r.offense_category, r.month.month): (r.reported, r.expected) for r in
             reporting_delay(offenses, day(2026, 1, 1), day(2026, 3, 1)).collect()}
    assert found == {("a", 1): (8, 8.0), ("a", 2): (8, 8.0), ("a", 3): (10, pytest.approx(16.0)), ("b", 3): (0, 0.0)}
