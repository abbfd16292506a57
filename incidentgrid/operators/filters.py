"""The dashboard's four filters and how each time axis applies them.

The same start and end select different rows on each axis: report-month
labels (neighborhood mart), event months with a floor (ZCTA mart) and
occurrence months without one (hourly rollup).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incidentgrid.functions.calendar import parse_month_param
from incidentgrid.functions.parse import month_label_to_date

# Event-month queries never reach before this day, whatever the start filter.
EVENT_FLOOR = dt.date(2022, 1, 1)


@dataclass(frozen=True)
class DashboardFilter:
    """Optional filters; None or '' means no filter.

    ``start`` and ``end`` are 'YYYY-MM' months, both inclusive. ``neighborhood``
    and ``category`` match exactly and case-sensitively.
    """

    start: str | None = None
    end: str | None = None
    neighborhood: str | None = None
    category: str | None = None

    def start_date(self) -> dt.date | None:
        return parse_month_param(self.start)

    def end_date(self) -> dt.date | None:
        return parse_month_param(self.end)


NO_FILTER = DashboardFilter()


def _label_predicates(f: DashboardFilter, category_col: str) -> list[Column]:
    preds = []
    if f.neighborhood:
        preds.append(F.col("neighborhood") == F.lit(f.neighborhood))
    if f.category:
        preds.append(F.col(category_col) == F.lit(f.category))
    return preds


def _apply(df: DataFrame, preds: list[Column]) -> DataFrame:
    for p in preds:
        df = df.where(p)
    return df


def filter_report_month(mart: DataFrame, f: DashboardFilter = NO_FILTER) -> DataFrame:
    """Filter the neighborhood mart on its parsed report-month label.

    A label that does not parse fails any date filter.
    """
    preds = _label_predicates(f, "offense_category")
    month = month_label_to_date("report_month_year")
    start, end = f.start_date(), f.end_date()
    if start is not None:
        preds.append(month >= F.lit(start))
    if end is not None:
        preds.append(month <= F.last_day(F.lit(end)))
    return _apply(mart, preds)


def filter_event_month(mart: DataFrame, f: DashboardFilter = NO_FILTER,
                       floor: dt.date | None = EVENT_FLOOR,
                       month_col: str = "month_start") -> DataFrame:
    """Filter on a month-start column; ``floor`` is a lower bound that ``start``
    cannot lower (None for no floor)."""
    preds = _label_predicates(f, "offense_category")
    start, end = f.start_date(), f.end_date()
    lower = max([d for d in (start, floor) if d is not None], default=None)
    if lower is not None:
        preds.append(F.col(month_col) >= F.lit(lower))
    if end is not None:
        preds.append(F.col(month_col) <= F.last_day(F.lit(end)))
    return _apply(mart, preds)


def filter_occurrence_month(rollup: DataFrame, f: DashboardFilter = NO_FILTER) -> DataFrame:
    """The hourly rollup's filter: occurrence month, no floor."""
    return filter_event_month(rollup, f, floor=None)
