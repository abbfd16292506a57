"""Calendar helpers."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from incidentgrid.functions.text import _col


def event_month(occur, report) -> Column:
    """First day of the month of the occurrence date, else of the report date."""
    return F.trunc(F.coalesce(_col(occur), _col(report)), "month")


def month_text(c) -> Column:
    """'YYYY-MM' text of a date."""
    return F.date_format(_col(c), "yyyy-MM")


def iso_date_text(c) -> Column:
    """'YYYY-MM-DD' text of a date."""
    return F.date_format(_col(c), "yyyy-MM-dd")


# Three-letter English month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def month_abbrev(month_num) -> Column:
    """'Jan' .. 'Dec' for a month number 1-12 (locale independent)."""
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.get(names, _col(month_num) - 1)


def month_end(c) -> Column:
    return F.last_day(_col(c))


_MONTH_PARAM = re.compile(r"^([0-9]{4})-([0-9]{2})$")


def parse_month_param(value: str | None) -> _dt.date | None:
    """Validate a 'YYYY-MM' filter value; empty means no filter.

    A malformed value raises ValueError rather than silently matching nothing.
    """
    if value is None or value == "":
        return None
    m = _MONTH_PARAM.match(value)
    if not m or not 1 <= int(m.group(2)) <= 12:
        raise ValueError(f"expected a YYYY-MM month, got {value!r}")
    return _dt.date(int(m.group(1)), int(m.group(2)), 1)
