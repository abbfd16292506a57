"""Shape-guarded parsing: a value is converted only when its text has the expected
shape, otherwise the result is NULL (never an error)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from incidentgrid.functions.text import _col, collapse_spaces, trim_spaces

# Full English month names, January to December, as they appear in report labels.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

# Java's `$` also matches before a final newline, so every pattern ends with \z.
_DIGITS = r"^[0-9]+\z"
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
_MDY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_CLOCK = r"^[0-9]{1,2}:[0-9]{2}\z"
_HHMM = r"^[0-9]{3,4}\z"
_WHOLE = r"^-?[0-9]+\z"


def guarded_int(c) -> Column:
    """Trimmed ASCII digits that fit a 32-bit int; a sign, point or overflow gives NULL."""
    t = trim_spaces(c)
    return F.when(t.rlike(_DIGITS), t.try_cast("int"))


def guarded_double(c) -> Column:
    """Optional '-', digits, optional '.digits'. '+1', '.5', '5.', exponents give NULL."""
    t = trim_spaces(c)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def guarded_date(c) -> Column:
    """month/day/year with 1-2, 1-2 and 4 digits that is a real calendar date."""
    t = trim_spaces(c)
    return F.when(t.rlike(_MDY), F.try_to_date(t, "M/d/yyyy"))


def month_label_to_date(c) -> Column:
    """'March 2023' (any case, spaces trimmed and collapsed) -> 2023-03-01, else NULL.

    Abbreviations such as 'Mar 2023' do not parse. The label must be exactly a
    month name, one space and four digits.
    """
    t = trim_spaces(c)
    norm = F.when(t.contains("  "), F.regexp_replace(t, " {2,}", " ")).otherwise(t)
    name = F.lower(F.substring_index(norm, " ", 1))
    year = F.substring_index(norm, " ", -1)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), name).cast("int")
    shaped = (month > 0) & (F.length(norm) == F.length(name) + 5) & year.rlike(r"^[0-9]{4}\z")
    return F.when(shaped, F.make_date(year.cast("int"), month, F.lit(1)))


def census_number(c, as_type: str = "long") -> Column:
    """A census cell as a count: NULL when blank, not a whole number, or negative.

    Negative values cover the -666666666 and -999999999 sentinels.
    """
    t = trim_spaces(c)
    n = F.when(t.rlike(_WHOLE), t.try_cast(as_type))
    return F.when(n >= 0, n)


def hour_of_day(c) -> Column:
    """Hour of an occurrence time: 'H:MM'/'HH:MM' -> the part before the colon;
    three or four digits -> the first two after left-padding to four. Otherwise NULL.
    Minutes are not validated, and 24 can come out (callers keep 0-23)."""
    t = trim_spaces(c)
    return (
        F.when(t.rlike(_CLOCK), F.split_part(t, F.lit(":"), F.lit(1)).cast("int"))
        .when(t.rlike(_HHMM), F.left(F.lpad(t, 4, "0"), F.lit(2)).cast("int"))
    )


__all__ = [
    "MONTH_NAMES", "guarded_int", "guarded_double", "guarded_date",
    "month_label_to_date", "census_number", "hour_of_day", "_col",
]


# ---- the same rules as DuckDB SQL text, for reference queries in tests -------
# Each template takes the column or expression as {c}.

LABEL_MONTH_SQL = (
    "(case when regexp_full_match(lower(regexp_replace(trim({c}, ' '), ' +', ' ', 'g')), "
    "'(" + "|".join(MONTH_NAMES) + ") [0-9]{{4}}') "
    "then make_date(cast(split_part(regexp_replace(trim({c}, ' '), ' +', ' ', 'g'), ' ', 2) as integer), "
    "cast(list_position([" + ", ".join(f"'{m}'" for m in MONTH_NAMES) + "], "
    "lower(split_part(regexp_replace(trim({c}, ' '), ' +', ' ', 'g'), ' ', 1))) as integer), 1) end)"
)

HOUR_OF_DAY_SQL = (
    "(case when regexp_full_match(trim({c}, ' '), '[0-9]{{1,2}}:[0-9]{{2}}') "
    "then cast(split_part(trim({c}, ' '), ':', 1) as integer) "
    "when regexp_full_match(trim({c}, ' '), '[0-9]{{3,4}}') "
    "then cast(left(lpad(trim({c}, ' '), 4, '0'), 2) as integer) end)"
)

CENSUS_NUMBER_SQL = (
    "(case when regexp_full_match(trim({c}, ' '), '-?[0-9]+') "
    "and try_cast(trim({c}, ' ') as {t}) >= 0 then try_cast(trim({c}, ' ') as {t}) end)"
)
