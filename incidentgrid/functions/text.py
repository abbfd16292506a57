"""Text tidying."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Strip leading and trailing U+0020 spaces only (tabs and no-break spaces stay)."""
    return F.trim(_col(c), F.lit(" "))


def blank_to_null(c) -> Column:
    """Trim spaces; an empty result becomes NULL. Case and inner spaces are kept."""
    return F.nullif(trim_spaces(c), F.lit(""))


def collapse_spaces(c) -> Column:
    """Trim spaces and collapse inner runs of spaces to one."""
    return F.regexp_replace(trim_spaces(c), " {2,}", " ")
