"""Column expressions used across the pipeline.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage
code generation on the executors.
"""

from incidentgrid.functions.text import blank_to_null, collapse_spaces, trim_spaces
from incidentgrid.functions.parse import (
    census_number,
    guarded_date,
    guarded_double,
    guarded_int,
    hour_of_day,
    month_label_to_date,
)
from incidentgrid.functions.calendar import (
    event_month,
    iso_date_text,
    month_abbrev,
    month_end,
    month_text,
    parse_month_param,
)
from incidentgrid.functions.numeric import (
    PRECIP_BANDS,
    pearson,
    precip_band,
    precip_band_order,
    round_decimal,
    round_to_long,
    safe_ratio,
)
from incidentgrid.functions.geo import MULTIPOLYGON, to_multipolygon

__all__ = [
    "blank_to_null", "collapse_spaces", "trim_spaces",
    "census_number", "guarded_date", "guarded_double", "guarded_int", "hour_of_day",
    "month_label_to_date",
    "event_month", "iso_date_text", "month_abbrev", "month_end", "month_text",
    "parse_month_param",
    "PRECIP_BANDS", "pearson", "precip_band", "precip_band_order", "round_decimal",
    "round_to_long", "safe_ratio",
    "MULTIPOLYGON", "to_multipolygon",
]
