"""CTE chains shared by the reference SQL statements (DuckDB dialect).

Each chain rebuilds an intermediate table from the landed views, so every
statement built on it is self-contained.
"""

from __future__ import annotations

from incidentgrid.functions.parse import LABEL_MONTH_SQL
from incidentgrid.operators.marts import HOURLY_ROLLUP_CTE, NEIGHBORHOOD_MART_CTE, ZCTA_MART_CTE
from incidentgrid.operators.spatial import ASSIGNMENT_CTE
from incidentgrid.operators.staging import CLEAN_ACS_CTE, CLEAN_OFFENSES_CTE, with_ctes
from incidentgrid.sources.acs import ACS_LOAD_CTE
from incidentgrid.sources.boundaries import BOUNDARIES_CTE
from incidentgrid.sources.gazetteer import INTERIOR_POINTS_CTE
from incidentgrid.sources.region import REGION_ZCTAS_CTE
from incidentgrid.sources.weather import WEATHER_LOAD_CTE

NEIGHBORHOOD_CHAIN = with_ctes(CLEAN_OFFENSES_CTE, NEIGHBORHOOD_MART_CTE)
HOURLY_CHAIN = with_ctes(CLEAN_OFFENSES_CTE, HOURLY_ROLLUP_CTE)
DIMENSION_CTES = (REGION_ZCTAS_CTE, BOUNDARIES_CTE, INTERIOR_POINTS_CTE, ACS_LOAD_CTE,
                  CLEAN_ACS_CTE, WEATHER_LOAD_CTE)
DIMENSION_CHAIN = with_ctes(*DIMENSION_CTES)
ASSIGNMENT_CHAIN = with_ctes(CLEAN_OFFENSES_CTE, *DIMENSION_CTES, ASSIGNMENT_CTE)
ZCTA_CHAIN = with_ctes(CLEAN_OFFENSES_CTE, *DIMENSION_CTES, ASSIGNMENT_CTE, ZCTA_MART_CTE)

LABEL_MONTH = LABEL_MONTH_SQL.format(c="report_month_year")


def rounded(expr: str, places: int) -> str:
    """Half away from zero on the value as a 10-place decimal, back to double."""
    return f"cast(round(cast({expr} as decimal(30,10)), {places}) as double)"


def pearson(x: str, y: str) -> str:
    return (f"regr_sxy({y}, {x}) / sqrt(nullif(regr_sxx({y}, {x}) * regr_syy({y}, {x}), 0))")
