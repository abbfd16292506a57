"""The study region: ZCTAs that touch the wanted states."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentgrid.functions.text import trim_spaces

DEFAULT_STATES = ("41", "53")
HEADER_PREFIX = "OID_ZCTA5_20"


def region_zctas(county_lines: DataFrame, states: Sequence[str] = DEFAULT_STATES,
                 line_col: str = "line") -> DataFrame:
    """ZCTA codes listed under a county of a wanted state.

    ``county_lines`` holds the pipe-delimited ZCTA-county relationship file one
    line per row. Field 1 is the ZCTA (five digits, leading zeros kept) and
    field 9 the county code whose first two digits are the state. A ZCTA that
    straddles counties or states appears once.
    """
    line = F.col(line_col)
    fields = F.split(line, r"\|", -1)
    zcta = trim_spaces(F.get(fields, 1))
    county = trim_spaces(F.get(fields, 9))
    return (
        county_lines
        .where((line != "") & ~line.startswith(HEADER_PREFIX))
        .select(zcta.alias("zcta"), county.alias("county"))
        .where(F.col("zcta").rlike(r"^[0-9]{5}\z")
               & (F.length("county") >= 2)
               & F.left("county", F.lit(2)).isin(list(states)))
        .select("zcta")
        .distinct()
    )


# Reference SQL (DuckDB) over the landed ``zcta_county`` view; default states.
REGION_ZCTAS_CTE = """region as (
  select distinct trim(split_part(line, '|', 2), ' ') as zcta
  from zcta_county
  where line <> '' and not starts_with(line, 'OID_ZCTA5_20')
    and regexp_full_match(trim(split_part(line, '|', 2), ' '), '[0-9]{5}')
    and length(trim(split_part(line, '|', 10), ' ')) >= 2
    and left(trim(split_part(line, '|', 10), ' '), 2) in ('41', '53')
)"""

REGION_ZCTAS_SQL = f"with {REGION_ZCTAS_CTE} select zcta from region"
