"""Census (ACS) responses: a JSON array of string arrays per vintage, the first
row being the header."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentgrid.functions.parse import CENSUS_NUMBER_SQL, census_number
from incidentgrid.operators.broadcast import broadcast_if_small

# The header name of the ZCTA column; its position varies between vintages.
ZCTA_HEADER = "zip code tabulation area"
# Positions (0-based) of the measures in every data row.
MEASURE_CELLS = {
    "population": (1, "long"),
    "poverty_universe": (2, "long"),
    "poverty_count": (3, "long"),
    "median_household_income": (4, "int"),
}


def acs_vintages_with_data(acs_rows: DataFrame) -> DataFrame:
    """Vintages whose response has at least one row after its header."""
    return acs_rows.where(F.col("row_num") > 0).select("acs_year").distinct()


def flatten_acs(acs_rows: DataFrame, region: DataFrame, loaded_at: dt.datetime,
                vintages: Iterable[str] | None = None) -> DataFrame:
    """One row per data row of a region ZCTA: (zcta, acs_year, four measures).

    The ZCTA is the cell under the header named ``zip code tabulation area``,
    wherever it stands; the measures are cells 1-4. Blank, non-whole or negative
    values are NULL.
    """
    rows = acs_rows
    if vintages is not None:
        rows = rows.where(F.col("acs_year").isin([str(v) for v in vintages]))
    headers = (
        rows.where(F.col("row_num") == 0)
        .select("acs_year", F.array_position("cells", ZCTA_HEADER).cast("int").alias("zcta_pos"))
        .where(F.col("zcta_pos") > 0)
        .dropDuplicates(["acs_year"])
    )
    # Copies of a response row (same vintage and position) are the same row.
    data = rows.where(F.col("row_num") > 0).dropDuplicates(["acs_year", "row_num"])
    # One header row per vintage: a bounded handful of rows.
    joined = data.join(broadcast_if_small(headers), "acs_year")
    measures = [census_number(F.get("cells", pos), typ).alias(name)
                for name, (pos, typ) in MEASURE_CELLS.items()]
    flat = joined.select(
        F.element_at("cells", F.col("zcta_pos")).alias("zcta"),
        F.col("acs_year").cast("string").alias("acs_year"),
        *measures,
    )
    return (
        flat.join(broadcast_if_small(region), "zcta", "left_semi")
        .withColumn("_loaded_at", F.lit(loaded_at).cast("timestamp"))
    )


# Reference SQL (DuckDB) over ``acs_rows`` and the region CTE: every vintage with data.
ACS_LOAD_CTE = """acs_headers as (
  select distinct acs_year, list_position(cells, 'zip code tabulation area') as zpos
  from acs_rows where row_num = 0
),
acs_data as (select distinct acs_year, row_num, cells from acs_rows where row_num > 0),
acs_load as (
  select d.cells[h.zpos] as zcta, d.acs_year,
         """ + CENSUS_NUMBER_SQL.format(c="d.cells[2]", t="bigint") + """ as population,
         """ + CENSUS_NUMBER_SQL.format(c="d.cells[3]", t="bigint") + """ as poverty_universe,
         """ + CENSUS_NUMBER_SQL.format(c="d.cells[4]", t="bigint") + """ as poverty_count,
         """ + CENSUS_NUMBER_SQL.format(c="d.cells[5]", t="integer") + """ as median_household_income,
         timestamptz '2027-01-10 00:00:00+00' as _loaded_at
  from acs_data d join acs_headers h using (acs_year)
  where h.zpos > 0 and d.cells[h.zpos] in (select zcta from region)
)"""
