"""Offense files: the 18 text columns of the city's yearly CSV exports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentgrid.operators.broadcast import broadcast_if_small
from incidentgrid.session import reliable_checkpoint

# The columns of a yearly offense file, in file order.
OFFENSE_COLUMNS = [
    "address", "case_number", "council_district", "crime_against",
    "custom_crime_against", "custom_crime_category", "neighborhood", "occur_date",
    "occur_time", "offense_category", "offense_count", "offense_type",
    "open_data_lat", "open_data_lon", "open_data_x", "open_data_y",
    "report_date", "report_month_year",
]

OFFENSE_CSV_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in OFFENSE_COLUMNS])

RAW_COLUMNS = OFFENSE_COLUMNS + ["_loaded_at"]


def scan_offense_csv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read yearly offense CSVs by column position with the declared text schema.

    The header is skipped, empty fields become NULL, quoted fields may hold
    commas, doubled quotes and newlines, and a malformed row fails the read.
    Each row carries the name of its file as ``source_file``.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    df = (
        spark.read.schema(OFFENSE_CSV_SCHEMA)
        .option("header", True)
        .option("enforceSchema", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("nullValue", "")
        .option("emptyValue", None)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(paths)
    )
    return df.select(*OFFENSE_COLUMNS, F.col("_metadata.file_name").alias("source_file"))


def text_columns(df: DataFrame) -> list[Column]:
    """The 18 offense columns in file order, as text."""
    return [F.col(c).cast("string").alias(c) for c in OFFENSE_COLUMNS]


def file_year(source_file) -> Column:
    """The four-digit year in a landed file name such as ``offenses_2025.csv``."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(c, r"([0-9]{4})", 1)


def current_rows(landed: DataFrame) -> DataFrame:
    """Rows that carry their file's latest ``_loaded_at``.

    A file that was landed twice leaves superseded copies with an older load
    time; only the latest landing is the file's current content. The latest time
    per file is found first, one row per landed file, and broadcast. A shuffle on
    the file would gather all rows of a yearly file in one task.
    """
    latest = reliable_checkpoint(
        landed.select("source_file", "_loaded_at").distinct()
        .groupBy("source_file").agg(F.max("_loaded_at").alias("_loaded_at"))
    )
    return landed.join(broadcast_if_small(latest), ["source_file", "_loaded_at"], "left_semi")


def requested_files(landed: DataFrame, years: Iterable[int | str] | None) -> DataFrame:
    """Restrict landed rows to the files of the requested years (all when None)."""
    if years is None:
        return landed
    wanted = [str(y) for y in years]
    return landed.where(file_year("source_file").isin(wanted))
