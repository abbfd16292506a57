"""Landed tables, intermediate tables in shared storage, and checked broadcasts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentgrid.session import saved
from incidentgrid.sources.landed import read_table

MAX_BROADCAST_IDS = 2_000_000  # 16 MB of ids
MAX_BROADCAST_FILES = 200_000


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark narrow ``df`` for broadcast if it has at most ``max_rows`` rows;
    otherwise leave it, and the join shuffles on its key."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def numbered_rows(docs: DataFrame) -> DataFrame:
    """``row_id, row``: each row of ``docs`` with a number of its own, so that missing and
    repeated doc_ids do not matter.

    The number comes from the file that holds the row and its place there. Only a table
    that is not read straight from files is written first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = saved(docs, "rows")
    place = docs.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index"),
                        F.struct("*").alias("row"))
    files = saved(place.select("file").distinct().select("file", F.monotonically_increasing_id().alias("number")),
                  "row-files")
    # Numbers of tasks stand in the upper bits of a file's number, so they are made dense.
    files = files.select("file", (F.row_number().over(Window.orderBy("number")) - 1).cast("long").alias("number"))
    return (place.join(checked_broadcast(files, MAX_BROADCAST_FILES), "file")
            .select((F.shiftleft("number", 40) + F.col("index")).alias("row_id"), "row"))


def row_texts(rows: DataFrame) -> DataFrame:
    """``doc_id, text`` of numbered ``rows``, with the row number as doc_id."""
    return rows.select(F.col("row_id").alias("doc_id"), "row.text")


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of numbered ``rows``, without those whose number is a doc_id in ``dropped``."""
    ids = saved(dropped.select(F.col("doc_id").alias("row_id")), "dropped-rows")
    return rows.join(checked_broadcast(ids, MAX_BROADCAST_IDS), "row_id", "left_anti").select("row.*")
