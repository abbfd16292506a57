"""Readers for the raw payload files as they come from their publishers.

Each returns the same shape as the corresponding landed table, so the loaders
work on either.

* ``read_gazetteer_zip``: the gazetteer ZIP archives -> ``line`` rows. Each
  archive is opened inside one task (``mapInPandas``) and its first ``.txt``
  member is split into lines; archives are spread over tasks, never collected.
* ``read_acs_json``: census responses (a JSON array of string arrays per file,
  the vintage taken from an ``acs_year=YYYY`` folder) -> (acs_year, row_num, cells).
* ``read_boundary_geojson``: GeoJSON FeatureCollections -> one row per feature
  with ``zcta5ce20``, ``geometry_type`` and ``coordinates`` as JSON text.
* ``read_weather_json``: daily-weather responses -> payload rows with ``daily``.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def _first_text_member(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                names = [n for n in archive.namelist() if n.lower().endswith(".txt")]
                if not names:
                    yield pd.DataFrame({"path": [path], "line": [None]})
                    continue
                text = archive.read(names[0]).decode("utf-8")
            yield pd.DataFrame({"path": path, "line": text.split("\n")})


def read_gazetteer_zip(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of the first ``.txt`` member of each gazetteer archive.

    An archive without a text member yields one NULL line, which payload
    validation reports as having no text.
    """
    archives = spark.read.format("binaryFile").load(_paths(paths)).select("path", "content")
    return archives.mapInPandas(_first_text_member, "path string, line string").select("line")


ACS_RESPONSE = T.ArrayType(T.ArrayType(T.StringType()))


def read_acs_json(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Census responses as rows: the header is row 0. The vintage is the
    ``acs_year=YYYY`` folder of each file."""
    files = spark.read.option("wholetext", True).text(_paths(paths)).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"acs_year=([0-9]{4})", 1).alias("acs_year"),
        F.from_json("value", ACS_RESPONSE).alias("rows"))
    return files.select("acs_year", F.posexplode("rows").alias("row_num", "cells")).select(
        "acs_year", F.col("row_num").cast("int"), "cells")


FEATURE_COLLECTION = T.StructType([T.StructField("features", T.ArrayType(T.StructType([
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.StringType()),
    ])),
])))])


def read_boundary_geojson(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per feature: ZCTA properties plus the geometry type and its
    coordinates kept as JSON text (parsed later into multipolygons)."""
    docs = spark.read.schema(FEATURE_COLLECTION).option("multiLine", True).json(_paths(paths))
    feats = docs.select(F.explode("features").alias("f"))
    props = F.col("f.properties")
    return feats.select(
        props["ZCTA5CE20"].alias("zcta5ce20"),
        props["GEOID20"].alias("geoid20"),
        props["ALAND20"].try_cast("long").alias("aland20"),
        props["AWATER20"].try_cast("long").alias("awater20"),
        F.col("f.geometry.type").alias("geometry_type"),
        F.col("f.geometry.coordinates").alias("coordinates"),
    )


WEATHER_RESPONSE = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("daily", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("temperature_2m_max", T.ArrayType(T.DoubleType())),
        T.StructField("precipitation_sum", T.ArrayType(T.DoubleType())),
    ])),
])


def read_weather_json(spark: SparkSession, paths: str | Sequence[str], fetched_at=None) -> DataFrame:
    """Daily-weather responses as payload rows; the requested range is read from ``daily.time``.

    ``fetched_at`` defaults to the time that a file's folder names, as in
    ``fetched=20261102T030009Z``, else to the file's modification time."""
    docs = spark.read.schema(WEATHER_RESPONSE).option("multiLine", True).json(_paths(paths))
    named = F.regexp_extract(F.col("_metadata.file_path"), r"fetched=([0-9]{8}T[0-9]{6}Z)", 1)
    fetched = (F.lit(fetched_at).cast("timestamp") if fetched_at is not None
               else F.coalesce(F.try_to_timestamp(named, F.lit("yyyyMMdd'T'HHmmssX")),
                               F.col("_metadata.file_modification_time")))
    return docs.select(
        fetched.alias("fetched_at"), "latitude", "longitude",
        F.array_min("daily.time").alias("start_date"), F.array_max("daily.time").alias("end_date"),
        "daily")
