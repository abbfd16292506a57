"""Validation of landed payloads before anything is loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECTION_COLUMNS = ["kind", "payload", "reason"]


def _looks_like_html(c: Column) -> Column:
    """An error page served in place of data: first non-blank character is '<'."""
    return F.regexp_replace(c, r"^\s+", "").startswith("<")


def acs_rejections(acs_rows: DataFrame) -> DataFrame:
    """Per vintage: 'html' when its first cell is markup, 'too_few_rows' when the
    response has no data row after the header."""
    per_vintage = acs_rows.groupBy("acs_year").agg(
        F.count_distinct("row_num").alias("n_rows"),
        F.min_by(F.get("cells", 0), "row_num").alias("first_cell"),
    )
    html = per_vintage.where(F.coalesce(_looks_like_html(F.col("first_cell")), F.lit(False)))
    few = per_vintage.where(F.col("n_rows") < 2)
    return (
        html.select(F.lit("acs").alias("kind"), F.col("acs_year").alias("payload"),
                    F.lit("html").alias("reason"))
        .unionByName(few.select(F.lit("acs").alias("kind"), F.col("acs_year").alias("payload"),
                                F.lit("too_few_rows").alias("reason")))
    )


def weather_payload_id(fetched_at) -> Column:
    """A payload's name: its fetch time as ISO-8601 UTC text with microseconds."""
    c = F.col(fetched_at) if isinstance(fetched_at, str) else fetched_at
    return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def weather_rejections(payloads: DataFrame) -> DataFrame:
    """'no_daily' for a payload without its daily block."""
    return payloads.where(F.col("daily").isNull()).select(
        F.lit("weather").alias("kind"), weather_payload_id("fetched_at").alias("payload"),
        F.lit("no_daily").alias("reason"))


def boundary_rejections(features: DataFrame, name: str = "zcta_features") -> DataFrame:
    """'no_features' when no feature carries a geometry."""
    has_geometry = F.col("geometry_type").isNotNull() & F.col("coordinates").isNotNull()
    counted = features.agg(F.count(F.when(has_geometry, 1)).alias("n"))
    return counted.where(F.col("n") == 0).select(
        F.lit("boundaries").alias("kind"), F.lit(name).alias("payload"),
        F.lit("no_features").alias("reason"))


def gazetteer_rejections(lines: DataFrame, name: str = "zcta_gazetteer",
                         line_col: str = "line") -> DataFrame:
    """'html' when the text is markup, 'no_text' when it has no non-empty line."""
    line = F.col(line_col)
    counted = lines.agg(
        F.count(F.when(line != "", 1)).alias("n_text"),
        F.count(F.when(_looks_like_html(line), 1)).alias("n_html"),
    )
    base = [F.lit("gazetteer").alias("kind"), F.lit(name).alias("payload")]
    return (
        counted.where(F.col("n_html") > 0).select(*base, F.lit("html").alias("reason"))
        .unionByName(counted.where(F.col("n_text") == 0)
                     .select(*base, F.lit("no_text").alias("reason")))
    )


def payload_rejections(acs_rows: DataFrame, weather_payloads: DataFrame,
                       features: DataFrame, gazetteer_lines: DataFrame) -> DataFrame:
    """Every rejected payload with its reason; accepted payloads are absent."""
    return (
        acs_rejections(acs_rows)
        .unionByName(weather_rejections(weather_payloads))
        .unionByName(boundary_rejections(features))
        .unionByName(gazetteer_rejections(gazetteer_lines))
    )
