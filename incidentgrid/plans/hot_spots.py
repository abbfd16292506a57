"""Clusters of ZCTAs with high or low offense rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentgrid.operators.spatial import polygon_edges, polygon_parts
from incidentgrid.session import reliable_checkpoint


def shared_borders(boundaries: DataFrame) -> DataFrame:
    """``zcta, other``: both directions of each pair of ZCTAs with a border edge in common."""
    ends = ["x1", "y1", "x2", "y2"]
    edges = (polygon_edges(polygon_parts(boundaries)).where("x1 != x2 or y1 != y2")
             .select("zcta", *ends).distinct())
    return (edges.join(edges.withColumnRenamed("zcta", "other"), ends)
            .where("zcta != other").select("zcta", "other").distinct())


def rate_hot_spots(areas: DataFrame, boundaries: DataFrame) -> DataFrame:
    """``zcta, neighbours, smoothed_rate, z`` per row of ``areas`` (zcta, total, population) with residents.

    A rate per 1,000 residents moves toward the rate of the area and its neighbours together,
    the more so the fewer people live there and the less the neighbours differ beyond chance.
    ``z`` is the Getis-Ord statistic of these rates: above 2 marks a cluster of high rates,
    below -2 one of low rates. It is NULL where it has no meaning: all rates are the same, or
    an area borders on all others.
    """
    areas = reliable_checkpoint(areas.where("population > 0").select("zcta", "total", "population"))
    links = shared_borders(boundaries).join(areas.select("zcta"), "zcta", "left_semi")
    around = reliable_checkpoint(
        links.union(areas.select("zcta", "zcta")).join(areas.withColumnRenamed("zcta", "other"), "other")
        .select("zcta", "other", F.col("total").alias("y"), F.col("population").alias("p")))

    own_rate, mean = F.col("total") / F.col("population"), F.col("m")
    spread = F.aggregate("members", F.lit(0.0), lambda s, a: s + a.p * F.pow(a.y / a.p - mean, 2)) / F.col("people")
    steadied = (around.groupBy("zcta")  # a ZCTA and those that it borders on
                .agg(F.collect_list(F.struct("y", "p")).alias("members"), F.sum("p").alias("people"),
                     (F.sum("y") / F.sum("p")).alias("m"))
                .withColumn("v", F.greatest(spread - mean * F.size("members") / F.col("people"), F.lit(0.0)))
                .join(areas, "zcta")
                .select("zcta", F.when(mean == 0, 0.0).otherwise(
                    1000 * (mean + (own_rate - mean) * F.col("v") / (F.col("v") + mean / F.col("population"))))
                    .alias("smoothed_rate")))
    steadied = reliable_checkpoint(steadied)

    whole = steadied.agg(F.count("*").alias("n"), F.avg("smoothed_rate").alias("mean"),
                         F.stddev_pop("smoothed_rate").alias("deviation")).first()
    n, k = whole.n, F.col("k")
    divisor = F.lit(whole.deviation or 0.0) * F.sqrt(k * (n - k) / max(n - 1, 1))
    sums = (around.join(steadied.select(F.col("zcta").alias("other"), F.col("smoothed_rate").alias("rate")), "other")
            .groupBy("zcta").agg(F.count("*").alias("k"), F.sum("rate").alias("rates")))
    return steadied.join(sums, "zcta").select(
        "zcta", (k - 1).alias("neighbours"), "smoothed_rate",
        F.when(divisor > 0, (F.col("rates") - k * F.lit(whole.mean or 0.0)) / divisor).alias("z"))
