"""Incident analytics on Spark.

Raw police offense rows are cleaned, placed in postal areas (ZCTAs) by a
point-in-polygon join, enriched with the nearest census vintage and monthly
weather, rolled up into monthly marts, and answered as dashboard queries.
Every step is a function from DataFrames to a DataFrame, so Catalyst plans a
whole chain at once.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
