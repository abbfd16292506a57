"""Structured Streaming versions of the offense ingest and its two consumers."""

from incidentgrid.streaming.offense_stream import (
    OFFENSE_STREAM_SCHEMA,
    assign_zctas_stream,
    ingest_offense_stream,
    neighborhood_mart_stream,
    read_offense_stream,
)

__all__ = ["OFFENSE_STREAM_SCHEMA", "assign_zctas_stream", "ingest_offense_stream",
           "neighborhood_mart_stream", "read_offense_stream"]
