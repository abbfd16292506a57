"""Streaming jobs over a landed folder, run until every landed file is processed.

The offense table's files are the arriving stream; results go to a fresh
folder under the shared ``spark.checkpoint.dir`` together with the stream
checkpoints, and the finished table is returned. A micro-batch takes all files that
have arrived, unless ``max_files_per_batch`` limits it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incidentgrid.operators.staging import CLEAN_OFFENSE_COLUMNS
from incidentgrid.operators.zone_index import ZoneIndex, index_tables
from incidentgrid.plans.jobs import NEIGHBORHOOD_MONTHLY_MART_SQL, OFFENSE_ZCTA_ASSIGNMENT_SQL
from incidentgrid.plans.pipeline import LandedPipeline
from incidentgrid.plans.refresh import ZCTA_CELLS, ZCTA_EDGES
from incidentgrid.plans.storage import TableStore
from incidentgrid.session import new_run_folder
from incidentgrid.sources.landed import table_path
from incidentgrid.streaming import offense_stream as streams


def offense_source(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Where offense files land and the file pattern that selects them."""
    path = table_path(folder, "offenses")
    if streams.is_directory(spark, path):
        return path, "*.parquet"
    return folder.rstrip("/"), "offenses.parquet"


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def offense_stream_ingest(spark, folder, run_folder: str | None = None,
                          max_files_per_batch: int | None = None) -> DataFrame:
    """Append arriving offense rows to the raw table exactly once."""
    root = run_folder or new_run_folder(spark, "offense-stream")
    source, glob = offense_source(spark, folder)
    stream = streams.read_offense_stream(spark, source, glob, max_files_per_batch)
    _await(streams.ingest_offense_stream(stream, f"{root}/raw", f"{root}/_checkpoint_raw"))
    return spark.read.schema(streams.OFFENSE_STREAM_SCHEMA).parquet(f"{root}/raw")


def streaming_neighborhood_mart(spark, folder, run_folder: str | None = None,
                                max_files_per_batch: int | None = None) -> DataFrame:
    """Neighborhood mart kept current from the offense stream."""
    root = run_folder or new_run_folder(spark, "mart-stream")
    source, glob = offense_source(spark, folder)
    stream = streams.read_offense_stream(spark, source, glob, max_files_per_batch)
    _await(streams.neighborhood_mart_stream(stream, f"{root}/mart", f"{root}/_checkpoint_mart"))
    return streams.read_latest_mart(spark, f"{root}/mart")


def streaming_zcta_assignment(spark, folder, run_folder: str | None = None,
                              max_files_per_batch: int | None = None) -> DataFrame:
    """Offense rows placed in ZCTAs as they arrive, against fixed boundaries."""
    root = run_folder or new_run_folder(spark, "zcta-stream")
    pipe = LandedPipeline(spark, folder)
    store = TableStore(spark, f"{root}/store")
    cells, edges = index_tables(pipe.clean_boundaries)
    store.write_together({ZCTA_CELLS: cells, ZCTA_EDGES: edges})
    index = ZoneIndex(store.read(ZCTA_CELLS), store.read(ZCTA_EDGES))
    source, glob = offense_source(spark, folder)
    stream = streams.read_offense_stream(spark, source, glob, max_files_per_batch)
    target = f"{root}/assigned"
    _await(streams.assign_zctas_stream(stream, index, target, f"{root}/_checkpoint_assign"))
    schema = pipe.assigned.schema
    return streams.read_batches(spark, target, schema).select(
        *[c for c in CLEAN_OFFENSE_COLUMNS if c != "occur_time"], "zcta")


# Reference SQL (DuckDB): once everything has arrived, each stream equals its
# batch counterpart over the landed tables.
OFFENSE_STREAM_INGEST_SQL = "select * from offenses"
STREAMING_NEIGHBORHOOD_MART_SQL = NEIGHBORHOOD_MONTHLY_MART_SQL
STREAMING_ZCTA_ASSIGNMENT_SQL = OFFENSE_ZCTA_ASSIGNMENT_SQL
