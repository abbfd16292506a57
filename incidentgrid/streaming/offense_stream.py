"""Offense rows arriving as files, processed incrementally.

* ``ingest_offense_stream`` appends every arriving row exactly once to the raw
  table (file sink with its own commit log).
* ``neighborhood_mart_stream`` keeps per-group totals in the state store and
  upserts changed groups into a versioned mart table in ``foreachBatch``.
* ``assign_zctas_stream`` cleans each micro-batch and places it in ZCTAs
  against the fixed boundary table, writing each batch to its own folder so a
  replayed batch overwrites only itself.

All progress lives in the checkpoint folders, so a stopped query restarted on
the same folders neither loses nor repeats rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incidentgrid.operators import marts, staging
from incidentgrid.operators.zone_index import ZoneIndex
from incidentgrid.sources.offenses import OFFENSE_COLUMNS

OFFENSE_STREAM_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in OFFENSE_COLUMNS]
    + [T.StructField("_loaded_at", T.TimestampType(), True),
       T.StructField("source_file", T.StringType(), True)])


def read_offense_stream(spark: SparkSession, source: str, glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving offense Parquet files under ``source`` with the declared schema."""
    reader = spark.readStream.schema(OFFENSE_STREAM_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def ingest_offense_stream(stream: DataFrame, target: str, checkpoint: str):
    """Append each arriving row exactly once to the raw table at ``target``."""
    return (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start(target))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_directory(spark: SparkSession, path: str) -> bool:
    _, hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def completed_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """Batch id -> folder of its committed attempt, from the commit log under ``root``.

    The log has one empty file per finished attempt (``_commits/<id>.<attempt>``), so it
    does not depend on marker files that a cluster may switch off. Attempts of one batch
    hold identical rows. Fails if a batch before the last one is missing.
    """
    jvm, hpath, fs = _fs(spark, f"{root}/_commits")
    if not fs.exists(hpath):
        return {}
    done: dict[int, str] = {}
    for name in sorted(status.getPath().getName() for status in fs.listStatus(hpath)):
        done.setdefault(int(name.split(".", 1)[0]), f"{root}/batch={name}")
    missing = set(range(max(done, default=-1) + 1)) - set(done)
    if missing:
        raise RuntimeError(f"{root} lacks the output of batches {sorted(missing)[:10]}")
    return done


def write_batch_once(spark: SparkSession, df: DataFrame, root: str, batch_id: int) -> None:
    """Write a micro-batch's output unless a complete attempt already exists.

    A replayed batch (after a failure between writing and committing progress)
    finds its earlier complete attempt and writes nothing; a partial attempt is
    ignored by readers and left in place.
    """
    if batch_id in completed_batches(spark, root):
        return
    attempt = f"{batch_id:012d}.{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{root}/batch={attempt}")
    _, hpath, fs = _fs(spark, f"{root}/_commits/{attempt}")
    fs.create(hpath, False).close()


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Union of one complete attempt per batch."""
    paths = list(completed_batches(spark, root).values())
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _null_safe_keys(left: DataFrame, right: DataFrame, keys):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def neighborhood_mart_stream(stream: DataFrame, table_root: str, checkpoint: str):
    """Keep the neighborhood mart current: running totals per group live in the
    streaming state; each micro-batch's changed groups replace their old rows.

    Every batch writes a full version of the mart (the previous version minus
    the changed groups, plus their new totals); a replayed batch finds its
    version already written, so nothing is counted twice.
    """
    clean = staging.clean_offenses(stream.select(*OFFENSE_COLUMNS, "_loaded_at"))
    totals = marts.neighborhood_mart(clean)
    keys = marts.NEIGHBORHOOD_KEYS
    spark = stream.sparkSession

    def upsert(batch: DataFrame, batch_id: int) -> None:
        versions = {k: v for k, v in completed_batches(spark, table_root).items() if k < batch_id}
        if versions:
            old = spark.read.parquet(versions[max(versions)])
            kept = old.join(batch, _null_safe_keys(old, batch, keys), "left_anti")
            merged = kept.unionByName(batch)
        else:
            merged = batch
        write_batch_once(spark, merged, table_root, batch_id)

    return (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .foreachBatch(upsert).trigger(availableNow=True).start())


def read_latest_mart(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest complete version of a streamed mart."""
    versions = completed_batches(spark, table_root)
    if not versions:
        raise FileNotFoundError(f"no mart version under {table_root}")
    return spark.read.parquet(versions[max(versions)])


def assign_zctas_stream(stream: DataFrame, index: ZoneIndex, target: str, checkpoint: str):
    """Clean and place each arriving batch in ZCTAs, appending to ``target``.

    ``index`` is stored and fixed for the run; each batch's rows are written once.
    """
    spark = stream.sparkSession

    def place(batch: DataFrame, batch_id: int) -> None:
        clean = staging.clean_offenses(batch.select(*OFFENSE_COLUMNS, "_loaded_at"))
        write_batch_once(spark, index.place(clean), target, batch_id)

    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(place).trigger(availableNow=True).start())
