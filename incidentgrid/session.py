"""Session settings and shared storage locations."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC timestamps, adaptive execution (runtime
# broadcast conversion, partition coalescing and skew-join splitting).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app_name: str = "incidentgrid",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables and checkpoints go there so that every executor can read
    them and they survive the loss of any one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        root = tempfile.mkdtemp(prefix="incidentgrid-")  # one machine, so any folder is shared
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for written tables")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run's tables."""
    return f"{shared_root(spark)}/incidentgrid/{purpose}-{uuid.uuid4().hex[:12]}"


def saved(df, purpose: str):
    """Write ``df`` to a new folder in shared storage and read it back.

    This cuts the lineage, gives the planner true sizes, and survives the loss
    of any executor. Wide rows of text take a small part of a checkpoint's disk.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several branches of a plan: each
    branch prunes different columns, so Spark could not share the work and
    would compute it once per branch. The files live in shared storage, so a
    lost executor does not lose them.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
