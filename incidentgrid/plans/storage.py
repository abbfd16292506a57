"""Published tables in a shared folder.

Each write lands in a fresh folder and becomes visible only when a one-row
record is appended to the store's commit log, so a reader never sees a
half-written table and nothing already published is overwritten or deleted.

A write replaces a table whole, or only chosen partitions of it. The latter adds a
folder with the new rows, and readers skip the replaced partitions of older folders.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("schema_json", T.StringType(), False),
    T.StructField("drop_columns", T.StringType(), False),
    T.StructField("committed_at", T.TimestampType(), False),
    T.StructField("commit_id", T.StringType(), False),
    # The replaced partitions as {column: [values]}; NULL when the whole table was replaced.
    T.StructField("replaced", T.StringType(), True),
])


MAX_FOLDERS = 20  # that a table's current rows may lie in
PARTITION_CHUNKS = 32  # that the rows of a partition are dealt into, to be written by as many tasks at most


def _schema(commit) -> T.StructType:
    return T.StructType.fromJson(json.loads(commit.schema_json))


class TableStore:
    """A set of named tables under ``root`` with atomic publication."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"

    def _commits(self) -> list:
        try:
            log = self.spark.read.schema(_COMMIT_SCHEMA).parquet(self._log)
        except Exception as exc:  # no commit yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        # The log holds one short row per published version.
        return log.orderBy("committed_at", "commit_id").collect()

    def current(self, table: str):
        rows = [r for r in self._commits() if r.table_name == table]
        return rows[-1] if rows else None

    def has(self, table: str) -> bool:
        return self.current(table) is not None

    def read(self, table: str) -> DataFrame:
        commit = self.current(table)
        if commit is None:
            raise KeyError(f"table {table!r} has not been published in {self.root}")
        # Partition columns come back last; restore the written order.
        drops = {c for c in commit.drop_columns.split(",") if c}
        columns = [f.name for f in _schema(commit).fields if f.name not in drops]
        return self._rows(table).select(*columns)

    def read_partitions(self, table: str, partition_by: dict, values: list[str],
                        others: bool = False) -> DataFrame:
        """The rows of the partitions ``values`` only, or with ``others`` all rows but those."""
        (column,) = partition_by
        inside = F.coalesce(F.col(column).isin(values), F.lit(False))
        return self._rows(table).where(~inside if others else inside).select(*self.read(table).columns)

    def _rows(self, table: str) -> DataFrame:
        """The current rows with their partition columns."""
        schema, parts = _schema(self.current(table)), []
        for c in self._since_whole_write(table):
            for column, values in json.loads(c.replaced or "{}").items():
                gone = F.coalesce(F.col(column).isin(values), F.lit(False))
                parts = [p.where(~gone) for p in parts]
            parts.append(self.spark.read.schema(schema).parquet(c.path))
        return reduce(DataFrame.unionByName, parts)

    def _since_whole_write(self, table: str) -> list:
        commits = [r for r in self._commits() if r.table_name == table]
        whole = max(i for i, r in enumerate(commits) if r.replaced is None)
        return commits[whole:]

    def is_empty(self, table: str) -> bool:
        return not self.has(table) or self.read(table).isEmpty()

    def write(self, df: DataFrame, table: str, partition_by: dict | None = None) -> DataFrame:
        """Write ``df`` as the next version of ``table`` and publish it.

        ``partition_by`` maps a partition column to an expression; a column that
        is not already in ``df`` is added for the layout and hidden on read.
        """
        self.write_together({table: df}, {table: partition_by})
        return self.read(table)

    def write_together(self, tables: dict[str, DataFrame], partition_by: dict | None = None,
                       derived: dict[str, DataFrame] | None = None) -> None:
        """Write the next version of several tables and publish all at once.

        ``partition_by`` holds, by table name, what ``write`` takes. ``derived`` tables are made
        from ``tables``; they appear with them, but the log dates them a moment later.
        """
        self._commit(*[[self._save(df, name, (partition_by or {}).get(name)) for name, df in part.items()]
                       for part in (tables, derived or {})])

    def replace_partitions(self, df: DataFrame, table: str, partition_by: dict, values: list[str]) -> DataFrame:
        """Publish ``df`` in place of the partitions ``values`` of ``table``.

        ``partition_by`` holds the one text column that the table was written by. Rows of
        ``df`` may lie in other partitions too; they are added to those. Once the table lies in
        ``MAX_FOLDERS`` folders, it is written whole again, so that reads stay short.
        """
        (column,) = partition_by
        if len(self._since_whole_write(table)) >= MAX_FOLDERS:
            kept = self.read_partitions(table, partition_by, values, others=True)
            return self.write(kept.unionByName(df), table, partition_by)
        self._commit([self._save(df, table, partition_by)], replaced=json.dumps({column: values}))
        return self.read(table)

    def _commit(self, *saved: list[tuple], replaced: str | None = None) -> None:
        """Publish all ``saved`` tables at once, each list dated a moment after the one before."""
        now = dt.datetime.now(dt.timezone.utc)
        records = [(*s, now + dt.timedelta(microseconds=i), uuid.uuid4().hex, replaced)
                   for i, part in enumerate(saved) for s in part]
        self.spark.createDataFrame(records, _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self._log)

    def _save(self, df: DataFrame, table: str, partition_by: dict | None) -> tuple[str, str, str, str]:
        path = f"{self.root}/{table}/{uuid.uuid4().hex}"
        drops = []
        out = df
        cols = []
        for name, expr in (partition_by or {}).items():
            if name not in df.columns:
                out = out.withColumn(name, expr)
                drops.append(name)
            cols.append(name)
        writer = out.write.mode("errorifexists")
        if cols:  # few files per partition, and a large partition in several tasks
            chunked = out.withColumn("_chunk", F.pmod(F.xxhash64(*df.columns), F.lit(PARTITION_CHUNKS)))
            spread = chunked.hint("rebalance", *cols, "_chunk").drop("_chunk")
            writer = spread.write.mode("errorifexists").partitionBy(*cols)
        writer.parquet(path)
        return table, path, out.schema.json(), ",".join(drops)

    def counts(self, tables) -> DataFrame:
        """(table_name, rows) for published tables, computed on the cluster."""
        frames = [self.read(t).agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(t).alias("table_name"), "rows") for t in tables]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
