"""Shuffled shards of a corpus by a two-pass external shuffle.

The first pass scatters the records evenly into buckets that fit in memory, by
seeded hashes. The second pass shuffles each bucket (Spark's ``shuffle`` is the
Fisher-Yates shuffle) and writes it. Buckets of a shard follow one another, so the
shard is in random order as a whole.

The shard of a document depends on its doc_id and the number of shards alone: each
shard bids a hash, and the highest bid wins. A further shard adds one more bid, so it
takes documents only into itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentgrid.llm.tables import checked_broadcast
from incidentgrid.session import new_run_folder
from incidentgrid.sources.landed import read_table

BUCKET_BYTES = 8_000_000  # text of one bucket, held by one task
MAX_BROADCAST_BUCKETS = 500_000


def shard_of(doc_id: Column, shards: int) -> Column:
    """The shard from 0 whose hash of ``doc_id`` is highest."""
    bids = [F.xxhash64(doc_id, F.lit(i)) for i in range(shards)]
    best = F.greatest(*bids) if shards > 1 else bids[0]
    return (F.array_position(F.array(*bids), best) - 1).cast("int")


def write_shuffled_shards(docs: DataFrame, path: str, shards: int, seed: int = 7,
                          bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` to the new folder ``path``, one subfolder per shard, and read it back.

    Any columns are kept, in a struct ``record``, so their names cannot clash with
    ``shard`` and ``slot`` (the place in the shard, from 0 without gaps). ``docs`` needs
    ``doc_id`` and ``text``. NULL and empty texts are records like any other. Rows without
    doc_id share a shard, rows that repeat one too. An empty table writes no shard.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64).alias("n")).first().n or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    scattered = docs.select(
        shard_of(F.col("doc_id"), shards).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text")), F.lit(buckets)).cast("int").alias("bucket"),
        F.struct("*").alias("record"))
    whole = (scattered.repartition("shard", "bucket")
             .sortWithinPartitions("shard", "bucket", "record.doc_id")
             .groupBy("shard", "bucket").agg(F.collect_list("record").alias("records")))
    shuffled = whole.select("shard", "bucket", F.posexplode(F.shuffle("records", seed))
                            .alias("place", "record"))
    shuffled.write.partitionBy("shard").parquet(path)

    written = spark.read.schema(shuffled.schema).parquet(path)
    order = Window.partitionBy("shard").orderBy("bucket")
    sizes = written.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    starts = sizes.select("shard", "bucket", (F.sum("n").over(order) - F.col("n")).alias("before"))
    return (written.join(checked_broadcast(starts, MAX_BROADCAST_BUCKETS), ["shard", "bucket"])
            .select("record", "shard", (F.col("before") + F.col("place")).alias("slot")))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 16 shuffled shards, and its shard were there 17."""
    docs = read_table(spark, folder, "documents")
    placed = write_shuffled_shards(docs, new_run_folder(spark, "shards"), 16)
    text = F.coalesce("record.text", F.lit(""))
    return placed.select(
        "record.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot",
        shard_of(F.col("record.doc_id"), 17).alias("grown_shard"))
