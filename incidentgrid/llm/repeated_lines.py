"""Removal of lines that many documents share, such as notices and menus.

Lines are exploded, normalised and hashed, and the documents of each hash are counted.
A line found in too many of them goes from all but the last. What is left of a
document is put together by the positions of its lines.

Only hashes and ids are shuffled to count. The texts move once at most: if the list of
removed lines is too long to broadcast, they are joined with it by document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentgrid.llm.decontamination import fold_case
from incidentgrid.llm.tables import documents, saved

_SPACE = " \t\n\v\f\r"
_KEY = ["key_1", "key_2"]  # 128 bits tell lines apart


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _long_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """``doc_id, text_key, position`` and the hashed key of each line that is long enough."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                        F.posexplode(_lines(F.col("text"))).alias("position", "line"))
    key = fold_case(F.btrim("line", F.lit(_SPACE)))
    return (lines.where(F.char_length("line") >= least_chars).withColumn("line", key)
            .where(F.char_length("line") >= least_chars)
            .select("doc_id", "text_key", "position", F.xxhash64("line").alias("key_1"),
                    F.xxhash64(F.lit(1), "line").alias("key_2")))


def remove_repeated_lines(docs: DataFrame, least_chars: int = 20, least_documents: int = 3) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``doc_id, n_lines, n_dropped, kept_text``.

    Lines end at ``\\n``. They are compared without ASCII white space at both ends and with
    A-Z lower-cased. A line of at least ``least_chars`` code points that stands in at least
    ``least_documents`` documents is dropped wherever it stands, except in the document of
    largest doc_id. NULL and empty texts are one empty line. Rows that repeat a doc_id count
    as one document. Rows without doc_id are returned whole and compared with nothing. An
    empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lines = _long_lines(docs.where("doc_id is not null"), least_chars)
    common = saved(lines.groupBy(*_KEY)
                   .agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("last"))
                   .where(F.col("n") >= least_documents).select(*_KEY, "last"), "common-lines")
    dropped = saved(lines.join(common, _KEY).where("doc_id < last")
                    .groupBy("doc_id", "text_key").agg(F.collect_set("position").alias("dropped")),
                    "dropped-lines")

    # The lines are cut below the join, so that each is looked up, not cut again.
    cut = docs.select("doc_id", F.xxhash64("text").alias("text_key"), _lines(F.col("text")).alias("lines"))
    left = F.array_except(F.sequence(F.lit(0), F.array_size("lines") - 1), "dropped")
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(
        F.transform(left, lambda position: F.get("lines", position)))
    return cut.join(dropped, ["doc_id", "text_key"], "left").select(
        "doc_id", F.array_size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(kept, "\n").alias("kept_text"))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What shared lines remove from every document, with a digest of the rest."""
    return remove_repeated_lines(documents(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
