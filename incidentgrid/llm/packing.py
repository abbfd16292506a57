"""Packing of tokenized documents into sequences of a fixed length, by best-two-fit.

A bin is filled greedily with the longest pieces that fit. Then its shortest piece
gives way to two unpacked pieces if they fill the widened gap more tightly.

Which document has which length does not matter to the packing, so bins are planned
for the counts of each length, at most one number per possible length: a plan is a
list of bin patterns and how often each is used. The pieces then take their places in
parallel: each has a rank among the pieces of its length, and the plan turns a rank
into a sequence and an offset.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentgrid.llm.hashing import text_slices
from incidentgrid.llm.tables import checked_broadcast, documents, saved
from incidentgrid.llm.tokenizing import MAX_REMEMBERED, encoder

MAX_BROADCAST_RANKS = 1_000_000
_PIECE = "file int, doc_id long, piece int, start long, length long, ids_crc32 long, rank long"


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths that share a bin, each with its number of bins."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    lengths = np.arange(capacity + 1)

    def longest(room: int) -> int:
        found = np.flatnonzero(left[1:room + 1])
        return int(found[-1]) + 1 if len(found) else 0

    plan = []
    while length := longest(capacity):
        pattern, gap = [], capacity
        while gap and (length := longest(gap)):
            pattern.append(length)
            left[length] -= 1
            gap -= length
        while gap:
            least = min(pattern)
            room = gap + least
            # For each length, the longest other one that fits beside it.
            fits = np.maximum.accumulate(np.where(left > 0, lengths, 0))
            first = np.flatnonzero(left[1:room]) + 1
            second = fits[room - first]
            second = np.where((second == first) & (left[first] < 2), fits[first - 1], second)
            total = np.where(second > 0, first + second, 0)
            best = int(np.argmax(total)) if len(total) else 0
            if not len(total) or total[best] <= least:
                break
            pattern.remove(least)
            left[least] += 1
            for length in (int(first[best]), int(second[best])):
                pattern.append(length)
                left[length] -= 1
            gap = room - int(total[best])
        needed = Counter(pattern)
        more = min(int(left[length]) // n for length, n in needed.items())
        for length, n in needed.items():
            left[length] -= more * n
        plan.append((tuple(sorted(pattern, reverse=True)), more + 1))
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows ``length, first rank, pieces per bin, first sequence, first offset``, sorted."""
    rows, ranks, sequence = [], Counter(), 0
    for pattern, bins in plan:
        offset = 0
        for length, n in sorted(Counter(pattern).items(), reverse=True):
            rows.append((length, ranks[length], n, sequence, offset))
            ranks[length] += n * bins
            offset += n * length
        sequence += bins
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _pieces(tokenizer_file: str, end_id: int, capacity: int, keep_ids: bool):
    end = np.array([end_id], "<u4").tobytes()
    remembered = MAX_REMEMBERED // 4 if keep_ids else MAX_REMEMBERED  # kept ids need memory too

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, ranks = TaskContext.get().partitionId(), Counter()
        for part in text_slices(batches):
            rows, kept = [], []
            for doc_id, ids in zip(part.column("doc_id").to_pylist(),
                                   encoder(tokenizer_file, remembered=remembered).encode(part.column("text").to_pylist())):
                ids += end
                n, start, piece = len(ids) // 4, 0, 0
                while start < n:
                    length = (n - start - 1) % capacity + 1 if not piece else capacity
                    own = ids[4 * start:4 * (start + length)]
                    rows.append((file, doc_id, piece, start, length, zlib.crc32(own), ranks[length]))
                    if keep_ids:
                        kept.append(own)
                    ranks[length] += 1
                    start, piece = start + length, piece + 1
            types = [pa.int32(), pa.int64(), pa.int32()] + [pa.int64()] * 4
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
            names = [c.split()[0] for c in _PIECE.split(", ")]
            if keep_ids:
                columns.append(pa.array(kept, pa.binary()))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 1024,
                   keep_ids: bool = False) -> DataFrame:
    """Pack the token ids of ``docs`` (doc_id, text) into sequences of up to ``capacity``.

    Returns a row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``, with ``keep_ids`` also ``ids`` (little-endian unsigned 32-bit). Every document
    ends with ``end_id``; only longer ones than ``capacity`` are cut, and only their first
    piece may be shorter. Pieces fill a sequence without gaps from offset 0. NULL and
    empty texts are the end id alone. Rows without doc_id or with a repeated one are packed
    like any other. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = saved(docs.mapInArrow(_pieces(tokenizer_file, end_id, capacity, keep_ids),
                                   _PIECE + ", ids binary" * keep_ids), "pieces")
    per_file = pieces.groupBy("file", "length").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in per_file.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan_bins(counts, capacity))
    order = Window.partitionBy("length").orderBy("file")
    earlier = per_file.select("file", "length", (F.sum("n").over(order) - F.col("n")).alias("earlier"))
    # A row per file and length, so the ids themselves are not shuffled.
    ranked = (pieces.join(checked_broadcast(saved(earlier, "piece-ranks"), MAX_BROADCAST_RANKS), ["file", "length"])
              .withColumn("rank", F.col("rank") + F.col("earlier")).drop("file", "earlier"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places[:, 0] << 48 | places[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            row = places[np.searchsorted(keys, length << 48 | rank, "right") - 1]
            number = rank - row[:, 1]
            batch = batch.drop_columns(["rank"])
            yield (batch.append_column("sequence_id", pa.array(row[:, 3] + number // row[:, 2]))
                   .append_column("offset", pa.array(row[:, 4] + number % row[:, 2] * length)))

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    schema = ", ".join(f"{c} {dict(ranked.dtypes)[c]}" for c in columns)
    return ranked.select(*columns, "rank").mapInArrow(
        place, schema + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in sequences of 1024 byte-level token ids."""
    return pack_documents(documents(spark, folder), os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
