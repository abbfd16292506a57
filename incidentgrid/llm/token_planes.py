"""Token ids stored as compressed bit or byte planes with a chunk index.

Ids are cut into blocks of a fixed size, and each block is transposed: plane k holds
byte k (or bit k) of every id. The high planes of small ids are nearly constant, so
each plane is compressed by itself with zstandard.

The table is a Parquet dataset, so it lives wherever Spark can write and survives
failed tasks. One row is a chunk of whole documents: ``file, chunk`` (their order
is the order of the ids), ``n_ids``, ``doc_ids`` and ``n_tokens`` of its documents,
``bits`` per plane (1 or 8), ``plane_sizes`` and ``planes``. All columns but the last
are the index; Parquet reads them without the payload.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentgrid.llm.hashing import text_slices
from incidentgrid.llm.tables import checked_broadcast, documents
from incidentgrid.llm.tokenizing import encoder
from incidentgrid.session import new_run_folder

BLOCK_IDS = 65_536
CHUNK_IDS = 1_000_000
MAX_BROADCAST_CHUNKS = 500_000
_CHUNK = ("file int, chunk int, n_ids long, doc_ids array<long>, n_tokens array<long>, bits int, "
          "plane_sizes array<int>, planes binary")


def compress_planes(ids: np.ndarray, bits: int = 8) -> tuple[list[int], bytes]:
    """Compressed planes of unsigned 32-bit ids, block after block, low plane first."""
    pack = zstandard.ZstdCompressor(level=1).compress
    planes = []
    for start in range(0, len(ids), BLOCK_IDS):
        block = np.ascontiguousarray(ids[start:start + BLOCK_IDS], "<u4").view(np.uint8).reshape(-1, 4)
        if bits == 1:
            block = np.packbits(np.unpackbits(block, axis=1, bitorder="little").T, axis=1)
        else:
            block = block.T
        planes += [pack(plane.tobytes()) for plane in block]
    return [len(p) for p in planes], b"".join(planes)


def expand_planes(n_ids: int, bits: int, sizes: list[int], planes: bytes) -> np.ndarray:
    """The ids that ``compress_planes`` was given."""
    unpack, per_block, at, blocks = zstandard.ZstdDecompressor().decompress, 32 // bits, 0, []
    for i in range(0, len(sizes), per_block):
        n = min(BLOCK_IDS, n_ids - i // per_block * BLOCK_IDS)
        rows = []
        for size in sizes[i:i + per_block]:
            rows.append(np.frombuffer(unpack(planes[at:at + size]), np.uint8))
            at += size
        block = np.stack(rows)
        if bits == 1:
            block = np.packbits(np.unpackbits(block, axis=1, count=n).T, axis=1, bitorder="little")
        else:
            block = block.T
        blocks.append(np.ascontiguousarray(block).view("<u4").ravel())
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def _chunks(tokenizer_file: str, end_id: int, bits: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, number = TaskContext.get().partitionId(), 0
        doc_ids, encoded, held = [], [], 0

        def chunk() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(encoded), "<u4")
            sizes, planes = compress_planes(ids, bits)
            row = [file, number, len(ids), doc_ids, [len(e) // 4 for e in encoded], bits, sizes, planes]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                     pa.int32(), pa.list_(pa.int32()), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array([value], kind) for value, kind in zip(row, types)],
                names=[c.split()[0] for c in _CHUNK.split(", ")])

        for part in text_slices(batches):
            for doc_id, ids in zip(part.column("doc_id").to_pylist(),
                                   encoder(tokenizer_file).encode(part.column("text").to_pylist())):
                doc_ids.append(doc_id)
                encoded.append(ids + end)
                held += len(ids) // 4 + 1
                if held >= CHUNK_IDS:
                    yield chunk()
                    doc_ids, encoded, held, number = [], [], 0, number + 1
        if encoded:
            yield chunk()

    return run


def write_token_planes(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                       bits: int = 8) -> None:
    """Encode ``docs`` (doc_id, text), end each document with ``end_id``, and write the
    planes to the new folder ``path`` in ascending doc_id order.

    NULL and empty texts are the end id alone. Rows without doc_id come first; rows that
    repeat one stay side by side. An empty table writes an empty dataset.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_chunks(tokenizer_file, end_id, bits), _CHUNK).write.parquet(path))


def _documents_of_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = expand_planes(row["n_ids"], row["bits"], row["plane_sizes"], row["planes"]).tobytes()
            ends = np.cumsum(row["n_tokens"])
            starts = ends - row["n_tokens"]
            n = len(ends)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["file"]] * n, pa.int32()), pa.array([row["chunk"]] * n, pa.int32()),
                 pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                 pa.array([ids[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary())],
                names=["file", "chunk", "doc_id", "start", "ids"])


def read_token_planes(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids``: the little-endian unsigned 32-bit ids of each document,
    and how many ids all documents before it have."""
    chunks = spark.read.schema(_CHUNK).parquet(path)
    # Offsets from the index: a running sum over files, then over the chunks of a file.
    files = chunks.groupBy("file").agg(F.sum("n_ids").alias("n"))
    files = files.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before"))
    order = Window.partitionBy("file").orderBy("chunk")
    offsets = (chunks.select("file", "chunk", "n_ids").join(files, "file")
               .select("file", "chunk", (F.col("before") + F.sum("n_ids").over(order)
                                         - F.col("n_ids")).alias("before")))
    return (chunks.mapInArrow(_documents_of_chunks,
                              "file int, chunk int, doc_id long, start long, ids binary")
            .join(checked_broadcast(offsets, MAX_BROADCAST_CHUNKS), ["file", "chunk"])
            .select("doc_id", (F.col("before") + F.col("start")).alias("start"), "ids"))


def stored_document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token planes and describe what is read back."""
    path = new_run_folder(spark, "token-planes")
    write_token_planes(documents(spark, folder), path,
                       os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return read_token_planes(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
