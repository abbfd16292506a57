"""Alignment of the tokens that two tokenizers make of the same texts.

Both token lists cover the same bytes, so they are compared by the byte offsets where
tokens end. Along a stretch of one-to-one tokens, the end at index i of one list equals the
end at i plus a fixed shift in the other: the stretch is jumped with probes of doubling
length. Where the ends differ, single steps find the next common end, and the shift changes.

How many documents link a pair of ids is counted over the corpus. Documents travel in
chunks with a dictionary of their distinct pairs, so what is shuffled for the counts is one
row per pair and chunk, however often a pair stands in it.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentgrid.llm.hashing import text_slices
from incidentgrid.llm.tables import documents, saved
from incidentgrid.llm.token_planes import compress_planes, expand_planes
from incidentgrid.llm.tokenizing import PieceMemory, cut, encoder

CHUNK_LINKS = 1_000_000
REMEMBERED = 200_000  # pieces of each vocabulary, as a worker holds two memories
FIRST_ENDS, SECOND_ENDS, BOTH_END = 1, 2, 3
_BOTH_END = bytes([BOTH_END])
_CHUNK = ("chunk long, doc_ids array<long>, n_links array<long>, pairs array<long>, n_documents array<long>, "
          "plane_sizes array<int>, planes binary")
_RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups string")


def alignment_steps(first: np.ndarray, second: np.ndarray) -> bytes:
    """Which tokens end after each overlap of a first and a second one, in order: the first
    (1), the second (2) or both (3). Given are their end offsets, ascending, the last equal."""
    a, b = first.astype("<i8").tobytes(), second.astype("<i8").tobytes()
    a_ends, b_ends = memoryview(a).cast("q"), memoryview(b).cast("q")
    steps, n, i, shift = bytearray(), len(a_ends), 0, 0
    while i < n:
        if a_ends[i] == b_ends[i + shift]:
            start, reach = i, 4
            i += 1
            while i < n:
                own, other = a[8 * i:8 * (i + reach)], b[8 * (i + shift):8 * (i + shift + reach)]
                if own != other:  # the lowest bit that differs lies in the first end that does
                    differing = int.from_bytes(own, "little") ^ int.from_bytes(other, "little")
                    i += (differing & -differing).bit_length() - 1 >> 6
                    break
                i += reach
                reach *= 2
            i = min(i, n)
            steps += _BOTH_END * (i - start)
            if i == n:
                break
        end, j = a_ends[i], i + shift
        other = b_ends[j]
        while end != other:
            if end < other:
                steps.append(FIRST_ENDS)
                i += 1
                end = a_ends[i]
            else:
                steps.append(SECOND_ENDS)
                j += 1
                other = b_ends[j]
        steps.append(BOTH_END)
        i, shift = i + 1, j - i
    return bytes(steps)


@lru_cache(maxsize=2)
def _byte_level_tokens(path: str) -> list[bytes]:
    """The bytes of each id of a byte-level tokenizer, whose entries show every byte as a
    printable character: itself, or the next one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(other)}
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for entry, i in vocabulary.items():
        tokens[i] = bytes(byte_of[c] for c in entry)
    return tokens


class PieceEncoder(PieceMemory):
    """A sentencepiece model with a memory. Texts start with the space that the model puts
    before them.

    No piece of the vocabulary goes on where ``cut`` cuts (``SPLIT``), so merges never do.
    """

    SPLIT = re.compile(r"[^▁]▁|.\n|[^\W_²³¹][,.]")

    def __init__(self, path: str):
        super().__init__(REMEMBERED)
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.tokens = [bytes([int(piece[3:5], 16)]) if self._model.is_byte(i)
                       else b"" if self._model.is_control(i) else piece.replace("▁", " ").encode()
                       for i, piece in enumerate(pieces)]
        if any(self.SPLIT.search(piece) for piece in pieces):
            raise ValueError(f"{path} has pieces that span words")

    def _learn(self, pieces: set[str]) -> None:
        # After a letter, a piece has the ids that it has in a text; the letter is one id.
        encoded = self._model.encode([f"a{piece}" for piece in pieces], num_threads=1)
        self._known.update((piece, array("I", ids[1:]).tobytes()) for piece, ids in zip(pieces, encoded))


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The process-wide encoder of a sentencepiece model."""
    return PieceEncoder(path)


def _chunks(byte_level_file: str, piece_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_encoder = encoder(byte_level_file, plain_specials=True, remembered=REMEMBERED)
        second_encoder = piece_encoder(piece_file)
        second_tokens = second_encoder.tokens
        first_sizes = np.array([len(t) for t in _byte_level_tokens(byte_level_file)])
        second_sizes = np.array([len(t) for t in second_tokens])
        nothing = np.empty(0, np.int64), b""

        def links(text: bytes, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, bytes]:
            """The id pair of each link (the first id in the high half), and the steps."""
            first_ends, second_ends = np.cumsum(first_sizes[first]), np.cumsum(second_sizes[second])
            # Byte-level tokens change no byte, but a piece may stand for another text.
            if (first_ends[-1] != len(text) or second_ends[-1] != len(text)
                    or b"".join(map(second_tokens.__getitem__, second.tolist())) != text):
                return nothing
            steps = alignment_steps(first_ends, second_ends)
            ended = np.frombuffer(steps, np.uint8)
            a, b = ended & 1, ended >> 1
            return (first.astype(np.int64)[np.cumsum(a, dtype=np.int64) - a] << 32
                    | second[np.cumsum(b, dtype=np.int64) - b], steps)

        number, doc_ids, found, held = TaskContext.get().partitionId() << 32, [], [], 0
        for part in text_slices(batches):
            texts = [" " + text if text else "" for text in part.column("text").to_pylist()]
            pieces = [cut(text) for text in texts]
            for doc_id, text, first, second in zip(
                    part.column("doc_id").to_pylist(), texts, first_encoder.encode_cut(pieces),
                    second_encoder.encode_cut(pieces)):
                doc_ids.append(doc_id)
                found.append(links(text.encode(), np.frombuffer(first, "<u4"), np.frombuffer(second, "<u4"))
                             if text else nothing)
                held += len(found[-1][1])
                if held >= CHUNK_LINKS:
                    yield _chunk(number, doc_ids, found)
                    number, doc_ids, found, held = number + 1, [], [], 0
        if doc_ids:
            yield _chunk(number, doc_ids, found)

    return run


def _chunk(number: int, doc_ids: list[int], found: list[tuple[np.ndarray, bytes]]) -> pa.RecordBatch:
    n_links = np.array([len(steps) for _, steps in found])
    coded = pa.array(np.concatenate([pairs for pairs, _ in found])).dictionary_encode()
    codes, pairs = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_numpy()
    frequent_first = np.argsort(-np.bincount(codes, minlength=len(pairs)), kind="stable")
    rank = np.empty_like(frequent_first)
    rank[frequent_first] = np.arange(len(pairs))
    codes, pairs = rank[codes], pairs[frequent_first]  # small codes compress well
    once = pc.unique(pa.array(np.repeat(np.arange(len(found)), n_links) * max(1, len(pairs)) + codes)).to_numpy()
    n_documents = np.bincount(once % max(1, len(pairs)), minlength=len(pairs))
    steps = np.frombuffer(b"".join(steps for _, steps in found), np.uint8)
    sizes, planes = compress_planes(codes << 2 | steps)
    row = [number, doc_ids, n_links, pairs, n_documents, sizes, planes]
    types = [pa.int64()] + [pa.list_(pa.int64())] * 4 + [pa.list_(pa.int32()), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, types)],
                                      names=[c.split()[0] for c in _CHUNK.split(", ")])


def _group_texts(links: np.ndarray, pairs: np.ndarray, ends: np.ndarray) -> list[str]:
    """``a1,a2|b1`` for each group of links; ``ends`` are the indexes of their last ones."""
    first, second = (pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist()
    alone = [f"{a}|{b}" for a, b in zip(first, second)]
    starts = np.concatenate(([0], ends[:-1] + 1))
    texts = list(map(alone.__getitem__, (links[starts] >> 2).tolist()))
    known = {}
    longer = np.flatnonzero(ends > starts)
    for group, start, end in zip(longer.tolist(), starts[longer].tolist(), ends[longer].tolist()):
        own = links[start:end + 1]
        key = own.tobytes()
        if key not in known:
            own = own.tolist()
            known[key] = "|".join(
                ",".join(str(ids[link >> 2]) for link in own if link & ending)
                for ids, ending in ((first, FIRST_ENDS), (second, SECOND_ENDS)))
        texts[group] = known[key]
    return texts


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            n_links, pairs = (np.array(row[name].values, np.int64) for name in ("n_links", "pairs"))
            counts, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
            if len(pairs):
                found = row["found"].values
                place = found.field("position").to_numpy()
                counts[place] = found.field("n").to_numpy()
                best[place] = found.field("is_best").to_numpy(zero_copy_only=False)
            links = expand_planes(int(n_links.sum()), 8, row["plane_sizes"].as_py(), row["planes"].as_py())
            codes, bounds = links >> 2, np.concatenate(([0], np.cumsum(n_links)))

            def per_document(values: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[bounds])

            ends = np.flatnonzero(links & 3 == BOTH_END)
            n_groups = per_document(links & 3 == BOTH_END)
            texts = _group_texts(links, pairs, ends) if len(ends) else []
            last = np.cumsum(n_groups).tolist()
            columns = [row["doc_ids"].values, per_document(links & 1), per_document(links >> 1 & 1), n_groups, n_links,
                       per_document(best[codes]), per_document(counts[codes]),
                       pa.array([";".join(texts[a:b]) for a, b in zip([0, *last], last)], pa.string())]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                             names=[c.split()[0] for c in _RESULT.split(", ")])


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (a) with those of a sentencepiece model (b).

    Per row of ``docs`` (doc_id, text): ``doc_id``, the numbers of tokens ``n_a, n_b``;
    ``n_groups`` between the offsets where tokens of both end; ``n_links``, the pairs of
    tokens that overlap; ``n_best``, the links whose pair of ids is in as many documents as
    any pair of their first id; ``count_sum``, the documents of its pair summed over the
    links; and ``groups``, as in ``a1,a2|b1;a3|b2,b3``.

    Texts are read with a space before them, and strings of special tokens as plain text.
    NULL and empty texts, and texts that the tokens of either do not give back, have no
    tokens. Rows without doc_id or with a repeated one are documents of their own. An
    empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chunks = saved(docs.mapInArrow(_chunks(byte_level_file, piece_file), _CHUNK), "aligned-tokens")
    counts = (chunks.select(F.inline(F.arrays_zip("pairs", "n_documents")).alias("pair", "n"))
              .groupBy("pair").agg(F.sum("n").alias("n")))
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.select("pair", "n", (F.col("n") == most).alias("is_best"))
    found = (chunks.select("chunk", F.posexplode("pairs").alias("position", "pair")).join(counts, "pair")
             .groupBy("chunk").agg(F.collect_list(F.struct("position", "n", "is_best")).alias("found")))
    return (chunks.join(found, "chunk", "left")
            .select("doc_ids", "n_links", "pairs", "plane_sizes", "planes", "found")
            .mapInArrow(_documents, _RESULT))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token alignment of all documents between a byte-level and a sentencepiece vocabulary."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    groups = F.when(F.col("n_links") > 0, F.sha2("groups", 256)).otherwise("")
    return align_tokenizers(documents(spark, folder), os.path.join(tokenizers, "byte_bpe_50k.json"),
                            os.path.join(tokenizers, "piece_bpe_32k.model")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", groups.alias("groups_sha256"))
