"""Removal of repeated passages: Rabin-Karp hashes of every fixed-length word window.

Every window of the corpus is hashed, and windows with equal words are brought
together and counted in Spark. A window that also starts earlier is removed, and
overlapping removed windows merge into maximal intervals.

Two things keep the shuffle small and even:

* Consecutive windows share most of their words, so they mostly share the smallest
  hash of five words in them (their anchor). A run of windows with one anchor
  travels as one row. Equal windows have equal anchors, so they still meet.
* Each task first settles the repeats among the texts it holds and sends only the
  earliest of equal windows, so a passage in a third of all documents reaches its
  partition once per slice of text, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentgrid.llm.hashing import hash_words, mix, text_slices, window_hashes
from incidentgrid.llm.tables import documents

ANCHOR_WORDS = 5
_HASH_BYTES = 5  # with the 64 bits of the anchor, 104 bits tell windows apart
_WINDOWS_AT_ONCE = 1_000_000
_RUN = "anchor long, doc_id long, start int, n int, hashes binary"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - width + reach], values[width - reach:])


def _runs_of_windows(window: int):
    """Texts to rows of ``_RUN``; rows without hashes are removed already."""
    gram = min(ANCHOR_WORDS, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            part = part.take(pc.sort_indices(part.column("doc_id")))
            words = hash_words(part.column("text"))
            hashes, per_text = window_hashes(words, window, short_texts=False)
            if not len(hashes):
                continue
            row = np.repeat(np.arange(part.num_rows), per_text)
            start = np.arange(len(row)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
            grams, grams_per_text = window_hashes(words, gram, short_texts=False)
            first_gram = np.cumsum(grams_per_text) - grams_per_text
            anchor = _sliding_minimum(grams, window - gram + 1)[first_gram[row] + start]

            order = np.argsort(hashes, kind="stable")
            again = np.zeros(len(hashes), bool)
            again[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]

            cut = np.ones(len(row), bool)
            cut[1:] = (row[1:] != row[:-1]) | (anchor[1:] != anchor[:-1]) | (again[1:] != again[:-1])
            begin = np.flatnonzero(cut)
            length = np.diff(np.append(begin, len(row)))
            ids = part.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)[row[begin]]
            for removed in (False, True):
                own = again[begin] == removed
                if not own.any():
                    continue
                n = length[own]
                if removed:
                    payload = pa.nulls(len(n), pa.binary())
                    key = mix(begin[own].astype(np.uint64))  # anywhere: nothing is compared
                else:
                    raw = hashes[~again].view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES].tobytes()
                    ends = np.concatenate(([0], np.cumsum(n))).astype(np.int32) * _HASH_BYTES
                    payload = pa.Array.from_buffers(pa.binary(), len(n), [
                        None, pa.py_buffer(ends), pa.py_buffer(raw)])
                    key = anchor[begin[own]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(ids[own]),
                     pa.array(start[begin[own]].astype(np.int32)), pa.array(n.astype(np.int32)),
                     payload], names=["anchor", "doc_id", "start", "n", "hashes"])

    return run


def _intervals(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(doc.astype(np.int64)), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))],
        names=["doc_id", "start", "end"])


def _later_windows(runs: pa.Table, window: int) -> pa.RecordBatch:
    """Intervals of the windows in ``runs`` that have an equal, earlier one."""
    n = runs.column("n").to_numpy()
    raw = np.frombuffer(b"".join(runs.column("hashes").to_pylist()), np.uint8)
    low = np.zeros((len(raw) // _HASH_BYTES, 8), np.uint8)
    low[:, :_HASH_BYTES] = raw.reshape(-1, _HASH_BYTES)
    anchor = runs.column("anchor").to_numpy().view(np.uint64)
    key = mix(np.repeat(anchor, n) ^ mix(low.view(np.uint64).ravel()))
    order = np.argsort(key)
    equal = key[order[1:]] == key[order[:-1]]
    met = order[np.concatenate((equal, [False])) | np.concatenate(([False], equal))]
    row = np.repeat(np.arange(len(n)), n)[met]
    doc = runs.column("doc_id").to_numpy()[row]
    start = runs.column("start").to_numpy()[row] + met - (np.cumsum(n) - n)[row]
    key = key[met]
    order = np.lexsort((start, doc, key))
    later = order[1:][key[order[1:]] == key[order[:-1]]]
    doc, start = doc[later], start[later]
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    fresh = np.ones(len(doc), bool)
    fresh[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + window)
    begin = np.flatnonzero(fresh)
    last = np.append(begin[1:], len(doc)) - 1 if len(begin) else begin
    return _intervals(doc[begin], start[begin], start[last] + window)


def _compare(window: int):
    """Runs sorted by anchor to removal intervals; holds some anchors at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, windows = [], 0
        for batch in batches:
            removed = batch.filter(pc.is_null(batch.column("hashes")))
            if removed.num_rows:
                start, n = removed.column("start").to_numpy(), removed.column("n").to_numpy()
                yield _intervals(removed.column("doc_id").to_numpy(), start, start + n - 1 + window)
            batch = batch.filter(pc.is_valid(batch.column("hashes")))
            if not batch.num_rows:
                continue
            if windows >= _WINDOWS_AT_ONCE:
                table = pa.Table.from_batches([*held, batch])
                anchors = table.column("anchor").to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
                if whole:
                    yield _later_windows(table.slice(0, whole), window)
                held, windows = table.slice(whole).to_batches(), 0
            else:
                held.append(batch)
            windows = sum(pc.sum(b.column("n")).as_py() for b in held)
        if held:
            yield _later_windows(pa.Table.from_batches(held), window)

    return run


def _cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        total, removed, kept = [], [], []
        for text, cuts in zip(part.column("text").to_pylist(), part.column("cuts").to_pylist()):
            words = text.encode().split() if text else []  # bytes split at ASCII white space only
            total.append(len(words))
            if cuts:
                left, at = [], 0
                for cut in sorted(cuts, key=lambda c: c["start"]):
                    left += words[at:cut["start"]]
                    at = max(at, cut["end"])
                words = left + words[at:]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``doc_id, n_words, n_removed, kept_text``.

    Words are runs of characters other than ASCII white space. A word is removed if a
    window of ``window`` consecutive words covers it whose words also start earlier: in
    a document of smaller doc_id, or earlier in the same one. ``kept_text`` has the other
    words, joined by single spaces. NULL and blank texts have no words, and texts shorter
    than the window keep all of theirs. Rows without doc_id are returned whole and compared
    with nothing; rows that repeat a doc_id are cut alike. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    runs = docs.where("doc_id is not null and text is not null").mapInArrow(
        _runs_of_windows(window), _RUN)
    cuts = (runs.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(_compare(window), "doc_id long, start int, end int")
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("cuts")))
    return docs.join(cuts, "doc_id", "left").select("doc_id", "text", "cuts").mapInArrow(
        _cut_words, "doc_id long, n_words long, n_removed long, kept_text string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What 20-word windows remove from every document, with a digest of the rest."""
    return remove_repeated_passages(documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
