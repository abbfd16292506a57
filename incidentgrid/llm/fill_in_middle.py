"""Fill-in-the-middle training texts: a text's middle is moved to its end.

A text is cut at two random places between units (a word with the white space before
it). Its bytes are counted in fixed blocks, and a Fenwick tree holds how many units end
in the blocks and how many code points they have. A descent through the tree finds the
block of a cut; only that block is searched for the place.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentgrid.llm.hashing import NOT_SPACE, text_slices
from incidentgrid.llm.tables import documents

BLOCK_BYTES = 1_024
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
_RESULT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class BlockTree:
    """Fenwick tree over the unit and code-point counts of blocks, numbered from 0."""

    def __init__(self):
        self._sums = [(0, 0)]

    def append(self, units: int, chars: int) -> None:
        """Add the counts of the next block."""
        at = len(self._sums)
        part, stop = at - 1, at & (at - 1)
        while part > stop:
            units, chars = units + self._sums[part][0], chars + self._sums[part][1]
            part &= part - 1
        self._sums.append((units, chars))

    def find(self, unit: int) -> tuple[int, int, int]:
        """The block where unit number ``unit`` (from 1) ends, and the counts before it."""
        at = units = chars = 0
        step = 1 << (len(self._sums) - 1).bit_length()
        while step := step >> 1:
            if at + step < len(self._sums) and units + self._sums[at + step][0] < unit:
                at += step
                units, chars = units + self._sums[at][0], chars + self._sums[at][1]
        return at, units, chars


class Units:
    """The units of one text: ``ends`` and ``leads`` mark the bytes that end a unit and
    those that begin a code point."""

    def __init__(self, ends: np.ndarray, leads: np.ndarray):
        self._ends, self._leads, self._tree, self.n = ends, leads, BlockTree(), 0
        if len(ends):
            starts = np.arange(0, len(ends), BLOCK_BYTES)
            units = np.add.reduceat(ends, starts, dtype=np.int64).tolist()
            chars = np.add.reduceat(leads, starts, dtype=np.int64).tolist()
            for counts in zip(units, chars):
                self._tree.append(*counts)
            self.n = sum(units)

    def cut_after(self, unit: int) -> tuple[int, int]:
        """Bytes and code points up to the end of unit number ``unit``; 0 is the text's start."""
        if not unit:
            return 0, 0
        block, units, chars = self._tree.find(unit)
        start = block * BLOCK_BYTES
        inside = int(np.flatnonzero(self._ends[start:start + BLOCK_BYTES])[unit - units - 1]) + 1
        return start + inside, chars + int(np.count_nonzero(self._leads[start:start + inside]))


def units_of(texts: list[bytes]) -> Iterator[Units]:
    """The units of each text: white space and the word after it; at the end, white space alone."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts], dtype=np.int64)))
    word = NOT_SPACE[data]
    ends = word & ~np.append(word[1:], False)
    ends[bounds[1:][np.diff(bounds) > 0] - 1] = True
    leads = data & 0xC0 != 0x80
    return (Units(ends[a:b], leads[a:b]) for a, b in zip(bounds[:-1], bounds[1:]))


def _draws(seed: int, doc_id: int | None) -> list[int]:
    digits = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digits[i:i + 8], 16) for i in range(0, 32, 8)]


def _transform(seed: int, percent: int, suffix_first_percent: int):
    marks = prefix_mark, suffix_mark, middle_mark = [mark.encode() for mark in MARKS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = part.column("text").fill_null("").cast(pa.large_binary()).to_pylist()
            rows = []
            for doc_id, text, units in zip(part.column("doc_id").to_pylist(), texts, units_of(texts)):
                first, second, chosen, order = _draws(seed, doc_id)
                if not text or chosen % 100 >= percent or any(mark in text for mark in marks):
                    rows.append((doc_id, units.n, "plain", None, None, text))
                    continue
                start, end = sorted((first % (units.n + 1), second % (units.n + 1)))
                (start, prefix_chars), (end, chars) = units.cut_after(start), units.cut_after(end)
                prefix, middle, suffix = prefix_mark + text[:start], middle_mark + text[start:end], suffix_mark + text[end:]
                suffix_first = order % 100 < suffix_first_percent
                rows.append((doc_id, units.n, "spm" if suffix_first else "psm", prefix_chars, chars - prefix_chars,
                             (suffix + prefix if suffix_first else prefix + suffix) + middle))
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)],
                                             names=[c.split()[0] for c in _RESULT.split(", ")])

    return run


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50,
                   suffix_first_percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``n`` is the number of units. ``percent`` of the texts get form ``psm`` (prefix, suffix,
    middle) or, ``suffix_first_percent`` of them, ``spm``; each part follows its mark. The
    others are ``plain``: the text as it is, without part lengths. So are NULL and empty
    texts (an empty output) and texts that contain a mark. What is drawn depends on ``seed``
    and doc_id alone: rows that share a doc_id draw alike, as do those without one. An empty
    table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(_transform(seed, percent, suffix_first_percent), _RESULT)


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given."""
    parts = F.split(output, "|".join(map(re.escape, MARKS)), -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def transformed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their middle moved, as digests of the output and of the text restored from it."""
    return fill_in_middle(documents(spark, folder)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
