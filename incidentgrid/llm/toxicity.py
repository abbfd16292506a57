"""Toxicity scores that see through obfuscated spelling.

Writers hide words by look-alike characters (``1d10t``), spaced letters (``i d i o t``)
and repeated ones (``idiooot``). A noisy-channel decoder restores them: each character
may stand for a few letters, or for nothing after an equal one, and the Viterbi algorithm
finds the spelling that a character trigram model of the whole corpus and the channel
together find likeliest.

A logistic model gives the score. Its terms are restored words, and word beginnings that
make up at least a hundredth of a text's distinct words, which find inflected and compound
forms in other languages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentgrid.llm.hashing import text_slices
from incidentgrid.llm.tables import checked_broadcast, documents, saved
from incidentgrid.sources.landed import read_table

SAMPLE_ROWS = 20_000  # labelled documents that the classifier is fitted on
MIN_TOXIC_DOCUMENTS = 4  # that hold a term
FITTED_TERMS = 300  # the most telling ones
MAX_BROADCAST_LABELS = 2_000_000
STEM_LETTERS = 5
_REMEMBERED = 1_000_000
LONGEST_WORD = 100  # letters, once long repeats are shortened; longer runs are not words

# Letters that a character may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b",
               "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou"}
_SIGNS = re.escape("".join(c for c in LOOK_ALIKES if not c.isdigit()))
_HIDDEN = re.compile(rf"(?=.*[a-z])(?=.*[0-9{_SIGNS}])[a-z0-9{_SIGNS}]{{3,{LONGEST_WORD}}}"
                     rf"|(?=.*([a-z])\1\1)[a-z]{{3,{LONGEST_WORD}}}")
_SPACED = re.compile(rf"(?<!\S)(?:[^\s]([ ._-])(?:[^\s]\1){{2,{LONGEST_WORD - 2}}}[^\s])(?![^\s.,;:?!])")
_LONG_REPEAT = re.compile(r"(.)\1{3,}")
_AFTER = ".,;:?!\"'()[]{}<>|*#%&$-_=/\\"
_BEFORE = _AFTER.replace("$", "")  # "$" may stand for a first letter
_REPEAT_COST, _SWAP_COST = 1.0, 1.5  # negative log chances in the channel

# Symbols of the character model: 0 between words, 1-26 letters, 27 anything else.
_SYMBOL = np.array([b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else 0 if b <= 32 else 27
                    for b in range(256)], dtype=np.int64)
_N = 28


def _trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_N ** 3, np.int64)
    for part in text_slices(batches):
        text = "\n\n".join(t for t in part.column("text").to_pylist() if t)
        s = _SYMBOL[np.frombuffer(f"\n\n{text}\n\n".encode(), np.uint8)]
        total += np.bincount(s[:-2] * _N * _N + s[1:-1] * _N + s[2:], minlength=_N ** 3)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["gram", "n"])


def character_model(docs: DataFrame) -> np.ndarray:
    """Negative log chance of each character after the two before it, from all of ``docs``."""
    counts = np.zeros(_N ** 3)
    grams = docs.select("text").mapInArrow(_trigrams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    for row in grams.collect():  # at most 28 ** 3 rows
        counts[row.gram] = row.n
    counts = counts.reshape(_N, _N, _N)
    pairs = counts.sum(0) + 0.5
    backed = pairs / pairs.sum(1, keepdims=True)
    return -np.log((counts + 5 * backed) / (counts.sum(2, keepdims=True) + 5))


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest spelling behind ``word`` (lower case)."""
    paths = {(0, 0, ""): (0.0, "")}  # by the last two symbols and the last character read
    for c in word:
        step: dict = {}
        letters = [(c, 0.0)] if c.isalpha() and c.isascii() else [(x, _SWAP_COST) for x in LOOK_ALIKES.get(c, "")]
        for (a, b, last), (cost, text) in paths.items():
            options = [((b, ord(x) - 96, c), cost + swap + model[a, b, ord(x) - 96], text + x) for x, swap in letters]
            if c == last:
                options.append(((a, b, c), cost + _REPEAT_COST, text))
            for state, total, spelling in options:
                if state not in step or total < step[state][0]:
                    step[state] = (total, spelling)
        if not step:
            return word
        paths = step
    return min((cost + model[a, b, 0], text) for (a, b, _), (cost, text) in paths.items())[1]


class Reader:
    """Turns texts into sets of plain words, restoring the hidden ones."""

    def __init__(self, model: np.ndarray):
        self.model = model
        self.restored = lru_cache(100_000)(lambda word: restore(word, model))

    def plain(self, word: str) -> str:
        """``word`` without punctuation around it, restored if it looks hidden."""
        bare = _LONG_REPEAT.sub(r"\1\1\1", word.rstrip(_AFTER).lstrip(_BEFORE))
        return self.restored(bare) if _HIDDEN.fullmatch(bare) else bare

    def words(self, text: str | None) -> set[str]:
        """Distinct words of ``text`` as written, and the restored spaced ones."""
        if not text:
            return set()
        text = text.lower()
        spaced = {self.restored(m[0].replace(m[1], "")) for m in _SPACED.finditer(text)}
        return spaced.union(text.split())


def _stems(words: set[str]) -> list[str]:
    """Beginnings (marked by a hyphen) shared by a hundredth of ``words`` or more."""
    counts = Counter(word[:STEM_LETTERS] for word in words)
    return [f"{stem}-" for stem, n in counts.items() if 100 * n >= len(words)]


def _count_terms(model: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(model)
        for part in text_slices(batches):
            counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for label, text in zip(part.column("label").to_pylist(), part.column("text").to_pylist()):
                words = {reader.plain(w) for w in reader.words(text)}
                counts[label].update([w for w in words if 0 < len(w) <= LONGEST_WORD] + _stems(words))
            for label, own in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own.keys(), pa.string()), pa.array([label] * len(own), pa.int32()),
                     pa.array(own.values(), pa.int64())], names=["term", "label", "n"])

    return run


def telling_terms(labelled: DataFrame, model: np.ndarray) -> list[str]:
    """The terms that tell toxic texts best from others, over all rows of ``labelled``
    (label, text)."""
    rows = labelled.groupBy("label").count().collect()
    toxic, total = sum(r["count"] for r in rows if r.label), sum(r["count"] for r in rows)
    if not 0 < toxic < total:
        return []
    counted = (labelled.mapInArrow(_count_terms(model), "term string, label int, n long").groupBy("term")
               .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("toxic"))
               .where(F.col("toxic") >= MIN_TOXIC_DOCUMENTS))
    rate = F.col("n") / total
    telling = F.pow(F.col("toxic") - toxic * rate, 2) / (toxic * rate * (1 - rate) + 1)
    return [r.term for r in counted.orderBy(telling.desc(), "term").limit(FITTED_TERMS).collect()]


class TermFinder:
    """Numbers of the terms that a text contains; remembers which words have none."""

    def __init__(self, terms: list[str], model: np.ndarray):
        self.reader, self.terms = Reader(model), {term: i for i, term in enumerate(terms)}
        self.seen: set[str] = set()
        self.found: dict[str, tuple[int | None, int | None]] = {}  # word and stem of a written word

    def find(self, texts: list[str | None]) -> list[list[int]]:
        words = [self.reader.words(text) for text in texts]
        if len(self.seen) > _REMEMBERED:
            self.seen, self.found = set(), {}
        new = set().union(*words) - self.seen
        for word in new:
            plain = self.reader.plain(word)
            terms = self.terms.get(plain), self.terms.get(f"{plain[:STEM_LETTERS]}-")
            if terms != (None, None):
                self.found[word] = terms
        self.seen |= new
        return [self._terms_of(own) for own in words]

    def _terms_of(self, own: set[str]) -> list[int]:
        hits = [self.found[word] for word in own if word in self.found]
        stems = Counter(stem for _, stem in hits)
        return sorted({word for word, _ in hits if word is not None}
                      | {stem for stem, n in stems.items() if stem is not None and 100 * n >= len(own)})


def _with_terms(terms: list[str], model: np.ndarray, columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = TermFinder(terms, model)
        for part in text_slices(batches):
            found = finder.find(part.column("text").to_pylist())
            yield part.select(columns).append_column("terms", pa.array(found, pa.list_(pa.int32())))

    return run


def fit_terms(rows: list[tuple[int, list[int]]], n_terms: int) -> tuple[list[float], float]:
    """Weights of the terms and the intercept of a logistic model."""
    toxic = np.array([label for label, _ in rows], float)
    if not 0 < toxic.sum() < len(toxic):
        return [0.0] * n_terms, float(np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5)))
    x = np.zeros((len(rows), n_terms + 1), np.float32)
    for row, (_, terms) in zip(x, rows):
        row[terms] = 1
    x[:, -1] = 1
    weights, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], 1.0)
    ridge[-1] = 1e-6
    for _ in range(25):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        weights += np.linalg.solve(curve, x.T @ (toxic - p) - ridge * weights)
    return weights[:-1].tolist(), float(weights[-1])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``doc_id, score``, from 0 to 1.

    ``labels`` (doc_id, toxic 0 or 1) are what the model learns from: all of them choose the
    terms, and up to ``SAMPLE_ROWS`` of them the terms' weights. The score comes from the text alone.
    NULL and empty texts get the score of a text without telling words; without labels every
    text gets 0.5. Rows without doc_id or with a repeated one are scored like any other. An
    empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    model = character_model(docs)
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").alias("label"))
    labelled = docs.join(checked_broadcast(labels, MAX_BROADCAST_LABELS), "doc_id")
    terms = telling_terms(labelled.select("label", "text"), model)
    sample = labels.orderBy(F.xxhash64("doc_id")).limit(SAMPLE_ROWS)
    rows = (docs.join(F.broadcast(saved(sample, "sampled-labels")), "doc_id").select("label", "text")
            .mapInArrow(_with_terms(terms, model, ["label"]), "label int, terms array<int>").collect())
    weights, intercept = fit_terms([(r.label, r.terms) for r in rows], len(terms))
    kept = [(term, w) for term, w in zip(terms, weights) if abs(w) > 0.05]
    value = F.array(*[F.lit(w) for _, w in kept]) if kept else F.array(F.lit(0.0))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _with_terms([term for term, _ in kept], model, ["doc_id"]), "doc_id long, terms array<int>")
    total = F.aggregate("terms", F.lit(intercept), lambda a, t: a + F.get(value, t))
    return found.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of the training."""
    labels = read_table(spark, folder, "labels").where(~_held_out(F.col("doc_id")))
    return score_toxicity(documents(spark, folder), labels).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
