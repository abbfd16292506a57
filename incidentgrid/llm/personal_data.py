"""Personal data in text: fixed patterns, and further spans by weak supervision.

E-mail and IP addresses, card and phone numbers that pass their checks are always
spans. For what they miss (access tokens, identity numbers, phone numbers without a
country code) loose patterns propose candidates and labelers vote on each: the shape
of the span (regular expressions), words known to announce such data (a gazetteer) and
the characters around it (context). Expectation-maximisation over all candidates of the
corpus estimates how reliable each labeler is, and a logistic span classifier is fitted
to the resulting probabilities.

A labeler says yes, no or nothing, so votes and features of a candidate fit in a small
code, and the corpus in one count per kind and code. Only these counts are collected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentgrid.llm.hashing import text_slices
from incidentgrid.llm.tables import documents, saved

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("secret", "identity", "phone")
_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

_LOOSE = {
    "secret": re.compile(r"(?<![\w/+-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[\w+-]{16,}+(?![\w/+-])", re.ASCII),
    "identity": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])", re.ASCII),
    "phone": re.compile(r"(?<![\w+-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])", re.ASCII),
}
_SHAPE = {
    "secret": re.compile(r"[0-9a-f]{16,}|[0-9A-F]{16,}|(?:sk|pk|ghp|AKIA|xox)[\w-]{12,}", re.ASCII),
    "identity": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
    "phone": re.compile(r"\(?[2-9][0-9]{2}\)?[ .-][2-9][0-9]{2}[ .-][0-9]{4}"),
}
# Words that announce such data shortly before it.
_GAZETTEER = {
    "secret": re.compile(r"token|secret|passw|api.?key|credential|bearer", re.I),
    "identity": re.compile(r"ssn|social|identity|passport|tax.?id", re.I),
    "phone": re.compile(r"tel|phone|call|mobile|fax|cell", re.I),
}
_ANNOUNCED = 24  # characters before a candidate that the gazetteer reads
VOTES = 4


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def base_spans(text: str) -> list[tuple[int, str, int]]:
    """``start, kind, end`` of data with a fixed pattern, by start and then kind."""
    found, free, last = [], 0, 0
    at = text.find("@")
    while at >= 0:
        before = text[max(free, last):at]
        start = at - (len(before) - len(before.rstrip(_LOCAL_PART)))
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append((start, 0, domain.end()))
            free = domain.end()
        last = at + 1
        at = text.find("@", max(last, free))
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if 14 <= m.end() - m.start() and 14 <= len(digits := _NOT_DIGITS.sub("", m[0])) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                  if 10 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return [(start, BASE_KINDS[kind], end) for start, kind, end in sorted(found)]


def _code(text: str, kind: str, start: int, end: int) -> int:
    """The votes (0 none, 1 no, 2 yes) of the labelers, as digits of base 3."""
    span = text[start:end]
    shape = 2 if _SHAPE[kind].fullmatch(span) else 1
    announced = 2 if _GAZETTEER[kind].search(text, max(0, start - _ANNOUNCED), start) else 0
    before, after = text[max(0, start - 2):start], text[end:end + 1]
    context = 2 if re.search(r"[=:\"'(]", before) else 1 if re.match(r"[/\\.=&]\w?", after) else 0
    variety = len(set(span)) / len(span)
    spread = 2 if len(set(span)) >= min(8, len(span) // 2) else 1 if variety < 0.2 else 0
    return shape + 3 * announced + 9 * context + 27 * spread


def candidates(text: str, taken: list[tuple[int, str, int]]) -> list[tuple[int, str, int, int]]:
    """``start, kind, end, code`` of loose matches that touch no span in ``taken``."""
    if not _DIGIT.search(text):
        return []
    found, busy = [], [(start, end) for start, _, end in taken]
    for kind in ADDED_KINDS:
        for m in _LOOSE[kind].finditer(text):
            if all(m.end() <= start or end <= m.start() for start, end in busy):
                found.append((m.start(), kind, m.end(), _code(text, kind, *m.span())))
                busy.append(m.span())
    return sorted(found)


_SPAN = "array<struct<start: int, kind: string, end: int>>"
_CANDIDATE = "array<struct<start: int, kind: string, end: int, code: int>>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = [("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]
    span, candidate = pa.struct(fields), pa.struct([*fields, ("code", pa.int32())])
    names = [name for name, _ in fields] + ["code"]
    for part in text_slices(batches):
        base, more = [], []
        for text in part.column("text").to_pylist():
            found = base_spans(text or "")
            base.append([dict(zip(names, s)) for s in found])
            more.append([dict(zip(names, c)) for c in candidates(text or "", found)])
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(base, pa.list_(span)), pa.array(more, pa.list_(candidate))],
            names=["doc_id", "base", "candidates"])


def _votes(codes: np.ndarray) -> np.ndarray:
    return codes[:, None] // 3 ** np.arange(VOTES) % 3


def estimate_labels(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks personal data (Dawid-Skene EM).

    Each labeler has a chance of every vote for true and for false candidates. The start
    is a weighted majority, and priors keep chances off 0 and 1.
    """
    belief = 1 / (1 + np.exp(-((votes == 2).sum(1) - 1.0 * (votes == 1).sum(1))))
    for _ in range(rounds):
        prior = (belief @ counts + 1) / (counts.sum() + 2)
        odds = np.full(len(votes), np.log(prior / (1 - prior)))
        for labeler in votes.T:
            is_vote = labeler[:, None] == np.arange(3)
            true = (belief * counts) @ is_vote + 1
            false = ((1 - belief) * counts) @ is_vote + 1
            odds += np.log((true / true.sum()) / (false / false.sum()))[labeler]
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def fit_span_classifier(votes: np.ndarray, counts: np.ndarray, belief: np.ndarray) -> np.ndarray:
    """Probabilities of a logistic classifier over single votes, fitted to ``belief``."""
    x = np.column_stack([np.ones(len(votes))] + [votes == v for v in (1, 2)]).astype(float)
    weights, share = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(50):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (belief - p)) - 1e-3 * weights
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(x.shape[1])
        weights += np.linalg.solve(curve, slope)
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def learn_span_codes(scanned: DataFrame) -> dict[str, list[int]]:
    """For each added kind, the codes of candidates that count as personal data."""
    counted = (scanned.select(F.explode("candidates").alias("c")).groupBy("c.kind", "c.code")
               .count().collect())
    accepted = {}
    for kind in ADDED_KINDS:
        own = [(r.code, r["count"]) for r in counted if r.kind == kind]
        if own:
            codes, counts = np.array(own).T
            votes = _votes(codes)
            chance = fit_span_classifier(votes, counts, estimate_labels(votes, counts))
            accepted[kind] = sorted(int(c) for c in codes[chance >= 0.5])
    return accepted


def personal_spans(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``doc_id, base, added``, arrays of ``start, kind,
    end`` in code points, end exclusive.

    NULL and empty texts have no spans. Missing or repeated doc_ids do not matter: every row
    is read by itself. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scanned = saved(docs.mapInArrow(_scan, f"doc_id long, base {_SPAN}, candidates {_CANDIDATE}"),
                    "personal-data")
    accepted = learn_span_codes(scanned)
    chosen = lambda c: _any([(c["kind"] == kind) & c["code"].isin(codes) for kind, codes in accepted.items() if codes])
    added = F.transform(F.filter("candidates", chosen), lambda c: F.struct(c["start"], c["kind"], c["end"]))
    return scanned.select("doc_id", "base", added.cast(_SPAN).alias("added"))


def _any(conditions: list[Column]) -> Column:
    found = F.lit(False)
    for condition in conditions:
        found = found | condition
    return found


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind, like ``<email>``; an
    ``n_chars`` column is kept right. NULL texts stay NULL."""
    scanned = docs.select("doc_id", "text").mapInArrow(_scan, f"doc_id long, base {_SPAN}, candidates {_CANDIDATE}")
    accepted = learn_span_codes(scanned)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = []
            for text in part.column("text").to_pylist():
                found = base_spans(text or "")
                found += [(s, kind, e) for s, kind, e, code in candidates(text or "", found)
                          if code in accepted.get(kind, ())]
                if found:
                    parts, at = [], 0
                    for start, kind, end in sorted(found):
                        if start >= at:
                            parts += [text[at:start], f"<{kind}>"]
                        at = max(at, end)
                    text = "".join(parts) + text[at:]
                texts.append(text)
            place = part.schema.get_field_index("text")
            yield part.set_column(place, part.schema.field(place), pa.array(texts, part.schema.field(place).type))

    masked = docs.mapInArrow(mask, docs.schema)
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(dict(docs.dtypes)["n_chars"])
        masked = masked.withColumn("n_chars", F.coalesce(length, "n_chars"))
    return masked


def described_spans(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: how many spans of each base kind and of all kinds it has, and a
    list of them (``kind:start:end``)."""
    found = personal_spans(docs)
    n = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    place = lambda s: F.struct(s["start"], F.array_position(F.lit([*BASE_KINDS, *ADDED_KINDS]), s["kind"]), s["kind"], s["end"])
    spans = F.array_sort(F.transform(F.concat("base", "added"), place))  # by start, then kind as listed
    return found.select("doc_id", *[n(kind) for kind in BASE_KINDS], F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed(spans).alias("spans"), F.size(spans).cast("long").alias("n_spans"))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return described_spans(documents(spark, folder))
