"""Quality rules for documents: a decision list learned from labelled statistics.

Sequential covering: grow a conjunction of thresholds that picks out low-quality
documents, prune it on labelled rows held back for that, set aside what it covers, and
start again. The rules become one ordered ``CASE WHEN`` over the statistics.

All counting is done by Spark over all labelled rows. Only the counts per statistic and
threshold come to the driver, a few hundred numbers whatever the size of the tables.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incidentgrid.llm.tables import documents, numbered_rows, saved, without
from incidentgrid.sources.landed import read_table

MAX_RULES, MAX_CONDITIONS, CUTS = 10, 3, 24
MIN_PRECISION = 0.9  # of a rule, on the rows held back
REPEAT_WORDS = 8
_SPACE = r"[\x20\x09-\x0D]"

# Rates that rules may test, as SQL over the columns of ``text_statistics``.
RATES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines",
    "stutter_share": "n_same_words / greatest(n_words, 1)",
}


def _count(pattern: str) -> Column:
    return F.octet_length("text") - F.octet_length(F.regexp_replace("text", pattern, ""))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (text and ids) its ids and the counts that rules are made of.

    Words are runs of characters other than ASCII white space; NULL has none.
    ``n_repeat_words`` counts the words in stretches of eight words that stand in the text
    twice or more, ``n_dup_lines`` the lines with a word that equal an earlier line,
    ``n_same_words`` the words equal to the word before them.
    """
    ids = [c for c in docs.columns if c != "text"]
    text = docs.select(*ids, F.coalesce("text", F.lit("")).alias("text"))
    split = text.select(*ids, "text", F.array_remove(F.split("text", _SPACE + "+"), "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.select(
        *ids, F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count(r"[#*$%&|<>]").cast("long").alias("n_symbols"),
        _count("[!?]").cast("long").alias("n_marks"),
        _count(r"[A-Z]").cast("long").alias("n_upper"),
        lines.alias("lines"), F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    # Hashes of all stretches of eight words, then their places in order of the hash.
    last = F.size("hashes") - REPEAT_WORDS
    stretches = F.when(last > 0, F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
        *[F.get("hashes", i + k) for k in range(REPEAT_WORDS)])))
    same = F.filter("hashes", lambda h, i: h == F.get("hashes", i - 1))
    counted = counted.withColumn("stretches", stretches).withColumn(
        "n_same_words", F.size(same).cast("long")).withColumn(
        "n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
    repeats = F.size(F.array_distinct("stretches")) < F.size("stretches")
    counted = counted.withColumn("ordered", F.when(repeats, F.sort_array(F.transform(
        "stretches", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    # A place counts if its neighbour in that order has the same hash.
    again = F.transform("ordered", lambda s, i: F.when(
        (s["hash"] == F.get("ordered", i - 1)["hash"]) | (s["hash"] == F.get("ordered", i + 1)["hash"]), s["at"]))
    places = F.sort_array(F.filter(again, lambda at: at.isNotNull()))
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    covered = F.aggregate(places, nothing, lambda a, at: F.struct(
        (at + REPEAT_WORDS).alias("end"),
        (a["n"] + F.least(F.lit(REPEAT_WORDS), at + REPEAT_WORDS - a["end"])).alias("n")))
    return counted.select(*ids, "n_words", "word_chars", "n_symbols", "n_dup_lines",
                          F.coalesce(covered["n"], F.lit(0)).cast("long").alias("n_repeat_words"),
                          "n_marks", "n_upper", "n_same_words")


@dataclass(frozen=True)
class Condition:
    """``rate > threshold`` or ``rate <= threshold``."""

    rate: str
    above: bool
    threshold: float

    def sql(self) -> str:
        return f"{RATES[self.rate]} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def _sql(rule: Rule) -> str:
    return " AND ".join(condition.sql() for condition in rule)


def _gain(rejected: int, kept: int, all_rejected: int, all_kept: int) -> float:
    """What a condition adds to a rule: rows still covered times the bits of purity won."""
    if not rejected:
        return 0.0
    return rejected * (math.log2(rejected / (rejected + kept))
                       - math.log2(all_rejected / (all_rejected + all_kept)))


def _grow(rows: DataFrame, cuts: dict[str, list[float]]) -> Rule:
    """Add the best threshold until only low quality is covered or nothing helps."""
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS:
        covered = rows.where(_sql(rule)) if rule else rows
        above = [F.count_if(F.expr(f"{RATES[rate]} > {cut!r}D")).alias(f"{rate}_{i}")
                 for rate, values in cuts.items() for i, cut in enumerate(values)]
        counts = {r.low: r for r in covered.groupBy("low").agg(F.count("*").alias("n"), *above).collect()}
        if True not in counts or False not in counts:
            return rule
        bad, good = counts[True], counts[False]
        options = []
        for rate, values in cuts.items():
            for i, cut in enumerate(values):
                b, g = bad[f"{rate}_{i}"], good[f"{rate}_{i}"]
                options.append((_gain(b, g, bad.n, good.n), Condition(rate, True, cut)))
                options.append((_gain(bad.n - b, good.n - g, bad.n, good.n), Condition(rate, False, cut)))
        gain, best = max(options, key=lambda option: option[0])
        if gain <= 0:
            return rule
        rule += (best,)
    return rule


def _prune(rows: DataFrame, rule: Rule) -> Rule:
    """The beginning of ``rule`` that is worth most on rows it was not grown on; may be empty."""
    parts = [rule[:n] for n in range(1, len(rule) + 1)]
    counts = rows.agg(*[F.count_if(F.expr(f"{'' if low else 'NOT '}low AND {_sql(part)}")).alias(f"{low}_{i}")
                        for i, part in enumerate(parts) for low in (True, False)]).first()
    best, worth = (), 0.0
    for i, part in enumerate(parts):
        bad, good = counts[f"True_{i}"], counts[f"False_{i}"]
        if bad and bad >= MIN_PRECISION * (bad + good) and (bad - good) > worth:
            best, worth = part, bad - good
    return best


def learn_rules(statistics: DataFrame, labels: DataFrame) -> list[Rule]:
    """An ordered list of rules that reject, from ``statistics`` and ``labels`` (doc_id,
    quality 0 or 1). Rows without a label are not used; without labels there are no rules."""
    label = labels.where("quality in (0, 1)").select("doc_id", (F.col("quality") == 0).alias("low"))
    rows = saved(statistics.join(label, "doc_id")
                 .withColumn("held_back", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0), "labelled-statistics")
    points = [i / (CUTS + 1) for i in range(1, CUTS + 1)]
    found = rows.agg(*[F.percentile_approx(F.when(F.col("low") == low, F.expr(sql).cast("double")), points)
                       .alias(f"{rate}_{low}") for rate, sql in RATES.items() for low in (True, False)]).first()
    values = {rate: sorted({*(found[f"{rate}_True"] or []), *(found[f"{rate}_False"] or [])}) for rate in RATES}
    # Halfway between values that occur, so a rule keeps clear of both sides.
    cuts = {rate: [(a + b) / 2 for a, b in zip(own, own[1:])] for rate, own in values.items()}
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        rule = _grow(rows.where("not held_back"), cuts)
        rule = _prune(rows.where("held_back"), rule) if rule else rule
        if not rule:
            break
        rules.append(rule)
        rows = rows.where(f"NOT ({_sql(rule)})")
    return rules


def rules_sql(rules: list[Rule]) -> str:
    """The rules as one ordered SQL condition: true keeps a document."""
    cases = " ".join(f"WHEN {_sql(rule)} THEN false" for rule in rules)
    return f"CASE {cases} ELSE true END" if rules else "true"


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its statistics, ``base_failed`` and ``kept``.

    Fixed limits come first: fewer than 20 words, or over 30 % of words in repeated
    stretches. The learned rules judge the rest. NULL and empty texts fail the first limit.
    Rows without doc_id are judged but never learned from; rows that repeat one are judged
    each by its own text. An empty table gives an empty result.
    """
    statistics = saved(text_statistics(docs.select("doc_id", "text")), "text-statistics")
    failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    keep = F.expr(rules_sql(learn_rules(statistics.where(~failed), labels)))
    return statistics.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & keep)


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that the rules learned from all of ``labels`` reject.

    Each row is judged by its own text. No fixed limit applies, so clean short texts stay.
    """
    rows = numbered_rows(docs)
    statistics = saved(text_statistics(rows.select("row_id", "row.doc_id", "row.text")), "text-statistics")
    keep = F.expr(rules_sql(learn_rules(statistics, labels)))
    return without(rows, statistics.where(~keep).select(F.col("row_id").alias("doc_id")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the quality rules on every document."""
    return judge_quality(documents(spark, folder), read_table(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
