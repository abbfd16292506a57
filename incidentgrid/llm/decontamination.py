"""Benchmark passages in training text, found with a positional inverted index.

A benchmark item is cut into phrases (windows of consecutive words). The index holds
where in which document the rarest words of the phrases stand, and no others. The lists
of a phrase's rarest words are shifted by their place in the phrase and intersected:
what is left are the starts of candidate phrases. These are compared word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incidentgrid.llm.tables import checked_broadcast, documents, numbered_rows, row_texts, saved, without
from incidentgrid.sources.landed import read_table

PHRASE_WORDS = 10
SLOP = 1  # words put in, left out or replaced in a phrase of full length
LISTS_PER_PHRASE = 2  # rarest words whose lists are intersected
MAX_BROADCAST_ROWS = 1_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters; case as it is. NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN_WORDS), "")


def fold_case(word: Column) -> Column:
    """``word`` with only A-Z lower-cased (``lower`` would fold other letters too)."""
    ascii_only = F.octet_length(word) == F.char_length(word)
    return F.when(ascii_only, F.lower(word)).otherwise(F.translate(word, _UPPER, _LOWER))


def phrases_of(items: DataFrame, phrase_words: int = PHRASE_WORDS) -> DataFrame:
    """``phrase (array of words), item_id`` for each phrase of each item (item_id, text).
    An item with fewer words than a phrase, but some, is one phrase."""
    split = items.select("item_id", F.transform(words_of(F.col("text")), fold_case).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - phrase_words + 1, F.lit(1)))
    return (split.where(F.size("words") > 0).select("item_id", "words", F.explode(starts).alias("at"))
            .select(F.slice("words", F.col("at"), F.lit(phrase_words)).alias("phrase"), "item_id").distinct())


def number_phrases(phrases: DataFrame) -> DataFrame:
    """The stored table ``phrase_id, phrase, length`` of distinct phrases."""
    distinct = phrases.select("phrase").distinct()
    return saved(distinct.select(F.monotonically_increasing_id().alias("phrase_id"), "phrase",
                                 F.size("phrase").alias("length")), "numbered-phrases")


def _postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term, doc_id, position, next`` (hash of the next word) wherever a word of ``terms``
    stands in ``docs``."""
    pairs = F.arrays_zip("words", F.slice("words", F.lit(2), F.size("words"))).cast("array<struct<word:string,next:string>>")
    words = (docs.where("doc_id is not null").select("doc_id", words_of(F.col("text")).alias("words"))
             .select("doc_id", F.posexplode(pairs).alias("position", "pair"))
             .select("doc_id", "position", fold_case(F.col("pair.word")).alias("term"),
                     F.xxhash64(fold_case(F.col("pair.next"))).alias("next")))
    return words.join(checked_broadcast(terms, MAX_BROADCAST_ROWS), "term")


def build_index(docs: DataFrame, phrases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The stored postings for numbered ``phrases``, and what to look up for each: ``phrase_id,
    length, term, place, after, rank`` (``after`` is the hash of the phrase's next word, if it has
    one; rank 0 is the rarest word in ``docs``)."""
    places = phrases.select("phrase_id", "length", "phrase", F.posexplode("phrase").alias("place", "term"))
    after = F.when(F.col("place") + 1 < F.col("length"), F.xxhash64(F.get("phrase", F.col("place") + 1)))
    places = places.withColumn("after", after).drop("phrase")
    terms = saved(places.select("term").distinct(), "phrase-terms")
    counts = saved(_postings(docs, terms).groupBy("term").count(), "term-counts")
    rarest_first = Window.partitionBy("phrase_id").orderBy(F.coalesce("count", F.lit(0)), "term", "place")
    lookups = saved(places.join(counts, "term", "left")
                    .withColumn("rank", F.row_number().over(rarest_first) - 1)
                    .where(F.col("rank") < LISTS_PER_PHRASE).drop("count"), "phrase-lookups")
    index = saved(_postings(docs, lookups.select("term").distinct()), "postings")
    return index, lookups


def _starts(index: DataFrame, lookups: DataFrame) -> DataFrame:
    """Where each phrase would start for each posting of its looked-up words that the right word follows."""
    return (index.join(checked_broadcast(lookups, MAX_BROADCAST_ROWS), "term").where("after IS NULL OR after = next")
            .select("doc_id", "phrase_id", "length", "rank", (F.col("position") - F.col("place")).alias("start")))


def _lists(length: str = "length") -> Column:
    return F.least(F.col(length), F.lit(LISTS_PER_PHRASE))


def phrase_matches(docs: DataFrame, phrases: DataFrame, index: DataFrame, lookups: DataFrame) -> DataFrame:
    """``doc_id, phrase_id, start, length`` of every exact occurrence of a phrase in ``docs``."""
    found = saved(_starts(index, lookups).where("start >= 0").groupBy("doc_id", "phrase_id", "start", "length")
                  .agg(F.bit_or(F.expr("shiftleft(1, rank)")).alias("lists"))
                  .where(F.bit_count("lists") == _lists()).drop("lists"), "phrase-candidates")
    ids = checked_broadcast(found.select("doc_id").distinct(), MAX_BROADCAST_ROWS)
    texts = docs.join(ids, "doc_id", "left_semi").select("doc_id", words_of(F.col("text")).alias("words"))
    there = F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ")
    return (texts.join(found, "doc_id").select("doc_id", "phrase_id", "start", "length", there.alias("there"))
            .join(checked_broadcast(phrases.drop("length"), MAX_BROADCAST_ROWS), "phrase_id")
            .where(F.translate("there", _UPPER, _LOWER) == F.array_join("phrase", " "))
            .select("doc_id", "phrase_id", "start", "length").distinct())


def proximity_matches(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """``doc_id, phrase_id, start, length, exact`` wherever a phrase of ``phrases`` (phrase_id,
    phrase, slop) stands in ``docs`` with up to ``slop`` words put in, left out or replaced
    between its first and its last word.

    A phrase is cut into one piece more than it may have changes, so one piece is always
    whole. The index finds the pieces; then all words around them are compared.
    """
    sized = phrases.select("phrase_id", "phrase", "slop", F.size("phrase").alias("words"))
    pieces = F.least(F.col("slop") + 1, F.col("words"))
    cut = lambda i: F.floor(i * F.col("words") / F.col("pieces")).cast("int")
    placed = (sized.withColumn("pieces", pieces).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
              .select("phrase_id", "slop", "words", cut(F.col("i")).alias("place"), cut(F.col("i") + 1).alias("end"),
                      F.slice("phrase", cut(F.col("i")) + 1, cut(F.col("i") + 1) - cut(F.col("i"))).alias("phrase")))
    numbered = number_phrases(placed)
    whole = phrase_matches(docs, numbered, *build_index(docs, numbered))
    piece_of = placed.join(numbered.select(F.col("phrase_id").alias("piece_id"), "phrase"), "phrase").drop("phrase")
    # Words more (or less, below 0) before and after the piece than the phrase has there.
    changes = F.sequence(-F.col("slop"), F.col("slop"))
    spots = (whole.select("doc_id", F.col("phrase_id").alias("piece_id"), F.col("start").alias("at"))
             .join(checked_broadcast(saved(piece_of, "phrase-pieces"), MAX_BROADCAST_ROWS), "piece_id")
             .withColumn("before", F.explode(changes)).withColumn("after", F.explode(changes))
             .where("abs(before) + abs(after) <= slop AND (place > 0 OR before = 0) AND (end < words OR after = 0)")
             .select("doc_id", "phrase_id", (F.col("at") - F.col("place") - F.col("before")).alias("start"),
                     (F.col("words") + F.col("before") + F.col("after")).alias("length"))
             .where("start >= 0 AND length > 0").distinct())
    spots = saved(spots, "phrase-spots")
    ids = checked_broadcast(spots.select("doc_id").distinct(), MAX_BROADCAST_ROWS)
    texts = docs.join(ids, "doc_id", "left_semi").select("doc_id", words_of(F.col("text")).alias("text_words"))
    there = F.transform(F.slice("text_words", F.col("start") + 1, F.col("length")), fold_case)
    # Each word becomes one character, its first place in the phrase, to count changed words.
    code = lambda words: F.array_join(F.transform(words, lambda w: F.char(F.lit(48) + F.array_position("phrase", w))), "")
    compared = (texts.join(spots, "doc_id").select("doc_id", "phrase_id", "start", "length", there.alias("there"))
                .join(checked_broadcast(sized, MAX_BROADCAST_ROWS), "phrase_id")
                .where((F.size("there") == F.col("length")) & (F.get("there", F.lit(0)) == F.get("phrase", F.lit(0)))
                       & (F.element_at("there", -1) == F.element_at("phrase", -1))))
    return (compared.where(F.levenshtein(code(F.col("there")), code(F.col("phrase"))) <= F.col("slop"))
            .select("doc_id", "phrase_id", "start", "length", (F.col("there") == F.col("phrase")).alias("exact")).distinct())


def benchmark_overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``doc_id, n_words, n_hit, item_ids, n_near, near_ids``.

    ``n_hit`` counts the words inside any occurrence of a phrase of ``items`` (item_id,
    text), ``item_ids`` are the items with such phrases, sorted as text. ``n_near`` and
    ``near_ids`` also take in full-length phrases with a word put in, left out or replaced.
    NULL and empty texts have no words, on either side. Items without item_id count as hits
    but are not listed. Rows without doc_id are not searched; rows that repeat one share what
    is found in any of them. An empty table on either side finds nothing.
    """
    docs = docs.select("doc_id", "text")
    phrases = saved(phrases_of(items), "phrases")
    numbered = number_phrases(phrases)
    slop = F.when(F.col("length") < PHRASE_WORDS, 0).otherwise(SLOP)
    hits = saved(proximity_matches(docs, numbered.withColumn("slop", slop)), "phrase-hits")
    span = F.struct("start", (F.col("start") + F.col("length")).alias("end"))
    nothing = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    covered = lambda spans: F.aggregate(spans, nothing, lambda a, s: F.struct(
        F.greatest(a["end"], s["end"]).alias("end"),
        (a["n"] + F.greatest(s["end"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("n")))["n"].cast("long")
    exact = lambda value: F.when(F.col("exact"), value)
    per_doc = (hits.groupBy("doc_id").agg(F.sort_array(F.collect_set(exact(span))).alias("spans"),
                                          F.sort_array(F.collect_set(span)).alias("near_spans"))
               .select("doc_id", covered("spans").alias("n_hit"), covered("near_spans").alias("n_near")))
    items_of = phrases.join(numbered, "phrase").select("phrase_id", F.col("item_id").cast("string").alias("item_id"))
    listed = (hits.groupBy("doc_id", "phrase_id").agg(F.max("exact").alias("exact")).join(items_of, "phrase_id")
              .groupBy("doc_id").agg(F.sort_array(F.collect_set(exact(F.col("item_id")))).alias("item_ids"),
                                     F.sort_array(F.collect_set("item_id")).alias("near_ids")))
    none = F.array().cast("array<string>")
    return (docs.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
            .join(per_doc.join(listed, "doc_id"), "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", none).alias("item_ids"), F.coalesce("n_near", F.lit(0)).alias("n_near"),
                    F.coalesce("near_ids", none).alias("near_ids")))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows that contain a phrase of ``items``, also with a
    word put in, left out or replaced. Each is judged by its own text.
    """
    rows = numbered_rows(docs)
    return without(rows, benchmark_overlap(row_texts(rows), items).where("n_near > 0"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = benchmark_overlap(documents(spark, folder), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "n_near",
                        F.size("near_ids").cast("long").alias("n_near_items"))
