"""Each operator against a plain version over small invented documents."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from incidentgrid.llm import (decontamination, packing, personal_data, quality_rules,
                              repeated_passages, sharding, token_planes, toxicity, url_trust)

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ITEMS = "item_id long, text string"


def words_of(text):
    return [w.decode() for w in (text or "").encode().split()]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(name, texts, end):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for i, t in texts.items()}


def test_passages_are_removed_where_they_repeat(docs, texts):
    seen, expected = set(), {}
    for i in sorted(texts):
        w = words_of(texts[i])
        gone = [False] * len(w)
        for j in range(len(w) - 19):
            window = tuple(w[j:j + 20])
            if window in seen:
                gone[j:j + 20] = [True] * 20
            seen.add(window)
        expected[i] = (len(w), sum(gone), " ".join(a for a, b in zip(w, gone) if not b))
    found = repeated_passages.remove_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected


def test_benchmark_words_equal_a_plain_search(spark, docs, texts):
    items = {1: " ".join(words_of(texts[7])[5:30]), 2: "One", 3: None, 4: "", 5: texts[0].split("\n")[1].upper()}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER))
    expected = {}
    for i, text in texts.items():
        w, hit, ids = split(text), set(), set()
        for item, passage in items.items():
            p = split(passage)
            for k in range(max(1, len(p) - 9)) if p else ():
                phrase = p[k:k + 10]
                for j in range(len(w) - len(phrase) + 1):
                    if w[j:j + len(phrase)] == phrase:
                        hit |= set(range(j, j + len(phrase)))
                        ids.add(str(item))
        expected[i] = (len(w), len(hit), sorted(ids))
    found = decontamination.benchmark_overlap(docs, spark.createDataFrame(list(items.items()), ITEMS)).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found} == expected


def test_proximity_allows_words_between(spark):
    docs = spark.createDataFrame([(1, "x rare y1 y2 seldom"), (2, "rare seldom"), (3, "rare y y y y y seldom")],
                                 "doc_id long, text string")
    phrases = decontamination.number_phrases(decontamination.phrases_of(
        spark.createDataFrame([(1, "rare seldom")], ITEMS)))
    near = lambda slop: {r.doc_id for r in decontamination.proximity_matches(
        docs, phrases.withColumn("slop", F.lit(slop))).collect()}
    assert near(0) == {2} and near(2) == {1, 2} and near(5) == {1, 2, 3}


def test_changed_benchmark_passages_are_found(spark):
    words = [f"w{i}" for i in range(30)]
    put_in = [w for i, w in enumerate(words) for w in ([w, "new"] if i % 8 == 4 else [w])]
    left_out = [w for i, w in enumerate(words) if i % 8 != 4]
    replaced = ["new" if i % 8 == 4 else w.upper() for i, w in enumerate(words)]
    rare_only = ["w3" if i == 3 else "w4" if i == 4 else "other" for i in range(30)]
    texts = [words, put_in, left_out, replaced, rare_only, words[:5] + ["a", "b"] + words[5:10], words[9::-1]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words))], ITEMS)
    found = {r.doc_id: r for r in decontamination.benchmark_overlap(docs, items).collect()}
    assert [found[i].n_hit for i in range(7)] == [30, 0, 0, 0, 0, 0, 0]
    assert [found[i].near_ids for i in range(7)] == [["7"]] * 4 + [[]] * 3
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {4, 5, 6}


def test_statistics_equal_plain_counts(docs, texts):
    for r in quality_rules.text_statistics(docs).collect():
        text = texts[r.doc_id] or ""
        w = words_of(text)
        count, covered = Counter(tuple(w[j:j + 8]) for j in range(len(w) - 7)), set()
        for j in range(len(w) - 7):
            covered |= set(range(j, j + 8)) if count[tuple(w[j:j + 8])] > 1 else set()
        lines = [line for line in text.split("\n") if words_of(line)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), len("".join(w)), len(lines) - len(set(lines)), len(covered))


def test_rules_learn_a_threshold(spark):
    rows = [(i, " ".join(["word"] * 3 + [f"w{i}x{j}" for j in range(30)]) + (" ###" * 12 if i % 4 == 0 else ""))
            for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(0, 200, 2)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.judge_quality(docs, labels).where("kept").collect()}
    assert kept == {i for i in range(200) if i % 4}


def test_filtering_keeps_clean_short_texts(spark):
    # Invented texts and labels: symbols mark the poor ones, whatever their length.
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(5 + i % 40)) + (" ###" * 12 if i % 4 == 0 else "")) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(200)], "doc_id long, quality int")
    assert {r.doc_id for r in quality_rules.drop_low_quality(docs, labels).collect()} == {i for i in range(200) if i % 4}


@pytest.mark.parametrize("bits", [1, 8])
@pytest.mark.parametrize("n", [0, 1, 7, token_planes.BLOCK_IDS, token_planes.BLOCK_IDS + 3])
def test_planes_round_trip(bits, n):
    ids = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
    sizes, planes = token_planes.compress_planes(ids, bits)
    assert (token_planes.expand_planes(n, bits, sizes, planes) == ids).all()


def test_stored_ids_round_trip(spark, docs, texts, scratch):
    token_planes.write_token_planes(docs, f"{scratch}/ids", tokenizer_file("word_bpe_49k.json"), 1)
    before = 0
    found = {r.doc_id: r for r in token_planes.read_token_planes(spark, f"{scratch}/ids").collect()}
    for i, ids in sorted(token_ids("word_bpe_49k.json", texts, 1).items()):
        assert found[i].start == before and np.frombuffer(found[i].ids, "<u4").tolist() == ids
        before += len(ids)


def test_sequences_hold_every_piece_without_gaps(docs, texts):
    rows = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 2, keep_ids=True).collect()
    whole = {i: [] for i in texts}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(whole[r.doc_id]) and (r.length == 1024 or r.piece == 0)
        whole[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert whole == token_ids("byte_bpe_50k.json", texts, 2)
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 1024 and len(ends) <= sum(ends.values()) / 1024 + 2


def test_two_pieces_replace_the_shortest():
    # Greedy filling leaves 10 = 6 + 3; 3 gives way to 2 + 2.
    assert packing.plan_bins({6: 1, 3: 1, 2: 2}, 10)[0] == ((6, 2, 2), 1)


def test_shards_are_whole_and_grow_by_moving_in(docs, texts, scratch):
    found = sharding.write_shuffled_shards(docs, f"{scratch}/shards", 4, bucket_bytes=5_000).select(
        "record.doc_id", "record.text", "shard", "slot").collect()
    assert {r.doc_id: r.text for r in found} == texts
    for shard in range(4):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    moved = docs.select(sharding.shard_of(docs.doc_id, 4).alias("a"), sharding.shard_of(docs.doc_id, 5).alias("b"))
    assert all(r.a == r.b or r.b == 4 for r in moved.collect())


def test_base_spans_follow_the_patterns():
    # Invented addresses and numbers.
    text = "é a@b.c@d.e a@b.co%x@d.ef 1.2.3.4.5 300.1.1.1 x 4111 1111 1111 1111 +1 (017) 555-7713. @x"
    found = {(kind, text[start:end]) for start, kind, end in personal_data.base_spans(text)}
    assert found == {("email", "a@b.c"), ("email", "a@b.co"), ("email", "%x@d.ef"), ("ip", "1.2.3.4"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")}


def test_secrets_are_learned_and_masked(spark):
    # Invented tokens.
    secret = [hashlib.md5(str(i).encode()).hexdigest()[:20] for i in range(30)]
    rows = [(i, f'some words token = "{s}" and a@b.de', 1) for i, s in enumerate(secret)] + [(99, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[0].text == 'some words token = "<secret>" and <email>' and masked[0].n_chars == len(masked[0].text)
    assert masked[99].text is None


@pytest.mark.parametrize("length", [16, 128, 129, 5000])
def test_secrets_of_any_length_are_candidates(length):
    token = ("a1B2c3D4e5" * 500)[:length]  # invented
    assert [c[:3] for c in personal_data.candidates(f'token = "{token}"', [])] == [(9, "secret", 9 + length)]


def test_trust_follows_links_and_distrust_runs_against_them(spark):
    pages = [(1, "http://bad.net/x", None), (2, "http://fan.info/", '<a href="http://bad.net/x">b</a>'),
             (3, "http://good.org/fr/a", '<a class=x href="//friend.info/q">f</a>'), (4, "http://friend.info/", ""),
             (5, None, None), (6, "no scheme", "<a href='http://bad.net'>"), (7, "HTTP://X.Example.NET/en/a?b#c", "")]
    found = {r.page_id: r for r in url_trust.judge_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {i: r.verdict for i, r in found.items()} == {
        1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "allow", 7: "allow"}
    assert found[4].trust > 0 and (found[7].host, found[7].path, found[7].rule) == (
        "x.example.net", "/en/a", "example.net/en/") and found[5].host == ""


def test_distrust_reaches_each_of_many_linkers(spark):
    pages = [(0, "http://bad.net/x", "")]
    pages += [(i, f"http://fan{i}.info/", '<a href="http://bad.net/x">b</a>') for i in range(1, 51)]
    pages += [(100, "http://list.info/", "".join(f'<a href="http://site{i}.info/">s</a>' for i in range(50))
               + '<a href="http://bad.net/x">b</a>')]
    found = {r.page_id: r.verdict for r in url_trust.judge_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(found[i] == "block" for i in range(51)) and found[100] == "allow"


def test_hidden_insults_are_restored_and_scored(spark):
    # Invented insults and labels.
    rows = [(i, f"the person {'is an idiot' if i % 5 == 0 else 'is an artist'} and number {i}") for i in range(300)]
    hidden = [(1000, "you 1d10t"), (1001, "an i d i o t."), (1002, "idiooot"), (1003, "went home"), (1004, None)]
    docs = spark.createDataFrame(rows + hidden, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert min(score[i] for i in (1000, 1001, 1002)) > 0.5 > max(score[i] for i in (1003, 1004))


def test_spans_are_listed_by_start_then_kind(spark):
    # Invented addresses and numbers: a card number that also begins an e-mail address.
    docs = spark.createDataFrame([(1, "4111111111111111@example.com 1.2.3.4")], "doc_id long, text string")
    row = personal_data.described_spans(docs).first()
    assert row.spans == "email:0:28,card:0:16,ip:29:36" and (row.n_spans, row.n_email, row.n_card) == (3, 1, 1)


def test_a_rare_telling_word_counts_beside_thousands_of_common_ones(spark):
    # Invented insult and labels: every text has the same 6,000 words, few toxic ones the insult.
    common = " ".join(f"word{i}" for i in range(6_000))
    rows = [(i, common + (" blorftwit" if i < 6 else " insultive" if i < 20 else "")) for i in range(60)]
    docs = spark.createDataFrame(rows + [(99, "you blorftwit"), (98, "you")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 20)) for i in range(60)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert score[99] > 0.5 > score[98]


@pytest.mark.parametrize("word", ["idi" + 45 * "o" + "t", "1" + "d" * 200 + "10t", " ".join("i" * 30 + "diot")])
def test_long_hidden_words_are_restored(word):
    # A model of one invented text in which the hidden word is common.
    text = "\n\n" + " ".join(["idiot and others"] * 500) + "\n\n"
    symbols = [0 if c <= " " else ord(c) - 96 for c in text]
    counts = np.full((28, 28, 28), 0.01)
    for a, b, c in zip(symbols, symbols[1:], symbols[2:]):
        counts[a, b, c] += 1
    reader = toxicity.Reader(-np.log(counts / counts.sum(2, keepdims=True)))
    assert "idiot" in {reader.plain(w) for w in reader.words(f"you {word} there")}
