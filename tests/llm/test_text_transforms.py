"""Shared lines, moved middles and aligned tokens against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from incidentgrid.llm import fill_in_middle, repeated_lines, token_alignment

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACE = " \t\n\v\f\r"
SCHEMA = "doc_id long, text string"


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def lined_texts(texts):
    """Invented documents that share lines, some of them in other case or with other white space."""
    chance = random.Random(5)
    shared = [f"shared line number {i} for everyone" for i in range(9)] + ["É" * 20, "é" * 20, "short one", "", "x" * 19,
                                                                         "x" * 20]
    made = {}
    for i in range(100, 160):
        lines = chance.choices(shared, k=chance.randint(0, 12)) + [f"own line {i} {j} of this document" for j in range(3)]
        chance.shuffle(lines)
        made[i] = "\n".join(chance.choice(["", " ", "\t\v"]) + chance.choice([line, line.upper()]) + chance.choice(
            ["", "\r", "  ", " "]) for line in lines)
    return texts | made | {200: "\n" * 50, 201: "\n".join(f"{shared[i % 9]}" for i in range(20_000)), 202: shared[0]}


def test_shared_lines_stay_in_the_last_document(spark, lined_texts):
    lines = {i: (text or "").split("\n") for i, text in lined_texts.items()}
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = {}
    for i, own in lines.items():
        for line in own:
            holders.setdefault(key(line), set()).add(i)
    expected = {}
    for i, own in lines.items():
        kept = [x for x in own if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        expected[i] = (len(own), len(own) - len(kept), "\n".join(kept))
    docs = spark.createDataFrame(list(lined_texts.items()), SCHEMA).repartition(4)
    found = repeated_lines.remove_repeated_lines(docs).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in found} == expected
    assert sum(r.n_dropped for r in found) > 2_000


def test_lines_of_rows_that_share_or_lack_an_id(spark):
    line = "a line that several documents share"
    rows = [(1, line), (1, f"first\n{line}"), (2, line), (None, line), (None, line), (3, None)]
    kept = lambda rows: sorted((r.doc_id or 0, r.kept_text) for r in repeated_lines.remove_repeated_lines(
        spark.createDataFrame(rows, SCHEMA)).collect())
    assert kept(rows) == sorted((i or 0, text or "") for i, text in rows)  # two documents only
    assert kept(rows + [(4, line)]) == sorted([(1, ""), (1, "first"), (2, ""), (0, line), (0, line), (3, ""), (4, line)])


def test_middles_equal_a_plain_version(spark, texts):
    unit = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
    texts = texts | {300 + i: "ünits é 日本 of\tthis \n" * (i * i) for i in range(40)} | {400: "a <M> b", 401: " x", 402: "x "}
    rows = list(texts.items()) + [(1000 + i, text) for i, text in texts.items()]
    forms = Counter()
    moved = fill_in_middle.fill_in_middle(spark.createDataFrame(rows, SCHEMA))
    found = {r.doc_id: r for r in moved.withColumn(
        "restored", fill_in_middle.restored_text(F.col("output"), F.col("form"))).collect()}
    for i, text in rows:
        text, row = text or "", found[i]
        units = unit.findall(text)
        digits = hashlib.sha256(f"42:{i}".encode()).hexdigest()
        h = [int(digits[j:j + 8], 16) for j in (0, 8, 16, 24)]
        low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
        if not text or "<M>" in text or h[2] % 100 >= 50:
            expected = ("plain", None, None, text)
        elif h[3] % 100 < 80:
            expected = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == (len(units), *expected)
        assert row.restored == text
        forms[row.form] += 1
    assert min(forms.values()) > 5 and len(forms) == 3


def test_the_tree_finds_the_block_of_each_unit():
    chance = random.Random(1)
    for size in range(1, 40):
        counts = [(chance.randint(0, 3), chance.randint(1, 9)) for _ in range(size)]
        tree = fill_in_middle.BlockTree()
        for pair in counts:
            tree.append(*pair)
        ends = [block for block, (units, _) in enumerate(counts) for _ in range(units)]
        for unit, block in enumerate(ends, 1):
            assert tree.find(unit) == (block, *(sum(c[k] for c in counts[:block]) for k in (0, 1)))


def test_steps_equal_a_plain_walk():
    chance = random.Random(2)
    for _ in range(2_000):
        total = chance.randint(1, 60)
        first, second = (np.array(sorted({*chance.sample(range(1, total + 1), chance.randint(0, total)), total}))
                         for _ in range(2))
        if chance.random() < 0.5:  # long one-to-one stretches
            second = np.unique(np.concatenate((first[first % 17 > 2], second[:2], [total])))
        steps = [(end in first) + 2 * (end in second) for end in sorted({*first.tolist(), *second.tolist()})]
        assert list(token_alignment.alignment_steps(first, second)) == steps


def test_alignment_equals_a_plain_version(spark, texts):
    texts = texts | {70: "<|endoftext|> and <s> </s> are text", 71: "two  spaces\t\n\n", 72: "a▁b", 73: "<0x41> \0",
                     74: " ", 75: "नमस्ते 🙂🙂 ﬁne ½"}
    byte_level, model = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_file("piece_bpe_32k.model"))
    byte_level.encode_special_tokens = True
    groups, links = {}, {}
    for i, text in texts.items():
        if not text:
            continue
        # Offsets from the bytes of ever longer token lists, by the library's own decoder.
        whole = (" " + text).encode()
        a = byte_level.encode(" " + text, add_special_tokens=False)
        alphabet = {c: b for b, c in enumerate(_byte_letters())}
        a_bytes = [bytes(alphabet[c] for c in token) for token in a.tokens]
        b = model.encode(text)
        b_bytes = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) and model.is_byte(k)
                   else p.replace("▁", " ").encode() for k, p in zip(b, map(model.id_to_piece, b))]
        if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            continue
        spans = []
        for ids, tokens in ((a.ids, a_bytes), (b, b_bytes)):
            ends = np.cumsum([len(t) for t in tokens]).tolist()
            spans.append(list(zip([0, *ends], ends, ids)))
        common = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        sides = [[[] for _ in common] for _ in spans]
        for side, own in zip(sides, spans):
            for _, end, token in own:
                side[bisect_left(common, end)].append(str(token))
        groups[i] = ";".join("|".join(map(",".join, group)) for group in zip(*sides))
        at, links[i] = 0, []
        for s, e, t in spans[0]:
            while spans[1][at][1] <= s:
                at += 1
            for s2, e2, t2 in spans[1][at:]:
                if s2 >= e:
                    break
                links[i].append((t, t2))
    count = Counter(pair for own in links.values() for pair in set(own))
    best = {}
    for (a, _), n in count.items():
        best[a] = max(best.get(a, 0), n)
    assert 72 not in links and len(links) > 50

    docs = spark.createDataFrame(list(texts.items()), SCHEMA).repartition(3)
    found = token_alignment.align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json"),
                                             tokenizer_file("piece_bpe_32k.model")).collect()
    assert len(found) == len(texts)
    for r in found:
        own = links.get(r.doc_id, [])
        text = groups.get(r.doc_id, "")
        assert r.groups == text
        sides = [[t for g in text.split(";") for t in g.split("|")[k].split(",")] if text else [] for k in (0, 1)]
        assert (r.n_a, r.n_b, r.n_groups) == (len(sides[0]), len(sides[1]), text.count(";") + bool(text))
        assert (r.n_links, r.n_best, r.count_sum) == (len(own), sum(count[p] == best[p[0]] for p in own),
                                                      sum(count[p] for p in own))


def _byte_letters():
    """The character that stands for each byte in a byte-level vocabulary."""
    letters, free = [], 256
    for byte in range(256):
        if 33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174:
            letters.append(chr(byte))
        else:
            letters.append(chr(free))
            free += 1
    return letters


@pytest.mark.parametrize("operator", [
    repeated_lines.remove_repeated_lines, fill_in_middle.fill_in_middle,
    lambda docs: token_alignment.align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json"),
                                                  tokenizer_file("piece_bpe_32k.model"))])
def test_odd_rows_and_empty_tables(odd_docs, operator):
    assert operator(odd_docs).count() == odd_docs.count()
    assert operator(odd_docs.limit(0)).count() == 0
