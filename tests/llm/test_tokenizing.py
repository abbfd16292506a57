"""Remembered token ids against the tokenizers' own, on texts made of awkward parts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from incidentgrid.llm.token_alignment import PieceEncoder
from incidentgrid.llm.tokenizing import RememberingEncoder

# White space, marks, letters whose lower case is longer, digits, stops, and special strings.
PARTS = [" ", " ", " ", "\n", "\n", "  ", "\t", "\n\n", "\r\n", "\x1c", "\u00a0", "\u2003", "\u0301", "\u0338", "\0",
         "a", "b", "the", "GEMİ", "İ", "ı", "straße", "é", "e\u0301", "日本", "हि", "Σ", "ΑΣ", "я", "한", "🙂", "1", "23",
         "²", "ⅷ", ",", ",", ".", ".", "...", "'s", "'", "_", "-", "(", ")", "<|", "<|endoftext|>", "<|startoftext|>",
         "<|ENDOFTEXT|>", "|>"]


def awkward_texts(seed) -> list[str]:
    chance = random.Random(seed)
    return ["".join(chance.choices(PARTS, k=chance.randint(1, 12))) for _ in range(100_000)] + [
        "a\tb\tc\n\n\nd", "GEMİ, x", "x <|endoftext|> y", " ", "², ²."]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("plain_specials", [False, True])
def test_ids_are_the_library_s(name, plain_specials):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = plain_specials
    remembering, texts = RememberingEncoder(path, plain_specials), awkward_texts(name)
    for start in range(0, len(texts), 500):
        some = texts[start:start + 500]
        found = [np.frombuffer(ids, "<u4").tolist() for ids in remembering.encode(some)]
        wanted = [e.ids for e in plain.encode_batch(some, add_special_tokens=False)]
        assert found == wanted, next((t, a, b) for t, a, b in zip(some, found, wanted) if a != b)


def test_piece_ids_are_the_library_s():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    plain, remembering, texts = sentencepiece.SentencePieceProcessor(model_file=path), PieceEncoder(path), awkward_texts(1)
    for start in range(0, len(texts), 500):
        some = texts[start:start + 500]
        found = [np.frombuffer(ids, "<u4").tolist() for ids in remembering.encode([f" {text}" for text in some])]
        wanted = plain.encode(some, num_threads=1)
        assert found == wanted, next((t, a, b) for t, a, b in zip(some, found, wanted) if a != b)
