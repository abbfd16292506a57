"""Exact token ids of texts, with the ids of frequent words remembered.

A tokenizer that splits text at white space and between letters and punctuation
before it merges gives a word the same ids wherever it stands. Texts are cut only
where such a split is certain, so the ids of each piece (`` word``, ``,``) can be
looked up instead of computed again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain, filterfalse, islice

import numpy as np
from tokenizers import Tokenizer

# Not İ: in lower case it ends with a mark, which belongs to what follows.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
# Before a lone space or line feed between visible characters; before a comma or
# full stop that ends a word.
_CUT = re.compile(f"(?<=[!-~{_LETTERS}])(?=[ \\n][!-~{_LETTERS}])|(?<=[{_LETTERS}])(?=[,.])")
_STOP_AFTER_MARK = re.compile(f"[,.](?<![0-9{_LETTERS}Α-ΡΣ-Ωα-ωА-яぁ-ゖァ-ヺ一-龥가-힣][,.])")
_PLAIN = re.compile(f" [{_LETTERS}]+")
# White space other than lone spaces and line feeds, and the character that marks cuts.
_ODD_SPACE = ["  ", "\n\n", " \n", "\n ", "\0"] + [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]
_SPECIAL = "<|"  # how strings of special tokens begin
MAX_REMEMBERED = 600_000  # pieces; about 100 MB
_LONGEST = 40  # characters of a piece that is remembered
_AT_ONCE = 64  # plain words that are encoded as one text


def cut(text: str | None) -> list[str]:
    """``text`` in pieces with ids of their own."""
    if not text:
        return []
    if _SPECIAL in text:
        return [text]
    # Words lie between lone spaces and line feeds, and stops follow letters or digits: cut at all.
    if not (any(map(text.__contains__, _ODD_SPACE)) or _STOP_AFTER_MARK.search(text)):
        return (text.replace(" ", "\0 ").replace("\n", "\0\n").replace(",", "\0,").replace(".", "\0.")
                .split("\0"))
    return _CUT.split(text)


class PieceMemory:
    """Encodes texts to ids as little-endian unsigned 32-bit bytes, piece by piece.

    About ``remembered`` pieces are kept; the ids do not depend on it.
    """

    def __init__(self, remembered: int = MAX_REMEMBERED):
        self._known: dict[str, bytes] = {}
        self._remembered = remembered

    def _learn(self, pieces: set[str]) -> None:
        """Put the ids of ``pieces`` into ``_known``."""
        raise NotImplementedError

    def encode_cut(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of texts that ``cut`` has cut."""
        if len(self._known) > self._remembered:  # the words met first are the frequent ones
            self._known = dict(islice(self._known.items(), self._remembered // 2))
        known = self._known
        new = set(filterfalse(known.__contains__, chain.from_iterable(texts)))
        self._learn(new)
        found = [b"".join(map(known.__getitem__, own)) for own in texts]
        for piece in new:
            if len(piece) > _LONGEST:
                del known[piece]
        return found

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text; NULL and empty texts have none."""
        return self.encode_cut([cut(text) for text in texts])


class RememberingEncoder(PieceMemory):
    """A tokenizer file with a memory.

    The string of a special token gets the token's id, or with ``plain_specials`` the ids
    of ordinary text.
    """

    def __init__(self, path: str, plain_specials: bool = False, remembered: int = MAX_REMEMBERED):
        super().__init__(remembered)
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = plain_specials

    def _learn(self, pieces: set[str]) -> None:
        plain = [piece for piece in pieces if _PLAIN.fullmatch(piece)]
        self._learn_plain(plain)
        self._learn_alone(list(pieces.difference(plain)))

    def _learn_alone(self, pieces: list[str]) -> None:
        encoded = self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        self._known.update((piece, np.array(e.ids, "<u4").tobytes()) for piece, e in zip(pieces, encoded))

    def _learn_plain(self, words: list[str]) -> None:
        """Learn words that each start with a space, many in one text."""
        groups = [words[i:i + _AT_ONCE] for i in range(0, len(words), _AT_ONCE)]
        encoded = self._tokenizer.encode_batch(["".join(g) for g in groups], add_special_tokens=False)
        for group, e in zip(groups, encoded):
            ids, word = np.array(e.ids, "<u4").tobytes(), np.array(e.word_ids)
            ends = (4 * (np.flatnonzero(np.diff(word)) + 1)).tolist() + [len(ids)]
            if len(ends) == len(group):
                self._known.update(zip(group, map(ids.__getitem__, map(slice, [0, *ends], ends))))
            else:
                self._learn_alone(group)


@lru_cache(maxsize=2)
def encoder(path: str, plain_specials: bool = False, remembered: int = MAX_REMEMBERED) -> RememberingEncoder:
    """The process-wide encoder of a tokenizer file (each Python worker loads it once)."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return RememberingEncoder(path, plain_specials, remembered)
