"""Small invented documents with the odd rows that operators must survive."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, kept string, component_id int"


def invented_texts() -> dict[int, str | None]:
    """Random words, with copies, near copies and shared passages; made up for the tests."""
    chance = random.Random(3)
    vocabulary = ["".join(chance.choices("abcdefghij", k=chance.randint(1, 6))) for _ in range(400)]
    write = lambda n: " ".join(chance.choices(vocabulary, k=n))
    passage, texts = write(35), {i: write(chance.randint(30, 120)) for i in range(40)}
    for i in range(0, 12, 3):
        texts[i] += f"\n{passage} {write(4)}"
    for i in range(40, 46):
        words = texts[20].split()
        words[i - 40] = "changed"
        texts[i] = " ".join(words)
    texts |= {50: texts[5], 51: texts[5].upper(), 60: None, 61: "", 62: " \n\t ", 63: "one", 64: "One",
              65: "ünï çödé 日本語   x", 66: "of " * 3000, 67: write(20_000)}
    return texts


@pytest.fixture(scope="package")
def texts() -> dict[int, str | None]:
    return invented_texts()


@pytest.fixture(scope="package")
def docs(spark, texts):
    rows = [(i, text, "clash", 1) for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="package")
def odd_docs(spark, texts):
    """As ``docs``, with a missing doc_id and rows that repeat one."""
    rows = [(i, text, None, None) for i, text in texts.items()]
    rows += [(None, texts[1], None, None), (None, None, None, None), rows[2], (3, "another text", None, None)]
    return spark.createDataFrame(rows, SCHEMA)
