"""Missing and repeated ids, and empty tables, through every operator."""

from __future__ import annotations

import os

import pytest

from incidentgrid.llm import (packing,
                               token_planes)

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def _labels(spark, name):
    return spark.createDataFrame([(1, 1), (2, 0), (None, 1), (4, None)], f"doc_id long, {name} int")


def _items(spark):
    return spark.createDataFrame([(1, "one"), (None, "changed"), (3, None)], "item_id long, text string")


def _planes(spark, docs, path):
    token_planes.write_token_planes(docs, path, FILE, 2)
    return token_planes.read_token_planes(spark, path)


def test_packing_takes_odd_rows(odd_docs):
    rows = packing.pack_documents(odd_docs, FILE, 2).collect()
    assert sum(r.piece == 0 for r in rows) == odd_docs.count()
    assert packing.pack_documents(odd_docs.limit(0), FILE, 2).count() == 0
