"""Packed sequences: the curve's steps, and every id of every text exactly once."""

from __future__ import annotations

import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tessera.llm import packing
from tessera.llm.tokens import TextEncoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    plain = Tokenizer.from_file(FILE)
    plain.encode_special_tokens = True
    return plain


def test_curve_visits_neighbours():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        key = packing.hilbert_key(cells, bits)
        assert sorted(key) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(key)], axis=0)).sum(axis=1) == 1).all()


def test_encoder_equals_tokenizer(tokenizer):
    with open(FILE, encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    rng = random.Random(2)
    letters = ["a", "b", "Is", " ", " ", "  ", "\n", "\t", "\xa0", "\x1c", "'s", "don't", "é", "中", "²", "!", "7", "́", "<|endoftext|>", "\x85", "\x0b", "𝄞", "　", "\0"]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(14))) for _ in range(3000)] + [None, "", " ", "x" * 50_000]
    ids, sides = encoder.encode(pa.array(texts))
    for k, text in enumerate(texts):
        assert ids[sides[k]:sides[k + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


def check(spark, tokenizer, rows, length):
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, start int")
    sequences, documents, size = defaultdict(list), defaultdict(list), {}
    for p in packing.pack_documents(docs, FILE, length=length).collect():
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[p.doc_id].append((p.start, ids))
        size[p.doc_id] = p.doc_tokens
    for pieces in sequences.values():
        at = 0
        for offset, n in sorted(pieces):
            assert offset == at
            at += n
        assert at <= length and at & (at - 1) == 0
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in rows}
    assert {i: [x for _, ids in sorted(p) for x in ids] for i, p in documents.items()} == want
    assert size == {i: len(ids) for i, ids in want.items()}


@pytest.mark.parametrize("part", [packing.PART_BYTES, 3_000])
def test_every_id_once(spark, tokenizer, monkeypatch, part):
    monkeypatch.setattr(packing, "PART_BYTES", part)
    rng = random.Random(3)
    words = ["seed", "river,", "Éole", "x1", "\n", "the", "of"]
    rows = [(i, " ".join(rng.choice(words) for _ in range(rng.randrange(60)))) for i in range(150)]
    rows += [(200 + i, "one text that many have") for i in range(100)]
    check(spark, tokenizer, rows + [(400, None), (401, ""), (402, "long text " * 3_000), (None, "no id")], 64)


def test_empty_table_and_repeated_ids(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
    same = packing.pack_documents(spark.createDataFrame([(1, "a b")] * 3, "doc_id long, text string"), FILE).collect()
    assert sum(p.length for p in same) == 9
