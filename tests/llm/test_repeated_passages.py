"""Removed passages against a direct look at every 50-byte string."""

from __future__ import annotations

import hashlib
import random

from tessera.llm import repeated_passages
from tessera.llm.repeated_passages import remove_repeats


def plain(rows):
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - 49) if i is not None else ():
            s = data[k:k + 50]
            first[s] = min(first.get(s, i), i)
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 49) if i is not None else ():
            if first[data[k:k + 50]] < i:
                gone[k:k + 50] = b"\1" * 50
        runs = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        yield str((i, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))


def sample():
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice("abcdeé 𝄞") for _ in range(n))
    shared = [text(rng.choice([45, 52, 60, 90, 400])) for _ in range(12)]
    rows = []
    for i in range(150):
        rows.append((i * 3 - 20, "".join(text(rng.randrange(90)) + rng.choice([*shared, ""]) for _ in range(rng.randrange(6)))))
    for i in range(60):  # shared passages that end in NULs
        rows.append((600 + i, f"{i % 7}" + "x" * (i % 10 // 6) + shared[5][:40] + f"{i // 6:012d}" + "\0" * (i * 5 % 9)))
    base = text(700)
    rows += [(900 + k, base[:k * 13] + "X" + base[k * 13 + 1:]) for k in range(40)]
    rows += [(2000, base), (2001, base), (2001, base), (2001, shared[3] + base), (2002, None), (2003, ""), (None, base), (None, None)]
    return rows + [(2004, "the " * 30_000), (2005, "the " * 40), (2006, "q" + "the " * 300), (5000, "\0" * 60 + "end"), (5001, "\0" * 59)]


def check(spark):
    rows = sample()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, part string")
    got = [str((r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), r.kept_sha256)) for r in remove_repeats(docs).collect()]
    assert sorted(got) == sorted(plain(rows))


def test_matches_direct_look(spark):
    check(spark)


def test_many_parts(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PART_BYTES", 20_000)
    monkeypatch.setattr(repeated_passages, "SLICE_BYTES", 3_000)
    check(spark)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
