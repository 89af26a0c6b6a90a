"""Phrase fingerprints: plain parse, edited copies and neighbours over several ranges."""

from __future__ import annotations

import hashlib
import random

from tessera.llm.phrase_fingerprint import as_text, compare_with_edits, hashes, likeness, parse, signature


def plain_parse(data):
    known, new, start = set(), [], 0
    for end in range(1, len(data) + 1):
        if data[start:end] not in known:
            known.add(data[start:end])
            new.append(data[start:end])
            start = end
    return new + [data[start:]] * (start < len(data))


def test_parse_matches_plain_parse():
    rng = random.Random(2)
    for n in (0, 1, 2, 7, 300, 5000):
        for letters in (b"a", b"ab", b"abcdefgh "):
            data = bytes(rng.choices(letters, k=n))
            new, rest = parse(data, set())
            assert new + [rest] * bool(rest) == plain_parse(data)


def test_neighbours_and_edits(spark):
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice(["über", "die", "stadt", "𝄞", "weg", "haus"]) + str(rng.randrange(50)) for _ in range(n))
    rows = [(i * i - 50, text(rng.randrange(1, 200))) for i in range(90)] + [(-60, None), (-61, ""), (9000, "x" * 100_000), (9001, "ab"), (9001, "ac")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    got = {(r.doc_id, r.n_chars, r.edited_sha256): r for r in compare_with_edits(docs).collect()}
    order = sorted(rows, key=lambda r: (-r[0], r[1] or ""))
    sig = lambda t: signature(hashes(plain_parse(t.encode())))
    assert len(got) == len(rows)
    for k, (i, value) in enumerate(order):
        value, following = value or "", order[(k + 1) % len(order)][1] or ""
        n = len(value) // 3
        edited = value[:len(value) - n] + following[:n]
        r = got[i, len(value), hashlib.sha256(edited.encode()).hexdigest()]
        assert (r.fingerprint, r.edited_fingerprint) == (as_text(sig(value)), as_text(sig(edited)))
        assert (r.near_edited, r.near_next) == (likeness(sig(value), sig(edited)), likeness(sig(value), sig(following)))


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (4, "c")], "doc_id long, text string")
    assert compare_with_edits(docs).count() == 3
    assert compare_with_edits(docs.where("doc_id is null")).count() == 2
    assert compare_with_edits(docs.limit(0)).count() == 0
    one = compare_with_edits(docs.where("doc_id = 4")).collect()
    assert [r.near_next for r in one] == [1.0]
