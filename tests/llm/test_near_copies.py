"""SimHash groups against brute force over all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from tessera.llm.near_copies import keep_one_per_group, near_copy_groups


def plain_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 2 and group[i] > group[j]:
                    group[i], changed = group[j], True
    return group


def sample():
    rng = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    base = [" ".join(rng.choices(words, k=400)) for _ in range(12)]
    rows = [(100 + k, t) for k, t in enumerate(base)]
    for k in range(60):
        text = rng.choice(base).split()
        text[rng.randrange(400)] = "changed"
        rows.append((k, " ".join(text)))
    rows += [(200, None), (201, ""), (202, " \t\n"), (203, "One"), (204, "oNE"), (205, "É a\xa0b"), (206, "x " * 70_000), (207, base[0].upper())]
    return rows


def test_groups_match_brute_force(spark):
    rows = sample()
    got = {r.doc_id: r for r in near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = [(i, plain_print(t)) for i, t in rows]
    want = plain_groups(prints)
    assert len(got) == len(rows) and len(set(want.values())) < len(rows) - 20
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints}
    assert {i: r.component_id for i, r in got.items()} == want


def test_one_document_of_each_group_stays(spark):
    rows = [(i, t, "kept") for i, t in sample()]
    rows += [rows[0], (None, rows[0][1], "no id"), (None, "text of its own without an id", "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    out = keep_one_per_group(docs)
    assert out.columns == docs.columns
    got = out.collect()
    want = set(plain_groups([(i, plain_print(t)) for i, t in sample()]).values())
    assert sorted(r.doc_id for r in got if r.doc_id is not None) == sorted(want)
    assert [r.text for r in got if r.doc_id is None] == ["text of its own without an id"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_copy_groups(docs).collect() == [] and keep_one_per_group(docs).collect() == []
