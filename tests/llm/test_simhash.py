"""SimHash groups against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random

import pytest
import xxhash

from logpulse.llm import simhash


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode()
    words = [w for w in words.replace(b"\n", b" ").replace(b"\t", b" ").split(b" ") if w]
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(rows, bits):
    prints = [(i, slow_fingerprint(t)) for i, t in rows]
    group = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= bits and group[j] < group[i]:
                    group[i], changed = group[j], True
    return {i: (f"{f:016x}", group[i]) for i, f in prints}


def made_up_rows():
    rng = random.Random(3)
    words = [f"word{n}" for n in range(60)]
    rows = []
    for _ in range(40):
        base = [rng.choice(words) for _ in range(rng.choice([3, 8, 120, 400]))]
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            if rng.random() < 0.7:
                copy[rng.randrange(len(copy))] = "changed"
            rows.append(" ".join(copy))
    rows += ["", None, " \n\t ", "One", "ONE", "É à ß", "x" * 50_000, "a b " * 20_000]
    rng.shuffle(rows)
    return [(n * 3 + 1, t) for n, t in enumerate(rows)]


@pytest.mark.parametrize(("bits", "tree_size"), [(4, 4096), (4, 2), (9, 4096)])
def test_groups_match_brute_force(spark, bits, tree_size):
    rows = made_up_rows()
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), max_bits=bits, tree_size=tree_size)
    got = {r.doc_id: (f"{r.fingerprint & (1 << 64) - 1:016x}", r.component_id) for r in found.collect()}
    assert got == brute_groups(rows, bits)


def test_odd_tables(documents, spark):
    empty = documents([]).limit(0)
    assert simhash.near_duplicates(empty).count() == 0
    rows = documents([(5, "a b c d e", "s"), (5, "a b c d e", "s"), (None, "a b c d e", None), (2, None, None)])
    found = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(rows.selectExpr("*", "1 AS fingerprint", "2 AS item")).collect())
    assert found == [(0, 5), (2, 2), (5, 5), (5, 5)]
