"""Source mixtures against plain loops over the same rules."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from logpulse.llm import mixing


def targets_by_loop(sizes, weights, share, most):
    """Deal the total by weight again and again, fixing whoever is above the limit."""
    held = {}
    while True:
        free = {s: w for s, w in weights.items() if s not in held}
        left = share * sum(sizes.values()) - sum(held.values())
        over = {s: most * sizes[s] for s, w in free.items() if left * w / sum(free.values()) > most * sizes[s]}
        if not over:
            return held | {s: left * w / sum(free.values()) for s, w in free.items()}
        held |= over


def test_seats_go_to_the_highest_quotients(spark):
    rng = random.Random(1)
    parties = [(p, float(rng.choice([0, 1, 3, 40, 1000, rng.randrange(1, 500)]))) for p in range(25)]
    for seats in (0, 1, 7, 30, 999):
        quotients = sorted(((-v / (2 * k + 1), p) for p, v in parties if v for k in range(seats)))[:seats]
        expected = {p: sum(q == p for _, q in quotients) for p, _ in parties}
        found = mixing.apportion(spark.createDataFrame(parties, "place long, votes double"), "votes", F.lit(seats), [])
        assert {r.place: r.quota for r in found.collect()} == expected


@pytest.mark.parametrize("shard_words", [1 << 22, 3000])
def test_mixture_meets_its_targets(documents, shard_words):
    rng = random.Random(2)
    sources = ["a", "b", "Z", "é", None, "hot"]
    rows = [(n, " ".join("w" * rng.randrange(1, 5) for _ in range(rng.choice([0, 3, 50, 400]))), "hot" if n % 3 == 0 else rng.choice(sources)) for n in range(600)]
    rows += [(1000, None, "nothing"), (1001, "", "a"), (1002, "long " * 30_000, "b")]
    found = mixing.mix_sources(documents(rows), shard_words=shard_words).collect()
    words = {i: len((t or "").split()) for i, t, _ in rows}
    sizes = defaultdict(int)
    for i, _, s in rows:
        sizes[s] += words[i]
    order = sorted((s for s in sizes if s is not None)) + [None]
    expected = targets_by_loop(sizes, {s: (5, 2, 1)[n % 3] for n, s in enumerate(order)}, 1.5, 2)
    taken, shards = defaultdict(int), defaultdict(int)
    for r in found:
        assert r.size == words[r.doc_id] and r.source_size == sizes[r.source] and 0 <= r.taken <= 2 * r.size
        assert r.target == pytest.approx(expected[r.source])
        taken[r.source] += r.taken
    assert len(found) == len(rows)
    for s in sizes:
        shards = 1 + sizes[s] // shard_words
        assert abs(taken[s] - expected[s]) <= 130 * shards, s
    again = mixing.mix_sources(documents(rows[::-1]), shard_words=shard_words).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in found}


def test_texts_follow_the_mixture(documents):
    rows = [(n, f" start{n}\n" + f"w{n}  " * (40 * n), f"s{n % 4}") for n in range(30)] + [(99, None, "s1")]
    docs = documents(rows)
    mixture = mixing.mix_sources(docs)
    texts = mixing.take_words(docs, mixture)
    assert texts.columns == docs.columns
    taken = defaultdict(int)
    for r in texts.collect():
        assert r.text.strip() in rows[r.doc_id][1]
        taken[r.doc_id] += len(r.text.split())
    assert taken == {r.doc_id: r.taken for r in mixture.collect() if r.taken}
    assert mixing.mix_sources(docs.limit(0)).count() == 0
