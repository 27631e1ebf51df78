"""Hard negatives against all products, and the curve that orders vectors."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from logpulse.llm.hard_negatives import hilbert_index, mine_hard_negatives

SCHEMA = "id long, label int, vector array<double>, anchor boolean, number int, low string"


def brute(rows, positives, negatives):
    usable = {}
    for own, label, vector, anchor, *_ in rows:
        if None not in (own, label, vector) and all(x is not None and np.isfinite(x) for x in vector):
            usable[own] = min(usable.get(own, (label, vector, bool(anchor))), (label, vector, bool(anchor)))
    score = lambda a, b: max(-(2**63) + 1, min(2**63 - 1, sum(int(x) * int(y) for x, y in zip(usable[a][1], usable[b][1]))))
    found = set()
    for a, (label, _, anchor) in usable.items():
        if not anchor:
            continue
        ranked = sorted((-score(a, b), b) for b in usable if b != a)
        same = [x for x in ranked if usable[x[1]][0] == label][:positives]
        for p, positive in same:
            fitting = [x for x in ranked if usable[x[1]][0] != label and -30 * p <= -100 * x[0] <= -90 * p]
            found |= {(a, positive, rank, n, -p, -s) for rank, (s, n) in enumerate(fitting[:negatives], 1)}
    return found


@pytest.mark.parametrize("seed, block_rows", [(1, 512), (2, 9), (3, 40)])
def test_matches_all_products(spark, seed, block_rows):
    rng = random.Random(seed)
    centres = [[rng.randrange(-40, 60) for _ in range(12)] for _ in range(6)]
    rows = []
    for i in range(600):
        place = rng.randrange(6)
        label = place if rng.random() < 0.8 else rng.randrange(6)
        rows.append((i, label, [float(x + rng.randrange(-9, 10)) for x in centres[place]], i % 9 == 0))
    rows += [(700 + i, 1, [5.0] * 12, i < 20) for i in range(60)]  # equal vectors
    rows += [(900, None, [1.0], True), (901, 1, None, True), (902, 1, [None], True), (903, 2, [float("nan")], True), (None, 1, [1.0], True), (904, 3, [], True), (905, 3, [2.0], None)]
    rows += [(906, 2, [2.0**40 + 1] * 12, True), (907, 3, [2.0**39 + 1] * 12, True), (908, 2, [2.0**40 + 3] * 12, False), (909, 77, [1.0] * 12, True), *rows[:9], (3, 0, [1.0, 2.0], False)]
    table = spark.createDataFrame([(*row, 0, "") for row in rows], SCHEMA)
    found = mine_hard_negatives(table, 5, 10, block_rows=block_rows)
    assert {tuple(r) for r in found.collect()} == brute(rows, 5, 10)


def test_few_or_no_vectors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    one = [(1, 1, [2.0], True, 0, ""), (2, 1, [5.0], False, 0, "")]
    assert mine_hard_negatives(spark.createDataFrame(one, SCHEMA)).count() == 0
    found = mine_hard_negatives(spark.createDataFrame([*one, (3, 2, [4.0], False, 0, "")], SCHEMA))
    assert [tuple(r) for r in found.collect()] == [(1, 2, 1, 3, 10, 8)]


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (6, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(axes, bits):
    points = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    index = hilbert_index(points, bits)
    assert sorted(index) == list(range(len(points)))
    steps = np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(axis=1)
    assert (steps == 1).all()
