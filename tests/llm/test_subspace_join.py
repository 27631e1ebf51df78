"""The subspace join of vectors against all cosines."""

from __future__ import annotations

import random

import numpy as np
import pytest

from logpulse.llm.candidates import in_blocks
from logpulse.llm.subspace_join import near_vectors
from logpulse.sources.streams import scoped_conf

SCHEMA = "id long, label string, vector array<double>, item int, copies string"


def brute(rows, least):
    usable = [i for i, (own, label, v, *_) in enumerate(rows) if None not in (own, label, v) and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    links = {i: set() for i in range(len(rows))}
    width = max((len(rows[i][2]) for i in usable), default=0)
    unit = {i: np.pad(rows[i][2], (0, width - len(rows[i][2]))) for i in usable}
    unit = {i: v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max()) for i, v in unit.items()}
    for i in usable:
        links[i] = {j for j in usable if i != j and rows[i][1] == rows[j][1] and (unit[i] @ unit[j] >= least or rows[i][2] == rows[j][2])}
    found = []
    for i, row in enumerate(rows):
        reached, new = {i}, {i}
        while new:
            new = set().union(*(links[j] for j in new)) - reached
            reached |= new
        low = row[0] if len(reached) == 1 else min(rows[j][0] for j in reached)
        found.append((row[0], len(links[i]), low, row[0] == low))
    return sorted(found, key=str)


def made_up(seed, width):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(40)]
    rows = []
    for i in range(500):
        centre = centres[min(rng.randrange(80), 39)]
        noise = rng.choice([0, 0.05, 0.1, 0.2, 0.3])
        scale = rng.choice([1, 1, 7.5, 1e-200, 1e200])
        rows.append((1000 - i, rng.choice("aab"), [scale * (x + rng.gauss(0, noise)) for x in centre]))
    odd = [(2000, "a", None), (2001, "a", [0.0] * width), (2002, "a", [None, 1.0]), (2003, "a", [float("nan")]), (2004, "b", [float("inf"), 1.0]), (2005, None, [1.0]), (2006, "a", []), (2007, "a", [1.0]), (2008, "a", [3.0, 0.0])]
    rows += [*odd, *rows[:15], *[(3000 + i, "b", rows[0][2]) for i in range(30)]]
    return [(*row, 1, "x") for row in rows]


@pytest.mark.parametrize("width, blocks, group_size", [(24, 8, 1024), (24, 4, 20), (3, 8, 30), (1, 2, 1024)])
def test_matches_all_cosines(spark, width, blocks, group_size):
    rows = made_up(width + group_size, width)
    found = near_vectors(spark.createDataFrame(rows, SCHEMA), 0.98, blocks, group_size)
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute(rows, 0.98)


def test_rows_without_vectors_or_ids(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "a", None, 1, ""), (None, "a", [1.0], 1, "")]
    assert sorted((tuple(r) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()), key=str) == [(1, 0, 1, True), (None, 0, None, True)]
    assert near_vectors(spark.createDataFrame([*rows, (2, "a", [1.0], 1, ""), (3, "a", [2.0], 1, "")], SCHEMA)).where("n_links = 1").count() == 2


def test_rows_travel_once_to_their_blocks(spark, capsys):
    with scoped_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):  # as with tables that are too large
        in_blocks(spark.range(100).selectExpr("id % 3 AS key", "id AS item"), 10).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
