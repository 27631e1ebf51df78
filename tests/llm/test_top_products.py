"""The inner product search against all products."""

from __future__ import annotations

import random

import pytest

from logpulse.llm import top_products


def brute(rows, queries, k):
    usable = {i: v for i, v in sorted(rows, key=lambda r: str(r[1]), reverse=True) if v is not None and all(x is not None and abs(x) < float("inf") for x in v)}
    found = set()
    for q in queries:
        scores = sorted((-max(-(2**63), min(2**63 - 1, sum(int(a) * int(b) for a, b in zip(usable[q], v)))), i) for i, v in usable.items() if i != q) if q in usable else []
        found |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])}
    return found


@pytest.mark.parametrize("block_rows", [7, 1024])
def test_matches_all_products(spark, block_rows):
    rng = random.Random(9)
    rows = [(i, [float(rng.randrange(-9, 10) * (1 + i % 5)) for _ in range(12)]) for i in range(400)]
    rows += [(1000 + i, [3.0] * 12) for i in range(150)]
    rows += [(2000, None), (2001, [1.0, None]), (2002, [float("nan")] * 12), (2003, [float("inf")] + [0.0] * 11), (2004, []), (2005, [0.0] * 12), (2006, [5.0, 7.0]), (2007, [2.0**40 + 1] * 12), (2008, [2.0**40 + 3] * 12)]
    rows.append(rows[3])
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], "id long, vector array<double>, score int")
    found = top_products.top_inner_products(table, table.where("id % 10 < 5"), 5, block_rows)
    assert {tuple(r) for r in found.collect()} == brute(rows, {i for i, _ in rows if i % 10 < 5}, 5)


def test_few_or_no_vectors(spark, capsys):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 4.0]), (3, [0.0, 1.0])], "id long, vector array<double>")
    found = top_products.top_inner_products(table, table.where("id = 1"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 2, 11), (1, 2, 3, 2)]
    found.explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "BroadcastHashJoin" not in plan  # blocks never gather in one process
    assert top_products.top_inner_products(table.limit(0), table).count() == 0
    assert top_products.top_inner_products(table, table.limit(0)).count() == 0
