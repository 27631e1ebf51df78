"""The quality classifier on made-up texts and by held-out accuracy."""

from __future__ import annotations

import random

from logpulse.llm import quality_model


def made_up(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        good = rng.random() < 0.7
        words = [rng.choice(["river", "stone", "tales", "under", "green"]) + rng.choice("aeiou") for _ in range(rng.randrange(5, 60))]
        rows.append((seed * 10_000 + i, " ".join(words if good else [w.upper() + "!!" for w in words]), int(good)))
    return rows


def test_held_out_accuracy(spark):
    learned, unseen = made_up(400, 1), made_up(200, 2)
    both = spark.createDataFrame(learned + unseen, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, y) for i, _, y in learned] + [(None, 1), (7, None), (8, 5)], "doc_id long, quality int")
    model = quality_model.train(both, labels)
    scored = both.select("doc_id", quality_model.score_column(model).alias("p")).collect()
    scores = {r.doc_id: r.p for r in scored}
    assert sum((scores[i] >= 0.5) == y for i, _, y in unseen) >= 195


def test_odd_texts_have_scores(documents):
    docs = documents([(1, None, None), (2, "", None), (3, " \n", None), (4, "x" * 200_000, None), (5, "Und " * 50_000, None)])
    model = quality_model.QualityModel.fit([], [])
    assert {r[0] for r in docs.select(quality_model.score_column(model)).collect()} == {0.5}
    model = quality_model.QualityModel.fit([b"good words", b"BAD!!"], [1, 0])
    scores = [r[0] for r in docs.select(quality_model.score_column(model)).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores) and len(set(scores[:3])) == 1
    assert docs.limit(0).select(quality_model.score_column(model)).count() == 0
