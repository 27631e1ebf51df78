"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from logpulse.llm.collocations import Run, collocations

SCHEMA = "doc_id long, text string, lang string, f int, words string"


def brute(rows, min_count, absorbed, top):
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in frequent.items():
            if any(len(q) == 3 and len(p) == 2 and p in (q[:2], q[1:]) and 100 * b >= absorbed * a for q, b in frequent.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(found)


def made_up(seed):
    rng = random.Random(seed)
    words = ["New", "york", "CITY", "über", "Ünder", "of", "the", "a\x00b", "x-y", "7", "日本", "ice", "cream"]
    rows = []
    for i in range(150):
        text = " ".join(rng.choices(words, k=rng.randrange(30)))
        text = "".join(rng.choice([" ", "\t ", ". ", "\n", "\r\n", "!", " ", " ", " ", " "]) if c == " " else c for c in text)
        rows.append((i, text + rng.choice(["", " new york city", " ice cream."]), rng.choice(["en", "de", None, "und"]), 1, "x"))
    rows += [(900, None, "en", 0, ""), (901, "", "fr", 0, ""), (902, "the of " * 3000, "en", 0, ""), (None, "ice cream", None, 0, "")]
    return rows + rows[:20]


def test_matches_plain_counts(spark):
    rows = made_up(4)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for min_count, absorbed, top in ((10, 50, 2000), (3, 90, 12), (1, 50, 2000)):
        assert sorted(tuple(r) for r in collocations(docs, min_count, absorbed, top).collect()) == brute(rows, min_count, absorbed, top)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(1, None, None, 1, "")], SCHEMA)).count() == 0


def test_every_phrase_is_dealt_to_one_part():
    """Runs number words as they come; a phrase still goes to the same part."""
    places = defaultdict(set)
    for text in (b"a b c", b"c b a b c"):
        run = Run()
        run.add("en", [text])
        for part, table in run.counts(7):
            for phrase in table["phrase"].to_pylist():
                places[phrase].add(part)
    assert len(places) > 5 and all(len(parts) == 1 for parts in places.values())


def test_products_beyond_64_bits(spark):
    from pyspark.sql import functions as F

    from logpulse.llm.collocations import _score

    a, left, right = 3 * 10**12 + 1, 4 * 10**12 + 3, 5 * 10**12 + 7
    row = spark.createDataFrame([(a, left, right)], "f long, l long, r long").select(_score(F.col("l"), F.col("r"))["score"]).first()
    assert row[0] == 10**6 * a * a // (left * right)
