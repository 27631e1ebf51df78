"""Repeated lines against all-pairs edit distance."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from logpulse.llm import line_dedup


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@settings(max_examples=600, deadline=None)
@given(st.text("abc", max_size=14), st.text("abc", max_size=14), st.integers(0, 4))
def test_edit_check_matches_the_full_table(a, b, limit):
    assert line_dedup.within_edits(a, b, limit) == (distance(a, b) <= limit)


@settings(max_examples=400, deadline=None)
@given(st.text("ab", min_size=6, max_size=14), st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.sampled_from("ab")), max_size=2))
def test_lines_within_the_limit_share_a_probe(line, edits):
    other = line
    for kind, at, c in edits:
        at %= len(other)
        other = other[:at] + ("", c, c + other[at])[kind] + other[at + 1 :]
    keys = [{(n, i, x[at : at + size]) for n, i, at, size in line_dedup.probes(len(x), 2)} for x in (line, other)]
    assert keys[0] & keys[1]


def made_up_lines():
    rng = random.Random(5)
    lines = []
    for n in range(60):
        base = "".join(rng.choice("abcdé ") for _ in range(rng.choice([12, 30, 90]))).strip() + str(n)
        lines.append(base)
        for _ in range(rng.choice([0, 1, 5])):
            at, c = rng.randrange(len(base)), rng.choice("xyz")
            base = base[:at] + rng.choice(["", c, c + base[at]]) + base[at + 1 :]
            lines += [base] * rng.choice([1, 2])
    lines += ["}", "}", "ok", "ok", "ok.", "short one", "short one", "short on", " \t"]
    rng.shuffle(lines)
    return lines


def brute_classes(places, texts, limit, chars_per_edit):
    near = lambda a, b: distance(a, b) <= min(limit, min(len(a), len(b)) // chars_per_edit)
    group = {p: p for p in places}
    changed = True
    while changed:
        changed = False
        for p in places:
            for q in places:
                if group[q] < group[p] and near(texts[p], texts[q]):
                    group[p], changed = group[q], True
    return group


def test_classes_match_brute_force(spark):
    lines = made_up_lines()
    docs = [(i, "\n".join(lines[i * 4 : i * 4 + 4])) for i in range(len(lines) // 4 + 1)]
    texts = {(i, n): x.strip() for i, t in docs for n, x in enumerate(t.split("\n")) if x.strip()}
    expected = brute_classes(sorted(texts), texts, 2, 10)
    for size in (512, 3):
        found = line_dedup.line_classes(spark.createDataFrame(docs, "doc_id long, text string"), 2, 10, size).collect()
        assert {(r.doc_id, r.line_no): (r.first_doc_id, r.first_line_no) for r in found} == expected
        assert {r.copies for r in found} == {list(expected.values()).count(x) for x in expected.values()}


def test_texts_keep_first_lines_only(documents):
    long = "a line that is long enough to count as one of those that repeat"
    rows = [
        (1, f"own start\n{long}\nend", "s"), (2, f" {long}!\nshort\nshort", "s"), (3, long, None), (4, None, None),
        (5, "", None), (6, f"{long}\n \n", "s"), (7, "x" * 100_000, "s"), (8, "x" * 100_000 + "\nmore", "s"),
    ]
    found = line_dedup.without_repeated_lines(documents(rows))
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r.doc_id: r.text for r in found.collect()} == {1: rows[0][1], 2: "short", 4: None, 5: "", 7: "x" * 100_000, 8: "more"}
    assert line_dedup.without_repeated_lines(documents([]).limit(0)).count() == 0


def test_short_lines_may_differ_by_fewer_edits(documents):
    rows = [(1, "All rights are reserved.\nRead more below", "s"), (2, "All rights are reserved!\nRead more belov", "s"), (3, "All right are reserved!", "s"), (4, "All right are reserve", "s")]
    found = {(r.doc_id, r.line_no): r.first_doc_id for r in line_dedup.line_classes(documents(rows)).collect()}
    assert found == {(1, 0): 1, (2, 0): 1, (3, 0): 1, (4, 0): 4, (1, 1): 1, (2, 1): 2}


def test_texts_with_one_id_lose_their_own_lines_only(documents):
    # Made-up rows whose ids are null or given twice, and columns named like those the operator adds.
    rows = [(1, "alpha\nbeta\ngamma", "s"), (2, "first\nalpha\nlast", "s"), (2, "alpha\nother\nown", "s"), (None, "gamma\nnameless", "s"), (None, "gamma\nnameless", "s")]
    found = line_dedup.without_repeated_lines(documents(rows).selectExpr("*", "1 AS gone", "2 AS row", "3 AS text_id"))
    assert found.columns[-3:] == ["gone", "row", "text_id"]
    expected = [(1, "alpha\nbeta"), (2, "first\nlast"), (2, "other\nown"), (None, "gamma\nnameless"), (None, "gamma\nnameless")]
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == sorted(expected, key=str)
