"""Pipeline stages one after the other, on made-up documents."""

from __future__ import annotations

from logpulse.llm import stages
from logpulse.sources.intermediate import stored


def test_exact_copies_leave_one_document(documents, spark):
    text = "Title\n\na line that is long enough to be compared by its edits\nBy the author\nand another long line, which ends the body of this text\nEnd"
    other = "Heading\nsomething else entirely, which no other document here repeats"
    docs = documents([(1, text, "a"), (2, text, "a"), (3, other, "b"), (4, text, "b")])
    lines = stored(stages.first_lines(spark, docs, ""), "line-dedup")
    left = stages.one_of_each_group(spark, lines, "")
    assert {r.doc_id: r.text for r in left.collect()} == {1: text, 3: other}


def test_documents_without_an_id_of_their_own_stay(documents, spark):
    # Made-up rows whose ids are null or given twice.
    texts = [f"{w} one two three four five {w} six seven eight {w} nine ten" for w in ("ash", "birch", "cedar", "elm")]
    docs = documents([(None, texts[0], "a"), (5, texts[1], "a"), (5, texts[2], "b"), (None, texts[3], "b"), (7, texts[3], None), (7, texts[3], None)])
    left = stored(stages.one_of_each_group(spark, docs, ""), "one-of-each")
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == sorted([(None, texts[0]), (5, texts[1]), (5, texts[2]), (7, texts[3])], key=str)
    mixed = stages.mixed_sources(spark, left, "")
    assert mixed.columns == docs.columns
    whole = {t: (i, s) for i, t, s in ((None, texts[0], "a"), (5, texts[1], "a"), (5, texts[2], "b"), (7, texts[3], None))}
    for r in mixed.collect():
        origin = next(t for t in texts if r.text.strip() in t)
        assert (r.doc_id, r.source) == whole[origin]
