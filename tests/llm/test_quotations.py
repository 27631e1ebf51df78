"""Conversations rebuilt from made-up messages that quote one another."""

from __future__ import annotations

import random

from logpulse.llm import quotations


def quoted(text):
    return "\n".join(f"> {line}" if not line.startswith(">") else f">{line}" for line in text.split("\n"))


def made_up_messages():
    """Replies quote all or a paragraph of their parent, rewrapped or in other case at times."""
    rng = random.Random(12)
    full, own, parent = {}, {}, {}
    for n in range(150):
        own[n] = "\n\n".join(f"Paragraph {k} of  message {n} says {rng.random()}\nand goes on." for k in range(rng.randrange(1, 4)))
        full[n] = own[n]
        if n > 5:
            parent[n] = p = rng.randrange(max(0, n - 40), n)
            quote = rng.choice([quoted(full[p]), quoted(own[p].split("\n\n")[-1]), quoted(own[p].replace("\nand", " AND"))])
            full[n] = rng.choice([f"Somebody wrote:\n{quote}\n{own[n]}", f"{own[n]}\n\n{quote}", f"{quote}\n\n{own[n]}\n"])
    return full, own, parent


def test_replies_find_their_originals(spark):
    full, own, parent = made_up_messages()
    table = spark.createDataFrame([(n, t, n) for n, t in full.items()], "message_id long, text string, depth int")
    rows = quotations.link_quotations(table).collect()
    assert {r.message_id: r.parent_id for r in rows} == {n: parent.get(n) for n in full}
    assert {r.message_id: r.text for r in rows} == own
    seen = {}
    for r in rows:
        assert (r.conversation_id, r.depth) == ((r.message_id, 0) if r.parent_id is None else (seen[r.parent_id][0], seen[r.parent_id][1] + 1))
        seen[r.message_id] = r.conversation_id, r.depth
    assert [r.conversation_id for r in rows] == sorted(r.conversation_id for r in rows)


def test_odd_messages(spark):
    rows = [
        (1, "thanks"), (2, "thanks"), (3, "> thanks\nwelcome"), (4, "> never said\nhm"), (5, None), (6, ""), (7, ">"), (8, "> welcome\n>> thanks"),
        (None, "> thanks"), (3, "> thanks\nwelcome"), (9, "> hm\n" + "y" * 100_000), (70_000, "> thanks"), (10, "> later"), (11, "later"),
    ]
    found = {r.message_id: (r.conversation_id, r.parent_id, r.depth, r.text) for r in quotations.link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found == {
        1: (1, None, 0, "thanks"), 2: (2, None, 0, "thanks"), 3: (2, 2, 1, "welcome"), 4: (4, None, 0, "hm"), 5: (5, None, 0, None), 6: (6, None, 0, ""), 7: (7, None, 0, ""),
        8: (2, 3, 2, ""), 9: (4, 4, 1, "y" * 100_000), 70_000: (2, 2, 1, ""), 10: (10, None, 0, ""), 11: (11, None, 0, "later"),
    }
    assert quotations.link_quotations(spark.createDataFrame([], "message_id long, text string")).count() == 0


def test_long_introductions_go_with_their_quotation(spark):
    rows = [(1, "thanks"), (2, f"On Monday {'a certain somebody ' * 20}wrote:\n> thanks\nwelcome")]
    found = {r.message_id: (r.parent_id, r.text) for r in quotations.link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found == {1: (None, "thanks"), 2: (1, "welcome")}


def test_parts_of_a_shared_passage_find_the_latest_holder(spark):
    rng = random.Random(8)
    ids = sorted(rng.sample(range(10**9), 200))
    rows = [(i, rng.choice([0, 1, 1]), rng.choice([7, 8]), 6) for i in ids]
    found = quotations._latest_holders(spark.createDataFrame(rows, "message_id long, level int, hash long, length int"), part_rows=9)
    latest = {i: max((j for j, level, h, _ in rows if j < i and h == own and level == 0), default=None) for i, quoted, own, _ in rows if quoted}
    assert {r.message_id: r.source_id for r in found.collect()} == {i: j for i, j in latest.items() if j is not None}
