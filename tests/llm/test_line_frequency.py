"""Quality rules against plain loops over the same texts."""

from __future__ import annotations

import random
import re

from logpulse.llm import line_frequency


def slow_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_counts_match_loops(documents):
    rng = random.Random(6)
    texts = [None, "", " \n\t\x0b\x0c\r", "one", "a b c d e f g h", "a b c d e f g h " * 2, "x " * 5000, "é# 中* <a>|&%$ \xa0 \x85x", "\n\nsame\nsame \nsame\n", "z" * 100_000]
    for _ in range(80):
        part = [rng.choice("abcdefgh") * rng.randrange(1, 4) for _ in range(rng.randrange(5, 60))]
        texts.append(rng.choice(["\n", " ", "  "]).join(part + part[: rng.randrange(30)] + [str(rng.random())] + part[-rng.randrange(1, 20) :]))
    found = line_frequency.line_frequency_rules(documents([(n, t, None) for n, t in enumerate(texts)])).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found}
    assert got == {n: slow_counts(t) for n, t in enumerate(texts)}


def test_common_lines_deplete_documents(documents):
    def own(n, words=25):
        return " ".join(f"{n}word{chr(97 + k)}" for k in range(words))

    menu = "Home About Contact Search Login 12"
    rows = [(n, f"{menu.upper() if n % 2 else menu.replace('12', '7')}\n{chr(97 + n % 26)}{own(chr(97 + n % 26) + chr(97 + n // 26))}", "host") for n in range(60)]
    rows += [(100, "\n".join([menu] * 9 + ["only a few words of its own here"]), "host"), (101, f"{menu}\n" + own("q"), "other")]
    rows += [(200 + n, own("copied"), "host") for n in range(40)]
    found = {r.doc_id: r for r in line_frequency.line_frequency_rules(documents(rows), max_repeated=1.0).collect()}
    assert not found[100].kept and found[100].n_common_words == 54 and found[100].clean_text == "only a few words of its own here"
    assert all(r.kept for i, r in found.items() if i != 100)
    assert found[0].clean_text == rows[0][1].split("\n")[1] and found[101].clean_text == rows[61][1]
    assert line_frequency.line_frequency_rules(documents([]).limit(0)).count() == 0


def test_common_lines_do_not_depend_on_the_size_of_the_host(documents):
    own = lambda n: " ".join(f"{chr(97 + n % 26)}{chr(97 + n // 26)}{chr(97 + k)}" for k in range(25))
    rows = [(n, f"{own(n)}\nAll rights reserved.\n\nend" if n < 11 else f"{own(n)}\nA line of ten texts" if n < 21 else own(n), host) for n in range(300) for host in ("large", None)]
    found = line_frequency.line_frequency_rules(documents(rows + rows[:1])).collect()
    assert len(found) == 601
    assert {(r.doc_id, r.clean_text, r.n_common_words) for r in found if r.doc_id < 21} == {(n, f"{own(n)}\n" if n < 11 else rows[2 * n][1], 4 if n < 11 else 0) for n in range(21)}
