"""Packed sequences against whole-text tokenisation."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer

from logpulse.llm import packing


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


TEXTS = [
    None, "", " ", "Hello, World!! it's 42% DONE.", "a\tb\r\nc d e\x1cf", "<|endoftext|> x<|startoftext|>. <|ENDOFTEXT|>", "Éàß ΑΣ Σ İI ǅ ﬁ é ́x 中文字。",
    "don't DON'T 're 've.'s", "x" * 9000, "word " * 20_000, "a.b.c ... !?;:$$$ end$$$ A&&& &amp; |> <| ,", "²³ Ⅷ ½", "\x00 \x85 a\x85b ​﻿",
]


def test_every_id_lies_in_one_piece(documents):
    rng = random.Random(4)
    texts = TEXTS + [" ".join(rng.choice(["The", "tion,", "Über", "co-op", "9.5"]) for _ in range(rng.randrange(3000))) for _ in range(60)]
    rows = [(n, t, None) for n, t in enumerate(texts)]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        plain = Tokenizer.from_file(tokenizer(name))
        pieces = packing.pack_documents(documents(rows), tokenizer(name), buffer_tokens=40_000).collect()
        documents_seen, sequences = {}, {}
        for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
            ids = np.frombuffer(p.ids, "<u4").tolist()
            assert len(ids) == p.length and p.start == len(documents_seen.setdefault(p.doc_id, []))
            documents_seen[p.doc_id] += ids
            sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        for n, text in enumerate(texts):
            assert documents_seen[n] == [*plain.encode(text or "", add_special_tokens=False).ids, 2], text
        for spans in sequences.values():
            spans.sort()
            assert [at for at, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
            assert sum(n for _, n in spans) <= 4096
    assert packing.pack_documents(documents([]).limit(0), tokenizer("word_bpe_49k.json")).count() == 0


def test_best_fit_takes_the_tightest_window():
    rng = random.Random(8)
    lengths = [rng.randrange(1, 101) for _ in range(2000)]
    rooms, expected = [], {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [r for r in rooms if r >= lengths[i]]
        room = min(fits) if fits else 100
        if fits:
            rooms.remove(room)
        rooms.append(room - lengths[i])
        expected[i] = 100 - room
    placed = packing.best_fit_decreasing(lengths, 100)
    assert {i: offset for i, (_, offset) in enumerate(placed)} == expected
    assert len({w for w, _ in placed}) == len(rooms)
