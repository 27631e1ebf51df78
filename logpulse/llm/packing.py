"""Packing tokenised documents into fixed training windows by best-fit decreasing."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words whose ids a tokenizer remembers before it starts anew.
REMEMBERED_WORDS = 700_000
#: Marks that may end a word and never begin one of a tokenizer's special strings or contractions.
END_MARKS = ".,!?%*#$&;:"

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordTokenizer(dict):
    """Token ids of whole texts, as little-endian 32-bit numbers.

    Where a tokenizer lower-cases, drops white space and treats letters and
    marks apart, a text's ids are those of its words, so each word is
    tokenised once and remembered. A probe shows whether that holds; any other
    tokenizer gets the text as it is.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        alone = [x for part in ("ab", "cd") for x in self._letters(part)]
        marks = self._encode(".,")
        self.by_word = self._encode(" Ab\n cD.,") == np.array(alone, "<u4").tobytes() + marks

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, word: str) -> list[int]:
        return [x.id for x in self.tokenizer.model.tokenize(word)]

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(END_MARKS)
        if letters.isascii() and letters.isalpha():
            ids = np.array(self._letters(letters.lower()), "<u4").tobytes()
            if len(letters) < len(word):
                ids += self[word[len(letters) :]]
        else:
            ids = self._encode(word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self._encode(text)
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python process, which serves one task after another and keeps the words it knows."""
    return WordTokenizer(path)


class OpenWindows:
    """Windows by remaining capacity, in a segment tree that finds the tightest one with enough room."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.any = bytearray(2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        node = room + self.leaves
        while node and not self.any[node]:
            self.any[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the window with the least room of at least ``length``: its room and number."""
        node = length + self.leaves
        while not self.any[node]:
            while node & 1:  # a right child: what follows lies beyond its parent
                node >>= 1
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last leaf of this level
                return None
        while node < self.leaves:
            node = 2 * node + (not self.any[2 * node])
        room = node - self.leaves
        window = self.windows[room].pop()
        if not self.windows[room]:
            self.any[node] = 0
            while node > 1 and not self.any[node ^ 1]:
                node >>= 1
                self.any[node] = 0
        return room, window


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """The window and offset of each piece; the longest go first, each into the tightest window that has room."""
    placed = [(0, 0)] * len(lengths)
    windows, opened = OpenWindows(capacity), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        if (found := windows.take(lengths[i])) is None:
            found, opened = (capacity, opened), opened + 1
        room, window = found
        placed[i] = window, capacity - room
        if room > lengths[i]:
            windows.add(room - lengths[i], window)
    return placed


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 2, buffer_tokens: int = 1 << 22) -> DataFrame:
    """The pieces of all documents, placed in sequences of at most ``capacity`` tokens.

    A document is its text's ids and ``end_id``. Full windows are cut off
    documents that are longer than one; what remains is packed whole. Each
    task packs about ``buffer_tokens`` tokens at a time, so its memory does not
    grow with its input, and the windows left open are few for so many.

    Returns ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (the piece's place in its sequence). The
    pieces of a sequence follow one another from 0 without a gap. Null and
    empty texts are ``end_id`` alone; repeated rows are packed each; an empty
    table gives an empty result; columns other than ``doc_id`` and ``text``
    are ignored. ``tokenizer_path`` must exist on every executor.
    """

    def packed(pieces: list[tuple], first: int) -> Iterator[pa.RecordBatch]:
        places = best_fit_decreasing([p[2] for p in pieces], capacity)
        rows = [(*piece, first + window, offset) for piece, (window, offset) in zip(pieces, places)]
        schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
        for at in range(0, len(rows), 1000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[at : at + 1000]), schema.types)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = word_tokenizer(tokenizer_path), np.array([end_id], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 40
        pieces: list[tuple] = []
        waiting = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = tokenizer.encode((text.as_py() or b"").decode("utf-8", "replace")) + end
                size = len(ids) // 4
                for start in range(0, size, capacity):
                    part = ids[4 * start : 4 * (start + capacity)]
                    pieces.append((doc_id.as_py(), start, len(part) // 4, part, size))
                waiting += size
                if waiting >= buffer_tokens:
                    yield from packed(pieces, first)
                    first, pieces, waiting = first + len(pieces), [], 0
        if pieces:
            yield from packed(pieces, first)

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, PIECES)
