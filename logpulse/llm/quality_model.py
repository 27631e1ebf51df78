"""Quality classifier: word and character n-gram vectors, averaged per document, with a softmax on top."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors are kept for so many buckets; features are hashed into them.
BUCKETS = 1 << 18
#: Word features that a task remembers before it starts anew.
REMEMBERED_WORDS = 400_000
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def word_features(word: bytes) -> list[int]:
    """Buckets of a word and of every four bytes in a row of it, with marks at its ends."""
    marked = b"<" + word + b">"
    pieces = [marked[i : i + 4] for i in range(len(marked) - 3)]
    return [crc32(x) % BUCKETS for x in (marked, *pieces)]


def pair_features(words: np.ndarray) -> np.ndarray:
    """Buckets of neighbouring words, from the words' own buckets; equal neighbours share one."""
    a, b = words[:-1].astype(np.uint64), words[1:].astype(np.uint64)
    mixed = ((a * np.uint64(BUCKETS) + b + np.uint64(1)) * _PAIR) >> np.uint64(64 - 18)
    return np.where(a == b, 0, mixed).astype(np.int64)


def _document(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """A document's buckets and how often each occurs; bucket 1 marks its end, so none is without a feature."""
    words = [word_features(w) for w in (text or b"").split()]
    firsts = np.fromiter((w[0] for w in words), np.int64, len(words))
    flat = np.fromiter((x for w in words for x in w), np.int64)
    buckets, counts = np.unique(np.concatenate([flat, pair_features(firsts), [1]]), return_counts=True)
    return buckets.astype(np.int32), counts.astype(np.float32)


@dataclass
class QualityModel:
    """What scoring needs of the trained vectors: how far each bucket pulls the average towards label 1."""

    pull: np.ndarray

    @classmethod
    def fit(cls, texts: list[bytes | None], labels: list[int], width: int = 16, epochs: int = 4, rate: float = 2.0, seed: int = 7) -> QualityModel:
        """Stochastic gradient descent over documents in seeded order; without rows every score is 0.5."""
        rng = np.random.default_rng(seed)
        vectors = rng.uniform(-1 / width, 1 / width, (BUCKETS, width)).astype(np.float32)
        output = np.zeros((width, 2), np.float32)
        documents = [_document(x) for x in texts]
        steps, done = max(1, epochs * len(documents)), 0
        for _ in range(epochs):
            for i in rng.permutation(len(documents)):
                buckets, counts = documents[i]
                share = counts / counts.sum()
                mean = share @ vectors[buckets]
                odds = np.exp((logits := mean @ output) - logits.max())
                error = odds / odds.sum()
                error[labels[i]] -= 1
                step = rate * (1 - done / steps)
                back = output @ error
                output -= step * np.outer(mean, error)
                vectors[buckets] -= step * np.outer(share, back)
                done += 1
        return cls((vectors @ (output[:, 1] - output[:, 0])).astype(np.float64))


class Scorer(dict):
    """Scores whole texts with a model; as a dictionary it maps each word met so far to its place in the arrays below."""

    def __init__(self, model: QualityModel) -> None:
        self.pull = model.pull
        self.bucket_pull = model.pull.tolist()
        self._forget()

    def _forget(self) -> None:
        self.clear()
        self.sums, self.counts, self.firsts = array("d"), array("q"), array("q")

    def __missing__(self, word: bytes) -> int:
        features = word_features(word)
        self.sums.append(sum(map(self.bucket_pull.__getitem__, features)))
        self.counts.append(len(features))
        self.firsts.append(features[0])
        place = self[word] = len(self.sums) - 1
        return place

    def score(self, text: bytes | None) -> float:
        """Probability of label 1."""
        total, n = self.bucket_pull[1], 1
        if words := (text or b"").split():
            if len(self) > REMEMBERED_WORDS:
                self._forget()
            places = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
            pairs = pair_features(np.frombuffer(self.firsts, np.int64)[places])
            total += np.frombuffer(self.sums)[places].sum() + self.pull[pairs].sum()
            n += np.frombuffer(self.counts, np.int64)[places].sum() + len(pairs)
        return float(1 / (1 + np.exp(np.clip(-total / n, -500, 500))))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 2000, label: str = "quality") -> QualityModel:
    """Fit on the ``max_rows`` labelled documents that come first in a seeded order of their ids, or on all if fewer.

    Only these reach the driver. Rows whose id or label is null, and labels
    other than 0 and 1, take no part; of rows with equal ids one counts.
    """
    chosen = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")  # max_rows ids at most
    rows = sorted(texts.dropDuplicates(["doc_id"]).collect(), key=lambda r: r["doc_id"])
    return QualityModel.fit([r["text"] for r in rows], [r["label"] for r in rows])


def score_column(model: QualityModel, text: str = "text") -> Column:
    """Scores from 0 to 1 of whole texts; a null text counts as an empty one, which has the score of no words at all."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(model)
        for texts in batches:
            yield pd.Series([scorer.score(x) for x in texts], dtype="float64")

    return scores(F.col(text).cast("binary"))
