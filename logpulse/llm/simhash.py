"""Near-duplicate documents by 64-bit SimHash fingerprints, searched in BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.llm.candidates import Links, groups, in_blocks, link_batches, shared_keys
from logpulse.operators.components import connected_components
from logpulse.sources.intermediate import stored

#: Fingerprints that meet in one task, at most, are twice this number.
TREE_SIZE = 4096


def fingerprint(text: bytes | None, shingle_words: int = 4) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; 0 for a text without words.

    A-Z count as lower case and words end at ASCII white space. Every shingle
    of ``shingle_words`` words votes with its XXH64 (seed 42), as often as it
    occurs; shorter texts are one shingle. A bit is set if over half agree.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts.tolist(), ends[last:].tolist())
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, len(words) - last)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big", signed=True)


def fingerprint_column(text: Column | str, shingle_words: int = 4) -> Column:
    """``fingerprint`` of every row's whole text."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle_words) for x in texts], dtype="int64")

    return of(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


class BKTree:
    """Fingerprints in a tree whose children are keyed by their Hamming distance to the parent."""

    def __init__(self) -> None:
        self.top: tuple[int, int, dict] | None = None

    def add(self, value: int, item: int) -> None:
        node = self.top
        if node is None:
            self.top = (value, item, {})
            return
        while (child := node[2].get(distance := (value ^ node[0]).bit_count())) is not None:
            node = child
        node[2][distance] = (value, item, {})

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Items at most ``radius`` bits away: only edges that can lead to one are followed."""
        waiting = [self.top] if self.top else []
        while waiting:
            other, item, children = waiting.pop()
            distance = (value ^ other).bit_count()
            if distance <= radius:
                yield item
            if children:
                waiting += [child for key, child in children.items() if -radius <= key - distance <= radius]


def _band_keys(value: Column, max_bits: int) -> Column:
    """Keys of which two fingerprints at most ``max_bits`` apart share one at least.

    The 64 bits are cut into ``max_bits + 2`` bands. So many differing bits
    leave two bands untouched, so each pair of bands makes a key.
    """
    cuts = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    masks = [((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    pairs = enumerate(combinations(masks, 2))
    return F.array(*[F.xxhash64(F.lit(n), value.bitwiseAND(F.lit(signed(a | b)).cast("long"))) for n, (a, b) in pairs])


def _tree_links(max_bits: int):
    mask = (1 << 64) - 1

    def links(group: pa.Table) -> list[tuple[int, int]]:
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        rows = zip(group["part"].to_pylist(), group["value"].to_pylist(), group["item"].to_pylist())
        tree, found, others = BKTree(), Links(), []
        for part, value, item in rows:
            value &= mask
            if low == high:
                for near in tree.within(value, max_bits):
                    found.join(item, near)
                tree.add(value, item)
            elif part == low:
                tree.add(value, item)
            else:
                others.append((value, item))
        for value, item in others:
            for near in tree.within(value, max_bits):
                found.join(item, near)
        return found.found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return link_batches(links(group) for group in groups(batches))

    return run


def near_duplicates(docs: DataFrame, max_bits: int = 4, shingle_words: int = 4, tree_size: int = TREE_SIZE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``.

    Fingerprints link at ``max_bits`` differing bits or fewer, and
    ``component_id`` is the smallest ``doc_id`` that links reach. Equal
    fingerprints are one node, so copies cost nothing more. The shard trees
    hold the fingerprints that agree in two bands, which every link does
    somewhere; shards beyond ``tree_size`` are dealt over several tasks.

    Null, blank and empty texts have fingerprint 0 and link like any other.
    Rows with a null ``doc_id`` get the component of their fingerprint, which
    is null if no other row reaches it. Repeated rows come back repeated.
    An empty table gives an empty result; other columns are ignored.
    """
    printed = stored(docs.select("doc_id", fingerprint_column("text", shingle_words).alias("fingerprint")), "fingerprints")
    nodes = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("item"))
    keyed = nodes.where("item is not null").select(F.explode(_band_keys(F.col("fingerprint"), max_bits)).alias("key"), "item", F.col("fingerprint").alias("value"))
    near = stored(shared_keys(keyed), "bands")
    components = connected_components(in_blocks(near, tree_size).mapInArrow(_tree_links(max_bits), "a long, b long"))
    named = nodes.join(components, nodes["item"] == components["node"], "left")
    named = named.select("fingerprint", F.coalesce("component", "item").alias("component_id"))
    return printed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
