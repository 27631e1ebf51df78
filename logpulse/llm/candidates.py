"""Rows that share a key: which keys hold candidates, and how large groups are split over tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_keys(rows: DataFrame) -> DataFrame:
    """The distinct rows whose ``key`` also occurs with another ``item``.

    ``rows`` has long columns ``key`` and ``item``, and others that follow
    from ``item``. Rows are sorted by key on their way, so a task looks at one
    row and its neighbours only, however many rows share a key.
    """

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last distinct row, and whether its predecessor has its key
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            had = False
            if held is not None:
                table, had = pa.concat_tables([held[0], table]), held[1]
            key, item = table["key"].to_numpy(), table["item"].to_numpy()
            new = np.append(True, (key[1:] != key[:-1]) | (item[1:] != item[:-1]))
            table, key = table.filter(pa.array(new)), key[new]
            same = key[1:] == key[:-1]
            before = np.append(had, same)
            shared = before[:-1] | same
            yield from table.slice(0, len(key) - 1).filter(pa.array(shared)).combine_chunks().to_batches()
            held = table.slice(len(key) - 1).combine_chunks(), bool(before[-1])
        if held is not None and held[1]:
            yield from held[0].to_batches()

    return rows.repartition("key").sortWithinPartitions("key", "item").mapInArrow(neighbours, rows.schema)


def in_blocks(rows: DataFrame, size: int) -> DataFrame:
    """Deal the rows of each ``key`` into groups of about ``2 * size`` at most, in which every two of them meet once.

    A key with up to ``size`` rows is one group. The rows of a larger one are
    hashed into parts; ``low`` and ``high`` name the two parts that meet in a
    group and ``part`` the row's own. The result is sorted by group.
    """
    large = rows.groupBy("key").count().where(F.col("count") > size).select("key", F.ceil(F.col("count") / size).alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    # At most one key in ``size`` rows is large: told to all tasks, they spare the rows a shuffle.
    dealt = rows.join(F.broadcast(large), "key", "left").withColumn("part", F.pmod(F.xxhash64("item"), parts)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    dealt = dealt.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("parts", "other")
    return dealt.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "item")


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The groups of ``in_blocks`` that have two rows or more, one table each."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held:
            table = pa.concat_tables([*held, table]).combine_chunks()
        names = [table[c].to_numpy() for c in ("key", "low", "high")]
        cuts = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in names])) + 1
        edges = [0, *cuts.tolist()]
        for start, end in zip(edges, edges[1:]):
            if end - start > 1:
                yield table.slice(start, end - start)
        held = [table.slice(edges[-1])]
    if held and held[0].num_rows > 1:
        yield held[0]


class Links:
    """Union-find over the items of one group: it keeps a link only where it joins two sets."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}
        self.found: list[tuple[int, int]] = []

    def root(self, item: int) -> int:
        parent = self.parent
        while (above := parent.setdefault(item, item)) != item:
            parent[item] = item = parent.setdefault(above, above)
        return item

    def joined(self, a: int, b: int) -> bool:
        return self.root(a) == self.root(b)

    def join(self, a: int, b: int) -> None:
        if (x := self.root(a)) != (y := self.root(b)):
            self.parent[x] = y
            self.found.append((a, b))


def link_batches(found: Iterator[list[tuple[int, int]]]) -> Iterator[pa.RecordBatch]:
    """Links as Arrow batches of columns ``a`` and ``b``."""
    waiting: list[tuple[int, int]] = []
    for links in found:
        waiting += links
        if len(waiting) >= 10_000:
            yield _batch(waiting)
            waiting = []
    if waiting:
        yield _batch(waiting)


def _batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links)
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
