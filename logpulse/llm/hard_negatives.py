"""Hard negatives: for an anchor and a positive, the best vectors of other labels that are safely worse than the positive."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.llm.top_products import is_finite
from logpulse.sources.intermediate import stored

#: Dimensions and bits of each that the curve runs through.
CURVE_AXES, CURVE_BITS = 6, 10
#: Anchors that are searched together, blocks whose zone maps lie side by side, and blocks that one task reads for the same anchors.
ANCHORS, SHELF, SLICE = 256, 256, 64
_NONE, _MOST = -(2**63), 2**63 - 1
#: Blocks of vectors, with the bounds of each dimension, and packs of anchors, with the bounds of their windows, have the same columns.
BLOCKS = "number long, ids binary, labels binary, matrix binary, low binary, high binary"


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Where points with whole coordinates below ``2 ** bits`` lie on the Hilbert curve: neighbours on it are neighbours in space."""
    axes = [column.copy() for column in points.T.astype(np.int64)]
    for bit in range(bits - 1, 0, -1):  # undo the turns that the curve takes at each size
        rest = (1 << bit) - 1
        for axis in axes:
            turned = (axis >> bit & 1).astype(bool)
            swapped = np.where(turned, 0, (axes[0] ^ axis) & rest)
            axes[0] ^= np.where(turned, rest, swapped)
            if axis is not axes[0]:
                axis ^= swapped
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    flips = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    index = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (axis ^ flips) >> bit & 1
    return index


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    matrix = np.zeros((len(column), width))
    for line, vector in zip(matrix, column):
        line[: len(vector)] = vector.values.to_numpy(zero_copy_only=False)
    return matrix


def _ranges(vectors: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest value of every dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = _matrix(batch["vector"], width)
                yield pa.RecordBatch.from_pydict({"axis": np.arange(width), "low": matrix.min(axis=0), "high": matrix.max(axis=0)})

    found = vectors.select("vector").mapInArrow(run, "axis long, low double, high double").groupBy("axis").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    low, high = np.zeros(width), np.zeros(width)
    for row in found.collect():  # width rows
        low[row["axis"]], high[row["axis"]] = row["low"], row["high"]
    return low, high


def _along_curve(vectors: DataFrame, width: int) -> DataFrame:
    """Add ``curve``, the place of a vector on a Hilbert curve through the dimensions with the widest range."""
    low, high = _ranges(vectors, width)
    with np.errstate(over="ignore"):
        axes = np.argsort(low - high, kind="stable")[:CURVE_AXES]
    steps = (1 << CURVE_BITS) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            half = _matrix(batch["vector"], width)[:, axes] / 2
            share = (half - low[axes] / 2) / np.maximum(high[axes] / 2 - low[axes] / 2, 1e-300)
            index = hilbert_index(np.clip(share * steps, 0, steps).astype(np.int64), CURVE_BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(index)], [*batch.schema.names, "curve"])

    return vectors.mapInArrow(run, "id long, label long, vector array<double>, anchor boolean, curve long")


def _blocks(sorted_vectors: DataFrame, width: int, rows: int) -> DataFrame:
    """Vectors in blocks of ``rows`` as they come, each with its zone map: the least and greatest value of every dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                matrix = _matrix(part["vector"], width)
                anchors = part["anchor"].to_numpy(zero_copy_only=False).astype(bool)
                labels = part["label"].to_numpy()
                columns = [number, part["id"].to_numpy().tobytes(), labels.tobytes(), matrix.tobytes(), matrix.min(axis=0).tobytes(), matrix.max(axis=0).tobytes(), int(labels.min()), int(labels.max()), anchors.tobytes()]
                yield pa.RecordBatch.from_arrays([pa.array([c]) for c in columns], ["number", "ids", "labels", "matrix", "low", "high", "first_label", "last_label", "anchors"])
                number += 1

    return sorted_vectors.mapInArrow(run, BLOCKS + ", first_label long, last_label long, anchors binary")


class Block:
    """Rows of a block or a pack as arrays."""

    def __init__(self, row: dict, width: int) -> None:
        self.number = row["number"]
        self.ids, self.labels = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["labels"], np.int64)
        self.matrix = np.frombuffer(row["matrix"]).reshape(-1, width)
        self.low, self.high = row["low"], row["high"]


class Search:
    """The best scores that a pack's anchors reach within their windows, kept while blocks pass by."""

    def __init__(self, pack: Block, same_label: bool, k: int) -> None:
        self.pack, self.same, self.k = pack, same_label, k
        self.low, self.high = (np.frombuffer(x, np.int64).reshape(len(pack.ids), -1) for x in (pack.low, pack.high))
        self.scores = np.full((*self.low.shape, k), _NONE)
        self.found = np.full_like(self.scores, _MOST)
        self.up, self.down = np.maximum(pack.matrix, 0), np.minimum(pack.matrix, 0)

    def bounds(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Interval arithmetic: what each anchor's score with vectors between ``low`` and ``high`` is at least and at most."""
        slack = 1e-9 * np.abs(self.pack.matrix) @ np.maximum(np.abs(low), np.abs(high)) + 1
        return self.up @ low + self.down @ high - slack, self.up @ high + self.down @ low + slack

    def wants(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which anchors have a window that a block with this zone map can still serve."""
        least, most = self.bounds(low, high)
        floor = np.maximum(self.low, self.scores[:, :, -1])
        return ((self.low <= self.high) & (least[:, None] <= self.high) & (most[:, None] >= floor)).any(axis=1)

    def read(self, block: Block) -> None:
        order = np.argsort(block.ids, kind="stable")
        ids, labels = block.ids[order], block.labels[order]
        scores = exact_products(self.pack.matrix, block.matrix[order])
        scores[((self.pack.labels[:, None] == labels) != self.same) | (self.pack.ids[:, None] == ids)] = _NONE
        order = np.argsort(~scores, axis=1, kind="stable")  # highest first, ties by id
        scores = np.pad(np.take_along_axis(scores, order, 1), ((0, 0), (0, self.k)), constant_values=_NONE)
        ids = np.pad(ids[order], ((0, 0), (0, self.k)), constant_values=_MOST)
        for window in range(self.low.shape[1]):
            first = (scores > self.high[:, window, None]).sum(axis=1)
            places = np.minimum(first[:, None] + np.arange(self.k), scores.shape[1] - 1)
            new, new_ids = np.take_along_axis(scores, places, 1), np.take_along_axis(ids, places, 1)
            outside = new < np.maximum(self.low[:, window, None], _NONE + 1)
            new, new_ids = np.where(outside, _NONE, new), np.where(outside, _MOST, new_ids)
            both, both_ids = np.hstack([self.scores[:, window], new]), np.hstack([self.found[:, window], new_ids])
            best = np.lexsort((both_ids, ~both), axis=1)[:, : self.k]
            self.scores[:, window], self.found[:, window] = np.take_along_axis(both, best, 1), np.take_along_axis(both_ids, best, 1)

    def result(self) -> pa.RecordBatch:
        anchor, window, place = np.nonzero(self.scores > _NONE)
        at = anchor, window, place
        columns = [np.full(len(anchor), self.pack.number), self.pack.ids[anchor], anchor, window, self.found[at], self.scores[at]]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["pack", "anchor_id", "place", "window", "vec_id", "score"])


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of rows of two matrices of whole numbers, held within 64 bits."""
    if np.sqrt((a**2).sum(axis=1).max(initial=0)) * np.sqrt((b**2).sum(axis=1).max(initial=0)) < 2.0**53:
        return (a @ b.T).astype(np.int64)
    whole = lambda m: np.array([[int(x) for x in row] for row in m], object)
    return np.clip(whole(a) @ whole(b).T, _NONE + 1, _MOST).astype(np.int64)


def _packs(blocks: DataFrame, width: int, k: int) -> DataFrame:
    """The anchors of all blocks, packed. What an anchor finds in its own block is a floor for its ``k`` positives."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        number = TaskContext.get().partitionId() << 32

        def packed() -> pa.RecordBatch:
            ids, labels, matrix, floors = (np.concatenate(x) for x in zip(*held))
            columns = [number, ids.tobytes(), labels.tobytes(), matrix.tobytes(), floors.tobytes(), np.full(len(ids), _MOST).tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([c]) for c in columns], ["number", "ids", "labels", "matrix", "low", "high"])

        for batch in batches:
            for row in batch.to_pylist():
                chosen = np.flatnonzero(np.frombuffer(row["anchors"], bool))
                block = Block(row, width)
                for at in range(0, len(chosen), ANCHORS):
                    some = chosen[at : at + ANCHORS]
                    mine = (block.ids[some], block.labels[some], block.matrix[some])
                    open_windows = {"low": np.full(len(some), _NONE).tobytes(), "high": np.full(len(some), _MOST).tobytes()}
                    search = Search(Block({"number": 0, "ids": mine[0].tobytes(), "labels": mine[1].tobytes(), "matrix": mine[2].tobytes()} | open_windows, width), True, k)
                    search.read(block)
                    if held and sum(len(h[0]) for h in held) + len(some) > ANCHORS:
                        yield packed()
                        held.clear()
                        number += 1
                    held.append((*mine, search.scores[:, 0, -1]))
        if held:
            yield packed()

    return blocks.mapInArrow(run, BLOCKS)


def _needed(packs: DataFrame, blocks: DataFrame, count: int, width: int, same_label: bool) -> DataFrame:
    """The blocks that each pack must read, told from zone maps alone: ``pack``, ``number`` and ``most``, the highest score that may come of it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                search, found = Search(Block(row, width), same_label, 1), []
                for zone in row["zones"]:
                    low, high = np.frombuffer(zone["low"]), np.frombuffer(zone["high"])
                    wants = search.wants(low, high)
                    if same_label:
                        wants &= (search.pack.labels >= zone["first_label"]) & (search.pack.labels <= zone["last_label"])
                    elif zone["first_label"] == zone["last_label"]:
                        wants &= search.pack.labels != zone["first_label"]
                    if wants.any():
                        found.append((row["number"], zone["number"], float(search.bounds(low, high)[1][wants].max())))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["pack", "number", "most"])

    shelves = -(-count // SHELF)
    zones = blocks.groupBy(F.pmod(F.xxhash64("number"), F.lit(shelves)).alias("shelf")).agg(F.collect_list(F.struct("number", "low", "high", "first_label", "last_label")).alias("zones"))
    asked = packs.withColumn("shelf", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shelves - 1).cast("long"))))
    return asked.join(zones, "shelf").drop("shelf").mapInArrow(run, "pack long, number long, most double")


def _searched(packs: DataFrame, blocks: DataFrame, count: int, width: int, same_label: bool, k: int) -> DataFrame:
    """The best ``k`` vectors in each window of each anchor: ``pack``, ``anchor_id``, ``place``, ``window``, ``vec_id`` and ``score``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["is_pack"]:
                    if search:
                        yield search.result()
                    search = Search(Block(row, width), same_label, k)
                elif search.wants(np.frombuffer(row["low"]), np.frombuffer(row["high"])).any():
                    search.read(Block(row, width))
        if search:
            yield search.result()

    needed = stored(_needed(packs, blocks, count, width, same_label).withColumn("slice", F.pmod(F.xxhash64("number"), F.lit(-(-count // SLICE)))), "needed-blocks")
    columns = ["pack", "slice", "is_pack", "most", "number", "ids", "labels", "matrix", "low", "high"]
    read = blocks.join(needed, "number").withColumn("is_pack", F.lit(False)).select(*columns)
    asking = packs.withColumn("pack", F.col("number")).join(needed.select("pack", "slice").distinct(), "pack")
    # A task gets a pack and then its blocks, the most promising first, so that later ones can often be passed over.
    dealt = read.unionByName(asking.withColumns({"is_pack": F.lit(True), "most": F.lit(0.0)}).select(*columns)).repartition("pack", "slice")
    dealt = dealt.sortWithinPartitions("pack", "slice", F.desc("is_pack"), F.desc("most"), "number")
    found = dealt.mapInArrow(run, "pack long, anchor_id long, place long, window long, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90, block_rows: int = 512) -> DataFrame:
    """For each anchor and each of its positives, up to ``negatives`` vectors of other labels.

    Takes ``id`` (long), ``label``, ``vector`` (an array of whole numbers as
    doubles) and ``anchor`` (boolean). Scores are inner products, higher ones
    first, ties by smaller id. An anchor's positives are the first
    ``positives`` other rows of its label; a negative's score lies between
    ``least_percent`` and ``most_percent`` of the positive's.

    Vectors are written to blocks in the order of label and Hilbert curve, with
    the range of every dimension. From these ranges follows what a block's
    scores can be, and only blocks that may serve a window of some anchor are
    joined with it.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (int, from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``. Fewer vectors
    than asked for are all returned; a negative positive score has no
    negatives. Rows with a null id or label or an unusable vector (see
    :func:`logpulse.llm.top_products.is_finite`) take no part, a null
    ``anchor`` is none, and of rows with equal ids the smallest counts. Shorter
    vectors count as padded with zeros, and scores beyond 64 bits are held at
    the limit. An empty table gives an empty result; other columns are ignored.
    """
    row = F.struct(F.xxhash64("label").alias("label"), "vector", F.coalesce("anchor", F.lit(False)).alias("anchor"))
    usable = vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("vector")))
    tidy = stored(usable.groupBy("id").agg(F.min(row).alias("row")).select("id", "row.*"), "vectors")
    width = max(1, tidy.agg(F.max(F.size("vector"))).first()[0] or 0)
    held = stored(_blocks(_along_curve(tidy, width).orderBy("label", "curve", "id"), width, block_rows), "vector-blocks")
    count = held.count()
    if not count:
        return vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    blocks = held.drop("anchors")
    packs = stored(_packs(held, width, positives), "anchors")
    chosen = stored(_searched(packs, blocks, count, width, True, positives), "positives")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack in batch.to_pylist():
                low, high = np.full((len(pack["ids"]) // 8, positives), _MOST), np.full((len(pack["ids"]) // 8, positives), _NONE)
                for p in pack.pop("positives"):
                    at = p["place"], p["rank"] - 1
                    low[at], high[at] = -(-least_percent * p["score"] // 100), most_percent * p["score"] // 100
                pack |= {"low": low.tobytes(), "high": high.tobytes()}
                yield pa.RecordBatch.from_pylist([pack])

    with_positives = packs.join(chosen.groupBy(F.col("pack").alias("number")).agg(F.collect_list(F.struct("place", "rank", "score")).alias("positives")), "number")
    asking = stored(with_positives.mapInArrow(windows, BLOCKS), "windows")
    found = _searched(asking, blocks, count, width, False, negatives)
    told = chosen.select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    named = found.select("anchor_id", "window", "rank", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")).join(told, ["anchor_id", "window"])
    return named.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
