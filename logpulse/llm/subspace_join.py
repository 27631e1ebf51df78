"""Near-duplicate vectors by cosine: whoever is near in all dimensions is near in one of several small subspaces."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.candidates import groups, in_blocks
from logpulse.llm.top_products import is_finite, padded
from logpulse.operators.components import connected_components
from logpulse.sources.intermediate import stored

#: Rotated components are kept in steps of this size, so that all tasks measure a pair alike.
STEP = 2.0**-14
#: Vectors that meet in one task have about twice so many components at most. The larger a group, the fewer copies of a vector travel.
GROUP_COMPONENTS = 2**22


def _spread(vectors: DataFrame, width: int) -> np.ndarray:
    """The covariance of all unit vectors: ``width * width`` numbers, summed by the tasks."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            unit = np.column_stack([_unit(padded(batch["vector"], width)), np.ones(batch.num_rows)])
            total += unit.T @ unit
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "value": total.ravel()})

    total = np.zeros((width + 1) ** 2)
    for row in vectors.select("vector").mapInArrow(sums, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect():
        total[row["place"]] = row["value"]
    total = total.reshape(width + 1, width + 1)
    mean = total[:width, width] / max(total[width, width], 1)
    return total[:width, :width] / max(total[width, width], 1) - np.outer(mean, mean)


def _unit(matrix: np.ndarray) -> np.ndarray:
    largest = np.abs(matrix).max(axis=1, keepdims=True)  # first, so that no square over- or underflows
    matrix = matrix / largest
    return matrix / np.sqrt((matrix**2).sum(axis=1, keepdims=True))


class Subspaces:
    """A rotation along the axes on which vectors differ most, dealt in turn into blocks, and each block's distance budget.

    Squared distances add up over blocks. If the budgets add up to the squared
    distance that a pair may have, a near pair keeps to the budget of one
    block at least. A block's budget is in proportion to how far vectors spread
    in it, so all blocks tell vectors apart equally well.
    """

    def __init__(self, covariance: np.ndarray, min_cosine: float, blocks: int) -> None:
        spread, axes = np.linalg.eigh(covariance)
        order = np.argsort(-spread, kind="stable")
        self.axes, spread = axes[:, order], np.maximum(spread[order], 0) + 1e-9
        self.members = [np.arange(i, len(spread), blocks) for i in range(min(blocks, len(spread)))]
        # Two roundings shift a component's difference by a step at most, and a distance by this many.
        reach = np.sqrt(2 - 2 * min_cosine) / STEP + np.sqrt(len(spread)) + 1
        self.budgets = [int(np.ceil(reach**2 * spread[m].sum() / spread.sum())) for m in self.members]

    def turned(self, unit: np.ndarray) -> np.ndarray:
        return np.rint(unit @ self.axes / STEP).astype(np.int16)

    def within(self, a: np.ndarray, b: np.ndarray, block: int) -> np.ndarray:
        """Which pairs of rows keep to the block's budget; whole numbers, so the answer is the same everywhere."""
        own = self.members[block]
        return ((a[:, own].astype(np.int64) - b[:, own]) ** 2).sum(axis=1) <= self.budgets[block]

    def visits(self, turned: np.ndarray, block: int, dimensions: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Cells of a grid over the block's first axes in which vectors must be looked for: row numbers, cells and whether it is their own.

        A vector is at home in one cell. It visits the cells within reach that
        come behind its own, so two near vectors meet in one cell exactly.
        """
        side = 2 * int(np.ceil(np.sqrt(self.budgets[block])))
        places = turned[:, self.members[block][:dimensions]].astype(np.int64)
        own = places // side
        yield np.arange(len(own)), own, True
        below, above = places - own * side, (own + 1) * side - places
        paths = [(np.arange(len(own)), np.zeros(len(own), np.int64), own, np.zeros(len(own), np.int64))]
        for axis in range(own.shape[1]):  # each path has taken a step down, none or up on every axis so far
            longer = []
            for rows, used, cell, direction in paths:
                for step, gap in ((-1, below), (0, None), (1, above)):
                    distance = used if gap is None else used + gap[rows, axis] ** 2
                    fits = (distance <= self.budgets[block]) & ((direction > 0) | (step >= 0))
                    moved = cell[fits].copy()
                    moved[:, axis] += step
                    longer.append((rows[fits], distance[fits], moved, np.where(direction[fits] == 0, step, direction[fits])))
            paths = [p for p in longer if len(p[0])]
        yield from ((rows[d > 0], cell[d > 0], False) for rows, _, cell, d in paths)


def _meetings(spaces: Subspaces, width: int, dimensions: int, number: type):
    """Task code: a row for each vector, block and cell that it lives in or visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                vector = padded(part["vector"], width)
                turned = spaces.turned(_unit(vector))
                vectors, places = (pa.array([r.tobytes() for r in m], pa.binary()) for m in (vector.astype(number), turned))
                labels = part["label_hash"].to_numpy()
                for block in range(len(spaces.members)):
                    for rows, cell, home in spaces.visits(turned, block, dimensions):
                        if not len(rows):
                            continue
                        key = labels[rows].astype(np.uint64) + np.uint64(block)
                        for axis in range(cell.shape[1]):
                            key = (key ^ (key >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + cell[:, axis].astype(np.uint64)
                        take = pa.array(rows)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(key.view(np.int64)), *(part[c].take(take) for c in ("item", "copies", "label_hash")), pa.array(np.full(len(rows), block)), pa.array(np.full(len(rows), home)), vectors.take(take), places.take(take)],
                            ["key", "item", "copies", "label_hash", "block", "home", "vector", "turned"],
                        )

    return run


def _smallest_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that its links lead to."""
    low = np.arange(n)
    while True:
        before = low.copy()
        np.minimum.at(low, a, before[b])
        np.minimum.at(low, b, before[a])
        low = low[low]
        if (low == before).all():
            return low


def _links(spaces: Subspaces, width: int, min_cosine: float, number_type: type):
    """Task code: for the vectors of one cell how many others each links with, and one that it is connected to.

    A pair may meet in several blocks; it counts in the first whose budget it keeps to.
    """

    def links(group: pa.Table) -> pa.RecordBatch:
        crossed = group["low"][0].as_py() != group["high"][0].as_py()
        items, copies, labels, block, home, part = (group[c].to_numpy() for c in ("item", "copies", "label_hash", "block", "home", "part"))
        unit = _unit(np.frombuffer(b"".join(group["vector"].to_pylist()), number_type).reshape(-1, width).astype(float))
        turned = np.frombuffer(b"".join(group["turned"].to_pylist()), np.int16).reshape(-1, width)
        n, number, found = len(items), int(block[0]), []
        near = turned[:, spaces.members[number]].astype(float)
        size = (near**2).sum(axis=1)
        for at in range(0, n, 128):
            rows = slice(at, at + 128)
            apart = (-2 * near[rows]) @ near[at:].T
            apart += size[rows, None]
            apart += size[at:]
            a, b = np.divmod(np.flatnonzero(apart <= spaces.budgets[number]), n - at)
            a, b = a + at, b + at
            kept = (a < b) & (home[a] | home[b]) & (labels[a] == labels[b]) & (block[a] == block[b])
            if crossed:
                kept &= part[a] != part[b]
            a, b = a[kept], b[kept]
            for earlier in range(number):
                again = spaces.within(turned[a], turned[b], earlier)
                a, b = a[~again], b[~again]
            cosine = np.concatenate([np.einsum("ij,ij->i", unit[a[i : i + 50_000]], unit[b[i : i + 50_000]]) for i in range(0, len(a), 50_000)] or [np.zeros(0)])
            found.append((a[cosine >= min_cosine], b[cosine >= min_cosine]))
        a, b = (np.concatenate(x) for x in zip(*found))
        others = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
        linked = np.flatnonzero(others)
        return pa.RecordBatch.from_pydict({"item": items[linked], "others": others[linked].astype(np.int64), "reached": items[_smallest_reached(n, a, b)[linked]]})

    return lambda batches: (links(group) for group in groups(batches))


def near_vectors(vectors: DataFrame, min_cosine: float = 0.98, blocks: int = 2, group_size: int | None = None) -> DataFrame:
    """Group the vectors of each label by links between those with a cosine of at least ``min_cosine`` (above 0).

    Takes ``id`` (long), ``label`` and ``vector`` (an array of numbers) and returns a row for each row: ``id``, ``n_links`` (other rows it links with),
    ``component_id`` (the smallest id that links lead to, its own included)
    and ``kept`` (whether that is its own).

    Unit vectors are rotated and cut into ``blocks`` of a few dimensions. A
    near pair is near in one of them, where a grid brings it together; all
    candidates are then measured in full. Equal vectors take part as one, and
    cells with more than ``group_size`` are dealt over several tasks; pairs are
    counted where they meet and never written.

    Vectors that are null, zero or hold a null or non-finite component, and
    rows with a null label, link with nothing, nor do rows without an id, which
    have no component and are kept. Shorter vectors count as padded with zeros.
    Repeated rows count each. An empty table gives an empty result; other columns are ignored.
    """
    rows = vectors.select("id", F.xxhash64("label").alias("label_hash"), F.when(F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0), F.transform("vector", lambda x: x + 0)).alias("vector"))
    # Two hashes of 64 bits stand for a vector wherever its components are not needed.
    same = ["hash", "hash_2"]
    rows = rows.withColumn("hash", F.xxhash64("label_hash", "vector")).withColumn("hash_2", F.xxhash64(F.lit(1), "label_hash", "vector"))
    usable, alone = rows.where("vector is not null"), [F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept")]
    width, single = usable.agg(F.max(F.size("vector")), F.bool_and(F.forall("vector", lambda x: x == x.cast("float").cast("double")))).first()
    if width is None:
        return vectors.select("id", *alone)
    number, kind = (np.float32, "float") if single else (np.float64, "double")  # components from a table of floats travel as such
    packed = F.first(F.col("vector").cast(f"array<{kind}>")).alias("vector")
    distinct = stored(usable.groupBy(*same).agg(F.first("label_hash").alias("label_hash"), packed, F.min("id").alias("item"), F.count("*").alias("copies")), "distinct-vectors")
    largest = distinct.groupBy("label_hash").count().agg(F.max("count")).first()[0]
    group_size = group_size or max(1, GROUP_COMPONENTS // width)
    spaces = Subspaces(_spread(distinct, width), min_cosine, blocks)
    # About three cells hold most vectors along an axis.
    dimensions = max(1, min(len(spaces.members[-1]), round(np.log(largest / group_size) / np.log(3))))
    met = distinct.mapInArrow(_meetings(spaces, width, dimensions, number), "key long, item long, copies long, label_hash long, block long, home boolean, vector binary, turned binary")
    found = stored(in_blocks(met, group_size).mapInArrow(_links(spaces, width, min_cosine, number), "item long, others long, reached long"), "links")
    components = connected_components(found.select(F.col("item").alias("a"), F.col("reached").alias("b")))
    others = found.groupBy("item").agg(F.sum("others").alias("others"))
    groups_found = distinct.select(*same, "item", "copies").join(others, "item", "left").join(components, F.col("item") == F.col("node"), "left")
    told = groups_found.select(*same, (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "item").alias("component_id"))
    linked = usable.select("id", *same).join(told, same).select("id", "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
    return linked.unionByName(rows.where("vector is null").select("id", *alone))
