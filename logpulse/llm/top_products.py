"""Exact search for the largest inner products, with bounds that spare most of the arithmetic."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.sources.intermediate import stored

#: Parts into which blocks of vectors are dealt for the join with blocks of queries.
SHELVES = 64
_EXACT = 2.0**53


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its components are numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def padded(column: pa.Array, width: int) -> np.ndarray:
    """Arrays of numbers as the rows of a matrix, padded with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(column), width))
    matrix[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _blocks(vectors: DataFrame, width: int, rows: int) -> DataFrame:
    """Vectors packed as they come, ``rows`` to a block: ``ids``, ``matrix`` and the greatest ``length`` of one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                matrix = padded(part["vector"], width)
                ids = part["id"].to_numpy(zero_copy_only=False).astype(np.int64)
                longest = float(np.sqrt((matrix**2).sum(axis=1)).max())
                yield pa.RecordBatch.from_pydict({"ids": [ids.tobytes()], "matrix": [matrix.tobytes()], "length": [longest]})

    return vectors.select("id", "vector").mapInArrow(run, "ids binary, matrix binary, length double")


def _rotation(blocks: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of all vectors, those along which they reach furthest first."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for raw in batch["matrix"]:
                matrix = np.frombuffer(raw.as_buffer()).reshape(-1, width)
                total += matrix.T @ matrix
        yield pa.RecordBatch.from_pydict({"place": np.arange(width * width), "value": total.ravel()})

    summed = blocks.select("matrix").mapInArrow(products, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    square = np.zeros(width * width)
    for row in summed.collect():  # width * width numbers
        square[row["place"]] = row["value"]
    square = np.nan_to_num(square.reshape(width, width))
    return np.linalg.eigh(square / max(1.0, np.abs(square).max()))[1][:, ::-1]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two integer matrices, exact, held within 64 bits."""
    if np.sqrt((a**2).sum(axis=1).max(initial=0) * (b**2).sum(axis=1).max(initial=0)) < _EXACT:
        return np.einsum("ij,ij->i", a, b).astype(np.int64)
    exact = [sum(int(x) * int(y) for x, y in zip(p, q)) for p, q in zip(a, b)]
    return np.array([min(max(x, -(2**63)), 2**63 - 1) for x in exact], np.int64)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, floors: np.ndarray, rotation: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best vectors of a block for each query, as query numbers, vector numbers and scores.

    A query's products over the first quarter of the rotated axes are summed;
    Cauchy-Schwarz bounds what the other axes can add. Only pairs whose bound
    reaches the query's floor, a score that ``k`` vectors are known to have,
    are multiplied out.
    """
    head = max(1, queries.shape[1] // 4)
    turned_queries, turned = queries @ rotation, vectors @ rotation
    rest = lambda m: np.sqrt((m[:, head:] ** 2).sum(axis=1))
    length = lambda m: np.sqrt((m**2).sum(axis=1))
    bound = turned_queries[:, :head] @ turned[:, :head].T + np.outer(rest(turned_queries), rest(turned))
    bound += 1e-9 * np.outer(length(queries), length(vectors)) + 1e-6  # rounding never hides a pair
    q, v = np.nonzero((bound >= floors[:, None]) & (query_ids[:, None] != ids[None, :]))
    if 16 * len(q) > bound.size and length(queries).max() * length(vectors).max() < _EXACT:
        scores = (queries @ vectors.T)[q, v].astype(np.int64)  # so many pairs are cheaper all at once, and as exact
    else:
        scores = np.concatenate([_products(queries[q[i : i + 100_000]], vectors[v[i : i + 100_000]]) for i in range(0, len(q), 100_000)] or [np.array([], np.int64)])
    reached = scores >= floors[q]
    q, v, scores = q[reached], v[reached], scores[reached]
    order = np.lexsort((ids[v], ~scores, q))
    q, v, scores = q[order], v[order], scores[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return q[rank < k], v[rank < k], scores[rank < k]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = 1024) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner products, exactly.

    Both tables have ``id`` (long) and ``vector`` (an array of whole numbers as
    doubles). Vectors are sorted by length and packed into blocks, longest
    first. The first block gives each query a floor; a block of queries then
    meets the blocks whose longest vector can still reach one of its floors.
    Every block is bounded, so no task grows with the tables.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (long);
    ties go to the smaller id, and a vector with the query's id is left out.
    Fewer than ``k`` other vectors are all returned. Shorter vectors count as
    padded with zeros. Vectors that :func:`is_finite` rejects take no part. Of
    rows with equal ids the one with the smallest vector counts. Scores beyond
    64 bits are held at the limit. Empty tables give an empty result; other
    columns are ignored.
    """
    tidy = lambda t: t.where(F.col("id").isNotNull() & is_finite(F.col("vector"))).groupBy("id").agg(F.min("vector").alias("vector"))
    vectors, queries = tidy(vectors), tidy(queries)
    width = max(1, *(t.agg(F.max(F.size("vector"))).first()[0] or 0 for t in (vectors, queries)))
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    blocks = _blocks(stored(vectors.orderBy(length.desc(), "id"), "vectors"), width, block_rows)
    longest = blocks.agg(F.max_by(F.struct("ids", "matrix"), "length")).first()[0]  # tasks find it, one block reaches the driver
    result = "query_id long, vec_id long, score long"
    if longest is None:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rotation = _rotation(blocks, width)
    first, first_ids = np.frombuffer(longest["matrix"]).reshape(-1, width), np.frombuffer(longest["ids"], np.int64)

    def with_floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, matrix in zip(batch["ids"], batch["matrix"]):
                rows, own = np.frombuffer(matrix.as_buffer()).reshape(-1, width), np.frombuffer(ids.as_buffer(), np.int64)
                q, _, scores = best_in_block(rows, own, first, first_ids, np.full(len(rows), -np.inf), rotation, k)
                floors = np.full(len(rows), -np.inf)
                last = np.searchsorted(q, np.arange(len(rows)), "right") - 1
                full = np.bincount(q, minlength=len(rows)) == k
                floors[full] = scores[last[full]]
                lengths = np.sqrt((rows**2).sum(axis=1))
                reach = np.where(lengths > 0, (floors - 1) / np.maximum(lengths, 1e-300), -np.inf).min()
                yield pa.RecordBatch.from_pydict({"query_ids": [ids.as_py()], "queries": [matrix.as_py()], "floors": [floors.tobytes()], "reach": [float(reach)]})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, query_ids = (np.frombuffer(batch[c][row].as_buffer(), np.int64) for c in ("ids", "query_ids"))
                matrix, rows = (np.frombuffer(batch[c][row].as_buffer()).reshape(-1, width) for c in ("matrix", "queries"))
                q, v, scores = best_in_block(rows, query_ids, matrix, ids, np.frombuffer(batch["floors"][row].as_buffer()), rotation, k)
                yield pa.RecordBatch.from_pydict({"query_id": query_ids[q], "vec_id": ids[v], "score": scores})

    asked = _blocks(queries, width, block_rows).mapInArrow(with_floors, "query_ids binary, queries binary, floors binary, reach double")
    asked = asked.withColumn("shelf", F.explode(F.sequence(F.lit(0), F.lit(SHELVES - 1))))
    shelved = blocks.withColumn("shelf", F.pmod(F.xxhash64("ids"), F.lit(SHELVES)).cast("int"))
    # Packed vectors look small on disk; without the hint, Spark may gather them all in the driver to broadcast them.
    met = shelved.join(asked.hint("merge"), "shelf").where("length * (1 + 1e-9) >= reach").select("ids", "matrix", "query_ids", "queries", "floors")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = met.mapInArrow(search, result).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
