"""Lines that repeat across documents, exactly or up to a few edits."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.candidates import Links, groups, in_blocks, link_batches, shared_keys
from logpulse.operators.components import connected_components
from logpulse.sources.intermediate import stored

#: Lines that meet in one task, at most, are twice this number.
GROUP_SIZE = 512
WHITE_SPACE = " \t\r\x0b\x0c"
#: Characters that a line needs for each edit that it may be away from another.
CHARS_PER_EDIT = 20


def segments(length: int, pieces: int) -> list[tuple[int, int]]:
    """Start and size of each of ``pieces`` segments of nearly equal size that make up a line."""
    small, larger = divmod(length, pieces)
    sizes = [small] * (pieces - larger) + [small + 1] * larger
    return [(sum(sizes[:i]), size) for i, size in enumerate(sizes)]


def probes(length: int, max_edits: int, chars_per_edit: int = 1) -> list[tuple[int, int, int, int]]:
    """Substrings by which a line finds itself and the lines up to ``max_edits`` shorter.

    Each is (length of the other line, number of its segment, start in this
    line, size). The other line, the shorter one, may have an edit for every
    ``chars_per_edit`` characters. Cut into one segment more than that, it has
    one that survives so many edits, and the edits before and after it bound
    how far it can have moved.
    """
    found = []
    for other in range(max(1, length - max_edits), length + 1):
        shift, edits = length - other, min(max_edits, other // chars_per_edit)
        if not edits or shift > edits:
            continue  # only equal lines
        for i, (start, size) in enumerate(segments(other, edits + 1)):
            left = max(start - i, start + shift - (edits - i), 0)
            right = min(start + i, start + shift + (edits - i), length - size)
            found += [(other, i, at, size) for at in range(left, right + 1)]
    return found


def _common(a: str, b: str) -> int:
    """How many characters the beginnings of two texts share."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def within_edits(a: str, b: str, limit: int) -> bool:
    """Whether ``limit`` edits of a character or fewer turn one text into the other.

    Only the band of the distance table that so few edits can reach is kept,
    a row as one number for each edit count ``e``: bit ``d + limit`` of
    ``reach[e]`` says that the first ``i`` characters of ``a`` become the
    first ``i + d`` of ``b`` in at most ``e`` edits.
    """
    if abs(len(a) - len(b)) > limit:
        return False
    same = _common(a, b)
    a, b = a[same:], b[same:]
    same = _common(a[::-1], b[::-1])
    a, b = a[: len(a) - same], b[: len(b) - same]
    band = (2 << 2 * limit) - 1
    places: dict[str, int] = {}
    for j, c in enumerate(b):
        places[c] = places.get(c, 0) | 1 << j + limit
    reach = [((2 << e) - 1) << limit for e in range(limit + 1)]
    for i, c in enumerate(a):
        equal = places.get(c, 0) >> i
        rows = [reach[0] & equal]
        for e in range(1, limit + 1):
            rows.append((reach[e] & equal | reach[e - 1] | reach[e - 1] >> 1 | rows[-1] << 1) & band)
        reach = rows
        if not reach[limit]:
            return False
    return bool(reach[limit] >> len(b) - len(a) + limit & 1)


def _substring_keys(max_edits: int, chars_per_edit: int):
    """Task code: a row for each probe of every line, lines that repeat within a batch taken once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        plans = lru_cache(maxsize=4096)(lambda length: [(other * (max_edits + 1) + i, at, at + size) for other, i, at, size in probes(length, max_edits, chars_per_edit)])
        for batch in batches:
            keys, items = array("Q"), array("Q")
            for raw in set(batch["line"].to_pylist()):
                line = raw.decode("utf-8", "replace")
                found = [digest(line[a:b], seed) for seed, a, b in plans(len(line))]
                keys.extend(found)
                items.extend([digest(raw, 42)] * len(found))
            columns = [pa.array(np.frombuffer(x, np.int64)) for x in (keys, items)] if keys else [pa.array([], pa.int64())] * 2
            yield pa.RecordBatch.from_arrays(columns, ["key", "item"])

    return run


def _edit_links(max_edits: int, chars_per_edit: int):
    def links(group: pa.Table) -> list[tuple[int, int]]:
        crossed = group["low"][0].as_py() != group["high"][0].as_py()
        rows = list(zip(group["part"].to_pylist(), group["item"].to_pylist(), group["line"].to_pylist()))
        found = Links()
        for n, (part, item, line) in enumerate(rows):
            for other_part, other, other_line in rows[:n]:
                if crossed and part == other_part or found.joined(item, other):
                    continue
                if within_edits(line, other_line, min(max_edits, min(len(line), len(other_line)) // chars_per_edit)):
                    found.join(item, other)
        return found.found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return link_batches(links(group) for group in groups(batches))

    return run


def _lines(docs: DataFrame) -> DataFrame:
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).where(F.col("line") != "")
    return lines.withColumn("item", F.xxhash64("line"))


def _classes(docs: DataFrame, max_edits: int, chars_per_edit: int, group_size: int = GROUP_SIZE) -> DataFrame:
    """Every line that isn't blank: its ``place``, the ``first`` place of its class and the lines in the class, ``copies``."""
    lines = _lines(docs)
    longer = lines.where(F.char_length("line") >= chars_per_edit)
    keyed = longer.select(F.col("line").cast("binary").alias("line")).mapInArrow(_substring_keys(max_edits, chars_per_edit), "key long, item long")
    near = stored(shared_keys(keyed), "substrings")
    compared = stored(near.join(longer.select("item", "line").distinct(), "item"), "compared")
    classes = connected_components(in_blocks(compared, group_size).mapInArrow(_edit_links(max_edits, chars_per_edit), "a long, b long"))
    placed = lines.select("doc_id", "text_id", "line_no", "item").join(classes, F.col("item") == F.col("node"), "left")
    placed = stored(placed.select(F.struct("doc_id", "line_no", "text_id").alias("place"), F.coalesce("component", "item").alias("class")), "lines")
    first = placed.groupBy("class").agg(F.min("place").alias("first"), F.count("*").alias("copies"))
    return placed.join(first, "class").select("place", "first", "copies")


def line_classes(docs: DataFrame, max_edits: int = 2, chars_per_edit: int = CHARS_PER_EDIT, group_size: int = GROUP_SIZE) -> DataFrame:
    """Every line that isn't blank, with the first line of its class.

    Lines are compared without white space at their ends. They link if they
    are equal or few edits apart: one for every ``chars_per_edit`` characters
    of the shorter line, ``max_edits`` at most. A class is all that links
    reach. The result has ``doc_id``, ``line_no`` (from 0), ``first_doc_id`` and
    ``first_line_no`` (the smallest of the class) and ``copies``, the lines in
    the class. A class of one line names itself.

    Equal lines are one node of the search, known by a 64-bit hash. Longer
    groups of lines with a common substring are dealt over several tasks.
    Null and empty texts and blank lines give no row. Rows with equal
    ``doc_id`` count as separate lines. An empty table gives an empty result;
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    found = _classes(docs, max_edits, chars_per_edit, group_size)
    return found.select("place.doc_id", "place.line_no", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_no").alias("first_line_no"), "copies")


def without_repeated_lines(docs: DataFrame, max_edits: int = 2, chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """``docs`` with each class of lines kept where it comes first only.

    Documents that lose their last line with a character go; those that had
    none before stay. Columns and other lines are unchanged. Null ids come
    before all others. Different texts with one id are different documents;
    rows equal in id and text are one, so they keep the same lines.
    """
    later = _classes(docs, max_edits, chars_per_edit).where(~F.col("place").eqNullSafe(F.col("first")))
    gone = later.groupBy("place.doc_id", "place.text_id").agg(F.collect_set("place.line_no").alias("gone"))
    row = F.col("row")
    same = row["doc_id"].eqNullSafe(F.col("doc_id")) & (F.xxhash64(row["text"]) == F.col("text_id"))
    joined = docs.select(F.struct("*").alias("row")).join(gone, same, "left")
    lines = F.split(row["text"], "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
    text = F.array_join(F.transform(F.array(lines), lambda all_lines: F.transform(left, lambda i: F.get(all_lines, i)))[0], "\n")
    cut = joined.withColumn("text", F.when(F.col("gone").isNull(), row["text"]).otherwise(text))
    kept = cut.where(F.col("gone").isNull() | (F.btrim("text", F.lit(WHITE_SPACE + "\n")) != ""))
    return kept.select(*[F.col("text") if name == "text" else row[name].alias(name) for name in docs.columns])
