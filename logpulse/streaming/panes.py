"""Closing event-time windows of a stream: once at the watermark, or again for late messages until expiry.

Windows that close once spread their messages over buckets by a hash of their
id, so a busy minute is counted by many tasks. A bucket of a block of
consecutive windows is one key of Spark's state store
(``applyInPandasWithState``) and holds what has arrived for those still open. All buckets of a window close in the same micro-batch, and
the sink sums what they emit.

Windows that take late messages need their whole count for each pane. Tasks
count their messages per window first, so that a window, however busy, gets a
row from each task at most; the state of its block holds the running totals.

Late panes need two thresholds, ``end`` to fire and ``end + lateness`` to
expire, where Spark has one watermark. That one is set back by ``lateness +
size``, so Spark never drops a row of a window that has not expired; the
logical watermark ``W``, the latest event time of earlier micro-batches, is
``lateness + size`` ahead of it. In the first micro-batch with ``W >= end`` a
window emits what came in time, and from then on its new total whenever
messages come, until ``W`` reaches ``end + lateness`` and it is forgotten.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Buckets a window's messages are spread over, so a burst window is closed by several tasks. Each costs a call per block of windows.
DEFAULT_BUCKETS = 4
#: Consecutive windows in a row of state. With a row for each, a day of late messages would cost a call for each of its windows in every micro-batch.
WINDOWS_PER_STATE = 20
#: Distinct users of a window are counted exactly up to this number and estimated, within about 2 %, beyond it.
EXACT_USERS = 4096


def bucket_of(buckets: int) -> Column:
    return F.pmod(F.xxhash64("message_id"), F.lit(buckets)).alias("_bucket")


def block_of(size_seconds: int) -> Column:
    """The consecutive windows that share a row of state, numbered by time."""
    return F.floor(F.col("window_end_ms") / F.lit(WINDOWS_PER_STATE * size_seconds * 1000)).alias("_block")


def late_pane_function(size_seconds: int, lateness_seconds: int):
    """State function of a block of windows: for each, a pane for what came in time and one with the new total for each batch of late messages."""
    lateness_ms = lateness_seconds * 1000
    behind = lateness_ms + size_seconds * 1000

    def on_block(key, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        spark_watermark = int(state.getCurrentWatermarkMs())
        watermark = spark_watermark + behind if spark_watermark > 0 else -1
        held = {end: (total, fired) for end, total, fired in zip(*state.get)} if state.exists else {}
        arrived: dict[int, int] = {}
        for frame in [] if state.hasTimedOut else rows:
            for end, n in zip(frame["window_end_ms"].tolist(), frame["n"].tolist()):
                arrived[end] = arrived.get(end, 0) + n
        found, kept = [], []
        for end in sorted(held.keys() | arrived.keys()):
            (total, fired), new, ended = held.get(end, (0, False)), arrived.get(end, 0), watermark >= end
            if ended and not fired and total:
                found.append((total, end))
            if watermark < end + lateness_ms and total + new:
                if ended and new:
                    found.append((total + new, end))
                kept.append((end, total + new, ended))
        if kept:
            state.update(tuple(list(column) for column in zip(*kept)))
            due = min(end + lateness_ms if ended else end for end, _, ended in kept)
            state.setTimeoutTimestamp(max(due - behind - 1, spark_watermark))
        elif state.exists:
            state.remove()
        if found:
            yield pd.DataFrame(found, columns=["pageviews", "window_end_ms"])

    return on_block


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task code: a row for each window with the number of its rows."""
    counts: dict[int, list] = {}
    for batch in batches:
        ends = pc.struct_field(batch["window"], "end").cast(pa.int64()).to_numpy()
        for end, at, n in zip(*np.unique(ends, return_index=True, return_counts=True)):
            counts.setdefault(end, [batch["window"].slice(at, 1), 0])[1] += n
    for window, n in counts.values():
        yield pa.RecordBatch.from_arrays([window, pa.array([n])], ["window", "n"])


def late_panes(rows: DataFrame, size_seconds: int = 60, lateness_seconds: int = 86400) -> DataFrame:
    """Panes ``(pageviews, window_end)`` of each window: on time at the watermark, then running totals with late messages.

    ``rows`` holds one row per counted message with its tumbling ``window``,
    derived from an event time watermarked with :func:`watermark_delay`. The
    ``window`` column travels into the stateful step, with its schema, because
    it carries the watermark that event-time timeouts need.
    """
    windows = rows.select("window")
    return panes_of_counts(windows.mapInArrow(_count_windows, T.StructType([*windows.schema.fields, T.StructField("n", T.LongType())])), size_seconds, lateness_seconds)


def panes_of_counts(counted: DataFrame, size_seconds: int = 60, lateness_seconds: int = 86400) -> DataFrame:
    """:func:`late_panes` of messages that are already counted: ``n`` to a row, and one row or more to a ``window``.

    Without lateness a window has one pane at most, that of its messages on time.
    """
    keyed = counted.select(F.unix_millis(F.col("window.end")).alias("window_end_ms"), "window", "n")
    panes = keyed.select("*", block_of(size_seconds)).groupBy("_block").applyInPandasWithState(
        late_pane_function(size_seconds, lateness_seconds),
        outputStructType="pageviews long, window_end_ms long",
        stateStructType="ends array<long>, totals array<long>, fired array<boolean>",
        outputMode="append",
        timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )
    return panes.select("pageviews", F.timestamp_millis("window_end_ms").alias("window_end"))


def latest_totals(panes: DataFrame, totals: DataFrame) -> DataFrame:
    """The windows' latest counts ``(window_end, pageviews)`` after a micro-batch; a window's panes only grow."""
    return panes.select("window_end", "pageviews").unionByName(totals).groupBy("window_end").agg(F.max("pageviews").alias("pageviews"))


def closed_window_function(with_users: bool):
    """State function of a block of windows and a bucket, emitting each window once, at the first micro-batch whose watermark reaches its end.

    Rows that arrive in that batch or later are dropped as late. The state
    holds the running count and byte total of the windows that are still
    open and, when asked for, the smallest hashes of their users.
    """

    def on_bucket(key, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        spark_watermark = int(state.getCurrentWatermarkMs())
        held = {end: [count, total, users or []] for end, count, total, users in zip(*state.get)} if state.exists else {}
        closed = [(end, *held.pop(end)) for end in sorted(held) if 0 < spark_watermark and end <= spark_watermark]
        hashes: dict[int, list] = {}
        for frame in [] if state.hasTimedOut else rows:
            for end, n, num_bytes, users in zip(frame["window_end_ms"].tolist(), frame["n"].tolist(), frame["num_bytes"].tolist(), frame["users"]):
                if end > spark_watermark or spark_watermark <= 0:
                    sums = held.setdefault(end, [0, 0, []])
                    sums[0] += n
                    sums[1] += num_bytes
                    if with_users:
                        hashes.setdefault(end, [np.array(sums[2], np.int64)]).append(users)
        for end, found in hashes.items():
            held[end][2] = np.unique(np.concatenate(found))[:EXACT_USERS].tolist()
        if held:
            state.update((list(held), *(list(column) for column in zip(*held.values()))))
            state.setTimeoutTimestamp(max(min(held) - 1, spark_watermark))
        elif state.exists:
            state.remove()
        if closed:
            ends, counts, totals, users = zip(*closed)
            out = {"_k0": ends} | {f"_k{i}": [value] * len(closed) for i, value in enumerate(key[1:], 1)}
            yield pd.DataFrame(out | {"pageviews": counts, "total_bytes": totals, "users": users})

    return on_bucket


def _sum_up(names: list[str], with_users: bool):
    """Task code: one row for the rows of an Arrow batch that agree in ``names``, so that few rows reach the state function."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch]).append_column("row", pa.array(np.arange(batch.num_rows)))
            wanted = [("row", "min"), ("row", "count"), ("num_bytes", "sum"), *([("user", "distinct")] if with_users else [])]
            found = rows.drop_columns(["window"]).group_by(names, use_threads=False).aggregate(wanted).combine_chunks().to_batches()[0]
            users = found["user_distinct"] if with_users else pa.nulls(found.num_rows, pa.list_(pa.int64()))
            sums = [found["row_count"], pc.fill_null(found["num_bytes_sum"], 0), users]
            yield pa.RecordBatch.from_arrays([*(found[n] for n in names), batch["window"].take(found["row_min"]), *sums], [*names, "window", "n", "num_bytes", "users"])

    return run


def closed_window_partials(
    rows: DataFrame,
    keys: tuple[str, ...] = (),
    with_users: bool = False,
    buckets: int = DEFAULT_BUCKETS,
    size_seconds: int = 60,
) -> DataFrame:
    """Per window, ``keys`` and message bucket: count, bytes and users, emitted once when the window closes.

    ``rows`` holds one row per counted message with ``message_id``,
    ``window`` (derived from an event time watermarked with delay 0),
    ``num_bytes`` and ``user_id``. A row is late, and dropped, when the
    watermark of its own micro-batch has reached its window end. (Spark's
    built-in append-mode aggregation judges lateness by the previous
    micro-batch's watermark instead, which admits rows into windows that
    close in the same batch.)
    """
    key_cols = [F.unix_millis(F.col("window.end")).alias("window_end_ms"), *[F.col(k) for k in keys], bucket_of(buckets)]
    keyed = rows.select(*key_cols, "window", "num_bytes", F.xxhash64("user_id").alias("user"))
    names = ["window_end_ms", *keys, "_bucket"]
    types = dict(keyed.dtypes)
    out_schema = ", ".join(f"_k{i} {types[n]}" for i, n in enumerate(names))
    out_schema += ", pageviews long, total_bytes long, users array<long>"
    sums = [T.StructField("n", T.LongType()), T.StructField("num_bytes", T.LongType()), T.StructField("users", T.ArrayType(T.LongType()))]
    summed = keyed.mapInArrow(_sum_up(names, with_users), T.StructType([*keyed.select(*names, "window").schema.fields, *sums]))
    emitted = summed.select("*", block_of(size_seconds)).groupBy("_block", *names[1:]).applyInPandasWithState(
        closed_window_function(with_users),
        outputStructType=out_schema,
        stateStructType="ends array<long>, pageviews array<long>, total_bytes array<long>, users array<array<long>>",
        outputMode="append",
        timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )
    renamed = [F.col("_k0").alias("window_end_ms")] + [F.col(f"_k{i + 1}").alias(k) for i, k in enumerate(keys)]
    return emitted.select(*renamed, "pageviews", "total_bytes", "users")


def distinct_users(hashes: Column) -> Column:
    """Number of users from the smallest hashes of each bucket: all of them up to ``EXACT_USERS``, else estimated from their density."""
    smallest = F.sort_array(F.array_distinct(F.flatten(hashes)))
    share = (F.get(smallest, F.lit(EXACT_USERS - 1)).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(smallest) < EXACT_USERS, F.size(smallest)).otherwise(F.round((EXACT_USERS - 1) / share)).cast("long")


def combine_partials(partials: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum the bucket partials of the windows closed in one micro-batch (a batch DataFrame).

    Output: ``window_end``, the keys, ``pageviews``, ``total_bytes`` and
    ``unique_users``.
    """
    combined = partials.groupBy("window_end_ms", *keys).agg(
        F.sum("pageviews").cast("long").alias("pageviews"),
        F.sum("total_bytes").cast("long").alias("total_bytes"),
        distinct_users(F.collect_list("users")).alias("unique_users"),
    )
    return combined.select(
        F.timestamp_millis("window_end_ms").alias("window_end"), *keys, "pageviews", "total_bytes", "unique_users"
    )


def watermark_delay(size_seconds: int, lateness_seconds: int, tolerance_seconds: int = 0) -> str:
    """Watermark delay the late-pane operator needs: tolerance + lateness + window size."""
    return f"{tolerance_seconds + lateness_seconds + size_seconds} seconds"
