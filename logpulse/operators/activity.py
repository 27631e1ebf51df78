"""User activity: spans, sessions and gaps in overall traffic.

Sessionisation and gap finding are ordered computations. Both are written so
that no task ever holds one user's (or the whole stream's) rows: work is first
split by time bucket, then only small per-bucket summaries are stitched in
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions.windows import tumbling


def activity_span(df: DataFrame, ts_col: str) -> DataFrame:
    """Per user: first and last event time and the number of distinct active minutes."""
    return df.groupBy("user_id").agg(
        F.min(ts_col).alias("first_seen"),
        F.max(ts_col).alias("last_seen"),
        F.countDistinct(tumbling(F.col(ts_col), 60)["start"]).alias("active_minutes"),
    )


def sessions(df: DataFrame, ts_col: str, gap_minutes: int = 30, bucket_seconds: int = 3600) -> DataFrame:
    """Split each user's events into sessions: a gap of more than ``gap_minutes`` starts a new one.

    Exactly ``gap_minutes`` between two events continues the session; equal
    times and repeated events stay in one session and each count.

    Stage 1 runs Spark's ``session_window`` per (user, time bucket), so a user
    who makes a large share of all requests is spread over many tasks.
    ``session_window`` closes a session when the next event is at or after
    ``last + gap``; the gap is widened by one microsecond so that an event
    exactly ``gap_minutes`` later still joins. Stage 2 stitches the
    per-bucket pieces of each user in time order; it sees at most one piece
    per session and bucket, never individual events.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    bucketed = df.select(
        "user_id",
        F.col(ts_col).alias("ts"),
        F.floor(F.unix_micros(F.col(ts_col)) / F.lit(bucket_seconds * 1_000_000)).alias("bucket"),
    )
    pieces = bucketed.groupBy(
        "user_id", "bucket", F.session_window("ts", f"{gap_us + 1} microseconds").alias("sw")
    ).agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("user_id").orderBy("first_ts", "last_ts")
    previous_last = F.max("last_ts").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = pieces.withColumn(
        "new_session",
        F.when(
            previous_last.isNull()
            | (F.unix_micros("first_ts") - F.unix_micros(previous_last) > F.lit(gap_us)),
            1,
        ).otherwise(0),
    )
    numbered = starts.withColumn("session_no", F.sum("new_session").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "session_no").agg(
        F.min("first_ts").alias("session_start"),
        F.max("last_ts").alias("session_end"),
        F.sum("n").cast("long").alias("pageviews"),
    ).select("user_id", "session_start", "session_end", "pageviews")


def traffic_gaps(df: DataFrame, ts_col: str) -> DataFrame:
    """Runs of consecutive empty minutes between the first and last busy minute.

    Each UTC day's busy minutes, 1440 at most, are gathered in one row; a
    minute's predecessor lies there or is the last of the day before. A gap is
    the run between the two when they are more than a minute apart.
    """
    minute = F.unix_seconds(tumbling(F.col(ts_col), 60)["start"])
    days = df.groupBy(F.floor(minute / 86400).alias("day")).agg(F.sort_array(F.collect_set(minute)).alias("minutes"))
    days = days.withColumn("before", F.lag(F.element_at("minutes", -1)).over(Window.orderBy("day")))
    previous = lambda i: F.when(i == 0, F.col("before")).otherwise(F.get("minutes", i - 1))
    steps = days.select(F.inline(F.transform("minutes", lambda m, i: F.struct(previous(i).alias("prev"), m.alias("m")))))
    return steps.where(F.col("m") - F.col("prev") > 60).select(
        F.timestamp_seconds(F.col("prev") + 60).alias("gap_start"),
        F.timestamp_seconds("m").alias("gap_end"),
        ((F.col("m") - F.col("prev")) / 60 - 1).cast("long").alias("empty_minutes"),
    )
