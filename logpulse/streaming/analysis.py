"""Batch analyses of a message stream: what the streaming jobs counted, dropped and discarded.

These run over a table of messages (for example the broker's export) and
reproduce the streaming rules exactly for a given micro-batch assignment
(``batch_of``; by default the UTC hour of ``publish_time``):

* the watermark ``W`` of a batch is the latest attribute event time among
  all messages of earlier batches, rejected bodies included;
* a message is dropped by the on-time job when ``W >= window end``;
* a message is discarded by the late-pane job when ``W >= window end + lateness``.

Per-batch watermarks come from a per-batch summary (one row per batch), so
the ordered window runs over as many rows as there are batches, never over
messages. Messages are deduplicated by ``message_id`` first: redelivered
copies are identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions.windows import tumbling
from logpulse.operators import decode as D
from logpulse.streaming import messages as M

DEFAULT_WINDOW_SECONDS = 60
DEFAULT_LATENESS_SECONDS = 86400


def publish_hour(publish_time: Column) -> Column:
    """Micro-batch number of a message: its UTC hour of publish time since the epoch."""
    return F.floor(F.unix_seconds(publish_time) / F.lit(3600))


def _marked(messages: DataFrame) -> DataFrame:
    return M.mark(M.with_attribute_time(M.distinct_messages(messages)))


def batch_watermarks(timed: DataFrame, batch_col: str = "batch") -> DataFrame:
    """Per batch: ``watermark``, the latest event time of earlier batches (null for the first)."""
    per_batch = timed.groupBy(batch_col).agg(F.max(M.EVENT_TIME).alias("latest"))
    earlier = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select(batch_col, F.max("latest").over(earlier).alias("watermark"))


def placed(messages: DataFrame, batch_of=publish_hour, size_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Distinct messages with acceptance, event time, window end, batch and the batch's watermark.

    Watermarks need no body, so none is parsed for them; they are one row a
    batch, an hour by default, and go to every task.
    """
    marked = _marked(messages).withColumn("batch", batch_of(F.col("publish_time")))
    marks = batch_watermarks(M.with_attribute_time(messages).withColumn("batch", batch_of(F.col("publish_time"))))
    return marked.join(F.broadcast(marks), "batch", "left").withColumn(
        "window_end", tumbling(F.col(M.EVENT_TIME), size_seconds)["end"]
    )


def dropped_late(messages: DataFrame, batch_of=publish_hour, size_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Accepted messages the on-time job drops: their batch's watermark has passed their window end."""
    rows = placed(messages, batch_of, size_seconds)
    late = F.col(D.ACCEPTED) & F.coalesce(F.col("watermark") >= F.col("window_end"), F.lit(False))
    return rows.where(late).select("message_id", M.EVENT_TIME, "publish_time")


def expired_messages(
    messages: DataFrame,
    batch_of=publish_hour,
    size_seconds: int = DEFAULT_WINDOW_SECONDS,
    lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
) -> DataFrame:
    """Accepted messages the late-pane job discards: the window's allowed lateness has run out."""
    rows = placed(messages, batch_of, size_seconds)
    expiry = F.timestamp_seconds(F.unix_seconds("window_end") + F.lit(lateness_seconds))
    gone = F.col(D.ACCEPTED) & F.coalesce(F.col("watermark") >= expiry, F.lit(False))
    return rows.where(gone).select("message_id", M.EVENT_TIME, "publish_time")


def reconcile(messages: DataFrame, stream_counts: DataFrame, size_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Per closed window: batch recount of distinct accepted messages versus the stream's count.

    ``stream_counts`` is the on-time job's output ``(pageviews, minute)``
    labelled with the window end. Windows ending after the stream's latest
    event time are still open and left out.
    """
    marked = _marked(messages)
    latest = marked.select(F.max(M.EVENT_TIME)).scalar()
    recount = (
        marked.where(F.col(D.ACCEPTED))
        .groupBy(tumbling(F.col(M.EVENT_TIME), size_seconds)["end"].alias("window_end"))
        .agg(F.count(F.lit(1)).alias("batch_pageviews"))
        .where(F.col("window_end") <= latest)
    )
    streamed = stream_counts.select(F.col("minute").alias("window_end"), F.col("pageviews").alias("stream_pageviews"))
    joined = recount.join(streamed, "window_end", "left").fillna(0, subset=["stream_pageviews"])
    return joined.select(
        "window_end",
        "batch_pageviews",
        "stream_pageviews",
        (F.col("batch_pageviews") - F.col("stream_pageviews")).alias("missing"),
    )


def attribute_times(messages: DataFrame) -> DataFrame:
    """Event time of every distinct message from its attribute: message_id, event_time."""
    return M.with_attribute_time(M.distinct_messages(messages)).select("message_id", M.EVENT_TIME)


def clock_skew(messages: DataFrame) -> DataFrame:
    """Per distinct accepted message with a readable body timestamp: payload minus attribute time in ms."""
    records = M.with_payload_time(M.decoded(messages)).where(F.col(M.PAYLOAD_TIME).isNotNull())
    return records.select(
        "message_id",
        F.col(M.EVENT_TIME).alias("attribute_time"),
        F.col(M.PAYLOAD_TIME).alias("payload_time"),
        (F.unix_millis(M.PAYLOAD_TIME) - F.unix_millis(M.EVENT_TIME)).alias("skew_ms"),
    )


def reject_rate(messages: DataFrame) -> DataFrame:
    """Per UTC publish hour: distinct messages, rejected ones and their share."""
    marked = M.mark(M.distinct_messages(messages))
    agg = marked.groupBy(tumbling(F.col("publish_time"), 3600)["start"].alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(~F.col(D.ACCEPTED), True)).alias("rejected")
    )
    return agg.select("hour", "messages", "rejected", (F.col("rejected") / F.col("messages")).cast("double").alias("reject_share"))


def arrival_delay(messages: DataFrame) -> DataFrame:
    """Per UTC publish hour: distinct messages, the largest delay and how many arrived a minute or a day late."""
    timed = M.with_attribute_time(M.distinct_messages(messages))
    # Integral division truncates toward zero.
    delayed = timed.withColumn("delay_ms", F.expr(f"(unix_micros(publish_time) - unix_micros({M.EVENT_TIME})) div 1000"))
    return delayed.groupBy(tumbling(F.col("publish_time"), 3600)["start"].alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.max("delay_ms").alias("max_delay_ms"),
        F.count(F.when(F.col("delay_ms") > 60_000, True)).alias("late_minute"),
        F.count(F.when(F.col("delay_ms") > 86_400_000, True)).alias("late_day"),
    )


def processing_lag(audit_rows: DataFrame, size_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Per payload-time window of the audit rows: rows and the lag from event to processing time.

    Columns: window_end, rows, avg_lag_ms, p95_lag_ms, max_lag_ms.
    """
    lag = F.unix_millis("processing_timestamp") - F.unix_millis("event_timestamp")
    return audit_rows.groupBy(tumbling(F.col("event_timestamp"), size_seconds)["end"].alias("window_end")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(lag).alias("avg_lag_ms"),
        F.percentile_approx(lag, 0.95, 1000).alias("p95_lag_ms"),
        F.max(lag).alias("max_lag_ms"),
    )


def hourly_forecast(stream_counts: DataFrame, weights: tuple[float, ...] = (0.5, 0.3, 0.2)) -> DataFrame:
    """Forecast each next hour's page views from the closed per-minute windows of the stream.

    Minute counts (labelled with the window end) are summed per hour; the
    forecast for hour ``h + 1`` is a weighted average of the totals of hours
    ``h, h - 1, ...`` by the clock, averaged with the same hour yesterday if
    that had traffic. Hours without traffic count as zero; those before the
    first one have no weight. Columns: hour (the forecast hour's start),
    forecast_pageviews, actual_pageviews (null while the hour is in the future).
    """
    minute_start = F.col("minute") - F.expr("INTERVAL 1 MINUTE")
    hourly = stream_counts.groupBy(tumbling(minute_start, 3600)["start"].alias("hour")).agg(
        F.sum("pageviews").cast("double").alias("total")
    )
    number = F.floor(F.unix_seconds("hour") / 3600)
    known = number - F.min(number).over(Window.partitionBy(F.lit(0)))  # one row an hour
    order = Window.orderBy(number)
    total_at = lambda back: F.coalesce(F.sum("total").over(order.rangeBetween(-back, -back)), F.lit(0.0))
    weighted = sum((total_at(i) * F.lit(w) for i, w in enumerate(weights)), F.lit(0.0))
    weight_sum = sum((F.when(known >= i, F.lit(w)).otherwise(F.lit(0.0)) for i, w in enumerate(weights)), F.lit(0.0))
    base = hourly.select(
        (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("target"),
        (weighted / weight_sum).alias("level"),
    )
    actual = hourly.select(F.col("hour").alias("target"), F.col("total").alias("actual"))
    seasonal = hourly.select(
        (F.col("hour") + F.expr("INTERVAL 1 DAY")).alias("target"), F.col("total").alias("same_hour_yesterday")
    )
    joined = base.join(actual, "target", "left").join(seasonal, "target", "left")
    forecast = F.when(
        F.col("same_hour_yesterday").isNotNull(), 0.5 * F.col("level") + 0.5 * F.col("same_hour_yesterday")
    ).otherwise(F.col("level"))
    return joined.select(
        F.col("target").alias("hour"),
        F.round(forecast, 1).alias("forecast_pageviews"),
        F.col("actual").cast("long").alias("actual_pageviews"),
    )
