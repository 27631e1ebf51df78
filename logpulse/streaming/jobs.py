"""Structured Streaming jobs over the log-message stream.

Each ``*_stream`` function turns a streaming DataFrame of messages into the
streaming DataFrame a job writes; each ``start_*`` function starts the
query with its sink and checkpoint. The transforms work on batch DataFrames
too, which is how tests check them against a batch recount.

Watermarks, windows and emission
--------------------------------
Event time comes from the message attribute. The watermark of a micro-batch
is the latest event time of earlier batches (delay 0), computed over every
message, rejected bodies included. A window ``[end - size, end)`` is emitted
once, in append mode, at the first batch whose watermark reaches ``end``;
messages arriving in that batch or later are late and dropped. Windows are
closed by a state function (:mod:`logpulse.streaming.panes`) that reads the
current batch's watermark, because Spark's built-in append-mode aggregation
admits rows by the previous batch's watermark. Redelivered messages are
removed by a deduplication keyed by ``(message_id, window)``: its state for a
window is evicted when the window closes, so it stays as small as the set of
open windows.

The page views on time, which are written beside audit rows, come in two steps. A first query looks up message ids in an
index, decodes each message once and hands on a row for each
window it touches (:func:`start_counting`); a second, small one keeps the
windows. It sees the same micro-batches, so its watermarks are those of the
messages. Checkpoints of these jobs from earlier versions can't be continued.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logpulse.functions.windows import tumbling
from logpulse.operators import decode as D
from logpulse.plans import sql as statements
from logpulse.schema import LOG_FIELDS
from logpulse.sources import streams
from logpulse.streaming import messages as M
from logpulse.streaming import panes as P

DEFAULT_WINDOW_SECONDS = 60
#: Schemas of the per-batch tables written by the window jobs.
COUNTS_SCHEMA = "pageviews BIGINT, minute TIMESTAMP"
STATS_SCHEMA = "window_end TIMESTAMP, pageviews BIGINT, total_bytes BIGINT, unique_users DOUBLE"
CODES_SCHEMA = "window_end TIMESTAMP, http_response BIGINT, pageviews BIGINT"
PANES_SCHEMA = "pageviews BIGINT, window_end TIMESTAMP"
WINDOWS_SCHEMA = "window_end TIMESTAMP, pageviews BIGINT"
#: What a micro-batch hands on for each window it touches.
WINDOW_COUNTS_SCHEMA = f"{M.EVENT_TIME} TIMESTAMP, n BIGINT"
DEFAULT_LATENESS_SECONDS = 86400
#: Dead letters are flushed on a processing-time cadence.
DEAD_LETTER_FLUSH = {"processingTime": "10 seconds"}
#: Schemas of the tables written for every message.
RECORDS_SCHEMA = (
    "message_id STRING, event_time TIMESTAMP, user_id STRING, ip STRING, lat DOUBLE, lng DOUBLE, timestamp STRING, "
    "http_request STRING, user_agent STRING, http_response BIGINT, num_bytes BIGINT"
)
USER_TRAFFIC_SCHEMA = (
    "user_id STRING, TotalNumOfBytes BIGINT, TotalSumOfBytes BIGINT, MaxValueOfBytes BIGINT, MinValueOfBytes BIGINT"
)
AUDIT_SCHEMA = "user_id STRING, event_timestamp TIMESTAMP, processing_timestamp TIMESTAMP"


def _accepted_in_windows(messages: DataFrame, size_seconds: int, delay: str) -> DataFrame:
    """Accepted, deduplicated records with ``window``, from the attribute event time, and a watermark on it."""
    timed = M.with_attribute_time(messages).withWatermark(M.EVENT_TIME, delay)
    # Dealt by the keys of the deduplication, messages are decoded by many tasks and need no second shuffle.
    dealt = timed.withColumn("window", tumbling(F.col(M.EVENT_TIME), size_seconds)).repartition("message_id", "window")
    accepted = M.routed(M.mark(dealt), True)
    # Only one event-time column may reach the deduplication: keep the window.
    return M.typed_records(accepted, keep=("message_id", "window")).dropDuplicates(["message_id", "window"])


def window_partials_stream(
    messages: DataFrame,
    keys: tuple[str, ...] = (),
    size_seconds: int = DEFAULT_WINDOW_SECONDS,
    with_users: bool = False,
) -> DataFrame:
    """Per closed window (and ``keys``) and message bucket: page views, bytes and users.

    Each window's buckets are emitted together in the micro-batch whose
    watermark closes it; the sink combines them per batch
    (:func:`logpulse.streaming.panes.combine_partials`).
    """
    records = _accepted_in_windows(messages, size_seconds, "0 seconds")
    return P.closed_window_partials(records, keys, with_users, size_seconds=size_seconds)


def window_stats(partials: DataFrame) -> DataFrame:
    """Final per-window rows: ``window_end``, ``pageviews``, ``total_bytes`` and ``unique_users``."""
    combined = P.combine_partials(partials)
    return combined.select("window_end", "pageviews", "total_bytes", F.col("unique_users").cast("double").alias("unique_users"))


def response_code_counts(partials: DataFrame) -> DataFrame:
    """Final per-window, per-status rows: ``window_end``, ``http_response`` and ``pageviews``."""
    return P.combine_partials(partials, ("http_response",)).select("window_end", "http_response", "pageviews")


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Accepted messages as typed records with their attribute event time; late ones kept."""
    marked = M.mark(M.with_attribute_time(messages))
    return M.typed_records(M.routed(marked, True)).select("message_id", M.EVENT_TIME, *LOG_FIELDS)


def audit_rows(records: DataFrame) -> DataFrame:
    """Audit rows ``(user_id, event_timestamp, processing_timestamp)`` of accepted messages with their payload time.

    Rows whose body timestamp does not read are left out.
    ``processing_timestamp`` is the time of writing. No watermark applies: late
    rows stay.
    """
    return records.where(F.col(M.PAYLOAD_TIME).isNotNull()).select(
        "user_id",
        F.col(M.PAYLOAD_TIME).alias("event_timestamp"),
        F.current_timestamp().alias("processing_timestamp"),
    )


def minute_traffic_sql_stream(messages: DataFrame) -> DataFrame:
    """Page views per one-minute window of the payload time and bucket of messages, by a SQL statement.

    The watermark is on the payload time of accepted messages, the column the
    statement windows on. The statement is the query's only stateful
    operator; start it with ``CURRENT_WATERMARK_LATENESS`` so that a message
    arriving in the micro-batch whose watermark closes its window is dropped.
    """
    records = M.with_payload_time(M.typed_records(M.mark(M.dealt(messages)).where(F.col(D.ACCEPTED)), keep=("message_id",)))
    timed = records.where(F.col(M.PAYLOAD_TIME).isNotNull()).withWatermark(M.PAYLOAD_TIME, "0 seconds")
    return messages.sparkSession.sql(statements.STREAM_MINUTE_TRAFFIC, logs=timed)


def user_traffic(messages: DataFrame, totals: DataFrame) -> DataFrame:
    """Per-user statistics: ``totals`` so far, of the same columns, and those of new accepted messages."""
    bytes_served = F.col("num_bytes")
    new = decoded_messages(messages).select("user_id", F.lit(1).cast("long").alias("n"), bytes_served.alias("total"), bytes_served.alias("high"), bytes_served.alias("low"))
    return new.union(totals).groupBy("user_id").agg(
        F.sum("n").alias("TotalNumOfBytes"),
        F.sum("total").alias("TotalSumOfBytes"),
        F.max("high").alias("MaxValueOfBytes"),
        F.min("low").alias("MinValueOfBytes"),
    )


def late_panes_stream(
    messages: DataFrame, size_seconds: int = DEFAULT_WINDOW_SECONDS, lateness_seconds: int = DEFAULT_LATENESS_SECONDS
) -> DataFrame:
    """Page views per window: on time at the watermark, then the new total with each batch of late ones until expiry."""
    delay = P.watermark_delay(size_seconds, lateness_seconds)
    records = _accepted_in_windows(messages, size_seconds, delay)
    return P.late_panes(records, size_seconds, lateness_seconds)


def dead_letters(messages: DataFrame) -> DataFrame:
    """Messages that :func:`decoded_messages` leaves out: the body fails decoding or the event time does not read."""
    marked = M.mark(M.with_attribute_time(messages))
    return marked.where(~F.col(D.ACCEPTED) | F.col(M.EVENT_TIME).isNull()).select("message_id", "value")


def window_counts(marked: DataFrame, size_seconds: int = DEFAULT_WINDOW_SECONDS) -> DataFrame:
    """Accepted messages ``n`` and the latest event time of each window; rejected messages move the latter too."""
    timed = marked.where(F.col(M.EVENT_TIME).isNotNull())
    counted = timed.groupBy(tumbling(F.col(M.EVENT_TIME), size_seconds).alias("window"))
    return counted.agg(F.max(M.EVENT_TIME).alias(M.EVENT_TIME), F.count_if(D.ACCEPTED).alias("n")).drop("window")


def panes_of_window_counts(counts: DataFrame, size_seconds: int = DEFAULT_WINDOW_SECONDS, lateness_seconds: int = 0) -> DataFrame:
    """Panes from a stream of :func:`window_counts`; without lateness each window has one, that of its messages on time."""
    timed = counts.withWatermark(M.EVENT_TIME, P.watermark_delay(size_seconds, lateness_seconds))
    return P.panes_of_counts(timed.select(tumbling(F.col(M.EVENT_TIME), size_seconds).alias("window"), "n"), size_seconds, lateness_seconds)


# Starting the jobs: each output gets its own checkpoint under ``out_dir``.


def start_counting(
    messages: DataFrame, out_dir: str, name: str, decode, write_rows, trigger: dict | None = None, size_seconds: int = DEFAULT_WINDOW_SECONDS
) -> tuple[StreamingQuery, DataFrame]:
    """Decode each message's first delivery once and hand on :func:`window_counts`, which are returned as a stream.

    ``decode(new)`` gives the event time and the accepted flag of new messages
    and what ``write_rows(decoded, batch_id)`` writes of them. With a trigger
    that ends, the counts are complete on return.
    """
    folder = f"{out_dir}/_windows/{name}"

    def write(decoded: DataFrame, batch_id: int) -> None:
        decoded = decoded.persist()
        try:
            write_rows(decoded, batch_id)
            streams.hand_on(window_counts(decoded, size_seconds), folder, batch_id)
        finally:
            decoded.unpersist()

    query = streams.start_first_deliveries(messages, f"{out_dir}/_checkpoints/{name}_messages", write, trigger, decode)
    if trigger and ("availableNow" in trigger or "once" in trigger):
        query.awaitTermination()
    return query, streams.handed_on(messages.sparkSession, folder, WINDOW_COUNTS_SCHEMA)


def start_minute_traffic(messages: DataFrame, out_dir: str, trigger: dict | None = None, size_seconds: int = DEFAULT_WINDOW_SECONDS) -> list[StreamingQuery]:
    """Page views per window (labelled with the window end) and the raw audit rows, from one decoding.

    Read the counts back with ``streams.read_batches(spark, out_dir + "/counts", COUNTS_SCHEMA)``.
    """

    def decode(new: DataFrame) -> DataFrame:
        marked = M.mark(M.with_attribute_time(new))
        records = M.with_payload_time(M.typed_records(marked, keep=(M.EVENT_TIME, D.ACCEPTED)))
        return records.select(M.EVENT_TIME, D.ACCEPTED, "user_id", M.PAYLOAD_TIME)

    def write_audit(decoded: DataFrame, batch_id: int) -> None:
        audit_rows(M.routed(decoded, True)).write.mode("overwrite").parquet(f"{out_dir}/audit/batch={batch_id}")

    decoding, counts = start_counting(messages, out_dir, "minute", decode, write_audit, trigger, size_seconds)
    minutes = panes_of_window_counts(counts, size_seconds).select("pageviews", F.col("window_end").alias("minute"))
    return [
        decoding,
        streams.start_batch_writes(minutes, f"{out_dir}/counts", f"{out_dir}/_checkpoints/counts", lambda closed: closed, trigger, settings=streams.SMALL_STATE),
    ]


def start_minute_traffic_sql(messages: DataFrame, out_dir: str, trigger: dict | None = None, with_minute: bool = False) -> list[StreamingQuery]:
    """Page views per payload minute counted by SQL: the count alone or, if asked for, with the window's start as ``minute``."""

    def closed(counts: DataFrame) -> DataFrame:
        minutes = counts.sparkSession.sql(statements.CLOSED_MINUTES, counts=counts)
        return minutes if with_minute else minutes.select("pageviews")

    return [
        streams.start_batch_writes(
            minute_traffic_sql_stream(messages),
            f"{out_dir}/counts",
            f"{out_dir}/_checkpoints/counts",
            closed,
            trigger,
            settings=streams.CURRENT_WATERMARK_LATENESS,
        )
    ]


def start_late_panes(
    messages: DataFrame,
    out_dir: str,
    trigger: dict | None = None,
    size_seconds: int = DEFAULT_WINDOW_SECONDS,
    lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
    dead_letter_files: int = 10,
) -> list[StreamingQuery]:
    """Late-tolerant panes and the dead-letter folder, as two queries over one source.

    Read the panes back with ``streams.read_batches(spark, out_dir + "/panes", PANES_SCHEMA)``.
    """

    def write_letters(new: DataFrame, batch_id: int) -> None:
        letters = new.persist()
        try:
            streams.flush_text(letters, f"{out_dir}/deadletter", batch_id, dead_letter_files)
        finally:
            letters.unpersist()

    return [
        streams.start_batch_writes(late_panes_stream(messages, size_seconds, lateness_seconds), f"{out_dir}/panes", f"{out_dir}/_checkpoints/panes", lambda panes: panes, trigger),
        # Copies of a message are rejected alike, so only the ids of rejected ones need to be kept.
        streams.start_first_deliveries(dead_letters(M.dealt(messages)), f"{out_dir}/_checkpoints/deadletter", write_letters, trigger or DEAD_LETTER_FLUSH),
    ]


def start_window_upsert(
    messages: DataFrame,
    out_dir: str,
    trigger: dict | None = None,
    size_seconds: int = DEFAULT_WINDOW_SECONDS,
    lateness_seconds: int = DEFAULT_LATENESS_SECONDS,
) -> list[StreamingQuery]:
    """Late panes merged into a table with one row per window holding its latest count; read it with ``streams.read_days``."""

    def merge(panes: DataFrame, batch_id: int) -> None:
        panes = panes.persist()
        try:
            streams.merge_days(panes, batch_id, f"{out_dir}/table", WINDOWS_SCHEMA, "window_end", P.latest_totals)
        finally:
            panes.unpersist()

    return [streams.start_batches(late_panes_stream(messages, size_seconds, lateness_seconds), f"{out_dir}/_checkpoints/upsert", merge, trigger)]


def start_user_traffic(messages: DataFrame, out_dir: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Per-user statistics kept current in a versioned table; read it with ``streams.read_latest``."""
    table = f"{out_dir}/table"

    def write(new: DataFrame, batch_id: int) -> None:
        totals = streams.read_latest(new.sparkSession, table, USER_TRAFFIC_SCHEMA, before=batch_id)
        user_traffic(new, totals).write.mode("overwrite").parquet(f"{table}/v={batch_id:012d}")

    return [streams.start_first_deliveries(messages, f"{out_dir}/_checkpoints/users", write, trigger)]


def start_window_reports(messages: DataFrame, out_dir: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Per closed window: bytes and distinct users (table ``stats``) and status codes (table ``response_codes``), from one decoding."""

    def write(partials: DataFrame, batch_id: int) -> None:
        partials = partials.persist()
        try:
            for name, rows in (("stats", window_stats(partials)), ("response_codes", response_code_counts(partials))):
                rows.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={batch_id}")
        finally:
            partials.unpersist()

    partials = window_partials_stream(messages, keys=("http_response",), with_users=True)
    return [streams.start_batches(partials, f"{out_dir}/_checkpoints/windows", write, trigger)]


def start_decoded_messages(messages: DataFrame, out_dir: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Typed records of every distinct accepted message, added to the table ``records``; read it with ``streams.read_batches``."""

    def write(records: DataFrame, batch_id: int) -> None:
        records.write.mode("overwrite").parquet(f"{out_dir}/records/batch={batch_id}")

    return [streams.start_first_deliveries(messages, f"{out_dir}/_checkpoints/records", write, trigger, decoded_messages)]
