"""All streaming reports from one reading of the message stream, appended to named tables.

A first query decodes each message once. It writes audit rows and dead letters
and hands on what windows need: for each window that a micro-batch touches, how
many accepted messages it got and the latest event time in it. Two small
queries turn these counts into page views on time and into late panes. They
see the same micro-batches, so their watermarks are those of the messages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logpulse.functions.json_decode import typed_fields
from logpulse.functions.timefmt import attribute_event_time
from logpulse.operators import decode as D
from logpulse.sources import streams
from logpulse.streaming import jobs
from logpulse.streaming import messages as M

MINUTES, PANES, AUDIT, LETTERS = "stream_minute_traffic", "stream_late_panes", "stream_audit_rows", "stream_dead_letters"


def _decoded(new: DataFrame, time_attribute: str) -> DataFrame:
    """What the outputs need of each message; only a rejected one keeps its body."""
    timed = new.withColumn(M.EVENT_TIME, attribute_event_time(F.col("attributes")[time_attribute]))
    rows = M.mark(timed).select(M.EVENT_TIME, D.ACCEPTED, "value", *typed_fields(F.col(D.PARSED)))
    body = F.when(~F.col(D.ACCEPTED), F.col("value")).alias("value")
    return M.with_payload_time(rows).select(M.EVENT_TIME, D.ACCEPTED, "user_id", M.PAYLOAD_TIME, body)


def start_report_tables(
    messages: DataFrame,
    out_dir: str,
    time_attribute: str = "timestamp",
    database: str = "default",
    trigger: dict | None = None,
    size_seconds: int = jobs.DEFAULT_WINDOW_SECONDS,
    lateness_seconds: int = jobs.DEFAULT_LATENESS_SECONDS,
    dead_letter_files: int = 10,
) -> list[StreamingQuery]:
    """Append page views on time, late panes and audit rows to tables of ``database``; write rejected bodies to ``out_dir/deadletter``.

    ``messages`` has ``message_id``, ``attributes`` (a map of texts) and
    ``value``; ``time_attribute`` names the attribute that carries the event
    time. A message whose event time does not read reaches no window and moves
    no watermark. However late a message is, its first delivery counts, once.
    Missing tables are created. With a trigger that ends, windows are counted
    once all messages are decoded.
    """
    spark, counts = messages.sparkSession, f"{out_dir}/windows"
    streams.create_batch_table(spark, f"{database}.{AUDIT}", jobs.AUDIT_SCHEMA)

    def write(decoded: DataFrame, batch_id: int) -> None:
        decoded = decoded.persist()
        try:
            audited = decoded.where(F.col(D.ACCEPTED) & F.col(M.PAYLOAD_TIME).isNotNull())
            audited = audited.select("user_id", F.col(M.PAYLOAD_TIME).alias("event_timestamp"), F.current_timestamp().alias("processing_timestamp"))
            streams.insert_batch(audited, f"{database}.{AUDIT}", batch_id)
            streams.flush_text(decoded.where(~F.col(D.ACCEPTED)), f"{out_dir}/deadletter", batch_id, dead_letter_files)
            streams.hand_on(jobs.window_counts(decoded, size_seconds), counts, batch_id)
        finally:
            decoded.unpersist()

    queries = [streams.start_first_deliveries(messages, f"{out_dir}/_checkpoints/messages", write, trigger, lambda new: _decoded(new, time_attribute))]
    if trigger and ("availableNow" in trigger or "once" in trigger):
        queries[0].awaitTermination()
    handed_on = streams.handed_on(spark, counts, jobs.WINDOW_COUNTS_SCHEMA)
    on_time = jobs.panes_of_window_counts(handed_on, size_seconds).select("pageviews", F.col("window_end").alias("minute"))
    late = jobs.panes_of_window_counts(handed_on, size_seconds, lateness_seconds)
    with streams.scoped_conf(spark, streams.SMALL_STATE):
        queries.append(streams.start_append(on_time, f"{database}.{MINUTES}", f"{out_dir}/_checkpoints/{MINUTES}", trigger))
        queries.append(streams.start_append(late, f"{database}.{PANES}", f"{out_dir}/_checkpoints/{PANES}", trigger))
    return queries


def report_contents(spark: SparkSession, out_dir: str, database: str = "default") -> DataFrame:
    """What each output holds: ``output_name``, ``row_count`` and the distinct ``messages`` that its rows stand for."""
    for name in (MINUTES, PANES, AUDIT):
        spark.catalog.refreshTable(f"{database}.{name}")
    windows = spark.table(f"{database}.{PANES}").groupBy("window_end").agg(F.count("*").alias("n"), F.max("pageviews").alias("pageviews"))
    rows, letters = F.count("*"), streams.read_flushed_text(spark, f"{out_dir}/deadletter")
    contents = [
        (MINUTES, spark.table(f"{database}.{MINUTES}"), rows, F.sum("pageviews")),
        (PANES, windows, F.sum("n"), F.sum("pageviews")),
        (AUDIT, spark.table(f"{database}.{AUDIT}"), rows, rows),
        (LETTERS, letters, rows, rows),
    ]
    whole = lambda x: F.coalesce(x, F.lit(0)).cast("long")
    held = [table.agg(whole(n).alias("row_count"), whole(m).alias("messages")).select(F.lit(name).alias("output_name"), "row_count", "messages") for name, table, n, m in contents]
    return reduce(DataFrame.unionByName, held)
