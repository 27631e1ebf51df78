"""Transforms of log messages, shared by streaming jobs and batch analyses.

A message is ``(message_id, publish_time, timestamp_attr, value)``: the body
``value`` is meant as one JSON log object, and the ``timestamp`` attribute
carries the event time (epoch milliseconds or RFC 3339). The body's own
``timestamp`` field is a second clock that may differ from the attribute;
the two are kept as separate columns.

Filters that split accepted from rejected messages are written so Catalyst
cannot push them below an event-time watermark: the watermark must see every
message, rejected bodies included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.functions.json_decode import typed_fields
from logpulse.functions.timefmt import attribute_event_time, event_time_millis
from logpulse.operators import decode as D
from logpulse.schema import LOG_FIELDS

EVENT_TIME = "event_time"
PAYLOAD_TIME = "timestamp_joda"


def with_attribute_time(messages: DataFrame) -> DataFrame:
    """Add ``event_time`` from the ``timestamp`` attribute (milliseconds)."""
    return messages.withColumn(EVENT_TIME, attribute_event_time(F.col("timestamp_attr")))


def dealt(messages: DataFrame) -> DataFrame:
    """Deal messages over all shuffle partitions, so that a micro-batch of one large file is decoded by many tasks."""
    return messages.repartition("message_id")


def mark(messages: DataFrame) -> DataFrame:
    """Parse every body once and add the never-null ``_accepted`` flag."""
    return D.mark(messages, "value")


def routed(marked: DataFrame, accepted: bool, time_col: str = EVENT_TIME) -> DataFrame:
    """Accepted (or rejected) messages of a marked frame.

    The condition is one expression that reads ``time_col``, so the
    optimizer keeps it above a watermark defined on that column instead of
    pushing it below, where it would hide rejected messages from the
    watermark.
    """
    flag = F.col(D.ACCEPTED) if accepted else ~F.col(D.ACCEPTED)
    return marked.where(F.when(F.col(time_col).isNotNull(), flag).otherwise(F.lit(False)))


def typed_records(marked: DataFrame, keep=("message_id", EVENT_TIME)) -> DataFrame:
    """Project a marked frame to ``keep`` plus the nine typed log fields."""
    return marked.select(*[F.col(c) for c in keep], *typed_fields(F.col(D.PARSED)))


def with_payload_time(records: DataFrame) -> DataFrame:
    """Add ``timestamp_joda``, the body's timestamp truncated to milliseconds (null if unreadable)."""
    return records.withColumn(PAYLOAD_TIME, event_time_millis(F.col("timestamp")))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per ``message_id`` (redelivered copies are identical rows)."""
    return messages.dropDuplicates(["message_id"])


def decoded(messages: DataFrame) -> DataFrame:
    """Distinct accepted messages as typed records: message_id, event_time and the nine fields."""
    marked = mark(with_attribute_time(distinct_messages(messages)))
    return typed_records(routed(marked, True)).select("message_id", EVENT_TIME, *LOG_FIELDS)
