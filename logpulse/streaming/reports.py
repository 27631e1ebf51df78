"""Stream analyses over the table of log messages in an input folder.

Micro-batches are the UTC hours of ``publish_time``; see
:mod:`logpulse.streaming.analysis` for the rules reproduced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logpulse.sources import tables
from logpulse.streaming import analysis


def stream_attribute_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event time of every distinct message from its timestamp attribute."""
    return analysis.attribute_times(tables.log_messages(spark, base_dir))


def message_clock_skew(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per accepted message: body event time minus attribute event time, in milliseconds."""
    return analysis.clock_skew(tables.log_messages(spark, base_dir))


def stream_reject_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per publish hour: messages, dead-lettered messages and their share."""
    return analysis.reject_rate(tables.log_messages(spark, base_dir))


def stream_arrival_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per publish hour: how late messages arrive relative to their event time."""
    return analysis.arrival_delay(tables.log_messages(spark, base_dir))


def audit_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per minute of event time: how long after it the streaming job wrote the audit rows."""
    return analysis.processing_lag(spark.read.parquet(tables.table_path(base_dir, "audit_rows")))


def stream_dropped_late(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted messages the on-time page-view job drops as late."""
    return analysis.dropped_late(tables.log_messages(spark, base_dir))


def stream_expired_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted messages the late-pane job discards after the allowed lateness."""
    return analysis.expired_messages(tables.log_messages(spark, base_dir))
