"""Analyses that store what they read more than once, and the release of records for outside analysis."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.requests import request_path
from logpulse.operators import audience, causes, clients, privacy
from logpulse.operators import decode as D
from logpulse.plans.reports import timed
from logpulse.sources import sinks, tables, workspace
from logpulse.sources.intermediate import stored
from logpulse.streaming import messages as M


def linked_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users connected through shared client addresses, to find accounts run by one party."""
    requests = spark.read.parquet(tables.table_path(base_dir, "client_requests"))
    return audience.linked_users(stored(requests.select("user_id", "ip").distinct(), "user-addresses"))


def automated_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients told apart into programs and people by their requests, learned from the reviewed ones."""
    requests, reviews = (spark.read.parquet(tables.table_path(base_dir, name)) for name in ("client_requests", "client_reviews"))
    return clients.automated_clients(D.with_event_time(requests), reviews, D.EVENT_TIME)


def page_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often visitors go from one page to the next within a session."""
    views = timed(spark, base_dir).select("user_id", F.col(D.EVENT_TIME).alias("ts"), "line_id", request_path(F.col("http_request")).alias("path"))
    return audience.page_flows(stored(views, "page-views"))


def reject_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why log lines were rejected, per cause and field."""
    return causes.cause_counts(D.rejects(tables.access_lines(spark, base_dir), keep=("file_name",)))


def log_field_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which fields log writers send and in which kinds, to notice changes before they cause rejects."""
    return causes.field_profile(tables.access_lines(spark, base_dir))


def returning_visitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many users who first came on a day return on later days, over log files and the message stream."""
    messages = M.mark(M.distinct_messages(tables.log_messages(spark, base_dir))).where(F.col(D.ACCEPTED))
    streamed = M.with_payload_time(M.typed_records(messages, keep=())).where(F.col(M.PAYLOAD_TIME).isNotNull())
    views = timed(spark, base_dir).select("user_id", F.col(D.EVENT_TIME).alias("ts")).union(streamed.select("user_id", M.PAYLOAD_TIME))
    return audience.returning_users(views, "ts")


def private_log_export(spark: SparkSession, base_dir: str, secret: bytes | None = None) -> DataFrame:
    """Write log records without personal data, replacing the last export.

    Keys of two exports match only if both had the same ``secret``. Without
    one, a random secret is used once and kept nowhere.
    """
    released = privacy.without_personal_data(timed(spark, base_dir), D.EVENT_TIME, secret or secrets.token_bytes(32))
    path = sinks.replace_table(released, f"{workspace.job_dir(spark, base_dir, 'private_log_export')}/table")
    return spark.read.schema(released.schema).parquet(path)
