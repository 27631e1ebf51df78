"""Report queries over raw log lines and typed log records.

Each function takes a session and the folder holding the input tables and
returns a DataFrame; nothing is collected to the driver. Reports over raw
lines decode them with the same acceptance rule as the jobs, so their inputs
are exactly the accepted records (``decoded``) or the accepted records whose
timestamp reads (``timed``, with ``timestamp_joda`` truncated to
milliseconds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.timefmt import event_time_millis
from logpulse.operators import activity, anomaly, clustering, duplicates, filters, sketches, traffic
from logpulse.operators import decode as D
from logpulse.sources import tables

EVENT = D.EVENT_TIME


def decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted log lines as typed records (``line_id`` and the nine fields)."""
    return D.decode(tables.access_lines(spark, base_dir))


def timed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted log lines whose timestamp reads, with ``timestamp_joda``."""
    return D.time_valid(decoded(spark, base_dir))


def decode_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw JSON log lines decoded into typed records; rejected lines give no row."""
    return decoded(spark, base_dir)


def decode_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed records; evaluating the result fails, naming a line id, if any line is rejected."""
    return D.decode_strict(tables.access_lines(spark, base_dir))


def user_traffic_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user statistics as plain columns: user_id and the four measures."""
    return traffic.user_stats(decoded(spark, base_dir))


def drop_and_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded records projected to address, location, time string and size."""
    return filters.select_fields(filters.drop_fields(decoded(spark, base_dir), "user_agent"), *filters.EXTRACT_COLUMNS)


def bytes_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded records with 150 < num_bytes <= 400: line_id, user_id, num_bytes."""
    return filters.bytes_in_range(decoded(spark, base_dir)).select("line_id", "user_id", "num_bytes")


def after_cutoff(spark: SparkSession, base_dir: str, cutoff: str = filters.DEFAULT_CUTOFF) -> DataFrame:
    """Decoded records whose instant is strictly after the cutoff: line_id, timestamp."""
    return filters.after_cutoff(decoded(spark, base_dir), cutoff).select("line_id", "timestamp")


def event_time_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded records whose timestamp does not read: line_id, timestamp."""
    return D.time_rejects(decoded(spark, base_dir))


def file_decode_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per log file: lines, accepted, rejected and time-rejected counts, in one pass."""
    marked = D.mark(tables.access_lines(spark, base_dir))
    accepted = F.col(D.ACCEPTED)
    unreadable = accepted & event_time_millis(F.col(D.PARSED)["timestamp"]).isNull()
    return marked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(accepted, True)).alias("accepted"),
        F.count(F.when(~accepted, True)).alias("rejected"),
        F.count(F.when(unreadable, True)).alias("time_rejected"),
    )


def repeated_line_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines occurring more than once: value, copies, files."""
    return duplicates.repeated_values(tables.access_lines(spark, base_dir))


def hourly_traffic(spark: SparkSession, base_dir: str, seconds: int = 3600) -> DataFrame:
    """Page views per tumbling window of ``seconds`` (default one hour), labelled with the start."""
    return traffic.window_counts(timed(spark, base_dir), EVENT, seconds, "start", "hour")


def user_minute_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per user per one-minute window."""
    return traffic.keyed_window_counts(timed(spark, base_dir), EVENT, "user_id")


def bytes_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per minute: page views and response-size total, maximum and minimum."""
    return traffic.window_byte_stats(timed(spark, base_dir), EVENT)


def response_code_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per minute and HTTP status code."""
    return traffic.response_code_counts(timed(spark, base_dir), EVENT)


def server_error_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per minute: page views, server errors and their share."""
    return traffic.server_error_share(timed(spark, base_dir), EVENT)


def daily_user_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and UTC day: page views and bytes served."""
    return traffic.daily_user_stats(timed(spark, base_dir), EVENT)


def extract_minute_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per minute of the filtered extract (mid-sized responses after the cutoff)."""
    rows = filters.extract(decoded(spark, base_dir))
    counts = traffic.window_counts(D.with_event_time(rows), EVENT, 60, "start", "minute")
    return counts.select("minute", "pageviews")


def page_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views, distinct users and bytes per requested path."""
    return traffic.path_traffic(decoded(spark, base_dir))


def user_agent_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views and distinct users per user-agent string."""
    return traffic.key_traffic(decoded(spark, base_dir), F.col("user_agent"), "user_agent", with_bytes=False)


def ip_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views, distinct users and bytes per client address."""
    return traffic.key_traffic(decoded(spark, base_dir), F.col("ip"), "ip")


def user_activity_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: first and last event time and number of active minutes."""
    return activity.activity_span(timed(spark, base_dir), EVENT)


def top_users_by_pageviews(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` users with the most page views, ranked."""
    return traffic.top_users(decoded(spark, base_dir), n)


def traffic_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of empty minutes between the first and last busy minute."""
    return activity.traffic_gaps(timed(spark, base_dir), EVENT)


def user_sessions(spark: SparkSession, base_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Per-user sessions split by more than ``gap_minutes`` of inactivity."""
    return activity.sessions(timed(spark, base_dir), EVENT, gap_minutes)


def sliding_window_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views in five-minute windows sliding every minute."""
    return traffic.sliding_window_counts(timed(spark, base_dir), EVENT, 5, 1)


def approx_hourly_unique_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct users per hour."""
    return sketches.approx_unique_users(timed(spark, base_dir), EVENT, 3600, "hour")


def approx_bytes_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of response size per hour."""
    return sketches.bytes_percentiles(timed(spark, base_dir), EVENT, 3600)


def geo_cell_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views and distinct users per one-degree cell."""
    return traffic.geo_cell_traffic(decoded(spark, base_dir))


def traffic_anomaly_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes whose page views depart strongly from the history of that hour of day."""
    return anomaly.anomaly_minutes(timed(spark, base_dir), EVENT)


def crawler_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users clustered by request pattern, with the automated cluster flagged."""
    return clustering.crawler_users(timed(spark, base_dir), EVENT)


def typed_reload_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed log records loaded more than once: log_id, copies."""
    return duplicates.repeated_keys(tables.typed_logs(spark, base_dir), "log_id")

