"""Each query against its DuckDB reference statement, compared as multisets of rows."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb
import pytest

from table_folders import data_dir
from logpulse.plans import analyses, jobs, loads, reference_sql, reports
from logpulse.streaming import reference_sql as stream_sql
from logpulse.streaming import reports as stream_reports

CASES = {
    "decode_log_lines": (reports.decode_log_lines, reference_sql.DECODE_LOG_LINES),
    "reject_log_lines": (jobs.reject_log_lines, reference_sql.REJECT_LOG_LINES),
    "timestamp_column": (jobs.timestamp_column, reference_sql.TIMESTAMP_COLUMN),
    "event_time_rejects": (reports.event_time_rejects, reference_sql.EVENT_TIME_REJECTS),
    "user_traffic": (jobs.user_traffic, reference_sql.USER_TRAFFIC),
    "user_traffic_flat": (reports.user_traffic_flat, reference_sql.USER_TRAFFIC_FLAT),
    "minute_traffic": (jobs.minute_traffic, reference_sql.MINUTE_TRAFFIC),
    "minute_traffic_sql": (jobs.minute_traffic_sql, reference_sql.MINUTE_TRAFFIC),
    "hourly_traffic": (reports.hourly_traffic, reference_sql.HOURLY_TRAFFIC),
    "user_minute_traffic": (reports.user_minute_traffic, reference_sql.USER_MINUTE_TRAFFIC),
    "bytes_per_minute": (reports.bytes_per_minute, reference_sql.BYTES_PER_MINUTE),
    "response_code_traffic": (reports.response_code_traffic, reference_sql.RESPONSE_CODE_TRAFFIC),
    "server_error_minutes": (reports.server_error_minutes, reference_sql.SERVER_ERROR_MINUTES),
    "daily_user_traffic": (reports.daily_user_traffic, reference_sql.DAILY_USER_TRAFFIC),
    "archive_and_extract": (jobs.archive_and_extract, reference_sql.ARCHIVE_AND_EXTRACT),
    "extract_minute_traffic": (reports.extract_minute_traffic, reference_sql.EXTRACT_MINUTE_TRAFFIC),
    "after_cutoff": (reports.after_cutoff, reference_sql.AFTER_CUTOFF),
    "bytes_range": (reports.bytes_range, reference_sql.BYTES_RANGE),
    "drop_and_select": (reports.drop_and_select, reference_sql.DROP_AND_SELECT),
    "raw_archive": (jobs.raw_archive, reference_sql.RAW_ARCHIVE),
    "file_decode_summary": (reports.file_decode_summary, reference_sql.FILE_DECODE_SUMMARY),
    "repeated_line_report": (reports.repeated_line_report, reference_sql.REPEATED_LINE_REPORT),
    "page_traffic": (reports.page_traffic, reference_sql.PAGE_TRAFFIC),
    "user_agent_traffic": (reports.user_agent_traffic, reference_sql.USER_AGENT_TRAFFIC),
    "ip_traffic": (reports.ip_traffic, reference_sql.IP_TRAFFIC),
    "geo_cell_traffic": (reports.geo_cell_traffic, reference_sql.GEO_CELL_TRAFFIC),
    "user_activity_span": (reports.user_activity_span, reference_sql.USER_ACTIVITY_SPAN),
    "top_users_by_pageviews": (reports.top_users_by_pageviews, reference_sql.TOP_USERS_BY_PAGEVIEWS),
    "traffic_gaps": (reports.traffic_gaps, reference_sql.TRAFFIC_GAPS),
    "user_sessions": (reports.user_sessions, reference_sql.USER_SESSIONS),
    "sliding_window_traffic": (reports.sliding_window_traffic, reference_sql.SLIDING_WINDOW_TRAFFIC),
    "typed_minute_traffic_sql": (jobs.typed_minute_traffic_sql, reference_sql.TYPED_MINUTE_TRAFFIC_SQL),
    "typed_user_traffic": (jobs.typed_user_traffic, reference_sql.TYPED_USER_TRAFFIC),
    "typed_extract": (jobs.typed_extract, reference_sql.TYPED_EXTRACT),
    "page_flows": (analyses.page_flows, reference_sql.PAGE_FLOWS),
    "reject_causes": (analyses.reject_causes, reference_sql.REJECT_CAUSES),
    "traffic_table_refresh": (loads.traffic_table_refresh, reference_sql.TRAFFIC_TABLE_REFRESH),
    "incremental_traffic_load": (loads.incremental_traffic_load, reference_sql.INCREMENTAL_TRAFFIC_LOAD),
    "typed_reload_duplicates": (reports.typed_reload_duplicates, reference_sql.TYPED_RELOAD_DUPLICATES),
    "log_field_profile": (analyses.log_field_profile, reference_sql.LOG_FIELD_PROFILE),
    "returning_visitors": (analyses.returning_visitors, stream_sql.RETURNING_VISITORS),
    "stream_attribute_time": (stream_reports.stream_attribute_time, stream_sql.STREAM_ATTRIBUTE_TIME),
    "message_clock_skew": (stream_reports.message_clock_skew, stream_sql.MESSAGE_CLOCK_SKEW),
    "stream_reject_rate": (stream_reports.stream_reject_rate, stream_sql.STREAM_REJECT_RATE),
    "stream_arrival_delay": (stream_reports.stream_arrival_delay, stream_sql.STREAM_ARRIVAL_DELAY),
    "stream_dropped_late": (stream_reports.stream_dropped_late, stream_sql.STREAM_DROPPED_LATE),
    "stream_expired_messages": (stream_reports.stream_expired_messages, stream_sql.STREAM_EXPIRED_MESSAGES),
}


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if isinstance(value, (tuple, list)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("access_lines", "typed_logs", "log_messages"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, [tuple(_norm(v) for v in row) for row in cursor.fetchall()]


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, name, dataset):
    base = data_dir(dataset)
    query, sql = CASES[name]
    frame = query(spark, base)
    got = collections.Counter(tuple(_norm(v) for v in row) for row in frame.collect())
    columns, rows = duck(base, sql)
    assert [c.lower() for c in frame.columns] == [c.lower() for c in columns]
    expected = collections.Counter(rows)
    missing, extra = expected - got, got - expected
    assert not missing and not extra, (list(missing.items())[:3], list(extra.items())[:3])
