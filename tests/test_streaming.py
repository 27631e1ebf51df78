"""Streaming jobs on a small made-up replay: one file per micro-batch.

Times are seconds after 2024-01-01. Windows are 60 s, allowed lateness one
day. The watermark of a batch is the latest event time of earlier batches.
"""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from logpulse.sources import streams
from logpulse.streaming import jobs as SJ
from logpulse.streaming import messages, panes, report_tables, routes
from stream_files import ORIGIN, message, write_batches

REPLAY = [[10, 20], [70], [130], [30], [40, 50], [86600], [15], [25]]
AVAILABLE_NOW = {"availableNow": True}


def _replay_batches():
    batches, n = [], 0
    for b, times in enumerate(REPLAY):
        rows = []
        for t in times:
            n += 1
            rows.append(message(f"m{n}", t, b))
        if b == 1:
            rows.append(dict(rows[0]))  # a redelivered copy
        if b == 2:
            rows.append(message("bad1", 40, b, value='{"user_id":"a","num_bytes":1.5} x'))  # made-up broken body
        batches.append(rows)
    return batches


def _run(queries):
    for q in queries:
        q.awaitTermination()


def _seconds(ts):
    return int(ts.replace(tzinfo=ORIGIN.tzinfo).timestamp() - ORIGIN.timestamp()) if ts.tzinfo is None else int(ts.timestamp() - ORIGIN.timestamp())


@pytest.fixture(scope="module")
def replay(spark):
    root = tempfile.mkdtemp(prefix="logpulse-stream-")
    src = os.path.join(root, "messages")
    write_batches(src, _replay_batches())
    return root, src


def test_on_time_counts_and_audit(spark, replay):
    root, src = replay
    out = os.path.join(root, "minute")
    _run(SJ.start_minute_traffic(streams.message_stream(spark, src, 1), out, AVAILABLE_NOW))
    counts = sorted((_seconds(r.minute), r.pageviews) for r in streams.read_batches(spark, f"{out}/counts", SJ.COUNTS_SCHEMA).collect())
    assert counts == [(60, 2), (120, 1), (180, 1)]
    assert streams.read_batches(spark, f"{out}/audit", SJ.AUDIT_SCHEMA).count() == 10


def test_late_panes_and_dead_letters(spark, replay):
    root, src = replay
    out = os.path.join(root, "panes")
    _run(SJ.start_late_panes(streams.message_stream(spark, src, 1), out, AVAILABLE_NOW))
    panes = sorted((_seconds(r.window_end), r.pageviews) for r in streams.read_batches(spark, f"{out}/panes", SJ.PANES_SCHEMA).collect())
    assert panes == [(60, 2), (60, 3), (60, 5), (120, 1), (180, 1)]
    letters = [r.value for r in streams.read_flushed_text(spark, f"{out}/deadletter").collect()]
    assert letters == ['{"user_id":"a","num_bytes":1.5} x']


def test_restart_gives_same_panes(spark, replay):
    root, _ = replay
    src = os.path.join(root, "restart-src")
    out = os.path.join(root, "restart")
    batches = _replay_batches()
    for first in range(0, len(batches), 3):
        write_batches(src, batches[first : first + 3], first=first)
        _run(SJ.start_late_panes(streams.message_stream(spark, src, 1), out, AVAILABLE_NOW))
    panes = sorted((_seconds(r.window_end), r.pageviews) for r in streams.read_batches(spark, f"{out}/panes", SJ.PANES_SCHEMA).collect())
    assert panes == [(60, 2), (60, 3), (60, 5), (120, 1), (180, 1)]
    assert streams.read_flushed_text(spark, f"{out}/deadletter").count() == 1


def test_sql_counts_on_payload_time(spark, replay):
    root, src = replay
    out = os.path.join(root, "minute_sql")
    _run(SJ.start_minute_traffic_sql(streams.message_stream(spark, src, 1), out, AVAILABLE_NOW))
    counts = sorted(r.pageviews for r in streams.read_batches(spark, f"{out}/counts", "pageviews BIGINT").collect())
    assert counts == [1, 1, 2]


def test_row_arriving_in_the_closing_batch_is_late(spark):
    # Batch 2 brings t=50 while its own watermark (70) has reached the window end (60).
    root = tempfile.mkdtemp(prefix="logpulse-late-")
    src = os.path.join(root, "messages")
    batches = [[message("a", 10, 0)], [message("b", 70, 1)], [message("c", 50, 2)], [message("d", 200, 3)]]
    batches[1][0]["value"] = batches[1][0]["value"].replace('"num_bytes": 100', '"num_bytes": 7')
    write_batches(src, batches)
    out = os.path.join(root, "out")
    _run(SJ.start_minute_traffic(streams.message_stream(spark, src, 1), out, AVAILABLE_NOW))
    counts = sorted((_seconds(r.minute), r.pageviews) for r in streams.read_batches(spark, f"{out}/counts", SJ.COUNTS_SCHEMA).collect())
    assert counts == [(60, 1), (120, 1)]
    _run(SJ.start_window_reports(streams.message_stream(spark, src, 1), out, AVAILABLE_NOW))
    stats = sorted(
        (_seconds(r.window_end), r.pageviews, r.total_bytes, r.unique_users)
        for r in streams.read_batches(spark, f"{out}/stats", SJ.STATS_SCHEMA).collect()
    )
    assert stats == [(60, 1, 100, 1.0), (120, 1, 7, 1.0)]


def test_sql_counts_drop_rows_in_the_closing_batch(spark):
    # Batch 2 brings payload t=50 while its own watermark (70) has reached the window end (60);
    # batch 1 also carries a redelivered copy.
    root = tempfile.mkdtemp(prefix="logpulse-late-sql-")
    src = os.path.join(root, "messages")
    first = message("b", 70, 1)
    batches = [[message("a", 10, 0)], [first, dict(first)], [message("c", 50, 2)], [message("d", 200, 3)]]
    write_batches(src, batches)
    out = os.path.join(root, "out")
    _run(SJ.start_minute_traffic_sql(streams.message_stream(spark, src, 1), out, AVAILABLE_NOW))
    assert sorted(r.pageviews for r in streams.read_batches(spark, f"{out}/counts", "pageviews BIGINT").collect()) == [1, 1]


def test_busy_window_is_split_over_buckets(spark):
    # Made-up burst: 300 messages from 40 users in one minute, closed by a later batch.
    root = tempfile.mkdtemp(prefix="logpulse-burst-")
    src = os.path.join(root, "messages")
    burst = [message(f"m{i}", 5 + (i % 50), 0) for i in range(300)]
    for i, row in enumerate(burst):
        row["value"] = row["value"].replace('"user_id": "a"', f'"user_id": "u{i % 40}"')
    write_batches(src, [burst, [message("late", 130, 1)]])
    out = os.path.join(root, "out")
    _run(SJ.start_window_reports(streams.message_stream(spark, src, 1), out, AVAILABLE_NOW))
    stats = [tuple(r) for r in streams.read_batches(spark, f"{out}/stats", SJ.STATS_SCHEMA).collect()]
    assert [(s[1], s[2], s[3]) for s in stats] == [(300, 30000, 40.0)]


def test_delayed_messages_count_once_in_exactly_one_output(spark):
    # Made-up backlog: messages published hours before the newest arrive after it, one of them again later.
    root = tempfile.mkdtemp(prefix="logpulse-delayed-")
    src = os.path.join(root, "messages")
    delayed, broken = message("delayed", 10, 0), message("broken", 20, 0, value="{two\nlines")
    unreadable = message("unreadable", 30, 0) | {"timestamp_attr": "9" * 17}
    batches = [[message("new", 100, 50)], [delayed, broken, unreadable], [dict(delayed), dict(broken), message("newest", 200, 60)]]
    write_batches(src, batches)
    out = os.path.join(root, "out")
    for start in (SJ.start_decoded_messages, SJ.start_minute_traffic, SJ.start_user_traffic, SJ.start_late_panes):
        _run(start(streams.message_stream(spark, src, 1), out, AVAILABLE_NOW))
    records = [r.message_id for r in streams.read_batches(spark, f"{out}/records", SJ.RECORDS_SCHEMA).collect()]
    letters = [r.value for r in streams.read_flushed_text(spark, f"{out}/deadletter").collect()]
    assert sorted(records) == ["delayed", "new", "newest"]
    assert sorted(letters) == sorted([broken["value"], unreadable["value"]])
    assert streams.read_batches(spark, f"{out}/audit", SJ.AUDIT_SCHEMA).count() == 3
    assert [tuple(r) for r in streams.read_latest(spark, f"{out}/table", SJ.USER_TRAFFIC_SCHEMA).collect()] == [("a", 3, 300, 100, 100)]


def test_each_window_keeps_its_latest_pane(spark, replay):
    root, src = replay
    out = os.path.join(root, "upsert")
    _run(SJ.start_window_upsert(streams.message_stream(spark, src, 1), out, AVAILABLE_NOW))
    table = sorted((_seconds(r.window_end), r.pageviews) for r in streams.read_days(spark, f"{out}/table", SJ.WINDOWS_SCHEMA).collect())
    assert table == [(60, 5), (120, 1), (180, 1)]


def test_busy_minute_with_late_messages_gives_whole_panes(spark):
    # Made-up burst of 200 messages in one minute, then 50 late ones in two batches.
    root = tempfile.mkdtemp(prefix="logpulse-late-burst-")
    src = os.path.join(root, "messages")
    burst = [message(f"m{i}", i % 60, 0) for i in range(200)]
    late = [message(f"late{i}", i % 60, 2 + i // 30) for i in range(50)]
    write_batches(src, [burst, [message("next", 70, 1)], late[:30], late[30:]])
    _run(SJ.start_late_panes(streams.message_stream(spark, src, 1), f"{root}/out", AVAILABLE_NOW))
    panes_written = streams.read_batches(spark, f"{root}/out/panes", SJ.PANES_SCHEMA).where("pageviews > 1")
    assert sorted(r.pageviews for r in panes_written.collect()) == [200, 230, 250]


def test_window_reports_read_the_stream_once(spark, replay):
    root, src = replay
    queries = SJ.start_window_reports(streams.message_stream(spark, src, 1), os.path.join(root, "reports"), AVAILABLE_NOW)
    _run(queries)
    assert sum(p.numInputRows for q in queries for p in q.recentProgress) == sum(len(rows) for rows in _replay_batches())
    codes = streams.read_batches(spark, f"{root}/reports/response_codes", SJ.CODES_SCHEMA).collect()
    assert sorted((_seconds(r.window_end), r.http_response, r.pageviews) for r in codes) == [(60, 200, 2), (120, 200, 1), (180, 200, 1)]


@pytest.mark.parametrize("start", [SJ.start_minute_traffic])
def test_messages_are_decoded_once_and_windows_kept_from_counts(spark, replay, start):
    root, src = replay
    decoding, windows = start(streams.message_stream(spark, src, 1), os.path.join(root, "once", start.__name__), AVAILABLE_NOW)
    _run([decoding, windows])
    assert sum(p.numInputRows for p in decoding.recentProgress) == sum(len(rows) for rows in _replay_batches())
    # A row for each window that a micro-batch touches; ids and bodies stay with the first query.
    assert sum(p.numInputRows for p in windows.recentProgress) == len(REPLAY) + 1
    assert [(o.operatorName, o.numShufflePartitions) for o in windows.lastProgress.stateOperators] == [("applyInPandasWithState", 2)]


def test_user_estimate_is_exact_for_few_and_close_for_many(spark):
    for users in (0, 100, 4095, 50_000):
        hashes = spark.range(users).select(F.array(F.xxhash64("id")).alias("h"))
        found = hashes.agg(panes.distinct_users(F.collect_list("h")).alias("n")).first()[0]
        assert found == users if users < panes.EXACT_USERS else abs(found - users) < 0.06 * users


def test_every_message_takes_one_route(spark):
    # Made-up messages: odd attributes, broken bodies with line breaks, copies that come again after a restart.
    root = tempfile.mkdtemp(prefix="logpulse-routes-")
    src, out = os.path.join(root, "messages"), os.path.join(root, "out")
    times = {
        "digits": "1704067200123", "zone": "2024-01-01T02:00:00.123456789+02:00", "far_zone": "2024-01-01T23:59:00Z",
        "no_zone": "2024-01-01T00:00:00", "blank": "", "line_end": "1704067200123\n", "too_late": "253402300800000", "huge": "9" * 30, "no_day": "2024-02-30T00:00:00Z",
    }
    rows = [message(name, 0, 0) | {"timestamp_attr": text} for name, text in times.items()]
    broken = message("broken", 0, 0, value='{"a":\r\n1}\n')
    source = lambda: streams.message_stream(spark, src, 1).select(
        "message_id", "publish_time", F.when(F.col("message_id") != "zone", F.create_map(F.lit("sent"), "timestamp_attr")).otherwise(F.create_map(F.lit("sent"), "timestamp_attr", F.lit("x"), F.lit("y"))).alias("attributes"), "value"
    )
    write_batches(src, [rows, [broken]])
    _run(routes.start_message_routes(source(), out, "sent", AVAILABLE_NOW))
    write_batches(src, [[dict(broken), dict(rows[0]), message("new", 5, 0)]], first=2)
    _run(routes.start_message_routes(source(), out, "sent", AVAILABLE_NOW))
    found = {r.message_id: r for r in routes.read_routes(spark, out).collect()}
    assert routes.read_routes(spark, out).count() == len(found) == len(times) + 2
    assert {i for i, r in found.items() if r.route == "record"} == {"digits", "zone", "far_zone", "new"}
    assert found["digits"].event_time == found["zone"].event_time and found["digits"].user_id == "a"
    assert {i for i, r in found.items() if r.route == "unreadable_time"} == set(times) - {"digits", "zone", "far_zone"}
    assert found["broken"].route == "dead_letter" and found["broken"].value == broken["value"]
    assert found["huge"].attributes == {"sent": "9" * 30} and found["huge"].value == rows[7]["value"]


def test_appends_to_a_named_table_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="logpulse-named-")
    src = os.path.join(root, "messages")
    name = "appended_" + os.path.basename(root).replace("-", "_")
    for first in (0, 1):
        write_batches(src, [[message(f"m{first}", 10, first)]], first=first)
        times = messages.with_attribute_time(streams.message_stream(spark, src, 1)).select("message_id", "event_time")
        _run([streams.start_append(times, name, f"{root}/checkpoint", AVAILABLE_NOW)])
    assert sorted(r.message_id for r in spark.table(name).collect()) == ["m0", "m1"]


def test_all_reports_from_one_reading_across_restarts(spark):
    """Tables hold what the single jobs give, also when the stream stops and starts again."""
    root = tempfile.mkdtemp(prefix="logpulse-tables-")
    src, out = os.path.join(root, "messages"), os.path.join(root, "out")
    batches = _replay_batches()
    # Made-up messages without a time that reads: one with a good body, one broken.
    batches[4] += [message("untimed", 45, 4) | {"timestamp_attr": "soon"}, message("bad2", 45, 4, value="oops") | {"timestamp_attr": "soon"}]
    spark.sql(f"CREATE DATABASE all_reports LOCATION '{root}/tables'")
    for first in range(0, len(batches), 4):
        write_batches(src, batches[first : first + 4], first)
        stream = streams.message_stream(spark, src, 1).select("message_id", F.create_map(F.lit("sent"), "timestamp_attr").alias("attributes"), "value")
        queries = report_tables.start_report_tables(stream, out, "sent", "all_reports", AVAILABLE_NOW)
        _run(queries)
        assert [q.lastProgress.stateOperators[0].numShufflePartitions for q in queries[1:]] == [2, 2]  # few rows, few tasks
    rows = lambda name, end: sorted((_seconds(r[end]), r.pageviews) for r in spark.table(f"all_reports.{name}").collect())
    held = {r.output_name: (r.row_count, r.messages) for r in report_tables.report_contents(spark, out, "all_reports").collect()}
    assert rows("stream_minute_traffic", "minute") == [(60, 2), (120, 1), (180, 1)]
    assert rows("stream_late_panes", "window_end") == [(60, 2), (60, 3), (60, 5), (120, 1), (180, 1)]
    assert held == {"stream_minute_traffic": (3, 4), "stream_late_panes": (5, 7), "stream_audit_rows": (11, 11), "stream_dead_letters": (2, 2)}


class _State:
    """The part of Spark's group state that the window functions use."""

    def __init__(self):
        self.get, self.watermark, self.hasTimedOut = None, 0, False

    exists = property(lambda self: self.get is not None)

    def getCurrentWatermarkMs(self):
        return self.watermark

    def update(self, value):
        self.get = value

    def remove(self):
        self.get = None

    def setTimeoutTimestamp(self, timestamp):
        assert timestamp >= self.watermark
        self.timeout = timestamp


def test_windows_of_a_block_share_a_state_call():
    day, state = 86_400_000, _State()
    on_block = panes.late_pane_function(60, 86_400)

    def call(watermark, rows):
        state.watermark, state.hasTimedOut = max(watermark - day - 60_000, 0), not rows
        frames = [pd.DataFrame(rows, columns=["window_end_ms", "n"])] if rows else []
        return [tuple(row) for frame in on_block((0,), iter(frames), state) for row in frame[["window_end_ms", "pageviews"]].to_numpy().tolist()]

    first, second = 10 * day + 60_000, 10 * day + 120_000
    assert call(10 * day, [(first, 2), (second, 3), (first, 1)]) == []
    assert call(first, []) == [(first, 3)]
    assert call(second, [(first, 1)]) == [(first, 4), (second, 3)]
    assert call(first + day, [(first, 5), (second, 1)]) == [(second, 4)]
    assert call(second + day, []) == [] and not state.exists


def test_closed_windows_of_a_block_share_a_state_call():
    state = _State()
    on_bucket = panes.closed_window_function(with_users=True)

    def call(watermark, rows):
        state.watermark, state.hasTimedOut = watermark, not rows
        frames = [pd.DataFrame(rows, columns=["window_end_ms", "n", "num_bytes", "users"])] if rows else []
        return [row for frame in on_bucket((0, 3), iter(frames), state) for row in frame.itertuples(index=False, name=None)]

    assert call(0, [(60_000, 2, 10, [7, 5]), (120_000, 1, 4, [5]), (60_000, 1, 1, [5])]) == []
    assert call(60_000, [(60_000, 9, 9, [9]), (120_000, 1, 1, [6])]) == [(60_000, 3, 3, 11, [5, 7])]
    assert call(120_000, []) == [(120_000, 3, 2, 5, [5, 6])] and not state.exists
