"""Boundary rules of the batch jobs on small rows built here (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logpulse.operators import activity, filters, traffic
from logpulse.operators import decode as D
from logpulse.plans import jobs
from logpulse.plans import sql as statements
from stream_files import body


def line(user, ts, num_bytes, **extra):
    record = {
        "user_id": user,
        "ip": "192.0.2.1",
        "lat": 1.5,
        "lng": 2.5,
        "timestamp": ts,
        "http_request": "GET /index.html HTTP/1.0",
        "user_agent": "agent-0",
        "http_response": 200,
        "num_bytes": num_bytes,
    }
    record.update(extra)
    return json.dumps(record)


BOUNDARY = [
    ("a", "2025-03-03T22:07:40.214042Z", 200),
    ("a", "2025-03-03T22:07:40.214043Z", 151),
    ("a", "2025-03-03T22:07:59.999999Z", 150),
    ("b", "2025-03-03T22:08:00Z", 400),
    ("b", "2025-03-03T22:08:30Z", 401),
    ("c", "2025-03-03T22:10:00Z", 300),
]


def frame(spark, values):
    return spark.createDataFrame([(i + 1, "logs/f.json", v) for i, v in enumerate(values)], "line_id long, file_name string, value string")


def boundary_lines(spark):
    return frame(spark, [line(u, t, b) for u, t, b in BOUNDARY])


def utc(text):
    return dt.datetime.fromisoformat(text)


def test_user_statistics(spark, tmp_path):
    nested = jobs.user_traffic_job(spark, boundary_lines(spark), str(tmp_path / "users"))
    got = {r.key.user_id: tuple(r.value) for r in nested.collect()}
    assert got == {"a": (3, 501, 200, 150), "b": (2, 801, 401, 400), "c": (1, 300, 300, 300)}
    again = jobs.user_traffic_job(spark, boundary_lines(spark), str(tmp_path / "users"))
    assert again.count() == 3


def test_minute_windows_and_sql_agree(spark, tmp_path):
    counts = jobs.minute_traffic_job(spark, boundary_lines(spark), str(tmp_path / "minutes"))
    got = sorted((r.minute, r.pageviews) for r in counts.collect())
    assert got == [(utc("2025-03-03 22:07:00"), 3), (utc("2025-03-03 22:08:00"), 2), (utc("2025-03-03 22:10:00"), 1)]
    by_sql = jobs.minute_traffic_sql_job(spark, boundary_lines(spark), str(tmp_path / "minutes_sql"))
    assert sorted(tuple(r) for r in by_sql.collect()) == sorted(tuple(r) for r in counts.collect())


def test_extract_cutoff_and_range(spark, tmp_path):
    extract = jobs.archive_and_extract_job(spark, boundary_lines(spark), str(tmp_path / "extract"))
    assert sorted(r.num_bytes for r in extract.collect()) == [151, 300, 400]
    archived = spark.read.text(str(tmp_path / "extract" / "archive")).collect()
    assert sorted(r.value for r in archived) == sorted(line(u, t, b) for u, t, b in BOUNDARY)


def test_cutoff_compares_instants_at_full_precision(spark):
    rows = [
        line("x", "2025-03-03T22:07:40.214042001Z", 200),
        line("x", "2025-03-03T23:07:40.214042+01:00", 200),
        line("x", "2025-03-03T22:07:40.214042", 200),
        line("x", "2025-03-03T17:07:40.214043-05:00", 200),
        line("x", "03/Mar/2025:22:10:00 +0000", 200),
    ]
    kept = filters.after_cutoff(D.decode(frame(spark, rows))).select("line_id").collect()
    assert sorted(r.line_id for r in kept) == [1, 4]


def test_byte_range_ends(spark):
    rows = [line("x", "2025-03-03T22:08:00Z", b) for b in (150, 151, 400, 401)]
    kept = filters.bytes_in_range(D.decode(frame(spark, rows))).collect()
    assert sorted(r.num_bytes for r in kept) == [151, 400]


def test_drop_of_unknown_column_is_an_error(spark):
    decoded = D.decode(boundary_lines(spark))
    try:
        filters.drop_fields(decoded, "no_such_column")
    except ValueError as error:
        assert "no_such_column" in str(error)
    else:
        raise AssertionError("dropping an unknown column must fail")


DECODING_CASES = {
    "extra field": (line("u", "2025-03-03T22:08:00Z", 5, referer="x"), True),
    "missing lat": ('{"user_id":"u","ip":"i","timestamp":"t","http_request":"r","user_agent":"a","http_response":200,"num_bytes":5}', True),
    "name twice": ('{"user_id":"u","ip":"i","timestamp":"t","http_request":"r","user_agent":"a","http_response":200,"num_bytes":5,"num_bytes":7}', True),
    "single quotes": ("{'user_id':'u','ip':'i','timestamp':'t','http_request':'r','user_agent':'a','http_response':200,'num_bytes':5}", True),
    "number as string field": (line(7, "2025-03-03T22:08:00Z", 5), True),
    "integral decimal": (line("u", "2025-03-03T22:08:00Z", 5.0), True),
    "number in a string": (line("u", "2025-03-03T22:08:00Z", "12"), True),
    "fraction": (line("u", "2025-03-03T22:08:00Z", 1.5), False),
    "not a number": (line("u", "2025-03-03T22:08:00Z", "n/a"), False),
    "truncated": (line("u", "2025-03-03T22:08:00Z", 5)[:40], False),
    "array": ("[1, 2]", False),
    "number": ("5", False),
    "trailing text": (line("u", "2025-03-03T22:08:00Z", 5) + " x", False),
    "second object": (line("u", "2025-03-03T22:08:00Z", 5) + '{"user_id":"v"}', False),
    "required missing": ('{"ip":"i","timestamp":"t","http_request":"r","user_agent":"a","http_response":200,"num_bytes":5}', False),
    "empty object": ("{}", False),
    "blank": ("   ", False),
    "null": ("null", False),
    "unquoted names": ('{user_id:"u",ip:"i","timestamp":"t","http_request":"r","user_agent":"a","http_response":200,"num_bytes":5}', False),
    "string lat": (line("u", "2025-03-03T22:08:00Z", 5, lat="1.5"), False),
    "object in string field": (line({"family": "Q", "major": 121}, "2025-03-03T22:08:00Z", 5), True),
    "beyond 64 bits": (line("u", "2025-03-03T22:08:00Z", 9223372036854775808), False),
}


def test_decoding_routes(spark):
    names = list(DECODING_CASES)
    lines = frame(spark, [DECODING_CASES[n][0] for n in names])
    accepted = {r.line_id for r in D.decode(lines).collect()}
    rejected = {r.line_id for r in D.rejects(lines).collect()}
    assert accepted.isdisjoint(rejected) and len(accepted | rejected) == len(names)
    for index, name in enumerate(names, start=1):
        assert (index in accepted) == DECODING_CASES[name][1], name
    decoded = {r.line_id: r for r in D.decode(lines).collect()}
    assert decoded[names.index("name twice") + 1].num_bytes == 7
    assert decoded[names.index("object in string field") + 1].user_id == '{"family":"Q","major":121}'
    assert decoded[names.index("number as string field") + 1].user_id == "7"


def test_sessions_split_after_more_than_thirty_minutes(spark):
    times = ["2025-03-01T10:00:00Z", "2025-03-01T10:30:00Z", "2025-03-01T11:00:00.001Z", "2025-03-01T11:00:00.001Z", "2025-03-01T12:59:59Z", "2025-03-01T13:29:59Z"]
    timed = D.time_valid(D.decode(frame(spark, [line("u", t, 1) for t in times])))
    got = sorted((r.session_start, r.session_end, r.pageviews) for r in activity.sessions(timed, D.EVENT_TIME).collect())
    assert got == [
        (utc("2025-03-01 10:00:00"), utc("2025-03-01 10:30:00"), 2),
        (utc("2025-03-01 11:00:00.001"), utc("2025-03-01 11:00:00.001"), 2),
        (utc("2025-03-01 12:59:59"), utc("2025-03-01 13:29:59"), 2),
    ]


def test_gaps_between_busy_minutes(spark):
    timed = D.time_valid(D.decode(boundary_lines(spark)))
    got = [tuple(r) for r in activity.traffic_gaps(timed, D.EVENT_TIME).collect()]
    assert got == [(utc("2025-03-03 22:09:00"), utc("2025-03-03 22:10:00"), 1)]


def test_gaps_across_days(spark):
    times = ["2025-03-01T23:58:10Z", "2025-03-02T00:01:00Z", "2025-03-04T00:00:30Z"]
    timed = D.time_valid(D.decode(frame(spark, [line("u", t, 1) for t in times])))
    got = sorted(tuple(r) for r in activity.traffic_gaps(timed, D.EVENT_TIME).collect())
    assert got == [
        (utc("2025-03-01 23:59:00"), utc("2025-03-02 00:01:00"), 2),
        (utc("2025-03-02 00:02:00"), utc("2025-03-04 00:00:00"), 2878),
    ]


def test_top_users_ties_by_user_id(spark):
    values = [line(u, "2025-03-03T22:08:00Z", 1) for u in ["b", "a", "c", "c", "B"]]
    got = [tuple(r) for r in traffic.top_users(D.decode(frame(spark, values)), 3).orderBy("rank").collect()]
    assert got == [(1, "c", 2), (2, "B", 1), (3, "a", 1)]


def test_sum_overflow_fails(spark):
    values = [line("u", "2025-03-03T22:08:00Z", 9223372036854775807), line("u", "2025-03-03T22:08:01Z", 1)]
    try:
        traffic.user_stats(D.decode(frame(spark, values))).collect()
    except Exception as error:
        assert "overflow" in str(error)
    else:
        raise AssertionError("a sum beyond 64 bits must fail")


seconds = st.integers(min_value=0, max_value=6 * 3600)
garbage = st.sampled_from(["", "null", "{}", "[1]", "{'x': 1", "x"])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(seconds, garbage), min_size=1, max_size=30))
def test_properties_of_windows_and_routes(spark, items):
    origin = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    values = [
        line("u%d" % (item % 3), (origin + dt.timedelta(seconds=item, milliseconds=item % 7)).strftime("%Y-%m-%dT%H:%M:%S.%fZ"), item)
        if isinstance(item, int)
        else item
        for item in items
    ]
    lines = frame(spark, values)
    accepted, rejected = D.decode(lines).count(), D.rejects(lines).count()
    assert accepted + rejected == len(values)
    assert accepted == sum(isinstance(i, int) for i in items)
    timed = D.time_valid(D.decode(lines))
    counts = traffic.window_counts(timed, D.EVENT_TIME)
    assert (counts.agg(F.sum("pageviews")).first()[0] or 0) == accepted
    by_sql = spark.sql(statements.MINUTE_TRAFFIC, logs=timed)
    assert sorted(tuple(r) for r in by_sql.collect()) == sorted(tuple(r) for r in counts.collect())
    sliding = traffic.sliding_window_counts(timed, D.EVENT_TIME, 5, 1)
    assert (sliding.agg(F.sum("pageviews")).first()[0] or 0) == 5 * accepted


def test_jobs_read_plain_text_log_files(spark, tmp_path):
    from logpulse.sources import tables

    folder = tmp_path / "logs"
    folder.mkdir()
    values = [line(u, t, b) for u, t, b in BOUNDARY]
    (folder / "access-22.json").write_text("\n".join(values[:4] + ["{broken"]) + "\n")
    (folder / "access-23.json").write_text("\n".join(values[4:]) + "\n")
    lines = tables.log_files(spark, str(folder))
    nested = jobs.user_traffic_job(spark, lines, str(tmp_path / "users"))
    assert {r.key.user_id: tuple(r.value) for r in nested.collect()} == {
        "a": (3, 501, 200, 150),
        "b": (2, 801, 401, 400),
        "c": (1, 300, 300, 300),
    }
    minutes = jobs.minute_traffic_job(spark, lines, str(tmp_path / "minutes"))
    assert sorted(r.pageviews for r in minutes.collect()) == [1, 2, 3]
    quarantined = jobs.reject_lines_job(spark, lines, str(tmp_path / "rejects")).collect()
    assert [r.value for r in quarantined] == ["{broken"] and quarantined[0].file_name.endswith("access-22.json")
    extract = jobs.archive_and_extract_job(spark, lines, str(tmp_path / "extract"))
    assert sorted(r.num_bytes for r in extract.collect()) == [151, 300, 400]


def _lines(spark, *values):
    return spark.createDataFrame(list(enumerate(values)), "line_id long, value string")


def test_strict_check_covers_rows_that_are_dropped_later(spark):
    good = body(10)
    assert D.decode_strict(_lines(spark, good, good)).where("line_id = 1").count() == 1
    with pytest.raises(Exception, match="rejected log line: line_id=0"):
        D.decode_strict(_lines(spark, "broken", good)).where("line_id = 1").collect()


def test_lines_that_only_look_like_one_object(spark):
    good = body(10)
    bad = [good + "]", good + "] garbage", good + '] {"x":1}', good + good, good.replace("100", '"12\\n"'), good.replace('"a"', "NaN")]
    found = D.decode(_lines(spark, good, good + " \n", *bad)).select("line_id").collect()
    assert sorted(r.line_id for r in found) == [0, 1]


def test_stored_extract_and_quarantine(spark, tmp_path):
    lines = _lines(spark, body(10), "broken \x01 text")
    jobs.archive_and_extract_job(spark, lines, str(tmp_path / "a"))
    stored = spark.read.parquet(str(tmp_path / "a" / "extract"))
    assert stored.count() == 0 and stored.columns == list(filters.EXTRACT_COLUMNS)
    assert [tuple(r) for r in jobs.reject_lines_job(spark, lines, str(tmp_path / "r")).collect()] == [(1, "broken \x01 text")]
    assert [r.value for r in spark.read.text(str(tmp_path / "r" / "quarantine")).collect()] == ["broken \x01 text"]
