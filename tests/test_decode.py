"""The Spark decoder against a brute-force row-at-a-time decoder, over every line."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from table_folders import data_dir
from brute_decoder import decode as brute_decode
from brute_decoder import event_millis
from logpulse.functions import json_decode
from logpulse.operators import decode as D
from logpulse.sources import access_lines


def _expected(base):
    table = pq.read_table(f"{base}/access_lines.parquet", columns=["line_id", "value"]).to_pylist()
    accepted, rejected = {}, set()
    for row in table:
        rec = brute_decode(row["value"])
        if rec is None:
            rejected.add(row["line_id"])
        else:
            accepted[row["line_id"]] = rec
    return accepted, rejected


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_decode_matches_brute_force(spark, name):
    base = data_dir(name)
    accepted, rejected = _expected(base)
    lines = access_lines(spark, base)
    got = {r[0]: tuple(r[1:]) for r in D.decode(lines).collect()}
    got_rejected = {r.line_id for r in D.rejects(lines).collect()}
    assert got_rejected == rejected
    assert set(got) == set(accepted)
    for key, rec in accepted.items():
        assert got[key] == rec, key
    assert len(got) + len(got_rejected) == lines.count()


def test_lines_that_need_more_than_a_parse_by_type(spark):
    """Numbers keep their digits, strings are left alone, and a name's last value counts. All lines are made up."""
    rest = '"ip":"i","timestamp":"t","http_request":"r","http_response":200'
    numbers = ["10000000000000000000001e-22", "1e3", "1.5e1", "0.0012e5", "-12.50e1", "9223372036854775807.0", "9223372036854775808", "92233720368547758070e-1"]
    numbers += ["1e999999999999", "0e99999999999", "1e-99999999999", "12345678901234567.25", '"007.0"', '"1e2"', '" 1"', "1.0000000000000000000000001", "-0", "01.0"]
    values = [f'{{"user_id":"u",{rest},"user_agent":"a","num_bytes":{n}}}' for n in numbers]
    values += [line % rest for line in (
        """{"user_id":"u",%s,"user_agent":"x 'num_bytes': 1.5, y","num_bytes":7}""",
        '{"user_id":{"num_bytes":1.5},%s,"user_agent":[1.5, "a"],"num_bytes":7.0}',
        '{"user_id":"u","lat":"x","lat":1.5,%s,"user_agent":"a","num_bytes":7}',
        '{"user_id":"u","lat":1.5,"lat":"x",%s,"user_agent":"a","num_bytes":7}',
        '{"user_id":"u","lng":{"a":1},"lng":null,%s,"user_agent":"a","num_bytes":"n/a","num_bytes":7}',
        '{"user_id":12345678901234567.250,%s,"user_agent":1.50,"num_bytes":1.0}',
        '{"user_id":1.5,%s,"user_agent":"a\\"b: 1.5,\\\\","num_bytes":1.0}',
        '{"user_id":1.5,%s,"user_agent":"n1.5","num_bytes":1.0,"lng":-0.5}',
        '{"user_id":1.5,%s,"user_agent":1e3,"num_bytes":1.0, 1.5:2}',
        '{"user_id":1.5,%s,"user_agent":1 2,"num_bytes":1.0}',
        '{"user_id":1.5,%s,"user_agent":"a" "b","num_bytes":1.0}',
        '{"user_id":1.5,%s,"user_agent":"a","num_bytes":1.0"}',
    )]
    lines = spark.createDataFrame(list(enumerate(values)), "line_id long, value string")
    found = {r[0]: tuple(r[1:]) for r in D.decode(lines).collect()}
    assert found == {i: record for i, value in enumerate(values) if (record := brute_decode(value))}
    assert {r.line_id for r in D.rejects(lines).collect()} == set(range(len(values))) - set(found)


def test_zones_up_to_a_day(spark):
    times = ["2025-03-01T10:00:00+19:00", "2025-03-01T10:00:00.123456789-23:59", "2025-03-01T10:00:00+24:00", "2025-03-01T10:00:00.5", "2025-03-01T10:00:00.5Z", "2025-03-01T10:00:00+05:30", "2025-02-30T10:00:00+05:30"]
    rows = D.with_event_time(spark.createDataFrame([(t,) for t in times], "timestamp string")).selectExpr("timestamp", "unix_millis(timestamp_joda)").collect()
    assert dict(map(tuple, rows)) == {t: event_millis(t) for t in times}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_event_time_matches_brute_force(spark, name):
    base = data_dir(name)
    decoded = D.with_event_time(D.decode(access_lines(spark, base)))
    for row in decoded.select("timestamp", "timestamp_joda").collect():
        expect = event_millis(row.timestamp)
        if expect is None:
            assert row.timestamp_joda is None, row.timestamp
        else:
            got = row.timestamp_joda
            from datetime import timezone
            millis = int(got.replace(tzinfo=timezone.utc).timestamp() * 1000) if got.tzinfo is None else int(got.timestamp() * 1000)
            assert abs(millis - expect) < 1, (row.timestamp, got)


def test_members_of_any_object_have_a_kind(spark):
    cases = {
        """{"a": 1, "a": "1", 'b': -1.5e3, "c\\u0041": null, "d": {"x": "s"}, "e": [1], "f": true, "": "n1"}""":
            {"a": "string", "b": "number", "cA": "null", "d": "object", "e": "array", "f": "boolean", "": "string"},
        ' {"a": "}"} \t': {"a": "string"},
        "{}": {},
        '{"a": 1} {"a": 1}': None,
        '{"a": 1': None,
        "[1]": None,
        "null": None,
        " ": None,
    }
    rows = spark.createDataFrame([(x,) for x in cases], "value string").select("value", json_decode.member_kinds(F.col("value")).alias("kinds")).collect()
    assert {r.value: None if r.kinds is None else {x.field: x.kind for x in r.kinds} for r in rows} == cases
