"""Linked users, the private export, reject causes, named tables and repeated loads on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from logpulse.operators import audience, causes, clients, privacy
from logpulse.operators import decode as D
from logpulse.plans import analyses, loads
from logpulse.sources import sinks, tables
from table_folders import data_dir
from test_batch_rules import frame, line


def _groups(pairs):
    """Groups by repeated merging of sets: ``user: (smallest user, users, addresses)``."""
    groups = []
    for user, ip in pairs:
        near = [g for g in groups if user in g[0] or ip in g[1]]
        groups = [g for g in groups if g not in near]
        groups.append(({user}.union(*[g[0] for g in near]), {ip}.union(*[g[1] for g in near])))
    return {u: (min(users), len(users), len(ips)) for users, ips in groups for u in users}


def test_linked_users_match_merged_sets(spark):
    base = data_dir("sf0.001")
    table = pq.read_table(f"{base}/client_requests.parquet", columns=["user_id", "ip"]).to_pydict()
    expected = _groups(sorted(set(zip(table["user_id"], table["ip"]))))
    got = analyses.linked_users(spark, base).collect()
    assert len(got) == len(expected) and {r[0]: tuple(r[1:]) for r in got} == expected


def test_users_link_over_several_steps(spark):
    pairs = [("d", "1"), ("c", "1"), ("c", "2"), ("b", "2"), ("b", "3"), ("a", "3"), ("z", "9")]
    got = audience.linked_users(spark.createDataFrame(pairs, "user_id string, ip string"))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == {**{u: ("a", 4, 3) for u in "abcd"}, "z": ("z", 1, 1)}
    assert audience.linked_users(spark.createDataFrame([], "user_id string, ip string")).count() == 0


def test_private_export_coarsens_and_keys(spark):
    values = [
        line("ann", "2025-03-03T22:07:40Z", 5, ip="10.1.2.3", lat=-0.5, lng=179.9, http_request="GET /a?token=1 HTTP/1.0"),
        line("ann", "2025-03-03T23:00:00Z", 5, ip="10.01.2.3", lat=91, lng=1),
        line("bob", "2025-03-03T23:00:00Z", 5, ip="10.1.2.256", lat=1, lng=None),
    ]
    rows = D.time_valid(D.decode(frame(spark, values)))
    secret = b"made up for this test" * 5
    got = privacy.without_personal_data(rows, D.EVENT_TIME, secret).collect()
    key = lambda user: hmac.new(secret, user.encode(), hashlib.sha256).hexdigest()
    assert [r.user_key for r in got] == [key("ann"), key("ann"), key("bob")]
    assert [(r.network, r.lat, r.lng, r.path) for r in got] == [("10.1.2.0", -1, 179, "/a"), (None, None, None, "/index.html"), (None, None, None, "/index.html")]
    assert got[0].hour == dt.datetime(2025, 3, 3, 22)


def test_causes_name_the_first_field(spark):
    good = line("a", "2025-03-03T22:07:40Z", 5)
    cases = {
        " \t": ("blank", None),
        "null": ("not_object", None),
        "[1, 2]": ("not_object", None),
        "12": ("not_object", None),
        good + " x": ("broken", None),
        good + good: ("broken", None),
        good[:-3]: ("broken", None),
        "{}": ("missing_field", "user_id"),
        line("a", None, "x"): ("missing_field", "timestamp"),
        line("a", "t", 1.5, lng="2"): ("bad_value", "lng"),
        line("a", "t", 1.5): ("bad_value", "num_bytes"),
    }
    rejected = D.rejects(frame(spark, [*cases, good]), keep=("file_name",))
    assert {r.value: (r.cause, r.field) for r in causes.with_cause(rejected).collect()} == cases


def test_unquoted_numbers_keep_their_digits(spark):
    base = line("USER", "2025-03-03T22:07:40Z", 5)
    values = [base.replace('"USER"', x) for x in ("1.10", "12345678901234567890.5", "1e3", "7", "01.5")]
    values.append(base.replace('"num_bytes": 5', '"num_bytes": 9007199254740993.0'))
    got = {r.line_id: (r.user_id, r.num_bytes) for r in D.decode(frame(spark, values)).collect()}
    assert got == {1: ("1.10", 5), 2: ("12345678901234567890.5", 5), 3: ("1e3", 5), 4: ("7", 5), 6: ("USER", 9007199254740993)}


def test_named_table_is_replaced_and_may_be_empty(spark, tmp_path):
    name = "replaced_in_test"
    sinks.replace_named_table(spark.range(3), name, str(tmp_path))
    assert spark.table(name).count() == 3
    sinks.replace_named_table(spark.range(0), name, str(tmp_path))
    assert spark.table(name).count() == 0


def test_a_load_that_comes_again_changes_nothing(spark, tmp_path):
    lines = [
        (1, "logs/2025-03-03/a.json", line("a", "2025-03-03T10:00:00Z", 1)),
        (2, "logs/2025-03-04/a.json", line("a", "2025-03-03T10:00:30Z", 1)),
        (3, "logs/2025-03-04/a.json", line("a", "2025-03-04T10:00:00Z", 1)),
        (4, "logs/2025-02-30/a.json", line("a", "2025-03-04T10:00:00Z", 1)),
        (5, "logs/2025-03-05/a.json", "broken"),
    ]
    df = spark.createDataFrame(lines, "line_id long, file_name string, value string")
    once = loads.load_by_date(spark, df, str(tmp_path))
    again = loads.load_by_date(spark, df.where("line_id in (2, 3)"), str(tmp_path), once)
    rows = lambda t: sorted((r.minute, r.pageviews, sorted(r.loads.items())) for r in t.collect())
    assert rows(once) == rows(again) and [r[1] for r in rows(once)] == [2, 2]
    day = lambda d: dt.date(2025, 3, d)
    assert {tuple(r) for r in loads.load_report(df, again).collect()} == {(day(3), 1, 1, 1, 0), (day(4), 2, 2, 1, 1), (day(5), 1, 0, 0, 0), (None, 1, 1, 0, 1)}


def test_automated_clients_are_found_among_those_held_out(spark):
    base = data_dir("sf0.01")
    requests, reviews = (spark.read.parquet(tables.table_path(base, name)) for name in ("client_requests", "client_reviews"))
    held_out = F.pmod(F.xxhash64("user_id"), F.lit(3)) == 0
    found = clients.automated_clients(D.with_event_time(requests), reviews.where(~held_out), D.EVENT_TIME)
    assert found.count() == requests.select("user_id").distinct().count()
    judged = found.join(reviews.where(held_out).withColumnRenamed("is_automated", "reviewed"), "user_id").collect()
    right = sum(r.is_automated == r.reviewed for r in judged)
    assert len(judged) >= 20 and right >= 0.9 * len(judged), (right, len(judged))


def test_history_counts_each_minute_once(spark):
    # Made-up counts: minute 1 in log files only, 2 in both, 3 in the stream only.
    at = lambda m: dt.datetime(2025, 3, 1, 0, m)
    schema = "minute timestamp, pageviews long"
    batch, stream = spark.createDataFrame([(at(1), 5), (at(2), 7)], schema), spark.createDataFrame([(at(2), 6), (at(3), 4)], schema)
    found = {(r.minute.minute, r.pageviews, r.source) for r in loads.join_history(batch, stream).collect()}
    assert found == {(1, 5, "batch"), (2, 7, "batch"), (3, 4, "stream")}
