"""Reports without an exact statement: tolerances against brute force, recomputation, known labels."""

from __future__ import annotations

import collections
import datetime as dt
import math

import duckdb
import pandas as pd

from table_folders import data_dir
from logpulse.operators import anomaly, clustering
from logpulse.operators import decode as D
from logpulse.plans import reference_sql, reports
from logpulse.streaming import analysis


def _timed_rows(base):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW access_lines AS SELECT * FROM read_parquet('{base}/access_lines.parquet')")
    return con.execute(reference_sql.TIMED + "\nSELECT user_id, event_ms, num_bytes FROM timed").fetchdf()


def test_hourly_unique_users_within_tolerance(spark):
    base = data_dir("sf0.01")
    rows = _timed_rows(base)
    exact = rows.assign(hour=rows.event_ms // 3_600_000).groupby("hour").user_id.nunique()
    got = {int(r.hour.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600: r.unique_users for r in reports.approx_hourly_unique_users(spark, base).collect()}
    assert set(got) == set(int(h) for h in exact.index)
    for hour, n in exact.items():
        estimate = got[int(hour)]
        if n <= 100:
            assert estimate == n
        else:
            assert abs(estimate - n) <= 0.05 * n


def test_percentiles_within_rank_tolerance(spark):
    base = data_dir("sf0.01")
    rows = _timed_rows(base)
    rows["hour"] = rows.event_ms // 3_600_000
    got = {int(r.hour.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600: r for r in reports.approx_bytes_percentiles(spark, base).collect()}
    for hour, group in rows.groupby("hour"):
        values = sorted(group.num_bytes.tolist())
        n = len(values)
        row = got[int(hour)]
        for q, value in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            target = math.ceil(q * n)
            low = values.index(value) + 1
            high = n - values[::-1].index(value)
            assert low <= target + 0.01 * n and high >= target - 0.01 * n, (hour, q, value)


def test_anomaly_expectation_matches_recomputation(spark):
    base = data_dir("sf0.01")
    rows = _timed_rows(base)
    minutes = rows.groupby(rows.event_ms // 60_000).size().rename("n").reset_index().rename(columns={"event_ms": "m"})
    views = dict(zip(minutes.m.tolist(), minutes.n.tolist()))
    busy, totals = collections.defaultdict(set), collections.Counter()
    for m, n in views.items():
        busy[m % 1440 // 60].add(m // 1440)
        totals[m // 1440, m % 1440 // 60] += n
    got = {int(r.minute.replace(tzinfo=dt.timezone.utc).timestamp()) // 60: r for r in reports.traffic_anomaly_minutes(spark, base).collect()}
    for m in set(got) | set(views):
        day, hour = m // 1440, m % 1440 // 60
        history = [d for d in range(day - 7, day) if any(d - 7 <= t <= d for t in busy[hour])]
        assert got[m].pageviews == views.get(m, 0)
        if history:
            assert abs(got[m].expected - sum(totals[d, hour] for d in history) / (60 * len(history))) < 1e-9
        else:
            assert got[m].expected is None and not got[m].is_anomaly


def test_anomaly_flags_an_outage(spark):
    # Made-up traffic: 30 requests in every minute of an hour on three days, but none for two minutes of the last day.
    origin = dt.datetime(2025, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    silent = {(2, 20), (2, 21)}
    stamps = [origin + dt.timedelta(days=d, minutes=k, seconds=s) for d in range(3) for k in range(60) if (d, k) not in silent for s in range(30)]
    frame = spark.createDataFrame(pd.DataFrame({"timestamp_joda": stamps}))
    flagged = anomaly.anomaly_minutes(frame, "timestamp_joda").where("is_anomaly").collect()
    assert {(r.minute.day - 1, r.minute.minute, r.pageviews) for r in flagged} == {(2, 20, 0), (2, 21, 0)}
    assert anomaly.anomaly_minutes(frame.limit(0), "timestamp_joda").count() == 0


def test_forecast_goes_by_clock_hours(spark):
    # Made-up counts: traffic in the hours from 0:00 and 9:00 only; minutes carry their window's end.
    counts = [(dt.datetime(2025, 3, 1, 0, 5), 1000), (dt.datetime(2025, 3, 1, 9, 5), 200)]
    got = analysis.hourly_forecast(spark.createDataFrame(counts, "minute timestamp, pageviews long")).collect()
    assert {r.hour.hour: r.forecast_pageviews for r in got} == {1: 1000.0, 10: 100.0}


def test_anomaly_flags_a_burst(spark):
    # Made-up traffic: three quiet days with one request per minute, then one burst minute.
    origin = dt.datetime(2025, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    stamps = [origin + dt.timedelta(days=d, minutes=k) for d in range(4) for k in range(60)]
    stamps += [origin + dt.timedelta(days=3, minutes=30, seconds=s % 60, milliseconds=s) for s in range(200)]
    frame = spark.createDataFrame(pd.DataFrame({"timestamp_joda": stamps}))
    flagged = [r.minute for r in anomaly.anomaly_minutes(frame, "timestamp_joda").where("is_anomaly").collect()]
    assert [m.replace(tzinfo=dt.timezone.utc) for m in flagged] == [origin + dt.timedelta(days=3, minutes=30)]


def test_crawler_clustering_separates_made_up_bots(spark):
    # Made-up users: 20 people with a few requests spread over hours, 3 bots with bursts of many requests.
    origin = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for u in range(20):
        for k in range(5):
            rows.append((f"person{u}", f"10.0.0.{u}", origin + dt.timedelta(hours=k, minutes=u), f"GET /page{k} HTTP/1.1", 200, 1000 + k))
    for b in range(3):
        for k in range(400):
            rows.append((f"bot{b}", f"198.51.100.{k % 4}", origin + dt.timedelta(minutes=k // 50, seconds=k % 50), f"GET /item/{k} HTTP/1.1", 404 if k % 3 else 200, 300))
    frame = spark.createDataFrame(rows, "user_id string, ip string, timestamp_joda timestamp, http_request string, http_response long, num_bytes long")
    labels = {r.user_id: r.is_automated for r in clustering.crawler_users(frame, "timestamp_joda").collect()}
    assert {u for u, bot in labels.items() if bot} == {"bot0", "bot1", "bot2"}


def test_crawler_on_the_tables_flags_the_busiest_client(spark):
    base = data_dir("sf0.01")
    result = reports.crawler_users(spark, base)
    top = result.orderBy(result.pageviews.desc()).first()
    assert top.is_automated
    counts = collections.Counter(r.is_automated for r in result.collect())
    assert counts[True] < counts[False]
