"""Physical-plan checks: JVM-only decoding, one parse per line and no shuffle, pushed filters, one shuffle per count."""

from __future__ import annotations

import contextlib
import io

from table_folders import data_dir
from logpulse.operators import decode as D
from logpulse.operators import activity, filters, traffic
from logpulse.plans import jobs
from logpulse.sources import streams, tables
from logpulse.streaming import analysis
from logpulse.streaming import jobs as stream_jobs


def physical(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def node_names(plan: str) -> list[str]:
    return [line.split(")", 1)[1].split()[0] for line in plan.splitlines() if line.startswith("(")]


def test_decode_is_jvm_only_and_parses_once(spark):
    plan = physical(D.decode(tables.access_lines(spark, data_dir("sf0.01"))))
    assert "EvalPython" not in plan
    names = node_names(plan)
    assert "Exchange" not in names and names.index("Generate") < names.index("Filter")
    assert plan.count("from_json(StructField(user_id") == 1


def test_typed_extract_pushes_the_size_range_to_the_scan(spark):
    plan = physical(filters.extract(tables.typed_logs(spark, data_dir("sf0.01"))))
    assert "GreaterThan(num_bytes,150)" in plan and "LessThanOrEqual(num_bytes,400)" in plan
    assert "ReadSchema: struct<ip:string,lat:double,lng:double,timestamp:string,num_bytes:bigint>" in plan


def test_minute_count_over_typed_records_shuffles_once(spark):
    logs = D.time_valid(tables.typed_logs(spark, data_dir("sf0.01")))
    names = node_names(physical(traffic.window_counts(logs, D.EVENT_TIME)))
    assert names.count("Exchange") == 1
    assert names.count("HashAggregate") == 2


def test_gaps_and_late_messages_parse_each_line_once(spark):
    gaps = activity.traffic_gaps(D.time_valid(D.decode(tables.access_lines(spark, data_dir("sf0.01")))), D.EVENT_TIME)
    plan = physical(gaps)
    assert node_names(plan).count("Scan") == 1 and plan.count("from_json(StructField(user_id") == 1
    assert physical(analysis.dropped_late(tables.log_messages(spark, data_dir("sf0.01")))).count("from_json(StructField(user_id") == 1


def test_staging_stores_what_the_job_reads(spark, tmp_path):
    lines = tables.access_lines(spark, data_dir("sf0.001"))
    jobs.minute_traffic_job(spark, lines, str(tmp_path))
    staged = spark.read.parquet(f"{tmp_path}/staging")
    records = staged.where("_route = 'record'")
    assert records.where("timestamp_joda is null or user_id is not null or line_id is not null").isEmpty() and not records.isEmpty()
    assert staged.where("_route = 'time_rejected' and user_id is null").isEmpty()


def test_window_jobs_deal_messages_before_decoding(spark):
    stream, table = streams.message_stream(spark, data_dir("sf0.001")), tables.log_messages(spark, data_dir("sf0.001"))
    jobs_found = [stream_jobs.window_partials_stream(stream), stream_jobs.late_panes_stream(stream), stream_jobs.minute_traffic_sql_stream(table)]
    for names in (node_names(physical(job)) for job in jobs_found):
        assert names.index("Exchange") < names.index("Generate")


def test_decoding_and_deduplication_share_a_shuffle(spark):
    stream = streams.message_stream(spark, data_dir("sf0.001"))
    for job in (stream_jobs.window_partials_stream(stream), stream_jobs.late_panes_stream(stream)):
        assert node_names(physical(job)).count("Exchange") == 2


def test_window_rows_are_summed_up_before_the_state_function(spark):
    names = node_names(physical(stream_jobs.window_partials_stream(streams.message_stream(spark, data_dir("sf0.001")), with_users=True)))
    assert "MapInArrow" in names
