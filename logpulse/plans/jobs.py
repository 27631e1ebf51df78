"""End-to-end batch jobs that write outputs.

Each job takes input DataFrames and output folders. Jobs that need both
typed records and quarantines decode the input once: a routed write stores
accepted, time-valid records, records whose timestamp does not read, and
rejected raw lines as separate partitions of one Parquet dataset (the
staging area). Aggregations then read the typed, columnar records instead of
parsing JSON again.

The functions at the end run a job over the tables of one input folder,
writing under the session's shared checkpoint folder, and return the written
result read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.json_decode import typed_fields
from logpulse.operators import decode as D
from logpulse.operators import filters, traffic
from logpulse.plans import sql as statements
from logpulse.schema import LOG_FIELDS
from logpulse.sources import sinks, tables, workspace

RECORD = "record"
TIME_REJECTED = "time_rejected"
REJECTED = "rejected"
EXTRACT = "extract"


def line_keys(lines: DataFrame) -> list[str]:
    """Columns that identify a line: ``line_id`` for line tables, ``file_name`` for text files."""
    for key in ("line_id", "file_name"):
        if key in lines.columns:
            return [key]
    return []


def _routed_lines(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Every line with its parse, typed fields, event time and route name."""
    marked = D.mark(lines)
    typed = marked.select(*keep, "value", D.ACCEPTED, *typed_fields(F.col(D.PARSED)))
    timed = D.with_event_time(typed)
    route = (
        F.when(~F.col(D.ACCEPTED), F.lit(REJECTED))
        .when(F.col(D.EVENT_TIME).isNull(), F.lit(TIME_REJECTED))
        .otherwise(F.lit(RECORD))
    )
    return timed.withColumn("_route_name", route)


def stage_lines(lines: DataFrame, path: str, keep: Sequence[str] | None = None, record_columns: Sequence[str] | None = None) -> sinks.Routed:
    """Decode ``lines`` once into a staging dataset with three routes.

    ``record``: keep columns, nine log fields and ``timestamp_joda``;
    ``time_rejected``: keep columns and the nine log fields;
    ``rejected``: keep columns and the raw ``value``.

    ``keep`` defaults to the line's identifying column (:func:`line_keys`).
    ``record_columns`` names the columns that a job reads of its records, if
    it needs no others; quarantined lines are always whole.
    """
    keep = line_keys(lines) if keep is None else list(keep)
    routes = {
        RECORD: list(record_columns or [*keep, *LOG_FIELDS, D.EVENT_TIME]),
        TIME_REJECTED: [*keep, *LOG_FIELDS],
        REJECTED: [*keep, "value"],
    }
    routed = _routed_lines(lines, keep)
    return sinks.write_routed(routed, path, routes, F.col("_route_name"))


def _stage_keys(stage: sinks.Routed) -> list[str]:
    return [k for k in ("line_id", "file_name") if k in stage.schema.fieldNames()]


def decoded_from_stage(spark: SparkSession, stage: sinks.Routed) -> DataFrame:
    """All accepted records of a staging dataset, timestamps readable or not."""
    return stage.read(spark, [RECORD, TIME_REJECTED], [*_stage_keys(stage), *LOG_FIELDS])


def timed_from_stage(spark: SparkSession, stage: sinks.Routed) -> DataFrame:
    """Accepted records whose timestamp reads, with ``timestamp_joda``."""
    return stage.read(spark, [RECORD], [*_stage_keys(stage), *LOG_FIELDS, D.EVENT_TIME])


def staged_times(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Event times of the records in ``lines``, all that counting by time needs; other lines are quarantined in ``path``."""
    return stage_lines(lines, path, record_columns=[D.EVENT_TIME]).read(spark, [RECORD], [D.EVENT_TIME])


def user_traffic_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Per-user statistics, nested as ``key`` and ``value``, replacing ``out_dir/table``.

    Rejected lines are quarantined in the staging area. Timestamps are not
    read, so records whose timestamp does not read still count.
    """
    columns = ["user_id", "num_bytes"]
    stage = stage_lines(lines, f"{out_dir}/staging", record_columns=columns)
    stats = traffic.nest_user_stats(traffic.user_stats(stage.read(spark, [RECORD, TIME_REJECTED], columns)))
    table = sinks.replace_table(stats, f"{out_dir}/table")
    return spark.read.parquet(table)


def minute_traffic_job(spark: SparkSession, lines: DataFrame, out_dir: str, seconds: int = 60) -> DataFrame:
    """Page views per epoch-aligned window, labelled with the window start, replacing ``out_dir/table``."""
    counts = traffic.window_counts(staged_times(spark, lines, f"{out_dir}/staging"), D.EVENT_TIME, seconds, "start", "minute")
    table = sinks.replace_table(counts, f"{out_dir}/table")
    return spark.read.parquet(table)


def minute_traffic_sql_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """The per-minute page views as one SQL statement over the decoded relation."""
    counts = spark.sql(statements.MINUTE_TRAFFIC, logs=staged_times(spark, lines, f"{out_dir}/staging"))
    table = sinks.replace_table(counts, f"{out_dir}/table")
    return spark.read.parquet(table)


def timestamp_column_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Decoded records with ``timestamp_joda``; unreadable timestamps are quarantined in staging."""
    stage = stage_lines(lines, f"{out_dir}/staging")
    return timed_from_stage(spark, stage)


def reject_lines_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write rejected lines to a quarantine folder as they were, for replay, and a table that says where they came from.

    ``quarantine`` holds the raw text, byte for byte; ``rejected`` the same
    lines with their identifying column, which is returned.
    """
    table = sinks.replace_table(D.rejects(lines, keep=line_keys(lines)), f"{out_dir}/rejected")
    rejected = spark.read.parquet(table)
    sinks.write_text(rejected, f"{out_dir}/quarantine")
    return rejected


def raw_archive_job(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Copy raw lines, unchanged, into a text archive and read the archive back."""
    path = sinks.write_text(lines, f"{out_dir}/archive")
    return sinks.read_text(spark, path)


def archive_and_extract_job(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    cutoff: str = filters.DEFAULT_CUTOFF,
    low_exclusive: int = filters.DEFAULT_MIN_BYTES_EXCLUSIVE,
    high_inclusive: int = filters.DEFAULT_MAX_BYTES_INCLUSIVE,
) -> DataFrame:
    """Archive every raw line, then write the filtered extract and quarantines.

    The input is read once: the archive is written first, and the extract is
    decoded from the archive, which holds the same lines byte for byte. A
    single routed write then holds the extract's rows and the quarantines of
    rejected and time-rejected lines. The extract, small by then, is copied to
    ``extract``, a table with its own columns only, which exists even when no
    row matches.
    """
    archive = sinks.write_text(lines, f"{out_dir}/archive")
    routed = _routed_lines(sinks.read_text(spark, archive), [])
    in_extract = filters.extract_predicate(cutoff, low_exclusive, high_inclusive)
    route = F.when(F.col("_route_name") != F.lit(RECORD), F.col("_route_name")).when(in_extract, F.lit(EXTRACT))
    routes = {
        EXTRACT: filters.EXTRACT_COLUMNS,
        TIME_REJECTED: LOG_FIELDS,
        REJECTED: ["value"],
    }
    out = sinks.write_routed(routed, f"{out_dir}/routed", routes, route)
    table = sinks.replace_table(out.read(spark, [EXTRACT], filters.EXTRACT_COLUMNS), f"{out_dir}/extract")
    return spark.read.parquet(table)


def typed_user_traffic_job(spark: SparkSession, logs: DataFrame, out_dir: str) -> DataFrame:
    """Flat per-user statistics over typed records, replacing ``out_dir/table``."""
    table = sinks.replace_table(traffic.user_stats(logs), f"{out_dir}/table")
    return spark.read.parquet(table)


def typed_minute_traffic_sql_job(spark: SparkSession, logs: DataFrame, out_dir: str, key: str = "log_id") -> DataFrame:
    """Per-minute page views by SQL over typed records; unreadable timestamps are quarantined."""
    D.time_rejects(logs, key).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    counts = spark.sql(statements.MINUTE_TRAFFIC, logs=D.time_valid(logs))
    table = sinks.replace_table(counts, f"{out_dir}/table")
    return spark.read.parquet(table)


def typed_extract_job(spark: SparkSession, logs: DataFrame, out_dir: str, cutoff: str = filters.DEFAULT_CUTOFF) -> DataFrame:
    """The filtered extract over typed records, replacing ``out_dir/table``."""
    table = sinks.replace_table(filters.extract(logs, cutoff), f"{out_dir}/table")
    return spark.read.parquet(table)


# Query entry points: run a job over the tables of ``base_dir``.


def user_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user traffic statistics, nested as key and value, replacing the output table."""
    return user_traffic_job(spark, tables.access_lines(spark, base_dir), workspace.job_dir(spark, base_dir, "user_traffic"))


def minute_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per one-minute event-time window, labelled with the window start."""
    return minute_traffic_job(spark, tables.access_lines(spark, base_dir), workspace.job_dir(spark, base_dir, "minute_traffic"))


def minute_traffic_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page views per minute, counted by a SQL statement."""
    return minute_traffic_sql_job(
        spark, tables.access_lines(spark, base_dir), workspace.job_dir(spark, base_dir, "minute_traffic_sql")
    )


def timestamp_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded records with the typed event-time column, the SQL jobs' input relation."""
    return timestamp_column_job(
        spark, tables.access_lines(spark, base_dir), workspace.job_dir(spark, base_dir, "timestamp_column")
    )


def reject_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines that fail decoding, quarantined unchanged."""
    return reject_lines_job(spark, tables.access_lines(spark, base_dir), workspace.job_dir(spark, base_dir, "reject_log_lines"))


def raw_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw lines copied into a text archive, read back."""
    return raw_archive_job(spark, tables.access_lines(spark, base_dir), workspace.job_dir(spark, base_dir, "raw_archive"))


def archive_and_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all raw lines and return the filtered extract."""
    return archive_and_extract_job(
        spark, tables.access_lines(spark, base_dir), workspace.job_dir(spark, base_dir, "archive_and_extract")
    )


def typed_user_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user statistics over the typed log table."""
    return typed_user_traffic_job(spark, tables.typed_logs(spark, base_dir), workspace.job_dir(spark, base_dir, "typed_user_traffic"))


def typed_minute_traffic_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-minute page views by SQL over the typed log table."""
    return typed_minute_traffic_sql_job(
        spark, tables.typed_logs(spark, base_dir), workspace.job_dir(spark, base_dir, "typed_minute_traffic_sql")
    )


def typed_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """The filtered extract taken from the typed log table."""
    return typed_extract_job(spark, tables.typed_logs(spark, base_dir), workspace.job_dir(spark, base_dir, "typed_extract"))
