"""Loading log files into lasting tables: named report tables, and page views corrected day by day."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.functions.windows import tumbling
from logpulse.operators import decode as D
from logpulse.operators import filters, traffic
from logpulse.plans import jobs
from logpulse.sources import sinks, tables, workspace
from logpulse.sources.intermediate import stored


def refresh_tables(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Replace the catalog tables ``user_traffic``, ``minute_traffic`` and ``traffic_extract``; report what each holds.

    Lines are decoded once, into a staging area that also keeps the rejected
    ones. ``records`` counts the log records that a table's rows stand for.
    """
    stage = jobs.stage_lines(lines, f"{out_dir}/staging")
    timed = jobs.timed_from_stage(spark, stage)
    contents = {
        "user_traffic": (traffic.nest_user_stats(traffic.user_stats(jobs.decoded_from_stage(spark, stage))), F.sum("value.TotalNumOfBytes")),
        "minute_traffic": (traffic.window_counts(timed, D.EVENT_TIME), F.sum("pageviews")),
        "traffic_extract": (filters.extract(timed), F.count("*")),
    }
    held = []
    for name, (rows, records) in contents.items():
        table = sinks.replace_named_table(rows, name, f"{out_dir}/tables")
        held.append(table.agg(F.count("*").alias("row_count"), F.coalesce(records, F.lit(0)).alias("records")).select(F.lit(name).alias("table_name"), "row_count", "records"))
    return reduce(DataFrame.unionByName, held)


def load_date(file_name: Column) -> Column:
    """The date between the first two slashes of a log file's name; null if there is none."""
    part = F.split(file_name, "/", 3)
    return F.when((F.size(part) == 3) & part[1].rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(part[1], "yyyy-MM-dd"))


def load_name() -> Column:
    """What the table of all loads calls the load of a line: its date, or "undated"."""
    return F.coalesce(load_date(F.col("file_name")).cast("string"), F.lit("undated"))


def merge_loads(minutes: DataFrame | None, counts: DataFrame, loads: DataFrame) -> DataFrame:
    """Merge page views per ``load`` and ``minute`` into the table of all loads, one row per minute.

    The table's column ``loads`` maps each load to its share of the minute's
    page views. A load in ``loads`` replaces its own shares, so one that comes
    again changes nothing.
    """
    shares = counts.select("minute", "load", "pageviews")
    if minutes is not None:
        held = minutes.select("minute", F.explode("loads").alias("load", "pageviews"))
        shares = shares.unionByName(held.join(loads, "load", "left_anti"))
    merged = shares.groupBy("minute").agg(F.sum("pageviews").alias("pageviews"), F.collect_list(F.struct("load", "pageviews")).alias("shares"))
    return merged.select("minute", "pageviews", F.map_from_entries(F.array_sort("shares")).alias("loads"))


def load_by_date(spark: SparkSession, lines: DataFrame, out_dir: str, minutes: DataFrame | None = None) -> DataFrame:
    """Load ``lines``, a load for each date, into ``minutes`` (none: a new table) and return the new table.

    All dates are decoded and merged together, however many there are. Each
    call keeps its rejected lines in a staging area of its own, with their load.
    """
    named = lines.withColumn("load", load_name())
    stage = jobs.stage_lines(named, f"{out_dir}/staging-{uuid.uuid4().hex}", [*jobs.line_keys(lines), "load"], ["load", D.EVENT_TIME])
    start = tumbling(F.col(D.EVENT_TIME), 60)["start"].alias("minute")
    counts = stage.read(spark, [jobs.RECORD], ["load", D.EVENT_TIME]).groupBy("load", start).agg(F.count("*").alias("pageviews"))
    return stored(merge_loads(minutes, counts, named.select("load").distinct()), "minute-traffic")


def load_report(lines: DataFrame, minutes: DataFrame | None) -> DataFrame:
    """Per load: its lines, its page views, the minutes that it began and those of earlier loads that it corrected."""
    loaded = lines.groupBy(load_date(F.col("file_name")).alias("load_date")).agg(F.count("*").alias("lines"))
    if minutes is None:
        return loaded.select("load_date", "lines", *[F.lit(0).cast("bigint").alias(c) for c in ("pageviews", "new_minutes", "corrected_minutes")])
    shares = minutes.select("minute", F.explode("loads").alias("load", "n"))
    begun = F.min("load").over(Window.partitionBy("minute")) == F.col("load")  # "undated" sorts behind all dates
    counted = shares.withColumn("begun", begun).groupBy("load").agg(
        F.sum("n").alias("pageviews"), F.count_if("begun").alias("new_minutes"), F.count_if(~F.col("begun")).alias("corrected_minutes")
    )
    joined = loaded.join(counted, F.coalesce(F.col("load_date").cast("string"), F.lit("undated")) == F.col("load"), "left").drop("load")
    return joined.na.fill(0, ["pageviews", "new_minutes", "corrected_minutes"])


def join_history(batch_minutes: DataFrame, stream_minutes: DataFrame) -> DataFrame:
    """One row per minute of either table (``minute``, ``pageviews``), with its ``source``.

    Log files are the complete record, so their count replaces the stream's.
    """
    counts = batch_minutes.select("minute", F.col("pageviews").alias("batch")).join(
        stream_minutes.select("minute", F.col("pageviews").alias("stream")), "minute", "full"
    )
    source = F.when(F.col("batch").isNotNull(), "batch").otherwise("stream")
    return counts.select("minute", F.coalesce("batch", "stream").alias("pageviews"), source.alias("source"))


def refresh_history(spark: SparkSession, lines: DataFrame, stream_minutes: DataFrame, out_dir: str, table: str = "traffic_history") -> DataFrame:
    """Count the page views per minute of log files, join those of the live stream and replace the catalog table ``table``."""
    batch_minutes = jobs.minute_traffic_job(spark, lines, f"{out_dir}/minutes")
    return sinks.replace_named_table(join_history(batch_minutes, stream_minutes), table, f"{out_dir}/tables")


def traffic_table_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh the named report tables from one set of log files."""
    return refresh_tables(spark, tables.access_lines(spark, base_dir), workspace.job_dir(spark, base_dir, "traffic_table_refresh"))


def incremental_traffic_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load log files date by date and report how each load changed the page views per minute."""
    lines = tables.access_lines(spark, base_dir)
    return load_report(lines, load_by_date(spark, lines, workspace.job_dir(spark, base_dir, "incremental_traffic_load")))
