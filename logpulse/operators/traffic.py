"""Traffic aggregations: per user, per window, per key.

Every aggregation here is a built-in ``groupBy().agg()``, which Spark plans as
a partial aggregate before the shuffle and a final aggregate after it, so a
hot key (one crawler making a large share of all requests) contributes one
partial row per input partition rather than all of its rows to one task.
Distinct counts go through Spark's two-level distinct rewrite, which is
partially aggregated in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions.requests import is_server_error, request_path
from logpulse.functions.windows import tumbling

USER_MEASURES = ["TotalNumOfBytes", "TotalSumOfBytes", "MaxValueOfBytes", "MinValueOfBytes"]


def _checked_total(total: Column, what: str) -> Column:
    """A sum computed with ``try_sum`` that fails the job instead of wrapping on overflow."""
    return F.when(total.isNull(), F.raise_error(F.lit(f"64-bit overflow in {what}"))).otherwise(total)


def user_stats(df: DataFrame, key: str = "user_id", bytes_col: str = "num_bytes") -> DataFrame:
    """Per key: row count (named ``TotalNumOfBytes``, though it counts rows), sum, max and min of bytes.

    A sum beyond 64 bits fails the job rather than wrapping around.
    """
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("TotalNumOfBytes"),
        F.try_sum(bytes_col).alias("_sum"),
        F.max(bytes_col).alias("MaxValueOfBytes"),
        F.min(bytes_col).alias("MinValueOfBytes"),
    )
    return agg.select(
        key,
        "TotalNumOfBytes",
        _checked_total(F.col("_sum"), "TotalSumOfBytes").alias("TotalSumOfBytes"),
        "MaxValueOfBytes",
        "MinValueOfBytes",
    )


def nest_user_stats(flat: DataFrame, key: str = "user_id") -> DataFrame:
    """Reshape flat per-user statistics into ``key<user_id>`` and ``value<four measures>``."""
    return flat.select(
        F.struct(F.col(key).alias("user_id")).alias("key"),
        F.struct(*[F.col(m) for m in USER_MEASURES]).alias("value"),
    )


def window_counts(df: DataFrame, ts_col: str, seconds: int = 60, label: str = "start", name: str = "minute") -> DataFrame:
    """Page views per epoch-aligned tumbling window: ``pageviews`` and the window ``start`` or ``end``.

    Empty windows give no row. A page view is any record, whatever its request or status.
    """
    if label not in ("start", "end"):
        raise ValueError("label must be 'start' or 'end'")
    counts = df.groupBy(tumbling(F.col(ts_col), seconds).alias("window")).agg(F.count(F.lit(1)).alias("pageviews"))
    return counts.select("pageviews", F.col(f"window.{label}").alias(name))


def keyed_window_counts(df: DataFrame, ts_col: str, key: str, seconds: int = 60, name: str = "minute") -> DataFrame:
    """Page views per (key, window start)."""
    counts = df.groupBy(F.col(key), tumbling(F.col(ts_col), seconds).alias("window")).agg(
        F.count(F.lit(1)).alias("pageviews")
    )
    return counts.select(key, F.col("window.start").alias(name), "pageviews")


def window_byte_stats(df: DataFrame, ts_col: str, seconds: int = 60, name: str = "minute") -> DataFrame:
    """Per window: page views, total (overflow-checked), largest and smallest response size."""
    agg = df.groupBy(tumbling(F.col(ts_col), seconds).alias("window")).agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.try_sum("num_bytes").alias("_sum"),
        F.max("num_bytes").alias("max_bytes"),
        F.min("num_bytes").alias("min_bytes"),
    )
    return agg.select(
        F.col("window.start").alias(name),
        "pageviews",
        _checked_total(F.col("_sum"), "total_bytes").alias("total_bytes"),
        "max_bytes",
        "min_bytes",
    )


def response_code_counts(df: DataFrame, ts_col: str, seconds: int = 60) -> DataFrame:
    """Page views per (minute, status code), codes kept as decoded (0 and odd codes included)."""
    counts = df.groupBy(tumbling(F.col(ts_col), seconds).alias("window"), F.col("http_response")).agg(
        F.count(F.lit(1)).alias("pageviews")
    )
    return counts.select(F.col("window.start").alias("minute"), "http_response", "pageviews")


def server_error_share(df: DataFrame, ts_col: str, seconds: int = 60) -> DataFrame:
    """Per minute: page views, server errors (5xx) and their share in [0, 1]."""
    agg = df.groupBy(tumbling(F.col(ts_col), seconds).alias("window")).agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.count(F.when(is_server_error(F.col("http_response")), True)).alias("server_errors"),
    )
    return agg.select(
        F.col("window.start").alias("minute"),
        "pageviews",
        "server_errors",
        (F.col("server_errors") / F.col("pageviews")).cast("double").alias("error_share"),
    )


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def daily_user_stats(df: DataFrame, ts_col: str) -> DataFrame:
    """Per (user, UTC day): page views and total bytes."""
    agg = df.groupBy(F.col("user_id"), utc_day(F.col(ts_col)).alias("day")).agg(
        F.count(F.lit(1)).alias("pageviews"), F.try_sum("num_bytes").alias("_sum")
    )
    return agg.select("user_id", "day", "pageviews", _checked_total(F.col("_sum"), "total_bytes").alias("total_bytes"))


def key_traffic(df: DataFrame, key: Column, name: str, with_bytes: bool = True) -> DataFrame:
    """Per key value: page views, distinct users and (optionally) total bytes. Null keys form a group."""
    measures = [F.count(F.lit(1)).alias("pageviews"), F.countDistinct("user_id").alias("users")]
    if with_bytes:
        measures.append(F.try_sum("num_bytes").alias("_sum"))
    agg = df.groupBy(key.alias(name)).agg(*measures)
    columns = [name, "pageviews", "users"]
    if with_bytes:
        columns.append(_checked_total(F.col("_sum"), "total_bytes").alias("total_bytes"))
    return agg.select(*columns)


def path_traffic(df: DataFrame) -> DataFrame:
    """Per requested path (target before ``?``; null for malformed request lines)."""
    return key_traffic(df, request_path(F.col("http_request")), "path")


def geo_cell_traffic(df: DataFrame) -> DataFrame:
    """Per one-degree cell ``(floor(lat), floor(lng))``: page views and distinct users."""
    located = df.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    agg = located.groupBy(
        F.floor("lat").cast("int").alias("lat_cell"), F.floor("lng").cast("int").alias("lng_cell")
    ).agg(F.count(F.lit(1)).alias("pageviews"), F.countDistinct("user_id").alias("users"))
    return agg


def top_users(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with most page views; ties by user id (code-point order). Columns rank, user_id, pageviews.

    Spark plans ``orderBy().limit(n)`` as a per-partition top-n followed by a
    merge of n rows per partition, so no global sort happens; the ranking
    window then runs over those n rows only.
    """
    counts = df.groupBy("user_id").agg(F.count(F.lit(1)).alias("pageviews"))
    top = counts.orderBy(F.col("pageviews").desc(), F.col("user_id").asc()).limit(n)
    order = Window.orderBy(F.col("pageviews").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "user_id", "pageviews")


def sliding_window_counts(df: DataFrame, ts_col: str, size_minutes: int = 5, slide_minutes: int = 1) -> DataFrame:
    """Page views in windows of ``size_minutes`` starting at every ``slide_minutes`` boundary.

    Rows are first counted per slide-sized step (one partial aggregate), then
    each step's count is added to the ``size/slide`` windows covering it, so
    the shuffle carries step counts, not a copy of every row per window.
    """
    if size_minutes % slide_minutes:
        raise ValueError("window size must be a multiple of the slide")
    step = slide_minutes * 60
    per_step = df.groupBy(tumbling(F.col(ts_col), step)["start"].alias("step_start")).agg(
        F.count(F.lit(1)).alias("n")
    )
    offsets = F.sequence(F.lit(0), F.lit(size_minutes // slide_minutes - 1))
    spread = per_step.select(
        "n", F.explode(offsets).alias("k"), "step_start"
    ).select(
        "n", F.timestamp_seconds(F.unix_seconds("step_start") - F.col("k") * F.lit(step)).alias("window_start")
    )
    agg = spread.groupBy("window_start").agg(F.sum("n").alias("pageviews"))
    return agg.select(
        "window_start",
        F.timestamp_seconds(F.unix_seconds("window_start") + F.lit(size_minutes * 60)).alias("window_end"),
        F.col("pageviews").cast("long").alias("pageviews"),
    )
