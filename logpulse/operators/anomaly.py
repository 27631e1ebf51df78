"""Minutes whose traffic departs strongly from what history predicts for that time of day.

The expectation for a minute is learned from the same hour of the day on
earlier days only (no look-ahead): the per-minute mean and variance of page
views over up to ``history_days`` previous days, counting empty minutes as
zero. A minute is flagged when its page views are more than ``threshold``
standard deviations from that mean; the deviation is floored by the Poisson
noise of the expectation (``sqrt(mean)``) and by one view, so quiet hours do
not flag single requests.

Minutes without a page view are judged too, so an outage is flagged. They are
listed only for hours that had traffic at the same time of day within the
history, so a single record with a far-off date doesn't call up years of them.
Page views per minute are stored once; all else reads that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions.windows import tumbling
from logpulse.sources.intermediate import stored

DEFAULT_HISTORY_DAYS = 7
DEFAULT_THRESHOLD = 4.0


def anomaly_minutes(
    df: DataFrame, ts_col: str, history_days: int = DEFAULT_HISTORY_DAYS, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Minutes from the first to the last event, empty ones included, with their expectation and a flag.

    Columns: ``minute``, ``pageviews``, ``expected`` (null without history),
    ``deviation`` (in floored standard deviations) and ``is_anomaly``.
    """
    minute = F.floor(F.unix_seconds(tumbling(F.col(ts_col), 60)["start"]) / 60).alias("m")
    busy = stored(df.groupBy(minute).agg(F.count(F.lit(1)).alias("n")), "busy-minutes")
    first, last = busy.agg(F.min("m"), F.max("m")).first()
    hourly = busy.groupBy(F.floor(F.col("m") / 1440).alias("day"), F.floor(F.pmod("m", F.lit(1440)) / 60).alias("hour_of_day")).agg(
        F.sum("n").cast("double").alias("s1"), F.sum(F.col("n") * F.col("n")).cast("double").alias("s2")
    )
    days = F.explode(F.sequence("day", F.col("day") + history_days)).alias("day")
    hours = hourly.select(days, "hour_of_day").distinct().join(hourly, ["day", "hour_of_day"], "left").na.fill(0.0, ["s1", "s2"])
    history = Window.partitionBy("hour_of_day").orderBy("day").rangeBetween(-history_days, -1)
    minutes_seen = F.count(F.lit(1)).over(history) * F.lit(60.0)
    mean = F.sum("s1").over(history) / F.nullif(minutes_seen, F.lit(0.0))
    second_moment = F.sum("s2").over(history) / F.nullif(minutes_seen, F.lit(0.0))
    start = F.col("day") * 1440 + F.col("hour_of_day") * 60
    listed = hours.select(start.alias("start"), mean.alias("expected"), F.greatest(second_moment - mean * mean, F.lit(0.0)).alias("variance"))
    listed = listed.withColumn("m", F.explode(F.sequence("start", F.col("start") + 59))).where(F.col("m").between(first, last))
    judged = listed.join(busy, "m", "left").withColumn("pageviews", F.coalesce("n", F.lit(0)))
    spread = F.greatest(F.sqrt("variance"), F.sqrt("expected"), F.lit(1.0))
    deviation = (F.col("pageviews") - F.col("expected")) / spread
    return judged.select(
        F.timestamp_seconds(F.col("m") * 60).alias("minute"),
        "pageviews",
        "expected",
        deviation.alias("deviation"),
        F.coalesce(F.abs(deviation) > F.lit(threshold), F.lit(False)).alias("is_anomaly"),
    )
