"""Who the visitors are and how they move: linked accounts and the ways from page to page."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.operators.components import connected_components


def linked_users(pairs: DataFrame) -> DataFrame:
    """Groups of users who share addresses, directly or over others.

    ``pairs`` holds the distinct ``user_id`` and ``ip`` and is read several
    times. Each user is linked to the smallest user of every address, so an
    address with many users gives one link per user, not one per two of them.
    An address belongs to the group of its smallest user, so addresses are
    counted without a distinct count over the group.
    """
    smallest = pairs.groupBy("ip").agg(F.min("user_id").alias("b"))
    links = pairs.join(smallest, "ip").select(F.col("user_id").alias("a"), "b")
    found = connected_components(links).withColumnRenamed("node", "user_id")
    users = pairs.select("user_id").distinct().join(found, "user_id", "left")
    users = users.select("user_id", F.coalesce("component", "user_id").alias("group_id"))
    sizes = users.groupBy("group_id").agg(F.count("*").alias("group_users"))
    homes = smallest.withColumnRenamed("b", "user_id").join(users, "user_id")
    addresses = homes.groupBy("group_id").agg(F.count("*").alias("group_addresses"))
    return users.join(sizes.join(addresses, "group_id"), "group_id").select("user_id", "group_id", "group_users", "group_addresses")


def page_flows(views: DataFrame, gap_minutes: int = 30, bucket_seconds: int = 3600) -> DataFrame:
    """Steps from one page to the next within a session, with their number and the users who made them.

    ``views`` has ``user_id``, ``ts``, ``line_id`` and ``path``, and is read
    twice. Pauses of more than ``gap_minutes`` end a session. Views are ordered
    within a user's time bucket; the last view of a bucket is then joined to
    the first of the user's next one, so no task needs all views of a user.
    """
    dealt = views.withColumn("bucket", F.floor(F.unix_seconds("ts") / F.lit(bucket_seconds)))
    view = F.struct("ts", "line_id", "path")
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("ts", "line_id")
    within = dealt.select("user_id", view.alias("here"), F.lead(view).over(in_bucket).alias("next"))
    ends = dealt.groupBy("user_id", "bucket").agg(F.min(view).alias("first"), F.max(view).alias("here"))
    across = ends.select("user_id", "here", F.lead("first").over(Window.partitionBy("user_id").orderBy("bucket")).alias("next"))
    pause = F.unix_micros("next.ts") - F.unix_micros("here.ts")
    steps = within.unionByName(across).where(pause <= gap_minutes * 60_000_000)
    by_user = steps.groupBy("user_id", F.col("here.path").alias("from_path"), F.col("next.path").alias("to_path")).agg(F.count("*").alias("n"))
    return by_user.groupBy("from_path", "to_path").agg(F.sum("n").alias("steps"), F.count("*").alias("users"))


def returning_users(views: DataFrame, ts_col: str) -> DataFrame:
    """Of the users first seen on a day, how many are seen again each number of days later.

    ``views`` has a ``user_id`` and a time for each page view. Days are UTC. A
    user's days, few however many page views they have, are gathered in one row.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts_col)) / 86_400).cast("int"))
    users = views.groupBy("user_id").agg(F.collect_set(day).alias("days")).withColumn("first_day", F.array_min("days"))
    seen = users.select("first_day", F.explode("days").alias("day"))
    counted = seen.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count("*").alias("users"))
    return counted.withColumn("share", F.col("users") / F.max("users").over(Window.partitionBy("first_day")))
