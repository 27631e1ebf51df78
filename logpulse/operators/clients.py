"""Telling automated clients from people by how they request, learned from clients that somebody has reviewed.

What a client sends as its user agent doesn't count. People click in bursts
with long pauses between them; programs keep a pace, ask for the same few
pages, or for very many from changing addresses.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logpulse.functions.requests import request_path
from logpulse.sources.intermediate import stored

PATTERNS = ["log_requests", "mean_pause", "pause_spread", "addresses_per_request", "paths_per_request", "error_share"]


def request_patterns(requests: DataFrame, ts_col: str, bucket_seconds: int = 3600) -> DataFrame:
    """One row per client: ``requests``, ``addresses``, ``paths`` (the last two estimated) and the numbers in ``PATTERNS``.

    Pauses count by their logarithm. They are measured within a client's time
    bucket and then between buckets, so no task needs all requests of a client.
    Requests without a time count, but bound no pause.
    """
    bucket = F.floor(F.unix_seconds(ts_col) / bucket_seconds).alias("bucket")
    seconds = (F.unix_micros(ts_col) / 1e6).alias("at")
    dealt = requests.select("user_id", "ip", request_path(F.col("http_request")).alias("path"), (F.col("http_response") >= 400).cast("int").alias("failed"), bucket, seconds)
    paced = dealt.withColumn("pause", F.log1p(F.col("at") - F.lag("at").over(Window.partitionBy("user_id", "bucket").orderBy("at"))))
    pieces = paced.groupBy("user_id", "bucket").agg(
        F.count("*").alias("n"), F.sum("failed").alias("failed"), F.hll_sketch_agg("ip").alias("ips"), F.hll_sketch_agg("path").alias("paths"),
        F.count("pause").alias("pauses"), F.sum("pause").alias("s1"), F.sum(F.col("pause") ** 2).alias("s2"), F.min("at").alias("first"), F.max("at").alias("last"),
    )
    between = F.log1p(F.col("first") - F.lag("last").over(Window.partitionBy("user_id").orderBy("bucket")))
    clients = pieces.withColumn("between", between).groupBy("user_id").agg(
        F.sum("n").alias("requests"), F.sum("failed").alias("failed"),
        F.hll_sketch_estimate(F.hll_union_agg("ips")).alias("addresses"), F.hll_sketch_estimate(F.hll_union_agg("paths")).alias("paths"),
        (F.sum("pauses") + F.count("between")).alias("pauses"),
        (F.coalesce(F.sum("s1"), F.lit(0.0)) + F.coalesce(F.sum("between"), F.lit(0.0))).alias("s1"),
        (F.coalesce(F.sum("s2"), F.lit(0.0)) + F.coalesce(F.sum(F.col("between") ** 2), F.lit(0.0))).alias("s2"),
    )
    pauses = F.greatest("pauses", F.lit(1))
    mean = F.col("s1") / pauses
    return clients.select(
        "user_id", "requests", "addresses", "paths",
        F.log1p("requests").alias("log_requests"),
        mean.alias("mean_pause"),
        F.sqrt(F.greatest(F.col("s2") / pauses - mean * mean, F.lit(0.0))).alias("pause_spread"),
        (F.col("addresses") / F.col("requests")).alias("addresses_per_request"),
        (F.col("paths") / F.col("requests")).alias("paths_per_request"),
        (F.coalesce("failed", F.lit(0)) / F.col("requests")).alias("error_share"),
    )


def automated_clients(requests: DataFrame, reviews: DataFrame, ts_col: str, trees: int = 50, depth: int = 5, seed: int = 11) -> DataFrame:
    """All clients with the ``probability`` that they are automated, by a random forest fitted on the reviewed ones.

    ``reviews`` has ``user_id`` and ``is_automated``; reviewed clients without a
    request take no part, and at least one other is needed.
    """
    patterns = stored(request_patterns(requests, ts_col), "request-patterns")
    described = VectorAssembler(inputCols=PATTERNS, outputCol="features").transform(patterns)
    reviewed = described.join(reviews.select("user_id", F.col("is_automated").cast("double").alias("label")).dropna(), "user_id")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=3, seed=seed).fit(reviewed)
    probability = F.coalesce(F.get(vector_to_array("probability"), F.lit(1)), F.lit(0.0))
    judged = forest.transform(described).select("user_id", "requests", "addresses", "paths", probability.alias("probability"))
    return judged.withColumn("is_automated", F.col("probability") >= 0.5)
