"""Separating automated clients from people by clustering per-user request patterns.

Each user is described by traffic features computed with one aggregation
(page views, distinct addresses, distinct paths, active minutes, views per
active minute, error share, mean response size). Heavy-tailed counts are
log-scaled and all features standardised, then Spark ML's k-means (run
iteratively on the cluster, Lloyd iterations with k-means|| seeding) splits
users into ``k`` groups. The group whose centre has the highest request rate
per active minute is labelled automated.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.functions.requests import request_path
from logpulse.functions.windows import tumbling
from logpulse.sources.intermediate import stored

FEATURES = [
    "log_pageviews",
    "log_distinct_ips",
    "log_distinct_paths",
    "log_views_per_minute",
    "error_share",
    "log_mean_bytes",
]


def user_features(df: DataFrame, ts_col: str) -> DataFrame:
    """One row of request-pattern features per user; distinct values are estimated within 1 %."""
    agg = df.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("pageviews"),
        F.approx_count_distinct("ip", 0.01).alias("distinct_ips"),
        F.approx_count_distinct(request_path(F.col("http_request")), 0.01).alias("distinct_paths"),
        F.approx_count_distinct(tumbling(F.col(ts_col), 60)["start"], 0.01).alias("active_minutes"),
        F.avg(F.when(F.col("http_response") >= 400, 1.0).otherwise(0.0)).alias("error_share"),
        F.avg("num_bytes").alias("mean_bytes"),
    )
    rate = F.col("pageviews") / F.greatest(F.col("active_minutes"), F.lit(1))
    return agg.select(
        "*",
        rate.alias("views_per_minute"),
        F.log1p("pageviews").alias("log_pageviews"),
        F.log1p("distinct_ips").alias("log_distinct_ips"),
        F.log1p("distinct_paths").alias("log_distinct_paths"),
        F.log1p(rate).alias("log_views_per_minute"),
        F.log1p(F.greatest(F.col("mean_bytes"), F.lit(0.0))).alias("log_mean_bytes"),
    )


def crawler_users(df: DataFrame, ts_col: str, k: int = 2, max_iter: int = 50, seed: int = 7) -> DataFrame:
    """Per user: features, the k-means cluster and ``is_automated``."""
    features = stored(user_features(df, ts_col).na.fill(0.0, subset=FEATURES), "user-features")
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(features)
    scaler = StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="scaled", predictionCol="cluster").fit(scaled)
    clustered = model.transform(scaled)
    rate_index = FEATURES.index("log_views_per_minute")
    centres = model.clusterCenters()
    automated = max(range(len(centres)), key=lambda i: float(centres[i][rate_index]))
    return clustered.select(
        "user_id",
        "pageviews",
        "distinct_ips",
        "distinct_paths",
        "active_minutes",
        F.col("views_per_minute").cast("double").alias("views_per_minute"),
        "error_share",
        F.col("cluster").cast("int").alias("cluster"),
        (F.col("cluster") == F.lit(automated)).alias("is_automated"),
    )
