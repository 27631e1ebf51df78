"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.sources.intermediate import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node under the smallest node it can see."""
    both = links.unionByName(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    lowest = both.groupBy("node").agg(F.min("parent").alias("low")).withColumn("low", F.least("node", "low"))
    return both.join(lowest, "node").where("parent > node").select(F.col("parent").alias("node"), F.col("low").alias("parent"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours under the smallest of them."""
    lowest = links.groupBy("node").agg(F.min("parent").alias("low"))
    others = links.join(lowest, "node").where("parent > low").select(F.col("parent").alias("node"), F.col("low").alias("parent"))
    return others.unionByName(lowest.withColumnRenamed("low", "parent")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it reaches as ``component``, for all linked nodes but the smallest ones.

    ``links`` has two columns ``a`` and ``b`` of one type, numbers or text; order, repeats and links
    of a node to itself don't matter, rows with a null are ignored. Each round
    is written to the shared folder; only a row count and a checksum reach the
    driver, and the rounds end when these no longer change.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct()
    links, before = stored(links, "links"), None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "parent"))).first()
        if now[0] == 0 or now == before:
            return links.withColumnRenamed("parent", "component")
        links, before = stored(_small_star(_large_star(links)), "links"), now
