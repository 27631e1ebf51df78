"""Finding repeated input: raw lines written twice and records loaded twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_values(df: DataFrame, value_col: str = "value", file_col: str = "file_name") -> DataFrame:
    """Distinct values occurring in at least two rows: ``value``, ``copies`` and distinct ``files``.

    Values are compared by exact text. Counting is partially aggregated before
    the shuffle, so a line copied very many times costs one row per partition.
    """
    agg = df.groupBy(value_col).agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct(file_col).alias("files")
    )
    return agg.where(F.col("copies") >= 2).select(F.col(value_col).alias("value"), "copies", "files")


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring in at least two rows, with their row count ``copies``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
