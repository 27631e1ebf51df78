"""Readers for the three inputs: raw log lines, typed log records and the message stream.

Each reader takes the folder that holds the tables (``<dir>/<name>.parquet``)
and returns a DataFrame with a fixed column set. Parquet scans prune columns
and push filters down on their own, so readers never select more than the
caller asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.schema import ACCESS_LINES, LOG_MESSAGE, TYPED_LOGS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, base_dir: str, name: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name)).select(*columns)


def access_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines of batch log files: ``line_id``, ``file_name``, ``value``."""
    return _read(spark, base_dir, "access_lines", ACCESS_LINES.fieldNames())


def typed_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records decoded by an upstream loader: ``log_id`` and the nine log fields."""
    return _read(spark, base_dir, "typed_logs", TYPED_LOGS.fieldNames())


def log_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log message stream as a table: ``message_id``, ``publish_time``, ``timestamp_attr``, ``value``."""
    return _read(spark, base_dir, "log_messages", LOG_MESSAGE.fieldNames())


def log_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of log text files under ``path`` (a file, folder or glob): ``file_name``, ``value``.

    This is the form the jobs receive in production: one JSON object per line.
    """
    return spark.read.text(path).select(F.input_file_name().alias("file_name"), F.col("value"))
