"""Streaming sources and sinks for the log-message stream.

The message stream is read with Spark's file source: a folder where messages
land as Parquet files, the form a broker connector or an export job writes.
Any streaming DataFrame with the same columns (``message_id``,
``publish_time``, ``timestamp_attr``, ``value``), for example one built from
a Kafka source, can be given to the streaming jobs instead.

Every sink keeps its progress in a checkpoint folder, so a restarted query
neither repeats nor loses output: file sinks commit each micro-batch
exactly once, and ``foreachBatch`` sinks write one folder per batch id, which
a retried batch overwrites instead of duplicating.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logpulse.schema import LOG_MESSAGE


def message_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, recursive: bool = False
) -> DataFrame:
    """Messages landing as Parquet files under ``path``, in file arrival order.

    ``recursive`` also reads files in subfolders (without treating folder
    names as partition columns).
    """
    reader = spark.readStream.schema(LOG_MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(path)


def _with_trigger(writer, trigger: dict | None):
    return writer.trigger(**trigger) if trigger else writer


@contextmanager
def scoped_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply SQL settings while a query starts; a streaming query keeps the settings it started with."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


#: Judge late rows by the current micro-batch's watermark (Spark's rule for a
#: single stateful operator per query) instead of the previous batch's.
CURRENT_WATERMARK_LATENESS = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def start_append(df: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append rows to the catalog table ``table``, creating it with the stream's columns if missing."""
    writer = df.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).toTable(table)


def start_batches(df: DataFrame, checkpoint: str, write, trigger: dict | None = None) -> StreamingQuery:
    """Call ``write(batch, batch_id)`` with every micro-batch; it must replace what an earlier attempt at the batch has written."""
    return _with_trigger(df.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write), trigger).start()


#: Keep a query's state on disk, and add only what has changed to its checkpoint.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


#: State partitions of a query over few rows, as counts by window: each costs a task and a commit in every micro-batch.
SMALL_STATE = {"spark.sql.shuffle.partitions": "2"}


def start_first_deliveries(messages: DataFrame, checkpoint: str, write, trigger: dict | None = None, transform=lambda new: new) -> StreamingQuery:
    """Call ``write(transform(new), batch_id)`` with the messages of each micro-batch that are delivered for the first time.

    However late a message is, its first delivery counts. The ids delivered so
    far are an index in the query's state, where a micro-batch looks up its own
    ids only; it holds every id since the query first started. ``write`` must
    replace what an earlier attempt at the same batch has written.
    ``transform`` is applied once, to the stream: long expressions, as those
    that decode, take a second to put together, which ``write`` would spend in
    every micro-batch.
    """
    with scoped_conf(messages.sparkSession, STATE_ON_DISK):
        return start_batches(transform(messages.dropDuplicates(["message_id"])), checkpoint, write, trigger)


def insert_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Add a micro-batch to the catalog table ``table``, which :func:`create_batch_table` has made; tried again, it replaces its own rows."""
    columns = ", ".join(f"`{name}`" for name in rows.columns)
    rows.sparkSession.sql(f"INSERT OVERWRITE {table} PARTITION (batch = {int(batch_id)}) SELECT {columns} FROM {{rows}}", rows=rows)


def create_batch_table(spark: SparkSession, table: str, schema: str) -> None:
    """Create the catalog table ``table`` if it is missing, split by ``batch``, the micro-batch that a row came with."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({schema}, batch BIGINT) USING parquet PARTITIONED BY (batch)")


def hand_on(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Write a micro-batch's few rows as one file, which :func:`handed_on` reads as a micro-batch of its own.

    A file that is there stays as it is when the batch is tried again: it has
    the same rows and may have been read.
    """
    spark, target = rows.sparkSession, f"{folder}/batch={batch_id}"
    path = spark._jvm.org.apache.hadoop.fs.Path(target, "*.parquet")
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path):
        rows.coalesce(1).write.mode("overwrite").parquet(target)


def handed_on(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The files of :func:`hand_on` as a stream that keeps the micro-batches they came from."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


#: Ends a dead letter: a body may hold line breaks, but not this.
LETTER_END = "\x1e\n"


def flush_text(rows: DataFrame, folder: str, batch_id: int, max_files: int = 10) -> None:
    """Write the ``value`` column as text under ``folder/batch=<id>``, in at most ``max_files`` files, none without rows."""
    if not rows.isEmpty():
        rows.select("value").repartition(max_files).write.mode("overwrite").option("lineSep", LETTER_END).text(f"{folder}/batch={batch_id}")


def start_batch_writes(
    df: DataFrame,
    folder: str,
    checkpoint: str,
    transform,
    trigger: dict | None = None,
    name: str | None = None,
    settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Write ``transform(batch)`` of each micro-batch as Parquet under ``folder/batch=<id>``.

    A retried batch overwrites its own folder, so every batch lands once;
    :func:`read_batches` reads the table back.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    writer = df.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    if name:
        writer = writer.queryName(name)
    with scoped_conf(df.sparkSession, settings or {}):
        return _with_trigger(writer, trigger).start()


def read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All rows written by :func:`start_batch_writes` (empty when nothing was written)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path) or len(fs.listStatus(jvm_path)) == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(folder).drop("batch")


def _day(time_column: str):
    return F.floor(F.unix_seconds(time_column) / 86_400)


def _numbers(spark: SparkSession, folder: str, name: str) -> list[int]:
    """The numbers N of the subfolders ``<name>=N``; none if the folder is missing."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder, f"{name}=*")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [int(status.getPath().getName().split("=")[1]) for status in found or []]


def read_days(spark: SparkSession, folder: str, schema: str, days: list[int] | None = None, before: int | None = None) -> DataFrame:
    """The table that :func:`merge_days` keeps: all of it, or some days since 1970 as they were before a micro-batch."""
    folders = []
    for day in _numbers(spark, folder, "day") if days is None else days:
        versions = [v for v in _numbers(spark, f"{folder}/day={day}", "version") if before is None or v < before]
        if versions:
            folders.append(f"{folder}/day={day}/version={max(versions)}")
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def merge_days(changes: DataFrame, batch_id: int, folder: str, schema: str, time_column: str, merge) -> None:
    """Merge a micro-batch into a table kept by UTC day, writing a new version of the days that occur in ``changes`` only.

    ``merge(changes, rows)`` returns the days' new rows from those before the
    batch, which are the same when the batch is tried again.
    """
    spark = changes.sparkSession
    days = [row[0] for row in changes.select(_day(time_column)).distinct().collect()]
    if not days:
        return
    before = read_days(spark, folder, schema, days, before=batch_id)
    merged = merge(changes, before).withColumn("day", _day(time_column)).withColumn("version", F.lit(batch_id))
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "version").parquet(folder)


def read_flushed_text(spark: SparkSession, folder: str) -> DataFrame:
    """All texts written by :func:`flush_text` (empty when nothing was flushed)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path) or len(fs.listStatus(jvm_path)) == 0:
        return spark.createDataFrame([], "value STRING")
    return spark.read.option("lineSep", LETTER_END).text(f"{folder}/batch=*").select("value")


def read_latest(spark: SparkSession, folder: str, schema, before: int | None = None) -> DataFrame:
    """Newest committed version of a versioned table (empty when there is none)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    versions = []
    if fs.exists(jvm_path):
        for status in fs.listStatus(jvm_path):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                number = int(name[2:])
                if before is None or number < before:
                    versions.append(number)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/v={max(versions):012d}")
