"""Sinks: replacing tables, text archives and routed (single-pass) outputs.

All writes go through Spark's file committers, so a failed or retried task
never leaves partial files in a committed output. Replacing a Parquet table
is an overwrite: a rerun leaves one copy of the result, but the swap is not
atomic for concurrent readers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUTE_COLUMN = "_route"


def replace_table(df: DataFrame, path: str) -> str:
    """Replace the contents of the Parquet table at ``path`` (created if missing)."""
    df.write.mode("overwrite").parquet(path)
    return path


def replace_named_table(df: DataFrame, name: str, folder: str) -> DataFrame:
    """Replace the contents of the catalog table ``name``, creating it if missing, and return the table.

    The rows are written to a new folder under ``folder`` first; then the
    table is pointed there in one step. A run that fails before that leaves
    the table as it was. Earlier folders stay until someone clears them.
    """
    spark, path = df.sparkSession, f"{folder}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)
    return spark.table(name)


def write_text(df: DataFrame, path: str, column: str = "value") -> str:
    """Write one text line per row of ``column``, unchanged, replacing ``path``."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").option("lineSep", "\n").text(path)
    return path


def read_text(spark, path: str) -> DataFrame:
    """Read back lines written by :func:`write_text`."""
    return spark.read.option("lineSep", "\n").text(path)


class Routed:
    """A Parquet dataset written by :func:`write_routed`: its folder and full schema."""

    def __init__(self, path: str, schema):
        self.path = path
        self.schema = schema

    def read(self, spark, routes, columns) -> DataFrame:
        """Rows of the given routes; partition pruning reads only their files.

        The schema is given explicitly, so a route (or the whole dataset)
        with no rows reads as empty instead of failing.
        """
        frame = spark.read.schema(self.schema).option("basePath", self.path).parquet(self.path)
        return frame.where(F.col(ROUTE_COLUMN).isin(*routes)).select(*columns)


def write_routed(df: DataFrame, path: str, routes: dict[str, list[str]], route_of) -> Routed:
    """Write several outputs of one DataFrame in a single pass.

    ``routes`` maps a route name to the columns that route keeps;
    ``route_of`` is a column giving each row's route name (null drops the
    row). One job writes a Parquet dataset partitioned by route, so the input
    is scanned and decoded once however many outputs there are.
    """
    all_columns: list[str] = []
    for columns in routes.values():
        for name in columns:
            if name not in all_columns:
                all_columns.append(name)
    tagged = df.withColumn(ROUTE_COLUMN, route_of).where(F.col(ROUTE_COLUMN).isNotNull())
    route = F.col(ROUTE_COLUMN)
    projected = []
    for name in all_columns:
        keepers = [r for r, columns in routes.items() if name in columns]
        if len(keepers) == len(routes):
            projected.append(F.col(name))
        else:
            # A column only some routes keep is stored as null elsewhere, so
            # no route pays for another route's columns.
            projected.append(F.when(route.isin(*keepers), F.col(name)).alias(name))
    out = tagged.select(*projected, route)
    out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(ROUTE_COLUMN).parquet(path)
    return Routed(path, out.schema)
