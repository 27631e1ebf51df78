"""Intermediate tables in the shared folder, which every executor can read again after a loss."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from logpulse.sources.workspace import shared_root


def fresh_folder(df: DataFrame, name: str) -> str:
    """A path under the shared checkpoint folder that no other run uses."""
    return f"{shared_root(df.sparkSession)}/logpulse/intermediate/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back: later steps neither recompute it nor depend on its executors."""
    path = fresh_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
