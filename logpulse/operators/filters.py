"""Projections and filters over typed log records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logpulse.functions.timefmt import instant_after

#: Default cutoff instant of the filtered extract.
DEFAULT_CUTOFF = "2025-03-03T22:07:40.214042Z"
#: Response-size range of the filtered extract: above 150 bytes, up to 400 bytes.
DEFAULT_MIN_BYTES_EXCLUSIVE = 150
DEFAULT_MAX_BYTES_INCLUSIVE = 400
#: Columns of the filtered extract.
EXTRACT_COLUMNS = ["ip", "lat", "lng", "timestamp", "num_bytes"]


def _check_columns(df: DataFrame, names) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown column(s) {missing}; available: {df.columns}")


def drop_fields(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns by name; naming a column that does not exist is an error, not a no-op."""
    _check_columns(df, names)
    return df.drop(*names)


def select_fields(df: DataFrame, *names: str) -> DataFrame:
    """Select columns by name, in the given order."""
    _check_columns(df, names)
    return df.select(*names)


def bytes_in_range(
    df: DataFrame,
    low_exclusive: int = DEFAULT_MIN_BYTES_EXCLUSIVE,
    high_inclusive: int = DEFAULT_MAX_BYTES_INCLUSIVE,
    column: str = "num_bytes",
) -> DataFrame:
    """Rows with ``low < bytes <= high`` (not ``between``, which would include ``low``)."""
    c = F.col(column)
    return df.where((c > F.lit(low_exclusive)) & (c <= F.lit(high_inclusive)))


def after_cutoff(df: DataFrame, cutoff: str = DEFAULT_CUTOFF, ts_col: str = "timestamp") -> DataFrame:
    """Rows whose timestamp is an instant strictly after ``cutoff`` at full written precision.

    Instants are compared after applying the zone (none means UTC), down to
    nanoseconds; rows whose timestamp does not read are left out.
    """
    return df.where(F.coalesce(instant_after(F.col(ts_col), cutoff), F.lit(False)))


def extract_predicate(
    cutoff: str = DEFAULT_CUTOFF,
    low_exclusive: int = DEFAULT_MIN_BYTES_EXCLUSIVE,
    high_inclusive: int = DEFAULT_MAX_BYTES_INCLUSIVE,
) -> Column:
    """Never-null condition of the filtered extract: size in range and instant after the cutoff."""
    size = F.col("num_bytes")
    in_range = (size > F.lit(low_exclusive)) & (size <= F.lit(high_inclusive))
    return F.coalesce(in_range & instant_after(F.col("timestamp"), cutoff), F.lit(False))


def extract(
    df: DataFrame,
    cutoff: str = DEFAULT_CUTOFF,
    low_exclusive: int = DEFAULT_MIN_BYTES_EXCLUSIVE,
    high_inclusive: int = DEFAULT_MAX_BYTES_INCLUSIVE,
) -> DataFrame:
    """The filtered extract: mid-sized responses after the cutoff, without user agent or user.

    The output keeps the client address and location; it is not anonymised.
    """
    projected = select_fields(drop_fields(df, "user_agent"), *EXTRACT_COLUMNS)
    # The size range on its own is a plain comparison that reaches the
    # Parquet scan as a pushed filter; the instant comparison follows.
    return after_cutoff(bytes_in_range(projected, low_exclusive, high_inclusive), cutoff)
