"""Decoding raw JSON log lines into typed records, with quarantines.

``mark`` parses every line once and tags it accepted or rejected; ``decode``
and ``rejects`` are the two complementary routes, so every line lands in
exactly one of them. ``with_event_time`` adds the typed event time and
``time_rejects`` lists records whose timestamp does not read, the quarantine
of every time-based job (``F.window`` would otherwise drop them silently).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.functions.json_decode import acceptance, needs_tokens, parse_log_object, reread, typed_fields
from logpulse.functions.timefmt import event_time_millis

PARSED = "_log"
ACCEPTED = "_accepted"
EVENT_TIME = "timestamp_joda"


def mark(df: DataFrame, text_col: str = "value") -> DataFrame:
    """Add the parsed struct ``_log`` and the never-null flag ``_accepted``.

    The parse is produced by a one-row ``explode``: a filter on the result
    cannot be pushed below that generator, so each line is parsed once, where
    the frame's partitioning puts it, and the filter and the typed columns
    read the same parsed value instead of parsing again. The few lines that
    need it pass the token-level reader in the same way.
    """
    columns, text = [F.col(c) for c in df.columns], F.col(text_col)
    once = lambda value: F.explode(F.array(F.struct(value.alias("parsed")))).alias("_parse")
    parsed = F.col("_parse.parsed")
    exploded = df.select(*columns, once(parse_log_object(text)))
    mended = exploded.select(*columns, once(F.when(needs_tokens(parsed), reread(text, parsed)).otherwise(parsed)))
    marked = mended.withColumn(PARSED, parsed).drop("_parse")
    return marked.withColumn(ACCEPTED, acceptance(F.col(PARSED), F.col(text_col)))


def typed(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project a marked frame to ``keep`` plus the nine typed log fields (all rows)."""
    return df.select(*[F.col(c) for c in keep], *typed_fields(F.col(PARSED)))


def decode(df: DataFrame, keep: Sequence[str] = ("line_id",), text_col: str = "value") -> DataFrame:
    """Accepted lines as typed records: ``keep`` columns plus the nine log fields.

    Repeated lines give repeated rows; nothing is deduplicated.
    """
    marked = mark(df, text_col)
    return typed(marked.where(F.col(ACCEPTED)), keep)


def rejects(df: DataFrame, keep: Sequence[str] = ("line_id",), text_col: str = "value") -> DataFrame:
    """Lines that fail decoding, unchanged: ``keep`` columns plus the raw text."""
    marked = mark(df, text_col)
    return marked.where(~F.col(ACCEPTED)).select(*keep, text_col)


def decode_strict(df: DataFrame, key: str = "line_id", keep: Sequence[str] = ("line_id",), text_col: str = "value") -> DataFrame:
    """Typed records, failing the whole job when any line is rejected.

    The check is a filter over every line that raises an error naming the
    rejected line's ``key``. Because the filter reads the acceptance flag,
    which depends on every field of the parse, Catalyst cannot prune the parse
    away even when later steps use only a few fields; a write fed by this
    frame commits nothing when the check fails. The checked rows pass a
    one-row ``explode``, below which no later filter can move, so rows that a
    caller drops afterwards are checked too.
    """
    marked = mark(df, text_col)
    guard = F.when(
        ~F.col(ACCEPTED),
        F.raise_error(F.concat(F.lit(f"rejected log line: {key}="), F.col(key).cast("string"))),
    ).otherwise(F.lit(True))
    columns = [F.col(c).alias(c) for c in (*keep, PARSED)]
    checked = marked.where(guard).select(F.explode(F.array(F.struct(*columns))).alias("_checked")).select("_checked.*")
    return typed(checked, keep)


def with_event_time(df: DataFrame, ts_col: str = "timestamp", out: str = EVENT_TIME) -> DataFrame:
    """Add ``out``, the event time read from ``ts_col`` truncated to milliseconds (null if unreadable)."""
    return df.withColumn(out, event_time_millis(F.col(ts_col)))


def time_valid(df: DataFrame, ts_col: str = "timestamp", out: str = EVENT_TIME) -> DataFrame:
    """Records whose timestamp reads, with the event-time column ``out`` added."""
    return with_event_time(df, ts_col, out).where(F.col(out).isNotNull())


def time_rejects(df: DataFrame, key: str = "line_id", ts_col: str = "timestamp") -> DataFrame:
    """Records whose timestamp does not read: ``key`` and the timestamp string, unchanged."""
    return df.where(event_time_millis(F.col(ts_col)).isNull()).select(key, ts_col)
