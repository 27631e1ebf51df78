"""ISO-8601 event times as column expressions.

The accepted layout is ``YYYY-MM-DDTHH:MM:SS``, an optional fraction of 1 to 9
digits and an optional zone, ``Z`` or ``+HH:MM`` / ``-HH:MM``; no zone means UTC.
Anything else (other layouts, empty text, impossible dates) does not read and
yields null, which callers route to a quarantine instead of letting rows
vanish inside a window.

Spark timestamps hold microseconds. Comparisons that need the full written
precision combine the microsecond instant with the digits 7 to 9 of the
fraction (:func:`sub_micro_nanos`).
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The event-time layout that reads (see module docstring).
ISO_INSTANT_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
_OFFSET = r"[+-](?:[01][0-9]|2[0-3]):[0-5][0-9]\z"
_RFC_3339 = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])\z"
#: The first and the last millisecond of the years 1 to 9999.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)
_SUB_MICRO_DIGITS = r"\.[0-9]{6}([0-9]{1,3})"


def iso_instant(text: Column) -> Column:
    """Instant written in ``text`` at microsecond precision (extra digits truncated), else null."""
    utc = F.when(text.endswith("Z"), text).otherwise(F.concat(text, F.lit("Z")))
    shifted = F.timestamp_micros(F.unix_micros(_local_time(text)) - _minutes_east(text) * 60_000_000)
    instant = F.when(text.rlike(r"[+-][0-9]{2}:[0-9]{2}\z"), shifted).otherwise(utc.try_cast("timestamp"))
    return F.when(text.rlike(ISO_INSTANT_PATTERN), instant)


def _local_time(text: Column) -> Column:
    """The time written in ``text``, its zone left aside."""
    return F.concat(F.regexp_replace(text, _ZONE_SUFFIX, ""), F.lit("Z")).try_cast("timestamp")


def _minutes_east(text: Column) -> Column:
    """How far the zone at the end of ``text`` is ahead of UTC, up to 23:59 either way; null beyond, 0 without ``+`` or ``-``."""
    offset = F.regexp_extract(text, _OFFSET, 0)
    minutes = F.substring(offset, 2, 2).try_cast("bigint") * 60 + F.substring(offset, 5, 2).try_cast("bigint")
    without = ~text.rlike(r"[+-][0-9]{2}:[0-9]{2}\z")
    return F.when(without, 0).when(offset.startswith("-"), -minutes).otherwise(minutes)


def sub_micro_nanos(text: Column) -> Column:
    """Nanoseconds below the microsecond written in ``text`` (0 to 999)."""
    digits = F.regexp_extract(text, _SUB_MICRO_DIGITS, 1)
    return F.when(digits == "", F.lit(0)).otherwise(F.rpad(digits, 3, "0").cast("int"))


def truncate_to_millis(ts: Column) -> Column:
    """Truncate (not round) a timestamp to milliseconds."""
    return F.timestamp_millis(F.unix_millis(ts))


def event_time_millis(text: Column) -> Column:
    """Event time of a log record: the ISO instant truncated to milliseconds, else null."""
    return truncate_to_millis(iso_instant(text))


def attribute_event_time(attr: Column) -> Column:
    """Event time of a message attribute: epoch milliseconds when all digits, else RFC 3339, where a zone is due.

    Both forms of one instant give the same value, truncated to milliseconds.
    Instants outside the years 1 to 9999 don't read.
    """
    as_number = F.when(attr.rlike(r"\A0*[0-9]{1,15}\z"), attr).try_cast("bigint")
    as_text = F.when(attr.rlike(_RFC_3339), F.unix_millis(_local_time(attr)) - _minutes_east(attr) * 60_000)
    millis = F.when(attr.rlike(r"\A[0-9]+\z"), as_number).otherwise(as_text)
    return F.timestamp_millis(F.when(millis.between(*_MILLIS_RANGE), millis))


def parse_cutoff(cutoff: str) -> tuple[int, int]:
    """Split an ISO-8601 cutoff into (epoch microseconds, nanoseconds below the microsecond)."""
    match = re.fullmatch(
        r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?", cutoff
    )
    if match is None:
        raise ValueError(f"cutoff {cutoff!r} is not an ISO-8601 instant")
    base, fraction, zone = match.group(1), (match.group(2) or ""), (match.group(3) or "Z")
    nanos = int(fraction.ljust(9, "0"))
    zone = "+00:00" if zone == "Z" else zone
    whole = datetime.fromisoformat(base + zone).astimezone(timezone.utc)
    seconds = int(whole.timestamp())
    return seconds * 1_000_000 + nanos // 1000, nanos % 1000


def instant_after(text: Column, cutoff: str) -> Column:
    """True when ``text`` reads as an instant strictly after ``cutoff`` at full written precision.

    Null when ``text`` does not read; callers treat that as not after.
    """
    cutoff_micros, cutoff_nanos = parse_cutoff(cutoff)
    micros = F.unix_micros(iso_instant(text))
    nanos = sub_micro_nanos(text)
    return (micros > F.lit(cutoff_micros)) | ((micros == F.lit(cutoff_micros)) & (nanos > F.lit(cutoff_nanos)))
