"""Epoch-aligned tumbling windows over event time.

``F.window`` aligns windows to the Unix epoch and is evaluated in the JVM; for
tumbling windows it compiles to a plain projection. A window is the half-open
interval ``[start, start + size)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _duration(seconds: int) -> str:
    if seconds <= 0:
        raise ValueError("window size must be positive")
    return f"{int(seconds)} seconds"


def tumbling(ts: Column, seconds: int = 60) -> Column:
    """Struct ``<start, end>`` of the tumbling window holding ``ts``."""
    return F.window(ts, _duration(seconds))


def window_start(ts: Column, seconds: int = 60) -> Column:
    """Start of the tumbling window holding ``ts``."""
    return tumbling(ts, seconds)["start"]


def window_end(ts: Column, seconds: int = 60) -> Column:
    """Exclusive end of the tumbling window holding ``ts`` (not ``window_time``, 1 µs earlier)."""
    return tumbling(ts, seconds)["end"]
