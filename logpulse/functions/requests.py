"""Request-line helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def request_path(http_request: Column) -> Column:
    """Path of a request line ``METHOD TARGET PROTOCOL``, cut before its first ``?``.

    The line is split on single spaces; unless there are exactly three
    non-empty parts the path is null. Text is kept as written: no case
    folding and no percent-decoding.
    """
    parts = F.split(http_request, " ", -1)
    well_formed = (F.size(parts) == 3) & F.forall(parts, lambda part: F.length(part) > 0)
    return F.when(well_formed, F.substring_index(parts.getItem(1), "?", 1))


def is_server_error(http_response: Column) -> Column:
    """True for status codes 500 to 599."""
    return (http_response >= 500) & (http_response <= 599)
