"""Column expressions shared by batch and streaming jobs (all JVM built-ins)."""

from logpulse.functions.json_decode import acceptance, integral_long, parse_log_object, typed_fields
from logpulse.functions.requests import is_server_error, request_path
from logpulse.functions.timefmt import (
    attribute_event_time,
    event_time_millis,
    instant_after,
    iso_instant,
    truncate_to_millis,
)
from logpulse.functions.windows import tumbling, window_end, window_start

__all__ = [
    "acceptance",
    "attribute_event_time",
    "event_time_millis",
    "instant_after",
    "integral_long",
    "is_server_error",
    "iso_instant",
    "parse_log_object",
    "request_path",
    "truncate_to_millis",
    "tumbling",
    "typed_fields",
    "window_end",
    "window_start",
]
