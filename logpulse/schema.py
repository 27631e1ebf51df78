"""Fixed schemas. Nothing is inferred from data."""

from __future__ import annotations

from pyspark.sql import types as T

#: The nine fields of a web-server log record, in their declared order.
LOG_FIELDS: list[str] = [
    "user_id",
    "ip",
    "lat",
    "lng",
    "timestamp",
    "http_request",
    "user_agent",
    "http_response",
    "num_bytes",
]

#: Fields that must be present and not null for a record to be accepted.
REQUIRED_TEXT_FIELDS: list[str] = ["user_id", "ip", "timestamp", "http_request", "user_agent"]
REQUIRED_INTEGRAL_FIELDS: list[str] = ["http_response", "num_bytes"]
OPTIONAL_COORDINATE_FIELDS: list[str] = ["lat", "lng"]

#: Typed log record as the jobs use it downstream of decoding.
LOG_RECORD = T.StructType(
    [
        T.StructField("user_id", T.StringType(), False),
        T.StructField("ip", T.StringType(), False),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lng", T.DoubleType(), True),
        T.StructField("timestamp", T.StringType(), False),
        T.StructField("http_request", T.StringType(), False),
        T.StructField("user_agent", T.StringType(), False),
        T.StructField("http_response", T.LongType(), False),
        T.StructField("num_bytes", T.LongType(), False),
    ]
)

#: Column that ``from_json`` fills with the raw text when a value has the wrong type.
CORRUPT_COLUMN = "_corrupt_record"

#: Wire schema used to read a JSON log object. Text fields and the integral
#: fields are read as strings so that numbers written as strings ("404") and
#: integral decimals (1234.0) can be validated and cast afterwards; a number or
#: an object in a text field becomes its (compact) JSON text. Coordinates are
#: read as doubles so that anything but a number or null marks the record corrupt.
LOG_WIRE = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("http_request", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("http_response", T.StringType()),
        T.StructField("num_bytes", T.StringType()),
        T.StructField(CORRUPT_COLUMN, T.StringType()),
    ]
)

#: Raw batch log lines as stored: one JSON object per line.
ACCESS_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)

#: A message of the log stream: broker id, publish time, the ``timestamp``
#: attribute and the body.
LOG_MESSAGE = T.StructType(
    [
        T.StructField("message_id", T.StringType(), False),
        T.StructField("publish_time", T.TimestampType(), False),
        T.StructField("timestamp_attr", T.StringType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)

#: Records already decoded by an upstream loader.
TYPED_LOGS = T.StructType([T.StructField("log_id", T.LongType(), False)] + list(LOG_RECORD.fields))
