"""Every message of a stream to exactly one output, whatever its body or attributes hold.

Messages come as a broker hands them over: a body ``value`` and a map of
``attributes``, one of which, named by the caller, carries the event time.

* ``record``: the body decodes and the event time reads;
* ``unreadable_time``: the body decodes, but the attribute is missing or does not read;
* ``dead_letter``: the body fails decoding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logpulse.functions.json_decode import typed_fields
from logpulse.functions.timefmt import attribute_event_time
from logpulse.operators import decode as D
from logpulse.schema import LOG_FIELDS
from logpulse.sources import streams
from logpulse.streaming import messages as M

RECORD, UNREADABLE_TIME, DEAD_LETTER = "record", "unreadable_time", "dead_letter"
#: The table of all routes; ``value`` and ``attributes`` are kept where a message is no record.
ROUTED_SCHEMA = (
    "message_id STRING, event_time TIMESTAMP, value STRING, attributes MAP<STRING, STRING>, user_id STRING, ip STRING, lat DOUBLE, lng DOUBLE, "
    "timestamp STRING, http_request STRING, user_agent STRING, http_response BIGINT, num_bytes BIGINT, route STRING"
)


def routed_messages(messages: DataFrame, time_attribute: str = "timestamp") -> DataFrame:
    """Messages (``message_id``, ``attributes``, ``value``) with their ``route``, event time and, for records, log fields."""
    timed = messages.withColumn(M.EVENT_TIME, attribute_event_time(F.col("attributes")[time_attribute]))
    marked = M.mark(timed)
    route = F.when(~F.col(D.ACCEPTED), DEAD_LETTER).when(F.col(M.EVENT_TIME).isNull(), UNREADABLE_TIME).otherwise(RECORD)
    named = marked.select("message_id", M.EVENT_TIME, "value", "attributes", *typed_fields(F.col(D.PARSED)), route.alias("route"))

    def only(column: str, wanted: Column) -> Column:
        return F.when(wanted, F.col(column)).alias(column)

    is_record = F.col("route") == RECORD
    raw, fields = [only(c, ~is_record) for c in ("value", "attributes")], [only(c, is_record) for c in LOG_FIELDS]
    return named.select("message_id", M.EVENT_TIME, *raw, *fields, "route")


def start_message_routes(messages: DataFrame, out_dir: str, time_attribute: str = "timestamp", trigger: dict | None = None) -> list[StreamingQuery]:
    """Write each route to its own folder ``messages/route=<name>``; bodies that are no record stay as received.

    ``messages`` also has a ``publish_time``, which copies of a message share.
    However late a message is, its first delivery is written, once.
    """

    def write(new: DataFrame, batch_id: int) -> None:
        rows = routed_messages(new, time_attribute).withColumn("batch", F.lit(batch_id))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("route", "batch").parquet(f"{out_dir}/messages")

    return [streams.start_first_deliveries(messages, f"{out_dir}/_checkpoints/routes", write, trigger)]


def read_routes(spark: SparkSession, out_dir: str) -> DataFrame:
    """All messages that :func:`start_message_routes` has written, with their route."""
    return streams.read_batches(spark, f"{out_dir}/messages", ROUTED_SCHEMA)
