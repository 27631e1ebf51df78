"""DuckDB statements stating what the stream analyses return, used by the test suite.

``MESSAGES`` defines, over the ``log_messages`` view:

* ``msgs``: distinct messages with ``attr_ms`` (attribute event time in
  epoch milliseconds), ``publish_us`` and ``batch`` (UTC publish hour);
* ``lines``: the decoded bodies of those messages (``accepted`` and the
  nine fields), by the same acceptance rule as the batch jobs;
* ``marks``: per batch, ``wm_ms``, the latest attribute time of earlier batches.
"""

from __future__ import annotations

from logpulse.plans.reference_sql import TIMED, _decode_relation, _instant

_ATTR_MS = (
    "CASE WHEN regexp_matches(timestamp_attr, '^[0-9]+$') THEN TRY_CAST(timestamp_attr AS BIGINT) ELSE attr_ms END"
)

MESSAGES = (
    "WITH distinct_messages AS (SELECT DISTINCT message_id, publish_time, timestamp_attr, value FROM log_messages),\n"
    + f"""with_attr AS (SELECT *, {_instant('timestamp_attr', 'attr')} FROM distinct_messages),
msgs AS (
  SELECT message_id, publish_time, timestamp_attr, value, {_ATTR_MS} AS attr_ms,
         epoch_us(publish_time) AS publish_us, epoch_us(publish_time) // 3600000000 AS batch
  FROM with_attr
),
"""
    + _decode_relation("msgs", "message_id, publish_time, publish_us, batch, attr_ms").strip()
    + """,
per_batch AS (SELECT batch, max(attr_ms) AS latest FROM msgs GROUP BY batch),
marks AS (SELECT batch, max(latest) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm_ms FROM per_batch)"""
)

STREAM_ATTRIBUTE_TIME = MESSAGES + """
SELECT message_id, make_timestamp(attr_ms * 1000) AS event_time FROM msgs"""

MESSAGE_CLOCK_SKEW = MESSAGES + f"""
, payload AS (SELECT *, {_instant('timestamp', 'payload')} FROM lines WHERE accepted)
SELECT message_id, make_timestamp(attr_ms * 1000) AS attribute_time, make_timestamp(payload_ms * 1000) AS payload_time,
       payload_ms - attr_ms AS skew_ms
FROM payload WHERE payload_us IS NOT NULL"""

STREAM_REJECT_RATE = MESSAGES + """
SELECT make_timestamp(batch * 3600000000) AS hour, count(*) AS messages, count(*) FILTER (WHERE NOT accepted) AS rejected,
       (count(*) FILTER (WHERE NOT accepted))::DOUBLE / count(*) AS reject_share
FROM lines GROUP BY batch"""

STREAM_ARRIVAL_DELAY = MESSAGES + """
, delays AS (SELECT batch, CAST(trunc((publish_us - attr_ms * 1000) / 1000.0) AS BIGINT) AS delay_ms FROM msgs)
SELECT make_timestamp(batch * 3600000000) AS hour, count(*) AS messages, max(delay_ms) AS max_delay_ms,
       count(*) FILTER (WHERE delay_ms > 60000) AS late_minute, count(*) FILTER (WHERE delay_ms > 86400000) AS late_day
FROM delays GROUP BY batch"""

STREAM_DROPPED_LATE = MESSAGES + """
SELECT l.message_id, make_timestamp(l.attr_ms * 1000) AS event_time, l.publish_time AT TIME ZONE 'UTC' AS publish_time
FROM lines l JOIN marks USING (batch)
WHERE l.accepted AND marks.wm_ms >= (l.attr_ms // 60000) * 60000 + 60000"""

STREAM_EXPIRED_MESSAGES = MESSAGES + """
SELECT l.message_id, make_timestamp(l.attr_ms * 1000) AS event_time, l.publish_time AT TIME ZONE 'UTC' AS publish_time
FROM lines l JOIN marks USING (batch)
WHERE l.accepted AND marks.wm_ms >= (l.attr_ms // 60000) * 60000 + 60000 + 86400000"""

_PAYLOAD = MESSAGES + f"""
, payload AS (SELECT *, {_instant('timestamp', 'payload')} FROM lines WHERE accepted)"""

RETURNING_VISITORS = f"""
WITH views AS (
  SELECT user_id, event_ms // 86400000 AS day FROM ({TIMED} SELECT user_id, event_ms FROM timed)
  UNION SELECT user_id, payload_ms // 86400000 FROM ({_PAYLOAD} SELECT user_id, payload_ms FROM payload WHERE payload_us IS NOT NULL)
),
placed AS (SELECT day, min(day) OVER (PARTITION BY user_id) AS first FROM views),
counted AS (SELECT first, day - first AS later, count(*) AS users FROM placed GROUP BY ALL)
SELECT DATE '1970-01-01' + CAST(first AS INTEGER) AS first_day, CAST(later AS INTEGER) AS days_later, users,
       users / max(users) FILTER (WHERE later = 0) OVER (PARTITION BY first) AS share
FROM counted"""
