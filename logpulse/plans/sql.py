"""Spark SQL statements of the SQL jobs.

Statements reference their input as ``{logs}``, a DataFrame passed to
``spark.sql(statement, logs=df)``; Catalyst plans them exactly like the
equivalent DataFrame code. Windows use Spark SQL's ``window(col, duration)``
grouping, which aligns tumbling windows to the Unix epoch.
"""

from __future__ import annotations

#: Page views per 60-second tumbling window of ``timestamp_joda``, labelled with the window start.
MINUTE_TRAFFIC = """
SELECT COUNT(*) AS pageviews, window.start AS minute
FROM {logs}
GROUP BY window(timestamp_joda, '60 seconds')
"""

#: Page views per one-minute window of the payload time in a stream, split by a hash of the message id, so that a
#: busy minute is counted by many tasks. Counting distinct message ids makes a redelivered message count once within
#: the one stateful aggregation; the sets are dropped when the window closes.
STREAM_MINUTE_TRAFFIC = """
SELECT CAST(size(collect_set(message_id)) AS BIGINT) AS pageviews, window.start AS minute
FROM {logs}
GROUP BY window(timestamp_joda, '1 minute'), pmod(xxhash64(message_id), 8)
"""

#: Page views of the windows that closed in one micro-batch.
CLOSED_MINUTES = """
SELECT SUM(pageviews) AS pageviews, minute
FROM {counts}
GROUP BY minute
"""
