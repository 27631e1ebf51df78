"""DuckDB statements stating what each query returns, used by the test suite as an independent check.

Every statement runs over the input tables registered as DuckDB views under
their own names (``access_lines``, ``typed_logs``, ``log_messages``). They
re-derive the acceptance rule, the event-time rule and each report from
scratch in SQL, with no code shared with the Spark implementation.

The shared relations:

* ``DECODED_LINES`` defines ``lines``: every access line with ``accepted``
  and the nine typed fields (DuckDB's JSON reader is strict, so objects
  written with single quotes are re-quoted first; a name given twice takes
  its last value by pairing ``json_keys`` with the values in order);
* ``TIMED`` adds ``event_us`` (full instant, microseconds), ``sub_us_ns``,
  ``event_ms`` and ``timestamp_joda`` (milliseconds) to the accepted lines.

Timestamps are returned as UTC wall-clock ``TIMESTAMP`` values.
"""

from __future__ import annotations

_FIELDS = ["user_id", "ip", "lat", "lng", "timestamp", "http_request", "user_agent", "http_response", "num_bytes"]
_TEXT = ["user_id", "ip", "timestamp", "http_request", "user_agent"]
_NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?$"


def _last_value(name: str) -> str:
    return f"list_filter(kv, lambda p: p[1] = '{name}')[-1][2] AS v_{name}"


def _decode_relation(source: str, keep: str) -> str:
    picks = ",\n    ".join(_last_value(n) for n in _FIELDS)
    texts = ",\n    ".join(
        f"CASE WHEN json_type(v_{n}) <> 'NULL' THEN json_extract_string(v_{n}, '$') END AS {n}" for n in _TEXT
    )
    return f"""
src AS (
  SELECT {keep}, value,
         CASE WHEN regexp_matches(value, '^[ \\t\\n\\r]*\\{{''') THEN replace(value, '''', '"') ELSE value END AS norm
  FROM {source}
),
parsed AS (
  SELECT *, CASE WHEN json_valid(norm) AND json_type(norm::JSON) = 'OBJECT' THEN norm::JSON END AS j FROM src
),
picked AS (
  SELECT *, {picks}
  FROM (SELECT *, list_zip(json_keys(j), json_extract(j, '$.*')) AS kv FROM parsed)
),
typed AS (
  SELECT *,
    {texts},
    CASE WHEN json_type(v_lat) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(v_lat, '$')::DOUBLE END AS lat,
    CASE WHEN json_type(v_lng) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(v_lng, '$')::DOUBLE END AS lng,
    v_lat IS NULL OR json_type(v_lat) IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AS lat_ok,
    v_lng IS NULL OR json_type(v_lng) IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') AS lng_ok,
    CASE WHEN json_type(v_http_response) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
              AND regexp_matches(json_extract_string(v_http_response, '$'), '{_NUMBER_TEXT}')
         THEN TRY_CAST(json_extract_string(v_http_response, '$') AS DECIMAL(38, 18)) END AS d_response,
    CASE WHEN json_type(v_num_bytes) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
              AND regexp_matches(json_extract_string(v_num_bytes, '$'), '{_NUMBER_TEXT}')
         THEN TRY_CAST(json_extract_string(v_num_bytes, '$') AS DECIMAL(38, 18)) END AS d_bytes
  FROM picked
),
checked AS (
  SELECT *,
    CASE WHEN d_response = floor(d_response) AND d_response BETWEEN -9223372036854775808 AND 9223372036854775807
         THEN CAST(d_response AS BIGINT) END AS http_response,
    CASE WHEN d_bytes = floor(d_bytes) AND d_bytes BETWEEN -9223372036854775808 AND 9223372036854775807
         THEN CAST(d_bytes AS BIGINT) END AS num_bytes
  FROM typed
),
lines AS (
  SELECT {keep}, value, user_id, ip, lat, lng, timestamp, http_request, user_agent, http_response, num_bytes,
         coalesce(j IS NOT NULL AND user_id IS NOT NULL AND ip IS NOT NULL AND timestamp IS NOT NULL
                  AND http_request IS NOT NULL AND user_agent IS NOT NULL
                  AND http_response IS NOT NULL AND num_bytes IS NOT NULL AND lat_ok AND lng_ok
                  AND (lat IS NULL OR isfinite(lat)) AND (lng IS NULL OR isfinite(lng)), false) AS accepted
  FROM checked
)"""


def _instant(column: str, prefix: str) -> str:
    """Columns ``{prefix}_us`` (instant, microseconds, null if unreadable), ``{prefix}_sub_ns`` and ``{prefix}_ms``."""
    zone = f"regexp_extract({column}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', 1)"
    offset = (
        f"CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE (CASE WHEN {zone}[1] = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({zone}, 2, 2) AS BIGINT) * 60 + CAST(substr({zone}, 5, 2) AS BIGINT)) END"
    )
    fraction = f"CAST(rpad(regexp_extract({column}, '\\.([0-9]{{1,9}})', 1), 9, '0') AS BIGINT)"
    base = f"epoch_us(try_strptime(substr({column}, 1, 19), '%Y-%m-%dT%H:%M:%S'))"
    nanos = f"(CASE WHEN regexp_matches({column}, '{_ISO}') THEN {base} END * 1000 + {fraction} - ({offset}) * 60000000000)"
    return (
        f"{nanos} // 1000 AS {prefix}_us, {nanos} % 1000 AS {prefix}_sub_ns, {nanos} // 1000000 AS {prefix}_ms"
    )


def _lines_with(keep: str = "line_id, file_name") -> str:
    return "WITH " + _decode_relation("access_lines", keep).strip()


DECODED_LINES = _lines_with()

#: Accepted lines with their event time; ``timed`` keeps the rows whose timestamp reads.
TIMED = (
    DECODED_LINES
    + f""",
decoded AS (SELECT * EXCLUDE (value, accepted) FROM lines WHERE accepted),
instants AS (SELECT *, {_instant('timestamp', 'event')} FROM decoded),
timed AS (SELECT *, make_timestamp(event_ms * 1000) AS timestamp_joda FROM instants WHERE event_us IS NOT NULL)"""
)


def _minute(ms_column: str, seconds: int = 60) -> str:
    return f"make_timestamp(({ms_column} // {seconds * 1000}) * {seconds * 1000} * 1000)"


DECODE_LOG_LINES = DECODED_LINES + """
SELECT line_id, user_id, ip, lat, lng, timestamp, http_request, user_agent, http_response, num_bytes
FROM lines WHERE accepted"""

REJECT_LOG_LINES = DECODED_LINES + """
SELECT line_id, value FROM lines WHERE NOT accepted"""

TIMESTAMP_COLUMN = TIMED + """
SELECT line_id, user_id, ip, lat, lng, timestamp, http_request, user_agent, http_response, num_bytes, timestamp_joda
FROM timed"""

EVENT_TIME_REJECTS = TIMED + """
SELECT line_id, timestamp FROM instants WHERE event_us IS NULL"""

USER_TRAFFIC_FLAT = DECODED_LINES + """
SELECT user_id, count(*) AS TotalNumOfBytes, CAST(sum(num_bytes) AS BIGINT) AS TotalSumOfBytes,
       max(num_bytes) AS MaxValueOfBytes, min(num_bytes) AS MinValueOfBytes
FROM lines WHERE accepted GROUP BY user_id"""

USER_TRAFFIC = DECODED_LINES + """
SELECT struct_pack(user_id := user_id) AS key,
       struct_pack(TotalNumOfBytes := count(*), TotalSumOfBytes := CAST(sum(num_bytes) AS BIGINT),
                   MaxValueOfBytes := max(num_bytes), MinValueOfBytes := min(num_bytes)) AS value
FROM lines WHERE accepted GROUP BY user_id"""

MINUTE_TRAFFIC = TIMED + f"""
SELECT count(*) AS pageviews, {_minute('event_ms')} AS minute FROM timed GROUP BY 2"""

HOURLY_TRAFFIC = TIMED + f"""
SELECT count(*) AS pageviews, {_minute('event_ms', 3600)} AS hour FROM timed GROUP BY 2"""

USER_MINUTE_TRAFFIC = TIMED + f"""
SELECT user_id, {_minute('event_ms')} AS minute, count(*) AS pageviews FROM timed GROUP BY 1, 2"""

BYTES_PER_MINUTE = TIMED + f"""
SELECT {_minute('event_ms')} AS minute, count(*) AS pageviews, CAST(sum(num_bytes) AS BIGINT) AS total_bytes,
       max(num_bytes) AS max_bytes, min(num_bytes) AS min_bytes
FROM timed GROUP BY 1"""

RESPONSE_CODE_TRAFFIC = TIMED + f"""
SELECT {_minute('event_ms')} AS minute, http_response, count(*) AS pageviews FROM timed GROUP BY 1, 2"""

SERVER_ERROR_MINUTES = TIMED + f"""
SELECT {_minute('event_ms')} AS minute, count(*) AS pageviews,
       count(*) FILTER (WHERE http_response BETWEEN 500 AND 599) AS server_errors,
       (count(*) FILTER (WHERE http_response BETWEEN 500 AND 599))::DOUBLE / count(*) AS error_share
FROM timed GROUP BY 1"""

DAILY_USER_TRAFFIC = TIMED + """
SELECT user_id, CAST(make_timestamp((event_ms // 86400000) * 86400000 * 1000) AS DATE) AS day,
       count(*) AS pageviews, CAST(sum(num_bytes) AS BIGINT) AS total_bytes
FROM timed GROUP BY 1, 2"""

_CUTOFF_US_NS = "(event_us > 1741039660214042 OR (event_us = 1741039660214042 AND event_sub_ns > 0))"

ARCHIVE_AND_EXTRACT = TIMED + f"""
SELECT ip, lat, lng, timestamp, num_bytes FROM instants
WHERE num_bytes > 150 AND num_bytes <= 400 AND {_CUTOFF_US_NS}"""

EXTRACT_MINUTE_TRAFFIC = TIMED + f"""
SELECT {_minute('event_ms')} AS minute, count(*) AS pageviews FROM instants
WHERE num_bytes > 150 AND num_bytes <= 400 AND {_CUTOFF_US_NS} GROUP BY 1"""

AFTER_CUTOFF = TIMED + f"""
SELECT line_id, timestamp FROM instants WHERE {_CUTOFF_US_NS}"""

BYTES_RANGE = DECODED_LINES + """
SELECT line_id, user_id, num_bytes FROM lines WHERE accepted AND num_bytes > 150 AND num_bytes <= 400"""

DROP_AND_SELECT = DECODED_LINES + """
SELECT ip, lat, lng, timestamp, num_bytes FROM lines WHERE accepted"""

RAW_ARCHIVE = """
SELECT value FROM access_lines"""

FILE_DECODE_SUMMARY = TIMED + """
, flags AS (
  SELECT l.file_name, l.accepted, i.event_us IS NULL AND l.accepted AS time_rejected
  FROM lines l LEFT JOIN instants i USING (line_id)
)
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE accepted) AS accepted,
       count(*) FILTER (WHERE NOT accepted) AS rejected, count(*) FILTER (WHERE time_rejected) AS time_rejected
FROM flags GROUP BY file_name"""

REPEATED_LINE_REPORT = """
SELECT value, count(*) AS copies, count(DISTINCT file_name) AS files
FROM access_lines GROUP BY value HAVING count(*) >= 2"""

_PATH = """CASE WHEN len(string_split(http_request, ' ')) = 3
                AND list_bool_and(list_transform(string_split(http_request, ' '), lambda p: length(p) > 0))
           THEN split_part(string_split(http_request, ' ')[2], '?', 1) END"""

PAGE_TRAFFIC = DECODED_LINES + f"""
SELECT {_PATH} AS path, count(*) AS pageviews, count(DISTINCT user_id) AS users, CAST(sum(num_bytes) AS BIGINT) AS total_bytes
FROM lines WHERE accepted GROUP BY 1"""

USER_AGENT_TRAFFIC = DECODED_LINES + """
SELECT user_agent, count(*) AS pageviews, count(DISTINCT user_id) AS users FROM lines WHERE accepted GROUP BY 1"""

IP_TRAFFIC = DECODED_LINES + """
SELECT ip, count(*) AS pageviews, count(DISTINCT user_id) AS users, CAST(sum(num_bytes) AS BIGINT) AS total_bytes
FROM lines WHERE accepted GROUP BY 1"""

GEO_CELL_TRAFFIC = DECODED_LINES + """
SELECT CAST(floor(lat) AS INTEGER) AS lat_cell, CAST(floor(lng) AS INTEGER) AS lng_cell,
       count(*) AS pageviews, count(DISTINCT user_id) AS users
FROM lines WHERE accepted AND lat IS NOT NULL AND lng IS NOT NULL GROUP BY 1, 2"""

USER_ACTIVITY_SPAN = TIMED + f"""
SELECT user_id, min(timestamp_joda) AS first_seen, max(timestamp_joda) AS last_seen,
       count(DISTINCT {_minute('event_ms')}) AS active_minutes
FROM timed GROUP BY 1"""

TOP_USERS_BY_PAGEVIEWS = DECODED_LINES + """
SELECT CAST(row_number() OVER (ORDER BY pageviews DESC, user_id) AS INTEGER) AS rank, user_id, pageviews
FROM (SELECT user_id, count(*) AS pageviews FROM lines WHERE accepted GROUP BY 1)
ORDER BY pageviews DESC, user_id LIMIT 10"""

TRAFFIC_GAPS = TIMED + """
, busy AS (SELECT DISTINCT event_ms // 60000 AS m FROM timed),
runs AS (SELECT m, lag(m) OVER (ORDER BY m) AS prev FROM busy)
SELECT make_timestamp((prev + 1) * 60000000) AS gap_start, make_timestamp(m * 60000000) AS gap_end,
       m - prev - 1 AS empty_minutes
FROM runs WHERE m - prev > 1"""

USER_SESSIONS = TIMED + """
, ordered AS (
  SELECT user_id, event_ms,
         CASE WHEN event_ms - lag(event_ms) OVER (PARTITION BY user_id ORDER BY event_ms) <= 1800000 THEN 0 ELSE 1 END AS starts
  FROM timed
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_ms ROWS UNBOUNDED PRECEDING) AS session FROM ordered)
SELECT user_id, make_timestamp(min(event_ms) * 1000) AS session_start, make_timestamp(max(event_ms) * 1000) AS session_end,
       count(*) AS pageviews
FROM numbered GROUP BY user_id, session"""

SLIDING_WINDOW_TRAFFIC = TIMED + """
, starts AS (SELECT event_ms // 60000 - k AS s FROM timed, range(0, 5) AS r(k))
SELECT make_timestamp(s * 60000000) AS window_start, make_timestamp((s + 5) * 60000000) AS window_end, count(*) AS pageviews
FROM starts GROUP BY s"""


def _typed(keep: str = "log_id") -> str:
    return f"""WITH typed AS (SELECT *, {_instant('timestamp', 'event')} FROM typed_logs)"""


TYPED_MINUTE_TRAFFIC_SQL = _typed() + f"""
SELECT count(*) AS pageviews, {_minute('event_ms')} AS minute FROM typed WHERE event_us IS NOT NULL GROUP BY 2"""

TYPED_USER_TRAFFIC = """
SELECT user_id, count(*) AS TotalNumOfBytes, CAST(sum(num_bytes) AS BIGINT) AS TotalSumOfBytes,
       max(num_bytes) AS MaxValueOfBytes, min(num_bytes) AS MinValueOfBytes
FROM typed_logs GROUP BY user_id"""

TYPED_EXTRACT = _typed() + f"""
SELECT ip, lat, lng, timestamp, num_bytes FROM typed
WHERE num_bytes > 150 AND num_bytes <= 400 AND {_CUTOFF_US_NS}"""

TYPED_RELOAD_DUPLICATES = """
SELECT log_id, count(*) AS copies FROM typed_logs GROUP BY log_id HAVING count(*) >= 2"""

PAGE_FLOWS = TIMED + f"""
, ordered AS (
  SELECT user_id, {_PATH} AS from_path, lead({_PATH}) OVER w AS to_path, lead(event_ms) OVER w - event_ms AS pause
  FROM timed WINDOW w AS (PARTITION BY user_id ORDER BY event_ms, line_id)
)
SELECT from_path, to_path, count(*) AS steps, count(DISTINCT user_id) AS users
FROM ordered WHERE pause <= 1800000 GROUP BY 1, 2"""

REJECT_CAUSES = DECODED_LINES + """
, missing AS (
  SELECT *, CASE WHEN user_id IS NULL THEN 'user_id' WHEN ip IS NULL THEN 'ip' WHEN timestamp IS NULL THEN 'timestamp'
                 WHEN http_request IS NULL THEN 'http_request' WHEN user_agent IS NULL THEN 'user_agent'
                 WHEN coalesce(json_type(v_http_response), 'NULL') = 'NULL' THEN 'http_response'
                 WHEN coalesce(json_type(v_num_bytes), 'NULL') = 'NULL' THEN 'num_bytes' END AS absent
  FROM checked WHERE line_id IN (SELECT line_id FROM lines WHERE NOT accepted)
),
named AS (
  SELECT file_name,
         CASE WHEN trim(value, E' \\t\\n\\r') = '' THEN 'blank' WHEN json_valid(norm) AND j IS NULL THEN 'not_object'
              WHEN j IS NULL THEN 'broken' WHEN absent IS NOT NULL THEN 'missing_field' ELSE 'bad_value' END AS cause,
         CASE WHEN j IS NULL THEN NULL WHEN absent IS NOT NULL THEN absent WHEN NOT lat_ok THEN 'lat' WHEN NOT lng_ok THEN 'lng'
              WHEN http_response IS NULL THEN 'http_response' ELSE 'num_bytes' END AS field
  FROM missing
)
SELECT cause, field, count(*) AS lines, count(DISTINCT file_name) AS files FROM named GROUP BY 1, 2"""

TRAFFIC_TABLE_REFRESH = TIMED + f"""
SELECT 'user_traffic' AS table_name, count(DISTINCT user_id) AS row_count, count(*) AS records FROM decoded
UNION ALL SELECT 'minute_traffic', count(DISTINCT event_ms // 60000), count(*) FROM timed
UNION ALL SELECT 'traffic_extract', count(*), count(*) FROM instants WHERE num_bytes > 150 AND num_bytes <= 400 AND {_CUTOFF_US_NS}"""

INCREMENTAL_TRAFFIC_LOAD = TIMED + """
, dated AS (SELECT line_id, TRY_CAST(CASE WHEN regexp_matches(file_name, '^[^/]*/[0-9]{4}-[0-9]{2}-[0-9]{2}/') THEN split_part(file_name, '/', 2) END AS DATE) AS load_date FROM access_lines),
shares AS (SELECT load_date, event_ms // 60000 AS m, count(*) AS n FROM timed JOIN dated USING (line_id) GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY m ORDER BY load_date NULLS LAST) AS place FROM shares),
counted AS (SELECT load_date, sum(n) AS n, count(*) FILTER (WHERE place = 1) AS begun, count(*) FILTER (WHERE place > 1) AS later FROM ranked GROUP BY 1),
loaded AS (SELECT load_date, count(*) AS lines FROM dated GROUP BY 1)
SELECT l.load_date, lines, CAST(coalesce(n, 0) AS BIGINT) AS pageviews, coalesce(begun, 0) AS new_minutes, coalesce(later, 0) AS corrected_minutes
FROM loaded l LEFT JOIN counted c ON l.load_date IS NOT DISTINCT FROM c.load_date"""


LOG_FIELD_PROFILE = "WITH " + _decode_relation("access_lines", "line_id, file_name").strip() + f"""
, named AS (SELECT file_name, kv, unnest(list_distinct(json_keys(j))) AS field FROM picked WHERE j IS NOT NULL),
kinds AS (SELECT file_name, field, json_type(list_filter(kv, lambda p: p[1] = field)[-1][2]) AS t FROM named)
SELECT field, CASE WHEN t = 'VARCHAR' THEN 'string' WHEN t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(t) END AS kind,
       count(*) AS lines, count(DISTINCT file_name) AS files, field IN {tuple(_FIELDS)} AS in_schema
FROM kinds GROUP BY ALL"""
