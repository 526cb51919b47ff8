"""DuckDB statements stating what the raw record jobs return; test oracles."""

_PAYLOAD = r"""regexp_extract(line, '^\S*\s+\S+\s+\S+\s+\S+\s+\S+\s+\S+\s+(.*)$', 1)"""

APP_LOG_DATE_PARTITION_SQL = f"""
WITH p AS (SELECT logtype, line, CASE WHEN regexp_matches(line, '^\\S*\\s+\\S+\\s+\\S+\\s+\\S+\\s+\\S+\\s+\\S+\\s+')
                                  THEN {_PAYLOAD} END AS payload FROM app_logs),
j AS (SELECT *, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j FROM p),
t AS (SELECT *, CASE WHEN logtype = 'start' THEN j->>'$.app_active.time' WHEN logtype = 'event' THEN j->>'$.app_event[0].time' END AS tt
      FROM j)
SELECT logtype, line,
  coalesce(CASE WHEN regexp_matches(tt, '^-?[0-9]+$') THEN strftime(make_timestamp(CAST(tt AS BIGINT) * 1000), '%Y-%m-%d') END,
           'Unknown') AS logtime
FROM t
"""

DEVICE_USAGE_PARSE_SQL = r"""
WITH f AS (SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM device_usage),
g AS (SELECT f, len(f) AS n FROM f WHERE n >= 7)
SELECT f[1] AS record_id, f[2] AS device_id, f[3] AS app_key, f[4] AS ip,
       CAST(f[n - 2] AS BIGINT) AS own, CAST(f[n - 1] AS BIGINT) AS third_party, f[n] AS status
FROM g WHERE regexp_matches(f[n - 2], '^[+-]?[0-9]+$') AND regexp_matches(f[n - 1], '^[+-]?[0-9]+$')
"""

DEVICE_USAGE_TOTALS_SQL = (
    "WITH r AS ("
    + DEVICE_USAGE_PARSE_SQL
    + """)
SELECT device_id, CAST(sum(own) AS BIGINT) AS own, CAST(sum(third_party) AS BIGINT) AS third_party,
       CAST(sum(own) + sum(third_party) AS BIGINT) AS total
FROM r GROUP BY device_id
"""
)

DEVICE_USAGE_RANKED_SQL = (
    "WITH t AS ("
    + DEVICE_USAGE_TOTALS_SQL
    + """)
SELECT row_number() OVER (ORDER BY total DESC, device_id) AS pos, device_id, total FROM t
"""
)

DEVICE_USAGE_BY_APP_SQL = (
    "WITH r AS ("
    + DEVICE_USAGE_PARSE_SQL
    + """)
SELECT record_id, device_id, app_key, own, third_party,
       CAST(CASE WHEN app_key = 'kar' THEN 1 WHEN app_key = 'pandora' THEN 2 ELSE 0 END AS INTEGER) AS bucket
FROM r
"""
)

USAGE_LINE_TOKENS_SQL = r"""
WITH f AS (SELECT line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM device_usage)
SELECT line, CAST(i AS INTEGER) AS pos, f[i] AS token, CAST(length(f[i]) AS INTEGER) AS length
FROM f, range(1, len(f) + 1) AS r(i)
"""

MEMBER_BINARY_CODEC_SQL = """
SELECT user_id,
  CASE WHEN user_id IS NOT NULL THEN unhex(
    lpad(hex(user_id & 4294967295), 8, '0') || lpad(hex(coalesce(octet_length(encode(user_name)), 0)), 8, '0')
    || coalesce(hex(encode(user_name)), '')) END AS payload,
  CASE WHEN user_id IS NOT NULL THEN CAST(CASE WHEN (user_id & 4294967295) >= 2147483648
       THEN (user_id & 4294967295) - 4294967296 ELSE (user_id & 4294967295) END AS INTEGER) END AS decoded_id,
  CASE WHEN user_id IS NOT NULL THEN coalesce(user_name, '') END AS decoded_name
FROM members
"""

APP_LOG_EVENT_ROWS_SQL = f"""
WITH p AS (SELECT line, CASE WHEN regexp_matches(line, '^\\S*\\s+\\S+\\s+\\S+\\s+\\S+\\s+\\S+\\s+\\S+\\s+')
                         THEN {_PAYLOAD} END AS payload FROM app_logs),
j AS (SELECT line, CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j FROM p),
a AS (SELECT line, CASE WHEN json_type(j->'app_event') = 'ARRAY' AND json_array_length(j->'app_event') > 0
                        THEN j->'app_event' END AS arr FROM j)
SELECT line, CAST(e.key AS INTEGER) AS pos, CAST(e.value AS VARCHAR) AS element FROM a, json_each(arr) e
WHERE arr IS NOT NULL
UNION ALL
SELECT line, NULL::INTEGER, NULL::VARCHAR FROM a WHERE arr IS NULL
"""
