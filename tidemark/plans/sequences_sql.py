"""DuckDB statements stating what the ordered clickstream jobs return;
test oracles.  Ties in event order beyond (ts, recv_ts) only occur between
identical rows, which are interchangeable, so the statements break them on
the remaining columns."""

_ORDER = "ts, recv_ts, event_id, page_id, session_id, duration_ms"
_ARRIVAL = "recv_ts, ts, guid, event_id, page_id, session_id, duration_ms"

WITH_PREVIOUS_EVENT_SQL = f"""
SELECT guid, make_timestamp(epoch_us(ts)) AS ts,
       coalesce(lag(event_id) OVER (PARTITION BY guid ORDER BY {_ORDER}), '') || ':' || upper(event_id) AS value
FROM user_actions
"""

SESSION_EVENT_HISTORY_SQL = f"""
SELECT session_id, make_timestamp(epoch_us(ts)) AS ts,
  count(*) OVER w AS n, array_to_string(list(event_id) OVER w, ',') AS history
FROM user_actions
WINDOW w AS (PARTITION BY session_id ORDER BY {_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SESSION_RECENT_HISTORY_SQL = f"""
SELECT session_id, make_timestamp(epoch_us(ts)) AS ts,
  array_to_string(list_transform(list_filter(list({{'t': epoch_us(ts), 'e': event_id}}) OVER w,
      lambda x: x.t > epoch_us(ts) - 4000000), lambda x: x.e), ',') AS history
FROM user_actions
WINDOW w AS (PARTITION BY session_id ORDER BY {_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_DURATION_SUM_SQL = f"""
SELECT guid, make_timestamp(epoch_us(ts)) AS ts, duration_ms,
  CAST(sum(duration_ms) OVER (PARTITION BY guid ORDER BY {_ORDER} ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_ms
FROM user_actions WHERE duration_ms IS NOT NULL
"""

RUNNING_MAX_DURATION_SQL = f"""
WITH m AS (
  SELECT guid, ts, max({{'d': duration_ms, 't': -epoch_us(ts), 'r': -epoch_us(recv_ts), 'e': event_id, 'ts': epoch_us(ts)}})
    OVER (PARTITION BY guid ORDER BY {_ORDER} ROWS UNBOUNDED PRECEDING) AS h
  FROM user_actions WHERE duration_ms IS NOT NULL)
SELECT guid, make_timestamp(epoch_us(ts)) AS ts, h.d AS max_ms, h.e AS max_event_id, make_timestamp(h.ts) AS max_ts FROM m
"""

EVERY_NTH_AVERAGE_SQL = f"""
WITH r AS (
  SELECT guid, row_number() OVER w AS n, sum(duration_ms) OVER w AS s
  FROM user_actions WHERE duration_ms IS NOT NULL
  WINDOW w AS (PARTITION BY guid ORDER BY {_ORDER} ROWS UNBOUNDED PRECEDING))
SELECT guid, CAST(n AS BIGINT) AS n, CAST(s AS BIGINT) AS running_sum, CAST(trunc(s / n) AS BIGINT) AS avg_ms
FROM r WHERE n % 5 = 0
"""

RUNNING_DISTINCT_USERS_SQL = f"""
WITH f AS (
  SELECT guid, ts, recv_ts, event_id, page_id, session_id, duration_ms,
    CASE WHEN row_number() OVER (PARTITION BY guid ORDER BY {_ORDER}) = 1 THEN 1 ELSE 0 END AS first
  FROM user_actions)
SELECT guid, make_timestamp(epoch_us(ts)) AS ts,
  CAST(sum(first) OVER (ORDER BY {_ORDER}, first DESC ROWS UNBOUNDED PRECEDING) AS BIGINT) AS n_users
FROM f
"""

RUNNING_TOP_USER_SQL = f"""
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY guid ORDER BY {_ORDER}) AS cnt,
         row_number() OVER (ORDER BY {_ORDER}, guid) AS seq
  FROM user_actions),
m AS (SELECT ts, guid, max({{'c': cnt, 's': seq, 'g': guid}}) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS b FROM c)
SELECT make_timestamp(epoch_us(ts)) AS ts, guid, b.g AS leader, CAST(b.c AS BIGINT) AS leader_count FROM m
"""

LOGIN_FAIL_PAIRS_SQL = f"""
WITH l AS (
  SELECT guid, ts, event_id, lag(event_id) OVER w AS pe, lag(ts) OVER w AS pt
  FROM user_actions WHERE event_id IN ('login_ok', 'login_fail')
  WINDOW w AS (PARTITION BY guid ORDER BY {_ORDER}))
SELECT guid, make_timestamp(epoch_us(pt)) AS first_ts, make_timestamp(epoch_us(ts)) AS second_ts FROM l
WHERE event_id = 'login_fail' AND pe = 'login_fail' AND epoch_us(ts) - epoch_us(pt) < 5000000
"""

CLICK_THEN_ORDER_SQL = f"""
WITH l AS (
  SELECT guid, ts, event_id, lead(event_id) OVER w AS ne, lead(ts) OVER w AS nt
  FROM user_actions WINDOW w AS (PARTITION BY guid ORDER BY {_ORDER})),
c AS (SELECT *, nt IS NOT NULL AND epoch_us(nt) - epoch_us(ts) < 5000000 AS soon FROM l WHERE event_id = 'click_ad')
SELECT guid, make_timestamp(epoch_us(ts)) AS click_ts,
  CASE WHEN soon AND ne = 'submit_order' THEN 'matched' ELSE 'timeout' END AS outcome,
  CASE WHEN soon AND ne = 'submit_order' THEN make_timestamp(epoch_us(nt)) END AS order_ts
FROM c WHERE NOT soon OR ne = 'submit_order'
"""

FREQUENT_PAYER_SQL = f"""
WITH p AS (SELECT guid, ts, row_number() OVER (PARTITION BY guid ORDER BY {_ORDER}) AS rn
           FROM user_actions WHERE event_id = 'pay'),
c AS (SELECT s.guid, s.ts, count(*) AS c FROM p s JOIN p e
        ON s.guid = e.guid AND e.rn >= s.rn AND epoch_us(e.ts) - epoch_us(s.ts) < 86400000000
      GROUP BY s.guid, s.ts, s.rn)
SELECT guid, make_timestamp(epoch_us(ts)) AS start_ts, CAST(c - 4 AS BIGINT) AS matches FROM c WHERE c >= 5
"""

LOGIN_FAIL_ALERTS_SQL = f"""
WITH r AS (SELECT guid, ts, event_id, row_number() OVER (PARTITION BY guid ORDER BY {_ORDER}) AS rn FROM user_actions),
s AS (SELECT *, rn - coalesce(max(CASE WHEN event_id <> 'login_fail' THEN rn END)
        OVER (PARTITION BY guid ORDER BY rn ROWS UNBOUNDED PRECEDING), 0) AS streak FROM r)
SELECT guid, make_timestamp(epoch_us(ts)) AS ts, CAST(streak AS BIGINT) AS streak
FROM s WHERE event_id = 'login_fail' AND streak >= 3
"""

ACTION_RULE_MATCH_SQL = f"""
WITH l AS (SELECT guid, ts, event_id, lag(event_id) OVER (PARTITION BY guid ORDER BY {_ORDER}) AS prev_event
           FROM user_actions),
r AS (SELECT *,
  CASE WHEN epoch_us(ts) >= epoch_us(TIMESTAMPTZ '2026-06-15 00:00:00+00') THEN 'add_cart'
       WHEN epoch_us(ts) >= epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') THEN 'login_ok' END AS f,
  CASE WHEN epoch_us(ts) >= epoch_us(TIMESTAMPTZ '2026-06-15 00:00:00+00') THEN 'submit_order'
       WHEN epoch_us(ts) >= epoch_us(TIMESTAMPTZ '2026-06-01 00:00:00+00') THEN 'logout' END AS s
  FROM l WHERE prev_event IS NOT NULL)
SELECT guid, make_timestamp(epoch_us(ts)) AS ts, prev_event, event_id FROM r WHERE prev_event = f AND event_id = s
"""

_WATERMARKED = f"""
w AS (
  SELECT *, max(epoch_us(ts)) OVER (ORDER BY {_ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2000000 AS wm
  FROM user_actions {{where}})"""

WATERMARK_TRACE_SQL = (
    "WITH "
    + _WATERMARKED.format(where="")
    + """
SELECT guid, event_id, make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(recv_ts)) AS recv_ts,
       make_timestamp(wm) AS watermark, coalesce(epoch_us(ts) < wm, false) AS is_late
FROM w
"""
)

_CLASSIFIED = (
    "WITH "
    + _WATERMARKED.format(where="WHERE page_id IS NOT NULL")
    + """,
c AS (SELECT *, (epoch_us(ts) // 10000000) * 10000000 AS ws, (epoch_us(ts) // 10000000) * 10000000 + 10000000 AS we
      FROM w),
k AS (SELECT *, coalesce(we + 60000000 <= wm, false) AS dropped, coalesce(we <= wm, false) AS late FROM c)
"""
)

LATE_WINDOW_COUNTS_SQL = (
    _CLASSIFIED
    + """
SELECT page_id, make_timestamp(ws) AS window_start, make_timestamp(we) AS window_end, count(*) AS final_count,
       CAST(sum(CASE WHEN late THEN 1 ELSE 0 END) AS BIGINT) AS n_late
FROM k WHERE NOT dropped GROUP BY page_id, ws, we
"""
)

EXPIRED_WINDOW_ROWS_SQL = (
    _CLASSIFIED
    + """
SELECT guid, page_id, event_id, make_timestamp(epoch_us(ts)) AS ts, make_timestamp(epoch_us(recv_ts)) AS recv_ts,
       make_timestamp(we) AS window_end, make_timestamp(wm) AS watermark
FROM k WHERE dropped
"""
)
