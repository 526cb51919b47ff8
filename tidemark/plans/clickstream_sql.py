"""DuckDB statements stating what the clickstream jobs return; test
oracles over the tables as views.  Times are handled as epoch microseconds
so the statements do not depend on the connection's time zone."""


def _ws(size_us: int, col: str = "ts") -> str:
    return f"(epoch_us({col}) // {size_us}) * {size_us}"


SEARCH_WORD_COUNT_SQL = r"""
WITH q AS (SELECT info['query'] AS q FROM user_actions WHERE event_id = 'search' AND info['query'] IS NOT NULL),
w AS (SELECT unnest(regexp_split_to_array(q, '[\t\n\x0b\f\r\x{85}\p{Z}]+')) AS word FROM q)
SELECT word, count(*) AS n FROM w WHERE word <> '' GROUP BY word
"""

CLEAN_SEARCH_WORD_COUNT_SQL = r"""
WITH q AS (SELECT info['query'] AS q FROM user_actions WHERE event_id = 'search' AND info['query'] IS NOT NULL),
c AS (SELECT regexp_replace(lower(q), '[^\p{L}\p{Nd}\t\n\x0b\f\r\x{85}\p{Z}]', '', 'g') AS q FROM q),
w AS (SELECT unnest(regexp_split_to_array(q, '[\t\n\x0b\f\r\x{85}\p{Z}]+')) AS word FROM c),
n AS (SELECT word, count(*) AS n FROM w
      WHERE word <> '' AND word NOT IN ('a', 'an', 'and', 'in', 'of', 'the', 'to') GROUP BY word)
SELECT row_number() OVER (ORDER BY n DESC, word) AS pos, word, n FROM n
"""

PAGE_PV_UV_SQL = """
SELECT page_id, count(*) AS pv, count(DISTINCT guid) AS uv FROM user_actions WHERE page_id IS NOT NULL GROUP BY page_id
"""

_CLICKS = """clicks AS (
  SELECT info['province'] AS province, info['ad_id'] AS ad_id, ts FROM user_actions
  WHERE event_id = 'click_ad' AND info['province'] IS NOT NULL AND info['ad_id'] IS NOT NULL)"""

TOP_ADS_BY_PROVINCE_SQL = f"""
WITH {_CLICKS},
c AS (SELECT province, ad_id, count(*) AS clicks FROM clicks GROUP BY province, ad_id)
SELECT province, CAST(rank AS INTEGER) AS rank, ad_id, clicks FROM (
  SELECT *, row_number() OVER (PARTITION BY province ORDER BY clicks DESC, ad_id) AS rank FROM c) WHERE rank <= 3
"""

TOP_ADS_BY_HOUR_SQL = f"""
WITH {_CLICKS},
c AS (SELECT province, CAST((epoch_us(ts) // 3600000000) % 24 AS INTEGER) AS hour, ad_id, count(*) AS clicks
      FROM clicks GROUP BY ALL)
SELECT province, hour, CAST(rank AS INTEGER) AS rank, ad_id, clicks FROM (
  SELECT *, row_number() OVER (PARTITION BY province, hour ORDER BY clicks DESC, ad_id) AS rank FROM c) WHERE rank <= 3
"""

DELAYED_NOTICE_SQL = """
SELECT guid, make_timestamp(epoch_us(ts) + 10000000) AS fire_time, count(*) AS n_rows FROM user_actions GROUP BY ALL
"""

OBSERVED_COUNTS_SQL = """
SELECT event_id, count(*) AS n FROM user_actions GROUP BY event_id
UNION ALL SELECT '*', count(*) FROM user_actions
"""

ACTION_ROUTES_SQL = """
SELECT guid, event_id, make_timestamp(epoch_us(ts)) AS ts,
  CASE WHEN event_id = 'login_fail' THEN 'security' WHEN event_id = 'click_ad' THEN 'ads'
       WHEN info['order_id'] IS NOT NULL THEN 'orders' ELSE 'main' END AS route
FROM user_actions
"""

CLICK_CITY_ENRICH_BROADCAST_SQL = """
WITH c AS (SELECT guid, ts, TRY_CAST(info['city'] AS BIGINT) AS city_id FROM user_actions WHERE event_id = 'click_ad')
SELECT c.guid, make_timestamp(epoch_us(c.ts)) AS ts, c.city_id, a.name AS city_name
FROM c LEFT JOIN areas a ON a.area_id = c.city_id
"""

USER_HOURLY_COUNTS_SQL = f"""
SELECT make_timestamp({_ws(3600000000)}) AS window_start, make_timestamp({_ws(3600000000)} + 3600000000) AS window_end,
       guid, count(*) AS n_events
FROM user_actions GROUP BY ALL
"""

ARRIVAL_TIME_COUNTS_SQL = f"""
SELECT make_timestamp({_ws(60000000, 'recv_ts')}) AS window_start,
       make_timestamp({_ws(60000000, 'recv_ts')} + 60000000) AS window_end, event_id, count(*) AS n_events
FROM user_actions GROUP BY ALL
"""

WINDOW_UV_SQL = f"""
SELECT make_timestamp({_ws(10000000)}) AS window_start, make_timestamp({_ws(10000000)} + 10000000) AS window_end,
       count(*) AS pv, count(DISTINCT guid) AS uv
FROM user_actions GROUP BY ALL
"""

WINDOW_SUMMARY_SQL = f"""
SELECT guid, make_timestamp({_ws(10000000)}) AS window_start, make_timestamp({_ws(10000000)} + 10000000) AS window_end,
       count(*) AS n_events, make_timestamp(min(epoch_us(ts))) AS first_ts, make_timestamp(max(epoch_us(ts))) AS last_ts
FROM user_actions GROUP BY ALL
"""

WINDOW_TOP_USERS_SQL = f"""
WITH c AS (SELECT {_ws(600000000)} AS ws, guid, count(*) AS n_events FROM user_actions GROUP BY ALL)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end,
       CAST(rank AS INTEGER) AS rank, guid, n_events FROM (
  SELECT *, row_number() OVER (PARTITION BY ws ORDER BY n_events DESC, guid) AS rank FROM c) WHERE rank <= 2
"""

WINDOW_TOP_ROWS_SQL = f"""
SELECT guid, make_timestamp(ws) AS window_start, CAST(rank AS INTEGER) AS rank, make_timestamp(epoch_us(ts)) AS ts,
       event_id, duration_ms FROM (
  SELECT *, {_ws(600000000)} AS ws, row_number() OVER (PARTITION BY guid, {_ws(600000000)}
    ORDER BY duration_ms DESC, ts, recv_ts, event_id, page_id, session_id) AS rank
  FROM user_actions WHERE duration_ms IS NOT NULL) WHERE rank <= 2
"""


def _sliding(size_us: int, slide_us: int) -> str:
    per = size_us // slide_us
    return f"(epoch_us(ts) // {slide_us}) * {slide_us} - k * {slide_us} AS ws FROM {{src}}, range(0, {per}) AS r(k)"


HOT_PAGES_SQL = (
    """
WITH w AS (SELECT page_id, """
    + _sliding(10000000, 5000000).format(src="user_actions")
    + """ WHERE page_id IS NOT NULL),
c AS (SELECT ws, page_id, count(*) AS n_events FROM w GROUP BY ALL)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end, CAST(rank AS INTEGER) AS rank,
       page_id, n_events FROM (
  SELECT *, row_number() OVER (PARTITION BY ws ORDER BY n_events DESC, page_id) AS rank FROM c) WHERE rank <= 2
"""
)

PAGE_TOP_EVENT_AVG_SQL = (
    """
WITH w AS (SELECT page_id, event_id, duration_ms, """
    + _sliding(30000000, 10000000).format(src="user_actions")
    + """ WHERE page_id IS NOT NULL AND duration_ms IS NOT NULL),
c AS (SELECT page_id, ws, event_id, avg(duration_ms) AS avg_ms FROM w GROUP BY ALL)
SELECT page_id, make_timestamp(ws) AS window_start, CAST(rank AS INTEGER) AS rank, event_id, avg_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY page_id, ws ORDER BY avg_ms DESC, event_id) AS rank FROM c) WHERE rank <= 2
"""
)

PAGE_CART_HOP_SQL = (
    """
WITH w AS (SELECT page_id, duration_ms, """
    + _sliding(30000000, 10000000).format(src="user_actions")
    + """ WHERE event_id = 'add_cart' AND page_id IS NOT NULL)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 30000000) AS window_end, page_id,
       count(*) AS n_events, CAST(sum(duration_ms) AS BIGINT) AS total_ms, avg(duration_ms) AS avg_ms
FROM w GROUP BY ALL
"""
)

WINDOW_PV_PER_UV_SQL = (
    """
WITH w AS (SELECT guid, """
    + _sliding(10000000, 2000000).format(src="user_actions")
    + """ WHERE event_id = 'pageview')
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       count(*) AS pv, count(DISTINCT guid) AS uv, count(*) / count(DISTINCT guid) AS ratio
FROM w GROUP BY ws
"""
)

WINDOW_MAX_DURATION_SQL = (
    """
WITH w AS (SELECT guid, duration_ms, event_id, ts, recv_ts, page_id, session_id, """
    + _sliding(30000000, 10000000).format(src="user_actions")
    + """ WHERE duration_ms IS NOT NULL)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 30000000) AS window_end, guid,
       duration_ms AS max_ms, event_id, make_timestamp(epoch_us(ts)) AS event_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY ws, guid ORDER BY duration_ms DESC, ts, recv_ts, event_id, page_id, session_id) AS rn
  FROM w) WHERE rn = 1
"""
)

EVENT_CUMULATIVE_COUNTS_SQL = """
WITH p AS (
  SELECT event_id, (epoch_us(ts) // 86400000000) * 86400000000 AS d,
         (epoch_us(ts) - (epoch_us(ts) // 86400000000) * 86400000000) // 120000000 AS k
  FROM user_actions),
e AS (SELECT DISTINCT event_id, d FROM p),
j AS (SELECT e.event_id, e.d, r.j FROM e, range(1, 721) AS r(j))
SELECT make_timestamp(j.d) AS window_start, make_timestamp(j.d + j.j * 120000000) AS window_end, j.event_id,
       count(*) AS n_events
FROM j JOIN p ON p.event_id = j.event_id AND p.d = j.d AND p.k < j.j
GROUP BY j.d, j.j, j.event_id
"""

USER_EARLY_FIRE_SQL = f"""
WITH w AS (SELECT guid, {_ws(10000000)} AS ws, epoch_us(ts) AS t FROM user_actions),
g AS (SELECT DISTINCT guid, ws FROM w),
t AS (SELECT guid, ws, ws + k * 1000000 AS tick FROM g, range(1, 11) AS r(k))
SELECT t.guid, make_timestamp(t.ws) AS window_start, make_timestamp(t.ws + 10000000) AS window_end,
       make_timestamp(t.tick) AS tick, count(w.t) AS n_so_far
FROM t LEFT JOIN w ON w.guid = t.guid AND w.ws = t.ws AND w.t < t.tick
GROUP BY t.guid, t.ws, t.tick
"""

USER_SESSIONS_SQL = """
WITH o AS (
  SELECT guid, epoch_us(ts) AS t, duration_ms,
         lag(epoch_us(ts)) OVER (PARTITION BY guid ORDER BY ts, recv_ts) AS prev FROM user_actions),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR t - prev > 30000000 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY guid ORDER BY t ROWS UNBOUNDED PRECEDING) AS sn FROM o)
SELECT guid, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + 30000000) AS session_end,
       count(*) AS n_events, CAST(sum(duration_ms) AS BIGINT) AS total_ms
FROM s GROUP BY guid, sn
"""

_EVENT_ORDER = "ORDER BY ts, recv_ts, event_id, page_id, session_id, duration_ms"

USER_COUNT_TUMBLE_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY guid {_EVENT_ORDER}) AS rn FROM user_actions),
b AS (SELECT guid, (rn - 1) // 10 + 1 AS block, count(*) AS c, make_timestamp(min(epoch_us(ts))) AS first_ts,
             make_timestamp(max(epoch_us(ts))) AS last_ts, CAST(sum(duration_ms) AS BIGINT) AS total_ms
      FROM r GROUP BY ALL)
SELECT guid, CAST(block AS BIGINT) AS block, first_ts, last_ts, total_ms FROM b WHERE c = 10
"""

USER_COUNT_SLIDE_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY guid {_EVENT_ORDER}) AS rn FROM user_actions),
x AS (SELECT guid, rn, ts, count(*) OVER w AS n, sum(duration_ms) OVER w AS s FROM r
      WINDOW w AS (PARTITION BY guid ORDER BY rn ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT guid, CAST(rn AS BIGINT) AS row_num, CAST(n AS INTEGER) AS n_rows, CAST(s AS BIGINT) AS total_ms,
       make_timestamp(epoch_us(ts)) AS last_ts
FROM x WHERE rn % 2 = 0
"""

_SIDES = f"""
l AS (SELECT guid, {_ws(10000000)} AS ws, ts AS cart_ts FROM user_actions WHERE event_id = 'add_cart'),
r AS (SELECT guid, {_ws(10000000)} AS ws, ts AS click_ts FROM user_actions WHERE event_id = 'click_ad')"""

CART_CLICK_WINDOW_JOIN_SQL = f"""
WITH {_SIDES}
SELECT l.guid, make_timestamp(l.ws) AS window_start, make_timestamp(epoch_us(cart_ts)) AS cart_ts,
       make_timestamp(epoch_us(click_ts)) AS click_ts
FROM l JOIN r ON l.guid = r.guid AND l.ws = r.ws
"""

CART_CLICK_WINDOW_FULL_JOIN_SQL = f"""
WITH {_SIDES}
SELECT coalesce(l.guid, r.guid) AS guid, make_timestamp(coalesce(l.ws, r.ws)) AS window_start,
       make_timestamp(epoch_us(cart_ts)) AS cart_ts, make_timestamp(epoch_us(click_ts)) AS click_ts
FROM l FULL JOIN r ON l.guid = r.guid AND l.ws = r.ws
"""

CART_WITH_CLICK_SEMI_SQL = f"""
WITH {_SIDES}
SELECT guid, make_timestamp(ws) AS window_start, make_timestamp(epoch_us(cart_ts)) AS cart_ts
FROM l WHERE guid IN (SELECT guid FROM r WHERE r.ws = l.ws)
"""

CART_WITHOUT_CLICK_ANTI_SQL = f"""
WITH {_SIDES}
SELECT guid, make_timestamp(ws) AS window_start, make_timestamp(epoch_us(cart_ts)) AS cart_ts
FROM l WHERE guid NOT IN (SELECT guid FROM r WHERE r.ws = l.ws)
"""

CART_CLICK_COGROUP_SQL = f"""
WITH {_SIDES},
k AS (SELECT guid, ws FROM l UNION SELECT guid, ws FROM r)
SELECT k.guid, make_timestamp(k.ws) AS window_start,
  coalesce((SELECT list(make_timestamp(epoch_us(cart_ts)) ORDER BY cart_ts) FROM l WHERE l.guid = k.guid AND l.ws = k.ws), []) AS cart_ts,
  coalesce((SELECT list(make_timestamp(epoch_us(click_ts)) ORDER BY click_ts) FROM r WHERE r.guid = k.guid AND r.ws = k.ws), []) AS click_ts
FROM k
"""

ORDER_VIEW_INTERVAL_JOIN_SQL = """
WITH o AS (SELECT guid, ts AS order_ts FROM user_actions WHERE event_id = 'submit_order'),
v AS (SELECT guid, ts AS view_ts, page_id FROM user_actions WHERE event_id = 'pageview')
SELECT o.guid, make_timestamp(epoch_us(order_ts)) AS order_ts, make_timestamp(epoch_us(view_ts)) AS view_ts, page_id
FROM o JOIN v ON o.guid = v.guid
  AND epoch_us(view_ts) BETWEEN epoch_us(order_ts) - 5000000 AND epoch_us(order_ts) + 10000000
"""

ACTION_MEMBER_LOOKUP_SQL = """
SELECT a.guid, make_timestamp(epoch_us(a.ts)) AS ts, a.event_id, m.gender, m.age
FROM user_actions a JOIN members m ON a.guid = m.user_id
"""

SESSION_CONVERSION_SQL = """
WITH s AS (
  SELECT session_id, arg_min_null(page_id, (epoch_us(ts), epoch_us(recv_ts))) AS entry_page,
         CAST(make_timestamp(min(epoch_us(ts))) AS DATE) AS day,
         max(CASE WHEN event_id = 'submit_order' THEN 1 ELSE 0 END) AS ordered,
         max(CASE WHEN event_id = 'pay' THEN 1 ELSE 0 END) AS paid
  FROM user_actions GROUP BY session_id)
SELECT day, entry_page, count(*) AS sessions, CAST(sum(ordered) AS BIGINT) AS ordering, CAST(sum(paid) AS BIGINT) AS paying,
       sum(ordered) / count(*) AS order_rate, sum(paid) / count(*) AS pay_rate
FROM s GROUP BY day, entry_page
"""

AD_CLICK_TO_ORDER_SQL = """
WITH c AS (
  SELECT row_number() OVER () AS cid, guid, epoch_us(ts) AS t, info['province'] AS province, info['ad_id'] AS ad_id
  FROM user_actions WHERE event_id = 'click_ad' AND info['province'] IS NOT NULL AND info['ad_id'] IS NOT NULL),
o AS (SELECT guid, epoch_us(ts) AS t FROM user_actions WHERE event_id = 'submit_order'),
k AS (SELECT c.*, EXISTS (SELECT 1 FROM o WHERE o.guid = c.guid AND o.t > c.t AND o.t <= c.t + 86400000000) AS conv FROM c)
SELECT province, ad_id, count(*) AS clicks, count(*) FILTER (WHERE conv) AS converted,
       count(*) FILTER (WHERE conv) / count(*) AS rate
FROM k GROUP BY province, ad_id
"""

CART_ABANDONMENT_SQL = """
WITH c AS (
  SELECT row_number() OVER () AS cid, guid, epoch_us(ts) AS t, page_id, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day
  FROM user_actions WHERE event_id = 'add_cart' AND page_id IS NOT NULL),
o AS (SELECT guid, epoch_us(ts) AS t FROM user_actions WHERE event_id = 'submit_order'),
k AS (SELECT c.*, EXISTS (SELECT 1 FROM o WHERE o.guid = c.guid AND o.t > c.t AND o.t <= c.t + 86400000000) AS conv FROM c)
SELECT page_id, day, count(*) AS carts, count(*) FILTER (WHERE NOT conv) AS abandoned,
       count(*) FILTER (WHERE NOT conv) / count(*) AS abandon_rate
FROM k GROUP BY page_id, day
"""
