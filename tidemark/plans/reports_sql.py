"""DuckDB statements stating what the report and member jobs return; test
oracles."""

from tidemark.plans.orders_sql import UNIQUE_RECEIPTS_CTE
from tidemark.plans.records_sql import _PAYLOAD, APP_LOG_DATE_PARTITION_SQL
from tidemark.plans.warehouse_sql import AREA_CHANGE_APPLY_SQL, CURRENT_ORDERS_CTE, MEMBER_PROFILE_UPSERT_SQL, ORDER_REPLICATE_SQL

VALUED_ORDERS_CTE = f"""
orders_now AS ({ORDER_REPLICATE_SQL}),
rates AS (
  SELECT currency, make_timestamp(epoch_us(update_time)) AS valid_from, max(rate) AS rate
  FROM fx_rates WHERE rate IS NOT NULL GROUP BY ALL),
valued AS (
  SELECT o.*, CAST(o.total_money AS DOUBLE) * r.rate AS amount_cny
  FROM orders_now o ASOF LEFT JOIN rates r ON o.currency = r.currency AND o.created_at >= r.valid_from)
"""

DAILY_CITY_REVENUE_SQL = f"""
WITH {VALUED_ORDERS_CTE}, areas_now AS ({AREA_CHANGE_APPLY_SQL})
SELECT CAST(o.created_at AS DATE) AS order_date, c.area_id AS city_id, max(c.name) AS city, max(p.name) AS province,
       count(*) AS n_orders, count(DISTINCT o.user_id) AS n_buyers, sum(amount_cny) AS revenue_cny,
       count(*) FILTER (WHERE amount_cny IS NULL) AS n_unvalued
FROM valued o JOIN areas_now d ON o.area_id = d.area_id JOIN areas_now c ON d.pid = c.area_id JOIN areas_now p ON c.pid = p.area_id
WHERE o.status IN (2, 3, 4) AND o.created_at IS NOT NULL
GROUP BY ALL
"""

DAILY_SETTLEMENT_SQL = f"""
WITH orders_now AS ({ORDER_REPLICATE_SQL}), {UNIQUE_RECEIPTS_CTE},
paid AS (SELECT order_id, sum(amount) AS received, CAST(min(make_timestamp(epoch_us(paid_at))) AS DATE) AS paid_date
         FROM receipts GROUP BY order_id)
SELECT paid_date, currency, count(*) AS n_orders, CAST(sum(received) AS DECIMAL(18,2)) AS received,
       CAST(sum(total_money) AS DECIMAL(18,2)) AS expected,
       count(*) FILTER (WHERE total_money IS NULL OR total_money <> received) AS n_mismatched
FROM paid p LEFT JOIN orders_now o ON p.order_id = o.order_id
GROUP BY paid_date, currency
"""

ORDER_VERSION_HISTORY_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
steps AS (
  SELECT *, count(*) FILTER (WHERE op <> 'delete') OVER w AS version, lead(change_time) OVER w AS valid_to,
         lead(order_id) OVER w IS NULL AS is_current
  FROM versions
  WINDOW w AS (PARTITION BY order_id ORDER BY stage, change_time, "partition", "offset", pos))
SELECT order_id, version, order_no, user_id, area_id, total_money, currency, status, created_at, modified_at,
       change_time AS valid_from, valid_to, is_current
FROM steps WHERE op <> 'delete'
"""

MEMBER_ACTIVITY_PROFILE_SQL = f"""
WITH {VALUED_ORDERS_CTE}, profiles AS ({MEMBER_PROFILE_UPSERT_SQL}),
bought AS (
  SELECT user_id, count(*) AS n_orders, max(created_at) AS last_order_at,
         sum(amount_cny) FILTER (WHERE status IN (2, 3, 4)) AS spend_cny
  FROM valued GROUP BY user_id),
visits AS (SELECT guid, session_id, page_id, make_timestamp(epoch_us(ts)) AS ts FROM user_actions),
seen AS (
  SELECT guid, count(DISTINCT session_id) AS n_sessions, count(DISTINCT CAST(ts AS DATE)) AS n_active_days, max(ts) AS last_seen_at
  FROM visits GROUP BY guid),
pages AS (
  SELECT guid, page_id, row_number() OVER (PARTITION BY guid ORDER BY count(*) DESC, page_id) AS rn
  FROM visits WHERE page_id IS NOT NULL GROUP BY guid, page_id)
SELECT m.user_id, m.gender, m.age, m.area_id, coalesce(n_orders, 0) AS n_orders, last_order_at, spend_cny,
       coalesce(n_sessions, 0) AS n_sessions, coalesce(n_active_days, 0) AS n_active_days, last_seen_at, p.page_id AS top_page
FROM profiles m LEFT JOIN bought b ON m.user_id = b.user_id LEFT JOIN seen s ON m.user_id = s.guid
LEFT JOIN pages p ON m.user_id = p.guid AND p.rn = 1
"""

APP_MEMBER_RETENTION_SQL = f"""
WITH tagged AS ({APP_LOG_DATE_PARTITION_SQL}),
active AS (
  SELECT DISTINCT try_cast({_PAYLOAD} AS JSON)->>'$.attr.uid' AS uid, CAST(logtime AS DATE) AS day
  FROM tagged WHERE logtype = 'start' AND logtime <> 'Unknown'),
aged AS (SELECT *, min(day) OVER (PARTITION BY uid) AS first_date FROM active WHERE uid <> ''),
started AS (SELECT first_date, count(DISTINCT uid) AS new_members FROM aged GROUP BY first_date)
SELECT first_date, CAST(day - first_date AS INTEGER) AS days_later, any_value(new_members) AS new_members,
       count(*) AS active_members, count(*) / any_value(new_members) AS retention
FROM aged JOIN started USING (first_date) GROUP BY first_date, day
"""

MEMBER_CSV_EXCHANGE_SQL = r"""
SELECT user_id, nullif(user_name, '\N') AS user_name, nullif(nick, '\N') AS nick, nullif(gender, '\N') AS gender,
       age, area_id, register_time, updated_at
FROM members
"""

ACTIONS_WITHOUT_RETRIES_SQL = """
SELECT guid, session_id, event_id, page_id, ts, min(recv_ts) AS recv_ts, duration_ms, any_value(info) AS info
FROM user_actions
GROUP BY guid, session_id, event_id, page_id, ts, duration_ms, list_sort(map_entries(info))
"""

PAGE_FLOW_SQL = """
WITH seen AS (
  SELECT DISTINCT guid, session_id, event_id, page_id, ts, duration_ms, list_sort(map_entries(info)) AS info FROM user_actions),
steps AS (
  SELECT page_id, lead(page_id) OVER (PARTITION BY guid, session_id ORDER BY ts, page_id) AS next_page
  FROM seen WHERE event_id = 'pageview' AND page_id IS NOT NULL)
SELECT page_id, next_page, count(*) AS n_moves, count(*) / sum(count(*)) OVER (PARTITION BY page_id) AS share
FROM steps GROUP BY page_id, next_page
"""
