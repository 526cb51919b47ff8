"""DuckDB statements stating what the order, member and payment reports
return; test oracles over the tables as views."""

from tidemark.plans.warehouse_sql import AREA_HIERARCHY_CTE, CHANGES_CTE, CURRENT_ORDERS_CTE, MEMBER_PROFILE_UPSERT_SQL

ORDER_GROUP_STATS_SQL = """
SELECT currency, status, count(*) AS n_orders, CAST(sum(total_money) AS DECIMAL(18,2)) AS sum_money,
       avg(CAST(total_money AS DOUBLE)) AS avg_money, max(total_money) AS max_money
FROM trade_orders GROUP BY currency, status
"""

ORDER_AMOUNT_STATS_SQL = """
SELECT count(total_money) AS n, avg(CAST(total_money AS DOUBLE)) AS mean,
       stddev_samp(CAST(total_money AS DOUBLE)) AS stddev, min(total_money) AS min_money, max(total_money) AS max_money
FROM trade_orders WHERE total_money IS NOT NULL
"""

USER_TOP_ORDER_SQL = """
SELECT user_id, order_id, total_money FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY total_money DESC, order_id) AS rn
  FROM trade_orders WHERE total_money IS NOT NULL) WHERE rn = 1
"""

ORDER_AMOUNT_NUMBERING_SQL = """
SELECT row_number() OVER (ORDER BY total_money, order_id) AS pos, order_id, total_money
FROM trade_orders WHERE total_money IS NOT NULL
"""


MEMBERS_TOP3_BY_AGE_SQL = (
    "WITH "
    + MEMBER_PROFILE_UPSERT_SQL.split("WITH ", 1)[1].rsplit(")\nSELECT", 1)[0]
    + "), members_now AS (SELECT"
    + MEMBER_PROFILE_UPSERT_SQL.rsplit(")\nSELECT", 1)[1]
    + """)
SELECT gender, CAST(rank AS INTEGER) AS rank, user_id, age FROM (
  SELECT gender, user_id, age, row_number() OVER (PARTITION BY gender ORDER BY age DESC, user_id) AS rank
  FROM members_now WHERE gender IS NOT NULL AND age IS NOT NULL) WHERE rank <= 3
"""
)

OLDEST_ODD_AGE_BY_GENDER_SQL = (
    "WITH top3 AS ("
    + MEMBERS_TOP3_BY_AGE_SQL
    + ") SELECT gender, max(age) AS max_age FROM top3 WHERE age % 2 = 1 GROUP BY gender"
)

ORDER_AVG_BY_CURRENCY_SQL = (
    "WITH "
    + CURRENT_ORDERS_CTE
    + """
SELECT currency, count(*) AS n_orders, avg(CAST(total_money AS DOUBLE)) AS avg_money
FROM current_orders WHERE total_money IS NOT NULL GROUP BY currency
"""
)

DISTRICT_TOP2_BUYERS_SQL = (
    "WITH "
    + CURRENT_ORDERS_CTE
    + """,
totals AS (
  SELECT area_id, user_id, CAST(sum(total_money) AS DECIMAL(18,2)) AS total FROM current_orders
  WHERE area_id IS NOT NULL AND total_money IS NOT NULL GROUP BY area_id, user_id)
SELECT area_id, CAST(rank AS INTEGER) AS rank, user_id, total FROM (
  SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY total DESC, user_id) AS rank FROM totals)
WHERE rank <= 2
"""
)

ORDER_INSERTS_CTE = (
    CHANGES_CTE
    + """,
inserts AS (
  SELECT "partition", "offset", pos, change_time,
         TRY_CAST(row['order_id'] AS BIGINT) AS order_id, TRY_CAST(row['user_id'] AS BIGINT) AS user_id,
         TRY_CAST(row['area_id'] AS BIGINT) AS area_id, TRY_CAST(row['total_money'] AS DECIMAL(18,2)) AS total_money
  FROM changes WHERE db = 'shopdb' AND table_name = 'trade_orders' AND op = 'insert'
    AND TRY_CAST(row['order_id'] AS BIGINT) IS NOT NULL
)
"""
)

DISTRICT_COUNT_CHANGELOG_SQL = (
    "WITH "
    + ORDER_INSERTS_CTE
    + """,
seqd AS (
  SELECT area_id, row_number() OVER (PARTITION BY area_id ORDER BY change_time, "partition", "offset", pos) AS seq
  FROM inserts WHERE area_id IS NOT NULL)
SELECT area_id, seq, '+I' AS op, CAST(1 AS BIGINT) AS order_count FROM seqd WHERE seq = 1
UNION ALL SELECT area_id, seq, '-U', seq - 1 FROM seqd WHERE seq > 1
UNION ALL SELECT area_id, seq, '+U', seq FROM seqd WHERE seq > 1
"""
)

DISTRICT_UV_BITMAP_SQL = (
    "WITH "
    + AREA_HIERARCHY_CTE
    + """
SELECT district_id, city_id, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM trade_orders o JOIN hierarchy h ON o.area_id = h.district_id GROUP BY district_id, city_id
"""
)

CITY_UV_ROLLUP_SQL = (
    "WITH "
    + AREA_HIERARCHY_CTE
    + """
SELECT city_id, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM trade_orders o JOIN hierarchy h ON o.area_id = h.district_id GROUP BY city_id
"""
)

UNIQUE_RECEIPTS_CTE = """
receipts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY received_at, paid_at, order_id, amount, channel) AS rn
    FROM payments) WHERE rn = 1)
"""

DAILY_TRADE_TOTAL_SQL = (
    "WITH "
    + UNIQUE_RECEIPTS_CTE
    + """
SELECT DATE '2026-06-15' AS trade_date, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS total,
       count(*) AS n_receipts
FROM receipts
WHERE epoch_us(paid_at) >= epoch_us(TIMESTAMPTZ '2026-06-15 00:00:00+00')
  AND epoch_us(paid_at) < epoch_us(TIMESTAMPTZ '2026-06-16 00:00:00+00')
"""
)

APP_PAYS_CTE = (
    CHANGES_CTE
    + """,
app_pays AS (
  SELECT TRY_CAST(row['order_id'] AS BIGINT) AS order_id, change_time,
         TRY_CAST(row['total_money'] AS DECIMAL(18,2)) AS amount
  FROM changes
  WHERE db = 'shopdb' AND table_name = 'trade_orders' AND op = 'update' AND row['status'] = '2'
    AND old IS NOT NULL AND list_contains(map_keys(old), 'status') AND coalesce(old['status'], '') <> '2'
    AND TRY_CAST(row['order_id'] AS BIGINT) IS NOT NULL
)
"""
)

PAYMENT_FEEDS_UNION_SQL = (
    "WITH "
    + APP_PAYS_CTE
    + """
SELECT order_id, 'app' AS source, change_time AS event_time, amount FROM app_pays
UNION ALL
SELECT order_id, 'provider', make_timestamp(epoch_us(paid_at)), amount FROM payments
"""
)

PAYMENT_RECONCILE_SQL = (
    "WITH "
    + APP_PAYS_CTE
    + ", "
    + UNIQUE_RECEIPTS_CTE
    + """,
a AS (SELECT order_id, min(change_time) AS app_time FROM app_pays GROUP BY order_id),
p AS (SELECT order_id, make_timestamp(min(epoch_us(paid_at))) AS provider_time FROM receipts GROUP BY order_id)
SELECT coalesce(a.order_id, p.order_id) AS order_id,
  CASE WHEN provider_time IS NULL THEN 'missing_provider' WHEN app_time IS NULL THEN 'missing_app'
       WHEN abs(epoch_us(provider_time) - epoch_us(app_time)) <= 5000000 THEN 'matched'
       ELSE 'time_mismatch' END AS status, app_time, provider_time
FROM a FULL JOIN p ON a.order_id = p.order_id
"""
)

ORDER_PAY_TIMEOUT_SQL = (
    "WITH "
    + CHANGES_CTE
    + """,
ev AS (
  SELECT TRY_CAST(row['order_id'] AS BIGINT) AS order_id, change_time,
         CASE WHEN op = 'insert' AND row['status'] = '1' THEN 1 WHEN row['status'] = '2' THEN 0 END AS kind
  FROM changes WHERE db = 'shopdb' AND table_name = 'trade_orders' AND op IN ('insert', 'update')
),
creates AS (SELECT *, row_number() OVER () AS cid FROM ev WHERE kind = 1 AND order_id IS NOT NULL AND change_time IS NOT NULL),
pays AS (SELECT * FROM ev WHERE kind = 0),
nexts AS (
  SELECT c.order_id, c.change_time AS create_time, min(p.change_time) AS next_pay
  FROM creates c LEFT JOIN pays p ON p.order_id = c.order_id AND p.change_time > c.change_time
  GROUP BY c.order_id, c.change_time, c.cid
)
SELECT order_id, create_time,
  CASE WHEN next_pay IS NOT NULL AND epoch_us(next_pay) - epoch_us(create_time) < 900000000 THEN 'paid' ELSE 'timeout' END AS outcome,
  CASE WHEN next_pay IS NOT NULL AND epoch_us(next_pay) - epoch_us(create_time) < 900000000 THEN next_pay END AS pay_time
FROM nexts
"""
)

ORDER_MEMBER_JOIN_SQL = """
SELECT o.order_id, o.user_id, m.user_name, m.gender FROM trade_orders o JOIN members m ON o.user_id = m.user_id
"""

ORDER_MEMBER_ENRICH_SHUFFLE_SQL = """
SELECT o.order_id, o.user_id, m.nick, m.gender, m.age FROM trade_orders o LEFT JOIN members m ON o.user_id = m.user_id
"""

ORDER_RECEIPT_LEFT_JOIN_SQL = """
SELECT o.order_id, o.total_money, p.txn_id, p.amount, make_timestamp(epoch_us(p.paid_at)) AS paid_at
FROM trade_orders o LEFT JOIN payments p ON o.order_id = p.order_id
"""

ORDER_FX_CONVERT_SQL = """
WITH v AS (
  SELECT currency, update_time AS valid_from, max(rate) AS rate FROM fx_rates WHERE rate IS NOT NULL
  GROUP BY currency, update_time),
best AS (
  SELECT o.order_id, o.currency, o.created_at, o.total_money, v.rate,
         row_number() OVER (PARTITION BY o.order_id ORDER BY v.valid_from DESC) AS rn
  FROM trade_orders o LEFT JOIN v ON o.currency = v.currency AND v.valid_from <= o.created_at)
SELECT order_id, currency, make_timestamp(epoch_us(created_at)) AS created_at, rate,
       CAST(total_money AS DOUBLE) * rate AS amount_cny
FROM best WHERE rn = 1
"""

ORDER_MEMBER_ENRICH_SQL = (
    "WITH "
    + ORDER_INSERTS_CTE
    + """,
upd AS (
  SELECT TRY_CAST(row['user_id'] AS BIGINT) AS user_id, row, change_time, "partition", "offset", pos
  FROM changes WHERE db = 'shopdb' AND table_name = 'members' AND op = 'update'),
g AS (
  SELECT i."partition", i."offset", i.pos, u.row['gender'] AS v,
    row_number() OVER (PARTITION BY i."partition", i."offset", i.pos
      ORDER BY u.change_time DESC, u."partition" DESC, u."offset" DESC, u.pos DESC) AS rn
  FROM inserts i JOIN upd u ON u.user_id = i.user_id AND u.change_time <= i.change_time
    AND list_contains(map_keys(u.row), 'gender')),
a AS (
  SELECT i."partition", i."offset", i.pos, TRY_CAST(u.row['age'] AS INTEGER) AS v,
    row_number() OVER (PARTITION BY i."partition", i."offset", i.pos
      ORDER BY u.change_time DESC, u."partition" DESC, u."offset" DESC, u.pos DESC) AS rn
  FROM inserts i JOIN upd u ON u.user_id = i.user_id AND u.change_time <= i.change_time
    AND list_contains(map_keys(u.row), 'age'))
SELECT i."partition", i."offset", i.pos, i.order_id, i.user_id,
  CASE WHEN m.user_id IS NULL THEN NULL WHEN g.rn IS NOT NULL THEN g.v ELSE m.gender END AS gender,
  CASE WHEN m.user_id IS NULL THEN NULL WHEN a.rn IS NOT NULL THEN a.v ELSE m.age END AS age
FROM inserts i
LEFT JOIN members m ON m.user_id = i.user_id
LEFT JOIN g ON g."partition" = i."partition" AND g."offset" = i."offset" AND g.pos = i.pos AND g.rn = 1
LEFT JOIN a ON a."partition" = i."partition" AND a."offset" = i."offset" AND a.pos = i.pos AND a.rn = 1
"""
)

CITY_ORDER_WINDOW_SQL = (
    "WITH "
    + ORDER_INSERTS_CTE
    + ", "
    + AREA_HIERARCHY_CTE
    + """,
j AS (SELECT i.*, h.city_id, h.city, h.province FROM inserts i JOIN hierarchy h ON i.area_id = h.district_id),
w AS (
  SELECT j.*, (epoch_us(change_time) // 5000000) * 5000000 - k * 5000000 AS ws
  FROM j, range(0, 120) AS r(k))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 600000000) AS window_end, city_id, city, province,
       CAST(sum(total_money) AS DECIMAL(18,2)) AS money, count(*) AS order_count
FROM w GROUP BY ws, city_id, city, province
"""
)

ORDER_STATUS_FUNNEL_SQL = (
    "WITH "
    + CHANGES_CTE
    + """,
o AS (
  SELECT TRY_CAST(row['order_id'] AS BIGINT) AS order_id, TRY_CAST(row['status'] AS INTEGER) AS status,
         CAST(change_time AS DATE) AS day
  FROM changes WHERE db = 'shopdb' AND table_name = 'trade_orders' AND op IN ('insert', 'update')
    AND (op = 'insert' OR list_contains(map_keys(old), 'status'))
    AND TRY_CAST(row['order_id'] AS BIGINT) IS NOT NULL AND TRY_CAST(row['status'] AS INTEGER) IS NOT NULL),
d AS (
  SELECT day,
    count(DISTINCT order_id) FILTER (WHERE status = 1) AS created,
    count(DISTINCT order_id) FILTER (WHERE status = 2) AS paid,
    count(DISTINCT order_id) FILTER (WHERE status = 3) AS shipped,
    count(DISTINCT order_id) FILTER (WHERE status = 4) AS done,
    count(DISTINCT order_id) FILTER (WHERE status = 5) AS cancelled
  FROM o GROUP BY day)
SELECT *, CASE WHEN created > 0 THEN paid / created END AS pay_rate,
          CASE WHEN created > 0 THEN done / created END AS done_rate
FROM d
"""
)

LATE_RECEIPT_REPORT_SQL = (
    "WITH "
    + UNIQUE_RECEIPTS_CTE
    + r""",
l AS (SELECT lower(regexp_replace(channel, '\s+', '', 'g')) AS channel,
             (epoch_us(received_at) - epoch_us(paid_at)) / 1000000 AS lag FROM receipts)
SELECT channel, count(*) AS receipts, CAST(sum(CASE WHEN lag > 60 THEN 1 ELSE 0 END) AS BIGINT) AS late,
       sum(CASE WHEN lag > 60 THEN 1 ELSE 0 END) / count(*) AS late_share, max(lag) AS max_lag_s
FROM l GROUP BY channel
"""
)

ORDER_DELIVERY_TIMES_SQL = (
    "WITH "
    + CURRENT_ORDERS_CTE
    + ", "
    + AREA_HIERARCHY_CTE
    + """,
o AS (
  SELECT TRY_CAST(row['order_id'] AS BIGINT) AS order_id, TRY_CAST(row['status'] AS INTEGER) AS status,
         epoch_us(change_time) / 1000000.0 AS t
  FROM changes WHERE db = 'shopdb' AND table_name = 'trade_orders' AND op IN ('insert', 'update')
    AND TRY_CAST(row['order_id'] AS BIGINT) IS NOT NULL),
s AS (
  SELECT order_id, min(t) FILTER (WHERE status = 2) AS paid, min(t) FILTER (WHERE status = 3) AS shipped,
         min(t) FILTER (WHERE status = 4) AS done
  FROM o GROUP BY order_id),
j AS (
  SELECT h.city_id, CASE WHEN shipped >= paid THEN shipped - paid END AS ship,
         CASE WHEN done >= paid THEN done - paid END AS dn
  FROM s JOIN current_orders c ON c.order_id = s.order_id JOIN hierarchy h ON c.area_id = h.district_id)
SELECT city_id, count(ship) AS n_shipped, quantile_cont(ship, 0.5) AS ship_p50_s, quantile_cont(ship, 0.9) AS ship_p90_s,
       count(dn) AS n_done, quantile_cont(dn, 0.5) AS done_p50_s, quantile_cont(dn, 0.9) AS done_p90_s
FROM j GROUP BY city_id
"""
)

REPEAT_BUYER_RATE_SQL = (
    "WITH "
    + CURRENT_ORDERS_CTE
    + """,
u AS (SELECT area_id, strftime(created_at, '%Y-%m') AS month, user_id, count(*) AS n
      FROM current_orders WHERE area_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL)
SELECT area_id, month, count(*) AS buyers, CAST(sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS BIGINT) AS repeat_buyers,
       sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) / count(*) AS repeat_rate
FROM u GROUP BY area_id, month
"""
)
