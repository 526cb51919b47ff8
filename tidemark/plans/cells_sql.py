"""DuckDB statements stating what the member cell jobs return."""

from tidemark.plans.warehouse_sql import CHANGES_CTE

MEMBER_CELLS_PUT_SQL = (
    "WITH "
    + CHANGES_CTE
    + """,
snap AS (
  SELECT CAST(user_id AS VARCHAR) AS rowkey, q, v, epoch_us(updated_at) AS version, 0 AS stage,
         NULL::TIMESTAMP AS change_time, NULL::INTEGER AS "partition", NULL::BIGINT AS "offset", NULL::INTEGER AS pos
  FROM (SELECT user_id, updated_at, unnest([
          {'q': 'user_name', 'v': user_name}, {'q': 'nick', 'v': nick}, {'q': 'gender', 'v': gender},
          {'q': 'age', 'v': CAST(age AS VARCHAR)}, {'q': 'area_id', 'v': CAST(area_id AS VARCHAR)},
          {'q': 'register_time', 'v': strftime(make_timestamp(epoch_us(register_time)), '%Y-%m-%d %H:%M:%S')},
          {'q': 'updated_at', 'v': strftime(make_timestamp(epoch_us(updated_at)), '%Y-%m-%d %H:%M:%S')}]) AS e
        FROM members), LATERAL (SELECT e.q AS q, e.v AS v)),
logged AS (
  SELECT CAST(TRY_CAST(row['user_id'] AS BIGINT) AS VARCHAR) AS rowkey, x.key AS q, x.value AS v,
         epoch_us(change_time) AS version, 1 AS stage, change_time, "partition", "offset", pos
  FROM changes, unnest(map_entries(row)) AS t(x)
  WHERE db = 'shopdb' AND table_name = 'members' AND op = 'update'
    AND x.key IN ('user_name', 'nick', 'gender', 'age', 'area_id', 'register_time', 'updated_at')),
puts AS (SELECT * FROM snap UNION ALL SELECT * FROM logged),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY rowkey, q
    ORDER BY version DESC, stage DESC, change_time DESC, "partition" DESC, "offset" DESC, pos DESC) AS rn
  FROM puts WHERE v IS NOT NULL AND rowkey IS NOT NULL)
SELECT rowkey, 'info' AS family, q AS qualifier, v AS value FROM ranked WHERE rn = 1
"""
)

MEMBER_CELLS_SCAN_SQL = (
    "WITH cells AS ("
    + MEMBER_CELLS_PUT_SQL
    + """)
SELECT rowkey, max(value) FILTER (WHERE qualifier = 'user_name') AS user_name,
       max(value) FILTER (WHERE qualifier = 'gender') AS gender, max(value) FILTER (WHERE qualifier = 'age') AS age
FROM cells WHERE family = 'info' GROUP BY rowkey
"""
)

ORDER_CELLS_LOOKUP_SQL = (
    "WITH s AS ("
    + MEMBER_CELLS_SCAN_SQL
    + """)
SELECT o.order_id, o.user_id, concat_ws(chr(1), s.user_name, s.gender, s.age) AS profile
FROM trade_orders o LEFT JOIN s ON s.rowkey = CAST(o.user_id AS VARCHAR)
"""
)
