"""DuckDB statements that state independently what the warehouse jobs
return.  They read the tables as views under their own names and serve as
test oracles; the jobs themselves never run them."""

# Decoded row changes: copies of a message collapse, redeliveries (a value
# equal to an earlier offset's in the same partition) are skipped, bad and
# DDL messages give nothing, one row per element of ``data``.
CHANGES_CTE = """
msgs AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM order_binlog
),
firsts AS (
  SELECT "partition", value, min("offset") AS "offset"
  FROM msgs WHERE value IS NOT NULL GROUP BY "partition", value
),
parsed AS (
  SELECT "partition", "offset", try_cast(decode(value) AS JSON) AS j FROM firsts
),
good AS (
  SELECT * FROM parsed
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND NOT coalesce(try_cast(j->>'isDdl' AS BOOLEAN), false)
    AND json_type(j->'data') = 'ARRAY'
),
changes AS (
  SELECT "partition", "offset", CAST(e.key AS INTEGER) AS pos,
         lower(trim(j->>'database')) AS db, lower(trim(j->>'table')) AS table_name,
         lower(j->>'type') AS op,
         make_timestamp(CAST(j->>'es' AS BIGINT) * 1000) AS change_time,
         CAST(e.value AS MAP(VARCHAR, VARCHAR)) AS row,
         CAST(json_extract(j, '$.old[' || e.key || ']') AS MAP(VARCHAR, VARCHAR)) AS old
  FROM good, json_each(j->'data') e
)
"""

ORDER_IMAGE_COLS = """
  CAST(row['order_id'] AS BIGINT) AS order_id, row['order_no'] AS order_no,
  TRY_CAST(row['user_id'] AS BIGINT) AS user_id, TRY_CAST(row['area_id'] AS BIGINT) AS area_id,
  TRY_CAST(row['total_money'] AS DECIMAL(18,2)) AS total_money, row['currency'] AS currency,
  TRY_CAST(row['status'] AS INTEGER) AS status,
  TRY_CAST(row['created_at'] AS TIMESTAMP) AS created_at,
  TRY_CAST(row['modified_at'] AS TIMESTAMP) AS modified_at
"""

CURRENT_ORDERS_CTE = (
    CHANGES_CTE
    + """,
versions AS (
  SELECT order_id, order_no, user_id, area_id, total_money, currency, status,
         make_timestamp(epoch_us(created_at)) AS created_at,
         make_timestamp(epoch_us(modified_at)) AS modified_at,
         'insert' AS op, 0 AS stage, NULL::TIMESTAMP AS change_time, NULL::INTEGER AS "partition",
         NULL::BIGINT AS "offset", NULL::INTEGER AS pos
  FROM trade_orders
  UNION ALL
  SELECT """
    + ORDER_IMAGE_COLS
    + """, op, 1, change_time, "partition", "offset", pos
  FROM changes
  WHERE db = 'shopdb' AND table_name = 'trade_orders' AND op IN ('insert', 'update', 'delete')
    AND TRY_CAST(row['order_id'] AS BIGINT) IS NOT NULL
),
current_orders AS (
  SELECT * EXCLUDE (op, stage, change_time, "partition", "offset", pos, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
      ORDER BY stage DESC, change_time DESC, "partition" DESC, "offset" DESC, pos DESC) AS rn
    FROM versions) WHERE rn = 1 AND op <> 'delete'
)
"""
)

AREA_HIERARCHY_CTE = """
hierarchy AS (
  SELECT d.area_id AS district_id, d.name AS district, c.area_id AS city_id, c.name AS city,
         p.area_id AS province_id, p.name AS province
  FROM areas d JOIN areas c ON d.pid = c.area_id JOIN areas p ON c.pid = p.area_id
)
"""

AREA_HIERARCHY_SQL = "WITH " + AREA_HIERARCHY_CTE + " SELECT * FROM hierarchy"

ORDER_REPLICATE_SQL = "WITH " + CURRENT_ORDERS_CTE + " SELECT * FROM current_orders"

CITY_ORDER_TOTALS_SQL = (
    "WITH "
    + CURRENT_ORDERS_CTE
    + ", "
    + AREA_HIERARCHY_CTE
    + """
SELECT city_id, city, province_id, province,
       CAST(sum(total_money) AS DECIMAL(18,2)) AS money, count(total_money) AS order_count
FROM current_orders o JOIN hierarchy h ON o.area_id = h.district_id
GROUP BY city_id, city, province_id, province
"""
)

BINLOG_FLATTEN_SQL = (
    """WITH msgs AS (SELECT DISTINCT topic, "partition", "offset", value FROM order_binlog),
firsts AS (SELECT "partition", "offset", value FROM msgs),"""
    + CHANGES_CTE.split("firsts AS (", 1)[1].split("),", 1)[1]
    + """
SELECT "partition", "offset", pos, db, table_name, op, change_time, row FROM changes
"""
)

BINLOG_NORMALIZE_SQL = (
    """WITH msgs AS (SELECT DISTINCT topic, "partition", "offset", value FROM order_binlog),
firsts AS (SELECT "partition", "offset", value FROM msgs),"""
    + CHANGES_CTE.split("firsts AS (", 1)[1].split("),", 1)[1]
    + """
SELECT "partition", "offset", pos, db, table_name, op,
  CASE WHEN op = 'insert' THEN MAP()::MAP(VARCHAR, VARCHAR)
       WHEN op = 'delete' THEN row
       ELSE map_from_entries(list_transform(map_entries(row),
              lambda x: {'key': x.key, 'value': CASE WHEN old IS NOT NULL AND list_contains(map_keys(old), x.key)
                                                THEN old[x.key] ELSE x.value END})) END AS before,
  CASE WHEN op = 'delete' THEN MAP()::MAP(VARCHAR, VARCHAR) ELSE row END AS after
FROM changes WHERE op IN ('insert', 'update', 'delete')
"""
)

AREA_CHANGE_APPLY_SQL = (
    "WITH "
    + CHANGES_CTE
    + """,
versions AS (
  SELECT area_id, name, pid, 'insert' AS op, 0 AS stage, NULL::TIMESTAMP AS change_time,
         NULL::INTEGER AS "partition", NULL::BIGINT AS "offset", NULL::INTEGER AS pos FROM areas
  UNION ALL
  SELECT TRY_CAST(row['area_id'] AS BIGINT), row['name'], TRY_CAST(row['pid'] AS BIGINT), op, 1,
         change_time, "partition", "offset", pos
  FROM changes WHERE db = 'shopdb' AND table_name = 'areas' AND op IN ('insert', 'update', 'delete')
    AND TRY_CAST(row['area_id'] AS BIGINT) IS NOT NULL
)
SELECT area_id, name, pid FROM (
  SELECT *, row_number() OVER (PARTITION BY area_id
    ORDER BY stage DESC, change_time DESC, "partition" DESC, "offset" DESC, pos DESC) AS rn
  FROM versions) WHERE rn = 1 AND op <> 'delete'
"""
)

CDC_ROUTE_APPLY_SQL = (
    "WITH "
    + CHANGES_CTE
    + """,
routed AS (
  SELECT 'areas' AS target, row['area_id'] AS pk, row, op, change_time, "partition", "offset", pos
  FROM changes WHERE db = 'shopdb' AND table_name = 'areas' AND op IN ('insert', 'update', 'delete')
  UNION ALL
  SELECT 'trade_orders', row['order_id'], row, op, change_time, "partition", "offset", pos
  FROM changes WHERE db = 'shopdb' AND table_name = 'trade_orders' AND op = 'insert'
)
SELECT target, pk, row FROM (
  SELECT *, row_number() OVER (PARTITION BY target, pk
    ORDER BY change_time DESC, "partition" DESC, "offset" DESC, pos DESC) AS rn
  FROM routed WHERE pk IS NOT NULL) WHERE rn = 1 AND op <> 'delete'
"""
)

MEMBER_PROFILE_UPSERT_SQL = (
    "WITH "
    + CHANGES_CTE
    + """,
entries AS (
  SELECT TRY_CAST(row['user_id'] AS BIGINT) AS user_id, e.key AS field, e.value AS value,
         change_time, "partition", "offset", pos
  FROM changes, unnest(map_entries(row)) AS t(e)
  WHERE db = 'shopdb' AND table_name = 'members' AND op = 'update'
),
latest AS (
  SELECT user_id, field, value FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, field
      ORDER BY change_time DESC, "partition" DESC, "offset" DESC, pos DESC) AS rn
    FROM entries WHERE user_id IS NOT NULL) WHERE rn = 1
),
wide AS (
  SELECT user_id,
    bool_or(field = 'user_name') AS s_user_name, max(value) FILTER (WHERE field = 'user_name') AS v_user_name,
    bool_or(field = 'nick') AS s_nick, max(value) FILTER (WHERE field = 'nick') AS v_nick,
    bool_or(field = 'gender') AS s_gender, max(value) FILTER (WHERE field = 'gender') AS v_gender,
    bool_or(field = 'age') AS s_age, max(value) FILTER (WHERE field = 'age') AS v_age,
    bool_or(field = 'area_id') AS s_area_id, max(value) FILTER (WHERE field = 'area_id') AS v_area_id,
    bool_or(field = 'register_time') AS s_register_time, max(value) FILTER (WHERE field = 'register_time') AS v_register_time,
    bool_or(field = 'updated_at') AS s_updated_at, max(value) FILTER (WHERE field = 'updated_at') AS v_updated_at
  FROM latest GROUP BY user_id
)
SELECT m.user_id,
  CASE WHEN s_user_name THEN v_user_name ELSE m.user_name END AS user_name,
  CASE WHEN s_nick THEN v_nick ELSE m.nick END AS nick,
  CASE WHEN s_gender THEN v_gender ELSE m.gender END AS gender,
  CASE WHEN s_age THEN TRY_CAST(v_age AS INTEGER) ELSE m.age END AS age,
  CASE WHEN s_area_id THEN TRY_CAST(v_area_id AS BIGINT) ELSE m.area_id END AS area_id,
  CASE WHEN s_register_time THEN TRY_CAST(v_register_time AS TIMESTAMP)
       ELSE make_timestamp(epoch_us(m.register_time)) END AS register_time,
  CASE WHEN s_updated_at THEN TRY_CAST(v_updated_at AS TIMESTAMP)
       ELSE make_timestamp(epoch_us(m.updated_at)) END AS updated_at
FROM members m LEFT JOIN wide w ON m.user_id = w.user_id
"""
)

BINLOG_DECODE_SQL = """
WITH msgs AS (SELECT DISTINCT ON ("partition", "offset") * FROM order_binlog),
p AS (SELECT *, try_cast(decode(value) AS JSON) AS j FROM msgs)
SELECT "partition", "offset", make_timestamp(epoch_us(msg_time)) AS msg_time,
  decode(key) AS key_text,
  CASE WHEN json_type(j) = 'OBJECT' THEN j->>'database' END AS database,
  CASE WHEN json_type(j) = 'OBJECT' THEN j->>'table' END AS table_name,
  CASE WHEN json_type(j) = 'OBJECT' THEN j->>'type' END AS op,
  CASE WHEN json_type(j) = 'OBJECT' THEN make_timestamp(TRY_CAST(j->>'es' AS BIGINT) * 1000) END AS change_time,
  CASE WHEN json_type(j) = 'OBJECT' THEN TRY_CAST(j->>'id' AS BIGINT) END AS batch_id,
  CASE WHEN json_type(j) = 'OBJECT' THEN TRY_CAST(j->>'isDdl' AS BOOLEAN) END AS is_ddl,
  map_from_entries(coalesce(list_transform(
     list_filter(list_zip(headers, range(1, len(headers) + 1)),
       lambda x: x[1].key IS NOT NULL AND NOT list_contains(
              list_transform(headers[x[2] + 1:], lambda y: y.key), x[1].key)),
     lambda x: {'key': x[1].key, 'value': decode(x[1].value)}), [])) AS headers
FROM p
"""

BINLOG_QUARANTINE_SQL = """
WITH msgs AS (SELECT DISTINCT topic, "partition", "offset", value FROM order_binlog),
p AS (SELECT *, try_cast(decode(value) AS JSON) AS j FROM msgs)
SELECT "partition", "offset", value FROM p
WHERE value IS NULL OR j IS NULL OR json_type(j) <> 'OBJECT'
   OR (NOT coalesce(try_cast(j->>'isDdl' AS BOOLEAN), false) AND coalesce(json_type(j->'data'), 'NULL') <> 'ARRAY')
"""
