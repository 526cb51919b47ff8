"""DuckDB statements stating what the column-function jobs return."""

MEMBER_TEXT_COLUMNS_SQL = r"""
SELECT user_id, upper(trim(user_name)) AS name_upper, string_split(trim(user_name), ' ')[1] AS first_word,
       lower(nick) AS nick_lower, substring(nick, 1, 3) AS nick_prefix,
       regexp_replace(gender, '\s+', '', 'g') AS gender_compact,
       concat_ws(' / ', trim(user_name), nick) AS label, CAST(length(user_name) AS INTEGER) AS name_length
FROM members
"""

ORDER_MONEY_COLUMNS_SQL = """
SELECT order_id, CAST(total_money * 100 AS BIGINT) AS cents, order_id % 4 AS bucket,
       power(CAST(total_money AS DOUBLE), 2) AS squared,
       CAST(trunc(CAST(trunc(total_money) AS BIGINT) / 10) AS BIGINT) AS tens,
       CASE WHEN status <> 0 THEN CAST(total_money AS DOUBLE) / status END AS per_status
FROM trade_orders
"""
