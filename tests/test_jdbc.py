"""Statement generation for keyed database upserts (no database needed)."""

from tidemark.sources.jdbc import delete_sql, merge_sql


def test_merge_statement_updates_values_and_inserts_all_columns():
    sql = merge_sql("orders", "orders_staging", ["order_id"], ["order_id", "status", "total_money"])
    assert sql.startswith("MERGE INTO orders t USING orders_staging s ON t.order_id = s.order_id ")
    assert "UPDATE SET status = s.status, total_money = s.total_money" in sql
    assert "INSERT (order_id, status, total_money) VALUES (s.order_id, s.status, s.total_money)" in sql


def test_merge_with_key_only_columns_has_no_update():
    sql = merge_sql("t", "s", ["a", "b"], ["a", "b"])
    assert "UPDATE" not in sql and "ON t.a = s.a AND t.b = s.b" in sql


def test_delete_statement_matches_on_all_keys():
    assert delete_sql("t", "d", ["a", "b"]) == "DELETE FROM t WHERE EXISTS (SELECT 1 FROM d d WHERE t.a = d.a AND t.b = d.b)"
