"""Published tables hold what their jobs compute, in the promised folders."""

import os

import pytest
from oracle import assert_same
from pyspark.sql import Row
from tidemark.plans import clickstream_sql, orders_sql, records_sql, sequences_sql, tables, warehouse_sql
from tidemark.sources import files

CASES = [
    (tables.order_table, warehouse_sql.ORDER_REPLICATE_SQL),
    (tables.area_table, warehouse_sql.AREA_CHANGE_APPLY_SQL),
    (tables.member_table, warehouse_sql.MEMBER_PROFILE_UPSERT_SQL),
    (tables.routed_tables, warehouse_sql.CDC_ROUTE_APPLY_SQL),
    (tables.district_table, warehouse_sql.AREA_HIERARCHY_SQL),
    (tables.city_totals_table, warehouse_sql.CITY_ORDER_TOTALS_SQL),
    (tables.payment_outcomes, orders_sql.ORDER_PAY_TIMEOUT_SQL),
    (tables.click_outcomes, sequences_sql.CLICK_THEN_ORDER_SQL),
    (tables.expired_rows, sequences_sql.EXPIRED_WINDOW_ROWS_SQL),
    (tables.dated_log_lines, records_sql.APP_LOG_DATE_PARTITION_SQL),
    (tables.usage_buckets, records_sql.DEVICE_USAGE_BY_APP_SQL),
    (tables.ranked_device_lines, records_sql.DEVICE_USAGE_RANKED_SQL),
    (tables.word_count_lines, clickstream_sql.SEARCH_WORD_COUNT_SQL),
    (tables.clean_word_table, clickstream_sql.CLEAN_SEARCH_WORD_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, table_dir, duck_for, job, sql):
    assert_same(job(spark, table_dir), duck_for(table_dir), sql)


def test_timeouts_lie_in_their_own_folder(spark, data_root, tmp_path):
    out = str(tmp_path / "outcomes")
    rows = tables.payment_outcomes(spark, os.path.join(data_root, "sf0.01"), out)
    assert spark.read.parquet(os.path.join(out, "outcome=timeout")).count() == rows.where("outcome = 'timeout'").count() > 0


def test_text_tables_keep_every_field(spark, tmp_path):
    # Made-up ids that a reader could trim, split or take for null.
    texts = [" d1", "d1", "d1 ", "a\tb", "a\nb", "\\t", "\\s", "\\N", "\\", "", None, "\r", "\\\\tn"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, id string")
    files.write_text_table(rows, str(tmp_path / "ids"))
    assert dict(files.read_text_table(spark, str(tmp_path / "ids"), "n int, id string").collect()) == dict(enumerate(texts))


def test_log_types_come_back_unchanged(spark, tmp_path):
    rows = [(t, "no payload") for t in ("", None, "none", "START", " start")]
    spark.createDataFrame(rows, "logtype string, line string").write.parquet(str(tmp_path / "app_logs.parquet"))
    found = tables.dated_log_lines(spark, str(tmp_path), str(tmp_path / "dated"))
    assert sorted(map(repr, found.collect())) == sorted(repr(Row(logtype=t, line=line, logtime="Unknown")) for t, line in rows)
