import pytest
from oracle import assert_same

from tidemark.plans import clickstream, clickstream_sql, orders, orders_sql

CASES = [
    (orders.order_status_funnel, orders_sql.ORDER_STATUS_FUNNEL_SQL),
    (clickstream.session_conversion, clickstream_sql.SESSION_CONVERSION_SQL),
    (orders.late_receipt_report, orders_sql.LATE_RECEIPT_REPORT_SQL),
    (orders.order_delivery_times, orders_sql.ORDER_DELIVERY_TIMES_SQL),
    (orders.repeat_buyer_rate, orders_sql.REPEAT_BUYER_RATE_SQL),
    (clickstream.ad_click_to_order, clickstream_sql.AD_CLICK_TO_ORDER_SQL),
    (clickstream.cart_abandonment, clickstream_sql.CART_ABANDONMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, table_dir, duck_for, job, sql):
    if job is clickstream.session_conversion and table_dir.rstrip("/").endswith("odd"):
        pytest.skip("entry-page ties need file positions")
    assert_same(job(spark, table_dir), duck_for(table_dir), sql)


def test_offset_ranges_and_resume(spark, table_dir):
    from pyspark.sql import functions as F

    from tidemark.plans import warehouse
    from tidemark.sources import message_log
    from tidemark.sources.tables import load

    log = load(spark, table_dir, "order_binlog")
    msgs = message_log.messages(log)
    everything = warehouse.binlog_offset_range_read(spark, table_dir)
    assert everything.count() == msgs.count()
    part = msgs.agg(F.min("partition")).first()[0]
    lo, hi = 3, 10
    got = warehouse.binlog_offset_range_read(spark, table_dir, starts={part: lo}, ends={part: hi})
    inside = got.where(F.col("partition") == part).select("offset").collect()
    assert sorted(r.offset for r in inside) == sorted(
        r.offset for r in msgs.where((F.col("partition") == part) & (F.col("offset") >= lo) & (F.col("offset") < hi)).collect()
    )
    assert got.where(F.col("partition") != part).count() == msgs.where(F.col("partition") != part).count()
    committed = msgs.where(F.col("offset") < 5).select("partition", "offset")
    resumed = message_log.committed_resume(log, committed)
    assert resumed.where(F.col("offset") < 5).count() == 0
    assert resumed.count() == msgs.where(F.col("offset") >= 5).count()


def test_side_outputs_and_text_tables(spark, table_dir):
    import os
    import tempfile

    from tidemark.plans import sequences
    from tidemark.sources import files

    d = tempfile.mkdtemp(prefix="tidemark-side-")
    df = sequences.click_then_order(spark, table_dir)
    files.write_split(df, os.path.join(d, "outcomes"), "outcome")
    back = spark.read.parquet(os.path.join(d, "outcomes"))
    assert back.count() == df.count()
    assert {r.outcome for r in back.select("outcome").distinct().collect()} <= {"matched", "timeout"}
    counts = clickstream.search_word_count(spark, table_dir)
    files.write_text_table(counts, os.path.join(d, "words"))
    lines = spark.read.text(os.path.join(d, "words")).collect()
    assert len(lines) == counts.count()


def test_commit_offsets_then_resume(spark, table_dir):
    import tempfile

    from pyspark.sql import functions as F

    from tidemark.sources import message_log
    from tidemark.sources.tables import load

    log = load(spark, table_dir, "order_binlog")
    path = tempfile.mkdtemp(prefix="tidemark-offsets-")
    first = message_log.messages(log).where(F.col("offset") < 7)
    message_log.commit_offsets(first, path, "1")
    rest = message_log.committed_resume(log, message_log.read_committed(spark, path))
    assert rest.count() + first.count() == message_log.messages(log).count()
    assert rest.join(first, ["partition", "offset"]).count() == 0


def test_debezium_normalize_on_made_up_messages(spark):
    # made-up change messages in the Debezium shape, plus a broken one
    from tidemark.operators.cdc import debezium_normalize

    rows = [
        ("srv.shop.users", 0, 1, b'{"before":null,"after":{"id":"1","name":"a"},"op":"c"}'),
        ("srv.shop.users", 0, 2, b'{"before":{"id":"1","name":"a"},"after":{"id":"1","name":"b"},"op":"u"}'),
        ("srv.shop.users", 0, 3, b'{"before":{"id":"1","name":"b"},"after":null,"op":"d"}'),
        ("srv.shop.users", 0, 4, b'{"before":null,"after":{"id":"2"},"op":"r"}'),
        ("srv.shop.users", 0, 5, b'{"before":null,"after":'),
    ]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")
    got = {r.offset: (r.db, r.table_name, dict(r.before), dict(r.after), r.op) for r in debezium_normalize(df).collect()}
    assert got[1] == ("shop", "users", {}, {"id": "1", "name": "a"}, "create")
    assert got[2][4] == "update" and got[2][2] == {"id": "1", "name": "a"}
    assert got[3] == ("shop", "users", {"id": "1", "name": "b"}, {}, "delete")
    assert got[4][4] == "read" and 5 not in got
