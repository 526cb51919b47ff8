"""Streaming jobs: read back their sinks and compare with the input, across
micro-batches and a restart after an injected failure."""

import glob
import json
import os
import tempfile

import pytest
from oracle import assert_same, norm

from tidemark.plans import streams as st
from tidemark.plans import warehouse_sql
from tidemark.sources.tables import load


@pytest.fixture(scope="module")
def split_dir(spark, data_root):
    """The sf0.01 clickstream copied into 6 files, in file order, so that a
    stream with one file per trigger runs several micro-batches."""
    from pyspark.sql import functions as F

    path = tempfile.mkdtemp(prefix="tidemark-split-")
    src = load(spark, os.path.join(data_root, "sf0.01"), "user_actions", with_position=True)
    n = src.count()
    parts = src.withColumn("_part", (F.col("src_row") * 6 / n).cast("int"))
    target = os.path.join(path, "user_actions.parquet")
    for i in range(6):
        parts.where(F.col("_part") == i).orderBy("src_row").drop("_part", "src_file", "src_row").coalesce(1).write.mode(
            "append"
        ).parquet(target)
    return path


def bag(df, cols):
    return sorted((tuple(norm(x) for x in r) for r in df.select(*cols).collect()), key=repr)


def test_relay_survives_crash_between_write_and_commit(spark, split_dir):
    out = tempfile.mkdtemp(prefix="tidemark-relay-")
    first = st.exactly_once_relay(spark, split_dir, out=out, max_files_per_trigger=1)
    want = bag(st.relay_transform(load(spark, split_dir, "user_actions")), first.columns)
    assert bag(first, first.columns) == want
    commits = sorted(glob.glob(os.path.join(out, "checkpoint", "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    assert len(commits) >= 3
    # the batch's files are in the sink, its checkpoint commit is lost
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    again = st.exactly_once_relay(spark, split_dir, out=out, max_files_per_trigger=1)
    assert bag(again, again.columns) == want


def test_hourly_parquet_sink_round_trip(spark, table_dir):
    out = tempfile.mkdtemp(prefix="tidemark-hourly-")
    got = st.actions_hourly_parquet_sink(spark, table_dir, out=out)
    src = st.with_hour_buckets(load(spark, table_dir, "user_actions"))
    assert bag(got, src.columns) == bag(src, src.columns)
    folders = glob.glob(os.path.join(out, "data", "dt=*", "hour=*"))
    assert len(folders) == src.select("dt", "hour").distinct().count()


def test_json_buckets_round_trip_and_file_cap(spark, table_dir):
    out = tempfile.mkdtemp(prefix="tidemark-json-")
    got = st.actions_json_bucket_sink(spark, table_dir, out=out, max_rows=200)
    from pyspark.sql import functions as F

    src = load(spark, table_dir, "user_actions").select(
        *st.JSON_BUCKET_COLS, F.date_format("ts", "yyyy-MM-dd--HH").alias("bucket")
    )
    assert bag(got, src.columns) == bag(src, src.columns)
    for f in glob.glob(os.path.join(out, "data", "bucket=*", "*.json")):
        with open(f) as fh:
            assert sum(1 for _ in fh) <= 200


def test_partition_commit_marks(spark, split_dir):
    from pyspark.sql import functions as F

    out = tempfile.mkdtemp(prefix="tidemark-commit-")
    got = {(r.dt, r.hour): (r.n_rows, r.committed) for r in st.actions_partition_commit(spark, split_dir, out=out, max_files_per_trigger=1).collect()}
    src = st.with_hour_buckets(load(spark, split_dir, "user_actions"))
    mark = src.agg(F.max("ts")).first()[0]
    import datetime as dt

    for r in src.groupBy("dt", "hour").count().collect():
        start = dt.datetime.fromisoformat(r.dt).replace(hour=r.hour)
        committed = mark.replace(tzinfo=None) >= start + dt.timedelta(hours=2)
        assert got[(r.dt, r.hour)] == (r["count"], committed)
        marker = os.path.join(out, "data", f"dt={r.dt}", f"hour={r.hour}", "_SUCCESS")
        assert os.path.exists(marker) == committed


def test_kv_snapshot_stream_equals_batch_and_parses(spark, table_dir):
    got = st.session_kv_snapshot(spark, table_dir, out=tempfile.mkdtemp(prefix="tidemark-kv-"))
    want = st.session_kv_snapshot_batch(spark, table_dir)
    assert bag(got, ["kv_key", "value"]) == bag(want, ["kv_key", "value"])
    for r in got.limit(50).collect():
        v = json.loads(r.value)
        assert r.kv_key == f"{v['guid']}-{v['session_id']}-{v['ts']}"


def test_message_log_round_trip(spark, table_dir):
    from pyspark.sql import functions as F

    log = st.actions_to_message_log(spark, table_dir, out=tempfile.mkdtemp(prefix="tidemark-log-"))
    schema = "guid bigint, session_id string, event_id string, page_id string, ts bigint, duration_ms int, info map<string,string>"
    back = log.select(F.from_json(F.decode("value", "UTF-8"), schema).alias("v"), "partition", F.decode("key", "UTF-8").alias("k"))
    assert back.where((F.col("k") != F.col("v.guid").cast("string")) | (F.col("partition") != F.pmod("v.guid", F.lit(4)))).count() == 0
    src = load(spark, table_dir, "user_actions").select(
        "guid", "session_id", "event_id", "page_id", F.unix_millis("ts").alias("ts"), "duration_ms", "info"
    )
    assert bag(back.select("v.*"), src.columns) == bag(src, src.columns)


def test_upsert_topic_reads_back_current_orders(spark, table_dir, duck_for):
    got = st.order_upsert_topic(spark, table_dir, out=tempfile.mkdtemp(prefix="tidemark-upsert-"))
    assert_same(got, duck_for(table_dir), warehouse_sql.ORDER_REPLICATE_SQL)


@pytest.fixture(scope="module")
def split_log_dir(spark, data_root):
    """The sf0.01 change log copied into 5 files in message-time order, and
    the other tables the change-log jobs read."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    src_dir = os.path.join(data_root, "sf0.01")
    path = tempfile.mkdtemp(prefix="tidemark-splitlog-")
    log = load(spark, src_dir, "order_binlog")
    n = log.count()
    ranked = log.withColumn("_r", F.row_number().over(Window.orderBy("msg_time", "partition", "offset")))
    target = os.path.join(path, "order_binlog.parquet")
    for i in range(5):
        ranked.where((F.col("_r") - 1) * 5 / n >= i).where((F.col("_r") - 1) * 5 / n < i + 1).orderBy("_r").drop("_r").coalesce(1).write.mode(
            "append"
        ).parquet(target)
    for name in ("areas", "trade_orders", "members"):
        load(spark, src_dir, name).write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


def test_binlog_flatten_stream_equals_batch_after_restart(spark, split_log_dir):
    from tidemark.plans import warehouse

    out = tempfile.mkdtemp(prefix="tidemark-flat-")
    want = warehouse.binlog_flatten(spark, split_log_dir)
    got = st.binlog_flatten_stream(spark, split_log_dir, out=out, max_files_per_trigger=1)
    assert bag(got, want.columns) == bag(want, want.columns)
    commits = sorted(glob.glob(os.path.join(out, "checkpoint", "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    os.remove(commits[-1])
    crc = os.path.join(os.path.dirname(commits[-1]), f".{os.path.basename(commits[-1])}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    again = st.binlog_flatten_stream(spark, split_log_dir, out=out, max_files_per_trigger=1)
    assert bag(again, want.columns) == bag(want, want.columns)
    q = spark.read.parquet(os.path.join(out, "quarantine"))
    assert q.count() == warehouse.binlog_quarantine(spark, split_log_dir).count()


def test_change_streams_equal_batch(spark, split_log_dir):
    from tidemark.plans import orders, warehouse

    got = st.city_order_window_stream(spark, split_log_dir, max_files_per_trigger=1)
    want = orders.city_order_window(spark, split_log_dir)
    assert bag(got, want.columns) == bag(want, want.columns)
    got = st.order_replicate_stream(spark, split_log_dir, max_files_per_trigger=1)
    want = warehouse.order_replicate(spark, split_log_dir)
    assert bag(got, want.columns) == bag(want, want.columns)


def test_city_windows_are_listed_after_the_shuffle(spark, split_log_dir):
    """A pane lies in 120 windows; shuffling a copy for each fills the tasks."""
    got = st.city_order_window_stream(spark, split_log_dir)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate explode") < plan.index("Exchange")


def test_clickstream_streams_equal_batch(spark, split_dir, data_root):
    from tidemark.plans import clickstream

    for stream_fn, batch_fn in [
        (st.action_routes_stream, clickstream.action_routes),
        (st.observed_counts_stream, clickstream.observed_counts),
    ]:
        got = stream_fn(spark, split_dir, max_files_per_trigger=2)
        want = batch_fn(spark, split_dir)
        assert bag(got, want.columns) == bag(want, want.columns), stream_fn.__name__


def test_member_lookup_stream(spark, data_root):
    from tidemark.plans import clickstream

    d = os.path.join(data_root, "sf0.01")
    got = st.action_member_lookup_stream(spark, d)
    want = clickstream.action_member_lookup(spark, d)
    assert bag(got, want.columns) == bag(want, want.columns)


def test_updating_results_from_change_stream(spark, split_log_dir):
    from tidemark.plans import orders

    for stream_fn, batch_fn in [
        (st.order_avg_by_currency_stream, orders.order_avg_by_currency),
        (st.district_top2_buyers_stream, orders.district_top2_buyers),
        (st.district_count_changelog_stream, orders.district_count_changelog),
    ]:
        got = stream_fn(spark, split_log_dir, max_files_per_trigger=1)
        want = batch_fn(spark, split_log_dir)
        assert bag(got, want.columns) == bag(want, want.columns), stream_fn.__name__


def test_incremental_aggregates_equal_batch(spark, split_dir):
    from tidemark.plans import clickstream

    for stream_fn, batch_fn in [
        (st.user_hourly_counts_stream, clickstream.user_hourly_counts),
        (st.page_pv_uv_stream, clickstream.page_pv_uv),
        (st.window_uv_stream, clickstream.window_uv),
        (st.arrival_time_counts_stream, clickstream.arrival_time_counts),
        (st.page_cart_hop_stream, clickstream.page_cart_hop),
    ]:
        got = stream_fn(spark, split_dir, max_files_per_trigger=2)
        want = batch_fn(spark, split_dir)
        assert bag(got, want.columns) == bag(want, want.columns), stream_fn.__name__


def test_updating_left_join_ends_without_stale_rows(spark, data_root):
    """Receipts arrive in several files before and after their orders."""
    from pyspark.sql import functions as F

    from tidemark.plans import orders

    src = os.path.join(data_root, "sf0.01")
    d = tempfile.mkdtemp(prefix="tidemark-lj-")
    o = load(spark, src, "trade_orders")
    p = load(spark, src, "payments")
    for i in range(3):
        o.where(F.pmod("order_id", F.lit(3)) == i).coalesce(1).write.mode("append").parquet(os.path.join(d, "trade_orders.parquet"))
        p.where(F.pmod("order_id", F.lit(3)) == (i + 1) % 3).coalesce(1).write.mode("append").parquet(os.path.join(d, "payments.parquet"))
    got = st.order_receipt_left_join_stream(spark, d, max_files_per_trigger=1)
    want = orders.order_receipt_left_join(spark, d)
    assert bag(got, want.columns) == bag(want, want.columns)


def test_member_ranking_stream_equals_batch(spark, split_log_dir):
    from tidemark.plans import orders

    got = st.members_top3_by_age_stream(spark, split_log_dir, max_files_per_trigger=1)
    want = orders.members_top3_by_age(spark, split_log_dir)
    assert bag(got, want.columns) == bag(want, want.columns)
    got = st.oldest_odd_age_by_gender_stream(spark, split_log_dir, max_files_per_trigger=1)
    want = orders.oldest_odd_age_by_gender(spark, split_log_dir)
    assert bag(got, want.columns) == bag(want, want.columns)


def test_native_watermarked_window_summary(spark, split_dir):
    from tidemark.plans import clickstream
    from tidemark.streaming.sinks import compact_latest

    out = tempfile.mkdtemp(prefix="tidemark-ws-")
    got = st.window_summary_stream(spark, split_dir, out=out, max_files_per_trigger=2)
    want = clickstream.window_summary(spark, split_dir)
    assert bag(got, want.columns) == bag(want, want.columns)
    compacted = compact_latest(spark, os.path.join(out, "updates"), ["guid", "window_start"], os.path.join(out, "compact"))
    assert compacted.count() == want.count()


def test_keyed_table_streams_equal_batch(spark, split_log_dir):
    from tidemark.plans import warehouse

    for stream_fn, batch_fn in [
        (st.area_change_apply_stream, warehouse.area_change_apply),
        (st.cdc_route_apply_stream, warehouse.cdc_route_apply),
        (st.member_profile_upsert_stream, warehouse.member_profile_upsert),
    ]:
        got = stream_fn(spark, split_log_dir, max_files_per_trigger=1)
        want = batch_fn(spark, split_log_dir)
        assert bag(got, want.columns) == bag(want, want.columns), stream_fn.__name__


def test_rules_published_between_batches_apply_from_their_own_time(spark):
    """Made-up actions of two users, some late, and rules that come later."""
    import datetime as dt

    at = lambda minutes: dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)
    root = tempfile.mkdtemp(prefix="tidemark-rules-")
    rules, out = os.path.join(root, "rules"), os.path.join(root, "out")
    schema = "guid bigint, event_id string, ts timestamp, recv_ts timestamp"

    def add(*rows):
        made = [(guid, event, at(t), at(t)) for guid, event, t in rows]
        spark.createDataFrame(made, schema).coalesce(1).write.mode("append").parquet(os.path.join(root, "user_actions.parquet"))

    def matches():
        found = st.action_rule_match_stream(spark, root, rules, out, max_files_per_trigger=1).collect()
        return sorted((r.guid, r.prev_event + r.event_id, (r.ts.timestamp() - at(0).timestamp()) / 60) for r in found)

    st.publish_rule(spark, rules, (at(0), "a", "b"))
    add((1, "a", 1), (1, "b", 2), (1, "a", 70), (1, "b", 200), (2, "a", 5), (2, "c", 9))
    assert matches() == [(1, "ab", 2), (1, "ab", 200)]
    # The new rule holds from minute 100, for a pair already seen too; a late event splits a pair.
    st.publish_rule(spark, rules, (at(100), "b", "c"))
    add((2, "b", 150), (2, "c", 160), (1, "c", 1.5))
    assert matches() == [(2, "bc", 160)]
    # The restarted query finds nothing new and gives the same matches.
    assert matches() == [(2, "bc", 160)]
    add((1, "c", 210), (1, "a", 1.7))
    assert matches() == [(1, "ab", 2), (1, "bc", 210), (2, "bc", 160)]


def test_rule_stream_equals_batch(spark, split_dir):
    from tidemark.plans import sequences

    got = st.action_rule_match_stream(spark, split_dir, max_files_per_trigger=2)
    want = sequences.action_rule_match(spark, split_dir)
    assert bag(got, want.columns) == bag(want, want.columns)


def test_quick_receipts_join_keeps_little_state(spark):
    """Orders of ten days, one file each, and made-up receipts of which a few
    come too late for the limit."""
    import datetime as dt

    from pyspark.sql import functions as F

    root = tempfile.mkdtemp(prefix="tidemark-quick-")
    start = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    for day in range(10):
        created = [(day * 20 + i, start + dt.timedelta(days=day, hours=i)) for i in range(20)]
        paid = [(n, f"t{n}", at + dt.timedelta(hours=30 if n % 7 == 0 else 3)) for n, at in created]
        spark.createDataFrame(created, "order_id bigint, created_at timestamp").coalesce(1).write.mode("append").parquet(f"{root}/trade_orders.parquet")
        spark.createDataFrame(paid, "order_id bigint, txn_id string, paid_at timestamp").coalesce(1).write.mode("append").parquet(f"{root}/payments.parquet")
    got = st.quick_receipts(spark, root, lateness="1 day", max_files_per_trigger=1)
    assert {r.order_id for r in got.collect()} == {n for n in range(200) if n % 7}
    assert st.quick_receipts_batch(spark, root).count() == got.count()
    rows = spark.read.parquet(os.path.join(os.path.dirname(got.inputFiles()[0]).replace("file://", ""), "..", "progress")).orderBy("batch_id").collect()
    assert 0 < rows[-1].state_rows < 200


def test_late_rows_are_set_aside_and_state_shrinks(spark):
    import datetime as dt

    root = tempfile.mkdtemp(prefix="tidemark-late-")
    at = lambda minutes: dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)
    # Made up: the row of minute 3 comes after minute 200 has been seen.
    for batch in ([1, 2, 11], [100, 200], [3, 201], [400]):
        rows = [("/p", at(minute)) for minute in batch]
        spark.createDataFrame(rows, "page_id string, ts timestamp").coalesce(1).write.mode("append").parquet(f"{root}/user_actions.parquet")
    out = os.path.join(root, "out")
    counts = st.closed_page_windows(spark, root, out, size_minutes=10, lateness_minutes=5, max_files_per_trigger=1)
    minutes = lambda t: (t.timestamp() - at(0).timestamp()) / 60
    assert sorted((minutes(r.window_start), r.n_events) for r in counts.collect()) == [(0, 2), (10, 1), (100, 1), (200, 2)]
    late = spark.read.parquet(os.path.join(out, "windows")).where("late").collect()
    assert [minutes(r.ts) for r in late] == [3]
