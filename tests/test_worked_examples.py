"""Jobs on a few made-up rows, with the results worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidemark.operators.cells import latest_cells
from tidemark.plans import cells, clickstream, streams, warehouse

START = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def seconds(t):
    return t.timestamp() - START.timestamp()


ACTIONS = [
    (1, "pageview", 0), (1, "pageview", 15), (1, "share", 30), (1, "pageview", 50), (2, "pageview", 70), (3, "pageview", 80), (1, "pageview", 3700),
]


@pytest.fixture(scope="module")
def table_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("worked"))
    rows = [(guid, "s", event, "/p", at(t), at(t), 5, {}) for guid, event, t in ACTIONS]
    schema = "guid bigint, session_id string, event_id string, page_id string, ts timestamp, recv_ts timestamp, duration_ms int, info map<string,string>"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, "user_actions.parquet"))
    spark.createDataFrame([(1, "F"), (2, "M"), (4, "M")], "user_id bigint, gender string").write.parquet(os.path.join(root, "members.parquet"))
    lines = ["r1\td1\tkar\t1.1.1.1\t5\t6\tok", "r2\td1\tkar\t1.1.1.1\tfive\t6\tok", "", "\t\t", "too\tshort"]
    spark.createDataFrame([(line,) for line in lines], "line string").write.parquet(os.path.join(root, "device_usage.parquet"))
    return root


def test_hourly_visitors(spark, table_dir):
    found = {seconds(r.window_start): (r.pv, round(r.uv_approx)) for r in clickstream.approx_hourly_uv(spark, table_dir).collect()}
    assert found == {0: (6, 3), 3600: (1, 1)}
    sketches = clickstream.hourly_uv_sketches(spark, table_dir)
    assert sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.sum("pv")).first() == (3, 7)


def test_repeated_counts_do_not_depend_on_chunks(spark, table_dir):
    whole, cut = (sorted(map(tuple, clickstream.repeat_event_counts(spark, table_dir, chunk).collect())) for chunk in (100_000, 2))
    assert whole == cut
    assert [r[:3] for r in whole] == [(1, "pageview", i) for i in (1, 2, 3, 4)] + [(1, "share", 1), (2, "pageview", 1), (3, "pageview", 1)]
    assert all(10 <= r[3] < 100 for r in whole)


def test_marker_fires(spark, table_dir):
    found = sorted((r.guid, seconds(r.fire_ts), r.trigger, r.n) for r in streams.marker_fire_window(spark, table_dir).collect())
    # At 30 s only the view at 15 s is less than 20 s old; at the window's last event, at 50 s, only that event.
    assert found == [(1, 30, "marker", 1), (1, 60, "end", 1), (1, 3720, "end", 1), (2, 120, "end", 1), (3, 120, "end", 1)]


def test_best_scores_by_gender(spark, table_dir, tmp_path):
    rows = clickstream.repeat_event_counts(spark, table_dir).collect()
    best = lambda guid: min((-r.score, r.guid, r.event_id, r.idx) for r in rows if r.guid == guid)
    found = {r.gender: (-r.score, r.guid, r.event_id, r.idx) for r in streams.scored_winner_per_gender(spark, table_dir, str(tmp_path / "s")).collect()}
    assert found == {"F": best(1), "M": best(2)}
    assert {r.guid for r in spark.read.parquet(str(tmp_path / "s" / "misses")).collect()} == {3}


def test_a_second_run_reads_only_later_messages(spark, tmp_path):
    schema = "topic string, partition int, offset bigint, msg_time timestamp, key binary, value binary"
    root, group = str(tmp_path / "log"), str(tmp_path / "group")

    def append(*ids):
        rows = [("t", partition, offset, START, b"k", b"v") for partition, offset in ids]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(os.path.join(root, "order_binlog.parquet"))

    def read(**ranges):
        return sorted((r.partition, r.offset) for r in warehouse.binlog_offset_range_read(spark, root, group=group, **ranges).collect())

    append((0, 1), (0, 2), (1, 7))
    assert read(ends={0: 2}) == [(0, 1), (1, 7)]
    append((0, 3), (1, 8), (2, 0))
    assert read() == [(0, 2), (0, 3), (1, 8), (2, 0)]
    assert read() == []


def test_cells_as_of_an_earlier_time(spark, data_root, tmp_path):
    out = str(tmp_path / "cells")
    now = cells.member_cells_put(spark, os.path.join(data_root, "sf0.01"), out)
    versions = spark.read.parquet(out).where("qualifier = 'nick'")
    changed = versions.groupBy("rowkey").agg(F.min_by("value", "version").alias("first"), F.max_by("value", "version").alias("last"), F.min("version").alias("at"))
    member = changed.where("first <> last").orderBy("rowkey").first()
    cell = lambda found: found.where((F.col("rowkey") == member.rowkey) & (F.col("qualifier") == "nick")).first().value
    assert (cell(latest_cells(spark.read.parquet(out), F.lit(member.at))), cell(now)) == (member["first"], member["last"])
