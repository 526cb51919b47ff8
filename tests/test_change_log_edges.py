"""Built change messages at the edges of what the decoder accepts.  All rows
here are made up for the test."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tidemark.functions.records import json_object, utc_date_of_millis
from tidemark.operators import cdc
from tidemark.plans import orders, streams
from tidemark.session import checkpoint_root
from tidemark.sources import message_log

SCHEMA = (
    "topic string, partition int, offset bigint, msg_time timestamp, key binary, value binary, "
    "headers array<struct<key: string, value: binary>>"
)
START = datetime(2026, 6, 1)


def change(order, status, es=1_780_300_000_000, op="INSERT", old=None, money="10.00"):
    row = {"order_id": str(order), "status": str(status), "total_money": money, "area_id": "330106"}
    body = {"data": [row], "database": "shopdb", "table": "trade_orders", "type": op, "es": es, "isDdl": False, "old": old}
    return json.dumps(body)


def log(spark, values, hours=None):
    times = [START + timedelta(hours=h) for h in hours or [0] * len(values)]
    rows = [("shop", 0, i, t, b"1", bytearray(v.encode()), None) for i, (v, t) in enumerate(zip(values, times))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("tail", [" x", " {}", ",{}", "]", "}", "] {}", ',{"end_of_text":true}'])
def test_text_after_the_object_is_not_decoded(spark, tail):
    messages = log(spark, [change(1, 1), change(2, 1) + tail])
    assert [r.row["order_id"] for r in cdc.flatten(messages).collect()] == ["1"]
    assert [r.offset for r in cdc.quarantine(messages).collect()] == [1]
    assert not spark.range(1).select(json_object(F.lit('{"a": 1}' + tail))).first()[0]


def test_spaces_around_the_object_are_fine(spark):
    assert cdc.flatten(log(spark, [" " + change(1, 1) + " \n"])).count() == 1
    assert spark.range(1).select(json_object(F.lit(' {"a": {"b": []}} '))).first()[0]


def test_times_out_of_range_are_null(spark):
    messages = log(spark, [change(1, 1, es=9_000_000_000_000_000_000), change(2, 1)])
    assert [r.change_time is None for r in cdc.flatten(messages).orderBy("offset").collect()] == [True, False]
    assert [r.change_time is None for r in message_log.decode(messages).orderBy("offset").collect()] == [True, False]
    assert spark.range(1).select(utc_date_of_millis(F.lit(9 * 10**18))).first()[0] is None


def test_late_messages_count_and_late_redeliveries_do_not(spark, tmp_path):
    values = [change(1, 1), change(2, 1), change(3, 1), change(1, 1)]
    for i, hours in enumerate([0, 48, 1, 96]):  # one file, and so one batch, each
        log(spark, [values[i]], [hours]).coalesce(1).write.mode("append").parquet(str(tmp_path / "order_binlog.parquet"))
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "order_binlog.parquet"))
    query = streams.redelivery_free_changes(stream).writeStream.format("memory").queryName("late_changes")
    query = query.option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start()
    query.awaitTermination()
    assert sorted(r.row["order_id"] for r in spark.table("late_changes").collect()) == ["1", "2", "3"]


def test_funnel_counts_a_status_once(spark, tmp_path):
    paid = change(1, 2, op="UPDATE", old=[{"status": "1"}])
    corrected = change(1, 2, es=1_780_400_000_000, op="UPDATE", old=[{"total_money": "10.00"}], money="12.00")
    log(spark, [change(1, 1), paid, corrected]).write.parquet(str(tmp_path / "order_binlog.parquet"))
    rows = orders.order_status_funnel(spark, str(tmp_path)).collect()
    assert [(r.created, r.paid) for r in rows] == [(1, 1)]


class Reader:
    """Stands for Spark's reader and notes the options set on it."""

    def __init__(self, frame):
        self.frame, self.options = frame, {}

    def format(self, _):
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self.frame


@pytest.mark.parametrize("stream", [True, False])
def test_message_source_reads_headers(spark, stream):
    reader = Reader(spark.range(1).withColumnRenamed("id", "timestamp"))
    session = type("Session", (), {"read": reader, "readStream": reader})()
    assert message_log.kafka_source(session, "host:1", "shop", stream=stream).columns == ["msg_time"]
    assert reader.options["includeHeaders"] == "true"


def test_cluster_without_shared_folder_stops():
    context = type("Context", (), {"master": "spark://host:7077"})()
    conf = type("Conf", (), {"get": lambda self, key, default=None: default})()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(type("Session", (), {"sparkContext": context, "conf": conf})())
