"""Streaming jobs over the clickstream and the change log, each run to the
end of the available input (``availableNow``) and read back from its sink.

Outputs and checkpoints go under the session's checkpoint root
(``spark.checkpoint.dir``), in a fresh folder per run."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tidemark.operators import cdc
from tidemark.operators.sequence import scan
from tidemark.plans.clickstream import repeat_event_counts
from tidemark.plans.sequences import DEFAULT_RULES
from tidemark.plans.warehouse import ORDER_COLS, ORDER_TYPES, order_changes
from tidemark.session import scratch_path
from tidemark.sources.message_log import encode_json_messages
from tidemark.sources.tables import load, written
from tidemark.streaming import state
from tidemark.streaming.pairs import event_pairs
from tidemark.streaming.sinks import (
    batch_folder_sink,
    latest_per_key,
    mark_folders,
    marked_folders,
    parquet_file_sink,
    partial_aggregate_stream,
    run_to_end,
)
from tidemark.streaming.sources import table_stream

MICROS_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _utc(c):
    return F.to_utc_timestamp(F.col(c), F.current_timezone())


# ------------------------------------------------------------ relay


def relay_transform(df: DataFrame) -> DataFrame:
    return df.select("guid", "session_id", "ts", F.upper("event_id").alias("event_upper"))


def exactly_once_relay(spark: SparkSession, table_dir: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the clickstream, upper-case the event name and produce each
    row exactly once to a file sink; a restart resumes from the checkpoint
    and the sink's commit log drops any half-written batch."""
    out = out or scratch_path(spark, "relay")
    s = relay_transform(table_stream(spark, table_dir, "user_actions", max_files_per_trigger))
    run_to_end(parquet_file_sink(s, os.path.join(out, "data"), os.path.join(out, "checkpoint")))
    return spark.read.parquet(os.path.join(out, "data"))


# ------------------------------------------------------ bucketed sinks


def _local_path(path: str) -> str:
    """A folder path as the file system reports it (scheme and host dropped)."""
    from urllib.parse import urlparse

    return urlparse(path).path if urlparse(path).scheme else path


def with_hour_buckets(df: DataFrame) -> DataFrame:
    return df.withColumn("dt", F.date_format(_utc("ts"), "yyyy-MM-dd")).withColumn("hour", F.hour(_utc("ts")))


def actions_hourly_parquet_sink(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Clickstream rows in hourly Parquet folders ``dt=/hour=`` by event
    time, committed per checkpoint."""
    out = out or scratch_path(spark, "hourly")
    s = with_hour_buckets(table_stream(spark, table_dir, "user_actions"))
    run_to_end(parquet_file_sink(s, os.path.join(out, "data"), os.path.join(out, "checkpoint"), ["dt", "hour"]))
    schema = StructType(
        [f for f in s.schema.fields if f.name not in ("dt", "hour")]
        + [StructField("dt", StringType()), StructField("hour", IntegerType())]
    )
    return spark.read.schema(schema).parquet(os.path.join(out, "data"))


JSON_BUCKET_COLS = ["guid", "session_id", "event_id", "page_id", "ts", "duration_ms", "info"]


def actions_json_bucket_sink(spark: SparkSession, table_dir: str, out: str | None = None, max_rows: int = 10000) -> DataFrame:
    """Clickstream rows as JSON lines in folders per event hour
    ('yyyy-MM-dd--HH'), at most ``max_rows`` lines per file."""
    out = out or scratch_path(spark, "json_buckets")
    s = table_stream(spark, table_dir, "user_actions").select(
        *JSON_BUCKET_COLS, F.date_format(_utc("ts"), "yyyy-MM-dd--HH").alias("bucket")
    )
    opts = {"maxRecordsPerFile": max_rows, "timestampFormat": MICROS_TS_FORMAT, "timeZone": "UTC"}
    run_to_end(parquet_file_sink(s, os.path.join(out, "data"), os.path.join(out, "checkpoint"), ["bucket"], options=opts, fmt="json"))
    return (
        spark.read.schema(s.schema)
        .option("timestampFormat", MICROS_TS_FORMAT)
        .option("timeZone", "UTC")
        .json(os.path.join(out, "data"))
    )


def actions_partition_commit(
    spark: SparkSession, table_dir: str, out: str | None = None, delay_hours: int = 1, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Clickstream rows written into ``dt=/hour=`` partitions; a partition
    gets a success marker once the highest event time seen passes its end
    plus the delay, and is never marked twice.

    Each micro-batch writes its rows under ``batch=N`` inside the partition
    with dynamic overwrite, so a replayed batch replaces its own files.  The
    progress mark and the partitions written are kept in two tiny
    batch-keyed tables; only partition names (one per hour) reach the driver."""
    out = out or scratch_path(spark, "partition_commit")
    data, progress, parts = (os.path.join(out, p) for p in ("data", "progress", "partitions"))

    def each(batch: DataFrame, batch_id: int) -> None:
        b = with_hour_buckets(batch).withColumn("batch", F.lit(batch_id))
        b.persist()
        (
            # one file per partition folder: micro-batches run without
            # adaptive coalescing
            b.repartition("dt", "hour")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("dt", "hour", "batch")
            .parquet(data)
        )
        b.agg(F.max("ts").alias("mark")).write.mode("overwrite").parquet(os.path.join(progress, f"batch_id={batch_id}"))
        b.select("dt", "hour").distinct().write.mode("overwrite").parquet(os.path.join(parts, f"batch_id={batch_id}"))
        b.unpersist()
        mark = spark.read.parquet(progress).agg(F.max("mark")).first()[0]
        if mark is None:
            return
        start = F.to_timestamp(
            F.concat_ws(" ", "dt", F.lpad(F.col("hour").cast("string"), 2, "0"), F.lit("+0000")), "yyyy-MM-dd HH Z"
        )
        due = (
            spark.read.parquet(parts)
            .select("dt", "hour")
            .distinct()
            .where(F.unix_micros(start) + (1 + delay_hours) * 3600 * 1_000_000 <= F.unix_micros(F.lit(mark)))
            .select("dt", "hour")
            .collect()
        )
        # one row per hour partition: bounded by the time span, not the data;
        # partitions already marked are never marked again
        done = marked_folders(spark, os.path.join(data, "dt=*", "hour=*"))
        folders = [os.path.join(data, f"dt={r['dt']}", f"hour={r['hour']}") for r in due]
        mark_folders(spark, [f for f in folders if _local_path(f) not in done])

    s = table_stream(spark, table_dir, "user_actions", max_files_per_trigger)
    q = s.writeStream.option("checkpointLocation", os.path.join(out, "checkpoint")).foreachBatch(each).trigger(availableNow=True).start()
    run_to_end(q)
    schema = "guid bigint, dt string, hour int, batch bigint"
    counts = spark.read.schema(schema).parquet(data).groupBy("dt", "hour").agg(F.count(F.lit(1)).alias("n_rows"))
    done = marked_folders(spark, os.path.join(data, "dt=*", "hour=*"))
    marked = []
    for folder in done:
        parts_of = dict(p.split("=", 1) for p in folder.rstrip("/").split("/")[-2:])
        marked.append((parts_of["dt"], int(parts_of["hour"])))
    flags = spark.createDataFrame(marked, "dt string, hour int").withColumn("committed", F.lit(True))
    out_df = counts.join(flags, ["dt", "hour"], "left")
    return out_df.select("dt", "hour", "n_rows", F.coalesce(F.col("committed"), F.lit(False)).alias("committed"))


# ------------------------------------------------------- key-value store


def kv_entries(df: DataFrame) -> DataFrame:
    """Rows as (kv_key, JSON value): key guid-session-ts(ms)."""
    key = F.concat_ws("-", F.col("guid").cast("string"), F.col("session_id"), F.unix_millis("ts").cast("string"))
    value = F.to_json(
        F.struct("guid", "session_id", "event_id", "page_id", F.unix_millis("ts").alias("ts"), "duration_ms", "info"),
        {"ignoreNullFields": "false"},
    )
    return df.select(key.alias("kv_key"), value.alias("value"), "src_file", "src_row")


def session_kv_snapshot(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Key-value snapshot of the clickstream, last write (file order) winning.
    Micro-batches append to a batch-keyed log; the snapshot is the latest
    entry per key."""
    out = out or scratch_path(spark, "kv_snapshot")
    s = kv_entries(table_stream(spark, table_dir, "user_actions", with_position=True))
    run_to_end(batch_folder_sink(s, os.path.join(out, "log"), os.path.join(out, "checkpoint")))
    log = spark.read.parquet(os.path.join(out, "log"))
    return latest_per_key(log, ["kv_key"], ["src_file", "src_row"]).select("kv_key", "value")


def session_kv_snapshot_batch(spark: SparkSession, table_dir: str) -> DataFrame:
    e = kv_entries(load(spark, table_dir, "user_actions", with_position=True))
    return e.groupBy("kv_key").agg(F.max_by("value", F.struct("src_file", "src_row")).alias("value"))


# ------------------------------------------------------------ message log

ACTION_HEADERS = {"source": "clickstream"}


def encode_actions(df: DataFrame, partitions: int = 4) -> DataFrame:
    """Clickstream rows as keyed JSON messages (partition guid mod 4)."""
    return encode_json_messages(
        df,
        F.col("guid"),
        ["guid", "session_id", "event_id", "page_id", F.unix_millis("ts").alias("ts"), "duration_ms", "info"],
        F.pmod(F.col("guid"), F.lit(partitions)),
        ACTION_HEADERS,
    )


def actions_to_message_log(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Encode every clickstream row as a message and write the log."""
    out = out or scratch_path(spark, "action_log")
    log = os.path.join(out, "log")
    encode_actions(load(spark, table_dir, "user_actions")).write.mode("errorifexists").parquet(log)
    return spark.read.parquet(log)


def order_table_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every change to the current order table, in change order: snapshot
    rows first, then each applied log change; deletes carry no image."""
    snap = load(spark, table_dir, "trade_orders").select(
        *ORDER_COLS, F.lit("insert").alias("op"), F.lit(0).alias("stage"),
        F.timestamp_micros(F.lit(0)).alias("change_time"), F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"), F.lit(0).alias("pos"),
    )
    log = order_changes(spark, table_dir).select(*ORDER_COLS, "op", F.lit(1).alias("stage"), *cdc.CHANGE_ORDER)
    return snap.unionByName(log)


def publish_upserts(changes: DataFrame, partitions: int = 4) -> DataFrame:
    """Upsert messages keyed by order id (a delete is a null value), with
    offsets numbered per partition in change order by the bucketed scan."""
    fmt = {"timestampFormat": MICROS_TS_FORMAT, "ignoreNullFields": "false"}
    value = F.when(F.col("op") != "delete", F.encode(F.to_json(F.struct(*ORDER_COLS), fmt), "UTF-8"))
    m = changes.select(
        F.pmod(F.col("order_id"), F.lit(partitions)).cast("int").alias("partition"),
        F.encode(F.col("order_id").cast("string"), "UTF-8").alias("key"),
        value.alias("value"),
        "stage", "change_time", F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"), "pos",
    )
    numbered = scan(m, ["partition"], ["change_time", "stage", "src_partition", "src_offset", "pos"], width_seconds=3600, row_number="offset")
    return numbered.select(F.lit("orders_upsert").alias("topic"), "partition", (F.col("offset") - 1).alias("offset"), "key", "value")


def read_upserts(log: DataFrame) -> DataFrame:
    """Latest value per key; keys whose latest value is null are absent."""
    last = log.groupBy("key").agg(F.max_by("value", F.struct("offset")).alias("value"))
    schema = ", ".join(f"{c} {t}" for c, t in ORDER_TYPES.items())
    parsed = last.where(F.col("value").isNotNull()).select(
        F.from_json(F.decode("value", "UTF-8"), schema, {"timestampFormat": MICROS_TS_FORMAT}).alias("r")
    )
    return parsed.select(*[F.col("r")[c].alias(c) for c in ORDER_COLS])


def order_upsert_topic(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Publish the current order table as upsert messages and read it back."""
    out = out or scratch_path(spark, "order_upserts")
    log = os.path.join(out, "log")
    publish_upserts(order_table_changes(spark, table_dir)).write.mode("errorifexists").parquet(log)
    return read_upserts(spark.read.parquet(log))


# ------------------------------------------------------ scored winners


def scored_winner_per_gender(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Repeat per-user event counts as scored rows, enrich each with the
    member's gender, park rows without a known gender in Parquet, and keep
    the top-scoring row per gender (ties to the smaller guid, event, idx),
    upserted by gender."""
    out = out or scratch_path(spark, "scored")
    rows = repeat_event_counts(spark, table_dir)
    m = load(spark, table_dir, "members").select(F.col("user_id").alias("guid"), "gender")
    j = rows.join(m, "guid", "left")
    j.where(F.col("gender").isNull()).write.mode("errorifexists").parquet(os.path.join(out, "misses"))
    best = j.where(F.col("gender").isNotNull()).groupBy("gender").agg(
        F.min_by(
            F.struct("guid", "event_id", "idx", "score"),
            F.struct((-F.col("score")).alias("s"), "guid", "event_id", "idx"),
        ).alias("w")
    )
    return best.select("gender", "w.guid", "w.event_id", "w.idx", "w.score")


# ----------------------------------------------------------- marker fire


def marker_fire_window(
    spark: SparkSession, table_dir: str, size_seconds: int = 60, marker: str = "share", keep_seconds: int = 20
) -> DataFrame:
    """Per user and window, fire a count at every marker event and once at
    window end.  Before counting, markers and rows at or before (latest
    event time - keep) are evicted.  In event order the latest time at a
    marker is the marker's own, so a marker counts the window's non-marker
    rows before it within the last ``keep`` seconds; the end fire counts
    those within ``keep`` of the window's latest event."""
    from tidemark.functions.columns import window_start as wstart
    from tidemark.operators.windows import shift
    from tidemark.sources.tables import CLICK_ORDER

    a = load(spark, table_dir, "user_actions", with_position=True)
    a = a.withColumn("window_start", wstart("ts", size_seconds)).withColumn("_t", F.unix_micros("ts"))
    is_marker = F.col("event_id") == marker
    w = Window.partitionBy("guid", "window_start").orderBy(*[F.col(c) for c in CLICK_ORDER])
    keep = keep_seconds * 1_000_000
    # non-marker rows so far, and non-marker rows so far at or before t - keep
    counted = a.select(
        "*",
        F.sum(F.when(~is_marker, 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_n"),
        F.max("_t").over(Window.partitionBy("guid", "window_start")).alias("_end_t"),
    )
    old = Window.partitionBy("guid", "window_start").orderBy("_t").rangeBetween(Window.unboundedPreceding, -keep)
    counted = counted.withColumn("_old", F.coalesce(F.sum(F.when(~is_marker, 1).otherwise(0)).over(old), F.lit(0)))
    fires = counted.where(is_marker).select(
        "guid", "window_start", F.col("ts").alias("fire_ts"), F.lit("marker").alias("trigger"),
        (F.col("_n") - F.col("_old")).cast("bigint").alias("n"),
    )
    end_fires = counted.groupBy("guid", "window_start").agg(
        F.sum(F.when(~is_marker & (F.col("_t") > F.col("_end_t") - F.lit(keep)), 1).otherwise(0)).cast("bigint").alias("n")
    ).select(
        "guid", "window_start", shift(F.col("window_start"), size_seconds).alias("fire_ts"), F.lit("end").alias("trigger"), "n"
    )
    out = fires.unionByName(end_fires)
    return out.withColumn("window_end", shift(F.col("window_start"), size_seconds)).select(
        "guid", "window_start", "window_end", "fire_ts", "trigger", "n"
    )


# ------------------------------------------------- change-log streams


def binlog_flatten_stream(
    spark: SparkSession, table_dir: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read the change log as a stream from the earliest offset; write the
    flattened changes and, separately, the undecodable messages; read the
    flattened table back.  Both outputs are written per micro-batch into
    batch-id folders with overwrite, so a restarted batch replaces its own
    output and rows are neither lost nor repeated."""
    out = out or scratch_path(spark, "binlog_flat")
    log = table_stream(spark, table_dir, "order_binlog", max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        cdc.flatten(batch).write.mode("overwrite").parquet(os.path.join(out, "changes", f"batch_id={batch_id}"))
        cdc.quarantine(batch).write.mode("overwrite").parquet(os.path.join(out, "quarantine", f"batch_id={batch_id}"))
        batch.unpersist()

    q = log.writeStream.option("checkpointLocation", os.path.join(out, "checkpoint")).foreachBatch(each).trigger(availableNow=True).start()
    run_to_end(q)
    # copies of one message may sit in different micro-batches; one is kept
    flat = spark.read.parquet(os.path.join(out, "changes")).drop("batch_id")
    return flat.dropDuplicates(["partition", "offset", "pos"])


def redelivery_free_changes(stream: DataFrame) -> DataFrame:
    """Stream of decoded changes with redelivered messages dropped, however
    late they come, and no other message lost.  Without a watermark the state
    keeps one 32-byte digest for every message read, which suits a
    state store on disk."""
    named = stream.withColumn("value_digest", F.unhex(F.sha2("value", 256)))
    return cdc.flatten(named.dropDuplicates(["partition", "value_digest"]).drop("value_digest"), dedupe=False)


def city_order_window_stream(
    spark: SparkSession,
    table_dir: str,
    out: str | None = None,
    size_seconds: int = 600,
    slide_seconds: int = 5,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming flagship: new orders from the change log, joined per
    micro-batch to the area hierarchy (re-read each batch), totalled per
    5-second pane and city into a pane table; window totals are the sum of
    their panes.  Pane rows are written per batch id with overwrite, so a
    restart never double counts."""
    from tidemark.functions.columns import window_start
    from tidemark.operators.hierarchy import flatten_hierarchy
    from tidemark.operators.windows import shift, window_sums
    from tidemark.plans.warehouse import typed_images

    out = out or scratch_path(spark, "city_window")
    changes = redelivery_free_changes(table_stream(spark, table_dir, "order_binlog", max_files_per_trigger))
    inserts = cdc.table_changes(changes, "trade_orders", ["insert"])

    def each(batch: DataFrame, batch_id: int) -> None:
        ins = typed_images(batch, ORDER_TYPES).where(F.col("order_id").isNotNull())
        h = flatten_hierarchy(load(spark, table_dir, "areas")).select("district_id", "city_id", "city", "province")
        j = ins.join(h, ins.area_id == h.district_id)
        panes = j.groupBy(window_start("change_time", slide_seconds).alias("pane"), "city_id", "city", "province").agg(
            F.sum("total_money").alias("m"), F.count(F.lit(1)).alias("n")
        )
        panes.write.mode("overwrite").parquet(os.path.join(out, "panes", f"batch_id={batch_id}"))

    q = inserts.writeStream.option("checkpointLocation", os.path.join(out, "checkpoint")).foreachBatch(each).trigger(availableNow=True).start()
    run_to_end(q)
    panes = spark.read.parquet(os.path.join(out, "panes"))
    panes = panes.withColumnsRenamed({"m": "money", "n": "order_count"})
    w = window_sums(panes, "pane", size_seconds, slide_seconds, ["city_id", "city", "province"], ["money", "order_count"])
    return w.select(
        "window_start",
        shift(F.col("window_start"), size_seconds).alias("window_end"),
        "city_id",
        "city",
        "province",
        F.col("money").cast("decimal(18,2)").alias("money"),
        F.col("order_count").cast("bigint").alias("order_count"),
    )


def order_replicate_stream(
    spark: SparkSession, table_dir: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keyed order table kept from the snapshot and the change stream.  The
    snapshot is loaded first; each micro-batch appends its typed changes to
    a batch-keyed change table (idempotent on replay); the current table is
    the last change per order id over snapshot and changes."""
    from tidemark.plans.warehouse import typed_images

    out = out or scratch_path(spark, "order_table")
    load(spark, table_dir, "trade_orders").select(*ORDER_COLS).write.mode("overwrite").parquet(os.path.join(out, "snapshot"))
    changes = cdc.table_changes(
        redelivery_free_changes(table_stream(spark, table_dir, "order_binlog", max_files_per_trigger)), "trade_orders"
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        typed_images(batch, ORDER_TYPES).where(F.col("order_id").isNotNull()).write.mode("overwrite").parquet(
            os.path.join(out, "changes", f"batch_id={batch_id}")
        )

    q = changes.writeStream.option("checkpointLocation", os.path.join(out, "checkpoint")).foreachBatch(each).trigger(availableNow=True).start()
    run_to_end(q)
    snap = spark.read.parquet(os.path.join(out, "snapshot"))
    logged = spark.read.parquet(os.path.join(out, "changes")).drop("batch_id")
    return cdc.apply_changes(snap, logged, ["order_id"], ORDER_COLS[1:])


# ------------------------------------------------- clickstream streams


def action_member_lookup_stream(
    spark: SparkSession, table_dir: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Lookup join: each micro-batch of actions is joined to the member
    table as it stands when the batch runs (the table is re-read per
    batch); actions of unknown users are dropped."""
    out = out or scratch_path(spark, "member_lookup")
    s = table_stream(spark, table_dir, "user_actions", max_files_per_trigger).select("guid", "ts", "event_id")

    def each(batch: DataFrame, batch_id: int) -> None:
        members = load(spark, table_dir, "members").select(F.col("user_id").alias("guid"), "gender", "age")
        batch.join(members, "guid").write.mode("overwrite").parquet(os.path.join(out, "data", f"batch_id={batch_id}"))

    q = s.writeStream.option("checkpointLocation", os.path.join(out, "checkpoint")).foreachBatch(each).trigger(availableNow=True).start()
    run_to_end(q)
    return spark.read.parquet(os.path.join(out, "data")).select("guid", "ts", "event_id", "gender", "age")


def action_routes_stream(
    spark: SparkSession, table_dir: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One pass over the clickstream writes each route to its own output
    (``route=security|ads|orders|main``); the routes are read back."""
    from tidemark.plans.clickstream import route_of

    out = out or scratch_path(spark, "routes")
    s = table_stream(spark, table_dir, "user_actions", max_files_per_trigger)
    routed = s.select("guid", "event_id", "ts", route_of(F.col("info")).alias("route"))
    run_to_end(parquet_file_sink(routed, os.path.join(out, "data"), os.path.join(out, "checkpoint"), ["route"]))
    return spark.read.schema("guid bigint, event_id string, ts timestamp, route string").parquet(os.path.join(out, "data"))


def observed_counts_stream(
    spark: SparkSession, table_dir: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Pass every clickstream row unchanged to the sink and record, per
    micro-batch, the rows seen per event type; the result is the total over
    all batches plus a '*' row."""
    out = out or scratch_path(spark, "observed")
    s = table_stream(spark, table_dir, "user_actions", max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.write.mode("overwrite").parquet(os.path.join(out, "rows", f"batch_id={batch_id}"))
        batch.groupBy("event_id").agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(
            os.path.join(out, "metrics", f"batch_id={batch_id}")
        )
        batch.unpersist()

    q = s.writeStream.option("checkpointLocation", os.path.join(out, "checkpoint")).foreachBatch(each).trigger(availableNow=True).start()
    run_to_end(q)
    m = spark.read.parquet(os.path.join(out, "metrics"))
    per = m.groupBy("event_id").agg(F.sum("n").cast("bigint").alias("n"))
    return per.unionByName(per.agg(F.sum("n").cast("bigint").alias("n")).select(F.lit("*").alias("event_id"), "n"))


def app_log_date_partition_stream(
    spark: SparkSession, table_dir: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Tag app log lines with their log date as a stream and file them under
    ``logtype=/logtime=`` folders; the lines are read back with their tags."""
    from tidemark.plans.records import with_log_date

    out = out or scratch_path(spark, "app_logs")
    s = with_log_date(table_stream(spark, table_dir, "app_logs", max_files_per_trigger)).withColumn(
        "logtype_dir", F.coalesce(F.col("logtype"), F.lit("__null__"))
    )
    run_to_end(parquet_file_sink(s, os.path.join(out, "data"), os.path.join(out, "checkpoint"), ["logtype_dir", "logtime"]))
    back = spark.read.schema("logtype string, line string, logtype_dir string, logtime string").parquet(os.path.join(out, "data"))
    return back.select("logtype", "line", "logtime")


def device_usage_parse_stream(
    spark: SparkSession, table_dir: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parse usage lines as a stream: good records to one output, bad lines
    with their text to a quarantine output; the records are read back."""
    from tidemark.plans.records import USAGE_COLS, parsed_usage

    out = out or scratch_path(spark, "usage")
    s = table_stream(spark, table_dir, "device_usage", max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        p = parsed_usage(batch).persist()
        p.where("_good").select(*USAGE_COLS).write.mode("overwrite").parquet(os.path.join(out, "records", f"batch_id={batch_id}"))
        p.where(~F.col("_good") & ~F.col("_empty")).select("line").write.mode("overwrite").parquet(
            os.path.join(out, "quarantine", f"batch_id={batch_id}")
        )
        p.unpersist()

    q = s.writeStream.option("checkpointLocation", os.path.join(out, "checkpoint")).foreachBatch(each).trigger(availableNow=True).start()
    run_to_end(q)
    return spark.read.parquet(os.path.join(out, "records")).select(*USAGE_COLS)


# ------------------------------------------ updating results from the log


def _order_change_stream(spark: SparkSession, table_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    """Typed order changes from the log as a stream (redeliveries dropped)."""
    from tidemark.plans.warehouse import typed_images

    chg = cdc.table_changes(redelivery_free_changes(table_stream(spark, table_dir, "order_binlog", max_files_per_trigger)), "trade_orders")
    return typed_images(chg, ORDER_TYPES).where(F.col("order_id").isNotNull())


def order_entries(spark: SparkSession, table_dir: str, group: str, member: str, max_files_per_trigger: int | None) -> DataFrame:
    """The order table and its logged changes as one stream: what each order
    adds to its group.  A change sets every field, and a delete clears them."""
    snapshot = table_stream(spark, table_dir, "trade_orders", max_files_per_trigger).withColumns(
        {"op": F.lit("insert"), "at": state.change_time_text(*[F.lit(0)] * 5)}
    )
    logged = _order_change_stream(spark, table_dir, max_files_per_trigger)
    logged = logged.withColumn("at", state.change_time_text(F.lit(1), F.unix_micros("change_time"), *map(F.col, cdc.CHANGE_ORDER[1:])))
    columns = list(dict.fromkeys(["order_id", group, member, "total_money", "op", "at"]))
    rows = snapshot.select(*columns).unionByName(logged.select(*columns))
    kept = lambda column: F.when(F.col("op") != "delete", F.col(column))
    return rows.select(
        F.col("order_id").alias("key"),
        *(c for field, column in zip(state.FIELDS, (group, member, "total_money")) for c in (kept(column).alias(field), F.col("at").alias(f"{field}_at"))),
    )


def order_avg_by_currency_stream(
    spark: SparkSession, table_dir: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Mean order amount per currency kept from the change stream: each
    change takes the order's previous amount back and adds the new one."""
    added = state.contributions(order_entries(spark, table_dir, "currency", "order_id", max_files_per_trigger))
    added = state.run_keyed(added, out or scratch_path(spark, "avg_currency"))
    totals = added.groupBy(F.col("grp").alias("currency")).agg(F.sum("n").alias("n"), F.sum("amount").alias("s"))
    return totals.where(F.col("n") > 0).select(
        "currency", F.col("n").cast("bigint").alias("n_orders"), (F.col("s").cast("double") / F.col("n")).alias("avg_money")
    )


def district_top2_buyers_stream(
    spark: SparkSession, table_dir: str, out: str | None = None, n: int = 2, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Top buyers per district, updated as orders change: ranks are set and
    cleared by (district, rank), and the ranks that stand are returned."""
    entries = order_entries(spark, table_dir, "area_id", "user_id", max_files_per_trigger)
    ranks = state.current_ranks(state.run_keyed(state.top_changes(entries, n), out or scratch_path(spark, "district_top"), "ranks"))
    return ranks.select(
        F.col("grp").cast("bigint").alias("area_id"), "rank", F.col("who").cast("bigint").alias("user_id"), F.col("total").cast("decimal(18,2)").alias("total")
    )


def district_count_changelog_stream(
    spark: SparkSession, table_dir: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The new-order count per district as +I / -U / +U rows, from the
    change stream: each batch numbers its inserts per district (bucketed
    scan) after the counts of earlier batches, kept in a small
    batch-keyed count table."""
    from tidemark.operators.sequence import scan as keyed_scan

    out = out or scratch_path(spark, "district_changelog")
    counts_path = os.path.join(out, "counts")
    chg = redelivery_free_changes(table_stream(spark, table_dir, "order_binlog", max_files_per_trigger))
    ins = cdc.table_changes(chg, "trade_orders", ["insert"])

    def each(batch: DataFrame, batch_id: int) -> None:
        b = batch.where(F.col("row")["order_id"].try_cast("bigint").isNotNull()).select(
            F.col("row")["area_id"].try_cast("bigint").alias("area_id"), *cdc.CHANGE_ORDER
        ).where(F.col("area_id").isNotNull()).persist()
        seq = keyed_scan(b, ["area_id"], cdc.CHANGE_ORDER, width_seconds=3600, row_number="local")
        if batch_id > 0:
            earlier = spark.read.parquet(counts_path).where(F.col("batch_id") < batch_id)
            base = earlier.groupBy("area_id").agg(F.sum("n").alias("base"))
            seq = seq.join(base, "area_id", "left")
        else:
            seq = seq.withColumn("base", F.lit(None).cast("bigint"))
        seq = seq.withColumn("seq", (F.col("local") + F.coalesce("base", F.lit(0))).cast("bigint"))
        rows = F.when(
            F.col("seq") == 1, F.array(F.struct(F.lit("+I").alias("op"), F.lit(1).cast("bigint").alias("order_count")))
        ).otherwise(
            F.array(
                F.struct(F.lit("-U").alias("op"), (F.col("seq") - 1).alias("order_count")),
                F.struct(F.lit("+U").alias("op"), F.col("seq").alias("order_count")),
            )
        )
        seq.select("area_id", "seq", F.inline(rows)).write.mode("overwrite").parquet(os.path.join(out, "changelog", f"batch_id={batch_id}"))
        b.groupBy("area_id").agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(os.path.join(counts_path, f"batch_id={batch_id}"))
        b.unpersist()

    run_to_end(ins.writeStream.option("checkpointLocation", os.path.join(out, "checkpoint")).foreachBatch(each).trigger(availableNow=True).start())
    return spark.read.parquet(os.path.join(out, "changelog")).select("area_id", "seq", "op", "order_count")


# ------------------------------------------------ incremental aggregates


def _partials(spark: SparkSession, table_dir: str, out: str, partial, max_files_per_trigger: int | None) -> DataFrame:
    from tidemark.streaming.sinks import partial_aggregate_stream

    s = table_stream(spark, table_dir, "user_actions", max_files_per_trigger)
    run_to_end(partial_aggregate_stream(s, out, partial))
    return spark.read.parquet(os.path.join(out, "partials"))


def user_hourly_counts_stream(spark: SparkSession, table_dir: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Events per user per hour over a stream; counts per micro-batch are
    summed at read, so late rows still count."""
    from tidemark.operators.windows import tumble

    out = out or scratch_path(spark, "hourly_counts")

    def partial(b: DataFrame) -> DataFrame:
        return tumble(b, "ts", 3600).groupBy("window_start", "window_end", "guid").agg(F.count(F.lit(1)).alias("n"))

    p = _partials(spark, table_dir, out, partial, max_files_per_trigger)
    return p.groupBy("window_start", "window_end", "guid").agg(F.sum("n").cast("bigint").alias("n_events"))


def page_pv_uv_stream(spark: SparkSession, table_dir: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Page views and exact distinct visitors per page over a stream: each
    batch stores views per (page, visitor); readers sum views and count
    visitors."""
    out = out or scratch_path(spark, "page_pv_uv")

    def partial(b: DataFrame) -> DataFrame:
        return b.where(F.col("page_id").isNotNull()).groupBy("page_id", "guid").agg(F.count(F.lit(1)).alias("n"))

    p = _partials(spark, table_dir, out, partial, max_files_per_trigger)
    per_user = p.groupBy("page_id", "guid").agg(F.sum("n").alias("n"))
    return per_user.groupBy("page_id").agg(F.sum("n").cast("bigint").alias("pv"), F.count(F.lit(1)).alias("uv"))


def window_uv_stream(spark: SparkSession, table_dir: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Views and exact distinct visitors per 10-second window over a stream."""
    from tidemark.operators.windows import tumble

    out = out or scratch_path(spark, "window_uv")

    def partial(b: DataFrame) -> DataFrame:
        return tumble(b, "ts", 10).groupBy("window_start", "window_end", "guid").agg(F.count(F.lit(1)).alias("n"))

    p = _partials(spark, table_dir, out, partial, max_files_per_trigger)
    per_user = p.groupBy("window_start", "window_end", "guid").agg(F.sum("n").alias("n"))
    return per_user.groupBy("window_start", "window_end").agg(F.sum("n").cast("bigint").alias("pv"), F.count(F.lit(1)).alias("uv"))


def arrival_time_counts_stream(spark: SparkSession, table_dir: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Events per type per minute of arrival time over a stream."""
    from tidemark.operators.windows import tumble

    out = out or scratch_path(spark, "arrival_counts")

    def partial(b: DataFrame) -> DataFrame:
        return tumble(b, "recv_ts", 60).groupBy("window_start", "window_end", "event_id").agg(F.count(F.lit(1)).alias("n"))

    p = _partials(spark, table_dir, out, partial, max_files_per_trigger)
    return p.groupBy("window_start", "window_end", "event_id").agg(F.sum("n").cast("bigint").alias("n_events"))


def page_cart_hop_stream(spark: SparkSession, table_dir: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Add-to-cart counts and dwell per page over sliding windows, as a
    stream: batches store pane totals; readers spread panes into windows."""
    from tidemark.functions.columns import window_start
    from tidemark.operators.windows import shift

    out = out or scratch_path(spark, "cart_hop")

    def partial(b: DataFrame) -> DataFrame:
        c = b.where((F.col("event_id") == "add_cart") & F.col("page_id").isNotNull())
        return c.groupBy("page_id", window_start("ts", 10).alias("pane")).agg(
            F.count(F.lit(1)).alias("n"), F.sum("duration_ms").alias("s"), F.count("duration_ms").alias("d")
        )

    p = _partials(spark, table_dir, out, partial, max_files_per_trigger)
    spread = p.select("*", F.explode(F.sequence(F.lit(0), F.lit(2))).alias("_k")).withColumn(
        "window_start", shift(F.col("pane"), -F.col("_k") * 10)
    )
    w = spread.groupBy("window_start", "page_id").agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("d").alias("d"))
    return w.select(
        "window_start",
        shift(F.col("window_start"), 30).alias("window_end"),
        "page_id",
        F.col("n").cast("bigint").alias("n_events"),
        F.col("s").cast("bigint").alias("total_ms"),
        (F.col("s") / F.col("d")).alias("avg_ms"),
    )


def order_receipt_left_join_stream(
    spark: SparkSession, table_dir: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Orders left-joined to provider receipts as both arrive; a
    null-padded order row is replaced when its receipt comes."""
    orders = table_stream(spark, table_dir, "trade_orders", max_files_per_trigger).select("order_id", "total_money")
    receipts = table_stream(spark, table_dir, "payments", max_files_per_trigger).select("order_id", "txn_id", "amount", "paid_at")
    joined = state.run_keyed(state.left_join_updates(orders, receipts, "order_id"), out or scratch_path(spark, "order_receipts"))
    return state.latest_versions(joined, "order_id")


def members_top3_by_age_stream(
    spark: SparkSession, table_dir: str, out: str | None = None, n: int = 3, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The n oldest members per gender, updated as member changes stream in.
    An update changes only the fields it names; updates of unknown members
    wait until the member table has them."""
    first = state.change_time_text(*[F.lit(0)] * 5)
    known = table_stream(spark, table_dir, "members", max_files_per_trigger).select(
        F.col("user_id").alias("key"), F.col("gender").alias("grp"), first.alias("grp_at"), F.col("user_id").alias("who"), first.alias("who_at"),
        F.col("age").alias("amount"), first.alias("amount_at"),
    )
    log = redelivery_free_changes(table_stream(spark, table_dir, "order_binlog", max_files_per_trigger))
    at = state.change_time_text(F.lit(1), F.unix_micros("change_time"), *map(F.col, cdc.CHANGE_ORDER[1:]))
    named = lambda field: F.when(F.map_contains_key("row", field), at)
    updates = cdc.table_changes(log, "members", ["update"]).select(
        F.col("row")["user_id"].try_cast("bigint").alias("key"), F.col("row")["gender"].alias("grp"), named("gender").alias("grp_at"),
        F.lit(None).cast("bigint").alias("who"), F.lit(None).cast("string").alias("who_at"),
        F.col("row")["age"].try_cast("int").alias("amount"), named("age").alias("amount_at"),
    )
    entries = known.unionByName(updates.where("key is not null"))
    ranks = state.current_ranks(state.run_keyed(state.top_changes(entries, n), out or scratch_path(spark, "members_top"), "ranks"))
    return ranks.select(F.col("grp").alias("gender"), "rank", F.col("who").cast("bigint").alias("user_id"), F.col("total").cast("int").alias("age"))


def oldest_odd_age_by_gender_stream(spark: SparkSession, table_dir: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Chained views over the maintained top three: odd ages only, then the
    highest per gender; rows that leave the top three leave this result."""
    top = members_top3_by_age_stream(spark, table_dir, out=out, max_files_per_trigger=max_files_per_trigger)
    return top.where(F.col("age") % 2 == 1).groupBy("gender").agg(F.max("age").alias("max_age"))


def window_summary_stream(
    spark: SparkSession, table_dir: str, out: str | None = None, lateness: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-user 10-second window summary with Spark's own streaming
    aggregation: update mode emits changed windows each micro-batch, and the
    sink upserts them by (user, window).  Every row counts, however late; a
    ``lateness`` sets a watermark that bounds the window state and drops rows
    further behind the latest event."""
    from pyspark.sql.functions import window

    out = out or scratch_path(spark, "window_summary")
    s = table_stream(spark, table_dir, "user_actions", max_files_per_trigger)
    agg = (
        (s.withWatermark("ts", lateness) if lateness else s)
        .groupBy("guid", window("ts", "10 seconds"))
        .agg(F.count(F.lit(1)).alias("n_events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .select("guid", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n_events", "first_ts", "last_ts")
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out, "updates", f"batch_id={batch_id}"))

    q = agg.writeStream.outputMode("update").option("checkpointLocation", os.path.join(out, "checkpoint")).foreachBatch(each).trigger(availableNow=True).start()
    run_to_end(q)
    log = spark.read.parquet(os.path.join(out, "updates"))
    return latest_per_key(log, ["guid", "window_start"], []).select("guid", "window_start", "window_end", "n_events", "first_ts", "last_ts")


def _logged_changes_stream(spark: SparkSession, table_dir: str, out: str, select, max_files_per_trigger: int | None) -> DataFrame:
    """Run the change stream, write ``select(changes)`` per batch id with
    overwrite (idempotent on replay) and return everything logged."""
    changes = redelivery_free_changes(table_stream(spark, table_dir, "order_binlog", max_files_per_trigger))

    def each(batch: DataFrame, batch_id: int) -> None:
        select(batch).write.mode("overwrite").parquet(os.path.join(out, "changes", f"batch_id={batch_id}"))

    q = changes.writeStream.option("checkpointLocation", os.path.join(out, "checkpoint")).foreachBatch(each).trigger(availableNow=True).start()
    run_to_end(q)
    return spark.read.parquet(os.path.join(out, "changes")).drop("batch_id")


def area_change_apply_stream(spark: SparkSession, table_dir: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Current area dimension from its snapshot and the area change stream."""
    from tidemark.plans.warehouse import AREA_TYPES, typed_images

    out = out or scratch_path(spark, "areas")

    def select(batch: DataFrame) -> DataFrame:
        return typed_images(cdc.table_changes(batch, "areas"), AREA_TYPES).where(F.col("area_id").isNotNull())

    logged = _logged_changes_stream(spark, table_dir, out, select, max_files_per_trigger)
    snap = load(spark, table_dir, "areas").select(*AREA_TYPES)
    return cdc.apply_changes(snap, logged, ["area_id"], ["name", "pid"])


def cdc_route_apply_stream(spark: SparkSession, table_dir: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Routed keyed targets (areas: all changes; orders: inserts only) from
    the change stream; replays rewrite the same batch folders, so the
    targets are the same after a restart."""
    from tidemark.plans.warehouse import ROUTES

    out = out or scratch_path(spark, "routes_cdc")

    def select(batch: DataFrame) -> DataFrame:
        parts = []
        for target, (key, ops) in ROUTES.items():
            parts.append(
                cdc.table_changes(batch, target, ops).select(
                    F.lit(target).alias("target"), F.col("row")[key].alias("pk"), "row", "op", *cdc.CHANGE_ORDER
                ).where(F.col("pk").isNotNull())
            )
        return parts[0].unionByName(parts[1])

    logged = _logged_changes_stream(spark, table_dir, out, select, max_files_per_trigger)
    return cdc.apply_changes(None, logged, ["target", "pk"], ["row"])


def member_profile_upsert_stream(spark: SparkSession, table_dir: str, out: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Member dimension with profile updates from the change stream applied
    field by field (last update per field wins)."""
    from tidemark.plans.warehouse import MEMBER_TYPES

    out = out or scratch_path(spark, "member_updates")

    def select(batch: DataFrame) -> DataFrame:
        return cdc.table_changes(batch, "members", ["update"]).select("row", *cdc.CHANGE_ORDER)

    logged = _logged_changes_stream(spark, table_dir, out, select, max_files_per_trigger)
    base = load(spark, table_dir, "members").select(*MEMBER_TYPES)
    return cdc.apply_field_updates(base, logged, "user_id", {k: v for k, v in MEMBER_TYPES.items() if k != "user_id"})


# ------------------------------------------------------ rules as a stream

RULE_SCHEMA = "valid_from timestamp, first string, second string"


def publish_rule(spark: SparkSession, folder: str, rule: tuple) -> None:
    """Add a rule ``(valid from, first action, second action)`` to the folder
    that rules are read from as a stream."""
    spark.createDataFrame([rule], RULE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def ruled_pairs(pairs: DataFrame, rules: DataFrame) -> DataFrame:
    """The pairs that match the rule in force at their time.  A rule holds
    until the next one does; of two with the same start the later published
    counts."""
    latest = rules.groupBy("valid_from").agg(F.max_by(F.struct("first", "second"), "batch_id").alias("rule"))
    # The rules of a shop are few; one task can put them in order.
    until = F.lead("valid_from").over(Window.orderBy("valid_from"))
    spans = latest.select("rule.*", F.unix_micros("valid_from").alias("start"), F.unix_micros(until).alias("end"))
    here = (F.col("t") >= F.col("start")) & (F.col("end").isNull() | (F.col("t") < F.col("end")))
    return pairs.join(spans, (F.col("previous") == F.col("first")) & (F.col("event") == F.col("second")) & here).select(*pairs.columns)


def action_rule_match_stream(
    spark: SparkSession, table_dir: str, rules: Sequence[tuple] | str = DEFAULT_RULES, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Users' pairs of actions that match the rule in force, with both actions
    and rules arriving as streams.

    ``rules`` names the folder that rules are published to, or lists rules to
    publish first.  A rule counts from its own time on for every user: when
    one arrives, the pairs already seen since then are judged again."""
    out = out or scratch_path(spark, "rule_match")
    if not isinstance(rules, str):
        for rule in rules:
            publish_rule(spark, os.path.join(out, "published"), rule)
        rules = os.path.join(out, "published")
    actions = table_stream(spark, table_dir, "user_actions", max_files_per_trigger, with_position=True)
    place = F.concat_ws("/", F.lpad(F.unix_micros("recv_ts").cast("string"), 20, "0"), F.regexp_extract("src_file", "[^/]*$", 0), F.lpad(F.col("src_row").cast("string"), 20, "0"))
    pairs = event_pairs(actions.select(F.col("guid").alias("key"), F.unix_micros("ts").alias("t"), place.alias("place"), F.col("event_id").alias("event")))
    published = spark.readStream.schema(RULE_SCHEMA).parquet(rules)
    paths = {name: os.path.join(out, name) for name in ("pairs", "rules", "matches")}

    def each(batch: DataFrame, batch_id: int) -> None:
        folder = f"batch_id={batch_id}"
        batch.persist()
        batch.where("valid_from is null").select(*pairs.columns).write.mode("overwrite").parquet(os.path.join(paths["pairs"], folder))
        batch.where("valid_from is not null").select("valid_from", "first", "second").write.mode("overwrite").parquet(os.path.join(paths["rules"], folder))
        batch.unpersist()
        known = spark.read.parquet(paths["rules"]).where(F.col("batch_id") <= batch_id)
        seen = spark.read.parquet(paths["pairs"]).where(F.col("batch_id") <= batch_id)
        matches = ruled_pairs(seen.where(F.col("batch_id") == batch_id).select(*pairs.columns), known)
        since = known.where(F.col("batch_id") == batch_id).agg(F.unix_micros(F.min("valid_from"))).first()[0]
        if since is not None and batch_id:
            earlier = seen.where((F.col("batch_id") < batch_id) & (F.col("t") >= since)).select(*pairs.columns)
            taken_back = ruled_pairs(earlier, known.where(F.col("batch_id") < batch_id)).withColumn("n", -F.col("n"))
            matches = matches.unionByName(taken_back).unionByName(ruled_pairs(earlier, known))
        matches.write.mode("overwrite").parquet(os.path.join(paths["matches"], folder))

    state.run_keyed(pairs.unionByName(published, allowMissingColumns=True), out, "matches", each=each)
    totals = spark.read.parquet(paths["matches"]).groupBy("key", "t", "previous", "event").agg(F.sum("n").cast("int").alias("n"))
    return totals.where("n > 0").select(
        F.col("key").alias("guid"), F.timestamp_micros("t").alias("ts"), F.col("previous").alias("prev_event"), F.col("event").alias("event_id"),
        F.explode(F.array_repeat(F.lit(1), F.col("n"))).alias("one"),
    ).drop("one")


# --------------------------------------------------- state that expires


def _in_time(hours: int):
    return (F.col("order_id") == F.col("paid_order")) & F.expr(f"paid_at >= created_at and paid_at <= created_at + interval {hours} hours")


def quick_receipts(
    spark: SparkSession, table_dir: str, out: str | None = None, hours: int = 24, lateness: str = "60 days", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Orders with the receipts that came within ``hours`` of their creation,
    joined as both arrive.

    Watermarks on both sides tell Spark when an order or receipt can no
    longer find a partner, and its state is dropped.  Rows may come up to
    ``lateness`` behind the latest of their side.  The rows of state after each
    batch are logged in ``out/progress``."""
    out = out or scratch_path(spark, "quick_receipts")
    orders = table_stream(spark, table_dir, "trade_orders", max_files_per_trigger).select("order_id", "created_at")
    receipts = table_stream(spark, table_dir, "payments", max_files_per_trigger).select(F.col("order_id").alias("paid_order"), "txn_id", "paid_at")
    joined = orders.withWatermark("created_at", lateness).join(receipts.withWatermark("paid_at", lateness), _in_time(hours))
    query = parquet_file_sink(joined.drop("paid_order"), os.path.join(out, "data"), os.path.join(out, "checkpoint"))
    run_to_end(query)
    progress = [(p["batchId"], sum(o["numRowsTotal"] for o in p["stateOperators"])) for p in query.recentProgress]
    spark.createDataFrame(progress, "batch_id bigint, state_rows bigint").write.mode("append").parquet(os.path.join(out, "progress"))
    return spark.read.schema(joined.drop("paid_order").schema).parquet(os.path.join(out, "data"))


def quick_receipts_batch(spark: SparkSession, table_dir: str, hours: int = 24) -> DataFrame:
    """The same pairs from the whole tables."""
    orders = load(spark, table_dir, "trade_orders").select("order_id", "created_at")
    receipts = load(spark, table_dir, "payments").select(F.col("order_id").alias("paid_order"), "txn_id", "paid_at")
    return orders.join(receipts, _in_time(hours)).drop("paid_order")


def closed_page_windows(
    spark: SparkSession,
    table_dir: str,
    out: str | None = None,
    size_minutes: int = 60,
    lateness_minutes: int = 1440,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Events per page and window, sent once when the watermark passes the
    window's end, after which its state is gone.  Rows that come later still
    are set aside in ``out/windows`` with ``late`` set, instead of vanishing."""
    out = out or scratch_path(spark, "page_windows")
    rows = table_stream(spark, table_dir, "user_actions", max_files_per_trigger).where("page_id is not null").withWatermark("ts", f"{lateness_minutes} minutes")
    closed = state.window_counts(rows, "page_id", "ts", size_minutes * 60_000)
    windows = state.run_keyed(closed, out, "windows").where("not late")
    return windows.select("page_id", "window_start", (F.col("window_start") + F.expr(f"interval {size_minutes} minutes")).alias("window_end"), "n_events")


# ---------------------------------------------------- cleaned clickstream


def first_deliveries(actions: DataFrame) -> DataFrame:
    """One row per event with its earliest arrival.  Copies agree in every
    column but ``recv_ts``; nulls equal each other, and ``info`` compares by
    its entries in any order."""
    same = ["guid", "session_id", "event_id", "page_id", "ts", "duration_ms"]
    once = actions.groupBy(*same, F.array_sort(F.map_entries("info")).alias("entries")).agg(F.min("recv_ts").alias("recv_ts"))
    return once.select(*same[:5], "recv_ts", "duration_ms", F.map_from_entries("entries").alias("info"))


def actions_without_retries(
    spark: SparkSession, table_dir: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The clickstream with retried deliveries reduced to one row per event.

    Each micro-batch stores its own distinct events, so copies count as one
    however far apart they arrive, and a replayed batch replaces its part.
    The merged table is written to a new folder, by event date."""
    out = out or scratch_path(spark, "clean_actions")
    run_to_end(partial_aggregate_stream(table_stream(spark, table_dir, "user_actions", max_files_per_trigger), out, first_deliveries))
    merged = first_deliveries(spark.read.parquet(os.path.join(out, "partials")))
    dated = merged.withColumn("event_date", F.date_format(_utc("ts"), "yyyy-MM-dd"))
    return written(dated, os.path.join(out, f"table-{uuid.uuid4().hex}"), "event_date").drop("event_date")
