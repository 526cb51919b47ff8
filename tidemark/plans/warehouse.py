"""Order warehouse jobs: the change log, the current order, member and area
tables built from it, and the city totals that are the flagship report."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import text_to_utc
from tidemark.operators import cdc
from tidemark.operators.hierarchy import flatten_hierarchy
from tidemark.session import scratch_path
from tidemark.sources import message_log
from tidemark.sources.tables import load, written

ORDER_TYPES = {
    "order_id": "bigint",
    "order_no": "string",
    "user_id": "bigint",
    "area_id": "bigint",
    "total_money": "decimal(18,2)",
    "currency": "string",
    "status": "int",
    "created_at": "timestamp",
    "modified_at": "timestamp",
}
ORDER_COLS = list(ORDER_TYPES)

MEMBER_TYPES = {
    "user_id": "bigint",
    "user_name": "string",
    "nick": "string",
    "gender": "string",
    "age": "int",
    "area_id": "bigint",
    "register_time": "timestamp",
    "updated_at": "timestamp",
}

AREA_TYPES = {"area_id": "bigint", "name": "string", "pid": "bigint"}


def image_value(row: Column, field: str, spark_type: str) -> Column:
    """One field of a text row image converted to its column type."""
    text = row[field]
    if spark_type == "timestamp":
        return text_to_utc(text)
    if spark_type == "string":
        return text
    return text.try_cast(spark_type)


def typed_images(chg: DataFrame, types: dict[str, str]) -> DataFrame:
    return chg.select(
        *[image_value(F.col("row"), f, t).alias(f) for f, t in types.items()],
        "op",
        *cdc.CHANGE_ORDER,
    )


def log_changes(spark: SparkSession, table_dir: str, keep_old: bool = False) -> DataFrame:
    return cdc.changes(load(spark, table_dir, "order_binlog"), keep_old=keep_old)


# ---------------------------------------------------------------- the log


def binlog_decode(spark: SparkSession, table_dir: str) -> DataFrame:
    """Message key, envelope fields and headers as columns, per message."""
    return message_log.decode(load(spark, table_dir, "order_binlog"))


def binlog_flatten(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per changed database row; undecodable messages excluded
    (see ``binlog_quarantine``)."""
    return cdc.flatten(load(spark, table_dir, "order_binlog"))


def binlog_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    return cdc.quarantine(load(spark, table_dir, "order_binlog"))


def binlog_normalize(spark: SparkSession, table_dir: str) -> DataFrame:
    """Uniform before/after images with lower-case operation names."""
    return cdc.normalize(cdc.flatten(load(spark, table_dir, "order_binlog"), keep_old=True))


def binlog_offset_range_read(
    spark: SparkSession,
    table_dir: str,
    starts: dict | None = None,
    ends: dict | None = None,
    group: str | None = None,
) -> DataFrame:
    """Messages within per-partition offset ranges (default: everything).

    ``group`` is a consumer group's folder.  What a run reads is written there,
    and its offsets are committed after that, so the next run of the group
    gets only later messages, and a run that failed is repeated in full."""
    group = group or scratch_path(spark, "consumer")
    log = message_log.offset_range(load(spark, table_dir, "order_binlog"), starts, ends)
    offsets, run = os.path.join(group, "offsets"), uuid.uuid4().hex
    if message_log.has_commits(spark, offsets):
        log = message_log.committed_resume(log, message_log.read_committed(spark, offsets))
    consumed = written(log, os.path.join(group, "messages", run))
    message_log.commit_offsets(consumed, offsets, run)
    return consumed


# ------------------------------------------------------- current tables


def order_changes(spark: SparkSession, table_dir: str, ops=("insert", "update", "delete")) -> DataFrame:
    chg = cdc.table_changes(log_changes(spark, table_dir), "trade_orders", ops)
    return typed_images(chg, ORDER_TYPES).where(F.col("order_id").isNotNull())


def order_replicate(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current order table: the snapshot, then every logged insert, update
    and delete, last change per order id winning."""
    snap = load(spark, table_dir, "trade_orders").select(*ORDER_COLS)
    return cdc.apply_changes(snap, order_changes(spark, table_dir), ["order_id"], ORDER_COLS[1:])


def area_change_apply(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current area dimension: snapshot plus logged area changes."""
    snap = load(spark, table_dir, "areas").select(*AREA_TYPES)
    chg = cdc.table_changes(log_changes(spark, table_dir), "areas")
    typed = typed_images(chg, AREA_TYPES).where(F.col("area_id").isNotNull())
    return cdc.apply_changes(snap, typed, ["area_id"], ["name", "pid"])


def member_profile_upsert(spark: SparkSession, table_dir: str) -> DataFrame:
    """Member snapshot with logged profile updates applied field by field."""
    base = load(spark, table_dir, "members").select(*MEMBER_TYPES)
    upd = cdc.table_changes(log_changes(spark, table_dir), "members", ["update"])
    fields = {k: v for k, v in MEMBER_TYPES.items() if k != "user_id"}
    return cdc.apply_field_updates(base, upd, "user_id", fields)


# Per-table policy of the routed apply: key field and accepted operations.
ROUTES = {
    "areas": ("area_id", ("insert", "update", "delete")),
    "trade_orders": ("order_id", ("insert",)),
}


def cdc_route_apply(spark: SparkSession, table_dir: str, routes: dict = ROUTES, database: str = "shopdb") -> DataFrame:
    """Route changes to one keyed target per source table and apply each
    table's policy; other databases and tables are dropped."""
    chg = log_changes(spark, table_dir)
    parts = []
    for target, (key, ops) in routes.items():
        sel = cdc.table_changes(chg, target, ops, database).select(
            F.lit(target).alias("target"), F.col("row")[key].alias("pk"), "row", "op", *cdc.CHANGE_ORDER
        )
        parts.append(sel.where(F.col("pk").isNotNull()))
    routed = parts[0]
    for p in parts[1:]:
        routed = routed.unionByName(p)
    return cdc.apply_changes(None, routed, ["target", "pk"], ["row"])


# ------------------------------------------------------------ dimension


def area_hierarchy(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per district with its city and province."""
    return flatten_hierarchy(load(spark, table_dir, "areas"))


def city_order_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Flagship report: money and order count per city over current orders.

    Orders are joined to districts, totalled per city in one aggregate.  The
    district dimension is small and fixed in size, so the join is a
    broadcast hash join chosen by Catalyst from its statistics; the
    aggregate combines map-side, so the hot district costs nothing extra."""
    orders = order_replicate(spark, table_dir).select("area_id", "total_money")
    areas = area_hierarchy(spark, table_dir)
    return (
        orders.join(areas, orders.area_id == areas.district_id)
        .groupBy("city_id", "city", "province_id", "province")
        .agg(F.sum("total_money").alias("money"), F.count("total_money").alias("order_count"))
        .select("city_id", "city", "province_id", "province", F.col("money").cast("decimal(18,2)").alias("money"), "order_count")
    )
