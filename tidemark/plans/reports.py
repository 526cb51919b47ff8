"""Report tables built from the current orders: daily revenue per city, daily
settlement with the payment provider, and the history of every order.

Each job writes its table and returns what it reads back.  ``out`` names a new
folder for the table; without it the table goes under the session's checkpoint
folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.asof import in_force
from tidemark.operators.cdc import CHANGE_ORDER
from tidemark.operators.hierarchy import flatten_hierarchy
from tidemark.operators.sequence import scan, time_bucket
from tidemark.plans.orders import fx_versions, unique_receipts
from tidemark.plans.streams import first_deliveries
from tidemark.plans.warehouse import ORDER_COLS, area_change_apply, order_changes, order_replicate
from tidemark.session import scratch_path
from tidemark.sources.tables import load, written

# Statuses of orders that count as revenue: paid, shipped and done.
SOLD = (2, 3, 4)


def utc_date(at: str) -> Column:
    return F.to_date(F.to_utc_timestamp(at, F.current_timezone()))


def valued_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current orders with ``amount_cny``, their amount at the rate in
    force when they were created; null without an amount or a rate."""
    orders = in_force(order_replicate(spark, table_dir), fx_versions(spark, table_dir), "currency", "created_at", "rate")
    return orders.withColumn("amount_cny", F.col("total_money").cast("double") * F.col("rate"))


def daily_city_revenue(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Per UTC day of order creation and city: orders sold, distinct buyers,
    revenue in CNY and the orders that could not be valued."""
    orders = valued_orders(spark, table_dir).where(F.col("status").isin(*SOLD) & F.col("created_at").isNotNull())
    districts = flatten_hierarchy(area_change_apply(spark, table_dir)).select("district_id", "city_id", "city", "province")
    report = (
        orders.join(districts, F.col("area_id") == F.col("district_id"))
        .groupBy(utc_date("created_at").alias("order_date"), "city_id")
        .agg(
            F.max("city").alias("city"),
            F.max("province").alias("province"),
            F.count(F.lit(1)).alias("n_orders"),
            F.countDistinct("user_id").alias("n_buyers"),
            F.sum("amount_cny").alias("revenue_cny"),
            F.count_if(F.col("amount_cny").isNull()).alias("n_unvalued"),
        )
    )
    return written(report, out or scratch_path(spark, "city_revenue"))


def checked_payments(receipts: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order with receipts, what was received and what was expected.
    ``mismatched`` marks orders whose sums differ, that have no amount, or that
    are unknown."""
    paid = receipts.groupBy("order_id").agg(
        F.sum("amount").cast("decimal(18,2)").alias("received"), utc_date(F.min("paid_at")).alias("paid_date")
    )
    expected = orders.select("order_id", "currency", F.col("total_money").alias("expected"))
    differs = F.coalesce(F.col("received") != F.col("expected"), F.lit(True))
    return paid.join(expected, "order_id", "left").withColumn("mismatched", differs)


def daily_settlement(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Receipts against order amounts per day of payment and currency.

    The orders behind it are written to ``out`` in one pass; those that do not
    add up lie in its folder ``mismatched=true`` with both amounts."""
    checks = checked_payments(unique_receipts(spark, table_dir), order_replicate(spark, table_dir))
    checks = written(checks, out or scratch_path(spark, "settlement"), "mismatched")
    return checks.groupBy("paid_date", "currency").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("received").cast("decimal(18,2)").alias("received"),
        F.sum("expected").cast("decimal(18,2)").alias("expected"),
        F.count_if("mismatched").alias("n_mismatched"),
    )


def order_versions(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each order with the time it was valid.

    A snapshot row is an order's first version; each insert or update starts
    the next one and the following change, a delete too, ends it.  An order
    with a long history is spread over tasks by day."""
    unset = {"change_time": "timestamp", "partition": "int", "offset": "long", "pos": "int"}
    first = snapshot.select(
        *ORDER_COLS, F.lit("insert").alias("op"), *(F.lit(None).cast(t).alias(c) for c, t in unset.items()), F.lit(0).alias("stage")
    )
    steps = first.unionByName(changes.withColumn("stage", F.lit(1)))
    # Days in the order of the steps: the snapshot, changes without a time, then the rest.
    day = F.when(F.col("stage") == 0, F.lit(-(1 << 40))).otherwise(F.coalesce(time_bucket("change_time", 86400), F.lit(-(1 << 39))))
    versions = scan(
        steps,
        ["order_id"],
        ["stage", *CHANGE_ORDER],
        bucket=day,
        running={"version": ("count", F.when(F.col("op") != "delete", 1))},
        following={"ended": F.struct("change_time")},
    )
    return versions.where("op <> 'delete'").select(
        "order_id",
        F.col("version").cast("int"),
        *ORDER_COLS[1:],
        F.col("change_time").alias("valid_from"),
        F.col("ended.change_time").alias("valid_to"),
        F.col("ended").isNull().alias("is_current"),
    )


def order_version_history(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """The order table's full history, from the snapshot and the change log.
    Redelivered messages change nothing."""
    history = order_versions(load(spark, table_dir, "trade_orders"), order_changes(spark, table_dir))
    return written(history, out or scratch_path(spark, "order_history"))


def page_flow(spark: SparkSession, table_dir: str) -> DataFrame:
    """Where visitors go from each page: the next pages of a visit with their
    shares; a null next page is the end of the visit.  A visit is a user's
    page views in one session.  Retried deliveries count once."""
    seen = first_deliveries(load(spark, table_dir, "user_actions"))
    views = seen.where((F.col("event_id") == "pageview") & F.col("page_id").isNotNull())
    # A struct is never null, so visits without a user or session id stay together.
    views = views.select(F.struct("guid", "session_id").alias("visit"), "ts", "page_id")
    steps = scan(views, ["visit"], ["ts", "page_id"], following={"next_page": "page_id"})
    moves = steps.groupBy("page_id", "next_page").agg(F.count(F.lit(1)).alias("n_moves"))
    share = F.col("n_moves") / F.sum("n_moves").over(Window.partitionBy("page_id"))
    return moves.select("page_id", "next_page", "n_moves", share.alias("share"))
