"""Order, member and payment reports built on the current warehouse tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import cdc
from tidemark.operators.asof import in_force
from tidemark.operators.ranking import global_row_number, top_n
from tidemark.operators.sequence import scan
from tidemark.operators.windows import sliding
from tidemark.plans.warehouse import (
    ORDER_TYPES,
    area_hierarchy,
    log_changes,
    member_profile_upsert,
    order_replicate,
    typed_images,
)
from tidemark.session import materialize, scratch_path
from tidemark.sources.tables import load

# ------------------------------------------------------------ snapshots


def order_group_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Order count, amount sum, mean and maximum per currency and status."""
    return (
        load(spark, table_dir, "trade_orders")
        .groupBy("currency", "status")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.sum("total_money").cast("decimal(18,2)").alias("sum_money"),
            F.avg(F.col("total_money").cast("double")).alias("avg_money"),
            F.max("total_money").alias("max_money"),
        )
    )


def order_amount_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of order amounts."""
    m = F.col("total_money")
    return (
        load(spark, table_dir, "trade_orders")
        .where(m.isNotNull())
        .agg(
            F.count(m).alias("n"),
            F.avg(m.cast("double")).alias("mean"),
            F.stddev_samp(m.cast("double")).alias("stddev"),
            F.min(m).alias("min_money"),
            F.max(m).alias("max_money"),
        )
    )


def user_top_order(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each user's highest-value order, ties to the smaller order id.  A
    ``max_by`` aggregate, so a user with millions of orders is reduced
    map-side."""
    o = load(spark, table_dir, "trade_orders").where(F.col("total_money").isNotNull())
    best = o.groupBy("user_id").agg(
        F.max(F.struct(F.col("total_money"), (-F.col("order_id")).alias("neg_id"))).alias("b")
    )
    return best.select("user_id", (-F.col("b.neg_id")).alias("order_id"), F.col("b.total_money").alias("total_money"))


def order_amount_numbering(spark: SparkSession, table_dir: str) -> DataFrame:
    """All order amounts in one ascending order (ties by order id), numbered
    1..n.  Rows are numbered inside ranges of amount and id, and the
    range sizes give the offsets, so no single task sorts the whole table."""
    o = load(spark, table_dir, "trade_orders").where(F.col("total_money").isNotNull()).select("order_id", "total_money")
    out = global_row_number(o, ["total_money", "order_id"])
    return out.select("pos", "order_id", "total_money")


def members_top3_by_age(spark: SparkSession, table_dir: str, n: int = 3) -> DataFrame:
    """The n oldest current members per gender (ties to the smaller id)."""
    m = member_profile_upsert(spark, table_dir).where(F.col("gender").isNotNull() & F.col("age").isNotNull())
    return top_n(m, ["gender"], [F.col("age").desc(), F.col("user_id")], n).select(
        "gender", F.col("rank").cast("int"), "user_id", "age"
    )


def oldest_odd_age_by_gender(spark: SparkSession, table_dir: str) -> DataFrame:
    """Chained views: top three by age per gender, odd ages only, then the
    highest per gender."""
    top = members_top3_by_age(spark, table_dir)
    return top.where(F.col("age") % 2 == 1).groupBy("gender").agg(F.max("age").alias("max_age"))


def order_avg_by_currency(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean current order amount per currency, right under updates and deletes."""
    o = order_replicate(spark, table_dir).where(F.col("total_money").isNotNull())
    return o.groupBy("currency").agg(
        F.count(F.lit(1)).alias("n_orders"), F.avg(F.col("total_money").cast("double")).alias("avg_money")
    )


def district_top2_buyers(spark: SparkSession, table_dir: str, n: int = 2) -> DataFrame:
    """Per district, the n users with the largest current order totals."""
    o = order_replicate(spark, table_dir).where(F.col("area_id").isNotNull() & F.col("total_money").isNotNull())
    totals = o.groupBy("area_id", "user_id").agg(F.sum("total_money").cast("decimal(18,2)").alias("total"))
    return top_n(totals, ["area_id"], [F.col("total").desc(), F.col("user_id")], n).select(
        "area_id", F.col("rank").cast("int"), "user_id", "total"
    )


def order_inserts(spark: SparkSession, table_dir: str) -> DataFrame:
    chg = cdc.table_changes(log_changes(spark, table_dir), "trade_orders", ["insert"])
    return typed_images(chg, ORDER_TYPES).where(F.col("order_id").isNotNull())


def district_count_changelog(spark: SparkSession, table_dir: str) -> DataFrame:
    """The running count of new orders per district as a changelog: the
    first insert gives +I 1, insert k gives -U k-1 and +U k.  Positions come
    from the bucketed scan, so the hot district is split across tasks."""
    ins = order_inserts(spark, table_dir).where(F.col("area_id").isNotNull()).select("area_id", *cdc.CHANGE_ORDER)
    seq = scan(ins, ["area_id"], cdc.CHANGE_ORDER, width_seconds=3600, row_number="seq")
    rows = F.when(
        F.col("seq") == 1, F.array(F.struct(F.lit("+I").alias("op"), F.lit(1).cast("bigint").alias("order_count")))
    ).otherwise(
        F.array(
            F.struct(F.lit("-U").alias("op"), (F.col("seq") - 1).cast("bigint").alias("order_count")),
            F.struct(F.lit("+U").alias("op"), F.col("seq").cast("bigint").alias("order_count")),
        )
    )
    return seq.select("area_id", F.col("seq").cast("bigint").alias("seq"), F.inline(rows))


# ------------------------------------------------------ distinct buyers


def district_user_sets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per district, order count and an exact, mergeable set of buyer ids:
    one Spark bitmap per 32768-id bucket, built with partial aggregation."""
    o = load(spark, table_dir, "trade_orders").select("area_id", "user_id")
    h = area_hierarchy(spark, table_dir).select("district_id", "city_id")
    j = o.join(h, o.area_id == h.district_id)
    pv = j.groupBy("district_id", "city_id").agg(F.count(F.lit(1)).alias("pv"))
    sets = (
        j.where(F.col("user_id").isNotNull())
        .groupBy("district_id", "city_id", F.bitmap_bucket_number("user_id").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("bitmap"))
    )
    # pv rides on the district's rows; a district with orders but no buyer id
    # keeps a row with a null bitmap
    return pv.join(sets, ["district_id", "city_id"], "left")


def store_district_sets(sets: DataFrame, path: str) -> None:
    sets.write.mode("errorifexists").parquet(path)


def district_uv_bitmap(spark: SparkSession, table_dir: str) -> DataFrame:
    """Orders and exact distinct buyers per district, from the stored sets."""
    path = scratch_path(spark, "district_sets")
    store_district_sets(district_user_sets(spark, table_dir), path)
    s = spark.read.parquet(path)
    return s.groupBy("district_id", "city_id").agg(
        F.first("pv").alias("pv"), F.coalesce(F.sum(F.bitmap_count("bitmap")), F.lit(0)).cast("bigint").alias("uv")
    )


def city_uv_rollup_from_sets(sets: DataFrame) -> DataFrame:
    """OR district bitmaps into city sets; no order row is read again."""
    pv = sets.groupBy("district_id", "city_id").agg(F.first("pv").alias("pv")).groupBy("city_id").agg(
        F.sum("pv").cast("bigint").alias("pv")
    )
    uv = (
        sets.where(F.col("bitmap").isNotNull())
        .groupBy("city_id", "bucket")
        .agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
        .groupBy("city_id")
        .agg(F.sum(F.bitmap_count("bitmap")).cast("bigint").alias("uv"))
    )
    return pv.join(uv, "city_id", "left").select("city_id", "pv", F.coalesce("uv", F.lit(0)).cast("bigint").alias("uv"))


def city_uv_rollup(spark: SparkSession, table_dir: str) -> DataFrame:
    """City page views and distinct buyers rolled up from stored district sets."""
    path = scratch_path(spark, "district_sets")
    store_district_sets(district_user_sets(spark, table_dir), path)
    return city_uv_rollup_from_sets(spark.read.parquet(path))


# ----------------------------------------------------------- payments


def unique_receipts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Provider receipts with resends removed: per txn_id the earliest
    received row (an aggregate, combined map-side)."""
    p = load(spark, table_dir, "payments")
    first = p.groupBy("txn_id").agg(
        F.min_by(F.struct(*[c for c in p.columns if c != "txn_id"]), F.struct("received_at", "paid_at", "order_id", "amount", "channel")).alias("r")
    )
    return first.select("txn_id", "r.*")


def daily_trade_total(spark: SparkSession, table_dir: str, trade_date: str = "2026-06-15") -> DataFrame:
    """Total paid amount on one UTC calendar date (resent receipts once)."""
    day = _dt.date.fromisoformat(trade_date)
    r = unique_receipts(spark, table_dir)
    start = F.lit(_dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc))
    end = F.lit(_dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc) + _dt.timedelta(days=1))
    sel = r.where((F.col("paid_at") >= start) & (F.col("paid_at") < end))
    return sel.agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("total"),
        F.count(F.lit(1)).alias("n_receipts"),
    ).select(F.lit(day).alias("trade_date"), "total", "n_receipts")


def app_pay_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """Shop-side payments: order updates whose status turned to 2."""
    chg = cdc.table_changes(log_changes(spark, table_dir, keep_old=True), "trade_orders", ["update"])
    paid = chg.where(
        (F.col("row")["status"] == "2")
        & F.col("old").isNotNull()
        & F.map_contains_key(F.col("old"), "status")
        & (F.coalesce(F.col("old")["status"], F.lit("")) != "2")
    )
    return paid.select(
        F.col("row")["order_id"].try_cast("bigint").alias("order_id"),
        F.col("change_time"),
        F.col("row")["total_money"].try_cast("decimal(18,2)").alias("amount"),
    ).where(F.col("order_id").isNotNull())


def payment_feeds_union(spark: SparkSession, table_dir: str) -> DataFrame:
    """Shop pay events and provider receipts in one schema, bag union."""
    app = app_pay_events(spark, table_dir).select(
        "order_id", F.lit("app").alias("source"), F.col("change_time").alias("event_time"), "amount"
    )
    prov = load(spark, table_dir, "payments").select(
        "order_id", F.lit("provider").alias("source"), F.col("paid_at").alias("event_time"), "amount"
    )
    return app.unionByName(prov)


def payment_reconcile(spark: SparkSession, table_dir: str, tolerance_seconds: int = 5) -> DataFrame:
    """Pair shop payments with provider receipts per order and report
    matched, time_mismatch, missing_provider or missing_app."""
    app = app_pay_events(spark, table_dir).groupBy("order_id").agg(F.min("change_time").alias("app_time"))
    prov = unique_receipts(spark, table_dir).groupBy("order_id").agg(F.min("paid_at").alias("provider_time"))
    j = app.join(prov, "order_id", "full")
    diff = F.abs(F.unix_micros("provider_time") - F.unix_micros("app_time"))
    status = (
        F.when(F.col("provider_time").isNull(), "missing_provider")
        .when(F.col("app_time").isNull(), "missing_app")
        .when(diff <= tolerance_seconds * 1_000_000, "matched")
        .otherwise("time_mismatch")
    )
    return j.select("order_id", status.alias("status"), "app_time", "provider_time")


def order_pay_timeout(spark: SparkSession, table_dir: str, limit_minutes: int = 15) -> DataFrame:
    """Each logged order creation with its first later payment: 'paid' when
    it came within the limit, else 'timeout' (also at end of input)."""
    chg = cdc.table_changes(log_changes(spark, table_dir), "trade_orders", ["insert", "update"])
    ev = chg.select(
        F.col("row")["order_id"].try_cast("bigint").alias("order_id"),
        "change_time",
        F.when((F.col("op") == "insert") & (F.col("row")["status"] == "1"), 1)
        .when(F.col("row")["status"] == "2", 0)
        .alias("kind"),
        "partition",
        "offset",
        "pos",
    ).where(F.col("kind").isNotNull() & F.col("order_id").isNotNull() & F.col("change_time").isNotNull())
    # Forward order is (time, kind, partition, offset, pos) with pays (kind 0)
    # before creates at the same instant, so only strictly later pays follow
    # a create.  The first later pay is an exclusive running minimum over
    # the reversed order, run through the bucketed scan so an order with a
    # long history is not sorted in one task.
    rev = ev.select(
        "*",
        (-F.unix_micros("change_time")).alias("_nt"),
        (-F.col("kind")).alias("_nk"),
        (-F.col("partition")).alias("_np"),
        (-F.col("offset")).alias("_no"),
        (-F.col("pos")).alias("_nq"),
    )
    nxt = scan(
        rev,
        ["order_id"],
        ["_nt", "_nk", "_np", "_no", "_nq"],
        bucket=F.floor(F.col("_nt") / F.lit(3600 * 1_000_000)).cast("bigint"),
        running={"next_pay": ("min", F.when(F.col("kind") == 0, F.col("change_time")))},
        exclusive=True,
    )
    creates = nxt.where(F.col("kind") == 1)
    paid = F.col("next_pay").isNotNull() & (
        F.unix_micros("next_pay") - F.unix_micros("change_time") < limit_minutes * 60 * 1_000_000
    )
    return creates.select(
        "order_id",
        F.col("change_time").alias("create_time"),
        F.when(paid, "paid").otherwise("timeout").alias("outcome"),
        F.when(paid, F.col("next_pay")).alias("pay_time"),
    )


# ---------------------------------------------------------------- joins


def order_member_join(spark: SparkSession, table_dir: str) -> DataFrame:
    """Orders of known members with the member's name and gender."""
    o = load(spark, table_dir, "trade_orders").select("order_id", "user_id")
    m = load(spark, table_dir, "members").select("user_id", "user_name", "gender")
    return o.join(m, "user_id").select("order_id", "user_id", "user_name", "gender")


def order_member_enrich_shuffle(spark: SparkSession, table_dir: str) -> DataFrame:
    """Reduce-side enrichment: every order with its member's nick, gender
    and age, or nulls.  A sort-merge join, the form that scales when both
    sides are large; adaptive execution splits a hot user's partition."""
    o = load(spark, table_dir, "trade_orders").select("order_id", "user_id")
    m = load(spark, table_dir, "members").select("user_id", "nick", "gender", "age")
    return o.join(m.hint("merge"), "user_id", "left").select("order_id", "user_id", "nick", "gender", "age")


def order_receipt_left_join(spark: SparkSession, table_dir: str) -> DataFrame:
    """Orders with each provider receipt for them, or one null-padded row."""
    o = load(spark, table_dir, "trade_orders").select("order_id", "total_money")
    p = load(spark, table_dir, "payments").select("order_id", "txn_id", "amount", "paid_at")
    return o.join(p, "order_id", "left").select("order_id", "total_money", "txn_id", "amount", "paid_at")


def fx_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rate versions with validity ``[valid_from, valid_to)``; re-published
    rows collapse and a shared time keeps the largest rate."""
    fx = load(spark, table_dir, "fx_rates").where(F.col("rate").isNotNull())
    v = fx.groupBy("currency", F.col("update_time").alias("valid_from")).agg(F.max("rate").alias("rate"))
    w = Window.partitionBy("currency").orderBy("valid_from")
    return v.withColumn("valid_to", F.lead("valid_from").over(w))


def order_fx_convert(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each order valued in CNY at the rate in force when it was created."""
    o = load(spark, table_dir, "trade_orders").select("order_id", "currency", "created_at", "total_money")
    rated = in_force(o, fx_versions(spark, table_dir), "currency", "created_at", "rate")
    return rated.select(
        "order_id", "currency", "created_at", "rate", (F.col("total_money").cast("double") * F.col("rate")).alias("amount_cny")
    )


def order_member_enrich(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each logged new order with the member's gender and age as they stood
    at the order's change time (updates at or before it applied).

    An as-of join per field, done as a running maximum over the user's
    merged stream of updates and orders (the bucketed scan), so a user with
    many orders or updates is split across tasks."""
    log = log_changes(spark, table_dir)
    orders, members = (F.col("table_name") == t for t in ("trade_orders", "members"))
    key = F.struct(*cdc.CHANGE_ORDER)

    def named(field: str, value: Column) -> Column:
        return F.when(members & F.map_contains_key("row", field), F.struct(key.alias("k"), value.alias("v")))

    wanted = (F.col("db") == cdc.DATABASE) & ((orders & (F.col("op") == "insert")) | (members & (F.col("op") == "update")))
    merged = log.where(wanted).select(
        F.col("row")["user_id"].try_cast("bigint").alias("user_id"),
        orders.cast("int").alias("kind"),
        *cdc.CHANGE_ORDER,
        F.when(orders, F.col("row")["order_id"].try_cast("bigint")).alias("order_id"),
        named("gender", F.col("row")["gender"]).alias("g"),
        named("age", F.col("row")["age"].try_cast("int")).alias("a"),
    )
    # Written once, so that the scan's two passes do not decode the log again.
    merged = materialize(merged.where("user_id is not null and (kind = 0 or order_id is not null)"))
    asof = scan(
        merged,
        ["user_id"],
        ["change_time", "kind", "partition", "offset", "pos"],
        width_seconds=3600,
        running={"g_last": ("max", "g"), "a_last": ("max", "a")},
    ).where(F.col("kind") == 1)
    m = load(spark, table_dir, "members").select("user_id", "gender", "age", F.lit(True).alias("_known"))
    j = asof.join(m, "user_id", "left")
    return j.select(
        "partition",
        "offset",
        "pos",
        "order_id",
        "user_id",
        F.when(F.col("_known"), F.when(F.col("g_last").isNotNull(), F.col("g_last.v")).otherwise(F.col("gender"))).alias("gender"),
        F.when(F.col("_known"), F.when(F.col("a_last").isNotNull(), F.col("a_last.v")).otherwise(F.col("age"))).alias("age"),
    )


def city_order_window(spark: SparkSession, table_dir: str, size_seconds: int = 600, slide_seconds: int = 5) -> DataFrame:
    """New-order money and count per city over sliding windows of change
    time (10 minutes every 5 seconds by default), batch form.  Inserts are
    totalled per 5-second pane first, so only pane totals fan out."""
    ins = order_inserts(spark, table_dir).select("area_id", "total_money", "change_time")
    h = area_hierarchy(spark, table_dir).select("district_id", "city_id", "city", "province")
    j = ins.join(h, ins.area_id == h.district_id)
    out = sliding(
        j,
        "change_time",
        size_seconds,
        slide_seconds,
        ["city_id", "city", "province"],
        {"m": F.sum("total_money"), "n": F.count(F.lit(1))},
        {"money": F.sum("m"), "order_count": F.sum("n")},
    )
    return out.select(
        "window_start",
        "window_end",
        "city_id",
        "city",
        "province",
        F.col("money").cast("decimal(18,2)").alias("money"),
        F.col("order_count").cast("bigint").alias("order_count"),
    )


# Order statuses in the shop database.
STATUS_NAMES = {1: "created", 2: "paid", 3: "shipped", 4: "done", 5: "cancelled"}


def order_status_funnel(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per UTC day of change time, the distinct orders that reached each
    status, with pay and completion rates against creations.  An order reaches
    a status when it is inserted with it or updated to it; other updates
    repeat the status and don't count.  Distinct counts per (day, status)
    combine map-side."""
    from tidemark.plans.warehouse import ORDER_TYPES, log_changes, typed_images

    ch = cdc.table_changes(log_changes(spark, table_dir, keep_old=True), "trade_orders", ["insert", "update"])
    ch = ch.where((F.col("op") == "insert") | F.map_contains_key("old", "status"))
    ch = typed_images(ch, ORDER_TYPES).where("order_id is not null and status is not null")
    day = F.to_date(F.to_utc_timestamp("change_time", F.current_timezone()))
    per = ch.groupBy(day.alias("day")).agg(
        *[F.countDistinct(F.when(F.col("status") == k, F.col("order_id"))).alias(v) for k, v in STATUS_NAMES.items()]
    )
    return per.select(
        "day",
        *STATUS_NAMES.values(),
        F.try_divide(F.col("paid"), F.col("created")).cast("double").alias("pay_rate"),
        F.try_divide(F.col("done"), F.col("created")).cast("double").alias("done_rate"),
    )


def normalized_channel(c):
    """Payment channel names compared without case or spaces."""
    return F.lower(F.regexp_replace(c, r"\s+", ""))


def late_receipt_report(spark: SparkSession, table_dir: str, threshold_seconds: int = 60) -> DataFrame:
    """Per normalized channel, the unique receipts, those received more
    than ``threshold_seconds`` after payment, the share that is late and the
    longest lag in seconds."""
    r = unique_receipts(spark, table_dir)
    lag = (F.unix_micros("received_at") - F.unix_micros("paid_at")) / F.lit(1_000_000)
    g = r.groupBy(normalized_channel(F.col("channel")).alias("channel")).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum((lag > threshold_seconds).cast("int")).cast("bigint").alias("late"),
        F.max(lag).alias("max_lag_s"),
    )
    return g.select("channel", "receipts", "late", (F.col("late") / F.col("receipts")).alias("late_share"), "max_lag_s")


def order_delivery_times(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per city, how long orders take from payment to shipping and from
    payment to completion: the median and 90th percentile in seconds
    (exact, linear interpolation), over orders whose logged images show
    both steps; the city comes from the current order table."""
    from tidemark.plans.warehouse import order_changes

    ch = order_changes(spark, table_dir, ops=("insert", "update"))
    t = F.unix_micros("change_time") / F.lit(1_000_000)
    steps = ch.groupBy("order_id").agg(
        F.min(F.when(F.col("status") == 2, t)).alias("paid"),
        F.min(F.when(F.col("status") == 3, t)).alias("shipped"),
        F.min(F.when(F.col("status") == 4, t)).alias("done"),
    )
    cur = order_replicate(spark, table_dir).select("order_id", "area_id")
    h = area_hierarchy(spark, table_dir).select("district_id", "city_id")
    j = steps.join(cur, "order_id").join(h, F.col("area_id") == F.col("district_id"))
    ship = F.when(F.col("shipped") >= F.col("paid"), F.col("shipped") - F.col("paid"))
    done = F.when(F.col("done") >= F.col("paid"), F.col("done") - F.col("paid"))
    return j.groupBy("city_id").agg(
        F.count(ship).alias("n_shipped"),
        F.percentile(ship, 0.5).alias("ship_p50_s"),
        F.percentile(ship, 0.9).alias("ship_p90_s"),
        F.count(done).alias("n_done"),
        F.percentile(done, 0.5).alias("done_p50_s"),
        F.percentile(done, 0.9).alias("done_p90_s"),
    )


def repeat_buyer_rate(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per district and UTC month of order creation, the buyers among
    current orders, those with more than one order, and their share."""
    o = order_replicate(spark, table_dir).where(F.col("area_id").isNotNull() & F.col("user_id").isNotNull())
    month = F.date_format(F.to_utc_timestamp("created_at", F.current_timezone()), "yyyy-MM")
    per_user = o.groupBy("area_id", month.alias("month"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    g = per_user.groupBy("area_id", "month").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum((F.col("n") > 1).cast("int")).cast("bigint").alias("repeat_buyers")
    )
    return g.withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))
