"""Ordered per-user and whole-stream jobs: previous and running values,
event patterns, watermarks and late data, and timers.

Every ordered job runs on ``operators.sequence``: per-key sequences are cut
into time buckets, scanned locally, and stitched with a carry over bucket
summaries, so a crawler account with a large share of all rows does not
land in one task.  Only the session history, whose output dwarfs its rows,
gathers a session first and then spreads what is written.  Clickstream event order is ``(ts, recv_ts, file
position)``; arrival order is ``(recv_ts, file position)``."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import window_start
from tidemark.operators.sequence import BUCKET, scan, with_context
from tidemark.operators.timers import periodic_fires, reminder_fires
from tidemark.operators.windows import shift
from tidemark.sources.tables import ARRIVAL_ORDER, CLICK_ORDER, load

US = 1_000_000


def actions(spark: SparkSession, table_dir: str) -> DataFrame:
    return load(spark, table_dir, "user_actions", with_position=True)


def _order_struct(cols=CLICK_ORDER):
    return F.struct(*[F.col(c) for c in cols])


# ------------------------------------------------------ previous / running


def with_previous_event(spark: SparkSession, table_dir: str) -> DataFrame:
    """'previous event:CURRENT EVENT' per user (empty before the first)."""
    s = scan(actions(spark, table_dir), ["guid"], CLICK_ORDER, prev={"_prev": "event_id"})
    return s.select("guid", "ts", F.concat(F.coalesce("_prev", F.lit("")), F.lit(":"), F.upper("event_id")).alias("value"))


def session_event_history(spark: SparkSession, table_dir: str, piece_rows: int = 1000) -> DataFrame:
    """Per session, after each event, the comma-joined event names so far.

    Rows are shuffled once, by session, and a running list gives the
    histories.  The output grows with the square of a session's length, so
    sessions of more than ``piece_rows`` events are cut into pieces of that many,
    which are spread over tasks.  Events without a time come first in the
    histories of others and have no row of their own."""
    w = Window.partitionBy("session_id").orderBy(*[F.col(c) for c in CLICK_ORDER])
    events = actions(spark, table_dir).where(F.col("session_id").isNotNull()).select(
        "session_id",
        "event_id",
        *CLICK_ORDER,
        F.row_number().over(w).cast("bigint").alias("n"),
        F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_size"),
    )
    so_far = F.collect_list("event_id").over(w.rowsBetween(Window.unboundedPreceding, 0))
    short = events.where(F.col("_size") <= piece_rows).select("session_id", "ts", "n", F.array_join(so_far, ",").alias("history"))
    long = _history_by_pieces(events.where(F.col("_size") > piece_rows), piece_rows)
    return short.unionByName(long).where(F.col("ts").isNotNull())


def _history_by_pieces(events: DataFrame, piece_rows: int) -> DataFrame:
    """Histories of numbered events.  A session's events fit in a row, as its
    last history does; each piece of them travels with the text before it."""
    sessions = events.groupBy("session_id").agg(F.sort_array(F.collect_list(F.struct("n", "ts", "event_id"))).alias("_all"))
    starts = F.sequence(F.lit(0), F.size("_all") - 1, F.lit(piece_rows))
    cut = sessions.select("session_id", "_all", F.explode(starts).alias("_start"))
    names = F.slice("_all", F.lit(1), F.col("_start"))["event_id"]
    pieces = cut.select(
        "session_id",
        "_start",
        F.when(F.exists(names, lambda e: e.isNotNull()), F.array_join(names, ",")).alias("_before"),
        F.slice("_all", F.col("_start") + 1, F.lit(piece_rows)).alias("_events"),
    )
    # A piece is small next to its histories, so the number of tasks must not
    # follow from the size of the pieces.
    tasks = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = pieces.repartition(tasks, "session_id", "_start").select("*", F.posexplode("_events").alias("_at", "_event"))
    history = F.concat_ws(",", "_before", F.slice(F.col("_events.event_id"), F.lit(1), F.col("_at") + 1))
    return rows.select("session_id", "_event.ts", "_event.n", history.alias("history"))


def session_recent_history(spark: SparkSession, table_dir: str, ttl_seconds: int = 4, width_seconds: int = 60) -> DataFrame:
    """As the session history, but an element expires ``ttl_seconds`` after
    its event time.  Each row needs only the last few seconds, so rows are
    bucketed by time with the tail of the previous bucket copied in as
    context, and a bounded range window does the rest."""
    a = with_context(actions(spark, table_dir), "ts", width_seconds, lookback_seconds=ttl_seconds)
    a = a.withColumn("_t", F.unix_micros("ts"))
    w = (
        Window.partitionBy("session_id", BUCKET)
        .orderBy("_t")
        .rangeBetween(-(ttl_seconds * US - 1), 0)
    )
    me = _order_struct()
    items = F.collect_list(F.struct(_order_struct().alias("o"), F.col("event_id").alias("e"))).over(w)
    kept = a.select("session_id", "ts", "_primary", me.alias("_me"), items.alias("_items")).where("_primary")
    hist = F.transform(
        F.array_sort(F.filter("_items", lambda x: x["o"] <= F.col("_me"))), lambda x: x["e"]
    )
    return kept.select("session_id", "ts", F.array_join(hist, ",").alias("history"))


def running_duration_sum(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per user, the rolling sum of durations, one row per event with a duration."""
    a = actions(spark, table_dir).where(F.col("duration_ms").isNotNull())
    s = scan(a, ["guid"], CLICK_ORDER, running={"running_ms": ("sum", "duration_ms")})
    return s.select("guid", "ts", "duration_ms", F.col("running_ms").cast("bigint"))


def running_max_duration(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per user, the earliest event holding the longest duration so far."""
    a = actions(spark, table_dir).where(F.col("duration_ms").isNotNull())
    holder = F.struct(
        (-F.col("duration_ms")).alias("neg"), _order_struct().alias("o"), F.col("duration_ms").alias("d"),
        F.col("event_id").alias("e"), F.col("ts").alias("t"),
    )
    s = scan(a, ["guid"], CLICK_ORDER, running={"_h": ("min", holder)})
    return s.select("guid", "ts", F.col("_h.d").alias("max_ms"), F.col("_h.e").alias("max_event_id"), F.col("_h.t").alias("max_ts"))


def every_nth_average(spark: SparkSession, table_dir: str, n: int = 5) -> DataFrame:
    """On every n-th event with a duration, the integer mean of all so far."""
    a = actions(spark, table_dir).where(F.col("duration_ms").isNotNull())
    s = scan(a, ["guid"], CLICK_ORDER, row_number="n", running={"running_sum": ("sum", "duration_ms")})
    return s.where(F.col("n") % n == 0).select(
        "guid",
        F.col("n").cast("bigint"),
        F.col("running_sum").cast("bigint"),
        F.expr("running_sum div n").cast("bigint").alias("avg_ms"),
    )


def running_distinct_users(spark: SparkSession, table_dir: str, width_seconds: int = 60) -> DataFrame:
    """After each event of the whole stream, the number of distinct users so
    far: first occurrences are marked per user, then counted along the
    global order through time buckets (never one task for the table)."""
    a = scan(actions(spark, table_dir), ["guid"], CLICK_ORDER, row_number="_rn")
    first = a.withColumn("_first", F.when(F.col("_rn") == 1, 1).otherwise(0))
    s = scan(first, [], CLICK_ORDER, width_seconds=width_seconds, running={"n_users": ("sum", "_first")})
    return s.select("guid", "ts", F.col("n_users").cast("bigint"))


def running_top_user(spark: SparkSession, table_dir: str, width_seconds: int = 60) -> DataFrame:
    """After each event, the user with the most events so far; a tie goes to
    the user who reached that count most recently.  Each user's count only
    rises at its own rows, so the leader is a running maximum of
    (count at the row, row position) over the global order."""
    a = scan(actions(spark, table_dir), ["guid"], CLICK_ORDER, row_number="_cnt")
    best = F.struct(F.col("_cnt").alias("c"), _order_struct().alias("o"), F.col("guid").alias("g"))
    s = scan(a, [], CLICK_ORDER, width_seconds=width_seconds, running={"_lead": ("max", best)})
    return s.select("ts", "guid", F.col("_lead.g").alias("leader"), F.col("_lead.c").cast("bigint").alias("leader_count"))


# ------------------------------------------------------------- patterns


def login_fail_pairs(spark: SparkSession, table_dir: str, within_seconds: int = 5) -> DataFrame:
    """Adjacent login failures of a user less than 5 seconds apart
    (overlapping pairs all count)."""
    a = actions(spark, table_dir).where(F.col("event_id").isin("login_ok", "login_fail"))
    s = scan(a, ["guid"], CLICK_ORDER, prev={"_pe": "event_id", "_pt": "ts"})
    hit = (
        (F.col("event_id") == "login_fail")
        & (F.col("_pe") == "login_fail")
        & (F.unix_micros("ts") - F.unix_micros("_pt") < within_seconds * US)
    )
    return s.where(hit).select("guid", F.col("_pt").alias("first_ts"), F.col("ts").alias("second_ts"))


def click_then_order(spark: SparkSession, table_dir: str, within_seconds: int = 5) -> DataFrame:
    """An ad click directly followed by an order submit within 5 seconds
    matches; another event within the limit ends the attempt silently;
    otherwise the click times out."""
    s = scan(actions(spark, table_dir), ["guid"], CLICK_ORDER, following={"_ne": "event_id", "_nt": "ts"})
    clicks = s.where(F.col("event_id") == "click_ad")
    soon = F.col("_nt").isNotNull() & (F.unix_micros("_nt") - F.unix_micros("ts") < within_seconds * US)
    outcome = F.when(soon & (F.col("_ne") == "submit_order"), "matched").when(~soon, "timeout")
    return clicks.select(
        "guid",
        F.col("ts").alias("click_ts"),
        outcome.alias("outcome"),
        F.when(soon & (F.col("_ne") == "submit_order"), F.col("_nt")).alias("order_ts"),
    ).where(F.col("outcome").isNotNull())


def frequent_payer(spark: SparkSession, table_dir: str, n: int = 5, within_hours: int = 24) -> DataFrame:
    """Per user and starting payment, the number of qualifying ends of "n
    payments within 24 hours"; starts with fewer than n give nothing."""
    a = actions(spark, table_dir).where(F.col("event_id") == "pay")
    span = within_hours * 3600
    b = with_context(a, "ts", span, lookahead_seconds=span).withColumn("_t", F.unix_micros("ts"))
    ahead = Window.partitionBy("guid", BUCKET).orderBy("_t").rangeBetween(0, span * US - 1)
    peers = Window.partitionBy("guid", BUCKET, "_t").orderBy(*[F.col(c) for c in CLICK_ORDER])
    # rows at the same instant but earlier in event order sit in the range
    # frame too; they are not "from s onward"
    c = b.select(
        "guid", "ts", "_primary",
        (F.count(F.lit(1)).over(ahead) - (F.row_number().over(peers) - 1)).alias("c"),
    ).where("_primary")
    return c.where(F.col("c") >= n).select("guid", F.col("ts").alias("start_ts"), (F.col("c") - (n - 1)).cast("bigint").alias("matches"))


def login_fail_alerts(spark: SparkSession, table_dir: str, threshold: int = 3) -> DataFrame:
    """The third and every later consecutive login failure of a user."""
    a = actions(spark, table_dir)
    r = scan(a, ["guid"], CLICK_ORDER, row_number="_rn")
    reset = r.withColumn("_reset", F.when(F.col("event_id") != "login_fail", F.col("_rn")))
    s = scan(reset, ["guid"], CLICK_ORDER, running={"_last_reset": ("max", "_reset")})
    streak = F.col("_rn") - F.coalesce(F.col("_last_reset"), F.lit(0))
    return s.where((F.col("event_id") == "login_fail") & (streak >= threshold)).select(
        "guid", "ts", streak.cast("bigint").alias("streak")
    )


# Rules in publish order: (in force from, first action, second action).
DEFAULT_RULES = (
    (_dt.datetime(2026, 6, 1, tzinfo=_dt.timezone.utc), "login_ok", "logout"),
    (_dt.datetime(2026, 6, 15, tzinfo=_dt.timezone.utc), "add_cart", "submit_order"),
)


def rule_table(spark: SparkSession, rules=DEFAULT_RULES) -> DataFrame:
    """Rules with validity ranges: each new rule replaces the last."""
    rows = []
    for i, (start, first, second) in enumerate(rules):
        end = rules[i + 1][0] if i + 1 < len(rules) else None
        rows.append((start, end, first, second))
    return spark.createDataFrame(rows, "valid_from timestamp, valid_to timestamp, first string, second string")


def action_rule_match(spark: SparkSession, table_dir: str, rules=DEFAULT_RULES) -> DataFrame:
    """Each user's (previous, current) action pair matching the rule in force."""
    s = scan(actions(spark, table_dir), ["guid"], CLICK_ORDER, prev={"prev_event": "event_id"}).where(
        F.col("prev_event").isNotNull()
    )
    r = rule_table(spark, rules)
    cond = (
        (s["ts"] >= r["valid_from"])
        & (r["valid_to"].isNull() | (s["ts"] < r["valid_to"]))
        & (s["prev_event"] == r["first"])
        & (s["event_id"] == r["second"])
    )
    # the rule table is a parameter of a handful of rows
    return s.join(F.broadcast(r), cond).select("guid", "ts", "prev_event", "event_id")


# ---------------------------------------------- watermarks and lateness


def with_watermark_before(df: DataFrame, delay_seconds: int, width_seconds: int = 60) -> DataFrame:
    """Add ``watermark``: the greatest event time among rows that arrived
    strictly earlier (arrival order), minus the allowed disorder; null for
    the first row.  An exclusive running max over the whole stream, done in
    arrival-time buckets."""
    s = scan(df, [], ARRIVAL_ORDER, width_seconds=width_seconds, running={"_mx": ("max", "ts")}, exclusive=True)
    return s.withColumn("watermark", shift(F.col("_mx"), -delay_seconds)).drop("_mx")


def watermark_trace(spark: SparkSession, table_dir: str, delay_seconds: int = 2) -> DataFrame:
    """Each arriving event with the watermark in force when it arrived."""
    s = with_watermark_before(actions(spark, table_dir), delay_seconds)
    return s.select(
        "guid", "event_id", "ts", "recv_ts", "watermark",
        F.coalesce(F.col("ts") < F.col("watermark"), F.lit(False)).alias("is_late"),
    )


def classified_page_rows(spark: SparkSession, table_dir: str, size_seconds=10, delay_seconds=2, grace_seconds=60) -> DataFrame:
    a = actions(spark, table_dir).where(F.col("page_id").isNotNull())
    s = with_watermark_before(a, delay_seconds)
    ws = window_start("ts", size_seconds)
    s = s.withColumn("window_start", ws).withColumn("window_end", shift(ws, size_seconds))
    wm = F.unix_micros("watermark")
    end = F.unix_micros("window_end")
    return s.withColumn("_dropped", F.coalesce(end + grace_seconds * US <= wm, F.lit(False))).withColumn(
        "_late", F.coalesce(end <= wm, F.lit(False))
    )


def late_window_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per page and 10-second window: the final count after corrections by
    late rows within the 60-second grace period, and the number of late rows."""
    c = classified_page_rows(spark, table_dir).where(~F.col("_dropped"))
    return c.groupBy("page_id", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("final_count"), F.sum(F.col("_late").cast("int")).cast("bigint").alias("n_late")
    )


def expired_window_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows whose window had expired when they arrived (side output)."""
    c = classified_page_rows(spark, table_dir).where(F.col("_dropped"))
    return c.select("guid", "page_id", "event_id", "ts", "recv_ts", "window_end", "watermark")


# ---------------------------------------------------------------- timers


def periodic_user_count(spark: SparkSession, table_dir: str, delay_seconds: int = 10) -> DataFrame:
    """Event-time timer chain per user: a row arms a timer if none is
    pending; the timer reports the user's lifetime count."""
    events = load(spark, table_dir, "user_actions").select(F.col("guid").alias("key"), F.unix_micros("ts").alias("t"))
    fires = periodic_fires(events, delay_seconds)
    return fires.select(F.col("key").alias("guid"), F.timestamp_micros("fire_us").alias("fire_time"), F.col("n").alias("lifetime_count"))


def payment_reminder(spark: SparkSession, table_dir: str, delay_seconds: int = 30) -> DataFrame:
    """Reminders 30 seconds after each order submit, unless a payment cancels
    the most recent pending one first."""
    a = actions(spark, table_dir).where(F.col("event_id").isin("submit_order", "pay"))
    events = a.select(F.col("guid").alias("key"), F.unix_micros("ts").alias("t"), (F.col("event_id") == "submit_order").alias("is_submit"), *CLICK_ORDER)
    fires = reminder_fires(events, _order_struct(), delay_seconds)
    return fires.select(
        F.col("key").alias("guid"),
        F.timestamp_micros("submit_us").alias("submit_ts"),
        F.timestamp_micros(F.col("submit_us") + delay_seconds * US).alias("remind_at"),
    )
