"""Clickstream jobs: counts, event-time windows, rankings and stream joins
over ``user_actions``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import window_start
from tidemark.operators.joins import checked_broadcast, flag_followed, interval_join, not_in_anti_join
from tidemark.operators.ranking import global_row_number, top_n
from tidemark.operators.sequence import scan
from tidemark.operators.windows import cumulate, gap_sessions, shift, sliding, tumble
from tidemark.sources.tables import CLICK_ORDER, load

# Stop words dropped by the normalized search word count (whole words).
STOP_WORDS = ("a", "an", "and", "in", "of", "the", "to")

# Unicode white space as one regular-expression class (Java syntax).
WHITESPACE_RUN = r"(?U)\s+"


def actions(spark: SparkSession, table_dir: str, with_position: bool = False) -> DataFrame:
    return load(spark, table_dir, "user_actions", with_position=with_position)


# ------------------------------------------------------------ word counts


def search_queries(spark: SparkSession, table_dir: str) -> DataFrame:
    a = actions(spark, table_dir)
    return a.where((F.col("event_id") == "search") & a.info["query"].isNotNull()).select(a.info["query"].alias("q"))


def tokens(text: Column) -> Column:
    return F.explode(F.split(text, WHITESPACE_RUN))


def search_word_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Occurrences of each whitespace-separated token of the search queries
    (exact comparison).  Counting combines map-side, so a very common word
    costs one row per task before the shuffle."""
    words = search_queries(spark, table_dir).select(tokens(F.col("q")).alias("word")).where(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def clean_search_word_count(spark: SparkSession, table_dir: str, stop_words=STOP_WORDS) -> DataFrame:
    """Lower-cased words without punctuation or stop words, numbered by
    count (descending, ties by word).  The numbering runs inside count
    ranges so no task sorts the whole vocabulary."""
    cleaned = F.regexp_replace(F.lower(F.col("q")), r"(?U)[^\p{L}\p{Nd}\s]", "")
    words = (
        search_queries(spark, table_dir)
        .select(tokens(cleaned).alias("word"))
        .where((F.col("word") != "") & ~F.col("word").isin(list(stop_words)))
    )
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).withColumn("_neg_n", -F.col("n"))
    numbered = global_row_number(counts, ["_neg_n", "word"])
    return numbered.select(F.col("pos").cast("bigint"), "word", "n")


# --------------------------------------------------------------- counts


def page_pv_uv(spark: SparkSession, table_dir: str) -> DataFrame:
    """Page views and exact distinct visitors per page."""
    a = actions(spark, table_dir).where(F.col("page_id").isNotNull())
    return a.groupBy("page_id").agg(F.count(F.lit(1)).alias("pv"), F.countDistinct("guid").alias("uv"))


def ad_clicks(spark: SparkSession, table_dir: str) -> DataFrame:
    a = actions(spark, table_dir)
    return a.where(
        (F.col("event_id") == "click_ad") & a.info["province"].isNotNull() & a.info["ad_id"].isNotNull()
    ).select(a.info["province"].alias("province"), a.info["ad_id"].alias("ad_id"), "ts")


def top_ads_by_province(spark: SparkSession, table_dir: str, n: int = 3) -> DataFrame:
    """Top n ads by clicks in each province."""
    c = ad_clicks(spark, table_dir).groupBy("province", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    return top_n(c, ["province"], [F.col("clicks").desc(), F.col("ad_id")], n).select(
        "province", F.col("rank").cast("int"), "ad_id", "clicks"
    )


def top_ads_by_hour(spark: SparkSession, table_dir: str, n: int = 3) -> DataFrame:
    """Top n ads by clicks per province and UTC hour of day (dates share a bucket)."""
    c = (
        ad_clicks(spark, table_dir)
        .withColumn("hour", F.hour(F.to_utc_timestamp("ts", F.current_timezone())))
        .groupBy("province", "hour", "ad_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    return top_n(c, ["province", "hour"], [F.col("clicks").desc(), F.col("ad_id")], n).select(
        "province", "hour", F.col("rank").cast("int"), "ad_id", "clicks"
    )


def delayed_notice(spark: SparkSession, table_dir: str, delay_seconds: int = 10) -> DataFrame:
    """One notice per user and distinct fire time ts + delay, with the
    number of events that set it."""
    a = actions(spark, table_dir)
    return a.groupBy("guid", shift(F.col("ts"), delay_seconds).alias("fire_time")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def observed_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows seen per event type plus a '*' total (one aggregate with a
    grand-total grouping set)."""
    a = actions(spark, table_dir)
    r = a.rollup("event_id").agg(F.count(F.lit(1)).alias("n"), F.grouping("event_id").alias("_g"))
    return r.select(F.when(F.col("_g") == 1, F.lit("*")).otherwise(F.col("event_id")).alias("event_id"), "n")


# Routing rules in order; the first match wins, anything else is 'main'.
def route_of(info: Column) -> Column:
    return (
        F.when(F.col("event_id") == "login_fail", "security")
        .when(F.col("event_id") == "click_ad", "ads")
        .when(info["order_id"].isNotNull(), "orders")
        .otherwise("main")
    )


def action_routes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each row tagged with its exclusive route."""
    a = actions(spark, table_dir)
    return a.select("guid", "event_id", "ts", route_of(a.info).alias("route"))


def repeat_event_counts(spark: SparkSession, table_dir: str, chunk: int = 100_000) -> DataFrame:
    """Per (user, event) count expanded back into one row per occurrence,
    each with a score in [10, 100) that is a hash of (guid, event, idx), so
    every run and retry agrees.  A huge count is first cut into chunks that
    are spread over tasks before the rows are generated."""
    c = actions(spark, table_dir).groupBy("guid", "event_id").agg(F.count(F.lit(1)).alias("cnt"))
    chunks = c.select(
        "guid", "event_id", "cnt", F.explode(F.sequence(F.lit(0), F.floor((F.col("cnt") - 1) / chunk).cast("bigint"))).alias("_c")
    ).repartition("guid", "event_id", "_c")
    lo = F.col("_c") * chunk + 1
    hi = F.least(F.col("cnt"), (F.col("_c") + 1) * chunk)
    rows = chunks.select("guid", "event_id", F.explode(F.sequence(lo, hi)).alias("idx"))
    return rows.select(
        "guid",
        "event_id",
        F.col("idx").cast("int").alias("idx"),
        (F.lit(10) + F.pmod(F.xxhash64("guid", "event_id", "idx"), F.lit(90))).cast("int").alias("score"),
    )


def click_city_enrich_broadcast(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ad clicks with the name of the area their city code points to; the
    area table is broadcast after a row-count check."""
    a = actions(spark, table_dir)
    clicks = a.where(F.col("event_id") == "click_ad").select(
        "guid", "ts", a.info["city"].try_cast("bigint").alias("city_id")
    )
    areas = load(spark, table_dir, "areas").select(F.col("area_id").alias("city_id"), F.col("name").alias("city_name"))
    return clicks.join(checked_broadcast(areas), "city_id", "left").select("guid", "ts", "city_id", "city_name")


# ---------------------------------------------------------- time windows


def user_hourly_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Events per user per UTC hour."""
    t = tumble(actions(spark, table_dir), "ts", 3600)
    return t.groupBy("window_start", "window_end", "guid").agg(F.count(F.lit(1)).alias("n_events"))


def arrival_time_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Events per type per one-minute window of arrival time."""
    t = tumble(actions(spark, table_dir), "recv_ts", 60)
    return t.groupBy("window_start", "window_end", "event_id").agg(F.count(F.lit(1)).alias("n_events"))


def window_uv(spark: SparkSession, table_dir: str) -> DataFrame:
    """Page views and exact distinct visitors per 10-second window."""
    t = tumble(actions(spark, table_dir), "ts", 10)
    return t.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("pv"), F.countDistinct("guid").alias("uv"))


def window_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per user and 10-second window: count, first and last event time."""
    t = tumble(actions(spark, table_dir), "ts", 10)
    return t.groupBy("guid", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n_events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def approx_hourly_uv(spark: SparkSession, table_dir: str, lg_k: int = 14) -> DataFrame:
    """Exact views and approximate distinct users per hour from mergeable
    HyperLogLog sketches (relative error about 0.8% with lg_k = 14; small
    counts are held exactly)."""
    t = tumble(actions(spark, table_dir), "ts", 3600)
    s = t.groupBy("window_start").agg(F.count(F.lit(1)).alias("pv"), F.hll_sketch_agg("guid", lg_k).alias("sketch"))
    return s.select("window_start", "pv", F.hll_sketch_estimate("sketch").cast("double").alias("uv_approx"))


def hourly_uv_sketches(spark: SparkSession, table_dir: str, lg_k: int = 14) -> DataFrame:
    """The stored form: one sketch per hour, to merge into days with ``hll_union_agg``."""
    t = tumble(actions(spark, table_dir), "ts", 3600)
    return t.groupBy("window_start").agg(F.count(F.lit(1)).alias("pv"), F.hll_sketch_agg("guid", lg_k).alias("sketch"))


def window_top_users(spark: SparkSession, table_dir: str, n: int = 2) -> DataFrame:
    """Top n users by events in each 10-minute window."""
    t = tumble(actions(spark, table_dir), "ts", 600)
    c = t.groupBy("window_start", "window_end", "guid").agg(F.count(F.lit(1)).alias("n_events"))
    return top_n(c, ["window_start"], [F.col("n_events").desc(), F.col("guid")], n).select(
        "window_start", "window_end", F.col("rank").cast("int"), "guid", "n_events"
    )


def window_top_rows(spark: SparkSession, table_dir: str, n: int = 2) -> DataFrame:
    """Each user's n longest events per 10-minute window."""
    a = actions(spark, table_dir, with_position=True).where(F.col("duration_ms").isNotNull())
    t = tumble(a, "ts", 600)
    ranked = top_n(
        t, ["guid", "window_start"], [F.col("duration_ms").desc(), *[F.col(c) for c in CLICK_ORDER]], n
    )
    return ranked.select("guid", "window_start", F.col("rank").cast("int"), "ts", "event_id", "duration_ms")


def hot_pages(spark: SparkSession, table_dir: str, n: int = 2) -> DataFrame:
    """Top n pages by events in 10-second windows sliding every 5 seconds."""
    a = actions(spark, table_dir).where(F.col("page_id").isNotNull())
    c = sliding(a, "ts", 10, 5, ["page_id"], {"c": F.count(F.lit(1))}, {"n_events": F.sum("c")})
    return top_n(c, ["window_start"], [F.col("n_events").desc(), F.col("page_id")], n).select(
        "window_start", "window_end", F.col("rank").cast("int"), "page_id", F.col("n_events").cast("bigint")
    )


def page_top_event_avg(spark: SparkSession, table_dir: str, n: int = 2) -> DataFrame:
    """Per page and 30-second window sliding by 10 seconds, the n event
    types with the highest mean duration."""
    a = actions(spark, table_dir).where(F.col("page_id").isNotNull() & F.col("duration_ms").isNotNull())
    s = sliding(
        a,
        "ts",
        30,
        10,
        ["page_id", "event_id"],
        {"s": F.sum("duration_ms"), "c": F.count(F.lit(1))},
        {"s": F.sum("s"), "c": F.sum("c")},
    ).withColumn("avg_ms", F.col("s") / F.col("c"))
    return top_n(s, ["page_id", "window_start"], [F.col("avg_ms").desc(), F.col("event_id")], n).select(
        "page_id", "window_start", F.col("rank").cast("int"), "event_id", "avg_ms"
    )


def page_cart_hop(spark: SparkSession, table_dir: str) -> DataFrame:
    """Add-to-cart count and dwell time per page, 30-second windows every 10 seconds."""
    a = actions(spark, table_dir).where((F.col("event_id") == "add_cart") & F.col("page_id").isNotNull())
    s = sliding(
        a,
        "ts",
        30,
        10,
        ["page_id"],
        {"n": F.count(F.lit(1)), "s": F.sum("duration_ms"), "d": F.count("duration_ms")},
        {"n": F.sum("n"), "s": F.sum("s"), "d": F.sum("d")},
    )
    return s.select(
        "window_start",
        "window_end",
        "page_id",
        F.col("n").cast("bigint").alias("n_events"),
        F.col("s").cast("bigint").alias("total_ms"),
        (F.col("s") / F.col("d")).alias("avg_ms"),
    )


def window_pv_per_uv(spark: SparkSession, table_dir: str) -> DataFrame:
    """Page views per distinct visitor, 10-second windows every 2 seconds.
    Views are counted per (pane, user) first; only those pane rows fan out."""
    a = actions(spark, table_dir).where(F.col("event_id") == "pageview")
    per_user = sliding(a, "ts", 10, 2, ["guid"], {"c": F.count(F.lit(1))}, {"c": F.sum("c")})
    w = per_user.groupBy("window_start", "window_end").agg(
        F.sum("c").cast("bigint").alias("pv"), F.count(F.lit(1)).alias("uv")
    )
    return w.select("window_start", "window_end", "pv", "uv", (F.col("pv") / F.col("uv")).alias("ratio"))


def window_max_duration(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per user and 30-second window sliding by 10 seconds: the longest
    duration and the earliest event holding it."""
    a = actions(spark, table_dir, with_position=True).where(F.col("duration_ms").isNotNull())
    holder = F.struct(
        (-F.col("duration_ms")).alias("neg"), *[F.col(c) for c in CLICK_ORDER], F.col("event_id"), F.col("duration_ms")
    )
    s = sliding(a, "ts", 30, 10, ["guid"], {"h": F.min(holder)}, {"h": F.min("h")})
    return s.select(
        "window_start",
        "window_end",
        "guid",
        F.col("h.duration_ms").alias("max_ms"),
        F.col("h.event_id").alias("event_id"),
        F.col("h.ts").alias("event_ts"),
    )


def event_cumulative_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Day-to-date event counts per type, every two minutes of event time."""
    return cumulate(actions(spark, table_dir), "ts", 120, 86400, ["event_id"]).select(
        "window_start", "window_end", "event_id", F.col("n_events").cast("bigint")
    )


def user_early_fire(spark: SparkSession, table_dir: str, size_seconds: int = 10) -> DataFrame:
    """Each user's 10-second window count so far at every event-time second."""
    a = actions(spark, table_dir)
    start = window_start("ts", size_seconds)
    sec = F.floor((F.unix_micros("ts") - F.unix_micros(start)) / F.lit(1_000_000)).cast("int")
    panes = a.groupBy("guid", start.alias("window_start"), sec.alias("_s")).agg(F.count(F.lit(1)).alias("_n"))
    ticks = panes.select("*", F.explode(F.sequence(F.lit(1), F.lit(size_seconds))).alias("_k"))
    out = ticks.groupBy("guid", "window_start", "_k").agg(
        F.sum(F.when(F.col("_s") < F.col("_k"), F.col("_n")).otherwise(0)).cast("bigint").alias("n_so_far")
    )
    return out.select(
        "guid",
        "window_start",
        shift(F.col("window_start"), size_seconds).alias("window_end"),
        shift(F.col("window_start"), F.col("_k")).alias("tick"),
        "n_so_far",
    )


def user_sessions(spark: SparkSession, table_dir: str, gap_seconds: int = 30) -> DataFrame:
    """Per-user sessions closed by a gap longer than 30 seconds."""
    a = actions(spark, table_dir, with_position=True)
    s = gap_sessions(a, ["guid"], CLICK_ORDER, gap_seconds)
    g = s.groupBy("guid", "session_no").agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("_last"),
        F.count(F.lit(1)).alias("n_events"),
        F.sum("duration_ms").cast("bigint").alias("total_ms"),
    )
    return g.select("guid", "session_start", shift(F.col("_last"), gap_seconds).alias("session_end"), "n_events", "total_ms")


def user_count_tumble(spark: SparkSession, table_dir: str, n: int = 10) -> DataFrame:
    """Per user, one row per complete block of n events in event order."""
    a = actions(spark, table_dir, with_position=True)
    r = scan(a, ["guid"], CLICK_ORDER, row_number="_rn")
    b = r.withColumn("block", F.floor((F.col("_rn") - 1) / n).cast("bigint") + 1)
    g = b.groupBy("guid", "block").agg(
        F.count(F.lit(1)).alias("_c"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("duration_ms").cast("bigint").alias("total_ms"),
    )
    return g.where(F.col("_c") == n).select("guid", "block", "first_ts", "last_ts", "total_ms")


def user_count_slide(spark: SparkSession, table_dir: str, size: int = 10, every: int = 2) -> DataFrame:
    """Per user, at every second event, totals over the last ten events.

    Running sums give prefix totals; the total of rows r-9..r is the prefix
    at r minus the prefix at r-10, looked up with an equi-join on (user,
    row number) that spreads even the busiest user over all tasks."""
    a = actions(spark, table_dir, with_position=True)
    r = scan(
        a,
        ["guid"],
        CLICK_ORDER,
        row_number="row_num",
        running={"_s": ("sum", "duration_ms"), "_d": ("count", "duration_ms")},
    ).select("guid", "row_num", "ts", "_s", "_d")
    ends = r.where(F.col("row_num") % every == 0)
    back = r.select("guid", (F.col("row_num") + size).alias("row_num"), F.col("_s").alias("_s0"), F.col("_d").alias("_d0"))
    j = ends.join(back, ["guid", "row_num"], "left")
    d = F.col("_d") - F.coalesce(F.col("_d0"), F.lit(0))
    s = F.coalesce(F.col("_s"), F.lit(0)) - F.coalesce(F.col("_s0"), F.lit(0))
    return j.select(
        "guid",
        F.col("row_num").cast("bigint"),
        F.least(F.col("row_num"), F.lit(size)).cast("int").alias("n_rows"),
        F.when(d > 0, s).cast("bigint").alias("total_ms"),
        F.col("ts").alias("last_ts"),
    )


# --------------------------------------------------------- stream joins

CART, CLICK = "add_cart", "click_ad"


def _sides(spark: SparkSession, table_dir: str, size_seconds: int = 10):
    a = actions(spark, table_dir)
    t = tumble(a, "ts", size_seconds)
    left = t.where(F.col("event_id") == CART).select("guid", "window_start", F.col("ts").alias("cart_ts"))
    right = t.where(F.col("event_id") == CLICK).select("guid", "window_start", F.col("ts").alias("click_ts"))
    return left, right


def cart_click_window_join(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every add-to-cart and ad-click pair of one user in one 10-second window."""
    left, right = _sides(spark, table_dir)
    return left.join(right, ["guid", "window_start"]).select("guid", "window_start", "cart_ts", "click_ts")


def cart_click_window_full_join(spark: SparkSession, table_dir: str) -> DataFrame:
    """Full outer form of the windowed join."""
    left, right = _sides(spark, table_dir)
    return left.join(right, ["guid", "window_start"], "full").select("guid", "window_start", "cart_ts", "click_ts")


def cart_with_click_semi(spark: SparkSession, table_dir: str) -> DataFrame:
    """Add-to-cart rows whose user clicked an ad in the same window (IN)."""
    left, right = _sides(spark, table_dir)
    return left.join(right, ["guid", "window_start"], "left_semi").select("guid", "window_start", "cart_ts")


def cart_without_click_anti(spark: SparkSession, table_dir: str) -> DataFrame:
    """Add-to-cart rows whose user clicked no ad in the window (NOT IN)."""
    left, right = _sides(spark, table_dir)
    return not_in_anti_join(left, right, "guid", ["window_start"]).select("guid", "window_start", "cart_ts")


def cart_click_cogroup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Both sides' sorted event times per user and window; empty lists allowed."""
    left, right = _sides(spark, table_dir)
    u = left.select("guid", "window_start", F.col("cart_ts").alias("ts"), F.lit(0).alias("side")).unionByName(
        right.select("guid", "window_start", F.col("click_ts").alias("ts"), F.lit(1).alias("side"))
    )
    g = u.groupBy("guid", "window_start").agg(
        F.array_sort(F.collect_list(F.when(F.col("side") == 0, F.col("ts")))).alias("cart_ts"),
        F.array_sort(F.collect_list(F.when(F.col("side") == 1, F.col("ts")))).alias("click_ts"),
    )
    return g


def order_view_interval_join(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each order submission with the same user's page views from 5 seconds
    before to 10 seconds after (inclusive)."""
    a = actions(spark, table_dir)
    orders = a.where(F.col("event_id") == "submit_order").select("guid", F.col("ts").alias("order_ts"))
    views = a.where(F.col("event_id") == "pageview").select("guid", F.col("ts").alias("view_ts"), "page_id")
    j = interval_join(orders, views, ["guid"], "order_ts", "view_ts", -5, 10)
    return j.select(orders.guid, "order_ts", "view_ts", "page_id")


def action_member_lookup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Actions of known members with the member's gender and age (batch
    form of the per-micro-batch lookup join)."""
    a = actions(spark, table_dir).select("guid", "ts", "event_id")
    m = load(spark, table_dir, "members").select(F.col("user_id").alias("guid"), "gender", "age")
    return a.join(m, "guid").select("guid", "ts", "event_id", "gender", "age")


def session_conversion(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per UTC day and entry page of a session (its first event in event
    order), the sessions, those that submitted an order and those that paid,
    with both rates.  One aggregate per session, combined map-side, then one
    per (day, entry page)."""
    a = actions(spark, table_dir, with_position=True)
    first = F.struct(*[F.col(c) for c in CLICK_ORDER], F.col("page_id"))
    s = a.groupBy("session_id").agg(
        F.min(first).alias("f"),
        F.max((F.col("event_id") == "submit_order").cast("int")).alias("ordered"),
        F.max((F.col("event_id") == "pay").cast("int")).alias("paid"),
    )
    day = F.to_date(F.to_utc_timestamp(F.col("f.ts"), F.current_timezone()))
    g = s.groupBy(day.alias("day"), F.col("f.page_id").alias("entry_page")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("ordered").cast("bigint").alias("ordering"),
        F.sum("paid").cast("bigint").alias("paying"),
    )
    return g.select(
        "day", "entry_page", "sessions", "ordering", "paying",
        (F.col("ordering") / F.col("sessions")).alias("order_rate"),
        (F.col("paying") / F.col("sessions")).alias("pay_rate"),
    )


def ad_click_to_order(spark: SparkSession, table_dir: str, within_hours: int = 24) -> DataFrame:
    """Per province and ad, the clicks and those followed by an order
    submit of the same user within the next 24 hours (strictly after the
    click, at most 24 hours later), with the rate."""
    a = actions(spark, table_dir, with_position=True)
    clicks = a.where(
        (F.col("event_id") == "click_ad") & a.info["province"].isNotNull() & a.info["ad_id"].isNotNull()
    ).select("guid", "ts", "src_file", "src_row", a.info["province"].alias("province"), a.info["ad_id"].alias("ad_id"))
    orders = a.where(F.col("event_id") == "submit_order").select("guid", "ts")
    flagged = flag_followed(clicks, orders, ["guid"], "ts", "ts", within_hours * 3600, ["src_file", "src_row"])
    g = flagged.groupBy("province", "ad_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.sum(F.col("followed").cast("int")).cast("bigint").alias("converted")
    )
    return g.withColumn("rate", F.col("converted") / F.col("clicks"))


def cart_abandonment(spark: SparkSession, table_dir: str, within_hours: int = 24) -> DataFrame:
    """Per page and UTC day, add-to-cart events and those not followed by an
    order submit of the same user within the next 24 hours, with the
    abandonment rate."""
    a = actions(spark, table_dir, with_position=True)
    carts = a.where((F.col("event_id") == "add_cart") & F.col("page_id").isNotNull()).select(
        "guid", "ts", "page_id", "src_file", "src_row"
    )
    orders = a.where(F.col("event_id") == "submit_order").select("guid", "ts")
    flagged = flag_followed(carts, orders, ["guid"], "ts", "ts", within_hours * 3600, ["src_file", "src_row"])
    day = F.to_date(F.to_utc_timestamp("ts", F.current_timezone()))
    g = flagged.groupBy("page_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("carts"), F.sum((~F.col("followed")).cast("int")).cast("bigint").alias("abandoned")
    )
    return g.withColumn("abandon_rate", F.col("abandoned") / F.col("carts"))
