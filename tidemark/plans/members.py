"""Jobs about members: wide profiles, buyer segments, app retention, and the
exchange of the member table as delimited text."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.records import log_payload
from tidemark.plans.records import with_log_date
from tidemark.plans.reports import SOLD, utc_date, valued_orders
from tidemark.plans.warehouse import MEMBER_TYPES, member_profile_upsert
from tidemark.session import materialize, scratch_path
from tidemark.sources.files import csv_dialect_scan, csv_dialect_write
from tidemark.sources.tables import load, written

SEGMENTS = 4
#: Clustering starts from this many seeds and keeps the tightest result.
SEGMENT_SEEDS = 5
#: Costs this close, relative to the least, are the same.
SAME_COST = 1e-6


def buyer_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per buyer: number of orders, latest order and spending in CNY."""
    return valued_orders(spark, table_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.max("created_at").alias("last_order_at"),
        F.sum(F.when(F.col("status").isin(*SOLD), F.col("amount_cny"))).alias("spend_cny"),
    )


def visit_totals(actions: DataFrame) -> DataFrame:
    """Per user: sessions, active days, latest visit and the page with the most
    rows.  Rows are counted per page first, so a busy user is a few rows by
    the time one task sees them all."""
    visits = actions.groupBy("guid").agg(
        F.countDistinct("session_id").alias("n_sessions"),
        F.countDistinct(utc_date("ts")).alias("n_active_days"),
        F.max("ts").alias("last_seen_at"),
    )
    pages = actions.where("page_id is not null").groupBy("guid", "page_id").agg(F.count(F.lit(1)).alias("n"))
    top = pages.groupBy("guid").agg(F.min(F.struct(-F.col("n"), "page_id"))["page_id"].alias("top_page"))
    return visits.join(top, "guid", "left").withColumnRenamed("guid", "user_id")


def member_activity_profile(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """One wide row per member, also for members who did nothing: current
    profile, orders, spending, visits and favourite page, written as a table."""
    profiles = (
        member_profile_upsert(spark, table_dir)
        .select("user_id", "gender", "age", "area_id")
        .join(buyer_totals(spark, table_dir), "user_id", "left")
        .join(visit_totals(load(spark, table_dir, "user_actions")), "user_id", "left")
        .na.fill(0, ["n_orders", "n_sessions", "n_active_days"])
    )
    columns = ["n_orders", "last_order_at", "spend_cny", "n_sessions", "n_active_days", "last_seen_at", "top_page"]
    return written(profiles.select("user_id", "gender", "age", "area_id", *columns), out or scratch_path(spark, "profiles"))


def segmented(buyers: DataFrame, columns: list[str], segments: int = SEGMENTS) -> DataFrame:
    """Add ``segment``, a k-means group over the logarithms of ``columns``, each
    scaled to mean 0 and deviation 1.  Rows are dealt and sorted by
    ``user_id`` so that a second run starts from the same points, and groups
    are numbered in the order of their centres."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    logs = {c: F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in columns}
    stats = buyers.agg(*(f(x).alias(f"{n}_{c}") for c, x in logs.items() for n, f in (("mean", F.avg), ("dev", F.stddev_pop)))).first()
    if stats[0] is None:
        return buyers.withColumn("segment", F.lit(None).cast("int"))
    scaled = [
        ((x - stats[f"mean_{c}"]) / stats[f"dev_{c}"] if stats[f"dev_{c}"] > 1e-9 else F.lit(0.0)).alias(f"_{c}") for c, x in logs.items()
    ]
    parts = int(buyers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = buyers.select("*", *scaled).repartition(parts, "user_id").sortWithinPartitions("user_id")
    points = materialize(VectorAssembler(inputCols=[f"_{c}" for c in columns], outputCol="_point").transform(dealt))
    models = [
        KMeans(k=segments, seed=seed, initSteps=5, maxIter=50, tol=1e-6, featuresCol="_point", predictionCol="segment").fit(points)
        for seed in range(SEGMENT_SEEDS)
    ]
    costs = [model.summary.trainingCost for model in models]
    # Sums over tasks differ in their last digits from run to run, so nearly equal costs are ties.
    best = models[next(i for i, cost in enumerate(costs) if cost <= min(costs) * (1 + SAME_COST) + SAME_COST)]
    centres = [tuple(round(float(x), 6) for x in centre) for centre in best.clusterCenters()]
    number = F.lit(None).cast("int")
    for place, centre in enumerate(sorted(range(len(centres)), key=lambda c: centres[c])):
        number = F.when(F.col("segment") == centre, place).otherwise(number)
    return best.transform(points).select(*buyers.columns, number.cast("int").alias("segment"))


def member_segments(spark: SparkSession, table_dir: str) -> DataFrame:
    """Buyers in four groups of similar recency, frequency and spending."""
    buyers = materialize(buyer_totals(spark, table_dir).withColumn("last", F.unix_micros("last_order_at")))
    newest = buyers.agg(F.max("last")).first()[0]
    buyers = buyers.where("user_id is not null and last is not null").select(
        "user_id",
        ((F.lit(newest) - F.col("last")) / F.lit(86_400_000_000)).cast("double").alias("recency_days"),
        "n_orders",
        F.coalesce("spend_cny", F.lit(0.0)).alias("spend_cny"),
    )
    return segmented(buyers, ["recency_days", "n_orders", "spend_cny"])


def retention(logs: DataFrame) -> DataFrame:
    """From app start lines: per first day of use and days later, how many
    of the members who started that day were active."""
    starts = with_log_date(logs).where("logtype = 'start' and logtime <> 'Unknown'")
    uid = F.get_json_object(log_payload(F.col("line")), "$.attr.uid")
    active = starts.select(uid.alias("uid"), F.to_date("logtime").alias("day")).where("uid <> ''").distinct()
    active = active.withColumn("first_date", F.min("day").over(Window.partitionBy("uid")))
    counts = active.groupBy("first_date", F.date_diff("day", "first_date").alias("days_later")).agg(F.count(F.lit(1)).alias("active_members"))
    # Every member is active on their first day.
    started = F.max(F.when(F.col("days_later") == 0, F.col("active_members"))).over(Window.partitionBy("first_date"))
    return counts.select(
        "first_date", "days_later", started.alias("new_members"), "active_members", (F.col("active_members") / started).alias("retention")
    )


def app_member_retention(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many members who first opened the app on a day came back later."""
    return retention(load(spark, table_dir, "app_logs"))


def member_csv_exchange(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Write the member table as delimited text for partners and read it back.
    Lines that do not fit the columns are set aside in ``out/malformed``."""
    out = out or scratch_path(spark, "member_exchange")
    csv_dialect_write(load(spark, table_dir, "members").select(*MEMBER_TYPES), os.path.join(out, "members"))
    good, bad = csv_dialect_scan(spark, os.path.join(out, "members"), ", ".join(f"{c} {t}" for c, t in MEMBER_TYPES.items()))
    bad.write.parquet(os.path.join(out, "malformed"))
    return good
