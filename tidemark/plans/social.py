"""Social graph, feature-point and member-deletion jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import graph
from tidemark.operators.ranking import top_n
from tidemark.sources.tables import load


def common_friends(spark: SparkSession, table_dir: str) -> DataFrame:
    """Friends in common for each pair of listed users (a < b) that has any.
    Pairs with nothing in common are not produced: listing them would mean
    enumerating every pair of users."""
    return graph.common_friends(graph.edges(load(spark, table_dir, "friend_lists")))


def friend_pair_owners(spark: SparkSession, table_dir: str) -> DataFrame:
    """For each pair of people listed together, who lists them both."""
    return graph.pair_owners(graph.edges(load(spark, table_dir, "friend_lists")))


def small_friend_lists_flat(spark: SparkSession, table_dir: str, max_size: int = 3) -> DataFrame:
    """One row per listed friend of users with at most three listed friends."""
    f = load(spark, table_dir, "friend_lists").where(F.col("friends").isNotNull() & (F.size("friends") <= max_size))
    return f.select("user_id", F.posexplode("friends").alias("p", "friend_id")).select(
        "user_id", (F.col("p") + 1).cast("int").alias("pos"), "friend_id"
    )


def label_weighted_avg(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per label, integer sum(f1 * f2) / sum(f2) truncated toward zero; null
    when the weights total zero.  Built-in sums combine map-side, which a
    Python aggregate would not."""
    p = load(spark, table_dir, "sample_points").where(
        F.col("label").isNotNull() & F.col("f1").isNotNull() & F.col("f2").isNotNull()
    )
    g = p.groupBy("label").agg(
        F.sum(F.col("f1").cast("bigint") * F.col("f2")).alias("_vw"), F.sum(F.col("f2").cast("bigint")).alias("_w")
    )
    return g.select("label", F.when(F.col("_w") != 0, F.expr("_vw div _w")).cast("bigint").alias("wavg"))


def label_top2_values(spark: SparkSession, table_dir: str, n: int = 2) -> DataFrame:
    """Per label, the n largest f1 values counting duplicates, ranked 1..n."""
    p = load(spark, table_dir, "sample_points").where(F.col("label").isNotNull() & F.col("f1").isNotNull())
    return top_n(p, ["label"], [F.col("f1").desc(), F.col("point_id")], n).select(
        "label", F.col("rank").cast("int"), "f1"
    )


def friend_cascade_delete(spark: SparkSession, table_dir: str, cascade: bool = True) -> DataFrame:
    """Members left after deleting those with gender 'unknown' and, with
    cascade, the user each deleted member's friend cell (the first listed
    friend) points to, one hop."""
    m = load(spark, table_dir, "members").select("user_id", "gender")
    targets = m.where(F.col("gender") == "unknown").select("user_id")
    deleted = targets
    if cascade:
        cell = load(spark, table_dir, "friend_lists").select("user_id", F.try_element_at("friends", F.lit(1)).alias("friend"))
        hop = targets.join(cell, "user_id").where(F.col("friend").isNotNull()).select(F.col("friend").alias("user_id"))
        deleted = targets.unionByName(hop)
    return m.join(deleted, "user_id", "left_anti").select("user_id")




def nearest_label(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each unlabelled point with the label of its nearest labelled sample
    (squared Euclidean distance on f1..f3, ties to the smaller id)."""
    from tidemark.operators.neighbors import nearest

    p = load(spark, table_dir, "sample_points")
    feats = ["f1", "f2", "f3"]
    full = F.col("f1").isNotNull() & F.col("f2").isNotNull() & F.col("f3").isNotNull()
    samples = p.where(F.col("label").isNotNull() & full)
    queries = p.where(F.col("label").isNull() & full)
    return nearest(queries, samples, feats, "point_id", "point_id", "label").select("point_id", "label", "nearest_id", "dist")
