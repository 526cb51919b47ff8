"""A key holding a third of all rows must not land in one task.

The rows are made up for the test: one hot key with a third of the rows
spread over a day, and many light keys."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators.graph import block_pairs
from tidemark.operators.sequence import scan

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def test_hot_key_is_spread_over_partitions(spark):
    n = 30000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 997 + 100).alias("k"),
        F.timestamp_micros(F.lit(int(T0.timestamp() * 1_000_000)) + F.col("id") * 2_880_000).alias("ts"),
        F.col("id"),
    )
    prev = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = scan(df, ["k"], ["ts", "id"], width_seconds=3600, row_number="rn", running={"s": ("sum", "id")})
        per_task = out.where(F.col("k") == 7).groupBy(F.spark_partition_id().alias("p")).count().collect()
        hot = n // 3
        assert max(r["count"] for r in per_task) < hot / 2
        # and the numbering is still exact across the spread
        rn = out.where(F.col("k") == 7).agg(F.min("rn"), F.max("rn"), F.countDistinct("rn")).first()
        assert tuple(rn) == (1, hot, hot)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", prev)


def test_pairs_of_a_busy_node_are_shared_by_tasks(spark):
    # Made up: one node with 300 neighbours, and some with a few.
    edges = [(0, n) for n in range(300)] + [(k, n) for k in range(1, 9) for n in range(k)]
    rows = spark.createDataFrame(edges, "u bigint, f bigint")
    want = {(u, x, y) for u, x in edges for v, y in edges if u == v and x < y}
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        pairs = block_pairs(rows, "u", "f", block_rows=50)
        found = pairs.collect()
        assert len(found) == len(want) and {tuple(r) for r in found} == want
        assert pairs.where("u = 0").select(F.spark_partition_id()).distinct().count() > 3
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
