"""Adjacency-list graph jobs as edge joins.

Friend lists are exploded into distinct ``(user, friend)`` edges once.
Pairs are then found by meeting on the shared endpoint, never with a cross
join.  The output of these jobs grows with the square of a node's degree by
definition, so pairs are never shuffled: nodes are dealt into blocks, and the
edges of two blocks travel to one task, which lists and groups their pairs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Two blocks meet in about the square of this many pairs.
BLOCK_ROWS = 400
#: So many times two blocks meet in a task, at most on average.
MEETINGS = 4


def edges(lists: DataFrame, user: str = "user_id", friends: str = "friends") -> DataFrame:
    """Distinct (user, friend) pairs; null and empty lists give none."""
    return lists.select(F.col(user).alias("u"), F.explode(friends).alias("f")).where(F.col("f").isNotNull()).distinct()


def block_pairs(rows: DataFrame, key: str, value: str, block_rows: int = BLOCK_ROWS, with_blocks: bool = False) -> DataFrame:
    """``(key, a, b)`` for every two values ``a < b`` of a key.

    Values are dealt into blocks, more of them the more pairs there are, and
    each two blocks meet in one task; the number of tasks grows with the pairs,
    so that a task does not hold more of them.  With ``with_blocks`` the blocks
    ``i`` and ``j`` of a pair are kept: all rows of a pair are in one task, and
    grouping by ``i, j, a, b`` needs no shuffle.  The pairs are counted first,
    to choose the number of blocks."""
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs = sizes.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0
    blocks = math.ceil(math.sqrt(2 * pairs) / block_rows) or 1
    own = F.pmod(F.xxhash64(value), F.lit(blocks))
    lists = rows.groupBy(key, own.alias("own")).agg(F.collect_list(value).alias("values"))
    first = lists.select(key, F.col("own").alias("i"), F.col("values").alias("xs"))
    second = lists.select(key, F.col("own").alias("j"), F.col("values").alias("ys"))
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), blocks * (blocks + 1) // 2 // MEETINGS)
    met = first.join(second, key).where(F.col("i") <= F.col("j")).repartition(tasks, "i", "j")
    listed = met.select(key, "i", "j", "ys", F.explode("xs").alias("x")).select(key, "i", "j", "x", F.explode("ys").alias("y"))
    listed = listed.where((F.col("i") < F.col("j")) | (F.col("x") < F.col("y")))
    return listed.select(key, F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), *(["i", "j"] if with_blocks else []))


def common_friends(e: DataFrame) -> DataFrame:
    """For listed users a < b with intersecting friend sets, the intersection."""
    pairs = block_pairs(e, "f", "u", with_blocks=True).groupBy("a", "b", "i", "j")
    return pairs.agg(F.array_sort(F.collect_list("f")).alias("friends")).select(F.col("a").alias("user_a"), F.col("b").alias("user_b"), "friends")


def pair_owners(e: DataFrame) -> DataFrame:
    """For each pair x < y listed together by some user, the users listing both."""
    pairs = block_pairs(e, "u", "f", with_blocks=True).groupBy("a", "b", "i", "j")
    return pairs.agg(F.array_sort(F.collect_list("u")).alias("users")).select(F.col("a").alias("friend_x"), F.col("b").alias("friend_y"), "users")
