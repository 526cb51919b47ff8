"""Join helpers: size-checked broadcast, time-bucketed interval joins and
SQL ``NOT IN`` semantics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

US = 1_000_000


def checked_broadcast(small: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """``broadcast(small)`` when it has at most ``max_rows`` rows, else the
    frame unchanged so Catalyst plans a shuffle join.  Costs one count of
    the small side."""
    return F.broadcast(small) if small.count() <= max_rows else small


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_ts: str,
    right_ts: str,
    lower_seconds: int,
    upper_seconds: int,
    bucket_seconds: int | None = None,
) -> DataFrame:
    """Pairs with equal keys and ``right_ts`` in ``[left_ts + lower,
    left_ts + upper]`` (both ends inclusive).

    Joining on the keys alone would pair every row of a busy key with every
    row on the other side before the time filter.  Both sides also get a
    time bucket of width ``bucket_seconds`` (default: the interval length);
    a left row is copied to the one or two buckets its interval touches, so
    the equi-join only meets nearby rows."""
    width = bucket_seconds or max(1, upper_seconds - lower_seconds)
    w = F.lit(width * US)
    lo = F.floor((F.unix_micros(F.col(left_ts)) + lower_seconds * US) / w)
    hi = F.floor((F.unix_micros(F.col(left_ts)) + upper_seconds * US) / w)
    lb = left.withColumn("_tb", F.explode(F.sequence(lo.cast("bigint"), hi.cast("bigint"))))
    rb = right.withColumn("_tb", F.floor(F.unix_micros(F.col(right_ts)) / w).cast("bigint"))
    diff = F.unix_micros(rb[right_ts]) - F.unix_micros(lb[left_ts])
    cond = [lb[k] == rb[k] for k in keys] + [lb["_tb"] == rb["_tb"], diff >= lower_seconds * US, diff <= upper_seconds * US]
    return lb.join(rb, cond).drop(lb["_tb"]).drop(rb["_tb"])


def not_in_anti_join(left: DataFrame, right: DataFrame, key: str, scope: Sequence[str]) -> DataFrame:
    """Left rows whose ``key`` is NOT IN the right side's keys of the same
    ``scope`` (e.g. a window), with SQL null rules: a null right key in a
    scope removes every left row of that scope, and a null left key never
    qualifies when the scope has any right row."""
    r_keys = right.select(*scope, key).where(F.col(key).isNotNull()).distinct()
    r_null = right.where(F.col(key).isNull()).select(*scope).distinct()
    r_any = right.select(*scope).distinct()
    kept = left.join(r_keys, [*scope, key], "left_anti").join(r_null, list(scope), "left_anti")
    null_left = kept.where(F.col(key).isNull()).join(r_any, list(scope), "left_anti")
    return kept.where(F.col(key).isNotNull()).unionByName(null_left)




def flag_followed(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_ts: str,
    right_ts: str,
    within_seconds: int,
    id_cols: Sequence[str],
    out: str = "followed",
) -> DataFrame:
    """Add ``out``: whether some right row with equal keys comes strictly
    after the left row and at most ``within_seconds`` later.  ``id_cols``
    identify left rows.  A semi join on (keys, time bucket) with each left
    row in the one or two buckets its interval touches, so a busy key meets
    only nearby rows; the flag then joins back on the row identity."""
    span = within_seconds * US
    w = F.lit(span)
    lb = left.select(*keys, *id_cols, left_ts).withColumn(
        "_tb",
        F.explode(
            F.sequence(
                F.floor(F.unix_micros(left_ts) / w).cast("bigint"),
                F.floor((F.unix_micros(left_ts) + span) / w).cast("bigint"),
            )
        ),
    )
    rb = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.col(right_ts).alias("_r_ts")).withColumn(
        "_r_tb", F.floor(F.unix_micros("_r_ts") / w).cast("bigint")
    )
    diff = F.unix_micros("_r_ts") - F.unix_micros(lb[left_ts])
    cond = [lb[k] == F.col(f"_r_{k}") for k in keys] + [lb["_tb"] == F.col("_r_tb"), diff > 0, diff <= span]
    hit = lb.join(rb, cond, "left_semi").select(*id_cols).distinct().withColumn(out, F.lit(True))
    return left.join(hit, list(id_cols), "left").withColumn(out, F.coalesce(F.col(out), F.lit(False)))
