"""Ordered scans per key (or over a whole table) that never put one key in
one task.

Running totals, row numbers, previous and next rows are usually written as
window functions partitioned by the key.  That sends every row of a key to
one task, and on clickstream data one crawler account holds a large share of
all rows.  ``scan`` instead cuts each key's sequence into time buckets:

1. a window partitioned by ``(key, bucket)`` computes the local running
   values, row numbers and neighbours;
2. an aggregate (combined map-side) summarises each ``(key, bucket)``: row
   count, totals, extremes, first and last row;
3. a window over that summary, partitioned by key only, carries totals and
   boundary rows across buckets.  It holds one row per non-empty bucket, so
   even the hottest key is small there;
4. one join on ``(key, bucket)`` brings the carry back; the large side is
   already partitioned on those columns, so it is not shuffled again.

The ``order`` columns must start with the time column the buckets come
from, so bucket order agrees with row order.  The bucket width bounds the
work of one task on a hot key: it holds one bucket of that key's rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize

BUCKET = "_bucket"
RANGE = "_range"


def time_bucket(ts: str | Column, width_seconds: int) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(width_seconds * 1_000_000)).cast("bigint")


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    width_seconds: int = 300,
    row_number: str | None = None,
    running: Mapping[str, tuple[str, str | Column]] | None = None,
    prev: Mapping[str, str | Column] | None = None,
    following: Mapping[str, str | Column] | None = None,
    exclusive: bool = False,
    bucket: Column | None = None,
) -> DataFrame:
    """Add per-key ordered columns to ``df``.

    ``row_number``: 1-based position of the row within its key.
    ``running``: output name -> (``sum`` | ``count`` | ``max`` | ``min``,
    expression), over the key's rows up to and including this one (or before
    it, with ``exclusive``).  ``max``/``min`` work on structs, which gives
    arg-max style results.
    ``prev`` / ``following``: output name -> expression of the previous /
    next row of the same key (null at the edges).
    An empty ``keys`` scans the whole table as one sequence.
    ``bucket`` replaces the time buckets with any expression that is
    non-decreasing along ``order`` (for instance ``in_ranges``).
    """
    running = dict(running or {})
    prev = dict(prev or {})
    following = dict(following or {})
    keys = list(keys)
    order_cols = [F.col(c) for c in order]
    part = [*keys, BUCKET]
    data = df.withColumn(BUCKET, bucket if bucket is not None else time_bucket(order[0], width_seconds))
    w_local = Window.partitionBy(*part).orderBy(*order_cols)
    upto = w_local.rowsBetween(Window.unboundedPreceding, -1 if exclusive else 0)

    local = []
    if row_number:
        local.append(F.row_number().over(w_local).alias("_l_rn"))
    for name, (fn, expr) in running.items():
        e = F.col(expr) if isinstance(expr, str) else expr
        agg = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[fn]
        local.append(agg(e).over(upto).alias(f"_l_{name}"))
    for name, expr in prev.items():
        e = F.col(expr) if isinstance(expr, str) else expr
        local.append(F.lag(e).over(w_local).alias(f"_l_{name}"))
    for name, expr in following.items():
        e = F.col(expr) if isinstance(expr, str) else expr
        local.append(F.lead(e).over(w_local).alias(f"_l_{name}"))
    if prev:
        local.append((F.row_number().over(w_local) == 1).alias("_first_in_bucket"))
    if following:
        # Counted in the same order as the neighbours, so that ties agree.
        local.append(F.lead(F.lit(1)).over(w_local).isNull().alias("_last_in_bucket"))
    data = data.select("*", *local)

    # Per-bucket summary, combined map-side.
    ord_struct = F.struct(*order_cols)
    summ = []
    if row_number:
        summ.append(F.count(F.lit(1)).alias("_s_rn"))
    for name, (fn, expr) in running.items():
        e = F.col(expr) if isinstance(expr, str) else expr
        agg = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[fn]
        summ.append(agg(e).alias(f"_s_{name}"))
    for name, expr in prev.items():
        e = F.col(expr) if isinstance(expr, str) else expr
        summ.append(F.max_by(F.struct(e.alias("v")), ord_struct).alias(f"_s_{name}"))
    for name, expr in following.items():
        e = F.col(expr) if isinstance(expr, str) else expr
        summ.append(F.min_by(F.struct(e.alias("v")), ord_struct).alias(f"_s_{name}"))
    if not summ:
        return data.drop(BUCKET)
    buckets = data.groupBy(*part).agg(*summ)

    w_b = Window.partitionBy(*keys).orderBy(BUCKET) if keys else Window.orderBy(BUCKET)
    before = w_b.rowsBetween(Window.unboundedPreceding, -1)
    carry = []
    if row_number:
        carry.append(F.sum("_s_rn").over(before).alias("_c_rn"))
    for name, (fn, _) in running.items():
        agg = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}[fn]
        carry.append(agg(f"_s_{name}").over(before).alias(f"_c_{name}"))
    for name in prev:
        carry.append(F.lag(f"_s_{name}").over(w_b)["v"].alias(f"_c_{name}"))
    for name in following:
        carry.append(F.lead(f"_s_{name}").over(w_b)["v"].alias(f"_c_{name}"))
    carried = buckets.select(*part, *carry)

    out = data.join(carried, part, "left")
    result = []
    if row_number:
        result.append((F.col("_l_rn") + F.coalesce(F.col("_c_rn"), F.lit(0))).alias(row_number))
    for name, (fn, _) in running.items():
        l, c = F.col(f"_l_{name}"), F.col(f"_c_{name}")
        if fn in ("sum", "count"):
            v = F.when(l.isNull() & c.isNull(), F.lit(None)).otherwise(F.coalesce(l, F.lit(0)) + F.coalesce(c, F.lit(0)))
            if fn == "count":
                v = F.coalesce(v, F.lit(0)).cast("bigint")
        elif fn == "max":
            v = F.greatest(l, c)
        else:
            v = F.least(l, c)
        result.append(v.alias(name))
    for name in prev:
        result.append(F.when(F.col("_first_in_bucket"), F.col(f"_c_{name}")).otherwise(F.col(f"_l_{name}")).alias(name))
    for name in following:
        result.append(F.when(F.col("_last_in_bucket"), F.col(f"_c_{name}")).otherwise(F.col(f"_l_{name}")).alias(name))
    return out.select(*df.columns, *result)


def in_ranges(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` cut into ranges that follow ``order``, numbered in ``RANGE``.

    Spark samples all ``order`` columns to place the cuts, so rows that share
    the first column's value are still spread over tasks.  The cuts could fall
    elsewhere in a second run, so the rows are written once with their range."""
    return materialize(df.repartitionByRange(*order).withColumn(RANGE, F.spark_partition_id().cast("bigint")))


def with_context(df: DataFrame, ts: str, width_seconds: int, lookback_seconds: int = 0, lookahead_seconds: int = 0) -> DataFrame:
    """Split rows into time buckets for windows that look a bounded time
    back or ahead.

    Each row is *primary* (``_primary = true``) in its own bucket
    ``_bucket``; rows within ``lookback_seconds`` of the next bucket's start
    are also copied there, and rows within ``lookahead_seconds`` of their
    bucket's start are copied to the previous bucket, as context.  A window
    partitioned by ``(key, _bucket)`` then sees everything a primary row's
    frame needs; keep only primary rows afterwards.  With a width at least
    the look-back and look-ahead, a row has at most three copies, and a hot
    key is spread over its buckets."""
    if width_seconds < max(lookback_seconds, lookahead_seconds):
        raise ValueError("bucket width must cover the look-back and look-ahead")
    us = F.unix_micros(F.col(ts))
    w = F.lit(width_seconds * 1_000_000)
    b = F.floor(us / w).cast("bigint")
    offset = us - b * w
    copies = [F.struct(b.alias("b"), F.lit(True).alias("p"))]
    if lookback_seconds:
        copies.append(F.when(w - offset <= lookback_seconds * 1_000_000, F.struct((b + 1).alias("b"), F.lit(False).alias("p"))))
    if lookahead_seconds:
        copies.append(F.when(offset < lookahead_seconds * 1_000_000, F.struct((b - 1).alias("b"), F.lit(False).alias("p"))))
    exploded = df.select("*", F.explode(F.filter(F.array(*copies), lambda x: x.isNotNull())).alias("_cp"))
    return exploded.select(
        *df.columns, F.col("_cp.b").alias(BUCKET), F.col("_cp.p").alias("_primary")
    )
