"""Per-key timers on a key's whole history, without one task for one key.

What a timer does depends on every earlier row of its key, but a stretch of
time can be summed up by what it does to whatever comes in.  So a key's rows
are cut into time buckets, each bucket is summed up in a task of its own, and
only the summaries of a key meet:

* ``periodic_fires``: a bucket turns the fire time of the timer that is
  pending when it begins into the one pending when it ends.  That is a step
  function with few steps, since timers armed close together soon fall into
  step.
* ``reminder_fires``: within a bucket as long as the delay, payments cancel
  reminders like closing brackets match opening ones.  Left-over payments
  cancel left-over reminders of the bucket before; anything older has fired.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.udfs import ship_package

US = 1_000_000
TIMES = pa.list_(pa.int64())


def _per_batch(df: DataFrame, fn: Callable[..., Iterator[tuple]], fields: dict[str, pa.DataType], schema: str) -> DataFrame:
    """Run ``fn`` over the columns of each Arrow batch, as lists; it returns rows."""
    ship_package()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(fn(*(column.to_pylist() for column in batch.columns)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(fields), fields.values())], list(fields))

    return df.mapInArrow(run, schema)


# ------------------------------------------------------ one timer at a time


def exit_steps(times: list[int], delay: int) -> tuple[list[int], list[int]]:
    """What a bucket with rows at ``times`` does to a pending timer, as steps
    ``(before, exits)``: a timer that fires before ``before[i]``, and not
    before the step ahead, leaves the bucket as one that fires at ``exits[i]``.
    A timer that fires later than every step passes through."""
    exits, after = [0] * len(times), len(times)
    for i in range(len(times) - 1, -1, -1):
        while after > 0 and times[after - 1] > times[i] + delay:
            after -= 1
        exits[i] = exits[after] if after < len(times) else times[i] + delay
    last = [i for i in range(len(times)) if i + 1 == len(times) or exits[i] != exits[i + 1]]
    return [times[i] for i in last], [exits[i] for i in last]


def chain_fires(times: list[int], pending: int | None, counted: int, delay: int) -> Iterator[tuple[int, int]]:
    """``(fire time, rows so far)`` of the timers that a row of this bucket
    shows to have fired.  ``counted`` rows came in earlier buckets."""
    at = 0 if pending is None else bisect_right(times, pending)
    if pending is not None and at < len(times):
        yield pending, counted + at
    while at < len(times):
        fire = times[at] + delay
        at = bisect_right(times, fire, at)
        if at < len(times):
            yield fire, counted + at


def periodic_fires(events: DataFrame, delay_seconds: int, width_seconds: int = 600) -> DataFrame:
    """Timer chains over rows ``(key, t)``, with ``t`` in microseconds.  A row
    arms a timer if none is pending; when it fires, it reports how many rows
    the key has had up to then.  ``(key, fire_us, n)`` per fire; the end of
    the input fires what is pending."""
    delay = delay_seconds * US
    bucket = F.floor(F.col("t") / F.lit(width_seconds * US)).cast("bigint").alias("bucket")
    buckets = events.groupBy("key", bucket).agg(F.sort_array(F.collect_list("t")).alias("times"))

    def steps(keys, numbers, times):
        for key, number, rows in zip(keys, numbers, times):
            yield key, number, len(rows), *exit_steps(rows, delay)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What is pending, and how many rows have gone by, when each bucket begins."""
        names = ["key", "bucket", "pending", "counted", "is_end"]
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        out: list[tuple] = []

        def table() -> pa.RecordBatch:
            types = [pa.int64()] * 4 + [pa.bool_()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

        for key, group in groupby(rows, lambda row: row[0]):
            pending, counted = None, 0
            for _, number, n, before, exits in group:
                out.append((key, number, pending, counted, False))
                step = 0 if pending is None else bisect_right(before, pending)
                pending, counted = exits[step] if step < len(exits) else pending, counted + n
                if len(out) >= 10_000:
                    yield table()
                    out = []
            out.append((key, None, pending, counted, True))
        if out:
            yield table()

    fields = {"key": pa.int64(), "bucket": pa.int64(), "n": pa.int64(), "before": TIMES, "exits": TIMES}
    summaries = _per_batch(buckets, steps, fields, "key bigint, bucket bigint, n bigint, before array<bigint>, exits array<bigint>")
    summaries = summaries.repartition("key").sortWithinPartitions("key", "bucket")
    entries = summaries.mapInArrow(follow, "key bigint, bucket bigint, pending bigint, counted bigint, is_end boolean")

    def fires(keys, times, pending, counted):
        for key, rows, fire, n in zip(keys, times, pending, counted):
            for fired in chain_fires(rows, fire, n, delay):
                yield key, *fired

    entered = buckets.join(entries.where("not is_end"), ["key", "bucket"]).select("key", "times", "pending", "counted")
    seen = _per_batch(entered, fires, dict.fromkeys(("key", "fire_us", "n"), pa.int64()), "key bigint, fire_us bigint, n bigint")
    return seen.unionByName(entries.where("is_end").select("key", F.col("pending").alias("fire_us"), F.col("counted").alias("n")))


# ----------------------------------------------------- cancel the latest one


def unmatched(submits: list[bool], times: list[int]) -> tuple[list[int], list[int]]:
    """The submits that no payment of the bucket cancels, latest first, and
    the payments that found no submit."""
    waiting: list[int] = []
    payments: list[int] = []
    for is_submit, t in zip(submits, times):
        if is_submit:
            waiting.append(t)
        elif waiting:
            waiting.pop()
        else:
            payments.append(t)
    return waiting[::-1], payments


def reminder_fires(events: DataFrame, order: Column, delay_seconds: int) -> DataFrame:
    """Reminders over rows ``(key, t, is_submit)``: a submit arms one that
    fires after the delay, a payment cancels the latest still pending.
    ``(key, submit_us)`` per reminder that fires; ``order`` sorts a key's rows."""
    delay = delay_seconds * US
    row = F.struct(order.alias("order"), "is_submit", "t")
    bucket = F.floor(F.col("t") / F.lit(delay)).cast("bigint").alias("bucket")
    buckets = events.groupBy("key", bucket).agg(F.sort_array(F.collect_list(row)).alias("rows"))

    def match(keys, numbers, submits, times):
        for key, number, kinds, at in zip(keys, numbers, submits, times):
            yield key, number, *unmatched(kinds, at)

    fields = {"key": pa.int64(), "bucket": pa.int64(), "submits": TIMES, "payments": TIMES}
    left = _per_batch(
        buckets.select("key", "bucket", "rows.is_submit", "rows.t"), match, fields, "key bigint, bucket bigint, submits array<bigint>, payments array<bigint>"
    )
    # Each bucket's row gives its submits, and its payments to the bucket before.
    given = F.array(
        F.struct("bucket", "submits", F.lit(None).cast("array<bigint>").alias("payments")),
        F.struct((F.col("bucket") - 1).alias("bucket"), F.lit(None).cast("array<bigint>").alias("submits"), "payments"),
    )
    pairs = left.select("key", F.inline(given)).where("size(submits) > 0 or size(payments) > 0")
    pairs = pairs.groupBy("key", "bucket").agg(F.max("submits").alias("submits"), F.max("payments").alias("payments"))
    payment = lambda i: F.get(F.col("payments"), i)
    fired = F.filter("submits", lambda t, i: F.coalesce(payment(i) >= t + delay, F.lit(True)))
    return pairs.select("key", F.explode(fired).alias("submit_us"))
