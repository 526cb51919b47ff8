"""Event-time windows: tumbling, sliding (through panes), cumulating,
per-second early firing and gap sessions.

Windows are epoch-aligned and half-open, ``[start, start + size)``.
Sliding windows copy each row ``size / slide`` times if expanded naively
(120 times for a 10-minute window sliding by 5 seconds), so ``sliding``
first aggregates rows into panes of one slide and only expands the pane
totals.  Aggregates must therefore be decomposable (count, sum, min, max).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import window_start
from tidemark.operators.sequence import scan

US = 1_000_000


def shift(ts: Column, seconds: int | Column) -> Column:
    s = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_micros(F.unix_micros(ts) + s.cast("bigint") * F.lit(US))


def tumble(df: DataFrame, ts: str, size_seconds: int) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window."""
    start = window_start(ts, size_seconds)
    return df.withColumn("window_start", start).withColumn("window_end", shift(F.col("window_start"), size_seconds))


def sliding(
    df: DataFrame,
    ts: str,
    size_seconds: int,
    slide_seconds: int,
    keys: Sequence[str],
    partial: dict[str, Column],
    final: dict[str, Column],
) -> DataFrame:
    """Aggregate per sliding window and keys through slide-sized panes.

    ``partial`` aggregates rows per pane; ``final`` combines pane results
    per window (e.g. ``{"n": count(*)}`` then ``{"n": sum("n")}``)."""
    if size_seconds % slide_seconds:
        raise ValueError("window size must be a multiple of the slide")
    per = size_seconds // slide_seconds
    panes = df.groupBy(*keys, window_start(ts, slide_seconds).alias("_pane")).agg(
        *[e.alias(n) for n, e in partial.items()]
    )
    spread = panes.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(per - 1))).alias("_k")
    ).withColumn("window_start", shift(F.col("_pane"), -F.col("_k") * slide_seconds))
    out = spread.groupBy("window_start", *keys).agg(*[e.alias(n) for n, e in final.items()])
    return out.withColumn("window_end", shift(F.col("window_start"), size_seconds))


def window_sums(
    panes: DataFrame, pane: str, size_seconds: int, slide_seconds: int, keys: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Sums of pane totals per sliding window and keys, for every window with a pane.

    ``pane`` is the start of a pane of one slide.  From one window to the next
    a sum changes only where a pane enters or leaves, so those two changes are
    shuffled and sorted, not a copy of the pane for each of its
    ``size / slide`` windows; windows are listed from the running sums.  Keys
    are cut into spans of window starts, which bounds what a task holds of a
    busy key.  Panes without a time count in ``size / slide`` windows without
    a start, as in ``sliding``."""
    if size_seconds % slide_seconds:
        raise ValueError("window size must be a multiple of the slide")
    span = 6 * size_seconds
    time = F.unix_seconds(pane)
    first, after = time - (size_seconds - slide_seconds), time + slide_seconds
    spans = F.sequence(F.floor(first / span), F.floor(time / span))
    placed = panes.select(*keys, *sums, first.alias("_first"), after.alias("_after"), F.explode(spans).alias("_span"))
    enters = F.struct(F.greatest("_first", F.col("_span") * span).alias("_at"), F.lit(True).alias("_in"))
    leaves = F.struct(F.least("_after", (F.col("_span") + 1) * span).alias("_at"), F.lit(False).alias("_in"))
    changes = placed.select(*keys, "_span", *sums, F.inline(F.array(enters, leaves)))

    by_start = Window.partitionBy(*keys, "_span").orderBy("_at")
    so_far = by_start.rowsBetween(Window.unboundedPreceding, 0)

    def running(value: Column) -> Column:
        return F.sum(F.when(F.col("_in"), value).otherwise(-value)).over(so_far)

    held = {c: running(F.when(F.col(c).isNotNull(), 1).otherwise(0)) for c in sums}
    totals = changes.select(
        *keys,
        "_at",
        F.lead("_at").over(by_start).alias("_next"),
        running(F.lit(1)).alias("_panes"),
        *[F.when(held[c] > 0, running(F.col(c))).alias(c) for c in sums],
    )
    # Of changes at one start, only the last has a later one after it.
    starts = F.when((F.col("_panes") > 0) & (F.col("_next") > F.col("_at")), F.sequence("_at", F.col("_next") - slide_seconds, F.lit(slide_seconds)))
    dated = totals.select(F.explode(starts).alias("_start"), *keys, *sums).withColumn("_start", F.timestamp_seconds("_start"))

    copies = F.explode(F.sequence(F.lit(1), F.lit(size_seconds // slide_seconds)))
    undated = panes.where(F.col(pane).isNull()).select(F.col(pane).alias("_start"), *keys, *sums, copies)
    undated = undated.groupBy("_start", *keys).agg(*[F.sum(c).alias(c) for c in sums])
    return dated.unionByName(undated).withColumnRenamed("_start", "window_start")


def cumulate(df: DataFrame, ts: str, step_seconds: int, period_seconds: int, keys: Sequence[str]) -> DataFrame:
    """Period-to-date counts reported every step: for each period start D and
    step end E = D + k * step (k = 1..period/step) with rows in [D, E), the
    row count.  Rows are counted per step pane; running sums over the panes
    of one period and key give the cumulative values, and each pane result
    is repeated for the step ends up to the next non-empty pane."""
    steps = period_seconds // step_seconds
    panes = df.groupBy(
        *keys,
        window_start(ts, period_seconds).alias("window_start"),
        F.floor((F.unix_micros(F.col(ts)) - F.unix_micros(window_start(ts, period_seconds))) / F.lit(step_seconds * US))
        .cast("int")
        .alias("_k"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys, "window_start").orderBy("_k")
    run = panes.select(
        "*",
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("n_events"),
        F.coalesce(F.lead("_k").over(w), F.lit(steps)).alias("_next"),
    )
    ends = run.select(
        "window_start", *keys, "n_events", F.explode(F.sequence(F.col("_k") + 1, F.col("_next"))).alias("_j")
    )
    return ends.select(
        "window_start", shift(F.col("window_start"), F.col("_j") * step_seconds).alias("window_end"), *keys, "n_events"
    )


def gap_sessions(df: DataFrame, keys: Sequence[str], order: Sequence[str], gap_seconds: int, width_seconds: int = 300) -> DataFrame:
    """Add ``session_no``: sessions per key that break where the event time
    advances by more than ``gap_seconds``.  Built on the bucketed scan, so a
    key with a huge share of rows is still split across tasks."""
    ts = order[0]
    with_prev = scan(df, keys, order, width_seconds=width_seconds, prev={"_prev_ts": ts})
    flagged = with_prev.withColumn(
        "_new",
        F.when(
            F.col("_prev_ts").isNull()
            | (F.unix_micros(F.col(ts)) - F.unix_micros(F.col("_prev_ts")) > gap_seconds * US),
            1,
        ).otherwise(0),
    )
    return scan(flagged, keys, order, width_seconds=width_seconds, running={"session_no": ("sum", "_new")}).drop("_prev_ts", "_new")
