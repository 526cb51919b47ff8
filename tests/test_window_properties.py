"""Pane-based sliding windows against Spark's own window expansion on
generated times (window and pane edges, equal times, several keys)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.windows import sliding, window_sums

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(st.tuples(st.integers(0, 2), st.integers(0, 200), st.integers(0, 999)), min_size=1, max_size=40),
    shape=st.sampled_from([(10, 5), (30, 10), (10, 2), (6, 6)]),
)
def test_sliding_matches_direct_windows(spark, rows, shape):
    size, slide = shape
    data = [(k, T0 + dt.timedelta(seconds=t, microseconds=u), u) for k, t, u in rows]
    df = spark.createDataFrame(data, "k int, ts timestamp, v int")
    got = sliding(df, "ts", size, slide, ["k"], {"n": F.count(F.lit(1)), "s": F.sum("v")}, {"n": F.sum("n"), "s": F.sum("s")})
    got = {(r.window_start, r.k): (r.n, r.s) for r in got.collect()}
    w = df.groupBy(F.window("ts", f"{size} seconds", f"{slide} seconds").alias("w"), "k").agg(
        F.count(F.lit(1)).alias("n"), F.sum("v").alias("s")
    )
    want = {(r.w.start, r.k): (r.n, r.s) for r in w.collect()}
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(st.sampled_from([None, "a", "b"]), st.none() | st.integers(-70, 200), st.none() | st.integers(-9, 9)), min_size=1, max_size=40
    ),
    shape=st.sampled_from([(10, 5), (30, 10), (10, 2), (6, 6)]),
)
def test_window_sums_match_expanded_panes(spark, rows, shape):
    """Repeated panes, null keys, values and times included."""
    size, slide = shape
    data = [(k, None if t is None else T0 + dt.timedelta(seconds=t - t % slide), v) for k, t, v in rows]
    panes = spark.createDataFrame(data, "k string, ts timestamp, v int").withColumn("n", F.lit(1))
    got = window_sums(panes, "ts", size, slide, ["k"], ["v", "n"])
    want = sliding(panes, "ts", size, slide, ["k"], {"v": F.sum("v"), "n": F.sum("n")}, {"v": F.sum("v"), "n": F.sum("n")})
    rows_of = lambda df: sorted(map(repr, df.select("window_start", "k", "v", "n").collect()))
    assert rows_of(got) == rows_of(want)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(st.integers(0, 1), st.sampled_from([0, 119, 120, 121, 600, 86399, 86400, 86401]) | st.integers(0, 2 * 86400 - 1)),
        min_size=1,
        max_size=30,
    )
)
def test_cumulate_matches_brute_force(spark, rows):
    from tidemark.operators.windows import cumulate

    step, period = 120, 86400
    df = spark.createDataFrame([(k, T0 + dt.timedelta(seconds=t)) for k, t in rows], "k int, ts timestamp")
    got = {(r.k, r.window_start, r.window_end): r.n_events for r in cumulate(df, "ts", step, period, ["k"]).collect()}
    want = {}
    for k in {k for k, _ in rows}:
        for d in {t // period for kk, t in rows if kk == k}:
            for j in range(1, period // step + 1):
                n = sum(1 for kk, t in rows if kk == k and d * period <= t < d * period + j * step)
                if n:
                    start = (T0 + dt.timedelta(seconds=d * period)).replace(tzinfo=None)
                    want[(k, start, start + dt.timedelta(seconds=j * step))] = n
    got = {(k, s.replace(tzinfo=None), e.replace(tzinfo=None)): n for (k, s, e), n in got.items()}
    assert got == want
