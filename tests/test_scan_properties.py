"""The bucketed ordered scan against a pure-Python model on generated rows:
several keys, equal times, times on bucket edges and null values."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.sequence import scan

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
WIDTH = 60

rows_strategy = st.lists(
    st.tuples(
        st.integers(0, 2),
        st.sampled_from([0, 1, 59, 60, 61, 119, 120, 300, 3599, 3600]) | st.integers(0, 4000),
        st.one_of(st.none(), st.integers(-5, 50)),
    ),
    min_size=1,
    max_size=40,
)


def model(rows, exclusive):
    out = {}
    by_key = {}
    for i, (k, t, v) in enumerate(rows):
        by_key.setdefault(k, []).append((t, i, v))
    for k, seq in by_key.items():
        seq.sort()
        total, seen, mx = None, 0, None
        for n, (t, i, v) in enumerate(seq):
            if exclusive:
                cur_sum, cur_max = total, mx
            if v is not None:
                total = v if total is None else total + v
                mx = v if mx is None else max(mx, v)
                seen += 1
            if not exclusive:
                cur_sum, cur_max = total, mx
            prev = seq[n - 1][2] if n else None
            nxt = seq[n + 1][2] if n + 1 < len(seq) else None
            out[i] = (n + 1, cur_sum, cur_max, prev, nxt)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, exclusive=st.booleans())
def test_scan_matches_model(spark, rows, exclusive):
    data = [(i, k, T0 + dt.timedelta(seconds=t), v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, k int, ts timestamp, v int")
    out = scan(
        df,
        ["k"],
        ["ts", "id"],
        width_seconds=WIDTH,
        row_number="rn",
        running={"s": ("sum", "v"), "m": ("max", "v")},
        prev={"p": "v"},
        following={"f": "v"},
        exclusive=exclusive,
    )
    got = {r.id: (r.rn, r.s, r.m, r.p, r.f) for r in out.collect()}
    assert got == model(rows, exclusive)
