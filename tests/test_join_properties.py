"""Time-bucketed joins against brute force on generated rows: times on
the interval bounds and on bucket edges, equal times, several keys."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.joins import flag_followed, interval_join

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
side = st.lists(st.tuples(st.integers(0, 2), st.sampled_from([0, 5, 10, 15, 20, 30]) | st.integers(0, 60)), min_size=1, max_size=25)


def at(s):
    return T0 + dt.timedelta(seconds=s)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=side, right=side, lower=st.sampled_from([-5, 0, 2]), upper=st.sampled_from([2, 10, 15]))
def test_interval_join_matches_brute_force(spark, left, right, lower, upper):
    ldf = spark.createDataFrame([(i, k, at(t)) for i, (k, t) in enumerate(left)], "lid int, k int, lts timestamp")
    rdf = spark.createDataFrame([(i, k, at(t)) for i, (k, t) in enumerate(right)], "rid int, k int, rts timestamp")
    got = sorted((r.lid, r.rid) for r in interval_join(ldf, rdf, ["k"], "lts", "rts", lower, upper).select("lid", "rid").collect())
    want = sorted(
        (i, j) for i, (k, t) in enumerate(left) for j, (k2, t2) in enumerate(right) if k == k2 and lower <= t2 - t <= upper
    )
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(left=side, right=side, within=st.sampled_from([5, 10, 30]))
def test_flag_followed_matches_brute_force(spark, left, right, within):
    ldf = spark.createDataFrame([(i, k, at(t)) for i, (k, t) in enumerate(left)], "lid int, k int, ts timestamp")
    rdf = spark.createDataFrame([(k, at(t)) for k, t in right], "k int, ts timestamp")
    got = {r.lid: r.followed for r in flag_followed(ldf, rdf, ["k"], "ts", "ts", within, ["lid"]).collect()}
    want = {i: any(k == k2 and 0 < t2 - t <= within for k2, t2 in right) for i, (k, t) in enumerate(left)}
    assert got == want
