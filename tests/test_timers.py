"""Timer chains of one busy key, cut into buckets, against plain models that
see the whole history.  The rows are made up for the tests."""

import random
from itertools import groupby

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import timers


def periodic_model(times, delay):
    fires, at = [], 0
    while at < len(times):
        fire = times[at] + delay
        at = sum(t <= fire for t in times)
        fires.append((fire, at))
    return fires


def reminder_model(events, delay):
    fired, pending = [], []
    for t, is_submit in events:
        fired += [s for s in pending if s + delay <= t]
        pending = [s for s in pending if s + delay > t]
        if is_submit:
            pending.append(t)
        elif pending:
            pending.pop()
    return sorted(fired + pending)


@given(st.lists(st.integers(0, 60), min_size=1, max_size=40).map(sorted), st.integers(1, 12), st.integers(1, 15))
def test_buckets_hand_on_the_pending_timer(times, delay, width):
    fires, pending, counted = [], None, 0
    for _, bucket in groupby(times, lambda t: t // width):
        bucket = list(bucket)
        fires += timers.chain_fires(bucket, pending, counted, delay)
        before, exits = timers.exit_steps(bucket, delay)
        pending = next((e for b, e in zip(before, exits) if pending is None or pending < b), pending)
        counted += len(bucket)
    assert fires + [(pending, counted)] == periodic_model(times, delay)


def busy_key(n=4000, seed=7):
    """One key that never pauses for two seconds, with equal times."""
    rng, t, rows = random.Random(seed), 0, []
    for _ in range(n):
        t += rng.choice([0, 100_000, 700_000, 1_900_000])
        rows.append((1, t, rng.random() < 0.6))
    return rows + [(2, 5, True), (2, 6, False)]


def test_a_key_that_never_pauses_is_shared_by_tasks(spark):
    rows = busy_key()
    events = spark.createDataFrame(rows, "key bigint, t bigint, is_submit boolean").repartition(4)
    found = timers.periodic_fires(events, 10, width_seconds=60)
    expected = sorted((key, *fire) for key in (1, 2) for fire in periodic_model([t for k, t, _ in rows if k == key], 10 * timers.US))
    assert sorted(map(tuple, found.collect())) == expected
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert timers.periodic_fires(events, 10, width_seconds=60).where("key = 1").select(F.spark_partition_id()).distinct().count() > 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_reminders_of_a_key_that_never_pauses(spark):
    rows = [(key, t, is_submit, i) for i, (key, t, is_submit) in enumerate(busy_key())]
    events = spark.createDataFrame(rows, "key bigint, t bigint, is_submit boolean, place bigint")
    found = timers.reminder_fires(events, F.struct("t", "place"), 30)
    expected = sorted((key, t) for key in (1, 2) for t in reminder_model([r[1:3] for r in rows if r[0] == key], 30 * timers.US))
    assert sorted(map(tuple, found.collect())) == expected
