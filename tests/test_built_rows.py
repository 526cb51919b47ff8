"""Jobs checked against short pure-Python models on rows built here.

The rows are made up for the tests: a few users with events at chosen
times, including exact repeats, equal times across users and events exactly
on the timer and window limits."""

import datetime as dt
import os
import tempfile

import pytest

from tidemark.plans import sequences as s

T0 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
SCHEMA = (
    "guid bigint, session_id string, event_id string, page_id string, ts timestamp, "
    "recv_ts timestamp, duration_ms int, info map<string,string>"
)


def at(sec):
    return T0 + dt.timedelta(seconds=sec)


def row(guid, event, sec, recv=None, dur=100):
    return (guid, f"s{guid}", event, "/p/1", at(sec), at(recv if recv is not None else sec + 0.5), dur, {})


ROWS = [
    row(1, "pageview", 0), row(1, "pageview", 3), row(1, "pageview", 10), row(1, "pageview", 10.5),
    row(1, "pageview", 25), row(1, "pageview", 25), row(1, "submit_order", 40), row(1, "pay", 50),
    row(1, "submit_order", 55), row(1, "submit_order", 60), row(1, "pay", 70), row(1, "pay", 200),
    row(2, "pageview", 3), row(2, "submit_order", 3), row(2, "pay", 33), row(2, "submit_order", 100),
    row(3, "pageview", 0, recv=9), row(4, "pageview", 0, recv=9), row(3, "click_ad", 1, recv=1),
    row(2, "pageview", 12, recv=9),
]


@pytest.fixture(scope="module")
def built_dir(spark):
    path = tempfile.mkdtemp(prefix="tidemark-built-")
    spark.createDataFrame(ROWS, SCHEMA).coalesce(1).write.parquet(os.path.join(path, "user_actions.parquet"))
    return path


def secs(t):
    return (t - T0.replace(tzinfo=None)).total_seconds() if t.tzinfo is None else (t - T0).total_seconds()


def by_user(rows):
    out = {}
    for i, r in enumerate(rows):
        out.setdefault(r[0], []).append((r[4], r[5], i, r[2]))
    return {g: sorted(v) for g, v in out.items()}


@pytest.fixture(params=[2, 10_000])
def batch_rows(spark, request):
    """Arrow batches that cut segments apart, and ones that hold many."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield request.param
    spark.conf.set(name, before)


def test_periodic_user_count(spark, built_dir, batch_rows):
    want = []
    for g, evs in by_user(ROWS).items():
        ts = [e[0] for e in evs]
        i = 0
        while i < len(ts):
            fire = ts[i] + dt.timedelta(seconds=10)
            n = sum(1 for t in ts if t <= fire)
            want.append((g, secs(fire), n))
            while i < len(ts) and ts[i] <= fire:
                i += 1
    got = [(r.guid, secs(r.fire_time), r.lifetime_count) for r in s.periodic_user_count(spark, built_dir).collect()]
    assert sorted(got) == sorted(want)


def test_payment_reminder(spark, built_dir, batch_rows):
    want = []
    for g, evs in by_user(ROWS).items():
        pending = []
        for ts, _, _, ev in evs:
            if ev not in ("submit_order", "pay"):
                continue
            fired = [p for p in pending if p + dt.timedelta(seconds=30) <= ts]
            want += [(g, secs(p)) for p in fired]
            pending = [p for p in pending if p not in fired]
            if ev == "submit_order":
                pending.append(ts)
            elif pending:
                pending.pop()
        want += [(g, secs(p)) for p in pending]
    got = [(r.guid, secs(r.submit_ts)) for r in s.payment_reminder(spark, built_dir).collect()]
    assert sorted(got) == sorted(want)


def ordered_rows():
    # event order: ts, recv_ts, then file position
    return sorted(((r[4], r[5], i, r) for i, r in enumerate(ROWS)), key=lambda x: x[:3])


def test_running_distinct_users_with_ties(spark, built_dir):
    seen, want = set(), []
    for _, _, _, r in ordered_rows():
        seen.add(r[0])
        want.append((r[0], secs(r[4]), len(seen)))
    got = [(x.guid, secs(x.ts), x.n_users) for x in s.running_distinct_users(spark, built_dir).collect()]
    assert sorted(got) == sorted(want)


def test_running_top_user_with_ties(spark, built_dir):
    counts, best, want = {}, None, []
    for k, (_, _, _, r) in enumerate(ordered_rows()):
        counts[r[0]] = counts.get(r[0], 0) + 1
        cand = (counts[r[0]], k, r[0])
        best = cand if best is None or cand > best else best
        want.append((secs(r[4]), r[0], best[2], best[0]))
    got = [(secs(x.ts), x.guid, x.leader, x.leader_count) for x in s.running_top_user(spark, built_dir).collect()]
    assert sorted(got) == sorted(want)


def test_watermark_trace_with_ties(spark, built_dir):
    arrival = sorted(((r[5], i, r) for i, r in enumerate(ROWS)), key=lambda x: x[:2])
    mx, want = None, []
    for _, _, r in arrival:
        wm = None if mx is None else mx - dt.timedelta(seconds=2)
        want.append((r[0], secs(r[4]), None if wm is None else secs(wm), bool(wm is not None and r[4] < wm)))
        mx = r[4] if mx is None else max(mx, r[4])
    got = [
        (x.guid, secs(x.ts), None if x.watermark is None else secs(x.watermark), x.is_late)
        for x in s.watermark_trace(spark, built_dir).collect()
    ]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_frequent_payer_on_bucket_edges(spark):
    """Made-up payments: several exactly 24 h apart, some on UTC day edges,
    some at equal times; a start counts pays from itself onward that come
    less than 24 h later."""
    day = 86400
    base = dt.datetime(2026, 6, 2, tzinfo=dt.timezone.utc)
    offsets = [-1, 0, 0, 10, 3600, day - 1, day, day, day + 1, 2 * day - 1, 2 * day, 2 * day + 5, 3 * day]
    rows = []
    for i, off in enumerate(offsets):
        ts = base + dt.timedelta(seconds=off)
        rows.append((9, "s9", "pay", "/p", ts, ts + dt.timedelta(seconds=1 + (i % 3)), 1, {}))
    path = tempfile.mkdtemp(prefix="tidemark-pays-")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(path, "user_actions.parquet"))
    order = sorted(range(len(rows)), key=lambda i: (rows[i][4], rows[i][5], i))
    want = []
    for pos, i in enumerate(order):
        t = rows[i][4]
        c = sum(1 for j in order[pos:] if (rows[j][4] - t).total_seconds() < day)
        if c >= 5:
            want.append((t, c - 4))
    got = [(r.start_ts, r.matches) for r in s.frequent_payer(spark, path).collect()]
    assert sorted((secs(t), m) for t, m in got) == sorted((secs(t), m) for t, m in want)


@pytest.mark.parametrize("limits", [{}, {"piece_rows": 2}], ids=["whole", "in pieces"])
def test_session_event_history_of_odd_rows(spark, tmp_path, limits):
    """Equal times, missing times, sessions and names, and empty names."""
    named = [
        ("a", "x", 5), ("a", None, 5), ("a", "", 700), ("a", "y", 1), ("a", "z", None), ("a", "x", 5), ("a", "w", 90_000),
        ("b", None, 1), ("b", None, 2), ("b", None, 3), ("b", "", 4), ("b", "", 5), ("c", "x", None), (None, "x", 1), ("d", "", 0),
    ]
    rows = [(1, session, event, "/p/1", None if t is None else at(t), at(0), 100, {}) for session, event, t in named]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(str(tmp_path / "user_actions.parquet"))
    want = []
    for session in "abcd":
        events = sorted((-1 if t is None else t, i, e) for i, (k, e, t) in enumerate(named) if k == session)
        for n, (t, _, _) in enumerate(events, 1):
            if t >= 0:
                want.append((session, float(t), n, ",".join(e for _, _, e in events[:n] if e is not None)))
    got = [(r.session_id, secs(r.ts), r.n, r.history) for r in s.session_event_history(spark, str(tmp_path), **limits).collect()]
    assert sorted(got) == sorted(want)


def test_session_event_history_sends_no_lists_back_to_rows(spark, built_dir):
    """Joining the earlier names to every stretch of a session costs more than the events."""
    plan = s.session_event_history(spark, built_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
