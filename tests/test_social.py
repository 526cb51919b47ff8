import pytest
from oracle import assert_same

from tidemark.plans import social as s
from tidemark.plans import social_sql as q

CASES = [
    (s.common_friends, q.COMMON_FRIENDS_SQL),
    (s.friend_pair_owners, q.FRIEND_PAIR_OWNERS_SQL),
    (s.small_friend_lists_flat, q.SMALL_FRIEND_LISTS_FLAT_SQL),
    (s.label_weighted_avg, q.LABEL_WEIGHTED_AVG_SQL),
    (s.label_top2_values, q.LABEL_TOP2_VALUES_SQL),
    (s.friend_cascade_delete, q.FRIEND_CASCADE_DELETE_SQL),
    (s.nearest_label, q.NEAREST_LABEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, table_dir, duck_for, job, sql):
    assert_same(job(spark, table_dir), duck_for(table_dir), sql)


def test_nearest_against_brute_force_with_ties_and_far_points(spark):
    # made-up points: equal distances, far outliers and clustered samples
    import random

    from tidemark.operators.neighbors import nearest

    rnd = random.Random(7)
    samples = [(i, rnd.randint(0, 40), rnd.randint(0, 40), rnd.randint(0, 40), f"l{i % 3}") for i in range(60)]
    samples += [(100, 1000, 1000, 1000, "far"), (101, 2, 2, 2, "a"), (102, 4, 2, 2, "b")]
    queries = [(1000 + i, rnd.randint(-50, 90), rnd.randint(-50, 90), rnd.randint(-50, 90)) for i in range(80)]
    queries += [(2000, 3, 2, 2), (2001, 900, 900, 900), (2002, -3000, 0, 0)]
    sd = spark.createDataFrame(samples, "sid bigint, f1 int, f2 int, f3 int, label string")
    qd = spark.createDataFrame(queries, "qid bigint, f1 int, f2 int, f3 int")
    got = {r.qid: (r.label, r.nearest_id, r.dist) for r in nearest(qd, sd, ["f1", "f2", "f3"], "qid", "sid", "label").collect()}
    for qid, a, b, c in queries:
        d, i, lab = min(((a - x) ** 2 + (b - y) ** 2 + (c - z) ** 2, sid, lab) for sid, x, y, z, lab in samples)
        assert got[qid] == (lab, i, d)


def test_nearest_meets_few_samples_where_they_are_crowded_or_far(spark):
    """Made-up points: two crowds of samples far apart, queries in them and in
    the empty space between, most of them at one place."""
    import numpy as np

    from tidemark.operators.neighbors import Boxes, nearest

    rng = np.random.default_rng(3)
    crowds = np.concatenate([rng.integers(0, 60, (6000, 3)), rng.integers(100_000, 100_400, (6000, 3))])
    asked = np.concatenate([rng.integers(-10, 420, (150, 3)), rng.integers(0, 100_400, (150, 3)), np.full((300, 3), 30)])
    samples = [(i, *map(int, x), f"l{i % 5}") for i, x in enumerate(crowds)]
    sd = spark.createDataFrame(samples, "sid bigint, f1 int, f2 int, f3 int, label string")
    qd = spark.createDataFrame([(i, *map(int, x)) for i, x in enumerate(asked)], "qid bigint, f1 int, f2 int, f3 int")
    got = {r.qid: (r.label, r.nearest_id, r.dist) for r in nearest(qd, sd, ["f1", "f2", "f3"], "qid", "sid", "label", per_box=100).collect()}
    d = ((asked[:, None] - crowds[None]) ** 2).sum(axis=2)
    assert got == {i: (f"l{j % 5}", j, d[i, j]) for i, j in enumerate(d.argmin(axis=1))}

    boxes = Boxes(np.unique(crowds, axis=0).astype(float), 128)
    own = boxes.within(crowds.astype(float))[1]
    held = np.bincount(own, minlength=128)
    assert held.min() > 0 and held.max() < 300
    for box in range(128):
        boxes.low[box], boxes.high[box] = crowds[own == box].min(axis=0), crowds[own == box].max(axis=0)
    _, others = boxes.within(asked.astype(float), d.min(axis=1).astype(float))
    assert len(others) < 10 * len(asked)


@pytest.mark.parametrize("block_rows", [2, 400])
def test_pairs_of_odd_friend_lists(spark, tmp_path, block_rows, monkeypatch):
    """Made-up lists: missing ids and lists, repeated users and friends."""
    from tidemark.operators import graph

    monkeypatch.setattr(graph.block_pairs, "__defaults__", (block_rows, *graph.block_pairs.__defaults__[1:]))
    lists = [(1, [5, 6, 6, None]), (2, [5, 2, 6]), (2, [7]), (3, []), (4, None), (None, [5, 6]), (5, [7, 5]), (6, [7])]
    spark.createDataFrame(lists, "user_id bigint, friends array<bigint>").write.parquet(str(tmp_path / "friend_lists.parquet"))
    edges = {(u, f) for u, friends in lists for f in friends or [] if u is not None and f is not None}

    def pairs(edges):
        met = {}
        for a, f in sorted(edges, key=lambda e: e[1]):
            for b, g in edges:
                if f == g and a < b:
                    met.setdefault((a, b), []).append(f)
        return met

    assert {(a, b): met for a, b, met in s.common_friends(spark, str(tmp_path)).collect()} == pairs(edges)
    assert {(a, b): met for a, b, met in s.friend_pair_owners(spark, str(tmp_path)).collect()} == pairs({(f, u) for u, f in edges})


def test_pairs_are_listed_after_the_last_shuffle(spark, data_root):
    """There are far more pairs than edges around a busy person."""
    for job in (s.common_friends, s.friend_pair_owners):
        plan = job(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
        assert plan.index("Generate explode") < plan.index("Exchange")
