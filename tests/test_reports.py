"""Report and member jobs against SQL, and on small built rows."""

import datetime as dt
import os

import pytest
from oracle import assert_same

from tidemark.operators.asof import in_force
from tidemark.plans import members, reports, streams
from tidemark.plans import reports_sql as q
from tidemark.sources import files
from tidemark.sources.tables import load

CASES = [
    (reports.daily_city_revenue, q.DAILY_CITY_REVENUE_SQL),
    (reports.daily_settlement, q.DAILY_SETTLEMENT_SQL),
    (reports.page_flow, q.PAGE_FLOW_SQL),
    (reports.order_version_history, q.ORDER_VERSION_HISTORY_SQL),
    (members.member_activity_profile, q.MEMBER_ACTIVITY_PROFILE_SQL),
    (members.app_member_retention, q.APP_MEMBER_RETENTION_SQL),
    (members.member_csv_exchange, q.MEMBER_CSV_EXCHANGE_SQL),
    (streams.actions_without_retries, q.ACTIONS_WITHOUT_RETRIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, table_dir, duck_for, job, sql):
    assert_same(job(spark, table_dir), duck_for(table_dir), sql)


def at(day, hour=0):
    return dt.datetime(2026, 6, day, hour)


def test_in_force_takes_the_version_of_the_moment(spark):
    versions = [("a", at(1), at(3, 5), 1.0), ("a", at(3, 5), at(3, 6), 2.0), ("a", at(3, 6), None, 3.0), ("b", at(9), None, 9.0)]
    moments = [("a", at(1)), ("a", at(2)), ("a", at(3, 4)), ("a", at(3, 5)), ("a", at(3, 6)), ("a", at(28)), ("b", at(1)), ("c", at(2)), (None, at(2)), ("a", None)]
    facts = spark.createDataFrame([(i, *m) for i, m in enumerate(moments)], "id int, key string, time timestamp")
    table = spark.createDataFrame(versions, "key string, valid_from timestamp, valid_to timestamp, rate double")
    found = {r.id: r.rate for r in in_force(facts, table, "key", "time", "rate").collect()}
    assert [found[i] for i in range(len(moments))] == [1.0, 1.0, 1.0, 2.0, 3.0, 3.0, None, None, None, None]


def test_versions_end_at_the_next_change_and_go_on_after_a_delete(spark):
    # Made-up orders: one in the snapshot, one only in the log.
    order = "order_id long, order_no string, user_id long, area_id long, total_money decimal(18,2), currency string, status int, created_at timestamp, modified_at timestamp"
    rest = ("x", 1, 1, None, "CNY", 1, None, None)
    snapshot = spark.createDataFrame([(1, *rest)], order)
    steps = [(1, "update", at(1)), (1, "delete", at(2)), (1, "delete", at(3)), (1, "insert", at(4)), (2, "delete", at(1)), (2, "insert", at(9))]
    changes = spark.createDataFrame(
        [(i, *rest, op, when, 0, n, 0) for n, (i, op, when) in enumerate(steps)],
        order + ", op string, change_time timestamp, partition int, offset long, pos int",
    )
    rows = reports.order_versions(snapshot, changes).select("order_id", "version", "valid_from", "valid_to", "is_current").collect()
    assert sorted(map(tuple, rows), key=lambda r: r[:2]) == [
        (1, 1, None, at(1), False), (1, 2, at(1), at(2), False), (1, 3, at(4), None, True), (2, 1, at(9), None, True)
    ]


def test_mismatched_orders_are_set_aside(spark, data_root, tmp_path):
    out = str(tmp_path / "settlement")
    total = reports.daily_settlement(spark, os.path.join(data_root, "sf0.01"), out).agg({"n_mismatched": "sum"}).first()[0]
    aside = spark.read.parquet(os.path.join(out, "mismatched=true"))
    assert aside.count() == total > 0
    assert aside.where("received = expected").isEmpty()


def test_segments_find_separate_groups_and_repeat(spark):
    groups = [(d, n, s) for d, n, s in ((0.1, 1, 10.0), (0.1, 50, 9000.0), (300.0, 1, 10.0), (300.0, 50, 9000.0)) for _ in range(20)]
    rows = [(i, d + i / 1e4, n, s) for i, (d, n, s) in enumerate(groups)]
    buyers = spark.createDataFrame(rows, "user_id long, days double, n long, spend double")
    runs = [{r.user_id: r.segment for r in members.segmented(buyers, ["days", "n", "spend"]).collect()} for _ in range(2)]
    assert runs[0] == runs[1]
    assert [len({runs[0][i] for i in range(g, g + 20)}) for g in range(0, 80, 20)] == [1] * 4
    assert set(runs[0].values()) == {0, 1, 2, 3}


def test_delimited_text_keeps_every_value(spark, tmp_path):
    texts = ["a,b", "|", "||x|", "\\", "\\n", "two\nlines", "a\r\nb", " spaced ", "#1", "", None, "\\N", "名前", '"', "x\\|"]
    rows = [(i, t, at(1) + dt.timedelta(microseconds=i)) for i, t in enumerate(texts)]
    path = str(tmp_path / "out")
    files.csv_dialect_write(spark.createDataFrame(rows, "id int, name string, time timestamp"), path)
    with open(os.path.join(path, "part-extra.csv"), "w") as extra:
        extra.write("# a comment\n|77|,|fine|,||\nnot a row\n")
    good, bad = files.csv_dialect_scan(spark, path, "id int, name string, time timestamp")
    found = {r.id: (r.name, r.time) for r in good.where("id < 77").collect()}
    assert found == {i: (None if t == "\\N" else t, when) for i, t, when in rows}
    assert [r[0].strip() for r in bad.where("_corrupt_record like 'not%'").collect()] == ["not a row"]


def test_clean_actions_survive_a_restart(spark, data_root, tmp_path):
    table_dir, out = os.path.join(data_root, "sf0.01"), str(tmp_path / "clean")
    first = streams.actions_without_retries(spark, table_dir, out)
    again = streams.actions_without_retries(spark, table_dir, out)
    assert first.count() == again.count() < load(spark, table_dir, "user_actions").count()
    assert streams.first_deliveries(again).count() == again.count()
