import os
import tempfile

import pytest
from oracle import assert_same

from tidemark.plans import columns as c
from tidemark.plans import columns_sql as q
from tidemark.sources import files

CASES = [
    (c.member_text_columns, q.MEMBER_TEXT_COLUMNS_SQL),
    (c.order_money_columns, q.ORDER_MONEY_COLUMNS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_oracle(spark, table_dir, duck_for, job, sql):
    assert_same(job(spark, table_dir), duck_for(table_dir), sql)


def test_time_columns_round_trip(spark, table_dir):
    from pyspark.sql import functions as F

    t = c.action_time_columns(spark, table_dir)
    bad = t.where(
        (F.col("ts_from_ms") != F.date_trunc("millisecond", "ts"))
        | (F.col("ts_parsed") != F.date_trunc("second", "ts"))
        | (F.unix_micros("ts_plus_10m") - F.unix_micros("ts") != 600_000_000)
    )
    assert bad.count() == 0


def test_json_columns_round_trip(spark, table_dir):
    from pyspark.sql import functions as F

    j = c.action_json_columns(spark, table_dir)
    src = c.load(spark, table_dir, "user_actions").select("guid", "event_id", "page_id", "duration_ms", "info")
    got = sorted(map(repr, j.select("guid", "event_id", "page_id", "duration_ms", F.to_json("info")).collect()))
    want = sorted(map(repr, src.select("guid", "event_id", "page_id", "duration_ms", F.to_json("info")).collect()))
    assert got == want


def test_info_columns(spark, table_dir):
    rows = c.action_info_columns(spark, table_dir).limit(200).collect()
    assert all(r.pair[0] is not None for r in rows)


def test_csv_dialect_json_text_and_lines(spark):
    # made-up rows for the file readers: quoted fields, \N nulls, comments, a broken line
    d = tempfile.mkdtemp(prefix="tidemark-files-")
    csv_path = os.path.join(d, "people.csv")
    with open(csv_path, "w") as f:
        f.write("# a comment line\n1,|Ann, Lee|,30\n2,Bob,\\N\n3,Cy,notanumber\n")
    good, bad = files.csv_dialect_scan(spark, csv_path, "id int, name string, age int")
    assert sorted((r.id, r.name, r.age) for r in good.collect()) == [(1, "Ann, Lee", 30), (2, "Bob", None)]
    assert bad.count() == 1
    json_path = os.path.join(d, "events.json")
    with open(json_path, "w") as f:
        f.write('{"id": 1, "friends": [{"name": "a", "info": {"k": "v"}}]}\n{"id": 2}\n{"id": 3, "fri\n')
    good, bad = files.json_scan(spark, json_path, "id int, friends array<struct<name:string, info:map<string,string>>>")
    assert sorted(r.id for r in good.collect()) == [1, 2] and bad.count() == 1
    lines = files.inline_table(spark, [(" 5 , x ,1.5",), ("bad,y,z",)], "value string")
    typed = files.line_stream(lines, "n int, s string, v double").collect()
    assert (typed[0].n, typed[0].s, typed[0].v) == (5, "x", 1.5) and typed[1].n is None
    out = files.parquet_io(files.number_range(spark, 0, 10, 3), os.path.join(d, "nums"))
    assert sorted(r.id for r in out.collect()) == [0, 3, 6, 9]
    n, head = files.preview(out, 2, ["id"])
    assert n == 4 and [r.id for r in head] == [0, 3]
    tables = files.register_views(spark, {"nums_v": out, "big_v": "SELECT id FROM nums_v WHERE id > 3"})
    assert {"nums_v", "big_v"} <= {t.name for t in tables}
    assert spark.sql("SELECT count(*) AS n FROM big_v").first().n == 2


def test_udfs_from_sql(spark):
    from tidemark.functions import udfs

    udfs.register_scalar(spark, "upper_text", udfs.upper_text, "string")
    udfs.register_aggregate(spark, "mean_of", udfs.mean_of, "double")
    # made-up scores for the grouped aggregate
    spark.createDataFrame([("male", 80.0), ("male", 100.0), ("female", 90.0)], "gender string, score double").createOrReplaceTempView("scores")
    got = {r.g: r.m for r in spark.sql("SELECT upper_text(gender) AS g, mean_of(score) AS m FROM scores GROUP BY upper_text(gender)").collect()}
    assert got == {"MALE": 90.0, "FEMALE": 90.0}


def test_replicate_tables_by_regex(spark, table_dir):
    from pyspark.sql import functions as F

    from tidemark.operators import cdc
    from tidemark.plans.warehouse import log_changes

    chg = log_changes(spark, table_dir)
    latest = cdc.replicate_tables(None, chg, "^(areas)$", ["area_id"], database="shopdb", startup="latest")
    direct = cdc.apply_changes(
        None,
        cdc.table_changes(chg, "areas").select(F.col("row")["area_id"].alias("area_id"), "row", "op", *cdc.CHANGE_ORDER).where(
            F.col("area_id").isNotNull()
        ),
        ["area_id"],
        ["row"],
    )
    assert sorted(map(repr, latest.collect())) == sorted(map(repr, direct.collect()))
