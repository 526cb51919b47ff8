import pytest


def test_codec_round_trip_on_odd_values(spark):
    # made-up ids and names: negative, above 32 bits, non-ASCII, empty, null
    from pyspark.sql import functions as F

    from tidemark.functions.records import decode_id, decode_name, encode_id_name

    rows = [(1, "ann"), (-5, "Zoë 名"), (2**40 + 7, ""), (3, None), (None, "x")]
    df = spark.createDataFrame(rows, "user_id bigint, user_name string")
    out = df.select(
        "user_id", "user_name", encode_id_name(F.col("user_id"), F.col("user_name")).alias("p")
    ).select("user_id", "user_name", "p", decode_id(F.col("p")).alias("i"), decode_name(F.col("p")).alias("n"))
    got = {(x.user_id, x.user_name): (x.p, x.i, x.n) for x in out.collect()}
    assert got[(1, "ann")][0] == bytes.fromhex("00000001" "00000003") + b"ann"
    assert got[(-5, "Zoë 名")][1:] == (-5, "Zoë 名")
    assert got[(2**40 + 7, "")][1:] == (7, "")
    assert got[(3, None)][1:] == (3, "")
    assert got[(None, "x")] == (None, None, None)
