"""The corpus pipeline's stages on made-up documents with missing and shared
ids, missing texts and copies, and on an empty table."""

import random

import pytest

import corpus_pipeline
from tidemark.llm import secret_scan

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars int"


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(words)) + "."


TEST_ITEM = prose(1000, 30)
ROWS = [
    (1, prose(1)), (2, prose(2)), (2, prose(3) + " " + TEST_ITEM), (None, prose(4)), (None, prose(5) + " " + TEST_ITEM),
    (6, prose(6)), (7, prose(6).upper()), (7, prose(6)), (8, None), (9, ""), (None, None), (10, prose(10) * 300),
]


@pytest.fixture(scope="module")
def table_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, "en", "web", len(text or "")) for i, text in ROWS]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(5, TEST_ITEM), (None, None)], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_rows_are_judged_by_their_own_text(spark, table_dir):
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    found = stage("decontamination")(spark, docs, table_dir)
    assert found.columns == docs.columns
    assert kept(found) == sorted(((i, t) for i, t in ROWS if TEST_ITEM not in (t or "")), key=repr)


def test_one_exact_copy_stays(spark, table_dir):
    found = stage("exact_dedup")(spark, spark.read.parquet(f"{table_dir}/documents.parquet"), table_dir)
    texts = [(t or "").lower() for _, t in kept(found)]
    assert sorted(texts) == sorted({(t or "").lower() for _, t in ROWS})
    assert {i for i, t in kept(found) if (t or "").lower() == prose(6)} == {7}
    assert {i for i, t in kept(found) if not t} == {9}


def test_all_stages_and_an_empty_table(spark, table_dir):
    docs = spark.read.parquet(f"{table_dir}/documents.parquet")
    for name, run in corpus_pipeline.STAGES[:-1]:
        assert run(spark, docs, table_dir).columns == docs.columns
        assert run(spark, docs.limit(0), table_dir).collect() == []
    assert stage("packing")(spark, docs.limit(0), table_dir).collect() == []
    pieces = corpus_pipeline.run(spark, table_dir)
    assert {r.doc_id for r in pieces.collect()} >= {1, 2, 7, 10}


# Made-up key, not a real one.
KEY = "x7Kq9Zt2Lw4Rb8"


@pytest.mark.parametrize(
    "code",
    [
        'config["db_pwd"] = "{}"', 'db_pwd = ("{}")', 'db_pwd = """{}"""', 'db_pwd = f"{}"', 'db_pwd = b"{}"', 'db_pwd =\n    "{}"',
        'db_pwd = \\\n  "{}"', 'db_pwd = get_env("X", "{}")', "db_pwd = [\n  '{}',\n]",
    ],
)
def test_secrets_in_ordinary_source_code(code):
    text = "import os\n" + code.format(KEY) + "\nprint(1)\n"
    assert [text[a:b] for a, k, b in secret_scan.find_secrets(text) if secret_scan.KINDS[k] == "literal"] == [KEY]


def test_function_names_are_no_secrets():
    assert secret_scan.find_secrets('db_pwd = read_setting_Xy12("a")\n') == []
    for hostile in ("a=(" * 20_000, 'a="' * 20_000, "a.a." * 20_000, "a:" + " " * 50_000):
        assert secret_scan.wrapped_secrets(hostile) == set()
