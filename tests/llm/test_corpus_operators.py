"""Corpus operators against brute force on small built tables.  All texts,
credentials and chat turns here are made up for the tests."""

import hashlib
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import chat, decontamination, exact_dedup, lm_score, packing, quality, repeats, secret_scan, simhash, warc
from tidemark.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, kept boolean"


def prose(seed, words, vocabulary=3000):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}é" if pick.random() < 0.1 else f"w{pick.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Ids and texts: nulls, empty, copies, near copies, one very long text."""
    base = [prose(i, 150) for i in range(12)]
    near = [base[0] + " tail", base[0].replace("w1", "v1", 1), base[1][:700] + prose(90, 40) + base[2][:600]]
    odd = [None, "", " \t\n", "one", "ONE", base[3].upper(), base[3], base[3], "x" * 1500, prose(91, 20_000) + base[4]]
    return list(enumerate([*base, *near, *odd]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}", False) for i, t in texts]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def nothing(spark):
    return spark.createDataFrame([], DOCS)


def fold(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def test_exact_duplicates(spark, docs, texts):
    groups = defaultdict(list)
    for i, t in texts:
        groups[fold(t)].append(i)
    want = {(i, max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    found = exact_dedup.exact_duplicates(docs)
    assert {(r.id, r.keep_id, r.group_size, r.kept) for r in found.collect()} == want
    left = exact_dedup.drop_exact_duplicates(docs.unionByName(docs))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(max(g) for g in groups.values())
    assert exact_dedup.exact_duplicates(nothing(spark)).count() == 0


def test_rows_without_id_are_deduplicated(spark):
    rows = spark.createDataFrame([(None, "a", "", "", True), (None, "A", "", "", True), (None, "b", "", "", True)], DOCS)
    assert exact_dedup.drop_exact_duplicates(rows).count() == 2


def test_misra_gries_finds_every_frequent_digest(spark):
    values = [b"hot"] * 400 + [b"warm"] * 150 + [str(i).encode() for i in range(450)]
    random.Random(1).shuffle(values)
    rows = spark.createDataFrame([(bytearray(v),) for v in values], "digest binary").repartition(5)
    found = {bytes(r.digest) for r in exact_dedup.frequent_digests(rows, len(values), parts=10).collect()}
    assert {b"hot", b"warm"} <= found and len(found) <= 13


def slow_fingerprint(text, width=4):
    words = fold(text).encode().split()
    shingles = [b" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a in nodes:
        for b in nodes:
            if linked(a, b):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {n: root(n) for n in nodes}


def test_near_duplicates(spark, docs, texts):
    fps = {i: slow_fingerprint(t) for i, t in texts}
    want = slow_components(sorted(fps), lambda a, b: (fps[a] ^ fps[b]).bit_count() <= 4)
    found = {r.id: (r.fp % (1 << 64), r.component) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (fps[i], want[i]) for i in fps}
    assert {r.doc_id for r in simhash.drop_near_duplicates(docs).collect()} == set(want.values())
    assert simhash.near_duplicates(nothing(spark)).count() == 0


@pytest.mark.parametrize("posting_rows", [3, 20_000])
def test_links_connect_dense_groups(spark, posting_rows):
    pick = random.Random(2)
    centres = [pick.getrandbits(64) for _ in range(6)]
    fps = {c ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(4))) for c in centres for _ in range(25)}
    want = slow_components(sorted(fps), lambda a, b: (a ^ b).bit_count() <= 4)
    rows = spark.createDataFrame([(int(np.uint64(f).astype(np.int64)),) for f in fps], "fp long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.near_links(rows, posting_rows=posting_rows).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    known = set(links)
    assert slow_components(sorted(fps), lambda a, b: (a, b) in known) == want


def test_components_of_a_long_chain(spark):
    edges = spark.range(60).selectExpr("id as a", "id + 1 as b").union(spark.sql("select 200L, 100L union all select 7L, 7L"))
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 200: 100}


def test_repeated_passages(spark, docs, texts):
    size, data = 400, [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(t[p : p + size] for _, t in data for p in range(len(t) - size + 1))
    want = {}
    for i, t in data:
        covered = np.zeros(len(t), bool)
        for p in range(len(t) - size + 1):
            if seen[t[p : p + size]] > 1:
                covered[p : p + size] = True
        want[i] = np.frombuffer(t, np.uint8)[~covered].tobytes()
    assert {r.id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()} == want
    assert repeats.remove_repeats(nothing(spark)).count() == 0


def test_difference_covers():
    for r in range(5):
        modulus, numbers = repeats.difference_cover(r)
        assert {(a - b) % modulus for a in numbers.tolist() for b in numbers.tolist()} == set(range(modulus))


@pytest.mark.parametrize("block_words", [15, 2_000_000])
def test_contamination(spark, docs, texts, block_words):
    items = [(1, " ".join(texts[0][1].split()[5:30])), (2, "ONE"), (3, None), (4, prose(91, 16)), (5, prose(99, 30)), (None, texts[5][1])]
    wanted = {}
    windows = [(k, w[p : p + 13]) for k, t in items for w in [decontamination.words((t or "").encode())] for p in range(max(1, len(w) - 12)) if w]
    for i, t in texts:
        words, hit, owners = decontamination.words((t or "").encode()), set(), set()
        for k, w in windows:
            for p in range(len(words) - len(w) + 1):
                if words[p] == w[0] and words[p : p + len(w)] == w:
                    hit |= set(range(p, p + len(w)))
                    owners |= {str(k)} - {"None"}
        wanted[i] = (len(words), len(hit), sorted(owners))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contamination(docs, benchmark, block_words=block_words).collect()
    assert {r.id: (r.n_words, sum(s.end - s.start for s in r.spans), r["items"]) for r in found} == wanted
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert {r.doc_id for r in kept.collect()} == {i for i, (n, hit, _) in wanted.items() if not hit or 20 * hit < n}
    assert decontamination.contamination(docs, benchmark.limit(0)).count() == len(texts)


def test_packing_is_gapless_and_exact(spark, docs, texts):
    from tokenizers import Tokenizer

    path = packing.default_ranks()
    whole = Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    whole.encode_special_tokens = True
    extra = [(100, "a  b   c \n d\t e <|endoftext|> 's 12 ", "", "", True), (101, "  　x \u0085y", "", "", True)]
    rows = packing.pack(docs.unionByName(spark.createDataFrame(extra, DOCS)), path).collect()
    bins, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
        pieces[r.id].append((r.start, bytes(r.token_bytes), r.ids_crc32, r.doc_tokens))
    for parts in bins.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    for i, t in [*texts, *((e[0], e[1]) for e in extra)]:
        parts = sorted(pieces[i])
        ids = np.array([*whole.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert b"".join(p[1] for p in parts) == ids
        assert all(zlib.crc32(p[1]) == p[2] and p[3] == len(ids) // 4 for p in parts)
    assert packing.pack(nothing(spark), path).count() == 0


@pytest.mark.parametrize("space", [" ", "\n", "\t \n"])
def test_long_white_space_is_encoded(space):
    from tokenizers import Tokenizer

    path = packing.default_ranks()
    whole = Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    run, short = space * (1_200_000 // len(space)), space * (packing.LONG_SPACE // len(space))
    for text in (run, f"a{run}", f"{run}b c", f"a {run}'s\x1c{short}12{short}\x1f{short}\u3000"):
        ids = np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert packing.TokenBytes(path)(text) == ids


def test_secret_spans():
    text = 'é x1 = "Ab9$kQ7z!mP2" + "tail99"\nself.db_password = x1\nnote: password: token: abcdef12 AKIA' + "B2" * 8 + " " + "0a" * 13
    spans = [(secret_scan.KINDS[k], text[a:b]) for a, k, b in secret_scan.find_secrets(text)]
    assert ("literal", "Ab9$kQ7z!mP2") in spans and ("literal", "tail99") in spans
    assert ("access", "AKIA" + "B2" * 8) in spans and ("hex", "0a" * 13) in spans
    assert not [s for s in spans if s[0] == "assign" and "abcdef12" in s[1]]  # taken by the shorter match before it
    assert secret_scan.find_secrets("Dear all: the key point = none. " * 50) == []
    assert secret_scan.find_secrets("z" * 200_000 + ":") == []


@pytest.mark.parametrize(
    "line",
    [
        'client_secret: str = "{}"',
        'const dbPwd: string = "{}";',
        "let dbPwd: string | null='{}'",
        'client_secret: Optional[Dict[str, str]] = "{}"',
        'const DB_PWD: &\'static str = "{}";',
        'pwd: std::string::String = "{}"',
        'INFO: db_pwd = "{}"',
        "INFO: db_pwd = {}",
        'WARN: config: client_secret: str = "{}"',
        'INFO: x = "{}"\ndb_pwd = x',
        "db_pwd: {} host = db1",
        "db_pwd: {}",
    ],
)
def test_typed_and_labelled_assignments(line):
    made_up = "Ab9$kQ7z!mP2"  # not a real credential
    text = line.format(made_up)
    assert {text[a:b] for a, b in secret_scan.assigned_secrets(text)} == {made_up}


def test_types_are_no_values():
    # Made-up text: the value belongs to "title", not to the type.
    assert secret_scan.assigned_secrets('title: Label = "Ab9$kQ7z!mP2"\ndb_pwd: Label\n') == set()
    for long in ("a:" * 100_000, "a: " * 70_000, "a: b + " * 30_000, "a:b[" * 50_000 + "=", "x=" * 100_000, "a: b = " * 30_000):
        secret_scan.assigned_secrets(long)


def test_every_piece_of_a_long_constant_is_reported():
    pieces = [f"aB{i}$" for i in range(250)]  # made up, not a real credential
    text = "x = '_'\n" + "".join(f"x = x + '{p}'\n" for p in pieces) + "x = x + x\n" * 60 + "db_pwd = x\n"
    assert [text[a:b] for a, b in sorted(secret_scan.assigned_secrets(text))] == ["_", *pieces]


def test_secret_scan_rows(spark, docs, texts):
    assert secret_scan.scan_secrets(docs).count() == len(texts)
    assert secret_scan.scan_secrets(nothing(spark)).count() == 0


def test_archive_round_trip(spark, tmp_path):
    page = "<p>é\r\n\r\nWARC-Type: revisit</p>" * 9
    rows = [(3, "http://a/\r\nx", page), (1, None, page), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", page + "."), (6, "u", page + ".")]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == 4
    found = warc.read_archive(spark, str(tmp_path / "a")).collect()
    types = {(r.key, r.record_type, r.refers_to) for r in found}
    assert types == {(1, "response", None), (3, "revisit", "<urn:page:1>"), *((k, "response", None) for k in (2, 4, 5, 6))}
    payloads = {k: (h or "").encode() for k, _, h in rows}
    for r in found:
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        assert len(rest) == r.content_length + 4 and rest.endswith(b"\r\n\r\n") and head.startswith(b"WARC/1.1\r\n")
        assert r.payload_digest == hashlib.sha256(payloads[r.key]).hexdigest() and r.payload_bytes == len(payloads[r.key])
        if r.record_type == "response":
            assert rest[:-4].partition(b"\r\n\r\n")[2] == payloads[r.key]


def test_chats_read_back(spark):
    nasty = "a\\<|eot_id|>\\\\<|start_header_id|>user<|end_header_id|></s>[INST] x [/INST]<"
    turns = [("user", "hi"), ("user", nasty), ("assistant", nasty), ("assistant", ""), (None, None), ("<|turn|>", "\n")]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(turns)] + [(2, 0, "user", "x"), (None, None, "assistant", "y")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    found = {r.id: r for r in chat.format_chats(frame).select("*", chat.read_turns(F.col("formatted")).alias("turns"), chat.trained_texts(F.col("formatted"), F.col("loss_mask")).alias("trained")).collect()}
    assert [tuple(t) for t in found[1].turns] == [(r or "", t or "") for r, t in turns]
    assert found[1].trained == [nasty, ""] and found[2].trained == [] and found[None].trained == ["y"]
    assert found[1].formatted.count("<|eot_id|>") == 4
    assert chat.chat_report(frame.limit(0)).count() == 0


def test_scores(spark, docs, texts):
    found = {r.id: r for r in lm_score.score_texts(docs, F.col("doc_id") % 5 == 1).collect()}
    counts = Counter(w for i, t in texts if i % 5 != 1 for w in [*(t or "").encode().lower().split(), b""])
    total, distinct = sum(counts.values()), len(counts)
    for i, t in texts:
        words = [*(t or "").encode().lower().split(), b""]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert found[i].base_score == pytest.approx(base) and found[i].n_known == sum(w in counts for w in words)
        assert found[i].score < 0 and found[i].train_tokens == total
    assert lm_score.score_texts(nothing(spark), F.lit(False)).count() == 0
    assert lm_score.score_texts(docs, F.lit(True)).where("n_known > 0").count() == 0


def assert_normalised(model, before):
    """The probabilities of all symbols after ``before`` add up to one."""
    each = [model.log_probabilities(np.append(before, symbol))[0] for symbol in range(model.vocabulary.symbols)]
    assert np.exp(each).sum() == pytest.approx(1, abs=1e-4)


def test_tokens_are_words_and_one_end():
    texts = [b"", b" ", b"  A \x0b\x0cb\r\n\tC\x1c\xc3\x85 ", b"x", "\u00a0\u3000Y".encode()]
    found, lengths = lm_score.tokens(pa.array(texts))
    assert found.to_pylist() == [w for t in texts for w in [*t.lower().split(), b""]]
    assert lengths.tolist() == [len(t.split()) + 1 for t in texts]


def test_model_is_normalised_and_learns():
    pick = np.random.default_rng(0)
    words = np.cumsum(pick.integers(1, 3, 40_000)) % 50  # the next word is one or two further on
    vocabulary = lm_score.Vocabulary([(str(i).encode(), 100) for i in range(50)], {}, 5000, 50)
    model = lm_score.LogBilinear(vocabulary)
    model.start_training()
    untrained = model.log_probabilities(words[-2000:]).mean()
    for piece in lm_score._pieces(lm_score._line([words[:38_000]], vocabulary.symbols), 500):
        model.train(piece, pick)
    assert model.log_probabilities(words[-2000:]).mean() > untrained + 0.5
    assert_normalised(model, words[:4])


def test_context_tells_words_with_equal_endings_apart():
    # Made-up words: 300 pairs, where "a..ork" is followed by "b..ork" of the same number.
    pick = np.random.default_rng(0)
    names = [f"{side}{i}ork".encode() for i in range(300) for side in "ab"]
    vocabulary = lm_score.Vocabulary([(w, 200) for w in names], {}, 120_000, 600)
    assert (vocabulary.families.sizes > 1).any() and (vocabulary.classes.sizes > 1).any()
    text = b" ".join(b"a%dork b%dork" % (i, i) for i in pick.integers(0, 300, 60_000).tolist())
    words = vocabulary.read(pa.array([text]))[0][:-1]
    model = lm_score.LogBilinear(vocabulary)
    model.start_training()
    untrained = model.log_probabilities(words[-4000:]).mean()
    for _ in range(4):
        for piece in lm_score._pieces(lm_score._line([words[:116_000]], vocabulary.symbols), 500):
            model.train(piece, pick)
    assert model.log_probabilities(words[-4000:]).mean() > untrained + 1
    assert_normalised(model, words[-4:])


def test_held_out_documents_score_above_word_counts(spark, data_root):
    found = lm_score.score_report(spark, f"{data_root}/sf0.1").where("held_out")
    gain = found.agg(F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")).first()[0]
    assert gain > 0.3


def test_quality_on_held_out_labels(spark, data_root):
    table = lambda name: spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
    labels = table("labels").withColumn("held_out", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0)
    scores = quality.quality_scores(table("documents"), labels.where("not held_out"), F.col("source"), F.col("lang"))
    truth = labels.where("held_out").select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("bad"))
    share = {(r.good, r.bad): r.kept for r in scores.join(truth, "id").groupBy("good", "bad").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[True, False] > 0.995 and share[False, False] < 0.15 and share[True, True] < 0.05


def test_words_of_toxic_texts_outrank_those_of_copied_ones(spark):
    # Made-up texts: "sneer" marks the toxic ones, and one toxic text has hundreds of copies.
    texts = [(f"{prose(i, 80)} sneer", 1) if i % 8 == 0 else (prose(i, 80), 0) for i in range(800)]
    copies = [(prose(5000, 400, 10**6) + " sneer", 1)] * 300
    rows = [(i, t, "en", "s", True, toxic) for i, (t, toxic) in enumerate(texts + copies)]
    table = spark.createDataFrame(rows, DOCS + ", toxic int").repartition(4)
    labels = table.select("doc_id", F.lit(1).alias("quality"), "toxic").where("doc_id % 3 > 0")
    scores = quality.quality_scores(table.drop("toxic"), labels, F.col("source"), F.col("lang"))
    wrong = scores.join(table.select(F.col("doc_id").alias("id"), "toxic"), "id").where("kept = (toxic = 1)").count()
    assert wrong <= 5


def test_quality_without_labels_keeps_everything(spark, docs, texts):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.drop_poor_documents(docs, labels, F.col("source"), F.col("lang")).count() == len(texts)
    assert quality.quality_scores(nothing(spark), labels, F.col("source"), F.col("lang")).count() == 0
