"""Token counts, chat repair and spelling groups against brute force, on rows
that are made up for the tests, odd ones included."""

import hashlib
import heapq
import os
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm import chat_repair, spelling, token_counts

# ------------------------------------------------------------- token counts


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(token_counts.default_vocabulary())


TEXTS = [
    None,
    "",
    " \n\t",
    "It's what they'll SAY; don't 1234 words!!",
    "é é ÉCOLE Ünïcode œuvre ½ ² Σίσυφος ΟΔΟΣ İstanbul",
    "漢字かな 한국어 русский текст",
    "a<|endoftext|>b <|startoftext|><|ENDOFTEXT|> <|endoftext|",
    "x" * 50_000,
    "\x1c\x85  ᠎​ end",
    "twice", "twice",
]


def test_token_counts_equal_the_tokenizer(spark, tokenizer):
    rows = [(i if i % 4 else None, text, "other") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long".replace("n long", "n_tokens string"))
    expected = Counter((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t, _ in rows)
    for common in (5, 100_000):
        found = token_counts.token_counts(docs, token_counts.default_vocabulary(), common=common)
        assert Counter(map(tuple, found.collect())) == expected


def test_token_counts_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.token_counts(docs, token_counts.default_vocabulary()).collect() == []


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.characters(codec="utf-8"), st.sampled_from("aAéß'sΣσ́̈ \n<|>½"))))
def test_pieces_of_pre_tokens_add_up(text):
    cut = _pre_tokens()
    assert sum(cut.pieces(cut(text))) == len(cut.tokenizer.encode(text, add_special_tokens=False))


def _pre_tokens(kept=[]):
    if not kept:
        kept.append(token_counts.PreTokens(token_counts.default_vocabulary()))
    return kept[0]


# -------------------------------------------------------------- chat repair


def brute_repair(turns: str) -> tuple[int, str]:
    """The least (cost, edits) over all ways to edit the turns, searched in
    the order of cost and letters."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, roles = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if (at, roles[-1:]) in done:
            continue
        done.add((at, roles[-1:]))
        options = [("I", 2, at, role) for role in "ua"]
        if at < len(turns):
            options.append(("D", 3, at + 1, ""))
            if turns[at] != chat_repair.GONE:
                late = turns[at].isupper()
                options.append(("K", late, at + 1, turns[at].lower()))
                options += [("R", 2 + late, at + 1, role) for role in "ua"]
        for letter, more, to, role in options:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + more, edits + letter, to, roles + role))


@settings(max_examples=500, deadline=None)
@given(st.text("sSuUaAoOx", max_size=12))
def test_auction_finds_the_cheapest_first_repair(turns):
    assert chat_repair.cheapest_repair(turns) == brute_repair(turns)


def test_repaired_chats(spark):
    # Made-up chats.
    rows = [
        (1, 0, "user", "Hello there."), (1, 1, "assistant", "Yes."),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", "And then"), (2, None, None, None),
        (3, 5, "tool", "Result."),
        (None, 1, "assistant", "Alone."),
        (4, 1, "user", " \n"),
    ]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, id int")
    more = spark.createDataFrame([(9,), (9,), (1,)], "conv_id long")
    report = {r.conv_id: r.asDict() for r in chat_repair.repair_report(turns, more).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = {
        1: (0, 0, 0, 0, 0, 0, "KK", "user:Hello there.\nassistant:Yes."),
        2: (2, 1, 1, 1, 2, 7, "DKDK", "user:One.\nassistant:And then"),
        3: (0, 0, 0, 0, 0, 3, "D", ""),
        None: (0, 0, 0, 0, 0, 2, "IK", "user:\nassistant:Alone."),
        4: (0, 1, 0, 0, 0, 3, "D", ""),
        9: (0, 0, 0, 0, 0, 0, "", ""),
    }
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert {k: tuple(r[n] for n in names) for k, r in report.items()} == {k: v[:7] for k, v in expected.items()}
    assert {k: r["repaired_sha256"] for k, r in report.items()} == {k: digest(v[7]) for k, v in expected.items()}


def test_repair_of_a_long_chat_and_of_none(spark):
    turns = spark.range(4000).selectExpr("1L as conv_id", "id as turn", "if(id % 3 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text")
    plan = chat_repair.plan_repairs(turns).first()
    letters = "".join("u" if i % 3 == 0 else "a" for i in range(4000))
    assert (plan.cost, plan.edits) == chat_repair.cheapest_repair(letters)
    repaired = chat_repair.apply_repairs(turns, chat_repair.plan_repairs(turns)).orderBy("place").collect()
    assert re.fullmatch("(ua)+", "".join(r.role[0] for r in repaired))
    assert chat_repair.repair_report(turns.limit(0)).collect() == []


# ---------------------------------------------------------- spelling groups


def brute_groups(counts: dict[str, int], times: int = 10) -> dict[str, tuple]:
    near, gaps = defaultdict(set), defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            gaps[word[:i], word[i + 1 :]].add(word)
            if (shorter := word[:i] + word[i + 1 :]) in counts:
                near[word].add(shorter)
                near[shorter].add(word)
    for group in gaps.values():
        for word in group:
            near[word] |= group - {word}
    best = {word: min(others, key=lambda o: (-counts[o], o)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if counts[other] >= times * counts[word]}

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}


def groups_of(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    return {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.spelling_groups(words).collect()}


def test_spelling_groups(spark):
    letters, counts = "abé", {}
    # Every fifth word over three letters, with counts that tie often and chain over three steps.
    for size in (7, 8):
        for i in range(0, 3**size, 5):
            word = "".join(letters[i // 3**k % 3] for k in range(size))
            counts[word] = 10 ** (i % 4)
    assert groups_of(spark, counts) == brute_groups(counts)


def test_spelling_of_very_long_words(spark):
    base = "lorem" * 9  # 45 letters
    words = [base[:39], base[:40], base[:41], base[:42], base, base[:20] + "x" + base[21:], base[1:], "a" * 300, "a" * 301, "a" * 299 + "b", "z" * 5000, "z" * 4999]
    counts = {word: 10 ** (i % 3) for i, word in enumerate(words)}
    assert groups_of(spark, counts) == brute_groups(counts)


def test_words_are_counted_in_whole_texts(spark):
    texts = [None, "", "Straße STRASSE_straße", "abcdefg1abcdefg ABCDEFG", "short abcdefgh", "Éclairs éclairs Éclairs"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = {r.word: r.n for r in spelling.word_counts(docs).collect()}
    assert found == {"abcdefg": 3, "Éclairs": 2}
    assert spelling.spelling_report(docs.limit(0)).collect() == []


def test_vocabulary_file_is_found():
    assert os.path.exists(token_counts.default_vocabulary())
