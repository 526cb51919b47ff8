"""Grouping the spelling variants of a corpus's words.

Words are near if one inserted, deleted or replaced letter turns one into the
other.  A rare word takes the form of a much more frequent near word, and
following forms leads to the root of its group.

Near words are found on a trie kept as a table of edges ``(node, letter)``,
where a node is the text of its path, with the letters that may follow.  A table of states ``(path, n, at, node,
edits)`` holds how far each word has been read and where that led; it is
joined with the edges of one depth after another, and a state that reaches
the end of a word with one edit has found a near word.  An edit leaves the
first or the last half of a word intact, so words enter a trie of words at
their middle, and a trie of reversed words likewise: no state ever lies at the
few crowded nodes near the root.  A node has no more edges than there are
letters.

Words of more than ``LONG`` letters would need as many joins.  They are
compared by digests instead: near words agree in what stands before and after
some letter.

A word is a maximal run of the letters A-Z, a-z and U+00C0 to U+00FF, with
only A-Z lower-cased.  A null text has none; an empty table gives an empty
result.  Texts and words of any length are used whole.  Only the text column
is read, so other columns may have any names.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import map_batches, stored

LETTERS = "A-Za-z\\u00C0-\\u00FF"
#: Every path starts with the mark of its trie and ends with ``END``.
FORWARD, BACKWARD, END = ">", "<", "."
LONG = 40
#: Distinct words that a task holds before it passes them on.
HELD = 100_000
#: A form occurs at least this many times as often as its variants.
TIMES = 10


def lower_words(text: str) -> str:
    """The text with only A-Z lower-cased."""
    return text.lower() if text.isascii() else text.encode().lower().decode()


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``(word, n)`` for words of at least ``min_length`` letters and
    ``min_count`` occurrences."""

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = re.compile(f"[{LETTERS}]{{{min_length},}}"), Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(words.findall(lower_words(text.as_py())))
                if len(counts) > HELD:
                    yield table(counts)
                    counts = Counter()
        yield table(counts)

    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return map_batches(texts, count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _letter(text: Column, at: Column) -> Column:
    return F.substr(text, at, F.lit(1))


def _bit(letter: Column) -> Column:
    """One of 64 bits for a letter.  Some letters share a bit, so a missing bit
    rules a letter out and a present one proves nothing."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter) % 64)


def _next_states() -> Column:
    """What a state becomes along an edge, as an array of zero to two states.
    With its edit spent, a state goes on only where its next letter may follow.
    A letter is only replaced by a later one, so two words meet once."""
    here, after = _letter(F.col("path"), F.col("at")), _letter(F.col("path"), F.col("at") + 1)
    letter, fresh = F.col("letter"), (F.col("edits") == 0) & (here != END)
    state = lambda step, edits: F.struct((F.col("at") + step).alias("at"), F.concat("node", "letter").alias("node"), edits.alias("edits"))
    follows = lambda step: (letter == END) | (F.col("onward").bitwiseAND(_bit(_letter(F.col("path"), F.col("at") + step))) != 0)
    read = F.when((letter == here) & F.when(F.col("edits") == 0, letter != END).otherwise(follows(1)), state(1, F.col("edits")))
    replaced = F.when(fresh & (letter > here) & follows(1), state(1, F.lit(1)))
    deleted = F.when(fresh & (letter != here) & (letter == after) & follows(2), state(2, F.lit(1)))
    return F.array_compact(F.array(F.coalesce(read, replaced), deleted))


def _short_pairs(words: DataFrame) -> DataFrame:
    """``(word, near)`` where ``near`` is ``word`` with a letter replaced or
    deleted, for words of up to ``LONG + 1`` letters."""
    size = F.length("word")
    tries = [(FORWARD, F.col("word"), F.floor(size / 2)), (BACKWARD, F.reverse("word"), F.ceil(size / 2))]
    paths = F.array(*(F.struct(F.concat(F.lit(mark), text, F.lit(END)).alias("path"), (middle + 1).cast("int").alias("depth")) for mark, text, middle in tries))
    paths = stored(words.where(size <= LONG + 1).select(F.inline(paths)), "paths", "depth")
    # A near word is at most one letter shorter or longer, which moves its middle by one at most.
    nodes = paths.select("path", F.explode(F.sequence(F.col("depth") - 1, F.length("path") - 1)).alias("depth"))
    letter = lambda ahead: _letter(F.col("path"), F.col("depth") + ahead)
    edges = nodes.groupBy("depth", F.left("path", "depth").alias("node"), letter(1).alias("letter")).agg(F.bit_or(_bit(letter(2))).alias("onward"))
    edges = stored(edges, "edges", "depth")
    first, last = paths.agg(F.min("depth"), F.max(F.length("path"))).first()
    found, states = [], None
    for depth in range(first or 0, last or 0):
        entering = paths.where(F.col("depth") == depth).select(
            "path", (F.col("depth") + 1).alias("at"), F.left("path", "depth").alias("node"), F.lit(0).alias("edits")
        )
        states = entering if states is None else entering.unionByName(states)
        # A node has few edges, so each task can hold its share of them as a hash table.
        onward = edges.where(F.col("depth") == depth).drop("depth").hint("shuffle_hash")
        reached = states.join(onward, "node").select("path", F.inline(_next_states()))
        reached = stored(reached, "states")
        ended = F.endswith("node", F.lit(END))
        found.append(reached.where(ended).select("path", "node"))
        states = reached.where(~ended)
    if not found:
        return words.select("word", F.col("word").alias("near")).limit(0)
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    inner = lambda path: F.substr(path, F.lit(2), F.length(path) - 2)
    word = lambda path: F.when(F.startswith(path, F.lit(FORWARD)), inner(path)).otherwise(F.reverse(inner(path)))
    pairs = pairs.select(F.startswith("path", F.lit(BACKWARD)).alias("backward"), word(F.col("path")).alias("word"), word(F.col("node")).alias("near"))
    # A letter missing from a run of equal ones in the middle is found in both tries.
    middle = F.floor(F.length("word") / 2).cast("int")
    return pairs.where(~F.col("backward") | (F.left("word", middle) != F.left("near", middle))).select("word", "near")


def _split_digests(word: str) -> tuple[list[int], list[int]]:
    """Digests of the text before and from each position."""
    prime, base = (1 << 61) - 1, 0x1F3D5B79A2C4E68
    before, after = [0], [0]
    for letter in word:
        before.append((before[-1] * base + ord(letter)) % prime)
    for letter in reversed(word):
        after.append((after[-1] * base + ord(letter)) % prime)
    return before, after[::-1]


def _long_pairs(words: DataFrame) -> DataFrame:
    """The same where the longer word has more than ``LONG + 1`` letters: both
    words without one letter, or one of them whole, are equal before and after
    it."""

    def splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word in batch.column(0).to_pylist():
                before, after = _split_digests(word)
                size = len(word)
                # Any letter of a run of equal ones may go; the first stands for all.
                columns = [[word] * (2 * size + 1), [*range(size), *range(size + 1)], before[:-1] + before, after[1:] + after]
                kinds = ["run" if i and word[i] == word[i - 1] else "letter" for i in range(size)] + ["whole"] * (size + 1)
                for start in range(0, len(kinds), 5000):
                    part = slice(start, start + 5000)
                    yield pa.RecordBatch.from_arrays([*(pa.array(c[part]) for c in columns), pa.array(kinds[part])], ["word", "at", "before", "after", "kind"])

    keys = ["at", "before", "after"]
    rows = map_batches(words.where(F.length("word") > LONG).select("word"), splits, "word string, at long, before long, after long, kind string")
    near = rows.withColumnsRenamed({"word": "near", "kind": "near_kind"})
    same_gap = (F.col("kind") != "whole") & (F.col("near_kind") != "whole") & (F.col("word") < F.col("near"))
    one_less = (F.col("kind") == "letter") & (F.col("near_kind") == "whole")
    return rows.join(near, keys).where((same_gap | one_less) & (F.length("word") > LONG + 1)).select("word", "near")


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near)`` for every two words one edit apart, both ways round."""
    pair = lambda word, near: F.struct(F.col(word).alias("word"), F.col(near).alias("near"))
    found = _short_pairs(words).unionByName(_long_pairs(words))
    return found.select(F.inline(F.array(pair("word", "near"), pair("near", "word"))))


def spelling_groups(words: DataFrame, times: int = TIMES) -> DataFrame:
    """For each row ``(word, n)``: ``n_near``, how many near words it has; its
    ``form``, the most frequent of them (the first in code-point order of
    equals) if that is at least ``times`` as frequent, with ``form_n``; and the
    ``root`` reached by following forms."""
    words = stored(words.select("word", "n"), "words")
    counted = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = counted.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    frequent = F.col("form_n") >= times * F.col("n")
    groups = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("form")).alias("form"), F.when(frequent, F.col("form_n")).alias("form_n")
    )
    groups = stored(groups, "forms")
    forms = groups.where("form is not null").select("word", "form")
    # Counts grow along forms, so no chain is longer than the digits of the largest count.
    settled, moving = [], forms.select("word", F.col("form").alias("root"))
    while True:
        moving = stored(moving.join(forms.withColumnsRenamed({"word": "root", "form": "onward"}), "root", "left"), "roots")
        settled.append(moving.where("onward is null").select("word", "root"))
        moving = moving.where("onward is not null").select("word", F.col("onward").alias("root"))
        if moving.isEmpty():
            break
    roots = settled[0]
    for more in settled[1:]:
        roots = roots.unionByName(more)
    return groups.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_report(docs: DataFrame) -> DataFrame:
    """The spelling groups of the words of the column ``text``."""
    return spelling_groups(word_counts(docs)).select("word", "form", "root", "n", "n_near", "form_n")
