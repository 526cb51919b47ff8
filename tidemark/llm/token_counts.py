"""Token counts without tokenising every document.

A tokenizer cuts a text into pre-tokens (words, digits, runs of signs) and
each pre-token into pieces, whatever stands around it.  So pieces are counted
once per distinct pre-token of the corpus, and a document's token count is
the sum over its pre-tokens of frequency times pieces.  No ids are built.

Most occurrences belong to few pre-tokens.  The ``COMMON`` most frequent
short ones, a table of bounded size, are broadcast and summed where the
texts are read; the others are joined through a shuffle, in which no key can
be frequent.

The two special strings of the vocabulary count as one token each wherever
they stand in a text.  A null text counts as empty and has no tokens, an
empty table gives an empty result, texts of any length are counted whole, and
repeated or null ids stay separate rows.  Only the id and text columns are
read, so other columns may have any names.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import map_batches, shared, stored
from tidemark.sources.tables import load

COMMON = 100_000
#: Longer pre-tokens are never broadcast, which bounds the table's bytes.
COMMON_CHARS = 40
#: Distinct pre-tokens that a task holds before it passes them on.
HELD = 100_000
TOKEN_LIMIT = 2048

_ASCII = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-z]+|[0-9]|[^\sa-z0-9]+", re.ASCII)
_LETTERS = r"'(?:s|t|re|ve|m|ll|d)|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
#: Outside these blocks, and for capital sigma, libraries may disagree on what is a letter or its lower case.
_UNSETTLED = re.compile("[^\\x00-\\u036F\\u0400-\\u052F\\u2000-\\u206F\\u3000-\\u9FA5\\uAC00-\\uD7A3]")


class PreTokens:
    """Cuts texts as the tokenizer of a vocabulary file does."""

    def __init__(self, path: str) -> None:
        import regex
        from tokenizers import Tokenizer

        # Threads cost more than they save on pieces this short, and tasks run side by side anyway.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.letters = regex.compile(_LETTERS)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def __call__(self, text: str) -> list[str]:
        """The pre-tokens of a text, special strings among them."""
        if any(s in text for s in self.special):
            parts = self.specials.split(text)
            return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else self._plain(part))]
        return self._plain(text)

    def _plain(self, text: str) -> list[str]:
        if text.isascii():
            return _ASCII.findall(text.lower())
        if _UNSETTLED.search(text):
            normal = self.tokenizer.normalizer.normalize_str(text)
            return [normal[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
        return self.letters.findall(unicodedata.normalize("NFC", text).lower())

    def pieces(self, pre_tokens: list[str]) -> list[int]:
        """How many tokens each pre-token becomes."""
        return [len(e) for e in self.tokenizer.encode_batch(pre_tokens, add_special_tokens=False)]


def pre_token_pieces(texts: DataFrame, path: str) -> DataFrame:
    """``(pre_token, n, pieces)`` for each distinct pre-token of the column
    ``text``: how often it occurs and how many tokens it makes."""

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"pre_token": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, counts = PreTokens(path), Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(cut(text.as_py()))
                if len(counts) > HELD:
                    yield table(counts)
                    counts = Counter()
        yield table(counts)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = PreTokens(path)
        for batch in batches:
            pieces = pa.array(cut.pieces(batch.column(0).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, pieces], ["pre_token", "n", "pieces"])

    distinct = map_batches(texts, count, "pre_token string, n long").groupBy("pre_token").agg(F.sum("n").alias("n"))
    return map_batches(distinct, measure, "pre_token string, n long, pieces long")


def token_counts(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", common: int = COMMON) -> DataFrame:
    """``(id, n_bytes, n_tokens)`` for each row.  ``path`` names a vocabulary
    file that every executor can open."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    pieces = stored(pre_token_pieces(rows.select("text"), path), "pieces")
    frequent = pieces.where(F.length("pre_token") <= COMMON_CHARS).orderBy(F.desc("n"), "pre_token").limit(common)
    known = shared(docs.sparkSession, {r.pre_token: r.pieces for r in frequent.select("pre_token", "pieces").toLocalIterator()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut, table, row = PreTokens(path), known(), TaskContext.get().partitionId() << 40
        for batch in batches:
            sizes, sums, ends, others, times = [], [], [0], [], []
            for text in batch.column(1):
                text, total = text.as_py(), 0
                for pre_token, n in Counter(cut(text)).items():
                    size = table.get(pre_token)
                    if size is None:
                        others.append(pre_token)
                        times.append(n)
                    else:
                        total += n * size
                sizes.append(len(text) if text.isascii() else len(text.encode()))
                sums.append(total)
                ends.append(len(others))
            frequencies = pa.MapArray.from_arrays(pa.array(ends, pa.int32()), pa.array(others, pa.string()), pa.array(times, pa.int64()))
            numbers = pa.array(range(row, row + len(sums)), pa.int64())
            columns = [numbers, batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), frequencies]
            yield pa.RecordBatch.from_arrays(columns, ["row", "id", "n_bytes", "n_tokens", "others"])
            row += len(sums)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"row long, id {kind}, n_bytes long, n_tokens long, others map<string, long>"
    counted = stored(map_batches(rows, count, schema), "frequencies")
    others = counted.select("row", F.explode("others").alias("pre_token", "n")).join(pieces.select("pre_token", "pieces"), "pre_token")
    others = others.groupBy("row").agg(F.sum(F.col("n") * F.col("pieces")).alias("more"))
    total = (F.col("n_tokens") + F.coalesce("more", F.lit(0))).alias("n_tokens")
    return counted.drop("others").join(others, "row", "left").select("id", "n_bytes", total)


def default_vocabulary() -> str:
    """The lower-case word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """For each document its size in bytes and tokens, and whether it is
    longer than a training sequence."""
    counts = token_counts(load(spark, table_dir, "documents"), default_vocabulary())
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
