"""Benchmark decontamination by a broadcast set of test n-grams.

Every benchmark text is cut into windows of ``WINDOW`` consecutive words; a
shorter text is one window.  The set of windows is broadcast, each
document's words are scanned against it, and hits are verified word by word
before they count.  The benchmark is read in blocks of a bounded number of
words; a second and later block is a further scan, so the broadcast never
outgrows its bound.

Words are runs of digits, lower-cased A-Z and non-ASCII characters.  A null
text has no words.  Benchmark rows with a null id mark words but are not
listed; repeated ids count once.  Document rows are judged one by one, so
repeated ids and extra columns do no harm.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import map_batches, shared, utf8
from tidemark.sources.tables import load

WINDOW = 13
BLOCK_WORDS = 2_000_000
#: A document is contaminated from this share of hit words.
HIT_SHARE = 20

_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text."""
    return text.translate(_FOLD).split()


class WindowSet:
    """The windows of one block of benchmark texts."""

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int = WINDOW) -> None:
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str | None]] = defaultdict(set)
        for item, text in items:
            ids = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text))
            for at in range(max(1, len(ids) - window + 1)) if ids else ():
                owners[ids[at : at + window]].add(item)
        self.owners = dict(owners)
        self.lengths = sorted({len(w) for w in self.owners})
        self.hashes = {n: np.sort(_mixed(np.array([w for w in self.owners if len(w) == n]), n)[:, 0]) for n in self.lengths}

    def scan(self, text_words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Which words lie in an occurrence of a window, and whose windows occur."""
        hit, items = np.zeros(len(text_words), bool), set()
        ids = np.array([self.numbers.get(w, 0) for w in text_words], np.int64)
        gaps = np.flatnonzero(np.concatenate(([0], ids, [0])) == 0)
        longest = int(np.diff(gaps).max()) - 1  # of the runs of benchmark words
        for n in self.lengths:
            if n > longest:
                break
            runs = np.lib.stride_tricks.sliding_window_view(ids, n)
            places = np.flatnonzero(np.isin(_mixed(runs, n)[:, 0], self.hashes[n]))
            for at in places.tolist():
                owners = self.owners.get(tuple(ids[at : at + n].tolist()))
                if owners:
                    hit[at : at + n] = True
                    items |= owners
        return hit, {i for i in items if i is not None}


def _mixed(runs: np.ndarray, n: int) -> np.ndarray:
    """One 64-bit hash per row of word numbers."""
    factors = np.cumprod(np.full(n, 0x9E3779B97F4A7C15, np.uint64))
    return (runs.astype(np.uint64, copy=False) * factors).sum(axis=1, dtype=np.uint64)[:, None]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, block_words: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """The benchmark's texts, in lists of at most ``block_words`` words or one text."""
    block, size = [], 0
    for item, text in benchmark.select(F.col(id_col).cast("string"), utf8(F.col(text_col))).toLocalIterator():
        count = len(words(text))
        if block and size + count > block_words:
            yield block
            block, size = [], 0
        block.append((item, bytes(text)))
        size += count
    yield block


def _scanned(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: Column,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """What ``contamination`` returns, and the text's bytes as ``text``."""
    found = docs.select(
        id_col.alias("id"),
        utf8(F.col(text_col)).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)").alias("spans"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    schema = found.schema
    spark = docs.sparkSession
    for block in _blocks(benchmark, item_col, item_text_col, block_words):
        windows = shared(spark, WindowSet(block, window))

        def run(batches, windows=windows):
            known = windows()
            for batch in batches:
                rows = {"n_words": [], "spans": [], "items": []}
                for text, spans, items in zip(*(batch.column(c) for c in ("text", "spans", "items"))):
                    text_words = words(text.as_py())
                    hit, owners = known.scan(text_words) if text_words else (np.zeros(0, bool), set())
                    for span in spans.as_py() if len(spans) else ():
                        hit[span["start"] : span["end"]] = True
                    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0])))).tolist()
                    rows["n_words"].append(len(text_words))
                    rows["spans"].append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
                    rows["items"].append(sorted(owners.union(items.as_py())))
                columns = [pa.array(rows[c], batch.schema.field(c).type) for c in rows]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=batch.schema.names)

        found = map_batches(found, run, schema)
    return found


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """For each row: ``id``, ``n_words``, the hit words as ``spans`` of first
    and past-the-end word numbers, and ``items``, the ids of the benchmark
    texts with an occurring window, sorted as strings."""
    return _scanned(docs, benchmark, F.col(id_col), text_col, **options).drop("text")


def is_contaminated(n_hit: F.Column, n_words: F.Column) -> F.Column:
    """Whether hit words make up at least one ``HIT_SHARE``-th of a text."""
    return (n_hit > 0) & (n_hit * HIT_SHARE >= n_words)


N_HIT = "aggregate(spans, 0L, (n, s) -> n + s.end - s.start)"


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The input rows whose text is not contaminated, each judged by itself,
    whatever its id.  The other columns travel with the text, so nothing is
    joined."""
    others = F.struct(F.col(text_col).isNull().alias("is_null"), F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("row"))
    found = _scanned(docs, benchmark, others, text_col, **options).withColumn("n_hit", F.expr(N_HIT))
    text = F.when(~F.col("id.is_null"), F.col("text").cast("string"))
    columns = (text if c == text_col else F.col("id.row")[c] for c in docs.columns)
    return found.where(~is_contaminated(F.col("n_hit"), F.col("n_words"))).select(*(value.alias(c) for c, value in zip(docs.columns, columns)))


def decontamination_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """For each document: words, words inside benchmark windows, the benchmark
    items found, and whether the document counts as contaminated."""
    found = contamination(load(spark, table_dir, "documents"), load(spark, table_dir, "benchmark"))
    return found.withColumn("n_hit", F.expr(N_HIT)).select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )
