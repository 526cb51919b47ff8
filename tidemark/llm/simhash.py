"""Near-duplicate groups by SimHash and a byte-position index.

A fingerprint has 64 bits: bit by bit, the majority over the XXH64 hashes of
the text's word shingles.  Two fingerprints that differ in at most ``d``
bits differ in at most ``d`` of their eight bytes, so at least ``8 - d``
bytes match by position.  The index posts each distinct fingerprint under
groups of byte positions, chosen so that any two fingerprints with enough
matching bytes meet in a posting; single bytes would put 1/256 of the whole
corpus into each posting.  Inside a posting the shared positional bytes of
each pair are tallied, pairs below the guaranteed minimum are skipped, and
the rest are verified by their bit distance.  A posting returns a spanning
forest of its links rather than every pair, so thousands of near copies give
thousands of links.  Postings above ``POSTING_ROWS`` are dealt out in pairs
of blocks over many tasks.

A null text counts as empty; texts without words have fingerprint zero and
link like any other.  Rows with a null id take part and are never dropped.
Repeated ids count as one document with several texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import map_batches, stored, utf8
from tidemark.llm.components import connected_components
from tidemark.sources.tables import load

SHINGLE_WORDS = 4
MAX_BITS = 4
POSTING_ROWS = 20_000
KEY_BYTES = 3


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one UTF-8 text as an unsigned integer.  Words are runs
    without ASCII white space, A-Z lower-cased; a shorter text than one
    shingle counts as a single shingle."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), 65536):  # bounds the bit matrix of very long texts
        spans = zip(starts[at : at + 65536].tolist(), ends[at : at + 65536].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fp)`` for each row; ``fp`` holds the 64 bits as a signed long."""

    def run(batches):
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["id", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(F.col(id_col).alias("id"), utf8(F.col(text_col)).alias("text")), run, f"id {kind}, fp long")


@cache
def index_positions(matches: int, width: int) -> tuple[tuple[int, ...], ...]:
    """Groups of ``width`` byte positions such that any ``matches`` of the
    eight positions contain a whole group, chosen greedily."""
    open_sets = set(combinations(range(8), matches))
    groups = []
    while open_sets:
        best = max(combinations(range(8), width), key=lambda g: sum(set(g) <= set(s) for s in open_sets))
        groups.append(best)
        open_sets = {s for s in open_sets if not set(best) <= set(s)}
    return tuple(groups)


def posting_links(left: np.ndarray, right: np.ndarray | None, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is within ``max_bits`` bits in one posting
    (``right`` None) or between two blocks of it: a spanning forest, found
    by visiting each fingerprint once and comparing it with those that no
    earlier visit has reached."""
    nodes = left if right is None else np.concatenate((left, right))
    side = np.arange(len(nodes)) >= len(left) if right is not None else None
    waiting = np.ones(len(nodes), bool)
    a, b = [], []
    for root in range(len(nodes)):
        if not waiting[root]:
            continue
        waiting[root] = False
        frontier = [root]
        while frontier:
            at = frontier.pop()
            others = np.flatnonzero(waiting if side is None else waiting & (side != side[at]))
            if not len(others):
                continue
            differing = nodes[others] ^ nodes[at]
            same_bytes = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            others, differing = others[same_bytes >= 8 - max_bits], differing[same_bytes >= 8 - max_bits]
            near = others[np.bitwise_count(differing) <= max_bits]
            waiting[near] = False
            frontier.extend(near.tolist())
            a.append(np.full(len(near), nodes[at]))
            b.append(nodes[near])
    empty = np.zeros(0, np.uint64)
    return np.concatenate([empty, *a]), np.concatenate([empty, *b])


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The blocks and fingerprints of each posting of two rows or more, from
    rows sorted by posting (the first four columns)."""
    held: list[np.ndarray] | None = None
    for batch in batches:
        rows = [np.asarray(c) for c in batch.columns]
        if held is not None:
            rows = [np.concatenate(pair) for pair in zip(held, rows)]
        bounds = np.flatnonzero(np.any([c[1:] != c[:-1] for c in rows[:4]], axis=0)) + 1
        starts, ends = np.concatenate(([0], bounds)), np.append(bounds, len(rows[0]))
        for start, end in zip(starts[:-1].tolist(), ends[:-1].tolist()) if len(rows[0]) > len(starts) else ():
            if end - start > 1:
                yield rows[4][start:end], rows[5][start:end]
        held = [c[starts[-1] :] for c in rows]
    if held is not None and len(held[0]) > 1:
        yield held[4], held[5]


def _signed(mask: int) -> int:
    """The same 64 bits as a signed long."""
    return mask - (1 << 64) if mask >> 63 else mask


def near_links(fps: DataFrame, max_bits: int = MAX_BITS, posting_rows: int = POSTING_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` within
    ``max_bits`` bits of each other, directly or through others."""
    groups = index_positions(8 - max_bits, min(KEY_BYTES, 8 - max_bits))
    masks = [_signed(sum(255 << 8 * p for p in positions)) for positions in groups]
    keys = [F.struct(F.lit(i).alias("no"), F.col("fp").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)]
    index = fps.select("fp", F.inline(F.array(*keys)))
    # Postings too large for one task are cut into blocks, and every pair of blocks is one unit of work.
    large = index.groupBy("no", "key").agg(F.ceil(F.count(F.lit(1)) / posting_rows).alias("blocks")).where("blocks > 1")
    index = index.join(large, ["no", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    index = index.withColumn("block", F.pmod(F.xxhash64("fp"), F.col("blocks")))
    pairs = index.select(
        "no", "key", "block", "fp", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    ).select("no", "key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "fp")

    def run(batches):
        for block, fp in _postings(batches):
            fp = fp.view(np.uint64)
            if len(fp) > 1:
                one = block == block[0]
                a, b = posting_links(fp[one], None if one.all() else fp[~one], max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    unit = ["no", "key", "i", "j"]
    return map_batches(pairs.repartition(*unit).sortWithinPartitions(*unit), run, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``(id, fp, component)`` per row: the component is the smallest id that
    can be reached over links of at most ``max_bits`` bits."""
    rows = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    # A repeated id joins its texts' fingerprints to each other.
    distinct = stored(rows.groupBy("fp").agg(F.min("id").alias("least_id")), "distinct_fingerprints")
    shared = rows.where("id is not null").groupBy("id").agg(F.min("fp").alias("a"), F.max("fp").alias("b")).where("a <> b")
    tied = rows.join(shared.select("id", "a"), "id").select("a", F.col("fp").alias("b"))
    parts = connected_components(near_links(distinct, max_bits).unionByName(tied))
    roots = distinct.join(parts, distinct.fp == parts.node, "left").select(
        "fp", "least_id", F.coalesce("component", "fp").alias("root")
    )
    least = roots.groupBy("root").agg(F.min("least_id").alias("component"))
    named = roots.join(least, "root").select("fp", "component")
    return rows.join(named, "fp").select("id", "fp", "component")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The input rows without those whose group holds a smaller id."""
    found = near_duplicates(docs, id_col, text_col, **options)
    gone = found.where("id <> component").select(F.col("id").alias(id_col)).distinct()
    return docs.join(gone, id_col, "left_anti").select(docs.columns)


def near_duplicate_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """For each document, its fingerprint in hexadecimal and the smallest
    document of its group of near copies."""
    found = near_duplicates(load(spark, table_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
