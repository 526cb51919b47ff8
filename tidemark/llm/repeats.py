"""Removing repeated passages with a blockwise suffix sort.

Every byte covered by a ``MIN_BYTES``-byte string that starts anywhere else
in the corpus is removed; strings never cross documents.  Sorting all
suffixes of a corpus would move many times its size, so the work follows the
difference-cover construction:

1. The cover sample holds the positions whose remainder modulo ``v`` lies in
   a difference cover.  Any two positions reach sample positions together
   within ``v`` steps, so wherever a long string repeats, some pair of
   sample suffixes agrees over the string's remaining bytes.  Ranking the
   samples by that prefix settles which suffixes can have a long tie at all.
2. Only those suffixes are sorted, by a 64-bit hash of their first
   ``MIN_BYTES`` bytes, one bucket at a time.  Bucket sizes follow from the
   corpus size, which bounds the memory of every task.

Copies of a whole text are found first, by SHA-256, and stand for one text
in both steps.  A string repeated within one batch is settled there and sent
on once, so no string floods a bucket.

A null text counts as empty and texts below ``MIN_BYTES`` bytes never
change.  Rows are joined to their spans by content, so null and repeated ids
are fine; repeated rows count as copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import map_batches, stored, utf8
from tidemark.sources.tables import load

MIN_BYTES = 400
BUCKET_BYTES = 6_000_000
#: Positions hashed at once, and entries gathered before they are sent.
CHUNK, BATCH_ENTRIES = 1 << 16, 400_000
GRAM = 128
ENTRY_SCHEMA = "bucket long, hash binary, doc binary, at binary, again binary"
SPAN_SCHEMA = "doc long, start long, end long"

_MIX = np.uint64(0xBF58476D1CE4E5B9)


def difference_cover(r: int) -> tuple[int, np.ndarray]:
    """The Colbourn-Ling cover of ``6 r + 4`` numbers for the modulus
    ``24 r² + 36 r + 13``: every difference occurs between two of them."""
    steps = [1] * r + [r + 1] + [2 * r + 1] * r + [4 * r + 3] * (2 * r + 1) + [2 * r + 2] * (r + 1) + [1] * r
    return 24 * r * r + 36 * r + 13, np.cumsum([0, *steps])


def choose_cover(min_bytes: int) -> tuple[int, np.ndarray]:
    """The sparsest cover whose modulus leaves half of ``min_bytes`` to compare."""
    r = 0
    while difference_cover(r + 1)[0] <= min_bytes // 2:
        r += 1
    return difference_cover(r)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _MIX
    mixed ^= mixed >> np.uint64(29)
    mixed *= _MIX
    mixed += right
    return mixed


def prefix_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of ``length`` bytes (a power of two) from each position."""
    hashes, step = data.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15), 1
    while step < length:
        hashes = _joined(hashes[:-step], hashes[step:])
        step *= 2
    return hashes


def _power_below(length: int) -> int:
    return 1 << (length.bit_length() - 1)


def sample_entries(data: np.ndarray, min_bytes: int, cover: tuple[int, np.ndarray]) -> Iterator[tuple[np.ndarray, ...]]:
    """``(hash, at, bucket key)`` of the text's cover-sample suffixes."""
    modulus, numbers = cover
    length = min_bytes - modulus + 1
    inner = _power_below(length)
    chunk = CHUNK // modulus * modulus
    for start in range(0, len(data) - length + 1, chunk):
        hashes = prefix_hashes(data[start : start + chunk + length - 1], inner)
        count = len(hashes) - length + inner
        at = (np.arange(0, count, modulus)[:, None] + numbers).ravel()
        at = at[at < count]
        found = _joined(hashes[at], hashes[at + length - inner])
        yield found, at + start, found


def window_entries(data: np.ndarray, spans: list[tuple[int, int]], min_bytes: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(hash, at, bucket key)`` of the suffixes that start inside ``spans``.
    The key is the smallest hash of any ``GRAM`` bytes in the prefix, which
    neighbouring suffixes mostly share."""
    inner, gram = _power_below(min_bytes), min(GRAM, _power_below(min_bytes))
    for first, past in spans:
        for start in range(first, min(past, len(data) - min_bytes + 1), CHUNK):
            part = data[start : min(start + CHUNK, past) + min_bytes - 1]
            count = len(part) - min_bytes + 1
            grams = prefix_hashes(part, gram)
            hashes, step = grams, gram
            while step < inner:
                hashes, step = _joined(hashes[:-step], hashes[step:]), step * 2
            least, step, width = grams, 1, min_bytes - gram + 1
            while 2 * step <= width:
                least, step = np.minimum(least[:-step], least[step:]), step * 2
            least = np.minimum(least[:count], least[width - step :][:count])
            yield _joined(hashes[:count], hashes[min_bytes - inner :][:count]), np.arange(start, start + count), least


def _sent(parts: list[tuple[np.ndarray, ...]], buckets: int) -> pa.RecordBatch:
    """One row per bucket with the packed entries of a batch.  Entries that
    repeat within the batch go into a row without hashes, already settled."""
    hashes, at, keys, docs = (np.concatenate(c) for c in zip(*parts))
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    first, again = np.ones(len(order), bool), np.zeros(len(order), bool)
    first[order[1:][same]] = False
    again[order[1:][same]] = again[order[:-1][same]] = True
    bucket = ((keys * _MIX) >> np.uint64(32)).astype(np.int64) % buckets
    chosen = np.flatnonzero(first)
    chosen = chosen[np.argsort(bucket[chosen], kind="stable")]
    edges = np.flatnonzero(np.diff(bucket[chosen], prepend=-1, append=buckets))
    rows = [(int(bucket[chosen[a]]), hashes[i], docs[i], at[i], again[i]) for a, b in zip(edges[:-1], edges[1:]) for i in (chosen[a:b],)]
    settled = np.flatnonzero(again)
    rows.append((int(bucket[0]), hashes[:0], docs[settled], at[settled], again[:0]))
    columns = list(zip(*rows))
    kinds = (np.uint64, np.int64, np.uint32, np.uint8)
    packed = [pa.array([x.astype(k).tobytes() for x in c], pa.binary()) for c, k in zip(columns[1:], kinds)]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *packed], ["bucket", "hash", "doc", "at", "again"])


def _spans(docs: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Runs of consecutive positions as ``(doc, start, end)``."""
    order = np.lexsort((at, docs))
    docs, at = docs[order], at[order].astype(np.int64)
    new = np.flatnonzero((np.diff(docs) != 0) | (np.diff(at) > 1)) + 1
    starts, ends = np.concatenate(([0], new)), np.append(new, len(at)) - 1
    return pa.RecordBatch.from_arrays([pa.array(docs[starts]), pa.array(at[starts]), pa.array(at[ends] + 1)], ["doc", "start", "end"])


def _repeated(rows: list[list[bytes]]) -> Iterator[pa.RecordBatch]:
    """Sort one bucket and return what occurs more than once."""
    for row in rows:
        if not row[0] and row[1]:
            yield _spans(np.frombuffer(row[1], np.int64), np.frombuffer(row[2], np.uint32))
    kinds = (np.uint64, np.int64, np.uint32, np.bool_)
    hashes, docs, at, again = (np.frombuffer(b"".join(r[i] for r in rows if r[0]), k) for i, k in enumerate(kinds))
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    found = np.zeros(len(order), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    found &= ~again  # settled where they were read
    if found.any():
        yield _spans(docs[found], at[found])


def repeated_suffixes(texts: DataFrame, entries: Callable, buckets: int) -> DataFrame:
    """Spans of suffixes whose entry hash occurs at least twice.  ``texts``
    has ``doc`` and ``text`` first; ``entries`` takes the text's bytes and
    the row's further values."""

    def send(batches):
        parts, size = [], 0
        for batch in batches:
            docs = batch.column(0).to_pylist()
            for i, doc in enumerate(docs):
                data = np.frombuffer(batch.column(1)[i].as_buffer() or b"", np.uint8)
                for found, at, key in entries(data, *(c[i].as_py() for c in batch.columns[2:])):
                    parts.append((found, at, key, np.full(len(at), doc)))
                    size += len(at)
                    if size >= BATCH_ENTRIES:
                        yield _sent(parts, buckets)
                        parts, size = [], 0
        if size:
            yield _sent(parts, buckets)

    def sort(batches):
        held, current = [], None
        for batch in batches:
            for bucket, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != current and held:
                    yield from _repeated(held)
                    held = []
                current = bucket
                held.append(row)
        if held:
            yield from _repeated(held)

    sent = map_batches(texts, send, ENTRY_SCHEMA)
    return map_batches(sent.repartition("bucket").sortWithinPartitions("bucket"), sort, SPAN_SCHEMA)


def repeated_spans(docs: DataFrame, text_col: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """``(doc, spans)`` for each distinct text with something to remove:
    ``doc`` is the text's 64-bit name (``text_name``) and ``spans`` hold the
    sorted first and past-the-end positions of its repeated suffixes; for a
    text with copies, the one span covers them all."""
    texts = docs.select(utf8(F.col(text_col)).alias("text")).where(F.octet_length("text") >= min_bytes)
    texts = texts.withColumn("doc", text_name("text"))
    names = stored(texts.select("doc", F.octet_length("text").cast("long").alias("n_bytes")), "names")
    groups = names.groupBy("doc").agg(F.count(F.lit(1)).alias("copies"), F.max("n_bytes").alias("n_bytes"))
    copied = stored(groups.where("copies > 1"), "copied")
    total = names.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = max(1, -(-total // BUCKET_BYTES))
    cover = choose_cover(min_bytes)

    # One text of each group of copies takes part, for the others to match.
    once = texts.join(copied.select("doc"), "doc", "left_anti").select("doc", "text").unionByName(
        texts.join(copied.select("doc"), "doc", "left_semi").groupBy("doc").agg(F.first("text").alias("text"))
    )
    samples = stored(repeated_suffixes(once, lambda data: sample_entries(data, min_bytes, cover), buckets), "samples")
    reach = cover[0] - 1
    near = samples.groupBy("doc").agg(F.array_sort(F.collect_list(F.struct((F.col("start") - reach).alias("start"), "end"))).alias("spans"))
    candidates = once.join(near, "doc").select("doc", "text", "spans")
    found = stored(
        repeated_suffixes(candidates, lambda data, spans: window_entries(data, merged(spans), min_bytes), buckets), "repeats"
    )
    spans = found.join(copied.select("doc"), "doc", "left_anti").groupBy("doc").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    every = F.array(F.struct(F.lit(0).cast("long").alias("start"), (F.col("n_bytes") - min_bytes + 1).alias("end")))
    return spans.unionByName(copied.select("doc", every.alias("spans")))


def text_name(text) -> F.Column:
    """64 bits of the text's SHA-256."""
    return F.xxhash64(F.sha2(text, 256))


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Sorted spans as disjoint ones, from position zero on."""
    out: list[tuple[int, int]] = []
    for span in spans:
        start, end = max(0, span["start"]), span["end"]
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """``(id, n_bytes, removed, kept)`` per row: the removed byte spans and
    the remaining bytes."""
    found = stored(repeated_spans(docs, text_col, min_bytes), "spans")
    rows = docs.select(F.col(id_col).alias("id"), utf8(F.col(text_col)).alias("text")).withColumn("doc", text_name("text"))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def run(batches):
        for batch in batches:
            removed, kept = [], []
            for text, spans in zip(batch.column(1), batch.column(2).to_pylist()):
                text = text.as_py()
                covered = merged([{"start": s["start"], "end": s["end"] + min_bytes - 1} for s in spans or ()])
                edges = [0, *(x for s in covered for x in s), len(text)]
                removed.append([{"start": a, "end": b} for a, b in covered])
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            sizes = pa.array([len(t.as_py()) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())], ["id", "n_bytes", "removed", "kept"]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_batches(rows.join(found, "doc", "left").select("id", "text", "spans"), run, schema)


def repeats_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """For each document: its bytes, how many lie in repeated passages, in how
    many runs, and a digest of the rest."""
    return remove_repeats(load(spark, table_dir, "documents")).select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        F.expr("aggregate(removed, 0L, (n, s) -> n + s.end - s.start)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
