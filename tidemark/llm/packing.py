"""Packing documents into training sequences by reciprocal-capacity classes.

A document's tokens first fill whole sequences.  What is left is cut into
pieces of exactly 1/2, 1/4 and 1/8 of the capacity while it is that long,
and the last piece falls into class ``k``, the lengths from ``capacity /
(k + 1)`` to ``capacity / k``.  A bin of class ``k`` takes ``k`` pieces, so
bins are filled by counting alone, each task for itself, and no bin wastes
more than one part in ``k + 1``.  When a task ends, the few pieces in its
unfinished bins share bins of their own, largest first.

Sequences shorter than the capacity are padded to it.  A null text counts as
empty and still has its end token.  Texts of any length are packed whole;
repeated ids are packed as separate documents.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import map_batches
from tidemark.sources.tables import load

CAPACITY = 2048
END_TOKEN = 1
#: Leftovers are cut at these parts of the capacity, largest first.
CUT_PARTS = (2, 4, 8)
CACHED_PIECES = 150_000

#: The byte-level pattern that goes with the vocabulary file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = re.compile(r" (?=\S)")
_RUN = re.compile(r" (?:\s|$)")
#: White space as the pattern knows it, from a length that its look-ahead could fail on.
LONG_SPACE = 10_000
_SPACE = r"[^\S\x1c-\x1f]"
_LONG = re.compile(rf"(?<!{_SPACE}){_SPACE}{{{LONG_SPACE},}}")


class TokenBytes:
    """Token ids as little-endian 32-bit bytes, with a bounded memory of
    pieces already encoded.

    A single space before a visible character always starts a token of its
    own, so a text may be cut there and its parts encoded apart.  The pattern
    takes a run of white space as one piece, without its last character if
    more text follows; long runs are cut out that way beforehand, since the
    pattern's look-ahead overflows the stack on them."""

    def __init__(self, ranks_path: str) -> None:
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ordinary, self.space = (
            tiktoken.Encoding("ranks", pat_str=p, mergeable_ranks=ranks, special_tokens={}).encode_ordinary for p in (PATTERN, r"\s+")
        )
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> list[int]:
        """The token ids of a text."""
        ids, at = [], 0
        for run in _LONG.finditer(text) if len(text) >= LONG_SPACE else ():
            end = run.end() - (run.end() < len(text))
            ids += self.ordinary(text[at : run.start()]) + self.space(text[run.start() : end])
            at = end
        return ids + self.ordinary(text[at:])

    def __call__(self, text: str) -> bytes:
        parts = _CUT.split(text) if _RUN.search(text) else text.split(" ")
        first = np.array(self.encode(parts[0]), "<u4").tobytes()
        known = self.known
        try:
            return first + b"".join([known[p] for p in parts[1:]])
        except KeyError:
            if len(known) > CACHED_PIECES:
                known.clear()
            for part in parts[1:]:
                if part not in known:
                    known[part] = np.array(self.encode(" " + part), "<u4").tobytes()
            return first + b"".join([known[p] for p in parts[1:]])


def cut_lengths(tokens: int, capacity: int = CAPACITY) -> list[int]:
    """The lengths of a document's pieces, in order."""
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    for part in CUT_PARTS:
        if rest >= capacity // part:
            lengths.append(capacity // part)
            rest -= capacity // part
    return lengths + [rest] * (rest > 0)


class Bins:
    """One task's bins, each class filled by count."""

    def __init__(self, first_sequence: int, capacity: int = CAPACITY) -> None:
        self.next, self.capacity = first_sequence, capacity
        self.open: dict[int, list[tuple]] = defaultdict(list)

    def _close(self, pieces: list[tuple]) -> list[tuple]:
        ends = np.cumsum([p[2] for p in pieces]).tolist()
        self.next += 1
        return [(*p, self.next - 1, end - p[2]) for p, end in zip(pieces, ends)]

    def add(self, piece: tuple) -> list[tuple]:
        """Take a piece ``(doc, start, length, ...)``; return a full bin's pieces."""
        kind = self.capacity // piece[2]
        self.open[kind].append(piece)
        return self._close(self.open.pop(kind)) if len(self.open[kind]) == kind else []

    def finish(self) -> Iterator[list[tuple]]:
        """Pack what the unfinished bins hold, first fit, largest first."""
        bins: list[list] = []
        for piece in sorted((p for pieces in self.open.values() for p in pieces), key=lambda p: -p[2]):
            fit = next((b for b in bins if b[0] + piece[2] <= self.capacity), None)
            if fit is None:
                bins.append(fit := [0])
            fit[0] += piece[2]
            fit.append(piece)
        for pieces in bins:
            yield self._close(pieces[1:])
        self.open.clear()


def pack(
    docs: DataFrame,
    ranks_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    end_token: int = END_TOKEN,
) -> DataFrame:
    """One row per piece: ``id``, ``start``, ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id``, ``offset`` and the token ids as
    little-endian 32-bit ``token_bytes``.  ``ranks_path`` names a vocabulary
    file of ranks that every executor can open."""
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "token_bytes", "sequence_id", "offset"]
    end = np.array([end_token], "<u4").tobytes()

    def run(batches):
        tokens = TokenBytes(ranks_path)
        bins = Bins(TaskContext.get().partitionId() << 40, capacity)
        types = None

        def table(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        out: list[tuple] = []
        for batch in batches:
            types = [batch.schema.field(0).type, *[pa.int64()] * 4, pa.binary(), *[pa.int64()] * 2]
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids, start = tokens(text.as_py()) + end, 0
                for length in cut_lengths(len(ids) // 4, capacity):
                    part = ids[4 * start : 4 * (start + length)]
                    out += bins.add((key, start, length, zlib.crc32(part), len(ids) // 4, part))
                    start += length
                if len(out) > 5000:
                    yield table(out)
                    out = []
        for rows in bins.finish():
            out += rows
        if out:
            yield table(out)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, token_bytes binary, sequence_id long, offset long"
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return map_batches(rows, run, schema)


def default_ranks() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """The packing of ``docs`` without the token ids themselves."""
    return pack(docs, default_ranks()).drop("token_bytes").withColumnRenamed("id", "doc_id")


def packing_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return packed_pieces(load(spark, table_dir, "documents"))
