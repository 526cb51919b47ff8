"""Exact deduplication with a heavy-hitter split.

Texts are compared by the SHA-256 of their normalised form (A-Z
lower-cased).  Misra-Gries summaries, one per task and added up, name every
digest that may hold more than one ``HEAVY_PARTS``-th of the rows.  An exact
count over just those digests verifies them, and the winners, whose number
has a fixed bound, are broadcast: their copies are settled where they are
read.  All other digests go through an ordinary shuffle, in which no group
can be large.

A null text counts as empty.  The row with the largest id stays; of rows
that also share the id, one stays.  A null id counts as the smallest.
Texts of any length are digested whole, and an empty table gives an empty
result.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.common import lower_ascii, map_batches, stored
from tidemark.sources.tables import load

HEAVY_PARTS = 1000


def text_digest(text) -> F.Column:
    """SHA-256 of the normalised text, as 32 bytes."""
    return F.unhex(F.sha2(lower_ascii(text), 256))


def misra_gries(counts: Counter, new: Counter, slots: int) -> Counter:
    """Merge two summaries and keep at most ``slots`` counters.  Whatever is
    subtracted is subtracted from ``slots + 1`` counters at once, so over
    ``n`` values no counter falls short by more than ``n / (slots + 1)``."""
    counts.update(new)
    if len(counts) > slots:
        cut = sorted(counts.values(), reverse=True)[slots]
        counts = Counter({k: v - cut for k, v in counts.items() if v > cut})
    return counts


def frequent_digests(digests: DataFrame, total: int, parts: int = HEAVY_PARTS) -> DataFrame:
    """Every digest of more than ``total / parts`` rows, and few others.

    With ``4 * parts`` counters such a digest keeps a summed counter above
    ``0.75 * total / parts``; as all counters together are at most ``total``,
    no more than ``4/3 * parts`` digests can pass that line."""

    def summaries(batches):
        counts: Counter = Counter()
        for batch in batches:
            counts = misra_gries(counts, Counter(batch.column(0).to_pylist()), 4 * parts)
        yield pa.RecordBatch.from_pydict(
            {"digest": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())}
        )

    found = map_batches(digests.select("digest"), summaries, "digest binary, n long")
    return found.groupBy("digest").agg(F.sum("n").alias("n")).where(F.col("n") > 0.75 * total / parts).select("digest")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id``, ``digest``, ``keep_id``, ``group_size``
    and ``kept``."""
    digests = stored(
        docs.select(
            F.col(id_col).alias("id"),
            text_digest(F.col(text_col)).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    total = digests.count()
    group = [F.count(F.lit(1)).alias("group_size"), F.max(F.struct("id", "row")).alias("winner")]
    candidates = F.broadcast(stored(frequent_digests(digests, total), "frequent"))
    winners = F.broadcast(stored(digests.join(candidates, "digest").groupBy("digest").agg(*group), "winners"))
    heavy = digests.join(winners, "digest")
    light = digests.join(winners.select("digest"), "digest", "left_anti")
    settled = heavy.unionByName(light.join(light.groupBy("digest").agg(*group), "digest"))
    return settled.select(
        "id",
        "digest",
        F.col("winner.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows that stay, with all their columns."""
    # Null ids take part in the join under a name no id can have.
    name = F.coalesce(F.col(id_col).cast("string"), F.lit("\0"))
    kept = exact_duplicates(docs, id_col, text_col).where("kept")
    kept = kept.select(
        F.coalesce(F.col("id").cast("string"), F.lit("\0")).alias("__dedup_id"), F.col("digest").alias("__dedup_digest")
    )
    keys = ["__dedup_id", "__dedup_digest"]
    rows = docs.withColumns({keys[0]: name, keys[1]: text_digest(F.col(text_col))}).join(kept, keys, "left_semi")
    # Fully repeated rows pass the join together; the join's own partitioning serves to keep one.
    first = F.row_number().over(Window.partitionBy(*keys).orderBy(keys[0]))
    return rows.withColumn("__dedup_no", first).where("__dedup_no = 1").drop(*keys, "__dedup_no")


def exact_dedup_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """For each document: the copy that stays, the size of its group of
    equal texts, whether it is the one kept, and the text's digest."""
    found = exact_duplicates(load(spark, table_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
