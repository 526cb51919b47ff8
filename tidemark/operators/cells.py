"""Wide-column cells: rows stored as ``(rowkey, family, qualifier, value)``
with versions, as a key-value store keeps them.

Puts unpivot rows into cells; the latest version of each cell wins (ties go
to the later put).  Scans pivot one family back to one row per key.  All
three are plain aggregates and joins, so they scale with the cell count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def put_cells(rows: DataFrame, rowkey: Column, family: str, values: dict[str, Column], version: Column, put_order: Column) -> DataFrame:
    """One cell per non-null value of each row (versioned)."""
    entries = F.array(*[F.struct(F.lit(q).alias("qualifier"), v.cast("string").alias("value")) for q, v in values.items()])
    return rows.select(
        rowkey.cast("string").alias("rowkey"),
        F.lit(family).alias("family"),
        F.inline(entries),
        version.alias("version"),
        put_order.alias("put_order"),
    ).where(F.col("value").isNotNull() & F.col("rowkey").isNotNull())


def latest_cells(cells: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Per cell, the value of the latest version (later put on ties), or of
    the latest one at or before ``as_of``."""
    if as_of is not None:
        cells = cells.where(F.col("version") <= as_of)
    return cells.groupBy("rowkey", "family", "qualifier").agg(
        F.max_by("value", F.struct("version", "put_order")).alias("value")
    )


def scan_family(cells: DataFrame, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """One row per rowkey with any cell in ``family``; one column per
    qualifier (null when absent)."""
    f = cells.where(F.col("family") == family)
    return f.groupBy("rowkey").agg(
        *[F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q) for q in qualifiers]
    )


def lookup_joined(facts: DataFrame, key: Column, cells: DataFrame, family: str, qualifiers: Sequence[str], sep: str, out: str) -> DataFrame:
    """Each fact with the present values of the listed qualifiers joined in
    list order by ``sep``; a missing row gives the empty string."""
    row = scan_family(cells, family, qualifiers)
    joined = facts.withColumn("_rk", key.cast("string")).join(row, F.col("_rk") == F.col("rowkey"), "left")
    return joined.withColumn(out, F.concat_ws(sep, *[F.col(q) for q in qualifiers])).drop("_rk", "rowkey", *qualifiers)
