"""As-of lookups: the version of a dimension that was in force at a time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000


def _day(at: str) -> Column:
    return F.floor(F.unix_micros(at) / F.lit(DAY_MICROS)).cast("long")


def in_force(facts: DataFrame, versions: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """Add to each fact the ``value`` of its key's version with ``valid_from
    <= at < valid_to``, or null where there is none.

    Ended versions are listed under every day they touch, so a fact meets only
    the versions of its own day, however many its key has.  The version still
    in force has no last day; there is one for each key, joined on its own."""
    spans = versions.select(F.col(key).alias("_key"), "valid_from", "valid_to", F.col(value).alias("_value"))
    ended = spans.where("valid_to is not null").withColumn("_day", F.explode(F.sequence(_day("valid_from"), _day("valid_to"))))
    newest = spans.where("valid_to is null").select(F.col("_key").alias("_k"), F.col("valid_from").alias("_since"), F.col("_value").alias("_newest"))
    time = F.col(at)
    same_day = (F.col(key) == F.col("_key")) & (_day(at) == F.col("_day"))
    found = facts.join(ended, same_day & (time >= F.col("valid_from")) & (time < F.col("valid_to")), "left")
    found = found.join(newest, (F.col(key) == F.col("_k")) & (time >= F.col("_since")), "left")
    return found.select(*facts.columns, F.coalesce("_newest", "_value").alias(value))
