"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes what its predecessor kept, as written to Parquet, and all
but the last return rows with the columns of the documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, exact_dedup, packing, quality, simhash
from tidemark.llm.common import stored
from tidemark.sources.tables import load


def keep_good_documents(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    labels = load(spark, table_dir, "labels")
    return quality.drop_poor_documents(docs, labels, F.col("source"), F.col("lang"))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, load(spark, table_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    return packing.packed_pieces(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_clean_of_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply every stage to the documents table, each result written to the
    shared checkpoint folder and read again by the next."""
    docs = load(spark, table_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, table_dir), name)
    return docs
