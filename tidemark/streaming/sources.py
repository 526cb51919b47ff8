"""Streaming reads of the warehouse tables.

A table folder is read as a file stream: every Parquet file named like the
table becomes input once, in file order, and ``maxFilesPerTrigger`` cuts
the replay into micro-batches.  A live deployment swaps this for
``readStream.format("kafka")``; the downstream code only sees the same
columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import table_path


def table_stream(
    spark: SparkSession,
    table_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
    with_position: bool = False,
) -> DataFrame:
    """The files of one table as a stream (schema taken from the table)."""
    path = table_path(table_dir, name)
    schema = spark.read.parquet(path).schema
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        df = r.parquet(path)
    else:
        df = r.option("pathGlobFilter", f"{name}.parquet").parquet(table_dir)
    if with_position:
        df = df.select(
            "*", F.col("_metadata.file_path").alias("src_file"), F.col("_metadata.row_index").alias("src_row")
        )
    return df


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
