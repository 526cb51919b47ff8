"""Streaming sinks with restart-safe output.

* File sinks (Parquet, JSON) commit each micro-batch's files in the sink's
  own metadata log together with the checkpoint, so readers never see files
  of an uncommitted batch and a restarted batch is not written twice.
* ``foreachBatch`` sinks write each batch to a folder named by its batch id
  with overwrite, so replaying a batch after a failure replaces, never
  duplicates, its output.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def parquet_file_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    partition_by: list[str] | None = None,
    available_now: bool = True,
    options: dict | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Append a stream to files, exactly once per row, committed per checkpoint."""
    w = stream.writeStream.format(fmt).option("checkpointLocation", checkpoint).outputMode("append")
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start(path)


def batch_folder_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    write: Callable[[DataFrame, str], None] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """``foreachBatch`` into ``path/batch_id=N`` with overwrite: idempotent
    under replay of a batch."""

    def each(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(path, f"batch_id={batch_id}")
        if write is None:
            batch.write.mode("overwrite").parquet(target)
        else:
            write(batch, target)

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def latest_per_key(log: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Collapse a batch-partitioned change log to the last row per key
    (later batch id, then ``order``); an aggregate combined map-side."""
    value_cols = [c for c in log.columns if c not in keys]
    last = log.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct("batch_id", *order)).alias("_l")
    )
    return last.select(*keys, "_l.*")


def partial_aggregate_stream(
    stream: DataFrame,
    out: str,
    partial: Callable[[DataFrame], DataFrame],
    available_now: bool = True,
) -> StreamingQuery:
    """Apply ``partial`` (a decomposable aggregate: counts, sums, extremes,
    or distinct keys) to every micro-batch and write the partial rows into
    ``out/partials/batch_id=N`` with overwrite.  No row is ever dropped as
    late: a late row simply lands in a later batch's partials, and readers
    merge all partials.  A replayed batch replaces its own partials."""

    def each(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(os.path.join(out, "partials", f"batch_id={batch_id}"))

    w = stream.writeStream.option("checkpointLocation", os.path.join(out, "checkpoint")).foreachBatch(each)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def compact_latest(spark: SparkSession, log_path: str, keys: list[str], out_path: str, order: list[str] | None = None) -> DataFrame:
    """Rewrite a batch-keyed log as one folder holding only the latest row
    per key (by batch id, then ``order``), so later reads stay short; the
    compacted folder can be read in place of the batches it covers."""
    log = spark.read.parquet(log_path)
    latest_per_key(log, keys, order or []).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def marked_folders(spark: SparkSession, pattern: str, marker: str = "_SUCCESS") -> set[str]:
    """Folders matching a glob ``pattern`` that hold the marker file, from
    one listing call."""
    jvm, fs = _fs(spark, pattern)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(os.path.join(pattern, marker)))
    return {str(s.getPath().getParent().toUri().getPath()) for s in (found or [])}


def mark_folders(spark: SparkSession, folders: list[str], marker: str = "_SUCCESS") -> None:
    """Create the marker file in each folder (one file-system handle)."""
    if not folders:
        return
    jvm, fs = _fs(spark, folders[0])
    for folder in folders:
        fs.create(jvm.org.apache.hadoop.fs.Path(os.path.join(folder, marker)), True).close()
