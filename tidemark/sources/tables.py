"""Loading the warehouse tables.

Tables are Parquet folders or files named ``<name>.parquet`` under one
directory.  Loading is lazy: Catalyst prunes columns and pushes filters into
the scan, so a job that selects two columns reads two columns.

Clickstream rows carry no sequence number, yet several jobs order ties by
"file position".  ``with_position=True`` adds ``src_file`` and ``src_row``
from Parquet's hidden ``_metadata`` columns; ``(src_file, src_row)`` is the
row's position in the files, stable across runs and retries.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSITION_COLS = ("src_file", "src_row")


def table_path(table_dir: str, name: str) -> str:
    return os.path.join(table_dir, f"{name}.parquet")


def load(spark: SparkSession, table_dir: str, name: str, with_position: bool = False) -> DataFrame:
    """Read one table; optionally add its file position columns."""
    df = spark.read.parquet(table_path(table_dir, name))
    if with_position:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias("src_file"),
            F.col("_metadata.row_index").alias("src_row"),
        )
    return df


def written(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as a new table at ``path`` and return the table read back.
    An existing table is never replaced."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def event_order(*first: str) -> list[str]:
    """Clickstream event order: the given time columns, then file position."""
    return [*first, *POSITION_COLS]


CLICK_ORDER = event_order("ts", "recv_ts")
ARRIVAL_ORDER = event_order("recv_ts")
