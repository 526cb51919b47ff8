"""JDBC tables: partitioned snapshot reads, batched appends and keyed
upserts that are safe to replay.

An upsert of a micro-batch keeps the last row per key (by the given order),
writes those rows in parallel to a staging table, then runs one
database-side ``MERGE`` from staging into the target and deletes the keys
whose last change is a delete.  Replaying the same batch stages the same
rows and merges them again, which leaves the target unchanged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Snapshot of a table, read in ``partitions`` parallel ranges of a
    numeric ``column`` when one is given."""
    r = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    if column is not None:
        r = (
            r.option("partitionColumn", column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", partitions)
        )
    return r.load()


def jdbc_append(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None, batch_size: int = 1000) -> None:
    """Insert rows in batches of ``batch_size``, one connection per partition."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size).mode("append")
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()


def merge_sql(target: str, staging: str, keys: Sequence[str], columns: Sequence[str]) -> str:
    """Standard SQL MERGE of the staging table into the target by key."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    values = [c for c in columns if c not in keys]
    update = ", ".join(f"{c} = s.{c}" for c in values)
    cols = ", ".join(columns)
    src = ", ".join(f"s.{c}" for c in columns)
    stmt = f"MERGE INTO {target} t USING {staging} s ON {on} "
    if update:
        stmt += f"WHEN MATCHED THEN UPDATE SET {update} "
    return stmt + f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({src})"


def delete_sql(target: str, staging: str, keys: Sequence[str]) -> str:
    cond = " AND ".join(f"{target}.{k} = d.{k}" for k in keys)
    return f"DELETE FROM {target} WHERE EXISTS (SELECT 1 FROM {staging} d WHERE {cond})"


def _execute(spark: SparkSession, url: str, properties: Mapping[str, str], statements: Sequence[str]) -> None:
    """Run statements in one transaction on a driver-side connection."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for s in statements:
            stmt.executeUpdate(s)
        conn.commit()
    finally:
        conn.close()


def jdbc_upsert(
    batch: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    order: Sequence[str],
    op_col: str = "op",
    properties: Mapping[str, str] | None = None,
    batch_size: int = 1000,
) -> None:
    """Apply one batch of keyed changes to a database table: last change per
    key wins; deletes remove the key, anything else upserts the row."""
    props = dict(properties or {})
    columns = [c for c in batch.columns if c not in (op_col, *order)]
    last = batch.groupBy(*keys).agg(
        F.max_by(F.struct(*[c for c in columns if c not in keys], op_col), F.struct(*order)).alias("_l")
    ).select(*keys, "_l.*")
    staging, gone = f"{table}_staging", f"{table}_deleted"
    for name, rows in ((staging, last.where(F.col(op_col) != "delete").select(*columns)), (gone, last.where(F.col(op_col) == "delete").select(*keys))):
        w = rows.write.format("jdbc").option("url", url).option("dbtable", name).option("batchsize", batch_size).option("truncate", "true").mode("overwrite")
        for k, v in props.items():
            w = w.option(k, v)
        w.save()
    _execute(spark=batch.sparkSession, url=url, properties=props, statements=[merge_sql(table, staging, keys, columns), delete_sql(table, gone, keys)])


def orders_db_upsert_stream(spark: SparkSession, table_dir: str, url: str, table: str, checkpoint: str, properties: Mapping[str, str] | None = None):
    """Keep a database order table equal to the replicated orders: load the
    snapshot, then upsert each micro-batch of logged order changes."""
    from tidemark.plans.streams import redelivery_free_changes
    from tidemark.plans.warehouse import ORDER_COLS, ORDER_TYPES, typed_images
    from tidemark.operators import cdc
    from tidemark.sources.tables import load
    from tidemark.streaming.sources import table_stream

    snap = load(spark, table_dir, "trade_orders").select(*ORDER_COLS)
    jdbc_upsert(
        snap.withColumn("op", F.lit("insert")).withColumn("_o", F.lit(0)), url, table, ["order_id"], ["_o"], properties=properties
    )
    changes = cdc.table_changes(redelivery_free_changes(table_stream(spark, table_dir, "order_binlog")), "trade_orders")

    def each(batch: DataFrame, batch_id: int) -> None:
        typed = typed_images(batch, ORDER_TYPES).where(F.col("order_id").isNotNull())
        jdbc_upsert(typed, url, table, ["order_id"], cdc.CHANGE_ORDER, properties=properties)

    return changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each).start()
