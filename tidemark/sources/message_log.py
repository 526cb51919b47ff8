"""The partitioned message log.

Rows follow Spark's Kafka source schema (``topic, partition, offset,
msg_time, key, value, headers``), so the same code reads a live topic through
``format("kafka")`` or a log table copied to Parquet.  ``(topic, partition,
offset)`` identifies a message; a table may hold copies of one message and
``messages`` keeps one of each.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.records import timestamp_of_millis
from tidemark.functions.columns import utf8

MESSAGE_ID = ["topic", "partition", "offset"]


def messages(log: DataFrame) -> DataFrame:
    """One row per message id.  Copies are equal, so any one will do; the
    aggregate combines map-side, so even a message copied a billion times is
    reduced before the shuffle."""
    return log.dropDuplicates(MESSAGE_ID)


def headers_map(headers: str | Column = "headers") -> Column:
    """Header array to a text map; a repeated key keeps its later value and
    entries with a null key are dropped.  No headers give an empty map."""
    h = F.col(headers) if isinstance(headers, str) else headers
    kept = F.filter(
        h,
        lambda e, i: e["key"].isNotNull()
        & ~F.exists(F.slice(h, i + 2, F.greatest(F.size(h), F.lit(1))), lambda x: x["key"] == e["key"]),
    )
    return F.coalesce(
        F.map_from_entries(F.transform(kept, lambda e: F.struct(e["key"].alias("key"), utf8(e["value"]).alias("value")))),
        F.expr("cast(map() as map<string,string>)"),
    )


ENVELOPE_FIELDS = "database string, table string, type string, es bigint, id bigint, isDdl boolean"


def decode(log: DataFrame) -> DataFrame:
    """Key, value envelope fields and headers as columns, one row per message."""
    # parsed once, in a one-row generator, so field extraction does not
    # repeat the parse per field
    one = F.array(F.struct(F.from_json(utf8("value"), ENVELOPE_FIELDS).alias("env")))
    parsed = messages(log).select("partition", "offset", "msg_time", "key", "headers", F.inline(one))
    env = F.col("env")
    return parsed.select(
        "partition",
        "offset",
        "msg_time",
        utf8("key").alias("key_text"),
        env["database"].alias("database"),
        env["table"].alias("table_name"),
        env["type"].alias("op"),
        timestamp_of_millis(env["es"]).alias("change_time"),
        env["id"].alias("batch_id"),
        env["isDdl"].alias("is_ddl"),
        headers_map("headers").alias("headers"),
    )


def offset_range(
    log: DataFrame,
    starts: Mapping[int, int | str] | None = None,
    ends: Mapping[int, int | str] | None = None,
) -> DataFrame:
    """Messages whose offset lies in ``[start, end)`` of their partition.

    ``starts``/``ends`` map a partition to an offset, ``'earliest'`` or
    ``'latest'``; partitions not named read everything.  The bounds become
    plain predicates on ``partition`` and ``offset``, which Parquet pushes
    into the scan (and which mirror Kafka's ``startingOffsets`` /
    ``endingOffsets`` JSON for a live topic)."""
    cond = F.lit(True)
    for part, start in (starts or {}).items():
        if start != "earliest":
            cond = cond & ((F.col("partition") != part) | (F.col("offset") >= int(start)))
    for part, end in (ends or {}).items():
        if end != "latest":
            cond = cond & ((F.col("partition") != part) | (F.col("offset") < int(end)))
    return messages(log).where(cond).select("topic", "partition", "offset", "msg_time", "key", "value")


def kafka_offsets_json(topic: str, offsets: Mapping[int, int | str], default: str) -> str:
    """Per-partition offsets as the JSON that Spark's Kafka source accepts."""
    import json

    spec = {str(p): (-2 if o == "earliest" else -1 if o == "latest" else int(o)) for p, o in offsets.items()}
    return json.dumps({topic: spec}) if spec else default


def committed_resume(log: DataFrame, committed: DataFrame) -> DataFrame:
    """Messages after the committed offsets (a ``partition, offset`` table
    holding the last consumed offset per partition)."""
    last = committed.groupBy("partition").agg(F.max("offset").alias("_done"))
    return (
        messages(log)
        .join(F.broadcast(last), "partition", "left")
        .where(F.col("_done").isNull() | (F.col("offset") > F.col("_done")))
        .select("topic", "partition", "offset", "msg_time", "key", "value")
    )


def encode_json_messages(
    df: DataFrame,
    key: Column,
    value_cols: list[str | Column],
    partition: Column,
    headers: Mapping[str, str],
) -> DataFrame:
    """Rows to keyed JSON messages with constant headers and a chosen partition."""
    hdr = F.array(*[F.struct(F.lit(k).alias("key"), F.encode(F.lit(v), "UTF-8").alias("value")) for k, v in headers.items()])
    return df.select(
        F.encode(key.cast("string"), "UTF-8").alias("key"),
        F.encode(F.to_json(F.struct(*value_cols), {"ignoreNullFields": "false"}), "UTF-8").alias("value"),
        partition.cast("int").alias("partition"),
        hdr.alias("headers"),
    )


def commit_offsets(consumed: DataFrame, path: str, run_id: str) -> None:
    """Record the last consumed offset per partition under ``path`` (one
    folder per consumer run, overwritten if the run repeats), so the next
    read resumes after them with ``committed_resume``."""
    last = consumed.groupBy("partition").agg(F.max("offset").alias("offset"))
    last.write.mode("overwrite").parquet(f"{path.rstrip('/')}/run={run_id}")


def has_commits(spark, path: str) -> bool:
    """Whether any run has committed offsets under ``path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder))


def read_committed(spark, path: str) -> DataFrame:
    """All committed offsets, latest per partition."""
    return spark.read.parquet(path).groupBy("partition").agg(F.max("offset").alias("offset"))


def kafka_source(
    spark,
    servers: str,
    topics: str,
    starting_offsets: str = "earliest",
    ending_offsets: str | None = None,
    stream: bool = True,
) -> DataFrame:
    """A live message log through Spark's Kafka source, renamed to the log
    schema the jobs read (``msg_time`` for Kafka's ``timestamp``).  Needs the
    Kafka connector on the classpath; offsets may be 'earliest', 'latest'
    or the per-partition JSON of ``kafka_offsets_json``."""
    r = (spark.readStream if stream else spark.read).format("kafka")
    r = r.option("kafka.bootstrap.servers", servers).option("subscribe", topics).option("startingOffsets", starting_offsets)
    if ending_offsets is not None and not stream:
        r = r.option("endingOffsets", ending_offsets)
    df = r.option("includeHeaders", "true").load()
    return df.withColumnRenamed("timestamp", "msg_time")
