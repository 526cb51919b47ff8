"""A content-addressed WARC archive.

An archive is a folder of two tables.  ``payloads`` holds the bytes of each
distinct payload once, under their SHA-256.  ``records`` holds one row per
record: the exact header bytes and the digest of its payload.  Joining the
two on the digest gives back every record as it would stand in a ``.warc``
file, and a payload is accepted only if its bytes still have their digest.

Among records with equal payloads of at least ``REVISIT_BYTES`` bytes, the
smallest id is the response and the others are revisits of it; shorter
payloads are always responses.  A null text is an empty payload.  A null URL
leaves out the target line, and line breaks in a URL are removed.  Rows that
repeat an id and a payload give records of the same type.  Empty input gives
an empty archive.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import stored, utf8
from tidemark.session import scratch_path
from tidemark.sources.tables import load

REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _record_id(key: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))


def _header(date: str) -> Column:
    """The header of a record: its WARC lines and those of the HTTP response."""
    revisit = F.col("record_type") == "revisit"
    length = F.lit(len(HTTP_HEAD)) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    url = F.regexp_replace("url", "[\r\n]", "")
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.col("record_type"),
        F.lit("\r\nWARC-Record-ID: "),
        _record_id(F.col("key")),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), url), F.lit("")),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Payload-Digest: sha256:"),
        F.col("digest"),
        F.when(
            revisit, F.concat(F.lit(f"\r\nWARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: "), _record_id(F.col("first")))
        ).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        length.cast("string"),
        F.lit("\r\n\r\n" + HTTP_HEAD),
    ).cast("binary")


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Archive one record per row of ``pages`` into the new folder ``path``."""
    rows = pages.select(
        F.col(id_col).alias("key"), F.col(url_col).alias("url"), utf8(F.col(payload_col)).alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    keys = stored(rows.select("key", "url", "digest", F.length("payload").cast("long").alias("payload_bytes")), "pages")
    first = keys.groupBy("digest").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"))
    placed = keys.join(first, "digest")
    later = ~F.col("key").eqNullSafe(F.col("first"))
    kind = F.when(later & (F.col("payload_bytes") >= REVISIT_BYTES), "revisit").otherwise("response")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    placed.withColumn("record_type", kind).select("key", "digest", _header(date).alias("header")).write.parquet(f"{path}/records")
    # The copies are few or many; Spark sees the stored table's size and broadcasts or shuffles it.
    copies = stored(placed.where(later).select(F.col("key").alias("copy"), F.col("digest").alias("of")), "copies")
    once = rows.join(copies, rows.key.eqNullSafe(copies.copy) & (rows.digest == copies.of), "left_anti").select("digest", "payload")
    if not keys.groupBy("key", "digest").count().where("count > 1").isEmpty():
        once = once.dropDuplicates(["digest"])  # the first record itself is repeated
    once.write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's records: ``key``, the parsed ``record_type``,
    ``refers_to`` (a record id) and ``content_length``, the ``payload_bytes``
    and ``payload_digest`` of the stored payload, and the whole ``record`` as
    it stands in a WARC file.  A payload that lost its digest fails the read."""
    payloads = spark.read.parquet(f"{path}/payloads").withColumn("payload_digest", F.sha2("payload", 256))
    payloads = payloads.select(
        F.when(F.col("payload_digest") == F.col("digest"), F.col("digest"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
        .alias("payload_digest"),
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload",
    )
    records = spark.read.parquet(f"{path}/records")
    head = F.col("header").cast("string")
    kind = F.regexp_extract(head, "\r\nWARC-Type: ([a-z]+)\r\n", 1)
    block = F.when(kind == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return records.join(payloads, records.digest == payloads.payload_digest).select(
        "key",
        kind.alias("record_type"),
        F.nullif(F.regexp_extract(head, "\r\nWARC-Refers-To: ([^\r]*)\r\n", 1), F.lit("")).alias("refers_to"),
        F.regexp_extract(head, "\r\nContent-Length: ([0-9]+)\r\n", 1).cast("long").alias("content_length"),
        "payload_bytes",
        "payload_digest",
        F.concat("header", block, F.lit(b"\r\n\r\n")).alias("record"),
    )


def archived_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Archive all web pages, then report each record as read back."""
    path = scratch_path(spark, "warc")
    write_archive(load(spark, table_dir, "pages"), path)
    return read_archive(spark, path).select(
        F.col("key").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.regexp_extract("refers_to", "<urn:page:(.+)>", 1).cast("long").alias("refers_to"),
    )
