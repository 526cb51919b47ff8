"""Column-function jobs: string, time, arithmetic, nested and JSON
expressions over the warehouse tables, all built-in and code-generated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import text_to_utc, utc_to_text
from tidemark.sources.tables import load


def member_text_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cleaned member name fields: trimmed and upper-cased name, its first
    word, lower-cased nick and its first three characters, gender with
    spaces removed, a display label and the name's length in characters."""
    m = load(spark, table_dir, "members")
    return m.select(
        "user_id",
        F.upper(F.trim("user_name")).alias("name_upper"),
        F.try_element_at(F.split(F.trim("user_name"), " "), F.lit(1)).alias("first_word"),
        F.lower("nick").alias("nick_lower"),
        F.substring("nick", 1, 3).alias("nick_prefix"),
        F.regexp_replace("gender", r"\s+", "").alias("gender_compact"),
        F.concat_ws(" / ", F.trim("user_name"), "nick").alias("label"),
        F.length("user_name").alias("name_length"),
    )


def action_time_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Event times as UTC text, epoch milliseconds and back, hour of day,
    the time ten minutes later and the arrival delay in milliseconds."""
    a = load(spark, table_dir, "user_actions")
    ms = F.unix_millis("ts")
    return a.select(
        "guid",
        "ts",
        utc_to_text("ts").alias("ts_text"),
        ms.alias("ts_ms"),
        F.timestamp_millis(ms).alias("ts_from_ms"),
        text_to_utc(utc_to_text("ts")).alias("ts_parsed"),
        F.hour(F.to_utc_timestamp("ts", F.current_timezone())).alias("hour"),
        (F.col("ts") + F.expr("INTERVAL 10 MINUTES")).alias("ts_plus_10m"),
        (F.unix_millis("recv_ts") - ms).alias("delay_ms"),
    )


def order_money_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Order amount arithmetic: cents, order id modulo 4, the square of the
    amount, whole tens (integer division) and amount per status step (null
    on division by zero)."""
    o = load(spark, table_dir, "trade_orders")
    m = F.col("total_money")
    return o.select(
        "order_id",
        (m * 100).cast("bigint").alias("cents"),
        F.pmod("order_id", F.lit(4)).alias("bucket"),
        F.pow(m.cast("double"), 2).alias("squared"),
        F.expr("cast(total_money as bigint) div 10").alias("tens"),
        F.try_divide(m.cast("double"), F.col("status")).alias("per_status"),
    )


def action_info_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Nested access: map lookups into ``info``, the second path segment of
    the page (1-based, null when absent), and array and struct
    constructors."""
    a = load(spark, table_dir, "user_actions")
    return a.select(
        "guid",
        "ts",
        a.info["ad_id"].alias("ad_id"),
        F.try_element_at(F.split("page_id", "/"), F.lit(3)).alias("page_key"),
        F.array("event_id", "page_id").alias("pair"),
        F.struct(F.col("guid").alias("user"), F.col("event_id").alias("event")).alias("who"),
    )


ACTION_JSON_SCHEMA = "guid bigint, event_id string, page_id string, duration_ms int, info map<string,string>"


def action_json_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows to JSON text and back to typed columns (a lossless round trip)."""
    a = load(spark, table_dir, "user_actions")
    j = a.select(
        "guid", "event_id", "page_id", "duration_ms", "info",
        F.to_json(F.struct("guid", "event_id", "page_id", "duration_ms", "info"), {"ignoreNullFields": "false"}).alias("json"),
    )
    back = F.from_json("json", ACTION_JSON_SCHEMA)
    return j.select("json", back["guid"].alias("guid"), back["event_id"].alias("event_id"), back["page_id"].alias("page_id"),
                    back["duration_ms"].alias("duration_ms"), back["info"].alias("info"))
