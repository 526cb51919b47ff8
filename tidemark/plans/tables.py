"""Jobs that publish the warehouse's tables and side outputs.

Each writes its result to a new folder (``out``, or one under the session's
checkpoint folder) and returns what it reads back.  The results depend on the
input tables alone, so a second run publishes the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import clickstream, orders, records, sequences, warehouse
from tidemark.session import scratch_path
from tidemark.sources.files import read_text_table, write_text_table
from tidemark.sources.tables import written


def _lines(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as tab-separated lines and read them with its types."""
    write_text_table(df, path)
    return read_text_table(df.sparkSession, path, ", ".join(f"{c} {t}" for c, t in df.dtypes))


def order_table(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """The current orders, one row per order id."""
    return written(warehouse.order_replicate(spark, table_dir), out or scratch_path(spark, "orders"))


def area_table(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """The current areas, one row per area id."""
    return written(warehouse.area_change_apply(spark, table_dir), out or scratch_path(spark, "areas"))


def member_table(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """The members with their logged profile updates."""
    return written(warehouse.member_profile_upsert(spark, table_dir), out or scratch_path(spark, "members"))


def routed_tables(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """One keyed table per source table of the change log, each in its own
    folder ``target=...``."""
    return written(warehouse.cdc_route_apply(spark, table_dir), out or scratch_path(spark, "routed"), "target")


def district_table(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """The flattened area dimension, one row per district."""
    return written(warehouse.area_hierarchy(spark, table_dir), out or scratch_path(spark, "districts"))


def city_totals_table(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Order money and count per city."""
    return written(warehouse.city_order_totals(spark, table_dir), out or scratch_path(spark, "city_totals"))


def payment_outcomes(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Paid orders in ``outcome=paid`` and those that ran out of time in
    ``outcome=timeout``."""
    return written(orders.order_pay_timeout(spark, table_dir), out or scratch_path(spark, "payments"), "outcome")


def click_outcomes(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Ad clicks followed by an order in ``outcome=matched`` and the others in
    ``outcome=timeout``."""
    return written(sequences.click_then_order(spark, table_dir), out or scratch_path(spark, "clicks"), "outcome")


def expired_rows(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Clickstream rows that came after their window had expired."""
    return written(sequences.expired_window_rows(spark, table_dir), out or scratch_path(spark, "expired"))


def dated_log_lines(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """App log lines in folders by log type and log date.  A folder name can't
    tell an empty log type from a missing one, so the rows keep their own."""
    tagged = records.app_log_date_partition(spark, table_dir).withColumn("log_folder", F.coalesce("logtype", F.lit("none")))
    return written(tagged, out or scratch_path(spark, "log_lines"), "log_folder", "logtime").drop("log_folder")


def usage_buckets(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Device usage records in one folder per output bucket."""
    return written(records.device_usage_by_app(spark, table_dir), out or scratch_path(spark, "usage"), "bucket")


def ranked_device_lines(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Devices by total usage as text lines, in order over the sorted files."""
    return _lines(records.device_usage_ranked(spark, table_dir).orderBy("pos"), out or scratch_path(spark, "ranked"))


def word_count_lines(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Search word counts as text lines."""
    return _lines(clickstream.search_word_count(spark, table_dir), out or scratch_path(spark, "words"))


def clean_word_table(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Normalized search words by count."""
    return written(clickstream.clean_search_word_count(spark, table_dir), out or scratch_path(spark, "clean_words"))
