"""Member profiles kept as wide-column cells, and lookups against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import utc_to_text
from tidemark.operators import cdc
from tidemark.operators.cells import latest_cells, lookup_joined, put_cells, scan_family
from tidemark.plans.warehouse import log_changes
from tidemark.session import scratch_path
from tidemark.sources.tables import load, written

FAMILY = "info"
MEMBER_FIELDS = ["user_name", "nick", "gender", "age", "area_id", "register_time", "updated_at"]
# Qualifiers fetched by the order lookup, in output order, and its separator.
LOOKUP_QUALIFIERS = ["user_name", "gender", "age"]
LOOKUP_SEPARATOR = "\u0001"


def member_cell_puts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every put: each member row at version updated_at, then each logged
    member update at its change time (only its non-null fields)."""
    m = load(spark, table_dir, "members")
    snap_values = {
        f: (utc_to_text(F.col(f)) if f in ("register_time", "updated_at") else F.col(f).cast("string")) for f in MEMBER_FIELDS
    }
    snap = put_cells(
        m, F.col("user_id"), FAMILY, snap_values, F.col("updated_at"),
        F.struct(F.lit(0).alias("stage"), *[F.lit(None).cast(t).alias(c) for c, t in
                 [("change_time", "timestamp"), ("partition", "int"), ("offset", "bigint"), ("pos", "int")]]),
    )
    upd = cdc.table_changes(log_changes(spark, table_dir), "members", ["update"])
    upd_values = {f: F.col("row")[f] for f in MEMBER_FIELDS}
    logged = put_cells(
        upd, F.col("row")["user_id"].try_cast("bigint"), FAMILY, upd_values, F.col("change_time"),
        F.struct(F.lit(1).alias("stage"), "change_time", "partition", "offset", "pos"),
    )
    return snap.unionByName(logged)


def member_cells_put(spark: SparkSession, table_dir: str, out: str | None = None) -> DataFrame:
    """Store every version of every member cell as a table, and return the
    current cells; ``latest_cells`` reads the table as of any earlier time."""
    return latest_cells(written(member_cell_puts(spark, table_dir), out or scratch_path(spark, "member_cells")))


def current_member_cells(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current member cells, without storing them."""
    return latest_cells(member_cell_puts(spark, table_dir))


def member_cells_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 'info' family read back into one row per member."""
    return scan_family(current_member_cells(spark, table_dir), FAMILY, ["user_name", "gender", "age"])


def order_cells_lookup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each order with its member's listed cells joined by U+0001."""
    o = load(spark, table_dir, "trade_orders").select("order_id", "user_id")
    out = lookup_joined(o, F.col("user_id"), current_member_cells(spark, table_dir), FAMILY, LOOKUP_QUALIFIERS, LOOKUP_SEPARATOR, "profile")
    return out.select("order_id", "user_id", "profile")
