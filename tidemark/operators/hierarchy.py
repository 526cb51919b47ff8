"""Parent-pointer hierarchies (province -> city -> district)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_hierarchy(nodes: DataFrame, id_col: str = "area_id", name_col: str = "name", parent_col: str = "pid") -> DataFrame:
    """One row per node whose parent and grandparent both exist.

    Two inner self-joins on ``pid = id``.  The dimension is small next to
    the facts, but nothing here assumes it: Catalyst picks broadcast or
    sort-merge joins from the table size.
    """
    d = nodes.select(F.col(id_col).alias("district_id"), F.col(name_col).alias("district"), F.col(parent_col).alias("_c"))
    c = nodes.select(F.col(id_col).alias("city_id"), F.col(name_col).alias("city"), F.col(parent_col).alias("_p"))
    p = nodes.select(F.col(id_col).alias("province_id"), F.col(name_col).alias("province"))
    return (
        d.join(c, F.col("_c") == F.col("city_id"))
        .join(p, F.col("_p") == F.col("province_id"))
        .select("district_id", "district", "city_id", "city", "province_id", "province")
    )
