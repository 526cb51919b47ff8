import pytest
from oracle import assert_same

from tidemark.plans import warehouse as w
from tidemark.plans import warehouse_sql as q

CASES = [
    (w.area_hierarchy, q.AREA_HIERARCHY_SQL),
    (w.order_replicate, q.ORDER_REPLICATE_SQL),
    (w.city_order_totals, q.CITY_ORDER_TOTALS_SQL),
    (w.binlog_flatten, q.BINLOG_FLATTEN_SQL),
    (w.binlog_normalize, q.BINLOG_NORMALIZE_SQL),
    (w.area_change_apply, q.AREA_CHANGE_APPLY_SQL),
    (w.cdc_route_apply, q.CDC_ROUTE_APPLY_SQL),
    (w.member_profile_upsert, q.MEMBER_PROFILE_UPSERT_SQL),
    (w.binlog_decode, q.BINLOG_DECODE_SQL),
    (w.binlog_quarantine, q.BINLOG_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, table_dir, duck_for, job, sql):
    assert_same(job(spark, table_dir), duck_for(table_dir), sql)
