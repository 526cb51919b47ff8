import pytest
from oracle import assert_same

from tidemark.plans import cells as c
from tidemark.plans import cells_sql as q

CASES = [
    (c.member_cells_put, q.MEMBER_CELLS_PUT_SQL),
    (c.member_cells_scan, q.MEMBER_CELLS_SCAN_SQL),
    (c.order_cells_lookup, q.ORDER_CELLS_LOOKUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, table_dir, duck_for, job, sql):
    assert_same(job(spark, table_dir), duck_for(table_dir), sql)
