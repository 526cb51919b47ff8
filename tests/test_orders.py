import pytest
from oracle import assert_same

from tidemark.plans import orders as o
from tidemark.plans import orders_sql as q

CASES = [
    (o.order_group_stats, q.ORDER_GROUP_STATS_SQL),
    (o.order_amount_stats, q.ORDER_AMOUNT_STATS_SQL),
    (o.user_top_order, q.USER_TOP_ORDER_SQL),
    (o.order_amount_numbering, q.ORDER_AMOUNT_NUMBERING_SQL),
    (o.members_top3_by_age, q.MEMBERS_TOP3_BY_AGE_SQL),
    (o.oldest_odd_age_by_gender, q.OLDEST_ODD_AGE_BY_GENDER_SQL),
    (o.order_avg_by_currency, q.ORDER_AVG_BY_CURRENCY_SQL),
    (o.district_top2_buyers, q.DISTRICT_TOP2_BUYERS_SQL),
    (o.district_count_changelog, q.DISTRICT_COUNT_CHANGELOG_SQL),
    (o.district_uv_bitmap, q.DISTRICT_UV_BITMAP_SQL),
    (o.city_uv_rollup, q.CITY_UV_ROLLUP_SQL),
    (o.daily_trade_total, q.DAILY_TRADE_TOTAL_SQL),
    (o.payment_feeds_union, q.PAYMENT_FEEDS_UNION_SQL),
    (o.payment_reconcile, q.PAYMENT_RECONCILE_SQL),
    (o.order_pay_timeout, q.ORDER_PAY_TIMEOUT_SQL),
    (o.order_member_join, q.ORDER_MEMBER_JOIN_SQL),
    (o.order_member_enrich_shuffle, q.ORDER_MEMBER_ENRICH_SHUFFLE_SQL),
    (o.order_receipt_left_join, q.ORDER_RECEIPT_LEFT_JOIN_SQL),
    (o.order_fx_convert, q.ORDER_FX_CONVERT_SQL),
    (o.order_member_enrich, q.ORDER_MEMBER_ENRICH_SQL),
    (o.city_order_window, q.CITY_ORDER_WINDOW_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, table_dir, duck_for, job, sql):
    assert_same(job(spark, table_dir), duck_for(table_dir), sql)
