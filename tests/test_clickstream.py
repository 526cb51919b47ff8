import pytest
from oracle import assert_same

from tidemark.plans import clickstream as c
from tidemark.plans import clickstream_sql as q

CASES = [
    (c.search_word_count, q.SEARCH_WORD_COUNT_SQL),
    (c.clean_search_word_count, q.CLEAN_SEARCH_WORD_COUNT_SQL),
    (c.page_pv_uv, q.PAGE_PV_UV_SQL),
    (c.top_ads_by_province, q.TOP_ADS_BY_PROVINCE_SQL),
    (c.top_ads_by_hour, q.TOP_ADS_BY_HOUR_SQL),
    (c.delayed_notice, q.DELAYED_NOTICE_SQL),
    (c.observed_counts, q.OBSERVED_COUNTS_SQL),
    (c.action_routes, q.ACTION_ROUTES_SQL),
    (c.click_city_enrich_broadcast, q.CLICK_CITY_ENRICH_BROADCAST_SQL),
    (c.user_hourly_counts, q.USER_HOURLY_COUNTS_SQL),
    (c.arrival_time_counts, q.ARRIVAL_TIME_COUNTS_SQL),
    (c.window_uv, q.WINDOW_UV_SQL),
    (c.window_summary, q.WINDOW_SUMMARY_SQL),
    (c.window_top_users, q.WINDOW_TOP_USERS_SQL),
    (c.window_top_rows, q.WINDOW_TOP_ROWS_SQL),
    (c.hot_pages, q.HOT_PAGES_SQL),
    (c.page_top_event_avg, q.PAGE_TOP_EVENT_AVG_SQL),
    (c.page_cart_hop, q.PAGE_CART_HOP_SQL),
    (c.window_pv_per_uv, q.WINDOW_PV_PER_UV_SQL),
    (c.window_max_duration, q.WINDOW_MAX_DURATION_SQL),
    (c.event_cumulative_counts, q.EVENT_CUMULATIVE_COUNTS_SQL),
    (c.user_early_fire, q.USER_EARLY_FIRE_SQL),
    (c.user_sessions, q.USER_SESSIONS_SQL),
    (c.user_count_tumble, q.USER_COUNT_TUMBLE_SQL),
    (c.user_count_slide, q.USER_COUNT_SLIDE_SQL),
    (c.cart_click_window_join, q.CART_CLICK_WINDOW_JOIN_SQL),
    (c.cart_click_window_full_join, q.CART_CLICK_WINDOW_FULL_JOIN_SQL),
    (c.cart_with_click_semi, q.CART_WITH_CLICK_SEMI_SQL),
    (c.cart_without_click_anti, q.CART_WITHOUT_CLICK_ANTI_SQL),
    (c.cart_click_cogroup, q.CART_CLICK_COGROUP_SQL),
    (c.order_view_interval_join, q.ORDER_VIEW_INTERVAL_JOIN_SQL),
    (c.action_member_lookup, q.ACTION_MEMBER_LOOKUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, table_dir, duck_for, job, sql):
    assert_same(job(spark, table_dir), duck_for(table_dir), sql)
