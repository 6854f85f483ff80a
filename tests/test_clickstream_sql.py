"""Clickstream and funnel jobs against independent DuckDB statements."""

import pytest

from shopwise.plans import clickstream as cs
from shopwise.plans import funnel as fn
from sqlcheck import assert_matches_sql

CASES = [
    (cs.enrich_web_events, cs.ENRICH_WEB_EVENTS_SQL),
    (cs.user_count, cs.USER_COUNT_SQL),
    (cs.cookies_per_user, cs.COOKIES_PER_USER_SQL),
    (cs.monthly_visits, cs.MONTHLY_VISITS_SQL),
    (cs.events_by_type, cs.EVENTS_BY_TYPE_SQL),
    (cs.purchase_visit_rate, cs.PURCHASE_VISIT_RATE_SQL),
    (cs.checkout_dropoff, cs.CHECKOUT_DROPOFF_SQL),
    (cs.checkout_dropoff_by_visit, cs.CHECKOUT_DROPOFF_BY_VISIT_SQL),
    (cs.top_pages, cs.TOP_PAGES_SQL),
    (cs.category_engagement, cs.CATEGORY_ENGAGEMENT_SQL),
    (cs.top_purchased_products, cs.TOP_PURCHASED_PRODUCTS_SQL),
    (cs.purchasing_visits, cs.PURCHASING_VISITS_SQL),
    (cs.cart_or_purchase_events, cs.CART_OR_PURCHASE_EVENTS_SQL),
    (cs.purchased_cart_adds, cs.PURCHASED_CART_ADDS_SQL),
    (cs.purchase_events, cs.PURCHASE_EVENTS_SQL),
    (cs.page_event_counts, cs.PAGE_EVENT_COUNTS_SQL),
    (cs.visit_summary, cs.VISIT_SUMMARY_SQL),
    (cs.visit_time_to_purchase, cs.VISIT_TIME_TO_PURCHASE_SQL),
    (cs.products_bought_together, cs.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (cs.user_activity, cs.USER_ACTIVITY_SQL),
    (cs.promo_effect, cs.PROMO_EFFECT_SQL),
    (cs.ordered_visit_funnel, cs.ORDERED_VISIT_FUNNEL_SQL),
    (cs.active_visitors, cs.ACTIVE_VISITORS_SQL),
    (fn.product_views, fn.PRODUCT_VIEWS_SQL),
    (fn.product_cart_adds, fn.PRODUCT_CART_ADDS_SQL),
    (fn.product_abandoned, fn.PRODUCT_ABANDONED_SQL),
    (fn.product_purchased, fn.PRODUCT_PURCHASED_SQL),
    (fn.product_funnel_complete, fn.PRODUCT_FUNNEL_COMPLETE_SQL),
    (fn.build_product_funnel, fn.BUILD_PRODUCT_FUNNEL_SQL),
    (fn.build_category_funnel, fn.BUILD_CATEGORY_FUNNEL_SQL),
    (fn.monthly_product_funnel, fn.MONTHLY_PRODUCT_FUNNEL_SQL),
    (fn.most_viewed, fn.MOST_VIEWED_SQL),
    (fn.most_added, fn.MOST_ADDED_SQL),
    (fn.most_purchased, fn.MOST_PURCHASED_SQL),
    (fn.most_abandoned, fn.MOST_ABANDONED_SQL),
    (fn.best_view_to_purchase, fn.BEST_VIEW_TO_PURCHASE_SQL),
    (fn.avg_view_to_cart, fn.AVG_VIEW_TO_CART_SQL),
    (fn.avg_cart_to_purchase, fn.AVG_CART_TO_PURCHASE_SQL),
    (fn.highest_abandon_rate, fn.HIGHEST_ABANDON_RATE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    path = f"{data_root}/{folder}"
    df = job(spark, path)
    assert df.count() > 0
    assert_matches_sql(df, sql, path)
