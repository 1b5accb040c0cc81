"""Sales reports against their reference SQL on the small and the odd tables."""

import os

import pytest

from starmart.plans import sales
from tests.conftest import assert_same_rows

CASES = [
    ("order_total_mismatches", sales.order_total_mismatches, sales.ORDER_TOTAL_MISMATCHES_SQL),
    ("daily_branch_sales", sales.daily_branch_sales, sales.DAILY_BRANCH_SALES_SQL),
    ("promotion_effectiveness", sales.promotion_effectiveness, sales.PROMOTION_EFFECTIVENESS_SQL),
    ("promotion_date_violations", sales.promotion_date_violations,
     sales.PROMOTION_DATE_VIOLATIONS_SQL),
    ("top_products_per_category", sales.top_products_per_category,
     sales.TOP_PRODUCTS_PER_CATEGORY_SQL),
    ("discount_band_revenue", sales.discount_band_revenue, sales.DISCOUNT_BAND_REVENUE_SQL),
    ("product_abc_classes", sales.product_abc_classes, sales.PRODUCT_ABC_CLASSES_SQL),
    ("product_price_history", sales.product_price_history, sales.PRODUCT_PRICE_HISTORY_SQL),
    ("price_period_sales", sales.price_period_sales, sales.PRICE_PERIOD_SALES_SQL),
    ("seller_ranking_per_branch", sales.seller_ranking_per_branch,
     sales.SELLER_RANKING_PER_BRANCH_SQL),
    ("customer_lifetime_value", sales.customer_lifetime_value, sales.CUSTOMER_LIFETIME_VALUE_SQL),
    ("basket_size_distribution", sales.basket_size_distribution,
     sales.BASKET_SIZE_DISTRIBUTION_SQL),
    ("weekday_sales_profile", sales.weekday_sales_profile, sales.WEEKDAY_SALES_PROFILE_SQL),
    ("new_vs_returning_customers", sales.new_vs_returning_customers,
     sales.NEW_VS_RETURNING_CUSTOMERS_SQL),
    ("branch_staff_productivity", sales.branch_staff_productivity,
     sales.BRANCH_STAFF_PRODUCTIVITY_SQL),
    ("orders_never_loaded", sales.orders_never_loaded, sales.ORDERS_NEVER_LOADED_SQL),
    ("preview_first_orders", sales.preview_first_orders, sales.PREVIEW_FIRST_ORDERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, scale, name, job, sql):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, folder), folder, sql)
