"""Customer analytics, data-quality checks and menu reports, checked against
SQL statements of the same rules on the small and the odd tables."""

from __future__ import annotations

import pytest

from curbside import jobs
from curbside.plans import customers_sql, quality_sql
from tests.oracle import assert_same_rows

CUSTOMER_NAMES = [
    "churn_risk_customers", "top_customers_per_city", "customer_lifetime_value",
    "customer_rfm_scores", "customer_cohort_retention", "customer_order_gaps",
    "new_vs_returning_orders", "loyalty_share_by_city", "customer_demographics_sales",
    "favourite_brand_match", "customer_email_duplicates", "repeat_purchase_rate_by_brand",
]
QUALITY_NAMES = [
    "order_total_reconciliation", "orphan_order_lines", "orders_without_lines",
    "unknown_dimension_keys", "duplicate_dimension_keys", "deduplicate_order_lines",
    "conflicting_order_versions", "data_quality_profile", "price_deviation",
    "currency_consistency", "discount_usage", "menu_health_metrics", "health_flag_sales",
    "city_reference_clean",
]
CASES = [(n, customers_sql) for n in CUSTOMER_NAMES] + [(n, quality_sql) for n in QUALITY_NAMES]


@pytest.mark.parametrize("name,module", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, module):
    folder = request.getfixturevalue(which)
    job = getattr(jobs, name)
    assert_same_rows(job(spark, folder), getattr(module, name.upper() + "_SQL"), folder)
