"""Sales reports checked against SQL statements of the same rules, on the
small tables and on the odd tables (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from curbside import jobs
from curbside.plans import sales_sql as sql
from tests.oracle import assert_same_rows

NAMES = [
    "daily_truck_sales", "monthly_city_revenue", "menu_item_sales", "top_items_per_truck",
    "basket_size_histogram", "hourly_demand_profile", "channel_mix_by_month",
    "location_rank_in_city", "revenue_rollup_geo", "franchise_revenue", "truck_utilization",
    "shift_performance", "service_time_percentiles", "order_value_percentiles",
    "running_revenue_per_truck", "yoy_truck_growth", "truck_class_revenue", "ev_fleet_share",
    "menu_margin", "item_pair_cooccurrence", "city_channel_revenue_pivot",
    "location_truck_visits", "order_line_view", "truck_fleet_summary", "truck_menu_catalog",
    "franchise_truck_counts",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    job = getattr(jobs, name)
    assert_same_rows(job(spark, folder), getattr(sql, name.upper() + "_SQL"), folder)
