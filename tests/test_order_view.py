"""The order view and its building blocks, checked against SQL statements of
the same rules and against hand-made edge rows."""

from __future__ import annotations

import pytest

from curbside import jobs
from curbside.plans import order_view_sql as sql
from tests.oracle import assert_same_rows

CASES = [
    (jobs.truck_dim_lake, sql.TRUCK_DIM_LAKE_SQL),
    (jobs.truck_dim_warehouse, sql.TRUCK_DIM_WAREHOUSE_SQL),
    (jobs.location_dim_lake, sql.LOCATION_DIM_LAKE_SQL),
    (jobs.location_dim_warehouse, sql.LOCATION_DIM_WAREHOUSE_SQL),
    (jobs.customer_dim_lake, sql.CUSTOMER_DIM_LAKE_SQL),
    (jobs.customer_dim_warehouse, sql.CUSTOMER_DIM_WAREHOUSE_SQL),
    (jobs.identified_orders_lake, sql.IDENTIFIED_ORDERS_LAKE_SQL),
    (jobs.identified_orders_warehouse, sql.IDENTIFIED_ORDERS_WAREHOUSE_SQL),
    (jobs.order_metrics, sql.ORDER_METRICS_SQL),
    (jobs.order_view_lake, sql.ORDER_VIEW_LAKE_SQL),
    (jobs.order_view_warehouse, sql.ORDER_VIEW_WAREHOUSE_SQL),
    (jobs.publish_order_view_file, sql.ORDER_VIEW_LAKE_SQL),
    (jobs.order_view_profile_diff, sql.ORDER_VIEW_PROFILE_DIFF_SQL),
    (jobs.order_view_fanout, sql.ORDER_VIEW_FANOUT_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, statement):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), statement, folder)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_fanout_counts_the_view_rows(spark, request, which):
    """The predicted rows per order equal the rows the lake view holds."""
    from curbside.plans import order_view
    from curbside.tables import Tables
    t = Tables.from_folder(spark, request.getfixturevalue(which))
    view = {r.order_id: r["count"] for r in order_view.order_view_lake(t).groupBy("order_id").count().collect()}
    fan = {r.order_id: r.view_rows for r in order_view.order_view_fanout(t).collect()}
    assert fan == view
