"""Physical-plan properties the jobs rely on at scale: scans read only the
columns they need, filters reach the scans, order lines cross the network
once per order-level reduction, and reports never funnel rows into a
single partition."""

from __future__ import annotations

import re

import pytest

from curbside.operators import orders
from curbside.operators.orders import order_metrics, sales_lines
from curbside.operators.sales import order_totals
from curbside.plans import ml, order_view, sales
from curbside.tables import Tables


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def _read_schemas(plan: str, table: str) -> list[str]:
    """ReadSchema of every scan of ``table`` in a formatted plan."""
    out = []
    for block in plan.split("\n\n"):
        if f"{table}.parquet" in block:
            out += re.findall(r"ReadSchema: struct<(.*)>", block)
    return out


def _columns(schema: str) -> set[str]:
    return set(re.findall(r"(\w+):", schema))


@pytest.fixture
def no_broadcast(spark):
    """Plans as on large tables, where no fact side fits a broadcast."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_order_view_prunes_columns_and_pushes_filters(spark, small_dir, capsys):
    plan = _plan(order_view.order_view_lake(Tables.from_folder(spark, small_dir)), capsys)
    lines = _read_schemas(plan, "order_detail")
    assert lines and all(_columns(s) == {"order_id", "menu_item_id", "quantity", "unit_price"}
                         for s in lines)
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(order_id)]" in plan


def test_sales_lines_read_only_the_columns_used(spark, small_dir, capsys):
    t = Tables.from_folder(spark, small_dir)
    plan = _plan(sales.daily_truck_sales(t), capsys)
    lines = _read_schemas(plan, "order_detail")
    assert lines and all(_columns(s) == {"order_detail_id", "order_id", "quantity", "price"}
                         for s in lines)


def _exchanges(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (?:Exchange|BroadcastExchange)\n.*?(?=^\(\d+\)|\Z)", plan,
                      re.M | re.S)


def test_metrics_shuffle_lines_once(spark, small_dir, capsys, no_broadcast):
    t = Tables.from_folder(spark, small_dir)
    plan = _plan(order_metrics(t["order_header"], t["order_detail"]), capsys)
    # One exchange of the lines, one of the identified order ids.
    assert len(_exchanges(plan)) == 2, plan


def test_sales_totals_shuffle_lines_once(spark, small_dir, capsys, no_broadcast):
    t = Tables.from_folder(spark, small_dir)
    plan = _plan(order_totals(sales_lines(t["order_header"], t["order_detail"])), capsys)
    assert len(_exchanges(plan)) == 2, plan


def test_large_line_tables_are_dealt_by_rows_only(spark, small_dir, capsys, no_broadcast, monkeypatch):
    monkeypatch.setattr(orders, "TASK_LINES", 100)
    t = Tables.from_folder(spark, small_dir)
    plan = _plan(order_totals(sales_lines(t["order_header"], t["order_detail"])), capsys)
    of_lines = [e for e in _exchanges(plan) if "order_detail_id" in e]
    assert len(of_lines) == 1 and "REPARTITION_BY_NUM" in of_lines[0], plan


def test_recommendations_are_dealt_by_purchases(spark, small_dir, capsys):
    plan = _plan(ml.item_recommendations(Tables.from_folder(spark, small_dir)), capsys)
    assert re.search(r"hashpartitioning\(customer_id#\d+L?, \d+\), REPARTITION_BY_NUM", plan), plan
