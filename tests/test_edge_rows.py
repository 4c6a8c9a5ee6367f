"""The order view on hand-made edge rows: class boundaries, NULL names,
whitespace, duplicated keys, unmatched keys and all-NULL groups."""

from __future__ import annotations

from collections import Counter

from curbside.operators import dimensions as dims
from curbside.operators.orders import order_metrics
from curbside.plans import order_view as ov
from tests.edge_rows import edge_tables


def test_truck_classes(spark):
    t = edge_tables(spark)
    lake = {(r.truck_id, r.truck_make, r.truck_class) for r in dims.truck_dim_lake(t["truck"]).collect()}
    assert (1, "Ab", "bronze") in lake and (2, "B", "unclass") in lake and (3, "C", "silver") in lake
    assert (4, "D", "silver") in lake and (5, "E", "silver") in lake and (6, "F", "gold") in lake
    assert (7, None, "unclass") in lake
    assert dims.truck_dim_lake(t["truck"]).where("truck_id = 8").count() == 2
    wh = {(r.truck_id, r.make, r.year_class) for r in dims.truck_dim_warehouse(t["truck"]).collect()}
    assert (2, "B", None) in wh and (5, "E", "gold") in wh and (7, None, None) in wh
    assert dims.truck_dim_warehouse(t["truck"]).where("truck_id = 8").count() == 1


def test_locations(spark):
    t = edge_tables(spark)
    lake = Counter((r.location_id, r.location) for r in dims.location_dim_lake(t["truck_location"]).collect())
    assert lake[(1, " Main St ")] == 1
    assert lake[(2, "Pier")] == 1
    assert lake[(3, "Old Mill")] == 2  # equal after cleaning, both kept
    wh = Counter((r.location_id, r.location) for r in dims.location_dim_warehouse(t["truck_location"]).collect())
    assert wh[(1, "  Main \t St ")] == 1 and wh[(3, "Old  Mill")] == 1 and wh[(3, "Old Mill")] == 1


def test_customer_names(spark):
    t = edge_tables(spark)
    lake = Counter((r.customer_id, r.customer_full_name)
                   for r in dims.customer_dim_lake(t["customer_loyalty"]).collect())
    assert lake == Counter({(1, "Ana Lee"): 1, (2, "Lee"): 1, (3, ""): 1, (4, "Bo Kim"): 1})
    wh = Counter((r.customer_id, r.customer_name)
                 for r in dims.customer_dim_warehouse(t["customer_loyalty"]).collect())
    assert wh == Counter({(1, "Ana Lee"): 1, (2, None): 1, (3, None): 1, (4, "Bo Kim"): 2})


def test_metrics(spark):
    t = edge_tables(spark)
    m = {r.order_id: r for r in order_metrics(t["order_header"], t["order_detail"]).collect()}
    assert set(m) == {100, 103, 104, 105, 106, 107}
    assert (m[100].total_quantity, m[100].avg_quantity, m[100].avg_unit_price,
            m[100].total_quantity_unique_items) == (6, 2.0, 5.0, 2)
    assert (m[104].total_quantity, m[104].avg_quantity, m[104].avg_unit_price,
            m[104].total_quantity_unique_items) == (None, None, None, 0)
    assert m[107].total_quantity == 1  # a repeated header does not double the metrics


def test_view_row_counts(spark):
    t = edge_tables(spark)
    lake = Counter(r.order_id for r in ov.order_view_lake(t).collect())
    assert lake == Counter({100: 1, 103: 1, 104: 1, 105: 4, 106: 1, 107: 2})
    assert sum(lake.values()) == 10
    wh = Counter(r.order_id for r in ov.order_view_warehouse(t).collect())
    assert wh == Counter({100: 1, 103: 1, 104: 1, 105: 2, 106: 2, 107: 2})
    assert sum(wh.values()) == 9


def test_unknown_keys_keep_order(spark):
    t = edge_tables(spark)
    row = [r for r in ov.order_view_lake(t).collect() if r.order_id == 103][0]
    assert row.primary_city is None and row.location is None and row.customer_full_name is None


def test_schema(spark):
    t = edge_tables(spark)
    lake = ov.order_view_lake(t)
    assert lake.columns == ov.LAKE_VIEW_COLUMNS
    types = dict(lake.dtypes)
    assert types["avg_unit_price"] == "double" and types["order_date"] == "timestamp_ntz"
    assert types["birthday_date"] == "string"
    wh = ov.order_view_warehouse(t)
    assert wh.columns == ov.WAREHOUSE_VIEW_COLUMNS
    types = dict(wh.dtypes)
    assert types["avg_unit_price"] == "decimal(38,8)" and types["location_id"] == "double"
    assert types["order_total"] == "decimal(38,4)" and types["birthday_date"] == "date"


def test_semi_join_does_not_change_view(spark):
    """Aggregating every order's lines and letting the inner join drop the
    anonymous ones gives the same view as reducing lines first."""
    from pyspark.sql import functions as F
    t = edge_tables(spark)
    ident = t["order_header"].where(F.col("customer_id").isNotNull())
    everything = order_metrics(t["order_header"].withColumn("customer_id", F.lit(1)), t["order_detail"])
    direct = order_metrics(t["order_header"], t["order_detail"])
    via_join = everything.join(ident.select("order_id").distinct(), "order_id", "left_semi")
    assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, via_join.collect()))
