"""The denormalised order view, under lake and under warehouse rules.

For every order placed by an identified customer that has lines, the view
holds its basket metrics and the attributes of the truck, the parking
location and the customer. Metrics are aggregated per order before any
dimension is joined, so duplicated header rows or duplicated dimension keys
multiply view rows but never inflate the metrics themselves.

Join strategy: the metrics and the header meet on ``order_id`` (both sides
hash-partitioned on it); the dimensions are left-joined afterwards. Spark
broadcasts a dimension only when its measured size is below
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles it, and
adaptive execution splits skewed customer keys. No side is broadcast on
trust: the customer dimension grows with the business.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.dimensions import (
    LAKE,
    WAREHOUSE,
    WAREHOUSE_CUSTOMER,
    WAREHOUSE_LOCATION,
    WAREHOUSE_TRUCK,
    customer_dim_lake,
    customer_dim_warehouse,
    location_dim_lake,
    location_dim_warehouse,
    select_list,
    truck_dim_lake,
    truck_dim_warehouse,
)
from curbside.operators.orders import (
    WAREHOUSE_BASKET,
    WAREHOUSE_ORDER,
    identified_orders_lake,
    identified_orders_warehouse,
    order_metrics,
)
from curbside.sources.catalog import register_view
from curbside.tables import Tables

LAKE_VIEW_COLUMNS = [
    "customer_id", "location_id", "truck_id", "order_id",
    "total_quantity", "avg_quantity", "avg_unit_price", "total_quantity_unique_items",
    "order_date", "order_total",
    "primary_city", "truck_region", "truck_make", "truck_class",
    "location", "location_city", "location_country",
    "customer_full_name", "gender", "e_mail", "phone_number", "birthday_date",
    "customer_sign_date", "customer_favorite_brand", "customer_postal_code", "customer_country",
]

WAREHOUSE_VIEW_COLUMNS = [
    "order_id", "truck_id", "location_id", "customer_id", "order_ts", "order_total",
    "total_quantity", "avg_quantity", "avg_unit_price", "total_quantity_unique_items",
    "make", "year_class", "truck_primary_city", "truck_region",
    "location", "location_city", "location_country",
    "customer_name", "gender", "e_mail", "phone_number", "birthday_date", "sign_up_date",
    "customer_favourite_brand", "customer_postal_code", "customer_country",
]


def order_view_lake_frame(header: DataFrame, detail: DataFrame, truck: DataFrame,
                          location: DataFrame, customer: DataFrame) -> DataFrame:
    """The order view under lake rules, from the five source tables."""
    orders = identified_orders_lake(header)
    metrics = order_metrics(header, detail, LAKE)
    view = (metrics.join(orders, "order_id", "inner")
            .join(truck_dim_lake(truck), "truck_id", "left")
            .join(location_dim_lake(location), "location_id", "left")
            .join(customer_dim_lake(customer), "customer_id", "left"))
    return view.select(*LAKE_VIEW_COLUMNS)


def order_view_warehouse_frame(header: DataFrame, detail: DataFrame, truck: DataFrame,
                               location: DataFrame, customer: DataFrame) -> DataFrame:
    """The order view under warehouse rules, from the five source tables.

    The location key is a double on the header side; the dimension key is
    widened to double for the comparison, as the typed tables declare.
    """
    orders = identified_orders_warehouse(header)
    metrics = order_metrics(header, detail, WAREHOUSE)
    locations = location_dim_warehouse(location).withColumn(
        "location_id", F.col("location_id").cast("double"))
    view = (metrics.join(orders, "order_id", "inner")
            .join(truck_dim_warehouse(truck), "truck_id", "left")
            .join(locations, "location_id", "left")
            .join(customer_dim_warehouse(customer), "customer_id", "left"))
    return view.select(*WAREHOUSE_VIEW_COLUMNS)


VIEW_TABLES = ("order_header", "order_detail", "truck", "truck_location", "customer_loyalty")


def order_view_lake(tables: Tables) -> DataFrame:
    return order_view_lake_frame(*(tables[n] for n in VIEW_TABLES))


def order_view_warehouse(tables: Tables) -> DataFrame:
    return order_view_warehouse_frame(*(tables[n] for n in VIEW_TABLES))


def _value_set(c):
    return F.array_sort(F.collect_set(c))


def order_view_profile_diff(tables: Tables) -> DataFrame:
    """Per order id, how the lake and warehouse views disagree.

    Both views are reduced to one row per order (row count and the sorted
    sets of class, name and location values) before a full outer join on
    ``order_id``, so each side shuffles once and no order's rows are paired
    with each other.
    """
    lake = order_view_lake(tables).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lake_rows"),
        _value_set(F.when(F.col("truck_class") != "unclass", F.col("truck_class"))).alias("lc"),
        _value_set(F.when(F.col("customer_full_name") != "", F.col("customer_full_name"))).alias("ln"),
        _value_set("location").alias("ll"),
    )
    wh = order_view_warehouse(tables).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("warehouse_rows"),
        _value_set("year_class").alias("wc"),
        _value_set("customer_name").alias("wn"),
        _value_set("location").alias("wl"),
    )
    empty = F.array().cast("array<string>")
    j = lake.join(wh, "order_id", "full_outer")

    def differs(a, b):
        return F.coalesce(F.col(a), empty) != F.coalesce(F.col(b), empty)

    return j.select(
        "order_id",
        F.coalesce("lake_rows", F.lit(0)).cast("bigint").alias("lake_rows"),
        F.coalesce("warehouse_rows", F.lit(0)).cast("bigint").alias("warehouse_rows"),
        differs("lc", "wc").alias("class_differs"),
        differs("ln", "wn").alias("name_differs"),
        differs("ll", "wl").alias("location_differs"),
    )


def order_view_fanout(tables: Tables) -> DataFrame:
    """How many lake-view rows each order becomes, and which dimension
    multiplies it.

    Every identified header row of an order that has lines gives one view
    row per matching truck, location and customer dimension row (one when
    none match). Per order: ``header_rows``, the largest truck, location and
    customer multipliers among its header rows, and ``view_rows``, the sum
    over its header rows of the three multipliers' product, which equals
    the order's row count in the lake view. Dimension rows are counted per
    key first, so the work is equi-joins of headers to small per-key
    counts; no view row is built.
    """
    header, detail = tables["order_header"], tables["order_detail"]
    with_lines = order_metrics(header, detail, LAKE).select("order_id")

    def per_key(dim: DataFrame, key: str, name: str) -> DataFrame:
        return dim.groupBy(key).agg(F.count(F.lit(1)).alias(name))

    rows = (identified_orders_lake(header).join(with_lines, "order_id", "left_semi")
            .join(per_key(truck_dim_lake(tables["truck"]), "truck_id", "_t"), "truck_id", "left")
            .join(per_key(location_dim_lake(tables["truck_location"]), "location_id", "_l"),
                  "location_id", "left")
            .join(per_key(customer_dim_lake(tables["customer_loyalty"]), "customer_id", "_c"),
                  "customer_id", "left"))
    t, loc, c = (F.coalesce(F.col(x), F.lit(1)).cast("bigint") for x in ("_t", "_l", "_c"))
    return rows.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("header_rows"),
        F.max(t).alias("truck_rows"), F.max(loc).alias("location_rows"),
        F.max(c).alias("customer_rows"), F.sum(t * loc * c).cast("bigint").alias("view_rows"))


def published_sql(folder: str) -> str:
    """The warehouse order view as the text of a catalog view, built from the
    same rules as the DataFrames. It names the source folders themselves, so
    each read lists their files anew and sees whatever was added."""

    def source(table: str) -> str:
        path = f"{folder.rstrip('/')}/{table}.parquet".replace("`", "``")
        return f"parquet.`{path}`"

    def listed(rules: dict[str, str]) -> str:
        return ", ".join(select_list(rules))

    known = "customer_id IS NOT NULL"
    lines = (f"SELECT CAST(order_id AS BIGINT) AS order_id, menu_item_id, quantity, unit_price FROM {source('order_detail')} "
             f"WHERE order_id IN (SELECT order_id FROM {source('order_header')} WHERE {known})")
    attributes = {
        "truck_id": f"SELECT DISTINCT {listed(WAREHOUSE_TRUCK)} FROM {source('truck')}",
        "location_id": f"SELECT DISTINCT {listed(WAREHOUSE_LOCATION)} FROM {source('truck_location')}",
        "customer_id": f"SELECT {listed(WAREHOUSE_CUSTOMER)} FROM {source('customer_loyalty')}",
    }
    joined = (f"(SELECT order_id, {listed(WAREHOUSE_BASKET)} FROM ({lines}) GROUP BY order_id) AS basket "
              f"JOIN (SELECT {listed(WAREHOUSE_ORDER)} FROM {source('order_header')} WHERE {known}) AS placed USING (order_id)")
    for key, rows in attributes.items():
        others = ", ".join(c for c in WAREHOUSE_VIEW_COLUMNS if c in _ATTRIBUTES[key])
        joined += f" LEFT JOIN (SELECT {key} AS {key}_of, {others} FROM ({rows})) ON {key} = {key}_of"
    return f"SELECT {', '.join(WAREHOUSE_VIEW_COLUMNS)} FROM {joined}"


_ATTRIBUTES = {"truck_id": {*WAREHOUSE_TRUCK} - {"truck_id"}, "location_id": {*WAREHOUSE_LOCATION} - {"location_id"},
               "customer_id": {*WAREHOUSE_CUSTOMER} - {"customer_id"}}


def register_order_view(spark: SparkSession, folder: str, namespace: str = "analytics", view: str = "order_view") -> str:
    """Publish the warehouse order view over the tables in ``folder`` as
    ``namespace.view``. No other table of the catalog is touched."""
    return register_view(spark, namespace, view, published_sql(folder))
