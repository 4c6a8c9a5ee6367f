"""Declared layouts of the eight source tables.

Each table lists its columns in file order (the CSV extracts are headerless
and bound by position) with two type sets:

* ``lake``: the raw-zone schema of the Parquet lake. Ids and counters are
  64-bit integers, money is double and all other columns, dates included,
  stay text; a field that does not parse becomes NULL.
* ``warehouse``: the typed-table schema. Money is exact ``decimal(38,4)``,
  dates are dates, the order time is a timestamp, and a value that does
  not convert fails the load.

``folder`` is the table's landing folder relative to a landing root and
``namespace`` the catalog namespace of its typed table.
"""

from __future__ import annotations

import re

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    lake: str | None
    warehouse: str
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    name: str
    folder: str
    namespace: str
    columns: tuple[Column, ...]
    in_lake: bool = True

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def lake_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, spark_type(c.lake), True)
                             for c in self.columns])

    def warehouse_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, _warehouse_type(c.warehouse), True)
                             for c in self.columns])

    def text_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, T.StringType(), True) for c in self.columns])


def _warehouse_type(kind: str) -> T.DataType:
    # ``time`` is kept as validated text and ``json`` as a variant value.
    if kind == "time":
        return T.StringType()
    if kind == "json":
        return T.VariantType()
    return spark_type(kind)


_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def spark_type(name: str) -> T.DataType:
    """The Spark type of a type name used in the specs below."""
    if name in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[name]
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    raise ValueError(f"unknown type {name!r}")


MONEY = "decimal(38,4)"

ORDER_DETAIL = TableSpec("order_detail", "raw_pos/order_detail", "raw_pos", (
    Column("order_detail_id", "bigint", "bigint"),
    Column("order_id", "bigint", "bigint"),
    Column("menu_item_id", "bigint", "bigint"),
    Column("discount_id", "string", "string"),
    Column("line_number", "bigint", "bigint"),
    Column("quantity", "bigint", "int"),
    Column("unit_price", "double", MONEY),
    Column("price", "double", MONEY),
    Column("order_item_discount_amount", "double", "string"),
))

ORDER_HEADER = TableSpec("order_header", "raw_pos/order_header", "raw_pos", (
    Column("order_id", "bigint", "bigint"),
    Column("truck_id", "bigint", "bigint"),
    Column("location_id", "bigint", "double"),
    Column("customer_id", "bigint", "bigint"),
    Column("discount_id", "string", "string"),
    Column("shift_id", "bigint", "bigint"),
    Column("shift_start_time", "string", "time"),
    Column("shift_end_time", "string", "time"),
    Column("order_channel", "string", "string"),
    Column("order_ts", "string", "timestamp_ntz"),
    Column("served_ts", "string", "string"),
    Column("order_currency", "string", "string", 3),
    Column("order_amount", "double", MONEY),
    Column("order_tax_amount", "string", "string"),
    Column("order_discount_amount", "string", "string"),
    Column("order_total", "double", MONEY),
))

TRUCK = TableSpec("truck", "raw_pos/truck", "raw_pos", (
    Column("truck_id", "bigint", "bigint"),
    Column("menu_type_id", "bigint", "bigint"),
    Column("primary_city", "string", "string"),
    Column("region", "string", "string"),
    Column("iso_region", "string", "string"),
    Column("country", "string", "string"),
    Column("iso_country_code", "string", "string"),
    Column("franchise_flag", "string", "bigint"),
    Column("year", "bigint", "bigint"),
    Column("make", "string", "string"),
    Column("model", "string", "string"),
    Column("ev_flag", "bigint", "bigint"),
    Column("franchise_id", "bigint", "bigint"),
    Column("truck_opening_date", "string", "date"),
))

TRUCK_LOCATION = TableSpec("truck_location", "raw_pos/location", "raw_pos", (
    Column("location_id", "bigint", "bigint"),
    Column("placekey", "string", "string"),
    Column("location", "string", "string"),
    Column("city", "string", "string"),
    Column("region", "string", "string"),
    Column("iso_country_code", "string", "string"),
    Column("country", "string", "string"),
))

CUSTOMER_LOYALTY = TableSpec("customer_loyalty", "raw_customer/customer_loyalty", "raw_customer", (
    Column("customer_id", "bigint", "bigint"),
    Column("first_name", "string", "string"),
    Column("last_name", "string", "string"),
    Column("city", "string", "string"),
    Column("country", "string", "string"),
    Column("postal_code", "string", "string"),
    Column("preferred_language", "string", "string"),
    Column("gender", "string", "string"),
    Column("favourite_brand", "string", "string"),
    Column("marital_status", "string", "string"),
    Column("children_count", "string", "string"),
    Column("sign_up_date", "string", "date"),
    Column("birthday_date", "string", "date"),
    Column("e_mail", "string", "string"),
    Column("phone_number", "string", "string"),
))

MENU = TableSpec("menu", "raw_pos/menu", "raw_pos", (
    Column("menu_id", None, "bigint"),
    Column("menu_type_id", None, "bigint"),
    Column("menu_type", None, "string"),
    Column("truck_brand_name", None, "string"),
    Column("menu_item_id", None, "bigint"),
    Column("menu_item_name", None, "string"),
    Column("item_category", None, "string"),
    Column("item_subcategory", None, "string"),
    Column("cost_of_goods_usd", None, MONEY),
    Column("sale_price_usd", None, MONEY),
    Column("menu_item_health_metrics_obj", None, "json"),
), in_lake=False)

FRANCHISE = TableSpec("franchise", "raw_pos/franchise", "raw_pos", (
    Column("franchise_id", None, "bigint"),
    Column("first_name", None, "string"),
    Column("last_name", None, "string"),
    Column("city", None, "string"),
    Column("country", None, "string"),
    Column("e_mail", None, "string"),
    Column("phone_number", None, "string"),
), in_lake=False)

COUNTRY = TableSpec("country", "raw_pos/country", "raw_pos", (
    Column("country_id", None, "bigint"),
    Column("country", None, "string"),
    Column("iso_currency", None, "string", 3),
    Column("iso_country", None, "string", 2),
    Column("city_id", None, "bigint"),
    Column("city", None, "string"),
    Column("city_population", None, "string"),
), in_lake=False)

ALL_TABLES: dict[str, TableSpec] = {t.name: t for t in (
    COUNTRY, FRANCHISE, TRUCK_LOCATION, MENU, TRUCK, CUSTOMER_LOYALTY, ORDER_HEADER, ORDER_DETAIL)}

LAKE_TABLES: dict[str, TableSpec] = {n: t for n, t in ALL_TABLES.items() if t.in_lake}
