"""A star schema of sales: one fact row per order line and one row per
dimension key, so that reports never multiply or lose orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions import parse_order_time
from curbside.plans.order_view_sql import parsed_ts
from curbside.sources.sinks import write_parquet
from curbside.tables import Tables

# Dimension tables and their keys, which the fact table has under the same names.
DIMENSIONS = {"truck": "truck_id", "truck_location": "location_id", "customer_loyalty": "customer_id",
              "menu": "menu_item_id"}
# Key of the row that stands for unknown in every dimension.
UNKNOWN = -1


def dimension(rows: DataFrame, key: str) -> DataFrame:
    """One whole row per value of ``key``, and an empty one under
    :data:`UNKNOWN`. Rows without a key are left out."""
    unknown = rows.sparkSession.range(1).select(
        *[F.lit(UNKNOWN if f.name == key else None).cast(f.dataType).alias(f.name) for f in rows.schema.fields])
    return rows.where(F.col(key) != UNKNOWN).dropDuplicates([key]).unionByName(unknown)


def latest_orders(header: DataFrame) -> DataFrame:
    """``order_id``, the three keys and ``order_day`` of each order's row that
    arrived last, in the order of the stored files and their rows."""
    keys = [k for k in DIMENSIONS.values() if k in header.columns]
    arrival = F.struct("_metadata.file_path", "_metadata.row_index")
    row = F.struct(*keys, F.to_date(parse_order_time("order_ts")).alias("order_day"))
    return (header.where("order_id is not null").select("order_id", row.alias("row"), arrival.alias("arrival"))
            .groupBy("order_id").agg(F.max_by("row", "arrival").alias("row")).select("order_id", "row.*"))


def with_known_key(facts: DataFrame, key: str, keys: DataFrame, spread: Column) -> DataFrame:
    """``facts`` with ``key`` set to :data:`UNKNOWN` where it is null or not
    in ``keys``. Most orders have no customer; ``spread`` deals such rows out
    over all tasks of the join, where they may match but stay unknown."""
    known = keys.select(F.col(key).alias("_known"))
    joined = facts.withColumn("_sought", F.coalesce(key, spread)).join(known, F.col("_sought") == F.col("_known"), "left")
    found = F.col(key).isNotNull() & F.col("_known").isNotNull()
    return joined.withColumn(key, F.when(found, F.col(key)).otherwise(F.lit(UNKNOWN).cast("bigint"))).drop("_sought", "_known")


def check_keys(facts: DataFrame, dimensions: dict[str, DataFrame]) -> None:
    """Fail unless every key of ``facts`` is in its dimension exactly once."""
    for name, rows in dimensions.items():
        key = DIMENSIONS[name]
        held = rows.groupBy(key).agg(F.count("*").alias("held"))
        wrong = facts.select(key).distinct().join(held, key, "left").where("held is null or held > 1").first()
        if wrong is not None:
            raise ValueError(f"{key} {wrong[key]} is in {name} {wrong['held'] or 0} times")


def sales_star_schema(spark: SparkSession, t: Tables, target: str) -> DataFrame:
    """Write the four dimension tables and the fact table ``sales`` below
    ``target``, check the keys and return the fact table read back.

    A line has the keys of its order's latest header row. Unknown keys and
    lines without a header point at the row for unknown."""
    dimensions = {}
    for name, key in DIMENSIONS.items():
        write_parquet(dimension(t[name], key), f"{target}/{name}", files=None)
        dimensions[name] = spark.read.parquet(f"{target}/{name}")
    orders = latest_orders(t["order_header"])
    for name, key in DIMENSIONS.items():
        if key in orders.columns:
            orders = with_known_key(orders, key, dimensions[name], F.xxhash64("order_id"))
    lines = (t["order_detail"].select("order_detail_id", "order_id", "menu_item_id", "quantity", "price")
             .dropDuplicates(["order_detail_id"]))
    lines = with_known_key(lines, "menu_item_id", dimensions["menu"], F.xxhash64("order_detail_id"))
    keys = {k: F.coalesce(k, F.lit(UNKNOWN)).cast("bigint") for k in DIMENSIONS.values()}
    facts = lines.join(orders, "order_id", "left").select(
        "order_detail_id", "order_id", "order_day", *[c.alias(k) for k, c in keys.items()],
        F.col("quantity").cast("int").alias("quantity"), F.col("price").cast("decimal(38,4)").alias("price"))
    write_parquet(facts, f"{target}/sales", files=None)
    facts = spark.read.parquet(f"{target}/sales")
    check_keys(facts, dimensions)
    return facts


SALES_STAR_SCHEMA_SQL = f"""
WITH arrived AS (SELECT *, row_number() OVER () AS arrival FROM order_header),
orders AS (
  SELECT order_id, CAST({parsed_ts('order_ts')} AS DATE) AS order_day, truck_id, location_id, customer_id
  FROM arrived QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrival DESC) = 1),
lines AS (SELECT DISTINCT ON (order_detail_id) * FROM order_detail)
SELECT order_detail_id, order_id, order_day,
       CASE WHEN truck_id IN (SELECT truck_id FROM truck) THEN truck_id ELSE -1 END AS truck_id,
       CASE WHEN location_id IN (SELECT location_id FROM truck_location) THEN location_id ELSE -1 END AS location_id,
       CASE WHEN customer_id IN (SELECT customer_id FROM customer_loyalty) THEN customer_id ELSE -1 END AS customer_id,
       CASE WHEN menu_item_id IN (SELECT menu_item_id FROM menu) THEN menu_item_id ELSE -1 END AS menu_item_id,
       quantity, price
FROM lines LEFT JOIN orders USING (order_id)
"""
