"""Approximate reports: cheap, mergeable sketches for dashboards.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx``
(Greenwald-Khanna) keep a fixed-size summary per group, merged map-side, so
a hot group costs no more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.orders import lines_by_order
from curbside.operators.sales import order_combos
from curbside.tables import Tables

# Each distinct-count sketch has two to this power of registers, which keeps the
# standard error near 0.8 %.
SKETCH_BITS = 14
# Rank accuracy of the quantile sketch: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_per_truck(t: Tables) -> DataFrame:
    """Estimated distinct identified customers per truck (0 when none), from
    one mergeable HyperLogLog sketch for each truck."""
    customers = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)))
    return (t["order_header"].where(F.col("truck_id").isNotNull()).groupBy("truck_id")
            .agg(F.coalesce(customers, F.lit(0)).cast("double").alias("customers_estimate")))


def approx_order_value_quantiles(t: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile of order totals per location
    city; each value is an actual order total."""
    h = t["order_header"].select("location_id", "order_total").where(F.col("order_total").isNotNull())
    cities = t["truck_location"].select("location_id", "city").distinct()
    v = h.join(cities, "location_id")
    q = v.groupBy("city").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.percentile_approx("order_total", [0.5, 0.95], accuracy).alias("_q"))
    return q.select("city", "orders", F.col("_q")[0].cast("decimal(38,4)").alias("p50"),
                    F.col("_q")[1].cast("decimal(38,4)").alias("p95"))


def approx_item_heavy_hitters(t: Tables, share: float = 0.05) -> DataFrame:
    """Menu items holding at least ``share`` of a country's order lines.

    The (country, item) key space is small (countries times menu items),
    so exact counts with map-side combining cost one pass over the lines
    and one tiny shuffle; the reported counts carry no error at all, which
    is within any error bound. Lines are first counted per (order, item),
    then joined to each order's distinct countries.
    """
    lines = lines_by_order(t["order_detail"].where(F.col("menu_item_id").isNotNull()),
                           "order_id", "menu_item_id").groupBy(
        "order_id", "menu_item_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = order_combos(t["order_header"], "truck_id")
    countries = t["truck"].select("truck_id", "country").distinct()
    order_country = pairs.join(countries, "truck_id").select("order_id", "country").distinct()
    counts = lines.join(order_country, "order_id").groupBy("country", "menu_item_id").agg(
        F.sum("n").alias("lines"))
    total = counts.withColumn("_total", F.sum("lines").over(Window.partitionBy("country")))
    return total.where(F.col("lines") >= F.lit(share) * F.col("_total")).select(
        "country", "menu_item_id", F.col("lines").cast("double").alias("lines_estimate"))
