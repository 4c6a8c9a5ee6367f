"""What was known at an earlier moment: the customer record behind an order,
the sales total of a truck's day when it closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions import parse_order_time
from curbside.tables import Tables

DETAILS = ["record_id", "e_mail", "city", "country", "postal_code"]
MONEY = "decimal(38,4)"

_ORDER_TIME_SQL = r"""CASE WHEN regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
 THEN try_cast(order_ts AS TIMESTAMP) END"""


def order_customer_as_of(t: Tables) -> DataFrame:
    """Each identified order with the customer record valid when it was
    placed, so later changes of address don't rewrite history.

    A record is valid from its arrival until the customer's next one, which
    makes at most one record match an order. Orders placed before the first
    record keep their row, without details.
    """
    orders = t["order_header"].select("order_id", "customer_id", parse_order_time("order_ts").alias("order_time"))
    orders = orders.dropna().distinct()
    history = Window.partitionBy("customer_id").orderBy("arrived_at", "record_id")
    records = (t["customer_record"].where(F.col("customer_id").isNotNull() & F.col("arrived_at").isNotNull())
               .select("customer_id", "arrived_at", *DETAILS)
               .withColumn("replaced_at", F.lead("arrived_at").over(history)))
    valid = ((F.col("o.customer_id") == F.col("r.customer_id")) & (F.col("r.arrived_at") <= F.col("o.order_time"))
             & (F.col("r.replaced_at").isNull() | (F.col("o.order_time") < F.col("r.replaced_at"))))
    return orders.alias("o").join(records.alias("r"), valid, "left").select("o.*", *[f"r.{c}" for c in DETAILS])


ORDER_CUSTOMER_AS_OF_SQL = f"""
WITH orders AS (
  SELECT DISTINCT order_id, customer_id, {_ORDER_TIME_SQL} AS order_time FROM order_header)
SELECT o.order_id, o.customer_id, o.order_time, r.record_id, r.e_mail, r.city, r.country, r.postal_code
FROM orders o LEFT JOIN (
  SELECT order_id, customer_id, order_time, r.*
  FROM orders o JOIN (SELECT customer_id AS c, arrived_at, record_id, e_mail, city, country, postal_code
                      FROM customer_record) r ON r.c = o.customer_id AND r.arrived_at <= o.order_time
  QUALIFY row_number() OVER (PARTITION BY order_id, customer_id, order_time
                             ORDER BY arrived_at DESC, record_id DESC) = 1) r
  USING (order_id, customer_id, order_time)
WHERE o.order_id IS NOT NULL AND o.customer_id IS NOT NULL AND o.order_time IS NOT NULL
"""


def truck_day_restatement(t: Tables) -> DataFrame:
    """Orders and sales total of each truck's day, as known at the midnight
    that ended it and as known now, with late and corrected orders."""
    placed = (t["order_header"].select("order_id", "truck_id", F.to_date(parse_order_time("order_ts")).alias("day"))
              .dropna().distinct())
    arrivals = t["order_arrival"].where(F.col("arrived_at").isNotNull()).select("order_id", "arrived_at", "order_total")
    in_time = F.col("arrived_at") < F.date_add("day", 1).cast("timestamp_ntz")
    version = F.struct("arrived_at", "order_total")
    known = placed.join(arrivals, "order_id").groupBy("order_id", "truck_id", "day").agg(
        F.max(F.when(in_time, version)).alias("at_close"), F.max(version).alias("now"))

    def total(at: str):
        return F.coalesce(F.sum(F.col(at)["order_total"]), F.lit(0)).cast(MONEY)

    days = known.groupBy("truck_id", "day").agg(
        F.count("at_close").alias("orders_at_close"), total("at_close").alias("total_at_close"),
        F.count("now").alias("orders_now"), total("now").alias("total_now"))
    return days.withColumn("change", (F.col("total_now") - F.col("total_at_close")).cast(MONEY))


TRUCK_DAY_RESTATEMENT_SQL = f"""
WITH placed AS (
  SELECT DISTINCT order_id, truck_id, CAST({_ORDER_TIME_SQL} AS DATE) AS day FROM order_header),
latest AS (
  SELECT order_id, order_total FROM order_arrival WHERE order_id IS NOT NULL AND arrived_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at DESC, order_total DESC NULLS LAST) = 1),
closed AS (
  SELECT p.order_id, p.truck_id, p.day, a.order_total
  FROM placed p JOIN order_arrival a ON a.order_id = p.order_id AND a.arrived_at < p.day + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY p.order_id, p.truck_id, p.day
                             ORDER BY a.arrived_at DESC, a.order_total DESC NULLS LAST) = 1),
totals AS (
  SELECT p.truck_id, p.day, count(c.order_id) AS orders_at_close, coalesce(sum(c.order_total), 0) AS total_at_close,
         count(*) AS orders_now, coalesce(sum(l.order_total), 0) AS total_now
  FROM placed p JOIN latest l USING (order_id) LEFT JOIN closed c USING (order_id, truck_id, day)
  WHERE p.truck_id IS NOT NULL AND p.day IS NOT NULL GROUP BY ALL)
SELECT *, total_now - total_at_close AS change FROM totals
"""
