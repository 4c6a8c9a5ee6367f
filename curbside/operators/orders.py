"""Order-level building blocks: identified orders, basket metrics and the
de-duplicated sales lines that the sales reports share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions import parse_order_time
from curbside.functions.timestamps import order_time
from curbside.operators.dimensions import LAKE, _check, select_list


def identified_orders_lake(header: DataFrame) -> DataFrame:
    """Header rows with a customer id, repeats kept, order time parsed."""
    return header.where(F.col("customer_id").isNotNull()).select(
        F.col("order_id").cast("bigint").alias("order_id"),
        F.col("truck_id").cast("bigint").alias("truck_id"),
        F.col("location_id").cast("bigint").alias("location_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        parse_order_time("order_ts").alias("order_date"),
        F.col("order_total").cast("double").alias("order_total"),
    )


# Warehouse rules of an order header, by output column.
WAREHOUSE_ORDER = {
    "order_id": "CAST(order_id AS BIGINT)",
    "truck_id": "CAST(truck_id AS BIGINT)",
    "location_id": "CAST(location_id AS DOUBLE)",
    "customer_id": "CAST(customer_id AS BIGINT)",
    "order_ts": order_time("CAST(order_ts AS STRING)"),
    "order_total": "CAST(order_total AS DECIMAL(38,4))",
}


def identified_orders_warehouse(header: DataFrame) -> DataFrame:
    """Header rows with a customer id under warehouse types: location id as
    double and exact decimal totals."""
    return header.where(F.col("customer_id").isNotNull()).selectExpr(*select_list(WAREHOUSE_ORDER))


def identified_orders(header: DataFrame, profile: str = LAKE) -> DataFrame:
    _check(profile)
    if profile == LAKE:
        return identified_orders_lake(header)
    return identified_orders_warehouse(header)


def _is_decimal(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.DecimalType)


def mean_as_double(df: DataFrame, name: str) -> Column:
    """Mean of a column as double. Exact decimals are summed exactly and
    divided once, so the result does not depend on summation order."""
    if _is_decimal(df, name):
        return F.sum(name).cast("double") / F.count(name)
    return F.avg(name)


# Order lines that one task sorts and reduces at once.
TASK_LINES = 500_000


def lines_by_order(detail: DataFrame, *cols: str) -> DataFrame:
    """Order lines hash-partitioned on ``order_id``.

    Every order-level step after it (the semi join to headers, a distinct
    over all line columns, a count of distinct items, the per-order
    aggregate) groups on ``order_id`` or a superset of it, so all of them
    reuse this one exchange. Without it Spark shuffles the lines once per
    step whenever the header side is broadcast. Orders hold a handful of
    lines, so no partition is skewed by it.

    A large table is dealt over as many tasks as its lines need, so that a
    task's memory doesn't grow with the table. Spark would size tasks by
    compressed bytes, which take up many times as much once sorted. With fewer
    tasks than the session's shuffle partitions, a join to the headers would
    deal the lines once more, by bytes.
    """
    picked = detail.select(*cols) if cols else detail
    tasks = detail.count() // TASK_LINES
    if tasks <= detail.sparkSession.sparkContext.defaultParallelism:
        return picked.repartition(F.col("order_id"))
    least = int(detail.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return picked.repartition(max(tasks, least), F.col("order_id"))


# Basket metrics of an order's lines under warehouse rules, by output column.
WAREHOUSE_BASKET = {
    "total_quantity": "CAST(sum(quantity) AS BIGINT)",
    "avg_quantity": "avg(quantity)",
    "avg_unit_price": "avg(CAST(unit_price AS DECIMAL(38,4)))",
    "total_quantity_unique_items": "CAST(count(DISTINCT menu_item_id) AS BIGINT)",
}


def order_metrics(header: DataFrame, detail: DataFrame, profile: str = LAKE) -> DataFrame:
    """Basket metrics per identified order that has lines.

    Lines are reduced to identified orders with a left semi join (no
    distinct key list is materialised) and grouped by ``order_id``; the
    lines cross the network once (:func:`lines_by_order`), even for the
    distinct item count. Lake rules return the unit-price mean as double;
    warehouse rules keep it as an exact decimal mean rounded half up to 8
    places.
    """
    _check(profile)
    ids = header.where(F.col("customer_id").isNotNull()).select(
        F.col("order_id").cast("bigint").alias("order_id"))
    lines = lines_by_order(detail.select(
        F.col("order_id").cast("bigint").alias("order_id"),
        "menu_item_id", "quantity", "unit_price",
    )).join(ids, "order_id", "left_semi")
    metrics = {name: F.expr(rule) for name, rule in WAREHOUSE_BASKET.items()}
    if profile == LAKE:
        metrics["avg_unit_price"] = mean_as_double(lines, "unit_price")
    return lines.groupBy("order_id").agg(*[metric.alias(name) for name, metric in metrics.items()])


def sales_lines(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Order lines whose order exists in the header table, exact copies
    counted once.

    Lines that share an ``order_detail_id`` are copies of one record, so one
    row per (``order_id``, ``order_detail_id``) is the same as one row per
    distinct line; keying on the two ids instead of all nine columns lets
    the scan read only the columns a report uses. The lines are
    hash-partitioned by ``order_id`` once (:func:`lines_by_order`); the
    join, the de-duplication and any later per-order aggregate reuse that
    partitioning, so the reduction costs one shuffle of the lines.
    """
    # A semi join would move below the partitioning and deal the lines by bytes.
    ids = header.select("order_id").distinct()
    return (lines_by_order(detail).join(ids, "order_id").select(*detail.columns)
            .dropDuplicates(["order_id", "order_detail_id"]))


def header_times(header: DataFrame, *cols: str) -> DataFrame:
    """Header columns plus ``order_time``, the parsed order time."""
    return header.select(*cols, parse_order_time("order_ts").alias("order_time"))
