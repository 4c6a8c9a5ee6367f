"""Shared steps of the sales reports.

Reports attribute revenue to a grouping (truck and day, city and month,
...) through distinct combinations of header attributes. The pattern is
always the same and always cheap to shuffle:

1. reduce the de-duplicated sales lines to one row per order
   (:func:`order_totals`), which map-side combines before its shuffle;
2. reduce the header to the distinct (order, attribute...) combinations
   the report asks for;
3. join the two on ``order_id`` and aggregate per group.

An order that falls in several groups counts once in each, and never twice
in the same group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.functions import parse_order_time
from curbside.operators.orders import sales_lines


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (a global aggregate) to every
    row of ``df`` as scalar subqueries. Each is computed once and read as a
    constant, so ``df`` is neither joined nor shuffled for it."""
    return df.select("*", *[one_row.select(c).scalar().alias(c) for c in one_row.columns])


def zero_money() -> Column:
    """Zero as money (decimal(38,4))."""
    return F.lit(0).cast("decimal(38,4)")


def order_totals(lines: DataFrame) -> DataFrame:
    """One row per order: ``lines`` (count), ``units`` (sum of quantity,
    NULL if none) and ``revenue`` (sum of price, NULL if none)."""
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("price").cast("decimal(38,4)").alias("revenue"),
    )


def sales_order_totals(header: DataFrame, detail: DataFrame) -> DataFrame:
    """:func:`order_totals` over the sales lines (distinct lines of orders
    that exist in the header table)."""
    return order_totals(sales_lines(header, detail))


def order_time(header: DataFrame) -> Column:
    return parse_order_time(header["order_ts"])


def with_time(header: DataFrame) -> DataFrame:
    """Header rows with ``order_time`` (parsed), ``day`` and ``month``."""
    t = parse_order_time("order_ts")
    return header.select("*", t.alias("order_time")).withColumns({
        "day": F.to_date("order_time"),
        "month": F.trunc(F.to_date("order_time"), "month"),
    })


def order_combos(df: DataFrame, *cols) -> DataFrame:
    """Distinct (order_id, *cols) rows, hash-partitioned on ``order_id``.

    Partitioning on the order alone before the distinct means a later join
    or aggregate on ``order_id`` reuses this exchange instead of shuffling
    the combinations a second time; Spark drops the repartition when the
    rows are already partitioned that way.
    """
    return df.select("order_id", *cols).repartition(F.col("order_id")).distinct()


def revenue_by(groups: DataFrame, totals: DataFrame, keys: list[str]) -> DataFrame:
    """Sum order totals per group.

    ``groups`` holds (order_id, *keys) rows; it is made distinct first so an
    order counts once per group. Orders without lines add 0 revenue. The
    combinations are hash-partitioned on ``order_id`` before the distinct,
    so the distinct and the join to the per-order totals share one shuffle.
    """
    g = order_combos(groups, *keys)
    return g.join(totals, "order_id", "left").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.coalesce(F.sum("revenue"), zero_money()).cast("decimal(38,4)").alias("revenue"),
    )
