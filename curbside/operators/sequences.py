"""The previous row and the running position of each row within its group,
without putting a hot group into one task.

A window partitioned by the group key sorts and buffers a whole group in
one task, so a key holding a large share of all rows (a corporate customer
account, say) becomes one straggler. :func:`with_previous` counts rows per
key first. Ordinary keys take the plain window. Keys above ``hot_rows``
rows are cut into slices by a coarse function of the order (a day of a
timestamp, for example); each slice is windowed on its own, and the first
row of a slice takes the last row of the key's previous non-empty slice
from a table with one row per (key, slice). :func:`with_position` splits
hot keys the same way and adds the row counts of earlier slices. Both
results are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Groups with more rows than this are split into slices.
HOT_ROWS = 1_000_000
# Hot keys up to this count are broadcast; the count is measured first, and
# there are never more than (all rows) / hot_rows of them.
BROADCAST_KEYS = 100_000


def with_previous(df: DataFrame, keys: list[str], order: list[str], carry: list[str],
                  slice_of: Column, hot_rows: int = HOT_ROWS, prefix: str = "previous_") -> DataFrame:
    """``df`` plus ``<prefix><c>`` for every column ``c`` of ``carry``: its
    value in the previous row of the same ``keys`` group when rows are
    sorted by ``order`` (unique within a group, no NULLs); NULL for a
    group's first row.

    ``slice_of`` must never decrease along ``order`` within a group.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    hot = sizes.where(F.col("_rows") > hot_rows).select(*keys)
    n_hot = hot.count()
    w = Window.partitionBy(*keys).orderBy(*order)
    if n_hot == 0:
        return df.select("*", *[F.lag(c).over(w).alias(prefix + c) for c in carry])

    # The rows are read three more times below; a reliable checkpoint keeps
    # that from recomputing (and re-planning) everything upstream.
    df = df.checkpoint()
    side = F.broadcast(hot) if n_hot <= BROADCAST_KEYS else hot
    plain = df.join(side, keys, "left_anti").select(
        "*", *[F.lag(c).over(w).alias(prefix + c) for c in carry])

    sliced = df.join(side, keys, "left_semi").withColumn("_slice", slice_of)
    ws = Window.partitionBy(*keys, "_slice").orderBy(*order)
    inside = sliced.select("*", F.row_number().over(ws).alias("_pos"),
                           *[F.lag(c).over(ws).alias("_in_" + c) for c in carry])
    last = sliced.groupBy(*keys, "_slice").agg(
        F.max(F.struct(*order, *[F.col(c).alias("_c_" + c) for c in carry])).alias("_last"))
    before = last.select(*keys, "_slice", F.lag("_last").over(
        Window.partitionBy(*keys).orderBy("_slice")).alias("_before"))
    joined = inside.join(before, [*keys, "_slice"])
    fixed = joined.select(
        *df.columns,
        *[F.when(F.col("_pos") == 1, F.col(f"_before._c_{c}")).otherwise(F.col("_in_" + c))
          .alias(prefix + c) for c in carry])
    return plain.unionByName(fixed)


def with_position(df: DataFrame, keys: list[str], order: list[str], slice_of: Column,
                  name: str = "position", hot_rows: int = HOT_ROWS) -> DataFrame:
    """``df`` plus ``name``, the 1-based position of each row within its
    ``keys`` group in the order ``order`` (unique within a group).

    Hot keys are cut by ``slice_of`` (never decreasing along ``order``):
    positions inside a slice come from its own window, and each slice adds
    the rows of the key's earlier slices, summed over a table with one row
    per (key, slice).
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    hot = sizes.where(F.col("_rows") > hot_rows).select(*keys)
    n_hot = hot.count()
    w = Window.partitionBy(*keys).orderBy(*order)
    if n_hot == 0:
        return df.select("*", F.row_number().over(w).cast("bigint").alias(name))

    df = df.checkpoint()
    side = F.broadcast(hot) if n_hot <= BROADCAST_KEYS else hot
    plain = df.join(side, keys, "left_anti").select(
        "*", F.row_number().over(w).cast("bigint").alias(name))
    sliced = df.join(side, keys, "left_semi").withColumn("_slice", slice_of)
    ws = Window.partitionBy(*keys, "_slice").orderBy(*order)
    inside = sliced.select("*", F.row_number().over(ws).alias("_pos"))
    counts = sliced.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_cnt"))
    before = counts.select(*keys, "_slice", F.coalesce(F.sum("_cnt").over(
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    fixed = inside.join(before, [*keys, "_slice"]).select(
        *df.columns, (F.col("_offset") + F.col("_pos")).cast("bigint").alias(name))
    return plain.unionByName(fixed)
