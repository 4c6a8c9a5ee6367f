"""Global ranking without a single-partition window.

``row_number()`` over a window with no partition key moves every row into
one task. :func:`global_row_number` instead sorts with range partitioning
(many tasks), checkpoints the sorted rows so every later read sees the same
slices, counts rows per slice (a table with one row per partition) and adds
each slice's offset to the position inside the slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """``df`` with a 1-based position in the total order ``order`` (which
    should be unique for a deterministic numbering)."""
    ordered = (df.orderBy(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_id", F.monotonically_increasing_id())
               .checkpoint())
    slices = ordered.groupBy("_pid").agg(F.min("_id").alias("_first"),
                                         F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: a proven size bound, so it is broadcast.
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_offset", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    out = ordered.join(F.broadcast(slices.select("_pid", "_first", "_offset")), "_pid")
    pos = F.col("_offset") + (F.col("_id") - F.col("_first")) + 1
    return out.withColumn(name, pos.cast("bigint")).drop("_pid", "_id", "_first", "_offset")


def equal_tiles(position: Column, total: Column, tiles: int) -> Column:
    """The tile (1..``tiles``) of a 1-based ``position`` among ``total`` rows
    cut into consecutive groups of equal size, the first groups one larger
    when the count does not divide (the rule of SQL ``ntile``)."""
    q = F.floor(total / tiles)
    rem = total - q * tiles
    big = rem * (q + 1)
    return F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1) \
        .otherwise(rem + F.floor((position - big - 1) / F.greatest(q, F.lit(1))) + 1).cast("int")
