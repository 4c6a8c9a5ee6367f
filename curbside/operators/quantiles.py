"""Exact per-group percentiles without gathering a group in one task.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one reducer's memory, and a window sorted per group puts the whole group
in one task. A group holding a third of all rows breaks both. Here the rows
are range-partitioned on (group keys, value), which cuts a hot group into
many sorted slices; each slice learns how many rows of its group precede it
from a small per-slice count table, and only the rows at the wanted ranks
are picked out. The result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.sources.sinks import materialize


def exact_percentiles(df: DataFrame, keys: list[str], value: str,
                      probs: dict[str, float], partitions: int | None = None) -> DataFrame:
    """Continuous percentiles of ``value`` per group of ``keys``.

    For each output column ``name -> p`` the result is the value at position
    ``h = (n - 1) * p`` of the group's sorted values, interpolated linearly
    between the closest ranks, as a double. NULL values are ignored; groups
    with no value are absent. Also returns ``n``, the group's value count.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    v = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    # Range partitioning samples (keys, value), so one hot group spans many slices.
    ordered = (v.repartitionByRange(parts, *keys, "_v")
               .sortWithinPartitions(*keys, "_v")
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_id", F.monotonically_increasing_id()))
    # Read twice below; ranges that were sampled anew would have other row ids.
    ordered = materialize(ordered, spark, "ordered")

    # Per slice and group: first row id and row count. Small: slices x groups.
    slices = ordered.groupBy("_pid", *keys).agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    by_group = Window.partitionBy(*keys)
    before = by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumns({
        "_start": F.coalesce(F.sum("_cnt").over(before), F.lit(0)),
        "_n": F.sum("_cnt").over(by_group),
    })

    # The ranks each group needs: floor and ceiling of every position.
    wanted = []
    for name, p in probs.items():
        pos = (F.col("_n") - 1) * F.lit(float(p))
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            wanted.append(F.struct(F.lit(name).alias("q"), F.lit(side).alias("side"),
                                   rank.cast("bigint").alias("rank"), pos.alias("pos")))
    targets = slices.select("*", F.explode(F.array(*wanted)).alias("_w")).select(
        *keys, "_n", "_w.q", "_w.side", "_w.rank", "_w.pos", "_start", "_cnt", "_first",
    ).where((F.col("rank") >= F.col("_start")) & (F.col("rank") < F.col("_start") + F.col("_cnt")))
    targets = targets.withColumn("_id", F.col("_first") + (F.col("rank") - F.col("_start")))

    picked = ordered.select("_id", "_v").join(targets, "_id", "inner")
    per_q = picked.groupBy(*keys, "_n", "q", "pos").agg(
        F.first(F.when(F.col("side") == "lo", F.col("_v")), ignorenulls=True).alias("lo"),
        F.first(F.when(F.col("side") == "hi", F.col("_v")), ignorenulls=True).alias("hi"),
    ).withColumn("val", F.col("lo") + (F.col("pos") - F.floor("pos")) * (F.col("hi") - F.col("lo")))
    out = per_q.groupBy(*keys, "_n").pivot("q", list(probs)).agg(F.first("val"))
    return out.withColumnRenamed("_n", "n")
