"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.sources.sinks import materialize


def _least_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each larger neighbour of a node to the node's least neighbour."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = _least_neighbour(both).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the least of them."""
    joined = links.join(_least_neighbour(links), "u")
    return (joined.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                            F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u <> v").distinct())


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its component's smallest id) of every node in
    ``links`` (``a``, ``b``: 64-bit ids; direction, repeats and links of a
    node with itself make no difference).

    Alternates two star contractions until nothing changes, which takes a
    number of steps that grows with the logarithm of the graph. A node with
    very many neighbours is only ever joined with one value, and never
    gathered. Each step is written to the shared scratch folder.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .distinct(), spark, "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state, links = now, materialize(_small_star(_large_star(links)), spark, "links")
    return (links.select(F.col("u").alias("id"), F.col("v").alias("component"))
            .unionByName(links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()))
