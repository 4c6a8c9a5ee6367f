"""Menu items that sell together in sets of three or more."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.operators.orders import sales_lines
from curbside.tables import Tables


def item_bundles(t: Tables, min_baskets: int = 20) -> DataFrame:
    """Sets of three or more items found together in at least ``min_baskets``
    orders, and in how many. A set is left out where a larger one that contains
    it is found in equally many, as the larger one says all that it does.

    The sets are searched by frequent-pattern growth, which deals each item's
    part of the baskets to its own task.
    """
    lines = sales_lines(t["order_header"], t["order_detail"])
    baskets = (lines.where(F.col("menu_item_id").isNotNull()).groupBy("order_id")
               .agg(F.collect_set("menu_item_id").alias("items")).select("items").checkpoint())
    total = baskets.count()
    if not total:
        return baskets.select("items", F.lit(0).cast("bigint").alias("baskets"))
    # Half a basket less keeps rounding from losing sets at the limit.
    found = (FPGrowth(itemsCol="items", minSupport=min((min_baskets - 0.5) / total, 1.0)).fit(baskets).freqItemsets
             .where((F.size("items") >= 3) & (F.col("freq") >= min_baskets))
             .select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets")).checkpoint())
    # A set has an equal larger one only if it has one with a single item more.
    without_one = (found.where(F.size("items") >= 4)
                   .select(F.explode("items").alias("item"), "items", "baskets")
                   .groupBy(F.array_remove("items", F.col("item")).alias("items")).agg(F.max("baskets").alias("larger")))
    return (found.join(without_one, "items", "left")
            .where(F.col("larger").isNull() | (F.col("larger") < F.col("baskets"))).select("items", "baskets"))
