"""Customer segments, demand forecasts and item recommendations.

Segments use Spark ML's distributed k-means; features, forecasts and item
similarities are DataFrame aggregations.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.operators.cooccurrence import pair_counts
from curbside.operators.orders import sales_lines
from curbside.operators.sales import with_scalars, with_time
from curbside.plans.customers import customer_lifetime_value
from curbside.tables import Tables

SEGMENTS = 4
SEED = 42


def rfm_features(t: Tables, reference_day: str = "2024-01-01") -> DataFrame:
    """Recency (days), frequency (orders) and spend per loyalty customer
    with at least one timed order."""
    clv = customer_lifetime_value(t).where(F.col("last_order").isNotNull())
    members = t["customer_loyalty"].select("customer_id").distinct()
    clv = clv.join(members, "customer_id", "left_semi")
    return clv.select(
        "customer_id",
        F.datediff(F.lit(reference_day).cast("date"), F.to_date("last_order")).cast("int").alias("recency_days"),
        F.col("orders").cast("bigint").alias("frequency"),
        F.col("revenue").cast("double").alias("monetary"))


def customer_segments_kmeans(t: Tables, k: int = SEGMENTS, seed: int = SEED) -> DataFrame:
    """Behaviour segments of loyalty customers: k-means on standardised
    recency, frequency and log spend. ``distance`` is the Euclidean distance
    to the segment centre in the standardised space."""
    f = rfm_features(t).withColumn("log_monetary", F.log1p(F.greatest(F.col("monetary"), F.lit(0.0)))).checkpoint()
    vec = VectorAssembler(inputCols=["recency_days", "frequency", "log_monetary"],
                          outputCol="raw").transform(f)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec)
    scaled = scaler.transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(scaled)
    out = model.transform(scaled)
    centers = [list(map(float, c)) for c in model.clusterCenters()]  # k small vectors
    center_col = F.array(*[F.array(*[F.lit(x) for x in c]) for c in centers])[F.col("segment")]
    feats = vector_to_array("features")
    dist = F.sqrt(F.aggregate(F.zip_with(feats, center_col, lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, x: acc + x))
    return out.select("customer_id", F.col("segment").cast("int"), "recency_days", "frequency",
                      "monetary", dist.alias("distance"))


FORECAST_DAYS = 7
HISTORY_WEEKS = 4


def daily_item_units(t: Tables) -> DataFrame:
    """Units sold per (truck, item, day) from the sales lines."""
    h = with_time(t["order_header"]).select("order_id", "truck_id", "day").where(
        F.col("truck_id").isNotNull() & F.col("day").isNotNull()).distinct()
    lines = sales_lines(t["order_header"], t["order_detail"]).where(
        F.col("menu_item_id").isNotNull() & F.col("quantity").isNotNull())
    per_order = lines.groupBy("order_id", "menu_item_id").agg(F.sum("quantity").alias("u"))
    return per_order.join(h, "order_id").groupBy("truck_id", "menu_item_id", "day").agg(
        F.sum("u").cast("bigint").alias("units"))


def daily_demand_forecast(t: Tables, days: int = FORECAST_DAYS, weeks: int = HISTORY_WEEKS,
                          as_of: str | None = None) -> DataFrame:
    """Units per truck and menu item for each of the ``days`` days after the
    last sales day (or ``as_of``): the mean of the same weekday over the
    previous ``weeks`` weeks, days without sales counting as zero.

    Only (truck, item) pairs sold in those weeks are forecast, of trucks and
    items that the fleet and menu tables know. Each target
    day is joined to its ``weeks`` history days by an equi-join on the date,
    so the work grows with the pairs, not with pairs times history.
    """
    units = (daily_item_units(t).join(t["truck"].select("truck_id"), "truck_id", "left_semi")
             .join(t["menu"].select("menu_item_id"), "menu_item_id", "left_semi"))
    last = units.agg(F.max("day").alias("_last")) if as_of is None else \
        t.spark.range(1).select(F.lit(as_of).cast("date").alias("_last"))
    window_start = F.date_sub(F.col("_last"), 7 * weeks - 1)
    recent = with_scalars(units, last).where(
        (F.col("day") >= window_start) & (F.col("day") <= F.col("_last")))
    pairs = recent.select("truck_id", "menu_item_id", "_last").distinct()
    targets = pairs.select("*", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("_ahead")).withColumn(
        "forecast_day", F.date_add(F.col("_last"), F.col("_ahead")))
    hist = targets.select("*", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("_w")).withColumn(
        "day", F.date_sub(F.col("forecast_day"), F.col("_w") * 7))
    j = hist.join(recent.select("truck_id", "menu_item_id", "day", "units"),
                  ["truck_id", "menu_item_id", "day"], "left")
    return j.groupBy("truck_id", "menu_item_id", "forecast_day").agg(
        (F.coalesce(F.sum("units"), F.lit(0)) / F.lit(float(weeks))).alias("forecast_units"))


TOP_ITEMS = 5
# Items with similar buyers that each item speaks for, itself included.
NEIGHBOURS = 20
# Rows of similar items up to this count are broadcast (the items are counted first).
BROADCAST_SIMILAR = 1_000_000
# Purchases (customer and item) that one task scores at once.
TASK_PURCHASES = 200_000


def purchase_counts(t: Tables) -> DataFrame:
    """Sales lines per (loyalty customer, menu item): implicit feedback."""
    h = t["order_header"].select("order_id", "customer_id").where(F.col("customer_id").isNotNull()).distinct()
    members = t["customer_loyalty"].select("customer_id").distinct()
    h = h.join(members, "customer_id", "left_semi")
    lines = sales_lines(t["order_header"], t["order_detail"]).where(F.col("menu_item_id").isNotNull())
    per_order = lines.groupBy("order_id", "menu_item_id").agg(F.count(F.lit(1)).alias("n"))
    return per_order.join(h, "order_id").groupBy("customer_id", "menu_item_id").agg(
        F.sum("n").cast("double").alias("purchases"))


def similar_items(purchases: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``menu_item_id``, ``similar_id`` and ``similarity`` of each item's
    ``neighbours`` most similar ones, itself first: the cosine of the two
    sets of buyers."""
    buyers = purchases.groupBy("menu_item_id").agg(F.count(F.lit(1)).alias("buyers"))
    pairs = pair_counts(purchases, "customer_id", "menu_item_id").select(
        F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"), "together")
    cosine = (pairs.select("p.*", "together")
              .join(buyers.select(F.col("menu_item_id").alias("a"), F.col("buyers").alias("n_a")), "a")
              .join(buyers.select(F.col("menu_item_id").alias("b"), F.col("buyers").alias("n_b")), "b")
              .select(F.col("a").alias("menu_item_id"), F.col("b").alias("similar_id"),
                      (F.col("together") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))).alias("similarity")))
    itself = buyers.select("menu_item_id", F.col("menu_item_id").alias("similar_id"), F.lit(1.0).alias("similarity"))
    best = Window.partitionBy("menu_item_id").orderBy(
        F.desc("similarity"), F.desc(F.col("similar_id") == F.col("menu_item_id")), "similar_id")
    return (cosine.unionByName(itself).withColumn("_place", F.row_number().over(best))
            .where(F.col("_place") <= neighbours).drop("_place"))


def item_recommendations(t: Tables, top: int = TOP_ITEMS, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Up to ``top`` menu items per loyalty customer, favourites included.

    Each item that a customer bought speaks for the items with similar buyers,
    more so the more often it was bought. A customer is only ever scored on
    those items, not on the whole menu.
    """
    purchases = purchase_counts(t).checkpoint()
    similar = similar_items(purchases, neighbours)
    if purchases.select("menu_item_id").distinct().count() * neighbours <= BROADCAST_SIMILAR:
        similar = F.broadcast(similar)
    # Each purchase becomes a score for every neighbour of its item, so tasks
    # are sized by purchases; their bytes would say too little.
    tasks = max(t.spark.sparkContext.defaultParallelism, purchases.count() // TASK_PURCHASES)
    dealt = purchases.repartition(tasks, "customer_id")
    scores = dealt.join(similar, "menu_item_id").groupBy("customer_id", "similar_id").agg(
        F.round(F.sum(F.log1p("purchases") * F.col("similarity")), 9).alias("score"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "similar_id")
    return scores.withColumn("item_rank", F.row_number().over(best)).where(F.col("item_rank") <= top).select(
        "customer_id", "item_rank", F.col("similar_id").alias("menu_item_id"), "score")
