"""Sales reports of the fleet: per truck, day, city, item, channel, class.

All revenue figures follow one rule set: *sales lines* are the distinct
order lines whose order exists in the header table (exact copies count
once); revenue sums ``price``, units sum ``quantity``, NULLs skipped; the
order time is the strictly parsed ``order_ts``. See
:mod:`curbside.operators.sales` for the shared join-then-aggregate shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbside.functions import normalize_channel, truck_class
from curbside.functions.text import strip_space
from curbside.operators.cooccurrence import pair_counts
from curbside.operators.orders import sales_lines
from curbside.operators.quantiles import exact_percentiles
from curbside.operators.sales import (
    order_combos,
    order_totals,
    revenue_by,
    with_scalars,
    with_time,
    zero_money,
)
from curbside.tables import Tables


def _totals(t: Tables) -> DataFrame:
    return order_totals(sales_lines(t["order_header"], t["order_detail"]))


def daily_truck_sales(t: Tables) -> DataFrame:
    """Orders, lines, units and revenue per truck and day."""
    combos = (with_time(t["order_header"]).select("order_id", "truck_id", "day")
              .where(F.col("truck_id").isNotNull() & F.col("day").isNotNull()))
    out = revenue_by(combos, _totals(t), ["truck_id", "day"])
    return out.select("truck_id", "day", F.col("orders").cast("bigint"), "lines",
                      F.when(F.col("lines") == 0, 0).otherwise(F.col("units")).cast("bigint").alias("units"), "revenue")


def monthly_city_revenue(t: Tables) -> DataFrame:
    """Orders and revenue per location city and month."""
    combos = (with_time(t["order_header"]).select("order_id", "location_id", "month")
              .where(F.col("month").isNotNull()).distinct())
    cities = t["truck_location"].select("location_id", "city").distinct()
    placed = combos.join(cities, "location_id", "inner")
    out = revenue_by(placed, _totals(t), ["city", "month"])
    return out.select("city", "month", F.col("orders").cast("bigint"), "revenue")


def menu_item_sales(t: Tables) -> DataFrame:
    """Orders, lines, units and revenue per menu item over all time."""
    lines = sales_lines(t["order_header"], t["order_detail"]).where(F.col("menu_item_id").isNotNull())
    return lines.groupBy("menu_item_id").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("price").cast("decimal(38,4)").alias("revenue"),
    )


def top_items_per_truck(t: Tables, top: int = 3) -> DataFrame:
    """The ``top`` menu items of each truck by units sold (ties by item id).

    Units are summed per (order, item) first, so the join to trucks carries
    at most one row per item of an order. The rank filter lets Spark keep
    only the best rows per truck before the final shuffle.
    """
    h = t["order_header"]
    pairs = order_combos(h.where(F.col("truck_id").isNotNull()), "truck_id")
    lines = sales_lines(h, t["order_detail"]).where(
        F.col("menu_item_id").isNotNull() & F.col("quantity").isNotNull())
    per_order = lines.groupBy("order_id", "menu_item_id").agg(F.sum("quantity").alias("u"))
    units = per_order.join(pairs, "order_id").groupBy("truck_id", "menu_item_id").agg(
        F.sum("u").cast("bigint").alias("units"))
    w = Window.partitionBy("truck_id").orderBy(F.desc("units"), F.asc("menu_item_id"))
    ranked = units.withColumn("item_rank", F.row_number().over(w)).where(F.col("item_rank") <= top)
    return ranked.select("truck_id", F.col("item_rank").cast("int"), "menu_item_id", "units")


def basket_size_histogram(t: Tables) -> DataFrame:
    """Orders by their number of sales lines (0 for orders without lines)."""
    h = t["order_header"]
    ids = h.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    counts = sales_lines(h, t["order_detail"]).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"))
    per_order = ids.join(counts, "order_id", "left").select(
        F.coalesce("n", F.lit(0)).cast("bigint").alias("line_count"))
    return per_order.groupBy("line_count").agg(F.count(F.lit(1)).cast("bigint").alias("orders"))


def _with_share(per_group: DataFrame, totals: DataFrame, keys: list[str]) -> DataFrame:
    joined = per_group.join(totals, keys, "inner") if keys else with_scalars(per_group, totals)
    return joined.withColumn("share", F.col("orders") / F.col("_all")).drop("_all")


def hourly_demand_profile(t: Tables) -> DataFrame:
    """Distinct orders per ISO weekday (1 = Monday) and hour, with each
    cell's share of all orders counted."""
    p = (with_time(t["order_header"]).select("order_id", "order_time")
         .where(F.col("order_id").isNotNull() & F.col("order_time").isNotNull()).distinct())
    cells = p.groupBy(
        (F.weekday("order_time") + 1).cast("int").alias("weekday"),
        F.hour("order_time").cast("int").alias("hour"),
    ).agg(F.count_distinct("order_id").cast("bigint").alias("orders"))
    total = p.agg(F.count_distinct("order_id").alias("_all"))
    return _with_share(cells, total, []).select("weekday", "hour", "orders", "share")


def channel_label(c) -> F.Column:
    """Channel trimmed and lower-cased; NULL or empty is 'unknown'."""
    n = F.lower(strip_space(c))
    return F.when(n.isNull() | (n == ""), F.lit("unknown")).otherwise(n)


def channel_mix_by_month(t: Tables) -> DataFrame:
    """Distinct orders per month and normalised channel, with the share of
    the month's distinct orders."""
    c = (with_time(t["order_header"])
         .select("order_id", channel_label(F.col("order_channel")).alias("channel"), "month")
         .where(F.col("order_id").isNotNull() & F.col("month").isNotNull()).distinct())
    cells = c.groupBy("month", "channel").agg(F.count_distinct("order_id").cast("bigint").alias("orders"))
    months = c.groupBy("month").agg(F.count_distinct("order_id").alias("_all"))
    return _with_share(cells, months, ["month"]).select("month", "channel", "orders", "share")


def location_rank_in_city(t: Tables) -> DataFrame:
    """Revenue per location within its city, dense-ranked (1 = best)."""
    h = t["order_header"]
    pairs = order_combos(h, "location_id")
    cities = t["truck_location"].select("location_id", "city").distinct()
    placed = pairs.join(cities, "location_id", "inner")
    rev = revenue_by(placed, _totals(t), ["city", "location_id"])
    w = Window.partitionBy("city").orderBy(F.desc("revenue"))
    return rev.select("city", "location_id", "revenue",
                      F.dense_rank().over(w).cast("int").alias("revenue_rank"))


def _order_trucks(t: Tables, *truck_cols: str) -> DataFrame:
    pairs = order_combos(t["order_header"], "truck_id")
    trucks = t["truck"].select("truck_id", *truck_cols).distinct()
    return pairs.join(trucks, "truck_id", "inner")


def revenue_rollup_geo(t: Tables) -> DataFrame:
    """Revenue by region, country and city with subtotals and a grand total.

    ``grouping_id`` tells a subtotal from a group whose attribute is NULL.
    """
    placed = _order_trucks(t, "region", "country", F.col("primary_city").alias("city"))
    g = placed.select("order_id", "region", "country", "city").distinct()
    j = g.join(_totals(t), "order_id", "left")
    r = j.rollup("region", "country", "city").agg(
        F.coalesce(F.sum("revenue"), zero_money()).cast("decimal(38,4)").alias("revenue"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "country")
             .when(F.col("_gid") == 3, "region").otherwise("total"))
    return r.select("region", "country", "city", level.alias("level"), "revenue")


def franchise_revenue(t: Tables) -> DataFrame:
    """Monthly revenue and active trucks per franchise owner.

    Owners are the distinct names of the franchise id; a missing owner is
    NULL and several names give several rows.
    """
    h = with_time(t["order_header"]).select("order_id", "truck_id", "month").where(
        F.col("month").isNotNull()).distinct()
    trucks = t["truck"].select("truck_id", "franchise_id").distinct()
    owners = t["franchise"].select(
        "franchise_id", F.concat_ws(" ", "first_name", "last_name").alias("owner")).distinct()
    rows = h.join(trucks, "truck_id", "inner").join(owners, "franchise_id", "left")
    keys = ["franchise_id", "owner", "month"]
    active = rows.groupBy(*keys).agg(F.count_distinct("truck_id").cast("bigint").alias("trucks"))
    rev = revenue_by(rows, _totals(t), keys).select(*keys, "revenue")
    cond = [active[k].eqNullSafe(rev[k]) for k in keys]
    return active.join(rev, cond, "inner").select(
        *[active[k] for k in keys], "trucks", "revenue")


def truck_utilization(t: Tables) -> DataFrame:
    """Active days, first and last day, orders and orders per active day."""
    c = (with_time(t["order_header"]).select("order_id", "truck_id", "day")
         .where(F.col("order_id").isNotNull() & F.col("truck_id").isNotNull()
                & F.col("day").isNotNull()))
    out = c.groupBy("truck_id").agg(
        F.count_distinct("day").cast("bigint").alias("active_days"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count_distinct("order_id").cast("bigint").alias("orders"))
    return out.withColumn("orders_per_active_day", F.col("orders") / F.col("active_days"))


def shift_performance(t: Tables) -> DataFrame:
    """Orders, revenue and first/last order time per truck shift."""
    h = with_time(t["order_header"])
    keys = ["shift_id", "truck_id", "shift_start_time", "shift_end_time"]
    combos = h.select("order_id", *keys).where(F.col("shift_id").isNotNull())
    times = h.groupBy("order_id").agg(F.min("order_time").alias("t0"), F.max("order_time").alias("t1"))
    rev = revenue_by(combos, _totals(t), keys)
    span = (combos.select("order_id", *keys).distinct().join(times, "order_id", "left")
            .groupBy(*keys).agg(F.min("t0").alias("first_order"), F.max("t1").alias("last_order")))
    cond = [rev[k].eqNullSafe(span[k]) for k in keys]
    return rev.join(span, cond, "inner").select(
        *[rev[k] for k in keys], F.col("orders").cast("bigint"), "revenue",
        "first_order", "last_order")


def _seconds_between(a, b) -> F.Column:
    return F.timestamp_diff("MICROSECOND", a, b) / F.lit(1_000_000.0)


def service_time_percentiles(t: Tables) -> DataFrame:
    """Exact median and 90th percentile of the wait from order to service,
    per truck, over distinct (order, truck, wait) combinations."""
    from curbside.functions import parse_order_time
    h = t["order_header"]
    w = h.select("order_id", "truck_id", _seconds_between(
        parse_order_time("order_ts"), parse_order_time("served_ts")).alias("wait"))
    w = w.where(F.col("order_id").isNotNull() & F.col("truck_id").isNotNull()
                & F.col("wait").isNotNull()).distinct()
    q = exact_percentiles(w, ["truck_id"], "wait", {"median_wait": 0.5, "p90_wait": 0.9})
    return q.select("truck_id", F.col("n").cast("bigint").alias("served_orders"),
                    "median_wait", "p90_wait")


def order_value_percentiles(t: Tables) -> DataFrame:
    """Exact quartiles and 99th percentile of order totals per truck city."""
    c = t["order_header"].select("order_id", "truck_id", "order_total").where(
        F.col("order_id").isNotNull() & F.col("truck_id").isNotNull()
        & F.col("order_total").isNotNull()).distinct()
    cities = t["truck"].select("truck_id", "primary_city").distinct()
    v = c.join(cities, "truck_id", "inner")
    q = exact_percentiles(v, ["primary_city"], "order_total",
                          {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99})
    return q.select("primary_city", F.col("n").cast("bigint").alias("orders"),
                    "p25", "p50", "p75", "p99")


def running_revenue_per_truck(t: Tables) -> DataFrame:
    """Cumulative revenue of each truck over its days with orders."""
    d = daily_truck_sales(t).select("truck_id", "day", "revenue")
    w = Window.partitionBy("truck_id").orderBy("day")
    return d.select(
        "truck_id", "day", "revenue",
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0))
        .cast("decimal(38,4)").alias("cumulative_revenue"),
        F.row_number().over(w).cast("int").alias("day_index"))


def yoy_truck_growth(t: Tables) -> DataFrame:
    """Revenue per truck and year against the truck's previous calendar year."""
    d = daily_truck_sales(t)
    y = d.groupBy("truck_id", F.year("day").cast("int").alias("year")).agg(
        F.sum("revenue").cast("decimal(38,4)").alias("revenue"))
    prev = y.select("truck_id", (F.col("year") + 1).alias("year"),
                    F.col("revenue").alias("previous_revenue"))
    j = y.join(prev, ["truck_id", "year"], "left")
    growth = F.when(F.col("previous_revenue").isNull() | (F.col("previous_revenue") == 0), None) \
        .otherwise(F.col("revenue").cast("double") / F.col("previous_revenue").cast("double") - 1)
    return j.select("truck_id", "year", "revenue", "previous_revenue", growth.alias("growth"))


def truck_class_revenue(t: Tables) -> DataFrame:
    """Trucks, orders and revenue per lake truck class; unknown trucks
    form the class 'unknown'."""
    pairs = order_combos(t["order_header"], "truck_id")
    classes = t["truck"].select("truck_id", truck_class("year").alias("truck_class")).distinct()
    j = pairs.join(classes, "truck_id", "left").withColumn(
        "truck_class", F.coalesce("truck_class", F.lit("unknown")))
    trucks = j.groupBy("truck_class").agg(F.count_distinct("truck_id").cast("bigint").alias("trucks"))
    rev = revenue_by(j, _totals(t), ["truck_class"])
    return trucks.join(rev, "truck_class").select(
        "truck_class", "trucks", F.col("orders").cast("bigint"), "revenue")


def ev_fleet_share(t: Tables) -> DataFrame:
    """Revenue and electric-truck revenue per region and year."""
    h = with_time(t["order_header"]).select("order_id", "truck_id", F.year("order_time").alias("year"))
    h = h.where(F.col("year").isNotNull()).distinct()
    trucks = t["truck"].select("truck_id", "region", "ev_flag").distinct()
    j = h.join(trucks, "truck_id", "inner")
    per_order = j.groupBy("order_id", "region", "year").agg(
        F.max((F.col("ev_flag") == 1).cast("int")).alias("is_ev"))
    r = per_order.join(_totals(t), "order_id", "left").groupBy("region", "year").agg(
        F.coalesce(F.sum("revenue"), zero_money()).cast("decimal(38,4)").alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("is_ev") == 1, F.col("revenue"))), zero_money())
        .cast("decimal(38,4)").alias("ev_revenue"))
    share = F.when(F.col("revenue") == 0, None).otherwise(
        F.col("ev_revenue").cast("double") / F.col("revenue").cast("double"))
    return r.select("region", F.col("year").cast("int"), "revenue", "ev_revenue", share.alias("ev_share"))


def menu_margin(t: Tables) -> DataFrame:
    """Units, revenue, cost of goods and margin per menu item."""
    lines = sales_lines(t["order_header"], t["order_detail"]).where(F.col("menu_item_id").isNotNull())
    sold = lines.groupBy("menu_item_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("price").cast("decimal(38,4)").alias("revenue"))
    cost = t["menu"].groupBy("menu_item_id").agg(F.max("cost_of_goods_usd").alias("unit_cost")).where(
        F.col("unit_cost").isNotNull())
    j = sold.join(cost, "menu_item_id", "inner")
    c = (F.col("units").cast("decimal(20,0)") * F.col("unit_cost")).cast("decimal(38,4)")
    j = j.withColumn("cost", c).withColumn("margin", (F.col("revenue") - F.col("cost")).cast("decimal(38,4)"))
    share = F.when(F.col("revenue") == 0, None).otherwise(
        F.col("margin").cast("double") / F.col("revenue").cast("double"))
    return j.select("menu_item_id", "units", "revenue", "cost", "margin", share.alias("margin_share"))


# Frequent items up to this count are broadcast to the baskets; the count is
# measured before the join, and larger item sets are joined by a shuffle.
BROADCAST_ITEMS = 100_000


def item_pair_cooccurrence(t: Tables, min_together: int = 20) -> DataFrame:
    """Support, confidence and lift of item pairs bought in one order.

    A pair can only reach ``min_together`` baskets if each item does, so
    items are first pruned to those in at least that many baskets (exact
    Apriori pruning). Pair counts are the entries of the basket-item Gram
    matrix (:func:`pair_counts`); no basket's pairs are listed as rows.
    """
    lines = sales_lines(t["order_header"], t["order_detail"])
    # Written once to the checkpoint folder: the item counts and the Gram
    # product both read it, instead of each re-running the line shuffle.
    basket = (lines.select("order_id", "menu_item_id").where(F.col("menu_item_id").isNotNull())
              .distinct().checkpoint())
    n_baskets = basket.agg(F.count_distinct("order_id").alias("N"))
    item_counts = basket.groupBy("menu_item_id").agg(F.count(F.lit(1)).alias("cnt"))
    frequent = item_counts.where(F.col("cnt") >= min_together).select("menu_item_id")
    side = F.broadcast(frequent) if frequent.count() <= BROADCAST_ITEMS else frequent
    memberships = basket.join(side, "menu_item_id", "left_semi")
    together = pair_counts(memberships, "order_id", "menu_item_id").where(F.col("together") >= min_together).select(
        F.col("a").alias("item_a"), F.col("b").alias("item_b"), "together")
    ca = item_counts.select(F.col("menu_item_id").alias("item_a"), F.col("cnt").alias("ca"))
    cb = item_counts.select(F.col("menu_item_id").alias("item_b"), F.col("cnt").alias("cb"))
    j = with_scalars(together.join(ca, "item_a").join(cb, "item_b"), n_baskets)
    support = F.col("together") / F.col("N")
    return j.select(
        "item_a", "item_b", F.col("together").cast("bigint"), support.alias("support"),
        (F.col("together") / F.col("ca")).alias("confidence_ab"),
        (F.col("together") / F.col("cb")).alias("confidence_ba"),
        (support / ((F.col("ca") / F.col("N")) * (F.col("cb") / F.col("N")))).alias("lift"))


CHANNEL_COLUMNS = {"in-person": "in_person", "mobile app": "mobile_app", "web": "web"}


def city_channel_revenue_pivot(t: Tables) -> DataFrame:
    """Revenue per truck city, one column per ordering channel."""
    h = t["order_header"]
    ch = normalize_channel(strip_space("order_channel"))
    bucket = F.coalesce(
        F.create_map(*[x for k, v in CHANNEL_COLUMNS.items() for x in (F.lit(k), F.lit(v))])[ch],
        F.lit("other"))
    combos = order_combos(h, "truck_id", bucket.alias("bucket"))
    cities = t["truck"].select("truck_id", "primary_city").distinct()
    placed = combos.join(cities, "truck_id", "inner")
    rev = revenue_by(placed, _totals(t), ["primary_city", "bucket"])
    cols = list(CHANNEL_COLUMNS.values()) + ["other"]
    p = rev.groupBy("primary_city").pivot("bucket", cols).agg(F.first("revenue"))
    filled = [F.coalesce(F.col(c), zero_money()).cast("decimal(38,4)").alias(c) for c in cols]
    p = p.select("primary_city", *filled)
    total = sum((F.col(c) for c in cols[1:]), F.col(cols[0])).cast("decimal(38,4)")
    return p.withColumn("total", total)


def location_truck_visits(t: Tables) -> DataFrame:
    """Trucks, visit days and truck-days seen by each parking location."""
    v = (with_time(t["order_header"]).select("location_id", "truck_id", "day")
         .where(F.col("location_id").isNotNull() & F.col("truck_id").isNotNull()
                & F.col("day").isNotNull()).distinct())
    agg = v.groupBy("location_id").agg(
        F.count_distinct("truck_id").cast("bigint").alias("trucks"),
        F.count_distinct("day").cast("bigint").alias("visit_days"),
        F.count(F.lit(1)).cast("bigint").alias("truck_days"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    known = t["truck_location"].select("location_id").distinct().withColumn("known", F.lit(True))
    j = agg.join(known, "location_id", "left")
    return j.select("location_id", F.coalesce("known", F.lit(False)).alias("known"),
                    "trucks", "visit_days", "truck_days", "first_day", "last_day")


def truck_brands(t: Tables) -> DataFrame:
    """Distinct (truck_id, primary_city, truck_brand); brand NULL when the
    truck's menu type has no menu rows."""
    trucks = t["truck"].select("truck_id", "primary_city", "menu_type_id").distinct()
    brands = t["menu"].select("menu_type_id", F.col("truck_brand_name").alias("truck_brand")).distinct()
    return trucks.join(brands, "menu_type_id", "left").select(
        "truck_id", "primary_city", "truck_brand").distinct()


ORDER_LINE_VIEW_COLUMNS = [
    "order_detail_id", "order_id", "line_number", "menu_item_id", "quantity", "unit_price",
    "price", "order_time", "truck_id", "primary_city", "truck_brand", "location_id",
    "location_city", "menu_item_name", "item_category",
]


def order_line_view(t: Tables) -> DataFrame:
    """Every sales line with its order time, truck, location city and menu
    item attributes; unmatched attributes are NULL."""
    from curbside.functions import parse_order_time
    h = t["order_header"]
    lines = sales_lines(h, t["order_detail"])
    combos = h.select("order_id", "truck_id", "location_id", "order_ts").distinct().select(
        "order_id", "truck_id", "location_id", parse_order_time("order_ts").alias("order_time"))
    locs = t["truck_location"].select("location_id", F.col("city").alias("location_city")).distinct()
    items = t["menu"].select("menu_item_id", "menu_item_name", "item_category").distinct()
    j = (lines.join(combos, "order_id", "left")
         .join(truck_brands(t), "truck_id", "left")
         .join(locs, "location_id", "left")
         .join(items, "menu_item_id", "left"))
    return j.select(*ORDER_LINE_VIEW_COLUMNS)


def truck_fleet_summary(t: Tables) -> DataFrame:
    """Trucks, electric and franchised trucks, mean model year and first
    opening date per region (NULL a region of its own)."""
    tr = t["truck"].distinct()
    base = tr.groupBy("region").agg(
        F.count_distinct("truck_id").cast("bigint").alias("trucks"),
        F.count_distinct(F.when(F.col("ev_flag") == 1, F.col("truck_id"))).cast("bigint").alias("ev_trucks"),
        F.count_distinct(F.when(F.col("franchise_flag").cast("bigint") == 1, F.col("truck_id")))
        .cast("bigint").alias("franchised_trucks"),
        F.min(F.col("truck_opening_date").cast("date")).alias("first_opening"))
    years = (tr.select("region", "truck_id", "year").where(F.col("year").isNotNull()).distinct()
             .groupBy("region").agg(F.avg("year").alias("avg_model_year")))
    j = base.join(years, base["region"].eqNullSafe(years["region"]), "left")
    return j.select(base["region"], "trucks", "ev_trucks", "franchised_trucks",
                    "avg_model_year", "first_opening")


def truck_menu_catalog(t: Tables) -> DataFrame:
    """The menu items each truck sells: its menu type plus type 0, which
    every truck sells. An equi-join on the menu type, not a cross join."""
    trucks = t["truck"].select(
        "truck_id", F.explode(F.array(F.col("menu_type_id"), F.lit(0).cast("bigint"))).alias("menu_type_id"))
    menu = t["menu"].select("menu_type_id", "menu_item_id", "menu_item_name", "sale_price_usd")
    return trucks.join(menu, "menu_type_id").select(
        "truck_id", "menu_item_id", "menu_item_name", "sale_price_usd").distinct()


def franchise_truck_counts(t: Tables) -> DataFrame:
    """Trucks and electric trucks per franchise owner row, plus franchise
    ids used by trucks but missing from the franchise table."""
    # A truck is electric if any of its rows says so, whoever owned it then.
    electric = t["truck"].groupBy("truck_id").agg(F.max(F.col("ev_flag") == 1).alias("electric"))
    tr = t["truck"].where(F.col("franchise_id").isNotNull()).join(electric, "truck_id", "left")
    counts = tr.groupBy("franchise_id").agg(
        F.count_distinct("truck_id").cast("bigint").alias("trucks"),
        F.count_distinct(F.when(F.col("electric"), F.col("truck_id"))).cast("bigint").alias("ev_trucks"))
    owners = t["franchise"].distinct()
    j = owners.join(counts, "franchise_id", "full_outer")
    return j.select("franchise_id", "first_name", "last_name", "e_mail",
                    F.coalesce("trucks", F.lit(0)).cast("bigint").alias("trucks"),
                    F.coalesce("ev_trucks", F.lit(0)).cast("bigint").alias("ev_trucks"))
