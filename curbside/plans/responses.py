"""What moves sales: prices, and days on which a truck's revenue level shifts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.operators.orders import lines_by_order
from curbside.operators.sales import order_combos, with_time
from curbside.plans.sales import daily_truck_sales
from curbside.tables import Tables


def item_price_response(t: Tables) -> DataFrame:
    """How many units a day more or less an item sells per unit of price.

    Units and prices are compared within each truck, so that a strong truck
    with low prices doesn't look like an effect of the price. Only sums per
    item and truck are combined, never the days themselves."""
    days = (order_combos(with_time(t["order_header"]), "truck_id", "day")
            .where("order_id is not null and truck_id is not null and day is not null"))
    lines = (lines_by_order(t["order_detail"]).dropDuplicates(["order_id", "order_detail_id"])
             .where("menu_item_id is not null and quantity is not null"))
    per_day = (lines.join(days, "order_id").groupBy("menu_item_id", "truck_id", "day")
               .agg(F.sum("quantity").cast("double").alias("u"), F.avg("unit_price").alias("price"),
                    (F.sum("unit_price").cast("double") / F.count("unit_price")).alias("p")))
    per_truck = per_day.groupBy("menu_item_id", "truck_id").agg(
        F.count("*").alias("n"), (F.covar_pop("p", "u") * F.count("*")).alias("pu"),
        (F.var_pop("p") * F.count("*")).alias("pp"), (F.min("price") < F.max("price")).alias("varied"))
    return per_truck.groupBy("menu_item_id").agg(
        F.sum("n").alias("observations"), F.count("*").alias("trucks"),
        (F.sum(F.when(F.col("varied"), F.col("pu"))) / F.sum(F.when(F.col("varied"), F.col("pp")))).alias("units_per_price"))


ITEM_PRICE_RESPONSE_SQL = """
WITH h AS (
    SELECT DISTINCT order_id, truck_id,
           CASE WHEN regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?')
                THEN CAST(TRY_CAST(order_ts AS TIMESTAMP) AS DATE) END AS day
    FROM order_header),
l AS (SELECT DISTINCT * FROM order_detail WHERE menu_item_id IS NOT NULL AND quantity IS NOT NULL),
o AS (SELECT menu_item_id, truck_id, day, CAST(sum(quantity) AS DOUBLE) AS u, avg(unit_price) AS p
      FROM l JOIN h USING (order_id) WHERE truck_id IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT menu_item_id, truck_id, u - avg(u) OVER w AS u, p - avg(p) OVER w AS p, min(p) OVER w < max(p) OVER w AS varied
      FROM o WINDOW w AS (PARTITION BY menu_item_id, truck_id))
SELECT menu_item_id, count(*) AS observations, count(DISTINCT truck_id) AS trucks,
       sum(p * u) FILTER (WHERE varied) / sum(p * p) FILTER (WHERE varied) AS units_per_price
FROM c GROUP BY 1
"""


def cheapest_cuts(values: np.ndarray) -> list[int]:
    """First positions of the segments that cut a series at the lowest cost:
    the squared distances to the segments' means, and for each cut four times
    the variance between neighbours times the logarithm of the length. A start
    that can no longer be the best is not tried again."""
    n = len(values)
    noise = float(np.mean(np.diff(values) ** 2)) / 2 if n > 1 else 0.0
    if noise == 0:
        return [0]
    values = (values - values.mean()) / np.sqrt(noise)
    cut = 4 * np.log(n)
    sums, squares = np.append(0, np.cumsum(values)), np.append(0, np.cumsum(values ** 2))
    cost, parts, before = np.full(n + 1, -cut), np.zeros(n + 1, int), np.zeros(n + 1, int)
    starts = np.array([0])
    for end in range(1, n + 1):
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = cost[starts] + spread + cut
        best = np.flatnonzero(total <= total.min() + 1e-9)
        best = best[np.argmin(parts[starts[best]])]
        cost[end], parts[end], before[end] = total[best], parts[starts[best]] + 1, starts[best]
        starts = np.append(starts[cost[starts] + spread <= cost[end] + 1e-9], end)
    found = [int(before[n])]
    while found[-1]:
        found.append(int(before[found[-1]]))
    return found[::-1]


def revenue_change_points(t: Tables) -> DataFrame:
    """Stretches of days on which a truck's daily revenue kept one level. A
    truck has one row for each day it worked, so one task holds its series."""

    def segments(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day", ignore_index=True)
        values = series["revenue"].to_numpy(float)
        first = cheapest_cuts(values)
        ends = [*first[1:], len(series)]
        return pd.DataFrame({"truck_id": series["truck_id"].iloc[0], "first_day": series["day"].iloc[first].to_numpy(),
                             "last_day": series["day"].iloc[[e - 1 for e in ends]].to_numpy(),
                             "days": np.subtract(ends, first),
                             "mean_revenue": [values[a:b].mean() for a, b in zip(first, ends)]})

    series = daily_truck_sales(t).select("truck_id", "day", F.col("revenue").cast("double").alias("revenue"))
    return series.groupBy("truck_id").applyInPandas(
        segments, "truck_id bigint, first_day date, last_day date, days bigint, mean_revenue double")
