"""Queries without an exact SQL form, checked against brute-force versions
computed in the test on the small and the odd tables: sketch error bounds,
arrival lateness, the load audit and the demand forecast rule."""

from __future__ import annotations

import bisect
import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from curbside import jobs
from curbside.plans import ml
from curbside.tables import Tables
from tests.oracle import duck_rows

FOLDERS = ["small_dir", "odd_dir"]


@pytest.mark.parametrize("which", FOLDERS)
def test_distinct_customers_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.truck_id: r.customers_estimate
           for r in jobs.approx_distinct_customers_per_truck(spark, folder).collect()}
    _, exact = duck_rows("SELECT truck_id, count(DISTINCT customer_id) FROM order_header "
                         "WHERE truck_id IS NOT NULL GROUP BY 1", folder)
    assert set(got) == {t for t, _ in exact}
    for truck, n in exact:
        assert abs(got[truck] - n) <= 0.05 * n, (truck, got[truck], n)


@pytest.mark.parametrize("which", FOLDERS)
def test_order_value_quantiles_within_one_percent_of_rank(spark, request, which):
    folder = request.getfixturevalue(which)
    _, rows = duck_rows(
        "SELECT l.city, h.order_total FROM order_header h "
        "JOIN (SELECT DISTINCT location_id, city FROM truck_location) l USING (location_id) "
        "WHERE h.order_total IS NOT NULL", folder)
    values = defaultdict(list)
    for city, v in rows:
        values[city].append(float(v))
    got = jobs.approx_order_value_quantiles(spark, folder).collect()
    assert {r.city for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.city])
        n = len(vs)
        assert r.orders == n
        for p, v in ((0.5, r.p50), (0.95, r.p95)):
            v = float(v)
            assert v in vs
            # Ranks the reported value occupies, against the exact rank.
            lo, hi = bisect.bisect_left(vs, v), bisect.bisect_right(vs, v) - 1
            target = p * (n - 1)
            gap = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert gap <= 0.01 * n + 1, (r.city, p, v, lo, hi, target)


@pytest.mark.parametrize("which", FOLDERS)
def test_heavy_hitters_report_every_item_over_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    _, rows = duck_rows("""
        WITH oc AS (SELECT DISTINCT p.order_id, t.country
                    FROM (SELECT DISTINCT order_id, truck_id FROM order_header) p
                    JOIN (SELECT DISTINCT truck_id, country FROM truck) t USING (truck_id)),
        c AS (SELECT oc.country, d.menu_item_id, count(*) AS n
              FROM order_detail d JOIN oc USING (order_id)
              WHERE d.menu_item_id IS NOT NULL GROUP BY 1, 2)
        SELECT country, menu_item_id, n, n / sum(n) OVER (PARTITION BY country) FROM c""", folder)
    got = {(r.country, r.menu_item_id): r.lines_estimate
           for r in jobs.approx_item_heavy_hitters(spark, folder).collect()}
    for country, item, n, share in rows:
        if share >= 0.05:
            assert (country, item) in got
        if share < 0.04:
            assert (country, item) not in got
        if (country, item) in got:
            assert abs(got[(country, item)] - n) <= 0.01 * n


@pytest.mark.parametrize("which", FOLDERS)
def test_load_audit_counts(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.table_name: r for r in jobs.load_audit(spark, folder).collect()}
    for name, r in got.items():
        path = os.path.join(folder, f"{name}.parquet")
        first = pq.read_schema(path).names[0] if os.path.isfile(path) else \
            spark.read.parquet(path).columns[0]
        _, [(rows, distinct, nulls)] = duck_rows(
            f"SELECT count(*), count(DISTINCT {first}), count(*) - count({first}) FROM {name}", folder)
        assert (r.rows, r.distinct_first, r.null_first) == (rows, distinct, nulls), name
        files = [path] if os.path.isfile(path) else [
            os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")]
        assert r.files == sum(1 for f in files if pq.ParquetFile(f).metadata.num_rows > 0), name


def test_forecast_is_weekday_mean(spark, small_dir):
    """Each forecast equals the mean units of the same weekday over the last
    four weeks of history, missing days counting as zero."""
    t = Tables.from_folder(spark, small_dir)
    units = {(r.truck_id, r.menu_item_id, r.day): r.units for r in ml.daily_item_units(t).collect()}
    last = max(d for _, _, d in units)
    got = ml.daily_demand_forecast(t).collect()
    assert got
    start = last - dt.timedelta(days=27)
    pairs = {(tr, it) for tr, it, d in units if d >= start}
    assert {(r.truck_id, r.menu_item_id) for r in got} == pairs
    for r in got:
        hist = [units.get((r.truck_id, r.menu_item_id, r.forecast_day - dt.timedelta(days=7 * w)), 0)
                for w in range(1, 5)]
        assert r.forecast_units == pytest.approx(sum(hist) / 4.0)
        assert 1 <= (r.forecast_day - last).days <= 7


def test_segments_cover_every_scored_customer(spark, small_dir):
    t = Tables.from_folder(spark, small_dir)
    seg = ml.customer_segments_kmeans(t)
    feats = ml.rfm_features(t)
    assert seg.count() == feats.count()
    assert seg.select("customer_id").distinct().count() == seg.count()
    bad = seg.where((F.col("segment") < 0) | (F.col("segment") >= ml.SEGMENTS) | (F.col("distance") < 0))
    assert bad.count() == 0
    # Clustering must fit better than one centre: the mean distance to the
    # segment centres is below the mean distance to the overall centre,
    # which is the origin of the standardised space.
    pdf = feats.toPandas()
    x = np.column_stack([pdf["recency_days"], pdf["frequency"],
                         np.log1p(np.maximum(pdf["monetary"].astype(float), 0.0))]).astype(float)
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    assert seg.agg(F.avg("distance")).first()[0] < np.linalg.norm(z, axis=1).mean()


def test_recommendations_shape(spark, small_dir):
    t = Tables.from_folder(spark, small_dir)
    recs = ml.item_recommendations(t)
    counts = ml.purchase_counts(t)
    per = recs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"),
                                          F.countDistinct("menu_item_id").alias("items"),
                                          F.min("item_rank").alias("lo"), F.max("item_rank").alias("hi"))
    assert per.where((F.col("n") > ml.TOP_ITEMS) | (F.col("items") != F.col("n"))
                     | (F.col("lo") != 1) | (F.col("hi") != F.col("n"))).count() == 0
    assert per.count() == counts.select("customer_id").distinct().count()
    known = counts.select("menu_item_id").distinct()
    assert recs.join(known, "menu_item_id", "left_anti").count() == 0


@pytest.mark.parametrize("which", FOLDERS)
def test_recommendation_scores_match_brute_force(spark, request, which):
    """With all items as neighbours, scores equal sums over whole buyer sets."""
    t = Tables.from_folder(spark, request.getfixturevalue(which))
    bought, buyers = defaultdict(dict), defaultdict(set)
    for r in ml.purchase_counts(t).collect():
        bought[r.customer_id][r.menu_item_id] = r.purchases
        buyers[r.menu_item_id].add(r.customer_id)
    items = sorted(buyers)
    cosine = np.array([[len(buyers[a] & buyers[b]) / (len(buyers[a]) * len(buyers[b])) ** 0.5 for b in items] for a in items])
    got = defaultdict(list)
    for r in ml.item_recommendations(t, neighbours=len(items)).orderBy("customer_id", "item_rank").collect():
        got[r.customer_id].append((r.menu_item_id, r.score))
    assert got.keys() == bought.keys()
    for customer, basket in bought.items():
        scores = np.log1p([basket.get(i, 0) for i in items]) @ cosine
        best = np.sort(scores[scores > 0])[::-1][:ml.TOP_ITEMS]
        assert [s for _, s in got[customer]] == pytest.approx(best.tolist(), abs=1e-8)
        assert [scores[items.index(i)] for i, _ in got[customer]] == pytest.approx(best.tolist(), abs=1e-8)
