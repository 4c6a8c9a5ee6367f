"""Bundles, audiences, matches and change points against SQL statements or an
exhaustive search, on the small and the odd tables and on rows made up here."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from curbside import jobs
from curbside.plans import audiences, responses
from curbside.plans.bundles import item_bundles
from curbside.tables import Tables
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,module", [("customer_survival", audiences), ("fuzzy_customer_matches", audiences),
                                         ("anonymous_customer_sales", audiences), ("item_price_response", responses)])
def test_matches_sql(spark, request, which, name, module):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(jobs, name)(spark, folder), getattr(module, name.upper() + "_SQL"), folder)


def closed_sets(baskets, least):
    """Every set of three or more items in enough baskets, by listing them all."""
    counts = Counter(s for b in baskets for n in range(3, len(b) + 1) for s in itertools.combinations(sorted(b), n))
    return {s: n for s, n in counts.items() if n >= least
            and not any(m == n and set(s) < set(o) for o, m in counts.items())}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_bundles_of_the_tables(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = duckdb.sql(f"""SELECT DISTINCT order_id, menu_item_id FROM '{folder}/order_detail.parquet'
                          WHERE menu_item_id IS NOT NULL AND order_id IN (SELECT order_id FROM '{folder}/order_header.parquet')""")
    baskets = defaultdict(set)
    for order, item in rows.fetchall():
        baskets[order].add(item)
    got = item_bundles(Tables.from_folder(spark, folder), 5).collect()
    assert {tuple(r["items"]): r.baskets for r in got} == closed_sets(baskets.values(), 5)


def test_bundles_of_large_baskets(spark):
    rng = random.Random(2)
    baskets = [rng.sample(range(1, 9), rng.randint(1, 7)) for _ in range(120)] + [[1, 2, 3, 4, 5, 20]] * 9
    lines = [(100 * o + i, o, item) for o, b in enumerate(baskets) for i, item in enumerate(b)]
    tables = Tables.from_frames(spark, {
        "order_header": spark.createDataFrame([(o,) for o in range(len(baskets))] * 2, "order_id long"),
        "order_detail": spark.createDataFrame(lines * 2 + [(9999, 0, None), (9998, 10 ** 6, 1)],
                                              "order_detail_id long, order_id long, menu_item_id long")})
    got = item_bundles(tables, 9).collect()
    assert {tuple(r["items"]): r.baskets for r in got} == closed_sets(baskets, 9) and len(got) > 20


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_audiences(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = duckdb.sql(f"""SELECT DISTINCT truck_brand_name, customer_id FROM '{folder}/order_header.parquet'
                          JOIN '{folder}/truck.parquet' USING (truck_id) JOIN '{folder}/menu.parquet' USING (menu_type_id)
                          WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND truck_brand_name IS NOT NULL""")
    members = defaultdict(set)
    for brand, customer in rows.fetchall():
        members[brand].add(customer)
    got = {(r.brand_a, r.brand_b): tuple(r)[2:] for r in jobs.brand_audience_overlap(spark, folder).collect()}
    assert set(got) == set(itertools.combinations(sorted(members), 2)) and got
    for (a, b), found in got.items():
        exact = len(members[a]), len(members[b]), len(members[a] & members[b]), len(members[a] | members[b])
        assert all(abs(x - y) <= 0.02 * exact[3] for x, y in zip(found, exact))


def test_near_texts_finds_errors_everywhere(spark):
    rng = random.Random(8)
    texts = {"".join(rng.choices("abé", k=rng.randint(3, 9))) for _ in range(400)}
    got = {(r.a, r.b) if r.a < r.b else (r.b, r.a): r.errors
           for r in audiences.near_texts(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}

    def errors(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    assert got == {(a, b): n for a, b in itertools.combinations(sorted(texts), 2)
                   if abs(len(a) - len(b)) <= 2 and (n := errors(a, b)) <= 2}


def test_near_texts_are_never_sent_whole_to_every_task(spark):
    texts = spark.range(300).select(F.format_string("maria garcia %08d", "id").alias("text")).checkpoint()
    found = audiences.near_texts(texts)
    assert found.count() > 0 and "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(5)
    assert responses.cheapest_cuts(np.array([7.0])) == responses.cheapest_cuts(np.full(9, 0.1)) == [0]
    for n in (2, 3, 8, 11):
        for _ in range(40):
            values = rng.normal(size=n) + 9 * rng.integers(0, 2, n).cumsum() * (rng.random() < 0.7)
            price = 2 * np.mean(np.diff(values) ** 2) * np.log(n)

            def cost(first):
                return sum(((s - s.mean()) ** 2).sum() for s in np.split(values, first[1:])) + price * (len(first) - 1)

            best = min(cost([0, *some]) for k in range(n) for some in itertools.combinations(range(1, n), k))
            got = responses.cheapest_cuts(values)
            assert abs(cost(got) - best) < 1e-6 * max(best, 1) and got == responses.cheapest_cuts(values * 1000)


def test_change_points_cover_every_day(spark, small_dir):
    parts = jobs.revenue_change_points(spark, small_dir).collect()
    days = {(r.truck_id, r.day): float(r.revenue) for r in jobs.daily_truck_sales(spark, small_dir).collect()}
    assert sum(p.days for p in parts) == len(days)
    for p in parts[:50]:
        inside = [v for (truck, day), v in days.items() if truck == p.truck_id and p.first_day <= day <= p.last_day]
        assert len(inside) == p.days and abs(np.mean(inside) - p.mean_revenue) < 1e-6 * max(1, abs(p.mean_revenue))
