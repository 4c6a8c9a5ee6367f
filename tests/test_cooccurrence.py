"""Pair counts from the basket-item Gram matrix equal counts made by listing
every pair of every basket, including baskets cut by Arrow batch boundaries."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from curbside.operators import cooccurrence


def _brute_force(baskets: dict[int, set[int]]) -> Counter:
    out = Counter()
    for items in baskets.values():
        for a, b in itertools.combinations(sorted(items), 2):
            out[(a, b)] += 1
    return out


def _baskets() -> dict[int, set[int]]:
    rng = random.Random(7)
    baskets = {o: set(rng.sample(range(12), rng.randint(1, 5))) for o in range(300)}
    baskets[1000] = set(range(12))  # one basket holding every item
    baskets[1001] = {3}  # a single item: no pair
    baskets[-5] = {0, 11}  # a negative basket id
    return baskets


@pytest.mark.parametrize("chunk_items", [4096, 7])
def test_pair_counts_match_brute_force(spark, monkeypatch, chunk_items):
    monkeypatch.setattr(cooccurrence, "CHUNK_ITEMS", chunk_items)
    baskets = _baskets()
    rows = [(o, i) for o, items in baskets.items() for i in items]
    df = spark.createDataFrame(rows, "order_id bigint, item bigint").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        got = {(r.a, r.b): r.together
               for r in cooccurrence.pair_counts(df, "order_id", "item").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == dict(_brute_force(baskets))


def test_pair_counts_without_pairs(spark):
    df = spark.createDataFrame([(1, 0), (2, 1)], "order_id bigint, item bigint")
    assert cooccurrence.pair_counts(df, "order_id", "item").count() == 0
