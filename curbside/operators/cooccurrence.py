"""How often two items appear in the same basket, counted as a Gram matrix.

For the 0/1 basket-by-item matrix X, the number of baskets holding both
items a and b is entry (a, b) of XᵀX. Each task multiplies the baskets it
holds a chunk at a time (numpy) and emits the non-zero entries above the
diagonal; Spark sums them per (a, b), within the task first, so the shuffle
carries each pair at most once per task. A basket's item pairs are never
written out as rows of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Items of whole baskets multiplied at once; only a larger basket exceeds it.
CHUNK_ITEMS = 4096

PAIR_SCHEMA = "a bigint, b bigint, together bigint"


def _upper_entries(index: np.ndarray, g: np.ndarray) -> pd.DataFrame:
    a, b = np.nonzero(np.triu(g, 1))
    return pd.DataFrame({"a": index[a].astype(np.int64), "b": index[b].astype(np.int64),
                         "together": g[a, b].astype(np.int64)})


def _chunk_gram(rows: np.ndarray, cols: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """XᵀX of one chunk of baskets, over the items present in the chunk.
    ``rows`` numbers the baskets 0..n_rows-1, ``cols`` holds item ids."""
    present, pos = np.unique(cols, return_inverse=True)
    x = np.zeros((n_rows, len(present)), dtype=np.float32)
    x[rows, pos] = 1.0
    # float32 products are exact here: no chunk has 2**24 baskets.
    return present, (x.T @ x).astype(np.int64)


def _grams(baskets: np.ndarray, items: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """XᵀX per chunk of whole baskets; ``baskets`` is sorted, so each basket's
    rows are contiguous."""
    ends = np.append(np.flatnonzero(baskets[1:] != baskets[:-1]) + 1, len(baskets))
    codes = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    first = lo = 0
    while first < len(ends):
        after = max(int(np.searchsorted(ends, lo + CHUNK_ITEMS, "right")), first + 1)
        hi = int(ends[after - 1])
        yield _chunk_gram(codes[lo:hi] - first, items[lo:hi], after - first)
        first, lo = after, hi


def pair_counts(memberships: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Baskets holding both items, for every pair of items a < b that occur
    together at least once.

    ``memberships`` has one row per distinct (basket, item), both 64-bit ids.
    Rows are hash-partitioned by basket (free when they already are) and
    sorted by basket within each partition; a basket cut by an Arrow batch
    boundary is carried into the next batch, so every basket is one whole row
    of X.
    """

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry_b = np.empty(0, dtype=np.int64)
        carry_i = np.empty(0, dtype=np.int64)
        batches = iter(batches)
        while True:
            pdf = next(batches, None)
            b = np.concatenate([carry_b, pdf[basket_col].to_numpy(np.int64)]) if pdf is not None else carry_b
            i = np.concatenate([carry_i, pdf[item_col].to_numpy(np.int64)]) if pdf is not None else carry_i
            if pdf is not None and len(b):
                # The last basket may continue in the next batch.
                cut = int(np.searchsorted(b, b[-1]))
                b, carry_b = b[:cut], b[cut:]
                i, carry_i = i[:cut], i[cut:]
            if len(b):
                for present, g in _grams(b, i):
                    yield _upper_entries(present, g)
            if pdf is None:
                break

    rows = (memberships.select(F.col(basket_col).cast("bigint"), F.col(item_col).cast("bigint"))
            .repartition(F.col(basket_col)).sortWithinPartitions(basket_col))
    partial = rows.mapInPandas(per_task, PAIR_SCHEMA)
    return partial.groupBy("a", "b").agg(F.sum("together").cast("bigint").alias("together"))
