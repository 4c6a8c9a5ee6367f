"""Near-duplicate embeddings by product quantisation.

Vectors are scaled to length one and sorted into the cells of a coarse
k-means. Within its cell, a vector is kept as a code: the nearest codeword for
each part of its offset from the cell's centre. A vector searches its own cell
and every other whose border is near enough for a partner behind it. There,
distances to codes come from small tables, and a code is set aside only if the
vector behind it must be too far away, given how far each vector is known to lie
from its code. The rest are compared exactly. So no pair is lost, and each is
compared once and counts for both of its vectors.

Equal vectors are searched once and weighted. Large cells are searched in
blocks, and each block reports counts and a spanning forest of its links, never
the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.components import connected_components
from curbside.sources.sinks import materialize

THRESHOLD = 0.95
# Distinct vectors that cells and codewords are fitted on, at most.
FIT_ROWS = 20_000
CELLS = 1024
PARTS = 8
CODEWORDS = 32
# Vectors on either side of one block, and in a cell on average. In many
# dimensions most borders are near, so smaller cells would save few comparisons
# but send each vector to more places.
BLOCK = 8192
# Pairs whose exact cosine is computed at once.
PAIRS = 100_000


def k_means(points: np.ndarray, k: int, steps: int = 8) -> np.ndarray:
    """Centres of ``k`` clusters, fewer if there are fewer distinct points."""
    points = np.unique(points, axis=0)
    centres = points[np.random.default_rng(0).permutation(len(points))[:k]]
    for _ in range(steps):
        nearest = np.argmin((centres ** 2).sum(1) - 2 * points @ centres.T, axis=1)
        size = np.bincount(nearest, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, nearest, points)
        centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
    return centres


@dataclass
class Quantiser:
    """Cell centres, and codewords for each part of an offset."""

    centres: np.ndarray
    apart: np.ndarray
    codewords: list[np.ndarray]
    bounds: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, cells: int) -> Quantiser:
        centres = k_means(sample, cells)
        square = (centres ** 2).sum(1)
        apart = np.sqrt(np.maximum(square[:, None] + square - 2 * centres @ centres.T, 1e-12))
        offsets = sample - centres[np.argmin((centres ** 2).sum(1) - 2 * sample @ centres.T, axis=1)]
        bounds = np.linspace(0, sample.shape[1], min(PARTS, sample.shape[1]) + 1).astype(int)
        return cls(centres, apart, [k_means(offsets[:, a:b], CODEWORDS) for a, b in zip(bounds[:-1], bounds[1:])], bounds)

    def parts(self, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Squared distances of each part to its codewords."""
        for words, a, b in zip(self.codewords, self.bounds[:-1], self.bounds[1:]):
            part = offsets[:, a:b]
            yield np.maximum((part ** 2).sum(1)[:, None] + (words ** 2).sum(1) - 2 * part @ words.T, 0)

    def encode(self, units: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """Cell, codes, distance from the code, and the cells to search for
        vectors within ``reach``. Of two cells, the first searches the second."""
        square = np.maximum(1 + (self.centres ** 2).sum(1) - 2 * units @ self.centres.T, 0)
        cell = np.argmin(square, axis=1)
        tables = list(self.parts(units - self.centres[cell]))
        codes = np.stack([np.argmin(t, axis=1) for t in tables], 1).astype(np.uint8)
        error = np.sqrt(sum(t.min(axis=1) for t in tables))
        border = (square - square[np.arange(len(units)), cell][:, None]) / (2 * self.apart[cell])
        border[np.arange(len(units)), cell] = 0
        wanted = (border <= reach + 1e-6) & (np.arange(len(self.centres)) >= cell[:, None])
        return cell, codes, error, [np.flatnonzero(row) for row in wanted]

    def near(self, cell: int, queries: np.ndarray, codes: np.ndarray, error: np.ndarray,
             reach: float) -> np.ndarray:
        """For each code and query, whether their vectors may lie within ``reach``."""
        total = np.zeros((len(codes), len(queries)), np.float32)
        for i, table in enumerate(self.parts(queries - self.centres[cell])):
            total += np.ascontiguousarray(table.T, np.float32)[codes[:, i]]
        return total <= (reach + error + 1e-3)[:, None] ** 2


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as the links ``a``-``b``, one for each
    node but the smallest of each component."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j, root = index[:len(a)], index[len(a):], np.arange(len(nodes))
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        for end in (i, j, root[i], root[j]):
            np.minimum.at(new, end, low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    tied = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[tied], nodes[root[tied]]


def near_duplicates(spark: SparkSession, vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of
    ``vectors`` (``vec_id``, ``embedding``: an array of numbers).

    Two vectors are linked when their cosine reaches ``threshold`` (above 0).
    ``n_links`` counts the other rows linked to a row, ``component_id`` is the
    smallest id that links reach, and ``kept`` marks the row that has it.
    Vectors that are null, empty or zero or hold a null, infinite or undefined
    number link with nothing. Vectors of one length are compared among
    themselves. Further columns are ignored.
    """
    given = vectors.select("vec_id", "embedding")
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = given.where(F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)
                         & F.col("vec_id").isNotNull())
    alone = given.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                         F.lit(True).alias("kept"))
    distinct = materialize(usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
                           spark, "vectors")
    n = distinct.count()
    if not n:
        return alone
    sample = distinct.orderBy(F.xxhash64("id")).limit(FIT_ROWS).select("embedding").toPandas()["embedding"]
    cells = min(CELLS, n / BLOCK) / len(sample)
    quantisers = {size: Quantiser.fit(unit(np.stack(some)), max(1, round(cells * len(some))))
                  for size, some in sample.groupby(sample.map(len))}

    def quantiser_for(size: int) -> Quantiser:
        """That of the length, or a single cell for one too rare to be in the sample."""
        return quantisers[size] if size in quantisers else Quantiser.fit(np.zeros((1, size)), 1)

    reach = float(np.sqrt(max(2 - 2 * threshold, 0)))

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, rows in frame.groupby(frame["embedding"].map(len)):
                quantiser = quantiser_for(size)
                for at in range(0, len(rows), 500):
                    part = rows.iloc[at:at + 500]
                    cell, codes, error, probes = quantiser.encode(unit(np.stack(part["embedding"])), reach)
                    yield pd.DataFrame({"id": part["id"], "copies": part["copies"], "embedding": part["embedding"],
                                        "size": size, "cell": cell, "codes": [c.tobytes() for c in codes], "error": error,
                                        "probes": probes})

    kind = distinct.schema["embedding"].dataType.simpleString()
    encoded = materialize(distinct.mapInPandas(
        encode, f"id long, copies long, embedding {kind}, size int, cell int, codes binary, error double, probes array<int>"),
        spark, "codes")
    row = ["id", "copies", "embedding", "codes", "error"]
    entries = encoded.select("size", "cell", F.col("cell").alias("home"), *row)
    searches = encoded.select("size", F.explode("probes").alias("cell"), F.col("cell").alias("home"), *row)
    row.append("home")

    # One row per cell, so at most CELLS and one for each length: how many blocks it is cut into.
    blocks = (entries.groupBy("size", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("held"))
              .join(searches.groupBy("size", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("asked")),
                    ["size", "cell"]))
    own = F.pmod(F.xxhash64("id"), F.col("held")).cast("int")
    ask = F.pmod(F.xxhash64("id"), F.col("asked")).cast("int")
    tiles = (entries.join(F.broadcast(blocks), ["size", "cell"])
             .select("size", "cell", own.alias("x"), F.explode(F.sequence(F.lit(0), F.col("asked") - 1)).alias("y"),
                     F.lit(False).alias("search"), *row)
             .unionByName(searches.join(F.broadcast(blocks), ["size", "cell"])
                          .select("size", "cell", F.explode(F.sequence(F.lit(0), F.col("held") - 1)).alias("x"), ask.alias("y"),
                                  F.lit(True).alias("search"), *row)))

    def search(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        entry, query = frame[~frame["search"]], frame[frame["search"]]
        found = pd.DataFrame({"a": [], "b": [], "links": []}).astype("int64")
        if not len(entry) or not len(query):
            return found
        quantiser = quantiser_for(key[0])
        units, asked = unit(np.stack(entry["embedding"])), unit(np.stack(query["embedding"]))
        ids, asks, inside = entry["id"].to_numpy(), query["id"].to_numpy(), query["home"].to_numpy() == key[1]
        copies, asked_copies = entry["copies"].to_numpy(), query["copies"].to_numpy()
        codes = np.frombuffer(b"".join(entry["codes"]), np.uint8).reshape(len(entry), -1)
        counts, asked_counts, a, b = np.zeros(len(entry), np.int64), np.zeros(len(query), np.int64), [], []
        for at in range(0, len(query), 256):
            near = np.nonzero(quantiser.near(key[1], asked[at:at + 256], codes, entry["error"].to_numpy(), reach))
            linked = [(e, q + at) for e, q in zip(*(np.array_split(x, len(x) // PAIRS + 1) for x in near))]
            linked = [(e[hit], q[hit]) for e, q in linked
                      for hit in [(np.einsum("ij,ij->i", asked[q], units[e]) >= threshold) & (~inside[q] | (asks[q] < ids[e]))]]
            e, q = (np.concatenate(x) for x in zip(*linked))
            counts += np.bincount(e, asked_copies[q], len(entry)).astype(np.int64)
            asked_counts += np.bincount(q, copies[e], len(query)).astype(np.int64)
            u, v = forest(asks[q], ids[e])
            a.append(u)
            b.append(v)
        a, b = forest(np.concatenate(a), np.concatenate(b))
        counted, links = np.append(ids, asks), np.append(counts, asked_counts)
        some = links > 0
        return pd.DataFrame({"a": np.append(a, counted[some]), "b": np.append(b, counted[some]),
                             "links": np.append(np.zeros(len(a), np.int64), links[some])})

    found = materialize(tiles.groupBy("size", "cell", "x", "y").applyInPandas(search, "a long, b long, links long"), spark, "found")
    groups = connected_components(spark, found.where("a <> b").select("a", "b"))
    counts = found.where("a = b").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    classes = (distinct.join(counts, "id", "left").join(groups, "id", "left")
               .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    key = F.when(F.col("vec_id").isNotNull(), F.col("embedding"))
    return (given.withColumn("embedding", key).join(classes, "embedding", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
