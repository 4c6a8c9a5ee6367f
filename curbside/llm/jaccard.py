"""Exact self-join of documents on the Jaccard similarity of their word
n-grams, giving connected groups.

Documents with equal sets stand for each other. The rest meet in tiles: a tile
holds documents of similar size that share one of their rarest n-grams, as all
pairs above the threshold must. A parity signature per document, longer for
tiles of longer documents, bounds the overlap of a pair from above by counting
differing bits, and only pairs that pass have their texts fetched and their
sorted n-gram arrays intersected.

Only groups are wanted, so pairs that are already connected are never
compared. In each round the documents of a tile are put in a random order and
compared with their neighbours from other groups, which connects a large group
of near copies in linear work. When rounds find little more, all pairs that
are left in tiles with several groups are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.llm import text
from curbside.operators.components import connected_components
from curbside.sources.sinks import materialize, temporary

WORDS = 3
PERCENT = 90
# 64-bit words of the shortest signature, and the number of n-grams up to
# which it tells documents apart; each doubling of that doubles the signature.
SIGNATURE_LONGS = 8
SIGNATURE_NGRAMS = 1_000
# The n-grams that are counted, as a multiple of those that tiles need. The
# rarest of them are taken.
CHOICE = 1.75
# Neighbours that a document is compared with in a round. The last search
# compares all that rounds leave.
NEIGHBOURS = 3


def shingle_sets(column: pa.Array, n: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sorted distinct n-gram hashes of each text, for runs of rows. A text of
    fewer than ``n`` words has one: all of its words."""
    for row, data, offsets in text.chunks(column):
        hashes, _, _, by_text = text.words(data, offsets, lower=True)
        words = text.Sequence(hashes)
        grams = words.windows(n)
        first, end = by_text[:-1], by_text[1:]
        short = words.stretches(first, end)
        yield row, [np.unique(grams[a:b - n + 1]) if b - a >= n else short[i:i + 1] if b > a else grams[:0]
                    for i, (a, b) in enumerate(zip(first.tolist(), end.tolist()))]


def signature(ngrams: np.ndarray, band: int, percent: int) -> np.ndarray:
    """For each bit, whether an odd number of n-grams falls on it. The length
    depends on the band alone."""
    largest = (100 / percent) ** (band + 1)
    longs = SIGNATURE_LONGS << max(0, int(np.ceil(np.log2(largest / SIGNATURE_NGRAMS))))
    count = np.bincount((ngrams & np.uint64(64 * longs - 1)).astype(np.int64), minlength=64 * longs)
    return np.packbits((count & 1).astype(np.uint8)).view(np.int64)


def needed(size: Column | int, percent: int) -> Column | int:
    """N-grams of a document that a partner above the threshold cannot all miss."""
    spare = (100 - percent) * size
    return (spare - spare % 100) / 100 + 1


def described(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``same`` (equal for equal sets), ``band`` (of
    the size), ``bits`` and ``bits_below`` (signatures for this band and for
    the one below), ``counted``: the n-grams to choose from, and ``low``: how
    many of them lie in the low part of the hash range. All documents choose
    from that part first; only those with too few n-grams there use the rest."""
    part = min(CHOICE * (100 - percent) / 100, 1)
    limit = np.uint64(min(int(part * 2 ** 64), 2 ** 64 - 1))

    def describe(ngrams: np.ndarray) -> tuple:
        size = len(ngrams)
        if not size:
            return 0, None, None, None, None, None, None
        same = f"{size}-{int(ngrams.sum()):x}-{int(np.bitwise_xor.reduce(text.mix(ngrams))):x}"
        band = int(np.log(size) / np.log(100 / percent) + 1e-9)
        low = int(np.searchsorted(ngrams, limit, "right"))
        counted = ngrams[:low] if low >= needed(size, percent) else ngrams
        return size, same, band, signature(ngrams, band, percent), signature(ngrams, band - 1, percent), counted.view(np.int64), low

    kinds = {"n_shingles": pa.int64(), "same": pa.string(), "band": pa.int32(), "bits": pa.list_(pa.int64()),
             "bits_below": pa.list_(pa.int64()), "counted": pa.list_(pa.int64()), "low": pa.int32()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in shingle_sets(batch.column("text"), n):
                columns = zip(*map(describe, sets))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(sets)), *[pa.array(c, k) for c, k in zip(columns, kinds.values())]],
                    names=["doc_id", *kinds])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, same string, band int, bits array<long>, bits_below array<long>, "
             "counted array<long>, low int")


def tiled(spark: SparkSession, sets: DataFrame, percent: int) -> DataFrame:
    """``ngram``, ``doc_id`` and ``band`` for each of a document's rarest
    n-grams that other documents have too, as many as it needs.

    N-grams are taken in one order for all documents: those in the low part of
    the hash range first, then by the number of documents, which is exact."""
    by_ngram = Window.partitionBy("ngram").orderBy("doc_id")
    repeated = (sets.select("doc_id", F.posexplode("counted").alias("at", "ngram"), "low")
                .select("ngram", "doc_id", (F.col("at") >= F.col("low")).alias("high")).repartition("ngram")
                .withColumn("shared", F.lag("doc_id").over(by_ngram).isNotNull() | F.lead("doc_id").over(by_ngram).isNotNull())
                .where("shared").drop("shared"))
    document = Window.partitionBy("doc_id")
    with temporary(repeated, spark, "shared") as shared:
        ranked = (shared.join(shared.groupBy("ngram").agg(F.count("*").alias("documents")), "ngram")
                  .withColumn("rank", F.row_number().over(document.orderBy("high", "documents", "ngram")))
                  .withColumn("shared_low", F.count(F.when(~F.col("high"), 1)).over(document))
                  .withColumn("shared_all", F.count("*").over(document)))
        # N-grams that no other document has come before the shared ones.
        single = (F.when(F.col("high"), F.col("choice") - F.col("shared_all"))
                  .otherwise(F.col("low") - F.col("shared_low")))
        sizes = sets.select("doc_id", "band", "n_shingles", "low", F.size("counted").alias("choice"))
        return materialize(ranked.join(sizes, "doc_id")
                           .where(F.col("rank") + single <= needed(F.col("n_shingles"), percent))
                           .select("ngram", "doc_id", "band"), spark, "tiles")


def differing(a: str, b: str) -> Column:
    """Differing bits in the first words of two signatures."""
    return sum((F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])) for i in range(SIGNATURE_LONGS)), F.lit(0))


def may_reach(a: str, b: str, bits: Column, percent: int) -> Column:
    """Whether two rows with ``n_shingles`` can be linked, for all that their
    differing ``bits`` tell: each takes at least one n-gram that only one of
    the two has."""
    sizes = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    return 100 * (sizes - bits) >= percent * (sizes + bits)


def likely(pairs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``, ``tile``) that can be linked for all that
    their whole signatures tell, with the number of ``bits`` that differ."""
    a, b = (marks.select(F.col("doc_id").alias(x), "tile", F.struct("n_shingles", "bits").alias(f"mark_{x}")) for x in "ab")
    whole = F.aggregate(F.zip_with("mark_a.bits", "mark_b.bits", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0),
                        lambda total, n: total + n)
    return (pairs.join(a, ["a", "tile"]).join(b, ["b", "tile"]).withColumn("bits", whole)
            .where(may_reach("mark_a", "mark_b", F.col("bits"), percent)).drop("mark_a", "mark_b"))


def verified(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The groups ``of_a`` and ``of_b`` of those ``pairs`` (``a``, ``b``) whose
    n-gram sets reach the threshold."""

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = (s for _, sets in shingle_sets(batch.column("left"), n) for s in sets)
            right = (s for _, sets in shingle_sets(batch.column("right"), n) for s in sets)
            linked = []
            for x, y in zip(left, right):
                both = np.concatenate([x, y])
                both.sort()
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["of_a", "of_b"]).filter(pa.array(linked, pa.bool_()))

    texts = docs.select("doc_id", "text")
    return (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right")), "b")
            .select("of_a", "of_b", "left", "right").mapInArrow(intersect, "of_a long, of_b long"))


def open_rows(tiles: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of tiles that hold several groups, with their ``component`` and
    the ``main`` one of the tile, which has most of its documents. A document
    is in the tile of its band, and in that of the band below, where it meets
    smaller ones."""
    rows = (tiles.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
            .withColumn("tile", F.explode(F.array(F.col("band"), F.col("band") - 1))))
    several = (rows.groupBy("ngram", "tile", "component").agg(F.count("*").alias("documents"), F.min("band").alias("band"))
               .groupBy("ngram", "tile").agg(F.max(F.struct("documents", "component")).alias("most"),
                                             F.count("*").alias("components"), F.min("band").alias("lowest"))
               .where("components > 1 and lowest = tile").select("ngram", "tile", F.col("most.component").alias("main")))
    return rows.join(several, ["ngram", "tile"])


def neighbours(rows: DataFrame, marks: DataFrame, percent: int, turn: int) -> DataFrame:
    """Pairs of documents from different groups that stand next to each other
    in some tile in a random order: for each document those most alike."""
    shuffled = Window.partitionBy("ngram", "tile").orderBy(F.xxhash64("doc_id", "ngram", F.lit(turn)), "doc_id")
    pairs = (rows.withColumn("next", F.lead(F.struct("doc_id", "component", "band")).over(shuffled))
             .where("component <> next.component and (band = tile or next.band = tile)")
             .select("tile", F.col("doc_id").alias("a"), F.col("next.doc_id").alias("b"), F.col("component").alias("of_a"),
                     F.col("next.component").alias("of_b")).distinct())
    ends = likely(pairs, marks, percent).withColumn("end", F.explode(F.array("a", "b")))
    best = F.row_number().over(Window.partitionBy("end").orderBy("bits", "a", "b"))
    return ends.withColumn("best", best).where(F.col("best") <= NEIGHBOURS).select("a", "b", "of_a", "of_b").distinct()


def left_over(rows: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """All pairs of documents from different groups that share a tile and can
    be linked for all that their signatures tell. One of each pair is outside
    the tile's main group, so two documents of that group never meet."""
    marked = rows.join(marks, ["doc_id", "tile"])
    outside = marked.where("component <> main")
    pairs = (outside.alias("a").join(
        marked.alias("b"), (F.col("a.ngram") == F.col("b.ngram")) & (F.col("a.tile") == F.col("b.tile"))
        & (F.col("a.component") != F.col("b.component"))
        & ((F.col("b.component") == F.col("b.main")) | (F.col("a.doc_id") < F.col("b.doc_id")))
        & ((F.col("a.band") == F.col("a.tile")) | (F.col("b.band") == F.col("b.tile")))
        & may_reach("a", "b", differing("a", "b"), percent))
        .select("a.tile", F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"), F.col("a.component").alias("of_a"),
                F.col("b.component").alias("of_b")).distinct())
    return likely(pairs, marks, percent).select("a", "b", "of_a", "of_b").distinct()


def merged(spark: SparkSession, groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``doc_id``, ``component``) after ``links`` between them."""
    reached = connected_components(spark, links.select(F.col("of_a").alias("a"), F.col("of_b").alias("b")))
    reached = reached.select(F.col("id").alias("component"), F.col("component").alias("least"))
    return materialize(groups.join(reached, "component", "left")
                       .select("doc_id", F.coalesce("least", "component").alias("component")), spark, "groups")


def similar_groups(spark: SparkSession, docs: DataFrame, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``
    (``doc_id``, ``text``).

    Two documents are linked when 100 times the size of the intersection of
    their sets of ``n`` lower-cased words is at least ``percent`` times that
    of the union. ``component_id`` is the smallest id that links reach. Null,
    empty and blank texts have no n-grams and link with nothing. Rows that
    repeat an id and text are returned as often as they come; rows without an
    id keep a null ``component_id``. Further columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    with temporary(described(docs, n, percent), spark, "described") as rows:
        sets = materialize(rows.select("doc_id", "n_shingles", "same"), spark, "sets")
        stands_for = (sets.where("same is not null and doc_id is not null")
                      .groupBy("same").agg(F.min("doc_id").alias("first_id")))
        # An id that comes with several texts stands for one of them here.
        chosen = materialize(stands_for.groupBy(F.col("first_id").alias("doc_id")).agg(F.min("same").alias("same")), spark, "firsts")
        both = ["doc_id", "same"]
        tiles = tiled(spark, rows.join(chosen, both, "left_semi").dropDuplicates(both), percent)
        groups = materialize(tiles.select("doc_id", F.col("doc_id").alias("component")).distinct(), spark, "groups")
        marks = materialize(
            rows.join(chosen.join(groups, "doc_id", "left_semi"), both, "left_semi").dropDuplicates(both)
            .select("doc_id", "n_shingles", F.explode(F.array(
                F.struct(F.col("band").alias("tile"), "bits"),
                F.struct((F.col("band") - 1).alias("tile"), F.col("bits_below").alias("bits")))).alias("mark"))
            .select("doc_id", "n_shingles", "mark.*"), spark, "marks")

    turn, most, found = 0, 0, 1
    while found and 10 * found >= most:
        pairs = materialize(neighbours(open_rows(tiles, groups), marks, percent, turn), spark, "pairs")
        links = materialize(verified(pairs, docs, n, percent), spark, "links")
        turn, found = turn + 1, links.count()
        most = max(most, found)
        if found:
            groups = merged(spark, groups, links)
    pairs = materialize(left_over(open_rows(tiles, groups), marks, percent), spark, "pairs")
    groups = merged(spark, groups, verified(pairs, docs, n, percent))
    return (sets.select("doc_id", "n_shingles", "same").join(stands_for, "same", "left")
            .join(groups.withColumnRenamed("doc_id", "first_id"), "first_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` whose document is the first of its group, with all
    of their columns. Rows without an id stay. Of rows that are equal in all
    columns, one stays."""
    groups = similar_groups(spark, docs, n, percent)
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").dropDuplicates()
