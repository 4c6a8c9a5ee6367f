"""Fingerprints of documents that can be merged and compared.

A fingerprint keeps every hash of a document's five-word shingles that lies
below a fixed fraction of the hash range, and at least the smallest
:data:`LEAST` so that short texts can be compared too. With it goes the limit
below which the list is complete. Two fingerprints are compared below the
smaller of their limits, where both are complete samples of the shingles, so
documents of very different lengths compare without bias.

All of this is expressed with Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.sources.sinks import materialize

WORDS = 5
# One in so many hashes is kept.
SCALE = 32
# Hashes kept at least, if the text has as many.
LEAST = 32
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1
_LIMIT = _LOWEST + (1 << 64) // SCALE


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time per row. Spark
    computes a higher-order function again wherever its column is used, but
    not the argument of a lambda."""
    return F.transform(F.array(value), use)[0]


def shingle_hashes(text: Column) -> Column:
    """Distinct hashes of the runs of five words, in order. The last words
    start shorter runs, so that any text with a word has a hash."""
    words = F.filter(F.split(F.translate(text, "\t\n\x0b\f\r", "     "), " "), lambda w: w != "")

    def runs(hashed: Column) -> Column:
        following = [F.slice(hashed, i + 1, F.size(hashed)).alias(f"w{i}") for i in range(1, WORDS)]
        return F.transform(F.arrays_zip(hashed.alias("w"), *following), lambda r: F.xxhash64(r))

    return F.sort_array(F.array_distinct(once(F.transform(words, lambda w: F.xxhash64(w)), runs)))


def sketch(hashes: Column) -> Column:
    """The fingerprint of a document's shingle hashes: ``limit`` and
    ``hashes``."""

    def cut(h: Column) -> Column:
        below = F.size(F.filter(h, lambda x: x < F.lit(_LIMIT)))
        return once(F.struct(h.alias("all"), below.alias("below")), lambda s: F.struct(
            F.when(F.size(s["all"]) <= LEAST, F.lit(_HIGHEST)).when(s["below"] >= LEAST, F.lit(_LIMIT - 1))
            .otherwise(F.get(s["all"], F.lit(LEAST - 1))).alias("limit"),
            F.slice(s["all"], F.lit(1), F.greatest(s["below"], F.lit(LEAST))).alias("hashes")))

    return once(hashes, cut)


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of two documents taken together."""
    limit = F.least(a["limit"], b["limit"])
    both = F.sort_array(F.array_union(a["hashes"], b["hashes"]))
    return F.struct(limit.alias("limit"), F.filter(both, lambda h: h <= limit).alias("hashes"))


def _comparable(a: Column, b: Column) -> tuple[Column, Column, Column]:
    limit = F.least(a["limit"], b["limit"])
    left, right = (F.filter(x["hashes"], lambda h: h <= limit) for x in (a, b))
    return left, right, F.size(F.array_intersect(left, right))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity; 1 for two texts without words."""
    left, right, shared = _comparable(a, b)
    union = F.size(left) + F.size(right) - shared
    return F.when(union == 0, 1.0).otherwise(shared / union)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has; 1 if ``a`` has none."""
    left, _, shared = _comparable(a, b)
    return F.when(F.size(left) == 0, 1.0).otherwise(shared / F.size(left))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as one string: limit and hashes in hexadecimal."""
    return F.lower(F.concat_ws(" ", F.hex(fingerprint["limit"]), F.transform(fingerprint["hashes"], lambda h: F.hex(h))))


def neighbours(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """For each ``doc_id``, the id before it in ascending order and that
    document's ``n_chars``; before the first comes the last.

    Ids are sorted in ranges. Only the last row of each range, one per
    partition, is carried over to the next."""
    ranged = materialize(docs.dropDuplicates(["doc_id"]).repartitionByRange("doc_id")
                         .withColumn("part", F.spark_partition_id()), spark, "ids")
    mine = F.struct("doc_id", "n_chars")
    last = ranged.groupBy("part").agg(F.max(mine).alias("last"))
    parts = Window.orderBy("part")
    whole = parts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carried = last.select("part", F.coalesce(F.lag("last").over(parts), F.last("last").over(whole)).alias("carried"))
    before = F.coalesce(F.lag(mine).over(Window.partitionBy("part").orderBy("doc_id")), F.col("carried"))
    return ranged.join(carried, "part").select(
        "doc_id", before["doc_id"].alias("before_id"), before["n_chars"].alias("before_chars"))


def compare_with_edits(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Fingerprint every document of ``docs`` (``doc_id``, ``text``) and a copy
    whose last quarter is replaced by the beginning of the next document.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the
    edited copy and to the next document) and ``kept_in_edited`` (containment
    in the copy). A null text is empty. Rows that repeat an id are each
    returned; rows without an id are left out. Further columns are ignored.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sized = texts.select("doc_id", F.char_length("text").alias("n_chars"))
    placed = texts.join(neighbours(spark, sized), "doc_id")
    quarter = F.floor(F.char_length("text") / 4).cast("int")
    following = (placed.select(F.col("before_id").alias("doc_id"),
                               F.expr("left(text, int(floor(before_chars / 4)))").alias("beginning"),
                               sketch(shingle_hashes(F.col("text"))).alias("next"))
                 .dropDuplicates(["doc_id"]))
    edited = (placed.select("doc_id", "text").join(following, "doc_id")
              .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.char_length("text") - quarter), "beginning")))
    drawn = edited.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "next",
        sketch(shingle_hashes(F.col("text"))).alias("own"), sketch(shingle_hashes(F.col("edited"))).alias("changed"))
    own, changed = F.col("own"), F.col("changed")
    return drawn.select("doc_id", "n_chars", "edited_sha256", as_text(own).alias("fingerprint"),
                        as_text(changed).alias("edited_fingerprint"), likeness(own, changed).alias("near_edited"),
                        likeness(own, F.col("next")).alias("near_next"), containment(own, changed).alias("kept_in_edited"))
