"""Toxicity scores of documents from a factorization machine.

A document is described by which terms it holds: its lower-cased words and
the beginnings of longer words, which stand for all their endings. Terms are
hashed. The hashed terms that tell the labels apart best become the features
of a factorization machine. Besides a weight per term it learns one per pair
of terms, so an insult next to the mention of a group can count for more than
both alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm import text
from curbside.sources.sinks import materialize

THRESHOLD = 0.3
# Labelled documents to learn from, at most.
FIT_ROWS = 100_000
# Hashed terms that become features, and the bits that terms are hashed to.
FEATURES = 2_000
TERM_BITS = 22
# Half the log-likelihood ratio that a term has to reach; chance alone gives
# this to about one term in 15,000.
LEAST_GAIN = 8.0
# Bytes of a word's beginning that count as a term of their own.
STEMS = (4, 5, 6)


def document_terms(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct hashed terms of each text, for runs of rows: first row, number
    of rows, and the row and term of each pair."""
    for row, data, offsets in text.chunks(column):
        first, end, by_text = text.word_places(data, offsets, text.NOT_LETTERS)
        letters = text.byte_sequence(data, lower=True)
        doc = np.repeat(np.arange(len(offsets) - 1), np.diff(by_text))
        found = [(doc << TERM_BITS) | (letters.stretches(first, end) >> np.uint64(64 - TERM_BITS)).astype(np.int64)]
        for size in STEMS:
            longer = end - first > size
            start = first[longer]
            found.append((doc[longer] << TERM_BITS)
                         | (letters.stretches(start, start + size) >> np.uint64(64 - TERM_BITS)).astype(np.int64))
        pairs = np.concatenate(found)
        yield row, len(offsets) - 1, pairs >> TERM_BITS, pairs & ((1 << TERM_BITS) - 1)


def telling_terms(labelled: DataFrame) -> np.ndarray:
    """The hashed terms whose share of documents differs most between the
    labels, by the log-likelihood ratio."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << TERM_BITS), np.int32)
        for batch in batches:
            label = batch.column("label").to_numpy()
            for row, _, doc, term in document_terms(batch.column("text")):
                pairs = np.unique((doc << TERM_BITS) | term)
                np.add.at(total, (label[row + (pairs >> TERM_BITS)], pairs & ((1 << TERM_BITS) - 1)), 1)
        seen = np.flatnonzero(total.any(axis=0))
        for at in range(0, len(seen), 500_000):
            term = seen[at:at + 500_000]
            yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(total[0][term]), pa.array(total[1][term])],
                                             names=["term", "clean", "toxic"])

    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    clean, toxic = F.lit(float(sizes.get(0, 0) + 1)), F.lit(float(sizes.get(1, 0) + 1))
    counts = (labelled.mapInArrow(count, "term long, clean int, toxic int")
              .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    share = (F.col("clean") + F.col("toxic")) / (clean + toxic)
    gain = sum((F.when(F.col(c) > 0, F.col(c) * F.log(F.col(c) / (share * n))).otherwise(0.0)
                for c, n in (("clean", clean), ("toxic", toxic))), F.lit(0.0))
    best = counts.where(gain > LEAST_GAIN).orderBy(gain.desc(), "term").limit(FEATURES).select("term").toPandas()
    return best["term"].to_numpy(np.int64)


@dataclass
class Machine:
    """A fitted machine: the terms' features, their weights and factors."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """The probability of the label 1 for each text."""
        feature = feature_table(self.terms)
        out = []
        for _, rows, doc, term in document_terms(column):
            doc, hit = present(doc, feature[term])
            linear = np.bincount(doc, self.weights[hit], rows)
            pairs = np.zeros(rows)
            for v in self.factors.T:
                pairs += np.bincount(doc, v[hit], rows) ** 2 - np.bincount(doc, v[hit] ** 2, rows)
            out.append(1 / (1 + np.exp(-np.clip(self.bias + linear + pairs / 2, -500, 500))))
        return np.concatenate(out) if out else np.zeros(0)


def feature_table(terms: np.ndarray) -> np.ndarray:
    """The feature of every possible hashed term, -1 for most."""
    table = np.full(1 << TERM_BITS, -1, np.int16)
    table[terms] = np.arange(len(terms))
    return table


def present(doc: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of document and feature."""
    known = feature >= 0
    pairs = np.unique(doc[known] * (1 << 16) + feature[known])
    return pairs >> 16, pairs & 0xFFFF


def fit(labelled: DataFrame) -> Machine:
    """Fit a machine to ``labelled`` (``text``, ``label`` 0 or 1). With fewer
    than two labels it scores every text with the label's share. The labelled
    texts are written once, as they are read several times."""
    labelled = materialize(labelled.select("text", "label"), labelled.sparkSession, "labelled")
    terms = telling_terms(labelled)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = feature_table(terms)
        for batch in batches:
            for row, rows, doc, term in document_terms(batch.column("text")):
                doc, hit = present(doc, table[term])
                ends = np.searchsorted(doc, np.arange(rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label").slice(row, rows), pa.ListArray.from_arrays(ends, pa.array(hit.astype(np.int32)))],
                    names=["label", "terms"])

    rows = labelled.mapInArrow(describe, "label int, terms array<int>").select(
        F.col("label").cast("double").alias("label"), F.col("terms").cast("array<string>").alias("terms"))
    if not len(terms) or rows.agg(F.countDistinct("label")).first()[0] < 2:
        share = labelled.agg(F.avg("label")).first()[0] or 0.0
        share = min(max(share, 1e-6), 1 - 1e-6)
        return Machine(terms, float(np.log(share / (1 - share))), np.zeros(len(terms)), np.zeros((len(terms), 1)))
    vectors = CountVectorizerModel.from_vocabulary([str(i) for i in range(len(terms))], "terms", "features")
    model = FMClassifier(factorSize=4, maxIter=60, stepSize=0.2, regParam=1e-4, seed=1).fit(
        vectors.transform(rows).repartition(16))
    return Machine(terms, model.intercept, model.linear.toArray(), model.factors.toArray())


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> DataFrame:
    """``text`` and ``label`` of up to ``rows`` labelled documents, chosen by a
    hash of their ids. ``labels`` has ``doc_id`` and ``label``; rows without
    either are left out. The bound makes the labels safe to broadcast."""
    chosen = (labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def keep_clean(docs: DataFrame, machine: Machine, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all columns.
    Only the texts go to Python, and only the verdicts come back."""

    @F.arrow_udf("boolean")
    def clean(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array(machine.scores(batch) < threshold)

    return docs.where(clean("text"))


def score(docs: DataFrame, machine: Machine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of each row
    of ``docs`` (``doc_id``, ``text``). Null and empty texts are scored as
    texts without any term. Further columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(machine.scores(batch.column("text")))],
                                             names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
