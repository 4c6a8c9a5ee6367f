"""The operators applied to the tables of a folder.

Each function takes a Spark session and a folder that holds one Parquet
dataset per table, and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm import (jaccard, licenses, packing, quality, runlength, segmentation, sketches, substrings, toxicity,
                          urls, vectors)
from curbside.sources.sinks import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held
    out: ``doc_id``, ``held_out``, ``score``, ``predicted``."""
    docs = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    machine = toxicity.fit(toxicity.labelled_sample(docs, labels.where(~held_out(F.col("doc_id")))))
    return toxicity.score(docs, machine).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links, groups and representatives of near-duplicate embeddings."""
    return vectors.near_duplicates(spark, _table(spark, folder, "embeddings"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph of the documents that states a licence."""
    docs = _table(spark, folder, "documents")
    return licenses.find_licenses(docs, licenses.fit(spark, docs))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return jaccard.similar_groups(spark, _table(spark, folder, "documents"))


def best_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """The three best segmentations of every document into pieces."""
    return segmentation.encode_documents(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without repeated 200-byte strings."""
    return runlength.remove_repeated_bytes(spark, _table(spark, folder, "documents"), with_text=False)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without 20-word passages seen earlier."""
    return substrings.remove_repeats(spark, _table(spark, folder, "documents"), with_text=False)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies of them."""
    return sketches.compare_with_edits(spark, _table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2,048 tokens."""
    return packing.pack(spark, _table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, by rules and by its address."""
    return urls.judge(_table(spark, folder, "pages"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from those labelled as good and from
    unlabelled ones: ``doc_id``, ``held_out``, ``score``, ``predicted``. The
    labels of a third of the documents are kept for testing."""
    tested = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    measures = materialize(quality.measured(_table(spark, folder, "documents")), spark, "measures")
    good = _table(spark, folder, "labels").where((F.col("quality") == 1) & ~tested).select("doc_id")
    model = quality.fit(quality.sample(measures.join(good, "doc_id", "left_semi")), quality.sample(measures))
    return quality.score(measures, model).select(
        "doc_id", tested.alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))
