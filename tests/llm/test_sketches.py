"""Fingerprints against exact similarities, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from curbside.llm import sketches


def test_edited_copies(spark):
    rng = random.Random(2)
    words = [f"w{i}é" for i in range(5000)]
    texts = {i * 7 - 100: " ".join(rng.choices(words, k=rng.choice([1, 3, 40, 300, 4000]))) for i in range(60)}
    texts |= {1000: None, 1001: "", 1002: "  ", 1003: "x", 1004: "a b c d e f g h", 1005: "a b c d e f g h"}
    docs = spark.createDataFrame([(k, v, 5) for k, v in texts.items()], "doc_id long, text string, n_chars int").repartition(5)
    got = {r.doc_id: r for r in sketches.compare_with_edits(spark, docs).collect()}
    ids = sorted(texts)
    assert sorted(got) == ids
    for i, k in enumerate(ids):
        text, after = texts[k] or "", texts[ids[(i + 1) % len(ids)]] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        row = got[k]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest()), k
        a, b = ({tuple(t.split()[j:j + 5]) for j in range(len(t.split()))} for t in (text, edited))
        exact = len(a & b) / len(a | b) if a | b else 1.0
        assert abs(row.near_edited - exact) < (0.3 if len(a | b) > 32 else 1e-9), (k, exact, row.near_edited)
        assert 0 <= row.near_next <= 1
    assert got[1004].fingerprint == got[1005].fingerprint and got[1004].near_next == 1.0


def test_merging_and_containment(spark):
    part = " ".join(f"p{i}" for i in range(300))
    rest = " ".join(f"r{i}" for i in range(20_000))
    row = spark.createDataFrame([(part, f"{rest} {part}", rest)], "part string, whole string, rest string").select(
        *[sketches.sketch(sketches.shingle_hashes(F.col(c))).alias(c) for c in ("part", "whole", "rest")])
    part_of, union = row.select(
        sketches.containment(F.col("part"), F.col("whole")),
        sketches.likeness(F.col("whole"), sketches.merged(F.col("part"), F.col("rest")))).first()
    assert part_of > 0.9 and union > 0.95


def test_single_and_no_document(spark):
    docs = spark.createDataFrame([(3, "one two three four")], "doc_id long, text string")
    assert sketches.compare_with_edits(spark, docs).count() == 1
    assert sketches.compare_with_edits(spark, docs.limit(0)).count() == 0
