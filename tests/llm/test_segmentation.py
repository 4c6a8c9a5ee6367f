"""Segmentations against an exhaustive search, and exact round trips."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from curbside.llm import segmentation


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def pieces(path):
    return segmentation.Pieces(path)


def every(pieces, text):
    """Scores of all segmentations of a text."""
    if not text:
        return [0.0]
    out = []
    for size in range(1, len(text) + 1):
        found = pieces.score.get(text[:size])
        if found or size == 1:
            out += [(found[0] if found else pieces.missing) + rest for rest in every(pieces, text[size:])]
    return out


def test_best_of_all(pieces):
    rng = random.Random(8)
    texts = ["a", "the then", "in on\nat", "é𝄞x", "  a", "ab\n\n", "▁x", "tion s"]
    texts += ["".join(rng.choices("aeinst hé\n", k=rng.randint(1, 11))) for _ in range(150)]
    for text, found in zip(texts, pieces.encode(pa.array(texts), 4)):
        expected = sorted(every(pieces, "▁" + text.replace(" ", "▁")), reverse=True)[:4]
        assert [s for s, _ in found] == pytest.approx(expected), repr(text)
        assert len({tuple(ids.tolist()) for _, ids in found}) == len(found)
        if "▁" not in text:
            assert all(pieces.decode(ids) == text for _, ids in found)


def test_documents(spark, path, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    odd = [(-1, None), (-2, ""), (-3, " "), (-4, "x" * 3000), (-5, "\t\r\n  \x00 日本語 🎉"), (-5, "\t\r\n  \x00 日本語 🎉")]
    found = segmentation.encode_documents(docs.union(spark.createDataFrame(odd, docs.schema)), path).toPandas()
    assert found["exact"].all()
    assert set(found["doc_id"]) == {r.doc_id for r in docs.collect()} | {k for k, _ in odd}
    best = found[found["doc_id"] >= 0].sort_values("rank").groupby("doc_id")["score"]
    assert best.apply(lambda s: s.is_monotonic_decreasing).all() and (best.size() == 3).mean() > 0.9
    assert segmentation.encode_documents(docs.limit(0), path).count() == 0


def test_words_of_earlier_texts_are_remembered(path, monkeypatch):
    pieces, asked = segmentation.Pieces(path), []
    segment = pieces.segment
    monkeypatch.setattr(pieces, "segment", lambda words: asked.extend(words) or segment(words))
    first, again = (list(pieces.encode(pa.array([t]))) for t in ("one two é𝄞", "two one é𝄞"))
    assert sorted(asked) == ["▁one", "▁two", "▁é𝄞"]
    assert [s for s, _ in first[0]] == pytest.approx([s for s, _ in again[0]])
    # With no room left, the words are forgotten and segmented anew.
    monkeypatch.setattr(segmentation, "REMEMBERED", 0)
    assert all(a == b and (i == j).all() for (a, i), (b, j) in zip(again[0], next(pieces.encode(pa.array(["two one é𝄞"])))))
    assert len(asked) == 6
